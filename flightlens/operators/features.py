"""Model feature table and its building blocks.

Each function is a whole-table transform of built-in expressions. The route
weight and airport degrees come from small per-route and per-airport
aggregates joined back to the legs, never from windows over the legs, so a
hub airport does not pile its legs into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlens.functions.columns import clock_minutes, time_angle
from flightlens.sources.tables import CAUSE_COLUMNS, FLIGHT_COLUMNS

# Ground-movement columns the models never use.
GROUND_COLUMNS = ["TAXI_OUT", "TAXI_IN", "WHEELS_OFF", "WHEELS_ON"]

# HHMM columns converted to minutes. The two elapsed-time columns hold minutes
# already, yet are converted as well (130 becomes 90) to keep the feature
# table's published meaning; pass ``cols`` to choose others.
CLOCK_COLUMNS = ["DEP_TIME", "ARR_TIME", "CRS_DEP_TIME", "CRS_ARR_TIME",
                 "ACTUAL_ELAPSED_TIME", "CRS_ELAPSED_TIME"]

LATE_THRESHOLD = 10


def drop_ground_columns(df: DataFrame) -> DataFrame:
    """Remove taxi and wheels columns when present."""
    return df.drop(*[c for c in GROUND_COLUMNS if c in df.columns])


def with_clock_minutes(df: DataFrame, cols: Sequence[str] = CLOCK_COLUMNS) -> DataFrame:
    """``<col>_MINUTES`` = floor(v/100)*60 + v mod 100; NULL stays NULL."""
    return df.withColumns({f"{c}_MINUTES": clock_minutes(c) for c in cols})


def weekday_monday0(date_col: str = "FL_DATE") -> F.Column:
    return F.weekday(date_col)


def with_calendar(df: DataFrame) -> DataFrame:
    """Month, Monday-first weekday (0..6), time of day, ISO week and weekend flag.

    ``FL_DATE`` carries no time of day, so ``FL_TIME`` is 0 for every leg.
    """
    return df.withColumns({
        "FL_DATE_MONTH": F.month("FL_DATE"),
        "FL_DATE_DAY": weekday_monday0(),
        "FL_TIME": F.lit(0),
        "FL_DATE_WEEK": F.weekofyear("FL_DATE"),
    }).withColumn("IS_WEEKEND", F.col("FL_DATE_DAY").isin(5, 6))


def with_cyclical_time(df: DataFrame, col: str = "CRS_DEP_TIME_MINUTES",
                       prefix: str = "dep_time") -> DataFrame:
    """Add ``<prefix>_sin`` and ``<prefix>_cos`` of the clock angle 2*pi*m/1440."""
    angle = time_angle(col)
    return df.withColumns({f"{prefix}_sin": F.sin(angle), f"{prefix}_cos": F.cos(angle)})


def with_delay_totals(df: DataFrame) -> DataFrame:
    """Total cause minutes (NULL as 0) and arrival plus departure delay."""
    total = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in CAUSE_COLUMNS), F.lit(0.0))
    return df.withColumns({
        "TOTAL_DELAY_FRM_CATEGORIES": total,
        "NETT_DELAY": F.col("ARR_DELAY") + F.col("DEP_DELAY"),
    })


def late_flag(col: str, threshold: float = LATE_THRESHOLD) -> F.Column:
    """``col > threshold``, false when the value is missing."""
    return F.coalesce(F.col(col) > threshold, F.lit(False))


def with_late_flags(df: DataFrame, threshold: float = LATE_THRESHOLD,
                    suffix: str = "TAG") -> DataFrame:
    """Arrival, departure and either-way late flags (strictly above the threshold)."""
    out = df.withColumns({
        f"ARR_DELAY_{suffix}": late_flag("ARR_DELAY", threshold),
        f"DEP_DELAY_{suffix}": late_flag("DEP_DELAY", threshold),
    })
    return out.withColumn(f"DELAY_{suffix}", F.col(f"ARR_DELAY_{suffix}") | F.col(f"DEP_DELAY_{suffix}"))


def with_cause_flags(df: DataFrame, threshold: float = LATE_THRESHOLD) -> DataFrame:
    """``<cause>_LABEL`` = 1 when the cause reached the threshold (``>=``), else 0."""
    return df.withColumns({
        f"{c}_LABEL": (F.coalesce(F.col(c), F.lit(0.0)) >= threshold).cast("int")
        for c in CAUSE_COLUMNS})


def with_route_weight(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``WEIGHT`` of the leg's route from an edge list ``(ORIGIN, DEST, WEIGHT)``.

    Inner join: legs whose route is not an edge (a missing end) are dropped.
    """
    return df.join(edges.select("ORIGIN", "DEST", "WEIGHT"), ["ORIGIN", "DEST"], "inner")


def with_airport_degrees(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``ORIGIN_DEGREES`` (distinct destinations out of the origin) and
    ``DEST_DEGREES`` (distinct origins into the destination) from an edge list.

    Both lookups are aggregates of the edge list, bounded by the airports.
    """
    out_deg = edges.groupBy("ORIGIN").agg(F.count("*").alias("ORIGIN_DEGREES"))
    in_deg = edges.groupBy("DEST").agg(F.count("*").alias("DEST_DEGREES"))
    return df.join(out_deg, "ORIGIN", "inner").join(in_deg, "DEST", "inner")


def with_origin_pagerank(df: DataFrame, ranks: DataFrame) -> DataFrame:
    """Add the origin's ``pagerank`` from ``(airport, pagerank)``; inner join."""
    return df.join(ranks.select(F.col("airport").alias("ORIGIN"), "pagerank"), "ORIGIN", "inner")


def with_route_network(df: DataFrame) -> DataFrame:
    """Add ``WEIGHT`` (legs on the leg's route), ``ORIGIN_DEGREES`` (distinct
    destinations out of its origin) and ``DEST_DEGREES`` (distinct origins into
    its destination), counted over ``df`` itself.

    The three lookups are aggregates over the route table, whose size is bounded
    by the number of routes; the planner broadcasts them back to the legs.
    """
    routes = df.groupBy("ORIGIN", "DEST").agg(F.count("*").alias("WEIGHT"))
    return with_airport_degrees(with_route_weight(df, routes), routes)


FEATURE_TABLE_COLUMNS = (
    [n for n, _ in FLIGHT_COLUMNS if n not in GROUND_COLUMNS]
    + [f"{c}_MINUTES" for c in ["DEP_TIME", "ARR_TIME", "CRS_DEP_TIME", "CRS_ARR_TIME",
                                "ACTUAL_ELAPSED_TIME", "CRS_ELAPSED_TIME"]]
    + ["FL_DATE_MONTH", "FL_DATE_DAY", "FL_TIME", "FL_DATE_WEEK", "IS_WEEKEND", "WEIGHT",
       "ORIGIN_DEGREES", "DEST_DEGREES", "TOTAL_DELAY_FRM_CATEGORIES", "NETT_DELAY",
       "ARR_DELAY_TAG", "DEP_DELAY_TAG", "DELAY_TAG"]
)


def feature_table(legs: DataFrame, threshold: float = LATE_THRESHOLD) -> DataFrame:
    """The model feature table from current legs (cancelled included).

    Legs without an origin or destination are dropped; the route weight and
    degrees count the remaining legs.
    """
    kept = legs.where(F.col("ORIGIN").isNotNull() & F.col("DEST").isNotNull())
    out = drop_ground_columns(kept)
    out = with_clock_minutes(out)
    out = with_calendar(out)
    out = with_route_network(out)
    out = with_delay_totals(out)
    out = with_late_flags(out, threshold, "TAG")
    return out.select(*FEATURE_TABLE_COLUMNS)


def delay_labels(legs: DataFrame, threshold: float = LATE_THRESHOLD) -> DataFrame:
    """Late flags, per-cause flags, total cause minutes and net delay per leg."""
    out = with_late_flags(legs, threshold, "LABEL")
    out = with_cause_flags(out, threshold)
    out = with_delay_totals(out)
    return out.select("LEG_ID", "ARR_DELAY_LABEL", "DEP_DELAY_LABEL", "DELAY_LABEL",
                      *[f"{c}_LABEL" for c in CAUSE_COLUMNS],
                      "TOTAL_DELAY_FRM_CATEGORIES", "NETT_DELAY")


def duration_training_rows(legs: DataFrame) -> DataFrame:
    """Rows of the delay-minutes regressors: legs with a departure delay
    (cancelled legs stay), calendar, scheduled minute, codes and target."""
    out = with_calendar(legs.where(F.col("DEP_DELAY").isNotNull()))
    return out.select(
        "LEG_ID", "FL_DATE_MONTH", "FL_DATE_DAY",
        F.col("IS_WEEKEND").cast("int").alias("IS_WEEKEND"), "FL_TIME",
        clock_minutes("CRS_DEP_TIME").alias("CRS_DEP_TIME_MINUTES"),
        "ORIGIN", "DEST", "OP_CARRIER", "DEP_DELAY")


def late_training_rows(legs: DataFrame, strict: bool = False,
                       threshold: float = LATE_THRESHOLD) -> DataFrame:
    """Rows of the late-departure classifiers.

    Drops legs that are both cancelled and diverted (with ``strict``, either),
    a NULL flag counting as not 1, then legs without ``AIR_TIME``.
    """
    cancelled = F.col("CANCELLED").eqNullSafe(F.lit(1.0))
    diverted = F.col("DIVERTED").eqNullSafe(F.lit(1.0))
    drop = (cancelled | diverted) if strict else (cancelled & diverted)
    kept = legs.where(~drop).where(F.col("AIR_TIME").isNotNull())
    return kept.select(
        "LEG_ID", "OP_CARRIER", "ORIGIN", "DEST", "CRS_DEP_TIME",
        F.month("FL_DATE").alias("FL_DATE_MONTH"), weekday_monday0().alias("FL_DATE_DAY"),
        late_flag("DEP_DELAY", threshold).alias("DEP_DELAY_LABEL"))


def holdout_flag(key: str | F.Column = "LEG_ID", test_fraction: float = 0.2,
                 seed: int = 42) -> F.Column:
    """True for the test share of rows, decided by a seeded hash of the key.

    The hash maps each key to a uniform number in [0, 1); keys below
    ``test_fraction`` form the holdout. Unlike ``randomSplit`` the split depends
    only on the key, the seed and the fraction, never on partitioning or order.
    """
    k = F.col(key) if isinstance(key, str) else key
    mantissa = (1 << 53) - 1
    unit = F.xxhash64(k, F.lit(seed)).bitwiseAND(F.lit(mantissa)) / F.lit(float(1 << 53))
    return unit < F.lit(test_fraction)


def train_test_split(legs: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """``(LEG_ID, is_test)`` for every leg."""
    return legs.select("LEG_ID", holdout_flag("LEG_ID", test_fraction, seed).alias("is_test"))


def _comparable(field) -> tuple[str, F.Column]:
    """The stack a column's distinct values are counted in, and its value there.

    Dates and timestamps become their day and microsecond numbers, so every
    non-text, non-float column counts exactly as a long.
    """
    c = F.col(field.name)
    name = field.dataType.simpleString()
    if name in ("double", "float"):
        return "double", c.cast("double")
    if name == "string":
        return "string", c
    if name == "date":
        return "long", F.unix_date(c).cast("long")
    if name == "timestamp":
        return "long", F.unix_micros(c)
    return "long", c.cast("long")


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: type, filled and missing counts, missing share and distinct values.

    NaN counts as missing (the readers turn it into NULL). Filled counts come
    from one aggregate. Distinct counts stack the columns of each value type
    into narrow ``(column, value)`` rows and count distinct pairs with one
    grouped aggregate per type, which de-duplicates map-side before the
    shuffle. ``unique_total`` sums the distinct counts of all columns.
    """
    fields = df.schema.fields
    spark = df.sparkSession
    counts = df.agg(F.count("*").alias("_rows"),
                    *[F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)])
    stacks: dict[str, list] = {}
    for i, f in enumerate(fields):
        kind, value = _comparable(f)
        stacks.setdefault(kind, []).append(F.struct(F.lit(i).alias("i"), value.alias("v")))
    uniques = None
    for items in stacks.values():
        pairs = (df.select(F.inline(F.array(*items))).where(F.col("v").isNotNull())
                   .groupBy("i", "v").agg(F.count("*").alias("_n"))
                   .groupBy("i").agg(F.count("*").alias("unique")))
        uniques = pairs if uniques is None else uniques.unionByName(pairs)
    catalog = spark.createDataFrame(
        [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)],
        "i int, column string, dtype string")
    nn = counts.select("_rows", F.inline(F.array(*[
        F.struct(F.lit(i).alias("i"), F.col(f"_nn{i}").alias("non_null"))
        for i in range(len(fields))])))
    rows = F.col("_rows")
    missing = rows - F.col("non_null")
    out = (catalog.join(nn, "i").join(uniques, "i", "left")
                  .select("i", "column", "dtype", "non_null", missing.alias("null_count"),
                          (F.rint(F.lit(10000.0) * missing / rows) / F.lit(100.0) + F.lit(0.0))
                          .alias("null_pct"),
                          F.coalesce(F.col("unique"), F.lit(0)).cast("bigint").alias("unique")))
    total = F.sum("unique").over(Window.partitionBy()).cast("bigint")
    return out.select("column", "dtype", "non_null", "null_count", "null_pct", "unique",
                      total.alias("unique_total"))


def compact_types(df: DataFrame) -> DataFrame:
    """Narrow double columns to single precision; other columns are unchanged."""
    return df.select(*[F.col(f.name).cast("float").alias(f.name)
                       if f.dataType.simpleString() == "double" else F.col(f.name)
                       for f in df.schema.fields])


def timetable_slots(legs: DataFrame) -> DataFrame:
    """Distinct slots of the timetable with the number of legs that fly them, as inputs of the duration model.

    A slot is a route, carrier, month, weekday and scheduled minute; legs that lack one of these have none.
    """
    keys = ["ORIGIN", "DEST", "OP_CARRIER", "FL_DATE_MONTH", "FL_DATE_DAY", "dep_minutes"]
    slots = legs.select("ORIGIN", "DEST", "OP_CARRIER", F.month("FL_DATE").alias("FL_DATE_MONTH"),
                        weekday_monday0().alias("FL_DATE_DAY"), clock_minutes("CRS_DEP_TIME").alias("dep_minutes"))
    counted = slots.dropna(subset=keys).groupBy(*keys).agg(F.count("*").alias("flights"))
    return counted.withColumns({"IS_WEEKEND": (F.col("FL_DATE_DAY") >= 5).cast("int"),
                                "CRS_DEP_TIME_MINUTES": F.col("dep_minutes")})


def write_feature_table(legs: DataFrame, path: str) -> None:
    """Store the feature table with a folder for each month; a rerun replaces all months."""
    (feature_table(legs).hint("rebalance", "FL_DATE_MONTH").write.mode("overwrite")
        .option("partitionOverwriteMode", "static").partitionBy("FL_DATE_MONTH").parquet(path))


def read_feature_table(spark: SparkSession, path: str, months: Sequence[int] | None = None) -> DataFrame:
    """The stored feature table; only the folders of the chosen months are read."""
    table = spark.read.parquet(path).select(*FEATURE_TABLE_COLUMNS)
    return table if months is None else table.where(F.col("FL_DATE_MONTH").isin(*months))

"""Dashboard delay views over active legs.

Every view takes the active legs (see :func:`flightlens.operators.legs.view_input`)
and optional leading keys ``by``. With ``by=("state",)`` the same code yields
the per-origin-state views: each state sees only the legs departing from it,
and every group, join and rank is keyed by the state as well.

Views aggregate with partial (map-side) aggregation, so a hub airport or a
dominant carrier adds rows to a task's hash table, not to one reducer. Rankings
use ``row_number`` with a rank filter, which Spark plans as a partial group
limit before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.functions.columns import (
    bin_right_closed,
    clock_minutes,
    full_flight_number,
    round2,
    round4,
    route_label,
    time_angle,
)
from flightlens.operators.legs import ALL_CARRIERS, served_airports, with_carrier_name

# Delay causes as (prefix of the output columns, flights column, chart label).
DELAY_CAUSES = [
    ("carrier", "CARRIER_DELAY", "Carrier"),
    ("late_aircraft", "LATE_AIRCRAFT_DELAY", "Late Aircraft"),
    ("nas", "NAS_DELAY", "NAS"),
    ("weather", "WEATHER_DELAY", "Weather"),
    ("security", "SECURITY_DELAY", "Security"),
]

LATE_THRESHOLD = 10
DAYS_PER_YEAR = 365


def carrier_delays(legs: DataFrame, carriers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean departure delay per carrier name (rounded to cents of a minute).

    Early departures count as negative delays. A code missing from the carrier
    table is its own label; codes sharing a name form one row.
    """
    named = with_carrier_name(legs.select(*by, "OP_CARRIER", "DEP_DELAY"), carriers, "carrier")
    return (named.groupBy(*by, "carrier")
                 .agg(round2(F.avg("DEP_DELAY")).alias("avg_dep_delay")))


def temporal_delays(legs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Month by weekday (Sunday 1) mean delay and count of non-null delays."""
    return (legs.groupBy(*by, F.month("FL_DATE").alias("month"),
                         F.dayofweek("FL_DATE").alias("day_of_week"))
                .agg(round2(F.avg("DEP_DELAY")).alias("avg_dep_delay"),
                     F.count("DEP_DELAY").alias("total_flights")))


def daily_late_flights(legs: DataFrame, keys: Sequence[str | F.Column],
                       threshold: float = LATE_THRESHOLD) -> DataFrame:
    """Per key, the mean number of distinct late flights on days with a late leg.

    A leg is late when ``DEP_DELAY > threshold``. Per key and date the distinct
    non-null full flight numbers of late legs are counted; the mean runs over
    the dates with at least one late leg, so days without one are left out.
    Returns the key columns, ``late_days`` and ``avg_daily_late_flights``.
    """
    late = (legs.where(F.col("DEP_DELAY") > threshold)
                .select(*keys, "FL_DATE", full_flight_number().alias("_flight")))
    key_cols = [c for c in late.columns if c not in ("FL_DATE", "_flight")]
    per_day = (late.groupBy(*key_cols, "FL_DATE")
                   .agg(F.countDistinct("_flight").alias("_flights")))
    return (per_day.groupBy(*key_cols)
                   .agg(F.count("*").alias("late_days"),
                        round2(F.avg("_flights")).alias("avg_daily_late_flights")))


def daily_late_flights_approx(legs: DataFrame, keys: Sequence[str | F.Column],
                              threshold: float = LATE_THRESHOLD,
                              relative_sd: float = 0.01) -> DataFrame:
    """Like :func:`daily_late_flights` with a HyperLogLog++ distinct count per day.

    The sketch is mergeable, so the per-day count needs one partial aggregate and
    no exchange of flight numbers; ``late_days`` stays exact. Not rounded.
    """
    late = (legs.where(F.col("DEP_DELAY") > threshold)
                .select(*keys, "FL_DATE", full_flight_number().alias("_flight")))
    key_cols = [c for c in late.columns if c not in ("FL_DATE", "_flight")]
    per_day = (late.groupBy(*key_cols, "FL_DATE")
                   .agg(F.approx_count_distinct("_flight", relative_sd).alias("_flights")))
    return (per_day.groupBy(*key_cols)
                   .agg(F.count("*").alias("late_days"),
                        F.avg("_flights").cast("double").alias("avg_daily_late_flights")))


def airport_stats(legs: DataFrame, airports: DataFrame, by: Sequence[str] = (),
                  days: int = DAYS_PER_YEAR) -> DataFrame:
    """Per departure airport: volume, delay, daily flights, daily late flights,
    total traffic and location.

    ``departure_volume`` counts legs with a full flight number; ``total_traffic``
    adds every active leg arriving at the code (within the same state when
    grouped by state). Codes seen only as a destination are absent.
    """
    departing = legs.where(F.col("ORIGIN").isNotNull())
    dep = (departing.groupBy(*by, F.col("ORIGIN").alias("airport_code"))
                    .agg(F.count(full_flight_number()).alias("departure_volume"),
                         round2(F.avg("DEP_DELAY")).alias("avg_dep_delay")))
    late = (daily_late_flights(departing.withColumnRenamed("ORIGIN", "airport_code"),
                               [*by, "airport_code"])
            .drop("late_days"))
    arr = (legs.where(F.col("DEST").isNotNull())
               .groupBy(*by, F.col("DEST").alias("airport_code"))
               .agg(F.count("*").alias("_arrivals")))
    attrs = served_airports(airports).select(
        F.col("IATA_CODE").alias("airport_code"),
        F.col("NAME").alias("airport_name"),
        F.col("MUNICIPALITY").alias("city"),
        F.col("LATITUDE").alias("latitude"),
        F.col("LONGITUDE").alias("longitude"))
    keys = [*by, "airport_code"]
    out = (dep.join(late, keys, "left")
              .join(arr, keys, "left")
              .join(attrs, "airport_code", "left"))
    return out.select(
        *by, "airport_code", "airport_name", "city", "latitude", "longitude",
        "departure_volume",
        round2(F.col("departure_volume") / F.lit(float(days))).alias("avg_daily_flights"),
        F.coalesce(F.col("avg_daily_late_flights"), F.lit(0.0)).alias("avg_daily_late_flights"),
        (F.col("departure_volume") + F.coalesce(F.col("_arrivals"), F.lit(0))).cast("bigint")
        .alias("total_traffic"),
        "avg_dep_delay")


def airport_monthly(legs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Departures (all active legs) and mean delay per origin and month."""
    return (legs.where(F.col("ORIGIN").isNotNull())
                .groupBy(*by, F.col("ORIGIN").alias("airport_code"),
                         F.month("FL_DATE").alias("month"))
                .agg(F.count("*").alias("departures"),
                     round2(F.avg("DEP_DELAY")).alias("avg_dep_delay")))


def route_delays(legs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per directed route: count of non-null delays and their rounded mean."""
    return (legs.where(F.col("ORIGIN").isNotNull() & F.col("DEST").isNotNull())
                .groupBy(*by, F.col("ORIGIN").alias("origin"), F.col("DEST").alias("dest"))
                .agg(F.count("DEP_DELAY").alias("total_flights"),
                     round2(F.avg("DEP_DELAY")).alias("avg_dep_delay")))


def airport_top_routes(legs: DataFrame, k: int = 10, min_flights: int = 100,
                       by: Sequence[str] = ()) -> DataFrame:
    """Per origin, the ``k`` destinations with the worst rounded mean delay among
    routes with at least ``min_flights`` non-null delays; ties by destination."""
    routes = route_delays(legs, by).where(F.col("total_flights") >= min_flights)
    w = Window.partitionBy(*by, "origin").orderBy(F.col("avg_dep_delay").desc(), F.col("dest"))
    return (routes.withColumn("rank", F.row_number().over(w))
                  .where(F.col("rank") <= k)
                  .select(*by, F.col("origin").alias("airport_code"), "dest", "avg_dep_delay",
                          "total_flights", "rank"))


def route_weights(legs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per route label ``ORIGIN-DEST``: legs carrying a full flight number."""
    return (legs.where(F.col("ORIGIN").isNotNull() & F.col("DEST").isNotNull())
                .groupBy(*by, route_label().alias("route"))
                .agg(F.count(full_flight_number()).alias("route_weight")))


def busiest_routes(legs: DataFrame, by: Sequence[str] = (), limit: int = 150,
                   days: int = DAYS_PER_YEAR) -> DataFrame:
    """The ``limit`` busiest routes (per ``by`` group) with daily averages.

    Ranked by ``route_weight`` descending, ties by route. The late-flight average
    is computed only for the kept routes: late legs are semi-joined to the
    (small) ranking before their distinct counts.
    """
    w = Window.partitionBy(*by).orderBy(F.col("route_weight").desc(), F.col("route"))
    top = (route_weights(legs, by)
           .withColumn("rank", F.row_number().over(w))
           .where(F.col("rank") <= limit))
    routed = (legs.where(F.col("ORIGIN").isNotNull() & F.col("DEST").isNotNull()
                         & (F.col("DEP_DELAY") > LATE_THRESHOLD))
                  .withColumn("route", route_label()))
    routed = routed.join(top.select(*by, "route"), [*by, "route"], "left_semi")
    late = daily_late_flights(routed, [*by, "route"]).drop("late_days")
    return (top.join(late, [*by, "route"], "left")
               .select(*by, "route", "route_weight",
                       F.coalesce(F.col("avg_daily_late_flights"), F.lit(0.0))
                       .alias("avg_daily_late_flights"),
                       round2(F.col("route_weight") / F.lit(float(days))).alias("avg_daily_flights"),
                       F.col("rank").cast("int").alias("rank")))


def route_daily_late_flights(legs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every route with a late leg: late days and mean daily distinct late flights."""
    routed = (legs.where(F.col("ORIGIN").isNotNull() & F.col("DEST").isNotNull())
                  .withColumn("route", route_label()))
    return daily_late_flights(routed, [*by, "route"])


def delay_causes(legs: DataFrame, carriers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per carrier and month, and per month for all carriers: for each delay cause
    the number of legs it hit (value > 0) and the rounded mean of those values.

    One grouping-sets aggregate computes both levels in a single pass; the total
    row is recognised with ``grouping()``, so a NULL carrier never poses as it.
    Legs with a NULL carrier count only in the total.
    """
    named = with_carrier_name(
        legs.select(*by, "OP_CARRIER", "FL_DATE", *[c for _, c, _ in DELAY_CAUSES]),
        carriers, "_carrier")
    named = named.withColumn("month", F.month("FL_DATE"))
    aggs = []
    for prefix, col, _ in DELAY_CAUSES:
        hit = F.col(col) > 0
        aggs.append(F.count(F.when(hit, 1)).alias(f"{prefix}_delay_total_volume"))
        aggs.append(F.coalesce(round2(F.avg(F.when(hit, F.col(col)))), F.lit(0.0))
                    .alias(f"avg_{prefix}_delay_total_delay"))
    grouped = (named.groupingSets([[*by, "_carrier", "month"], [*by, "month"]],
                                  *by, "_carrier", "month")
                    .agg(*aggs, F.grouping("_carrier").alias("_total")))
    grouped = grouped.where((F.col("_total") == 1) | F.col("_carrier").isNotNull())
    carrier = F.when(F.col("_total") == 1, F.lit(ALL_CARRIERS)).otherwise(F.col("_carrier"))
    value_cols = [c for p, _, _ in DELAY_CAUSES
                  for c in (f"{p}_delay_total_volume", f"avg_{p}_delay_total_delay")]
    return grouped.select(*by, carrier.alias("carrier"), "month", *value_cols)


def delay_causes_long(causes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per carrier, month and cause, as the cause chart reads it."""
    rows = F.array(*[
        F.struct(F.lit(label).alias("cause"),
                 F.coalesce(F.col(f"{p}_delay_total_volume"), F.lit(0)).cast("bigint").alias("volume"),
                 F.coalesce(F.col(f"avg_{p}_delay_total_delay"), F.lit(0.0)).alias("delay"))
        for p, _, label in DELAY_CAUSES])
    return (causes.select(*by, "carrier", "month", F.inline(rows)))


def _minute_profile(legs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Legs with a delay and a scheduled time, pre-aggregated per clock minute.

    At most 1,441 rows per group remain, so binning and hourly sums that follow
    are tiny no matter how many legs there are.
    """
    return (legs.where(F.col("DEP_DELAY").isNotNull() & F.col("CRS_DEP_TIME").isNotNull())
                .groupBy(*by, clock_minutes("CRS_DEP_TIME").alias("m"))
                .agg(F.count("*").alias("n"), F.sum("DEP_DELAY").alias("delay_sum")))


def _cyclical_bins(profile: DataFrame, by: Sequence[str], n_bins: int) -> DataFrame:
    angle = time_angle("m")
    series = profile.select(
        *by, "n", "delay_sum",
        F.inline(F.array(F.struct(F.lit("sin").alias("key"), F.sin(angle).alias("s")),
                         F.struct(F.lit("cos").alias("key"), F.cos(angle).alias("s")))))
    w = Window.partitionBy(*by, "key")
    ranged = series.withColumns({"lo": F.min("s").over(w), "hi": F.max("s").over(w)})
    binned = ranged.withColumn("bin", bin_right_closed("s", "lo", "hi", n_bins))
    return (binned.groupBy(*by, "key", "bin")
                  .agg(round4(F.sum(F.col("s") * F.col("n")) / F.sum("n")).alias("x"),
                       round2(F.sum("delay_sum") / F.sum("n")).alias("avg_dep_delay"),
                       F.sum("n").cast("bigint").alias("count")))


def departure_time_bins(legs: DataFrame, by: Sequence[str] = (), n_bins: int = 50) -> DataFrame:
    """Mean delay in ``n_bins`` equal-width, right-closed bins of the sine and of
    the cosine of scheduled departure time, over each series' observed range."""
    return _cyclical_bins(_minute_profile(legs, by), by, n_bins)


def _hourly(profile: DataFrame, by: Sequence[str]) -> DataFrame:
    hour = F.least(F.greatest(F.floor(F.col("m") / 60), F.lit(0)), F.lit(23)).cast("int")
    return (profile.groupBy(*by, hour.alias("x"))
                   .agg(round2(F.sum("delay_sum") / F.sum("n")).alias("avg_dep_delay"),
                        F.sum("n").cast("bigint").alias("count")))


def hourly_delays(legs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean delay and count per scheduled departure hour; 24:00 falls in hour 23."""
    return _hourly(_minute_profile(legs, by), by)


def departure_time_view(legs: DataFrame, by: Sequence[str] = (), n_bins: int = 50) -> DataFrame:
    """Sine bins, cosine bins and hours in one long view keyed by ``(key, bin)``.

    The hour rows use the hour as both ``bin`` and ``x``. All three series come
    from one per-minute pre-aggregate.
    """
    profile = _minute_profile(legs, by)
    bins = _cyclical_bins(profile, by, n_bins)
    hours = _hourly(profile, by).select(
        *by, F.lit("hour").alias("key"), F.col("x").alias("bin"),
        F.col("x").cast("double").alias("x"), "avg_dep_delay", "count")
    return bins.unionByName(hours)


def airport_disruption_days(legs: DataFrame, days: int = 28, threshold: float = LATE_THRESHOLD) -> DataFrame:
    """Cancelled and late departures of each airport and day beside its usual level.

    ``expected`` applies the disrupted share of the airport's legs on the ``days``
    days before to the day's legs; NULL when it had none. The window runs over one
    row per airport and day, never over legs.
    """
    cancelled = F.col("CANCELLED").eqNullSafe(F.lit(1.0))
    daily = (legs.where(F.col("ORIGIN").isNotNull())
                 .groupBy(F.col("ORIGIN").alias("airport_code"), F.col("FL_DATE").alias("fl_date"))
                 .agg(F.count("*").alias("legs"), F.count(F.when(cancelled, 1)).alias("cancelled"),
                      F.count(F.when(cancelled | (F.col("DEP_DELAY") > threshold), 1)).alias("disrupted")))
    before = Window.partitionBy("airport_code").orderBy(F.unix_date("fl_date")).rangeBetween(-days, -1)
    return daily.withColumn("expected", F.col("legs") * F.sum("disrupted").over(before) / F.sum("legs").over(before))

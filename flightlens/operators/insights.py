"""Derived dashboard insights: rankings, airport classes, route lookups and the
keyed shapes the dashboard loads.

These operators work on the (small) outputs of :mod:`flightlens.operators.views`:
per-airport and per-route aggregates whose size is bounded by the number of
airports and routes, not by the number of flights.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.operators.legs import (
    ALL_CARRIERS,
    airport_states,
    with_carrier_name,
    with_origin_state,
)
from flightlens.operators.ranking import value_at
from flightlens.operators.views import DELAY_CAUSES

# Airport classes, from the most to the least prominent.
MAJOR_INTERNATIONAL_HUB = "major international hub"
MAJOR_DOMESTIC_HUB = "major domestic hub"
INTERNATIONAL_AIRPORT = "international airport"
REGIONAL_AIRPORT = "regional airport"
UNKNOWN_AIRPORT = "airport"


def temporal_deviation(temporal: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distance of each month-weekday cell from the unweighted mean of cells.

    ``max_abs_deviation`` is the largest distance of the extreme cells; a cell is
    highlighted when its distance exceeds half of it. The window spans the
    cells of one group (at most 84 rows), never flight rows.
    """
    w = Window.partitionBy(*by)
    mean = F.avg("avg_dep_delay").over(w)
    lo, hi = F.min("avg_dep_delay").over(w), F.max("avg_dep_delay").over(w)
    out = temporal.withColumns({"mean_delay": mean, "_lo": lo, "_hi": hi})
    out = out.withColumns({
        "deviation": F.col("avg_dep_delay") - F.col("mean_delay"),
        "max_abs_deviation": F.greatest(F.abs(F.col("_lo") - F.col("mean_delay")),
                                        F.abs(F.col("_hi") - F.col("mean_delay"))),
    })
    highlighted = F.coalesce(F.abs(F.col("deviation")) > F.col("max_abs_deviation") / 2,
                             F.lit(False))
    return out.select(*by, "month", "day_of_week", "avg_dep_delay", "mean_delay", "deviation",
                      "max_abs_deviation", highlighted.alias("highlighted"))


def classify_airports(stats: DataFrame, quantile: float = 0.75) -> DataFrame:
    """Hub and international classes of departure airports.

    Hub: traffic at least the value at 0-based index floor(q*n) of the ascending
    traffic list. International: the lower-cased name contains "international".
    """
    ranked = stats.withColumn("threshold", F.lit(value_at(stats, "total_traffic", quantile)).cast("bigint"))
    is_hub = F.col("total_traffic") >= F.col("threshold")
    is_intl = F.coalesce(F.lower(F.col("airport_name")).contains("international"), F.lit(False))
    cls = (F.when(is_hub & is_intl, MAJOR_INTERNATIONAL_HUB)
            .when(is_hub, MAJOR_DOMESTIC_HUB)
            .when(is_intl, INTERNATIONAL_AIRPORT)
            .otherwise(REGIONAL_AIRPORT))
    return ranked.select("airport_code", "total_traffic", "threshold",
                         is_hub.alias("is_hub"), is_intl.alias("is_international"),
                         cls.alias("airport_class"))


def airport_leaderboards(stats: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` airports by traffic, by mean delay and by daily late flights.

    Each board sorts descending with NULL last and ties by code.
    """
    boards = stats.select(
        "airport_code",
        F.inline(F.array(
            F.struct(F.lit("traffic").alias("board"),
                     F.col("total_traffic").cast("double").alias("value")),
            F.struct(F.lit("delay").alias("board"),
                     F.col("avg_dep_delay").cast("double").alias("value")),
            F.struct(F.lit("late").alias("board"),
                     F.coalesce(F.col("avg_daily_late_flights"), F.lit(0.0)).alias("value")))))
    w = Window.partitionBy("board").orderBy(F.col("value").desc_nulls_last(), F.col("airport_code"))
    return (boards.withColumn("rank", F.row_number().over(w))
                  .where(F.col("rank") <= k)
                  .select("board", "rank", "airport_code", "value"))


def leaderboard_ranges(boards: DataFrame, stats: DataFrame) -> DataFrame:
    """Ranges quoted beside the leaderboards: delay and traffic of the most
    delayed airports and daily late flights of the top late board."""
    joined = (boards.where(F.col("board").isin("delay", "late"))
                    .join(stats.select("airport_code", "avg_dep_delay", "total_traffic",
                                       "avg_daily_late_flights"), "airport_code", "left"))
    is_delay = F.col("board") == "delay"
    is_late = F.col("board") == "late"
    late_value = F.coalesce(F.col("avg_daily_late_flights"), F.lit(0.0))
    return joined.agg(
        F.min(F.when(is_delay, F.col("avg_dep_delay"))).alias("min_delay"),
        F.max(F.when(is_delay, F.col("avg_dep_delay"))).alias("max_delay"),
        F.min(F.when(is_delay, F.col("total_traffic"))).alias("min_traffic"),
        F.max(F.when(is_delay, F.col("total_traffic"))).alias("max_traffic"),
        F.min(F.when(is_late, late_value)).alias("min_daily_late"),
        F.max(F.when(is_late, late_value)).alias("max_daily_late"),
    )


def split_route(routes: DataFrame) -> DataFrame:
    """Add ``origin`` and ``dest`` by splitting ``route`` at the first '-'."""
    parts = F.split(F.col("route"), "-", 2)
    return routes.withColumns({"origin": F.element_at(parts, 1),
                               "dest": F.element_at(parts, 2)})


def route_endpoints(busiest: DataFrame, stats: DataFrame) -> DataFrame:
    """Busiest routes with coordinates of both ends; routes that cannot be drawn
    (an end without statistics or without coordinates) are dropped."""
    coords = stats.select("airport_code", "latitude", "longitude")
    o = coords.select(F.col("airport_code").alias("origin"),
                      F.col("latitude").alias("origin_latitude"),
                      F.col("longitude").alias("origin_longitude"))
    d = coords.select(F.col("airport_code").alias("dest"),
                      F.col("latitude").alias("dest_latitude"),
                      F.col("longitude").alias("dest_longitude"))
    out = (split_route(busiest.select("route", "rank", "route_weight"))
           .join(o, "origin", "inner").join(d, "dest", "inner"))
    drawable = (F.col("origin_latitude").isNotNull() & F.col("origin_longitude").isNotNull()
                & F.col("dest_latitude").isNotNull() & F.col("dest_longitude").isNotNull())
    return out.where(drawable).select(
        "route", "rank", "route_weight", "origin", "dest", "origin_latitude",
        "origin_longitude", "dest_latitude", "dest_longitude")


def top_route_pattern(endpoints: DataFrame, classes: DataFrame, k: int = 5,
                      min_routes: int = 4) -> DataFrame:
    """Describe the ``k`` busiest drawable routes in one row.

    Each end is classed by :func:`classify_airports` (``airport`` when unknown).
    The verdict is ``hub_to_hub`` when at least ``min_routes`` routes join two
    major hubs, else ``international`` when at least ``min_routes`` touch an
    international class, else ``mixed``.
    """
    top = endpoints.orderBy("rank").limit(k)
    cls = classes.select("airport_code", "airport_class")
    oc = cls.select(F.col("airport_code").alias("origin"), F.col("airport_class").alias("_oc"))
    dc = cls.select(F.col("airport_code").alias("dest"), F.col("airport_class").alias("_dc"))
    top = top.join(oc, "origin", "left").join(dc, "dest", "left")
    o_cls = F.coalesce(F.col("_oc"), F.lit(UNKNOWN_AIRPORT))
    d_cls = F.coalesce(F.col("_dc"), F.lit(UNKNOWN_AIRPORT))
    hub = o_cls.contains("major") & d_cls.contains("major")
    intl = o_cls.contains("international") | d_cls.contains("international")
    summary = top.agg(
        F.count("*").cast("int").alias("routes"),
        F.min("route_weight").alias("min_weight"),
        F.max("route_weight").alias("max_weight"),
        F.count(F.when(hub, 1)).cast("int").alias("hub_routes"),
        F.count(F.when(intl, 1)).cast("int").alias("international_routes"))
    pattern = (F.when(F.col("hub_routes") >= min_routes, "hub_to_hub")
                .when(F.col("international_routes") >= min_routes, "international")
                .otherwise("mixed"))
    return summary.withColumn("pattern", pattern)


def slice_view(view: DataFrame, **keys) -> DataFrame:
    """Equality lookup of a view, e.g. ``slice_view(v, state="TX")`` or
    ``slice_view(v, carrier="Alpha Air", month=7)``.

    Values compare exactly; an unknown value gives no rows. On a view stored
    partitioned by a key column the filter prunes the other partitions.
    """
    out = view
    for name, value in keys.items():
        if name not in view.columns:
            raise ValueError(f"view has no column {name!r}")
        out = out.where(F.col(name) == F.lit(value))
    return out


def routes_touching(busiest: DataFrame, airport: str, n: int = 150) -> DataFrame:
    """Among the first ``n`` busiest routes, flag those starting or ending at ``airport``."""
    routes = split_route(busiest.where(F.col("rank") <= n))
    touches = (F.col("origin") == F.lit(airport)) | (F.col("dest") == F.lit(airport))
    return routes.select("route", "rank", F.coalesce(touches, F.lit(False)).alias("touches"))


def busiest_origin(legs: DataFrame) -> DataFrame:
    """One row ``airport_code``: the non-null origin with the most legs, ties to
    the smallest code."""
    counts = (legs.where(F.col("ORIGIN").isNotNull())
                  .groupBy(F.col("ORIGIN").alias("airport_code")).agg(F.count("*").alias("_n")))
    return (counts.orderBy(F.col("_n").desc(), F.col("airport_code")).limit(1)
                  .select("airport_code"))


def route_search(route_stats: DataFrame, origin: str | None = None, dest: str | None = None,
                 sort: str | None = None) -> DataFrame:
    """Route lookup with optional exact origin and destination filters.

    ``sort`` is ``"flights"`` (busiest first), ``"delay"`` (most delayed first)
    or ``None``; it only orders the rows.
    """
    out = route_stats
    if origin is not None:
        out = out.where(F.col("origin") == F.lit(origin))
    if dest is not None:
        out = out.where(F.col("dest") == F.lit(dest))
    if sort == "flights":
        out = out.orderBy(F.col("total_flights").desc(), "origin", "dest")
    elif sort == "delay":
        out = out.orderBy(F.col("avg_dep_delay").desc_nulls_last(), "origin", "dest")
    elif sort is not None:
        raise ValueError(f"unknown sort {sort!r}; use 'flights', 'delay' or None")
    return out.select("origin", "dest", "total_flights", "avg_dep_delay")


def dimension_values(legs: DataFrame, airports: DataFrame, carriers: DataFrame) -> DataFrame:
    """Selectable values of the state, month and carrier filters, in display order.

    One aggregate reduces the legs to distinct (origin, month, carrier) triples;
    the three value lists are read from that small table.
    """
    combos = (legs.groupBy("ORIGIN", F.month("FL_DATE").alias("month"), "OP_CARRIER")
                  .agg(F.count("*").alias("_n")))
    states = (combos.join(airport_states(airports),
                          combos["ORIGIN"] == F.col("_state_code"), "inner")
                    .select(F.lit("state").alias("dimension"), F.col("state").alias("value"),
                            F.lit(0).alias("_order"), F.lit(0).alias("_num")))
    months = combos.where(F.col("month").isNotNull()).select(
        F.lit("month").alias("dimension"), F.col("month").cast("string").alias("value"),
        F.lit(0).alias("_order"), F.col("month").alias("_num"))
    named = with_carrier_name(combos.where(F.col("OP_CARRIER").isNotNull()), carriers, "_label")
    labels = named.select(F.lit("carrier").alias("dimension"), F.col("_label").alias("value"),
                          F.lit(1).alias("_order"), F.lit(0).alias("_num"))
    total = (combos.limit(1).select(F.lit("carrier").alias("dimension"),
                                    F.lit(ALL_CARRIERS).alias("value"),
                                    F.lit(0).alias("_order"), F.lit(0).alias("_num")))
    values = states.unionByName(months).unionByName(labels).unionByName(total).distinct()
    w = Window.partitionBy("dimension").orderBy("_order", "_num", "value")
    return values.select("dimension", (F.row_number().over(w) - 1).cast("int").alias("position"),
                         "value")


def nest_by_key(view: DataFrame, key: str, fields: Sequence[str], order: Sequence[str],
                out: str) -> DataFrame:
    """Pack a view into one ordered list of records per key.

    Each list holds the records of one airport (12 months or 10 routes), so
    the per-key collection stays small however large the flight table grows.
    """
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_v_{c}") for c in fields])
    grouped = view.groupBy(key).agg(F.sort_array(F.collect_list(packed)).alias("_items"))
    records = F.transform("_items", lambda r: F.struct(*[r[f"_v_{c}"].alias(c) for c in fields]))
    return grouped.select(key, records.alias(out))


def airport_views_nested(monthly: DataFrame, top_routes: DataFrame) -> DataFrame:
    """One record per airport with its monthly list and its top-route list;
    an airport absent from a view has NULL for that list."""
    m = nest_by_key(monthly, "airport_code", ["month", "departures", "avg_dep_delay"],
                    ["month"], "monthly")
    r = nest_by_key(top_routes, "airport_code", ["dest", "avg_dep_delay", "total_flights"],
                    ["rank"], "top_routes")
    return m.join(r, "airport_code", "full").select("airport_code", "monthly", "top_routes")


def state_index(legs: DataFrame, airports: DataFrame) -> DataFrame:
    """Origin states of the legs with their 0-based position in ascending order.

    A state has two characters, so the ranking window spans 1,296 rows at most.
    """
    states = with_origin_state(legs.select("ORIGIN").distinct(), airports).select("state").distinct()
    return states.select((F.row_number().over(Window.orderBy("state")) - 1).alias("position"), "state")


def delay_causes_lookup(causes: DataFrame, carrier: str, month: int) -> DataFrame:
    """The five causes of one carrier and month from the long cause view; zeros where there are none."""
    every = causes.sparkSession.createDataFrame([(label,) for _, _, label in DELAY_CAUSES], "cause string")
    found = slice_view(causes, carrier=carrier, month=month).select("cause", "volume", "delay")
    return every.join(found, "cause", "left").select(
        F.lit(carrier).alias("carrier"), F.lit(month).cast("int").alias("month"), "cause",
        F.coalesce("volume", F.lit(0)).alias("volume"), F.coalesce("delay", F.lit(0.0)).alias("delay"))

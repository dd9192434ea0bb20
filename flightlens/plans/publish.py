"""Publishing of the dashboard views as compact JSON files.

:func:`publish_views` materializes every national view and, per origin state,
the six state views, plus an index of the state codes, under one output
folder::

    <out>/<view>/                      national views, one JSON Lines file each
    <out>/states/<view>/state=XX/      state views, one folder per state
    <out>/states/index/                the state codes, ascending

The active legs are de-duplicated once and staged in the shared work folder;
every view reads them from there. NaN and infinities are written as null at
any depth and null fields are kept. Each view folder is overwritten, so a
rerun replaces the earlier files. The returned manifest counts the records
actually written, read back from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.operators import views
from flightlens.operators.legs import with_origin_state
from flightlens.plans.tables import FlightTables
from flightlens.session import fresh_dir, stage_table
from flightlens.sources.files import json_safe, write_view_json

STATE = ("state",)
STATE_VIEWS = ("state_carrier_delays", "state_temporal_delays", "state_airport_stats",
               "state_busiest_routes", "state_delay_causes", "state_departure_time_bins")


def national_views(legs: DataFrame, airports: DataFrame, carriers: DataFrame) -> dict[str, DataFrame]:
    """The nine national views over active legs, by query name."""
    return {
        "carrier_delays": views.carrier_delays(legs, carriers),
        "temporal_delays": views.temporal_delays(legs),
        "airport_stats": views.airport_stats(legs, airports),
        "airport_monthly": views.airport_monthly(legs),
        "airport_top_routes": views.airport_top_routes(legs),
        "busiest_routes": views.busiest_routes(legs),
        "delay_causes": views.delay_causes(legs, carriers),
        "departure_time_bins": views.departure_time_bins(legs),
        "hourly_delays": views.hourly_delays(legs),
    }


def state_views(state_legs: DataFrame, airports: DataFrame,
                carriers: DataFrame) -> dict[str, DataFrame]:
    """The six per-origin-state views over active legs carrying ``state``."""
    return {
        "state_carrier_delays": views.carrier_delays(state_legs, carriers, by=STATE),
        "state_temporal_delays": views.temporal_delays(state_legs, by=STATE),
        "state_airport_stats": views.airport_stats(state_legs, airports, by=STATE),
        "state_busiest_routes": views.busiest_routes(state_legs, by=STATE, limit=50),
        "state_delay_causes": views.delay_causes(state_legs, carriers, by=STATE),
        "state_departure_time_bins": views.departure_time_view(state_legs, by=STATE),
    }


def write_state_view_json(view: DataFrame, path: str) -> None:
    """Write a state view as JSON Lines, one folder per state.

    The rebalance groups each state's rows into few files; adaptive execution
    splits a state too large for one task.
    """
    (json_safe(view).hint("rebalance", "state").write.mode("overwrite")
        .option("ignoreNullFields", "false").option("encoding", "UTF-8")
        .partitionBy("state").json(path))


def publish_views(spark: SparkSession, folder: str, out: str,
                  skip_states: bool = False) -> DataFrame:
    """Write all dashboard views under ``out``; return ``(view, state, rows)``.

    Any failing view, national or per state, fails the job. With ``skip_states``
    the state views are left empty, whatever an earlier run wrote.
    """
    t = FlightTables(spark, folder)
    airports, carriers = t.airports(), t.carriers()
    legs = t.active(stage=True)
    written: list[tuple[str, str, bool]] = []
    for name, view in national_views(legs, airports, carriers).items():
        path = f"{out}/{name}"
        # One file per view; repartition (not coalesce) keeps the work that
        # computes the view parallel and moves only its small result.
        write_view_json(view.repartition(1), path)
        written.append((name, path, False))
    if skip_states:
        # State files of an earlier run would no longer match the national views.
        none = spark.createDataFrame([], "state string")
        for name in (*STATE_VIEWS, "index"):
            none.write.mode("overwrite").json(f"{out}/states/{name}")
    else:
        state_legs = stage_table(with_origin_state(legs, airports), "state-legs")
        for name, view in state_views(state_legs, airports, carriers).items():
            path = f"{out}/states/{name}"
            write_state_view_json(view, path)
            written.append((name, path, True))
        index = state_legs.select("state").distinct().orderBy("state")
        write_view_json(index.repartition(1).sortWithinPartitions("state"),
                        f"{out}/states/index")
    return _manifest(spark, written)


def _manifest(spark: SparkSession, written: list[tuple[str, str, bool]]) -> DataFrame:
    """Records per written view (and per state), counted from the JSON lines."""
    parts = []
    for name, path, by_state in written:
        lines = spark.read.text(path)
        if by_state:
            # The folder name keeps the code as written; a discovered partition
            # column would turn a digit-only code into a number.
            state = F.regexp_extract(F.col("_metadata.file_path"), "/state=([^/]+)/", 1)
            counts = lines.groupBy(state.alias("state")).agg(F.count("*").alias("rows"))
        else:
            counts = lines.agg(F.count("*").alias("rows")).select(
                F.lit(None).cast("string").alias("state"), "rows")
        parts.append(counts.select(F.lit(name).alias("view"), "state",
                                   F.col("rows").cast("bigint").alias("rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dashboard_publish(spark: SparkSession, folder: str, skip_states: bool = False) -> DataFrame:
    """Publish every view of one data folder to a fresh output folder."""
    return publish_views(spark, folder, fresh_dir(spark, "dashboard"), skip_states)

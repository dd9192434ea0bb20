"""All delivered versions of the flight legs, each with the time in which it was valid."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.sources.tables import FLIGHT_NAMES

COMPARED = [n for n in FLIGHT_NAMES if n not in ("LEG_ID", "LOADED_AT")]
HISTORY_COLUMNS = [*FLIGHT_NAMES, "version", "valid_to", "is_current", "changed_columns"]


def version_history(flights: DataFrame) -> DataFrame:
    """One row per ``LEG_ID`` and ``LOADED_AT`` with its number, validity and changes.

    A version is valid from its ``LOADED_AT`` until that of the leg's next one.
    ``changed_columns`` names what differs from the leg's previous version, in
    table order. Second deliveries are copies; they collapse before the shuffle.
    """
    versions = flights.dropDuplicates(["LEG_ID", "LOADED_AT"])
    leg = Window.partitionBy("LEG_ID").orderBy("LOADED_AT")
    out = versions.withColumns({
        "version": F.row_number().over(leg),
        "valid_to": F.lead("LOADED_AT").over(leg),
        "_previous": F.lag(F.struct(*COMPARED)).over(leg)})
    differs = [F.when(~F.col(n).eqNullSafe(F.col(f"_previous.{n}")), F.lit(n)) for n in COMPARED]
    changed = F.when(F.col("version") == 1, F.array().cast("array<string>")).otherwise(
        F.array_compact(F.array(*differs)))
    return out.withColumns({"is_current": F.col("valid_to").isNull(),
                            "changed_columns": changed}).select(*HISTORY_COLUMNS)


def as_of(history: DataFrame, time: datetime.datetime | str) -> DataFrame:
    """The versions that were valid at ``time``: the flights as they stood then, at most one per leg."""
    moment = F.lit(time).cast("timestamp")
    return history.where((F.col("LOADED_AT") <= moment)
                         & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))


def write_history(flights: DataFrame, path: str) -> None:
    """Store the history ordered by delivery time, so that a read as of a time skips later files."""
    (version_history(flights).repartitionByRange("LOADED_AT").sortWithinPartitions("LOADED_AT")
        .write.mode("overwrite").parquet(path))

"""Access to the input tables of one data folder.

A data folder holds ``flights.parquet``, ``airports.parquet``,
``carriers.parquet`` and ``flight_requests.parquet``. Job functions in
:mod:`flightlens.plans` take a session and such a folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flightlens.operators.legs import active_legs, current_legs, with_origin_state
from flightlens.session import stage_table, table_path
from flightlens.sources.tables import (
    CAUSE_COLUMNS,
    read_airports,
    read_carriers,
    read_flights,
    read_requests,
)

# Columns every delay view may read from an active leg.
VIEW_COLUMNS = ["FL_DATE", "OP_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN", "DEST",
                "CRS_DEP_TIME", "DEP_DELAY", *CAUSE_COLUMNS]


class FlightTables:
    """Readers bound to one folder of input tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def flights(self) -> DataFrame:
        return read_flights(self.spark, table_path(self.folder, "flights"))

    def airports(self) -> DataFrame:
        return read_airports(self.spark, table_path(self.folder, "airports"))

    def carriers(self) -> DataFrame:
        return read_carriers(self.spark, table_path(self.folder, "carriers"))

    def requests(self) -> DataFrame:
        return read_requests(self.spark, table_path(self.folder, "flight_requests"))

    def current(self) -> DataFrame:
        """Latest version of every leg, NaN as NULL."""
        return current_legs(self.flights())

    def active(self, by: Sequence[str] = (), stage: bool = False,
               columns: Sequence[str] = VIEW_COLUMNS) -> DataFrame:
        """Active legs narrowed to the view columns, with ``state`` when grouped by it.

        ``stage=True`` writes them once to the shared work folder, for jobs whose
        plan reads them in several branches.
        """
        legs = active_legs(self.flights()).select(*columns)
        if "state" in by:
            legs = with_origin_state(legs, self.airports())
        if stage:
            legs = stage_table(legs, "active-legs")
        return legs


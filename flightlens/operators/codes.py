"""Repair of airport codes that were written badly, and separation of legs whose airports stay unknown."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.operators.legs import served_airports
from flightlens.operators.requests import clean_code
from flightlens.sources.tables import FLIGHT_NAMES

ENDS = {"ORIGIN": "origin", "DEST": "dest"}


def _fault(column: str, end: str) -> Column:
    absent = F.coalesce(clean_code(column), F.lit("")) == ""
    return (F.when(F.col(f"{end}_code").isNotNull(), F.lit(None))
             .when(absent, f"{end} is missing").otherwise(f"{end} is unknown"))


def with_clean_codes(legs: DataFrame, airports: DataFrame) -> DataFrame:
    """Add ``origin_code`` and ``dest_code``, whether both are known, and why not.

    Codes lose white space at their ends and become upper case; a code is known
    when an airport that is not closed has it.
    """
    known = served_airports(airports).select("IATA_CODE").distinct()
    out = legs
    for column, end in ENDS.items():
        codes = known.select(F.col("IATA_CODE").alias(f"{end}_code"))
        out = out.join(codes, clean_code(column) == F.col(f"{end}_code"), "left")
    reason = F.concat_ws("; ", *[_fault(column, end) for column, end in ENDS.items()])
    return out.withColumns({"reason": F.nullif(reason, F.lit("")),
                            "accepted": F.col("origin_code").isNotNull() & F.col("dest_code").isNotNull()})


def accepted_legs(decided: DataFrame) -> DataFrame:
    """Legs with two known airports, their codes repaired."""
    repaired = {column: F.col(f"{end}_code") for column, end in ENDS.items()}
    return decided.where("accepted").select(*[repaired.get(n, F.col(n)).alias(n) for n in FLIGHT_NAMES])


def rejected_legs(decided: DataFrame) -> DataFrame:
    """The other legs as delivered, with the reason."""
    return decided.where("not accepted").select(*FLIGHT_NAMES, "reason")

"""Current and active flight legs, and the dimension joins every view shares.

* current legs: per ``LEG_ID`` the version with the latest ``LOADED_AT``;
  versions equal in both are identical copies, so the pick is unique.
* active legs: current legs whose ``CANCELLED`` flag is not 1 (a NULL flag
  stays). They are the input of every delay view.

Dimension tables (airports, carriers) are small and fixed; joins to them are
left to the planner, which broadcasts them by their measured size and falls
back to a shuffle join when a dimension is larger than the broadcast limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.functions.columns import (
    clock_minutes,
    full_flight_number,
    origin_state,
    route_label,
)

# Label of the carrier-free total row in the delay-cause view.
ALL_CARRIERS = "All Carriers"


def current_legs(df: DataFrame, key: str = "LEG_ID", version: str = "LOADED_AT") -> DataFrame:
    """Keep the latest version of every leg.

    Planned as a ``row_number`` over ``LEG_ID`` with a rank filter, which Spark
    turns into a partial group limit before the shuffle: repeated deliveries of
    one leg collapse inside each map task, so even a leg delivered a very large
    number of times sends one row per task. Columns not used downstream are
    pruned below the window.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return (df.withColumn("_version_rank", F.row_number().over(w))
              .where(F.col("_version_rank") == 1)
              .drop("_version_rank"))


def is_active() -> F.Column:
    """Not cancelled: ``CANCELLED`` is not 1; a NULL flag counts as active."""
    return ~F.col("CANCELLED").eqNullSafe(F.lit(1.0))


def active_legs(flights: DataFrame) -> DataFrame:
    """Current, non-cancelled legs (diverted legs stay)."""
    return current_legs(flights).where(is_active())


def with_day_of_week(df: DataFrame) -> DataFrame:
    """``FL_DATE_MONTH`` and ``day_of_week`` (Sunday 1 .. Saturday 7)."""
    return df.withColumns({
        "FL_DATE_MONTH": F.month("FL_DATE"),
        "day_of_week": F.dayofweek("FL_DATE"),
    })


def carrier_labels(carriers: DataFrame) -> DataFrame:
    """Carrier dimension as ``(CODE, carrier_name)``."""
    return carriers.select("CODE", F.col("NAME").alias("carrier_name"))


def with_carrier_name(df: DataFrame, carriers: DataFrame, out: str = "carrier_name") -> DataFrame:
    """Add the carrier's name; a code missing from the dimension stands for itself.

    Codes are matched exactly as stored.
    """
    names = carrier_labels(carriers).withColumnRenamed("carrier_name", "_carrier_name")
    joined = df.join(names, df["OP_CARRIER"] == names["CODE"], "left")
    return (joined.withColumn(out, F.coalesce(F.col("_carrier_name"), F.col("OP_CARRIER")))
                  .drop("CODE", "_carrier_name"))


def served_airports(airports: DataFrame) -> DataFrame:
    """Airport rows that can serve flights: an IATA code and a type other than closed.

    Closed sites may reuse a served airport's code; among the others a code
    appears at most once, so this is a proper dimension keyed by ``IATA_CODE``.
    """
    return airports.where(F.col("IATA_CODE").isNotNull()
                          & ~F.col("TYPE").eqNullSafe(F.lit("closed")))


def origin_attributes(airports: DataFrame) -> DataFrame:
    """Served-airport attributes keyed by code, named for the origin side."""
    return served_airports(airports).select(
        F.col("IATA_CODE").alias("_origin_code"),
        F.col("NAME").alias("ORIGIN_NAME"),
        F.col("MUNICIPALITY").alias("ORIGIN_MUNICIPALITY"),
        F.col("LATITUDE").alias("ORIGIN_LATITUDE"),
        F.col("LONGITUDE").alias("ORIGIN_LONGITUDE"),
        F.col("ISO_REGION").alias("ORIGIN_ISO_REGION"),
    )


def with_origin_attributes(df: DataFrame, airports: DataFrame) -> DataFrame:
    """Left-join origin name, town, coordinates and region; NULL when unmatched."""
    attrs = origin_attributes(airports)
    return (df.join(attrs, df["ORIGIN"] == attrs["_origin_code"], "left")
              .drop("_origin_code"))


def airport_states(airports: DataFrame) -> DataFrame:
    """``(code, state)`` for served airports whose region names a US state."""
    return (served_airports(airports)
            .select(F.col("IATA_CODE").alias("_state_code"),
                    origin_state(F.col("ISO_REGION")).alias("state"))
            .where(F.col("state").isNotNull()))


def with_origin_state(df: DataFrame, airports: DataFrame, keep_unmatched: bool = False) -> DataFrame:
    """Add the origin's US state.

    By default legs without a state are dropped (an inner join), which is what
    the per-state views need: each state sees only the legs departing from it.
    """
    states = airport_states(airports)
    how = "left" if keep_unmatched else "inner"
    return df.join(states, df["ORIGIN"] == states["_state_code"], how).drop("_state_code")


def enrich_flights(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Current legs with origin attributes, route, full flight number and state.

    Cancelled legs stay. ``state`` is the first ``US-XX`` match in the origin's
    ISO region.
    """
    legs = with_origin_attributes(current_legs(flights), airports)
    return legs.withColumns({
        "ROUTE": route_label(),
        "FULL_FL_NUM": full_flight_number(),
        "FL_DATE_MONTH": F.month("FL_DATE"),
        "CRS_DEP_TIME_MINUTES": clock_minutes("CRS_DEP_TIME"),
    }).withColumn("state", origin_state(F.col("ORIGIN_ISO_REGION")))


def view_input(flights: DataFrame, airports: DataFrame | None = None,
               by: Sequence[str] = ()) -> DataFrame:
    """Active legs prepared for a view, with ``state`` added when grouped by it."""
    legs = active_legs(flights)
    if "state" in by:
        if airports is None:
            raise ValueError("per-state views need the airports table")
        legs = with_origin_state(legs, airports)
    return legs

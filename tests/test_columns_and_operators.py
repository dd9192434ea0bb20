"""Column rules and small operators on rows built here, odd values included."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from flightlens.functions import (
    bin_right_closed,
    clock_minutes,
    full_flight_number,
    origin_state,
    round2,
    route_label,
)
from flightlens.operators import features


def test_clock_minutes(spark):
    df = spark.createDataFrame([(2055.0,), (2400.0,), (0.0,), (5.0,), (None,)], "v double")
    got = [r[0] for r in df.select(clock_minutes("v")).collect()]
    assert got == [1255, 1440, 0, 5, None]


def test_half_even_rounding_and_no_negative_zero(spark):
    # Values exactly representable in binary, so the halves are true halves.
    df = spark.createDataFrame([(0.125,), (0.375,), (-0.125,), (-0.001,), (None,)], "v double")
    got = [r[0] for r in df.select(round2("v")).collect()]
    assert got == [0.12, 0.38, -0.12, 0.0, None]
    assert math.copysign(1.0, got[3]) == 1.0


def test_state_pattern_codes_and_routes(spark):
    rows = [("US-TX", "AA", 12, "JFK", "LAX"), ("us-tx", "AA", None, None, "LAX"),
            ("PR-U-A", "B6", 7, "SJU", None), (None, "ZZ", 0, " x ", "y")]
    df = spark.createDataFrame(rows, "r string, c string, n int, o string, d string")
    got = df.select(origin_state("r"), full_flight_number("c", "n"), route_label("o", "d")).collect()
    assert [tuple(r) for r in got] == [("TX", "AA12", "JFK-LAX"), (None, None, None),
                                      (None, "B67", None), (None, "ZZ0", " x -y")]


def test_right_closed_bins(spark):
    rows = [(0.0,), (1.0,), (2.0,), (2.5,), (10.0,)]
    df = spark.createDataFrame(rows, "v double").withColumns({"lo": F.lit(0.0), "hi": F.lit(10.0)})
    got = [r[0] for r in df.select(bin_right_closed("v", "lo", "hi", 5)).collect()]
    # Edges 2, 4, 6, 8: a value on an edge falls in the lower bin; lo in bin 1.
    assert got == [1, 1, 1, 2, 5]
    flat = spark.createDataFrame([(3.0,)], "v double")
    assert flat.select(bin_right_closed("v", F.lit(3.0), F.lit(3.0), 50)).first()[0] == 1


def test_cyclical_time(spark):
    df = spark.createDataFrame([(360,), (0,), (None,)], "CRS_DEP_TIME_MINUTES int")
    rows = features.with_cyclical_time(df).collect()
    assert rows[0]["dep_time_sin"] == pytest.approx(1.0)
    assert rows[0]["dep_time_cos"] == pytest.approx(0.0, abs=1e-12)
    assert (rows[1]["dep_time_sin"], rows[1]["dep_time_cos"]) == (0.0, 1.0)
    assert rows[2]["dep_time_sin"] is None


def test_route_weight_and_degrees_join_by_route(spark):
    legs = spark.createDataFrame([(1, "A", "B"), (2, "A", "C"), (3, "B", "A"), (4, "A", None)],
                                 "LEG_ID int, ORIGIN string, DEST string")
    edges = spark.createDataFrame([("A", "B", 5), ("A", "C", 1), ("B", "A", 2)],
                                  "ORIGIN string, DEST string, WEIGHT bigint")
    out = features.with_airport_degrees(features.with_route_weight(legs, edges), edges)
    got = sorted((r["LEG_ID"], r["WEIGHT"], r["ORIGIN_DEGREES"], r["DEST_DEGREES"])
                 for r in out.collect())
    assert got == [(1, 5, 2, 1), (2, 1, 2, 1), (3, 2, 1, 1)]


def test_late_and_cause_flags_use_different_comparisons(spark):
    df = spark.createDataFrame([(10.0, 10.0, 10.0), (11.0, None, 9.0), (None, 12.0, None)],
                               "ARR_DELAY double, DEP_DELAY double, CARRIER_DELAY double")
    df = df.withColumns({c: F.lit(None).cast("double") for c in
                         ["WEATHER_DELAY", "NAS_DELAY", "SECURITY_DELAY", "LATE_AIRCRAFT_DELAY"]})
    out = features.with_cause_flags(features.with_late_flags(df, suffix="LABEL")).collect()
    assert [(r["ARR_DELAY_LABEL"], r["DEP_DELAY_LABEL"], r["DELAY_LABEL"]) for r in out] == [
        (False, False, False), (True, False, True), (False, True, True)]
    assert [r["CARRIER_DELAY_LABEL"] for r in out] == [1, 0, 0]

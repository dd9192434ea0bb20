"""Hot keys and plan shape.

The tables below are made up for the test: one origin airport holds a third
of all legs, one carrier most of them, and one leg is delivered hundreds of
times with revisions. The views must still equal their reference SQL, and the
plans must keep the work in the JVM with pruned scans.
"""

from __future__ import annotations

import datetime
import os

import pytest

from flightlens.plans import dashboard, dashboard_sql, features, network, tables_sql
from flightlens.session import fresh_dir
from flightlens.sources.tables import AIRPORTS_SCHEMA, CARRIERS_SCHEMA, FLIGHTS_SCHEMA
from tests.conftest import assert_same_rows, duck


def _flights(n: int = 3000):
    rows = []
    base = datetime.datetime(2018, 6, 1)
    for i in range(n):
        origin = "HUB" if i % 3 == 0 else ["AAA", "BBB", "CCC", "ddd ", None][i % 5]
        dest = ["AAA", "HUB", "BBB", "CCC"][i % 4]
        carrier = "AA" if i % 10 < 7 else ["BB", "ZZ", "CC"][i % 3]
        values = {n_: None for n_ in FLIGHTS_SCHEMA.names}
        values.update(
            LEG_ID=i, FL_DATE=datetime.date(2018, 1 + i % 12, 1 + i % 28), OP_CARRIER=carrier,
            OP_CARRIER_FL_NUM=None if i % 97 == 0 else i % 40, ORIGIN=origin, DEST=dest,
            CRS_DEP_TIME=float((i * 37) % 2400) if i % 89 else 2400.0,
            DEP_DELAY=float("nan") if i % 53 == 0 else float((i * 7) % 90 - 15),
            CANCELLED=None if i % 71 == 0 else float(i % 19 == 0), DISTANCE=500.0,
            CARRIER_DELAY=float(i % 30) if i % 4 == 0 else None,
            LOADED_AT=base + datetime.timedelta(hours=i))
        rows.append(tuple(values[k] for k in FLIGHTS_SCHEMA.names))
    hot = list(rows[0])
    for k in range(300):
        copy = list(hot)
        copy[FLIGHTS_SCHEMA.names.index("LOADED_AT")] = base + datetime.timedelta(minutes=k)
        copy[FLIGHTS_SCHEMA.names.index("DEP_DELAY")] = float(k)
        rows.append(tuple(copy))
        rows.append(tuple(copy))
    return rows


@pytest.fixture(scope="module")
def skewed(spark):
    folder = fresh_dir(spark, "skewed-tables")
    spark.createDataFrame(_flights(), FLIGHTS_SCHEMA).repartition(6).write.parquet(
        os.path.join(folder, "flights.parquet"))
    airports = [(1, "HUB", "Hub International", "large_airport", "Hubtown", 40.0, -70.0, "US",
                 "US-NY"),
                (2, "AAA", "Alpha Field", "medium_airport", "Alpha", 30.0, -90.0, "US", "US-TX"),
                (3, "BBB", "Beta INTERNATIONAL", "medium_airport", None, None, -80.0, "US",
                 "us-fl"),
                (4, "CCC", "Gamma", "small_airport", "Gamma", 35.0, -100.0, "PR", "PR-U-A"),
                (5, "HUB", "Old Hub", "closed", "Hubtown", 41.0, -71.0, "US", "US-NJ")]
    spark.createDataFrame(airports, AIRPORTS_SCHEMA).write.parquet(
        os.path.join(folder, "airports.parquet"))
    spark.createDataFrame([("AA", "Alpha Air"), ("BB", "Beta Air")], CARRIERS_SCHEMA) \
        .write.parquet(os.path.join(folder, "carriers.parquet"))
    return folder


CASES = [
    (dashboard.carrier_delays, dashboard_sql.CARRIER_DELAYS_SQL),
    (dashboard.airport_stats, dashboard_sql.AIRPORT_STATS_SQL),
    (dashboard.busiest_routes, dashboard_sql.BUSIEST_ROUTES_SQL),
    (dashboard.delay_causes, dashboard_sql.DELAY_CAUSES_SQL),
    (dashboard.departure_time_bins, dashboard_sql.DEPARTURE_TIME_BINS_SQL),
    (dashboard.state_airport_stats, dashboard_sql.STATE_AIRPORT_STATS_SQL),
    (dashboard.classify_airports, dashboard_sql.CLASSIFY_AIRPORTS_SQL),
    (features.feature_table, tables_sql.FEATURE_TABLE_SQL),
    (network.airport_strength, tables_sql.AIRPORT_STRENGTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_hot_keys_give_exact_views(spark, skewed, job, sql):
    expected = duck(skewed).execute(sql)
    cols = [d[0] for d in expected.description]
    assert_same_rows(job(spark, skewed).collect(), expected.fetchall(), cols, digits=9)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["carrier_delays", "airport_stats", "busiest_routes",
                                  "delay_causes", "departure_time_bins", "state_airport_stats",
                                  "dimension_values", "classify_airports"])
def test_views_run_without_python_and_with_pruned_scans(spark, sf001, name):
    plan = _plan(getattr(dashboard, name)(spark, sf001))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    for line in plan.splitlines():
        if "FileScan parquet" in line and "flights.parquet" in line:
            schema = line.split("ReadSchema: struct<")[1]
            assert schema.count(":") <= 12, line


def test_leg_deduplication_limits_before_the_shuffle(spark, sf001):
    plan = _plan(dashboard.carrier_delays(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan

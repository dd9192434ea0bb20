"""Dashboard views against their reference SQL, plus invariants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flightlens.plans import dashboard, dashboard_sql
from tests.conftest import assert_same_rows, duck

CASES = [
    ("carrier_delays", dashboard_sql.CARRIER_DELAYS_SQL),
    ("temporal_delays", dashboard_sql.TEMPORAL_DELAYS_SQL),
    ("airport_monthly", dashboard_sql.AIRPORT_MONTHLY_SQL),
    ("airport_stats", dashboard_sql.AIRPORT_STATS_SQL),
    ("airport_top_routes", dashboard_sql.AIRPORT_TOP_ROUTES_SQL),
    ("busiest_routes", dashboard_sql.BUSIEST_ROUTES_SQL),
    ("route_daily_late_flights", dashboard_sql.ROUTE_DAILY_LATE_FLIGHTS_SQL),
    ("delay_causes", dashboard_sql.DELAY_CAUSES_SQL),
    ("hourly_delays", dashboard_sql.HOURLY_DELAYS_SQL),
    ("departure_time_bins", dashboard_sql.DEPARTURE_TIME_BINS_SQL),
    ("route_search", dashboard_sql.ROUTE_SEARCH_SQL),
    ("state_carrier_delays", dashboard_sql.STATE_CARRIER_DELAYS_SQL),
    ("state_temporal_delays", dashboard_sql.STATE_TEMPORAL_DELAYS_SQL),
    ("state_airport_stats", dashboard_sql.STATE_AIRPORT_STATS_SQL),
    ("state_busiest_routes", dashboard_sql.STATE_BUSIEST_ROUTES_SQL),
    ("state_delay_causes", dashboard_sql.STATE_DELAY_CAUSES_SQL),
    ("state_departure_time_bins", dashboard_sql.STATE_DEPARTURE_TIME_BINS_SQL),
    ("classify_airports", dashboard_sql.CLASSIFY_AIRPORTS_SQL),
    ("airport_leaderboards", dashboard_sql.AIRPORT_LEADERBOARDS_SQL),
    ("leaderboard_ranges", dashboard_sql.LEADERBOARD_RANGES_SQL),
    ("route_endpoints", dashboard_sql.ROUTE_ENDPOINTS_SQL),
    ("top_route_pattern", dashboard_sql.TOP_ROUTE_PATTERN_SQL),
    ("temporal_deviation", dashboard_sql.TEMPORAL_DEVIATION_SQL),
    ("dimension_values", dashboard_sql.DIMENSION_VALUES_SQL),
    ("delay_causes_long", dashboard_sql.DELAY_CAUSES_LONG_SQL),
    ("airport_monthly_lookup", dashboard_sql.AIRPORT_MONTHLY_LOOKUP_SQL),
    ("routes_touching_airport", dashboard_sql.ROUTES_TOUCHING_AIRPORT_SQL),
    ("airport_route_lookup", dashboard_sql.AIRPORT_ROUTE_LOOKUP_SQL),
    ("delay_causes_lookup", dashboard_sql.DELAY_CAUSES_LOOKUP_SQL),
    ("state_index", dashboard_sql.STATE_INDEX_SQL),
    ("airport_disruption_days", dashboard_sql.AIRPORT_DISRUPTION_DAYS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_view_matches_reference_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    df = getattr(dashboard, name)(spark, folder)
    expected = duck(folder).execute(sql)
    cols = [d[0] for d in expected.description]
    assert df.columns == cols
    assert_same_rows(df.collect(), expected.fetchall(), cols)


def test_hourly_and_bins_share_totals(spark, sf001):
    hourly = dashboard.hourly_delays(spark, sf001).agg(F.sum("count")).first()[0]
    bins = dashboard.departure_time_bins(spark, sf001)
    for key in ("sin", "cos"):
        assert bins.where(F.col("key") == key).agg(F.sum("count")).first()[0] == hourly


def test_state_views_equal_national_views_of_one_state(spark, sf001):
    state = "TX"
    per_state = (dashboard.state_temporal_delays(spark, sf001)
                 .where(F.col("state") == state).drop("state"))
    from flightlens.operators import views
    from flightlens.plans.tables import FlightTables
    legs = FlightTables(spark, sf001).active(by=("state",)).where(F.col("state") == state)
    national = views.temporal_delays(legs)
    assert sorted(per_state.collect()) == sorted(national.collect())


def test_carrier_causes_add_up_to_all_carriers(spark, sf001):
    causes = dashboard.delay_causes(spark, sf001)
    total = causes.where(F.col("carrier") == "All Carriers").select("month", "carrier_delay_total_volume")
    parts = (causes.where(F.col("carrier") != "All Carriers").groupBy("month")
             .agg(F.sum("carrier_delay_total_volume").alias("carrier_delay_total_volume")))
    assert sorted(total.collect()) == sorted(parts.collect())


def test_slice_view_is_an_exact_lookup(spark, sf001):
    from flightlens.operators.insights import slice_view
    causes = dashboard.delay_causes(spark, sf001)
    one = slice_view(causes, carrier="All Carriers", month=7).collect()
    assert len(one) == 1 and one[0]["month"] == 7
    assert slice_view(causes, carrier="all carriers").count() == 0


def test_views_do_not_depend_on_input_partitioning(spark, sf001):
    from flightlens.operators import views
    from flightlens.plans.tables import FlightTables
    t = FlightTables(spark, sf001)
    legs = t.active()
    shuffled = legs.repartition(13, "FL_DATE")
    for view in (lambda x: views.airport_stats(x, t.airports()),
                 lambda x: views.busiest_routes(x),
                 lambda x: views.departure_time_bins(x)):
        assert sorted(view(legs).collect()) == sorted(view(shuffled).collect())

"""Table, feature, graph and encoding jobs against their reference SQL."""

from __future__ import annotations

import pytest

from flightlens.plans import features, models, network, tables_sql
from flightlens.plans import dashboard
from tests.conftest import assert_same_rows, duck

CASES = [
    (features.flights_ingest, tables_sql.FLIGHTS_INGEST_SQL),
    (dashboard.active_flights, tables_sql.ACTIVE_FLIGHTS_SQL),
    (dashboard.enriched_flights, tables_sql.ENRICHED_FLIGHTS_SQL),
    (features.feature_table, tables_sql.FEATURE_TABLE_SQL),
    (features.delay_labels, tables_sql.DELAY_LABELS_SQL),
    (features.duration_training_rows, tables_sql.DURATION_TRAINING_ROWS_SQL),
    (features.late_training_rows, tables_sql.LATE_TRAINING_ROWS_SQL),
    (features.flights_column_profile, tables_sql.FLIGHTS_COLUMN_PROFILE_SQL),
    (features.flights_compact_copy, tables_sql.FLIGHTS_COMPACT_COPY_SQL),
    (network.route_graph_build, tables_sql.ROUTE_GRAPH_BUILD_SQL),
    (network.airport_codes, tables_sql.AIRPORT_CODES_SQL),
    (network.airport_degrees, tables_sql.AIRPORT_DEGREES_SQL),
    (network.airport_strength, tables_sql.AIRPORT_STRENGTH_SQL),
    (network.graph_size, tables_sql.GRAPH_SIZE_SQL),
    (models.target_encoding, tables_sql.TARGET_ENCODING_SQL),
    (models.ordinal_encoding, tables_sql.ORDINAL_ENCODING_SQL),
    (features.feature_table_partitioned_by_month, tables_sql.FEATURE_TABLE_SQL),
    (features.flights_version_history, tables_sql.FLIGHTS_VERSION_HISTORY_SQL),
    (features.flight_code_cleanup, tables_sql.FLIGHT_CODE_CLEANUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_job_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    df = job(spark, folder)
    expected = duck(folder).execute(sql)
    cols = [d[0] for d in expected.description]
    assert df.columns == cols
    assert_same_rows(df.collect(), expected.fetchall(), cols, digits=9)

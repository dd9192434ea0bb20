"""Feature, label and data-quality jobs over one data folder."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flightlens.operators import codes, features, versions
from flightlens.plans.tables import FlightTables
from flightlens.session import fresh_dir, stage_table
from flightlens.sources.files import read_table_csv, write_table_csv
from flightlens.sources.ingest import ingest_flights, read_clean_flights


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the feature table, store it as CSV with a header and reread it typed.

    The current legs are staged once, because the route weight and degree
    lookups read them in separate branches.
    """
    legs = stage_table(FlightTables(spark, folder).current(), "current-legs")
    table = features.feature_table(legs)
    path = fresh_dir(spark, "feature-table")
    write_table_csv(table, path)
    return read_table_csv(spark, path, table.schema)


def delay_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Late and cause flags with total cause minutes and net delay per leg."""
    return features.delay_labels(FlightTables(spark, folder).current())


def duration_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and features of the delay-minutes regressors."""
    return features.duration_training_rows(FlightTables(spark, folder).current())


def late_training_rows(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Rows and features of the late-departure classifiers; with ``strict``, no diverted or cancelled legs."""
    return features.late_training_rows(FlightTables(spark, folder).current(), strict)


def train_test_split(spark: SparkSession, folder: str, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded, key-based holdout flag per current leg."""
    return features.train_test_split(FlightTables(spark, folder).current(), test_fraction, seed)


def flights_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Type, fill, missing share and distinct counts of every flights column."""
    return features.column_profile(FlightTables(spark, folder).flights())


def flights_compact_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Store all flights rows with double measures narrowed to float."""
    path = fresh_dir(spark, "flights-compact")
    features.compact_types(FlightTables(spark, folder).flights()).write.parquet(path)
    return spark.read.parquet(path)


def flights_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load landed flights into a clean, month-partitioned table and return it."""
    target = fresh_dir(spark, "flights-clean")
    ingest_flights(FlightTables(spark, folder).flights(), target)
    return read_clean_flights(spark, target)


def feature_table_partitioned_by_month(spark: SparkSession, folder: str,
                                       months: Sequence[int] | None = None) -> DataFrame:
    """Store the feature table by month and read the chosen months (default: all)."""
    path = fresh_dir(spark, "feature-months")
    features.write_feature_table(stage_table(FlightTables(spark, folder).current(), "current-legs"), path)
    return features.read_feature_table(spark, path, months)


def flights_version_history(spark: SparkSession, folder: str,
                            as_of: datetime.datetime | str | None = None) -> DataFrame:
    """Store every delivered version of each leg; return all, or those valid at the time ``as_of``."""
    path = fresh_dir(spark, "flights-history")
    versions.write_history(FlightTables(spark, folder).flights(), path)
    history = spark.read.parquet(path)
    return history if as_of is None else versions.as_of(history, as_of)


def flight_code_cleanup(spark: SparkSession, folder: str, accepted: str | None = None,
                        quarantine: str | None = None) -> DataFrame:
    """Store legs with repaired airport codes, and apart from them those whose airports stay unknown.

    Both stores follow from one staged decision, so each current leg is in exactly one of them.
    """
    t = FlightTables(spark, folder)
    decided = stage_table(codes.with_clean_codes(t.current(), t.airports()), "code-decisions")
    codes.accepted_legs(decided).write.mode("overwrite").parquet(accepted or fresh_dir(spark, "flights-accepted"))
    codes.rejected_legs(decided).write.mode("overwrite").parquet(quarantine or fresh_dir(spark, "flights-quarantine"))
    return decided.select("LEG_ID", "origin_code", "dest_code", "accepted", "reason")

"""Clean flights table: one row per leg, the latest landed version.

Landed records repeat (second deliveries) and are revised (a later
``LOADED_AT``). :func:`ingest_flights` merges a load into a Parquet table
partitioned by ``FL_DATE_MONTH`` and, below it, by ``LEG_BUCKET``, a hash of
``LEG_ID`` into a fixed number of buckets. New legs are appended. Only the
(month, bucket) partitions that hold an older version of a loaded leg are
rewritten. Rerunning a load, or loading versions older than those stored,
leaves the table unchanged.

Replacing several partitions is not one step for a file system. The rows of a
merge are therefore staged, and noted in a log inside the table, before the
table changes; the log also notes when the merge is done. A merge that was
stopped half-way is finished from its staged rows by the next one, or by
:func:`finish_merges`, so no leg is lost.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.operators.legs import current_legs
from flightlens.session import fresh_dir, stage_table
from flightlens.sources.tables import FLIGHT_NAMES, clean_flights

PARTITION_COLUMN = "FL_DATE_MONTH"
BUCKET_COLUMN = "LEG_BUCKET"
CLEAN_COLUMNS = [*FLIGHT_NAMES, PARTITION_COLUMN]
# Folder of the merge log inside a table; readers skip names that start like this.
MERGE_LOG = "_merges"
LOG_SCHEMA = "merge string, rows string, done boolean"
# Buckets per month. Raise it for very large tables: a revision rewrites
# 1/DEFAULT_BUCKETS of its month.
DEFAULT_BUCKETS = 16


def read_stored(spark, table: str) -> DataFrame | None:
    """The stored clean table with its bucket column, or None when nothing has
    been written yet. A table of another layout is an error, not a new table."""
    try:
        stored = spark.read.parquet(table)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
    return stored.select(*CLEAN_COLUMNS, BUCKET_COLUMN)


def read_clean_flights(spark, table: str) -> DataFrame:
    """The clean table as users see it: the flights columns and the month."""
    return spark.read.parquet(table).select(*CLEAN_COLUMNS)


def leg_bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col("LEG_ID")), F.lit(buckets)).cast("int")


def prepare_load(landed: DataFrame, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Fixed schema, NaN as NULL, latest version per leg, month and bucket added."""
    latest = current_legs(clean_flights(landed))
    return (latest.withColumns({PARTITION_COLUMN: F.month("FL_DATE"),
                                BUCKET_COLUMN: leg_bucket(buckets)})
                  .select(*CLEAN_COLUMNS, BUCKET_COLUMN))


def ingest_flights(landed: DataFrame, table: str,
                   buckets: int = DEFAULT_BUCKETS) -> list[tuple[int, int]]:
    """Merge landed flight records into the clean table at ``table``.

    Returns the ``(month, bucket)`` partitions that changed (at most 12 times
    ``buckets``), those of an unfinished earlier merge included. ``buckets``
    must stay the same for the life of a table, and only one merge may run at
    a time.
    """
    finished = finish_merges(landed.sparkSession, table)
    load = stage_table(prepare_load(landed, buckets), "flights-load")
    return sorted({*finished, *_merge(load, table)})


def finish_merges(spark, table: str) -> list[tuple[int, int]]:
    """Finish merges into ``table`` that were stopped half-way; returns the partitions changed.

    The staged rows hold every leg that a stopped merge may have removed, so
    merging them once more restores the table.
    """
    changed: set[tuple[int, int]] = set()
    for merge, rows in _unfinished(spark, table):
        staged = spark.read.parquet(rows)
        # A replaced partition may have lost rows or gained them twice over; both are in the staged rows.
        changed |= {*_partitions(staged), *_merge(current_legs(staged.select(*CLEAN_COLUMNS, BUCKET_COLUMN)), table)}
        _note(spark, table, merge, rows, done=True)
    return sorted(changed)


def _unfinished(spark, table: str) -> list[tuple[str, str]]:
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(f"{table}/{MERGE_LOG}")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return []
        raise
    open_merges = log.groupBy("merge", "rows").agg(F.max("done").alias("done")).where(~F.col("done"))
    return sorted((r["merge"], r["rows"]) for r in open_merges.collect())


def _note(spark, table: str, merge: str, rows: str, done: bool) -> None:
    (spark.createDataFrame([(merge, rows, done)], LOG_SCHEMA).coalesce(1)
          .write.mode("append").parquet(f"{table}/{MERGE_LOG}"))


def _merge(load: DataFrame, table: str) -> list[tuple[int, int]]:
    """Bring the table to the latest versions of the legs in ``load`` (one row each)."""
    spark = load.sparkSession
    stored = read_stored(spark, table)
    outdated: list[tuple[int, int]] = []
    fresh, rows = load, load.withColumn("_replaces", F.lit(False))
    if stored is not None:
        # Stored versions of the loaded legs: a scan of two columns, far smaller than the legs.
        versions = stored.select("LEG_ID", F.col("LOADED_AT").alias("_stored_at"), PARTITION_COLUMN, BUCKET_COLUMN)
        known = stage_table(versions.join(load.select("LEG_ID", "LOADED_AT"), "LEG_ID"), "flights-known")
        older = F.col("_stored_at") < F.col("LOADED_AT")
        outdated = _partitions(known.where(older))
        fresh = load.join(known.where(~older).select("LEG_ID"), "LEG_ID", "left_anti")
        in_outdated = partition_filter(outdated)
        kept = stored.where(in_outdated).join(
            known.where(older).select("LEG_ID", F.col("_stored_at").alias("LOADED_AT")), ["LEG_ID", "LOADED_AT"], "left_anti")
        rows = fresh.withColumn("_replaces", in_outdated).unionByName(kept.withColumn("_replaces", F.lit(True)))
    path = fresh_dir(spark, "flights-merge")
    rows.write.parquet(path)
    staged = spark.read.parquet(path)
    changed = sorted({*outdated, *_partitions(staged)})
    if changed:
        merge = uuid.uuid4().hex
        _note(spark, table, merge, path, done=False)
        _apply(staged, outdated, table)
        _note(spark, table, merge, path, done=True)
    return changed


def _apply(staged: DataFrame, outdated: list[tuple[int, int]], table: str) -> None:
    """Replace the outdated partitions and append the other staged rows."""
    keys = [PARTITION_COLUMN, BUCKET_COLUMN]
    replacing, new = (staged.where(c).drop("_replaces") for c in ("_replaces", "not _replaces"))
    if outdated:
        (_rebalanced(replacing).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy(*keys).parquet(table))
        # A revision can move the last leg of a partition to another month. No file is
        # written there, so the stored version is replaced by an empty one.
        for month, bucket in sorted(set(outdated) - set(_partitions(replacing))):
            (replacing.drop(*keys).limit(0).write.mode("overwrite")
                .parquet(f"{table}/{PARTITION_COLUMN}={month}/{BUCKET_COLUMN}={bucket}"))
    _rebalanced(new).write.mode("append").partitionBy(*keys).parquet(table)


def _rebalanced(df: DataFrame) -> DataFrame:
    """Group rows by output partition before a partitioned write.

    Adaptive execution sizes the rebalance: small partitions share a task and
    large ones are split at the advisory partition size, so each output folder
    gets few files and no task holds an oversized partition.
    """
    return df.hint("rebalance", PARTITION_COLUMN, BUCKET_COLUMN)


def _partitions(df: DataFrame) -> list[tuple[int, int]]:
    rows = df.select(PARTITION_COLUMN, BUCKET_COLUMN).distinct().collect()
    return sorted((r[0], r[1]) for r in rows if r[0] is not None)


def partition_filter(partitions: list[tuple[int, int]]) -> F.Column:
    """Predicate selecting exactly the given ``(month, bucket)`` partitions;
    it prunes the other folders at the scan."""
    cond = F.lit(False)
    for month, bucket in partitions:
        cond = cond | ((F.col(PARTITION_COLUMN) == month) & (F.col(BUCKET_COLUMN) == bucket))
    return cond

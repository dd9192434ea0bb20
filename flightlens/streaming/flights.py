"""Streams of landed flight records.

Landed records arrive as Parquet files in a landing folder. Two jobs consume
them with ``foreachBatch``:

* :func:`start_flights_ingest` upserts each micro-batch into the clean,
  clean flights table (partitioned by month and LEG_ID bucket) by ``LEG_ID`` (latest ``LOADED_AT`` wins).
* :func:`start_carrier_delays` does the same upsert into its own legs table,
  then refreshes per-(month, leg bucket, carrier) delay sums for the
  partitions the batch rewrote, and republishes the carrier ranking from
  those sums.

Both batch functions derive their output from the state of the tables, never
from deltas applied blindly, so a micro-batch replayed after a failure leaves
the same tables. A revision that turns a leg cancelled, or changes its delay,
simply changes the recomputed sums of its partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flightlens.functions.columns import round2
from flightlens.operators.legs import is_active, with_carrier_name
from flightlens.sources.ingest import (
    BUCKET_COLUMN,
    PARTITION_COLUMN,
    ingest_flights,
    partition_filter,
)
from flightlens.sources.tables import FLIGHTS_SCHEMA


def read_landed_flights(spark: SparkSession, landing: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a landing folder under the fixed flights schema.

    Files are taken oldest first; ``max_files_per_trigger`` bounds a batch.
    """
    reader = spark.readStream.schema(FLIGHTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def _start(writer: DataStreamWriter, checkpoint: str, available_now: bool,
           interval: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def start_flights_ingest(landed: DataFrame, table: str, checkpoint: str,
                         available_now: bool = True,
                         interval: str | None = None) -> StreamingQuery:
    """Upsert every micro-batch of landed records into the clean flights table.

    The merge keeps one row per ``LEG_ID``, its latest version; an identical or
    older version arriving later changes nothing, so a replayed batch is
    harmless. ``available_now`` processes what has landed and stops;
    otherwise the job runs every ``interval``.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        ingest_flights(batch, table)

    return _start(landed.writeStream.foreachBatch(merge), checkpoint, available_now, interval)


def carrier_partition_sums(legs: DataFrame, partitions: list[tuple[int, int]]) -> DataFrame:
    """Per (month, leg bucket) and carrier code over active legs: summed and
    counted non-null delays and legs. Each listed partition also gets a row
    with a NULL code, so a partition left with no active legs still replaces
    its old sums."""
    keys = [PARTITION_COLUMN, BUCKET_COLUMN]
    sums = (legs.where(is_active()).groupBy(*keys, "OP_CARRIER")
                .agg(F.sum("DEP_DELAY").alias("delay_sum"),
                     F.count("DEP_DELAY").alias("delay_count"),
                     F.count("*").alias("legs")))
    markers = legs.sparkSession.createDataFrame(
        [(m, b, None, None, 0, 0) for m, b in partitions],
        f"{PARTITION_COLUMN} int, {BUCKET_COLUMN} int, OP_CARRIER string, delay_sum double, "
        "delay_count bigint, legs bigint")
    return sums.unionByName(markers)


def carrier_view_from_sums(sums: DataFrame, carriers: DataFrame) -> DataFrame:
    """Carrier ranking rows ``(carrier, avg_dep_delay)`` from per-partition sums.

    Sums of whole-minute delays are exact, so the mean equals the one taken
    over the legs directly; a carrier with legs but no delay gets NULL.
    """
    named = with_carrier_name(sums.where(F.col("OP_CARRIER").isNotNull()
                                         & (F.col("legs") > 0)), carriers, "carrier")
    total, n = F.sum("delay_sum"), F.sum("delay_count")
    return named.groupBy("carrier").agg(
        F.when(n > 0, round2(total / n)).alias("avg_dep_delay"))


def refresh_carrier_view(batch: DataFrame, carriers: DataFrame, legs_table: str,
                         sums_table: str, view_path: str) -> None:
    """Apply one micro-batch: upsert the legs, recompute the sums of the
    (month, bucket) partitions it rewrote (a partition-pruned read of those
    folders only) and republish the view from the small sums table."""
    spark = batch.sparkSession
    partitions = ingest_flights(batch, legs_table)
    if partitions:
        legs = spark.read.parquet(legs_table).where(partition_filter(partitions))
        (carrier_partition_sums(legs, partitions).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(PARTITION_COLUMN, BUCKET_COLUMN).parquet(sums_table))
    view = carrier_view_from_sums(spark.read.parquet(sums_table), carriers)
    view.write.mode("overwrite").parquet(view_path)


def start_carrier_delays(landed: DataFrame, carriers: DataFrame, folder: str, checkpoint: str,
                         available_now: bool = True,
                         interval: str | None = None) -> StreamingQuery:
    """Keep the carrier delay ranking at ``<folder>/view`` current as flights land.

    ``<folder>/legs`` holds the current legs and ``<folder>/sums`` the
    per-partition sums; both are rebuilt only for the (month, bucket)
    partitions each batch touches.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        refresh_carrier_view(batch, carriers, f"{folder}/legs", f"{folder}/sums",
                             f"{folder}/view")

    return _start(landed.writeStream.foreachBatch(apply), checkpoint, available_now, interval)

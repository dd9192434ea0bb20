"""Positions and running totals over a whole table in sorted order, without one task for all rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.session import stage_table


def _ranged(df: DataFrame, keys: Sequence[str], weight: Column | int) -> DataFrame:
    """The rows with their ``_weight`` and the number of their key ``_range``, in ascending order.

    Ranges depend on a sample of the rows, so they are written once for all later reads.
    """
    weight = F.lit(weight) if isinstance(weight, int) else weight
    return stage_table(df.withColumn("_weight", weight.cast("long")).repartitionByRange(*keys)
                         .withColumn("_range", F.spark_partition_id()), "key-ranges")


def with_running_total(df: DataFrame, keys: Sequence[str], name: str, weight: Column | int = 1) -> DataFrame:
    """Add the sum of ``weight`` over all rows that sort before a row by ``keys`` (nulls first).

    With weight 1 it is the row's 0-based position. Rows are divided into key
    ranges, each range is summed, and the sums before a range are added to the
    running totals within it. Only the table of ranges, a row for each shuffle
    partition, is summed in one task. The order of rows with equal keys is open.
    """
    ranged = _ranged(df, keys, weight)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_range").agg(F.sum("_weight").alias("_sum"))
                     .select("_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset")))
    within = Window.partitionBy("_range").orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    total = F.coalesce(F.sum("_weight").over(within), F.lit(0)) + F.col("_offset")
    return ranged.join(F.broadcast(offsets), "_range").select(*df.columns, total.alias(name))


def value_at(df: DataFrame, column: str, quantile: float):
    """The value at 0-based index ``floor(quantile * n)`` of all n values in ascending order; None without rows.

    Equal values are counted first. The counts of key ranges tell which range holds the place, and only that is sorted.
    """
    ranged = _ranged(df.groupBy(column).agg(F.count("*").alias("_n")), [column], F.col("_n"))
    sizes = sorted(map(tuple, ranged.groupBy("_range").agg(F.sum("_weight")).collect()))
    place = math.floor(sum(n for _, n in sizes) * quantile)
    for number, n in sizes:
        if place < n:
            upto = F.sum("_weight").over(Window.partitionBy("_range").orderBy(column))
            found = ranged.where(F.col("_range") == number).withColumn("_upto", upto).where(F.col("_upto") > place)
            return found.agg(F.min(column)).first()[0]
        place -= n
    return None

"""Connected components of a graph given as a DataFrame of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.session import stage_table

#: Edges that a task joins at once.
TASK_EDGES = 4_000_000


def forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The least node of each node's component, for edges ``a``-``b`` among nodes 0 to ``n``."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def _spanning(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces a task's edges by as few that join the same nodes: each node's edge to the least of its component.

    ``part`` tells which edges were seen together.
    """
    def joined(held: list[pa.RecordBatch], part: int) -> pa.RecordBatch:
        edges = pa.Table.from_batches(held)
        n = edges.num_rows
        nodes, which = np.unique(np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()]), return_inverse=True)
        label = forest(which[:n], which[n:], len(nodes))
        found = np.flatnonzero(label != np.arange(len(nodes)))
        return pa.RecordBatch.from_pydict({"a": nodes[found], "b": nodes[label[found]], "part": np.full(len(found), part)})

    held, n, part = [], 0, TaskContext.get().partitionId() << 32
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= TASK_EDGES:
            yield joined(held, part)
            held, n, part = [], 0, part + 1
    if n:
        yield joined(held, part)


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) for every node of the edges ``a``, ``b`` between numbers.

    Each task first settles the edges that it holds. Unless one task had them all, two steps
    follow in turn that point each node's neighbours to the least of them, until every node
    points to its component. A step is an aggregate and a join, so a node with very many
    neighbours is pre-aggregated and its join is split.
    """
    def settled(df: DataFrame) -> tuple[DataFrame, tuple, bool]:
        """The edges joined task by task, a digest of them, and whether one task had them all."""
        df = stage_table(df.filter("a <> b").distinct().mapInArrow(_spanning, "a long, b long, part long"), "edges")
        n, digest, parts = df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)")), F.max("part") - F.min("part")).first()
        return df.select("a", "b"), (n, digest), not parts

    edges, before, done = settled(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while not done:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("e"))
        edges, after, done = settled(smaller.select("e.a", F.col("e.m").alias("b")))
        done, before = done or after == before, after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())

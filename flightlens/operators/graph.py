"""Directed route graph: edges, vertices, degrees, strengths and PageRank.

The graph is built from current legs (cancelled and diverted included) with
both ends present: one edge per directed (ORIGIN, DEST) pair, weighted by its
number of legs. Vertex and edge tables are ordinary DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.operators.ranking import with_running_total


def route_edges(legs: DataFrame) -> DataFrame:
    """``(ORIGIN, DEST, WEIGHT)``: legs per directed pair with both ends present."""
    return (legs.where(F.col("ORIGIN").isNotNull() & F.col("DEST").isNotNull())
                .groupBy("ORIGIN", "DEST").agg(F.count("*").alias("WEIGHT")))


def _ends(edges: DataFrame) -> DataFrame:
    """Each edge twice: once for its origin (pos 0), once for its destination (pos 1)."""
    return edges.select("WEIGHT", F.posexplode(F.array("ORIGIN", "DEST")).alias("pos", "airport"))


def airport_codes(flights: DataFrame) -> DataFrame:
    """Sorted distinct non-null codes seen as origin or destination, with their
    0-based position (the shared airport vocabulary)."""
    codes = (flights.select(F.explode(F.array("ORIGIN", "DEST")).alias("code"))
                    .where(F.col("code").isNotNull()).distinct())
    return with_running_total(codes, ["code"], "idx").withColumn("idx", F.col("idx").cast("int"))


def airport_strength(edges: DataFrame) -> DataFrame:
    """Per vertex: edges leaving and entering (unweighted strength, equal to the
    degrees) and the summed weights of those edges; 0 where there are none."""
    ends = _ends(edges)
    out_edge = F.col("pos") == 0
    return ends.groupBy("airport").agg(
        F.count(F.when(out_edge, 1)).alias("out_strength"),
        F.count(F.when(~out_edge, 1)).alias("in_strength"),
        F.coalesce(F.sum(F.when(out_edge, F.col("WEIGHT"))), F.lit(0)).cast("bigint")
        .alias("out_weight"),
        F.coalesce(F.sum(F.when(~out_edge, F.col("WEIGHT"))), F.lit(0)).cast("bigint")
        .alias("in_weight"))


def airport_degrees(edges: DataFrame) -> DataFrame:
    """Distinct destinations out of, and distinct origins into, each vertex."""
    return airport_strength(edges).select(
        "airport", F.col("out_strength").alias("out_degree"),
        F.col("in_strength").alias("in_degree"))


def graph_size(edges: DataFrame) -> DataFrame:
    """One row: number of vertices (``airports``) and of edges (``routes``)."""
    return _ends(edges).agg(
        F.countDistinct("airport").alias("airports"),
        F.count(F.when(F.col("pos") == 0, 1)).alias("routes"))


def _transitions(edges: DataFrame, weighted: bool, slice_routes: int) -> DataFrame:
    """``(src, slice, dst, p, dst_slices)`` with ``p`` the probability of following the route.

    The routes out of a hub are dealt to slices of about ``slice_routes``, so that no
    task has to join them all. ``dst_slices`` is the number of slices of the destination.
    """
    mass = F.col("WEIGHT").cast("double") if weighted else F.lit(1.0)
    e = edges.select(F.col("ORIGIN").alias("src"), F.col("DEST").alias("dst"), mass.alias("_m"))
    out = e.groupBy("src").agg(F.sum("_m").alias("_out"),
                               F.ceil(F.count("*") / F.lit(slice_routes)).cast("int").alias("slices"))
    slices = out.select(F.col("src").alias("dst"), F.col("slices").alias("dst_slices"))
    return e.join(out, "src").join(slices, "dst", "left").select(
        "src", F.pmod(F.xxhash64("dst"), "slices").cast("int").alias("slice"), "dst",
        (F.col("_m") / F.col("_out")).alias("p"), F.coalesce("dst_slices", F.lit(1)).alias("dst_slices"))


def _pagerank_round(transitions: DataFrame, y: DataFrame, damping: float) -> DataFrame:
    """``y'_v = 1 + d * sum_{u->v} p_uv * y_u`` over vertices with in-edges; absent sources hold 1."""
    sources = y.select(F.col("airport").alias("src"), F.col("y").alias("_y"),
                       F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"))
    return (transitions.join(sources.hint("shuffle_hash"), ["src", "slice"], "left")
                       .groupBy(F.col("dst").alias("airport"))
                       .agg((F.lit(1.0) + F.lit(damping) * F.sum(F.col("p") * F.coalesce(F.col("_y"), F.lit(1.0)))).alias("y"),
                            F.first("dst_slices").alias("slices")))


def airport_pagerank(edges: DataFrame, weighted: bool = False, damping: float = 0.85,
                     tol: float = 1e-4, max_iter: int = 2000, rounds_per_checkpoint: int = 6,
                     slice_routes: int = 100_000) -> DataFrame:
    """PageRank with uniform teleport and uniform redistribution of dangling mass.

    With both of those uniform, the rank vector is proportional to the solution
    of ``y = 1 + d * P^T y`` over the plain edge transitions (dangling vertices
    simply pass nothing on), so no round needs a global dangling total. A
    vertex without in-edges keeps ``y = 1``; the iterated table holds only
    vertices with in-edges, and no table has more rows than there are routes.

    The first vector spreads the total of the solution in proportion to what
    flows in from equal sources. That leaves only differences between airports
    to settle, which die out faster than the total would.

    Rounds are chained lazily, ``rounds_per_checkpoint`` per job. The last round
    of a chunk is joined with the one before it to get the L1 change, and the
    vector is checkpointed to the shared folder, cutting the lineage. A round
    contracts by ``d`` in L1 and every ``y`` is at least 1, so stopping when
    ``d/(1-d) * change <= tol`` bounds each vertex's relative error by ``tol``.
    The result is ``y / sum(y)`` over all vertices. Fails when ``max_iter``
    rounds do not converge.
    """
    transitions = _transitions(edges.select("ORIGIN", "DEST", "WEIGHT").checkpoint(), weighted, slice_routes).checkpoint()
    vertices = transitions.select(F.explode(F.array("src", "dst")).alias("airport")).distinct().checkpoint()
    inflow = transitions.groupBy(F.col("dst").alias("airport")).agg(F.sum("p").alias("_in"), F.first("dst_slices").alias("slices"))
    total = transitions.agg(F.sum("p")).first()[0] or 1.0
    share = damping / (1.0 - damping) * vertices.count() / total
    y = inflow.select("airport", (F.lit(1.0) + F.lit(share) * F.col("_in")).alias("y"), "slices")
    done, bound = 0, damping / (1.0 - damping)
    while True:
        if done >= max_iter:
            raise RuntimeError(f"PageRank did not converge within {max_iter} rounds")
        for _ in range(rounds_per_checkpoint - 1):
            y = _pagerank_round(transitions, y, damping)
        old = y.select("airport", F.col("y").alias("_old"))
        y = (_pagerank_round(transitions, y, damping).join(old, "airport")
             .select("airport", "y", "slices", F.abs(F.col("y") - F.col("_old")).alias("_change")).checkpoint())
        done += rounds_per_checkpoint
        if bound * (y.agg(F.sum("_change")).first()[0] or 0.0) <= tol:
            break
    full = (vertices.join(y, "airport", "left")
                    .select("airport", F.coalesce(F.col("y"), F.lit(1.0)).alias("y")).checkpoint())
    total = full.agg(F.sum("y")).first()[0] or 1.0
    return full.select("airport", (F.col("y") / F.lit(total)).alias("pagerank"))

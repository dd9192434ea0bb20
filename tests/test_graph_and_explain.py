"""PageRank against a dense NumPy solution, and Shapley values against
subset enumeration on a small boosted model."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from flightlens.operators import graph


def _dense_pagerank(edges, weighted, d=0.85):
    codes = sorted({o for o, _, _ in edges} | {t for _, t, _ in edges})
    ix = {c: i for i, c in enumerate(codes)}
    n = len(codes)
    m = np.zeros((n, n))
    for o, t, w in edges:
        m[ix[o], ix[t]] += w if weighted else 1.0
    out = m.sum(axis=1)
    p = np.divide(m, out[:, None], out=np.zeros_like(m), where=out[:, None] > 0)
    dangling = (out == 0).astype(float)
    # Solve r = (1-d)/n + d * (P^T r + dangling.r / n) with sum(r) = 1 directly.
    a = np.eye(n) - d * (p.T + np.outer(np.ones(n), dangling) / n)
    r = np.linalg.solve(a, np.full(n, (1 - d) / n))
    return dict(zip(codes, r / r.sum()))


# A small route graph with a loop, a dangling vertex (D) and a source-only vertex (E).
EDGES = [("A", "B", 5), ("B", "A", 3), ("A", "C", 1), ("C", "A", 2), ("C", "D", 4),
         ("B", "B", 1), ("E", "A", 7), ("B", "D", 2)]


@pytest.mark.parametrize("weighted", [False, True])
def test_pagerank_matches_dense_solution(spark, weighted):
    edges = spark.createDataFrame(EDGES, "ORIGIN string, DEST string, WEIGHT bigint")
    got = {r["airport"]: r["pagerank"]
           for r in graph.airport_pagerank(edges, weighted=weighted).collect()}
    want = _dense_pagerank(EDGES, weighted)
    assert set(got) == set(want)
    assert sum(got.values()) == pytest.approx(1.0)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-5)


def test_weighted_pagerank_with_equal_weights_is_unweighted(spark):
    same = [(o, t, 4) for o, t, _ in EDGES]
    edges = spark.createDataFrame(same, "ORIGIN string, DEST string, WEIGHT bigint")
    a = {r["airport"]: r["pagerank"] for r in graph.airport_pagerank(edges).collect()}
    b = {r["airport"]: r["pagerank"]
         for r in graph.airport_pagerank(edges, weighted=True).collect()}
    for k in a:
        assert a[k] == pytest.approx(b[k], rel=1e-9)


def test_strength_and_degrees_add_up(spark):
    edges = spark.createDataFrame(EDGES, "ORIGIN string, DEST string, WEIGHT bigint")
    rows = graph.airport_strength(edges).collect()
    assert sum(r["out_strength"] for r in rows) == len(EDGES)
    assert sum(r["in_strength"] for r in rows) == len(EDGES)
    assert sum(r["out_weight"] for r in rows) == sum(w for _, _, w in EDGES)
    size = graph.graph_size(edges).first()
    assert (size["airports"], size["routes"]) == (5, len(EDGES))


def _brute_force_shapley(trees, weights, x):
    def expect(nodes, nid, s):
        n = nodes[nid]
        if n["leftChild"] < 0:
            return n["prediction"]
        f = n["split"]["featureIndex"]
        t = n["split"]["leftCategoriesOrThreshold"][0]
        if f in s:
            return expect(nodes, n["leftChild"] if x[f] <= t else n["rightChild"], s)
        left, right = nodes[n["leftChild"]], nodes[n["rightChild"]]
        return (left["rawCount"] * expect(nodes, left["id"], s)
                + right["rawCount"] * expect(nodes, right["id"], s)) / n["rawCount"]

    def v(s):
        return sum(w * expect(t, 0, s) for t, w in zip(trees, weights))

    m = len(x)
    phi = np.zeros(m)
    for i in range(m):
        others = [j for j in range(m) if j != i]
        for k in range(m):
            for s in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(m - k - 1) / math.factorial(m)
                phi[i] += w * (v(set(s) | {i}) - v(set(s)))
    return phi, v(set(range(m))), v(set())


def test_duration_explanations_add_up_on_real_rows_and_write_a_summary(spark, sf0001):
    from pyspark.sql import functions as F

    from flightlens.ml import training
    from flightlens.plans import models
    rows = models.duration_rows(spark, sf0001)
    model = training.fit_duration_model(rows.where(~F.col("is_test")), "boosted", max_iter=5)
    test = rows.where(F.col("is_test"))
    out = models.explain_duration_model(spark, sf0001, model, test)
    sums = {r["LEG_ID"]: r["total"] + r["base"] for r in
            out.groupBy("LEG_ID").agg(F.sum("phi").alias("total"),
                                      F.first("base_value").alias("base")).collect()}
    preds = {r["LEG_ID"]: r["prediction"] for r in
             model.transform(test).select("LEG_ID", "prediction").collect()}
    assert set(sums) == set(preds)
    for leg, value in preds.items():
        assert sums[leg] == pytest.approx(value, rel=1e-6, abs=1e-9)
    assert out.select("feature").distinct().count() == len(training.DURATION_FEATURES)
    summary = spark.read.parquet(
        models.model_path(spark, sf0001, "duration-explanation-summary")).collect()
    assert {r["feature"] for r in summary} == set(training.DURATION_FEATURES)

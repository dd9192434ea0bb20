"""Boosted trees and forests on binned rows, against Spark's own estimators."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import functions as F

from flightlens.ml.ensembles import Bootstrap, fit_boosted, fit_forest

FEATURES = ["hour", "day", "code"]


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up delays with noise, so that no two splits are equally good.
    random = np.random.default_rng(5)
    data = [(float(h), float(d), float(c), float(3 * h - 5 * (d == 2) * h + 9 * (c in (1, 4)) + e))
            for h, d, c, e in zip(random.integers(0, 90, 3000), random.integers(0, 7, 3000),
                                  random.integers(0, 9, 3000), random.normal(0, 20, 3000))]
    df = spark.createDataFrame(data, "hour double, day double, code double, delay double")
    df = df.withColumn("late", (F.col("delay") > 120).cast("double"))
    return VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep").transform(df).cache()


def _predictions(model, rows, column="prediction"):
    return np.array([r[0] if column == "prediction" else r[0][1] for r in model.transform(rows).select(column).collect()])


def test_boosted_trees_equal_those_of_spark(rows):
    regressor = GBTRegressor(labelCol="delay", maxIter=12, maxDepth=4, stepSize=0.1, seed=1)
    own, reference = fit_boosted(regressor, rows, FEATURES), regressor.fit(rows)
    np.testing.assert_allclose(_predictions(own, rows), _predictions(reference, rows), rtol=1e-9)
    np.testing.assert_allclose(own.featureImportances.toArray(), reference.featureImportances.toArray(), rtol=1e-6)
    classifier = GBTClassifier(labelCol="late", maxIter=12, maxDepth=3, seed=1)
    own, reference = fit_boosted(classifier, rows, FEATURES), classifier.fit(rows)
    np.testing.assert_allclose(_predictions(own, rows, "probability"), _predictions(reference, rows, "probability"), rtol=1e-9)


def test_categories_are_split_as_sets(rows):
    tree = GBTRegressor(labelCol="delay", maxIter=1, maxDepth=1, seed=1)
    only = rows.withColumn("delay", F.col("code").isin(1.0, 4.0).cast("double"))
    model = fit_boosted(tree, only, FEATURES, {"code": 10})
    np.testing.assert_allclose(_predictions(model, only), [r[0] for r in only.select("delay").collect()], atol=1e-12)


def test_forests_agree_with_those_of_spark(spark, rows):
    regressor = RandomForestRegressor(labelCol="delay", numTrees=60, maxDepth=6, featureSubsetStrategy="all", seed=1)
    own, reference = fit_forest(regressor, rows, FEATURES), regressor.fit(rows)
    assert own.getNumTrees == 60
    ours, theirs = _predictions(own, rows), _predictions(reference, rows)
    assert np.abs(ours - theirs).mean() < 0.03 * theirs.std()
    np.testing.assert_allclose(own.featureImportances.toArray(), reference.featureImportances.toArray(), atol=0.02)
    classifier = RandomForestClassifier(labelCol="late", numTrees=100, maxDepth=4, featureSubsetStrategy="sqrt", seed=1)
    ours = _predictions(fit_forest(classifier, rows, FEATURES), rows, "probability")
    theirs, other = (_predictions(c.fit(rows), rows, "probability") for c in (classifier, classifier.copy().setSeed(2)))
    # Two seeds of Spark's own estimator differ as much.
    assert np.abs(ours - theirs).mean() < 1.5 * np.abs(other - theirs).mean()
    # The same rows in other partitions give the same forest.
    again = _predictions(fit_forest(classifier, rows.repartition(3), FEATURES), rows, "probability")
    np.testing.assert_allclose(again, ours, rtol=1e-9)


def test_rows_are_drawn_as_often_as_they_weigh():
    weight = np.repeat([1.0, 2.0, 500.0], 20_000)
    drawn = Bootstrap(np.arange(60_000).reshape(1, -1), weight, np.zeros(60_000), 7)
    times = drawn.times(0).reshape(3, -1)
    np.testing.assert_allclose(times.mean(axis=1), [1, 2, 500], rtol=0.03)
    np.testing.assert_allclose(times.var(axis=1), [1, 2, 500], rtol=0.05)
    assert abs(np.corrcoef(times[0], drawn.times(1)[:20_000])[0, 1]) < 0.03

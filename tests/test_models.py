"""Model fitting, encoders and scoring on the smallest data folder."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from flightlens.ml import training
from flightlens.ml.encoding import ordered_target_statistics
from flightlens.plans import dashboard, features, models
from flightlens.session import fresh_dir


@pytest.fixture(scope="module")
def duration_rows(spark, sf0001):
    return models.duration_rows(spark, sf0001)


def _encoded_matrix(model: PipelineModel, rows):
    encoded = PipelineModel(stages=model.stages[:-1]).transform(rows)
    pdf = encoded.select(*training.DURATION_FEATURES, "DEP_DELAY").toPandas()
    return pdf[training.DURATION_FEATURES].to_numpy(float), pdf["DEP_DELAY"].to_numpy(float)


def test_linear_fit_is_least_squares(spark, duration_rows):
    train = duration_rows.where(~F.col("is_test"))
    model = training.fit_duration_model(train, "linear")
    x, y = _encoded_matrix(model, train)
    design = np.column_stack([x, np.ones(len(x))])
    coef, *_ = np.linalg.lstsq(design, y, rcond=None)
    got = model.transform(train).select("prediction").toPandas()["prediction"].to_numpy()
    np.testing.assert_allclose(got, design @ coef, rtol=1e-6, atol=1e-6)
    assert abs((y - got).mean()) < 1e-6


def test_forest_predictions_stay_in_training_range_and_reload(spark, duration_rows):
    train = duration_rows.where(~F.col("is_test"))
    test = duration_rows.where(F.col("is_test"))
    model = training.fit_duration_model(train, "forest")
    lo, hi = train.agg(F.min("DEP_DELAY"), F.max("DEP_DELAY")).first()
    preds = model.transform(test).select("LEG_ID", "prediction")
    p = preds.toPandas()["prediction"]
    assert p.between(lo, hi).all()
    path = fresh_dir(spark, "forest-model")
    model.write().overwrite().save(path)
    again = PipelineModel.load(path).transform(test).select("LEG_ID", "prediction")
    assert sorted(again.collect()) == sorted(preds.collect())


def test_boosted_training_error_beats_the_mean(spark, duration_rows):
    train = duration_rows.where(~F.col("is_test"))
    model = training.fit_duration_model(train, "boosted", max_iter=20)
    scored = model.transform(train)
    mean = train.agg(F.avg("DEP_DELAY")).first()[0]
    mse, base = scored.agg(F.avg((F.col("DEP_DELAY") - F.col("prediction")) ** 2),
                           F.avg((F.col("DEP_DELAY") - F.lit(mean)) ** 2)).first()
    assert mse <= base


def test_holdout_share_and_stability(spark, sf001):
    split = features.train_test_split(spark, sf001)
    share = split.agg(F.avg(F.col("is_test").cast("double"))).first()[0]
    assert abs(share - 0.2) < 0.01
    again = features.train_test_split(spark, sf001).repartition(7)
    assert sorted(again.collect()) == sorted(split.collect())


def test_classifiers_give_probabilities_and_importances(spark, sf0001):
    rows = models.late_rows(spark, sf0001)
    train, test = rows.where(~F.col("is_test")), rows.where(F.col("is_test"))
    codes = models.airport_carrier_codes(rows, unknown=-1)
    fitted = {
        "boosted": training.fit_late_boosted(train, max_iter=10),
        "target_boosted": training.fit_late_target_boosted(train, max_iter=10),
        "forest": training.fit_late_forest(train, codes),
    }
    for kind, model in fitted.items():
        scored = training.score_late(model, test)
        bad = scored.where(F.col("probability_late").isNotNull()
                           & ~F.col("probability_late").between(0.0, 1.0)).count()
        assert bad == 0, kind
        mismatch = scored.where(F.col("predicted_late")
                                != (F.col("probability_late") > 0.5)).count()
        assert mismatch == 0, kind
        imp = training.importance_table(model, training.late_feature_names(kind), kind).collect()
        assert sum(r["importance"] for r in imp) == pytest.approx(1.0, abs=1e-9)
        assert sorted(r["rank"] for r in imp) == list(range(1, 7))


def test_ordered_target_statistics_see_only_earlier_rows(spark):
    # Made-up rows: one hot category holding most rows, and a rare one.
    rows = [(i, "HOT" if i % 5 else "RARE", float(i % 3 == 0)) for i in range(400)]
    df = spark.createDataFrame(rows, "LEG_ID bigint, code string, label double")
    out = ordered_target_statistics(df, ["code"], "label", seed=42, buckets=8).toPandas()
    prior = np.mean([r[2] for r in rows])
    order = df.select("LEG_ID", F.xxhash64("LEG_ID", F.lit(42)).alias("h")).toPandas()
    # The random order is by hash bucket, then hash, then LEG_ID.
    order["bucket"] = order["h"] % 8
    merged = out.merge(order, on="LEG_ID").sort_values(["code", "bucket", "h", "LEG_ID"])
    for _, group in merged.groupby("code"):
        labels = group["label"].to_numpy()
        before_sum = np.concatenate([[0.0], np.cumsum(labels)[:-1]])
        before_n = np.arange(len(labels))
        want = (before_sum + prior) / (before_n + 1.0)
        np.testing.assert_allclose(group["code_TS"].to_numpy(), want, rtol=1e-12)


def test_approximate_daily_late_flights_within_five_percent(spark, sf001):
    approx = {r["airport_code"]: r for r in
              dashboard.daily_late_flights_approx(spark, sf001).collect()}
    from flightlens.operators import views
    from flightlens.plans.tables import FlightTables
    legs = FlightTables(spark, sf001).active().where(F.col("ORIGIN").isNotNull())
    exact_rows = views.daily_late_flights(legs.withColumnRenamed("ORIGIN", "airport_code"),
                                          ["airport_code"]).collect()
    assert len(exact_rows) == len(approx)
    for r in exact_rows:
        a = approx[r["airport_code"]]
        assert a["late_days"] == r["late_days"]
        assert a["avg_daily_late_flights"] == pytest.approx(r["avg_daily_late_flights"], rel=0.05)


def test_model_selection_laws_and_saved_scoring(spark, sf0001):
    board = {r["model"]: r for r in models.duration_model_selection(spark, sf0001).collect()}
    assert list(board) == ["linear", "forest", "boosted"]
    assert sum(r["selected"] for r in board.values()) == 1
    best = min(board.values(), key=lambda r: r["mae"])
    assert best["selected"]
    sizes = {(r["train_rows"], r["test_rows"]) for r in board.values()}
    assert len(sizes) == 1
    train_rows, test_rows = sizes.pop()
    rows = features.duration_training_rows(spark, sf0001).count()
    assert train_rows + test_rows == rows
    scored = models.score_durations(models.model_path(spark, sf0001, "duration-selected"),
                                    models.FlightTables(spark, sf0001).requests())
    bad = scored.where(F.col("valid") & ((F.col("delay_min") < 0) | F.col("category").isNull()))
    assert bad.count() == 0


def test_flights_reader_refuses_missing_columns(spark, sf0001):
    import os
    from flightlens.sources.tables import read_flights
    path = fresh_dir(spark, "narrow-flights")
    spark.read.parquet(os.path.join(sf0001, "flights.parquet")).drop("DEP_DELAY") \
        .write.parquet(path)
    with pytest.raises(ValueError, match="DEP_DELAY"):
        read_flights(spark, path)

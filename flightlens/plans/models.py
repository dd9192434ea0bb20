"""Model jobs over one data folder: encodings, fits, comparisons and scoring.

Fitted pipelines are saved under ``<work folder>/models/<key>/<name>``, the key
naming the state of the flights table, and reused by later jobs and later
applications (request scoring loads the selected duration pipeline instead of
refitting it) until the flights change.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.ml import explain, metrics, training
from flightlens.ml.encoding import fit_ordinal_encoder, target_statistics
from flightlens.operators import features
from flightlens.operators.requests import history_support, scoring_features, validate_requests
from flightlens.plans.tables import FlightTables
from flightlens.session import fresh_dir, stage_table, table_path, work_root

DURATION_TEST_FRACTION = 0.2
LATE_TEST_FRACTION = 0.3


# --- model store -----------------------------------------------------------------------

# Raised when a saved pipeline of an earlier release can no longer be loaded.
STORE_FORMAT = 2


def data_version(spark: SparkSession, folder: str) -> str:
    """A digest of names, sizes and times of the flights files; no file is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(
        table_path(folder, "flights")).select("path", "length", "modificationTime")
    n, digest = files.agg(F.count("*"), F.sum(F.xxhash64(*files.columns).cast("decimal(20,0)"))).first()
    return hashlib.sha1(f"{STORE_FORMAT}|{n}|{digest}".encode()).hexdigest()[:12]


def model_path(spark: SparkSession, folder: str, name: str) -> str:
    """Where the pipeline ``name`` fitted on the present flights of ``folder`` is saved."""
    return f"{work_root(spark)}/models/{data_version(spark, folder)}/{name}"


def _saved(spark: SparkSession, path: str) -> bool:
    """Whether a pipeline is saved at ``path``, complete with its last stage."""
    try:
        return not spark.read.text(f"{path}/_saved").isEmpty()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save a pipeline and then a mark that it is complete."""
    model.write().overwrite().save(path)
    spark.createDataFrame([("saved",)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/_saved")


def fit_or_load(spark: SparkSession, folder: str, name: str,
                fit: Callable[[], PipelineModel]) -> PipelineModel:
    """Load the saved pipeline ``name`` for this data, or fit and save it."""
    path = model_path(spark, folder, name)
    if not _saved(spark, path):
        save_model(spark, fit(), path)
    return PipelineModel.load(path)


# --- training rows ------------------------------------------------------------------------

def duration_rows(spark: SparkSession, folder: str, require_time: bool = True) -> DataFrame:
    """Regression rows with the 20% holdout flag, staged once."""
    rows = features.duration_training_rows(FlightTables(spark, folder).current())
    if require_time:
        rows = rows.where(F.col("CRS_DEP_TIME_MINUTES").isNotNull())
    rows = rows.withColumn("is_test", features.holdout_flag("LEG_ID", DURATION_TEST_FRACTION, 42))
    return stage_table(rows, "duration-rows")


def late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Classification rows with the 30% holdout flag, staged once."""
    rows = features.late_training_rows(FlightTables(spark, folder).current())
    rows = rows.withColumn("is_test", features.holdout_flag("LEG_ID", LATE_TEST_FRACTION, 42))
    return stage_table(rows, "late-rows")


def _train(rows: DataFrame) -> DataFrame:
    return rows.where(~F.col("is_test"))


def _test(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("is_test"))


# --- encodings --------------------------------------------------------------------------------

def airport_carrier_codes(rows: DataFrame, unknown: int | None = None):
    """Ordinal encoder: ORIGIN and DEST share a vocabulary, carriers have their own."""
    return fit_ordinal_encoder(rows, {"airport": ["ORIGIN", "DEST"], "carrier": ["OP_CARRIER"]},
                               unknown=unknown)


def ordinal_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted-vocabulary integer codes of airports and carriers per classifier row."""
    rows = features.late_training_rows(FlightTables(spark, folder).current())
    return airport_carrier_codes(rows).transform(rows).select(
        "LEG_ID", "ORIGIN_CODE", "DEST_CODE", "OP_CARRIER_CODE")


def target_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Smoothed mean departure delay per origin, destination and carrier."""
    rows = features.duration_training_rows(FlightTables(spark, folder).current())
    return target_statistics(rows, training.CODE_COLUMNS, "DEP_DELAY")


# --- regressors ---------------------------------------------------------------------------------

def _duration_fit(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    rows = duration_rows(spark, folder)
    model = fit_or_load(spark, folder, f"duration-{kind}",
                        lambda: training.fit_duration_model(_train(rows), kind))
    return model.transform(_test(rows)).select("LEG_ID", "DEP_DELAY", "prediction")


def duration_linear_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares delay regressor: holdout predictions."""
    return _duration_fit(spark, folder, "linear")


def duration_forest_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Random-forest delay regressor: holdout predictions."""
    return _duration_fit(spark, folder, "forest")


def duration_boosted_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Gradient-boosted delay regressor: holdout predictions."""
    return _duration_fit(spark, folder, "boosted")


def duration_explanations(spark: SparkSession, folder: str) -> DataFrame:
    """Shapley attributions of every holdout prediction of the boosted regressor.

    Also writes the mean absolute attribution per feature next to the model.
    """
    rows = duration_rows(spark, folder)
    model = fit_or_load(spark, folder, "duration-boosted",
                        lambda: training.fit_duration_model(_train(rows), "boosted"))
    return explain_duration_model(spark, folder, model, _test(rows))


def explain_duration_model(spark: SparkSession, folder: str, model: PipelineModel,
                           rows: DataFrame) -> DataFrame:
    """Explain ``rows`` with a fitted duration pipeline ending in a tree ensemble.

    The encoders run as Spark expressions; the attributions run per Arrow
    batch over the encoded columns. The result is staged once, then the
    per-feature summary is written from the staged table.
    """
    encoded = PipelineModel(stages=model.stages[:-1]).transform(rows)
    target = 2 * spark.sparkContext.defaultParallelism
    if encoded.rdd.getNumPartitions() < target:
        encoded = encoded.repartition(target)
    groups = explain.ensemble_paths(spark, model.stages[-1], len(training.DURATION_FEATURES),
                                    fresh_dir(spark, "tree-nodes"))
    out = stage_table(explain.explain_ensemble(encoded, groups, "LEG_ID", training.DURATION_FEATURES,
                                               fresh_dir(spark, "partial-explanations")), "duration-explanations")
    (explain.explanation_summary(out).write.mode("overwrite")
        .parquet(model_path(spark, folder, "duration-explanation-summary")))
    return out


def duration_model_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the three regressors, compare holdout MAE and save the best pipeline."""
    rows = duration_rows(spark, folder, require_time=False)
    train, test = _train(rows), _test(rows)
    counts = rows.groupBy("is_test").count().collect()
    n_test = sum(r["count"] for r in counts if r["is_test"])
    n_train = sum(r["count"] for r in counts if not r["is_test"])
    results = []
    for kind in training.DURATION_MODELS:
        model = fit_or_load(spark, folder, f"selection-{kind}",
                            lambda k=kind: training.fit_duration_model(train, k))
        scored = model.transform(test).withColumn("model", F.lit(kind))
        mae = metrics.duration_errors(scored).first()["mae"]
        results.append((kind, mae, model))
    best = min(range(len(results)), key=lambda i: (results[i][1], i))
    save_model(spark, results[best][2], model_path(spark, folder, "duration-selected"))
    data = [(k, float(m), n_train, n_test, i == best) for i, (k, m, _) in enumerate(results)]
    return spark.createDataFrame(
        data, "model string, mae double, train_rows bigint, test_rows bigint, selected boolean")


def selected_duration_model(spark: SparkSession, folder: str) -> PipelineModel:
    """The saved selected duration pipeline, selecting it first when needed."""
    path = model_path(spark, folder, "duration-selected")
    if not _saved(spark, path):
        duration_model_selection(spark, folder)
    return PipelineModel.load(path)


def timetable_delay_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted delay minutes and severity of every slot of the timetable, stored as a table.

    The model scores each distinct combination of its inputs once, however many legs fly it.
    """
    slots = features.timetable_slots(FlightTables(spark, folder).current())
    scored = metrics.with_severity(selected_duration_model(spark, folder).transform(slots))
    return stage_table(scored.select(
        F.col("ORIGIN").alias("origin"), F.col("DEST").alias("dest"), F.col("OP_CARRIER").alias("carrier"),
        F.col("FL_DATE_MONTH").alias("month"), F.col("FL_DATE_DAY").alias("day_of_week"),
        "dep_minutes", "flights", "delay_min", "category"), "timetable-forecast")


def request_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Every item of every distinct request: validity, reason and normalized fields."""
    return validate_requests(FlightTables(spark, folder).requests())


def request_history_support(spark: SparkSession, folder: str) -> DataFrame:
    """Flown legs behind each valid request item: of its origin, destination, carrier and route."""
    t = FlightTables(spark, folder)
    return history_support(validate_requests(t.requests()), t.current())


def duration_request_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Validate requests, predict delay minutes of valid items and band them."""
    model = selected_duration_model(spark, folder)
    return score_requests(model, FlightTables(spark, folder).requests())


def score_requests(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """Per request item: validity, reason, rounded delay minutes and severity.

    Every item goes through the model in the same row (invalid ones with NULL
    features) and the outputs of invalid items are masked afterwards. There is
    no join and no action, so the same function serves batches and streams,
    and a batch run adds no shuffle beyond the request de-duplication.
    """
    checked = validate_requests(requests)
    scored = model.transform(scoring_features(checked))
    banded = metrics.with_severity(scored)
    valid = F.col("valid")
    return banded.select("REQUEST_ID", "position", "valid", "error",
                         F.when(valid, F.col("delay_min")).alias("delay_min"),
                         F.when(valid, F.col("category")).alias("category"))


# --- classifiers ----------------------------------------------------------------------------------

def late_model(spark: SparkSession, folder: str, kind: str, rows: DataFrame | None = None,
               max_iter: int | None = None) -> PipelineModel:
    """Fit (or load) the late-departure classifier of ``kind``."""
    rows = rows if rows is not None else late_rows(spark, folder)

    def fit() -> PipelineModel:
        if kind == "boosted":
            return training.fit_late_boosted(_train(rows), max_iter or 500)
        if kind == "target_boosted":
            return training.fit_late_target_boosted(_train(rows), max_iter or 100)
        if kind == "forest":
            return training.fit_late_forest(_train(rows), airport_carrier_codes(rows, unknown=-1))
        raise ValueError(f"unknown classifier {kind!r}")
    return fit_or_load(spark, folder, f"late-{kind}", fit)


def _late_fit(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    rows = late_rows(spark, folder)
    scored = training.score_late(late_model(spark, folder, kind, rows), _test(rows))
    return scored.select("LEG_ID", F.col("DEP_DELAY_LABEL").alias("label"),
                         F.col("probability_late").alias("probability"),
                         F.col("predicted_late").alias("predicted"))


def late_boosted_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted classifier with categorical codes: holdout probabilities."""
    return _late_fit(spark, folder, "boosted")


def late_target_boosted_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted classifier on ordered target statistics: holdout probabilities."""
    return _late_fit(spark, folder, "target_boosted")


def late_forest_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Random forest on ordinal codes: holdout probabilities."""
    return _late_fit(spark, folder, "forest")


def late_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout accuracy, late-class F1 and exact AUC of the three classifiers."""
    rows = late_rows(spark, folder)
    out = None
    for kind in training.LATE_MODELS:
        model = late_model(spark, folder, kind, rows)
        scored = training.score_late(model, _test(rows))
        scored = scored.select(F.col("DEP_DELAY_LABEL").alias("label"),
                               F.col("probability_late").alias("score"),
                               F.col("predicted_late").alias("predicted")).cache()
        cm = metrics.classification_metrics(scored).first()
        auc = metrics.roc_auc(scored).first()["auc"]
        scored.unpersist()
        row = spark.createDataFrame(
            [(kind, float(cm["accuracy"]), float(cm["f1"]), auc, int(cm["rows"]))],
            "model string, accuracy double, f1 double, auc double, test_rows bigint")
        out = row if out is None else out.unionByName(row)
    importances = feature_importances_of(spark, folder, rows)
    importances.write.mode("overwrite").parquet(model_path(spark, folder, "late-importances"))
    return out


def late_model_roc_curves(spark: SparkSession, folder: str) -> DataFrame:
    """ROC curve of each late-departure classifier over its whole holdout."""
    rows = late_rows(spark, folder)
    out = None
    for kind in training.LATE_MODELS:
        scored = training.score_late(late_model(spark, folder, kind, rows), _test(rows))
        scored = stage_table(scored.select(F.col("DEP_DELAY_LABEL").alias("label"), F.col("probability_late").alias("score")), "late-scores")
        curve = metrics.roc_curve(scored).select(F.lit(kind).alias("model"), "*")
        out = curve if out is None else out.unionByName(curve)
    return out.select("model", "point", "threshold", "tp", "fp", "tpr", "fpr")


def duration_model_residual_density(spark: SparkSession, folder: str) -> DataFrame:
    """Error distribution of each delay regressor over its whole holdout."""
    rows = duration_rows(spark, folder, require_time=False)
    out = None
    for kind in training.DURATION_MODELS:
        model = fit_or_load(spark, folder, f"selection-{kind}", lambda k=kind: training.fit_duration_model(_train(rows), k))
        scored = model.transform(_test(rows)).select(F.lit(kind).alias("model"), "DEP_DELAY", "prediction")
        out = scored if out is None else out.unionByName(scored)
    return metrics.residual_density(stage_table(out, "duration-scores"))


def feature_importances_of(spark: SparkSession, folder: str, rows: DataFrame) -> DataFrame:
    out = None
    for kind in training.LATE_MODELS:
        model = late_model(spark, folder, kind, rows)
        table = training.importance_table(model, training.late_feature_names(kind), kind)
        out = table if out is None else out.unionByName(table)
    return out


def feature_importances(spark: SparkSession, folder: str) -> DataFrame:
    """Ranked input importances of each late-departure classifier."""
    return feature_importances_of(spark, folder, late_rows(spark, folder))


def late_scoring_rows(legs: DataFrame) -> DataFrame:
    """The classifier inputs of current legs, keyed by LEG_ID."""
    return legs.select("LEG_ID", "OP_CARRIER", "ORIGIN", "DEST", "CRS_DEP_TIME",
                       F.month("FL_DATE").alias("FL_DATE_MONTH"),
                       F.weekday("FL_DATE").alias("FL_DATE_DAY"))


def score_late_probability(model_path: str, legs: DataFrame) -> DataFrame:
    """Load a saved late-departure classifier and score current legs with it."""
    model = PipelineModel.load(model_path)
    return training.score_late(model, late_scoring_rows(legs), complete_only=True).select(
        "LEG_ID", "probability_late", "predicted_late")


def score_durations(model_path: str, requests: DataFrame) -> DataFrame:
    """Load a saved duration pipeline and score raw requests with it."""
    return score_requests(PipelineModel.load(model_path), requests)


def late_probability_scoring(spark: SparkSession, folder: str, kind: str = "forest") -> DataFrame:
    """Score every current leg with a saved late-departure classifier."""
    late_model(spark, folder, kind)
    legs = FlightTables(spark, folder).current()
    return score_late_probability(model_path(spark, folder, f"late-{kind}"), legs)

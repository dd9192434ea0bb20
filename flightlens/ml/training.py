"""Training of the delay-minutes regressors and the late-departure classifiers.

Regressors share one pipeline: cyclical departure time, smoothed target means
of origin, destination and carrier (fitted on training rows only), a feature
vector and the estimator. Classifiers differ in how they encode the three
codes: native categories, ordered target statistics, or ordinal numbers.

Training rows are staged once in the shared work folder, because tree
ensembles read their input many times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.ml.encoding import (
    CyclicalTimeEncoder,
    OrdinalEncoderModel,
    TargetEncoder,
    fit_ordered_target_model,
    ordered_target_statistics,
)
from flightlens.ml.ensembles import fit_boosted, fit_forest

SEED = 42
CODE_COLUMNS = ["ORIGIN", "DEST", "OP_CARRIER"]

# Regression features, in vector order.
DURATION_FEATURES = ["FL_DATE_MONTH", "FL_DATE_DAY", "IS_WEEKEND", "dep_time_sin", "dep_time_cos",
                     "ORIGIN_TE", "DEST_TE", "OP_CARRIER_TE"]
DURATION_LABEL = "DEP_DELAY"

# Classification inputs and their order in every classifier's vector.
LATE_INPUTS = ["OP_CARRIER", "ORIGIN", "DEST", "CRS_DEP_TIME", "FL_DATE_MONTH", "FL_DATE_DAY"]
LATE_CODES = ["OP_CARRIER", "ORIGIN", "DEST"]
LATE_LABEL = "DEP_DELAY_LABEL"

# Settings of the estimators.
DURATION_MODELS = ("linear", "forest", "boosted")
LATE_MODELS = ("boosted", "target_boosted", "forest")


def duration_estimator(kind: str, max_iter: int | None = None):
    """The regressor of ``kind``: 'linear', 'forest' or 'boosted'."""
    common = {"featuresCol": "features", "labelCol": DURATION_LABEL}
    if kind == "linear":
        return LinearRegression(regParam=0.0, elasticNetParam=0.0, solver="normal", **common)
    if kind == "forest":
        return RandomForestRegressor(numTrees=100, maxDepth=10, featureSubsetStrategy="all",
                                     seed=SEED, **common)
    if kind == "boosted":
        return GBTRegressor(maxIter=max_iter or 200, stepSize=0.05, maxDepth=6, seed=SEED, **common)
    raise ValueError(f"unknown regressor {kind!r}")


def fit_duration_model(train: DataFrame, kind: str, max_iter: int | None = None) -> PipelineModel:
    """Fit cyclical time, target encoding, assembler and the regressor of ``kind`` on training rows."""
    encoders = Pipeline(stages=[
        CyclicalTimeEncoder(inputCol="CRS_DEP_TIME_MINUTES", prefix="dep_time"),
        TargetEncoder(inputCols=CODE_COLUMNS, outputCols=[f"{c}_TE" for c in CODE_COLUMNS],
                      labelCol=DURATION_LABEL),
        VectorAssembler(inputCols=DURATION_FEATURES, outputCol="features", handleInvalid="keep"),
    ]).fit(train)
    estimator, encoded = duration_estimator(kind, max_iter), encoders.transform(train)
    fit = {"boosted": fit_boosted, "forest": fit_forest}.get(kind)
    model = fit(estimator, encoded, DURATION_FEATURES) if fit else estimator.fit(encoded)
    return PipelineModel(stages=[*encoders.stages, model])


def late_label(df: DataFrame) -> DataFrame:
    return df.withColumn("label", F.col(LATE_LABEL).cast("double"))


def _complete(cols: Sequence[str]) -> F.Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _max_categories(df: DataFrame, cols: Sequence[str]) -> int:
    counts = df.agg(*[F.countDistinct(c).alias(c) for c in cols]).first()
    return max(int(counts[c]) for c in cols) if counts else 0


def fit_late_boosted(train: DataFrame, max_iter: int = 500) -> PipelineModel:
    """Gradient-boosted classifier with the three codes as native categories.

    ``StringIndexer`` numbers the codes and the trees split on
    category sets; the extra index of ``handleInvalid='keep'`` takes codes unseen
    in training. ``maxBins`` is sized to the largest vocabulary.
    """
    train = late_label(train).where(_complete(["CRS_DEP_TIME"]))
    bins = max(32, _max_categories(train, LATE_CODES) + 2)
    indexed = [f"{c}_IDX" for c in LATE_CODES]
    features = indexed + LATE_INPUTS[3:]
    indexer = StringIndexer(inputCols=LATE_CODES, outputCols=indexed, handleInvalid="keep",
                            stringOrderType="alphabetAsc").fit(train)
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(maxIter=max_iter, stepSize=0.1, maxDepth=5, maxBins=bins, seed=SEED)
    categories = {c: len(labels) + 1 for c, labels in zip(indexed, indexer.labelsArray)}
    return PipelineModel(stages=[indexer, assembler, fit_boosted(gbt, indexer.transform(train), features, categories)])


def fit_late_target_boosted(train: DataFrame, max_iter: int = 100) -> PipelineModel:
    """Boosted classifier on ordered target statistics of the three codes.

    Training rows see only the labels of earlier rows of their category in a
    seeded random order; the saved model scores with whole-training statistics.
    """
    train = late_label(train).where(_complete(["CRS_DEP_TIME"]))
    encoded = ordered_target_statistics(train, LATE_CODES, "label", seed=SEED)
    features = [f"{c}_TS" for c in LATE_CODES] + LATE_INPUTS[3:]
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    gbt = fit_boosted(GBTClassifier(maxIter=max_iter, stepSize=0.1, maxDepth=5, seed=SEED), encoded, features)
    scorer = fit_ordered_target_model(train, LATE_CODES, "label")
    return PipelineModel(stages=[scorer, assembler, gbt])


def fit_late_forest(train: DataFrame, codes: OrdinalEncoderModel) -> PipelineModel:
    """Random forest on ordinal codes treated as numbers (unknown codes as -1)."""
    train = late_label(train).where(_complete(["CRS_DEP_TIME"]))
    features = [f"{c}_CODE" for c in LATE_CODES] + LATE_INPUTS[3:]
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    forest = fit_forest(RandomForestClassifier(numTrees=100, maxDepth=5, featureSubsetStrategy="sqrt", seed=SEED),
                        codes.transform(train), features)
    return PipelineModel(stages=[codes, assembler, forest])


def late_feature_names(kind: str) -> list[str]:
    """Input feature behind each vector slot of the classifier of ``kind``."""
    del kind
    return list(LATE_INPUTS)


def score_late(model: PipelineModel, rows: DataFrame, complete_only: bool = False) -> DataFrame:
    """Adds ``probability_late`` and ``predicted_late`` (probability > 0.5).

    A missing code counts as one unseen in training and a missing number as
    larger than any threshold of the trees. With ``complete_only``, rows with a
    missing input get NULL for both.
    """
    p = vector_to_array(F.col("probability"))[1]
    if complete_only:
        p = F.when(_complete(LATE_INPUTS), p)
    return model.transform(rows).withColumns({"probability_late": p, "predicted_late": p > 0.5})


def importance_table(model: PipelineModel, names: Sequence[str], label: str) -> DataFrame:
    """``(model, feature, importance, rank)`` from a fitted tree ensemble.

    Importances are normalized to sum to 1 and ranked descending, ties by name.
    The vector has one slot per input, so it is tiny.
    """
    weights = model.stages[-1].featureImportances.toArray().tolist()
    total = sum(weights) or 1.0
    rows = sorted(((n, w / total) for n, w in zip(names, weights)), key=lambda r: (-r[1], r[0]))
    data = [(label, n, float(w), i + 1) for i, (n, w) in enumerate(rows)]
    session = SparkSession.getActiveSession()
    return session.createDataFrame(data, "model string, feature string, importance double, rank int")

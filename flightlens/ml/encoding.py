"""Categorical encoders as Spark ML stages.

Each fitted encoder holds a table of its categories and their encoded values,
saved with the model as Parquet, and joins it to the rows it encodes. The
planner broadcasts a small table and shuffles a large one, so a vocabulary may
have any size. ``transform`` runs no job and works on streaming DataFrames;
the stages save and load with the rest of a ``Pipeline``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlens.functions.columns import time_angle
from flightlens.operators.ranking import with_running_total
from flightlens.session import stage_table

# Smoothing of the target encoder: weight of a category's own mean is
# 1 / (1 + exp(-(n - MIN_SAMPLES_LEAF) / SMOOTHING)).
MIN_SAMPLES_LEAF = 20
SMOOTHING = 10.0


class _HasCols(Params):
    inputCols = Param(Params._dummy(), "inputCols", "columns to encode",
                      typeConverter=TypeConverters.toListString)
    outputCols = Param(Params._dummy(), "outputCols", "encoded columns",
                       typeConverter=TypeConverters.toListString)

    def _io(self) -> list[tuple[str, str]]:
        return list(zip(self.getOrDefault(self.inputCols), self.getOrDefault(self.outputCols)))


# --- tables of categories ---------------------------------------------------------------

class _TableWriter(DefaultParamsWriter):
    """Saves the parameters and, beside them, the table of categories."""

    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.table.write.parquet(f"{path}/categories")


class _TableReader(DefaultParamsReader):
    def load(self, path: str) -> _TableModel:
        model = super().load(path)
        model.table = SparkSession.active().read.parquet(f"{path}/categories")
        return model


class _TableModel(Model, _HasCols, MLReadable, MLWritable):
    """A model with a ``table`` of ``(feature, value, encoded)`` rows, one per category."""

    table: DataFrame

    def write(self) -> _TableWriter:
        return _TableWriter(self)

    @classmethod
    def read(cls) -> _TableReader:
        return _TableReader(cls)

    def _encode(self, df: DataFrame, dtype: str, default: float | int | None,
                feature_of: dict[str, str] | None = None) -> DataFrame:
        """Join the encoded value of every input column; NULL and unknown codes get ``default``."""
        for inp, out in self._io():
            feature = (feature_of or {}).get(inp, inp)
            codes = self.table.where(F.col("feature") == feature).select(
                F.col("value").alias("_value"), F.col("encoded").alias("_encoded"))
            value = F.coalesce(F.col("_encoded"), F.lit(default)).cast(dtype)
            df = (df.join(codes, F.col(inp) == F.col("_value"), "left")
                    .withColumn(out, value).drop("_value", "_encoded"))
        return df


# --- cyclical time ------------------------------------------------------------------

class CyclicalTimeEncoder(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Sine and cosine of a clock minute (2*pi*m/1440); drops the minute column.

    A missing minute maps to the centre of the circle (0, 0), which carries no
    time-of-day information.
    """

    inputCol = Param(Params._dummy(), "inputCol", "minute of day column",
                     typeConverter=TypeConverters.toString)
    prefix = Param(Params._dummy(), "prefix", "prefix of the sine and cosine columns",
                   typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCol: str = "CRS_DEP_TIME_MINUTES", prefix: str = "dep_time"):
        super().__init__()
        self._setDefault(inputCol="CRS_DEP_TIME_MINUTES", prefix="dep_time")
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        col, prefix = self.getOrDefault(self.inputCol), self.getOrDefault(self.prefix)
        angle = time_angle(col)
        return df.withColumns({f"{prefix}_sin": F.coalesce(F.sin(angle), F.lit(0.0)),
                               f"{prefix}_cos": F.coalesce(F.cos(angle), F.lit(0.0))}).drop(col)


# --- smoothed target means --------------------------------------------------------------

class TargetEncoderModel(_TableModel):
    """Replaces each code by its smoothed mean target; unseen and NULL codes by
    the global mean."""

    globalMean = Param(Params._dummy(), "globalMean", "mean target of the fit rows",
                       typeConverter=TypeConverters.toFloat)

    def _transform(self, df: DataFrame) -> DataFrame:
        return self._encode(df, "double", self.getOrDefault(self.globalMean))


class TargetEncoder(Estimator, _HasCols, DefaultParamsReadable, DefaultParamsWritable):
    """Smoothed target-mean encoder (Micci-Barreca 2001).

    ``encoded = lam * category_mean + (1 - lam) * global_mean`` with
    ``lam = 1 / (1 + exp(-(n - 20) / 10))``. Statistics are computed with one
    grouped aggregate over the fit rows.
    """

    labelCol = Param(Params._dummy(), "labelCol", "target column",
                     typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCols: Sequence[str] = (), outputCols: Sequence[str] = (),
                 labelCol: str = "label"):
        super().__init__()
        self._setDefault(labelCol="label")
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> TargetEncoderModel:
        label = self.getOrDefault(self.labelCol)
        stats = target_statistics(df, [i for i, _ in self._io()], label)
        model = TargetEncoderModel()
        model.table = stage_table(stats.select("feature", "value", "encoded"), "target-means")
        model._set(inputCols=self.getOrDefault(self.inputCols),
                   outputCols=self.getOrDefault(self.outputCols),
                   globalMean=float(df.agg(F.avg(label)).first()[0] or 0.0))
        return model


def smoothing_weight(n: F.Column) -> F.Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-(n - F.lit(MIN_SAMPLES_LEAF)) / F.lit(SMOOTHING)))


def target_statistics(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """``(feature, value, n, category_mean, global_mean, encoded)`` per non-null code.

    The codes of all columns are stacked and grouped in one aggregate; the
    global mean is a scalar computed first.
    """
    global_mean = df.agg(F.avg(F.col(label).cast("double"))).first()[0]
    stacked = df.select(F.col(label).cast("double").alias("_y"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value"))
        for c in cols])))
    per = (stacked.where(F.col("value").isNotNull()).groupBy("feature", "value")
                  .agg(F.count("*").alias("n"), F.avg("_y").alias("category_mean")))
    per = per.withColumn("global_mean", F.lit(global_mean).cast("double"))
    lam = smoothing_weight(F.col("n"))
    return per.withColumn(
        "encoded", lam * F.col("category_mean") + (F.lit(1.0) - lam) * F.col("global_mean"))


# --- ordinal codes -----------------------------------------------------------------------

class OrdinalEncoderModel(_TableModel):
    """Replaces each code by its 0-based position in a sorted vocabulary.

    ``vocabularyOf`` maps each input column to the name of its vocabulary (a
    feature of the table), so several columns can share one. Unknown and NULL
    codes give ``unknownValue`` (NULL by default).
    """

    vocabularyOf = Param(Params._dummy(), "vocabularyOf", "input column -> vocabulary name",
                         typeConverter=TypeConverters.identity)
    unknownValue = Param(Params._dummy(), "unknownValue", "code of unknown values or None",
                         typeConverter=TypeConverters.identity)

    def __init__(self):
        super().__init__()
        self._setDefault(unknownValue=None)

    def _transform(self, df: DataFrame) -> DataFrame:
        return self._encode(df, "int", self.getOrDefault(self.unknownValue),
                            self.getOrDefault(self.vocabularyOf))


def sorted_vocabulary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(value, encoded)``: the distinct non-null values of ``cols`` together with
    their 0-based position in code-point order."""
    codes = (df.select(F.explode(F.array(*[F.col(c).cast("string") for c in cols])).alias("value"))
               .where(F.col("value").isNotNull()).distinct())
    return with_running_total(codes, ["value"], "encoded")


def fit_ordinal_encoder(df: DataFrame, groups: dict[str, Sequence[str]],
                        suffix: str = "_CODE", unknown: int | None = None) -> OrdinalEncoderModel:
    """Fit shared vocabularies: ``groups`` maps a vocabulary name to its columns."""
    table, of = None, {}
    for name, cols in groups.items():
        part = sorted_vocabulary(df, cols).select(F.lit(name).alias("feature"), "value", "encoded")
        table = part if table is None else table.unionByName(part)
        of.update(dict.fromkeys(cols, name))
    model = OrdinalEncoderModel()
    model.table = stage_table(table, "vocabulary")
    model._set(inputCols=list(of), outputCols=[f"{c}{suffix}" for c in of],
               vocabularyOf=of, unknownValue=unknown)
    return model


# --- ordered target statistics ------------------------------------------------------------

PRIOR_WEIGHT = 1.0


# Most rows one hash bucket of a category should hold in a window partition.
ROWS_PER_BUCKET = 2_000_000


def ordered_target_statistics(df: DataFrame, cols: Sequence[str], label: str,
                              seed: int = 42, buckets: int | None = None,
                              prior_weight: float = PRIOR_WEIGHT) -> DataFrame:
    """Encode ``cols`` by ordered target statistics (Prokhorenkova et al. 2018).

    Rows are put in a seeded random order; each row sees only the labels of
    earlier rows of its category: ``(sum + a * prior) / (count + a)``. To keep a
    large category out of a single task, each category is split into
    ``buckets`` hash ranges: bucket totals are aggregated, their running offsets
    come from a window over the small (category, bucket) table, and the running
    sum inside each bucket is a window partitioned by (category, bucket).
    Output columns are named ``<col>_TS``. Without ``buckets``, there are at
    least 64 and enough that a category holding every row would put about
    ``ROWS_PER_BUCKET`` rows in a bucket.
    """
    if buckets is None:
        buckets = max(64, math.ceil(df.count() / ROWS_PER_BUCKET))
    y = F.col(label).cast("double")
    prior = df.agg(F.avg(y)).first()[0] or 0.0
    order = F.xxhash64(F.col("LEG_ID"), F.lit(seed))
    out = df.withColumn("_order", order).withColumn("_bucket", F.pmod(F.col("_order"), F.lit(buckets)))
    for c in cols:
        totals = (out.groupBy(c, "_bucket").agg(F.sum(y).alias("_bs"), F.count("*").alias("_bn")))
        wb = Window.partitionBy(c).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
        offsets = totals.select(c, "_bucket",
                                F.coalesce(F.sum("_bs").over(wb), F.lit(0.0)).alias("_off_s"),
                                F.coalesce(F.sum("_bn").over(wb), F.lit(0)).alias("_off_n"))
        wr = (Window.partitionBy(c, "_bucket").orderBy("_order", "LEG_ID")
                    .rowsBetween(Window.unboundedPreceding, -1))
        out = (out.withColumns({"_rs": F.coalesce(F.sum(y).over(wr), F.lit(0.0)),
                                "_rn": F.coalesce(F.count(F.lit(1)).over(wr), F.lit(0))})
                  .join(offsets, [c, "_bucket"], "left"))
        s = F.col("_rs") + F.coalesce(F.col("_off_s"), F.lit(0.0))
        n = F.col("_rn") + F.coalesce(F.col("_off_n"), F.lit(0))
        stat = (s + F.lit(prior_weight * prior)) / (n + F.lit(prior_weight))
        out = out.withColumn(f"{c}_TS", F.when(F.col(c).isNull(), F.lit(prior)).otherwise(stat)) \
                 .drop("_rs", "_rn", "_off_s", "_off_n")
    return out.drop("_order", "_bucket")


class OrderedTargetModel(_TableModel):
    """Scoring side of ordered target statistics: whole-training-set statistics
    ``(sum + a * prior) / (count + a)``, the prior for unseen and NULL codes."""

    prior = Param(Params._dummy(), "prior", "mean label of the training rows",
                  typeConverter=TypeConverters.toFloat)

    def _transform(self, df: DataFrame) -> DataFrame:
        return self._encode(df, "double", self.getOrDefault(self.prior))


def fit_ordered_target_model(df: DataFrame, cols: Sequence[str], label: str,
                             prior_weight: float = PRIOR_WEIGHT) -> OrderedTargetModel:
    y = F.col(label).cast("double")
    prior = float(df.agg(F.avg(y)).first()[0] or 0.0)
    stacked = df.select(y.alias("_y"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in cols])))
    statistic = (F.sum("_y") + F.lit(prior_weight * prior)) / (F.count("*") + F.lit(prior_weight))
    model = OrderedTargetModel()
    model.table = stage_table(stacked.where(F.col("value").isNotNull()).groupBy("feature", "value")
                                     .agg(statistic.alias("encoded")), "target-statistics")
    model._set(inputCols=list(cols), outputCols=[f"{c}_TS" for c in cols], prior=prior)
    return model

"""Prepares the documents of a data folder for training, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is
written as Parquet and read again as the documents of the next one. All but the
last keep the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm import jaccard_join, jobs, secrets
from flightlens.session import stage_table, table_path


def _only(docs: DataFrame, keys: DataFrame) -> DataFrame:
    return docs.join(keys.select(F.col("doc_id").alias("kept_id")).distinct(), F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes documents that the toxicity classifier rejects."""
    scores = jobs.toxicity_scores(docs, spark.read.parquet(table_path(folder, "labels")))
    return _only(docs, scores.filter("predicted = 0"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of similar ones: that with the least id."""
    return _only(docs, jaccard_join.similar_documents(docs).filter("doc_id <=> component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes documents of which benchmark passages make up a twentieth or more."""
    found = jobs.benchmark_overlap(docs, spark.read.parquet(table_path(folder, "benchmark")))
    return _only(docs, found.filter("not contaminated"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces credentials in the texts and corrects their lengths."""
    clean = secrets.redact(docs, jobs.credentials(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places every remaining document in training sequences."""
    return jobs.packed_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("n-gram jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("secret scans", redact_secrets),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents table and returns the last stage's result."""
    docs = jobs.documents(spark, folder)
    for name, stage in STAGES[:-1]:
        docs = stage_table(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)

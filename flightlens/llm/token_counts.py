"""Token counts of documents, kept in a cache by content and tokenizer.

A count is stored under two digests: that of the content and that of the
tokenizer's file. Counting a table joins its digests to the stored counts,
encodes one document of each content that is not stored yet, and appends those
counts to the cache. Copies and later deliveries are never encoded again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm.tokens import encoder
from flightlens.session import fresh_dir

CACHE_SCHEMA = "content binary, tokenizer string, n_tokens long"


def tokenizer_version(path: str) -> str:
    """Digest of a tokenizer's file: counts by another version are not mixed in."""
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()


def stored_counts(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """One count per content that ``cache`` holds for a tokenizer version; none if there is no cache yet."""
    try:
        stored = spark.read.schema(CACHE_SCHEMA).parquet(cache)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], CACHE_SCHEMA)
    return (stored.filter(F.col("tokenizer") == version)
            .groupBy("content").agg(F.max("n_tokens").alias("n_tokens")))


def encode_counts(texts: DataFrame, tokenizer: str, version: str) -> DataFrame:
    """Cache rows for a DataFrame of ``content`` digests and their ``text``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            counts = [len(ids) for ids in encode(batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([version] * len(counts), pa.string()), pa.array(counts, pa.int64())],
                names=["content", "tokenizer", "n_tokens"])

    return texts.select("content", "text").mapInArrow(count, CACHE_SCHEMA)


def count_tokens(docs: DataFrame, tokenizer: str, cache: str | None = None, key: str = "doc_id",
                 text: str = "text", normalise: Column | None = None) -> DataFrame:
    """Bytes and tokens of every document: the key, ``n_bytes`` and ``n_tokens``.

    ``tokenizer`` is the path of a tokenizers file. ``cache`` is a folder of
    Parquet files shared by the cluster; without one, a new cache is begun.
    ``normalise`` replaces the text by a form that the tokenizer encodes alike.

    A null text counts as empty, with 0 bytes and tokens. Rows with equal or null
    keys each get their own row; rows with equal key and text may be encoded once each.
    An empty table gives no rows. Other columns are
    not read, whatever their names.
    """
    spark = docs.sparkSession
    cache = cache or fresh_dir(spark, "token-counts")
    version = tokenizer_version(tokenizer)
    content = F.coalesce(F.col(text) if normalise is None else normalise, F.lit(""))
    rows = docs.select(F.col(key).alias("key"), content.alias("text"))
    rows = rows.withColumn("content", F.unhex(F.sha2("text", 256)))
    # Only digests and keys are compared; texts move once, for the contents to encode.
    first = (rows.select("key", "content")
             .join(stored_counts(spark, cache, version), "content", "left_anti")
             .groupBy("content").agg(F.min("key").alias("key")))
    missing = rows.join(
        first.select(F.col("key").alias("first_key"), F.col("content").alias("first_content")).hint("shuffle_hash"),
        F.col("key").eqNullSafe(F.col("first_key")) & (F.col("content") == F.col("first_content")), "left_semi")
    encode_counts(missing, tokenizer, version).write.mode("append").parquet(cache)
    return (rows.select("key", "content", F.octet_length("text").cast("long").alias("n_bytes"))
            .join(stored_counts(spark, cache, version), "content")
            .select(F.col("key").alias(key), "n_bytes", "n_tokens"))

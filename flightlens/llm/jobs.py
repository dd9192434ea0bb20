"""Jobs over the tables of a data folder: each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm import (
    collocations,
    fingerprints,
    jaccard_join,
    packing,
    phrase_index,
    rendering,
    repeats,
    secrets,
    token_counts,
    toxicity,
    warc,
)
from flightlens.session import fresh_dir, table_path

#: The tokenizer that jobs count and pack tokens with, in the folder that TOKENIZER_DIR names.
TOKENIZER = "byte_bpe_50k.json"
#: Documents with more tokens than this do not fit the smallest training context.
TOKEN_LIMIT = 512


def tokenizer_path() -> str:
    """The default tokenizer's file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table."""
    return spark.read.parquet(table_path(folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit."""
    counts = token_counts.count_tokens(documents(spark, folder), tokenizer_path())
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 1024 tokens, with a checksum of its token ids."""
    return packed_sequences(documents(spark, folder))


def packed_sequences(docs: DataFrame) -> DataFrame:
    """Places of the given documents' tokens, each document closed by token 2, in sequences of 1024."""
    pieces = packing.token_pieces(docs, tokenizer_path(), length=1024, end_id=2)
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(pieces, capacity=1024)


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Words of each document that a benchmark also has, 13 in a row; a twentieth of its words contaminates it."""
    found = phrase_index.find_phrases(docs, benchmark, window=13)
    return (found.withColumn("n_hit", phrase_index.hit_words())
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
                    ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated")))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's overlap with the benchmark table."""
    return benchmark_overlap(documents(spark, folder), spark.read.parquet(table_path(folder, "benchmark")))


def similar_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return jaccard_join.similar_documents(documents(spark, folder))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """A toxicity score of every document, learned from three quarters of the labelled ones."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    model = toxicity.train(docs, labels.filter(~held_out))
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score."""
    return toxicity_scores(documents(spark, folder), spark.read.parquet(table_path(folder, "labels")))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines and sentences that earlier ones have."""
    return repeats.remove_repeats(documents(spark, folder))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, and how it withstands a change of half the text."""
    return fingerprints.compare_edits(documents(spark, folder))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every value in the documents that may be a credential, and whether it is one."""
    return credentials(documents(spark, folder))


def credentials(docs: DataFrame) -> DataFrame:
    """Possible credentials of the given documents, judged with a dictionary of their own common words."""
    words = secrets.common_words(docs)
    return secrets.find_secrets(docs, secrets.train(secrets.example_findings(docs.sparkSession), words=words), path="source", words=words)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page."""
    return rendering.page_text(spark.read.parquet(table_path(folder, "pages")))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to WARC archives in the shared folder and reads back how each was stored.

    The pages table has no crawl times, so records are dated to the start of 2018.
    """
    pages = spark.read.parquet(table_path(folder, "pages"))
    target = fresh_dir(spark, "web-archive")
    warc.write_archives(pages, target, date="2018-01-01T00:00:00Z")
    kind = pages.schema["page_id"].dataType
    return warc.read_archives(spark, target, payloads=False).select(
        F.col("key").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words most attract each other."""
    return collocations.collocations(documents(spark, folder))

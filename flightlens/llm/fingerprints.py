"""I-Match fingerprints: hashes of a document's terms of middling document frequency.

Very common terms say nothing about a text and rare ones change with small edits, so
only terms within a band of inverse document frequency form the lexicon. Each of many
randomised subsets of it, from dense to sparse, gives one hash of the document's sorted
distinct terms. Likeness is the share of equal hashes among the subsets either text uses.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightlens.llm.arrays import ALPHANUMERIC, lower_ascii, scramble, text_groups, utf8, words

#: Subsets of the lexicon: for each share, one in 16, 32 ... 512 terms, so many.
SHARES, EACH = tuple(range(4, 10)), 12
#: Least and greatest share of documents with a term of the lexicon. The least bounds
#: the lexicon: texts with t distinct terms on average have at most t / LEAST such terms.
LEAST, MOST = 0.001, 0.2
_SALTS = scramble(np.arange(1, EACH * len(SHARES) + 1)) | np.uint64(1)
_REST = np.repeat(64 - np.array(SHARES, np.uint64), EACH)


def lexicon(docs: DataFrame, text: str = "text", least: float = LEAST, most: float = MOST) -> np.ndarray:
    """Hashes of all terms whose share of documents lies within the band, counted over every document."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(0))
            found = []
            for i, j in text_groups(offsets):
                _, _, hashes, begins = words(lower_ascii(data[offsets[i]:offsets[j]]), offsets[i:j + 1] - offsets[i], ALPHANUMERIC)
                found += [np.unique(hashes[a:b]) for a, b in zip(begins[:-1], begins[1:])]
            terms, n = np.unique(np.concatenate([*found, np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(n, pa.int64())], names=["term", "n"])

    total = docs.count()
    band = docs.select(text).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    rows = band.filter(F.col("n").between(max(2, least * total), max(2, most * total))).select("term").toPandas()
    return np.sort(rows["term"].to_numpy(np.int64).view(np.uint64))


def fingerprint(text: str, terms: np.ndarray) -> np.ndarray:
    """One 32-bit hash for each subset of the lexicon ``terms``; 0 where the text has none of its terms."""
    data = np.frombuffer(text.encode(), np.uint8)
    found = np.unique(words(lower_ascii(data), np.array([0, len(data)]), ALPHANUMERIC)[2])
    if len(terms):
        found = found[terms[np.minimum(np.searchsorted(terms, found), len(terms) - 1)] == found]
    hashes = np.zeros(len(_SALTS), np.uint64)
    if len(found) and len(terms):
        for at in range(0, len(found), 4096):
            mixed = scramble(found[at:at + 4096, None] ^ _SALTS)
            hashes += np.where(mixed >> _REST == 0, mixed * _SALTS | np.uint64(1), np.uint64(0)).sum(axis=0, dtype=np.uint64)
        hashes = np.where(hashes == 0, hashes, scramble(hashes) >> np.uint64(32) | np.uint64(1))
    return hashes.astype(np.uint32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal hashes among the subsets that either fingerprint uses; 1 if neither uses any."""
    used = (a != 0) | (b != 0)
    return float((a == b)[used].mean()) if used.any() else 1.0


def compare_edits(docs: DataFrame, key: str = "doc_id", text: str = "text", block_rows: int = 5_000) -> DataFrame:
    """Fingerprints of every document and of a half-edited copy of it, and their likeness.

    The copy's last half is replaced by the start of the next document by key (of the
    first, after the last). Blocks of consecutive keys are compared in parallel; the first
    document of each block is also sent to the block before. Keys are unique numbers. Null
    texts count as empty.
    """
    terms = docs.sparkSession.sparkContext.broadcast(lexicon(docs, text))
    rows = docs.select(F.col(key), F.coalesce(text, F.lit("")).alias("text"))
    blocks = max(1, docs.count() // block_rows)
    shares = [i / blocks for i in range(blocks)]
    heads = sorted(set(rows.agg(F.percentile_approx(key, shares, 100_000)).first()[0] or []) | set(rows.agg(F.min(key)).first()) - {None})
    bounds = F.array(*(F.lit(h) for h in heads)) if heads else F.array(F.lit(0))
    own = F.size(F.filter(bounds, lambda h: h <= F.col(key)))
    before = F.when(own > 1, own - 1).otherwise(F.lit(len(heads)))
    entry = F.array(F.struct(own.alias("block"), F.lit(False).alias("last")))
    dealt = rows.withColumn("at", F.explode(F.when(F.array_contains(bounds, F.col(key)), F.concat(
        entry, F.array(F.struct(before.alias("block"), F.lit(True).alias("last"))))).otherwise(entry)))
    dealt = dealt.select(F.col("at.block").alias("block"), F.col("at.last").alias("last"), key, "text")
    schema = (StructType([docs.schema[key]]).add("n_chars", "long").add("edited_sha256", "string").add("fingerprint", "string")
              .add("edited_fingerprint", "string").add("near_edited", "double").add("near_next", "double"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            out: list[tuple] = []
            for last, name, content in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
                mark = fingerprint(content, terms.value)
                if held is not None:
                    id_, text_, own_mark = held
                    half = len(text_) // 2
                    edited = text_[:len(text_) - half] + content[:half]
                    edited_mark = fingerprint(edited, terms.value)
                    out.append((id_, len(text_), hashlib.sha256(edited.encode()).hexdigest(), own_mark.tobytes().hex(),
                                edited_mark.tobytes().hex(), likeness(own_mark, edited_mark), likeness(own_mark, mark)))
                held = None if last else (name, content, mark)
            columns = list(zip(*out)) or [[]] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (
                batch.schema.field(2).type, pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()))], names=schema.names)

    return dealt.repartition(max(1, len(heads)), "block").sortWithinPartitions("block", "last", key).mapInArrow(compare, schema)

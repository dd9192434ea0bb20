"""Removal of passages that earlier documents have already.

Texts are cut into lines and sentences. Each long one is a passage; a short one forms
passages with as many of its neighbours, after and before it, as make up the least length.
The passages' normalised digests are grouped over all documents; the occurrence in the
document with the least key stays, the first within it, and all others are removed. So
every removed sentence has an equal one that stays. Removed spans keep their original
character offsets.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: A line or sentence with the space after it; full stops of other scripts count too.
UNIT = re.compile(r"[^\n.!?。！？｡؟۔।]*[.!?。！？｡؟۔।]*\s*")


def passages(text: str, least_words: int, least_chars: int) -> Iterator[tuple[int, int, int]]:
    """Digest, start and end of each passage of at least ``least_words`` words or ``least_chars`` characters, case and spacing aside."""
    units = [(words, " ".join(words), m.start(), m.end()) for m in UNIT.finditer(text) if (words := m[0].lower().split())]
    found = set()
    for i, (words, plain, _, _) in enumerate(units):
        if len(words) >= least_words or len(plain) >= least_chars:
            found.add((i, i))
            continue
        for step in (1, -1):
            n_words, n_chars, j = len(words), len(plain), i + step
            while 0 <= j < len(units):
                n_words, n_chars = n_words + len(units[j][0]), n_chars + 1 + len(units[j][1])
                if n_words >= least_words or n_chars >= least_chars:
                    found.add((min(i, j), max(i, j)))
                    break
                j += step
    for i, j in found:
        digest = hashlib.blake2b(" ".join(u[1] for u in units[i:j + 1]).encode(), digest_size=8).digest()
        yield int.from_bytes(digest, "little", signed=True), units[i][2], units[j][3]


def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = 6, least_chars: int = 20) -> DataFrame:
    """``start`` and ``end`` of every repeated passage to remove, by key; they may overlap. Null texts have none.

    Rows with equal keys count as one document. A null key ranks before all others.
    """
    schema = StructType([docs.schema[key]]).add("digest", "long").add("start", "integer").add("end", "integer")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                rows = [(i, *u) for i, t in enumerate(part.column(1).to_pylist()) if t for u in passages(t, least_words, least_chars)]
                if rows:
                    which, digests, starts, ends = zip(*rows)
                    yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(which)), pa.array(digests, pa.int64()),
                                                      pa.array(starts, pa.int32()), pa.array(ends, pa.int32())], names=schema.names)

    found = docs.select(key, text).mapInArrow(cut, schema)
    place = F.struct(F.col(key), F.col("start"))
    first = found.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    return found.join(first, "digest").filter(~place.eqNullSafe(F.col("first"))).select(key, "start", "end")


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = 6, least_chars: int = 20) -> DataFrame:
    """The key, the text ``kept`` and the ``removed`` spans (start and end in the original, apart and in order) of every document."""
    spans = repeated_spans(docs, key, text, least_words, least_chars)
    spans = spans.groupBy(F.col(key).alias("__key")).agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("removed"))
    joined = docs.select(F.col(key), F.col(text).alias("__text")).join(spans, F.col(key).eqNullSafe(F.col("__key")), "left")
    schema = StructType([docs.schema[key]]).add("kept", "string").add("removed", spans.schema["removed"].dataType)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for whole, gone in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                parts, at, merged = [], 0, []
                for span in gone:
                    if merged and span["start"] <= at:
                        merged[-1]["end"] = at = max(at, span["end"])
                    else:
                        parts.append((whole or "")[at:span["start"]])
                        merged.append(span)
                        at = span["end"]
                kept.append("".join(parts) + (whole or "")[at:])
                removed.append(merged)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.string()), pa.array(removed, batch.schema.field(2).type)], names=schema.names)

    return joined.select(key, "__text", F.coalesce("removed", F.array().cast(schema["removed"].dataType)).alias("removed")).mapInArrow(cut, schema)

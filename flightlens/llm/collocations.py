"""Frequent phrases whose words occur together more often than their parts suggest.

Phrases are mined by length, from relations of their occurrences. A relation holds, in
text order, the words of every stretch in which the frequent phrases of one length start
at adjacent positions. Joining it with itself one position further gives the occurrences
of the next length, which are counted over all documents; those of frequent phrases form
the next relation. Relations and counts are written tables, so a lost executor costs
only its own part.

Phrases are counted twice. All of them are counted by a part of a 64-bit key, which travels in
blocks of many keys; that finds the keys which occur often enough. Only phrases with such a key are
then counted by their words, which is exact. Tasks learn the frequent keys from a bitmap of
fixed size. It may let rare phrases through, which their exact counts remove.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.llm.arrays import byte_class, lower_ascii, scramble, text_groups, utf8, words
from flightlens.session import stage_table

#: Words lie between white space and these marks; all but space and tab also end a piece.
BREAKS = b".,;:!?\n\v\f\r"
WORDS = byte_class((0x20, 0x20), (0x09, 0x0D), *((c, c) for c in b".,;:!?"))
LONGEST = 5
#: The bitmap of frequent phrases has 2 to this power bits (16 MB).
FILTER_BITS = 27
#: Bytes of text that a task counts at once.
CHUNK = 1 << 23
#: Bytes of text, or of words in a relation, whose keys are counted together.
BUCKET_BYTES = 1 << 25
_PAGE = 32768  # bits in one of Spark's bitmaps
BLOCKS = "bucket int, keys binary, counts binary"


def _language(name: str) -> np.uint64:
    return np.uint64(int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little"))


def _marks(names: list[str]) -> np.ndarray:
    return np.array([_language(n) for n in names], np.uint64)


def phrase_keys(language: np.ndarray, parts: list[np.ndarray]) -> np.ndarray:
    """A 64-bit key of each phrase, from its language and its words in order."""
    return reduce(lambda key, part: scramble(key * np.uint64(3) + part), parts, language)


def tally(language: np.ndarray, parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each distinct phrase occurs once, its key and its number of occurrences.

    Phrases are told apart by their words; if two had one key, they would only be listed more than once.
    """
    keys = phrase_keys(language, parts)
    order = np.argsort(keys)
    fresh = np.zeros(len(order), bool)
    fresh[:1] = True
    for column in (language, *parts):
        fresh[1:] |= column[order[1:]] != column[order[:-1]]
    at = np.flatnonzero(fresh)
    return order[at], keys[order[at]], np.diff(np.append(at, len(order)))


def packed(keys: np.ndarray, buckets: int) -> pa.RecordBatch:
    """A block for each of ``buckets`` ranges of keys that has any, with the distinct last 32 bits of its keys and their counts."""
    low = np.uint64(32)
    found, n = np.unique(_bucket(keys, buckets) << low | keys & np.uint64(0xFFFFFFFF), return_counts=True)
    bucket, found, n = found >> low, found.astype(np.uint32), n.astype(np.uint32)
    starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
    spans = list(zip(starts.tolist(), [*starts[1:].tolist(), len(found)]))
    return pa.RecordBatch.from_arrays([pa.array(bucket[starts].astype(np.int32)), pa.array([found[a:b].tobytes() for a, b in spans], pa.binary()),
                                       pa.array([n[a:b].tobytes() for a, b in spans], pa.binary())], names=["bucket", "keys", "counts"])


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)


def frequent_keys(blocks: DataFrame, least: int) -> DataFrame:
    """The last 32 bits of each key that occurs ``least`` times in all blocks together."""

    def merge(blocks: pa.Table) -> pa.Table:
        keys = np.frombuffer(b"".join(blocks["keys"].to_pylist()), np.uint32)
        n = np.frombuffer(b"".join(blocks["counts"].to_pylist()), np.uint32)
        order = np.argsort(keys)
        keys = keys[order]
        at = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        total = np.add.reduceat(n[order].astype(np.int64), at)
        return pa.table({"key": keys[at][total >= least].astype(np.int64)})

    return blocks.groupBy("bucket").applyInArrow(merge, "key long")


def _buckets(table: DataFrame, column: str) -> int:
    return max(1, -(-(table.agg(F.sum(F.octet_length(column))).first()[0] or 0) // BUCKET_BYTES))


class FrequentPhrases:
    """A bitmap of the keys of frequent phrases; membership has no misses and few false hits."""

    def __init__(self, phrases: DataFrame):
        slot = F.expr(f"(key & {(1 << FILTER_BITS) - 1}L) + 1")
        pages = (phrases.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("page"))
                 .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect())
        bits = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
        for page in pages:
            start = (page["page"] - 1) * _PAGE // 8
            bits[start:start + _PAGE // 8] = np.frombuffer(page["bits"], np.uint8)
        self.shared = phrases.sparkSession.sparkContext.broadcast(bits)

    def contain(self, keys: np.ndarray) -> np.ndarray:
        slots = keys & np.uint64((1 << FILTER_BITS) - 1)
        return (self.shared.value[(slots >> np.uint64(3)).astype(np.int64)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple]:
    """For parts of a batch of languages and texts: names and codes of the languages, bytes, and each word's start, end, id, text and piece."""
    names = batch.column(0).cast(pa.string()).fill_null("und").dictionary_encode()
    codes, names = names.indices.to_numpy(), names.dictionary.to_pylist()
    data, offsets = utf8(batch.column(1))
    ends_piece = np.zeros(256, bool)
    ends_piece[list(BREAKS)] = True
    for i, j in text_groups(offsets, CHUNK):
        part, places = lower_ascii(data[offsets[i]:offsets[j]]), offsets[i:j + 1] - offsets[i]
        starts, ends, ids, first = words(part, places, WORDS)
        owner = np.repeat(np.arange(j - i), np.diff(first))
        breaks = np.flatnonzero(ends_piece[part])
        yield names, codes[i:j], part, starts, ends, ids | np.uint64(1), owner, np.searchsorted(breaks, starts)


def word_keys(docs: DataFrame, lang: str, text: str) -> DataFrame:
    """Blocks of the keys of all words."""
    buckets = _buckets(docs, text)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for names, codes, _, _, _, ids, owner, _ in _chunks(batch):
                if len(ids):
                    yield packed(phrase_keys(_marks(names)[codes[owner]], [ids]), buckets)

    return docs.select(lang, text).mapInArrow(count, BLOCKS)


def count_words(docs: DataFrame, lang: str, text: str, frequent: FrequentPhrases, least: int) -> DataFrame:
    """``lang``, ``id``, ``word`` and count ``n`` of all words that occur ``least`` times; id 0 has the count of all words.

    Counts travel in blocks of many words. Two words with one id are an error.
    """
    buckets = _buckets(docs, text)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for names, codes, data, starts, ends, ids, owner, _ in _chunks(batch):
                if not len(ids):
                    continue
                marks, code = _marks(names), codes[owner]
                at, keys, n = tally(marks[code], [ids])
                kept = frequent.contain(keys)
                at, keys, n = at[kept], keys[kept], n[kept]
                total = np.bincount(code, minlength=len(names))
                used, raw = np.flatnonzero(total), data.tobytes()
                place = np.append(code[at].astype(np.int64) * buckets + _bucket(keys, buckets).astype(np.int64), used * buckets)
                order = np.argsort(place, kind="stable")
                rows = np.column_stack([np.append(ids[at].view(np.int64), 0 * used), np.append(n, total[used])])[order]
                found = pa.array([raw[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())] + [b""] * len(used), pa.binary()).cast(pa.string())
                place = place[order]
                edge = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
                yield pa.RecordBatch.from_arrays([
                    pa.array([names[c] for c in place[edge] // buckets], pa.string()), pa.array((place[edge] % buckets).astype(np.int32)),
                    pa.array([r.tobytes() for r in np.split(rows, edge[1:])], pa.binary()),
                    pa.ListArray.from_arrays(np.append(edge, len(place)).astype(np.int32), found.take(pa.array(order)))], names=["lang", "bucket", "counts", "words"])

    def merge(blocks: pa.Table) -> pa.Table:
        rows = np.frombuffer(b"".join(blocks["counts"].to_pylist()), np.int64).reshape(-1, 2)
        order = np.argsort(rows[:, 0])
        ids, found = rows[order, 0], pa.chunked_array(c.flatten() for c in blocks["words"].chunks).take(pa.array(order))
        fresh = np.append(True, ids[1:] != ids[:-1])
        if (~fresh[1:] & np.asarray(pc.not_equal(found.slice(1).combine_chunks(), found.slice(0, len(found) - 1).combine_chunks()))).any():
            raise ValueError("two words have the same 64-bit id")
        at = np.flatnonzero(fresh)
        total = np.add.reduceat(rows[order, 1], at)
        kept = (total >= least) | (ids[at] == 0)
        return pa.table({"lang": pa.array([blocks["lang"][0].as_py()] * int(kept.sum()), pa.string()), "id": ids[at][kept],
                         "word": found.take(pa.array(at[kept])), "n": total[kept]})

    counted = docs.select(lang, text).mapInArrow(count, "lang string, bucket int, counts binary, words array<string>")
    return counted.groupBy("lang", "bucket").applyInArrow(merge, "lang string, id long, word string, n long")


def _stretches(ids: np.ndarray, kept: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Words of all stretches of two or more adjacent kept phrases, a zero after each stretch, and where each stretch began."""
    edge = np.diff(np.concatenate([[0], kept.astype(np.int8), [0]]))
    first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1
    first, last = first[last > first], last[last > first]
    length = last - first + size + 1
    stop = np.cumsum(length)
    out = ids[np.minimum(np.repeat(first - stop + length, length) + np.arange(stop[-1] if len(stop) else 0), len(ids) - 1)] if len(stop) else ids[:0]
    out = out.copy()
    out[stop - 1] = 0
    return out, np.repeat(first, length)


def _relation(names: list[str], ids: np.ndarray, owner: np.ndarray, codes: np.ndarray) -> pa.RecordBatch:
    """One row of words per document that has any."""
    edge = np.flatnonzero(np.diff(owner, prepend=-1))
    places = pa.py_buffer((np.append(edge, len(ids)) * 8).astype(np.int32).tobytes())
    column = pa.Array.from_buffers(pa.binary(), len(edge), [None, places, pa.py_buffer(ids.tobytes())])
    return pa.RecordBatch.from_arrays([pa.array([names[c] for c in codes[owner[edge]]], pa.string()), column], names=["lang", "words"])


def word_relation(docs: DataFrame, lang: str, text: str, frequent: FrequentPhrases) -> DataFrame:
    """``words`` of each document: all stretches of adjacent frequent words within pieces."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for names, codes, _, _, _, ids, owner, piece in _chunks(batch):
                marks = _marks(names)
                kept = frequent.contain(phrase_keys(marks[codes[owner]], [ids])) if len(ids) else np.zeros(0, bool)
                # A gap between pieces and documents keeps their words from being adjacent.
                gap = np.concatenate([[0], np.cumsum((np.diff(piece) != 0) | (np.diff(owner) != 0))]) if len(ids) else np.zeros(0, np.int64)
                place = np.arange(len(ids)) + gap
                spread, who = np.zeros(len(ids) + int(gap[-1]) + 1 if len(ids) else 0, np.uint64), np.zeros(len(ids) + int(gap[-1]) + 1 if len(ids) else 0, np.int64)
                spread[place], who[place] = ids, owner
                flags = np.zeros(len(spread), bool)
                flags[place] = kept
                found, began = _stretches(spread, flags, 1)
                if len(found):
                    yield _relation(names, found, who[began], codes)

    return docs.select(lang, text).mapInArrow(cut, "lang string, words binary")


def _windows(batch: pa.RecordBatch, size: int) -> tuple:
    """All words of a batch of a relation, where phrases of ``size`` words start, and the languages and rows of the words."""
    names = batch.column(0).dictionary_encode()
    rows = batch.column(1).to_pylist()
    ids = np.frombuffer(b"".join(rows), np.uint64)
    owner = np.repeat(np.arange(len(rows)), [len(r) // 8 for r in rows])
    last_break = np.concatenate([[0], np.cumsum(ids == 0)])
    n = max(0, len(ids) - size + 1)
    return names.dictionary.to_pylist(), names.indices.to_numpy(), ids, owner, np.flatnonzero(last_break[size:size + n] == last_break[:n])


def relation_keys(relation: DataFrame, size: int) -> DataFrame:
    """Blocks of the keys of all phrases of ``size`` words in the relation of the next shorter ones."""
    buckets = _buckets(relation, "words")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, codes, ids, owner, starts = _windows(batch, size)
            if len(starts):
                yield packed(phrase_keys(_marks(names)[codes[owner[starts]]], [ids[starts + i] for i in range(size)]), buckets)

    return relation.mapInArrow(count, BLOCKS)


def count_phrases(relation: DataFrame, size: int, frequent: FrequentPhrases, least: int) -> DataFrame:
    """``lang``, ``words`` (ids) and count ``n`` of all phrases of ``size`` words that occur ``least`` times.

    Counts travel in blocks too, each a table of phrases with a column for each word and one for the count.
    """
    buckets = _buckets(relation, "words")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, codes, ids, owner, starts = _windows(batch, size)
            marks = _marks(names)
            starts = starts[frequent.contain(phrase_keys(marks[codes[owner[starts]]], [ids[starts + i] for i in range(size)]))]
            if not len(starts):
                continue
            code, parts = codes[owner[starts]], [ids[starts + i] for i in range(size)]
            at, keys, n = tally(marks[code], parts)
            place = code[at].astype(np.int64) * buckets + _bucket(keys, buckets).astype(np.int64)
            order = np.argsort(place, kind="stable")
            place, rows = place[order], np.column_stack([*(p[at].view(np.int64) for p in parts), n])[order]
            edge = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
            yield pa.RecordBatch.from_arrays([
                pa.array([names[c] for c in place[edge] // buckets], pa.string()), pa.array((place[edge] % buckets).astype(np.int32)),
                pa.array([r.tobytes() for r in np.split(rows, edge[1:])], pa.binary())], names=["lang", "bucket", "phrases"])

    def merge(blocks: pa.Table) -> pa.Table:
        rows = np.frombuffer(b"".join(blocks["phrases"].to_pylist()), np.int64).reshape(-1, size + 1)
        rows = rows[np.lexsort(rows[:, :size].T)]
        at = np.flatnonzero(np.append(True, (rows[1:, :size] != rows[:-1, :size]).any(axis=1)))
        total = np.add.reduceat(rows[:, size], at)
        rows, total = rows[at][total >= least, :size], total[total >= least]
        words = pa.ListArray.from_arrays(np.arange(0, rows.size + 1, size, dtype=np.int32), rows.ravel())
        return pa.table({"lang": pa.array([blocks["lang"][0].as_py()] * len(rows), pa.string()), "words": words, "n": total})

    return relation.mapInArrow(count, "lang string, bucket int, phrases binary").groupBy("lang", "bucket").applyInArrow(merge, "lang string, words array<long>, n long")


def next_relation(relation: DataFrame, size: int, frequent: FrequentPhrases) -> DataFrame:
    """The relation with only those stretches in which frequent phrases of ``size`` words are adjacent."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, codes, ids, owner, starts = _windows(batch, size)
            kept = np.zeros(len(ids), bool)
            if len(starts):
                marks = _marks(names)
                kept[starts] = frequent.contain(phrase_keys(marks[codes[owner[starts]]], [ids[starts + i] for i in range(size)]))
            found, began = _stretches(ids, kept, size)
            if len(found):
                yield _relation(names, found, owner[began], codes)

    return relation.mapInArrow(cut, "lang string, words binary")


def frequent_phrases(docs: DataFrame, lang: str = "lang", text: str = "text", least: int = 100, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``least`` times, and the words.

    Phrases have ``lang``, ``words`` (ids) and ``n``; words have ``lang``, ``id`` (0: all words), ``word`` and ``n``.
    """
    frequent = FrequentPhrases(frequent_keys(word_keys(docs, lang, text), least))
    vocabulary = stage_table(count_words(docs, lang, text, frequent, least), "frequent-words")
    found = [vocabulary.filter("id <> 0").select("lang", F.array("id").alias("words"), "n")]
    relation = stage_table(word_relation(docs, lang, text, frequent), "occurrences", "zstd")
    for size in range(2, longest + 1):
        frequent = FrequentPhrases(frequent_keys(relation_keys(relation, size), least))
        found.append(stage_table(count_phrases(relation, size, frequent, least), "frequent-phrases"))
        if size < longest:
            relation = stage_table(next_relation(relation, size, frequent), "occurrences", "zstd")
    return reduce(DataFrame.unionByName, found), vocabulary


def score_phrases(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Phrases of two or more words with count ``a``, and ``l``, ``r`` and ``score`` of their weakest cut.

    A cut's score is 1000 times the phrase's count over what chance would give its two parts, rounded down;
    of equal cuts, that after the fewest words counts. Decimals keep the products exact.
    """
    longer = phrases.filter(F.size("words") > 1).withColumnRenamed("n", "a")
    cuts = longer.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1))).select(
        "lang", "words", "a", "k", F.slice("words", F.lit(1), F.col("k")).alias("head"), F.slice("words", F.col("k") + 1, F.size("words")).alias("tail"))
    heads = phrases.select("lang", F.col("words").alias("head"), F.col("n").alias("l"))
    tails = phrases.select("lang", F.col("words").alias("tail"), F.col("n").alias("r"))
    scored = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).join(totals.select("lang", "n"), "lang")
    score = F.expr("(cast(1000 as decimal(4,0)) * cast(a as decimal(16,0)) * cast(n as decimal(16,0))) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))")
    best = scored.groupBy("lang", "words").agg(F.min(F.struct(score.alias("score"), "k", "a", "l", "r", "n")).alias("cut"))
    return best.select("lang", "words", "cut.a", "cut.l", "cut.r", "cut.n", "cut.score")


def without_parts(scored: DataFrame, share: int = 100) -> DataFrame:
    """Drops phrases that lie within a longer one with at least ``share`` percent of their count."""
    spans = F.explode(F.expr("""flatten(transform(sequence(2, size(words) - 1), k ->
        transform(sequence(1, size(words) - k + 1), i -> slice(words, i, k))))""")).alias("words")
    within = (scored.filter(F.size("words") > 2).select("lang", spans, F.col("a").alias("longer"))
              .groupBy("lang", "words").agg(F.max("longer").alias("longer")))
    return scored.join(within, ["lang", "words"], "left").filter(F.col("longer").isNull() | (100 * F.col("longer") < share * F.col("a"))).drop("longer")


def collocations(docs: DataFrame, lang: str = "lang", text: str = "text", least: int = 100, longest: int = LONGEST, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by score, count and phrase, with their counts.

    Null languages are ``und``. Null and empty texts have no words; repeated rows count each time. Texts
    may have any length, and other columns don't matter. Without frequent phrases the result is empty.
    """
    phrases, vocabulary = frequent_phrases(docs, lang, text, least, longest)
    scored = stage_table(without_parts(stage_table(score_phrases(phrases, vocabulary.filter("id = 0")), "scored-phrases")), "phrases")
    # Ties stay until the phrases' texts are known.
    order = [F.desc("score"), F.desc("a")]
    leading = scored.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("place") <= top).drop("place")
    spelled = (leading.select("*", F.posexplode("words").alias("i", "id")).join(vocabulary.select("lang", "id", "word"), ["lang", "id"])
               .groupBy("lang", "words", "a", "l", "r", "n", "score").agg(F.array_sort(F.collect_list(F.struct("i", "word"))).alias("spelled")))
    named = spelled.withColumn("phrase", F.array_join("spelled.word", " "))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))
    return named.withColumn("rank", rank.cast("long")).filter(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

"""Finding test phrases in training documents with an FM-index per shard.

A shard is the Arrow batch of documents that a task holds. Its words become
numbers, and an FM-index over them (a suffix array's Burrows-Wheeler transform in
a wavelet tree, with sampled suffix positions) finds all phrases by backward
search, many at a time. Words that no phrase has cannot be part of an occurrence:
they only separate, and stretches too short for any phrase are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightlens.llm.arrays import ALPHANUMERIC, lower_ascii, text_groups, utf8, words

#: Bytes of phrase texts that a task holds at once; more are searched in turns.
PHRASE_BYTES = 16 << 20


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``text`` in order, by doubling the compared length; its last symbol is the least."""
    n, k = len(text), 1
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    while True:
        after = np.zeros(n, np.int64)
        after[:n - k] = rank[k:] + 1
        pair = rank * (n + 1) + after
        order = np.argsort(pair, kind="stable")
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.concatenate([[0], np.diff(pair[order]) > 0]))
        if rank[order[-1]] == n - 1 or k >= n:
            return order
        k *= 2


class FMIndex:
    """Searches a sequence of symbols (integers from 0 to ``symbols``, exclusive) for many phrases at once."""

    def __init__(self, text: np.ndarray, symbols: int, sample: int = 16):
        text = np.append(np.asarray(text, np.int64) + 1, 0)
        suffixes = suffix_array(text)
        self.size = len(text)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols + 1))])
        sampled = suffixes % sample == 0
        self.sampled, self.before = sampled, np.cumsum(sampled) - sampled
        self.positions = suffixes[sampled]
        # The wavelet tree: one bit vector a level, as counts of ones, with zeros moved ahead of ones.
        self.levels: list[tuple[int, np.ndarray, int]] = []
        row = text[suffixes - 1]
        for shift in reversed(range(max(1, int(symbols).bit_length()))):
            ones = (row >> shift) & 1
            self.levels.append((shift, np.concatenate([[0], np.cumsum(ones)]), int(len(row) - ones.sum())))
            row = np.concatenate([row[ones == 0], row[ones == 1]])

    def _rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each symbol stands before each place of the transform."""
        low = np.zeros(len(place), np.int64)
        for shift, ones, zeros in self.levels:
            one = (symbol >> shift) & 1 == 1
            low = np.where(one, zeros + ones[low], low - ones[low])
            place = np.where(one, zeros + ones[place], place - ones[place])
        return place - low

    def _previous(self, place: np.ndarray) -> np.ndarray:
        """The places of the suffixes that begin one symbol earlier."""
        low, at, symbol = np.zeros(len(place), np.int64), place, np.zeros(len(place), np.int64)
        for shift, ones, zeros in self.levels:
            one = ones[at + 1] > ones[at]
            symbol |= one.astype(np.int64) << shift
            low = np.where(one, zeros + ones[low], low - ones[low])
            at = np.where(one, zeros + ones[at], at - ones[at])
        return self.first[symbol] + at - low

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences of phrases, the rows of a matrix filled from the right: which phrase, and where it starts."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size, np.int64)
        for step in range(phrases.shape[1]):
            going = np.flatnonzero((lengths > step) & (low < high))
            if not len(going):
                break
            symbol = phrases[going, -1 - step].astype(np.int64) + 1
            low[going] = self.first[symbol] + self._rank(symbol, low[going])
            high[going] = self.first[symbol] + self._rank(symbol, high[going])
        found = np.maximum(high - low, 0)
        which = np.repeat(np.arange(len(phrases)), found)
        place = np.arange(len(which)) + np.repeat(low - np.cumsum(found) + found, found)
        start, steps = np.zeros(len(which), np.int64), 0
        waiting = np.arange(len(which))
        while len(waiting):
            known = self.sampled[place]
            start[waiting[known]] = self.positions[self.before[place[known]]] + steps
            waiting, place = waiting[~known], self._previous(place[~known])
            steps += 1
        return which, start


class Phrases:
    """Every window of ``window`` words of the given items, as numbers; a shorter item is one window."""

    def __init__(self, keys: list[str], texts: list[str], window: int):
        data, offsets = utf8(pa.array(texts, pa.string()))
        _, _, hashes, begins = words(lower_ascii(data), offsets, ALPHANUMERIC)
        self.vocabulary, symbols = np.unique(hashes, return_inverse=True)
        self.keys, rows = keys, {}
        for item, (a, b) in enumerate(zip(begins[:-1].tolist(), begins[1:].tolist())):
            for start in range(a, max(a, b - window) + 1 if b > a else a):
                rows.setdefault(tuple(symbols[start:min(b, start + window)].tolist()), set()).add(item)
        self.lengths = np.array([len(r) for r in rows], np.int64)
        self.shortest = int(self.lengths.min()) if rows else 0
        self.matrix = np.array([(0,) * (window - len(r)) + r for r in rows], np.int32).reshape(len(rows), window)
        self.counts = np.array([len(items) for items in rows.values()], np.int64)
        self.items = np.array([i for items in rows.values() for i in sorted(items)], np.int64)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word, -1 for words in no phrase."""
        if not len(self.vocabulary):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at, -1)


def _stretches(numbers: np.ndarray, begins: np.ndarray, shortest: int) -> np.ndarray:
    """Flags words within a run of phrase words, of one text, that is long enough for a phrase."""
    known = np.concatenate([[False], numbers >= 0, [False]])
    first, last = known[1:-1] & ~known[:-2], known[1:-1] & ~known[2:]
    edges = begins[1:-1][(begins[1:-1] > 0) & (begins[1:-1] < len(numbers))]
    first[edges] |= known[edges + 1]
    last[edges - 1] |= known[edges]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    long = ends - starts >= shortest
    change = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(change, starts[long], 1)
    np.add.at(change, ends[long], -1)
    return np.cumsum(change[:-1]) > 0


def search_shard(texts: pa.Array, phrases: Phrases) -> tuple[np.ndarray, dict[int, tuple[list[tuple[int, int]], set[str]]]]:
    """Words of each text; and for texts with occurrences, their merged byte spans in word units and the items."""
    data, offsets = utf8(texts)
    counts = np.zeros(len(texts), np.int64)
    kept: list[tuple[np.ndarray, ...]] = []
    for i, j in text_groups(offsets):
        low = offsets[i]
        starts, ends, hashes, begins = words(lower_ascii(data[low:offsets[j]]), offsets[i:j + 1] - low, ALPHANUMERIC)
        counts[i:j] = np.diff(begins)
        if phrases.shortest:
            numbers = phrases.numbers(hashes)
            at = np.flatnonzero(_stretches(numbers, begins, phrases.shortest))
            text = np.searchsorted(begins, at, side="right") - 1
            kept.append((numbers[at], text + i, at - begins[text], starts[at] + low - offsets[text + i], ends[at] + low - offsets[text + i]))
    hits: dict[int, tuple[list[tuple[int, int]], set[str]]] = {}
    if not kept or not sum(len(k[0]) for k in kept):
        return counts, hits
    numbers, text, word, start, end = map(np.concatenate, zip(*kept))
    apart = np.flatnonzero((np.diff(text) != 0) | (np.diff(word) != 1)) + 1
    symbols = len(phrases.vocabulary)
    place = np.arange(len(numbers)) + np.searchsorted(apart, np.arange(len(numbers)), side="right")
    which, found = FMIndex(np.insert(numbers, apart, symbols), symbols + 1).search(phrases.matrix, phrases.lengths)
    if not len(which):
        return counts, hits
    found = np.searchsorted(place, found)
    cover = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(cover, found, 1)
    np.add.at(cover, found + phrases.lengths[which], -1)
    hit = np.flatnonzero(np.cumsum(cover[:-1]) > 0)
    breaks = np.flatnonzero((np.diff(hit) != 1) | (np.diff(text[hit]) != 0) | (np.diff(word[hit]) != 1)) + 1
    for run in np.split(hit, breaks):
        a, b = run[0], run[-1]
        hits.setdefault(int(text[a]), ([], set()))[0].append((int(word[a]), int(word[b]) + 1, int(start[a]), int(end[b])))
    first = np.cumsum(phrases.counts) - phrases.counts
    number = phrases.counts[which]
    item = phrases.items[np.arange(number.sum()) + np.repeat(first[which] - np.cumsum(number) + number, number)]
    pairs = np.unique(np.repeat(text[found], number) * len(phrases.keys) + item)
    for t, i in zip((pairs // len(phrases.keys)).tolist(), (pairs % len(phrases.keys)).tolist()):
        hits[t][1].add(phrases.keys[i])
    return counts, hits


def merge_spans(spans: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Spans of words and their characters in order, with overlapping and adjoining ones joined."""
    merged: list[tuple[int, int, int, int]] = []
    for span in sorted(spans):
        if merged and span[0] <= merged[-1][1]:
            a = merged.pop()
            span = (a[0], max(a[1], span[1]), a[2], max(a[3], span[3]))
        merged.append(span)
    return merged


SPAN = "struct<word:int,word_end:int,start:int,end:int>"


def _searcher(phrases: Phrases, names: list[str], earlier: bool, more: bool):
    """The task that adds one turn's occurrences to rows of key, text and what ``earlier`` turns found."""
    span = pa.struct([("word", pa.int32()), ("word_end", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, hits = search_shard(batch.column(1), phrases)
            spans: list[list] = batch.column("spans").to_pylist() if earlier else [[] for _ in counts]
            spans = [[tuple(s.values()) for s in row] if row else [] for row in spans]
            items = batch.column("items").to_pylist() if earlier else [[] for _ in counts]
            for i, (found, keys) in hits.items():
                text = batch.column(1)[i].as_py().encode()
                characters = [(w, x, len(text[:a].decode()), len(text[:b].decode())) for w, x, a, b in found]
                spans[i], items[i] = merge_spans(spans[i] + characters), sorted({*items[i], *keys})
            columns = [batch.column(0), *[batch.column(1)] * more, pa.array(counts, pa.int64()),
                       pa.array([[dict(zip(("word", "word_end", "start", "end"), s)) for s in row] for row in spans], pa.list_(span)),
                       pa.array(items, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return search


def find_phrases(docs: DataFrame, items: DataFrame, window: int = 13, key: str = "doc_id", text: str = "text",
                 item_key: str = "item_id", item_text: str = "text", phrase_bytes: int = PHRASE_BYTES) -> DataFrame:
    """Occurrences in each document of any ``window`` consecutive words of any item.

    Words are runs of ASCII letters and digits and characters beyond ASCII, compared
    with A-Z in lower case. An item with fewer words is looked for as a whole. Returns
    the key, ``n_words``, ``spans`` (merged, as word and character positions) and
    ``items`` (the keys found, as strings). Null and wordless texts and items match
    nothing; every row of ``docs`` gives one row, repeated or null keys included.
    """
    items = items.select(F.col(item_key).cast("string").alias("key"), F.col(item_text).alias("text")).filter("key is not null and text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    turns = -(-size // phrase_bytes) or 1
    found = docs.select(F.col(key), F.col(text).alias("__text"))
    for turn in range(turns):
        rows = items.filter(F.pmod(F.xxhash64("key", "text"), F.lit(turns)) == turn).collect()
        phrases = Phrases([r["key"] for r in rows], [r["text"] for r in rows], window)
        more = turn + 1 < turns
        schema = StructType([docs.schema[key]])
        if more:
            schema = schema.add("__text", "string")
        schema = schema.add("n_words", "long")
        names = [*schema.names, "spans", "items"]
        kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema) + f", spans array<{SPAN}>, items array<string>"
        found = found.mapInArrow(_searcher(phrases, names, turn > 0, more), kept)
    return found


def hit_words(spans: str = "spans"):
    """Column: words within the spans."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["word_end"] - s["word"])

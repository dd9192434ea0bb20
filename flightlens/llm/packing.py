"""Packing of tokenized documents into as few fixed-length sequences as possible.

Documents are dealt at random into pools, and each pool is packed by best-fit
decreasing. Dual feasible functions give a lower bound on the sequences a pool
needs. A pool that meets its bound is certified and gives up only its emptiest
sequences; one with a gap gives up more. What pools give up is exchanged: it meets
in fewer, mixed pools and is packed again, until one pool holds the rest.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from flightlens.llm.tokens import encoder
from flightlens.session import stage_table

#: Documents packed together in one task.
POOL_ROWS = 20_000
#: Pools whose leftovers meet in one pool of the next exchange.
EXCHANGE = 8


def piece_lengths(n: int, length: int) -> list[int]:
    """Lengths of the pieces of ``n`` tokens: the remainder first, then whole sequences."""
    whole, rest = divmod(n, length)
    return [rest] * bool(rest) + [length] * whole


def token_pieces(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int | None = None,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every document, cut into pieces of at most ``length``.

    Returns the key, ``piece`` (from 0), ``start`` (tokens of the document before
    it), ``length`` and ``ids`` (little-endian unsigned 32-bit). ``end_id`` is
    appended to each document. Only documents longer than ``length`` are cut. A
    null text counts as empty: it gives the end token alone, or no piece.
    """
    schema = StructType([docs.schema[key]]).add("piece", "integer").add("start", "long").add("length", "long").add("ids", "binary")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        end = np.array([] if end_id is None else [end_id], "<u4")
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                rows: list[tuple] = []
                for i, ids in enumerate(encode(part.column(1).fill_null("").to_pylist())):
                    data, start = np.concatenate([ids.astype("<u4"), end]).tobytes(), 0
                    for piece, n in enumerate(piece_lengths(len(data) // 4, length)):
                        rows.append((i, piece, start, n, data[4 * start:4 * (start + n)]))
                        start += n
                if rows:
                    which, pieces, starts, lengths, ids = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0).take(pa.array(which)), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                         pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())], names=schema.names)

    return docs.select(key, text).mapInArrow(cut, schema)


def sequences_needed(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences that hold ``lengths``, by dual feasible functions.

    Such a function maps lengths so that whatever fits one sequence still does; the
    mapped total is then a bound. One family drops pieces under a threshold and rounds
    those that leave less than it up to a whole sequence; the other rounds to fractions.
    """
    if not len(lengths):
        return 0
    count = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    size = np.arange(capacity + 1, dtype=np.int64)
    number, total = np.cumsum(count), np.cumsum(count * size)
    least = np.arange(0, capacity // 2 + 1)
    below = np.where(least > 0, total[np.maximum(least - 1, 0)], 0)
    kept = total[capacity - least] - below + (number[-1] - number[capacity - least]) * capacity
    best = int(-(-kept.max() // capacity))
    for k in range(1, 33):
        share = (k + 1) * size
        mapped = np.where(share % capacity == 0, k * size, share // capacity * capacity)
        best = max(best, int(-(-(count * mapped).sum() // (k * capacity))))
    return best


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Sequence and offset of each piece, placed in the given order where the least room is left."""
    room_for: dict[int, list[int]] = defaultdict(list)
    rooms = 0  # bit r is set while some sequence has room for exactly r more tokens
    used, sequences, offsets = 0, [], []
    for n in lengths:
        if fitting := rooms >> n:
            room = n + (fitting & -fitting).bit_length() - 1
            at = room_for[room].pop()
            if not room_for[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, used
            used += 1
        sequences.append(at)
        offsets.append(capacity - room)
        if room > n:
            room_for[room - n].append(at)
            rooms |= 1 << (room - n)
    return sequences, offsets


def _pack_pool(lengths: np.ndarray, before: np.ndarray, offsets: np.ndarray, capacity: int,
               last: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Packs one pool: sequence, offset, whether repacked, and whether given up for an exchange, of each piece.

    ``before`` has the sequences of an earlier round, -1 if there was none; they stay
    unless packing anew needs fewer.
    """
    order = np.argsort(-lengths, kind="stable")
    sequences, places = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
    sequences[order], places[order] = best_fit(lengths[order].tolist(), capacity)
    old, which = np.unique(before, return_inverse=True)
    if anew := bool(old[0] < 0) or sequences.max() + 1 < len(old):
        which = sequences
    else:
        places = offsets
    fill = np.bincount(which, lengths).astype(np.int64)
    gap = len(fill) - sequences_needed(lengths, capacity)
    given = np.zeros(len(fill), bool)
    if not last:
        given[np.argsort(fill, kind="stable")[:max(1 + 4 * gap, len(fill) // EXCHANGE)]] = True
        given &= fill < capacity
    return which if anew else before, places, np.full(len(order), anew), given[which]


def _pool_packer(kept: list[str], length: str, capacity: int, turn: int, last: bool):
    """The function that packs one pool's rows in round ``turn``."""
    def packed(table: pa.Table) -> pa.Table:
        numbers = {name: table.column(name).to_numpy().astype(np.int64) for name in (length, "sequence_id", "offset", "__pool")}
        sequences, offsets, anew, is_open = _pack_pool(numbers[length], numbers["sequence_id"], numbers["offset"], capacity, last)
        first_id = (turn << 56) + (int(numbers["__pool"][0]) << 28)
        new = {"sequence_id": pa.array(np.where(anew, sequences + first_id, sequences), pa.int64()), "offset": pa.array(offsets, pa.int64()),
               "__pool": table.column("__pool"), "__open": pa.array(is_open, pa.bool_())}
        return pa.table({name: table.column(name) for name in kept} | new)

    return packed


def pack(pieces: DataFrame, capacity: int = 1024, length: str = "length", pool_rows: int = POOL_ROWS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens.

    Each sequence is filled from offset 0 without gaps. All other columns are kept, so
    pass narrow rows. Pieces without tokens or with a null length get nulls. Repeated
    rows are pieces of their own. Longer pieces raise an error.
    """
    if {"sequence_id", "offset"} & set(pieces.columns):
        pieces = pieces.drop("sequence_id", "offset")
    given = StructType(list(pieces.schema.fields))
    schema = (StructType(list(given.fields)).add("sequence_id", LongType()).add("offset", LongType())
              .add("__pool", IntegerType()).add("__open", "boolean"))
    # A random pool is stored with each piece, so a task run again deals no piece anew.
    staged = stage_table(pieces.withColumn("__deal", F.rand(7)), "pieces")
    sizes = F.col(length)
    total = staged.agg(F.count(F.when(sizes.between(1, capacity - 1), 1)).alias("n"), F.max(sizes).alias("most")).first()
    if total["most"] is not None and total["most"] > capacity:
        raise ValueError(f"a piece has {total['most']} tokens; sequences hold {capacity}")
    pools = max(1, -(-total["n"] // pool_rows))
    whole = staged.filter(sizes == capacity).select(
        *given.names, (F.monotonically_increasing_id() + F.lit(1 << 62)).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    nothing = staged.filter(sizes.isNull() | (sizes < 1)).select(
        *given.names, F.lit(None).cast("long").alias("sequence_id"), F.lit(None).cast("long").alias("offset"))
    result = whole.unionByName(nothing)
    waiting = staged.filter(sizes.between(1, capacity - 1)).select(
        *given.names, F.lit(-1).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
        F.floor(F.col("__deal") * pools).cast("int").alias("__pool"), F.lit(True).alias("__open"))
    turn = 0
    while True:
        last = pools == 1

        done = stage_table(waiting.groupBy("__pool").applyInArrow(_pool_packer(given.names, length, capacity, turn, last), schema), "packed")
        result = result.unionByName(done.filter(~F.col("__open")).select(*given.names, "sequence_id", "offset"))
        if last:
            return result
        turn, pools = turn + 1, -(-pools // EXCHANGE)
        waiting = done.filter("__open").withColumn("__pool", F.pmod("__pool", F.lit(pools)).cast("int"))

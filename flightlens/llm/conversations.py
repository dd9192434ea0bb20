"""Repair of conversations whose turns are damaged, at the least cost.

A whole conversation starts with at most one system turn, after which user and assistant
alternate, each answer included. Turns are kept, given another role, deleted or inserted.
The cheapest edits follow from a shortest path over four states: nothing yet, and after a
turn of each role. A turn's transition is a table of the cost and edits from state to state,
and tables combine by adding costs and keeping the least (a min-plus product). Equal turns in
a row are advanced by the binary powers of their table, which are kept for reuse.

Conversations are cut into blocks of bounded size along their turns. A block's table doesn't
depend on the others, so the blocks of one very long conversation are worked on in parallel;
only their tables meet in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flightlens.session import stage_table

START, SYSTEM, USER, ASSISTANT = STATES = range(4)
#: Costs of the edits; a truncated turn that stays costs one more. Letters sort as ties are broken.
DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
#: The state after each role's turn, by the states in which it may stand.
FOLLOWS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: What ends a conversation that stops in each state, an answer that is missing.
ENDINGS = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
BLOCK_TURNS, BLOCK_CHARS = 2_000, 1 << 20

Table = tuple[tuple[tuple[int, str] | None, ...], ...]


def _next(state: int) -> int:
    """The state after an inserted turn, or one given another role, which are never system turns."""
    return ASSISTANT if state == USER else USER


def _least(options: Iterable[tuple[int, str]]) -> tuple[int, str] | None:
    return min(options, default=None)


def transition(turn: str) -> Table:
    """Costs and edits for one turn, with what is inserted before it.

    A turn is the first letter of its role, in upper case when its text is truncated, or ``-`` when it has to go.
    """
    table: list[list[list[tuple[int, str]]]] = [[[] for _ in STATES] for _ in STATES]
    extra = turn.isupper()
    for first in STATES:
        state = first
        for inserted in range(3):
            before, spent = INSERT * inserted, COST[INSERT] * inserted
            table[first][state].append((spent + COST[DELETE], before + DELETE))
            if turn != "-":
                table[first][_next(state)].append((spent + COST[REROLE] + extra, before + REROLE))
                if (after := FOLLOWS.get(turn.lower(), {}).get(state)) is not None:
                    table[first][after].append((spent + COST[KEEP] + extra, before + KEEP))
            state = _next(state)
    return tuple(tuple(map(_least, row)) for row in table)


def combine(left: Table, right: Table) -> Table:
    """The table of one stretch of turns followed by another."""
    return tuple(tuple(_least((a[0] + b[0], a[1] + b[1]) for m in STATES if (a := row[m]) and (b := right[m][last])) for last in STATES) for row in left)


@lru_cache(maxsize=512)
def power(turn: str, k: int) -> Table:
    """The table of 2**k equal turns."""
    return transition(turn) if k == 0 else combine(power(turn, k - 1), power(turn, k - 1))


@lru_cache(maxsize=20_000)
def edits(turns: str) -> Table:
    """The table of a block of turns, from the powers of its runs of equal turns."""
    table: Table = tuple(tuple((0, "") if i == j else None for j in STATES) for i in STATES)
    for turn, run in groupby(turns):
        n = sum(1 for _ in run)
        for k in range(n.bit_length()):
            if n >> k & 1:
                table = combine(table, power(turn, k))
    return table


def applied(edit: str, state: int, roles: list[str], texts: list[str]) -> Iterator[tuple[str, str, str]]:
    """Edit, role and text of each turn, inserted and deleted ones included, from the state before them."""
    at = 0
    for letter in edit:
        role, text = ("", "") if letter == INSERT else (roles[at], texts[at])
        at += letter != INSERT
        if letter in (INSERT, REROLE):
            state = _next(state)
            role = "assistant" if state == ASSISTANT else "user"
        elif letter == KEEP:
            state = FOLLOWS[role[:1]][state]
        yield letter, role, text


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows of all batches, turned into Python objects a few at a time."""
    for batch in batches:
        for at in range(0, len(batch), 200):
            yield from batch.slice(at, 200).to_pylist()


def _batches(rows: Iterator[dict], schema: StructType, size: int = 200) -> Iterator[pa.RecordBatch]:
    held, arrow = [], to_arrow_schema(schema)
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, arrow)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, arrow)


def _blocks(turns: DataFrame, block_turns: int) -> DataFrame:
    """Blocks of adjacent turns of one conversation, with their tables and counts of faults."""
    digest = F.md5("text")
    first = turns.groupBy(F.col("key").alias("whose"), F.col("role").alias("same_role"), digest.alias("digest")).agg(
        F.min(F.struct("turn")).alias("first"), F.count("*").alias("n")).filter("n > 1")
    marked = turns.join(first, F.col("key").eqNullSafe(F.col("whose")) & (F.col("role") == F.col("same_role")) & (digest == F.col("digest")), "left")
    marked = marked.select("key", "turn", "role", "text", (F.col("first").isNotNull() & ~F.col("first.turn").eqNullSafe(F.col("turn"))).alias("repeated"))
    # Equal rows sort together and are never parted, so a repeat within one turn follows its like.
    order = ["key", "turn", "role", "text"]
    last_sign = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    ranged = marked.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("last", last_sign)
    schema = StructType([turns.schema["key"], *StructType.fromDDL(
        "part int, block int, roles array<string>, texts array<string>, costs array<int>, places array<int>, edits array<string>, "
        "blank long, duplicate long, truncated long, illegal long, first_role string, last_role string, turns long, first_turn long, last_turn long")])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()

        def blocks() -> Iterator[dict]:
            block = 0
            for key, rows in groupby(_rows(batches), lambda r: r["key"]):
                before, held, chars = None, [], 0
                for row in rows:
                    if not row["last"]:
                        row["fault"] = "blank"
                    elif row["repeated"] or before and all(before[c] == row[c] for c in ("turn", "role", "text")):
                        row["fault"] = "duplicate"
                    else:
                        row["fault"] = "" if row["last"] in ".!?" else "truncated"
                    before = row
                    held.append(row)
                    chars += len(row["text"])
                    if len(held) == block_turns or chars >= BLOCK_CHARS:
                        yield _summary(key, part, block, held)
                        block, held, chars = block + 1, [], 0
                if held:
                    yield _summary(key, part, block, held)
                    block += 1

        yield from _batches(blocks(), schema)

    return stage_table(ranged.mapInArrow(cut, schema), "conversation-blocks")


def _summary(key, part: int, block: int, rows: list[dict]) -> dict:
    marks = []
    for row in rows:
        letter = row["role"][:1] if row["role"][:1] in FOLLOWS else "x"
        marks.append("-" if row["fault"] in ("blank", "duplicate") else letter.upper() if row["fault"] else letter)
    table = edits("".join(marks))
    places: list[int | None] = []
    for row in table:
        order = sorted(cell[1] for cell in row if cell)
        places += [order.index(cell[1]) if cell else None for cell in row]
    faults, roles = [r["fault"] for r in rows], [r["role"][:1] for r in rows]
    turns = [r["turn"] for r in rows if r["turn"] is not None]
    cells = [cell for row in table for cell in row]
    return {"key": key, "part": part, "block": block, "roles": [r["role"] for r in rows], "texts": [r["text"] for r in rows],
            "costs": [c and c[0] for c in cells], "places": places, "edits": [c and c[1] for c in cells],
            **{name: faults.count(name) for name in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), "first_role": roles[0], "last_role": roles[-1],
            "turns": len(set(turns)), "first_turn": turns[0] if turns else None, "last_turn": turns[-1] if turns else None}


REPORT = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _choices(blocks: DataFrame) -> DataFrame:
    """The cheapest way through the blocks of each conversation, and its report at its last block."""
    small = blocks.drop("roles", "texts", "edits").repartition("key").sortWithinPartitions("key", "part", "block")
    schema = StructType().add("part", "integer").add("block", "integer").add("way", "integer").add("ending", "string")
    for name in REPORT:
        schema = schema.add(name, "long")

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def ways() -> Iterator[dict]:
            for _, rows in groupby(_rows(batches), lambda r: r["key"]):
                best, parents, total, last_role, first_turn, last_turn, turns = {START: (0, 0)}, [], dict.fromkeys(REPORT, 0), None, None, None, 0
                for row in rows:
                    # Of equal costs the edits that sort first win. Edits of different states differ before
                    # either ends, so the order of what came before decides.
                    options = {}
                    for after in STATES:
                        found = [(best[s][0] + row["costs"][4 * s + after], best[s][1], s) for s in best if row["costs"][4 * s + after] is not None]
                        if found:
                            options[after] = min(found)
                    order = sorted(options, key=lambda s: (options[s][1], row["places"][4 * options[s][2] + s]))
                    best = {s: (options[s][0], order.index(s)) for s in options}
                    parents.append((row["part"], row["block"], tuple(options[s][2] if s in options else 0 for s in STATES)))
                    for name in ("blank", "duplicate", "truncated", "illegal"):
                        total[name] += row[name]
                    total["illegal"] += last_role is not None and last_role + row["first_role"] not in ("su", "ua", "au")
                    last_role = row["last_role"]
                    if row["turns"]:
                        turns += row["turns"] - (row["first_turn"] == last_turn)
                        first_turn, last_turn = row["first_turn"] if first_turn is None else first_turn, row["last_turn"]
                total["gaps"] = last_turn - first_turn + 1 - turns if turns else 0
                total["cost"], _, state = min((best[s][0] + COST[INSERT] * len(ENDINGS[s]), best[s][1], s) for s in best)
                report, ending = total, ENDINGS[state]
                for part, block, parent in reversed(parents):
                    yield {"part": part, "block": block, "way": 4 * parent[state] + state, "ending": ending, **report}
                    state, ending, report = parent[state], "", dict.fromkeys(REPORT)

        yield from _batches(ways(), schema, 2000)

    return small.mapInArrow(choose, schema)


def repair(conversations: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
           block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Blocks of turns with their ``edits``, for :func:`repaired_turns` and :func:`reports`.

    Turns are taken by number, null ones first, then by role and text. Null roles and texts are empty, and rows
    with a null key are one conversation. A turn without visible text, or with role and text of an earlier
    one, has to go. A text of any length that doesn't end in ``.``, ``!`` or ``?`` is truncated. An empty table has no blocks,
    and other columns don't matter.
    """
    empty = F.lit("")
    turns = conversations.select(F.col(key).alias("key"), F.col(turn).alias("turn"), F.coalesce(role, empty).alias("role"), F.coalesce(text, empty).alias("text"))
    blocks = _blocks(turns, block_turns)
    chosen = blocks.select("key", "part", "block", "edits", "roles", "texts").join(_choices(blocks), ["part", "block"])
    letters = F.concat(F.element_at("edits", F.col("way") + 1), "ending")
    return chosen.select(F.col("key").alias(key), "part", "block", F.floor(F.col("way") / 4).cast("int").alias("state"), letters.alias("edits"), "roles", "texts", *REPORT)


def repaired_turns(blocks: DataFrame) -> DataFrame:
    """A row for each turn with its ``edit`` (D, I, K or R), ``role`` and ``text``; ``part``, ``block`` and ``place`` order them."""
    schema = StructType([blocks.schema[0]])
    for name, kind in (("part", "integer"), ("block", "integer"), ("place", "integer"), ("edit", "string"), ("role", "string"), ("text", "string")):
        schema = schema.add(name, kind)
    key = schema.names[0]

    def turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(({key: row[key], "part": row["part"], "block": row["block"], "place": i, "edit": edit, "role": role, "text": text} for row in _rows(batches)
                             for i, (edit, role, text) in enumerate(applied(row["edits"], row["state"], row["roles"], row["texts"]))), schema)

    return blocks.select(key, "part", "block", "state", "edits", "roles", "texts").mapInArrow(turns, schema)


def reports(blocks: DataFrame) -> DataFrame:
    """For each conversation its faults, the ``cost`` and ``audit`` (letters) of its edits, and the SHA-256 of its repaired turns.

    The digest is that of all ``role:text`` lines. It has to be taken in order, so a task streams each conversation.
    """
    key = blocks.columns[0]
    schema = StructType([blocks.schema[0]])
    for name in REPORT:
        schema = schema.add(name, "long")
    schema = schema.add("audit", "string").add("repaired_sha256", "string")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[dict]:
            for value, rows in groupby(_rows(batches), lambda r: r[key]):
                audit, sha, between, row = [], hashlib.sha256(), "", {}
                for row in rows:
                    audit.append(row["edits"])
                    for edit, role, text in applied(row["edits"], row["state"], row["roles"], row["texts"]):
                        if edit != DELETE:
                            sha.update(f"{between}{role}:{text}".encode())
                            between = "\n"
                yield {key: value, **{name: row[name] for name in REPORT}, "audit": "".join(audit), "repaired_sha256": sha.hexdigest()}

        yield from _batches(found(), schema)

    return blocks.repartition(key).sortWithinPartitions(key, "part", "block").mapInArrow(digest, schema)

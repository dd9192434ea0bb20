"""Self-join of documents whose sets of word sequences are alike: Jaccard of 0.75 or more.

Finding candidates. Of two linked sets, each has a quarter of its elements, among the
half with the least hashes, in common with the other. A first pass counts shared
elements and keeps only documents with so many; a passage or line that many texts
repeat is not enough. Then all elements are put in one order, the rarest first. Two linked
sets lack at most a quarter of each other's elements, so the rarest that they share is
among the first quarter of both and the next one (prefix filtering). Connected components over
such elements therefore hold every link between them, and common phrases join nothing.

Searching. Within such a group each set is a T-occurrence query against an inverted
index: the documents on at least T of its elements' lists. As DivideSkip does, the few
shortest lists are merged (in one sort, not by a heap) and the long ones probed by
binary search for the documents that remain. What is linked already is not compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.llm.arrays import SPACED, lower_ascii, scramble, text_groups, utf8, words
from flightlens.llm.components import components, forest
from flightlens.session import stage_table

#: Elements that one task searches at once. Larger groups are searched in blocks.
BLOCK_ELEMENTS = 2_000_000
#: Documents of a large group that one round compares with all its blocks.
LEADERS = 1000
#: Candidates of one document that are looked up singly in the long lists, before these are merged.
PROBED = 4
#: Values that one task of the candidate search compares.
VALUES_PER_SHARD = 2_000_000


def shingle_sets(texts: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's sequences of ``size`` words; a shorter text is one sequence."""
    data, offsets = utf8(texts)
    factors = scramble(np.arange(1, size + 1)) | np.uint64(1)
    for i, j in text_groups(offsets):
        low = offsets[i]
        _, _, hashes, begins = words(lower_ascii(data[low:offsets[j]]), offsets[i:j + 1] - low, SPACED)
        whole = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
        for k in range(size):
            whole += hashes[k:k + len(whole)] * factors[k]
        whole = scramble(whole)
        for a, b in zip(begins[:-1].tolist(), begins[1:].tolist()):
            if b - a >= size:
                found = np.sort(whole[a:b - size + 1])
                yield found[np.concatenate([[True], found[1:] != found[:-1]])]
            else:
                yield scramble((hashes[a:b] * factors[:b - a]).sum(keepdims=True) + np.uint64(b - a)) if b > a else hashes[:0]


def size_classes() -> np.ndarray:
    """Least sizes of the classes: sets that are linked lie in one class or in neighbouring ones."""
    least = [1]
    while least[-1] < 1 << 40:
        least.append(least[-1] * 4 // 3 + 1)
    return np.array(least)


CLASSES = size_classes()


def _shard_of(values: np.ndarray, shards: int) -> np.ndarray:
    """The range of hashes that each value is in."""
    return ((values >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def _packed(nodes: np.ndarray, owner: np.ndarray, values: np.ndarray, shard: np.ndarray, a: bytes = b"") -> list[tuple]:
    """One row for each shard with values: owners, how many values each has there, and 40 bits of the values."""
    order = np.lexsort((owner, shard))
    values, owner, shard = values[order], owner[order], shard[order]
    found, begins = np.unique(shard, return_index=True)
    rows = []
    for k, i, j in zip(found.tolist(), begins, np.append(begins[1:], len(shard))):
        who, count = np.unique(owner[i:j], return_counts=True)
        rows.append((k, nodes[who].astype("<i8").tobytes(), count.astype("<u4").tobytes(), values[i:j].astype("<u4").tobytes(),
                     (values[i:j] >> np.uint64(32)).astype("<u1").tobytes(), a, b""))
    return rows


PACKED = "shard int, nodes binary, counts binary, low binary, high binary, a binary, b binary"


def _packed_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows))
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])],
                                      names=["shard", "nodes", "counts", "low", "high", "a", "b"])


def _runs(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All values of the sets in order, the set of each, and where a new value begins."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate([*sets, np.zeros(0, np.uint64)])
    order = np.argsort(values, kind="stable")
    values = values[order]
    return values, owner[order], np.concatenate([[True], values[1:] != values[:-1]])[:len(values)]


#: Stands for the owner of an element that is known to be shared already.
NOBODY = -1


def _emit_elements(shards: int):
    """The task that sends the first half of each set to shards, and how many shared elements each still needs.

    An element that several of the task's sets have is shared; it is sent once, for others to see.
    """
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i, j in text_groups(utf8(whole.column(1))[1]):
                batch = whole.slice(i, j - i)
                nodes = np.append(batch.column(0).to_numpy(), NOBODY)
                sets = list(shingle_sets(batch.column(1)))
                values, owner, new = _runs([s[:(len(s) + 1) // 2] for s in sets])
                run = np.cumsum(new) - 1
                shared = np.bincount(run, minlength=1)[run] > 1
                need = np.array([max(1, len(s) // 4) for s in sets]) - np.bincount(owner[shared], minlength=len(sets))
                sent = new | ~shared
                rows = _packed(nodes, np.where(shared, len(sets), owner)[sent], values[sent], _shard_of(values[sent], shards))
                rows.append((i % shards, b"", b"", b"", b"", nodes[:-1].astype("<i8").tobytes(), (-need).astype("<i8").tobytes()))
                yield _packed_batch(rows)

    return emit


def _joined(table: pa.Table, name: str, kind: str) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(np.frombuffer(x, kind) for x in table.column(name).to_pylist())])


def _shard_runs(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nodes of a shard; the owners of its values in order of the values; and where a new value begins."""
    values = _values(table)
    nodes, which = np.unique(_joined(table, "nodes", "<i8"), return_inverse=True)
    owner = np.repeat(which, _joined(table, "counts", "<u4"))
    order = np.argsort(values, kind="stable")
    values = values[order]
    return nodes, owner[order], np.concatenate([[True], values[1:] != values[:-1]])[:len(values)]


def _shared_elements(table: pa.Table) -> pa.Table:
    """How many of each document's elements in a shard others have too."""
    nodes, owner, new = _shard_runs(table)
    run = np.cumsum(new) - 1
    count = np.bincount(owner[np.bincount(run, minlength=1)[run] > 1], minlength=len(nodes))
    told = (count > 0) & (nodes != NOBODY)
    return pa.table({"node": pa.array(np.concatenate([_joined(table, "a", "<i8"), nodes[told]]), pa.int64()),
                     "shared": pa.array(np.concatenate([_joined(table, "b", "<i8"), count[told]]), pa.int64())})


def _emit_sets(shards: int):
    """The task that sends all elements to shards, marked with the batch they come from, and the sizes of the sets."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            ends = np.cumsum([0, *(8 * n for n in whole.column(1).to_pylist())])
            for i, j in text_groups(ends):
                nodes, sizes = whole.column(0).slice(i, j - i).to_numpy(), whole.column(1).slice(i, j - i).to_numpy()
                values = np.concatenate([np.frombuffer(e, np.uint64) for e in whole.column(2).slice(i, j - i).to_pylist()])
                name = nodes[:1].astype("<i8").tobytes()
                rows = _packed(nodes, np.repeat(np.arange(j - i), sizes), values, _shard_of(values, shards), name)
                rows.append((int(nodes[0] % shards), nodes.astype("<i8").tobytes(), np.zeros(j - i, "<u4").tobytes(), b"", b"", name,
                             sizes.astype("<i8").tobytes()))
                yield _packed_batch(rows)

    return emit


GRADED = "batch long, shard int, nodes binary, counts binary, low binary, high binary, grades binary, sizes binary"


def _values(table: pa.Table) -> np.ndarray:
    return _joined(table, "low", "<u4").astype(np.uint64) | _joined(table, "high", "<u1").astype(np.uint64) << np.uint64(32)


def _grade_elements(table: pa.Table) -> pa.Table:
    """Sends the elements that several sets have back to their batches, with a grade that rises with their number."""
    _, which, count = np.unique(_values(table), return_inverse=True, return_counts=True)
    grades = (8 * np.log2(np.maximum(count, 1))).astype("<u1")[which]
    rows, at = [], 0
    for row in table.to_pylist():
        n = len(row["high"])
        grade, at = grades[at:at + n], at + n
        shared = grade > 0
        counts = np.frombuffer(row["counts"], "<u4")
        left = np.bincount(np.repeat(np.arange(len(counts)), counts)[shared], minlength=len(counts))
        rows.append((int.from_bytes(row["a"], "little", signed=True), row["shard"], row["nodes"], left.astype("<u4").tobytes(),
                     np.frombuffer(row["low"], "<u4")[shared].tobytes(), np.frombuffer(row["high"], "<u1")[shared].tobytes(),
                     grade[shared].tobytes(), row["b"]))
    columns = list(zip(*rows))
    return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[2:])],
                    names=["batch", "shard", "nodes", "counts", "low", "high", "grades", "sizes"])


def _rarest_elements(table: pa.Table) -> pa.Table:
    """The first quarter of each set's elements and the next one, the rarest first, without those that no other set has."""
    nodes, which = np.unique(_joined(table, "nodes", "<i8"), return_inverse=True)
    owner = np.repeat(which, _joined(table, "counts", "<u4"))
    sizes = np.zeros(len(nodes), np.int64)
    for who, size in zip(table.column("nodes").to_pylist(), table.column("sizes").to_pylist()):
        if size:
            np.add.at(sizes, np.searchsorted(nodes, np.frombuffer(who, "<i8")), np.frombuffer(size, "<i8"))
    values = _values(table)
    shard = np.repeat(table.column("shard").to_numpy(), [len(x) for x in table.column("high").to_pylist()])
    order = np.lexsort((values, shard, _joined(table, "grades", "<u1"), owner))
    shared = np.bincount(owner, minlength=len(nodes))
    place = np.arange(len(owner)) - np.repeat(np.cumsum(shared) - shared, shared)
    first = order[place < np.repeat(sizes // 4 + 1 - (sizes - shared), shared)]
    rows = _packed(nodes, owner[first], values[first], shard[first])
    return pa.Table.from_batches([_packed_batch(rows)] if rows else [], _packed_batch([(0, *[b""] * 6)]).schema)


def _equal_elements(table: pa.Table) -> pa.Table:
    """Edges between documents with an equal element, one tree for each of a shard's groups."""
    nodes, owner, new = _shard_runs(table)
    label = forest(owner[new][np.cumsum(new) - 1], owner, len(nodes))
    joined = np.flatnonzero(label != np.arange(len(nodes)))
    return pa.table({"a": pa.array(nodes[joined], pa.int64()), "b": pa.array(nodes[label[joined]], pa.int64())})


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of node and text become node, size, digest and elements."""
    for whole in batches:
        for i, j in text_groups(utf8(whole.column(1))[1]):
            sets = list(shingle_sets(whole.column(1).slice(i, j - i)))
            digests = [np.array([s.sum(), scramble(s).sum()], np.uint64).tobytes() for s in sets]
            yield pa.RecordBatch.from_arrays(
                [whole.column(0).slice(i, j - i), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()),
                 pa.array([s.tobytes() for s in sets], pa.binary())], names=["node", "size", "digest", "elements"])


def link_sets(sets: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Components by links between ``sets``, in ascending order of size; sets with equal ``labels`` are linked already.

    Two sets are linked when 4 * intersection >= 3 * union, that is when they share at
    least 3/7 of the sum of their sizes.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets], np.int64)
    labels = np.unique(labels, return_inverse=True)[1]
    elements, which = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_inverse=True)
    owner = np.repeat(np.arange(n), sizes)
    order = np.argsort(which, kind="stable")
    lists, pairs = owner[order], which[order] * n + owner[order]
    begins = np.searchsorted(which[order], np.arange(len(elements) + 1))
    ends_of_sets = np.cumsum(sizes)
    for q in range(n):
        smallest = int(np.searchsorted(sizes, -(-3 * sizes[q] // 4)))
        mine = which[ends_of_sets[q] - sizes[q]:ends_of_sets[q]]
        lengths = begins[mine + 1] - begins[mine]
        shared = lengths > 1
        mine, lengths = mine[shared], lengths[shared]
        least = -(-3 * sizes[q] // 4)
        if smallest == q or len(mine) < least:
            continue
        by_length = np.argsort(lengths, kind="stable")
        mine, lengths = mine[by_length], lengths[by_length]
        # All but the shortest lists are long: a partner may miss few, so it is on at least one short list.
        long = min(least - 1, int(least / (0.0085 * np.log2(lengths[-1]) + 1)))
        short, long_lists = mine[:len(mine) - long], mine[len(mine) - long:]
        count = lengths[:len(short)]
        merged = lists[np.arange(count.sum()) + np.repeat(begins[short] - np.cumsum(count) + count, count)]
        merged = merged[(merged < q) & (merged >= smallest) & (labels[merged] != labels[q])]
        candidates, times = np.unique(merged, return_counts=True)
        enough = times >= least - long
        candidates, times = candidates[enough], times[enough]
        # The best candidate first: once it is linked, the others of its component need no look.
        for _ in range(PROBED):
            if not len(candidates):
                break
            i = int(np.argmax(times))
            c = candidates[i]
            key = long_lists * n + c
            at = np.minimum(np.searchsorted(pairs, key), len(pairs) - 1)
            if 7 * (times[i] + (pairs[at] == key).sum()) >= 3 * (sizes[q] + sizes[c]):
                labels[labels == labels[q]] = labels[c]
                left = labels[candidates] != labels[q]
            else:
                left = np.arange(len(candidates)) != i
            candidates, times = candidates[left], times[left]
        if len(candidates):
            # Where many remain, merging the long lists too counts for all of them at once.
            count = lengths[len(short):]
            merged = lists[np.arange(count.sum()) + np.repeat(begins[long_lists] - np.cumsum(count) + count, count)]
            total = times + np.bincount(merged, minlength=n)[candidates]
            linked = candidates[7 * total >= 3 * (sizes[q] + sizes[candidates])]
            labels[np.isin(labels, labels[linked])] = labels[q]
    return labels


def _link_block(table: pa.Table) -> pa.Table:
    """Edges that join each document of a block to the first of its component."""
    sizes = table.column("size").to_numpy()
    nodes, first = np.unique(table.column("node").to_numpy(), return_index=True)
    order = first[np.argsort(sizes[first], kind="stable")]
    nodes = table.column("node").to_numpy()[order]
    elements = table.column("elements").take(pa.array(order)).to_pylist()
    labels = link_sets([np.frombuffer(e, np.uint64) for e in elements], table.column("label").to_numpy()[order])
    _, head, which = np.unique(labels, return_index=True, return_inverse=True)
    return pa.table({"a": pa.array(nodes, pa.int64()), "b": pa.array(nodes[head][which], pa.int64())})


def candidate_groups(sets: DataFrame) -> DataFrame:
    """``node``, ``size`` and ``grp`` of the sets that may link with others; all links lie within a group.

    ``sets`` has distinct sets of hashes as ``node``, ``size`` and ``elements``. Sets
    that share only elements that are common among all sets get no common group.
    """
    shards = max(1, -(-(sets.agg(F.sum("size")).first()[0] or 0) // VALUES_PER_SHARD))
    equal = (sets.select("node", "size", "elements").mapInArrow(_emit_sets(shards), PACKED)
             .groupBy("shard").applyInArrow(_grade_elements, GRADED)
             .groupBy("batch").applyInArrow(_rarest_elements, PACKED)
             .groupBy("shard").applyInArrow(_equal_elements, "a long, b long"))
    return sets.select("node", "size").join(components(equal).select("node", F.col("component").alias("grp")), "node")


def _places(groups: DataFrame) -> DataFrame:
    """The block or blocks of every document of the candidate groups (``node``, ``size``, ``grp``).

    Small groups share blocks. In a large group, links lie within a size class or between
    neighbours, so each set joins its own class and, as the smaller partner, the next. A
    class that is still large is spread over many blocks.
    """
    def totals(df: DataFrame) -> DataFrame:
        return df.join(df.groupBy("grp").agg(F.sum("size").alias("total")), "grp")

    own = sum(F.when(F.col("size") >= int(least), 1).otherwise(0) for least in CLASSES)
    classes = F.when(F.col("total") <= BLOCK_ELEMENTS, F.array("grp")).otherwise(F.array(*(F.xxhash64("grp", own + k) for k in (0, 1))))
    sized = totals(totals(groups).select("node", "size", F.explode(classes).alias("grp")))
    sized = stage_table(sized.withColumn("blocks", F.ceil(F.col("total") / BLOCK_ELEMENTS).cast("int")), "groups")
    shared = max(1, -(-(sized.agg(F.sum("size")).first()[0] or 0) // BLOCK_ELEMENTS))
    block = F.when(F.col("blocks") == 1, F.struct(F.lit(None).cast("long").alias("large"), F.pmod(F.xxhash64("grp"), F.lit(shared)).alias("part")))
    block = block.otherwise(F.struct(F.col("grp").alias("large"), F.pmod(F.xxhash64("node"), F.col("blocks").cast("long")).alias("part")))
    return sized.select("node", "grp", "blocks", block.alias("block"))


def _search(distinct: DataFrame, groups: DataFrame) -> DataFrame:
    """Edges of all components within candidate groups of distinct sets.

    One search settles the groups of a block. The blocks of a large group are searched
    together with the same few leading documents, which joins most of the group.
    Documents outside its largest component then lead in turn, until each has been
    compared with all blocks.
    """
    places = _places(groups)
    sized = distinct.join(places, "node").withColumn("label", F.col("node"))
    columns = ["block.large", "block.part", "node", "size", "elements", "label"]
    edges = stage_table(sized.select(*columns).groupBy("large", "part").applyInArrow(_link_block, "a long, b long").filter("a <> b"), "links")
    if places.filter("blocks > 1").isEmpty():
        return edges
    large = stage_table(sized.filter("blocks > 1"), "blocks")
    led = None
    while True:
        labels = components(edges).withColumnRenamed("component", "known")
        now = large.drop("label").join(labels, "node", "left").withColumn("label", F.coalesce("known", "node")).drop("known")
        counts = now.groupBy("grp", "label").agg(F.count("*").alias("n"))
        main = counts.groupBy("grp").agg(F.max_by("label", F.struct("n", "label")).alias("main"))
        waiting = now.select("grp", "node", "label").join(main, "grp").filter("label <> main")
        if led is not None:
            waiting = waiting.join(led, "node", "left_anti")
        turn = Window.partitionBy("grp").orderBy("node")
        chosen = stage_table(waiting.withColumn("turn", F.row_number().over(turn)).filter(F.col("turn") <= LEADERS).select("node"), "leaders")
        if chosen.isEmpty():
            break
        led = chosen if led is None else led.unionByName(chosen)
        leaders = now.join(chosen, "node", "left_semi").withColumn(
            "block", F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(F.col("grp").alias("large"), k.cast("long").alias("part")))))
        more = now.select(*columns).unionByName(leaders.select(*columns)).groupBy("large", "part").applyInArrow(_link_block, "a long, b long")
        edges = stage_table(edges.unionByName(more.filter("a <> b")), "links")
    return edges


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The component of every document by links between similar texts.

    Words are separated by white space, with A-Z in lower case. A document's set has
    its distinct sequences of five words, or its whole text if that is shorter. Two
    documents link when 4 * intersection size >= 3 * union size. Returns the key,
    ``n_shingles`` (the set's size) and ``component_id``, the least key that links
    lead to. Null and wordless texts have empty sets and link with nothing. Every row
    gives one row; repeated rows link with each other, null keys form no least key
    unless all keys of a component are null.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.withColumn("node", F.xxhash64("key", "text"))
    texts = rows.select("node", "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, -(-size // (12 * VALUES_PER_SHARD)))
    shared = texts.mapInArrow(_emit_elements(shards), PACKED).groupBy("shard").applyInArrow(_shared_elements, "node long, shared long")
    alike = stage_table(shared.groupBy("node").agg(F.sum("shared").alias("more")).filter("more >= 0").select("node"), "alike")
    sets = stage_table(texts.join(alike.hint("shuffle_hash"), "node", "left_semi")
                       .mapInArrow(_sets, "node long, size long, digest binary, elements binary").filter("size > 0"), "sets")
    # Equal sets are one: the first stands for all of them.
    first = sets.groupBy("digest").agg(F.min("node").alias("first"))
    copies = sets.select("digest", "node").join(first, "digest").select(F.col("node").alias("a"), F.col("first").alias("b"))
    distinct = stage_table(sets.join(first.select(F.col("first").alias("node")), "node", "left_semi").select("node", "size", "elements"), "distinct")
    linked = components(_search(distinct, candidate_groups(distinct)).unionByName(copies))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([len(s) for s in shingle_sets(batch.column(2))], pa.int64())],
                                             names=["key", "node", "n_shingles"])

    kind = docs.schema[key].dataType.simpleString()
    sized = stage_table(rows.select("key", "node", "text").mapInArrow(count, f"key {kind}, node long, n_shingles long"), "sizes")
    placed = sized.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = placed.groupBy("component").agg(F.min("key").alias("component_id"))
    return placed.join(least, "component").select(F.col("key").alias(key), "n_shingles", "component_id")

"""Fitting of Spark's boosted trees and forests on large tables.

Boosted trees grow one after another, level by level, so a fit of hundreds of trees
takes thousands of passes over the rows. Here a pass is one small job: the rows are
sorted into bins once and kept as arrays, each partition adds up weight and target
per node and bin, and only these sums reach the driver, which chooses the splits. Of
two sibling nodes the smaller one is counted; the other is its parent less its
sibling. Equal binned rows with equal labels are one weighted row.

The trees of a forest grow side by side, a level of many trees in one job. Their sums
are too many for the driver, so they are added up and the splits chosen in tasks.

The method is that of Spark's own estimators, whose settings are used: quantile
thresholds from a sample, categories ordered by their mean target, variance as
impurity. The result is Spark's own model.
"""

from __future__ import annotations

import json
import math
import sys
import time
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.session import fresh_dir, work_root

# Rows that the thresholds are taken from: the square of the number of bins, within these limits.
SAMPLE_ROWS, MOST_SAMPLE_ROWS = 10_000, 1_000_000

# Rows that are worked on at a time, so that their arrays stay in the processor's cache.
BLOCK_ROWS = 1 << 16

# Rounds after which the rows are written to the checkpoint folder, which cuts their lineage.
CHECKPOINT_ROUNDS = 50

# Sums (pairs of weight and target) that a task holds while it counts trees of a forest.
HELD_SUMS = 1 << 22

# Nodes whose splits are chosen together.
NODES_PER_GROUP = 64

NODE_SCHEMA = ("treeID int, nodeData struct<id int, prediction double, impurity double, impurityStats array<double>, "
               "rawCount bigint, gain double, leftChild int, rightChild int, split struct<featureIndex int, "
               "leftCategoriesOrThreshold array<double>, numCategories int>>")


@dataclass(frozen=True)
class Bins:
    """Per feature its ``thresholds``, or None and its number of ``categories``."""

    thresholds: list[list[float] | None]
    categories: list[int]

    @property
    def sizes(self) -> list[int]:
        return [n if t is None else len(t) + 1 for t, n in zip(self.thresholds, self.categories)]


# --- bins -----------------------------------------------------------------------------------

def quantile_thresholds(values: np.ndarray, splits: int) -> list[float]:
    """At most ``splits`` thresholds halfway between neighbouring values, with about
    equally many rows between them."""
    distinct, counts = np.unique(values[~np.isnan(values)], return_counts=True)
    middles = (distinct[:-1] + distinct[1:]) / 2
    if len(middles) <= splits:
        return np.unique(middles).tolist()
    stride, upto = len(values) / (splits + 1), np.cumsum(counts)
    found, target = [], stride
    for i, middle in enumerate(middles):
        if abs(upto[i] - target) < abs(upto[i + 1] - target):
            found.append(float(middle))
            target += stride
    return np.unique(found).tolist()


def binned_rows(rows: DataFrame, features: Sequence[str], label: str, bins: Bins) -> DataFrame:
    """``(f0, f1, ..., label, weight)``: each combination of bins and label once."""
    numbers = [i for i, t in enumerate(bins.thresholds) if t]
    # A tree sends a value equal to the threshold left; Bucketizer puts it into the upper bucket.
    edges = [[-math.inf, *np.nextafter(bins.thresholds[i], math.inf).tolist(), math.inf] for i in numbers]
    rows = rows.select(F.col(label).cast("double").alias("label"), *[
        F.coalesce(F.col(c).cast("double"), F.lit(math.nan)).alias(f"v{i}") for i, c in enumerate(features)])
    if numbers:
        rows = Bucketizer(splitsArray=edges, inputCols=[f"v{i}" for i in numbers],
                          outputCols=[f"b{i}" for i in numbers], handleInvalid="keep").transform(rows)
    columns = []
    for i, t in enumerate(bins.thresholds):
        # A missing number is larger than every threshold.
        column = F.col(f"v{i}") if t is None else F.least(F.col(f"b{i}"), F.lit(float(len(t)))) if t else F.lit(0)
        columns.append(column.cast("int").alias(f"f{i}"))
    names = [f"f{i}" for i in range(len(features))]
    return rows.select(*columns, "label").groupBy(*names, "label").agg(F.count("*").cast("double").alias("weight"))


# --- work on the rows, in tasks -----------------------------------------------------------------

# A block of rows is (bins per feature, weight, label, margin), the margin being the ensemble's sum so far.
Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def to_blocks(batches: Iterable[pa.RecordBatch], n_features: int, dtype: str) -> Iterable[pa.RecordBatch]:
    """Arrow batches of binned rows as pickled blocks."""
    def block(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        bins = np.stack([table[f"f{i}"].to_numpy().astype(dtype) for i in range(n_features)])
        label = table["label"].to_numpy()
        data = (bins, table["weight"].to_numpy(), label, np.zeros(len(label)))
        return pa.RecordBatch.from_pydict({"block": [cloudpickle.dumps(data)]})

    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= BLOCK_ROWS:
            yield block(held)
            held, n = [], 0
    if n:
        yield block(held)


@dataclass
class Tree:
    """Nodes numbered level by level; ``left`` tells which bins of ``feature`` go to ``child``,
    the others go to the node after it. Leaves have no child (-1)."""

    feature: np.ndarray
    child: np.ndarray
    left: np.ndarray
    weight: np.ndarray
    target: np.ndarray
    gain: np.ndarray
    levels: int = 0

    @property
    def value(self) -> np.ndarray:
        return self.target / np.maximum(self.weight, 1)

    def routes(self) -> tuple[np.ndarray, np.ndarray, int]:
        """What :func:`leaves` needs: feature and, for every bin, next node of each node."""
        goto = np.where(self.child[:, None] < 0, np.arange(len(self.child))[:, None], self.child[:, None] + ~self.left)
        return np.maximum(self.feature, 0).astype(np.int32), goto.astype(np.uint16), self.levels


def leaves(bins: np.ndarray, routes: tuple[np.ndarray, np.ndarray, int]) -> np.ndarray:
    """The node where each row ends."""
    feature, goto, levels = routes
    m, width = bins.shape[1], goto.shape[1]
    if not levels:
        return np.zeros(m, dtype=np.int64)
    node = goto[0].take(bins[feature[0]]).astype(np.int64)
    rows, flat_bins, flat_goto = np.arange(m), bins.reshape(-1), goto.reshape(-1)
    start = feature.astype(np.int64) * m
    for _ in range(levels - 1):
        node = flat_goto.take(node * width + flat_bins.take(start.take(node) + rows)).astype(np.int64)
    return node


def targets(label: np.ndarray, margin: np.ndarray, classes: bool, first: bool) -> np.ndarray:
    """What the next tree is fitted to: the negative gradient of the squared or logistic loss."""
    if classes:
        sign = 2 * label - 1
        return sign if first else 4 * sign / (1 + np.exp(2 * sign * margin))
    return label if first else 2 * (label - margin)


def count_blocks(blocks: Iterable[Block], routes: tuple, slots: np.ndarray, sizes: Sequence[int], classes: bool,
                 first: bool) -> np.ndarray:
    """Weight and target per (slot of the node, bin) over all blocks; nodes of slot -1 are left out."""
    n_slots = int(slots.max()) + 1
    out = np.zeros((2, n_slots, sum(sizes)))
    for bins, weight, label, margin in blocks:
        slot = slots.take(leaves(bins, routes))
        if len(slots) > 1:
            found = np.flatnonzero(slot >= 0)
            slot, weight, label, margin = (a.take(found) for a in (slot, weight, label, margin))
            bins = bins.take(found, axis=1)
        add_counts(out, bins, slot, weight, weight * targets(label, margin, classes, first), sizes)
    return out


def add_counts(out: np.ndarray, bins: np.ndarray, slot: np.ndarray, weight: np.ndarray, target: np.ndarray,
               sizes: Sequence[int]) -> None:
    """Add the rows' weight and target to ``out`` (2, slots, bins of all features)."""
    start, n_slots = 0, out.shape[1]
    for of, n in zip(bins, sizes):
        key = slot * n + of
        for k, values in enumerate((weight, target)):
            out[k, :, start:start + n] += np.bincount(key, values, n_slots * n).reshape(-1, n)
        start += n


def add_tree(block: Block, routes: tuple, value: np.ndarray) -> Block:
    bins, weight, label, margin = block
    return bins, weight, label, margin + value.take(leaves(bins, routes))


class Bootstrap:
    """How often each row of a block is drawn for each tree: a Poisson number with the row's weight as mean.

    It follows from the row's own values, so it is the same in each job and wherever the row lies.
    """

    def __init__(self, bins: np.ndarray, weight: np.ndarray, label: np.ndarray, seed: int):
        self.rows = scrambled(label.view(np.uint64) + np.uint64(seed % (1 << 64)))
        for of in bins:
            self.rows = scrambled(self.rows + of.astype(np.uint64))
        means, self.which = np.unique(weight, return_inverse=True)
        tables = []
        for i, mean in enumerate(means.tolist()):
            k = np.arange(int(mean + 12 * math.sqrt(mean) + 20))
            chance = np.exp(k * math.log(mean) - mean - np.cumsum(np.log(np.maximum(k, 1))))
            tables.append(i + np.minimum(np.cumsum(chance), 1 - 1e-12))
        self.upto = np.concatenate(tables)
        self.begins = np.cumsum([0, *map(len, tables[:-1])])

    def times(self, tree: int) -> np.ndarray:
        even = (scrambled(self.rows + np.uint64(tree + 1)) >> np.uint64(11)) * 2.0 ** -53
        return np.searchsorted(self.upto, self.which + even, side="right") - self.begins[self.which]


def scrambled(values: np.ndarray) -> np.ndarray:
    """Well mixed 64-bit numbers, different for different values."""
    values = (values + np.uint64(0x9E3779B97F4A7C15))
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def count_trees(blocks: Iterable[Block], grown: dict[int, tuple[tuple, np.ndarray]], sizes: Sequence[int],
                seed: int) -> Iterable[tuple[int, int, bytes]]:
    """Weight and target per (slot of the node, bin) of several trees, each over its own draw of the rows.

    ``grown`` has each tree's routes and slots. The result comes in groups of nodes: tree, first slot, sums.
    """
    out = {tree: np.zeros((2, int(slots.max()) + 1, sum(sizes))) for tree, (_, slots) in grown.items()}
    for bins, weight, label, _ in blocks:
        drawn = Bootstrap(bins, weight, label, seed)
        for tree, (routes, slots) in grown.items():
            times = drawn.times(tree)
            found = np.flatnonzero(times)
            own = bins.take(found, axis=1)
            slot = slots.take(leaves(own, routes))
            if slots.min() < 0:
                active = np.flatnonzero(slot >= 0)
                found, own, slot = found.take(active), own.take(active, axis=1), slot.take(active)
            n = times.take(found).astype(float)
            add_counts(out[tree], own, slot, n, n * label.take(found), sizes)
    for tree, counts in out.items():
        for start in range(0, counts.shape[1], NODES_PER_GROUP):
            yield tree, start, counts[:, start:start + NODES_PER_GROUP].tobytes()


# --- choosing splits --------------------------------------------------------------------------------

def best_splits(counts: np.ndarray, bins: Bins, allowed: np.ndarray | None = None):
    """Per node: gain of its best split (summed squares), the feature, which bins go left,
    whether fewer rows go right, and the left side's weight and target.

    ``allowed`` (nodes, features) tells which features a node may be split by.
    """
    n, width = counts.shape[1], max(bins.sizes)
    best, feature, left = np.zeros(n), np.full(n, -1), np.zeros((n, width), dtype=bool)
    few_right, sums = np.zeros(n, dtype=int), np.zeros((2, n))
    start = 0
    for f, size in enumerate(bins.sizes):
        weight, target = counts[:, :, start:start + size]
        start += size
        if size < 2:
            continue
        order = None
        if bins.thresholds[f] is None:
            mean = np.where(weight > 0, target / np.maximum(weight, 1), np.inf)
            order = np.argsort(mean, axis=1, kind="stable")
            weight, target = np.take_along_axis(weight, order, 1), np.take_along_axis(target, order, 1)
        w, t = np.cumsum(weight, axis=1), np.cumsum(target, axis=1)
        all_w, all_t, w, t = w[:, -1:], t[:, -1:], w[:, :-1], t[:, :-1]
        whole = all_t ** 2 / np.maximum(all_w, 1)
        gain = t ** 2 / np.maximum(w, 1) + (all_t - t) ** 2 / np.maximum(all_w - w, 1) - whole
        # Differences within rounding of the sums are none.
        gain[(w < 1) | (all_w - w < 1) | (gain <= 1e-12 * whole)] = 0.0
        if allowed is not None:
            gain[~allowed[:, f]] = 0.0
        at = np.argmax(gain, axis=1)
        top = gain[np.arange(n), at]
        for i in np.flatnonzero(top > best):
            best[i], feature[i], left[i] = top[i], f, False
            left[i, np.arange(at[i] + 1) if order is None else order[i, :at[i] + 1]] = True
            few_right[i] = 2 * w[i, at[i]] > all_w[i, 0]
            sums[:, i] = w[i, at[i]], t[i, at[i]]
    return best, feature, left, few_right, sums


def root(bins: Bins) -> Tree:
    """A tree of one node."""
    return Tree(np.array([-1]), np.array([-1]), np.zeros((1, max(bins.sizes)), dtype=bool), np.zeros(1), np.zeros(1), np.zeros(1))


def split_nodes(tree: Tree, parents: np.ndarray, gain: np.ndarray, feature: np.ndarray, left: np.ndarray,
                of_left: np.ndarray) -> Tree:
    """The tree with two children for each of ``parents``; ``of_left`` has weight and target of the left ones."""
    n = len(tree.child)
    tree.feature[parents], tree.left[parents], tree.gain[parents] = feature, left, gain
    tree.child[parents] = n + 2 * np.arange(len(parents))
    leaf = np.full(2 * len(parents), -1)
    of_both = np.stack([tree.weight[parents], tree.target[parents]])
    weight, target = np.stack([of_left, of_both - of_left], axis=2).reshape(2, -1)
    return Tree(np.append(tree.feature, leaf), np.append(tree.child, leaf),
                np.concatenate([tree.left, np.zeros((len(leaf), left.shape[1]), dtype=bool)]),
                np.append(tree.weight, weight), np.append(tree.target, target),
                np.append(tree.gain, np.zeros(len(leaf))), tree.levels + 1)


def grow_tree(rows: RDD, bins: Bins, depth: int, classes: bool, first: bool) -> Tree:
    """The next boosted tree: one job per level."""
    sizes = bins.sizes
    tree = root(bins)

    def count(nodes: np.ndarray) -> np.ndarray:
        slots, routes = np.full(len(tree.child), -1), tree.routes()
        slots[nodes] = np.arange(len(nodes))
        return sum(rows.mapPartitions(
            lambda blocks: [count_blocks(blocks, routes, slots, sizes, classes, first)]).collect())

    level = np.array([0])
    counts = count(level)
    tree.weight[0], tree.target[0] = counts[:, 0, :sizes[0]].sum(axis=1)
    while True:
        gain, feature, left, few_right, sums = best_splits(counts, bins)
        split = np.flatnonzero(feature >= 0)
        if not len(split):
            return tree
        parents, n = level[split], len(tree.child)
        tree = split_nodes(tree, parents, gain[split], feature[split], left[split], sums[:, split])
        if tree.levels == depth:
            return tree
        level, few_right = np.arange(n, len(tree.child)), few_right[split]
        small = count(level[0::2] + few_right)
        rest = counts[:, split] - small
        rest[1][rest[0] < 0.5] = 0.0
        counts = np.empty((2, len(level), sum(sizes)))
        counts[:, 2 * np.arange(len(split)) + few_right] = small
        counts[:, 2 * np.arange(len(split)) + 1 - few_right] = rest


SPLITS = ("tree int, slot int, gain double, feature int, left binary, left_weight double, left_target double, "
          "weight double, target double")


def forest_splits(table: pa.Table, bins: Bins, tried: int, seed: int) -> pa.Table:
    """Adds up the sums of a group of nodes and chooses their splits, each among ``tried`` random features."""
    tree, start, width = table["tree"][0].as_py(), table["start"][0].as_py(), sum(bins.sizes)
    counts = sum(np.frombuffer(c.as_buffer(), float) for c in table["counts"]).reshape(2, -1, width)
    n, n_features, allowed = counts.shape[1], len(bins.sizes), None
    if tried < n_features:
        # Slots are numbered anew on each level, so the rows in the node make the choice differ between levels.
        chance = [np.random.default_rng([seed % (1 << 64), tree, start + i, int(counts[0, i].sum())]).random(n_features) for i in range(n)]
        allowed = np.argsort(np.argsort(chance, axis=1), axis=1) < tried
    gain, feature, left, _, (left_weight, left_target) = best_splits(counts, bins, allowed)
    weight, target = counts[:, :, :bins.sizes[0]].sum(axis=2)
    return pa.table({"tree": pa.array([tree] * n, pa.int32()), "slot": pa.array(range(start, start + n), pa.int32()), "gain": gain,
                     "feature": pa.array(feature, pa.int32()), "left": pa.array([x.tobytes() for x in left], pa.binary()),
                     "left_weight": left_weight, "left_target": left_target, "weight": weight, "target": target})


def grow_forest(spark: SparkSession, rows: RDD, bins: Bins, n_trees: int, depth: int, tried: int, seed: int) -> list[Tree]:
    """All trees of a forest: on each level one job for as many trees as a task can count at once."""
    sizes = bins.sizes
    trees, levels = [root(bins) for _ in range(n_trees)], [np.array([0])] * n_trees
    for depth_now in range(depth):
        waiting = [i for i in range(n_trees) if len(levels[i])]
        while waiting:
            group, held = {}, 0
            while waiting and (not group or held + len(levels[waiting[0]]) * sum(sizes) <= HELD_SUMS):
                i = waiting.pop(0)
                slots = np.full(len(trees[i].child), -1)
                slots[levels[i]] = np.arange(len(levels[i]))
                group[i] = trees[i].routes(), slots
                held += len(levels[i]) * sum(sizes)
            counts = spark.createDataFrame(rows.mapPartitions(lambda blocks, g=group: count_trees(blocks, g, sizes, seed)),
                                           "tree int, start int, counts binary", verifySchema=False)
            found = counts.groupBy("tree", "start").applyInArrow(lambda table: forest_splits(table, bins, tried, seed), SPLITS).toPandas()
            for i, of_tree in found.sort_values("slot").groupby("tree"):
                if not depth_now:
                    trees[i].weight[0], trees[i].target[0] = of_tree["weight"].iloc[0], of_tree["target"].iloc[0]
                split, n = of_tree[of_tree["feature"] >= 0], len(trees[i].child)
                if len(split):
                    left = np.frombuffer(b"".join(split["left"]), bool).reshape(len(split), -1)
                    trees[i] = split_nodes(trees[i], levels[i][split["slot"].to_numpy()], split["gain"].to_numpy(), split["feature"].to_numpy(),
                                           left, split[["left_weight", "left_target"]].to_numpy().T)
                levels[i] = np.arange(n, len(trees[i].child))
    # Of very few rows a tree may have drawn none.
    return [tree for tree in trees if tree.weight[0]] or trees[:1]


# --- Spark's models -----------------------------------------------------------------------------------

def pruned(tree: Tree) -> Tree:
    """The tree of a classifier without splits into leaves of one class, as Spark prunes it."""
    child, late = tree.child.copy(), tree.value > 0.5
    for i in reversed(np.flatnonzero(child >= 0)):
        a = child[i]
        if child[a] < 0 and child[a + 1] < 0 and late[a] == late[a + 1]:
            child[i] = -1
    kept = np.zeros(len(child), dtype=bool)
    kept[0] = True
    for i in np.flatnonzero(child >= 0):
        kept[child[i]:child[i] + 2] = kept[i]
    number = np.cumsum(kept) - 1
    return Tree(np.where(child < 0, -1, tree.feature)[kept], np.where(child < 0, -1, number[child])[kept], tree.left[kept],
                tree.weight[kept], tree.target[kept], tree.gain[kept], tree.levels)


def node_rows(number: int, tree: Tree, bins: Bins, gini: bool = False) -> list[tuple]:
    """A tree as rows of Spark's node table. Squares of targets are not summed, so the
    impurity of a node, which no prediction or importance needs, is left open (NaN).
    With ``gini`` the targets are classes 0 and 1, and nodes hold the rows of each."""
    rows = []
    for i, (f, child, weight, target) in enumerate(zip(tree.feature.tolist(), tree.child.tolist(),
                                                       tree.weight.tolist(), tree.target.tolist())):
        gain, split = -1.0, (-1, [], -1)
        if f >= 0:
            gain, goes_left = float(tree.gain[i]) / weight, np.flatnonzero(tree.left[i])
            thresholds = bins.thresholds[f]
            split = ((f, goes_left.astype(float).tolist(), bins.categories[f]) if thresholds is None
                     else (f, [thresholds[len(goes_left) - 1]], -1))
        value, impurity, stats = float(tree.value[i]), math.nan, [weight, target, math.nan]
        if gini:
            # The Gini impurity of two classes is twice their variance.
            impurity, stats, gain = 2 * value * (1 - value), [weight - target, target], 2 * gain if f >= 0 else gain
            value = float(value > 0.5)
        rows.append((number, (i, value, impurity, stats, round(weight), gain, child, child + 1 if f >= 0 else -1, split)))
    return rows


MODELS = {GBTClassifier: GBTClassificationModel, GBTRegressor: GBTRegressionModel,
          RandomForestClassifier: RandomForestClassificationModel, RandomForestRegressor: RandomForestRegressionModel}


def spark_model(spark: SparkSession, estimator, trees: list[Tree], bins: Bins):
    """Spark's model of ``trees``, put together in the form in which Spark saves one."""
    def metadata(name: str, params: dict, **more) -> str:
        return json.dumps({"class": f"org.apache.spark.ml.{name}", "timestamp": int(time.time() * 1000),
                           "sparkVersion": spark.version, "uid": f"{name.split('.')[-1]}_{uuid.uuid4().hex[:12]}",
                           "paramMap": params, "defaultParamMap": {}, **more})

    params = {p.name: v for p, v in estimator.extractParamMap().items()}
    of_tree = {k: params[k] for k in ("featuresCol", "labelCol", "maxDepth", "maxBins", "seed")}
    model = next(m for e, m in MODELS.items() if isinstance(estimator, e))
    gini, boosted = model is RandomForestClassificationModel, model in (GBTClassificationModel, GBTRegressionModel)
    name = f"{model.__module__.split('.')[-1]}.{model.__name__}"
    trees = [pruned(tree) for tree in trees] if gini else trees
    path = fresh_dir(spark, "trees")
    whole = metadata(name, params, numFeatures=len(bins.sizes), numTrees=len(trees), **({"numClasses": 2} if gini else {}))
    spark.createDataFrame([(whole,)], "value string").coalesce(1).write.text(f"{path}/metadata")
    kind = "classification.DecisionTreeClassificationModel" if gini else "regression.DecisionTreeRegressionModel"
    weights = [(i, metadata(kind, of_tree), params["stepSize"] if boosted and i else 1.0)
               for i in range(len(trees))]
    spark.createDataFrame(weights, "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{path}/treesMetadata")
    nodes = [row for i, tree in enumerate(trees) for row in node_rows(i, tree, bins, gini)]
    spark.createDataFrame(nodes, NODE_SCHEMA).coalesce(1).write.parquet(f"{path}/data")
    return model.load(path)


def binned_blocks(estimator, rows: DataFrame, features: Sequence[str], categories: dict[str, int]) -> tuple[Bins, RDD]:
    """The bins for ``estimator`` and all rows sorted into them, as persisted blocks."""
    spark, value = rows.sparkSession, estimator.getOrDefault
    n_rows, most_bins = rows.count(), value("maxBins")
    wanted = min(max(most_bins ** 2, SAMPLE_ROWS), MOST_SAMPLE_ROWS)
    sample = rows.select(*[F.col(c).cast("double").alias(c) for c in features if c not in categories])
    if n_rows > wanted:
        sample = sample.sample(wanted / n_rows, seed=value("seed"))
    sample = sample.toPandas()
    bins = Bins([None if c in categories else quantile_thresholds(sample[c].to_numpy(float), most_bins - 1)
                 for c in features], [categories.get(c, -1) for c in features])

    # Ship this module's code with the task, so executors need no installed package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    n_features, dtype = len(features), "uint8" if max(bins.sizes) <= 256 else "int32"
    binned = binned_rows(rows, features, value("labelCol"), bins).repartition(spark.sparkContext.defaultParallelism)
    return bins, (binned.mapInArrow(lambda batches: to_blocks(batches, n_features, dtype), "block binary")
                        .rdd.map(lambda row: cloudpickle.loads(row[0])).persist(StorageLevel.MEMORY_AND_DISK))


def fit_forest(estimator: RandomForestRegressor | RandomForestClassifier, rows: DataFrame, features: Sequence[str]):
    """Fit ``estimator`` on ``rows``; returns Spark's model. A classifier's labels are 0 and 1.

    ``features`` are the columns behind the estimator's vector, in its order. Trees draw their
    rows with replacement, as many as there are.
    """
    value, n = estimator.getOrDefault, len(features)
    tried = {"all": n, "sqrt": math.ceil(math.sqrt(n))}[value("featureSubsetStrategy")]
    bins, blocks = binned_blocks(estimator, rows, features, {})
    trees = grow_forest(rows.sparkSession, blocks, bins, value("numTrees"), value("maxDepth"), tried, value("seed"))
    blocks.unpersist()
    return spark_model(rows.sparkSession, estimator, trees, bins)


def fit_boosted(estimator: GBTRegressor | GBTClassifier, rows: DataFrame, features: Sequence[str],
                categories: dict[str, int] | None = None):
    """Fit ``estimator`` on ``rows``; returns Spark's model.

    ``features`` are the columns behind the estimator's vector, in its order;
    ``categories`` gives the number of categories of those that hold category indices.
    """
    spark, value = rows.sparkSession, estimator.getOrDefault
    bins, state = binned_blocks(estimator, rows, features, categories or {})
    work_root(spark)  # Sets the checkpoint folder.
    classes, trees = isinstance(estimator, GBTClassifier), []
    for number in range(value("maxIter")):
        if number:
            routes, gained = trees[-1].routes(), trees[-1].value * (value("stepSize") if number > 1 else 1.0)
            before, state = state, state.map(lambda block, r=routes, v=gained: add_tree(block, r, v))
            state.persist(StorageLevel.MEMORY_AND_DISK)
            if number % CHECKPOINT_ROUNDS == 0:
                state.checkpoint()
        trees.append(grow_tree(state, bins, value("maxDepth"), classes, first=not number))
        if number:
            before.unpersist()
    state.unpersist()
    return spark_model(spark, estimator, trees, bins)

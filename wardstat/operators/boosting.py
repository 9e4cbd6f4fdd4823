"""Gradient-boosted trees for a 0/1 label.

The trees are those of Spark's ``GBTClassifier``: log loss, the first tree fitted on
the labels as -1 and 1, every further one on what the trees so far leave open, means as
leaves. They are found in less time. Rows are kept as small matrices of
bin numbers. Up to ``ONE_TASK_ROWS`` rows, one task grows many trees in one job. Of more
rows, each level of a tree is one job of one stage: tasks add up their rows by node,
feature and bin, and the driver adds these sums and picks the splits.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import RDD, keyword_only
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.session import ship_package

DEFAULTS = {"maxIter": 20, "stepSize": 0.1, "maxDepth": 5, "maxBins": 32, "minInstancesPerNode": 1,
            "subsamplingRate": 1.0, "seed": 0}
# Points that describe the distribution of a feature while its bins are chosen.
SUMMARY_POINTS = 2048
# A job takes longer than one task needs to add up so many rows; with 50 features they
# take some 50 MB there.
ONE_TASK_ROWS = 500_000
# Blocks whose scores a worker keeps between two jobs.
KEPT_BLOCKS = 64


class Tree(NamedTuple):
    """A full binary tree: the children of node ``i`` are ``2i + 1`` and ``2i + 2``.
    Rows whose value or bin is above ``cut`` go right; a leaf has feature -1."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray

    def step(self, columns: np.ndarray, node: np.ndarray) -> np.ndarray:
        """The node below ``node`` that each row goes to; a row in a leaf stays."""
        feature = self.feature[node]
        below = 2 * node + 1 + (columns[feature, np.arange(len(node))] > self.cut[node])
        return np.where(feature >= 0, below, node)

    def nodes(self, columns: np.ndarray, depth: int) -> np.ndarray:
        """The node that each row reaches within ``depth`` steps."""
        node = np.zeros(columns.shape[1], np.int64)
        for _ in range(depth):
            node = self.step(columns, node)
        return node


# --- bins ----------------------------------------------------------------------

def _group_ends(counts: np.ndarray, groups: int) -> np.ndarray:
    """Index of the last value of each of at most ``groups`` groups of about equal count."""
    if len(counts) <= groups:
        return np.arange(len(counts))
    ends = np.cumsum(counts)
    return np.flatnonzero(np.diff((ends - 1) * groups // ends[-1], append=groups))


def _summary(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values with their counts, thinned out to ``SUMMARY_POINTS``."""
    distinct, place = np.unique(values, return_inverse=True)
    counts = np.bincount(place, counts).astype(np.int64)
    last = _group_ends(counts, SUMMARY_POINTS)
    return distinct[last], np.diff(np.cumsum(counts)[last], prepend=0)


def _merged(a: list, b: list) -> list:
    return [_summary(np.concatenate([v, w]), np.concatenate([m, n])) for (v, m), (w, n) in zip(a, b, strict=True)]


def _cuts(values: np.ndarray, counts: np.ndarray, bins: int) -> np.ndarray:
    """Borders of at most ``bins`` bins, halfway between neighbouring values."""
    last = _group_ends(counts, bins)[:-1]
    return (values[last] + values[last + 1]) / 2


def _matrices(batches: Iterable) -> Iterator:
    """The rows of a partition as one record of bytes."""
    import pyarrow as pa

    parts = [[b.column(i) for i in range(3)] for b in batches if b.num_rows]
    if parts:
        values = np.concatenate([p[0].flatten().to_numpy(zero_copy_only=False) for p in parts])
        sign, held = (np.concatenate([p[i].to_numpy(zero_copy_only=False) for p in parts]) for i in (1, 2))
        columns = np.ascontiguousarray(values.reshape(len(sign), -1).T)
        yield pa.RecordBatch.from_pydict({"columns": [columns.tobytes()], "sign": [sign.tobytes()], "held": [held.tobytes()]})


def _unpacked(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sign = np.frombuffer(row.sign)
    return np.frombuffer(row.columns).reshape(-1, len(sign)), sign, np.frombuffer(row.held, bool)


# --- growing trees -----------------------------------------------------------------

def _best_split(sums: np.ndarray, least: int) -> tuple[int, int, np.ndarray] | None:
    """Feature, bin and left side (number, sum) of the split that lowers the variance
    most, None where no split does."""
    left, whole = np.cumsum(sums, axis=2), sums[:, 0].sum(axis=1)
    right = whole[:, None, None] - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = left[1] ** 2 / left[0] + right[1] ** 2 / right[0] - whole[1] ** 2 / whole[0]
    gain = np.where((left[0] >= max(least, 1)) & (right[0] >= max(least, 1)), gain, -1)
    feature, cut = np.unravel_index(np.argmax(gain), gain.shape)
    return (int(feature), int(cut), left[:, feature, cut]) if gain[feature, cut] > 1e-10 * whole[0] else None


def _leaf(depth: int) -> Tree:
    size = 2 ** (depth + 1) - 1
    return Tree(np.full(size, -1, np.int16), np.zeros(size, np.uint16), np.zeros(size))


def _found_tree(level_sums: Callable[[Tree, int, list[int]], np.ndarray], settings: dict, first: bool) -> Tree:
    """The next tree. ``level_sums`` gives the number and sum of residuals by wanted node,
    feature and bin, for nodes of one level of the tree so far."""
    tree, weight = _leaf(settings["maxDepth"]), 1.0 if first else settings["stepSize"]
    # Nodes to split with their sums; of two sisters only the smaller is summed up, the other is the rest.
    smaller, sister, parents = [0], {}, {}
    for level in range(settings["maxDepth"]):
        found = level_sums(tree, level, smaller)
        if level == 0:
            tree.value[0] = weight * found[1, 0, 0].sum() / max(found[0, 0, 0].sum(), 1)
        sums = {node: found[:, i] for i, node in enumerate(smaller)}
        sums |= {other: parents[(node - 1) // 2] - sums[node] for node, other in sister.items()}
        smaller, sister, parents = [], {}, sums
        for node, own in sums.items():
            split = _best_split(own, settings["minInstancesPerNode"])
            if split is None:
                continue
            tree.feature[node], tree.cut[node], left = split
            right, children = own[:, 0].sum(axis=1) - left, (2 * node + 1, 2 * node + 2)
            for child, (count, residuals) in zip(children, (left, right)):
                tree.value[child] = weight * residuals / count
            small, large = children if left[0] <= right[0] else children[::-1]
            smaller.append(small)
            sister[small] = large
        if not smaller:
            break
    return tree


class _Block:
    """Some rows while trees are grown: bin numbers by feature, labels as -1 and 1, and scores."""

    def __init__(self, settings: dict, number: int, bins: np.ndarray, sign: np.ndarray, held: np.ndarray):
        self.settings, self.number, self.bins, self.sign, self.held = settings, number, bins, sign, held
        self.score, self.trees = np.zeros(len(sign)), 0

    def add(self, trees: Iterable[Tree]) -> None:
        for tree in trees:
            self.score = self.score + tree.value[tree.nodes(self.bins, self.settings["maxDepth"])]
            self.trees += 1

    def loss(self) -> np.ndarray:
        """Loss of the trees so far on the held rows, and their number."""
        return np.array([2 * np.logaddexp(0, -2 * (self.sign * self.score)[self.held]).sum(), self.held.sum()])

    def begin(self) -> None:
        """Choose the rows of the next tree and what it has to explain."""
        self.use, share = ~self.held, self.settings["subsamplingRate"]
        if share < 1:
            self.use &= np.random.default_rng([self.settings["seed"], self.trees, self.number]).random(len(self.sign)) < share
        margin = np.minimum(2 * self.sign * self.score, 700)
        self.residual = 4 * self.sign / (1 + np.exp(margin)) if self.trees else self.sign
        self.node = np.zeros(len(self.sign), np.int64)

    def sums(self, wanted: list[int]) -> np.ndarray:
        """Number and sum of residuals by wanted node, feature and bin."""
        width, size = self.settings["maxBins"], len(wanted) * self.settings["maxBins"]
        slots = np.full(2 ** (self.settings["maxDepth"] + 1) - 1, -1)
        slots[wanted] = np.arange(len(wanted)) * width
        start = slots[self.node]
        rows = np.flatnonzero(self.use & (start >= 0))
        start, residual, sums = start[rows], self.residual[rows], np.empty((2, len(self.bins), size))
        for i, column in enumerate(self.bins):
            place = start + column[rows]
            sums[0, i] = np.bincount(place, minlength=size)
            sums[1, i] = np.bincount(place, residual, size)
        return sums.reshape(2, len(self.bins), len(wanted), width).swapaxes(1, 2)


def _grown(blocks: Iterable, trees: list[Tree], count: int, settings: dict) -> Iterator[tuple[list[Tree], list[float]]]:
    """``count`` trees after ``trees`` on rows that are all in this task, and the mean loss
    on held rows after each."""
    own, new, losses = [_Block(settings, *b) for b in blocks], [], []

    def level_sums(tree: Tree, level: int, wanted: list[int]) -> np.ndarray:
        for block in own:
            block.node = tree.step(block.bins, block.node) if level else block.node
        return sum(block.sums(wanted) for block in own)

    for block in own:
        block.add(trees)
    for _ in range(count):
        for block in own:
            block.begin()
        new.append(_found_tree(level_sums, settings, not trees and not new))
        for block in own:
            block.add(new[-1:])
        total, n = sum(block.loss() for block in own)
        losses.append(total / n if n else math.nan)
    yield new, losses


_SCORES: dict[tuple[str, int], tuple[int, np.ndarray]] = {}


def _level_sums(blocks: Iterable, fit: str, trees: list[Tree], tree: Tree, level: int, wanted: list[int],
                settings: dict) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """This task's part of the sums of one level, and of the loss of the finished trees. A
    worker remembers the scores of a block and adds only the trees that are new to it."""
    sums, loss = None, np.zeros(2)
    for b in blocks:
        block, key = _Block(settings, *b), (fit, b[0])
        known, score = _SCORES.pop(key, (0, block.score))
        if known <= len(trees):
            block.trees, block.score = known, score
        block.add(trees[block.trees:])
        _SCORES[key] = (block.trees, block.score)
        while len(_SCORES) > KEPT_BLOCKS:
            del _SCORES[next(iter(_SCORES))]
        if level == 0:
            loss += block.loss()
        if wanted:
            block.begin()
            block.node = tree.nodes(block.bins, level)
            found = block.sums(wanted)
            sums = found if sums is None else sums + found
    yield 0 if sums is None else sums, loss


# --- the fit ---------------------------------------------------------------------

class BoostingFit:
    """Trees grown one after another on the rows of ``data``; rows where ``held`` is true
    only measure the loss. Use it in a ``with`` block, which releases the cached bins."""

    def __init__(self, data: DataFrame, features: str, label: str, params: dict, held: str | None = None):
        ship_package(data.sparkSession)
        self.features, self.settings, self.id = features, {**DEFAULTS, **params}, uuid.uuid4().hex
        rows = data.select(vector_to_array(features).alias("x"), (2 * F.col(label).cast("double") - 1).alias("sign"),
                           (F.col(held) if held else F.lit(False)).alias("held"))
        packed = rows.mapInArrow(_matrices, "columns binary, sign binary, held binary").rdd.map(_unpacked)
        most = self.settings["maxBins"]
        found = packed.map(lambda block: [_summary(c[~block[2]], np.ones((~block[2]).sum())) for c in block[0]]).treeReduce(_merged)
        self.cuts = cuts = [_cuts(*f, most) for f in found]
        kind = np.uint8 if most <= 256 else np.uint16
        binned = packed.mapPartitionsWithIndex(lambda number, blocks: ((number, np.array(
            [np.searchsorted(c, v) for c, v in zip(cuts, x[0], strict=True)], kind), *x[1:]) for x in blocks))
        # As many tasks as can run at once: each sends sums of the same size, however many rows it has.
        self.blocks: RDD = binned.coalesce(data.sparkSession.sparkContext.defaultParallelism).persist()
        self.one_task = self.blocks.map(lambda block: len(block[2])).sum() <= ONE_TASK_ROWS
        self.trees: list[Tree] = []

    def __enter__(self) -> "BoostingFit":
        return self

    def __exit__(self, *_) -> None:
        self.blocks.unpersist()

    def _sums(self, tree: Tree, level: int, wanted: list[int]) -> tuple[np.ndarray, np.ndarray]:
        fit, trees, settings = self.id, self.trees, self.settings
        parts = self.blocks.mapPartitions(
            lambda blocks: _level_sums(blocks, fit, trees, tree, level, wanted, settings)).collect()
        return sum(p[0] for p in parts), sum(p[1] for p in parts)

    def grow(self, count: int = 1) -> list[float]:
        """Add ``count`` trees. Returns the mean loss on the held rows after each of them,
        NaN without any."""
        trees, settings, losses = self.trees, self.settings, []
        if self.one_task:
            new, losses = self.blocks.coalesce(1).mapPartitions(lambda blocks: _grown(blocks, trees, count, settings)).first()
            self.trees = trees + new
            return losses

        def level_sums(tree: Tree, level: int, wanted: list[int]) -> np.ndarray:
            sums, (total, n) = self._sums(tree, level, wanted)
            if level == 0:  # This job also measures the trees before.
                losses.append(total / n if n else math.nan)
            return sums

        for _ in range(count):
            self.trees = [*self.trees, _found_tree(level_sums, settings, not self.trees)]
        level_sums(_leaf(settings["maxDepth"]), 0, [])
        return losses[1:]

    def model(self) -> "BoostedTreesModel":
        """The trees so far, with cuts in the units of the features."""
        cut = [float(self.cuts[f][c]) if f >= 0 else 0.0 for t in self.trees for f, c in zip(t.feature, t.cut)]
        return BoostedTreesModel(featuresCol=self.features, maxDepth=self.settings["maxDepth"], cuts=cut,
                                 splits=[int(f) for t in self.trees for f in t.feature],
                                 values=[float(v) for t in self.trees for v in t.value])


class BoostedTreesModel(Model, HasFeaturesCol, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``probability``, the vector of the probabilities of label 0 and 1."""

    maxDepth = Param(Params._dummy(), "maxDepth", "greatest depth of a tree", TypeConverters.toInt)
    splits = Param(Params._dummy(), "splits", "feature of each node, tree by tree (-1: leaf)", TypeConverters.toListInt)
    cuts = Param(Params._dummy(), "cuts", "greatest value that goes left at each node", TypeConverters.toListFloat)
    values = Param(Params._dummy(), "values", "weighted value of each node", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, featuresCol=None, maxDepth=None, splits=None, cuts=None, values=None):
        super().__init__()
        self._set(**self._input_kwargs)

    @property
    def getNumTrees(self) -> int:
        return len(self.getOrDefault(self.values)) // (2 ** (self.getOrDefault(self.maxDepth) + 1) - 1)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ship_package(dataset.sparkSession)
        depth, shape = self.getOrDefault(self.maxDepth), (self.getNumTrees, -1)
        trees = [Tree(*t) for t in zip(*(np.array(self.getOrDefault(p)).reshape(shape)
                                         for p in (self.splits, self.cuts, self.values)), strict=True)]

        @F.pandas_udf("double")
        def positive(features: pd.Series) -> pd.Series:
            if features.empty:
                return pd.Series([], dtype=float)
            columns = np.ascontiguousarray(np.stack(features.to_numpy()).T)
            score = sum(t.value[t.nodes(columns, depth)] for t in trees)
            return pd.Series(1 / (1 + np.exp(-2 * score)))

        p = positive(vector_to_array(self.getFeaturesCol()))
        return dataset.withColumn("_positive", p).withColumn(
            "probability", array_to_vector(F.array(1 - F.col("_positive"), F.col("_positive")))).drop("_positive")

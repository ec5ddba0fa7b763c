"""Random regression forests grown tree by tree in Spark tasks.

Many small forests (tuning) and one large forest need the same thing: trees
that do not depend on each other. The labelled rows of a fit are bounded and
broadcast once as binned values; Spark then spreads blocks of trees over the
cluster. A tree depends only on the rows, the seed and its number, so the same
input gives the same forest on any cluster, and the first k trees of a forest
are a forest of k trees.

Rows carry either a ``features`` vector, or a struct of their ``numbers`` and the
``level`` of a category. The latter stands for one 0/1 column per level without
writing them out, so that thousands of levels cost no more than a few.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BINS = 32
BLOCK_TREES = 50
TREE_SCHEMA = "tree long, feature binary, cut binary, left binary, value binary, gain binary"

# Labelled rows that a forest is fitted on, at most; beyond it a seeded sample is.
FIT_ROWS = 100_000

# Random numbers drawn at once when nodes choose their features.
DRAWN_AT_ONCE = 2_000_000


@dataclass(frozen=True)
class Indicators:
    """0/1 columns of a category: one for each of ``levels``, standing before the
    number at ``position``."""

    levels: Sequence[str] = ()
    position: int = 0

    def binned(self, numbers: np.ndarray, level: pd.Series, edges: list[np.ndarray]) -> Binned:
        codes = {v: i for i, v in enumerate(self.levels, 1) if v is not None}
        code = np.fromiter((codes.get(v, 0) for v in level), np.int32, len(level))
        return Binned(binned(numbers, edges), code, len(self.levels), self.position)


@dataclass
class Binned:
    """Design columns of some rows: binned numbers, and the code of the level that is 1."""

    numbers: np.ndarray
    level: np.ndarray
    levels: int = 0
    position: int = 0

    @property
    def width(self) -> int:
        return self.numbers.shape[1] + self.levels

    def __len__(self) -> int:
        return len(self.numbers)

    def __getitem__(self, rows: np.ndarray) -> Binned:
        return Binned(self.numbers[rows], self.level[rows], self.levels, self.position)

    def take(self, rows: np.ndarray, columns: np.ndarray, pick: np.ndarray | None = None) -> np.ndarray:
        """The bins at these rows and design columns; with ``pick``, row i has the columns ``columns[pick[i]]``."""
        code = columns - (self.position - 1)
        one = (code >= 1) & (code <= self.levels)
        number = np.where(one, 0, columns - np.where(code > self.levels, self.levels, 0))
        at, code = number.astype(np.int32), np.where(one, code, -1).astype(np.int32)
        if pick is not None:
            at, code = at[pick], code[pick]
        found = self.numbers.ravel()[rows * self.numbers.shape[1] + at]
        return np.where(code > 0, self.level[rows] == code, found) if self.levels else found


@dataclass
class TrainingRows:
    """Binned features, labels and folds of the rows of one fit."""

    edges: list[np.ndarray]
    bins: Binned
    label: np.ndarray
    fold: np.ndarray
    indicators: Indicators


def binned(values: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, values[:, j]) for j, e in enumerate(edges)], axis=1).astype(np.uint8)


def feature_parts(rows: DataFrame) -> tuple[Column, Column]:
    """Numbers and level of ``features``, be it a struct of both or a vector."""
    if isinstance(rows.schema["features"].dataType, T.StructType):
        return F.col("features.numbers"), F.col("features.level")
    return vector_to_array("features"), F.lit(None).cast("string")


def training_rows(rows: DataFrame, seed: int, max_rows: int = FIT_ROWS, indicators: Indicators = Indicators()) -> TrainingRows:
    """Read (features, label and, if present, fold) rows for a fit."""
    n = rows.count()
    chosen = rows.sample(max_rows / n, seed=seed) if n > max_rows else rows
    fold = F.col("fold") if "fold" in rows.columns else F.lit(0)
    numbers, level = feature_parts(rows)
    table = chosen.select(numbers.alias("x"), level.alias("level"), "label", fold.cast("int").alias("fold")).toArrow().to_pandas()
    values = np.array(table["x"].tolist(), dtype=float).reshape(len(table), -1)
    edges = [np.unique(np.quantile(c, np.arange(1, BINS) / BINS, method="lower")) if len(c) else c for c in values.T]
    # A level that nearly all rows have gets a single bin, like any number that hardly varies.
    counts = table["level"].value_counts()
    usual = set(counts.index[len(table) - counts <= (len(table) - 1) // BINS])
    indicators = Indicators([None if v in usual else v for v in indicators.levels], indicators.position)
    bins = indicators.binned(values, table["level"], edges)
    return TrainingRows(edges, bins, table["label"].to_numpy(float), table["fold"].to_numpy(), indicators)


@dataclass
class Tree:
    """Nodes by number: the feature and last bin that go left, the left child
    (the right one follows it; -1 for a leaf) and the mean label."""

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    value: np.ndarray
    gain: np.ndarray  # per feature

    def predict(self, bins: Binned) -> np.ndarray:
        at, rows = np.zeros(len(bins), np.int64), np.arange(len(bins))
        while True:
            rows = rows[self.left[at[rows]] >= 0]
            if not len(rows):
                return self.value[at]
            node = at[rows]
            at[rows] = self.left[node] + (bins.take(rows, self.feature[node]) > self.cut[node])


def grow_tree(bins: Binned | np.ndarray, label: np.ndarray, mtry: int, min_leaf: int, max_depth: int, rng: np.random.Generator) -> Tree:
    """One tree on a bootstrap sample, level by level.

    Every node tries ``mtry`` random features and takes the split that lowers the
    squared error most, with at least ``min_leaf`` rows on both sides.
    """
    if isinstance(bins, np.ndarray):
        bins = Binned(bins, np.zeros(len(bins), np.int32))
    width = bins.width
    mtry = min(mtry, width)
    drawn = rng.integers(0, len(label), len(label))
    x, y, slot = bins[drawn], label[drawn], np.zeros(len(label), np.int64)
    feature, cut, left, value = [], [], [], []
    gains, count, first = np.zeros(width), 1, 0
    for depth in range(max_depth + 1):
        n, total = np.bincount(slot, minlength=count), np.bincount(slot, y, minlength=count)
        some = max(1, DRAWN_AT_ONCE // width)
        tried = np.concatenate([
            np.argpartition(rng.random((min(some, count - a), width)), mtry - 1, axis=1)[:, :mtry] for a in range(0, count, some)
        ])
        # Only nodes with enough rows for two leaves are searched.
        large = np.flatnonzero(n >= 2 * min_leaf)
        place = np.full(count, -1)
        place[large] = np.arange(len(large))
        node = place[slot]
        rows = np.flatnonzero(node >= 0)
        node = node[rows]
        cell = ((node[:, None] * mtry + np.arange(mtry)) * BINS + x.take(rows[:, None], tried[large], node)).ravel()
        shape = (len(large), mtry, BINS)
        below = np.bincount(cell, minlength=math.prod(shape)).reshape(shape).cumsum(axis=2)
        sums = np.bincount(cell, np.repeat(y[rows], mtry), minlength=math.prod(shape)).reshape(shape).cumsum(axis=2)
        every, whole = n[large, None, None], total[large, None, None]
        fits = (below >= min_leaf) & (below <= every - min_leaf)
        score = np.where(fits, sums**2 / np.maximum(below, 1) + (whole - sums) ** 2 / np.maximum(every - below, 1), -np.inf)
        score = score.reshape(len(large), mtry * BINS)
        best, gain = np.zeros(count, np.int64), np.full(count, -np.inf)
        best[large] = score.argmax(axis=1)
        gain[large] = score[np.arange(len(large)), best[large]] - total[large] ** 2 / n[large]
        split = (gain > 1e-9 * np.maximum(total**2 / n, 1)) & (depth < max_depth)
        chosen = tried[np.arange(count), best // BINS]
        np.add.at(gains, chosen[split], gain[split])
        children = first + count + 2 * (np.cumsum(split) - 1)
        feature.append(np.where(split, chosen, 0))
        cut.append(best % BINS)
        left.append(np.where(split, children, -1))
        value.append(total / n)
        going = split[slot]
        x, y, slot = x[going], y[going], slot[going]
        if not len(slot):
            break
        right = x.take(np.arange(len(slot)), chosen[slot]) > (best % BINS)[slot]
        slot = 2 * (np.cumsum(split) - 1)[slot] + right
        first, count = first + count, 2 * int(split.sum())
    return Tree(
        np.concatenate(feature).astype("<i4"), np.concatenate(cut).astype("<i4"), np.concatenate(left).astype("<i4"),
        np.concatenate(value).astype("<f8"), gains / max(gains.sum(), 1e-300),
    )


def held_out_rmse(
    spark: SparkSession, rows: TrainingRows, settings: list[tuple[int, int]], min_leaf: int, max_depth: int, seed: int
) -> dict[tuple[int, int], float]:
    """Cross-validated error per (mtry, number of trees), averaged over folds.

    Forests that differ only in their number of trees share the trees.
    """
    most = {m: max(k for mm, k in settings if mm == m) for m, _ in settings}
    tasks = [(m, int(f), a, min(a + BLOCK_TREES, most[m])) for m in most for f in np.unique(rows.fold) for a in range(0, most[m], BLOCK_TREES)]
    shared = spark.sparkContext.broadcast(rows)

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data = shared.value
        for task in (i for b in batches for i in b.column(0).to_pylist()):
            mtry, fold, start, end = tasks[task]
            train, test = data.fold != fold, data.fold == fold
            bins, label, asked = data.bins[train], data.label[train], data.bins[test]
            sums = np.zeros(len(asked))
            for t in range(start, end):
                sums += grow_tree(bins, label, mtry, min_leaf, max_depth, np.random.default_rng([seed, t])).predict(asked)
                if (mtry, t + 1) in wanted or t + 1 == end:
                    yield pa.record_batch([[task], [t + 1], [sums.tobytes()]], names=["task", "trees", "sums"])

    wanted = set(settings)
    found = spark.range(0, len(tasks), 1, len(tasks)).mapInArrow(grow, "task long, trees long, sums binary").collect()
    sums = {(*tasks[r.task][:3], r.trees): np.frombuffer(r.sums) for r in found}
    errors = {}
    for mtry, trees in settings:
        per_fold = []
        for fold in np.unique(rows.fold):
            total = sum(sums[mtry, int(fold), a, min(a + BLOCK_TREES, trees)] for a in range(0, trees, BLOCK_TREES))
            per_fold.append(np.sqrt(np.mean((total / trees - rows.label[rows.fold == fold]) ** 2)))
        errors[mtry, trees] = float(np.mean(per_fold))
    return errors


@dataclass
class Forest:
    """A saved forest below ``path``: tables of its trees, of bin edges and of the levels with a column."""

    path: str

    def feature_importances(self, spark: SparkSession) -> np.ndarray:
        gains = spark.read.parquet(f"{self.path}/trees").select("tree", "gain").orderBy("tree")
        total, trees = 0, 0
        for row in gains.toLocalIterator():
            total, trees = total + np.frombuffer(row.gain), trees + 1
        return total / trees

    def prediction(self, spark: SparkSession, numbers: Column | None = None, level: Column | None = None) -> Column:
        """The mean of the trees' predictions for rows with these numbers and level;
        by default for the ``features`` vector."""
        edges = [np.array(r.edges) for r in spark.read.parquet(f"{self.path}/edges").orderBy("feature").collect()]
        saved = spark.read.parquet(f"{self.path}/levels").orderBy("code").collect()
        indicators = Indicators([r.level for r in saved], saved[0].position if saved else 0)
        kinds = {"feature": "<i4", "cut": "<i4", "left": "<i4", "value": "<f8"}
        rows = spark.read.parquet(f"{self.path}/trees").select("tree", *kinds).orderBy("tree").toLocalIterator()
        trees = [Tree(*(np.frombuffer(r[k], t) for k, t in kinds.items()), np.empty(0)) for r in rows]
        shared = spark.sparkContext.broadcast((edges, indicators, trees))

        def predict(numbers: pd.Series, level: pd.Series) -> pd.Series:
            edges, indicators, trees = shared.value
            bins = indicators.binned(np.array(numbers.tolist()).reshape(len(numbers), -1), level, edges)
            return pd.Series(sum(t.predict(bins) for t in trees) / len(trees))

        if numbers is None:
            numbers = vector_to_array("features")
        return F.pandas_udf(predict, "double")(numbers, F.lit(None).cast("string") if level is None else level)


def fit_forest(
    train: DataFrame, path: str, trees: int, mtry: int, min_leaf: int, max_depth: int, seed: int, max_rows: int = FIT_ROWS,
    indicators: Indicators = Indicators(),
) -> Forest:
    """Grow a forest on (features, label) rows and save it below ``path``."""
    spark = train.sparkSession
    rows = training_rows(train, seed, max_rows, indicators)
    shared = spark.sparkContext.broadcast(rows)

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in (i for b in batches for i in b.column(0).to_pylist()):
            data = shared.value
            tree = grow_tree(data.bins, data.label, mtry, min_leaf, max_depth, np.random.default_rng([seed, t]))
            parts = (tree.feature, tree.cut, tree.left, tree.value, tree.gain)
            yield pa.record_batch([[t], *([p.tobytes()] for p in parts)], names=["tree", "feature", "cut", "left", "value", "gain"])

    spark.range(0, trees, 1, -(-trees // BLOCK_TREES)).mapInArrow(grow, TREE_SCHEMA).write.parquet(f"{path}/trees")
    return _with_bins(spark, path, rows.edges, rows.indicators)


def _with_bins(spark: SparkSession, path: str, edges: list[np.ndarray], indicators: Indicators) -> Forest:
    """Save what turns rows into bins next to the trees below ``path``."""
    rows = [(j, e.tolist()) for j, e in enumerate(edges)]
    spark.createDataFrame(rows, "feature int, edges array<double>").coalesce(1).write.parquet(f"{path}/edges")
    levels = [(i, v, indicators.position) for i, v in enumerate(indicators.levels)]
    spark.createDataFrame(levels, "code int, level string, position int").coalesce(1).write.parquet(f"{path}/levels")
    return Forest(path)


def save_tree(spark: SparkSession, path: str, tree: Tree, edges: list[np.ndarray], indicators: Indicators) -> Forest:
    """Save a single tree below ``path`` as a forest of one."""
    parts = (tree.feature, tree.cut, tree.left, tree.value, tree.gain)
    row = (0, *(bytearray(p.tobytes()) for p in parts))
    spark.createDataFrame([row], TREE_SCHEMA).coalesce(1).write.parquet(f"{path}/trees")
    return _with_bins(spark, path, edges, indicators)

"""Random forest of occupancy classes, trained on counts of equal readings.

A reading has few distinct inputs: its car park, weekday, hour and month.  Readings
are therefore counted by input and class first, and the trees grow from these counts,
so neither memory nor time depends on how many readings there are.

Each category but the last is a yes/no feature, as the one-hot vector has it.  The
candidate features of every split are drawn before a tree grows.  It thus needs
the counts of the car parks among its candidates; all others can be added up, since no
split tells them apart.  A reading's number of draws in a bootstrap sample is Poisson
distributed, and so is the sum over equal readings: one draw for each count gives the
same samples as one for each reading.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkcast.session import ship_package

DEPTH = 5
INNER = 2**DEPTH - 1
CLASSES = 16
#: Inputs in the order of the one-hot vector; the first two are categories.
INPUTS = ("name_idx", "weekday_idx", "hour", "month")
#: The name of the row that holds the counts of all car parks together.
ALL_NAMES = -1
_TREE = "tree int, columns array<int>, cuts array<double>, votes array<double>"


def _packed(cells: DataFrame) -> DataFrame:
    """``name``, ``cell`` and ``rows``; ``cell`` holds weekday, hour, month and class in 16 bits."""
    cell = F.lit(0).cast("long")
    for column, size in (("weekday_idx", 8), ("hour", 32), ("month", 16), ("label", CLASSES)):
        cell = cell * size + F.col(column).cast("long")
    return cells.select(F.col("name_idx").cast("int").alias("name"), cell.alias("cell"), "rows")


def _unpacked(cells: np.ndarray) -> list[np.ndarray]:
    """Weekday, hour, month and class."""
    return [cells >> 13, cells >> 8 & 31, cells >> 4 & 15, cells & 15]


def draw_candidates(names: int, weekdays: int, trees: int, seed: int) -> np.ndarray:
    """Features to try at each split of each tree: log2-many, drawn without repeats."""
    features = names - 1 + weekdays - 1 + 2
    rng, tried = np.random.default_rng(seed), max(1, math.ceil(math.log2(features)))
    return np.array([[rng.choice(features, tried, replace=False) for _ in range(INNER)] for _ in range(trees)])


def _purity(counts: np.ndarray) -> np.ndarray:
    """Rows less their Gini impurity, summed over rows; 0 for no rows."""
    return (counts**2).sum(-1) / np.maximum(counts.sum(-1), 1)


def _best_split(inputs: list[np.ndarray], labels: np.ndarray, weights: np.ndarray, total: np.ndarray,
                candidates: list[tuple[int, int]], steps: list[np.ndarray]) -> tuple[float, int, float]:
    """Gain, column and cut of the best candidate."""
    best, counts = (0.0, 0, -1.0), {}
    for column, value in candidates:
        if column not in counts:
            size = max(int(inputs[column].max()), int(steps[column][-1]), value) + 1
            counts[column] = np.bincount(inputs[column] * CLASSES + labels, weights, size * CLASSES).reshape(size, CLASSES)
        if column < 2:
            cuts, right = np.array([value]), counts[column][[value]]
        else:
            seen = steps[column]
            cuts, right = (seen[:-1] + seen[1:]) / 2, total - counts[column].cumsum(0)[seen[:-1]]
        left = total - right
        gain = np.where((left.sum(1) > 0) & (right.sum(1) > 0), _purity(left) + _purity(right) - _purity(total), 0)
        if gain.size and gain.max() > max(best[0], 1e-9 * total.sum()):
            best = float(gain.max()), column, float(cuts[gain.argmax()])
    return best


def grow_tree(inputs: list[np.ndarray], labels: np.ndarray, weights: np.ndarray,
              candidates: list[list[tuple[int, int]]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Column and cut of each inner node, and the class shares of each of the lowest nodes.

    Node ``n`` has the children ``2n + 1`` and ``2n + 2``.  A node that isn't split hands its
    shares down to all nodes below it."""
    columns, cuts = np.zeros(INNER, int), np.full(INNER, -1.0)
    votes, split = np.zeros((2 * INNER + 1, CLASSES)), np.zeros(2 * INNER + 1, bool)
    steps = [np.unique(x) for x in inputs]
    open_nodes = [(0, np.flatnonzero(weights))]
    while open_nodes:
        node, rows = open_nodes.pop()
        total = np.bincount(labels[rows], weights[rows], CLASSES)
        votes[node] = total / max(total.sum(), 1)
        if node >= INNER or not len(rows):
            continue
        here = [x[rows] for x in inputs]
        gain, column, cut = _best_split(here, labels[rows], weights[rows], total, candidates[node], steps)
        if gain > 0:
            split[node], columns[node], cuts[node] = True, column, cut
            right = here[column] == cut if column < 2 else here[column] > cut
            open_nodes += [(2 * node + 1, rows[~right]), (2 * node + 2, rows[right])]
    for node in reversed(range(INNER)):  # a split whose sides predict the same class is taken back
        a, b = 2 * node + 1, 2 * node + 2
        split[node] &= bool(split[a] or split[b] or votes[a].argmax() != votes[b].argmax())
    for node in np.flatnonzero(~split[:INNER]):
        cuts[node], columns[node], votes[2 * node + 1], votes[2 * node + 2] = -1, 0, votes[node], votes[node]
        split[[2 * node + 1, 2 * node + 2]] = False
    return columns, cuts, votes[INNER:]


def train(cells: DataFrame, trees: int, seed: int) -> ForestModel:
    """Grow ``trees`` trees from ``cells``: the inputs, ``label`` (a class below 16) and ``rows``, their count.

    The trees grow in parallel.  A task holds the counts of one tree's car parks: at most
    31 times log2-many of them, whatever the size of the feed."""
    spark = cells.sparkSession
    ship_package(spark)
    names, weekdays = (int(n) + 1 for n in cells.agg(F.max("name_idx"), F.max("weekday_idx")).first())
    tried = draw_candidates(names, weekdays, trees, seed)

    def place(feature: int) -> tuple[int, int]:
        if feature < names - 1:
            return 0, feature
        rest = feature - (names - 1)
        return (1, rest) if rest < weekdays - 1 else (2 + rest - (weekdays - 1), 0)

    def grow(tables: pd.DataFrame) -> pd.DataFrame:
        tree = int(tables["tree"].iloc[0])
        tables = tables.sort_values("name")
        packed = [np.sort(np.asarray(t, np.int64)) for t in tables["cells"]]
        rest = np.bincount(packed[0] & 0xFFFF, packed[0] >> 16, 1 << 16).astype(np.int64)
        own = tables["name"].to_numpy()[1:]
        for t in packed[1:]:
            rest[t & 0xFFFF] -= t >> 16
        others = np.flatnonzero(rest)
        cell = np.concatenate([others, *[t & 0xFFFF for t in packed[1:]]])
        rows = np.concatenate([rest[others], *[t >> 16 for t in packed[1:]]])
        # Names are numbered by their place in the table; the last number stands for all others.
        name = np.repeat(np.arange(-1, len(own)), [len(others), *map(len, packed[1:])]) % (len(own) + 1)
        weekday, hour, month, label = _unpacked(cell)
        slot = {int(n): i for i, n in enumerate(own)}
        features = [[(c, slot[v] if c == 0 else v) for c, v in map(place, node)] for node in tried[tree].tolist()]
        drawn = np.random.default_rng([seed, tree]).poisson(rows)
        columns, cuts, votes = grow_tree([name, weekday, hour, month], label, drawn, features)
        by_name = (columns == 0) & (cuts >= 0)
        cuts[by_name] = own[cuts[by_name].astype(int)]
        return pd.DataFrame({"tree": [tree], "columns": [columns], "cuts": [cuts], "votes": [votes.ravel()]})

    packed = _packed(cells)
    pack = F.collect_list(F.col("rows") * (1 << 16) + F.col("cell")).alias("cells")
    every = packed.groupBy("cell").agg(F.sum("rows").alias("rows")).agg(pack).select(F.lit(ALL_NAMES).alias("name"), "cells")
    tables = packed.groupBy("name").agg(pack).unionByName(every)
    needed = [np.array([ALL_NAMES, *np.unique(tree[tree < names - 1])], np.int32) for tree in tried]
    # An Arrow table goes to Spark as it is; rows would be converted one by one.
    pairs = spark.createDataFrame(pa.table({"tree": np.repeat(np.arange(trees, dtype=np.int32), [len(n) for n in needed]), "name": np.concatenate(needed)}))
    tasks = min(trees, 4 * spark.sparkContext.defaultParallelism)
    grown = (tables.join(F.broadcast(pairs), "name").repartition(tasks, "tree")
             .groupBy("tree").applyInPandas(grow, _TREE).collect())
    # Sorting in Spark would grow every tree twice: once to sample the order, once to sort.
    grown.sort(key=lambda t: t.tree)
    return ForestModel(trees=[[list(t.columns), list(t.cuts), list(t.votes)] for t in grown])


def _shares(tree: tuple, inputs: np.ndarray) -> np.ndarray:
    """Class shares of the node that each column of ``inputs`` ends in."""
    (columns, cuts, shares), every = tree, np.arange(inputs.shape[1])
    node = np.zeros(len(every), int)
    for _ in range(DEPTH):
        column, cut = columns[node], cuts[node]
        value = inputs[column, every]
        node = 2 * node + 1 + np.where(column < 2, value == cut, value > cut)
    return shares[node - INNER]


def vote(trees: list, inputs: np.ndarray) -> np.ndarray:
    """The class with the greatest summed share over all trees, for each column of ``inputs``.

    A tree splits off few car parks.  All others get the votes of their weekday, hour
    and month, which are found once."""
    _, first, time = np.unique((inputs[1] * 32 + inputs[2]) * 16 + inputs[3], return_index=True, return_inverse=True)
    usual = inputs[:, first].copy()
    usual[0] = ALL_NAMES
    names, votes, apart = inputs[0].astype(int), np.zeros((len(first), CLASSES)), np.zeros((inputs.shape[1], CLASSES))
    for tree in trees:
        common = _shares(tree, usual)
        votes += common
        rows = np.flatnonzero(np.isin(names, tree[1][tree[0] == 0].astype(int)))
        apart[rows] += _shares(tree, inputs[:, rows]) - common[time[rows]]
    return (votes[time] + apart).argmax(1)


class ForestModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A trained forest: adds ``prediction`` to rows with the inputs."""

    trees = Param(Params._dummy(), "trees", "columns, cuts and class shares of each tree")

    @keyword_only
    def __init__(self, *, trees: list | None = None):
        super().__init__()
        if trees is not None:
            self._set(trees=trees)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ship_package(dataset.sparkSession)
        trees = [(np.array(c, int), np.array(cut, float), np.array(v, float).reshape(-1, CLASSES))
                 for c, cut, v in self.getOrDefault(self.trees)]

        @F.pandas_udf("double")
        def predict(name: pd.Series, weekday: pd.Series, hour: pd.Series, month: pd.Series) -> pd.Series:
            rows = pd.DataFrame({"name": name, "weekday": weekday, "hour": hour, "month": month})
            which = rows.groupby(list(rows), sort=False, dropna=False).ngroup().to_numpy()
            _, first = np.unique(which, return_index=True)  # equal inputs are predicted once
            return pd.Series(vote(trees, rows.to_numpy(float)[first].T)[which].astype(float))

        return dataset.withColumn("prediction", predict(*INPUTS))


class Forest(Estimator):
    """Fits a :class:`ForestModel` of ``trees`` trees to counted readings."""

    def __init__(self, trees: int = 200, seed: int = 42):
        super().__init__()
        self.trees, self.seed = trees, seed

    def _fit(self, dataset: DataFrame) -> ForestModel:
        return train(dataset, self.trees, self.seed)

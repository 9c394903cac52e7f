import numpy as np

from parkcast.operators import forest
from parkcast.operators import model as m
from parkcast.plans.model import occupancy_prediction_grid

from .conftest import SF0001


def test_forest_weighs_inputs_by_their_readings(spark):
    counted = spark.createDataFrame(
        [(float(n), float(d), h, 3, c, rows) for n in range(40) for d in range(2) for h in (8, 20) for c, rows in ((3.0, 1), (7.0, 90))],
        "name_idx double, weekday_idx double, hour int, month int, label double, rows long")
    model = m.forest(trees=5, seed=1).fit(counted)
    assert {r.prediction for r in model.transform(counted).collect()} == {7.0}


def test_tree_splits_where_classes_part():
    hour = np.arange(24)
    inputs = [np.zeros(24, int), np.zeros(24, int), hour, np.ones(24, int)]
    columns, cuts, votes = forest.grow_tree(inputs, np.where(hour > 7, 9, 2), np.ones(24), [[(2, 0), (3, 0)]] * forest.INNER)
    assert (columns[0], cuts[0]) == (2, 7.5)
    assert votes[0].argmax() == 2 and votes[-1].argmax() == 9 and set(votes.max(1)) == {1.0}


def test_votes_are_those_of_all_trees():
    rng, trees = np.random.default_rng(3), []
    for _ in range(20):
        columns = rng.integers(0, 4, forest.INNER)
        trees.append((columns, np.where(columns == 0, rng.integers(0, 9, forest.INNER), rng.integers(1, 7, forest.INNER) + 0.0),
                      rng.random((forest.INNER + 1, forest.CLASSES))))
    inputs = np.array([rng.integers(0, n, 500) for n in (9, 7, 24, 13)], float)
    assert (forest.vote(trees, inputs) == sum(forest._shares(t, inputs) for t in trees).argmax(1)).all()


def test_prediction_grid_is_built_by_many_tasks(spark):
    assert occupancy_prediction_grid(spark, SF0001).rdd.getNumPartitions() > 1

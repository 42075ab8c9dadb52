"""Forests on made-up rows: two numbers decide the class, a third says nothing."""

import random

import numpy as np
import pytest

from scrutin.ml.forest import Forest, fit_forest, grow_branch, split_gains

COLUMNS = ["x", "y", "noise"]


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(4)
    values = [(i, rng.random(), rng.random(), rng.random()) for i in range(1500)]
    return spark.createDataFrame([(*v, float((v[1] > 0.5) + 2 * (v[2] > 0.3))) for v in values], "id long, x double, y double, noise double, label double")


def right(forest, rows):
    found = forest.predict(rows, ["id", "label"]).collect()
    assert len(found) == 1500
    return sum(r.label == r.prediction for r in found) / 1500


def test_large_nodes_split_by_sums_as_well_as_in_one_group(rows, tmp_path, spark):
    whole = fit_forest(rows, COLUMNS, trees=12, depth=30, seed=1)
    assert len(whole.top.lefts) == 12  # every tree fits in one group
    parted = fit_forest(rows.repartition(5), COLUMNS, trees=12, depth=30, seed=1, branch_rows=100)
    assert len(parted.top.lefts) > 12 * 15  # each at least 16 branches
    for forest in (whole, parted):
        assert right(forest, rows) > 0.97
        assert sum(forest.importances) == pytest.approx(1) and forest.importances[2] < 0.15
    parted.save(f"{tmp_path}/kept")
    kept = Forest.load(spark, f"{tmp_path}/kept")
    assert sorted(kept.predict(rows, ["id"]).collect()) == sorted(parted.predict(rows, ["id"]).collect())


def test_a_repeat_gives_the_same_forest(rows):
    first, second = (fit_forest(r, COLUMNS, trees=3, depth=30, seed=1, branch_rows=400) for r in (rows, rows.repartition(7, "noise")))
    assert first.importances == pytest.approx(second.importances)
    assert sorted(first.predict(rows, ["id"]).collect()) == sorted(second.predict(rows, ["id"]).collect())


def test_driver_holds_no_tree_however_deep(spark):
    """Labels without any pattern make trees with about as many nodes as rows; they stay in files."""
    rng = random.Random(9)
    rows = spark.createDataFrame([(i, *(rng.random() for _ in COLUMNS), float(rng.randrange(5))) for i in range(3000)], "id long, x double, y double, noise double, label double")
    forest = fit_forest(rows, COLUMNS, trees=4, depth=30, seed=1, branch_rows=1000)
    assert len(forest.top.lefts) < 4 * 40
    assert forest.branches.selectExpr("sum(length(lefts) / 4)").first()[0] > 4 * 1500


def test_first_split_is_the_best_of_all():
    rng = np.random.default_rng(3)
    bins, labels, weights = rng.integers(0, 9, (200, 1)).astype(np.uint8), rng.integers(0, 3, 200), rng.integers(1, 4, 200).astype(float)
    count = lambda side: np.bincount(labels[side], weights[side], 3)
    gains = [split_gains(count(bins[:, 0] <= cut), count(bins[:, 0] >= 0)) for cut in range(9)]
    branch = grow_branch(bins, labels, weights, 3, 1, np.random.default_rng(0))
    assert branch["cuts"][0] == np.argmax(gains) and branch["gains"][0] == pytest.approx(max(gains))
    leaf = count(bins[:, 0] <= branch["cuts"][0])
    at = slice(branch["starts"][1], branch["starts"][2])
    assert branch["shares"][at] == pytest.approx(leaf[branch["classes"][at]] / leaf.sum())

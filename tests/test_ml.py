"""Models on planted-signal rows, and exact reports on fixed predictions.

Rows are made up for the tests: four well-separated blobs of 50 stations, a
class of four rows inside a blob, and unlabelled rows.
"""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Row

from scrutin import jobs
from scrutin.ml import classify as C
from scrutin.ml.features import (
    CLASSIFIER_FEATURES,
    CLUSTER_FEATURES,
    encode_labels,
    largest_remainder_quotas,
    prepare_features,
    standardize,
    stratified_folds,
    stratified_split,
)
from scrutin.ml.model_store import ForestStore

BLOBS = {"AAA": 0.0, "BBB": 10.0, "CCC": 20.0, "DDD": 30.0}


@pytest.fixture(scope="module")
def latest(spark):
    rng = random.Random(11)
    cols = sorted(set(CLASSIFIER_FEATURES) | set(CLUSTER_FEATURES))
    rows = []

    def row(i, label, centre):
        values = {c: centre + rng.gauss(0, 1) for c in cols}
        return {"id_election": "2024_legi_t1", "id_brut_miom": f"{i:05d}", "winner_nuance": label, **values}

    i = 0
    for label, centre in BLOBS.items():
        for _ in range(50):
            rows.append(row(i, label, centre))
            i += 1
    for _ in range(4):
        rows.append(row(i, "RARE", 0.0))
        i += 1
    for _ in range(6):
        rows.append(row(i, None, 10.0))
        i += 1
    schema = "id_election string, id_brut_miom string, winner_nuance string, " + ", ".join(f"{c} double" for c in cols)
    return spark.createDataFrame([Row(**r) for r in rows], schema).select(
        "id_election", "id_brut_miom", "winner_nuance", *cols
    )


@pytest.fixture(scope="module")
def prepared(latest):
    return prepare_features(latest).cache()


def test_prepare_drops_rare_and_unlabelled(prepared):
    assert prepared.count() == 200
    labels = {r.winner_nuance: r.label for r in prepared.select("winner_nuance", "label").distinct().collect()}
    assert labels == {"AAA": 0.0, "BBB": 1.0, "CCC": 2.0, "DDD": 3.0}


def test_encode_labels_sorted(prepared):
    assert [(r.winner_nuance, r.label) for r in encode_labels(prepared).orderBy("label").collect()] == [
        ("AAA", 0), ("BBB", 1), ("CCC", 2), ("DDD", 3)
    ]


def test_standardize_population(spark):
    df = spark.createDataFrame([("e", "1", 1.0, 5.0), ("e", "2", 3.0, 5.0)], "id_election string, id_brut_miom string, a double, b double")
    got = sorted((r.z_a, r.z_b) for r in standardize(df, ["a", "b"]).collect())
    assert got == [(-1.0, 0.0), (1.0, 0.0)]


def test_folds_balanced_and_repeatable(prepared):
    folds = stratified_folds(prepared)
    sizes = Counter((r.winner_nuance, r.fold) for r in folds.collect())
    for label in BLOBS:
        per = [sizes[(label, f)] for f in range(5)]
        assert max(per) - min(per) <= 1
    again = {(r.id_brut_miom, r.fold) for r in stratified_folds(prepared).collect()}
    assert again == {(r.id_brut_miom, r.fold) for r in folds.collect()}


def test_split_quotas(prepared):
    split = stratified_split(prepared)
    tests = Counter(r.winner_nuance for r in split.where("is_test").collect())
    assert sum(tests.values()) == 40
    assert all(v == 10 for v in tests.values())


def test_largest_remainder():
    assert largest_remainder_quotas({"a": 7, "b": 2, "c": 1}, 3) == {"a": 2, "b": 1, "c": 0}
    assert sum(largest_remainder_quotas({"a": 3, "b": 3, "c": 3}, 2).values()) == 2


@pytest.mark.parametrize("name", ["random_forest", "logistic_regression"])
def test_classifiers_recover_blobs(spark, prepared, name):
    classes = encode_labels(prepared)
    preds = C.holdout_predictions(name, prepared, stratified_split(prepared), CLASSIFIER_FEATURES, classes)
    assert preds.count() == 40
    assert C.accuracy(preds) >= 0.95


def test_boosting_recovers_blobs(spark, prepared, monkeypatch):
    monkeypatch.setattr(C, "BOOSTING_STAGES", 10)
    preds = C.holdout_predictions("gradient_boosting", prepared, stratified_split(prepared), CLASSIFIER_FEATURES, encode_labels(prepared))
    assert preds.count() == 40 and C.accuracy(preds) >= 0.95


def test_models_beat_the_largest_class_on_election_rows(spark, sf001, monkeypatch):
    monkeypatch.setattr(C, "BOOSTING_STAGES", 15)
    rows = jobs.prepare_features(spark, sf001)
    split, classes = stratified_split(rows), encode_labels(rows)
    for name in ("random_forest", "gradient_boosting", "logistic_regression"):
        preds = C.holdout_predictions(name, rows, split, CLASSIFIER_FEATURES, classes).cache()
        largest = preds.groupBy("winner_nuance").count().agg({"count": "max"}).first()[0]
        assert C.accuracy(preds) > largest / preds.count(), name


def test_classification_report_exact(spark):
    preds = spark.createDataFrame(
        [("1", "a", "a"), ("2", "a", "b"), ("3", "b", "b"), ("4", "c", "b")], "id string, winner_nuance string, predicted string"
    )
    got = {r.class_name: (r.precision, r.recall, r.f1, r.support) for r in C.classification_report(preds).collect()}
    assert got["a"] == (1.0, 0.5, pytest.approx(2 / 3), 2)
    assert got["b"][2] == pytest.approx(0.5)
    assert got["c"] == (0.0, 0.0, 0.0, 1)
    assert got["accuracy"] == (0.5, 0.5, 0.5, 4)
    assert got["macro avg"][2] == pytest.approx((2 / 3 + 0.5) / 3)


def test_compare_models_quartiles(spark):
    scores = spark.createDataFrame([("m", f, a) for f, a in enumerate([0.1, 0.2, 0.3, 0.4, 0.5])], C.CV_SCHEMA)
    r = C.compare_models(scores, 10).first()
    assert (r.min, r.q1, r.median, r.q3, r.max, r.chance) == pytest.approx((0.1, 0.2, 0.3, 0.4, 0.5, 0.1))
    assert r.std == pytest.approx(0.1414213562)


def test_forest_importances_sum_to_one(spark, prepared):
    forest = C.fit_random_forest(prepared, CLASSIFIER_FEATURES, trees=20)
    rows = C.feature_importances(spark, forest, CLASSIFIER_FEATURES).collect()
    assert [r.rank for r in rows] == list(range(1, 15))
    assert sum(r.importance for r in rows) == pytest.approx(1.0)
    assert all(r.importance >= 0 for r in rows)
    assert [r.importance for r in rows] == sorted((r.importance for r in rows), reverse=True)


def test_train_models_returns_forest_and_reports(spark, prepared, monkeypatch, tmp_path):
    small = {
        "random_forest": lambda train, feats: C.fit_random_forest(train, feats, trees=10),
        "logistic_regression": C.fit_logistic_regression,
    }
    monkeypatch.setattr(C, "FITTERS", small)
    monkeypatch.setattr(C, "BOOSTING_STAGES", 3)
    classes = encode_labels(prepared)
    result = C.train_models(spark, prepared, stratified_folds(prepared), stratified_split(prepared), CLASSIFIER_FEATURES, classes)
    assert result.scores.count() == 15
    assert {r.model for r in result.summary.collect()} == {*small, "gradient_boosting"}
    assert result.predictions.count() == 40
    assert {r.class_name for r in result.report.collect()} >= {"accuracy", "macro avg", "weighted avg"}
    assert result.importances.count() == 14
    assert result.forest is not None
    rows = {(r.part, r.name, r.metric): r.value for r in C.training_report(result).collect()}
    assert rows["hold_out", "accuracy", "accuracy"] == pytest.approx(C.accuracy(result.predictions))
    assert sum(v for (part, _, _), v in rows.items() if part == "importance") == pytest.approx(1.0)
    assert sum(v for (_, _, metric), v in rows.items() if metric == "support") == 40
    store = ForestStore(spark, str(tmp_path))
    store.keep(result.forest, CLASSIFIER_FEATURES, classes)
    again = store.load().predict(prepared.join(result.predictions.select("id_brut_miom"), "id_brut_miom"))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, result.predictions.collect()))

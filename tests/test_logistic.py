"""Logistic regressions fitted together against MLlib's, one at a time."""

import random

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from scrutin.ml import classify, logistic
from scrutin.ml.features import population_stats, standardize_with


@pytest.fixture(scope="module")
def rows(spark):
    # made-up rows: three overlapping classes, a constant feature, and a row number for the folds
    rng = random.Random(4)
    values = [(i % 3, i % 4 - 1, rng.gauss(i % 3, 1.5), 50 + 9 * rng.gauss(-(i % 3), 2), 7.0) for i in range(300)]
    return spark.createDataFrame(values, "label int, held int, a double, b double, c double").cache()


def test_models_reach_the_minimum_that_mllib_finds(rows):
    features = ["a", "b", "c"]
    found = logistic.fit_logistic_models(rows, features, "held", 3)
    for model in range(3):
        train = rows.where(f"held != {model}")
        stats = population_stats(train, features)
        scaled = VectorAssembler(inputCols=features, outputCol="x").transform(standardize_with(train, stats))
        settings = dict(featuresCol="x", family="multinomial", regParam=1 / train.count(), standardization=False, maxIter=2000, tol=1e-12)
        expected = LogisticRegression(**settings).fit(scaled)
        assert found.weights[model, :-1].T == pytest.approx(expected.coefficientMatrix.toArray(), abs=1e-5)
        constants = found.weights[model, -1]
        assert constants - constants.mean() == pytest.approx(expected.interceptVector.toArray(), abs=1e-5)


def test_a_few_passes_fit_all_models(rows, monkeypatch):
    """Separate fits of small steps took hundreds of Spark jobs a model."""
    passes, sums = [], logistic._sums
    monkeypatch.setattr(logistic, "_sums", lambda *a: passes.append(1) or sums(*a))
    logistic.fit_logistic_models(rows, ["a", "b"], "held", 3)
    assert 1 < len(passes) < 15


def test_a_class_without_training_rows_is_not_predicted(rows):
    fitted = classify.fit_logistic_regression(rows.where("label != 1"), ["a", "b"])
    assert {r.prediction for r in fitted.predict(rows, ["label"]).collect()} == {0.0, 2.0}

"""A quality classifier made of rules: tree paths over text statistics, weighted by lasso logistic regression."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrutin.llm.common import map_texts, written
from scrutin.llm.statistics import SHARES, text_shares

Rule = tuple[tuple[str, str, float], ...]  # conditions (column, "<=" or ">", bound), all of which must hold


def text_features(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the text replaced by the numbers of ``statistics.SHARES``; null counts as empty."""

    def compute(batches: Iterator[list]) -> Iterator[list]:
        for texts in batches:
            yield list(zip(*(text_shares(t or b"") for t in texts)))

    return map_texts(docs, text, ", ".join(f"{c} double" for c in SHARES), compute, keep)


def tree_rules(description: str, columns: list[str]) -> list[Rule]:
    """Every path of every tree in a forest's description, from the root to each inner or leaf node, once."""
    rules, path = {}, []
    for line in description.splitlines():
        if m := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(m[1])
            path = [p for p in path if p[0] < depth] + [(depth, (columns[int(m[2])], m[3], float(m[4])))]
            rules[tuple(sorted({condition for _, condition in path}))] = None
    return list(rules)


def holds(rule: Rule) -> Column:
    """A rule as a 0 or 1 column."""
    conditions = [F.col(c) <= bound if sign == "<=" else F.col(c) > bound for c, sign, bound in rule]
    result = conditions[0]
    for condition in conditions[1:]:
        result = result & condition
    return result.cast("double")


def fit_rules(rows: DataFrame, label: str, columns: list[str], trees: int = 20, depth: int = 3, penalty: float = 0.001) -> Column:
    """A column expression for the probability of label 1, fitted on all rows with a label.

    The forest only proposes rules; the lasso penalty leaves few of them with a weight. With
    one label only, that label is certain; without labelled rows the score is one half.
    """
    rows = rows.where(F.col(label).isNotNull()).select(F.col(label).cast("double").alias("label"), *columns)
    seen = [r[0] for r in rows.select("label").distinct().collect()]
    if len(seen) < 2:
        return F.lit(seen[0] if seen else 0.5)
    vectors = VectorAssembler(inputCols=columns, outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=7).fit(vectors)
    rules = tree_rules(forest.toDebugString, columns)
    truth = rows.select("label", array_to_vector(F.array(*map(holds, rules))).alias("features"))
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(truth)
    total = F.lit(float(fitted.intercept))
    for rule, weight in zip(rules, fitted.coefficients.toArray().tolist()):
        if weight:
            total = total + F.lit(weight) * holds(rule)
    return 1 / (1 + F.exp(-total))


def score_quality(docs: DataFrame, labels: DataFrame, label: str, held_out: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``held_out``, the rules' ``score`` for label 1, and ``predicted`` (1 from one half on).

    ``labels`` has ``key`` and ``label``; rows for which ``held_out`` is true, a condition on
    the key, never teach. Null and empty texts are scored as texts without words.
    """
    rows = written(text_features(docs, text, [key]).withColumn("held_out", held_out), "text-features")
    taught = rows.where(~F.col("held_out")).join(labels.select(key, label), key)
    score = fit_rules(taught, label, list(SHARES))
    return rows.select(key, "held_out", score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

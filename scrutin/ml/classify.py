"""Classifiers of the winning label, their cross-validation and reports.

Forests keep their trees in files (``scrutin.ml.forest``). The boosted trees and the
logistic regressions of all folds are fitted together (``scrutin.ml.boosting``,
``scrutin.ml.logistic``). Only small models and summaries (fold accuracies, importances)
reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from scrutin.functions.numeric import display_label
from scrutin.ml.boosting import fit_boosted_trees
from scrutin.ml.features import KEY, SEED, TARGET
from scrutin.ml.forest import Forest, fit_forest
from scrutin.ml.logistic import LogisticModels, fit_logistic_models
from scrutin.plans.analysis import DISPLAY_LABELS
from scrutin.session import materialize

# Model settings; sizes follow the published analysis.
FOREST_TREES = 200
BOOSTING_STAGES = 100
BOOSTING_DEPTH = 3
BOOSTING_STEP = 0.1
LOGISTIC_C = 1.0
LOGISTIC_ITERATIONS = 2000
# Trees stop earlier once their leaves are pure.
FOREST_MAX_DEPTH = 30


def fit_random_forest(train: DataFrame, features: Sequence[str], trees: int = FOREST_TREES, seed: int = SEED) -> Forest:
    """Forest of ``trees`` trees, square-root feature sampling at each split."""
    return fit_forest(train, features, trees, FOREST_MAX_DEPTH, seed)


def boosted_predictions(rows: DataFrame, features: Sequence[str], classes: DataFrame, held: str, models: int = 1) -> DataFrame:
    """Predictions for the rows that a model did not see: those whose column ``held`` names it, from 0 to ``models`` - 1."""
    fitted = fit_boosted_trees(rows, features, held, models, BOOSTING_STAGES, BOOSTING_DEPTH, BOOSTING_STEP)
    return decode(fitted.predict(rows.where(F.col(held) >= 0), [*KEY, TARGET, held], held), classes, held)


def logistic_predictions(rows: DataFrame, features: Sequence[str], classes: DataFrame, held: str, models: int = 1) -> DataFrame:
    """The same by standardized multinomial logistic regressions, each with the statistics of its own training rows."""
    fitted = fit_logistic_models(rows, features, held, models, LOGISTIC_C, LOGISTIC_ITERATIONS)
    return decode(fitted.predict(rows.where(F.col(held) >= 0), [*KEY, TARGET, held], held), classes, held)


def fit_logistic_regression(train: DataFrame, features: Sequence[str], c: float = LOGISTIC_C) -> LogisticModels:
    """Multinomial model with an L2 penalty of strength C on the summed log-loss."""
    return fit_logistic_models(train.withColumn("held", F.lit(-1)), features, "held", 1, c, LOGISTIC_ITERATIONS)


FITTERS: dict[str, Callable[[DataFrame, Sequence[str]], object]] = {
    "random_forest": fit_random_forest,
    "logistic_regression": fit_logistic_regression,
}


BOOSTING = "gradient_boosting"

# Classifiers whose models of all folds are fitted together.
JOINT = {BOOSTING: boosted_predictions, "logistic_regression": logistic_predictions}


def decode(scored: DataFrame, classes: DataFrame, *keep: str) -> DataFrame:
    """Class names in place of the numbers in column ``prediction``."""
    decoded = classes.select(F.col("label").cast("double").alias("prediction"), F.col(TARGET).alias("predicted"))
    return scored.join(F.broadcast(decoded), "prediction", "left").select(*KEY, TARGET, *keep, "predicted")


def predict(model, rows: DataFrame, features: Sequence[str], classes: DataFrame) -> DataFrame:
    """Predicted class name for each row, decoded through the label table."""
    return decode(model.predict(rows, [*KEY, TARGET]), classes)


def holdout_predictions(
    name: str, prepared: DataFrame, split: DataFrame, features: Sequence[str], classes: DataFrame
) -> DataFrame:
    """Fit one classifier on the training rows and predict the test rows."""
    marked = prepared.join(split.select(*KEY, "is_test"), KEY, "inner")
    if name == BOOSTING:
        rows = materialize(marked.withColumn("held", F.when(F.col("is_test"), 0).otherwise(-1)))
        return boosted_predictions(rows, features, classes, "held").drop("held")
    train = marked.where(~F.col("is_test"))
    test = marked.where(F.col("is_test"))
    model = FITTERS[name](train, features)
    return predict(model, test, features, classes)


def accuracy(predictions: DataFrame) -> float:
    row = predictions.agg(F.avg((F.col(TARGET) == F.col("predicted")).cast("double"))).first()
    return float(row[0]) if row and row[0] is not None else 0.0


CV_SCHEMA = StructType(
    [StructField("model", StringType()), StructField("fold", IntegerType()), StructField("accuracy", DoubleType())]
)


def cross_validate(
    spark: SparkSession,
    prepared: DataFrame,
    folds: DataFrame,
    features: Sequence[str],
    classes: DataFrame,
    models: Sequence[str] | None = None,
    concurrency: int = 3,
) -> DataFrame:
    """Accuracy of each model on each fold, trained on the other folds (same folds for all models)."""
    marked = materialize(prepared.join(folds.select(*KEY, "fold"), KEY, "inner"))
    fold_ids = sorted(r[0] for r in marked.select("fold").distinct().collect())

    def run(task):
        name, f = task
        if name in JOINT:
            predicted = JOINT[name](marked, features, classes, "fold", max(fold_ids) + 1)
            right = F.avg((F.col(TARGET) == F.col("predicted")).cast("double"))
            return [(name, int(r[0]), float(r[1])) for r in predicted.groupBy("fold").agg(right).collect()]
        model = FITTERS[name](marked.where(F.col("fold") != f), features)
        return [(name, int(f), accuracy(predict(model, marked.where(F.col("fold") == f), features, classes)))]

    names = models or dict.fromkeys((*JOINT, *FITTERS))
    tasks = [(m, f) for m in names for f in (fold_ids[:1] if m in JOINT else fold_ids)]
    with ThreadPoolExecutor(max_workers=concurrency) as pool:
        results = [row for rows in pool.map(run, tasks) for row in rows]
    return spark.createDataFrame(results, CV_SCHEMA)


def compare_models(scores: DataFrame, classes: int) -> DataFrame:
    """Mean, population deviation and quartiles of fold accuracies per model, with the chance level."""
    return scores.groupBy("model").agg(
        F.avg("accuracy").alias("mean"),
        F.stddev_pop("accuracy").alias("std"),
        F.min("accuracy").alias("min"),
        F.percentile("accuracy", 0.25).alias("q1"),
        F.percentile("accuracy", 0.5).alias("median"),
        F.percentile("accuracy", 0.75).alias("q3"),
        F.max("accuracy").alias("max"),
        (F.lit(1.0) / F.lit(float(max(classes, 1)))).alias("chance"),
    )


REPORT_SCHEMA = StructType(
    [
        StructField("class_name", StringType()),
        StructField("precision", DoubleType()),
        StructField("recall", DoubleType()),
        StructField("f1", DoubleType()),
        StructField("support", LongType()),
    ]
)


def _zero_div(a, b):
    return F.coalesce(F.try_divide(a, b), F.lit(0.0))


def classification_report(predictions: DataFrame) -> DataFrame:
    """Per true class precision, recall, F1 and support, then accuracy, macro and weighted averages.

    Works from the table of (truth, prediction) counts, whose size is bounded
    by the square of the number of classes; 0/0 gives 0.
    """
    pairs = predictions.groupBy(TARGET, "predicted").agg(F.count(F.lit(1)).alias("n"))
    support = pairs.groupBy(TARGET).agg(F.sum("n").alias("support"))
    predicted = pairs.groupBy(F.col("predicted").alias(TARGET)).agg(F.sum("n").alias("predicted_n"))
    hits = pairs.where(F.col(TARGET) == F.col("predicted")).select(TARGET, F.col("n").alias("tp"))
    per_class = (
        support.join(predicted, TARGET, "left").join(hits, TARGET, "left")
        .fillna(0, ["tp", "predicted_n"])
        .select(
            F.col(TARGET).alias("class_name"),
            _zero_div(F.col("tp").cast("double"), F.col("predicted_n")).alias("precision"),
            _zero_div(F.col("tp").cast("double"), F.col("support")).alias("recall"),
            F.col("tp"),
            F.col("support").cast("bigint").alias("support"),
        )
        .withColumn("f1", _zero_div(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    )
    totals = per_class.agg(F.sum("support").alias("total"), F.sum("tp").alias("tp"))
    acc = totals.select(
        F.lit("accuracy").alias("class_name"),
        *[_zero_div(F.col("tp").cast("double"), F.col("total")).alias(c) for c in ("precision", "recall", "f1")],
        F.col("total").cast("bigint").alias("support"),
    )
    macro = per_class.agg(
        F.lit("macro avg").alias("class_name"),
        F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"),
        F.avg("f1").alias("f1"),
        F.sum("support").cast("bigint").alias("support"),
    )
    weighted = per_class.agg(
        F.lit("weighted avg").alias("class_name"),
        *[_zero_div(F.sum(F.col(c) * F.col("support")), F.sum("support")).alias(c) for c in ("precision", "recall", "f1")],
        F.sum("support").cast("bigint").alias("support"),
    )
    cols = ["class_name", "precision", "recall", "f1", "support"]
    return per_class.select(*cols).unionByName(acc.select(*cols)).unionByName(macro.select(*cols)).unionByName(
        weighted.select(*cols)
    )


IMPORTANCE_SCHEMA = StructType(
    [StructField("rank", IntegerType()), StructField("feature", StringType()), StructField("importance", DoubleType())]
)


def feature_importances(spark: SparkSession, forest: Forest, features: Sequence[str], top: int = 15) -> DataFrame:
    """Impurity-based importances of a fitted forest, largest first, ranked from 1."""
    pairs = sorted(zip(features, forest.importances), key=lambda p: (-p[1], p[0]))[:top]
    return spark.createDataFrame([(i + 1, f, float(v)) for i, (f, v) in enumerate(pairs)], IMPORTANCE_SCHEMA)


class TrainingResult:
    """What one training run produces: fold scores, their summary, hold-out reports and the forest."""

    def __init__(self, scores, summary, predictions, report, importances, forest):
        self.scores, self.summary, self.predictions = scores, summary, predictions
        self.report, self.importances, self.forest = report, importances, forest


def train_models(
    spark: SparkSession, prepared: DataFrame, folds: DataFrame, split: DataFrame, features: Sequence[str], classes: DataFrame
) -> TrainingResult:
    """Cross-validate the three models, then fit the forest on the hold-out training rows.

    The forest is returned whatever the fold scores say, with its hold-out
    predictions, classification report and importances.
    """
    scores = cross_validate(spark, prepared, folds, features, classes).cache()
    summary = compare_models(scores, classes.count())
    marked = prepared.join(split.select(*KEY, "is_test"), KEY, "inner")
    forest = FITTERS["random_forest"](marked.where(~F.col("is_test")), features)
    predictions = predict(forest, marked.where(F.col("is_test")), features, classes).cache()
    return TrainingResult(
        scores, summary, predictions, classification_report(predictions),
        feature_importances(spark, forest, features), forest,
    )


def training_report(result: TrainingResult) -> DataFrame:
    """One training run as rows (part, name, metric, value), features under their readable names."""
    cells = lambda *names: F.inline(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names]))
    row = lambda df, part, name, *metrics: df.select(F.lit(part).alias("part"), name.alias("name"), cells(*metrics))
    report = result.report.withColumnRenamed("precision", "accuracy").where("class_name = 'accuracy'")
    per_class = result.report.where(~F.col("class_name").isin("accuracy", "macro avg", "weighted avg"))
    return (
        row(result.summary, "cross_validation", F.col("model"), "mean", "std")
        .unionByName(row(per_class, "hold_out", F.col("class_name"), "precision", "recall", "f1", "support"))
        .unionByName(row(report, "hold_out", F.lit("accuracy"), "accuracy"))
        .unionByName(row(result.importances, "importance", display_label("feature", DISPLAY_LABELS), "importance"))
    )

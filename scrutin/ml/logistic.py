"""Multinomial logistic regression by Newton steps, with the models of all folds fitted together.

The penalized log-loss has one minimum. Its slope and curvature are sums over the rows
whose size depends only on the numbers of features and classes, so one aggregation a step
serves all models, and about a dozen steps reach the minimum. Rows stay on the executors;
the driver sees only those sums and solves for the next weights.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrutin.ml.boosting import tasks_for
from scrutin.session import write_step

BLOCK = 4096  # rows whose products are held at a time in a task
NEAR = 1e-9  # a step that promises less than this share of the loss is the last
RIDGE = 1e-9  # curvature a row added for solving only, as a class may have no rows


@dataclass
class LogisticModels:
    """Models that differ in the rows they did not see. ``weights``: per model, feature (the last is constant) and class."""

    columns: list[str]
    means: np.ndarray
    deviations: np.ndarray
    weights: np.ndarray

    def scaled(self, batch: pa.RecordBatch, model: int) -> np.ndarray:
        """The features standardized by the model's own training rows (a constant feature is 0), and a 1."""
        x = np.stack([*(batch.column(c).to_numpy(zero_copy_only=False) for c in self.columns), np.ones(batch.num_rows)], 1)
        spread = self.deviations[model]
        x[:, :-1] = np.where(spread > 0, (x[:, :-1] - self.means[model]) / np.where(spread > 0, spread, 1), 0.0)
        return x

    def predict(self, rows: DataFrame, keep: Sequence[str], model: str | None = None) -> DataFrame:
        """``keep`` columns and ``prediction``, the likeliest class by the model whose number is in column ``model`` (by default the first)."""
        names = [f"_f{i}" for i in range(len(self.columns))]
        own = LogisticModels(names, self.means, self.deviations, self.weights)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                number = batch.column("_model").to_numpy()
                found = np.zeros(batch.num_rows)
                for m in np.unique(number):
                    found = np.where(number == m, (own.scaled(batch, m) @ own.weights[m]).argmax(1), found)
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(found)], names=[*keep, "prediction"])

        number = (F.col(model) if model else F.lit(0)).cast("int").alias("_model")
        source = rows.select(*keep, number, *[F.col(c).cast("double").alias(n) for c, n in zip(self.columns, names)])
        return source.mapInArrow(run, source.select(*keep).schema.add("prediction", "double"))


def _training_stats(rows: DataFrame, features: Sequence[str], models: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per model its number of training rows, and the mean and population deviation of each feature over them."""
    parts = rows.groupBy("held").agg(F.count("*"), *[F.avg(c) for c in features], *[F.var_pop(c) for c in features]).collect()
    width = len(features)
    held, n = np.array([r[0] for r in parts]), np.array([r[1] for r in parts], float)
    mean, variance = (np.array([r[at : at + width] for r in parts], float).reshape(-1, width) for at in (2, 2 + width))
    seen = n * (held != np.arange(models)[:, None])
    total = np.maximum(seen.sum(1), 1)[:, None]
    means = seen @ mean / total
    within = seen @ variance
    between = (seen[:, :, None] * (mean - means[:, None]) ** 2).sum(1)
    return seen.sum(1), means, np.sqrt((within + between) / total)


def _sums(state: DataFrame, trial: LogisticModels, active: Sequence[int]) -> dict[int, np.ndarray]:
    """Per active model its loss, slope and curvature over the rows it learns from, in one array."""
    _, width, classes = trial.weights.shape
    first, second = np.triu_indices(width)
    one, other = np.triu_indices(classes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(active), 1 + width * classes + len(one) * len(first)))
        for whole in batches:
            for batch in (whole.slice(at, BLOCK) for at in range(0, whole.num_rows, BLOCK)):
                label, held = batch.column("label").to_numpy(), batch.column("held").to_numpy()
                for out, model in zip(total, active):
                    seen = held != model
                    x, own = trial.scaled(batch, model)[seen], label[seen]
                    margins = x @ trial.weights[model]
                    margins -= margins.max(1, keepdims=True)
                    odds = np.exp(margins)
                    size = odds.sum(1, keepdims=True)
                    odds /= size
                    right = own[:, None] == np.arange(classes)
                    curve = odds[:, one] * ((one == other) - odds[:, other])
                    out[0] += np.log(size).sum() - margins[right].sum()
                    out[1 : 1 + width * classes] += (x.T @ (odds - right)).ravel()
                    out[1 + width * classes :] += (curve.T @ (x[:, first] * x[:, second])).ravel()
        cells = pa.array(np.arange(total.size))
        yield pa.RecordBatch.from_arrays([cells, pa.array(total.ravel())], names=["cell", "value"])

    found = state.mapInArrow(run, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros((len(active), 1 + width * classes + len(one) * len(first)))
    total.ravel()[found["cell"].to_numpy()] = found["value"].to_numpy()
    return dict(zip(active, total))


def _newton_step(sums: np.ndarray, weights: np.ndarray, penalty: float, rows: float) -> tuple[np.ndarray, float]:
    """The change of the weights that minimizes the loss's second-order model, and the fall of the loss that it promises."""
    width, classes = weights.shape
    first, second = np.triu_indices(width)
    one, other = np.triu_indices(classes)
    slope = sums[1 : 1 + width * classes].reshape(width, classes).copy()
    slope[:-1] += penalty * weights[:-1]
    curve = np.zeros((width, classes, width, classes))
    values = sums[1 + width * classes :].reshape(len(one), len(first)).T
    for a, b in ((first, second), (second, first)):
        for c, d in ((one, other), (other, one)):
            curve[a[:, None], c, b[:, None], d] = values
    curve[-1, :, -1, :] += rows / classes**2  # equal changes of all constants alter nothing
    size = width * classes
    curve = curve.reshape(size, size)
    curve[np.diag_indices(size)] += np.repeat([penalty] * (width - 1) + [0.0], classes) + RIDGE * rows
    step = -np.linalg.solve(curve, slope.ravel())
    return step.reshape(width, classes), -float(slope.ravel() @ step) / 2


def fit_logistic_models(rows: DataFrame, features: Sequence[str], held: str, models: int = 1, c: float = 1.0, iterations: int = 2000) -> LogisticModels:
    """Fit ``models`` models at once; model m learns from all rows whose column ``held`` is not m.

    Each minimizes its summed log-loss plus the squared weights of its standardized
    features divided by 2 ``c``. ``rows`` has numeric features without NULL and a ``label`` from 0 on.
    """
    names = [f"_f{i}" for i in range(len(features))]
    chosen = rows.select(F.col(held).cast("int").alias("held"), F.col("label").cast("int").alias("label"), *[F.col(f).cast("double").alias(n) for f, n in zip(features, names)])
    total, last = rows.agg(F.count("*"), F.max("label").cast("int")).first()
    classes, tasks = (last or 0) + 1, tasks_for(total, rows.sparkSession)
    state = write_step(chosen.repartition(tasks))
    n, means, deviations = _training_stats(state, names, models)
    weights = np.zeros((models, len(names) + 1, classes))
    best: dict[int, tuple[float, np.ndarray, np.ndarray, float]] = {}  # per model: loss, weights, step, promised fall
    active, share = [m for m in range(models) if n[m]], np.ones(models)
    for _ in range(iterations):
        if not active:
            break
        found = _sums(state.coalesce(tasks), LogisticModels(names, means, deviations, weights), active)
        for m in list(active):
            loss = found[m][0] + (weights[m, :-1] ** 2).sum() / (2 * c)
            if m in best and loss > best[m][0] - 1e-4 * share[m] * best[m][3]:
                share[m] /= 2  # the step went too far
            else:
                share[m] = 1.0
                best[m] = (loss, weights[m].copy(), *_newton_step(found[m], weights[m], 1 / c, n[m]))
            if best[m][3] <= NEAR * (1 + best[m][0]):
                active.remove(m)
            weights[m] = best[m][1] + share[m] * best[m][2]
    return LogisticModels(list(features), means, deviations, weights)

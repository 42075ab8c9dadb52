"""Toxicity by two class-conditional Kneser-Ney models: how much likelier a text is among toxic than among ordinary ones."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrutin.llm.common import map_texts, text_bytes, text_blocks, written
from scrutin.llm.perplexity import discounts_of, find
from scrutin.llm.words import ALNUM, windows, word_hashes
from scrutin.session import run_concurrently

SURE = 15.0  # a log-likelihood ratio that chance exceeds about once in ten thousand expressions
BEGINNING = np.uint64(1)
PASSAGE = 30
ENOUGH = 0.5  # evidence a word beyond which a text is no more toxic, so that extreme texts don't set the weights
PARTS = 4  # of the labelled rows, for calibration
STEM = 4  # bytes of a word's beginning, which inflected forms share


def pair_counts(rows: DataFrame) -> DataFrame:
    """(before, word, ordinary_0, toxic_0, ordinary_1, ...): how often each word follows another in texts of either label and each part.

    0 stands before a text's first word. Word beginnings are counted too, with BEGINNING before them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.column("group").to_pylist()
            at = 0
            for part in text_blocks(text_bytes(batch, "text"), 1 << 22):
                for group in set(groups[at : at + len(part)]):
                    texts = [t for t, own in zip(part, groups[at:]) if own == group]
                    runs = [np.append(np.uint64(0), word_hashes(t, ALNUM)[0]) for t in texts]
                    stems = [word_hashes(t, ALNUM, STEM)[0] for t in texts]
                    before = np.concatenate([np.zeros(0, np.uint64), *(r[:-1] for r in runs), *(s * 0 + BEGINNING for s in stems)])
                    word = np.concatenate([np.zeros(0, np.uint64), *(r[1:] for r in runs), *stems])
                    _, first, n = np.unique(before * np.uint64(3) + word, return_index=True, return_counts=True)
                    arrays = [before[first].view(np.int64), word[first].view(np.int64), np.full(len(n), group), n]
                    yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], names=["before", "word", "group", "n"])
                at += len(part)

    found = rows.withColumn("group", 2 * F.col("part") + F.col("label")).select("text", "group").mapInArrow(run, "before long, word long, group long, n long")
    own = lambda group: F.sum(F.when(F.col("group") == group, F.col("n")).otherwise(0))
    return found.groupBy("before", "word").agg(*[own(2 * p + i).alias(f"{n}_{p}") for p in range(PARTS) for i, n in enumerate(("ordinary", "toxic"))])


def without_part(pairs: DataFrame, part: int | None) -> DataFrame:
    """(before, word, ordinary, toxic) of all parts but one."""
    total = lambda name: sum((F.col(f"{name}_{p}") for p in range(PARTS) if p != part), F.lit(0)).alias(name)
    return pairs.select("before", "word", total("ordinary"), total("toxic")).where("ordinary + toxic > 0")


@dataclass
class Evidence:
    """log P(expression | toxic) - log P(expression | ordinary), in sorted arrays, for word beginnings, words and word pairs."""

    stems: tuple[np.ndarray, np.ndarray]
    words: tuple[np.ndarray, np.ndarray]
    pairs: tuple[np.ndarray, np.ndarray]

    def of(self, text: bytes | None) -> tuple[float, float]:
        """The evidence per word of the text, and of its most toxic passage of PASSAGE words, up to ENOUGH each."""
        hashes = word_hashes(text, ALNUM)[0]
        if not len(hashes):
            return 0.0, 0.0
        weights = np.zeros(len(hashes))
        for (keys, values), own in ((self.stems, word_hashes(text, ALNUM, STEM)[0]), (self.words, hashes), (self.pairs, windows(hashes, 2))):
            if len(keys) and len(own):  # a longer expression that tells the labels apart outweighs a shorter one
                at, known = find(keys, own)
                weights[len(hashes) - len(own) :][known] = values[at[known]]
        sums = np.append(0.0, np.cumsum(weights))
        size = min(PASSAGE, len(weights))
        found = float(sums[-1]) / len(weights), float((sums[size:] - sums[:-size]).max()) / PASSAGE
        return tuple(min(x, ENOUGH) for x in found)


def surprise(totals: dict[str, float]) -> Column:
    """The log-likelihood ratio of an expression's counts against equal frequency under both labels."""
    both = (F.col("ordinary") + F.col("toxic")) / max(sum(totals.values()), 1)
    terms = [F.col(n) * F.log(F.greatest(F.col(n), F.lit(1e-9)) / F.greatest(both * total, F.lit(1e-9))) for n, total in totals.items()]
    return 2 * (terms[0] + terms[1])


def frequencies(table: DataFrame) -> tuple[dict[str, np.ndarray], dict[str, float], float]:
    """Of a table of expressions: how many have a count of 0, 1, ... 4 and more under each label, the sums of the counts, and that of kinds + 1."""
    often = {n: [F.count_if(F.least(F.col(n), F.lit(5)) == k) for k in range(6)] for n in ("ordinary", "toxic")}
    row = table.agg(*often["ordinary"], *often["toxic"], F.sum("ordinary"), F.sum("toxic"), F.sum(F.col("kinds") + 1)).first()
    return {"ordinary": np.array(row[:6], float), "toxic": np.array(row[6:12], float)}, {"ordinary": float(row[12] or 0), "toxic": float(row[13] or 0)}, float(row[14] or 0)


def fit_evidence(pairs: DataFrame, least: int) -> Evidence:
    """Models of both labels from counts (before, word, ordinary, toxic).

    A word's probability under a label interpolates its discounted count with how many
    different words it follows under either label; a pair's interpolates with its last
    word. An expression that is rare, or not surely more frequent under one label (by its
    log-likelihood ratio), leaves both models to the shared counts and is evidence for
    neither. Only expressions that are evidence, and the words
    in them, reach the driver.
    """
    enough = F.col("ordinary") + F.col("toxic") >= least
    counts = [F.count("*").alias("kinds"), F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")]
    beginning = F.col("before") == int(BEGINNING)
    stems = pairs.where(beginning & enough).withColumn("kinds", F.lit(1))
    words = written(pairs.where(~beginning).groupBy("word").agg(*counts).where(enough), "labelled-words")
    pairs = pairs.where(~beginning & enough & (F.col("before") != 0)).withColumn("kinds", F.lit(1))
    of_stems, of_words, of_pairs = map(frequencies, (stems, words, pairs))
    totals = of_words[1]
    sure = surprise(totals) >= SURE
    pairs = written(pairs.where(sure), "telling-pairs")
    members = pairs.select(F.explode(F.array("before", "word")).alias("word")).distinct().withColumn("member", F.lit(True))
    words = words.withColumn("sure", sure).join(members, "word", "left").where("sure or member").drop("member")
    columns = lambda table: {c: table[c].to_numpy() for c in table.column_names}
    stems, words, pairs = (columns(table.toArrow()) for table in (stems.where(sure), words, pairs))

    def discounted(table: dict, often: dict, label: str) -> tuple[np.ndarray, float]:
        off = discounts_of(often[label])
        return table[label] - off[np.minimum(table[label], 3)], float(off @ [*often[label][:3], often[label][3:].sum()])

    def chances(table: dict, often: dict, kinds: float) -> dict[str, np.ndarray]:
        found = {}
        for label, total in totals.items():
            left, spare = discounted(table, often, label)
            found[label] = (left + (spare + 1) * (table["kinds"] + 1) / max(kinds, 1)) / (total + 1)
        return found

    def arrays(keys: np.ndarray, chance: dict, sure: np.ndarray | slice = slice(None)) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(keys[sure])
        return keys[sure][order], np.log(chance["toxic"] / chance["ordinary"])[sure][order]

    alone = chances(words, of_words[0], of_words[2])
    order = np.argsort(words["word"])
    before, last = (order[find(words["word"][order], pairs[c])[0]] if len(order) else order for c in ("before", "word"))
    together = {n: discounted(pairs, of_pairs[0], n)[0] / (words[n][before] + 1) + alone[n][last] / 2 for n in totals}
    sequence = np.stack([pairs["before"], pairs["word"]], axis=1).view(np.uint64)
    keys = np.array([windows(pair, 2)[0] for pair in sequence], np.uint64)
    return Evidence(
        arrays(stems["word"].view(np.uint64), chances(stems, of_stems[0], of_stems[2])), arrays(words["word"].view(np.uint64), alone, words["sure"]), arrays(keys, together)
    )


@dataclass
class ToxicityModel:
    evidence: Evidence
    weights: tuple[float, float]
    intercept: float

    def score(self, docs: DataFrame, text: str = "text", keep: list[str] | None = None, name: str = "score") -> DataFrame:
        """``keep`` columns with ``name``, the probability of being toxic; null and empty texts get the one of no evidence."""
        model = docs.sparkSession.sparkContext.broadcast(self)

        def compute(batches: Iterator[list]) -> Iterator[list]:
            own = model.value
            for texts in batches:
                total = np.array([own.evidence.of(t) for t in texts]).reshape(-1, 2) @ np.array(own.weights) + own.intercept
                yield [1 / (1 + np.exp(-np.clip(total, -500, 500)))]

        return map_texts(docs, text, f"{name} double", compute, keep)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    taught: Column,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    least: int = 5,
    most: int = 20_000,
) -> ToxicityModel:
    """Fit on labelled rows for which ``taught``, a condition on the key, holds.

    With more than about ``most`` such rows, the key's hash picks that many at one rate for both
    labels, so the labels keep their natural shares, and the picked keys are few enough to
    broadcast. All of them give the counts, and all calibrate the score: each by models of the
    PARTS - 1 parts that its text is not in. The fewer they are, the closer every score stays to
    the share of toxic rows. If a label is missing, every text gets the share of toxic rows (one
    half without any rows).
    """
    known = labels.where(taught & F.col(label).isin(0, 1)).select(key, F.col(label).cast("int").alias("label"))
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if len(sizes) < 2:
        none = np.zeros(0, np.uint64), np.zeros(0)
        return ToxicityModel(Evidence(none, none, none), (0.0, 0.0), {0: -20.0, 1: 20.0}.get(next(iter(sizes), None), 0.0))
    part = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1_000_000))
    chosen = known.where(part < int(1_000_000 * min(1.0, most / sum(sizes.values()))))
    rows = docs.select(key, F.col(text).alias("text")).join(F.broadcast(chosen), key).drop(key)
    rows = written(rows.withColumn("part", F.pmod(F.xxhash64("text"), F.lit(PARTS)).cast("int")), "labelled-texts")

    pairs = written(pair_counts(rows.dropDuplicates(["label", "text"])), "labelled-pairs")  # repeated texts count once

    def points(part: int) -> DataFrame:
        evidence = fit_evidence(without_part(pairs, part), least)

        def compute(batches: Iterator[list]) -> Iterator[list]:
            for texts in batches:
                yield [[list(evidence.of(t)) for t in texts]]

        return written(map_texts(rows.where(F.col("part") == part), "text", "evidence array<double>", compute, ["label"]), "toxicity-points")

    tasks = {part: (lambda part=part: points(part)) for part in range(PARTS)} | {"all": lambda: fit_evidence(without_part(pairs, None), least)}
    done = run_concurrently(tasks, workers=2)  # each holds a model in its tasks
    evidence, found = done.pop("all"), reduce(DataFrame.unionByName, done.values())
    seen = {r["label"]: r["count"] for r in found.groupBy("label").count().collect()}
    if len(seen) < 2:
        return ToxicityModel(evidence, (0.0, 0.0), float(np.log(sizes[1] / sizes[0])))
    found = found.select(F.col("label").cast("double").alias("label"), array_to_vector("evidence").alias("features"))
    # evidence for toxicity never lowers a score
    fitted = LogisticRegression(regParam=0.003 / sum(seen.values()), maxIter=100, lowerBoundsOnCoefficients=Matrices.dense(1, 2, [0.0, 0.0])).fit(found)
    return ToxicityModel(evidence, tuple(fitted.coefficients.toArray().tolist()), float(fitted.intercept))

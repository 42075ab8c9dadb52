"""Quality rules for documents: repetition counts, and perplexity bands of each language.

Perplexity comes from a modified Kneser-Ney model over short runs of bytes. Spark counts
the runs of all documents; the distinct ones are few, because they saturate with the
alphabets in use, and their probabilities are kept in sorted arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrutin.llm.common import map_texts, text_bytes, text_blocks, written
from scrutin.llm.statistics import COUNTS, text_counts


def discounts(counts: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney takes off counts of 0, 1, 2 and more, from how many counts are 1, 2, 3 and 4."""
    return discounts_of(np.bincount(np.minimum(counts, 5), minlength=6).astype(float))


def discounts_of(n: np.ndarray) -> np.ndarray:
    """The same from ``n``, how many counts are 0, 1, 2, 3, 4 and more."""
    if not n[1:5].all():
        return np.array([0.0, 0.5, 0.5, 0.5])
    y = n[1] / (n[1] + 2 * n[2])
    return np.clip([0.0, 1 - 2 * y * n[2] / n[1], 2 - 3 * y * n[3] / n[2], 3 - 4 * y * n[4] / n[3]], 0, [0, 1, 2, 3])


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place, found) of values in a sorted array."""
    at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    return at, (keys[at] == wanted) if len(keys) else np.zeros(len(wanted), bool)


class ByteModel:
    """Modified Kneser-Ney probabilities of byte runs, as sorted arrays per order."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, order: int):
        self.order = order
        levels = [(keys, counts)]
        for size in range(order - 1, 0, -1):  # lower orders count the different bytes before a run
            levels.append(np.unique(levels[-1][0] & np.uint64((1 << 8 * size) - 1), return_counts=True))
        self.levels = []
        below = lambda runs: np.full(len(runs), 1 / 256)
        for keys, counts in reversed(levels):
            off = discounts(counts)[np.minimum(counts, 3)]
            contexts, owner = np.unique(keys >> np.uint64(8), return_inverse=True)
            total = np.bincount(owner, counts, len(contexts))
            spare = np.bincount(owner, off, len(contexts)) / total
            size = len(self.levels)
            lower = below(keys & np.uint64((1 << 8 * size) - 1))
            chance = (counts - off) / total[owner] + spare[owner] * lower
            self.levels.append((keys, np.log2(chance).astype(np.float32), contexts, np.log2(np.maximum(spare, 1e-12)).astype(np.float32)))
            below = lambda runs, keys=keys, chance=chance: chance[np.searchsorted(keys, runs)]

    def log2(self, runs: np.ndarray) -> np.ndarray:
        """The log2 probability of each run's last byte after its others."""
        result, left = np.zeros(len(runs), np.float32), np.arange(len(runs))
        for size in range(self.order, 0, -1):
            keys, chance, contexts, spare = self.levels[size - 1]
            part = runs[left] & np.uint64((1 << 8 * size) - 1)
            at, found = find(keys, part)
            result[left[found]] += chance[at[found]]
            left, part = left[~found], part[~found]
            if not len(left):
                return result
            at, found = find(contexts, part >> np.uint64(8))
            result[left[found]] += spare[at[found]]
        result[left] -= 8
        return result


def byte_runs(text: bytes, order: int) -> np.ndarray:
    """The run of ``order`` bytes that ends at each byte of a text, as one integer; line ends stand before the text."""
    data = np.frombuffer(b"\n" * (order - 1) + text, np.uint8)
    runs = np.zeros(len(text), np.uint64)
    for i in range(order):
        runs = runs << np.uint64(8) | data[i : i + len(text)]
    return runs


def count_runs(docs: DataFrame, text: str, order: int) -> DataFrame:
    """(run, n) over all texts; each task adds up its own runs first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            for part in text_blocks(text_bytes(batch, text)):
                runs, n = np.unique(np.concatenate([byte_runs(t or b"", order) for t in part]), return_counts=True)
                total, owner = np.unique(np.concatenate([total, runs]), return_inverse=True)
                counts = np.bincount(owner, np.concatenate([counts, n]), len(total)).astype(np.int64)
                if len(total) > 1 << 21:
                    yield pa.RecordBatch.from_arrays([pa.array(total.view(np.int64)), pa.array(counts)], names=["run", "n"])
                    total, counts = total[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(total.view(np.int64)), pa.array(counts)], names=["run", "n"])

    return docs.select(text).mapInArrow(run, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))


def fit_byte_model(docs: DataFrame, text: str = "text", order: int = 4) -> ByteModel:
    """Fit on all documents. What the driver gets is one row per different run, at most 256 ** order
    and in practice some hundred thousand, however many documents there are."""
    table = count_runs(docs, text, order).toArrow().sort_by("run")
    return ByteModel(table["run"].to_numpy().view(np.uint64), table["n"].to_numpy(), order)


def judge(docs: DataFrame, key: list[str], text: str = "text", lang: str = "lang", width: float = 2.0) -> DataFrame:
    """``key`` columns, the counts of ``statistics.COUNTS``, ``bits_per_byte``, ``base_failed`` and ``kept``.

    A document fails the base rules with under 20 words or with over 30 % of its words in
    repeated runs. Of the others, one is rejected if its perplexity lies outside its
    language's band: the middle half of all such documents, extended to both sides by ``width``
    times its extent, and further for short texts, whose perplexity varies more. A null language is a language of its own; empty and null texts fail.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_byte_model(docs, text))

    def compute(batches: Iterator[list]) -> Iterator[list]:
        for texts in batches:
            rows = [text_counts(t or b"") for t in texts]
            bits: list[float] = []
            for part in text_blocks(texts):
                sizes = np.array([len(t or b"") for t in part])
                runs = np.concatenate([byte_runs(t or b"", model.value.order) for t in part])
                owner = np.repeat(np.arange(len(part)), sizes)
                bits += (-np.bincount(owner, model.value.log2(runs), len(part)) / np.maximum(sizes, 1)).tolist()
            yield [*zip(*rows), bits]

    added = ", ".join(f"{c} long" for c in COUNTS) + ", bits_per_byte double"
    rows = map_texts(docs.withColumn("_lang", F.coalesce(F.col(lang), F.lit(""))), text, added, compute, [*key, "_lang"])
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rows = written(rows.withColumn("base_failed", failed), "text-quality")
    quarter = F.percentile_approx("bits_per_byte", [0.25, 0.75], 10_000).alias("q")
    usual = F.percentile_approx("word_chars", 0.5).alias("usual")
    bands = written(rows.where("not base_failed").groupBy("_lang").agg(quarter, usual), "perplexity-bands")
    reach = width * (F.col("q")[1] - F.col("q")[0]) * F.sqrt(1 + F.col("usual") / F.greatest("word_chars", F.lit(1)))
    kept = ~F.col("base_failed") & F.col("bits_per_byte").between(F.col("q")[0] - reach, F.col("q")[1] + reach)
    return rows.join(bands, "_lang", "left").withColumn("kept", F.coalesce(kept, F.lit(False))).drop("_lang", "q", "usual")

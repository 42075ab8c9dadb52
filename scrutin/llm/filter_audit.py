"""How document filters act together: what each removes in every order, and what it adds to the others.

The documents are read as a stream of files. State is kept for each text: the smallest id
that has it, whose document is the original, while all others are copies. When a smaller id
arrives, the counters take back the former original and count it as a copy. Counters hold
documents per part and set of failed filters, which is all that any order of filters needs.

The state of some hundred texts is kept together, as each call of a state function costs
far more than a text. It takes about 50 bytes a text; where the executors' memory can't hold
that, set the session's ``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB store.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from scrutin.llm.common import map_texts
from scrutin.llm.statistics import CONTINUED, UPPER
from scrutin.llm.words import CASED, word_hashes
from scrutin.session import new_run_folder

FILTERS = "ABCDE"  # short, repetitive, capitals, symbols, copy of a document with a smaller id
COPY = 1 << FILTERS.index("E")
SYMBOLS = b"#$%&*|"
LAST = 2**63 - 1  # stands for a null id
TEXTS = 200  # texts that share a state
COUNTED = ["part", "failed", "good", "toxic"]


def failed_filters(text: bytes) -> int:
    """Which of the filters A to D a text fails, as bits: fewer than 200 words, under half of them
    different, over 2 % capitals, any of the symbols."""
    words = word_hashes(text, CASED)[0]
    short, repetitive = len(words) < 200, 100 * len(np.unique(words)) < 50 * len(words)
    capitals = 100 * (len(text) - len(text.translate(None, UPPER))) > 2 * len(text.translate(None, CONTINUED))
    return short | repetitive << 1 | capitals << 2 | (len(text.translate(None, SYMBOLS)) < len(text)) << 3


def judged(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with the text replaced by ``text_id``, 128 bits that name it, and ``failed``."""

    def compute(batches: Iterator[list]) -> Iterator[list]:
        for texts in batches:
            texts = [t or b"" for t in texts]
            yield [[xxhash.xxh3_128_digest(t) for t in texts], [failed_filters(t) for t in texts]]

    return map_texts(docs, text, "text_id binary, failed int", compute)


def combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of one text counted together, so that a common text sends few rows to its state.

    ``original`` tells whether no smaller id in the batch has the text; copies are counted without their ids.
    """
    for batch in batches:
        if batch.num_rows:
            ids, texts = batch.column("id").to_numpy(), batch.column("text_id").dictionary_encode().indices.to_numpy()
            least = np.full(texts.max() + 1, LAST)
            np.minimum.at(least, texts, ids)
            original = ids == least[texts]
            table = pa.Table.from_batches([batch]).set_column(0, "id", pa.array(np.where(original, ids, 0))).append_column("original", pa.array(original))
            counts = table.group_by(table.column_names).aggregate([([], "count_all")]).rename_columns([*table.column_names, "n"])
            yield from counts.combine_chunks().to_batches()


def changes(key: tuple, frames: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes of the counters that new documents bring; the state holds each text's documents with its smallest id."""
    originals: dict[bytes, list[tuple]] = {}
    for text, *own in state.get[0] if state.exists else ():
        originals.setdefault(bytes(text), []).append(tuple(own))
    found = []
    for frame in frames:
        for number, text, known, *own in zip(*(frame[c].tolist() for c in ("id", "text_id", "original", *COUNTED, "n"))):
            owners = originals.setdefault(text, [])
            part, failed, good, toxic, n = own
            if not known or (owners and number > owners[0][0]):
                found.append((part, failed | COPY, good, toxic, n))
                continue
            if owners and number < owners[0][0]:
                for _, *was, m in owners:  # no longer the original
                    found += [(*was, -m), (was[0], was[1] | COPY, *was[2:], m)]
                owners.clear()
            owners.append((number, *own))
            found.append(tuple(own))
    state.update(([(text, *own) for text, owners in originals.items() for own in owners],))
    yield pd.DataFrame(found, columns=[*COUNTED, "n"])


def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total = pa.Table.from_batches([batch]).group_by(COUNTED).aggregate([("n", "sum")])
        yield from total.rename_columns([*COUNTED, "n"]).combine_chunks().to_batches()


def count_failures(
    spark: SparkSession, path: str, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "source", batch_bytes: int = 1 << 36
) -> DataFrame:
    """(part, failed, good, toxic, n): documents of the Parquet files at ``path`` by the filters they fail.

    The files are taken in micro-batches of about ``batch_bytes``. ``labels`` has the columns
    ``key``, ``quality`` and ``toxic``; of repeated labels the largest counts. A null text counts
    as empty, a null part as the empty string, and a null id as larger than all others. Rows
    that repeat the smallest id of a text are no copies, as no smaller id has it.
    """
    path = path.rstrip("/")
    # as a pattern, the path may also name a single file, which a stream doesn't read otherwise
    stream = spark.readStream.schema(spark.read.parquet(path).schema).option("maxBytesPerTrigger", batch_bytes)
    docs = stream.parquet(f"{path[:-1]}[{path[-1]}]")
    docs = docs.select(F.col(f"`{key}`").cast("long").alias("id"), F.coalesce(F.col(f"`{part}`").cast("string"), F.lit("")).alias("part"), F.col(f"`{text}`").alias("text"))
    known = labels.groupBy(F.col(key).cast("long").alias("id")).agg(*[(F.max(c) == 1).alias(n) for c, n in (("quality", "good"), ("toxic", "toxic"))])
    rows = judged(docs, "text").join(known, "id", "left")
    flag = lambda c: F.coalesce(c, F.lit(False)).cast("int").alias(c)
    rows = rows.select(F.coalesce("id", F.lit(LAST)).alias("id"), "text_id", "part", "failed", flag("good"), flag("toxic"))
    groups = -(-spark.read.parquet(path).count() // TEXTS) or 1
    fields = "part string, failed int, good int, toxic int, n long"
    found = rows.mapInArrow(combined, f"id long, text_id binary, {fields.replace('n long', 'original boolean, n long')}")
    found = found.withColumn("texts", F.pmod(F.xxhash64("text_id"), F.lit(groups))).groupBy("texts")
    state = "originals array<struct<text_id:binary,id:bigint,part:string,failed:int,good:int,toxic:int,n:bigint>>"
    found = found.applyInPandasWithState(changes, fields, state, "append", GroupStateTimeout.NoTimeout)
    folder = new_run_folder(spark, "filter-audit")
    sink = found.mapInArrow(summed, fields).writeStream.format("parquet").option("checkpointLocation", f"{folder}/progress")
    sink.trigger(availableNow=True).start(f"{folder}/counters").awaitTermination()
    counters = spark.read.schema(fields).parquet(f"{folder}/counters")
    return counters.groupBy(*COUNTED).agg(F.sum("n").alias("n")).where("n != 0")


def filter_orders(spark: SparkSession) -> DataFrame:
    """For every order, step and set of failed filters: what happens to a document, as 0 or 1.

    ``share`` is the number of orders in which the step's filter is the first that the document fails.
    """
    rows = []
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            own = 1 << FILTERS.index(name)
            for failed in range(1 << len(FILTERS)):
                fails, gone = bool(failed & own), bool(failed & before)
                share = 120 // failed.bit_count() if fails else 0
                rows.append(("".join(order), step, failed, int(not fails and not gone), int(fails and not gone), int(fails and gone), int(failed == own), share))
            before |= own
    names = ["filter_order", "step", "failed", "kept", "removed", "redundant", "unique_fails", "share"]
    return spark.createDataFrame(pd.DataFrame(rows, columns=names), "filter_order string, step int, failed int, kept int, removed int, redundant int, unique_fails int, share int")


def audit_filters(counters: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, from the counts of ``count_failures``; see the columns of ``filter_orders``."""
    met = counters.join(F.broadcast(filter_orders(counters.sparkSession)), "failed")
    total = lambda c, name: F.sum(F.col("n") * c).cast("long").alias(name)
    return met.groupBy("part", "filter_order", "step").agg(
        *[total(F.col(c), c) for c in ("kept", "removed", "redundant", "unique_fails")],
        total(F.col("removed") * F.col("good"), "good_lost"),
        total(F.col("removed") * F.col("toxic"), "toxic_lost"),
        total(F.col("share"), "shapley"),
    )

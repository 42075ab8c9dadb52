"""Passages of benchmark items inside documents, found by a prefix-filtered join.

Every run of consecutive item words of the window size is a window. Of the word shingles
in a window, a document that contains the window must hold all, so it is enough to join on
the one that is rarest in the documents. Its place in the window and the document's length
then bound where the window can lie, and the words there are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scrutin.llm.common import map_texts, text_bytes, written
from scrutin.llm.words import ALNUM, windows, word_hashes

_lower = bytes(range(256)).lower()
PLAIN = bytes(_lower[b] if ALNUM[b] else 32 for b in range(256))  # lower case, separators to blanks


def item_windows(items: DataFrame, item: str, text: str, size: int, shingle: int) -> DataFrame:
    """(item, words, keys) for each different window of each item; keys[i] is the hash of the shingle at word i.

    An item with fewer words than ``size`` is one window, and one with fewer than
    ``shingle`` has itself as its only shingle. Items without words have no window.
    """
    source = items.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {"item": [], "words": [], "keys": []}
            for name, value in zip(batch.column("item").to_pylist(), text_bytes(batch, "text")):
                words, hashes = (value or b"").translate(PLAIN).split(), word_hashes(value, ALNUM)[0]
                for at in range(max(1, len(words) - size + 1) if words else 0):
                    part = hashes[at : at + size]
                    rows["item"].append(name)
                    rows["words"].append([w.decode("utf-8", "replace") for w in words[at : at + size]])
                    rows["keys"].append(windows(part, min(shingle, len(part))).view(np.int64).tolist())
            yield pa.RecordBatch.from_pydict(rows, schema=pa.schema([("item", pa.string()), ("words", pa.list_(pa.string())), ("keys", pa.list_(pa.int64()))]))

    return source.mapInArrow(run, "item string, words array<string>, keys array<long>").distinct()


class KeyFilter:
    """A bitmap of hashed keys: never misses a key, lets few others through, and has a bounded size.

    It only saves work. Its size follows the number of keys up to ``max_bits`` address bits
    (2**30 bits are 128 MB); beyond that more foreign keys pass and fall out in the join.
    """

    def __init__(self, keys: DataFrame, max_bits: int = 30):
        self.sizes = [r[0] for r in keys.select("size").distinct().collect()]
        self.bits = max(16, min(max_bits, keys.count().bit_length() + 6))
        place = F.col("key").bitwiseAND(F.lit((1 << self.bits) - 1))
        cells = keys.groupBy(F.shiftright(place, 5).cast("int").alias("cell")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(31)).cast("int"))).alias("bits"))
        found = cells.toArrow()
        bitmap = np.zeros(1 << (self.bits - 5), np.uint32)
        bitmap[found["cell"].to_numpy()] = found["bits"].to_numpy().astype(np.uint32)
        self.shared = keys.sparkSession.sparkContext.broadcast(bitmap)

    def hits(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """(positions, keys, size) of the shingles that may be among the keys, for each shingle size."""
        for size in self.sizes:
            keys = windows(hashes, size)
            place = keys & np.uint64((1 << self.bits) - 1)
            at = np.flatnonzero(self.shared.value[place >> np.uint64(5)] >> (place & np.uint64(31)).astype(np.uint32) & np.uint32(1))
            yield at, keys[at], size


def count_keys(docs: DataFrame, text: str, keys: KeyFilter) -> DataFrame:
    """(key, n): how often the documents hold each shingle that passes the filter, combined in each task first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [k for t in text_bytes(batch, text) for _, k, _ in keys.hits(word_hashes(t, ALNUM)[0])]
            key, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n)], names=["key", "n"])

    return docs.select(text).mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def find_passages(
    docs: DataFrame, items: DataFrame, keep: list[str], text: str = "text", item: str = "item_id", item_text: str = "text", size: int = 10, shingle: int = 3
) -> DataFrame:
    """The columns ``keep`` of every document with ``n_words``, ``n_hit`` (words inside some
    item's window) and ``items`` (ids of the items with a window in the text, sorted as strings).

    Words are runs of ASCII letters, digits and any non-ASCII characters, ignoring ASCII
    case. Null and empty texts have no words; repeated documents each get a row; repeated
    item ids count once, and a null item id marks words but is not listed.
    """
    patterns = written(item_windows(items, item, item_text, size, shingle), "item-windows")
    shingles = patterns.select(F.posexplode("keys").alias("offset", "key"), F.least(F.lit(shingle), F.size("words")).alias("size"), "item", "words")
    counts = count_keys(docs, text, KeyFilter(shingles.select("key", "size").distinct()))
    rarest = F.min_by(F.struct("offset", "key", "size"), F.struct(F.coalesce("n", F.lit(0)), "key", "offset")).alias("p")
    prefixes = shingles.join(counts, "key", "left").groupBy("item", "words").agg(rarest)
    prefixes = written(prefixes.select("item", "words", "p.*"), "window-prefixes")
    keys = KeyFilter(prefixes.select("key", "size").distinct())

    def compute(batches: Iterator[list]) -> Iterator[list]:
        for texts in batches:
            counts, found = [], []
            for value in texts:
                hashes, starts, ends = word_hashes(value, ALNUM)
                plain, rows = None, []
                for places, names, length in keys.hits(hashes):
                    for at, key in zip(places.tolist(), names.view(np.int64).tolist()):
                        plain = plain or value.translate(PLAIN)
                        first, last = max(0, at + length - size), min(len(hashes), at + size) - 1
                        around = [w.decode("utf-8", "replace") for w in plain[starts[first] : ends[last]].split()]  # str.split would cut at no-break spaces too
                        rows.append({"at": at, "first": first, "key": key, "around": around})
                counts.append(len(hashes))
                found.append(rows)
            yield [counts, found]

    scanned = map_texts(docs, text, "n_words long, found array<struct<at:int,first:int,key:long,around:array<string>>>", compute, keep)
    scanned = written(scanned.withColumn("row", F.monotonically_increasing_id()), "passage-candidates")
    begin = F.col("at") - F.col("offset")
    inside = (begin >= F.col("first")) & (begin + F.size("words") <= F.col("first") + F.size("around"))
    same = F.when(inside, F.slice("around", begin - F.col("first") + 1, F.size("words")) == F.col("words"))
    candidates = scanned.where(F.size("found") > 0).select("row", F.inline("found"))
    matches = candidates.join(prefixes, "key").where(same).select("row", begin.alias("begin"), (begin + F.size("words")).alias("end"), "item")
    matches = written(matches, "passages")
    before = F.max("end").over(Window.partitionBy("row").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1))
    covered = F.greatest(F.lit(0), F.col("end") - F.greatest("begin", F.coalesce(before, F.lit(0))))
    spans = matches.groupBy("row", "begin").agg(F.max("end").alias("end"))
    hit = spans.withColumn("covered", covered).groupBy("row").agg(F.sum("covered").alias("n_hit"))
    named = matches.groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items"))
    none = F.array().cast("array<string>")
    clean = scanned.where(F.size("found") == 0).select(*keep, "n_words", F.lit(0).cast("long").alias("n_hit"), none.alias("items"))
    rest = scanned.where(F.size("found") > 0).drop("found").join(hit, "row", "left").join(named, "row", "left")
    return clean.unionByName(rest.select(*keep, "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", none).alias("items")))


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", **options) -> DataFrame:
    """``docs`` without those that hold a passage of ``items``; ``options`` are those of ``find_passages``."""
    named = docs.select(F.sha2(F.col(text), 256).alias("_digest"), text)
    found = find_passages(named, items, ["_digest"], text, **options).where("n_hit > 0").select("_digest").distinct()
    return docs.join(written(found, "contaminated-texts"), F.sha2(F.col(text), 256) == F.col("_digest"), "left_anti")

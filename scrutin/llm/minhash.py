"""Near-duplicates by MinHash with tensored banding, confirmed on whole shingle sets.

The index has many tables, each with a key of several minhashes. The keys are formed from
two small collections of half keys: a half of the first collection is combined with the
next MATES halves of the second, so only 2 * HALVES half keys are computed for
HALVES * MATES tables. Of the pairs with similarity 0.8, all but 7 in a million share a
table (by simulation; the full HALVES ** 2 combinations would leave 1 in a million).

Equal sets are one node. In each table every node meets a few leaders, which links a large
family of near copies without listing its pairs. Only nodes that this leaves outside a
table's largest class then meet the table's nodes of other classes. Short parity sketches of
the sets prove most of these pairs too different without reading the sets, and the others
are compared whole, so no link that the tables find is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrutin.llm.common import map_texts, text_blocks, written
from scrutin.llm.components import connected_components
from scrutin.llm.words import mix, windows, word_hashes

ROWS = 2  # minhashes in a half key
HALVES = 14  # half keys in each of the two collections
MATES = 3  # halves of the second collection that meet one of the first
LEADERS = 4  # nodes of a table that all its nodes are compared with, beside the best connected one
PARITIES = 512  # bits of a parity sketch, a power of two
_rng = np.random.default_rng(13)
FACTORS = _rng.integers(0, 2**63, 2 * HALVES * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: bytes | None, shingle: int) -> np.ndarray:
    """The different word shingles of a text as sorted 64-bit hashes; a shorter text is one shingle, one without words none."""
    hashes = word_hashes(text)[0]
    return np.unique(windows(hashes, min(shingle, len(hashes)))) if len(hashes) else hashes


def parity_sketch(values: np.ndarray) -> np.ndarray:
    """PARITIES bits as longs: whether an odd number of the set's hashes falls into each of as many ranges.

    Elements that two sets share cancel out, so the sketches of two sets differ in no more bits
    than there are elements in only one of the sets.
    """
    at = values >> np.uint64(65 - PARITIES.bit_length())
    return np.packbits((np.bincount(at.astype(np.int64), minlength=PARITIES) & 1).astype(np.uint8)).view(np.int64)


def may_be_similar(a: str, b: str, percent: int) -> Column:
    """False only for pairs of sets, columns (size, parities), whose Jaccard similarity is surely under ``percent`` / 100."""
    a, b = F.col(a), F.col(b)
    apart = sum(F.bit_count(a["parities"][i].bitwiseXOR(b["parities"][i])) for i in range(PARITIES // 64))
    apart = F.greatest(apart, F.abs(a["size"] - b["size"]))
    return (100 + percent) * apart <= (100 - percent) * (a["size"] + b["size"])


def half_keys(sets: list[np.ndarray]) -> np.ndarray:
    """The half keys of each non-empty set, one row a set: the first HALVES belong to the first collection."""
    values, starts = np.concatenate(sets), np.cumsum([0] + [len(s) for s in sets[:-1]])
    keys = np.zeros((len(sets), 2 * HALVES), np.uint64)
    for i, factor in enumerate(FACTORS):
        least = np.minimum.reduceat(values * factor, starts)
        keys[:, i // ROWS] = mix(keys[:, i // ROWS] + least + np.uint64(i + 1))
    return keys


def sketches(docs: DataFrame, text: str, shingle: int) -> DataFrame:
    """``docs`` with the text replaced by ``n_shingles``, ``set_id`` (128 bits that name the set) and its half keys."""

    def compute(batches: Iterator[list]) -> Iterator[list]:
        for texts in batches:
            sizes, names, keys = [], [], []
            for part in text_blocks(texts):
                sets = [shingle_set(t, shingle) for t in part]
                full = [s for s in sets if len(s)]
                found = iter(half_keys(full).view(np.int64) if full else ())
                for s in sets:
                    sizes.append(len(s))
                    names.append(np.array([s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)]).tobytes())
                    keys.append(next(found) if len(s) else None)
            yield [sizes, names, [k if k is None else k[:HALVES] for k in keys], [k if k is None else k[HALVES:] for k in keys]]

    return map_texts(docs, text, "n_shingles long, set_id binary, firsts array<long>, seconds array<long>", compute)


def table_keys(nodes: DataFrame) -> DataFrame:
    """(node, key) for every table: each first half combined with MATES second halves."""
    firsts = nodes.select("node", F.posexplode("firsts").alias("at", "first"), F.concat("seconds", "seconds").alias("seconds"))
    mates = firsts.select("node", "first", F.explode(F.slice("seconds", F.col("at") + 1, F.lit(MATES))).alias("second"))
    return mates.select("node", F.xxhash64("first", "second").alias("key"))


def similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets, columns ``node`` and ``shingles``, have a Jaccard similarity of at least ``percent`` / 100."""
    right = pairs.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")), "b")
    both = right.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")), "a")
    sizes = [F.size(c).cast("long") for c in ("of_a", "of_b")]
    shared = F.size(F.array_intersect("of_a", "of_b")).cast("long")
    fits = 100 * F.least(*sizes) >= percent * F.greatest(*sizes)  # sizes this different can't be similar
    return both.where(F.when(fits, 100 * shared >= percent * (sizes[0] + sizes[1] - shared)).otherwise(False)).select("a", "b")


def candidate_sets(docs: DataFrame, nodes: DataFrame, key: str, text: str, shingle: int) -> DataFrame:
    """(node, shingles, sketch) of ``nodes``, read again from the text of one document of each."""
    wanted = nodes.select(F.col("first_key").alias("_wanted"), "set_id", "node")
    texts = docs.select(F.col(f"`{key}`").alias("_key"), F.col(f"`{text}`").alias("_text"))
    texts = texts.join(wanted.select("_wanted").distinct(), F.col("_key").eqNullSafe(F.col("_wanted")), "left_semi")

    def compute(batches: Iterator[list]) -> Iterator[list]:
        for texts in batches:
            sets = [shingle_set(t, shingle) for t in texts]
            names = [np.array([s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)]).tobytes() for s in sets]
            yield [names, [s.view(np.int64) for s in sets], [{"size": len(s), "parities": parity_sketch(s)} for s in sets]]

    found = map_texts(texts, "_text", "set_id binary, shingles array<long>, sketch struct<size:bigint,parities:array<bigint>>", compute)
    same = found["_key"].eqNullSafe(wanted["_wanted"]) & (found["set_id"] == wanted["set_id"])
    # several rows may have one key; any of those with the set will do
    return found.join(wanted, same).select("node", "shingles", "sketch").dropDuplicates(["node"])


def classes_of(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``nodes`` with ``root``, the smallest node that links lead to."""
    linked = connected_components(links).toDF("node", "root")
    return nodes.join(linked, "node", "left").withColumn("root", F.coalesce("root", "node"))


def linked_nodes(docs: DataFrame, nodes: DataFrame, key: str, text: str, shingle: int, percent: int) -> DataFrame:
    """(a, b): links between nodes that join the same nodes into classes as all similar pairs would."""
    keys = table_keys(nodes)
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = written(keys.join(written(shared, "shared-table-keys"), "key"), "table-members")
    found = written(members.groupBy("node").agg(F.sum("n").alias("met")), "table-nodes")
    sets = written(candidate_sets(docs, nodes.join(found, "node", "left_semi"), key, text, shingle), "candidate-sets")
    # the node that meets most others is the likeliest centre of its family; the further leaders are any, but the same in all tables
    ranks = [F.max_by("node", F.struct("met", "node")), *[F.min_by("node", F.xxhash64("node", F.lit(i))) for i in range(LEADERS)]]
    leaders = members.drop("n").join(found, "node").groupBy("key").agg(F.array_distinct(F.array(*ranks)).alias("leaders"))
    stars = members.join(leaders, "key").select("node", F.explode("leaders").alias("leader")).where("node != leader")
    stars = stars.select(F.least("leader", "node").alias("a"), F.greatest("leader", "node").alias("b")).distinct()
    links = written(similar(stars, sets, percent), "star-links")
    # tables that still hold several classes: nodes outside the table's largest class meet those of other classes
    classes = written(classes_of(sets.select("node", "sketch"), links), "star-classes")
    placed = members.select("key", "node").join(classes, "node")
    sizes = placed.groupBy("key", "root").agg(F.count("*").alias("n"))
    homes = sizes.groupBy("key").agg(F.max_by("root", F.struct("n", "root")).alias("home"), F.count("*").alias("classes"))
    mixed = written(placed.join(homes.where("classes > 1").drop("classes"), "key"), "mixed-tables")
    guests = mixed.where("root != home").select("key", *[F.col(c).alias(f"guest_{c}") for c in ("node", "root", "sketch")])
    met = guests.join(mixed.drop("home"), "key").where((F.col("root") != F.col("guest_root")) & may_be_similar("sketch", "guest_sketch", percent))
    rest = met.select(F.least("guest_node", "node").alias("a"), F.greatest("guest_node", "node").alias("b")).distinct()
    return links.unionByName(similar(rest, sets, percent))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """Every row of ``docs`` as its ``key``, ``n_shingles`` and ``component``.

    ``n_shingles`` counts the different word shingles (ASCII letters in lower case, words between
    ASCII white space). ``component`` is the smallest ``key`` among all rows that links lead to;
    two rows are linked if their sets' Jaccard similarity is at least ``percent`` / 100. A text
    without words, or null, is linked with nothing: its component is its own key. A null key is
    never the smallest, and a class of null keys has a null component. Repeated rows each get a row.
    """
    if not 50 <= percent <= 100:
        raise ValueError("the tables find similarities from 50 percent on")
    rows = written(sketches(docs.select(F.col(f"`{key}`").alias("_key"), F.col(f"`{text}`").alias("_text")), "_text", shingle), "minhash-sketches")
    groups = rows.where("n_shingles > 0").groupBy("set_id", "n_shingles", "firsts", "seconds").agg(F.min("_key").alias("first_key"))
    # ids are stored, so a task that runs again reads the same ones
    nodes = written(groups.withColumn("node", F.monotonically_increasing_id()), "shingle-sets")
    placed = classes_of(nodes.select("node", "set_id", "first_key"), linked_nodes(docs, nodes, key, text, shingle, percent))
    least = placed.groupBy("root").agg(F.min("first_key").alias("component"))
    classes = placed.join(least, "root").select("set_id", "component")
    found = rows.join(classes, "set_id", "left").withColumn("component", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("_key")))
    return found.select(F.col("_key").alias(key), "n_shingles", "component")

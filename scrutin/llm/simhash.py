"""Near-duplicates by SimHash: fingerprints within a few bits of each other, linked into classes.

Two 64-bit fingerprints that differ in at most k bits are found without comparing all of
them. The bits are cut into k + 1 blocks; among any k differing bits, two blocks together
hold at most one. Every pair of blocks therefore forms a segment, and each fingerprint is
indexed under each segment as it is and with each single bit left out. Two close
fingerprints share one of these keys, so an equality join finds them and the bit distance
confirms them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrutin.llm.common import map_texts, written
from scrutin.llm.components import connected_components

BLOCK = 1 << 16  # shingles hashed at a time, so that a very long text needs little memory


def simhash(text: bytes | None, shingle: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a text: each bit is the majority of that bit over the hashes of all word shingles.

    ASCII letters are lower-cased and ASCII white space separates words. A text with fewer
    words than a shingle counts as one shingle; one without words (or null) gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    total, n = np.zeros(64, np.int64), max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_digest
    for at in range(0, n, BLOCK):
        part = words[at : at + BLOCK + shingle - 1]
        spans = zip(*(part[i:] for i in range(shingle))) if len(words) >= shingle else [words]
        raw = np.frombuffer(b"".join([digest(b" ".join(x), seed) for x in spans]), np.uint8)
        total += np.unpackbits(raw.reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * total > n).tobytes(), "big")


def fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3) -> DataFrame:
    """``docs`` with the text replaced by its ``fingerprint`` (the 64 bits as a signed long)."""

    def compute(batches: Iterator[list]) -> Iterator[list]:
        for texts in batches:
            yield [np.array([simhash(t, shingle) for t in texts], np.uint64).view(np.int64)]

    return map_texts(docs, text, "fingerprint long", compute)


def segment_keys(max_bits: int) -> list[tuple[int, int, int]]:
    """(key number, bits compared, bit left out or 0) of every key under which a fingerprint is indexed."""
    cuts = [64 * i // (max_bits + 1) for i in range(max_bits + 2)]
    blocks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(cuts, cuts[1:])]
    segments = [a | b for a, b in combinations(blocks, 2)] or [2**64 - 1]
    keys = [(mask, 0) for mask in segments]
    if max_bits:
        keys += [(mask ^ (1 << i), 1 << i) for mask in segments for i in range(64) if mask >> i & 1]
    return [(n, mask, bit) for n, (mask, bit) in enumerate(keys)]


def close_pairs(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """All pairs (a, b) of different values of the long column ``fingerprint`` that differ in at most ``max_bits`` bits."""
    signed = lambda x: F.lit(x - 2**64 if x >= 2**63 else x).cast("long")
    keys = F.array(*[F.struct(F.lit(n).alias("n"), signed(m).alias("mask"), signed(b).alias("bit")) for n, m, b in segment_keys(max_bits)])
    indexed = prints.select("fingerprint").distinct().select("fingerprint", F.explode(keys).alias("k"))
    fields = [F.col("k.n").alias("n"), F.col("fingerprint").bitwiseAND(F.col("k.mask")).alias("rest")]
    bit = F.col("fingerprint").bitwiseAND(F.col("k.bit"))
    # a key without one bit joins fingerprints that differ there; whole segments join all that agree
    ones = indexed.where(bit == F.col("k.bit")).select(*fields, F.col("fingerprint").alias("a"))
    zeros = indexed.where(bit == 0).select(*fields, F.col("fingerprint").alias("b"))
    # Spark sizes both sides as if each fingerprint still had one row, and would broadcast one of them
    near = ones.join(zeros.hint("merge"), ["n", "rest"]).where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
    return near.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def fingerprint_classes(rows: DataFrame, key: str, max_bits: int) -> DataFrame:
    """(fingerprint, root, component) per fingerprint of ``rows``: a class's smallest fingerprint and smallest ``key``."""
    groups = rows.groupBy("fingerprint").agg(F.min(key).alias("first"))
    linked = connected_components(close_pairs(groups, max_bits)).toDF("fingerprint", "root")
    members = groups.join(linked, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = members.groupBy("root").agg(F.min("first").alias("component"))
    return written(members.join(least, "root").select("fingerprint", "root", "component"), "duplicate-classes")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Every row of ``docs`` as its ``key``, its ``fingerprint`` and its ``component``.

    ``component`` is the smallest ``key`` among all rows whose fingerprints are linked,
    directly or through others, to the row's own. Rows with equal fingerprints are always
    linked; empty and null texts share fingerprint 0. A null key is never the smallest; a
    class of null keys only has a null component. Repeated rows each get a row.
    """
    rows = written(fingerprints(docs.select(key, text), text, shingle), "fingerprints")
    return rows.join(fingerprint_classes(rows, key, max_bits), "fingerprint").select(*rows.columns, "component")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate class: that with the smallest ``key`` (any one of repeated rows)."""
    row = "_row"
    while row.lower() in map(str.lower, docs.columns):  # any column of this name stays as it is
        row += "_"
    numbered = written(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    rows = numbered.select(F.col(key).alias("_key"), F.col(row).alias("_row"), F.col(text).alias("_text"))
    rows = written(fingerprints(rows, "_text", shingle), "fingerprints")
    classes = fingerprint_classes(rows, "_key", max_bits)
    members = rows.join(classes, "fingerprint").select("root", F.struct(F.col("_key").isNull(), "_key", "_row").alias("place"))
    stays = members.groupBy("root").agg(F.min("place").alias("stays")).select("stays._row")
    copies = rows.select("_row").join(written(stays, "class-members-kept"), "_row", "left_anti")
    return numbered.join(written(copies.withColumnRenamed("_row", row), "duplicate-rows"), row, "left_anti").select(docs.columns)

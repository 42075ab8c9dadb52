"""Compression of vectors into short codes: one codebook per part of the vector, fitted by dual-tree Lloyd rounds.

Components are integers, so results don't depend on how Spark groups the sums. Every block
of vectors is stored once as a tree over each part, whose nodes cache their bounds, sums and
sizes; the entries of a codebook form a small tree too. A round walks both trees together:
an entry node whose nearest distance to a vector node exceeds another's farthest one is cut,
a vector node left with one entry goes to it whole, by its cached sum, and only in leaves
with several entries left are single vectors compared.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrutin.llm.common import written

LEAF = 16  # vectors in a leaf


def integer_parts(vectors: pa.Array, parts: int, scale: int) -> np.ndarray:
    """Vectors as integers floor(scale * x), shaped (part, vector, position)."""
    sizes = np.unique(vectors.value_lengths().to_numpy(zero_copy_only=False))
    if len(sizes) != 1 or sizes[0] % parts:
        raise ValueError(f"vectors need one length, a multiple of {parts}; found {sizes.tolist()}")
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if np.abs(values).max(initial=0) >= 1 << 25:
        raise ValueError(f"components of {(1 << 25) / scale} and more leave the range of exact distances")
    return values.astype(np.int64).reshape(len(vectors), parts, -1).swapaxes(0, 1)


@dataclass
class Tree:
    """A balanced tree over the points of every part: ``points`` in leaf order, ``order`` their former places.

    Lists hold one array a level, from the root on. The last point fills up the leaves; such
    copies have places from the number of points on, and count in no size or sum.
    """

    points: np.ndarray
    order: np.ndarray
    low: list[np.ndarray]
    high: list[np.ndarray]
    sums: list[np.ndarray]
    sizes: list[np.ndarray]

    @staticmethod
    def over(points: np.ndarray, leaf: int) -> Tree:
        parts, n, width = points.shape
        levels = max(0, int(np.ceil(np.log2(n / leaf))))
        size = leaf << levels
        points = points[:, np.minimum(np.arange(size), n - 1)]
        order = np.tile(np.arange(size), (parts, 1))
        low, high, sums, sizes = [], [], [], []
        for level in range(levels + 1):
            own = np.take_along_axis(points, order[..., None], 1).reshape(parts, 1 << level, -1, width)
            real = (order < n).reshape(parts, 1 << level, -1)
            low.append(own.min(2))
            high.append(own.max(2))
            sums.append((own * real[..., None]).sum(2))
            sizes.append(real.sum(2))
            if level < levels:  # halve every node along its widest dimension
                widest = (high[-1] - low[-1]).argmax(-1)[..., None, None]
                along = np.take_along_axis(own, widest, 3)[..., 0].argsort(-1, kind="stable")
                order = np.take_along_axis(order.reshape(along.shape), along, 2).reshape(parts, size)
        return Tree(np.take_along_axis(points, order[..., None], 1), order, low, high, sums, sizes)


def nearest(tree: Tree, entries: Tree) -> Iterator[tuple[int | None, np.ndarray, np.ndarray, np.ndarray]]:
    """Which entry every vector is nearest to, ties going to the lower one.

    Yields (level, part, node, entry) of whole nodes, then (None, part, leaf, entry of each
    vector in the leaf). Entries are named by their former places.
    """
    parts = len(tree.points)
    part, node, cell = np.arange(parts), np.zeros(parts, int), np.zeros(parts, int)
    for step in range(max(len(tree.low), len(entries.low))):
        mine, theirs = min(step, len(tree.low) - 1), min(step, len(entries.low) - 1)
        if step:
            # pairs stay grouped by vector node: first its halves, then those of the entry node
            if step <= mine:
                starts = np.flatnonzero(np.append(True, (np.diff(part) != 0) | (np.diff(node) != 0)))
                runs = np.diff(np.append(starts, len(part)))
                again = np.concatenate([np.r_[a : a + n, a : a + n] for a, n in zip(starts, runs)]) if len(part) else part
                half = np.concatenate([np.repeat([0, 1], n) for n in runs]) if len(part) else part
                part, node, cell = part[again], 2 * node[again] + half, cell[again]
            if step <= theirs:
                part, node, cell = np.repeat(part, 2), np.repeat(node, 2), (2 * cell[:, None] + [0, 1]).ravel()
        real = (entries.sizes[theirs][part, cell] > 0) & (tree.sizes[mine][part, node] > 0)
        part, node, cell = part[real], node[real], cell[real]
        if not len(part):
            return
        low, high = tree.low[mine][part, node], tree.high[mine][part, node]
        first, last = entries.low[theirs][part, cell], entries.high[theirs][part, cell]
        least = (np.maximum(0, np.maximum(first - high, low - last)) ** 2).sum(-1)
        most = (np.maximum(high - first, last - low) ** 2).sum(-1)
        starts = np.flatnonzero(np.append(True, (np.diff(part) != 0) | (np.diff(node) != 0)))
        bound = np.repeat(np.minimum.reduceat(most, starts), np.diff(np.append(starts, len(part))))
        near = least <= bound
        part, node, cell = part[near], node[near], cell[near]
        if theirs == len(entries.low) - 1:
            new = np.append(True, (np.diff(part) != 0) | (np.diff(node) != 0))
            alone = new & np.append(new[1:], True)
            yield mine, part[alone], node[alone], entries.order[part[alone], cell[alone]]
            part, node, cell = part[~alone], node[~alone], cell[~alone]
    if len(part):
        points = tree.points.reshape(parts, -1, LEAF, tree.points.shape[-1])[part, node]
        entry = entries.order[part, cell]
        distance = ((points - entries.points[part, cell][:, None]) ** 2).sum(-1)
        starts = np.flatnonzero(np.append(True, (np.diff(part) != 0) | (np.diff(node) != 0)))
        ranked = np.minimum.reduceat(distance * entries.order.shape[1] + entry[:, None], starts)
        yield None, part[starts], node[starts], ranked % entries.order.shape[1]


def add_up(tree: Tree, books: np.ndarray) -> np.ndarray:
    """For each part and entry, the sum of its vectors and, last, their number."""
    total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
    for level, part, node, entry in nearest(tree, Tree.over(books, 1)):
        if level is None:
            leaves = (len(tree.points), -1, LEAF)
            real = (tree.order < tree.sizes[0][:, 0, None].max()).reshape(leaves)[part, node]
            points = tree.points.reshape(*leaves, books.shape[2])[part, node] * real[..., None]
            np.add.at(total, (part[:, None], entry), np.concatenate([points, real[..., None]], -1))
        else:
            np.add.at(total, (part, entry), np.concatenate([tree.sums[level][part, node], tree.sizes[level][part, node][:, None]], -1))
    return total


def encode(points: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every part, shaped (vector, part), and each vector's squared distance to its entries."""
    tree = Tree.over(points, LEAF)
    codes = np.zeros(tree.order.shape, np.int64)
    for level, part, node, entry in nearest(tree, Tree.over(books, 1)):
        nodes = codes.reshape(len(codes), len(tree.low[-1 if level is None else level][0]), -1)
        nodes[part, node] = entry if level is None else entry[:, None]
    placed = np.zeros_like(codes)
    np.put_along_axis(placed, tree.order, codes, 1)
    placed = placed[:, : points.shape[1]]
    return placed.T, ((points - np.take_along_axis(books, placed[..., None], 1)) ** 2).sum((0, 2))


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is there and holds finite components only."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vectors.where(F.col(f"`{vector}`").isNotNull() & ~F.exists(f"`{vector}`", bad))


@dataclass
class Codebooks:
    """``books``: the integer entries, shaped (part, entry, position)."""

    books: np.ndarray
    scale: int

    def digest(self) -> str:
        """SHA-256 of all components as decimal text, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.books.ravel().tolist())).encode()).hexdigest()

    def encode(self, vectors: DataFrame, vector: str, keep: list[str]) -> DataFrame:
        """``keep`` columns, ``code`` (one byte a part) and ``error`` (the squared distance) of every usable row."""
        books, scale = self.books, self.scale
        source = usable(vectors, vector).select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{vector}`").alias("_vector"))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    codes, errors = encode(integer_parts(batch.column("_vector"), len(books), scale), books)
                    texts = pa.array([c.tobytes() for c in codes.astype(np.uint8)], pa.binary())
                    yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts, pa.array(errors)], names=[*keep, "code", "error"])

        kept = source.drop("_vector").schema
        return source.mapInArrow(run, kept.add("code", "binary").add("error", "long"))


def fit_codebooks(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096
) -> Codebooks:
    """Codebooks of ``entries`` entries (256 at most) for ``parts`` equal parts, after so many Lloyd rounds.

    A book starts as the parts of the rows with the smallest ``key`` (null last; ties by the
    vector); with fewer rows it is smaller. Rows that lack a vector, or whose vector holds a
    null, NaN or infinite component, are left out. An entry that no part is nearest to stays.
    Vectors of different lengths, or components too large for exact sums, raise an error.
    """
    source = usable(vectors, vector).select(F.col(f"`{key}`").alias("key"), F.col(f"`{vector}`").alias("vector"))
    start = source.orderBy(F.col("key").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()
    if not start.num_rows:
        return Codebooks(np.zeros((parts, 0, 0), np.int64), scale)
    books = integer_parts(start.column("vector").combine_chunks(), parts, scale)

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                tree = Tree.over(integer_parts(batch.column("vector"), parts, scale), LEAF)
                yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(tree)], pa.binary())], names=["tree"])

    trees = written(source.select("vector").mapInArrow(plant, "tree binary"), "vector-trees")
    for _ in range(rounds):
        books = updated(trees, books)
    return Codebooks(books, scale)


def updated(trees: DataFrame, books: np.ndarray) -> np.ndarray:
    """One Lloyd round. The driver receives one sum per component of the books."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for batch in batches:
            for tree in batch.column("tree"):
                total += add_up(pickle.loads(tree.as_buffer()), books)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "total"])

    found = trees.mapInArrow(run, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
    total.ravel()[found["place"].to_numpy()] = found["total"].to_numpy()
    return np.where(total[..., -1:] > 0, total[..., :-1] // np.maximum(total[..., -1:], 1), books)

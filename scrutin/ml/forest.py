"""Random forests whose trees grow on the executors and stay in files.

Features are cut into a few bins. While a node holds many rows, one aggregation per level
sums its classes by bin, and only the chosen split reaches the driver. Once a node is
small, its rows meet in one group, which grows the rest of that branch to pure leaves.
Fully grown trees have about as many nodes as there are rows, so branches are a table:
rows to predict are sent to the branches they reach, and their votes are summed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil, factorial, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrutin.session import write_step

BINS = 32
BRANCH_ROWS = 100_000  # a node with at most this many drawn rows is finished in one group
EDGE_ROWS = 10_000  # MLlib's forests also place their bins by about as many rows
BLOCK = 200_000  # rows handled at a time in a task
FILE_ROWS = 10_000  # every row is read once a tree, so even small tables are worth spreading
NO_GAIN = 1e-9
POISSON = np.cumsum([np.exp(-1) / factorial(k) for k in range(13)])
BRANCH = "node long, features binary, cuts binary, lefts binary, starts binary, classes binary, shares binary, gains binary"
TYPES = {"features": np.int16, "cuts": np.uint8, "lefts": np.int32, "starts": np.int32, "classes": np.uint16, "shares": np.float32, "gains": float}


@dataclass
class Nodes:
    """Splits by node number: the feature, the last bin that goes left, and the left child (-1: none); the right child follows it."""

    features: np.ndarray
    cuts: np.ndarray
    lefts: np.ndarray

    def reached(self, bins: np.ndarray, root: int = 0) -> np.ndarray:
        """The last node on each row's way down from ``root``."""
        node, moving = np.full(len(bins), root), np.arange(len(bins))
        while len(moving := moving[self.lefts[node[moving]] >= 0]):
            at = node[moving]
            node[moving] = self.lefts[at] + (bins[moving, self.features[at]] > self.cuts[at])
        return node


def times_drawn(ids: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """How often each row is in a tree's bootstrap sample: Poisson with mean 1, fixed by row, tree and seed."""
    x = ids ^ np.random.default_rng([seed, tree]).integers(0, 2**64, dtype=np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(POISSON, ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53).astype(np.uint8)


def split_gains(left: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Fall of the Gini impurity, times the rows, when ``left`` of the class counts ``whole`` part from the rest."""
    score = lambda counts: (counts**2).sum(-1) / np.maximum(counts.sum(-1), 1)
    return score(left) + score(whole - left) - score(whole)


def grow_branch(bins: np.ndarray, labels: np.ndarray, weights: np.ndarray, classes: int, depth: int, rng: np.random.Generator) -> dict[str, np.ndarray]:
    """Grow a branch level by level until its leaves are pure, no sampled feature helps, or ``depth`` is reached."""
    width = bins.shape[1]
    chosen, gains = ceil(sqrt(width)), np.zeros(width)
    leaf, rows, own = np.zeros(len(bins), np.int64), np.arange(len(bins)), np.zeros(len(bins), np.int64)
    features, cuts, lefts = [np.zeros(1, int)], [np.zeros(1, int)], [np.full(1, -1)]
    first, count = 0, 1  # the level's nodes
    for _ in range(depth):
        whole = np.bincount(own * classes + labels[rows], weights[rows], count * classes).reshape(-1, classes)
        mixed = (whole > 0).sum(1) > 1
        stays = mixed[own]
        rows, own = rows[stays], (np.cumsum(mixed) - 1)[own[stays]]
        if not len(rows):
            break
        whole, names = whole[mixed], np.flatnonzero(mixed)
        before, n = whole.cumsum(0) - whole, len(whole)
        sampled = rng.random((n, width)).argsort(1)[:, :chosen]
        best, feature, cut = np.full(n, NO_GAIN), np.full(n, -1), np.zeros(n, int)
        for tried in sampled.T:
            cell = own * BINS + bins[rows, tried[own]]
            filled = np.zeros(n * BINS, bool)
            filled[cell] = True
            cells = np.flatnonzero(filled)
            at = (np.cumsum(filled) - 1)[cell]
            sums = np.bincount(at * classes + labels[rows], weights[rows], len(cells) * classes).reshape(-1, classes)
            node = cells // BINS
            gain = split_gains(sums.cumsum(0) - before[node], whole[node])
            top = np.maximum.reduceat(gain, np.searchsorted(node, np.arange(n)))
            places = np.flatnonzero(gain == top[node])
            places = places[np.unique(node[places], return_index=True)[1]]
            better = top > best
            best[better], feature[better], cut[better] = top[better], tried[better], cells[places][better] % BINS
        split = feature >= 0
        np.add.at(gains, feature[split], best[split])
        child = first + count + 2 * (np.cumsum(split) - 1)
        for values, new in ((features, feature), (cuts, cut), (lefts, child)):
            values[-1][names[split]] = new[split]
        stays = split[own]
        rows, own = rows[stays], own[stays]
        leaf[rows] = child[own] + (bins[rows, feature[own]] > cut[own])
        first, count = first + count, 2 * int(split.sum())
        if not count:
            break
        own = leaf[rows] - first
        features.append(np.zeros(count, int)), cuts.append(np.zeros(count, int)), lefts.append(np.full(count, -1))
    size = sum(map(len, lefts))
    votes, at = np.unique(leaf * classes + labels, return_inverse=True)
    shares = np.bincount(at, weights)
    shares /= np.bincount(votes // classes, shares, size)[votes // classes]
    starts = np.searchsorted(votes // classes, np.arange(size + 1))
    return {"features": np.concatenate(features), "cuts": np.concatenate(cuts), "lefts": np.concatenate(lefts),
            "starts": starts, "classes": votes % classes, "shares": shares, "gains": gains}


def _branch_row(node: int, branch: dict[str, np.ndarray]) -> dict:
    return {"node": node, **{name: branch[name].astype(kind).tobytes() for name, kind in TYPES.items()}}


def _joined(values: Sequence[bytes], kind) -> np.ndarray:
    return np.frombuffer(b"".join(values), kind)


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """A task's rows, many at a time, with their bins."""
    waiting: list[pa.RecordBatch] = []
    whole = lambda: (t := pa.Table.from_batches(waiting), _joined(t.column("bins").to_pylist(), np.uint8).reshape(t.num_rows, width))
    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= BLOCK:
            yield whole()
            waiting = []
    if waiting:
        yield whole()


def _by_node(nodes: np.ndarray, **values: np.ndarray) -> pa.RecordBatch:
    """One row per node with the packed values of its rows."""
    order = np.argsort(nodes, kind="stable")
    found, starts = np.unique(nodes[order], return_index=True)
    pack = lambda v: pa.array([part.tobytes() for part in np.split(v[order], starts[1:])] if len(found) else [], pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), *map(pack, values.values())], names=["node", *values])


def bin_edges(rows: DataFrame, columns: Sequence[str]) -> list[np.ndarray]:
    """Upper limits of each feature's bins: quantiles of the ``EDGE_ROWS`` rows with the smallest hash ``id``."""
    chosen = rows.select("id", *[F.col(c).cast("double").alias(f"_f{i}") for i, c in enumerate(columns)]).orderBy("id").limit(EDGE_ROWS).toArrow()
    values = [chosen.column(f"_f{i}").drop_null().to_numpy() for i in range(len(columns))]
    limits = np.arange(1, BINS) / BINS
    return [np.unique(np.quantile(v, limits, method="inverted_cdf")) if len(v) else v for v in values]


def binned(rows: DataFrame, columns: Sequence[str], edges: Sequence[np.ndarray], keep: Sequence[str]) -> DataFrame:
    """``keep`` columns of ``rows`` and ``bins``, one byte per feature, stored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.searchsorted(e, batch.column(f"_f{i}").to_numpy(zero_copy_only=False)) for i, e in enumerate(edges)]
            packed = pa.array([row.tobytes() for row in np.stack(found, 1).astype(np.uint8)], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), packed], names=[*keep, "bins"])

    source = rows.select(*keep, *[F.col(c).cast("double").alias(f"_f{i}") for i, c in enumerate(columns)])
    return write_step(source.mapInArrow(run, source.select(*keep).schema.add("bins", "binary")))


@dataclass
class Forest:
    """``top`` holds the splits of large nodes, tree t starting at node t; ``branches`` what grows below them."""

    columns: list[str]
    edges: list[np.ndarray]
    trees: int
    top: Nodes
    branches: DataFrame
    importances: list[float]

    def predict(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """``keep`` columns and ``prediction``, the class with the most votes; a tree's vote is shared like its leaf's rows."""
        trees, top, width = self.trees, self.top, len(self.columns)
        state = binned(rows.withColumn("_row", F.monotonically_increasing_id()), self.columns, self.edges, [*keep, "_row"])

        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table, bins in _blocks(batches, width):
                ids = table.column("_row").to_numpy()
                for tree in range(trees):
                    yield _by_node(top.reached(bins, tree), ids=ids, bins=bins)

        def vote(sent: pa.Table, branch: pa.Table) -> pa.Table:
            ids = _joined(sent.column("ids").to_pylist(), np.int64)
            bins = _joined(sent.column("bins").to_pylist(), np.uint8).reshape(len(ids), width)
            parts = {name: _joined(branch.column(name).to_pylist(), kind) for name, kind in TYPES.items()}
            if not len(ids) or not len(parts["lefts"]):
                ids, starts, counts = ids[:0], np.zeros(0, int), np.zeros(0, int)
            else:
                leaf = Nodes(parts["features"], parts["cuts"], parts["lefts"]).reached(bins)
                starts, counts = parts["starts"][leaf], parts["starts"][leaf + 1] - parts["starts"][leaf]
            at = np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
            columns = [np.repeat(ids, counts), parts["classes"][at].astype(np.int32), parts["shares"][at].astype(float)]
            return pa.table(dict(zip(("_row", "class", "share"), map(pa.array, columns))))

        sent = state.select("_row", "bins").mapInArrow(send, "node long, ids binary, bins binary")
        votes = sent.groupBy("node").cogroup(self.branches.groupBy("node")).applyInArrow(vote, "_row long, class int, share double")
        sums = votes.groupBy("_row", "class").agg(F.round(F.sum("share"), 6).alias("share"))
        winner = sums.groupBy("_row").agg(F.max_by("class", F.struct("share", -F.col("class"))).cast("double").alias("prediction"))
        return state.join(winner, "_row", "left").select(*keep, "prediction")

    def save(self, folder: str) -> None:
        self.branches.write.parquet(f"{folder}/branches")
        top = [v.tolist() for v in (self.top.features, self.top.cuts, self.top.lefts)]
        row = (self.columns, [e.tolist() for e in self.edges], self.trees, *top, self.importances)
        schema = "columns array<string>, edges array<array<double>>, trees int, features array<int>, cuts array<int>, lefts array<int>, importances array<double>"
        self.branches.sparkSession.createDataFrame([row], schema).write.parquet(f"{folder}/top")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Forest:
        row = spark.read.parquet(f"{folder}/top").first()
        top = Nodes(*(np.array(row[name], int) for name in ("features", "cuts", "lefts")))
        branches = spark.read.schema(BRANCH).parquet(f"{folder}/branches")
        return cls(row["columns"], [np.array(e, float) for e in row["edges"]], row["trees"], top, branches, row["importances"])


def _best_splits(state: DataFrame, top: Nodes, roots: dict[int, list[int]], sampled: dict[int, np.ndarray], classes: int, width: int, seed: int) -> list:
    """Per node of ``roots`` (tree: its nodes to split) the best of its sampled features, the cut, its gain and the class counts on both sides."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bins in _blocks(batches, width):
            ids, labels = table.column("id").to_numpy().view(np.uint64), table.column("label").to_numpy()
            for tree, nodes in roots.items():
                weights, reached = times_drawn(ids, tree, seed), top.reached(bins, tree)
                slot = np.full(len(top.lefts), -1)
                slot[nodes] = np.arange(len(nodes))
                rows = np.flatnonzero((slot[reached] >= 0) & (weights > 0))
                own, tried = slot[reached[rows]], np.stack([sampled[n] for n in nodes])
                sums = [
                    np.bincount((own * BINS + bins[rows, f[own]]) * classes + labels[rows], weights[rows], len(nodes) * BINS * classes).reshape(len(nodes), -1)
                    for f in tried.T
                ]
                packed = [row.tobytes() for row in np.stack(sums, 1)]
                yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(packed, pa.binary())], names=["node", "sums"])

    def choose(table: pa.Table) -> pa.Table:
        sums = sum(np.frombuffer(s) for s in table.column("sums").to_pylist()).reshape(-1, BINS, classes)
        left, whole = sums.cumsum(1), sums.sum(1, keepdims=True)
        gain = split_gains(left, whole)
        feature, cut = np.unravel_index(gain.argmax(), gain.shape)
        sides = [left[feature, cut].tolist(), (whole[feature, 0] - left[feature, cut]).tolist()]
        return pa.table({"node": table.column("node")[:1], "tried": [int(feature)], "cut": [int(cut)], "gain": [float(gain[feature, cut])], "left": [sides[0]], "right": [sides[1]]})

    found = state.mapInArrow(count, "node long, sums binary").groupBy("node")
    return found.applyInArrow(choose, "node long, tried long, cut long, gain double, left array<double>, right array<double>").orderBy("node").collect()


def fit_forest(rows: DataFrame, columns: Sequence[str], trees: int, depth: int, seed: int, branch_rows: int = BRANCH_ROWS) -> Forest:
    """Fit ``trees`` trees on numeric ``columns`` and a ``label`` from 0 on; each split picks from a square root of the features.

    Every row is learned from. Equal rows and seeds give equal forests, however the rows are spread.
    """
    spark, columns, width = rows.sparkSession, list(columns), len(columns)
    rows = write_step(rows.select(F.xxhash64(*rows.columns).alias("id"), F.col("label").cast("int").alias("label"), *columns))
    total, last = rows.agg(F.count("*"), F.max("label")).first()
    classes = (last or 0) + 1
    edges = bin_edges(rows, columns)
    state = binned(rows.repartition(max(1, total // FILE_ROWS), "id"), columns, edges, ["id", "label"])
    features, cuts, lefts, level, tree_of = ([0] * trees, [0] * trees, [-1] * trees, [0] * trees, list(range(trees)))
    top = lambda: Nodes(np.array(features), np.array(cuts), np.array(lefts))
    gains, leaves = np.zeros((trees, width)), {}
    large = list(range(trees)) if total > branch_rows else []
    while large:
        roots: dict[int, list[int]] = {}
        for node in large:
            roots.setdefault(tree_of[node], []).append(node)
        sampled = {n: np.random.default_rng([seed, 1, n]).permutation(width)[: ceil(sqrt(width))] for n in large}
        large = []
        for node, tried, cut, gain, left, right in _best_splits(state, top(), roots, sampled, classes, width, seed):
            if gain <= NO_GAIN or level[node] >= depth:
                leaves[node] = np.add(left, right)
                continue
            features[node], cuts[node], lefts[node] = int(sampled[node][tried]), cut, len(lefts)
            gains[tree_of[node], features[node]] += gain
            for side in (left, right):
                if sum(side) > branch_rows:
                    large.append(len(lefts))
                for values, new in ((features, 0), (cuts, 0), (lefts, -1), (level, level[node] + 1), (tree_of, tree_of[node])):
                    values.append(new)
    grown, closed, levels = top(), np.isin(np.arange(len(lefts)), list(leaves)), np.array(level)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bins in _blocks(batches, width):
            ids, labels = table.column("id").to_numpy().view(np.uint64), table.column("label").to_numpy().astype(np.uint16)
            for tree in range(trees):
                weights, nodes = times_drawn(ids, tree, seed), grown.reached(bins, tree)
                kept = (weights > 0) & ~closed[nodes]
                yield _by_node(nodes[kept], bins=bins[kept], labels=labels[kept], weights=weights[kept])

    def finish(table: pa.Table) -> pa.Table:
        bins, labels, weights = (_joined(table.column(c).to_pylist(), k) for c, k in (("bins", np.uint8), ("labels", np.uint16), ("weights", np.uint8)))
        node = table.column("node")[0].as_py()
        branch = grow_branch(bins.reshape(-1, width), labels.astype(int), weights.astype(float), classes, depth - levels[node], np.random.default_rng([seed, 2, node]))
        return pa.Table.from_pylist([_branch_row(node, branch)])

    drawn = state.mapInArrow(draw, "node long, bins binary, labels binary, weights binary")
    tasks = max(1, min(len(lefts), total * trees // BLOCK))
    branches = drawn.repartition(tasks, "node").groupBy("node").applyInArrow(finish, BRANCH)
    if leaves:
        ends = [
            _branch_row(node, grow_branch(np.zeros((classes, width), np.uint8), np.arange(classes), counts, classes, 0, None))
            for node, counts in leaves.items()
        ]
        branches = branches.unionByName(spark.createDataFrame(ends, BRANCH))
    branches = write_step(branches)
    for node, found in branches.select("node", "gains").toLocalIterator():
        gains[tree_of[node]] += np.frombuffer(found)
    shares = (gains / np.maximum(gains.sum(1, keepdims=True), NO_GAIN)).sum(0)
    return Forest(columns, edges, trees, grown, branches, (shares / max(shares.sum(), NO_GAIN)).tolist())

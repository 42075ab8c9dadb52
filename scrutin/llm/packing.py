"""Packing of tokenized documents into the fewest sequences of a fixed length.

Only the number of pieces of each length matters for the plan, so Spark counts lengths and
the bin-completion search works on that table, which has at most one row per length. Every
filling it chooses is used for as many sequences as the counts allow. The pieces themselves
stay on the executors: each is numbered among those of its length and takes the slot of
that number.
"""

from __future__ import annotations

import zlib
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scrutin.llm.common import map_texts, text_blocks, written

KNOWN = 1_000_000  # words whose ids a worker remembers


class TokenIds:
    """Token ids of texts under a ``tokenizers`` file whose tokens never span white space.

    Words are encoded once and remembered, so a text costs one look-up a word.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.known: dict[bytes, bytes] = {}
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        if len(self.known) > KNOWN:
            self.known.clear()
        split = [(t or b"").split() for t in texts]
        new = list({w for words in split for w in words}.difference(self.known))
        encoded = self.tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in new], add_special_tokens=False)
        self.known.update((w, array("I", e.ids).tobytes()) for w, e in zip(new, encoded))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def worker_tokens(tokenizer_json: str) -> TokenIds:
    """One encoder per Python worker, so that its known words serve all tasks of that worker."""
    return TokenIds(tokenizer_json)


def exact_filling(counts: np.ndarray, space: int, pieces: int) -> tuple[int, ...] | None:
    """Up to three pieces that fill ``space`` without waste; of two pieces, the most alike pair."""
    if pieces == 1:
        return (space,) if counts[space] > 0 else None
    if pieces == 2:
        half = space // 2
        pairs = np.flatnonzero((counts[1 : half + 1] > 0) & (counts[space - half : space][::-1] > 0)) + 1
        if len(pairs) and 2 * pairs[-1] == space and counts[half] < 2:
            pairs = pairs[:-1]
        return (space - int(pairs[-1]), int(pairs[-1])) if len(pairs) else None
    for n in np.flatnonzero(counts[:space] > 0)[::-1].tolist():
        counts[n] -= 1
        rest = exact_filling(counts, space - n, pieces - 1)
        counts[n] += 1
        if rest:
            return (n, *rest)
    return None


def fillings(lengths: list[int], counts: np.ndarray, space: int, steps: int) -> Iterator[tuple[int, tuple[int, ...]]]:
    """(waste, lengths) of undominated ways to fill ``space``: exact ones of few pieces, then any, fuller first pieces first.

    A filling is dominated if another piece still fits, or if a longer free piece could
    replace one of its pieces. ``steps`` bounds the search; one way is always found.
    """
    if space == 0:
        yield 0, ()
        return
    for pieces in (1, 2, 3):
        if exact := exact_filling(counts, space, pieces):
            yield 0, exact
    stack, found = [(space, len(lengths), ())], False

    def free(low: int, high: int, chosen: tuple[int, ...]) -> bool:
        return any(counts[n] > chosen.count(n) for n in lengths[bisect_right(lengths, low) : bisect_right(lengths, high)])

    while stack and (steps > 0 or not found):
        steps -= 1
        room, below, chosen = stack.pop()
        at = min(bisect_right(lengths, room), below) - 1
        while at >= 0 and counts[lengths[at]] <= chosen.count(lengths[at]):
            at -= 1
        if at >= 0:
            stack.append((room, at, chosen))  # later: without this length
            stack.append((room - lengths[at], at + 1, (*chosen, lengths[at])))
        elif not free(0, room, chosen) and not any(free(n, n + room, chosen) for n in set(chosen)):
            found = True
            yield room, chosen


def plan_sequences(histogram: dict[int, int], capacity: int, steps: int = 400, nodes: int = 2_000) -> list[tuple[tuple[int, ...], int]]:
    """(piece lengths, number of sequences filled so), for the fewest sequences found.

    The largest piece left opens a sequence, and its undominated completions are tried from
    the least waste on. The first descent is the incumbent; branches whose waste can no
    longer beat it are cut, and the search ends when no plan can be better or after
    ``nodes`` branches. Every piece is placed in any case.
    """
    total = sum(n * c for n, c in histogram.items())
    fewest = -(-total // capacity)
    best: list[tuple[tuple[int, ...], int]] | None = None
    best_size = sum(histogram.values()) + 1
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    lengths = np.flatnonzero(counts).tolist()
    path: list[tuple[tuple[int, ...], int, int, list]] = []  # filling, copies, waste of it, other choices
    waste = used = 0

    def choices() -> list[tuple[int, tuple[int, ...], int]]:
        largest = lengths[-1]
        counts[largest] -= 1
        ways = []
        for room, rest in fillings(lengths, counts, capacity - largest, steps):
            ways.append((room, (largest, *rest)))
            if room == 0:
                break
        counts[largest] += 1
        listed = []
        for room, filling in sorted(ways, key=lambda w: (w[0], len(w[1]))):
            most = int(min(counts[n] // filling.count(n) for n in set(filling)))
            listed += [(room, filling, most)] + [(room, filling, 1)] * (most > 1)
        return listed[::-1]

    def change(filling: tuple[int, ...], copies: int) -> None:
        for n in filling:
            if counts[n] == 0:
                lengths.insert(bisect_right(lengths, n), n)
            counts[n] -= copies
            if counts[n] == 0:
                lengths.remove(n)

    options = choices() if lengths else []
    while best is None or (nodes > 0 and best_size > fewest):
        if not lengths and used < best_size:
            best, best_size = [(f, c) for f, c, _, _ in path], used
        if lengths and options:
            room, filling, copies = options.pop()
            nodes -= best is not None
            # the waste that a plan with one sequence less than the incumbent can have
            if best is None or waste + room * copies <= (best_size - 1) * capacity - total:
                change(filling, copies)
                path.append((filling, copies, room * copies, options))
                waste, used = waste + room * copies, used + copies
                options = choices() if lengths else []
            continue
        if not path:
            break
        filling, copies, lost, options = path.pop()
        change(filling, -copies)
        waste, used = waste - lost, used - copies
    return best


def pack(
    docs: DataFrame, tokenizer_json: str, capacity: int = 4096, end_id: int = 1, text: str = "text", keep: list[str] | None = None, with_ids: bool = False
) -> DataFrame:
    """One row per piece: ``keep``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``.

    A document is its text's ids and ``end_id``; only one longer than ``capacity`` is cut. A
    null or empty text is the end id alone. Repeated rows are packed as often as they come.
    ``with_ids`` adds the piece's token ids as an array.
    """
    end, width = np.array([end_id], "<u4").tobytes(), 4 * capacity

    def compute(batches: Iterator[list]) -> Iterator[list]:
        tokens = worker_tokens(tokenizer_json)
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for texts in batches:
            pieces = []
            for part in text_blocks(texts):
                for ids in tokens.encode(part):
                    ids, row = ids + end, []
                    for n, at in enumerate(range(0, len(ids), width)):
                        cut = ids[at : at + width]
                        size = len(cut) // 4
                        row.append({"piece": n, "start": at // 4, "length": size, "ids_crc32": zlib.crc32(cut), "number": int(seen[size])})
                        if with_ids:
                            row[-1]["ids"] = np.frombuffer(cut, "<i4")
                        seen[size] += 1
                    pieces.append(row)
            yield [[task] * len(texts), pieces]

    fields = "piece:int,start:bigint,length:bigint,ids_crc32:bigint,number:bigint" + (",ids:array<int>" if with_ids else "")
    keep = [c for c in docs.columns if c != text] if keep is None else keep
    cut = map_texts(docs, text, f"_task int, _pieces array<struct<{fields}>>", compute, keep)
    pieces = written(cut.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("doc"), "_task", F.inline("_pieces")), "token-pieces")
    # a piece's number among all of its length: those of earlier tasks, then those before it in its own
    sizes = pieces.groupBy("_task", "length").agg(F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    sizes = written(sizes.withColumn("earlier", F.coalesce(earlier, F.lit(0))), "piece-counts")
    histogram = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = slot_table(plan_sequences(histogram, capacity)) if histogram else np.zeros((0, 4), np.int64)
    shared = docs.sparkSession.sparkContext.broadcast(slots)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        lengths = np.searchsorted(table[:, 0], np.arange(capacity + 2))
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            at = np.zeros(len(length), np.int64)
            for n in np.unique(length):
                own = length == n
                at[own] = lengths[n] + np.searchsorted(table[lengths[n] : lengths[n + 1], 1], number[own], "right") - 1
            sequence = table[at, 2] + number - table[at, 1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sequence), pa.array(table[at, 3])], names=[*batch.schema.names, "sequence_id", "offset"])

    numbered = pieces.join(sizes.drop("n"), ["_task", "length"]).withColumn("number", F.col("number") + F.col("earlier")).drop("_task", "earlier")
    placed = numbered.mapInArrow(place, numbered.schema.simpleString()[7:-1] + ",sequence_id:bigint,offset:bigint")
    names = ["piece", "start", "length", "ids_crc32", "sequence_id", "offset"] + ["ids"] * with_ids
    return placed.select(*[F.col("doc").getField(c).alias(c) for c in keep], *names)


def slot_table(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows (length, number of the first piece, first sequence, offset), sorted, for the pieces of each length in turn."""
    rows, taken, sequence = [], {}, 0
    for filling, copies in plan:
        offset = 0
        for n in filling:
            rows.append((n, taken.get(n, 0), sequence, offset))
            taken[n] = taken.get(n, 0) + copies
            offset += n
        sequence += copies
    return np.array(sorted(rows), np.int64).reshape(-1, 4)

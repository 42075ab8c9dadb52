"""A bigram language model in compact trie files, built by Spark from all training texts.

Words are 64-bit hashes. Tasks count word pairs in sorted runs; pairs are dealt by the
first word's hash, and each range of hashes becomes one file. Its first level holds the
words with their counts and back-off weights, its second the words that follow them with
quantised discounted probabilities. Both levels and the pointers between them are
Elias-Fano coded and memory-mapped by the tasks that score texts. The number of files
follows the number of texts, so a file's size does not.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrutin.llm.common import map_texts, text_blocks, text_bytes
from scrutin.llm.elias_fano import EliasFano, encode
from scrutin.llm.words import word_hashes
from scrutin.session import new_run_folder

U = np.uint64
END, START = U(1 << 32), U(2 << 32)  # stand after and before the words of a text
STEPS = 28.0  # codes per factor of ten of a stored probability
BUFFER = 1 << 21  # word pairs counted together


def token_rows(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all texts, each between START and END, and the length of each text so."""
    rows = [np.concatenate([[START], word_hashes(t)[0], [END]]) for t in texts]
    return np.concatenate([np.zeros(0, U), *rows]), np.array([len(r) for r in rows], np.int64)


def count_run(first: np.ndarray, second: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted different pairs (word, next word's upper half) with their counts."""
    order = np.lexsort((second, first)) if n is not None else np.argsort(first & U(0xFFFFFFFF << 32) | second)
    first, second = first[order], second[order]
    new = np.flatnonzero(np.append(True, (first[1:] != first[:-1]) | (second[1:] != second[:-1])) if len(first) else [])
    counts = np.diff(np.append(new, len(first))) if n is None else np.add.reduceat(n[order], new)
    return first[new], second[new], counts


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The shared folder as tasks reach it."""
    return fs.FileSystem.from_uri("file://" + folder[5:] if folder.startswith("file:/") and not folder.startswith("file://") else folder)


def write_arrays(folder: str, arrays: dict[str, np.ndarray]) -> str:
    """Store arrays in one new file and return its name; a repeated task writes another file."""
    store, path = open_folder(folder)
    store.create_dir(path, recursive=True)
    name, at, parts = f"{uuid.uuid4().hex}.trie", 0, {}
    for key, value in arrays.items():
        parts[key] = (value.dtype.str, at, len(value))
        at += -(-value.nbytes // 8) * 8
    head = json.dumps(parts).encode()
    head += b" " * (-len(head) % 8)
    with store.open_output_stream(f"{path}/{name}") as out:
        out.write(np.array([len(head)], "<u8").tobytes() + head)
        for value in arrays.values():
            out.write(value.tobytes() + bytes(-value.nbytes % 8))
    return name


class Level:
    """One trie file: words of a range of hashes and what follows them."""

    def __init__(self, folder: str, name: str):
        store, path = open_folder(folder)
        if isinstance(store, fs.LocalFileSystem):
            data = np.memmap(f"{path}/{name}", np.uint8, "r")
        else:
            with store.open_input_file(f"{path}/{name}") as source:
                data = np.frombuffer(source.read(), np.uint8)
        head = 8 + int(data[:8].view("<u8")[0])
        found = {k: data[head + at : head + at + n * np.dtype(t).itemsize].view(t) for k, (t, at, n) in json.loads(data[8:head].tobytes()).items()}
        part = lambda name: EliasFano({k.removeprefix(name): v for k, v in found.items() if k.startswith(name)})
        self.words, self.pointers, self.followers = part("words."), part("pointers."), part("followers.")
        self.counts, self.spare, self.chances, self.origin = found["counts"], found["spare"], found["chances"], found["origin"][0]

    def look_up(self, words: np.ndarray, following: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For words and the next ones' upper halves: the word's count, its back-off weight, the pair's discounted probability."""
        at, known = self.words.find(words - self.origin)
        at = at[known]
        count, spare, chance = np.zeros(len(words), np.int64), np.ones(len(words)), np.zeros(len(words))
        count[known], spare[known] = self.counts[at], self.spare[at] / 255
        pair, seen = self.followers.find(self.pointers.get(at) + following[known])
        chance[np.flatnonzero(known)[seen]] = 10.0 ** (self.chances[pair[seen]] / -STEPS)
        return count, spare, chance


def build_level(folder: str, first: np.ndarray, second: np.ndarray, n: np.ndarray) -> tuple[str, int, int]:
    """Write the trie of some word pairs; returns its name, the number of words and their total count."""
    once, twice = (n == 1).sum(), (n == 2).sum()
    discount = once / (once + 2 * twice) if once and twice else 0.5
    start = np.flatnonzero(np.append(True, first[1:] != first[:-1]))
    words, kinds, counts = first[start], np.diff(np.append(start, len(first))), np.add.reduceat(n, start)
    # a word's followers are stored after those of the words before it: pointer + upper half
    room = second[np.append(start[1:], len(first)) - 1] + U(1)
    pointers = np.cumsum(room) - room
    owner = np.repeat(np.arange(len(words)), kinds)
    arrays = {
        "origin": words[:1],
        "counts": counts.astype(np.uint32 if counts.max() < 1 << 32 else np.uint64),
        "spare": np.ceil(255 * discount * kinds / counts).astype(np.uint8),
        "chances": np.clip(np.rint(-np.log10((n - discount) / counts[owner]) * STEPS), 0, 255).astype(np.uint8),
    }
    for name, values in (("words", words - words[0]), ("pointers", pointers), ("followers", pointers[owner] + second)):
        arrays |= {f"{name}.{k}": v for k, v in encode(values).items()}
    own = words != START
    return write_arrays(folder, arrays), int(own.sum()), int(counts[own].sum())


@lru_cache(maxsize=1)
def open_levels(folder: str, names: tuple[str, ...]) -> list[Level | None]:
    """The files of a model, mapped once per Python worker."""
    return [Level(folder, name) if name else None for name in names]


class LanguageModel:
    """A fitted model: its files by hash range, and the totals over all training tokens."""

    def __init__(self, folder: str, names: tuple[str, ...], texts: int, kinds: int, tokens: int):
        self.folder, self.names, self.texts = folder, names, texts
        self.kinds, self.tokens = kinds + (texts > 0), tokens + texts

    def score_block(self, texts: list[bytes | None]) -> tuple[np.ndarray, ...]:
        """(tokens, known tokens, unigram score, score) of each text; scores are log10 probabilities."""
        token, sizes = token_rows(texts)
        order = np.argsort(token[:-1])  # look-ups in order touch the files in order
        words, following = token[order], token[order + 1] >> U(32)
        count, spare, chance = np.zeros(len(token), np.int64), np.ones(len(token)), np.zeros(len(token))
        bits = len(self.names).bit_length() - 1
        cuts = np.searchsorted(words, np.arange(1, len(self.names), dtype=U) << U(64 - bits)) if bits else []
        cuts = [0, *cuts, len(words)]
        for level, low, high in zip(open_levels(self.folder, self.names), cuts, cuts[1:]):
            if level and low < high:
                at = order[low:high]
                count[at], spare[at + 1], chance[at + 1] = level.look_up(words[low:high], following[low:high])
        count[token == END] = self.texts
        base = (count + 0.5) / (self.tokens + 0.5 * (self.kinds + 1))
        scored = token != START
        owner = np.repeat(np.arange(len(texts)), sizes)[scored]
        add = lambda values: np.bincount(owner, values[scored], len(texts))
        return sizes - 1, add(count > 0).astype(np.int64), add(np.log10(base)), add(np.log10(chance + spare * base))

    def score(self, docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
        """``keep`` with ``n_tokens``, ``n_known``, ``base_score`` and ``score``; a null text is the end token alone."""

        def compute(batches: Iterator[list]) -> Iterator[list]:
            for texts in batches:
                parts = [self.score_block(part) for part in text_blocks(texts, 1 << 23)]
                yield [np.concatenate(x) for x in zip(*parts)] if parts else [[]] * 4

        return map_texts(docs, text, "n_tokens long, n_known long, base_score double, score double", compute, keep)


def fit_language_model(docs: DataFrame, text: str = "text", texts_per_file: int = 4096) -> LanguageModel:
    """Count all word pairs of ``docs`` and write the model to the shared work folder."""
    texts = docs.count()
    bits = max(0, (texts // texts_per_file).bit_length())
    folder = new_run_folder(docs.sparkSession, "language-model")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def run() -> pa.RecordBatch:
            first, second, n = count_run(*(np.concatenate([np.zeros(0, U), *x]) for x in zip(*waiting)))
            waiting.clear()
            part = (first >> U(64 - bits)).astype(np.int64) if bits else np.zeros(len(first), np.int64)
            cuts = [*np.flatnonzero(np.diff(part, prepend=-1)), len(part)]
            rows = [(int(part[a]), first[a:b].tobytes(), second[a:b].astype("<u4").tobytes(), n[a:b].astype("<u4").tobytes()) for a, b in zip(cuts, cuts[1:])]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.binary(), pa.binary(), pa.binary()))], names=["part", "first", "second", "n"])

        for batch in batches:
            for block in text_blocks(text_bytes(batch, text)):
                token, _ = token_rows(block)
                pairs = token[:-1] != END
                waiting.append((token[:-1][pairs], token[1:][pairs] >> U(32)))
                if sum(len(x) for x, _ in waiting) >= BUFFER:
                    yield run()
        if waiting:
            yield run()

    def build(runs: pa.Table) -> pa.Table:
        columns = [np.frombuffer(b"".join(runs[c].to_pylist()), t) for c, t in (("first", "<u8"), ("second", "<u4"), ("n", "<u4"))]
        name, kinds, tokens = build_level(folder, *count_run(columns[0], columns[1].astype(U), columns[2].astype(np.int64)))
        return pa.table({"part": [runs["part"][0].as_py()], "name": [name], "kinds": [kinds], "tokens": [tokens]})

    runs = docs.select(text).mapInArrow(count, "part long, first binary, second binary, n binary")
    files = runs.groupBy("part").applyInArrow(build, "part long, name string, kinds long, tokens long").collect()  # one row per file
    names = {r["part"]: r["name"] for r in files}
    return LanguageModel(folder, tuple(names.get(i, "") for i in range(1 << bits)), texts, sum(r["kinds"] for r in files), sum(r["tokens"] for r in files))

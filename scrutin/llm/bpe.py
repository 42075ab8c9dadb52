"""Token counts of a byte-level BPE vocabulary, merged in NumPy arrays over many pre-tokens at once."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame

from scrutin.llm.common import map_texts, text_blocks

# the pre-token pattern of byte-level BPE vocabularies
PATTERN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# code points of Unicode's white space
SPACE = "".join(map(chr, [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
# white space with the word after it: no pre-token crosses such a piece's end
PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
KNOWN = 1_000_000  # pieces whose counts a worker remembers


def byte_symbols() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: printable Latin-1 as it is, others from 256 on."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class TokenCounter:
    """Counts tokens as the ``tokenizers`` library does for a byte-level BPE file given as JSON text."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab = spec["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.first = np.array([vocab[c] for c in byte_symbols()], np.int64)
        pairs = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks = np.append(pairs[order], -1), np.append(order, len(order))
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = re.compile("|".join(re.escape(t) for t in sorted(special, key=len, reverse=True))) if special else None
        self.known: dict[str, int] = {}

    def symbols_left(self, tokens: list[bytes]) -> np.ndarray:
        """The number of symbols left of each byte string when no pair of it can be merged any more.

        All strings are merged in step: each round joins, in every string, all places of its
        lowest-ranked pair. Later merges only build on earlier ones, so this equals merging one by one.
        """
        lengths = np.array([len(t) for t in tokens], np.int64)
        left = lengths.copy()
        symbol = self.first[np.frombuffer(b"".join(tokens), np.uint8)]
        owner = np.repeat(np.arange(len(tokens)), lengths)
        none = len(self.merged)
        while len(symbol) > 1:
            pair = symbol[:-1] << 32 | symbol[1:]
            at = np.searchsorted(self.pairs[:-1], pair)
            rank = np.where((self.pairs[at] == pair) & (owner[:-1] == owner[1:]), self.ranks[at], none)
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.minimum.reduceat(np.append(rank, none), starts)
            active = lowest < none
            if not active.any():
                break
            lowest = np.repeat(lowest, np.diff(np.append(starts, len(owner))))
            hit = np.flatnonzero((rank == lowest[:-1]) & (rank < none))
            # of touching places, as in a run of one letter, every second one is free
            run = np.flatnonzero(np.diff(hit, prepend=-2) != 1)
            hit = hit[(np.arange(len(hit)) - np.repeat(run, np.diff(np.append(run, len(hit))))) % 2 == 0]
            symbol[hit] = self.merged[rank[hit]]
            keep = lowest < none  # finished strings leave the arrays
            keep[hit + 1] = False
            left -= np.bincount(owner[hit], minlength=len(left))
            symbol, owner = symbol[keep], owner[keep]
        return left

    def learn(self, pieces: list[str]) -> None:
        """Count the tokens of new pieces and remember them."""
        split = [PATTERN.findall(p) for p in pieces]
        tokens = {t: i for i, t in enumerate(dict.fromkeys(t for s in split for t in s))}
        counts = self.symbols_left([t.encode() for t in tokens]).tolist()
        for piece, parts in zip(pieces, split):
            self.known[piece] = sum(counts[tokens[t]] for t in parts)

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; the vocabulary's special strings count as one token each."""
        if len(self.known) > KNOWN:
            self.known.clear()
        known, split, special = self.known, [], []
        for text in texts:
            special.append(len(self.special.findall(text)) if self.special else 0)
            parts = self.special.split(text) if special[-1] else [text]
            split.append([piece for part in parts for piece in PIECE.findall(part)])
        self.learn(list({piece for pieces in split for piece in pieces}.difference(known)))
        return [n + sum(map(known.__getitem__, pieces)) for n, pieces in zip(special, split)]


@lru_cache(maxsize=1)
def worker_counter(tokenizer_json: str) -> TokenCounter:
    """One counter per Python worker, so that its known pieces serve all tasks of that worker."""
    return TokenCounter(tokenizer_json)


def count_tokens(docs: DataFrame, tokenizer_json: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the text replaced by ``n_bytes`` (of its UTF-8) and ``n_tokens``; a null text counts as empty."""

    def compute(batches: Iterator[list]) -> Iterator[list]:
        counter = worker_counter(tokenizer_json)
        for texts in batches:
            counts: list[int] = []
            for part in text_blocks(texts):
                counts += counter.count([(t or b"").decode("utf-8", "replace") for t in part])
            yield [[len(t or b"") for t in texts], counts]

    return map_texts(docs, text, "n_bytes long, n_tokens long", compute, keep)

"""Plain statistics of a text's words, characters and repetitions."""

from __future__ import annotations

import numpy as np

from scrutin.llm.words import CASED, windows, word_hashes

WHITE = b" \t\n\x0b\x0c\r"
CONTINUED = bytes(range(0x80, 0xC0))  # bytes of a character after its first
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SHARES = ("chars_per_word", "symbols", "capitals", "digits", "marks", "different_words", "same_neighbours", "repeated_lines", "repeated_words", "log_words")
UPPER, DIGITS, MARKS, SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:!?\"'()", b"#*$%&|<>"


def repeated_words(hashes: np.ndarray, size: int = 8) -> int:
    """Words inside runs of ``size`` words that occur at least twice in the text."""
    keys = windows(hashes, size)
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    if not same.any():
        return 0
    twice = np.union1d(order[1:][same], order[:-1][same])
    change = np.zeros(len(hashes) + 1, np.int64)
    change[twice] += 1
    change[twice + size] -= 1
    return int((np.cumsum(change) > 0).sum())


def text_counts(text: bytes, hashes: np.ndarray | None = None) -> tuple[int, ...]:
    """The values named in COUNTS: words, code points in words, symbol characters, lines equal to an
    earlier line (lines without a word aside), and words in repeated runs of eight. Words are equal if
    their ``hashes`` are, by default only in the same case."""
    hashes = word_hashes(text, CASED)[0] if hashes is None else hashes
    lines = [line for line in text.split(b"\n") if line.strip(WHITE)]
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    return len(hashes), len(text.translate(None, WHITE + CONTINUED)), symbols, len(lines) - len(set(lines)), repeated_words(hashes)


def text_shares(text: bytes) -> tuple[float, ...]:
    """The values named in SHARES; all are 0 for a text without words."""
    hashes = word_hashes(text)[0]
    words, chars, symbols, lines, repeated = text_counts(text, hashes)
    if not words:
        return (0.0,) * len(SHARES)
    part = lambda kind: (len(text) - len(text.translate(None, kind))) / chars
    different, neighbours = len(np.unique(hashes)) / words, float((hashes[1:] == hashes[:-1]).sum()) / words
    return chars / words, symbols / chars, part(UPPER), part(DIGITS), part(MARKS), different, neighbours, lines / words, repeated / words, float(np.log(words))

"""Personal data in texts: an Aho-Corasick scan finds anchors, and local parsers expand and validate them."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrutin.llm.common import map_texts

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "secret", "url")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# each parser starts at its anchor; only ASCII digits and letters count
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"[ :#]*([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")
SECRET = re.compile(r"""["']?[ \t]*[:=][ \t]*["']?([A-Za-z0-9_+/.=-]{8,})""")
LOGIN = re.compile(r"://[^\s/@:]+:[^\s/@]+@[^\s/\"'<>]+")
CUES = {"iban": ["iban", "IBAN", "Iban"], "secret": [c(w) for w in ("token", "password", "passwd", "secret", "api_key", "apikey") for c in (str.lower, str.upper, str.capitalize)]}


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_valid(value: str) -> bool:
    value = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1


@lru_cache(maxsize=1)
def anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    words = {"@": ("email", 1), "+": ("phone", 1), "://": ("url", 3)} | {str(d): ("digit", 1) for d in range(10)}
    words |= {cue: (kind, len(cue)) for kind, cues in CUES.items() for cue in cues}
    for word, value in words.items():
        found.add_word(word, value)
    found.make_automaton()
    return found


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the personal data in a text, by kind and then place; ends are exclusive.

    Per kind, matches are the leftmost ones and never overlap; a match that fails its
    check is skipped whole. Kinds may overlap each other.
    """
    spans: list[tuple[str, int, int]] = []
    free = dict.fromkeys(KINDS, 0)  # where each kind's next match may start

    def take(kind: str, start: int, end: int, valid: bool) -> None:
        free[kind] = end
        if valid:
            spans.append((kind, start, end))

    for last, (anchor, size) in anchors().iter(text):
        at = last - size + 1
        if anchor == "digit":
            if at >= free["ip"]:
                if m := IP.match(text, at):
                    take("ip", at, m.end(), all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")))
                else:  # later digits of this run fail alike
                    free["ip"] = at + 1
                    while text[free["ip"] : free["ip"] + 1] in tuple("0123456789"):
                        free["ip"] += 1
            if at >= free["card"] and (m := CARD.match(text, at)):
                digits = re.sub("[ -]", "", m[0])
                take("card", at, m.end(), 13 <= len(digits) <= 19 and luhn(digits))
        elif anchor == "email":
            start = at
            while start > free["email"] and text[start - 1] in LOCAL:
                start -= 1
            if start < at and (m := DOMAIN.match(text, at)):
                take("email", start, m.end(), True)
        elif anchor == "phone":
            if at >= free["phone"] and (m := PHONE.match(text, at)):
                take("phone", at, m.end(), 9 <= sum(c in "0123456789" for c in m[0]) <= 15)
        elif anchor == "url":
            if m := LOGIN.match(text, at):
                start = at
                while start > free["url"] and text[start - 1].isalnum():
                    start -= 1
                take("url", start, m.end(), start < at)
        elif last + 1 >= free[anchor] and (m := (IBAN if anchor == "iban" else SECRET).match(text, last + 1)):
            take(anchor, *m.span(1), anchor == "secret" or iban_valid(m[1]))
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def find_personal_data(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the text replaced by ``spans`` (kind, start, end in code points); null texts have none."""

    def compute(batches: Iterator[list]) -> Iterator[list]:
        for texts in batches:
            yield [[[dict(zip(("kind", "start", "end"), s)) for s in find_spans((t or b"").decode("utf-8", "replace"))] for t in texts]]

    return map_texts(docs, text, "spans array<struct<kind:string,start:int,end:int>>", compute, keep)


def redact_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with all personal data in the text replaced by markers; null texts stay null."""

    def clean(value: bytes | None) -> bytes | None:
        if value is None:
            return None
        decoded = value.decode("utf-8", "replace")
        spans = find_spans(decoded)
        return redact(decoded, spans).encode() if spans else value

    def compute(batches: Iterator[list]) -> Iterator[list]:
        for texts in batches:
            yield [[clean(t) for t in texts]]

    masked = map_texts(docs, text, "_clean binary", compute, [c for c in docs.columns if c != text])
    return masked.withColumn(text, F.col("_clean").cast("string")).select(docs.columns)

"""The queries on a small folder of tables with nulls, repeated rows and repeated keys, against plain Python."""

import hashlib

import pytest

from scrutin.llm import queries
from tests.llm import test_decontaminate, test_minhash, test_quality, test_simhash


@pytest.fixture(scope="module")
def documents(spark, odd):
    return [tuple(r) for r in queries.table(spark, odd, "documents").select("doc_id", "text").collect()]


def same_rows(df, want):
    assert sorted(map(tuple, df.collect()), key=str) == sorted(want, key=str)


def test_simhash_near_duplicates(spark, odd, documents):
    prints = {text: test_simhash.plain_simhash(text) for _, text in documents}
    classes, least = test_simhash.plain_classes(set(prints.values())), {}
    for key, text in documents:
        own = classes[prints[text]]
        least[own] = min((k for k in (key, least.get(own)) if k is not None), default=None)
    want = [(key, f"{prints[text]:016x}", least[classes[prints[text]]]) for key, text in documents]
    same_rows(queries.simhash_near_duplicates(spark, odd), want)


def test_benchmark_contamination(spark, odd, documents):
    items = [(r.item_id, test_decontaminate.words(r.text)) for r in queries.table(spark, odd, "benchmark").collect()]
    windows = {}  # the first word of each window leads to it, which saves comparing all windows with all places
    for name, item in items:
        for i in range(max(1, len(item) - 9) if item else 0):
            windows.setdefault(item[i], set()).add((tuple(item[i : i + 10]), name))
    want = []
    for key, text in documents:
        doc, hit, found = test_decontaminate.words(text), set(), set()
        for at, word in enumerate(doc):
            for part, name in windows.get(word, ()):
                if tuple(doc[at : at + len(part)]) == part:
                    hit |= set(range(at, at + len(part)))
                    found |= {str(name)} - {"None"}
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        want.append((key, len(doc), len(hit), len(found), digest, bool(hit)))
    same_rows(queries.benchmark_contamination(spark, odd), want)


def test_quality_rules(spark, odd, documents):
    got = queries.quality_rules(spark, odd)
    want = []
    for key, text in documents:
        counts = test_quality.plain_counts(text or "")
        want.append((key, *counts, counts[0] < 20 or 100 * counts[-1] > 30 * counts[0]))
    same_rows(got.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"), want)
    assert got.where("base_failed and kept").count() == 0


def test_minhash_near_duplicates(spark, odd, documents):
    want = [(*row, None if None in (row[0], row[2]) else row[0] == row[2]) for row in test_minhash.plain_classes(documents, 2)]
    same_rows(queries.minhash_near_duplicates(spark, odd), want)

import random
import re

import numpy as np

from scrutin.llm.minhash import may_be_similar, near_duplicates, parity_sketch


def plain_set(text, shingle):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))) if words else frozenset()


def plain_classes(rows, shingle, percent=80):
    """(number of shingles, smallest linked key) of each row, by comparing all pairs of sets."""
    sets = {plain_set(t, shingle) for _, t in rows}
    root = {s: s for s in sets}

    def find(s):
        while root[s] is not s:
            s = root[s]
        return s

    for a in sets:
        for b in sets:
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root[find(a)] = find(b)
    least = {}
    for i, t in rows:
        own = find(plain_set(t, shingle))
        least[own] = min((x for x in (i, least.get(own)) if x is not None), default=None)
    return [(i, len(s), least[find(s)] if s else i) for i, t in rows for s in [plain_set(t, shingle)]]


def test_classes_match_all_pairs(spark):
    rng = random.Random(7)
    vocabulary = ["Alpha", "beta", "gamma", "délta"] + [f"w{i}" for i in range(60)]
    texts = [rng.choices(vocabulary, k=rng.randint(3, 120)) for _ in range(25)]
    rows = []
    for words in texts:  # families of copies with ever more words replaced, so that similarities lie around the limit
        for _ in range(12):
            rows.append(" ".join(words))
            words = [w if rng.random() > 0.04 else rng.choice(vocabulary) for w in words]
    rows = list(enumerate(rows + [None, "", " \n", "one", "ONE", "one two", "Two one", "a " * 60_000]))
    rows += [(None, "one"), (None, "nobody else"), (3, rows[3][1]), (3, rows[3][1])]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, component string").repartition(5)
    for shingle in (2, 5):
        got = sorted(near_duplicates(docs, shingle=shingle).collect(), key=str)
        assert got == sorted((row for row in plain_classes(rows, shingle)), key=lambda r: f"Row(doc_id={r[0]}, n_shingles={r[1]}, component={r[2]})")


def test_sketches_rule_out_only_pairs_under_the_limit(spark):
    rng = np.random.default_rng(3)
    rows = []
    for size in (1, 2, 30, 400, 5000):
        for share in (0.0, 0.02, 0.1, 0.12, 0.2, 0.5):
            a = np.unique(rng.integers(0, 2**64, size, np.uint64))
            b = np.unique(np.append(a[int(size * share) :], rng.integers(0, 2**64, int(size * share), np.uint64)))
            both = len(np.intersect1d(a, b))
            rows.append((100 * both >= 80 * (len(a) + len(b) - both), both / len(a), *[(len(s), parity_sketch(s).tolist()) for s in (a, b)]))
    sketch = "struct<size:bigint,parities:array<bigint>>"
    got = spark.createDataFrame(rows, f"similar boolean, share double, a {sketch}, b {sketch}").withColumn("may", may_be_similar("a", "b", 80))
    assert got.where("similar and not may").count() == 0
    assert got.where("share <= 0.8 and a.size in (30, 400) and may").count() == 0


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0

import random
import re

import xxhash

from scrutin.llm.simhash import close_pairs, drop_near_duplicates, near_duplicates, simhash


def plain_simhash(text):
    """Bit by bit, straight from the definition."""
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_classes(prints):
    """Class label per value by comparing all pairs."""
    root = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in root:
            for b in root:
                if (a ^ b).bit_count() <= 2 and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_pairs_match_all_pairs_comparison(spark):
    rng = random.Random(5)
    values = {0, 2**64 - 1, 1, 2**63}
    for _ in range(40):
        base = rng.getrandbits(64)
        values.add(base)
        for _ in range(5):
            values.add(base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))))
    signed = [(v - 2**64 if v >= 2**63 else v,) for v in values]
    for bits in (0, 1, 2, 3):
        got = {(a % 2**64, b % 2**64) for a, b in close_pairs(spark.createDataFrame(signed, "fingerprint long"), bits).collect()}
        want = {frozenset((a, b)) for a in values for b in values if a != b and (a ^ b).bit_count() <= bits}
        assert {frozenset(p) for p in got} == want and len(got) == len(want)


def test_classes_match_brute_force_on_odd_rows(spark):
    rng = random.Random(3)
    words = ["alpha", "Beta", "gamma", "délta", "eps\x00", "zeta", "eta", "theta"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(60)]
    texts += [t + " tail" for t in texts] + [texts[0]] * 30 + [None, "", " \n\t", "one", "ONE", "one two", "a " * 200_000, "a\xa0b c É"]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "one", "x"), (3, texts[3], "x"), (3, texts[3], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = near_duplicates(docs).collect()
    assert len(got) == len(rows)
    prints = {}
    for i, t, _ in rows:
        prints.setdefault(plain_simhash(t), []).append(i)
    root = plain_classes(list(prints))
    for row in got:
        value = row.fingerprint % 2**64
        assert row.doc_id in prints[value]
        assert row.component == min(i for p, ids in prints.items() if root[p] == root[value] for i in ids if i is not None)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_text_is_hashed_in_blocks():
    text = " ".join(str(i % 977) for i in range(70_000))
    assert simhash(text.encode()) == plain_simhash(text)


def test_kept_rows_keep_all_columns(spark):
    rows = [(1, "one two three four", 10, "a"), (2, "one two three four", 20, "b"), (3, "quite another text here", 30, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row long, _key string")
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect())) == [rows[0], rows[2]]


def test_indexed_fingerprints_are_never_broadcast(spark):
    """Each fingerprint has over a hundred keys, so even a small table of them is large once indexed."""
    plan = close_pairs(spark.range(100).selectExpr("xxhash64(id) as fingerprint"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan

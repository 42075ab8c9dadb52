import random
import re

from scrutin.llm.decontaminate import find_passages

ALPHABET = "one two three four five six seven eight nine ten été 42".split()


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain(text, items, size):
    """Compare every window of every item with every place of the text."""
    doc, hit, found = words(text), set(), set()
    for name, item in items:
        item = words(item)
        for i in range(max(1, len(item) - size + 1) if item else 0):
            part = item[i : i + size]
            for at in range(len(doc) - len(part) + 1):
                if doc[at : at + len(part)] == part:
                    hit |= set(range(at, at + len(part)))
                    found |= {str(name)} - {"None"}
    return len(doc), len(hit), sorted(found)


def test_matches_comparison_of_all_windows(spark):
    rng = random.Random(2)
    text = lambda low, high: rng.choice([" ", ", "]).join(rng.choices(ALPHABET, k=rng.randint(low, high)))
    items = [(i, text(4, 20)) for i in range(12)] + [(3, "five six"), (20, "Ten"), (21, None), (22, "?!"), (None, "six six six six"), (9, text(6, 9))]
    items.append(items[0])
    docs = [(i, text(0, 60)) for i in range(80)]
    docs += [(100 + i, f"{text(0, 9)} {t.upper()}; {text(0, 9)} {t}") for i, (_, t) in enumerate(items) if t]
    docs += [(200, None), (201, ""), (5, docs[5][1]), (5, docs[5][1]), (None, items[1][1]), (202, "x " * 30_000 + items[2][1])]
    frame = spark.createDataFrame([(*d, 7) for d in docs], "doc_id long, text string, n_hit int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = find_passages(frame, bench, ["doc_id"], size=5).collect()
    want = [(d, *plain(t, items, 5)) for d, t in docs]
    key = lambda r: str(r)
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got), key=key) == sorted(want, key=key)


def test_other_white_space_is_part_of_words(spark):
    items = [(1, "one two\u00a0three four five six"), (2, "ten nine eight seven six")]
    docs = [(1, "so: one two\u00a0three four five six"), (2, "a\u00a0b c\u2028d\u3000e ten nine eight seven six\u0085x six"), (3, "a\u00a0b ten nine eight seven six"), (4, "one two three four five six")]
    got = find_passages(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), ["doc_id"], size=5)
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got.collect()}
    assert found == {d: plain(t, items, 5) for d, t in docs}
    assert [found[d][1] for d in (1, 2, 3, 4)] == [5, 0, 5, 0]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in find_passages(docs, none, ["doc_id"]).collect()] == [(1, 2, 0, [])]
    assert find_passages(docs.limit(0), none, ["doc_id"]).count() == 0

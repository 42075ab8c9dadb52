import random
from collections import Counter

import numpy as np

from scrutin.llm.common import fold
from scrutin.llm.perplexity import ByteModel, byte_runs, judge
from scrutin.llm.rule_ensemble import score_quality
from scrutin.llm.statistics import text_counts

WORDS = "the of and to in is was for that with on as are by from at have this not be which".split()


def plain_counts(text):
    words = [w for w in text.replace("\n", " ").replace("\t", " ").split(" ") if w]
    grams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(grams)
    inside = {i + j for i, g in enumerate(grams) if often[g] > 1 for j in range(8)}
    lines = [line for line in text.split("\n") if line.strip(" \t")]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside)


def test_counts_match_plain_python():
    rng = random.Random(1)
    for _ in range(300):
        text = "".join(rng.choice(["a", "b", "É", "#x", "|"]) + rng.choice([" ", " ", "\n", "\t"]) for _ in range(rng.randint(0, 80)))
        assert text_counts(text.encode()) == plain_counts(text)


def test_passages_in_other_case_are_not_repeated():
    passage = "one two three four five six seven eight"
    for text, repeated in ((f"{passage} {passage.upper()}", 0), (f"{passage}\n{passage}", 16)):
        assert text_counts(text.encode())[-1] == plain_counts(text)[-1] == repeated


def test_probabilities_of_all_next_bytes_sum_to_one():
    rng = random.Random(2)
    text = " ".join(rng.choices(WORDS, k=3000)).encode()
    keys, counts = np.unique(byte_runs(text, 3), return_counts=True)
    model = ByteModel(keys, counts, 3)
    for context in (b"th", b"zq", b"t "):
        start = int.from_bytes(context, "big") << 8
        assert abs(np.exp2(model.log2(np.arange(start, start + 256, dtype=np.uint64)).astype(float)).sum() - 1) < 1e-3


def prose(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


def test_rules_reject_noise_and_keep_prose(spark):
    rng = random.Random(3)
    rows = [(i, prose(rng, rng.randint(60, 200)), "en") for i in range(200)]
    noise = "".join(chr(rng.randint(33, 126)) + " " * (i % 5 == 0) for i in range(600))
    rows += [(900, noise, "en"), (901, prose(rng, 10) + " " + "one two three four five six seven eight " * 20, "en"), (902, None, "en"), (903, "", None), (904, "short", None)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, lang string, n_words int")
    got = {r.doc_id: r for r in judge(docs, ["doc_id"]).collect()}
    assert len(got) == len(rows)
    assert all(got[i].kept for i in range(200))
    assert not any(got[i].kept for i in range(900, 905)) and not got[900].base_failed and got[901].base_failed
    assert judge(docs.limit(0), ["doc_id"]).count() == 0


def test_rule_ensemble_learns_held_out_rows(spark):
    rng = random.Random(4)
    rows = [(i, prose(rng, 80) if i % 2 else "!!! ".join(w.upper() for w in rng.choices(WORDS, k=80)), i % 2) for i in range(300)]
    docs = spark.createDataFrame([(i, t, 1.0) for i, t, _ in rows] + [(1000, None, 1.0), (None, "", 1.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(None, 1), (5000, 0)], "doc_id long, quality int")
    got = score_quality(docs, labels, "quality", fold("doc_id", 3) == 1).collect()
    assert len(got) == 302 and all(0 <= r.score <= 1 for r in got)
    held = [r for r in got if r.held_out and r.doc_id is not None and r.doc_id < 300]
    assert len(held) > 50 and sum(r.predicted == r.doc_id % 2 for r in held) / len(held) > 0.95
    assert {r.score for r in score_quality(docs, labels.limit(0), "quality", fold("doc_id", 3) == 1).collect()} == {0.5}

import math
import random
from collections import Counter

import numpy as np

from scrutin.llm.elias_fano import EliasFano, encode
from scrutin.llm.language_model import fit_language_model


def test_coded_integers_are_found_again():
    rng = np.random.default_rng(3)
    for top in (1, 5, 300, 2**20, 2**63):
        values = np.unique(rng.integers(0, top, 500, dtype=np.uint64))
        coded = EliasFano(encode(values))
        assert (coded.get(np.arange(len(values))) == values).all()
        asked = np.concatenate([values, values + np.uint64(1), rng.integers(0, 2**64 - 1, 500, dtype=np.uint64)])
        at, found = coded.find(asked)
        assert (found == np.isin(asked, values)).all() and (values[at[found]] == asked[found]).all()


def test_scores_match_plain_counts(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(40)]
    text = lambda: " ".join(words[min(int(rng.expovariate(0.15)), 39)] for _ in range(rng.randint(0, 40)))
    train = [(i, text(), 1) for i in range(300)] + [(900, None, 1), (901, "", 1), (5, "w1 W2", 1), (5, "w1 W2", 1)]
    ask = [(1, "w1 w2 w3 unseen w1", 1), (2, None, 1), (None, "w1 W2", 1), (3, "w0 " * 50_000, 1)]
    schema = "doc_id long, text string, score int"
    for per_file in (4096, 20):
        model = fit_language_model(spark.createDataFrame(train, schema), texts_per_file=per_file)
        got = {r.doc_id: r for r in model.score(spark.createDataFrame(ask, schema), keep=["doc_id"]).collect()}
        tokens = [(t or "").lower().split() + ["END"] for _, t, _ in train]
        single, total = Counter(w for t in tokens for w in t), sum(map(len, tokens))
        pairs = Counter(p for t in tokens for p in zip(["START", *t], t))
        before = single | Counter(START=len(train))
        assert model.tokens == total and model.kinds == len(single)
        for key, value, _ in ask:
            own = (value or "").lower().split() + ["END"]
            base = [(single[w] + 0.5) / (total + 0.5 * (len(single) + 1)) for w in own]
            row = got[key]
            assert (row.n_tokens, row.n_known) == (len(own), sum(single[w] > 0 for w in own))
            assert math.isclose(row.base_score, sum(map(math.log10, base)), rel_tol=1e-9)
            kinds = Counter(a for a, _ in pairs)
            plain = sum(math.log10(max(pairs[a, w] - 0.5, 0) / max(before[a], 1) + (0.5 * kinds[a] / before[a] if before[a] else 1) * b) for a, w, b in zip(["START", *own], own, base))
            assert abs(row.score - plain) < 0.15 * len(own)


def test_empty_training_and_scoring(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    model = fit_language_model(none)
    assert model.score(none).count() == 0
    row = model.score(spark.createDataFrame([(1, "a b")], "doc_id long, text string")).first()
    assert (row.n_tokens, row.n_known) == (3, 0)

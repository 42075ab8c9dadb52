import hashlib
import math
import random

import numpy as np

from scrutin.llm.codebooks import encode, fit_codebooks


def plain_codebooks(rows, parts, entries, rounds):
    """The definition, one vector at a time, in Python integers."""
    kept = sorted((i, v) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    cut = lambda v: [[math.floor(4096 * x) for x in v[p * len(v) // parts : (p + 1) * len(v) // parts]] for p in range(parts)]
    points = [cut(v) for _, v in kept]
    books = [[p[part] for p in points[:entries]] for part in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda part, x: min(range(len(books[part])), key=lambda e: (far(x, books[part][e]), e))
    for _ in range(rounds):
        for part in range(parts):
            groups = {}
            for p in points:
                groups.setdefault(nearest(part, p[part]), []).append(p[part])
            for e, own in groups.items():
                books[part][e] = [sum(x) // len(own) for x in zip(*own)]
    codes = {i: [nearest(part, p[part]) for part in range(parts)] for (i, _), p in zip(kept, points)}
    errors = {i: sum(far(p[part], books[part][codes[i][part]]) for part in range(parts)) for (i, _), p in zip(kept, points)}
    return books, codes, errors


def test_rounds_match_plain_integers(spark):
    rng = random.Random(4)
    centres = [[rng.uniform(-1, 1) for _ in range(8)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, 0.05) for x in rng.choice(centres)]) for i in range(300)]
    rows += [(i, rows[i % 7][1]) for i in range(300, 420)]  # repeated vectors, also among the first entries
    rows += [(-3, None), (-2, [None] + [0.0] * 7), (-1, [float("nan")] * 8), (500, [float("inf")] * 8), (501, [0.25] * 8), (-9, [0.25] * 8)]
    rng.shuffle(rows)
    frame = spark.createDataFrame([(i, v, "clash") for i, v in rows], "vec_id long, embedding array<double>, code string").repartition(3)
    found = fit_codebooks(frame, parts=4, entries=6, rounds=3)
    books, codes, errors = plain_codebooks(rows, 4, 6, 3)
    assert found.books.tolist() == books
    assert found.digest() == hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    got = {r.vec_id: (list(r.code), r.error) for r in found.encode(frame, "embedding", ["vec_id"]).collect()}
    assert got == {i: (codes[i], errors[i]) for i in codes}


def test_equal_distances_go_to_the_lower_entry():
    points = np.arange(-20, 21).reshape(1, -1, 1)
    books = np.array([[[10], [-10], [10], [0]]])
    codes, errors = encode(points, books)
    want = [min(range(4), key=lambda e: ((x - books[0, e, 0]) ** 2, e)) for x in range(-20, 21)]
    assert codes[:, 0].tolist() == want and errors[0] == 100


def test_empty_table_and_few_rows(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    found = fit_codebooks(empty)
    assert found.books.size == 0 and found.encode(empty, "embedding", ["vec_id"]).count() == 0
    few = spark.createDataFrame([(2, [0.5] * 8), (1, [0.25] * 8)], "vec_id long, embedding array<float>")
    assert fit_codebooks(few).books.tolist() == [[[1024], [2048]]] * 8

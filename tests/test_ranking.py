"""Bucketed positions against a brute-force numbering."""

import random

from pyspark.sql import functions as F

from scrutin.operators.ranking import average_rank, cumulative_position, dense_ids


def test_dense_ids_over_many_buckets(spark):
    rng = random.Random(7)
    keys = sorted({"".join(rng.choice("abcdeé|") for _ in range(rng.randint(0, 6))) for _ in range(400)})
    df = spark.createDataFrame([(k,) for k in reversed(keys)], "k string").repartition(5)
    got = dense_ids(df, ["k"], "id", start=10, rows_per_bucket=9).collect()
    expected = {k: 11 + i for i, k in enumerate(sorted(keys, key=lambda s: s.encode()))}
    assert {r.k: r.id for r in got} == expected


def test_dense_ids_of_text_keys_over_thousands_of_buckets(spark):
    keys = spark.range(20_000).select(F.concat(F.lit("é"), F.col("id").cast("string")).alias("k"))
    got = dense_ids(keys, ["k"], "id", rows_per_bucket=4)
    assert {r.k: r.id for r in got.collect()} == {k: i + 1 for i, k in enumerate(sorted(f"é{n}" for n in range(20_000)))}


def test_positions_within_groups_match_brute_force(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["big", "big", "big", "x", "y"]), i, rng.randint(1, 4)) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, o int, w int")
    got = cumulative_position(df, ["o"], partition=["g"], weight="w", rows_per_bucket=23).collect()
    running, expected = {}, {}
    for g, o, w in sorted(rows, key=lambda r: (r[0], r[1])):
        expected[(g, o)] = running.get(g, 0)
        running[g] = running.get(g, 0) + w
    assert {(r.g, r.o): r._before for r in got} == expected


def test_average_rank_of_ties(spark):
    values = spark.createDataFrame([("x", 1.0), ("x", 1.0), ("x", 2.0), ("x", 3.0), ("x", 5.0)], "c string, v double")
    counts = values.groupBy("c", "v").agg(F.count(F.lit(1)).alias("n"))
    got = {r.v: r.rank for r in average_rank(counts, ["c"], "v", "n").collect()}
    assert got == {1.0: 1.5, 2.0: 3.0, 3.0: 4.0, 5.0: 5.0}

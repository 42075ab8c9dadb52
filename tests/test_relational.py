"""Generic relational operators on small frames."""

from pyspark.sql import functions as F

from scrutin.operators.merge import insert_missing, upsert
from scrutin.operators.relational import (
    crosstab_percent,
    filter_segment,
    filter_whitelist,
    group_means,
    lag_join,
    list_distinct,
    merge_votes,
    one_row_per_key,
    pivot_max,
    select_available,
    top_distinct,
    value_counts,
)
from scrutin.sources.readers import read_table, scan_parquet_columns


def test_insert_missing_and_upsert(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    batch = spark.createDataFrame([(2, None), (3, "c")], "k int, v string")
    assert sorted(map(tuple, insert_missing(target, batch, ["k"]).collect())) == [(1, "a"), (2, "b"), (3, "c")]
    assert sorted(map(tuple, upsert(target, batch, ["k"]).collect()), key=str) == sorted([(1, "a"), (2, None), (3, "c")], key=str)


def test_one_row_per_key_takes_smallest_tuple_null_first(spark):
    df = spark.createDataFrame([("s", "b", "x"), ("s", None, "z"), ("s", "a", "y"), ("t", "q", None)], "k string, a string, b string")
    got = {r.k: (r.a, r.b) for r in one_row_per_key(df, "k", ["a", "b"]).collect()}
    assert got == {"s": (None, "z"), "t": ("q", None)}


def test_merge_votes_sums_nulls_as_zero(spark):
    df = spark.createDataFrame([("k", None, 3), ("k", 5, 1), ("m", None, None)], "k string, voix int, pos int")
    got = {r.k: (r.voix, r.pos) for r in merge_votes(df, ["k"], ["voix"], ["pos"]).collect()}
    assert got == {"k": (5, 3), "m": (0, None)}


def test_pivot_and_lag(spark):
    facts = spark.createDataFrame([("c", 2021, "A", 1.0), ("c", 2021, "B", 2.0), ("c", 2022, "Z", 9.0)], "code string, annee int, kind string, x double")
    wide = pivot_max(facts, ["code", "annee"], "kind", {"A": "a", "B": "b"}, {"x": "x_{}"})
    assert {(r.annee, r.x_a, r.x_b) for r in wide.collect()} == {(2021, 1.0, 2.0), (2022, None, None)}
    rows = spark.createDataFrame([("c", 2022), ("c", 2024)], "code string, annee int")
    lagged = {r.annee: r.x_a for r in lag_join(rows, wide, "code").collect()}
    assert lagged == {2022: 1.0, 2024: None}


def test_filters_and_selection(spark):
    df = spark.createDataFrame([("a", "X", 1), ("b", "Y", 2), ("c", "X", 3)], "k string, g string, n int")
    assert filter_whitelist(df, "k", []).count() == 3
    assert filter_whitelist(df, "k", ["a"]).count() == 1
    assert filter_segment(df, {"g": "X", "k": ["a", "b"]}).count() == 1
    assert select_available(df, ["n", "missing", "k"]).columns == ["n", "k"]


def test_counts_means_and_crosstab(spark):
    df = spark.createDataFrame([(0, "A", 1.0), (0, "A", 3.0), (0, "B", 5.0), (1, "B", 7.0), (1, None, 9.0)], "c int, lab string, x double")
    assert {(r.lab, r["count"]) for r in value_counts(df, "lab").collect()} == {("A", 2), ("B", 2), (None, 1)}
    assert {r.c: r.mean_x for r in group_means(df, "c", ["x"]).collect()} == {0: 3.0, 1: 8.0}
    shares = {(r.c, r.lab): r.share for r in crosstab_percent(df, "c", "lab").collect()}
    assert shares == {(0, "A"): 66.7, (0, "B"): 33.3, (1, "A"): 0.0, (1, "B"): 100.0}


def test_ordering_helpers(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("a",)], "v string")
    assert [(r.position, r.v) for r in list_distinct(df, "v", 5).collect()] == [(1, "a"), (2, "b")]
    assert [r.v for r in top_distinct(df, "v", 2).collect()] == [None, "b"]


def test_table_readers(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame([(1, "a")], "k int, v string").write.parquet(path)
    assert scan_parquet_columns(spark, path, ["v"]).columns == ["v"]
    assert read_table(spark, path).count() == 1
    assert read_table(spark, "SELECT 1 AS one", query=True).first().one == 1


def test_crosstab_with_many_labels_returns_every_pair(spark):
    rows = spark.range(11_000).select((F.col("id") % 2).alias("r"), F.col("id").alias("label"))
    table = crosstab_percent(rows, "r", "label", places=4)
    assert table.count() == 22_000
    assert table.where("share > 0").count() == 11_000
    assert crosstab_percent(rows.limit(0), "r", "label").count() == 0

"""Correlations, ranks and trends on small frames with known values."""

import pytest
from pyspark.sql import functions as F

from scrutin.plans.analysis import _fit, correlation_matrix, latest_years, rank_columns


def _frame(spark):
    rows = [("e", str(i), float(x), float(y), 7.0) for i, (x, y) in enumerate(zip([1, 1, 2, 3, 5], [10, 20, 20, 50, 40]))]
    return spark.createDataFrame(rows, "id_election string, id_brut_miom string, x double, y double, c double")


def test_pearson_and_constant_column(spark):
    df = _frame(spark)
    got = {(r.behaviour, r.context): (r.n, r.r) for r in correlation_matrix(df, ["y"], ["x", "c"]).collect()}
    assert got[("y", "x")][0] == 5
    assert got[("y", "x")][1] == pytest.approx(0.763763, abs=1e-6)
    assert got[("y", "c")][1] is None


def test_spearman_on_average_ranks(spark):
    df = _frame(spark)
    ranked = rank_columns(df, ["id_election", "id_brut_miom"], ["x", "y"])
    assert sorted(r.x for r in ranked.collect()) == [1.5, 1.5, 3.0, 4.0, 5.0]
    rho = correlation_matrix(ranked, ["y"], ["x"]).first().r
    assert rho == pytest.approx(0.815789, abs=1e-6)


def test_ranks_of_rare_and_frequent_values(spark):
    import pandas as pd

    rows = [(i, i % 7 if i % 3 else 1, -(i * i % 101) / 4 if i % 11 else None, 0.0 if i % 2 else -0.0) for i in range(400)]
    df = spark.createDataFrame(rows, "id int, few int, many double, zero double")
    want = pd.DataFrame(rows, columns=["id", "few", "many", "zero"]).set_index("id").rank().reset_index()
    for frequent in (5, 40, 1000):  # most values looked up by a shuffle, some, none
        got = rank_columns(df, ["id"], ["few", "many", "zero"], frequent).toPandas().sort_values("id", ignore_index=True)
        pd.testing.assert_frame_equal(got, want, check_dtype=False)


def test_linear_fit(spark):
    fit = _fit(_frame(spark), "x", "y").first()
    assert fit.slope == pytest.approx(7.5) and fit.intercept == pytest.approx(10.0)
    assert (fit.x_min, fit.x_max, fit.n) == (1.0, 5.0, 5)


def test_latest_years_null_takes_a_slot(spark):
    years = [2020, 2021, 2022, 2024]
    df = spark.createDataFrame([(y,) for y in years], "annee int")
    assert sorted(r.annee for r in latest_years(df).collect()) == [2021, 2022, 2024]
    with_null = df.unionByName(spark.createDataFrame([(None,)], "annee int"))
    assert sorted(r.annee for r in latest_years(with_null).collect()) == [2022, 2024]

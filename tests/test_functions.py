"""Scalar functions on edge cases."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from scrutin.functions.numeric import display_label, minmax_scaled, round_half_even
from scrutin.functions.text import (
    candidate_key,
    lenient_int,
    normalize_text,
    pad_code,
    parse_election_id,
    parse_period,
)


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], StructType([StructField("v", StringType())]))
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_pad_code_never_shortens(spark):
    assert _one(spark, ["1", "971", "2A", "", None], lambda c: pad_code(c, 2)) == ["01", "971", "2A", "00", None]


def test_normalize_text_strips_unicode_space(spark):
    values = ["\tÉlan ", None, " Jean-Luc  ", "　x "]
    assert _one(spark, values, normalize_text) == ["élan", "", "jean-luc", "x"]


def test_candidate_key_has_seven_slots(spark):
    schema = StructType([StructField(n, StringType()) for n in ("nom", "prenom", "sexe", "nuance", "liste", "nom_tete_liste", "binome")])
    df = spark.createDataFrame([(None,) * 7, ("Dupont ", "\tMarie", "F", "ENS", None, None, None)], schema)
    keys = [r[0] for r in df.select(candidate_key(df.columns)).collect()]
    assert keys == ["||||||", "dupont|marie|f|ens|||"]


def test_candidate_key_missing_column_is_empty_slot(spark):
    df = spark.createDataFrame([("Martin",)], "nom string")
    assert df.select(candidate_key(df.columns)).first()[0] == "martin||||||"


def test_parse_period(spark):
    df = spark.createDataFrame([(" 2021-T4 ",), ("2021-T9",)], "p string")
    year, quarter = parse_period("p")
    assert [tuple(r) for r in df.select(year, quarter).collect()] == [(2021, 4), (2021, 9)]


@pytest.mark.parametrize("bad", ["2021-Q4", "T4 2021", None])
def test_parse_period_fails(spark, bad):
    df = spark.createDataFrame([(bad,)], "p string")
    year, _ = parse_period("p")
    with pytest.raises(Exception):
        df.select(year).collect()


def test_parse_election_id(spark):
    df = spark.createDataFrame([("2022_pres_t2",), ("2019_euro",), ("",)], "e string")
    year, kind, round_ = parse_election_id("e")
    got = [tuple(r) for r in df.select(year, kind, round_).collect()]
    assert got == [(2022, "pres", 2), (2019, "euro", None), (None, "", None)]


def test_parse_election_id_fails_on_text_year(spark):
    df = spark.createDataFrame([("abcd_x_t1",)], "e string")
    year, _, _ = parse_election_id("e")
    with pytest.raises(Exception):
        df.select(year).collect()


def test_lenient_int(spark):
    values = ["12.9", "-3.7", "1e2", "1 234", "12,5", "ND", None, "NaN", "40000"]
    assert _one(spark, values, lenient_int) == [12, -3, 100, 0, 0, 0, 0, 0, 40000]


def test_round_half_even_and_minmax(spark):
    df = spark.createDataFrame([(0.125, 1.0, 1.0, 3.0), (2.5, 3.0, 1.0, 3.0), (1.0, 5.0, 5.0, 5.0)], "x double, v double, lo double, hi double")
    got = df.select(round_half_even("x", 2), round_half_even("x", 0), minmax_scaled("v", "lo", "hi")).collect()
    assert [r[0] for r in got] == [0.12, 2.5, 1.0]
    assert [r[1] for r in got] == [0.0, 2.0, 1.0]
    assert got[0][2] == 0.0 and got[1][2] == pytest.approx(1.0, abs=1e-8) and got[2][2] == 0.0


def test_display_label(spark):
    df = spark.createDataFrame([("taux_participation",), ("other",)], "c string")
    got = [r[0] for r in df.select(display_label("c", {"taux_participation": "Participation (%)"})).collect()]
    assert got == ["Participation (%)", "other"]


def test_minmax_scale_frame(spark):
    from scrutin.functions.numeric import minmax_scale

    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 2.0), ("b", 2.0)], "g string, x double")
    whole = {(r.g, r.x): r.x_scaled for r in minmax_scale(df, ["x"]).collect()}
    assert whole[("a", 1.0)] == 0.0 and whole[("a", 3.0)] == pytest.approx(1.0, abs=1e-8)
    grouped = {(r.g, r.x): r.x_scaled for r in minmax_scale(df, ["x"], over=["g"]).collect()}
    assert grouped[("b", 2.0)] == 0.0


def test_assign_keys_after_stored_max(spark):
    from scrutin.operators.ranking import assign_keys

    df = spark.createDataFrame([("b",), ("a",)], "k string")
    assert {r.k: r.id for r in assign_keys(df, ["k"], "id", stored_max=7).collect()} == {"a": 8, "b": 9}


def test_profile_dataset_reports_missing(spark, tmp_path):
    from scrutin.operators.quality import profile_dataset

    profile, sample = profile_dataset(spark, "absent", str(tmp_path / "nothing.parquet"))
    assert [tuple(r) for r in profile.collect()] == [("absent", 0, None, None, None)]
    assert sample is None

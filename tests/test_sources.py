"""Readers and writers: CSV deliveries, typed appends, department scans."""

import pytest

from scrutin.plans.staging import Scope, stage_jobseekers, stage_turnout
from scrutin.schemas import JOBSEEKER_CSV_HEADERS, WAREHOUSE_SCHEMAS
from scrutin.sources.readers import scan_csv, scan_parquet_department, scan_parquet_keys
from scrutin.sources.store import WarehouseStore, append_table
from tests.fixtures import GOLDEN, SCHEMAS, rows


def test_csv_delivery_stages_like_parquet(spark, tmp_path):
    # a made-up job-seeker CSV with the published headers, ';' separators and missing-value tokens
    header = ";".join(JOBSEEKER_CSV_HEADERS)
    lines = [
        header,
        '2021-T4;84;"Région; test";69;Rhodanie;69123;Lyon;Brutes;ABC;Total;Total;40000',
        "2021-T4;84;R;69;Rhodanie;69123;Lyon;Brutes;ABC;Total;Moins de 25 ans;NA",
        "2021-T4;84;R;69;Rhodanie;69123;Lyon;CVS;ABC;Total;Total;1",
    ]
    path = tmp_path / "chomage.csv"
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    df = scan_csv(spark, str(path), columns=list(JOBSEEKER_CSV_HEADERS), rename=JOBSEEKER_CSV_HEADERS)
    assert df.columns == list(JOBSEEKER_CSV_HEADERS.values())
    assert df.where("nb_demandeurs is null").count() == 1
    assert df.first().region == "Région; test"
    turnout = stage_turnout(spark.createDataFrame(rows("general_results", GOLDEN["general_results"]), SCHEMAS["general_results"]))
    staged = stage_jobseekers(df, turnout, Scope())
    assert sorted((r.tranche_age, r.nb_demandeurs) for r in staged.collect()) == [("Moins de 25 ans", 0), ("Total", 40000)]


def test_append_rejects_unknown_and_fills_absent(spark, tmp_path):
    schema = WAREHOUSE_SCHEMAS["dim_jobseeker_segment"]
    path = str(tmp_path / "segments")
    append_table(spark.createDataFrame([(1, "ABC")], "segment_id int, categorie string"), path, schema)
    back = spark.read.parquet(path).collect()
    assert [tuple(r) for r in back] == [(1, "ABC", None, None)]
    assert spark.read.parquet(path).schema == schema
    with pytest.raises(ValueError):
        append_table(spark.createDataFrame([(2, "x")], "segment_id int, colour string"), path, schema)


def test_department_scan_compares_raw_codes(spark, tmp_path):
    # made-up stations: '1' lost its leading zero and must not match department '01'
    data = [{"id_election": "e", "id_brut_miom": s, "code_departement": d} for s, d in [("a", "01"), ("b", "1"), ("c", "971")]]
    path = str(tmp_path / "g.parquet")
    spark.createDataFrame(rows("general_results", data), SCHEMAS["general_results"]).write.parquet(path)
    assert [r.id_brut_miom for r in scan_parquet_department(spark, path, "1").collect()] == ["a"]
    assert [r.id_brut_miom for r in scan_parquet_department(spark, path, "971").collect()] == ["c"]
    keys = spark.createDataFrame([("971",)], "code string")
    assert [r.id_brut_miom for r in scan_parquet_keys(spark, path, keys, "code_departement", "code").collect()] == ["c"]
    assert [r.id_brut_miom for r in scan_parquet_keys(spark, path, ["1"], "code_departement").collect()] == ["b"]


def test_profile_matches_parquet_footers(spark, sf0001, tmp_path):
    import pyarrow.parquet as pq

    from scrutin.operators.quality import profile_sources

    paths = {"general_results": f"{sf0001}/general_results.parquet", "missing": str(tmp_path / "absent.parquet")}
    got = [tuple(r) for r in profile_sources(spark, paths).orderBy("table_name", "position").collect()]
    meta = pq.ParquetFile(paths["general_results"])
    names = meta.schema_arrow.names
    kinds = {"string": "string", "int32": "int", "double": "double"}
    expected = [
        ("general_results", i + 1, n, kinds[str(meta.schema_arrow.field(n).type)], meta.metadata.num_rows)
        for i, n in enumerate(names)
    ] + [("missing", 0, None, None, None)]
    assert got == expected


def test_unreadable_publication_log_stops_the_load(spark, tmp_path):
    store = WarehouseStore(spark, str(tmp_path))
    assert store.current() is None
    log = tmp_path / "_published"
    log.mkdir()
    (log / "part-0.parquet").write_bytes(b"made-up bytes, not Parquet")
    with pytest.raises(Exception):
        store.current_snapshot()

"""Streaming staging: restarts neither lose nor repeat rows, bad periods fail."""

import pytest

from scrutin.plans.staging import Scope, stage_jobseekers, stage_turnout
from scrutin.streaming.jobseekers import run_jobseeker_stream
from tests.compare import rows_of
from tests.fixtures import GOLDEN, SCHEMAS, jobseekers, rows


def _write(spark, path, records):
    """Drop one Parquet file into the watched folder, as a delivery would arrive."""
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    os.makedirs(os.path.dirname(path), exist_ok=True)
    names = SCHEMAS["inscrits_chomage"].fieldNames()
    table = pa.table({n: pa.array([r.get(n) for r in records], pa.string()) for n in names})
    pq.write_table(table, path)


def test_restart_appends_each_file_once(spark, tmp_path):
    turnout = stage_turnout(spark.createDataFrame(rows("general_results", GOLDEN["general_results"]), SCHEMAS["general_results"]))
    source, staging, ckpt = str(tmp_path / "in"), str(tmp_path / "staging"), str(tmp_path / "ckpt")
    first = GOLDEN["inscrits_chomage"][:3]
    second = GOLDEN["inscrits_chomage"][3:] + [jobseekers(" 2022-T4 ", "ABC", "Total", "Total", "1 234")]
    _write(spark, f"{source}/part-1.parquet", first)
    run_jobseeker_stream(spark, source, turnout, staging, ckpt, Scope())
    _write(spark, f"{source}/part-2.parquet", second)
    staged = run_jobseeker_stream(spark, source, turnout, staging, ckpt, Scope())
    run_jobseeker_stream(spark, source, turnout, staging, ckpt, Scope())
    batch = stage_jobseekers(
        spark.createDataFrame(rows("inscrits_chomage", first + second), SCHEMAS["inscrits_chomage"]), turnout
    )
    assert rows_of(spark.read.parquet(staging).toPandas()) == rows_of(batch.toPandas())
    assert staged.count() == 5


def test_bad_period_fails_the_stream(spark, tmp_path):
    turnout = stage_turnout(spark.createDataFrame(rows("general_results", GOLDEN["general_results"]), SCHEMAS["general_results"]))
    source = str(tmp_path / "in")
    # made-up kept row with a malformed period
    _write(spark, f"{source}/part-1.parquet", [jobseekers("2021-Q4", "ABC", "Total", "Total", "3")])
    with pytest.raises(Exception):
        run_jobseeker_stream(spark, source, turnout, str(tmp_path / "s"), str(tmp_path / "c"), Scope())


def test_file_and_folder_tables_stream_alike_and_resume(spark, sf0001, tmp_path):
    from scrutin import jobs

    folder = tmp_path / "tables"
    folder.mkdir()
    for name in ("general_results", "inscrits_chomage"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(str(folder / f"{name}.parquet"))
    batch = rows_of(jobs.stage_jobseekers(spark, sf0001).toPandas())
    assert rows_of(jobs.stream_load_jobseekers(spark, sf0001).toPandas()) == batch
    for _ in range(2):
        staged = jobs.stream_load_jobseekers(spark, str(folder), state_folder=str(tmp_path / "state"))
        assert rows_of(staged.toPandas()) == batch

"""Physical plans: filters reach the scan, columns are pruned, no Python runs per row."""

from scrutin import jobs
from scrutin.plans import staging as S
from scrutin.schemas import TURNOUT_COUNTS
from scrutin.session import write_step
from scrutin.sources.readers import RawSources


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_department_filter_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(jobs.stage_turnout(spark, sf001))
    assert "EqualTo(code_departement,69)" in plan.split("PushedFilters:")[1].split("]")[0]


def test_country_report_reads_only_used_columns(spark, sf001):
    plan = _plan(jobs.votes_by_label(spark, sf001))
    assert "libelle_etendu_liste" not in plan
    assert "ReadSchema: struct<id_election:string,id_brut_miom:string" in plan


def test_no_python_evaluation_in_the_flagship_plan(spark, sf001):
    plan = _plan(jobs.mart_final(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_contest_window_is_partitioned(spark, sf001):
    plan = jobs.mart_winner(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Window [row_number()" in plan
    assert "hashpartitioning(election_id" in plan or "hashpartitioning(bureau_id" in plan


def test_wide_rows_are_scoped_without_a_shuffle(spark, tmp_path):
    """Few stations with many turnout rows: candidates meet the stored stations, not the rows."""
    # made-up deliveries: ten stations, random counts
    turnout = spark.range(20_000).selectExpr(
        "'2022_legi_t1' id_election", "concat('69123_', id % 10) id_brut_miom", "'69' code_departement", "'69123' code_commune",
        "'Lyon' libelle_commune", *[f"cast(rand({i}) * 1e9 as int) {c}" for i, c in enumerate(TURNOUT_COUNTS)],
    )
    candidates = spark.range(20_000).selectExpr("concat('69123_', id % 20) id_brut_miom", "'69' code_departement", "uuid() nom")
    sources = RawSources(f"{tmp_path}/turnout", f"{tmp_path}/candidates")
    turnout.write.parquet(sources.turnout)
    candidates.write.parquet(sources.candidates)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    try:
        staged = [
            S.quick_import(spark, sources)["stg_candidats_results"],
            S.stage_all(spark, sources, keep_keys=write_step).candidates,
        ]
        for rows in staged:
            plan = rows._jdf.queryExecution().executedPlan().toString()
            assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
            assert rows.count() == 10_000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)

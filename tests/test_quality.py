"""Key rules catch duplicates, NULL keys and orphans, and block publishing."""

import pytest

from scrutin.operators.quality import ConstraintViolation, assert_clean, check_constraints, preview_sources
from scrutin.plans.warehouse import Warehouse


def test_rules_count_offending_rows(spark):
    wh = Warehouse.empty(spark).tables()
    wh["dim_election"] = spark.createDataFrame(
        [(1, "2022_legi_t1", 2022, "legi", 1), (1, "2022_legi_t2", 2022, "legi", 2), (None, "x", None, "", None)],
        wh["dim_election"].schema,
    )
    wh["fact_turnout"] = spark.createDataFrame(
        [(1, 5) + (None,) * 14, (1, 5) + (None,) * 14, (9, None) + (None,) * 14], wh["fact_turnout"].schema
    )
    got = {(r.table_name, r.rule): r.violations for r in check_constraints(wh).collect()}
    assert got[("dim_election", "unique:election_id")] == 2
    assert got[("dim_election", "not_null:election_id")] == 1
    assert got[("dim_election", "unique:id_election")] == 0
    assert got[("fact_turnout", "unique:election_id,bureau_id")] == 2
    assert got[("fact_turnout", "not_null:bureau_id")] == 1
    assert got[("fact_turnout", "fk:election_id")] == 1
    assert got[("fact_turnout", "fk:bureau_id")] == 3
    assert got[("fact_votes", "fk:candidate_id")] == 0
    assert len(got) == 45
    with pytest.raises(ConstraintViolation):
        assert_clean(check_constraints(wh))


def test_preview_orders_rows_and_reports_missing_tables(spark, tmp_path):
    rows = [("b", 1.0), (None, 2.0), ("a", float("nan")), ("a", 3.0), ("a", 3.0), ("z", 0.0), ("y", 0.0)]
    spark.createDataFrame(rows, "name string, value double").write.parquet(str(tmp_path / "t"))
    got = preview_sources(spark, {"t": str(tmp_path / "t"), "gone": str(tmp_path / "gone")}).collect()
    cells = {(r.table_name, r.row_number, r.position): (r.text_value, r.number_value) for r in got}
    assert cells.pop(("gone", 0, 0)) == (None, None)
    assert [cells["t", i, 1][0] for i in range(1, 6)] == [None, "a", "a", "a", "b"]
    assert [cells["t", i, 2][1] for i in range(1, 6)] == [2.0, None, 3.0, 3.0, 1.0]

"""Helpers that compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

RAW_TABLES = (
    "general_results", "candidats_results", "delinquance", "inscrits_chomage",
    "general_results_late", "candidats_results_late", "delinquance_late", "inscrits_chomage_late",
)


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item"):
        return _norm(v.item())
    if v is pd.NA or v is pd.NaT:
        return None
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def assert_same_rows(spark_df, expected: pd.DataFrame, columns: list[str] | None = None) -> None:
    got = spark_df.toPandas()
    cols = columns or list(got.columns)
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = rows_of(got[cols]), rows_of(expected[cols])
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    mismatches = [(x, y) for x, y in zip(a, b) if x != y]
    assert not mismatches, mismatches[:3]

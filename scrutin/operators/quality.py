"""Data-quality jobs: key rules of the warehouse and profiles of raw sources."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from scrutin.schemas import DIMENSION_KEYS, FACT_KEYS

VIOLATION_SCHEMA = StructType(
    [StructField("table_name", StringType()), StructField("rule", StringType()), StructField("violations", LongType())]
)


def _stack_rules(table: str, counts: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Turn one row of counts into one row per rule."""
    stacked = ", ".join(f"'{rule}', CAST(`{column}` AS BIGINT)" for rule, column in rules)
    return counts.selectExpr(f"stack({len(rules)}, {stacked}) as (rule, violations)").select(
        F.lit(table).alias("table_name"), "rule", F.coalesce(F.col("violations"), F.lit(0).cast("bigint")).alias("violations")
    )


def _key_rules(table: str, df: DataFrame, key: Sequence[str], not_null: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Not-null and unique rules of one key from a single grouping of the table by that key.

    Returns the rule rows and the grouped table (key columns and row count),
    which the foreign-key rules reuse; each table is scanned and shuffled once
    per key.
    """
    grouped = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows"))
    aggs = [F.sum(F.when(F.col(c).isNull(), F.col("_rows"))).alias(f"_null_{c}") for c in not_null]
    aggs.append(F.sum(F.when(F.col("_rows") > 1, F.col("_rows"))).alias("_dupes"))
    rules = [(f"not_null:{c}", f"_null_{c}") for c in not_null] + [("unique:" + ",".join(key), "_dupes")]
    return _stack_rules(table, grouped.agg(*aggs), rules), grouped


def _fk_rule(table: str, grouped: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """Rows of the table whose id is missing from the parent dimension."""
    orphans = grouped.join(parent.select(column), column, "left_anti")
    return orphans.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(f"fk:{column}").alias("rule"), "violations"
    )


def check_constraints(
    tables: Mapping[str, DataFrame],
    dimension_keys: Mapping[str, tuple[str, Sequence[str]]] = DIMENSION_KEYS,
    fact_keys: Mapping[str, tuple[Sequence[str], Mapping[str, str]]] = FACT_KEYS,
) -> DataFrame:
    """One row per rule with its number of offending rows (0 when clean).

    Rules: not-null on every key column; uniqueness of each dimension's id and
    natural key and of each fact's key (rows whose key occurs more than once);
    every fact id present in its dimension.
    """
    parts: list[DataFrame] = []
    for table, (id_column, natural) in dimension_keys.items():
        df = tables[table]
        by_id, _ = _key_rules(table, df, [id_column], [id_column])
        by_natural, _ = _key_rules(table, df, list(natural), list(natural))
        parts.append(by_id.unionByName(by_natural))
    for table, (key, parents) in fact_keys.items():
        rules, grouped = _key_rules(table, tables[table], list(key), list(key))
        parts.append(rules)
        for column, parent in parents.items():
            parts.append(_fk_rule(table, grouped, column, tables[parent]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class ConstraintViolation(RuntimeError):
    """Raised when a load breaks a key rule; nothing is published."""


def assert_clean(violations: DataFrame) -> None:
    bad = violations.where(F.col("violations") > 0).collect()
    if bad:
        detail = ", ".join(f"{r.table_name} {r.rule}: {r.violations}" for r in bad)
        raise ConstraintViolation(f"warehouse rules broken: {detail}")


PROFILE_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("position", IntegerType()),
        StructField("column_name", StringType()),
        StructField("spark_type", StringType()),
        StructField("row_count", LongType()),
    ]
)


def profile_dataset(spark: SparkSession, name: str, path: str, sample_columns: Sequence[str] | None = None, n: int = 5):
    """Profile of one dataset and a preview of its first rows.

    Returns the profile rows (as ``profile_sources``) and up to ``n`` rows of
    the sample columns (all columns when none are named); a missing or
    unreadable dataset gives its position-0 profile row and no preview.
    """
    profile = profile_sources(spark, {name: path})
    try:
        df = spark.read.parquet(path)
        cols = [c for c in (sample_columns or df.columns) if c in df.columns]
        sample = df.select(*cols).limit(n)
    except Exception:
        sample = None
    return profile, sample


def profile_sources(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Row count and ordered column names and types of each source.

    A missing or unreadable source gives one row with position 0 and NULL
    details instead of failing the whole profile. Counting a Parquet source
    reads only its footers.
    """
    rows = []
    for table, path in paths.items():
        try:
            df = spark.read.parquet(path)
            count = df.count()
            fields = df.schema.fields
        except Exception:
            rows.append((table, 0, None, None, None))
            continue
        for i, f in enumerate(fields, start=1):
            rows.append((table, i, f.name, f.dataType.simpleString(), count))
    return spark.createDataFrame(rows, PROFILE_SCHEMA)


PREVIEW_SCHEMA = "table_name string, row_number int, position int, column_name string, text_value string, number_value double"


def preview_cells(df: DataFrame, name: str, rows: int = 5) -> DataFrame:
    """The first rows of a table in ascending order of all columns (NULL and NaN first), one row per cell."""
    kinds = dict(df.dtypes)
    value = lambda c: F.when(~F.isnan(F.col(c)), F.col(c)) if kinds[c] in ("double", "float") else F.col(c)
    first = df.select(*[value(c).alias(c) for c in df.columns]).orderBy(*[F.col(c).asc_nulls_first() for c in df.columns]).limit(rows)
    order = Window.orderBy(*[F.col(c).asc_nulls_first() for c in df.columns])  # over the few rows left
    numbered = first.withColumn("_row", F.row_number().over(order))
    cells = [
        F.struct(
            F.lit(i).alias("position"),
            F.lit(c).alias("column_name"),
            (F.col(c) if kinds[c] == "string" else F.lit(None)).cast("string").alias("text_value"),
            (F.lit(None) if kinds[c] == "string" else F.col(c)).cast("double").alias("number_value"),
        )
        for i, c in enumerate(df.columns, 1)
    ]
    return numbered.select(F.lit(name).alias("table_name"), F.col("_row").alias("row_number"), F.inline(F.array(*cells)))


def preview_sources(spark: SparkSession, sources: dict[str, str]) -> DataFrame:
    """Previews of the Parquet tables at some paths; a missing or unreadable one gives one row numbered 0."""
    parts = spark.createDataFrame([], PREVIEW_SCHEMA)
    for name, path in sources.items():
        try:
            part = preview_cells(spark.read.parquet(path), name)
        except PySparkException:
            part = spark.createDataFrame([(name, 0, 0, None, None, None)], PREVIEW_SCHEMA)
        parts = parts.unionByName(part)
    return parts

"""Readers for the raw deliveries and stored tables.

Every reader is lazy: filters and projections applied afterwards reach the
Parquet scan, so a department or key filter reads only matching row groups
and only the columns a job uses.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scrutin.functions.text import pad_literal
from scrutin.operators.relational import rename_columns
from scrutin.sources.csv_records import csv_records, parse_records

# Text that CSV readers conventionally treat as missing; Spark's reader keeps
# most of these as text, so they are nulled after the read.
CSV_MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def read_raw(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Scan a Parquet source with a declared schema (or its own, when none is given)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def scan_parquet_department(
    spark: SparkSession, path: str, department: str | None, column: str = "code_departement",
    schema: StructType | None = None,
) -> DataFrame:
    """Parquet scan keeping one department, compared with the raw column.

    The argument is padded to two characters, the column is not, so the filter
    is a plain equality that Parquet pushdown evaluates on row-group statistics.
    """
    df = read_raw(spark, path, schema)
    if department is None:
        return df
    return df.where(F.col(column) == F.lit(pad_literal(department, 2)))


def scan_parquet_keys(
    spark: SparkSession, path: str, keys: DataFrame | Sequence[str], column: str, key_column: str | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Parquet scan keeping rows whose raw ``column`` is in a key set.

    A literal list becomes an IN filter pushed to the scan; a key table becomes a
    semi-join, so a large key set is never collected on the driver.
    """
    df = read_raw(spark, path, schema)
    if isinstance(keys, DataFrame):
        other = key_column or column
        return df.join(keys.select(F.col(other).alias(column)), column, "left_semi")
    return df.where(F.col(column).isin(list(keys)))


def scan_parquet_columns(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Full scan, or only the named columns."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def scan_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    sep: str = ";",
    infer_types: bool = False,
    rename: dict[str, str] | None = None,
) -> DataFrame:
    """Read delimited files with a header; quoted values may hold separators, quotes and line breaks.

    Without ``infer_types`` every column is text, and large files are read in
    parallel blocks; types are inferred with one task per file. The usual missing-value
    tokens (``NA``, ``N/A``, ``null`` ...) become NULL in text columns.
    ``columns`` keeps the named columns (by header), and ``rename`` maps headers
    to canonical names. A named column without a header is an error.
    """
    if infer_types:
        options = {"header": True, "sep": sep, "escape": '"', "quote": '"', "multiLine": True, "inferSchema": True}
        df = spark.read.options(**options).csv(path)
    else:
        df = parse_records(csv_records(spark, path), sep)
    missing = [c for c in columns or () if c not in df.columns]
    if missing:
        raise ValueError(f"headers missing from {path}: {missing}")
    if columns:
        df = df.select(*[F.col(f"`{c}`") for c in columns])
    text = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    df = df.withColumns(
        {c: F.when(F.col(f"`{c}`").isin(list(CSV_MISSING_TOKENS)), F.lit(None)).otherwise(F.col(f"`{c}`")) for c in text}
    )
    return rename_columns(df, rename) if rename else df


def read_table(spark: SparkSession, name_or_path: str, query: bool = False) -> DataFrame:
    """A stored table by catalog name or Parquet path, or the result of a SQL query."""
    if query:
        return spark.sql(name_or_path)
    if "/" in name_or_path:
        return spark.read.parquet(name_or_path)
    return spark.table(name_or_path)


@dataclass(frozen=True)
class RawSources:
    """Paths of the four raw deliveries; any may be None to skip that source."""

    turnout: str | None
    candidates: str | None = None
    crime: str | None = None
    jobseekers: str | None = None

    @staticmethod
    def in_folder(folder: str, late: bool = False, only: Sequence[str] | None = None) -> "RawSources":
        """The standard file names inside one folder; ``late`` takes the re-publication files."""
        suffix = "_late" if late else ""
        names = {
            "turnout": f"general_results{suffix}",
            "candidates": f"candidats_results{suffix}",
            "crime": f"delinquance{suffix}",
            "jobseekers": f"inscrits_chomage{suffix}",
        }
        wanted = set(only) if only is not None else set(names)
        return RawSources(**{k: (f"{folder}/{v}.parquet" if k in wanted else None) for k, v in names.items()})


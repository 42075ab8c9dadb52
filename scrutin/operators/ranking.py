"""Global and per-group positions without a single-partition window.

Dense surrogate ids, average ranks and stratified folds all need the position
of a row in a total order, possibly within a group. A window ordered over the
whole table would pull every row into one task, so the order is cut into
buckets of about ``rows_per_bucket`` rows by boundaries read from a sample.
Rows are numbered inside their bucket by a window partitioned on the bucket,
and each bucket adds the total weight of the buckets before it, taken from a
table with one row per bucket. A bucket is a pure function of the row's
order key, so a recomputed task gives the same answer after an executor is lost.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

# Default bucket size: small enough for one task's sort, large enough to keep
# the bucket table (one row per bucket) tiny.
ROWS_PER_BUCKET = 1_000_000
# Sample rows drawn per bucket to place the boundaries.
SAMPLES_PER_BUCKET = 40


def _add_bucket(df: DataFrame, keys: Sequence[str], bounds: list[tuple]) -> DataFrame:
    """Add ``_bucket``: how many boundaries lie below the key, by binary search in their sorted array.

    The array is one value of the plan, so the plan does not grow with the buckets.
    """
    key = F.struct(*[F.col(k) for k in keys])
    schema = StructType([StructField("bounds", ArrayType(df.select(*keys).schema))])
    table = df.sparkSession.createDataFrame([(bounds,)], schema).scalar()
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))])
    # reading past the last boundary gives NULL, which counts as not below
    below = lambda at, step: F.get("_bounds", at + step - 1) < key
    bucket = F.aggregate(steps, F.lit(0), lambda at, step: F.when(below(at, step), at + step).otherwise(at))
    return df.withColumn("_bounds", table).withColumn("_bucket", bucket).drop("_bounds")


def assign_buckets(
    df: DataFrame, keys: Sequence[str], rows_per_bucket: int = ROWS_PER_BUCKET, seed: int = 42
) -> tuple[DataFrame, int]:
    """Add ``_bucket``, an order-preserving bucket of the key tuple, and return the bucket count.

    Key columns must not be NULL. The row count and a sample of about
    ``SAMPLES_PER_BUCKET`` keys per bucket are the only data read on the driver.
    """
    n = df.count()
    buckets = max(1, math.ceil(n / rows_per_bucket))
    if buckets == 1:
        return df.withColumn("_bucket", F.lit(0)), 1
    fraction = min(1.0, SAMPLES_PER_BUCKET * buckets / n)
    sample = df.select(*keys).sample(False, fraction, seed).orderBy(*keys).collect()
    step = len(sample) / buckets
    bounds = []
    for i in range(1, buckets):
        bound = tuple(sample[min(len(sample) - 1, int(i * step))])
        if not bounds or bound > bounds[-1]:
            bounds.append(bound)
    return _add_bucket(df, keys, bounds), len(bounds) + 1


def cumulative_position(
    df: DataFrame,
    order: Sequence[str],
    partition: Sequence[str] = (),
    weight: str | None = None,
    output: str = "_before",
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Add the total weight (row count by default) of the rows before each row.

    Rows are ordered by ``order`` ascending within each ``partition`` group; the
    combined key must be unique and non-NULL so the order is total.
    """
    keys = list(partition) + list(order)
    bucketed, _ = assign_buckets(df, keys, rows_per_bucket)
    w = F.lit(1).cast("bigint") if weight is None else F.col(weight).cast("bigint")
    groups = list(partition) + ["_bucket"]
    inside = Window.partitionBy(*groups).orderBy(*[F.col(c) for c in order])
    local = bucketed.withColumn(
        "_local", F.coalesce(F.sum(w).over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    totals = bucketed.groupBy(*groups).agg(F.sum(w).alias("_total"))
    earlier = Window.partitionBy(*partition).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*groups, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    if not partition:
        offsets = F.broadcast(offsets)
    out = local.join(offsets, groups, "inner")
    return out.withColumn(output, (F.col("_offset") + F.col("_local")).cast("bigint")).drop(
        "_bucket", "_local", "_offset"
    )


def dense_ids(
    df: DataFrame, order: Sequence[str], id_column: str, start: int | Column = 0, rows_per_bucket: int = ROWS_PER_BUCKET
) -> DataFrame:
    """Number distinct keys 1, 2, 3, ... after ``start`` in ascending binary key order."""
    start_col = start if isinstance(start, Column) else F.lit(start)
    positioned = cumulative_position(df, order, output="_pos", rows_per_bucket=rows_per_bucket)
    return positioned.withColumn(id_column, (start_col + F.col("_pos") + 1).cast("bigint")).drop("_pos")


def assign_keys(
    members: DataFrame, natural_key: Sequence[str], id_column: str, stored_max: int = 0
) -> DataFrame:
    """Surrogate ids for new dimension members: the stored maximum plus the rank in key order."""
    return dense_ids(members, natural_key, id_column, start=stored_max)


def average_rank(values: DataFrame, partition: Sequence[str], value: str, count: str, output: str = "rank") -> DataFrame:
    """Average rank of each distinct value given its row count: rows below + (count + 1) / 2.

    ``values`` holds one row per (partition, distinct value) with its count, so
    heavy ties cost one row, not one per tie.
    """
    below = cumulative_position(values, [value], partition, weight=count, output="_below")
    return below.withColumn(output, F.col("_below") + (F.col(count) + F.lit(1)) / F.lit(2.0)).drop("_below")

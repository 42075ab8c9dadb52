"""Incremental merges of a batch into a stored table, as pure functions.

The result is a new table version; nothing is modified in place, so a failed
load leaves the stored version untouched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrutin.operators.ranking import dense_ids


def insert_missing(target: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add the batch rows whose key is not stored yet; stored rows never change."""
    new = batch.join(target.select(*key), list(key), "left_anti")
    return target.unionByName(new.select(*target.columns))


def insert_missing_members(
    target: DataFrame | None, members: DataFrame, natural_key: Sequence[str], id_column: str
) -> DataFrame:
    """Add unseen dimension members with ids after the stored maximum, in ascending key order.

    Stored members keep their ids and attributes. ``members`` has one row per
    natural key and the target's columns apart from the id. ``target=None``
    stands for an empty dimension (a first load).
    """
    if target is None:
        return dense_ids(members, list(natural_key), id_column, start=0)
    new = members.join(target.select(*natural_key), list(natural_key), "left_anti")
    start = target.agg(F.coalesce(F.max(id_column), F.lit(0)).cast("bigint")).first()[0]
    numbered = dense_ids(new, list(natural_key), id_column, start=int(start))
    return target.unionByName(numbered.select(*target.columns))


def upsert(target: DataFrame | None, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Batch rows replace stored rows of the same key, every measure included, even NULL.

    Keys absent from the batch keep their stored values; nothing is deleted.
    """
    if target is None:
        return batch
    kept = target.join(batch.select(*key), list(key), "left_anti")
    return batch.select(*target.columns).unionByName(kept)


def count_changes(before: DataFrame, after: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row: keys of ``after`` that ``before`` lacks (inserted), and common keys of which another value differs (changed).

    NULL equals NULL and NaN equals NaN. Keys are unique and not NULL.
    """
    values = F.struct(*[c for c in after.columns if c not in key])
    both = after.select(*key, values.alias("_new")).join(before.select(*key, values.alias("_old")), list(key), "left")
    known = F.col("_old").isNotNull()
    return both.agg(F.count_if(~known).alias("inserted"), F.count_if(known & ~F.col("_new").eqNullSafe(F.col("_old"))).alias("changed"))


def update_members(
    target: DataFrame | None, members: DataFrame, natural_key: Sequence[str], id_column: str
) -> DataFrame:
    """Overwrite attributes of stored members and add new ones; ids are kept.

    Used by the one dimension whose attributes follow the latest load.
    """
    if target is None:
        return insert_missing_members(None, members, natural_key, id_column)
    stored_ids = target.select(id_column, *natural_key)
    updated = members.join(stored_ids, list(natural_key), "inner")
    untouched = target.join(members.select(*natural_key), list(natural_key), "left_anti")
    with_new = insert_missing_members(untouched.unionByName(updated.select(*target.columns)), members, natural_key, id_column)
    return with_new

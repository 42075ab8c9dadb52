"""Shared pieces of the text operators: Arrow passes over texts, hold-out folds, written steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scrutin.session import new_run_folder


def fold(key: Column | str, folds: int) -> Column:
    """A repeatable fold number of a row: the CRC-32 of its key's text, modulo ``folds`` (a null key counts as empty)."""
    key = F.col(key) if isinstance(key, str) else key
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write a step to the shared work folder as Parquet and read it back.

    Later steps then start from files, so a lost executor never repeats the step,
    and joins know the size of what they read.
    """
    folder = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def text_bytes(batch: pa.RecordBatch, column: str) -> list[bytes | None]:
    """The texts of an Arrow batch as UTF-8."""
    values = batch.column(column)
    if pa.types.is_binary(values.type) or pa.types.is_large_binary(values.type):
        return values.to_pylist()
    return values.cast(pa.large_binary() if pa.types.is_large_string(values.type) else pa.binary()).to_pylist()


def map_texts(
    docs: DataFrame, text: str, added: str, compute: Callable[[Iterator[list]], Iterator[list]], keep: list[str] | None = None
) -> DataFrame:
    """Replace the text column by columns computed from it, in one Arrow pass without a shuffle.

    ``compute`` gets an iterator over lists of UTF-8 texts (None for null) and yields, for
    each list, one value list per column of the DDL string ``added``. ``keep`` names the
    other columns to carry along (default: all); names in ``added`` replace equal ones.
    """
    new = StructType.fromDDL(added)
    keep = [c for c in (docs.columns if keep is None else keep) if c not in new.names and (keep or c != text)]
    source = docs.select(*[F.col(f"`{c}`") for c in dict.fromkeys([*keep, text])])
    schema = StructType([source.schema[c] for c in keep] + list(new.fields))
    from pyspark.sql.pandas.types import to_arrow_type

    types = [to_arrow_type(f.dataType) for f in new.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def texts() -> Iterator[list]:
            for batch in batches:
                waiting.append(batch)
                yield text_bytes(batch, text)

        for columns in compute(texts()):
            batch = waiting.pop(0)
            arrays = [batch.column(c) for c in keep] + [pa.array(v, t) for v, t in zip(columns, types)]
            yield pa.RecordBatch.from_arrays(arrays, names=[*keep, *new.names])

    return source.mapInArrow(run, schema)


def text_blocks(texts: list[bytes | None], size: int = 1 << 20) -> Iterator[list[bytes | None]]:
    """Consecutive texts of about ``size`` bytes together; a longer text comes alone."""
    part, total = [], 0
    for text in texts:
        if part and total + len(text or b"") > size:
            yield part
            part, total = [], 0
        part.append(text)
        total += len(text or b"")
    if part:
        yield part

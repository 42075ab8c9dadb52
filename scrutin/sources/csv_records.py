"""Delimited text split into records, whatever its quoted values contain, without reading a file in one task.

A line break inside quotes does not end a record, so where a record starts depends on all
quotes before it in the file. Spark reads the file in blocks; one pass finds each block's
parity of quotes, and the next one joins lines to records inside every block. Only the
pieces of records that cross a block's border, two per block at most, are put together
afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PIECES = "file string, block long, starts boolean, complete boolean, record string"


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """(file, header, record): every record of the files at ``path``; ``header`` marks the first one of each file."""
    source = spark.read.option("lineSep", "\n").text(path)
    lines = source.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    blocks = lines.groupBy("file", "block").agg(F.sum(quotes).alias("quotes"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    inside = blocks.withColumn("before", F.sum("quotes").over(earlier)).where("before % 2 = 1")
    opened = {(r.file, r.block) for r in inside.select("file", "block").collect()}  # blocks that start inside a quoted value

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, waiting, starts, open_ = None, [], True, False

        def piece(complete: bool) -> pa.RecordBatch:
            values = [[at[0]], [at[1]], [starts], [complete], ["\n".join(waiting)]]
            return pa.RecordBatch.from_arrays([pa.array(v) for v in values], names=["file", "block", "starts", "complete", "record"])

        for batch in batches:
            places = list(zip(batch.column("file").to_pylist(), batch.column("block").to_pylist()))
            odd = pc.count_substring(batch.column("value"), '"').to_numpy() % 2
            cuts = [0, *(i for i in range(1, len(places)) if places[i] != places[i - 1]), len(places)]
            for first, last in zip(cuts, cuts[1:]):
                if first == last:
                    continue
                if places[first] != at:
                    if waiting:
                        yield piece(False)
                    at, waiting = places[first], []
                    open_ = at in opened
                    starts = not open_
                values = batch.column("value").slice(first, last - first)
                before = (np.cumsum(odd[first:last]) - odd[first:last] + open_) % 2
                if not waiting and not before.any() and not odd[last - 1]:  # every line is a record
                    n = len(values)
                    columns = [pa.array([at[0]] * n), pa.array([at[1]] * n), pa.array([True] * n), pa.array([True] * n), values]
                    yield pa.RecordBatch.from_arrays(columns, names=["file", "block", "starts", "complete", "record"])
                    continue
                for value, quoted, change in zip(values.to_pylist(), before, odd[first:last]):
                    waiting.append(value)
                    open_ = bool((quoted + change) % 2)
                    if not open_:
                        yield piece(True)
                        waiting, starts = [], True
        if waiting:
            yield piece(False)

    pieces = lines.select("value", "file", "block").mapInArrow(run, PIECES).withColumn("place", F.monotonically_increasing_id())
    whole = pieces.where("starts and complete").select("file", "block", "place", "record")
    order = Window.partitionBy("file").orderBy("block", "place")
    cut = pieces.where("not (starts and complete)").withColumn("number", F.count_if("starts").over(order))
    parts = F.array_sort(F.collect_list(F.struct("block", "place", "record")))
    cut = cut.groupBy("file", "number").agg(parts.alias("parts"))
    cut = cut.select("file", F.col("parts")[0].block.alias("block"), F.col("parts")[0].place.alias("place"), F.array_join("parts.record", "\n").alias("record"))
    first = whole.where("block = 0").unionByName(cut.where("block = 0")).groupBy("file").agg(F.min("place").alias("first"))
    records = whole.unionByName(cut).join(F.broadcast(first), "file", "left")
    return records.select("file", (F.col("place") == F.col("first")).alias("header"), F.regexp_replace("record", "\r$", "").alias("record")).where("record != ''")


def parse_records(records: DataFrame, sep: str) -> DataFrame:
    """The records of ``csv_records`` as text columns named by the header, which must be the same in all files."""
    headers = [r.record for r in records.where("header").select("record").distinct().limit(2).collect()]
    if len(headers) != 1:
        raise ValueError("the files have no header line, or different ones")
    options = {"sep": sep, "quote": '"', "escape": '"', "multiLine": "true", "maxCharsPerColumn": "-1"}
    width = headers[0].count(sep) + 1
    line = records.sparkSession.createDataFrame([(headers[0].lstrip("﻿"),)], "record string")
    names = [n for n in line.select(F.from_csv("record", ", ".join(f"c{i} string" for i in range(width)), options).alias("r")).select("r.*").first() if n is not None]
    fields = ", ".join(f"`{n.replace('`', '``')}` string" for n in names)
    return records.where("not header").select(F.from_csv("record", fields, options).alias("r")).select("r.*")

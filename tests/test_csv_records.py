"""Records whose quoted values hold separators, quotes and line breaks, at every block size."""

import csv
import io
import random

import pytest

from scrutin.sources.readers import scan_csv


@pytest.mark.parametrize("block", [40, 200, 1 << 20])
def test_records_match_a_sequential_reader(spark, tmp_path, block):
    # made-up values; small blocks cut records and even quoted values into several pieces
    rng = random.Random(block)
    pool = ["plain", 'a "quoted" word', "semi;colon", "line\nbreak", "two\n\nbreaks", "\n", "é à", " spaced ", '"', "x" * 90]
    rows = [[str(i), *(rng.choice(pool) for _ in range(3))] for i in range(60)]
    for part in range(2):
        text = io.StringIO()
        writer = csv.writer(text, delimiter=";", lineterminator="\r\n" if part else "\n")
        writer.writerows([["id", "first;name", "b", "c"], *rows[part::2]])
        (tmp_path / f"{part}.csv").write_bytes(text.getvalue().encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        got = scan_csv(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(list, got)) == sorted(rows)
    assert got[0].__fields__ == ["id", "first;name", "b", "c"]


def test_missing_and_unequal_headers_fail(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x;y\n1;2\n")
    with pytest.raises(ValueError, match="missing"):
        scan_csv(spark, str(tmp_path), columns=["x", "z"])
    (tmp_path / "b.csv").write_text("y;x\n1;2\n")
    with pytest.raises(ValueError, match="different"):
        scan_csv(spark, str(tmp_path))

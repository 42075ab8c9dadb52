"""Results do not depend on how many partitions the shuffles use."""

from scrutin import jobs
from tests.compare import rows_of


def test_final_mart_same_under_other_partitioning(spark, sf0001):
    expected = rows_of(jobs.mart_final(spark, sf0001).toPandas())
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = rows_of(jobs.mart_final(spark, sf0001).toPandas())
        ids = rows_of(jobs.dim_candidate(spark, sf0001).toPandas())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert again == expected
    assert ids == rows_of(jobs.dim_candidate(spark, sf0001).toPandas())

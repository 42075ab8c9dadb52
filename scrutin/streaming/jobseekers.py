"""Job-seeker staging as a stream of appended files.

New files in the source folder are staged with the same rules as the batch
job and appended to the staging table through Spark's file sink, whose commit
log makes each micro-batch land exactly once. The checkpoint records the
files already read, so a stopped and restarted job neither loses nor repeats
rows. An unparsable period in a kept row fails the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from scrutin.plans.staging import Scope, stage_jobseekers
from scrutin.schemas import JOBSEEKER_SCHEMA


def start_jobseeker_stream(
    spark: SparkSession,
    source: str,
    staged_turnout: DataFrame,
    staging_path: str,
    checkpoint_path: str,
    scope: Scope = Scope(),
    once: bool = True,
    files_per_batch: int | None = None,
    file_pattern: str | None = None,
) -> StreamingQuery:
    """Start staging job seekers from the Parquet files of folder ``source`` into ``staging_path``.

    ``file_pattern`` (a glob on file names) picks the deliveries when the folder
    holds other files too. With ``once`` the stream stops after everything
    present has been staged (an available-now trigger); otherwise it keeps
    watching for new files. The scoped turnout is a static table joined to
    each micro-batch.
    """
    reader = spark.readStream.schema(JOBSEEKER_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source)
    staged = stage_jobseekers(stream, staged_turnout, scope)
    writer = staged.writeStream.format("parquet").option("checkpointLocation", checkpoint_path).outputMode("append")
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.start(staging_path)


def run_jobseeker_stream(
    spark: SparkSession,
    source: str,
    staged_turnout: DataFrame,
    staging_path: str,
    checkpoint_path: str,
    scope: Scope = Scope(),
    file_pattern: str | None = None,
) -> DataFrame:
    """Stage everything available, wait for the stream to finish, and return the staging table."""
    query = start_jobseeker_stream(
        spark, source, staged_turnout, staging_path, checkpoint_path, scope, once=True, file_pattern=file_pattern
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.schema(staged_schema(spark, staged_turnout, scope)).parquet(staging_path)


def staged_schema(spark: SparkSession, staged_turnout: DataFrame, scope: Scope = Scope()):
    """Schema of the staged job-seeker table."""
    empty = spark.createDataFrame([], JOBSEEKER_SCHEMA)
    return stage_jobseekers(empty, staged_turnout, scope).schema

"""Session settings and the shared work folder.

Jobs that persist data (warehouse snapshots, marts, streaming state) write
under a folder shared by the whole cluster. That folder is the session's
checkpoint directory (``spark.checkpoint.dir``); only a local-mode session
without one gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins and
# partition counts at runtime and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # remove a run's checkpoint files once the frames that use them are gone
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "scrutin", driver_memory: str = "12g"
) -> SparkSession:
    """Create or reuse a session with the recommended settings (for local runs and tests)."""
    builder = SparkSession.builder.master(master).appName(app_name).config("spark.driver.memory", driver_memory)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    A local-mode session without one gets a new temporary folder, which is then
    registered as its checkpoint directory. On a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="scrutin-")
    sc.setCheckpointDir(folder)
    return folder


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute a frame once and cut its lineage with a reliable checkpoint.

    The checkpoint lives in the shared checkpoint folder, so a lost executor
    never forces a recomputation of the steps before it, and later plans that
    reuse the frame stay small.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def write_step(df: DataFrame) -> DataFrame:
    """Compute a frame once into Parquet files of the shared checkpoint folder and read it back.

    Like ``materialize`` it cuts the lineage, but wide rows take less room and later
    plans read only the columns they use. All columns are computed, so a row that
    fails a strict parser fails here.
    """
    folder = new_run_folder(df.sparkSession, "step")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def run_concurrently(tasks: dict, workers: int = 4) -> dict:
    """Run independent driver-side steps (each submitting its own Spark jobs) at the same time.

    Spark schedules jobs from several threads together, so small independent
    jobs share the executors instead of waiting for each other.
    """
    from concurrent.futures import ThreadPoolExecutor

    if workers <= 1 or len(tasks) <= 1:
        return {name: task() for name, task in tasks.items()}
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}

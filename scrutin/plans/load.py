"""The load job: raw deliveries to staging to a published warehouse snapshot.

A load replaces the four staging tables, builds the new warehouse version
from the staged rows and the stored version (new dimension members only,
ids kept; facts upserted), checks the key rules and publishes all nine
tables or none. Rerunning a load on the same input changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from scrutin.plans import marts as M
from scrutin.plans.staging import Scope, StagedSources, jobseeker_count_quarantine, read_sources, stage_all
from scrutin.plans.warehouse import Warehouse, build_batch
from scrutin.schemas import WAREHOUSE_TABLES
from scrutin.session import materialize, run_concurrently, write_step
from scrutin.sources.readers import RawSources
from scrutin.sources.store import VersionedTable, WarehouseStore

TABLE_COUNT_SCHEMA = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])
MART_COUNT_SCHEMA = StructType([StructField("mart_name", StringType()), StructField("row_count", LongType())])
STAGED_COUNT_SCHEMA = StructType([StructField("source", StringType()), StructField("rows", LongType())])



@dataclass
class LoadResult:
    snapshot: int
    staged_rows: dict[str, int]
    table_rows: dict[str, int]


def write_staging(spark: SparkSession, store: WarehouseStore, staged: StagedSources) -> tuple[StagedSources, dict[str, int]]:
    """Replace the staging tables with a new version and return them read back, with the rows written.

    Reading the written tables back cuts the lineage: the warehouse build reuses
    each staged table several times without recomputing the scoping joins. The
    four writes run concurrently.
    """
    tables = {name: store.staging(name) for name in staged.tables()}
    writes = {name: (lambda name=name, df=df: tables[name].write(df, f"staged_{name}")) for name, df in staged.tables().items()}
    counts = run_concurrently(writes, 4)
    back = {name: table.read() for name, table in tables.items()}
    return (
        StagedSources(
            turnout=back["general_results"],
            candidates=back.get("candidats_results"),
            crime=back.get("delinquance"),
            jobseekers=back.get("demandeurs_emploi"),
        ),
        counts,
    )


def load_warehouse(
    spark: SparkSession, sources: RawSources, store: WarehouseStore, scope: Scope = Scope()
) -> LoadResult:
    """Stage the given sources and publish the next warehouse snapshot, all or nothing."""
    staged, staged_rows = write_staging(spark, store, stage_all(spark, sources, scope, keep_keys=write_step))
    if sources.jobseekers:
        raw = read_sources(spark, sources)
        store.quarantine("demandeurs_emploi").write(
            jobseeker_count_quarantine(raw["jobseekers"], staged.turnout, scope), "quarantine"
        )
    dimensions, batches = build_batch(staged, store.stored(), keep=materialize, workers=4)
    snapshot, table_rows = store.publish(dimensions, batches)
    return LoadResult(snapshot, staged_rows, table_rows)


def table_counts(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame([(t, int(counts[t])) for t in WAREHOUSE_TABLES], TABLE_COUNT_SCHEMA)


CHANGE_SCHEMA = "table_name string, rows_before bigint, inserted bigint, changed bigint, rows_after bigint, total bigint"
# The measure of each fact that a change report adds up.
TOTALS = {"fact_turnout": "inscrits", "fact_votes": "voix", "fact_crime": "nombre", "fact_jobseekers": "nb_demandeurs"}


def change_report(spark: SparkSession, store: WarehouseStore, before: LoadResult, after: LoadResult) -> DataFrame:
    """What each warehouse table gained and changed between two loads, with the total of each fact's measure after both."""
    changes, warehouse = store.changes(before.snapshot, after.snapshot), store.version(after.snapshot).tables()
    sums = run_concurrently({t: (lambda t=t, c=c: warehouse[t].agg(F.sum(c)).first()[0]) for t, c in TOTALS.items()})
    rows = [(t, before.table_rows[t], *changes[t], after.table_rows[t], sums.get(t)) for t in WAREHOUSE_TABLES]
    return spark.createDataFrame(rows, CHANGE_SCHEMA)


MART_ORDER = (
    "mart_turnout", "mart_winner", "mart_features", "mart_crime", "mart_enriched", "mart_unemployment", "mart_final"
)


def materialize_marts(spark: SparkSession, warehouse: Warehouse, out_root: str) -> dict[str, int]:
    """Recompute and store the seven marts, each after the marts it reads, each replaced whole.

    Each mart is a versioned table: a new version becomes current once fully
    written. Later marts read the stored earlier ones, so every mart is
    computed once.
    """
    root = out_root.rstrip("/")
    counts: dict[str, int] = {}

    def store(name: str, df: DataFrame) -> DataFrame:
        table = VersionedTable(spark, f"{root}/{name}")
        counts[name] = table.write(df, name)
        return table.read()

    turnout = store("mart_turnout", M.mart_turnout(warehouse))
    winner = store("mart_winner", M.mart_winner(warehouse))
    features = store("mart_features", M.mart_features(turnout, winner))
    crime = store("mart_crime", M.mart_crime(warehouse))
    enriched = store("mart_enriched", M.mart_enriched(features, crime))
    unemployment = store("mart_unemployment", M.mart_unemployment(warehouse))
    store("mart_final", M.mart_final(enriched, unemployment))
    return counts


def mart_counts(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame([(m, int(counts[m])) for m in MART_ORDER], MART_COUNT_SCHEMA)

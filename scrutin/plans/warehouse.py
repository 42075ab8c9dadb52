"""Warehouse: dimensions with stable surrogate ids and merged facts.

Each builder takes a staged table and the stored version of its target (an
empty frame on a first load) and returns the new version. Duplicates are
merged before any join, so joins see one row per key.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrutin.functions.text import parse_election_id
from scrutin.operators.merge import insert_missing_members, update_members, upsert
from scrutin.operators.relational import (
    distinct_keys,
    filter_nonempty_key,
    lookup_keys,
    merge_by_max,
    merge_votes,
    one_row_per_key,
)
from scrutin.plans.staging import StagedSources
from scrutin.session import run_concurrently
from scrutin.schemas import (
    CANDIDATE_ATTRIBUTES,
    CRIME_ATTRIBUTES,
    FACT_KEYS,
    STATION_ATTRIBUTES,
    TURNOUT_COUNTS,
    TURNOUT_RATIOS,
    WAREHOUSE_SCHEMAS,
)


@dataclass
class Warehouse:
    """The nine warehouse tables."""

    dim_election: DataFrame
    dim_station: DataFrame
    dim_candidate: DataFrame
    fact_turnout: DataFrame
    fact_votes: DataFrame
    dim_crime_indicator: DataFrame
    fact_crime: DataFrame
    dim_jobseeker_segment: DataFrame
    fact_jobseekers: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    @staticmethod
    def empty(spark: SparkSession) -> "Warehouse":
        return Warehouse(**{name: spark.createDataFrame([], schema) for name, schema in WAREHOUSE_SCHEMAS.items()})


@dataclass
class StoredWarehouse:
    """The stored version a load starts from; a None table is empty (first load)."""

    dim_election: DataFrame | None = None
    dim_station: DataFrame | None = None
    dim_candidate: DataFrame | None = None
    fact_turnout: DataFrame | None = None
    fact_votes: DataFrame | None = None
    dim_crime_indicator: DataFrame | None = None
    fact_crime: DataFrame | None = None
    dim_jobseeker_segment: DataFrame | None = None
    fact_jobseekers: DataFrame | None = None

    @staticmethod
    def of(wh: Warehouse) -> "StoredWarehouse":
        return StoredWarehouse(**wh.tables())


def _typed(df: DataFrame, table: str) -> DataFrame:
    schema = WAREHOUSE_SCHEMAS[table]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


# ---------------------------------------------------------------- elections and stations


def election_members(staged_turnout: DataFrame) -> DataFrame:
    """Distinct elections with year, type and round parsed from the id."""
    ids = distinct_keys(staged_turnout, ["id_election"])
    year, kind, round_ = parse_election_id("id_election")
    return ids.select("id_election", year.alias("annee"), kind.alias("election_type"), round_.alias("tour"))


def dim_election(staged_turnout: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Insert unseen elections; stored ones keep their ids."""
    return _typed(insert_missing_members(stored, election_members(staged_turnout), ["id_election"], "election_id"), "dim_election")


def station_members(staged_turnout: DataFrame) -> DataFrame:
    """One geography row per station: the row with the smallest attribute tuple."""
    return one_row_per_key(staged_turnout, "id_brut_miom", STATION_ATTRIBUTES)


def dim_station(staged_turnout: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Insert unseen stations; stored ones keep their ids and attributes."""
    return _typed(insert_missing_members(stored, station_members(staged_turnout), ["id_brut_miom"], "bureau_id"), "dim_station")


# ---------------------------------------------------------------- candidates


def keyed_candidates(staged_candidates: DataFrame) -> DataFrame:
    """Candidate rows with a usable natural key (six bars, an all-empty key, pass)."""
    return filter_nonempty_key(staged_candidates, "candidate_nk")


def candidate_members(staged_candidates: DataFrame) -> DataFrame:
    """One row per natural key with attributes of its smallest raw tuple, spelling kept."""
    return one_row_per_key(keyed_candidates(staged_candidates), "candidate_nk", CANDIDATE_ATTRIBUTES)


def dim_candidate(staged_candidates: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    return _typed(
        insert_missing_members(stored, candidate_members(staged_candidates), ["candidate_nk"], "candidate_id"),
        "dim_candidate",
    )


# ---------------------------------------------------------------- facts of elections


def merged_turnout(staged_turnout: DataFrame) -> DataFrame:
    """Column-wise maxima of counts and ratios per election and station."""
    return merge_by_max(staged_turnout, ["id_election", "id_brut_miom"], TURNOUT_COUNTS + TURNOUT_RATIOS)


def turnout_batch(staged_turnout: DataFrame, elections: DataFrame, stations: DataFrame) -> DataFrame:
    merged = merged_turnout(staged_turnout)
    keyed = lookup_keys(merged, elections, "id_election", "election_id")
    keyed = lookup_keys(keyed, stations, "id_brut_miom", "bureau_id")
    return _typed(keyed, "fact_turnout")


def merged_votes(staged_candidates: DataFrame) -> DataFrame:
    """Votes summed (NULL as 0) and position and shares maximized per election, station and key."""
    return merge_votes(
        keyed_candidates(staged_candidates),
        ["id_election", "id_brut_miom", "candidate_nk"],
        ["voix"],
        ["no_panneau", "ratio_voix_inscrits", "ratio_voix_exprimes"],
    )


def votes_batch(
    staged_candidates: DataFrame, elections: DataFrame, stations: DataFrame, candidates: DataFrame
) -> DataFrame:
    merged = merged_votes(staged_candidates)
    keyed = lookup_keys(merged, elections, "id_election", "election_id")
    keyed = lookup_keys(keyed, stations, "id_brut_miom", "bureau_id")
    keyed = lookup_keys(keyed, candidates, "candidate_nk", "candidate_id")
    return _typed(keyed, "fact_votes")


# ---------------------------------------------------------------- crime


def indicator_members(staged_crime: DataFrame) -> DataFrame:
    return merge_by_max(staged_crime, ["indicateur"], ["unite_de_compte"])


def dim_crime_indicator(staged_crime: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """One row per exact indicator text; the counting unit follows the latest load, ids are kept."""
    return _typed(update_members(stored, indicator_members(staged_crime), ["indicateur"], "indicateur_id"), "dim_crime_indicator")


def crime_batch(staged_crime: DataFrame, indicators: DataFrame) -> DataFrame:
    merged = merge_by_max(staged_crime, ["indicateur", "code_commune", "annee"], CRIME_ATTRIBUTES)
    return _typed(lookup_keys(merged, indicators, "indicateur", "indicateur_id"), "fact_crime")


# ---------------------------------------------------------------- job seekers

SEGMENT_KEY = ["categorie", "sexe", "tranche_age"]


def dim_jobseeker_segment(staged_jobseekers: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    members = distinct_keys(staged_jobseekers, SEGMENT_KEY)
    return _typed(insert_missing_members(stored, members, SEGMENT_KEY, "segment_id"), "dim_jobseeker_segment")


def jobseekers_batch(staged_jobseekers: DataFrame, segments: DataFrame) -> DataFrame:
    merged = merge_by_max(staged_jobseekers, ["code_commune", "annee", "trimestre"] + SEGMENT_KEY, ["nb_demandeurs"])
    return _typed(lookup_keys(merged, segments, SEGMENT_KEY, "segment_id"), "fact_jobseekers")


# ---------------------------------------------------------------- all tables


def build_batch(
    staged: StagedSources,
    stored: StoredWarehouse | None = None,
    keep: Callable[[DataFrame], DataFrame] | None = None,
    workers: int = 1,
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """What one staged batch gives: whole new dimensions, and the facts of the batch alone.

    Tables of skipped sources are absent. ``keep`` materializes each new dimension
    before the facts look ids up in it, so a dimension is computed once however
    many facts read it; the dimensions are independent and are built ``workers`` at a time.
    """
    stored = stored or StoredWarehouse()
    keep = keep or (lambda df: df)
    tasks = {
        "dim_election": lambda: keep(dim_election(staged.turnout, stored.dim_election)),
        "dim_station": lambda: keep(dim_station(staged.turnout, stored.dim_station)),
    }
    if staged.candidates is not None:
        tasks["dim_candidate"] = lambda: keep(dim_candidate(staged.candidates, stored.dim_candidate))
    if staged.crime is not None:
        tasks["dim_crime_indicator"] = lambda: keep(dim_crime_indicator(staged.crime, stored.dim_crime_indicator))
    if staged.jobseekers is not None:
        tasks["dim_jobseeker_segment"] = lambda: keep(dim_jobseeker_segment(staged.jobseekers, stored.dim_jobseeker_segment))
    dims = run_concurrently(tasks, workers)
    elections, stations = dims["dim_election"], dims["dim_station"]
    facts = {"fact_turnout": turnout_batch(staged.turnout, elections, stations)}
    if staged.candidates is not None:
        facts["fact_votes"] = votes_batch(staged.candidates, elections, stations, dims["dim_candidate"])
    if staged.crime is not None:
        facts["fact_crime"] = crime_batch(staged.crime, dims["dim_crime_indicator"])
    if staged.jobseekers is not None:
        facts["fact_jobseekers"] = jobseekers_batch(staged.jobseekers, dims["dim_jobseeker_segment"])
    return dims, facts


def build_warehouse(
    spark: SparkSession,
    staged: StagedSources,
    stored: StoredWarehouse | None = None,
    keep: Callable[[DataFrame], DataFrame] | None = None,
    workers: int = 1,
) -> Warehouse:
    """Apply one staged batch to the stored warehouse; skipped sources leave their tables as stored.

    Facts of the batch's keys take its values and are never added to them. Without a
    stored version the batch is a first load into an empty warehouse.
    """
    dims, facts = build_batch(staged, stored, keep, workers)
    tables = Warehouse.empty(spark).tables()
    old = {f.name: getattr(stored, f.name) for f in fields(StoredWarehouse)} if stored else {}
    tables |= {name: df for name, df in old.items() if df is not None}
    merged = {name: upsert(old.get(name), batch, FACT_KEYS[name][0]) for name, batch in facts.items()}
    return Warehouse(**(tables | dims | merged))

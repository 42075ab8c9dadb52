"""Staging: scope the raw deliveries to one area and clean their codes.

The scope is a department and a commune-name pattern. Turnout rows are
scoped directly; candidate rows by the scoped stations and crime and
job-seeker rows by the scoped communes, each through a semi-join, so the key
sets stay on the executors. ``department=None`` and ``pattern=None`` keep the
whole country.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrutin.functions.text import (
    candidate_key,
    is_plain_number,
    lenient_int,
    pad_code,
    pad_literal,
    parse_period,
    strict_int,
)
from scrutin.operators.relational import distinct_keys, filter_regex, filter_segment, filter_whitelist, semi_join_scope
from scrutin.schemas import (
    CANDIDATE_SCHEMA,
    CRIME_SCHEMA,
    JOBSEEKER_CSV_HEADERS,
    JOBSEEKER_SCHEMA,
    STAGED_JOBSEEKER_COLUMNS,
    TURNOUT_SCHEMA,
)
from scrutin.session import run_concurrently, write_step
from scrutin.sources.readers import RawSources, read_raw, scan_csv

DEFAULT_DEPARTMENT = "69"
DEFAULT_PATTERN = "^Lyon"

# Job-seeker segment family kept by staging: raw data, category ABC, both
# sexes together, and three age bands.
JOBSEEKER_SEGMENT = {
    "type_donnees": "Brutes",
    "categorie": "ABC",
    "sexe": "Total",
    "tranche_age": ["Total", "Moins de 25 ans", "50 ans et plus"],
}


@dataclass(frozen=True)
class Scope:
    """Area kept by staging. ``None`` in a field disables that test."""

    department: str | None = DEFAULT_DEPARTMENT
    pattern: str | None = DEFAULT_PATTERN
    elections: tuple[str, ...] | None = None

    @staticmethod
    def country() -> "Scope":
        return Scope(None, None, None)


def _department_filter(df: DataFrame, department: str | None) -> DataFrame:
    if department is None:
        return df
    return df.where(F.col("code_departement") == F.lit(pad_literal(department, 2)))


def pad_codes(df: DataFrame, widths: dict[str, int]) -> DataFrame:
    return df.withColumns({c: pad_code(c, w) for c, w in widths.items() if c in df.columns})


def stage_turnout(general: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Turnout rows of the scope with department, commune and station codes padded.

    The department test uses the raw code, before padding, so a stored '1' never
    matches '01'; it is a plain equality the Parquet scan evaluates.
    """
    df = _department_filter(general, scope.department)
    df = filter_regex(df, "libelle_commune", scope.pattern)
    df = filter_whitelist(df, "id_election", scope.elections)
    return pad_codes(df, {"code_departement": 2, "code_commune": 5, "code_bv": 4})


def stage_candidates(candidates: DataFrame, staged_turnout: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Candidate rows of the scoped stations, codes padded, with ``candidate_nk`` added.

    Rows are scoped by station only: a contest absent from turnout still stages.
    """
    df = _department_filter(candidates, scope.department)
    df = filter_whitelist(df, "id_election", scope.elections)
    df = semi_join_scope(df, staged_turnout, "id_brut_miom")
    df = pad_codes(df, {"code_departement": 2, "code_commune": 5, "code_bv": 4})
    return df.withColumn("candidate_nk", candidate_key(df.columns))


def turnout_communes(staged_turnout: DataFrame) -> DataFrame:
    """Distinct padded commune codes of staged turnout."""
    return staged_turnout.select("code_commune").where(F.col("code_commune").isNotNull()).distinct()


def stage_crime(crime: DataFrame, staged_turnout: DataFrame) -> DataFrame:
    """Crime rows of the scoped communes, the commune code renamed and padded.

    Rows are matched on the raw ``CODGEO_2025``, so a code that lost its leading
    zero does not match. A missing or malformed year fails the job.
    """
    communes = turnout_communes(staged_turnout).withColumnRenamed("code_commune", "CODGEO_2025")
    df = semi_join_scope(crime, communes, "CODGEO_2025")
    df = df.withColumn("CODGEO_2025", pad_code("CODGEO_2025", 5)).withColumnRenamed("CODGEO_2025", "code_commune")
    df = df.withColumn("annee", strict_int("annee", "crime year"))
    return df.select(
        "code_commune", "annee", "indicateur", "unite_de_compte", "nombre", "taux_pour_mille", "est_diffuse",
        "insee_pop", "insee_pop_millesime", "insee_log", "insee_log_millesime", "complement_info_nombre",
        "complement_info_taux",
    )


def scope_jobseekers(jobseekers: DataFrame, staged_turnout: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Job-seeker rows kept by staging, codes padded first, before any parsing."""
    df = jobseekers.drop("code_epci") if "code_epci" in jobseekers.columns else jobseekers
    df = pad_codes(df, {"code_departement": 2, "code_commune": 5})
    df = _department_filter(df, scope.department)
    df = semi_join_scope(df, turnout_communes(staged_turnout), "code_commune")
    return filter_segment(df, JOBSEEKER_SEGMENT)


def parse_jobseekers(scoped: DataFrame) -> DataFrame:
    """Period and count of scoped job-seeker rows; an unparsable period fails the job."""
    year, quarter = parse_period("periode")
    df = scoped.withColumns({"annee": year, "trimestre": quarter, "nb_demandeurs": lenient_int("nb_demandeurs")})
    return df.select(*STAGED_JOBSEEKER_COLUMNS)


def stage_jobseekers(jobseekers: DataFrame, staged_turnout: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Job seekers of the scoped communes in one segment family, period and count parsed."""
    return parse_jobseekers(scope_jobseekers(jobseekers, staged_turnout, scope))


def jobseeker_count_quarantine(jobseekers: DataFrame, staged_turnout: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Staged job-seeker rows whose count text is NULL or not a plain number, with that text.

    These rows still stage with a count of 0; the quarantine keeps the original
    text apart for review.
    """
    scoped = scope_jobseekers(jobseekers, staged_turnout, scope)
    bad = scoped.where(~is_plain_number("nb_demandeurs"))
    return bad.select("periode", "code_commune", "tranche_age", F.col("nb_demandeurs").alias("raw_value"))


@dataclass
class StagedSources:
    """The four staged tables of one load; any may be None when its source was skipped."""

    turnout: DataFrame
    candidates: DataFrame | None = None
    crime: DataFrame | None = None
    jobseekers: DataFrame | None = None

    def tables(self) -> dict[str, DataFrame]:
        out = {
            "general_results": self.turnout,
            "candidats_results": self.candidates,
            "delinquance": self.crime,
            "demandeurs_emploi": self.jobseekers,
        }
        return {k: v for k, v in out.items() if v is not None}


def read_jobseekers(spark: SparkSession, path: str) -> DataFrame:
    """The job-seeker delivery: a ``.csv`` with the published headers and ``;`` between fields, or else Parquet."""
    if path.lower().endswith(".csv"):
        return scan_csv(spark, path, columns=list(JOBSEEKER_CSV_HEADERS), rename=JOBSEEKER_CSV_HEADERS)
    return read_raw(spark, path, JOBSEEKER_SCHEMA)


def read_sources(spark: SparkSession, sources: RawSources) -> dict[str, DataFrame | None]:
    """Lazy scans of the raw deliveries with their declared schemas."""
    return {
        "turnout": read_raw(spark, sources.turnout, TURNOUT_SCHEMA) if sources.turnout else None,
        "candidates": read_raw(spark, sources.candidates, CANDIDATE_SCHEMA) if sources.candidates else None,
        "crime": read_raw(spark, sources.crime, CRIME_SCHEMA) if sources.crime else None,
        "jobseekers": read_jobseekers(spark, sources.jobseekers) if sources.jobseekers else None,
    }


def stage_all(
    spark: SparkSession,
    sources: RawSources,
    scope: Scope = Scope(),
    keep: Callable[[DataFrame], DataFrame] | None = None,
    workers: int = 1,
    keep_keys: Callable[[DataFrame], DataFrame] | None = None,
) -> StagedSources:
    """Stage every given source on one scope.

    Without ``keep`` the result is lazy. With it, staged turnout is kept first
    and the other sources, which are scoped by it, are kept concurrently.
    ``keep_keys`` (by default ``keep``) stores the stations that scope the candidates:
    a key set of known, small size spares their wide rows a shuffle.
    """
    keep_keys = keep_keys or keep
    raw = read_sources(spark, sources)
    keep = keep or (lambda df: df)
    turnout = keep(stage_turnout(raw["turnout"], scope))
    tasks = {}
    if raw["candidates"] is not None:
        stations = keep_keys(distinct_keys(turnout, ["id_brut_miom"])) if keep_keys else turnout
        tasks["candidates"] = lambda: keep(stage_candidates(raw["candidates"], stations, scope))
    if raw["crime"] is not None:
        tasks["crime"] = lambda: keep(stage_crime(raw["crime"], turnout))
    if raw["jobseekers"] is not None:
        tasks["jobseekers"] = lambda: keep(stage_jobseekers(raw["jobseekers"], turnout, scope))
    done = run_concurrently(tasks, workers)
    return StagedSources(turnout=turnout, **done)


def load_counts(staged: StagedSources) -> DataFrame:
    """Rows staged per source, repeats counted each time."""
    parts = [df.select(F.lit(name).alias("source")).groupBy("source").count() for name, df in staged.tables().items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumnRenamed("count", "rows")


def quick_import(
    spark: SparkSession, sources: RawSources, department: str | None = DEFAULT_DEPARTMENT, pattern: str | None = DEFAULT_PATTERN
) -> dict[str, DataFrame]:
    """Looser extract for exploration: source headers kept, all sexes and ages.

    Turnout is filtered by department and commune name, the others are scoped to
    its communes or stations, and job seekers to raw data of category ABC. Only
    ``code_commune`` is padded and no candidate key is built.
    """
    raw = read_sources(spark, sources)
    turnout = filter_regex(_department_filter(raw["turnout"], department), "libelle_commune", pattern)
    turnout = turnout.withColumn("code_commune", pad_code("code_commune", 5))
    out = {"stg_general_results": turnout}
    # stored key sets have a known, small size, so the wide rows they scope need no shuffle
    stations, communes = write_step(distinct_keys(turnout, ["id_brut_miom"])), write_step(turnout_communes(turnout))
    if raw["candidates"] is not None:
        out["stg_candidats_results"] = semi_join_scope(raw["candidates"], stations, "id_brut_miom").withColumn(
            "code_commune", pad_code("code_commune", 5)
        )
    if raw["crime"] is not None:
        crime = raw["crime"].withColumn("CODGEO_2025", pad_code("CODGEO_2025", 5))
        out["stg_delinquance"] = semi_join_scope(crime, communes.withColumnRenamed("code_commune", "CODGEO_2025"), "CODGEO_2025")
    if raw["jobseekers"] is not None:
        js = filter_segment(raw["jobseekers"], {c: JOBSEEKER_SEGMENT[c] for c in ("type_donnees", "categorie")})
        js = js.withColumn("code_commune", pad_code("code_commune", 5))
        out["stg_demandeurs_emploi"] = semi_join_scope(js, communes, "code_commune")
    return out


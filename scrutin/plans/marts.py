"""Marts: denormalized feature tables derived from the warehouse.

The seven marts compose into one Catalyst plan: turnout with its dimensions,
winner and runner-up per contest, the feature table, crime and unemployment
pivots, and their previous-year joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scrutin.functions.numeric import margin
from scrutin.operators.relational import lag_join, left_enrich, pivot_max, role_join, star_join
from scrutin.plans.warehouse import Warehouse

MART_TURNOUT_COLUMNS = [
    "id_election", "annee", "election_type", "tour", "id_brut_miom", "code_departement", "code_commune",
    "libelle_commune", "code_bv", "code_circonscription", "libelle_circonscription", "inscrits", "votants",
    "abstentions", "blancs", "nuls", "exprimes", "taux_participation", "taux_abstention",
    "taux_exprimes_sur_votants",
]

# Crime indicators carried by the marts: exact indicator text and column name part.
CRIME_INDICATORS = {
    "Violences sexuelles": "violences_sexuelles",
    "Cambriolages de logement": "cambriolages",
    "Vols de véhicule": "vols_vehicule",
    "Usage de stupéfiants": "stupefiants",
}
CRIME_MEASURES = {"taux_pour_mille": "delinq_{}_taux", "nombre": "delinq_{}_nombre"}
CRIME_COLUMNS = [template.format(name) for name in CRIME_INDICATORS.values() for template in CRIME_MEASURES.values()]

# Age bands of the unemployment mart and their column names.
UNEMPLOYMENT_BANDS = {
    "Total": "chomage_abc_total",
    "Moins de 25 ans": "chomage_abc_moins25",
    "50 ans et plus": "chomage_abc_50plus",
}
UNEMPLOYMENT_COLUMNS = list(UNEMPLOYMENT_BANDS.values())

FEATURE_COLUMNS = MART_TURNOUT_COLUMNS + [
    "winner_nuance", "winner_ratio_exprimes", "margin_ratio_exprimes", "nb_candidates"
]
ENRICHED_COLUMNS = FEATURE_COLUMNS + CRIME_COLUMNS
FINAL_COLUMNS = ENRICHED_COLUMNS + UNEMPLOYMENT_COLUMNS

WINNER_COLUMNS = [
    "id_election", "id_brut_miom", "libelle_commune", "code_bv", "nb_candidates",
    "winner_candidate_id", "winner_nom", "winner_prenom", "winner_nuance", "winner_voix", "winner_ratio_exprimes",
    "runnerup_candidate_id", "runnerup_nom", "runnerup_prenom", "runnerup_nuance", "runnerup_voix",
    "runnerup_ratio_exprimes", "margin_voix", "margin_ratio_exprimes",
]


def mart_turnout(wh: Warehouse) -> DataFrame:
    """Turnout per election and station with election and station attributes; rates copied."""
    joined = star_join(wh.fact_turnout, [(wh.dim_election, "election_id"), (wh.dim_station, "bureau_id")])
    renamed = joined.withColumnsRenamed(
        {
            "ratio_votants_inscrits": "taux_participation",
            "ratio_abstentions_inscrits": "taux_abstention",
            "ratio_exprimes_votants": "taux_exprimes_sur_votants",
        }
    )
    return renamed.select(*MART_TURNOUT_COLUMNS)


def rank_in_group(votes: DataFrame) -> DataFrame:
    """Number each contest's candidates by votes (NULL last), then candidate id; add the candidate count.

    The window is partitioned by contest, whose size is its number of
    candidates, so one shuffle serves both the rank and the count.
    """
    contest = Window.partitionBy("election_id", "bureau_id")
    ordered = contest.orderBy(F.desc_nulls_last("voix"), F.asc("candidate_id"))
    return votes.withColumns({"_rank": F.row_number().over(ordered), "nb_candidates": F.count(F.lit(1)).over(contest)})


def mart_winner(wh: Warehouse) -> DataFrame:
    """Winner and runner-up per contest with the candidate count and both margins."""
    ranked = rank_in_group(wh.fact_votes.select("election_id", "bureau_id", "candidate_id", "voix", "ratio_voix_exprimes"))
    top = ranked.where(F.col("_rank") <= 2)

    def role(r: int):
        return F.max(F.when(F.col("_rank") == r, F.col("candidate_id")))

    def role_of(r: int, column: str):
        return F.max(F.when(F.col("_rank") == r, F.col(column)))

    contests = top.groupBy("election_id", "bureau_id").agg(
        F.max("nb_candidates").cast("bigint").alias("nb_candidates"),
        role(1).alias("winner_candidate_id"),
        role_of(1, "voix").alias("winner_voix"),
        role_of(1, "ratio_voix_exprimes").alias("winner_ratio_exprimes"),
        role(2).alias("runnerup_candidate_id"),
        role_of(2, "voix").alias("runnerup_voix"),
        role_of(2, "ratio_voix_exprimes").alias("runnerup_ratio_exprimes"),
    )
    named = role_join(
        contests,
        wh.dim_candidate,
        "candidate_id",
        {"winner_candidate_id": "winner_", "runnerup_candidate_id": "runnerup_"},
        ["nom", "prenom", "nuance"],
    )
    out = (
        named.join(wh.dim_election.select("election_id", "id_election"), "election_id", "inner")
        .join(wh.dim_station.select("bureau_id", "id_brut_miom", "libelle_commune", "code_bv"), "bureau_id", "inner")
        .withColumns(
            {
                "margin_voix": margin("winner_voix", "runnerup_voix"),
                "margin_ratio_exprimes": margin("winner_ratio_exprimes", "runnerup_ratio_exprimes"),
            }
        )
    )
    return out.select(*WINNER_COLUMNS)


def mart_features(turnout: DataFrame, winner: DataFrame) -> DataFrame:
    """Turnout rows with the winning label, share, share margin and candidate count (NULL without votes)."""
    picked = winner.select(
        "id_election", "id_brut_miom", "winner_nuance", "winner_ratio_exprimes", "margin_ratio_exprimes", "nb_candidates"
    )
    return left_enrich(turnout, picked, ["id_election", "id_brut_miom"]).select(*FEATURE_COLUMNS)


def mart_crime(wh: Warehouse) -> DataFrame:
    """Rate and count of four indicators per commune and year; other indicators leave an all-NULL row."""
    named = wh.fact_crime.join(wh.dim_crime_indicator.select("indicateur_id", "indicateur"), "indicateur_id", "inner")
    return pivot_max(named, ["code_commune", "annee"], "indicateur", CRIME_INDICATORS, CRIME_MEASURES)


def mart_enriched(features: DataFrame, crime: DataFrame) -> DataFrame:
    """Feature rows with the commune's crime of exactly the previous year."""
    return lag_join(features, crime, "code_commune", "annee", 1).select(*ENRICHED_COLUMNS)


def mart_unemployment(wh: Warehouse) -> DataFrame:
    """Fourth-quarter category-ABC job seekers of both sexes per commune and year, in three age bands."""
    segments = wh.dim_jobseeker_segment.where((F.col("categorie") == "ABC") & (F.col("sexe") == "Total"))
    rows = wh.fact_jobseekers.where(F.col("trimestre") == 4).join(segments, "segment_id", "inner")
    return pivot_max(rows, ["code_commune", "annee"], "tranche_age", UNEMPLOYMENT_BANDS, {"nb_demandeurs": "{}"})


def mart_final(enriched: DataFrame, unemployment: DataFrame) -> DataFrame:
    """The flagship feature table: enriched rows plus the previous year's unemployment."""
    return lag_join(enriched, unemployment, "code_commune", "annee", 1).select(*FINAL_COLUMNS)


def all_marts(wh: Warehouse) -> dict[str, DataFrame]:
    """The seven marts in dependency order, as lazy frames."""
    turnout = mart_turnout(wh)
    winner = mart_winner(wh)
    features = mart_features(turnout, winner)
    crime = mart_crime(wh)
    enriched = mart_enriched(features, crime)
    unemployment = mart_unemployment(wh)
    final = mart_final(enriched, unemployment)
    return {
        "mart_turnout": turnout,
        "mart_winner": winner,
        "mart_features": features,
        "mart_crime": crime,
        "mart_enriched": enriched,
        "mart_unemployment": unemployment,
        "mart_final": final,
    }

"""Country-wide reports and delivery diagnostics.

These read raw deliveries or the marts of the whole country. Each is a
chain of aggregations whose first stage combines map-side, so a key holding
a large share of rows is reduced before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scrutin.functions.numeric import safe_ratio
from scrutin.functions.text import candidate_key, is_valid_period, normalize_text, pad_code
from scrutin.operators.relational import list_distinct, nonempty
from scrutin.schemas import TURNOUT_COUNTS

CONTEST = ["id_election", "id_brut_miom"]


def list_elections(general: DataFrame, n: int = 30) -> DataFrame:
    """The first n distinct election ids of a turnout delivery, in binary order."""
    return list_distinct(general, "id_election", n)


def duplicate_turnout_keys(general: DataFrame) -> DataFrame:
    """Turnout keys delivered more than once, with their row count and number of distinct versions.

    Keys are counted first, from the key columns alone, so that only rows of repeated
    keys are compared as a whole. There, identical rows collapse in an aggregate over all
    columns (NULLs compare equal), which then feeds a per-key count.
    """
    counted = general.groupBy(*CONTEST).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    repeated = counted.select(*[F.col(c).alias(f"_{c}") for c in CONTEST])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in CONTEST]
    versions = general.join(repeated, same, "left_semi").groupBy(*general.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = versions.groupBy(*CONTEST).agg(
        F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("versions")
    )
    return per_key.where(F.col("rows") > 1)


def candidate_key_variants(candidates: DataFrame) -> DataFrame:
    """Candidate keys that merge several raw spellings of (nom, prenom, nom_tete_liste)."""
    keyed = candidates.select(candidate_key(candidates.columns).alias("candidate_nk"), "nom", "prenom", "nom_tete_liste")
    spellings = keyed.groupBy("candidate_nk", "nom", "prenom", "nom_tete_liste").agg(F.count(F.lit(1)).alias("_n"))
    per_key = spellings.groupBy("candidate_nk").agg(
        F.count(F.lit(1)).cast("bigint").alias("spellings"), F.sum("_n").cast("bigint").alias("rows")
    )
    return per_key.where(F.col("spellings") > 1)


def malformed_periods(jobseekers: DataFrame) -> DataFrame:
    """Job-seeker rows whose period is not a YYYY-Tq quarter, counted by raw text and segment."""
    bad = jobseekers.where(~is_valid_period("periode"))
    return bad.groupBy(F.col("periode").alias("raw_date"), "type_donnees", "categorie").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows")
    )


def contests_without_turnout(staged_candidates: DataFrame, staged_turnout: DataFrame) -> DataFrame:
    """Contests with keyed votes but no turnout row: distinct candidates and summed votes."""
    keyed = staged_candidates.where(nonempty("candidate_nk"))
    orphan = keyed.join(staged_turnout.select(*CONTEST), CONTEST, "left_anti")
    per_candidate = orphan.groupBy(*CONTEST, "candidate_nk").agg(
        F.sum(F.coalesce(F.col("voix").cast("bigint"), F.lit(0).cast("bigint"))).alias("_v")
    )
    return per_candidate.groupBy(*CONTEST).agg(
        F.count(F.lit(1)).cast("bigint").alias("candidates"), F.sum("_v").cast("bigint").alias("votes")
    )


def turnout_consistency(fact_turnout: DataFrame, dim_election: DataFrame, dim_station: DataFrame) -> DataFrame:
    """Merged turnout facts whose counts do not add up, with both gaps."""
    complete = fact_turnout.na.drop(subset=list(TURNOUT_COUNTS))
    c = {k: F.col(k).cast("bigint") for k in TURNOUT_COUNTS}
    gaps = complete.select(
        "election_id",
        "bureau_id",
        (c["votants"] - (c["inscrits"] - c["abstentions"])).alias("gap_votants"),
        (c["exprimes"] - (c["votants"] - c["blancs"] - c["nuls"])).alias("gap_exprimes"),
    ).where((F.col("gap_votants") != 0) | (F.col("gap_exprimes") != 0))
    named = gaps.join(dim_election.select("election_id", "id_election"), "election_id").join(
        dim_station.select("bureau_id", "id_brut_miom"), "bureau_id"
    )
    return named.select("id_election", "id_brut_miom", "gap_votants", "gap_exprimes")


def turnout_by_area(general: DataFrame, area: str, digits: int) -> DataFrame:
    """Turnout per election and padded area code from station facts merged by column maxima."""
    merged = general.groupBy(*CONTEST).agg(
        F.max(pad_code(area, digits)).alias(area),
        F.max("inscrits").alias("inscrits"),
        F.max("votants").alias("votants"),
    )
    both = F.col("inscrits").isNotNull() & F.col("votants").isNotNull()
    per_area = merged.groupBy("id_election", area).agg(
        F.count(F.lit(1)).cast("bigint").alias("stations"),
        F.sum(F.when(both, F.col("inscrits"))).cast("bigint").alias("inscrits"),
        F.sum(F.when(both, F.col("votants"))).cast("bigint").alias("votants"),
    )
    return per_area.withColumn("participation", safe_ratio(F.col("votants") * F.lit(100.0), "inscrits"))


def turnout_by_department(general: DataFrame) -> DataFrame:
    return turnout_by_area(general, "code_departement", 2)


def turnout_by_commune(general: DataFrame) -> DataFrame:
    return turnout_by_area(general, "code_commune", 5)


def votes_by_label(candidates: DataFrame) -> DataFrame:
    """Votes per election and label over merged candidate rows, with the share of the election's votes."""
    keyed = candidates.select(*CONTEST, candidate_key(candidates.columns).alias("candidate_nk"), "voix", "nuance")
    # The empty-key test runs on merged rows: it is a test on the group key, and
    # a filter below the projection would evaluate the key expression twice.
    merged = keyed.groupBy(*CONTEST, "candidate_nk").agg(
        F.sum(F.coalesce(F.col("voix").cast("bigint"), F.lit(0).cast("bigint"))).alias("voix"),
        F.max("nuance").alias("nuance"),
    ).where(F.col("candidate_nk") != "")
    labels = merged.groupBy("id_election", "nuance").agg(F.sum("voix").cast("bigint").alias("votes"))
    total = F.sum("votes").over(Window.partitionBy("id_election"))
    return labels.withColumn("share", safe_ratio(F.col("votes") * F.lit(100.0), total))


def stations_won_by_label(winner: DataFrame) -> DataFrame:
    """Stations won per election and label, and how many of them were unopposed."""
    return winner.groupBy("id_election", "winner_nuance").agg(
        F.count(F.lit(1)).cast("bigint").alias("stations"),
        F.count_if(F.col("nb_candidates") == 1).cast("bigint").alias("unopposed"),
    )


def closest_contests(winner: DataFrame, n: int = 100) -> DataFrame:
    """The n contested stations with the smallest vote margin, ranked from 1.

    ``orderBy`` then ``limit`` plans a per-partition top-n and a merge of the
    partial results, so only n rows per partition ever move.
    """
    contested = winner.where(F.col("runnerup_candidate_id").isNotNull())
    order = [F.col("margin_voix").asc(), F.col("id_election").asc(), F.col("id_brut_miom").asc()]
    top = contested.orderBy(*order).limit(n).select(
        "id_election", "id_brut_miom", "winner_nuance", "runnerup_nuance", "margin_voix"
    )
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "id_election", "id_brut_miom", "winner_nuance", "runnerup_nuance", "margin_voix")



def winner_swings(winner: DataFrame) -> DataFrame:
    """Stations whose winning label changes between the two rounds (``_t1``, ``_t2``) of one election.

    Labels that differ only in case or outer white space are the same; a station needs a label in both rounds.
    """
    part = lambda i: F.regexp_extract("id_election", "(?s)^(.*)_t([12])$", i)
    label = lambda n: F.max(F.when(F.col("round") == n, F.col("winner_nuance"))).alias(f"nuance_t{n}")
    rounds = winner.select(part(1).alias("election"), part(2).alias("round"), "id_brut_miom", "libelle_commune", "winner_nuance")
    stations = rounds.where("round != ''").groupBy("election", "id_brut_miom").agg(
        F.max("libelle_commune").alias("libelle_commune"), label("1"), label("2")
    )
    return stations.where(normalize_text("nuance_t1") != normalize_text("nuance_t2")).where("nuance_t1 IS NOT NULL AND nuance_t2 IS NOT NULL")


def reconcile_votes(general: DataFrame, candidates: DataFrame) -> DataFrame:
    """Per contest of either source, candidate votes against valid votes, and the votes that surplus copies of equal rows add."""
    valid = general.groupBy(*CONTEST).agg(F.max("exprimes").alias("exprimes")).withColumn("in_turnout", F.lit(True))
    voix = F.coalesce(F.col("voix").cast("bigint"), F.lit(0).cast("bigint"))
    different = candidates.groupBy(*candidates.columns).agg(F.count(F.lit(1)).alias("_copies"))
    votes = different.groupBy(*CONTEST).agg(
        F.sum(voix * F.col("_copies")).alias("votes"), F.sum(voix * (F.col("_copies") - 1)).alias("repeated_votes")
    ).withColumn("in_votes", F.lit(True))
    both = valid.join(votes, CONTEST, "full")
    found = [F.coalesce(c, F.lit(False)).alias(c) for c in ("in_turnout", "in_votes")]
    return both.select(*CONTEST, *found, "exprimes", "votes", "repeated_votes", (F.col("votes") - F.col("exprimes")).alias("gap"))

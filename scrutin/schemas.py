"""Declared schemas of the raw sources, the warehouse and its key rules.

Raw sources are read with these schemas rather than inferred ones, so a
delivery with a missing or retyped column fails at the scan.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*groups: tuple[type, tuple[str, ...]]) -> StructType:
    fields = []
    for kind, names in groups:
        fields.extend(StructField(n, kind(), True) for n in names)
    return StructType(fields)


TURNOUT_TEXT = (
    "id_election", "id_brut_miom", "code_departement", "libelle_departement", "code_canton",
    "libelle_canton", "code_commune", "libelle_commune", "code_circonscription",
    "libelle_circonscription", "code_bv",
)
TURNOUT_COUNTS = ("inscrits", "abstentions", "votants", "blancs", "nuls", "exprimes")
TURNOUT_RATIOS = (
    "ratio_abstentions_inscrits", "ratio_votants_inscrits", "ratio_blancs_inscrits",
    "ratio_blancs_votants", "ratio_nuls_inscrits", "ratio_nuls_votants",
    "ratio_exprimes_inscrits", "ratio_exprimes_votants",
)
TURNOUT_SCHEMA = _schema((StringType, TURNOUT_TEXT), (IntegerType, TURNOUT_COUNTS), (DoubleType, TURNOUT_RATIOS))

CANDIDATE_DESCRIPTIVE = (
    "nuance", "sexe", "nom", "prenom", "liste", "libelle_abrege_liste", "libelle_etendu_liste",
    "nom_tete_liste", "binome",
)
CANDIDATE_SCHEMA = _schema(
    (StringType, ("id_election", "id_brut_miom", "code_departement", "code_commune", "code_bv")),
    (IntegerType, ("no_panneau", "voix")),
    (DoubleType, ("ratio_voix_inscrits", "ratio_voix_exprimes")),
    (StringType, CANDIDATE_DESCRIPTIVE),
)

CRIME_SCHEMA = _schema(
    (StringType, ("CODGEO_2025",)),
    (IntegerType, ("annee",)),
    (StringType, ("indicateur", "unite_de_compte")),
    (IntegerType, ("nombre",)),
    (DoubleType, ("taux_pour_mille",)),
    (StringType, ("est_diffuse",)),
    (IntegerType, ("insee_pop", "insee_pop_millesime", "insee_log", "insee_log_millesime")),
    (DoubleType, ("complement_info_nombre", "complement_info_taux")),
)
CRIME_ATTRIBUTES = (
    "nombre", "taux_pour_mille", "est_diffuse", "insee_pop", "insee_pop_millesime", "insee_log",
    "insee_log_millesime", "complement_info_nombre", "complement_info_taux",
)

JOBSEEKER_TEXT = (
    "periode", "code_region", "region", "code_departement", "departement", "code_commune", "commune",
    "type_donnees", "categorie", "sexe", "tranche_age", "nb_demandeurs", "code_epci",
)
JOBSEEKER_SCHEMA = _schema((StringType, JOBSEEKER_TEXT))

# Headers of the job-seeker CSV as published, mapped to the staging names.
JOBSEEKER_CSV_HEADERS = {
    "Date": "periode",
    "Code région": "code_region",
    "Région": "region",
    "Code département": "code_departement",
    "Département": "departement",
    "Code commune": "code_commune",
    "Commune": "commune",
    "Type de données": "type_donnees",
    "Catégorie": "categorie",
    "Sexe": "sexe",
    "Tranche d'âge": "tranche_age",
    "Nombre de demandeurs d'emploi": "nb_demandeurs",
}

RAW_SCHEMAS = {
    "general_results": TURNOUT_SCHEMA,
    "candidats_results": CANDIDATE_SCHEMA,
    "delinquance": CRIME_SCHEMA,
    "inscrits_chomage": JOBSEEKER_SCHEMA,
    "general_results_late": TURNOUT_SCHEMA,
    "candidats_results_late": CANDIDATE_SCHEMA,
}

# Staged job seekers, in output order.
STAGED_JOBSEEKER_COLUMNS = (
    "periode", "annee", "trimestre", "code_region", "region", "code_departement", "departement",
    "code_commune", "commune", "type_donnees", "categorie", "sexe", "tranche_age", "nb_demandeurs",
)

# ------------------------------------------------------------------ warehouse

STATION_ATTRIBUTES = (
    "code_departement", "libelle_departement", "code_commune", "libelle_commune", "code_bv",
    "code_circonscription", "libelle_circonscription", "code_canton", "libelle_canton",
)
CANDIDATE_ATTRIBUTES = (
    "sexe", "nom", "prenom", "nuance", "liste", "libelle_abrege_liste", "libelle_etendu_liste",
    "nom_tete_liste", "binome",
)

WAREHOUSE_SCHEMAS = {
    "dim_election": _schema(
        (LongType, ("election_id",)), (StringType, ("id_election",)), (IntegerType, ("annee",)),
        (StringType, ("election_type",)), (IntegerType, ("tour",)),
    ),
    "dim_station": _schema((LongType, ("bureau_id",)), (StringType, ("id_brut_miom",) + STATION_ATTRIBUTES)),
    "dim_candidate": _schema((LongType, ("candidate_id",)), (StringType, ("candidate_nk",) + CANDIDATE_ATTRIBUTES)),
    "fact_turnout": _schema(
        (LongType, ("election_id", "bureau_id")), (IntegerType, TURNOUT_COUNTS), (DoubleType, TURNOUT_RATIOS)
    ),
    "fact_votes": _schema(
        (LongType, ("election_id", "bureau_id", "candidate_id")), (IntegerType, ("no_panneau",)),
        (LongType, ("voix",)), (DoubleType, ("ratio_voix_inscrits", "ratio_voix_exprimes")),
    ),
    "dim_crime_indicator": _schema(
        (LongType, ("indicateur_id",)), (StringType, ("indicateur", "unite_de_compte"))
    ),
    "fact_crime": _schema(
        (LongType, ("indicateur_id",)), (StringType, ("code_commune",)), (IntegerType, ("annee", "nombre")),
        (DoubleType, ("taux_pour_mille",)), (StringType, ("est_diffuse",)),
        (IntegerType, ("insee_pop", "insee_pop_millesime", "insee_log", "insee_log_millesime")),
        (DoubleType, ("complement_info_nombre", "complement_info_taux")),
    ),
    "dim_jobseeker_segment": _schema(
        (LongType, ("segment_id",)), (StringType, ("categorie", "sexe", "tranche_age"))
    ),
    "fact_jobseekers": _schema(
        (StringType, ("code_commune",)), (IntegerType, ("annee", "trimestre")), (LongType, ("segment_id",)),
        (LongType, ("nb_demandeurs",)),
    ),
}

WAREHOUSE_TABLES = tuple(WAREHOUSE_SCHEMAS)

# Key rules of the warehouse: (id column or None, natural key) for dimensions,
# key and foreign keys for facts.
DIMENSION_KEYS = {
    "dim_election": ("election_id", ("id_election",)),
    "dim_station": ("bureau_id", ("id_brut_miom",)),
    "dim_candidate": ("candidate_id", ("candidate_nk",)),
    "dim_crime_indicator": ("indicateur_id", ("indicateur",)),
    "dim_jobseeker_segment": ("segment_id", ("categorie", "sexe", "tranche_age")),
}
FACT_KEYS = {
    "fact_turnout": (("election_id", "bureau_id"), {"election_id": "dim_election", "bureau_id": "dim_station"}),
    "fact_votes": (
        ("election_id", "bureau_id", "candidate_id"),
        {"election_id": "dim_election", "bureau_id": "dim_station", "candidate_id": "dim_candidate"},
    ),
    "fact_crime": (("indicateur_id", "code_commune", "annee"), {"indicateur_id": "dim_crime_indicator"}),
    "fact_jobseekers": (
        ("code_commune", "annee", "trimestre", "segment_id"), {"segment_id": "dim_jobseeker_segment"}
    ),
}

# Facts are stored by election or year, so that a load rewrites only those that it delivers.
FACT_PARTITIONS = {"fact_turnout": "election_id", "fact_votes": "election_id", "fact_crime": "annee", "fact_jobseekers": "annee"}

"""Small raw deliveries built by the tests, written as Parquet folders.

All names, codes and counts here are made up for the tests.
"""

from __future__ import annotations

from scrutin.schemas import CANDIDATE_SCHEMA, CRIME_SCHEMA, JOBSEEKER_SCHEMA, TURNOUT_SCHEMA

SCHEMAS = {
    "general_results": TURNOUT_SCHEMA,
    "candidats_results": CANDIDATE_SCHEMA,
    "delinquance": CRIME_SCHEMA,
    "inscrits_chomage": JOBSEEKER_SCHEMA,
    "general_results_late": TURNOUT_SCHEMA,
    "candidats_results_late": CANDIDATE_SCHEMA,
    "delinquance_late": CRIME_SCHEMA,
    "inscrits_chomage_late": JOBSEEKER_SCHEMA,
}


def rows(table: str, records: list[dict]) -> list[tuple]:
    names = SCHEMAS[table].fieldNames()
    return [tuple(r.get(n) for n in names) for r in records]


def write_folder(spark, folder: str, tables: dict[str, list[dict]]) -> str:
    for table, records in tables.items():
        df = spark.createDataFrame(rows(table, records), SCHEMAS[table])
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{table}.parquet")
    return folder


def turnout(election, station, name, inscrits, ratio, dep="69", commune="69123"):
    return {
        "id_election": election, "id_brut_miom": station, "code_departement": dep, "code_commune": commune,
        "libelle_commune": name, "inscrits": inscrits, "ratio_votants_inscrits": ratio,
    }


def candidate(election, station, nom, nuance, voix, share, dep="69"):
    return {
        "id_election": election, "id_brut_miom": station, "code_departement": dep, "nom": nom, "nuance": nuance,
        "voix": voix, "ratio_voix_exprimes": share,
    }


def crime(year, indicator, count, rate, commune="69123"):
    return {"CODGEO_2025": commune, "annee": year, "indicateur": indicator, "nombre": count, "taux_pour_mille": rate}


def jobseekers(period, category, sex, age, count, commune="69123", dep="69", kind="Brutes"):
    return {
        "periode": period, "code_departement": dep, "code_commune": commune, "type_donnees": kind,
        "categorie": category, "sexe": sex, "tranche_age": age, "nb_demandeurs": count,
    }


GOLDEN = {
    "general_results": [
        turnout("2022_legi_t1", "A", "Lyon", 1000, 60.0),
        turnout("2022_legi_t1", "A", "Lyon", 990, 61.5),
        turnout("2022_legi_t1", "B", "LYON", 800, 50.0),
        turnout("2024_legi_t2", "A", "Lyon", 1000, 70.0),
        turnout("2021_regi_t1", "B", "LYON", 800, 30.0),
        turnout("2022_legi_t1", "C", "Bron", 500, 40.0, commune="69029"),
        turnout("2022_legi_t1", "D", "Lyons-la-Forêt", 500, 40.0, dep="27", commune="27100"),
    ],
    "candidats_results": [
        candidate("2022_legi_t1", "A", "Alpha", "ENS", 200, 34.5),
        candidate("2022_legi_t1", "A", "ALPHA", "ENS", 100, 17.25),
        candidate("2022_legi_t1", "A", "Beta", "NUP", 280, 48.25),
        candidate("2022_legi_t1", "B", "Beta", "NUP", 190, 50.0),
        candidate("2022_legi_t1", "B", "Alpha", "ENS", 190, 50.0),
        candidate("2024_legi_t2", "A", "Gamma", "UG", None, None),
        candidate("2024_legi_t2", "B", "Gamma", "UG", 50, 100.0),
        candidate("2022_legi_t1", "C", "Alpha", "ENS", 10, 100.0),
    ],
    "delinquance": [
        crime(2021, "Cambriolages de logement", 3000, 9.5),
        crime(2021, "Cambriolages de logement", 2900, 9.75),
        crime(2022, "Cambriolages de logement", 3500, 11.0),
        crime(2023, "Escroqueries", 10, 0.5),
    ],
    "inscrits_chomage": [
        jobseekers("2021-T4", "ABC", "Total", "Total", "40000"),
        jobseekers("2021-T3", "ABC", "Total", "Total", "99999"),
        jobseekers("2021-T4", "ABC", "Total", "Moins de 25 ans", "ND"),
        jobseekers("2023-T4", "ABC", "Total", "Total", "38000.9"),
        jobseekers("2021-T4", "ABC", "Femmes", "Total", "21000"),
        jobseekers("bad", "A", "Total", "Total", "1"),
    ],
}

SECOND_BATCH = {
    "general_results_late": [turnout("2022_legi_t1", "A", "Lyon 1er", 900, None)],
    "candidats_results_late": [candidate("2022_legi_t1", "A", "Aaa", "DIV", 300, None)],
}

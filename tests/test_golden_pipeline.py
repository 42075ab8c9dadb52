"""The whole chain on a hand-built delivery with known results."""

import pytest

from scrutin import jobs
from scrutin.plans.load import change_report, load_warehouse
from scrutin.plans.marts import mart_winner
from scrutin.plans.staging import Scope
from scrutin.schemas import JOBSEEKER_CSV_HEADERS
from scrutin.session import new_run_folder
from scrutin.sources.readers import RawSources
from scrutin.sources.store import WarehouseStore
from tests.fixtures import GOLDEN, SECOND_BATCH, candidate, crime, jobseekers, turnout, write_folder


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    return write_folder(spark, folder, {**GOLDEN, **SECOND_BATCH})


def _count(spark, golden, name):
    return getattr(jobs, name)(spark, golden).count()


@pytest.mark.parametrize(
    "name,expected",
    [
        ("stage_turnout", 5), ("stage_candidates", 7), ("stage_crime", 4), ("stage_jobseekers", 4),
        ("dim_election", 3), ("dim_station", 2), ("dim_candidate", 3), ("fact_turnout", 4), ("fact_votes", 6),
        ("dim_crime_indicator", 2), ("fact_crime", 3), ("dim_jobseeker_segment", 2), ("fact_jobseekers", 4),
        ("mart_winner", 4), ("mart_crime", 3), ("mart_unemployment", 2), ("mart_final", 4),
    ],
)
def test_row_counts(spark, golden, name, expected):
    assert _count(spark, golden, name) == expected


def test_final_mart_values(spark, golden):
    got = {
        (r.id_election, r.id_brut_miom): (
            r.inscrits, r.taux_participation, r.winner_nuance, r.margin_ratio_exprimes, r.nb_candidates,
            r.delinq_cambriolages_taux, r.chomage_abc_total, r.chomage_abc_moins25,
        )
        for r in jobs.mart_final(spark, golden).collect()
    }
    assert got == {
        ("2021_regi_t1", "B"): (800, 30.0, None, None, None, None, None, None),
        ("2022_legi_t1", "A"): (1000, 61.5, "ENS", pytest.approx(-13.75), 2, 9.75, 40000, 0),
        ("2022_legi_t1", "B"): (800, 50.0, "ENS", 0.0, 2, 9.75, 40000, 0),
        ("2024_legi_t2", "A"): (1000, 70.0, "UG", None, 1, None, 38000, None),
    }


def test_contest_without_turnout_reaches_winner_mart_only(spark, golden):
    winners = {(r.id_election, r.id_brut_miom) for r in jobs.mart_winner(spark, golden).collect()}
    assert ("2024_legi_t2", "B") in winners
    orphans = jobs.contests_without_turnout(spark, golden).collect()
    assert [(r.id_election, r.id_brut_miom, r.candidates, r.votes) for r in orphans] == [("2024_legi_t2", "B", 1, 50)]


def _store(spark):
    return WarehouseStore(spark, new_run_folder(spark, "test-store"))


def test_second_batch_keeps_ids_and_replaces_values(spark, golden):
    store = _store(spark)
    scope = Scope()
    load_warehouse(spark, RawSources.in_folder(golden), store, scope)
    first = {t: sorted(map(tuple, df.collect())) for t, df in store.current().tables().items()}
    load_warehouse(spark, RawSources.in_folder(golden, late=True, only=["turnout", "candidates"]), store, scope)
    wh = store.current()
    stations = {r.id_brut_miom: (r.bureau_id, r.libelle_commune) for r in wh.dim_station.collect()}
    assert stations == {"A": (1, "Lyon"), "B": (2, "LYON")}
    candidates = {r.candidate_nk.split("|")[0]: r.candidate_id for r in wh.dim_candidate.collect()}
    assert candidates == {"alpha": 1, "beta": 2, "gamma": 3, "aaa": 4}
    turnout = {(r.election_id, r.bureau_id): (r.inscrits, r.ratio_votants_inscrits) for r in wh.fact_turnout.collect()}
    elections = {r.id_election: r.election_id for r in wh.dim_election.collect()}
    assert turnout[(elections["2022_legi_t1"], 1)] == (900, None)
    assert len(turnout) == len(first["fact_turnout"])
    winner = {(r.id_election, r.id_brut_miom): (r.winner_nom, r.nb_candidates) for r in mart_winner(wh).collect()}
    assert winner[("2022_legi_t1", "A")] == ("ALPHA", 3)
    assert wh.fact_votes.count() == len(first["fact_votes"]) + 1


def test_rerun_changes_nothing(spark, golden):
    store = _store(spark)
    sources = RawSources.in_folder(golden)
    load_warehouse(spark, sources, store)
    first = {t: sorted(map(tuple, df.collect())) for t, df in store.current().tables().items()}
    load_warehouse(spark, sources, store)
    second = {t: sorted(map(tuple, df.collect())) for t, df in store.current().tables().items()}
    assert first == second
    assert store.current_snapshot() == 2


def test_turnout_reload_keeps_the_files_of_other_sources(spark, golden):
    store = _store(spark)
    load_warehouse(spark, RawSources.in_folder(golden), store)
    first = store.current_folders()
    result = load_warehouse(spark, RawSources.in_folder(golden, late=True, only=["turnout"]), store)
    changed = {t for t, folder in store.current_folders().items() if folder != first[t]}
    assert changed == {"dim_election", "dim_station", "fact_turnout"}
    assert result.table_rows["fact_votes"] == store.current().fact_votes.count() == 6


def test_load_rewrites_only_the_elections_it_delivers(spark, golden, tmp_path):
    store = _store(spark)
    load_warehouse(spark, RawSources.in_folder(golden), store)
    first = store.current_folders()["fact_turnout"]
    elections = {r.id_election: str(r.election_id) for r in store.current().dim_election.collect()}
    late = write_folder(spark, str(tmp_path), {"general_results": [turnout("2024_legi_t2", "A", "Lyon", 1001, 70.5)]})
    result = load_warehouse(spark, RawSources.in_folder(late, only=["turnout"]), store)
    second = store.current_folders()["fact_turnout"]
    assert {part for part in second if second[part] != first[part]} == {elections["2024_legi_t2"]}
    assert result.table_rows["fact_turnout"] == store.current().fact_turnout.count() == 4


def test_change_report_counts_new_and_changed_keys(spark, golden, tmp_path):
    # made-up late delivery: one changed and one new station, a withdrawn crime figure, a new unit, a new quarter
    late = write_folder(spark, str(tmp_path), {
        "general_results_late": [turnout("2022_legi_t1", "A", "Lyon", 1000, 61.5), turnout("2022_legi_t1", "B", "LYON", None, 50.0),
                                 turnout("2022_legi_t1", "E", "Lyon", 10, 50.0)],
        "candidats_results_late": [candidate("2022_legi_t1", "E", "Omega", "UG", 5, 100.0)],
        "delinquance_late": [crime(2021, "Cambriolages de logement", None, None) | {"unite_de_compte": "new"}],
        "inscrits_chomage_late": [jobseekers("2025-T1", "ABC", "Total", "Total", "7")],
    })
    store, scope = _store(spark), Scope()
    loads = [load_warehouse(spark, RawSources.in_folder(golden), store, scope)]
    loads += [load_warehouse(spark, RawSources.in_folder(late, late=True), store, scope) for _ in range(2)]
    report = lambda a, b: {r.table_name: tuple(r)[1:] for r in change_report(spark, store, loads[a], loads[b]).collect()}
    got = report(0, 1)
    assert got["dim_station"] == (2, 1, 0, 3, None) and got["dim_candidate"] == (3, 1, 0, 4, None)
    assert got["fact_turnout"] == (4, 1, 1, 5, 1000 + 10 + 1000 + 800)
    assert got["fact_votes"][:4] == (6, 1, 0, 7) and got["fact_jobseekers"][:4] == (4, 1, 0, 5)
    assert got["dim_crime_indicator"][1:3] == (0, 1) and got["fact_crime"][1:3] == (0, 1)
    assert all(row[1:3] == (0, 0) for row in report(1, 2).values())


def test_csv_delivery_loads_like_parquet(spark, golden, tmp_path):
    headers = {column: header for header, column in JOBSEEKER_CSV_HEADERS.items()}
    rows = spark.read.parquet(f"{golden}/inscrits_chomage.parquet").select(*headers).withColumnsRenamed(headers)
    path = str(tmp_path / "jobseekers.csv")
    rows.write.option("header", True).option("sep", ";").csv(path)
    facts = []
    for source in (path, f"{golden}/inscrits_chomage.parquet"):
        store = _store(spark)
        load_warehouse(spark, RawSources(f"{golden}/general_results.parquet", jobseekers=source), store)
        facts.append(sorted(map(tuple, store.current().fact_jobseekers.collect())))
    assert facts[0] == facts[1] and len(facts[0]) == 4


@pytest.mark.parametrize("job", ["load_counts", "dim_jobseeker_segment"])
def test_malformed_period_fails_jobs_that_do_not_return_it(spark, golden, tmp_path, job):
    # made-up delivery whose kept job-seeker row has a malformed period
    bad = write_folder(spark, str(tmp_path), {**GOLDEN, "inscrits_chomage": [jobseekers("2021-Q4", "ABC", "Total", "Total", "5")]})
    with pytest.raises(Exception, match="2021-Q4|period"):
        getattr(jobs, job)(spark, bad).collect()


def test_quick_import_keeps_the_named_communes_and_category(spark, golden):
    counts = {r.table_name: r.row_count for r in jobs.quick_import(spark, golden).collect()}
    assert counts == {"stg_general_results": 5, "stg_candidats_results": 7, "stg_delinquance": 4, "stg_demandeurs_emploi": 5}


def test_failed_load_publishes_nothing(spark, golden, tmp_path):
    store = _store(spark)
    load_warehouse(spark, RawSources.in_folder(golden), store)
    before = store.current_snapshot()
    # made-up delivery whose kept job-seeker row has a malformed period
    bad = write_folder(
        spark,
        str(tmp_path / "bad"),
        {
            "general_results": GOLDEN["general_results"],
            "inscrits_chomage": [
                {"periode": "2021-Q4", "code_departement": "69", "code_commune": "69123", "type_donnees": "Brutes",
                 "categorie": "ABC", "sexe": "Total", "tranche_age": "Total", "nb_demandeurs": "5"}
            ],
        },
    )
    with pytest.raises(Exception):
        load_warehouse(spark, RawSources.in_folder(bad, only=["turnout", "jobseekers"]), store)
    assert store.current_snapshot() == before


def test_bad_election_id_fails_the_load(spark, tmp_path):
    # made-up turnout with a non-numeric year in its election id
    bad = write_folder(spark, str(tmp_path / "badid"), {"general_results": [
        {"id_election": "abcd_x_t1", "id_brut_miom": "A", "code_departement": "69", "libelle_commune": "Lyon"}
    ]})
    store = _store(spark)
    with pytest.raises(Exception):
        load_warehouse(spark, RawSources.in_folder(bad, only=["turnout"]), store)
    assert store.current_snapshot() is None


def test_winner_swings_ignore_case_and_single_rounds(spark, tmp_path):
    votes = [("2022_legi_t1", "A", "ENS"), ("2022_legi_t2", "A", "UG"), ("2022_legi_t1", "B", "ENS"), ("2022_legi_t2", "B", "ens "),
             ("2022_legi_t1", "C", "ENS"), ("2022_legi_t1", "D", None), ("2022_legi_t2", "D", "UG")]
    folder = write_folder(spark, str(tmp_path), {
        "general_results": [turnout(election, station, "Bron", 100, 50.0) for election, station, _ in votes],
        "candidats_results": [candidate(election, station, "Alpha", label, 10, 100.0) for election, station, label in votes],
    })
    assert [tuple(r) for r in jobs.winner_swings(spark, folder).collect()] == [("2022_legi", "A", "Bron", "ENS", "UG")]


def test_votes_reconcile_with_turnout(spark, tmp_path):
    row = candidate("e", "A", "Alpha", "ENS", 30, 60.0)
    folder = write_folder(spark, str(tmp_path), {
        "general_results": [turnout("e", "A", "Bron", 100, 50.0) | {"exprimes": n} for n in (50, None, 48)] + [turnout("e", "B", "Bron", 9, 1.0)],
        "candidats_results": [row, row, candidate("e", "A", "Beta", "UG", 20, 40.0), candidate("e", "C", "Beta", "UG", None, None)],
    })
    got = sorted((tuple(r) for r in jobs.reconcile_votes(spark, folder).collect()), key=lambda r: r[1])
    assert got == [("e", "A", True, True, 50, 80, 30, 30), ("e", "B", True, False, None, None, None, None), ("e", "C", False, True, None, 0, 0, None)]

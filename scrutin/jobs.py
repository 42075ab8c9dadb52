"""Ready-to-run jobs over a folder of raw deliveries.

Each job takes a session and the folder holding the raw Parquet files
(``general_results``, ``candidats_results``, ``delinquance``,
``inscrits_chomage`` and the ``_late`` re-publications) and returns a
DataFrame. Scope parameters default to department 69 and communes whose name
starts with 'Lyon'; the ``*_country`` jobs keep the whole country.

Jobs that only read build the warehouse of a first load as a lazy plan;
jobs that store data write under a fresh folder of the session's checkpoint
directory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scrutin.plans import marts as M
from scrutin.plans import staging as S
from scrutin.plans import warehouse as W
from scrutin.plans.staging import Scope
from scrutin.session import materialize, write_step
from scrutin.sources.readers import RawSources


def _scope(department: str | None, pattern: str | None, elections: Sequence[str] | None) -> Scope:
    return Scope(department, pattern, tuple(elections) if elections else None)


def _staged(spark, source_dir, department, pattern, elections=None, only=None) -> S.StagedSources:
    return S.stage_all(spark, RawSources.in_folder(source_dir, only=only), _scope(department, pattern, elections))


# Independent small steps (staged sources, dimensions) submitted at the same time.
WORKERS = 4


def _kept_staging(spark, source_dir, department, pattern, only=None) -> S.StagedSources:
    """Staged tables computed once each; the warehouse reads some columns of every one several times."""
    sources = RawSources.in_folder(source_dir, only=only)
    return S.stage_all(spark, sources, _scope(department, pattern, None), keep=write_step, workers=WORKERS)


def first_load(spark: SparkSession, source_dir: str, department="69", pattern="^Lyon", only=None) -> W.Warehouse:
    """The warehouse a first load of the folder produces (staging and dimensions materialized)."""
    staged = _kept_staging(spark, source_dir, department, pattern, only=only)
    return W.build_warehouse(spark, staged, keep=materialize, workers=WORKERS)


# ---------------------------------------------------------------- staging


def stage_turnout(spark: SparkSession, source_dir: str, department="69", pattern="^Lyon", elections=None) -> DataFrame:
    return _staged(spark, source_dir, department, pattern, elections, only=["turnout"]).turnout


def stage_candidates(spark: SparkSession, source_dir: str, department="69", pattern="^Lyon", elections=None) -> DataFrame:
    return _staged(spark, source_dir, department, pattern, elections, only=["turnout", "candidates"]).candidates


def stage_crime(spark: SparkSession, source_dir: str, department="69", pattern="^Lyon") -> DataFrame:
    return _staged(spark, source_dir, department, pattern, only=["turnout", "crime"]).crime


def stage_jobseekers(spark: SparkSession, source_dir: str, department="69", pattern="^Lyon") -> DataFrame:
    return _staged(spark, source_dir, department, pattern, only=["turnout", "jobseekers"]).jobseekers


def load_counts(spark: SparkSession, source_dir: str, department="69", pattern="^Lyon") -> DataFrame:
    """Rows staged per source in one load; fails where the load would."""
    return S.load_counts(_kept_staging(spark, source_dir, department, pattern))


# ---------------------------------------------------------------- warehouse of a first load


def dim_election(spark: SparkSession, source_dir: str, department="69", pattern="^Lyon") -> DataFrame:
    return W.dim_election(stage_turnout(spark, source_dir, department, pattern))


def dim_station(spark: SparkSession, source_dir: str, department="69", pattern="^Lyon") -> DataFrame:
    return W.dim_station(stage_turnout(spark, source_dir, department, pattern))


def dim_candidate(spark: SparkSession, source_dir: str, department="69", pattern="^Lyon") -> DataFrame:
    return W.dim_candidate(stage_candidates(spark, source_dir, department, pattern))


def fact_turnout(spark: SparkSession, source_dir: str, department="69", pattern="^Lyon") -> DataFrame:
    return first_load(spark, source_dir, department, pattern, only=["turnout"]).fact_turnout


def fact_votes(spark: SparkSession, source_dir: str, department="69", pattern="^Lyon") -> DataFrame:
    return first_load(spark, source_dir, department, pattern, only=["turnout", "candidates"]).fact_votes


def dim_crime_indicator(spark: SparkSession, source_dir: str, department="69", pattern="^Lyon") -> DataFrame:
    return W.dim_crime_indicator(write_step(stage_crime(spark, source_dir, department, pattern)))


def fact_crime(spark: SparkSession, source_dir: str, department="69", pattern="^Lyon") -> DataFrame:
    return first_load(spark, source_dir, department, pattern, only=["turnout", "crime"]).fact_crime


def dim_jobseeker_segment(spark: SparkSession, source_dir: str, department="69", pattern="^Lyon") -> DataFrame:
    return W.dim_jobseeker_segment(write_step(stage_jobseekers(spark, source_dir, department, pattern)))


def fact_jobseekers(spark: SparkSession, source_dir: str, department="69", pattern="^Lyon") -> DataFrame:
    return first_load(spark, source_dir, department, pattern, only=["turnout", "jobseekers"]).fact_jobseekers


# ---------------------------------------------------------------- marts


def mart_turnout(spark: SparkSession, source_dir: str, department="69", pattern="^Lyon") -> DataFrame:
    return M.mart_turnout(first_load(spark, source_dir, department, pattern, only=["turnout"]))


def mart_winner(spark: SparkSession, source_dir: str, department="69", pattern="^Lyon") -> DataFrame:
    return M.mart_winner(first_load(spark, source_dir, department, pattern, only=["turnout", "candidates"]))


def mart_winner_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Winner and runner-up of every station in the country."""
    return mart_winner(spark, source_dir, None, None)


def mart_features(spark: SparkSession, source_dir: str, department="69", pattern="^Lyon") -> DataFrame:
    wh = first_load(spark, source_dir, department, pattern, only=["turnout", "candidates"])
    return M.mart_features(M.mart_turnout(wh), M.mart_winner(wh))


def mart_crime(spark: SparkSession, source_dir: str, department="69", pattern="^Lyon") -> DataFrame:
    return M.mart_crime(first_load(spark, source_dir, department, pattern, only=["turnout", "crime"]))


def mart_enriched(spark: SparkSession, source_dir: str, department="69", pattern="^Lyon") -> DataFrame:
    wh = first_load(spark, source_dir, department, pattern, only=["turnout", "candidates", "crime"])
    return M.mart_enriched(M.mart_features(M.mart_turnout(wh), M.mart_winner(wh)), M.mart_crime(wh))


def mart_unemployment(spark: SparkSession, source_dir: str, department="69", pattern="^Lyon") -> DataFrame:
    return M.mart_unemployment(first_load(spark, source_dir, department, pattern, only=["turnout", "jobseekers"]))


def mart_final(spark: SparkSession, source_dir: str, department="69", pattern="^Lyon") -> DataFrame:
    """The flagship feature table of the scope."""
    return M.all_marts(first_load(spark, source_dir, department, pattern))["mart_final"]


def mart_final_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flagship feature table of the whole country."""
    return mart_final(spark, source_dir, None, None)


# ---------------------------------------------------------------- loads into a stored warehouse


def _new_store(spark: SparkSession, purpose: str):
    from scrutin.session import new_run_folder
    from scrutin.sources.store import WarehouseStore

    return WarehouseStore(spark, new_run_folder(spark, purpose))


def load_warehouse(spark: SparkSession, source_dir: str, department="69", pattern="^Lyon") -> DataFrame:
    """Load the four sources into a new, empty warehouse; rows per published table."""
    from scrutin.plans.load import load_warehouse as run_load, table_counts

    store = _new_store(spark, "warehouse")
    result = run_load(spark, RawSources.in_folder(source_dir), store, Scope(department, pattern))
    return table_counts(spark, result.table_rows)


def _natural_turnout(wh: W.Warehouse) -> DataFrame:
    facts = wh.fact_turnout.join(wh.dim_election.select("election_id", "id_election"), "election_id").join(
        wh.dim_station.select("bureau_id", "id_brut_miom"), "bureau_id"
    )
    return facts.select("id_election", "id_brut_miom", *wh.fact_turnout.columns)


def reload_late_turnout(spark: SparkSession, source_dir: str, department="69", pattern="^Lyon") -> DataFrame:
    """Turnout facts, with natural keys, after a first load and the late turnout delivery."""
    from scrutin.plans.load import load_warehouse as run_load

    store = _new_store(spark, "reload-turnout")
    scope = Scope(department, pattern)
    run_load(spark, RawSources.in_folder(source_dir, only=["turnout"]), store, scope)
    run_load(spark, RawSources.in_folder(source_dir, late=True, only=["turnout"]), store, scope)
    return _natural_turnout(store.current())


def reload_late_votes(spark: SparkSession, source_dir: str, department="69", pattern="^Lyon") -> DataFrame:
    """Vote facts, with natural keys, after a first load and the late turnout and candidate deliveries."""
    from scrutin.plans.load import load_warehouse as run_load

    store = _new_store(spark, "reload-votes")
    scope = Scope(department, pattern)
    run_load(spark, RawSources.in_folder(source_dir, only=["turnout", "candidates"]), store, scope)
    run_load(spark, RawSources.in_folder(source_dir, late=True, only=["turnout", "candidates"]), store, scope)
    wh = store.current()
    facts = (
        wh.fact_votes.join(wh.dim_election.select("election_id", "id_election"), "election_id")
        .join(wh.dim_station.select("bureau_id", "id_brut_miom"), "bureau_id")
        .join(wh.dim_candidate.select("candidate_id", "candidate_nk"), "candidate_id")
    )
    return facts.select(
        "id_election", "id_brut_miom", "candidate_nk", "candidate_id", "no_panneau", "voix",
        "ratio_voix_inscrits", "ratio_voix_exprimes",
    )


def reload_all_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the country's first deliveries, then the late ones of all four sources; what each table gained and changed."""
    from scrutin.plans.load import change_report, load_warehouse as run_load

    store = _new_store(spark, "reload-all")
    first = run_load(spark, RawSources.in_folder(source_dir), store, Scope.country())
    second = run_load(spark, RawSources.in_folder(source_dir, late=True), store, Scope.country())
    return change_report(spark, store, first, second)


def load_jobseekers(spark: SparkSession, turnout: str, jobseekers: str) -> DataFrame:
    """Load one job-seeker delivery, Parquet or ``.csv``, for all communes of a turnout delivery; the fact with its segments."""
    from scrutin.plans.load import load_warehouse as run_load

    store = _new_store(spark, "jobseekers")
    run_load(spark, RawSources(turnout, jobseekers=jobseekers), store, Scope.country())
    warehouse = store.current()
    facts = warehouse.fact_jobseekers.join(warehouse.dim_jobseeker_segment, "segment_id")
    return facts.select("code_commune", "annee", "trimestre", "categorie", "sexe", "tranche_age", "nb_demandeurs")


def materialize_marts(spark: SparkSession, source_dir: str, department="69", pattern="^Lyon") -> DataFrame:
    """Load the warehouse, then store the seven marts in dependency order; rows per mart."""
    from scrutin.plans.load import load_warehouse as run_load, mart_counts, materialize_marts as run_marts

    store = _new_store(spark, "marts")
    run_load(spark, RawSources.in_folder(source_dir), store, Scope(department, pattern))
    counts = run_marts(spark, store.current(), f"{store.root}/marts")
    return mart_counts(spark, counts)


def check_constraints(spark: SparkSession, source_dir: str, department="69", pattern="^Lyon") -> DataFrame:
    """Key-rule violations of the warehouse a load would publish (0 per rule when clean)."""
    from scrutin.operators.quality import check_constraints as rules
    from scrutin.session import run_concurrently

    tables = first_load(spark, source_dir, department, pattern).tables()
    kept = run_concurrently({name: (lambda df=df: materialize(df)) for name, df in tables.items()}, WORKERS)
    return rules(kept)


# ---------------------------------------------------------------- diagnostics and country reports


def _raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    from scrutin.schemas import RAW_SCHEMAS
    from scrutin.sources.readers import read_raw

    return read_raw(spark, f"{source_dir}/{name}.parquet", RAW_SCHEMAS[name])


def list_elections(spark: SparkSession, source_dir: str) -> DataFrame:
    from scrutin.plans.reports import list_elections as report

    return report(_raw(spark, source_dir, "general_results"))


def profile_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count and ordered columns of the six raw deliveries."""
    from scrutin.operators.quality import profile_sources as profile

    names = ["general_results", "candidats_results", "delinquance", "inscrits_chomage",
             "general_results_late", "candidats_results_late"]
    return profile(spark, {n: f"{source_dir}/{n}.parquet" for n in names})


def duplicate_turnout_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    from scrutin.plans.reports import duplicate_turnout_keys as report

    return report(_raw(spark, source_dir, "general_results"))


def candidate_key_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    from scrutin.plans.reports import candidate_key_variants as report

    return report(_raw(spark, source_dir, "candidats_results"))


def malformed_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    from scrutin.plans.reports import malformed_periods as report

    return report(_raw(spark, source_dir, "inscrits_chomage"))


def jobseeker_count_quarantine(spark: SparkSession, source_dir: str, department="69", pattern="^Lyon") -> DataFrame:
    """Staged job-seeker rows whose count text is not a number, written apart from staging."""
    from scrutin.session import new_run_folder
    from scrutin.sources.store import overwrite_table

    scope = Scope(department, pattern)
    turnout = S.stage_turnout(_raw(spark, source_dir, "general_results"), scope)
    quarantine = S.jobseeker_count_quarantine(_raw(spark, source_dir, "inscrits_chomage"), turnout, scope)
    path = f"{new_run_folder(spark, 'quarantine')}/demandeurs_emploi"
    return overwrite_table(quarantine, path).select(*quarantine.columns)


def contests_without_turnout(spark: SparkSession, source_dir: str, department="69", pattern="^Lyon") -> DataFrame:
    from scrutin.plans.reports import contests_without_turnout as report

    staged = _staged(spark, source_dir, department, pattern, only=["turnout", "candidates"])
    return report(staged.candidates, staged.turnout)


def turnout_consistency(spark: SparkSession, source_dir: str, department="69", pattern="^Lyon") -> DataFrame:
    from scrutin.plans.reports import turnout_consistency as report

    wh = first_load(spark, source_dir, department, pattern, only=["turnout"])
    return report(wh.fact_turnout, wh.dim_election, wh.dim_station)


def turnout_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    from scrutin.plans.reports import turnout_by_department as report

    return report(_raw(spark, source_dir, "general_results"))


def turnout_by_commune(spark: SparkSession, source_dir: str) -> DataFrame:
    from scrutin.plans.reports import turnout_by_commune as report

    return report(_raw(spark, source_dir, "general_results"))


def preview_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first five rows of each raw delivery, one row per cell."""
    from scrutin.operators.quality import preview_sources as preview

    names = ["general_results", "candidats_results", "delinquance", "inscrits_chomage"]
    return preview(spark, {n: f"{source_dir}/{n}.parquet" for n in names})


def votes_by_label(spark: SparkSession, source_dir: str) -> DataFrame:
    from scrutin.plans.reports import votes_by_label as report

    return report(_raw(spark, source_dir, "candidats_results"))


def stations_won_by_label(spark: SparkSession, source_dir: str) -> DataFrame:
    from scrutin.plans.reports import stations_won_by_label as report

    return report(mart_winner_country(spark, source_dir))


def closest_contests(spark: SparkSession, source_dir: str, n: int = 100) -> DataFrame:
    from scrutin.plans.reports import closest_contests as report

    return report(mart_winner_country(spark, source_dir), n)


def winner_swings(spark: SparkSession, source_dir: str) -> DataFrame:
    from scrutin.plans.reports import winner_swings as report

    return report(mart_winner_country(spark, source_dir))


def reconcile_votes(spark: SparkSession, source_dir: str) -> DataFrame:
    from scrutin.plans.reports import reconcile_votes as report

    return report(_raw(spark, source_dir, "general_results"), _raw(spark, source_dir, "candidats_results"))


# ---------------------------------------------------------------- statistics on recent rows


def latest_years(spark: SparkSession, source_dir: str, department="69", pattern="^Lyon", years: int = 3) -> DataFrame:
    """Final-mart rows of the three most recent distinct years."""
    from scrutin.plans.analysis import latest_years as recent

    return materialize(recent(materialize(mart_final(spark, source_dir, department, pattern)), years))


def pearson_matrix(spark: SparkSession, source_dir: str, department="69", pattern="^Lyon") -> DataFrame:
    from scrutin.plans.analysis import pearson_matrix as matrix

    return matrix(latest_years(spark, source_dir, department, pattern))


def spearman_matrix(spark: SparkSession, source_dir: str, department="69", pattern="^Lyon") -> DataFrame:
    from scrutin.plans.analysis import spearman_matrix as matrix

    return matrix(latest_years(spark, source_dir, department, pattern))


def top_correlations(spark: SparkSession, source_dir: str, department="69", pattern="^Lyon", k: int = 10) -> DataFrame:
    from scrutin.plans.analysis import top_correlations as top

    return top(pearson_matrix(spark, source_dir, department, pattern), k)


def correlation_report(spark: SparkSession, source_dir: str, department="69", pattern="^Lyon") -> DataFrame:
    from scrutin.plans.analysis import correlation_report as report

    return report(latest_years(spark, source_dir, department, pattern))


def linear_trend(spark: SparkSession, source_dir: str, department="69", pattern="^Lyon") -> DataFrame:
    from scrutin.plans.analysis import linear_trend as trend

    return trend(latest_years(spark, source_dir, department, pattern))


def trend_line(spark: SparkSession, source_dir: str, department="69", pattern="^Lyon") -> DataFrame:
    from scrutin.plans.analysis import trend_line as line

    return line(linear_trend(spark, source_dir, department, pattern))


def label_profiles(spark: SparkSession, source_dir: str, department="69", pattern="^Lyon") -> DataFrame:
    from scrutin.plans.analysis import label_profiles as profiles

    return profiles(latest_years(spark, source_dir, department, pattern))


def class_counts(spark: SparkSession, source_dir: str, department="69", pattern="^Lyon") -> DataFrame:
    from scrutin.plans.analysis import class_counts as counts

    return counts(latest_years(spark, source_dir, department, pattern))


# ---------------------------------------------------------------- classification


def prepare_features(spark: SparkSession, source_dir: str, department="69", pattern="^Lyon") -> DataFrame:
    """Classifier rows: frequent labelled classes, 14 zero-filled features, label index."""
    from scrutin.ml.features import prepare_features as prepare

    return materialize(prepare(latest_years(spark, source_dir, department, pattern)))


def encode_labels(spark: SparkSession, source_dir: str, department="69", pattern="^Lyon") -> DataFrame:
    from scrutin.ml.features import encode_labels as encode

    return encode(prepare_features(spark, source_dir, department, pattern))


def standardize(spark: SparkSession, source_dir: str, department="69", pattern="^Lyon") -> DataFrame:
    from scrutin.ml.features import CLASSIFIER_FEATURES, standardize as zscore

    return zscore(prepare_features(spark, source_dir, department, pattern), CLASSIFIER_FEATURES)


def stratified_folds(spark: SparkSession, source_dir: str, department="69", pattern="^Lyon") -> DataFrame:
    from scrutin.ml.features import stratified_folds as folds

    return folds(prepare_features(spark, source_dir, department, pattern))


def stratified_split(spark: SparkSession, source_dir: str, department="69", pattern="^Lyon") -> DataFrame:
    from scrutin.ml.features import stratified_split as split

    return split(prepare_features(spark, source_dir, department, pattern))


def _classifier_inputs(spark, source_dir, department, pattern):
    from scrutin.ml.features import CLASSIFIER_FEATURES, encode_labels as encode

    prepared = prepare_features(spark, source_dir, department, pattern)
    return prepared, CLASSIFIER_FEATURES, materialize(encode(prepared))


def _holdout(spark, source_dir, name, department, pattern) -> DataFrame:
    from scrutin.ml.classify import holdout_predictions
    from scrutin.ml.features import stratified_split as split

    prepared, features, classes = _classifier_inputs(spark, source_dir, department, pattern)
    return holdout_predictions(name, prepared, split(prepared), features, classes)


def random_forest(spark: SparkSession, source_dir: str, department="69", pattern="^Lyon") -> DataFrame:
    """Hold-out predictions of a 200-tree forest."""
    return _holdout(spark, source_dir, "random_forest", department, pattern)


def gradient_boosting(spark: SparkSession, source_dir: str, department="69", pattern="^Lyon") -> DataFrame:
    """Hold-out predictions of 100-stage boosting."""
    return _holdout(spark, source_dir, "gradient_boosting", department, pattern)


def logistic_regression(spark: SparkSession, source_dir: str, department="69", pattern="^Lyon") -> DataFrame:
    """Hold-out predictions of standardized multinomial logistic regression."""
    return _holdout(spark, source_dir, "logistic_regression", department, pattern)


def cross_validate(spark: SparkSession, source_dir: str, department="69", pattern="^Lyon") -> DataFrame:
    """Five-fold accuracy of the three classifiers on the same stratified folds."""
    from scrutin.ml.classify import cross_validate as cv
    from scrutin.ml.features import stratified_folds as folds

    prepared, features, classes = _classifier_inputs(spark, source_dir, department, pattern)
    return cv(spark, prepared, folds(prepared), features, classes)


def compare_models(spark: SparkSession, source_dir: str, department="69", pattern="^Lyon") -> DataFrame:
    from scrutin.ml.classify import compare_models as summary
    from scrutin.ml.classify import cross_validate as cv
    from scrutin.ml.features import stratified_folds as folds

    prepared, features, classes = _classifier_inputs(spark, source_dir, department, pattern)
    scores = cv(spark, prepared, folds(prepared), features, classes)
    return summary(scores, classes.count())


def classification_report(spark: SparkSession, source_dir: str, department="69", pattern="^Lyon") -> DataFrame:
    from scrutin.ml.classify import classification_report as report

    return report(random_forest(spark, source_dir, department, pattern))


def feature_importances(spark: SparkSession, source_dir: str, department="69", pattern="^Lyon") -> DataFrame:
    """Importances of the forest fitted on the hold-out training rows."""
    from scrutin.ml.classify import feature_importances as importances, fit_random_forest
    from scrutin.ml.features import KEY, stratified_split as split

    prepared, features, _ = _classifier_inputs(spark, source_dir, department, pattern)
    marked = prepared.join(split(prepared).select(*KEY, "is_test"), KEY, "inner")
    forest = fit_random_forest(marked.where(~marked["is_test"]), features)
    return importances(spark, forest, features)


def train_models(spark: SparkSession, source_dir: str, department="69", pattern="^Lyon", model_folder: str | None = None) -> DataFrame:
    """Compare the classifiers, evaluate the forest and keep it under ``model_folder`` (by default a new work folder)."""
    from scrutin.ml.classify import train_models as train, training_report
    from scrutin.ml.features import stratified_folds as folds, stratified_split as split
    from scrutin.ml.model_store import ForestStore
    from scrutin.session import new_run_folder

    prepared, features, classes = _classifier_inputs(spark, source_dir, department, pattern)
    result = train(spark, prepared, folds(prepared), split(prepared), features, classes)
    ForestStore(spark, model_folder or new_run_folder(spark, "forests")).keep(result.forest, features, classes)
    return training_report(result)


def forecast_latest_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest year's winning label at every station of the country, forecast from earlier years."""
    from scrutin.ml.forecast import forecast_latest_year as forecast

    return forecast(materialize(mart_final_country(spark, source_dir)))


# ---------------------------------------------------------------- clustering


def _cluster_points(spark, source_dir, department, pattern):
    from scrutin.ml.cluster import clustering_input

    latest = latest_years(spark, source_dir, department, pattern)
    return latest, materialize(clustering_input(latest))


def kmeans_elbow(spark: SparkSession, source_dir: str, department="69", pattern="^Lyon") -> DataFrame:
    from scrutin.ml.cluster import kmeans_elbow as elbow

    _, points = _cluster_points(spark, source_dir, department, pattern)
    return elbow(spark, points)


def kmeans_clusters(spark: SparkSession, source_dir: str, department="69", pattern="^Lyon") -> DataFrame:
    from scrutin.ml.cluster import kmeans_clusters as assign

    _, points = _cluster_points(spark, source_dir, department, pattern)
    return assign(points)


def pca_projection(spark: SparkSession, source_dir: str, department="69", pattern="^Lyon") -> DataFrame:
    from scrutin.ml.cluster import pca_projection as project

    _, points = _cluster_points(spark, source_dir, department, pattern)
    return project(points)


def cluster_profiles(spark: SparkSession, source_dir: str, department="69", pattern="^Lyon") -> DataFrame:
    from scrutin.ml.cluster import cluster_profiles as profiles, kmeans_clusters as assign

    latest, points = _cluster_points(spark, source_dir, department, pattern)
    return profiles(assign(points), latest)


def cluster_label_shares(spark: SparkSession, source_dir: str, department="69", pattern="^Lyon") -> DataFrame:
    from scrutin.ml.cluster import cluster_label_shares as shares, kmeans_clusters as assign

    latest, points = _cluster_points(spark, source_dir, department, pattern)
    return shares(assign(points), latest)


# ---------------------------------------------------------------- streaming


def stream_load_jobseekers(
    spark: SparkSession, source_dir: str, department="69", pattern="^Lyon", state_folder: str | None = None
) -> DataFrame:
    """Stage the job-seeker delivery read as a stream of files; returns the staging table.

    A call with the ``state_folder`` of an earlier one goes on where that stopped and
    adds only files that came since; without one, the stream starts anew.
    """
    from scrutin.session import new_run_folder
    from scrutin.streaming.jobseekers import run_jobseeker_stream

    scope = Scope(department, pattern)
    turnout = materialize(S.stage_turnout(_raw(spark, source_dir, "general_results"), scope))
    folder = state_folder or new_run_folder(spark, "jobseeker-stream")
    name, source = "inscrits_chomage.parquet", f"{source_dir}/inscrits_chomage.parquet"
    path = spark._jvm.org.apache.hadoop.fs.Path(source)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isFile():
        source, pattern_of_files = source_dir, name  # a stream reads folders
    else:
        pattern_of_files = None
    return run_jobseeker_stream(
        spark, source, turnout, f"{folder}/staging", f"{folder}/checkpoint", scope, file_pattern=pattern_of_files
    )


# ---------------------------------------------------------------- exploration extract


def quick_import(spark: SparkSession, source_dir: str, department="69", pattern="^Lyon") -> DataFrame:
    """Write the loose exploration extract of the four sources; rows per written table.

    Source headers, all sexes and ages are kept. Turnout is filtered by department and
    commune name, and the other sources follow its stations and communes.
    """
    from scrutin.plans.load import TABLE_COUNT_SCHEMA
    from scrutin.session import new_run_folder
    from scrutin.sources.store import write_counted

    folder = new_run_folder(spark, "quick-import")
    tables = S.quick_import(spark, RawSources.in_folder(source_dir), department, pattern)
    counts = [(name, write_counted(df, f"{folder}/{name}", name)) for name, df in tables.items()]
    return spark.createDataFrame(counts, TABLE_COUNT_SCHEMA)

"""Classifier input: labelled rows, zero-filled features, label index, folds and hold-out.

Fold and hold-out assignment rank rows inside their class by a seeded hash
of the row key, through the bucketed position helper, so a large class is
never sorted in one task and the assignment repeats exactly for one seed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrutin.operators.ranking import cumulative_position, dense_ids
from scrutin.operators.relational import drop_rare_classes, fill_missing, select_available

KEY = ["id_election", "id_brut_miom"]
TARGET = "winner_nuance"
SEED = 42

# Classifier features, in order. Three are outcomes of the election itself,
# so accuracy measures description, not forecasting.
CLASSIFIER_FEATURES = [
    "inscrits", "nb_candidates", "taux_participation", "taux_abstention", "taux_exprimes_sur_votants",
    "winner_ratio_exprimes", "margin_ratio_exprimes", "delinq_cambriolages_taux", "delinq_vols_vehicule_taux",
    "delinq_stupefiants_taux", "delinq_violences_sexuelles_taux", "chomage_abc_total", "chomage_abc_moins25",
    "chomage_abc_50plus",
]
# Clustering input: previous-year context and turnout.
CLUSTER_FEATURES = [
    "delinq_cambriolages_taux", "delinq_cambriolages_nombre", "delinq_vols_vehicule_taux",
    "delinq_vols_vehicule_nombre", "delinq_stupefiants_taux", "delinq_stupefiants_nombre",
    "delinq_violences_sexuelles_taux", "delinq_violences_sexuelles_nombre", "chomage_abc_total",
    "chomage_abc_moins25", "chomage_abc_50plus", "taux_participation", "taux_abstention",
]


def encode_labels(labels: DataFrame, target: str = TARGET) -> DataFrame:
    """Number the distinct classes 0..K-1 in ascending binary order; reversible by a join."""
    classes = labels.select(target).where(F.col(target).isNotNull()).distinct()
    numbered = dense_ids(classes, [target], "_id", start=-1)
    return numbered.select(target, F.col("_id").cast("int").alias("label"))


def prepare_features(
    latest: DataFrame,
    features: Sequence[str] = CLASSIFIER_FEATURES,
    min_class_size: int = 5,
    target: str = TARGET,
) -> DataFrame:
    """Labelled rows of frequent classes with the features as double (NULL as 0) and a label index."""
    labelled = latest.where(F.col(target).isNotNull())
    kept = drop_rare_classes(labelled, target, min_class_size)
    present = [f for f in features if f in latest.columns]
    chosen = select_available(kept, [*KEY, *features, target])
    filled = fill_missing(chosen.withColumns({f: F.col(f).cast("double") for f in present}), present, 0.0)
    labels = encode_labels(kept, target)
    return filled.join(labels, target, "inner").select(
        *KEY, *present, target, F.col("label").cast("double").alias("label")
    )


def population_stats(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation of each column (one small row read on the driver)."""
    row = df.agg(*[F.avg(c).alias(f"m_{c}") for c in columns], *[F.stddev_pop(c).alias(f"s_{c}") for c in columns]).first()
    return {c: (row[f"m_{c}"] or 0.0, row[f"s_{c}"] or 0.0) for c in columns}


def standardize_with(df: DataFrame, stats: dict[str, tuple[float, float]], prefix: str = "") -> DataFrame:
    """Apply z = (x - mean) / deviation with given statistics; a constant column becomes 0."""
    exprs = {}
    for c, (mean, std) in stats.items():
        exprs[f"{prefix}{c}"] = F.lit(0.0) if std == 0 else (F.col(c) - F.lit(mean)) / F.lit(std)
    return df.withColumns(exprs)


def standardize(df: DataFrame, columns: Sequence[str], prefix: str = "z_") -> DataFrame:
    """Z-scores with the population deviation over all rows of the frame."""
    scored = standardize_with(df, population_stats(df, columns), prefix)
    return scored.select(*KEY, *[f"{prefix}{c}" for c in columns])


def _hash_order(df: DataFrame, seed: int) -> DataFrame:
    return df.withColumn("_h", F.md5(F.concat_ws("|", F.lit(str(seed)), *[F.col(k) for k in KEY])))


def stratified_folds(prepared: DataFrame, folds: int = 5, seed: int = SEED, target: str = TARGET) -> DataFrame:
    """Fold 0..folds-1 per row; within each class fold sizes differ by at most one.

    Rows are placed in one global order, class by class and by seeded hash
    within a class, and dealt out round robin; each class is a contiguous run
    of that order, so it is dealt evenly, and so are the fold totals.
    """
    ordered = _hash_order(prepared.select(*KEY, target), seed)
    positioned = cumulative_position(ordered, [target, "_h", *KEY], output="_pos")
    return positioned.select(*KEY, target, (F.col("_pos") % folds).cast("int").alias("fold"))


def largest_remainder_quotas(counts: dict[str, int], total: int) -> dict[str, int]:
    """Split ``total`` over classes in proportion to their counts, rounding by largest remainder."""
    n = sum(counts.values())
    exact = {c: Fraction(k * total, n) for c, k in counts.items()}
    quotas = {c: math.floor(v) for c, v in exact.items()}
    left = total - sum(quotas.values())
    by_remainder = sorted(counts, key=lambda c: (-(exact[c] - quotas[c]), c))
    for c in by_remainder[:left]:
        quotas[c] += 1
    return quotas


def stratified_split(
    prepared: DataFrame, test_size: float = 0.2, seed: int = SEED, target: str = TARGET
) -> DataFrame:
    """Mark ceil(test_size * n) rows as test, each class taking its largest-remainder quota."""
    counts = {r[target]: int(r["count"]) for r in prepared.groupBy(target).count().collect()}
    n = sum(counts.values())
    n_test = math.ceil(Fraction(str(test_size)) * n)
    quotas = largest_remainder_quotas(counts, n_test) if n else {}
    ordered = _hash_order(prepared.select(*KEY, target), seed)
    positioned = cumulative_position(ordered, ["_h", *KEY], partition=[target], output="_pos")
    if not quotas:
        return positioned.select(*KEY, target, F.lit(False).alias("is_test"))
    pairs = []
    for c, q in quotas.items():
        pairs.extend([F.lit(c), F.lit(q)])
    quota = F.element_at(F.create_map(*pairs), F.col(target))
    return positioned.select(*KEY, target, (F.col("_pos") < quota).alias("is_test"))

"""Statistics on the final feature table: recent rows, correlations and trends.

Correlations are computed as aggregates in one pass over the rows; the
Spearman ranks come from distinct values with their counts, so heavily tied
context columns (one value per commune and year) cost one row per value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrutin.functions.numeric import display_label
from scrutin.operators.ranking import average_rank
from scrutin.operators.relational import complete_cases, top_distinct, top_k, value_counts
from scrutin.session import materialize

KEY = ["id_election", "id_brut_miom"]

FREQUENT_VALUES = 10_000  # values of a column, at most, whose ranks are broadcast

# Voting behaviour measured at each station.
BEHAVIOUR = [
    "taux_participation", "taux_abstention", "taux_exprimes_sur_votants", "winner_ratio_exprimes",
    "margin_ratio_exprimes",
]
# Previous-year context of the station's commune.
CONTEXT = [
    "delinq_cambriolages_taux", "delinq_cambriolages_nombre", "delinq_vols_vehicule_taux",
    "delinq_vols_vehicule_nombre", "delinq_stupefiants_taux", "delinq_stupefiants_nombre",
    "delinq_violences_sexuelles_taux", "delinq_violences_sexuelles_nombre", "chomage_abc_total",
    "chomage_abc_moins25", "chomage_abc_50plus",
]
# The two trend fits: x column, and the extra column a row must have to take part.
TREND_FITS = {
    "chomage_abc_total": "taux_abstention",
    "delinq_cambriolages_taux": "chomage_abc_total",
}
TREND_Y = "taux_participation"
# Readable names of the columns in reports.
DISPLAY_LABELS = {
    "taux_participation": "Taux participation",
    "taux_abstention": "Taux abstention",
    "taux_exprimes_sur_votants": "Taux exprimés/votants",
    "winner_ratio_exprimes": "Score du gagnant (%)",
    "margin_ratio_exprimes": "Marge victoire (%)",
    "delinq_cambriolages_taux": "Cambriolages (taux ‰)",
    "delinq_cambriolages_nombre": "Cambriolages (nb)",
    "delinq_vols_vehicule_taux": "Vols véhicule (taux ‰)",
    "delinq_vols_vehicule_nombre": "Vols véhicule (nb)",
    "delinq_stupefiants_taux": "Stupéfiants (taux ‰)",
    "delinq_stupefiants_nombre": "Stupéfiants (nb)",
    "delinq_violences_sexuelles_taux": "Violences sexuelles (taux ‰)",
    "delinq_violences_sexuelles_nombre": "Violences sexuelles (nb)",
    "chomage_abc_total": "Chômage total (cat. ABC)",
    "chomage_abc_moins25": "Chômage < 25 ans",
    "chomage_abc_50plus": "Chômage 50 ans+",
}
PROFILE_COLUMNS = BEHAVIOUR + ["chomage_abc_total", "delinq_cambriolages_taux"]


def latest_years(final: DataFrame, years: int = 3) -> DataFrame:
    """Rows of the most recent distinct years; a NULL year takes a slot and matches nothing."""
    recent = top_distinct(final, "annee", years, nulls_first=True).where(F.col("annee").isNotNull())
    return final.join(F.broadcast(recent), "annee", "left_semi").select(*final.columns)


def _pearson(x: str, y: str) -> Column:
    den = F.stddev_pop(x) * F.stddev_pop(y)
    return F.when(den != 0, F.covar_pop(x, y) / den)


def correlation_matrix(
    df: DataFrame, rows: Sequence[str], columns: Sequence[str], value: str = "r"
) -> DataFrame:
    """Pearson coefficient of every (row column, column column) pair over the given rows, in long form.

    ``n`` counts the rows; a constant column or no rows gives NULL.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    names = []
    for i, b in enumerate(rows):
        for j, c in enumerate(columns):
            name = f"_c{i}_{j}"
            names.append((b, c, name))
            aggs.append(_pearson(b, c).alias(name))
    wide = df.agg(*aggs)
    cells = ", ".join(f"'{b}', '{c}', `{name}`" for b, c, name in names)
    long = wide.selectExpr("_n", f"stack({len(names)}, {cells}) as (behaviour, context, {value})")
    return long.select("behaviour", "context", F.col("_n").cast("bigint").alias("n"), F.col(value).cast("double"))


def pearson_matrix(latest: DataFrame) -> DataFrame:
    """Behaviour against context on rows complete in all 16 columns."""
    complete = complete_cases(latest, BEHAVIOUR + CONTEXT)
    return correlation_matrix(complete, BEHAVIOUR, CONTEXT, "r")


def rank_columns(df: DataFrame, key: Sequence[str], columns: Sequence[str], frequent: int = FREQUENT_VALUES) -> DataFrame:
    """``key`` and the columns, each value replaced by its average rank (ties share the mean of their positions; NULL stays).

    Each different value is ranked once. A column with up to ``frequent`` of them finds its
    ranks in a broadcast table. Of other columns, only values that hold less than one in
    ``frequent`` rows are looked up by a shuffle, so no task gets a value that many rows share.
    """
    stacked = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in columns)
    values = df.selectExpr(f"stack({len(columns)}, {stacked}) as (_column, _value)").where("_value IS NOT NULL")
    values = materialize(values.groupBy("_column", "_value").agg(F.count(F.lit(1)).alias("_count")))
    ranks = materialize(average_rank(values, ["_column"], "_value", "_count", output="_rank"))
    sizes = {r[0]: r[1:] for r in ranks.groupBy("_column").agg(F.count(F.lit(1)), F.sum("_count")).collect()}
    out = df.select(*key, *[F.col(c).cast("double").alias(c) for c in columns])
    for c in columns:
        kinds, rows = sizes.get(c, (0, 0))
        own = ranks.where(F.col("_column") == c).select(F.col("_value").alias(c), "_rank", "_count")
        often = F.col("_count") * frequent >= (rows if kinds > frequent else 0)  # true for at most ``frequent`` values
        out = out.join(F.broadcast(own.where(often).drop("_count")), c, "left")
        if kinds > frequent:
            # rows that have their rank match nothing here; a number of their own spreads them over the tasks
            spread = F.when(F.col("_rank").isNull(), F.lit(0)).otherwise(1 + F.pmod(F.xxhash64(*key), F.lit(1_000_000)))
            rare = own.where(~often).select(c, F.lit(0).cast("bigint").alias("_spread"), F.col("_rank").alias("_rare"))
            out = out.withColumn("_spread", spread.cast("bigint")).join(rare, [c, "_spread"], "left")
            out = out.withColumn("_rank", F.coalesce("_rank", "_rare")).drop("_spread", "_rare")
        out = out.drop(c).withColumnRenamed("_rank", c)
    return out.select(*key, *columns)


def spearman_matrix(latest: DataFrame) -> DataFrame:
    """Spearman coefficients on the same complete rows and cells as the Pearson matrix."""
    complete = complete_cases(latest, BEHAVIOUR + CONTEXT)
    ranked = rank_columns(complete, KEY, BEHAVIOUR + CONTEXT)
    return correlation_matrix(ranked, BEHAVIOUR, CONTEXT, "rho")


def top_correlations(matrix: DataFrame, k: int = 10) -> DataFrame:
    """The k cells of greatest |r|, sign kept, ranked from 1.

    Magnitudes equal to 12 decimals count as ties (mirror-image columns such as
    participation and abstention differ only by rounding noise) and are broken
    by behaviour, then context.
    """
    defined = matrix.where(F.col("r").isNotNull())
    ranked = top_k(defined, F.round(F.abs("r"), 12), k, ["behaviour", "context"])
    return ranked.select("rank", "behaviour", "context", "r")


def correlation_report(latest: DataFrame) -> DataFrame:
    """Pearson and Spearman coefficients side by side under readable names, ranked by the magnitude of Pearson's."""
    cell = ["behaviour", "context"]
    both = pearson_matrix(latest).join(spearman_matrix(latest).select(*cell, "rho"), cell)
    order = Window.orderBy(F.abs("r").desc_nulls_last(), *cell)  # over one row per pair of columns
    rank = F.when(F.col("r").isNotNull(), F.row_number().over(order))
    names = [display_label(c, DISPLAY_LABELS).alias(c) for c in cell]
    return both.select(*names, F.col("r").alias("pearson"), F.col("rho").alias("spearman"), rank.alias("rank"))


def _fit(df: DataFrame, x: str, y: str) -> DataFrame:
    var_x = F.var_pop(x)
    slope = F.when(var_x != 0, F.covar_pop(x, y) / var_x)
    return df.agg(
        F.lit(x).alias("x_column"),
        F.lit(y).alias("y_column"),
        F.count(F.lit(1)).cast("bigint").alias("n"),
        slope.alias("slope"),
        (F.avg(y) - slope * F.avg(x)).alias("intercept"),
        _pearson(x, y).alias("r"),
        F.min(x).cast("double").alias("x_min"),
        F.max(x).cast("double").alias("x_max"),
    )


def linear_trend(latest: DataFrame) -> DataFrame:
    """Least-squares line of participation against unemployment and against burglary rate."""
    fits = [_fit(complete_cases(latest, [x, TREND_Y, extra]), x, TREND_Y) for x, extra in TREND_FITS.items()]
    out = fits[0]
    for f in fits[1:]:
        out = out.unionByName(f)
    return out


def trend_line(trend: DataFrame, points: int = 100) -> DataFrame:
    """Fitted values at ``points`` evenly spaced x from x_min to x_max of each fit with a slope."""
    with_slope = trend.where(F.col("slope").isNotNull())
    steps = with_slope.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    x = F.col("x_min") + F.col("i") * (F.col("x_max") - F.col("x_min")) / F.lit(float(points - 1))
    return steps.select(
        "x_column", F.col("i").cast("int").alias("i"), x.alias("x"), (F.col("intercept") + F.col("slope") * x).alias("y")
    )


def label_profiles(latest: DataFrame) -> DataFrame:
    """Row count and mean behaviour and context per winning label."""
    labelled = latest.where(F.col("winner_nuance").isNotNull())
    return labelled.groupBy("winner_nuance").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        *[F.avg(c).alias(f"mean_{c}") for c in PROFILE_COLUMNS],
    )


def class_counts(latest: DataFrame, min_class_size: int = 5) -> DataFrame:
    """Rows per winning label, and whether the class is frequent enough to keep."""
    labelled = latest.where(F.col("winner_nuance").isNotNull())
    counts = value_counts(labelled, "winner_nuance", "rows")
    return counts.withColumn("rows", F.col("rows").cast("bigint")).withColumn("kept", F.col("rows") >= min_class_size)


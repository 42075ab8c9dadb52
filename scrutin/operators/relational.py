"""Generic relational operators: projections, filters, joins and aggregations.

Each takes column names, so the same operator serves every table. Joins
never force a physical strategy: adaptive execution broadcasts a side only
after measuring it and splits skewed partitions of the others.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrutin.functions.numeric import round_half_even

# ---------------------------------------------------------------- projections and filters


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename the columns of ``mapping`` that exist in the frame."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def select_available(df: DataFrame, wanted: Sequence[str]) -> DataFrame:
    """Keep the wanted columns that exist, in the order asked for."""
    return df.select(*[c for c in wanted if c in df.columns])


def available(df: DataFrame, wanted: Sequence[str]) -> list[str]:
    return [c for c in wanted if c in df.columns]


def filter_regex(df: DataFrame, column: str, pattern: str | None) -> DataFrame:
    """Rows whose column contains a match of a case-insensitive Unicode regex; NULL is dropped."""
    if pattern is None:
        return df
    return df.where(F.col(column).rlike("(?iu)" + pattern))


def filter_whitelist(df: DataFrame, column: str, values: Iterable[str] | None) -> DataFrame:
    """Rows whose value is listed; no list or an empty list keeps everything."""
    values = list(values or [])
    if not values:
        return df
    return df.where(F.col(column).isin(values))


def filter_segment(df: DataFrame, tests: Mapping[str, str | Sequence[str]]) -> DataFrame:
    """Conjunction of exact, case-sensitive tests: a value means equality, a list means IN."""
    condition: Column | None = None
    for column, wanted in tests.items():
        test = F.col(column) == wanted if isinstance(wanted, str) else F.col(column).isin(list(wanted))
        condition = test if condition is None else condition & test
    return df if condition is None else df.where(condition)


def nonempty(column: str) -> Column:
    return F.col(column).isNotNull() & (F.col(column) != "")


def filter_nonempty_key(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is NULL or ''."""
    return df.where(nonempty(key))


def complete_cases(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows missing any of the listed columns."""
    return df.na.drop(subset=list(columns)) if columns else df


def fill_missing(df: DataFrame, columns: Sequence[str], value: float = 0) -> DataFrame:
    """Replace NULL in the listed columns with a constant."""
    return df.na.fill(value, subset=list(columns)) if columns else df


def drop_rare_classes(df: DataFrame, target: str, min_class_size: int = 5) -> DataFrame:
    """Drop rows of classes with fewer than ``min_class_size`` rows."""
    frequent = df.groupBy(target).count().where(F.col("count") >= min_class_size).select(target)
    return df.join(frequent, target, "left_semi")


# ---------------------------------------------------------------- joins


def semi_join_scope(df: DataFrame, keys: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows whose key occurs in ``keys``; the key set is never collected."""
    cols = [on] if isinstance(on, str) else list(on)
    return df.join(keys.select(*cols), cols, "left_semi").select(*df.columns)


def lookup_keys(fact: DataFrame, dim: DataFrame, natural_key: str | Sequence[str], surrogate: str) -> DataFrame:
    """Swap a natural key for the dimension's surrogate id; unmatched rows vanish."""
    cols = [natural_key] if isinstance(natural_key, str) else list(natural_key)
    return fact.join(dim.select(surrogate, *cols), cols, "inner").drop(*cols)


def star_join(fact: DataFrame, dims: Sequence[tuple[DataFrame, str | Sequence[str]]]) -> DataFrame:
    """Inner-join each dimension to the fact on its key."""
    out = fact
    for dim, key in dims:
        out = out.join(dim, key, "inner")
    return out


def role_join(
    df: DataFrame, dim: DataFrame, key: str, roles: Mapping[str, str], attributes: Sequence[str]
) -> DataFrame:
    """Left-join a dimension once per role: ``roles`` maps the role's id column to its prefix."""
    out = df
    for id_column, prefix in roles.items():
        projected = dim.select(
            F.col(key).alias(id_column), *[F.col(a).alias(f"{prefix}{a}") for a in attributes]
        )
        out = out.join(projected, id_column, "left")
    return out


def left_enrich(base: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on the given keys."""
    return base.join(other, list(keys), "left")


def lag_join(
    df: DataFrame, context: DataFrame, key: str | Sequence[str], year: str = "annee", lag: int = 1
) -> DataFrame:
    """Attach the context of exactly ``lag`` years earlier; a missing year gives NULL.

    The context year is shifted and matched by equality, so no older year ever
    stands in for a missing one.
    """
    keys = [key] if isinstance(key, str) else list(key)
    shifted = context.withColumn(year, F.col(year) + F.lit(lag))
    return df.join(shifted, keys + [year], "left")


# ---------------------------------------------------------------- aggregations


def distinct_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*columns).distinct()


def one_row_per_key(df: DataFrame, key: str | Sequence[str], attributes: Sequence[str]) -> DataFrame:
    """One whole row per key: the one whose attribute tuple is smallest (NULL first).

    Distinct (key, attributes) tuples are formed first by a hash aggregate that
    combines map-side, so repeated spellings never cross the shuffle; the
    ``min`` over a struct, a sort-based aggregate, then sees one row per
    spelling. A key with many rows is reduced before any shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    spellings = df.select(*keys, *attributes).distinct()
    picked = spellings.groupBy(*keys).agg(F.min(F.struct(*[F.col(a) for a in attributes])).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{a}").alias(a) for a in attributes])


def merge_by_max(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Collapse duplicates with an independent maximum per column (text in binary order)."""
    return df.groupBy(*keys).agg(*[F.max(c).alias(c) for c in columns])


def merge_votes(
    df: DataFrame, keys: Sequence[str], sum_columns: Sequence[str], max_columns: Sequence[str]
) -> DataFrame:
    """Collapse duplicates by summing counts (NULL as 0, as bigint) and taking the maximum of the rest."""
    aggs = [F.sum(F.coalesce(F.col(c).cast("bigint"), F.lit(0).cast("bigint"))).alias(c) for c in sum_columns]
    aggs += [F.max(c).alias(c) for c in max_columns]
    return df.groupBy(*keys).agg(*aggs)


def pivot_max(
    df: DataFrame,
    keys: Sequence[str],
    pivot_column: str,
    values: Mapping[str, str],
    measures: Mapping[str, str],
) -> DataFrame:
    """Long to wide in one aggregate: ``max(measure) FILTER (pivot = value)``.

    ``values`` maps each pivot value to a name part and ``measures`` maps each
    measure to a ``{name}`` template, e.g. ``{'taux_pour_mille': 'delinq_{}_taux'}``.
    Absent cells are NULL.
    """
    aggs = []
    for value, name in values.items():
        for measure, template in measures.items():
            aggs.append(F.max(F.when(F.col(pivot_column) == value, F.col(measure))).alias(template.format(name)))
    return df.groupBy(*keys).agg(*aggs)


def value_counts(df: DataFrame, column: str | Sequence[str], name: str = "count") -> DataFrame:
    cols = [column] if isinstance(column, str) else list(column)
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def group_means(df: DataFrame, key: str, columns: Sequence[str], prefix: str = "mean_") -> DataFrame:
    return df.groupBy(key).agg(*[F.avg(c).alias(f"{prefix}{c}") for c in columns])


def crosstab_percent(
    df: DataFrame, row: str, column: str, places: int = 1, name: str = "share"
) -> DataFrame:
    """Contingency table in long form whose rows sum to 100; absent pairs are 0.

    Rows with a NULL in either column are left out. The column's distinct values
    are gathered once, as wide as the result itself, and spread over each row value,
    so no join multiplies row-level data.
    """
    labelled = df.where(F.col(row).isNotNull() & F.col(column).isNotNull())
    pairs = labelled.groupBy(row, column).count()
    labels = pairs.agg(F.collect_set(column)).scalar()
    totals = pairs.groupBy(row).agg(F.sum("count").alias("_total"))
    grid = totals.withColumn(column, F.explode(labels))
    filled = grid.join(pairs, [row, column], "left")
    share = F.coalesce(F.col("count"), F.lit(0)) * F.lit(100.0) / F.col("_total")
    return filled.select(row, column, round_half_even(share, places).alias(name))


# ---------------------------------------------------------------- ordering


def top_distinct(df: DataFrame, column: str, n: int, nulls_first: bool = True) -> DataFrame:
    """The n greatest distinct values; with ``nulls_first`` a NULL takes the first slot."""
    order = F.desc_nulls_first(column) if nulls_first else F.desc_nulls_last(column)
    return df.select(column).distinct().orderBy(order).limit(n)


def top_k(df: DataFrame, score: Column, k: int, tie_break: Sequence[str], rank_name: str = "rank") -> DataFrame:
    """The k rows of greatest score, numbered from 1, ties broken by the given columns."""
    ordering = [score.desc()] + [F.col(c).asc() for c in tie_break]
    top = df.orderBy(*ordering).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*ordering)).cast("int"))


def list_distinct(df: DataFrame, column: str, n: int | None = None, position: str = "position") -> DataFrame:
    """Sorted distinct non-NULL values, the first n of them, numbered from 1."""
    values = df.where(F.col(column).isNotNull()).select(column).distinct().orderBy(column)
    if n is not None:
        values = values.limit(n)
    return values.select(F.row_number().over(Window.orderBy(column)).cast("int").alias(position), column)


def preview(df: DataFrame, order: Sequence[str] | None = None, n: int = 5) -> DataFrame:
    """The first n rows, in the given order when one is asked for."""
    return (df.orderBy(*order) if order else df).limit(n)

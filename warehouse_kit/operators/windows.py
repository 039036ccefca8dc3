"""Rankings, top-n per group and limits.

A plain window puts a whole group in one task. Where one group may hold a
large share of the rows, ranks are computed from per-value counts instead: the
rows are counted per (group, value) with map-side combining, the small count
table is ranked, and the ranks are joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from warehouse_kit.operators.numbering import running_before



def _order(value: str, descending: bool) -> Column:
    return F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()


def with_rank(df: DataFrame, by: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Rank within a group; ties share a rank and leave a gap."""
    return df.withColumn(name, F.rank().over(Window.partitionBy(*by).orderBy(*order)))


def with_row_number(df: DataFrame, by: Sequence[str], order: Sequence[Column], name: str = "row_number") -> DataFrame:
    """Number the rows of a group 1..n in ``order``."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*by).orderBy(*order)))


def _null_safe_join(df: DataFrame, ranks: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    r = ranks
    for k in keys:
        r = r.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    # Adaptive execution broadcasts the rank table when its measured size is
    # small; otherwise this is a shuffle join that splits skewed keys.
    joined = df.join(r, cond, how)
    return joined.drop(*[f"_r_{k}" for k in keys])


def rank_by_counting(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    name: str = "rank",
    descending: bool = True,
) -> DataFrame:
    """Gapped rank of ``value`` within groups: 1 plus the rows strictly ahead.

    NULL values come after all others and share the rank that follows. NULL
    group keys form one group. Rows are first counted per (group, value) with
    map-side combining; the running count over that table is computed by
    ranges (``running_before``), so neither a hot group nor a group with many
    distinct values lands in one task. The ranks join back on (group, value).
    """
    counts = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    ahead = running_before(counts, by, [_order(value, descending)], "_n", "_ahead")
    ranks = ahead.select(*by, value, (F.col("_ahead") + F.lit(1)).cast("int").alias(name))
    return _null_safe_join(df, ranks, [*by, value], "inner")


def nth_highest(df: DataFrame, by: Sequence[str], value: str, n: int) -> DataFrame:
    """Rows holding the n-th highest distinct non-NULL ``value`` of their group.

    A value's dense rank is 1 plus the number of distinct values above it in
    its group. The distinct (group, value) pairs are counted by ranges
    (``running_before``), so a group with a very large share of the rows or
    of the distinct values never lands in one task.
    """
    distinct_values = df.where(F.col(value).isNotNull()).select(*by, value).distinct()
    ahead = running_before(distinct_values, by, [F.col(value).desc()], None, "_ahead")
    wanted = ahead.where(F.col("_ahead") == F.lit(n - 1)).select(*by, value)
    return _null_safe_join(df, wanted, [*by, value], "left_semi")


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int, name: str = "rank", ties: bool = True
) -> DataFrame:
    """The first ``n`` rows per group; with ``ties`` every row tied on the n-th rank stays.

    Spark keeps only the leading rows of each group before the shuffle
    (a partial group limit), so a hot group moves at most ``n`` rows per task.
    """
    fn = F.rank() if ties else F.row_number()
    ranked = df.withColumn(name, fn.over(Window.partitionBy(*by).orderBy(*order)))
    return ranked.where(F.col(name) <= n)


def limit_rows(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows in a total ``order`` (a per-task top-n, then a merge)."""
    return df.orderBy(*order).limit(n)

"""Joins: plain, chained, broadcast (size-checked), shuffle, bucketed,
skew-split, salted and disjunctive.

Every broadcast is preceded by a bounded row count; a side that is too big
falls back to a shuffle join instead of being copied to every task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_kit.operators.sizing import DEFAULT_BROADCAST_ROWS, fits, quote_name


def _cond(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    return reduce(lambda a, b: a & b, [left[lc] == right[rc] for lc, rc in pairs])


def inner_join(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Equi-join on differently named keys; both key columns are kept."""
    return left.join(right, _cond(left, right, pairs), "inner")


def left_join_chain(base: DataFrame, others: Sequence[DataFrame], key: str | list[str]) -> DataFrame:
    """Enrich ``base`` through successive left joins, keeping one copy of the key."""
    out = base
    for other in others:
        out = out.join(other, key, "left")
    return out


def cross_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every pair of rows of two tables, such as the frame of a report.

    The result has as many rows as the sides multiplied, so both are meant to
    be small; Spark spreads the pairs over tasks whatever their size.
    """
    return left.crossJoin(right)


def broadcast_join(
    big: DataFrame,
    small: DataFrame,
    on: str | list[str] | Column,
    how: str = "left",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join with ``small`` copied to every task when it has at most ``max_rows`` rows.

    The big side keeps its partitioning (no shuffle). When ``small`` is larger
    than the bound the join falls back to a sort-merge join.
    """
    if fits(small, max_rows):
        return big.join(F.broadcast(small), on, how)
    return big.join(small.hint("merge"), on, how)


def shuffle_join(left: DataFrame, right: DataFrame, on: str | list[str] | Column, how: str = "inner") -> DataFrame:
    """Join two large inputs by shuffling both on the key; neither is broadcast.

    Adaptive execution splits a skewed key's partition at run time.
    """
    return left.join(right.hint("merge"), on, how)


def bucket_join(
    spark: SparkSession, left_table: str, right_table: str, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join of two tables bucketed alike on ``keys``, with no shuffle."""
    return spark.table(left_table).join(spark.table(right_table).hint("merge"), keys, how)


def _null_right_columns(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left rows with the right side's non-key columns set to NULL."""
    extra = [F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema.fields if f.name != key]
    return left.select("*", *extra)


def heavy_keys(df: DataFrame, key: str, threshold: int, max_keys: int = 10_000) -> list | None:
    """Non-NULL key values with at least ``threshold`` rows.

    Returns the values when there are at most ``max_keys`` of them, else None
    (the caller then keeps the heavy set distributed).
    """
    heavy = df.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") >= threshold)
    rows = heavy.select(key).limit(max_keys + 1).collect()
    if len(rows) > max_keys:
        return None
    return [r[0] for r in rows]


def skew_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    threshold: int = 100_000,
    how: str = "left",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join where a few key values carry a large share of ``left``.

    Keys with at least ``threshold`` left rows are heavy. Heavy left rows join
    a broadcast copy of the right rows for those keys (no shuffle of the heavy
    rows); the rest use a shuffle join. Left rows with a NULL key never match
    and skip the join entirely. The threshold changes only the work: the rows
    equal the plain join. ``how`` is ``inner`` or ``left``.
    """
    if how not in ("inner", "left"):
        raise ValueError("skew_join supports inner and left joins")
    keyed = left.where(F.col(key).isNotNull())
    heavy = heavy_keys(keyed, key, threshold)
    parts = []
    if heavy is None:
        heavy_df = keyed.groupBy(key).count().where(F.col("count") >= threshold).select(key)
        heavy_left = keyed.join(heavy_df, key, "left_semi")
        light_left = keyed.join(heavy_df, key, "left_anti")
        heavy_right = right.join(heavy_df, key, "left_semi")
    elif heavy:
        is_heavy = F.col(key).isin(heavy)
        heavy_left = keyed.where(is_heavy)
        light_left = keyed.where(~is_heavy)
        heavy_right = right.where(is_heavy)
    else:
        heavy_left = heavy_right = None
        light_left = keyed
    cols = left.columns + [c for c in right.columns if c != key]
    if heavy_left is not None:
        if fits(heavy_right, max_broadcast_rows):
            parts.append(heavy_left.join(F.broadcast(heavy_right), key, how).select(*cols))
        else:
            parts.append(salted_join(heavy_left, heavy_right, key, n=64, how=how).select(*cols))
    parts.append(light_left.join(right.hint("merge"), key, how).select(*cols))
    if how == "left":
        nulls = left.where(F.col(key).isNull())
        parts.append(_null_right_columns(nulls, right, key).select(*cols))
    return reduce(lambda a, b: a.unionByName(b), parts)


def fanout_left_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    threshold: int = 100_000,
    n: int = 64,
    max_keys: int = 10_000,
) -> DataFrame:
    """Left join where a few keys have very many ``right`` rows (one-to-many fan-out).

    Keys with at least ``threshold`` right rows are hot. Their right rows are
    spread over ``n`` salts by a hash of the row, and their left rows are
    copied once per salt; each left row then meets every right row of its key
    exactly once, in ``n`` tasks instead of one. Every hot left row has
    matches, so that part is an inner join. Other keys (and NULL keys) take a
    plain left join. The rows equal the plain left join; columns come as in
    ``left.join(right, key, "left")``. Up to ``max_keys`` hot keys are
    listed; beyond that the hot set stays distributed (semi and anti joins).
    """
    heavy = heavy_keys(right, key, threshold, max_keys)
    if heavy == []:
        return left.join(right, key, "left")
    if heavy is None:
        hot_set = right.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") >= threshold).select(key)
        hot_left = left.join(hot_set, key, "left_semi")
        cold_left = left.join(hot_set, key, "left_anti")
        hot_right = right.join(hot_set, key, "left_semi")
        cold_right = right.join(hot_set, key, "left_anti")
    else:
        is_hot = F.coalesce(F.col(key).isin(heavy), F.lit(False))
        hot_left, cold_left = left.where(is_hot), left.where(~is_hot)
        hot_right, cold_right = right.where(is_hot), right.where(~is_hot)
    salt = F.pmod(F.xxhash64(*[F.col(quote_name(c)) for c in right.columns]), F.lit(n)).cast("int")
    spread = hot_right.withColumn("_salt", salt)
    copied = hot_left.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    hot = copied.join(spread, [key, "_salt"], "inner").drop("_salt")
    cold = cold_left.join(cold_right, key, "left")
    return cold.unionByName(hot)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    n: int = 16,
    how: str = "inner",
    hot_keys: Sequence | None = None,
    salt_by: Sequence[str] | None = None,
) -> DataFrame:
    """Spread hot key values over ``n`` tasks.

    Each left row of a hot key gets a salt from a hash of its own columns
    (deterministic, so a retried task salts alike); the right rows of hot keys
    are copied once per salt. Other keys get salt 0 and are not copied. With
    ``hot_keys=None`` every key is salted. ``n`` changes only the work: the
    rows equal the plain join. ``how`` is ``inner`` or ``left``.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    salt_cols = list(salt_by) if salt_by else left.columns
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.lit(n)).cast("int")
    if hot_keys is None:
        is_hot_l = F.lit(True)
        is_hot_r = F.lit(True)
    else:
        hot = list(hot_keys)
        is_hot_l = F.col(key).isin(hot) if hot else F.lit(False)
        is_hot_r = is_hot_l
    salted_left = left.withColumn("_salt", F.when(is_hot_l, salt).otherwise(F.lit(0)))
    copies = F.when(is_hot_r, F.sequence(F.lit(0), F.lit(n - 1))).otherwise(F.array(F.lit(0)))
    salted_right = right.withColumn("_salt", F.explode(copies))
    return salted_left.join(salted_right, [key, "_salt"], how).drop("_salt")


def or_join(
    left: DataFrame,
    right: DataFrame,
    conditions: Sequence[tuple[str, str]],
    broadcast_right_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Inner join on any of several equalities, without a Cartesian product.

    One equi-join per condition; a pair already produced by an earlier
    condition is filtered out of later ones, so each pair appears once.
    NULLs match nothing.
    """
    small = fits(right, broadcast_right_rows)
    r = F.broadcast(right) if small else right
    parts = []
    for i, (lc, rc) in enumerate(conditions):
        joined = left.join(r, left[lc] == r[rc], "inner")
        for plc, prc in conditions[:i]:
            joined = joined.where(~F.coalesce(left[plc] == r[prc], F.lit(False)))
        parts.append(joined)
    return reduce(lambda a, b: a.unionByName(b), parts)

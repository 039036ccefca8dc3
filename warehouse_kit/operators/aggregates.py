"""Grouped aggregates, including a two-stage form for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def group_sum(df: DataFrame, key: str | Sequence[str], value: str, alias: str | None = None) -> DataFrame:
    """Sum of ``value`` per key; partial sums are combined before the shuffle."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.sum(value).alias(alias or value))


def group_summary(
    df: DataFrame, keys: Sequence[str], value: str, names: tuple[str, str, str] = ("total", "max", "min")
) -> DataFrame:
    """Aliased sum, largest and smallest ``value`` per key."""
    total, largest, smallest = names
    return df.groupBy(*keys).agg(
        F.sum(value).alias(total), F.max(value).alias(largest), F.min(value).alias(smallest)
    )


def skewed_summary(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    names: tuple[str, str, str] = ("total", "max", "min"),
    n: int = 16,
    salt_by: Sequence[str] | None = None,
) -> DataFrame:
    """Sum, largest and smallest per key in two stages.

    Stage one groups by the keys plus a salt in ``0..n-1`` taken from a hash of
    the row, so one hot key spreads over ``n`` tasks; stage two combines the
    partial results per key. The result equals ``group_summary``.
    """
    total, largest, smallest = names
    salt_cols = list(salt_by) if salt_by else df.columns
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.lit(n)))
    stage_one = salted.groupBy(*keys, "_salt").agg(
        F.sum(value).alias("_sum"), F.max(value).alias("_max"), F.min(value).alias("_min")
    )
    out = stage_one.groupBy(*keys).agg(
        F.sum("_sum").alias(total), F.max("_max").alias(largest), F.min("_min").alias(smallest)
    )
    vtype = df.schema[value].dataType
    if isinstance(vtype, DecimalType):
        # One-stage sum type: ten more digits of precision, capped at 38.
        sum_type = DecimalType(min(38, vtype.precision + 10), vtype.scale)
        out = out.withColumn(total, F.col(total).cast(sum_type))
    return out


def approx_distinct_per_group(
    df: DataFrame, keys: Sequence[str], value: str, alias: str, rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL ``value`` per group.

    Sketches merge before the shuffle, so the cost is one pass whatever the
    number of distinct values.
    """
    return df.groupBy(*keys).agg(F.approx_count_distinct(value, rsd).cast("bigint").alias(alias))


def approx_quantiles_per_group(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Sequence[float],
    names: Sequence[str],
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles per group; each is a value present in the group.

    The rank error is at most ``1 / accuracy`` of the group's row count.
    """
    grouped = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.percentile_approx(value, list(quantiles), accuracy).alias("_q")
    )
    return grouped.select(*keys, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def exact_column_profile(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Minimum, maximum, NULL count and exact distinct count of ``value`` per group."""
    return df.groupBy(*keys).agg(
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.count_if(F.col(value).isNull()).cast("bigint").alias("null_count"),
        F.countDistinct(value).cast("bigint").alias("distinct_count"),
    )

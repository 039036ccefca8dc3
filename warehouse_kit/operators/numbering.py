"""Row ids: unique ids with gaps, and gapless 1..N numbering at any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from warehouse_kit.workspace import checkpoint_dir


def with_unique_id(df: DataFrame, name: str = "id") -> DataFrame:
    """A unique non-negative id per row; ids jump between partitions."""
    return df.withColumn(name, F.monotonically_increasing_id())


def with_sequence(
    df: DataFrame, order: Sequence[Column | str], name: str = "seq", bins: int | None = None
) -> DataFrame:
    """Number every row 1..N without gaps in ``order``.

    The rows are range-partitioned on the order into ``bins`` ranges and
    sorted within each range; each row's position within its range comes from
    its place in the sorted partition. Only the per-range row counts (one row
    per range) are combined into offsets, so no task ever sees more than its
    range. Works at any size; ``bins`` defaults to the session's shuffle
    partition count.

    Spark samples range boundaries afresh on every execution, so the tagged
    rows are checkpointed (in the cluster's checkpoint folder) once: the
    counts and the numbering then read the same ranges, also after a retry.
    """
    spark = df.sparkSession
    n_bins = bins or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(n_bins, *cols).sortWithinPartitions(*cols)
    pid = F.spark_partition_id().cast("bigint")
    checkpoint_dir(spark)
    tagged = ranged.withColumn("_bin", pid).withColumn(
        "_pos", F.monotonically_increasing_id() - F.shiftleft(pid, 33)
    ).checkpoint(eager=True)
    counts = tagged.groupBy("_bin").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bin", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_bin")
    return numbered.withColumn(name, (F.col("_offset") + F.col("_pos") + F.lit(1)).cast("bigint")).drop(
        "_bin", "_pos", "_offset"
    )


def running_before(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    weight: str | None = None,
    name: str = "before",
    bins: int | None = None,
) -> DataFrame:
    """Sum of ``weight`` (1 per row when None) over the rows ahead of each row
    in its group's ``order``, the row itself excluded.

    Safe when one group holds a large share of the rows: the rows are
    range-partitioned on (group, order) into ``bins`` ranges of similar size,
    so a hot group spans many ranges. Each range sums its own part of a group;
    a small table with one row per (range, group) turns those parts into
    offsets, which are joined back. No task ever holds a whole group. Rows
    tied on the order are told apart by a row id, so ties spread as well.
    NULL group keys form one group. The range-tagged rows are checkpointed
    once, because Spark samples range boundaries afresh on every execution.
    """
    spark = df.sparkSession
    n_bins = bins or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    keys = [F.col(b) for b in by]
    w = F.lit(1).cast("bigint") if weight is None else F.col(weight)
    checkpoint_dir(spark)
    ranged = (
        df.withColumn("_tie", F.monotonically_increasing_id())
        .repartitionByRange(n_bins, *keys, *order_cols, F.col("_tie"))
        .withColumn("_bin", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    within = Window.partitionBy("_bin", *by).orderBy(*order_cols, "_tie").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_w", w).withColumn("_local", F.coalesce(F.sum("_w").over(within), F.lit(0)))
    parts = local.groupBy("_bin", *by).agg(F.sum("_w").alias("_part"))
    earlier = Window.partitionBy(*by).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        F.col("_bin").alias("_obin"),
        *[F.col(b).alias(f"_o_{b}") for b in by],
        F.coalesce(F.sum("_part").over(earlier), F.lit(0)).alias("_offset"),
    )
    cond = local["_bin"] == offsets["_obin"]
    for b in by:
        cond = cond & local[b].eqNullSafe(offsets[f"_o_{b}"])
    joined = local.join(offsets, cond, "inner")
    out = joined.withColumn(name, F.col("_offset") + F.col("_local"))
    return out.drop("_tie", "_bin", "_obin", "_w", "_local", "_offset", *[f"_o_{b}" for b in by])


def with_group_sequence(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], name: str = "row_number", bins: int | None = None
) -> DataFrame:
    """Number the rows of each group 1..n in ``order`` (gapless), hot groups included."""
    numbered = running_before(df, by, order, None, "_seq_before", bins)
    return numbered.withColumn(name, (F.col("_seq_before") + F.lit(1)).cast("int")).drop("_seq_before")

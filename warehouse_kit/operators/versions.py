"""Versioned records: rank versions, keep the latest, merge new versions in."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_kit.operators.numbering import with_group_sequence
from warehouse_kit.operators.windows import rank_by_counting

#: Marks a staging folder whose buckets are all in the target.
APPLIED = "_APPLIED"


def rank_versions(
    df: DataFrame, record: Sequence[str], order_col: str, rank_name: str = "rank", number_name: str = "row_number"
) -> DataFrame:
    """Gapped rank and row number of each version, newest ``order_col`` first.

    Both are computed by ranges (``with_group_sequence``, ``rank_by_counting``),
    so a record with a very large share of the versions is still spread over
    many tasks.
    """
    numbered = with_group_sequence(df, record, [F.col(order_col).desc()], number_name)
    ranked = rank_by_counting(numbered, record, order_col, rank_name, descending=True)
    return ranked.select(*df.columns, rank_name, number_name)


def latest_versions(df: DataFrame, record: Sequence[str], order_col: str) -> DataFrame:
    """Rows whose ``order_col`` equals their record's latest, exact repeats collapsed.

    Ties on the latest value all stay. The latest value per record comes from
    an aggregate (combined map-side), and the rows are joined to it on
    (record, value): a record with many versions spreads over its values, and
    the join's partitioning also serves the de-duplication.
    """
    cols = df.columns
    latest = df.groupBy(*record).agg(F.max(order_col).alias(order_col))
    kept = df.join(latest, [*record, order_col], "left_semi")
    return kept.select(*cols).dropDuplicates()


def record_bucket(record: Sequence[str], buckets: int):
    """Deterministic bucket of a record key."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in record]), F.lit(buckets)).cast("int")


def merge_latest_into(
    spark: SparkSession,
    batch: DataFrame,
    target_path: str,
    staging_path: str,
    record: Sequence[str],
    order_col: str,
    buckets: int = 64,
    bucket_col: str = "record_bucket",
) -> int:
    """Merge new versions into a current-state folder; returns the rows of the merged buckets.

    The target is Parquet partitioned by a hash bucket of the record key. Only
    buckets the batch touches are read, merged (latest of old and new, ties
    kept, repeats collapsed) and replaced; all other buckets keep their files.
    The merged buckets are written and counted in ``staging_path`` before the
    target is touched. If a merge stops while it replaces buckets, the next one
    with the same ``staging_path`` first finishes it from there, so no record is
    read from a half-replaced target. Running a merge again changes nothing.
    """
    cols = [c for c in batch.columns if c != bucket_col]
    if _exists(spark, f"{staging_path}/_SUCCESS") and not _exists(spark, f"{staging_path}/{APPLIED}"):
        _replace_buckets(spark, staging_path, target_path, bucket_col)
    incoming = latest_versions(batch.select(*cols), record, order_col).withColumn(
        bucket_col, record_bucket(record, buckets)
    )
    touched = [r[0] for r in incoming.select(bucket_col).distinct().collect()]
    if not touched:
        return 0
    if not _exists(spark, target_path):
        # A new state folder: nothing to protect, so no staging step.
        incoming.write.mode("overwrite").partitionBy(bucket_col).parquet(target_path)
        return spark.read.parquet(target_path).count()
    current = spark.read.parquet(target_path).where(F.col(bucket_col).isin(touched))
    combined = current.select(*cols, bucket_col).unionByName(incoming)
    merged = latest_versions(combined, record, order_col).hint("rebalance", bucket_col)
    merged.write.mode("overwrite").partitionBy(bucket_col).parquet(staging_path)
    merged_rows = spark.read.parquet(staging_path).count()
    _replace_buckets(spark, staging_path, target_path, bucket_col)
    return merged_rows


def _replace_buckets(spark: SparkSession, staging_path: str, target_path: str, bucket_col: str) -> None:
    """Put the staged buckets in place of the target's, then mark the staging as applied."""
    staged = spark.read.parquet(staging_path)
    (
        staged.hint("rebalance", bucket_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(bucket_col)
        .parquet(target_path)
    )
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{staging_path}/{APPLIED}")
    mark.getFileSystem(spark._jsc.hadoopConfiguration()).create(mark, True).close()


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether the file or folder is there. Any failure to find out is raised, never taken for a no."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def value_changes(
    df: DataFrame,
    record: Sequence[str],
    order: Sequence[Column | str],
    value: str,
    change_name: str = "change_no",
    previous_name: str = "previous",
) -> DataFrame:
    """The rows of each record whose ``value`` differs from the record's previous row.

    Rows are put in ``order`` within their record; a record's first row always
    counts as a change (its ``previous_name`` is NULL). The changes are
    numbered 1..k per record in the same order. ``order`` must set every row's
    place among rows whose values differ (ties among equal values are harmless).

    Each row is numbered within its record by ranges (``with_group_sequence``)
    and joined to its predecessor on (record, number): the join key is unique
    per row, so a record holding a large share of the rows is spread over
    many tasks instead of landing in one window partition.
    """
    cols = df.columns
    seq = with_group_sequence(df, record, order, "_seq")
    prev = seq.select(
        *[F.col(c).alias(f"_p_{c}") for c in record],
        (F.col("_seq") + F.lit(1)).alias("_p_seq"),
        F.col(value).alias(previous_name),
    )
    cond = seq["_seq"] == prev["_p_seq"]
    for c in record:
        cond = cond & seq[c].eqNullSafe(prev[f"_p_{c}"])
    joined = seq.join(prev, cond, "left")
    first = F.col("_p_seq").isNull()
    changed = joined.where(first | ~F.col(value).eqNullSafe(F.col(previous_name)))
    changes = changed.select(*cols, previous_name)
    numbered = with_group_sequence(changes, record, order, change_name)
    return numbered.select(*cols, change_name, previous_name)

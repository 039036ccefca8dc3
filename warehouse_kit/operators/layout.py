"""Data layout: partition profiles, resizing, file inventories, compaction,
copies, caching and checkpoints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from warehouse_kit.operators.sizing import quote_name
from warehouse_kit.workspace import checkpoint_dir

# Small-file threshold and target size for compaction, in bytes.
SMALL_FILE_AVG_BYTES = 128_000_000
TARGET_FILE_BYTES = 128_000_000


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per non-empty partition of ``df`` as read (empty ones do not show)."""
    return df.groupBy(F.spark_partition_id().alias("part_id")).agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count")
    )


def resize_partitions(df: DataFrame, n: int, by: Sequence[str] = ()) -> DataFrame:
    """Hash-partition into ``n`` partitions by ``by`` (round-robin without keys)."""
    return df.repartition(n, *by) if by else df.repartition(n)


def merge_partitions(df: DataFrame, n: int) -> DataFrame:
    """Lower the partition count without a shuffle."""
    return df.coalesce(n)


def file_inventory(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Data files, bytes and rows per partition of a file-backed table.

    Only files holding rows are seen; hidden files are never read.
    """
    per_file = df.select(*partition_cols, "_metadata.file_path", "_metadata.file_size").groupBy(
        *partition_cols, "file_path"
    ).agg(F.count(F.lit(1)).alias("_rows"), F.max("file_size").alias("_bytes"))
    return per_file.groupBy(*partition_cols).agg(
        F.count(F.lit(1)).cast("bigint").alias("file_count"),
        F.sum("_bytes").cast("bigint").alias("total_bytes"),
        F.sum("_rows").cast("bigint").alias("row_count"),
    )


def compact_partitions(
    spark: SparkSession,
    path: str,
    partition_col: str,
    staging_path: str,
    min_avg_bytes: int = SMALL_FILE_AVG_BYTES,
    target_bytes: int = TARGET_FILE_BYTES,
) -> list:
    """Rewrite partitions whose average file is small into files of about ``target_bytes``.

    Each chosen partition is rewritten into ``ceil(bytes / target_bytes)``
    files: rows get a deterministic slot from a hash of the row, and one task
    writes each (partition, slot). The rewritten partitions are staged and
    counted first, then replace the originals, in the same slots, through a
    dynamic partition overwrite; all other partitions keep their files. Returns the rewritten
    partition values.
    """
    table = spark.read.parquet(path)
    inventory = file_inventory(table, [partition_col])
    small = inventory.where((F.col("total_bytes") / F.col("file_count")) < F.lit(min_avg_bytes)).select(
        partition_col,
        F.greatest(F.lit(1), F.ceil(F.col("total_bytes") / F.lit(target_bytes))).cast("int").alias("_files"),
        "file_count",
    )
    chosen = small.where(F.col("file_count") > F.col("_files")).collect()
    if not chosen:
        return []
    values = [r[0] for r in chosen]
    slots = spark.createDataFrame([(r[0], r[1]) for r in chosen], table.select(partition_col).schema.add("_files", IntegerType()))
    picked = table.where(
        F.col(partition_col).isin([v for v in values if v is not None])
        | (F.col(partition_col).isNull() if None in values else F.lit(False))
    )
    total_files = sum(r[1] for r in chosen)

    def in_slots(df: DataFrame) -> DataFrame:
        slot = F.pmod(F.xxhash64(*[df[c] for c in table.columns]), slots["_files"])
        placed = df.join(F.broadcast(slots), df[partition_col].eqNullSafe(slots[partition_col]))
        return placed.repartition(total_files, df[partition_col], slot).select(*[df[c] for c in table.columns])

    in_slots(picked).write.mode("overwrite").partitionBy(partition_col).parquet(staging_path)
    staged = spark.read.schema(table.schema).parquet(staging_path)
    if staged.count() != picked.count():
        raise RuntimeError("compaction staging lost rows; target untouched")
    (
        in_slots(staged)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )
    return values


def fingerprint_sums(columns: Sequence[str]) -> list[Column]:
    """Aggregates ``n``, ``h1`` and ``h2`` behind ``row_fingerprint``, for groups of rows as well."""
    parts = []
    for c in columns:
        col = F.col(quote_name(c))
        parts += [col, col.isNull()]
    if not parts:
        parts = [F.lit(0)]
    zero = F.lit(0).cast("decimal(38,0)")
    hashes = {"h1": F.xxhash64(*parts), "h2": F.hash(*parts)}
    return [F.count(F.lit(1)).alias("n"), *[F.coalesce(F.sum(h.cast("decimal(38,0)")), zero).alias(name) for name, h in hashes.items()]]


def row_fingerprint(df: DataFrame) -> tuple:
    """Row count and two order-independent sums of row hashes.

    Equal multisets of rows give equal fingerprints whatever the partitioning
    or order; a changed, lost or extra row changes them except with a chance
    of about 2^-96. Each column is hashed next to a flag saying whether it is
    NULL, so NULLs in different places do not cancel out. One pass with
    map-side combining: no row is shuffled.
    """
    row = df.agg(*fingerprint_sums(df.columns)).first()
    return (row.n, row.h1, row.h2)


def copy_dataset(df: DataFrame, dst: str, partition_by: Sequence[str] = (), fmt: str = "parquet") -> DataFrame:
    """Copy rows to ``dst`` (replacing it) with the same partitioning, then prove equality.

    The source's row fingerprint (count and two hash sums, ``row_fingerprint``) is taken while its
    rows are read for the copy. The copy is then read back with the source's column types, and a
    different fingerprint raises before the copy is reported. No row is shuffled for the check.
    """
    from warehouse_kit.sinks.writes import spread_by_key

    spark = df.sparkSession
    source = Observation()
    rows = df.observe(source, *fingerprint_sums(df.columns))
    spread_by_key(rows, partition_by, counted=df).write.mode("overwrite").format(fmt).partitionBy(*partition_by).save(dst)
    copy = spark.read.schema(df.schema).format(fmt).load(dst).select(*df.columns)
    copied = row_fingerprint(copy)
    told = tuple(source.get[k] for k in ("n", "h1", "h2")) if copied[0] else None
    # Nothing is observed where no rows are, and a task that had to run again counts twice: the source itself decides then.
    if copied != told and copied != row_fingerprint(df):
        raise RuntimeError(f"copy at {dst} differs from its source")
    return copy


def cache_result(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """Keep a result for reuse within the application."""
    return df.persist(level)


def checkpoint_result(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the cluster's checkpoint folder and cut its lineage.

    Later reads use the checkpoint files, never the sources.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)

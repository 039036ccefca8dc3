"""Keeping a partitioned copy of a table up to date without copying it all again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from warehouse_kit.catalog.info import table_info
from warehouse_kit.catalog.rewrite import in_partitions
from warehouse_kit.catalog.switch import replace_partitions
from warehouse_kit.operators.layout import fingerprint_sums

ADDED, REMOVED, KEPT, REPLACED = "added", "removed", "kept", "replaced"


def update_copy(source: DataFrame, table: str) -> DataFrame:
    """Make a partitioned table equal to ``source``, writing only the partitions that differ.

    Returns what was done: the partition columns, ``action`` and ``row_count`` (rows in the
    source). Partitions are compared by the number of their rows and two sums of row
    hashes, so that each side is read once and no row is shuffled. All changes take effect
    together; an update that stopped before is run again. An empty source empties the table.
    """
    spark = source.sparkSession
    copy, by = spark.table(table), table_info(spark, table).partition_by
    source = source.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in copy.schema])

    def partitions(df: DataFrame, side: str) -> DataFrame:
        key = F.struct(*by).alias(f"{side}_key")
        return df.groupBy(key).agg(F.struct(*fingerprint_sums(df.columns)).alias(side))

    new, old = F.col("new"), F.col("old")
    action = F.when(old.isNull(), ADDED).when(new.isNull(), REMOVED).when(new == old, KEPT).otherwise(REPLACED)
    compared = partitions(source, "new").join(partitions(copy, "old"), F.col("new_key") == F.col("old_key"), "full_outer")
    key = F.coalesce("new_key", "old_key")
    # One row per partition.
    done = compared.select(*[key[c].alias(c) for c in by], action.alias("action"), F.coalesce(new["n"], F.lit(0)).alias("row_count")).collect()

    changed = [tuple(r[c] for c in by) for r in done if r.action in (ADDED, REPLACED)]
    removed = [{c: r[c] for c in by} for r in done if r.action == REMOVED]
    if changed or removed:
        replace_partitions(in_partitions(source, by, changed) if changed else source.limit(0), table, removed)
    schema = StructType([copy.schema[c] for c in by]).add("action", StringType()).add("row_count", LongType())
    return spark.createDataFrame(done, schema)

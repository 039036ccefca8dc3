"""Inserts, table saves and partition-safe loads.

Partitioned writes are laid out by ``spread_by_key``: rows are hash-partitioned
on the partition columns into an explicit number of tasks, so each partition
value is written by one task (one file), and a value holding more than one
task's fair share of the rows is spread over several tasks by a deterministic
salt, so no task writes a hot partition alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from warehouse_kit.catalog.info import session_setting, table_info
from warehouse_kit.operators.sizing import fair_share
from warehouse_kit.sources.readers import read_csv_typed
from warehouse_kit.workspace import quote_ident, quote_table


def spread_by_key(df: DataFrame, by: Sequence[str], tasks: int | None = None, counted: DataFrame | None = None) -> DataFrame:
    """Hash-partition ``df`` on ``by`` into ``tasks`` tasks, splitting hot values.

    One pass over the key columns counts rows per value. Fewer than ``tasks``
    values can exceed the fair share ``total / tasks``; only those (bounded,
    so they are broadcast) get a salt in ``0..ceil(rows / share) - 1`` from a
    hash of the row. ``tasks`` defaults to the session's shuffle partitions.
    ``counted`` holds the same rows when counting ``df`` itself would repeat work done on them.
    """
    if not by:
        return df
    spark = df.sparkSession
    n = tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = (df if counted is None else counted).groupBy(*by).agg(F.count(F.lit(1)).alias("_rows"))
    summary = counts.agg(F.sum("_rows").alias("total"), F.max("_rows").alias("top")).first()
    total, top = summary["total"] or 0, summary["top"] or 0
    share = fair_share(total, n)
    if top <= share:
        return df.repartition(n, *by)
    heavy = counts.where(F.col("_rows") > share).withColumn(
        "_spread", F.ceil(F.col("_rows") / F.lit(share)).cast("int")
    ).drop("_rows")
    renamed = heavy.select(*[F.col(c).alias(f"_h_{c}") for c in by], "_spread")
    cond = None
    for c in by:
        eq = df[c].eqNullSafe(renamed[f"_h_{c}"])
        cond = eq if cond is None else cond & eq
    tagged = df.join(F.broadcast(renamed), cond, "left")
    salt = F.when(F.col("_spread").isNull(), F.lit(0)).otherwise(
        F.pmod(F.xxhash64(*[df[c] for c in df.columns]), F.col("_spread"))
    )
    return tagged.repartition(n, *[df[c] for c in by], salt).select(*[df[c] for c in df.columns])


def _rebalanced(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return spread_by_key(df, by)


def _by_name(df: DataFrame, spark: SparkSession, table: str) -> DataFrame:
    """Reorder ``df`` to the table's column order, matching names, not positions."""
    return df.select(*spark.table(table).columns)


def insert_values(spark: SparkSession, table: str, columns: Sequence[str], rows: Sequence[Sequence]) -> None:
    """Insert literal rows naming only ``columns``; the other columns read NULL.

    Values are bound as parameters, never pasted into the statement.
    """
    args = {}
    tuples = []
    for i, row in enumerate(rows):
        names = []
        for j, v in enumerate(row):
            key = f"v{i}_{j}"
            args[key] = v
            names.append(f":{key}")
        tuples.append("(" + ", ".join(names) + ")")
    cols = ", ".join(quote_ident(c) for c in columns)
    spark.sql(f"INSERT INTO {quote_table(table)} ({cols}) VALUES {', '.join(tuples)}", args=args)


def insert_append(df: DataFrame, table: str) -> None:
    """Append a query result, matching columns by name."""
    _by_name(df, df.sparkSession, table).write.insertInto(table)


def insert_overwrite(df: DataFrame, table: str) -> None:
    """Replace all rows of a table and keep its definition (columns, format, comment)."""
    spark = df.sparkSession
    laid_out = spread_by_key(_by_name(df, spark, table), table_info(spark, table).partition_by)
    with session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "static"):
        laid_out.write.insertInto(table, overwrite=True)


def insert_from(source: DataFrame, targets: Sequence[tuple[str, Sequence[str], str]], view: str) -> None:
    """One multi-insert statement: ``FROM source INSERT INTO t1 SELECT ... WHERE ...``.

    ``targets`` holds (table, columns, SQL predicate) triples.
    """
    source.createOrReplaceTempView(view)
    parts = [f"FROM {quote_ident(view)}"]
    for table, cols, predicate in targets:
        col_list = ", ".join(quote_ident(c) for c in cols)
        parts.append(f"INSERT INTO {quote_table(table)} SELECT {col_list} WHERE {predicate}")
    source.sparkSession.sql(" ".join(parts))


def create_table_as(df: DataFrame, table: str, fmt: str = "parquet", view: str | None = None) -> None:
    """``CREATE TABLE ... USING fmt AS SELECT``; fails if the table exists."""
    name = view or "_ctas_" + table.replace(".", "_")
    df.createOrReplaceTempView(name)
    df.sparkSession.sql(f"CREATE TABLE {quote_table(table)} USING {fmt} AS SELECT * FROM {quote_ident(name)}")
    df.sparkSession.catalog.dropTempView(name)


def save_table(df: DataFrame, table: str, mode: str = "errorifexists", fmt: str = "parquet") -> None:
    """Save as a managed table; ``overwrite`` replaces the definition too."""
    df.write.mode(mode).format(fmt).saveAsTable(table)


def save_table_at(df: DataFrame, table: str, path: str, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Save at an explicit folder and register it under ``table``."""
    df.write.mode(mode).format(fmt).option("path", path).saveAsTable(table)


def append_partitioned(df: DataFrame, table: str, by: Sequence[str], fmt: str = "parquet", path: str | None = None) -> None:
    """Append rows, routing each to its partition; NULL keys go to the default partition."""
    w = _rebalanced(df, by).write.mode("append").format(fmt).partitionBy(*by)
    if path:
        w = w.option("path", path)
    w.saveAsTable(table)


def overwrite_partitions(df: DataFrame, table: str, by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df``; all others keep their files.

    The dynamic overwrite mode is set only for this write and restored after.
    """
    spark = df.sparkSession
    with session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        _by_name(_rebalanced(df, by), spark, table).write.insertInto(table, overwrite=True)
    spark.catalog.refreshTable(table)


def overwrite_partitions_at(df: DataFrame, path: str, by: Sequence[str], fmt: str = "parquet") -> None:
    """Path form of ``overwrite_partitions``, using the writer option only."""
    (
        _rebalanced(df, by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .format(fmt)
        .partitionBy(*by)
        .save(path)
    )


class PartitionLoadRefused(ValueError):
    """A partitioned load was refused before anything was written."""


def check_partition_load(
    df: DataFrame,
    by: Sequence[str],
    max_partitions: int = 1_000,
    max_files: int = 10_000,
    allow_empty: bool = False,
) -> DataFrame:
    """Count rows per target partition and refuse a load that breaks the limits.

    Returns the per-partition counts. Raises ``PartitionLoadRefused`` naming the limit
    when the input is empty (unless allowed), has more than ``max_partitions`` partitions
    or may make more than ``max_files`` files. Files are counted as ``spread_by_key``
    lays rows out: one for each partition and fair share of the rows, begun ones included.
    """
    counts = df.groupBy(*by).agg(F.count(F.lit(1)).alias("row_count"))
    sizes = [r.row_count for r in counts.limit(max_partitions + 1).collect()]
    if not sizes and not allow_empty:
        raise PartitionLoadRefused("refused: the load is empty")
    if len(sizes) > max_partitions:
        raise PartitionLoadRefused(f"refused: more than {max_partitions} partitions (limit max_partitions={max_partitions})")
    share = fair_share(sum(sizes), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    files = sum(-(-n // share) for n in sizes)
    if files > max_files:
        raise PartitionLoadRefused(f"refused: up to {files} files exceed max_files={max_files}")
    return counts


def load_files(
    spark: SparkSession, path: str, table: str, overwrite: bool = False, sep: str = ","
) -> None:
    """Load delimited files into an existing table, replacing or appending.

    The files are read with the table's own schema (headerless; missing
    trailing fields and empty fields are NULL) and left in place.
    """
    schema: StructType = spark.table(table).schema
    df = read_csv_typed(spark, path, schema, sep=sep)
    if overwrite:
        insert_overwrite(df, table)
    else:
        insert_append(df, table)
    spark.catalog.refreshTable(table)


def write_partitioned_files(df: DataFrame, path: str, by: Sequence[str], fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Write ``df`` to a folder in ``column=value`` subfolders."""
    _rebalanced(df, by).write.mode(mode).format(fmt).partitionBy(*by).save(path)


def create_bucketed_table(
    df: DataFrame,
    table: str,
    keys: Sequence[str],
    num_buckets: int,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    fmt: str = "parquet",
) -> None:
    """Save ``df`` clustered into ``num_buckets`` buckets on ``keys``, optionally
    within partitions, so later joins and lookups on ``keys`` need no shuffle.

    Rows are laid out by the hash Spark buckets by, so each bucket file is
    written by one task; a hot bucket is split over a few tasks (several files
    of one bucket), as bucketing allows. With partitions, each task writes a
    range of them: a folder filled by one task is put in place whole, while
    folders filled by many tasks are merged file by file at the end.
    """
    bucket_id = F.pmod(F.hash(*[F.col(k) for k in keys]), F.lit(num_buckets)).alias("_bucket")
    rows = df.select("*", bucket_id)
    if partition_by:
        tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        laid_out = rows.repartitionByRange(tasks, *partition_by, "_bucket", F.xxhash64(*[df[c] for c in df.columns]))
    else:
        laid_out = spread_by_key(rows, ["_bucket"])
    w = laid_out.drop("_bucket").write.format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w = w.bucketBy(num_buckets, *keys)
    if sort_by:
        w = w.sortBy(*sort_by)
    w.saveAsTable(table)


def skew_slot(col: str, values: Sequence) -> Column:
    """Position (from 0) of a column's value in a declared heavy list, else -1."""
    slot = F.lit(-1)
    for i, v in reversed(list(enumerate(values))):
        slot = F.when(F.col(col) == F.lit(v), F.lit(i)).otherwise(slot)
    return slot.cast("int")


def create_skewed_table(
    df: DataFrame, table: str, col: str, values: Sequence, slot_col: str = "skew_slot", fmt: str = "parquet"
) -> None:
    """Store rows with declared heavy values of ``col`` apart from the rest.

    Each row gets ``slot_col`` = the value's position in ``values`` (else -1)
    and the table is partitioned by it, so a read of one heavy value scans only
    its own partition (see ``read_skewed_value``).
    """
    append_partitioned(df.withColumn(slot_col, skew_slot(col, values)), table, [slot_col], fmt=fmt)


def read_skewed_value(
    spark: SparkSession, table: str, col: str, value, values: Sequence, slot_col: str = "skew_slot"
) -> DataFrame:
    """Rows of one value from a skewed table; the slot filter prunes partitions."""
    slot = list(values).index(value) if value in values else -1
    return spark.table(table).where((F.col(slot_col) == F.lit(slot)) & (F.col(col) == F.lit(value)))

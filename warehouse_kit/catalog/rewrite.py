"""Changes that Spark's file tables cannot make in place, done as staged rewrites.

Every rewrite first writes the new content to a work table and counts it; the
target is touched only after that succeeded, so a failed change (a bad cast,
a missing column) leaves the target as it was. The target keeps its format,
location, partitioning, bucketing, comment and properties.

A catalog-owned table without partitions is then replaced by renaming a finished
copy, so it holds either all old or all new rows. Row updates of partitioned tables
switch the changed partitions at once. Other rewrites of external and partitioned
tables overwrite in place; if that fails, the work table still has every row.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_kit.catalog.ddl import drop_table, rename_table, set_properties, table_ddl
from warehouse_kit.catalog.info import TableInfo, session_setting, table_info
from warehouse_kit.catalog.switch import copy_partitions, replace_partitions
from warehouse_kit.operators.layout import row_fingerprint
from warehouse_kit.workspace import quote_table, sql_string

#: Property of a work table: which target it is being copied to, if any.
STATE = "refresh.state"
#: Properties that the catalog sets itself.
CATALOG_PROPERTIES = {"comment", "owner", "transient_lastDdlTime", "numFiles", "numRows", "rawDataSize", "totalSize", "EXTERNAL"}


def _writer(df: DataFrame, info: TableInfo, fmt: str | None = None):
    w = df.write.format(fmt or info.provider)
    if info.partition_by:
        w = w.partitionBy(*info.partition_by)
    if info.num_buckets and info.bucket_by:
        w = w.bucketBy(info.num_buckets, *info.bucket_by)
        if info.sort_by:
            w = w.sortBy(*info.sort_by)
    return w


def write_work_table(df: DataFrame, work_table: str, path: str | None = None, fmt: str = "parquet") -> int:
    """Replace ``work_table`` with ``df`` (stale content is never appended to) and count it."""
    w = df.write.mode("overwrite").format(fmt)
    if path:
        w = w.option("path", path)
    w.saveAsTable(work_table)
    spark = df.sparkSession
    spark.catalog.refreshTable(work_table)
    return spark.table(work_table).count()


def _replacing(target: str) -> str:
    return f"replacing {target}"


def _keep_description(spark: SparkSession, table: str, info: TableInfo) -> None:
    """Give ``table`` the comment and the user's properties of a former definition."""
    if info.comment:
        spark.sql(f"COMMENT ON TABLE {quote_table(table)} IS {sql_string(info.comment)}")
    own = {k: v for k, v in info.properties.items() if k not in CATALOG_PROPERTIES and not k.startswith("spark.sql.")}
    if own:
        set_properties(spark, table, own)


def _put_in_place(spark: SparkSession, table: str, write_copy: Callable[[str], None], expected: int) -> None:
    """Replace a catalog-owned table by the copy that ``write_copy`` makes under a given name."""
    token = uuid.uuid4().hex[:10]
    copy, former = f"{table}__new_{token}", f"{table}__old_{token}"
    try:
        write_copy(copy)
        written = spark.table(copy).count()
        if written != expected:
            raise RuntimeError(f"{written} of {expected} rows written for {table}; the table is unchanged")
        rename_table(spark, table, former)
        try:
            rename_table(spark, copy, table)
        except Exception:
            rename_table(spark, former, table)
            raise
    except Exception:
        drop_table(spark, copy)
        raise
    drop_table(spark, former)


def staged_refresh(
    spark: SparkSession,
    df: DataFrame,
    target: str,
    work_table: str,
    work_path: str | None = None,
    target_path: str | None = None,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
) -> int:
    """Replace the rows of ``target`` with ``df`` through a work table.

    ``df`` may read ``target`` itself. When the target exists its definition
    (format, location, partitioning, bucketing, comment) is kept and all of
    its partitions are replaced; otherwise it is created, at ``target_path``
    when given. Returns the number of rows written.

    If an earlier refresh stopped while it overwrote the target, its work table is
    put in place first, before anything replaces that table. A ``df`` planned on the
    half-written target may then fail to find its files; run it again.
    """
    from warehouse_kit.sinks.writes import insert_overwrite

    exists = spark.catalog.tableExists(target)
    if exists and spark.catalog.tableExists(work_table):
        if table_info(spark, work_table).properties.get(STATE) == _replacing(target):
            insert_overwrite(spark.table(work_table), target)
            set_properties(spark, work_table, {STATE: "done"})
            spark.catalog.refreshTable(target)
    expected = write_work_table(df, work_table, work_path)
    staged = spark.table(work_table)
    info = table_info(spark, target) if exists else None
    if info is None:
        w = staged.write.mode("overwrite").format(fmt)
        if partition_by:
            w = w.partitionBy(*partition_by)
        if target_path:
            w = w.option("path", target_path)
        w.saveAsTable(target)
    elif info.is_external or info.partition_by:
        set_properties(spark, work_table, {STATE: _replacing(target)})
        insert_overwrite(staged, target)
        set_properties(spark, work_table, {STATE: "done"})
    else:
        columns = spark.table(target).columns

        def write_copy(name: str) -> None:
            spark.sql(table_ddl(spark, target, as_name=name))
            staged.select(*columns).write.insertInto(name)

        _put_in_place(spark, target, write_copy, expected)
    spark.catalog.refreshTable(target)
    written = spark.table(target).count()
    if written != expected:
        raise RuntimeError(f"{target} holds {written} of {expected} rows; all are in {work_table}")
    if not work_path:
        drop_table(spark, work_table)
    return expected


def update_rows(
    spark: SparkSession, table: str, where: Column, assignments: Mapping[str, Column], work_table: str, work_path: str | None = None
) -> int:
    """Set columns to new values on rows matching ``where``; other rows unchanged.

    On a partitioned (not bucketed) table only the partitions that hold a matching row,
    or that such a row moves to, are read, written anew and replaced all at once (see
    ``switch.replace_partitions``); the others keep their files. Any other table is
    rewritten through ``work_table``. Returns the number of rows rewritten.
    """
    current = spark.table(table)
    cols = [
        F.when(where, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
        for c in current.columns
    ]
    info = table_info(spark, table)
    if not info.partition_by or info.bucket_by:
        return staged_refresh(spark, current.select(*cols), table, work_table, work_path)
    by = info.partition_by
    matching = current.where(where)
    touched = matching.select(*by)
    if set(by) & set(assignments):
        moved = [assignments.get(c, F.col(c)).cast(current.schema[c].dataType).alias(c) for c in by]
        touched = touched.unionByName(matching.select(*moved))
    # One row per partition: bounded by the partition count.
    values = [tuple(r) for r in touched.distinct().collect()]
    if not values:
        return 0
    return replace_partitions(in_partitions(current, by, values).select(*cols), table, [dict(zip(by, v)) for v in values])


def in_partitions(df: DataFrame, by: Sequence[str], values: Sequence[tuple]) -> DataFrame:
    """The rows of the given partitions; only these are read from a partitioned table."""
    if len(by) == 1:
        keep = F.col(by[0]).isin([v for v, in values if v is not None])
        return df.where(keep | F.col(by[0]).isNull() if (None,) in values else keep)
    chosen = df.sparkSession.createDataFrame(values, df.select(*by).schema)
    chosen = chosen.select(*[F.col(c).alias(f"_t_{c}") for c in by])
    same = reduce(lambda a, b: a & b, [df[c].eqNullSafe(chosen[f"_t_{c}"]) for c in by])
    return df.join(F.broadcast(chosen), same, "left_semi")


def rewrite_table(
    spark: SparkSession,
    table: str,
    transform: Callable[[DataFrame], DataFrame],
    work_table: str,
    work_path: str | None = None,
) -> int:
    """Recreate ``table`` with the result of ``transform`` and a possibly new schema.

    Format, location, managed or external type, partitioning, bucketing, comment
    and properties are kept. Fails without touching the table if ``transform`` fails.
    """
    info = table_info(spark, table)
    new_df = transform(spark.table(table))
    new_df.schema  # resolve names now: a missing column fails before any write
    expected = write_work_table(new_df, work_table, work_path)
    staged = spark.table(work_table)
    if info.is_external or info.partition_by:
        from warehouse_kit.sinks.writes import spread_by_key

        w = _writer(staged if info.bucket_by else spread_by_key(staged, info.partition_by), info).mode("overwrite")
        if info.is_external and info.location:
            w = w.option("path", info.location)
        w.saveAsTable(table)
    else:
        _put_in_place(spark, table, lambda name: _writer(staged, info).saveAsTable(name), expected)
    spark.catalog.refreshTable(table)
    _keep_description(spark, table, info)
    drop_table(spark, work_table)
    return expected


def rename_column(spark: SparkSession, table: str, old: str, new: str, work_table: str, work_path: str | None = None) -> int:
    """Rename a stored column, keeping its values and position."""
    existing = [c.lower() for c in spark.table(table).columns]
    if new.lower() in existing:
        raise ValueError(f"column {new!r} already exists in {table}")
    if old.lower() not in existing:
        raise ValueError(f"column {old!r} does not exist in {table}")
    return rewrite_table(spark, table, lambda df: df.withColumnRenamed(old, new), work_table, work_path)


def change_column(
    spark: SparkSession, table: str, old: str, new: str, dtype: str, work_table: str, work_path: str | None = None
) -> int:
    """Rename and retype a stored column; a value that does not convert fails the change."""
    existing = [c.lower() for c in spark.table(table).columns]
    if new.lower() != old.lower() and new.lower() in existing:
        raise ValueError(f"column {new!r} already exists in {table}")

    def transform(df: DataFrame) -> DataFrame:
        return df.select(*[
            F.col(c).cast(dtype).alias(new) if c.lower() == old.lower() else F.col(c) for c in df.columns
        ])

    with session_setting(spark, "spark.sql.ansi.enabled", "true"):
        return rewrite_table(spark, table, transform, work_table, work_path)


def replace_columns(spark: SparkSession, table: str, keep: Sequence[str], work_table: str, work_path: str | None = None) -> int:
    """Keep only the listed columns, in that order; partition columns must stay listed."""
    existing = {c.lower() for c in spark.table(table).columns}
    missing = [c for c in keep if c.lower() not in existing]
    if missing:
        raise ValueError(f"columns {missing} do not exist in {table}")
    return rewrite_table(spark, table, lambda df: df.select(*keep), work_table, work_path)


def make_managed(spark: SparkSession, table: str) -> int:
    """Turn an external table into a managed one under the same name.

    The external definition steps aside under another name while its rows are
    copied into catalog-owned storage and counted. It is dropped (its files stay)
    after that; if the copy fails, it takes its name back.
    """
    from warehouse_kit.sinks.writes import spread_by_key

    info = table_info(spark, table)
    if not info.is_external:
        return spark.table(table).count()
    former = f"{table}__external_{uuid.uuid4().hex[:10]}"
    rename_table(spark, table, former)
    try:
        source = spark.table(former)
        _writer(source if info.bucket_by else spread_by_key(source, info.partition_by), info).saveAsTable(table)
        _keep_description(spark, table, info)
        copied = spark.table(table).count()
        if copied != source.count():
            raise RuntimeError(f"managed copy of {table} does not match")
    except Exception:
        drop_table(spark, table)
        rename_table(spark, former, table)
        raise
    drop_table(spark, former)
    return copied


def move_table(spark: SparkSession, table: str, database: str) -> str:
    """Move a table with its whole definition into another database under the same name.

    An external table is declared again over the same files (nothing is moved
    or deleted). A managed table is copied, verified equal in rows (count and
    row hash sums), and only then dropped from the old database.
    """
    from warehouse_kit.sinks.writes import spread_by_key

    info = table_info(spark, table)
    new_name = f"{database}.{table.split('.')[-1]}"
    spark.sql(table_ddl(spark, table, as_name=new_name))
    if info.is_external:
        if info.partition_by:
            copy_partitions(spark, table, new_name)
    else:
        source = spark.table(table)
        try:
            (source if info.bucket_by else spread_by_key(source, info.partition_by)).write.insertInto(new_name)
            if row_fingerprint(spark.table(new_name)) != row_fingerprint(source):
                raise RuntimeError(f"copy of {table} into {database} does not match; original kept")
        except Exception:
            drop_table(spark, new_name)
            raise
    drop_table(spark, table)
    return new_name

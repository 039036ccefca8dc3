"""Databases, table declarations, partitions, views and metadata reports.

Identifiers are quoted and values bound, never pasted into SQL text.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StructType

from warehouse_kit.workspace import quote_ident, quote_table, sql_string

DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def create_database(spark: SparkSession, name: str, comment: str | None = None, location: str | None = None) -> None:
    sql = f"CREATE DATABASE IF NOT EXISTS {quote_ident(name)}"
    if comment:
        sql += f" COMMENT {sql_string(comment)}"
    if location:
        sql += f" LOCATION {sql_string(location)}"
    spark.sql(sql)


def drop_database(spark: SparkSession, name: str, cascade: bool = False) -> None:
    """Drop a database; refused when it still holds tables unless ``cascade``."""
    spark.sql(f"DROP DATABASE IF EXISTS {quote_ident(name)}{' CASCADE' if cascade else ''}")


def _schema_ddl(schema: StructType | str) -> str:
    if isinstance(schema, str):
        return schema
    return ", ".join(f"{quote_ident(f.name)} {f.dataType.simpleString()}" for f in schema.fields)


def create_table(
    spark: SparkSession,
    table: str,
    schema: StructType | str,
    fmt: str = "parquet",
    path: str | None = None,
    partition_by: Sequence[str] = (),
    bucket_by: Sequence[str] = (),
    num_buckets: int | None = None,
    sort_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
    comment: str | None = None,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Declare a table. With ``path`` it is external: the files outlive the table.

    Partition columns are declared in ``schema`` like any other and listed in
    ``partition_by``; the catalog keeps them last.
    """
    sql = f"CREATE TABLE {quote_table(table)} ({_schema_ddl(schema)}) USING {fmt}"
    if options:
        sql += " OPTIONS (" + ", ".join(f"{sql_string(k)} = {sql_string(v)}" for k, v in options.items()) + ")"
    if partition_by:
        sql += " PARTITIONED BY (" + ", ".join(quote_ident(c) for c in partition_by) + ")"
    if bucket_by:
        sql += " CLUSTERED BY (" + ", ".join(quote_ident(c) for c in bucket_by) + ")"
        if sort_by:
            sql += " SORTED BY (" + ", ".join(quote_ident(c) for c in sort_by) + ")"
        sql += f" INTO {int(num_buckets or 1)} BUCKETS"
    if path:
        sql += f" LOCATION {sql_string(path)}"
    if comment:
        sql += f" COMMENT {sql_string(comment)}"
    if properties:
        sql += " TBLPROPERTIES (" + ", ".join(f"{sql_string(k)} = {sql_string(v)}" for k, v in properties.items()) + ")"
    spark.sql(sql)


def create_managed_table(spark: SparkSession, table: str, schema: StructType | str, fmt: str = "parquet", **kw) -> None:
    """Declare a table whose files the catalog owns (dropping it removes them)."""
    create_table(spark, table, schema, fmt=fmt, path=None, **kw)


def create_external_table(spark: SparkSession, table: str, schema: StructType | str, path: str, fmt: str = "parquet", **kw) -> None:
    """Declare a table over existing files; partitions found there are registered."""
    create_table(spark, table, schema, fmt=fmt, path=path, **kw)
    if kw.get("partition_by"):
        repair_partitions(spark, table)


def create_partitioned_table(spark: SparkSession, table: str, schema: StructType | str, by: Sequence[str], fmt: str = "parquet", path: str | None = None) -> None:
    """Declare a table partitioned by ``by``, kept apart from the data columns."""
    create_table(spark, table, schema, fmt=fmt, path=path, partition_by=by)


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop if present. An external table's files stay."""
    spark.sql(f"DROP TABLE IF EXISTS {quote_table(table)}")


def rename_table(spark: SparkSession, table: str, new_name: str) -> None:
    """Rename within the same database; renaming onto an existing name fails."""
    spark.sql(f"ALTER TABLE {quote_table(table)} RENAME TO {quote_table(new_name)}")


def add_columns(spark: SparkSession, table: str, schema: StructType | str) -> None:
    """Add columns at the end; rows written before read NULL in them."""
    spark.sql(f"ALTER TABLE {quote_table(table)} ADD COLUMNS ({_schema_ddl(schema)})")


def _partition_value(v) -> str:
    if v is None:
        return sql_string(DEFAULT_PARTITION)
    if isinstance(v, (int, float)):
        return str(v)
    return sql_string(str(v))


def partition_spec(spec: Mapping[str, object]) -> str:
    return "PARTITION (" + ", ".join(f"{quote_ident(k)} = {_partition_value(v)}" for k, v in spec.items()) + ")"


def drop_partitions(spark: SparkSession, table: str, specs: Sequence[Mapping[str, object]]) -> None:
    """Drop partitions, the NULL (default) one included when a value is None."""
    if not specs:
        return
    parts = ", ".join(partition_spec(s) for s in specs)
    spark.sql(f"ALTER TABLE {quote_table(table)} DROP IF EXISTS {parts}")


def list_partitions(spark: SparkSession, table: str) -> list[dict[str, str | None]]:
    """Registered partitions as column-to-text maps (None for the default partition)."""
    out = []
    for row in spark.sql(f"SHOW PARTITIONS {quote_table(table)}").collect():
        spec = {}
        for part in row[0].split("/"):
            k, v = part.split("=", 1)
            spec[k] = None if v == DEFAULT_PARTITION else unquote(v)
        out.append(spec)
    return out


def repair_partitions(spark: SparkSession, table: str) -> None:
    """Register partition folders added outside the catalog.

    Folders whose names are not ``column=value`` for the partition columns,
    or whose value does not convert to the column's type, are skipped; each
    valid folder is registered once.
    Spark's own ``RECOVER PARTITIONS`` would register a folder such as
    ``load_day=notaday`` on an integer column and break every later read, so
    the folders are listed and checked here instead.
    """
    _add_listed_partitions(spark, table)


def _add_listed_partitions(spark: SparkSession, table: str) -> None:
    """Register the valid ``column=value`` folders right below the table's own folder.

    Folder names hold special characters as ``%XX``; values are decoded first.
    Only the distinct partition folders (bounded by the partition count)
    reach the driver.
    """
    from warehouse_kit.catalog.info import table_info

    info = table_info(spark, table)
    types = {f.name: f.dataType for f in spark.table(table).schema.fields}
    root = info.location.rstrip("/")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root).select("path")
    # The path without scheme and host, from the table's folder on.
    scheme = "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"
    below = F.substring(F.regexp_replace("path", scheme, ""), len(re.sub(scheme, "", root)) + 2, 1 << 20)
    pattern = "^" + "/".join(f"\\Q{c}\\E=([^/]+)" for c in info.partition_by) + "/[^/]+$"

    def value(i: int) -> Column:
        raw = F.regexp_extract(below, pattern, i)
        return F.coalesce(F.try_url_decode(F.replace(raw, F.lit("+"), F.lit("%2B"))), raw)

    dirs = files.select(*[value(i + 1).alias(c) for i, c in enumerate(info.partition_by)]).distinct()
    valid = None
    for c in info.partition_by:
        raw = F.col(c)
        check = (raw != F.lit("")) & ((raw == F.lit(DEFAULT_PARTITION)) | raw.try_cast(types[c]).isNotNull())
        valid = check if valid is None else valid & check
    specs = [
        {c: typed_value(None if row[c] == DEFAULT_PARTITION else row[c], types[c]) for c in info.partition_by}
        for row in dirs.where(valid).collect()
    ]
    if specs:
        parts = " ".join(partition_spec(s) for s in specs)
        spark.sql(f"ALTER TABLE {quote_table(table)} ADD IF NOT EXISTS {parts}")
    spark.catalog.refreshTable(table)


def typed_value(text: str | None, dtype: DataType) -> int | str | None:
    """A partition value as its column's type asks: ``007`` is a number only in a number column."""
    return int(text) if text is not None and isinstance(dtype, IntegralType) else text


def set_location(spark: SparkSession, table: str, path: str) -> None:
    """Point a table at another folder and register that folder's partitions.

    The partitions registered for the old folder are dropped from the catalog
    first (their files stay), so the table reads only the new folder.
    """
    from warehouse_kit.catalog.info import table_info

    info = table_info(spark, table)
    if info.partition_by:
        old = list_partitions(spark, table)
        if old:
            types = {f.name: f.dataType for f in spark.table(table).schema.fields}
            drop_partitions(spark, table, [{k: typed_value(v, types[k]) for k, v in s.items()} for s in old])
    spark.sql(f"ALTER TABLE {quote_table(table)} SET LOCATION {sql_string(path)}")
    if info.partition_by:
        repair_partitions(spark, table)
    spark.catalog.refreshTable(table)


def set_properties(spark: SparkSession, table: str, props: Mapping[str, str]) -> None:
    items = ", ".join(f"{sql_string(k)} = {sql_string(v)}" for k, v in props.items())
    spark.sql(f"ALTER TABLE {quote_table(table)} SET TBLPROPERTIES ({items})")


def list_tables(spark: SparkSession, database: str, pattern: str = "*") -> DataFrame:
    """Tables of a database whose names match a ``*`` pattern, whatever their case; no temporary views."""
    return spark.sql(f"SHOW TABLES IN {quote_ident(database)} LIKE {sql_string(pattern)}").where("NOT isTemporary")


def table_columns(spark: SparkSession, table: str) -> DataFrame:
    """One row per column in table order: position, name, type and partition flag."""
    cols = spark.catalog.listColumns(table)
    rows = [(i + 1, c.name, c.dataType.lower(), bool(c.isPartition)) for i, c in enumerate(cols)]
    return spark.createDataFrame(
        rows, "position INT, col_name STRING, data_type STRING, is_partition BOOLEAN"
    )


def describe_table(spark: SparkSession, table: str, partition: Mapping[str, object] | None = None) -> DataFrame:
    """Columns in table order with type and partition flag; with ``partition``,
    also that partition's row count (read through partition pruning).

    Paths, sizes and creation times are left out so the report is stable.
    """
    cols = table_columns(spark, table).drop("position")
    if partition is None:
        return cols
    pred = None
    for k, v in partition.items():
        c = F.col(k).isNull() if v is None else F.col(k) == F.lit(v)
        pred = c if pred is None else pred & c
    rows = spark.table(table).where(pred).count()
    return cols.withColumn("partition_rows", F.lit(rows).cast("bigint"))


def table_ddl(spark: SparkSession, table: str, as_name: str | None = None) -> str:
    """The statement that recreates ``table``: columns, format, partitions, buckets.

    With ``as_name`` the statement creates that name instead; an unqualified one
    lets it run in another database.
    """
    stmt = spark.sql(f"SHOW CREATE TABLE {quote_table(table)}").collect()[0][0]
    if as_name is not None:
        head, rest = stmt.split("(", 1)
        stmt = f"CREATE TABLE {quote_table(as_name)} (" + rest
    return stmt


def temp_view(df: DataFrame, name: str) -> None:
    """Expose a DataFrame to SQL in this session only."""
    df.createOrReplaceTempView(name)


def global_view(df: DataFrame, name: str) -> str:
    """Expose a DataFrame to every session of the application; returns the qualified name."""
    df.createOrReplaceGlobalTempView(name)
    db = df.sparkSession.conf.get("spark.sql.globalTempDatabase", "global_temp")
    return f"{db}.{name}"


def publish_folder_view(spark: SparkSession, name: str, path: str, columns: Sequence[str], fmt: str = "parquet") -> None:
    """Expose a folder that a job keeps rewriting as a catalog view.

    The view reads the folder's current files each time it is queried, so a
    partition added by a later write needs no registration.
    """
    cols = ", ".join(quote_ident(c) for c in columns)
    spark.sql(
        f"CREATE OR REPLACE VIEW {quote_table(name)} AS SELECT {cols} FROM {fmt}.{quote_ident(path)}"
    )

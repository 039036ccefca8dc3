"""Replacing partitions of a table so that readers see all of the old rows or all of the new ones.

New content goes to folders of its own while the table still reads the old ones. One
call to the catalog then points all changed partitions to their new folders. A run that
stops before that call has changed nothing, and after it only partitions without rows
may be left, which the next change drops. So a stopped change is simply run again.

The catalog, not the table's folder, then says which files belong to the table. Former
folders stay: running queries may still read them. They go when the table is dropped, if
the catalog owns its files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from warehouse_kit.catalog.ddl import (
    DEFAULT_PARTITION,
    create_table,
    drop_partitions,
    drop_table,
    list_partitions,
    partition_spec,
    set_properties,
    typed_value,
)
from warehouse_kit.catalog.info import table_info
from warehouse_kit.workspace import quote_ident, quote_table, sql_string

#: Folder below a table's own one for the content of changed partitions; hidden from folder listings.
VERSIONS = "_versions"
#: Partitions that lead here have no rows and wait to be dropped; the table's property says that there are some.
EMPTY = "_empty"
WAITING = "partitions.emptied"


def _catalog(spark: SparkSession, table: str) -> tuple[JavaObject, JavaObject, JavaObject]:
    """The session's catalog, the table's name and its partitions as the catalog keeps them."""
    state = spark._jsparkSession.sessionState()
    name = state.sqlParser().parseTableIdentifier(quote_table(table))
    return state.catalog(), name, state.catalog().listPartitions(name, spark._jvm.scala.Option.empty())


def partition_locations(spark: SparkSession, table: str) -> dict[tuple[str, ...], str]:
    """The folder that every registered partition reads, by the text of its values."""
    columns = table_info(spark, table).partition_by
    parts = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(_catalog(spark, table)[2])
    return {tuple(p.spec().apply(c) for c in columns): p.location().toString() for p in parts}


def copy_partitions(spark: SparkSession, table: str, other: str) -> None:
    """Register all partitions of a table with another one that has the same partition columns."""
    catalog, name, _ = _catalog(spark, other)
    catalog.createPartitions(name, _catalog(spark, table)[2], True)
    spark.catalog.refreshTable(other)


def partition_values(spark: SparkSession, table: str) -> set[tuple[str, ...]]:
    """The values of every registered partition, as text."""
    return {tuple(DEFAULT_PARTITION if v is None else v for v in spec.values()) for spec in list_partitions(spark, table)}


def _specs(by: StructType, values: Iterable[tuple[str, ...]]) -> list[dict[str, object]]:
    """Partitions given by text as column-to-value maps."""
    return [{f.name: typed_value(None if v == DEFAULT_PARTITION else v, f.dataType) for f, v in zip(by, own)} for own in values]


def _add_empty(spark: SparkSession, table: str, specs: list[dict[str, object]], folder: str) -> None:
    if specs:
        places = " ".join(f"{partition_spec(spec)} LOCATION {sql_string(folder)}" for spec in specs)
        spark.sql(f"ALTER TABLE {quote_table(table)} ADD IF NOT EXISTS {places}")


def _drop_empty(spark: SparkSession, table: str, specs: list[dict[str, object]]) -> None:
    drop_partitions(spark, table, specs)
    set_properties(spark, table, {WAITING: ""})
    spark.catalog.refreshTable(table)


def replace_partitions(
    df: DataFrame, table: str, remove: Iterable[Mapping[str, object]] = (), into: Mapping[str, int | str] | None = None
) -> int:
    """Put the rows of ``df`` in place of all partitions that they belong to, and drop those of ``remove``.

    ``df`` may read the table. All other partitions keep their files. ``remove`` holds column-to-value
    maps; a partition that ``df`` has rows of is not removed. Returns the number of rows written.
    ``into`` gives the values of the table's leading partition columns when all rows share them and ``df``
    lacks these columns. Only the remaining ones decide how rows are laid out: when none remain, every
    task writes its rows where they are, without a count or a shuffle before.
    Bucketed tables are refused. One change of a table runs at a time.
    """
    from warehouse_kit.sinks.writes import spread_by_key

    spark = df.sparkSession
    info = table_info(spark, table)
    if not info.partition_by or info.bucket_by:
        raise ValueError(f"{table} has no partitions to replace, or is bucketed")
    schema = spark.table(table).schema
    by = StructType([schema[c] for c in info.partition_by])
    if info.properties.get(WAITING):
        # A change stopped before it had dropped the partitions that it left without rows.
        emptied = [values for values, folder in partition_locations(spark, table).items() if folder.rstrip("/").endswith(f"/{EMPTY}")]
        _drop_empty(spark, table, _specs(by, emptied))
    token = uuid.uuid4().hex
    root = f"{info.location.rstrip('/')}/{VERSIONS}/{token}"
    empty = f"{root}/{EMPTY}"
    shared = into or {}
    varying = by.names[len(shared):]
    rows = df.select(*[F.col(quote_ident(f.name)).cast(f.dataType) for f in schema.fields if f.name not in shared])
    part = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
    folder = "/".join([f"{root}/rows", *[part(c, str(shared[c])) for c in by.names[: len(shared)]]])
    spread_by_key(rows, varying).write.format(info.provider).partitionBy(*varying).save(folder)

    # A second table over the new folders: its partitions are what the first one's will be.
    coming = f"{table}__coming_{token}"
    create_table(spark, coming, schema, fmt=info.provider, path=f"{root}/rows", partition_by=by.names)
    try:
        spark.sql(f"ALTER TABLE {quote_table(coming)} RECOVER PARTITIONS")
        written = spark.table(coming).count()
        if not written:
            # A folder given by ``into`` is there without rows as well, but only rows replace a partition.
            drop_partitions(spark, coming, _specs(by, partition_values(spark, coming)))
        new, old = (partition_values(spark, t) for t in (coming, table))
        gone = {tuple(DEFAULT_PARTITION if spec[c] is None else str(spec[c]) for c in by.names) for spec in remove} & old - new
        if new - old or gone:
            rows.limit(0).drop(*by.names).write.format(info.provider).save(empty)
            set_properties(spark, table, {WAITING: token})
        _add_empty(spark, coming, _specs(by, gone), empty)
        _add_empty(spark, table, _specs(by, new - old), empty)
        if new or gone:
            catalog, name, _ = _catalog(spark, table)
            # SQL could only move one partition after the other.
            catalog.alterPartitions(name, _catalog(spark, coming)[2])
            spark.catalog.refreshTable(table)
        if new - old or gone:
            _drop_empty(spark, table, _specs(by, gone))
    finally:
        drop_table(spark, coming)
    return written

"""Readers. Each returns a lazy DataFrame, so filters and column choices made
later still reach the file scan."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from warehouse_kit.functions.text import split_fields
from warehouse_kit.workspace import quote_ident


def source_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw feed table, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def scan_table(spark: SparkSession, table: str) -> DataFrame:
    """A database-qualified catalog table."""
    return spark.table(table)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Parquet with the schema embedded in its footers."""
    return spark.read.parquet(path)


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """CSV files with a header line each; column types inferred from the values.

    Inference costs one extra pass over the files; prefer ``read_csv_typed``
    for large recurring feeds. Values are neither trimmed nor case-folded. Every
    line after a file's first is a row; a blank one has NULL in all columns.
    """
    options = {"sep": sep, "timestampFormat": "yyyy-MM-dd HH:mm:ss"}
    schema = spark.read.options(header=True, inferSchema=True, **options).csv(path).schema
    lines = number_scanned_lines(spark.read.text(path).select(*scanned_line_columns()))
    return csv_fields(lines.where("line_no > 1"), "line", schema, options)


def read_csv_typed(
    spark: SparkSession, path: str, schema: StructType | str, sep: str = ","
) -> DataFrame:
    """Headerless CSV with a declared schema, one row per line.

    Missing trailing fields are NULL, extra fields are dropped and an empty
    field is NULL, so a blank line has NULL in all columns. Values are kept
    exactly, spaces included.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return csv_fields(spark.read.text(path), "value", schema, {"sep": sep})


def csv_fields(lines: DataFrame, line: str, schema: StructType, options: dict[str, str], keep: Sequence[str] = ()) -> DataFrame:
    """The typed fields of each CSV line, after the columns to ``keep``. Spark's CSV source would skip blank lines."""
    ddl = ", ".join(f"{quote_ident(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    parsed = lines.select(*keep, F.from_csv(line, ddl, {"mode": "PERMISSIVE", **options}).alias("_fields"))
    return parsed.select(*keep, *[F.col("_fields")[f.name].alias(f.name) for f in schema.fields])


def read_lines_of_files(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """Every line of every text file under ``path`` with its file name and number.

    Columns: ``file_name`` (base name), ``line_no`` (from 1) and ``line``.
    Lines end at ``\n`` only (a ``\r`` stays in the line); a final line
    break does not start another line and an empty file has no lines.

    Files are read in splits, so a large file spreads over many tasks. A line
    belongs to the split it starts in, and a split's lines are read in order
    by one task, so a line's number is the lines of the file's earlier splits
    plus its place in its own split (from a read-order id). Only a table with
    one row per split is aggregated and joined back; no line is shuffled for
    the numbering and no task holds a whole file.
    """
    reader = spark.read.option("lineSep", "\n")
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    return number_scanned_lines(reader.text(path).select(*scanned_line_columns()))


def scanned_line_columns() -> list[Column]:
    """The columns a text scan must hand to ``number_scanned_lines``."""
    return [
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.col("value").alias("line"),
    ]


def number_scanned_lines(scanned: DataFrame) -> DataFrame:
    """Number the lines of a text scan within their files.

    ``scanned`` must be the text scan itself, selecting
    ``scanned_line_columns()`` with no shuffle in between, so that each
    split's lines arrive in file order from one task. Returns ``file_name``,
    ``line_no`` (from 1) and ``line``.
    """
    raw = scanned.withColumn("_read", F.monotonically_increasing_id())
    splits = raw.groupBy("_path", "_start").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_read").alias("_first")
    )
    earlier = Window.partitionBy("_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_path", "_start", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    numbered = raw.join(offsets, ["_path", "_start"])
    line_no = F.col("_before") + (F.col("_read") - F.col("_first")) + F.lit(1)
    return numbered.select("file_name", line_no.cast("bigint").alias("line_no"), "line")


def read_text_fields(
    spark: SparkSession, path: str, names: str | Sequence[str], sep: str = ","
) -> DataFrame:
    """Split text lines into nullable string columns, each trimmed of spaces."""
    cols = names.split() if isinstance(names, str) else list(names)
    parts = split_fields(F.col("value"), sep)
    return spark.read.text(path).select(
        *[F.trim(F.get(parts, i)).alias(name) for i, name in enumerate(cols)]
    )


def typed_fields(
    lines: Column, schema: StructType, sep: str, null_marker: str | None
) -> list[Column]:
    """Typed columns from delimited text: NULL marker, missing or bad fields give NULL."""
    parts = split_fields(lines, sep)
    out = []
    for i, field in enumerate(schema.fields):
        raw = F.get(parts, i)
        if null_marker is not None:
            raw = F.when(raw != F.lit(null_marker), raw)
        dtype = field.dataType.simpleString()
        if dtype == "string":
            value = raw
        elif dtype == "timestamp_ntz":
            value = F.when(
                F.try_to_timestamp(raw, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
                & raw.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
                F.to_timestamp_ntz(raw, F.lit("yyyy-MM-dd HH:mm:ss")),
            )
        else:
            value = raw.try_cast(field.dataType)
        out.append(value.alias(field.name))
    return out


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    sep: str = "|",
    null_marker: str | None = "\\N",
) -> DataFrame:
    """Unquoted, newline-terminated records into typed columns.

    Fields split at every ``sep``; a field equal to ``null_marker``, a missing
    trailing field and a field that does not convert to its type are NULL,
    while the rest of the row survives.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.read.text(path).select(*typed_fields(F.col("value"), schema, sep, null_marker))


def read_recursive(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Every data file under ``path``, however deeply nested.

    Folder names add no columns; hidden files (``_`` or ``.`` prefixes) are skipped.
    """
    return spark.read.format(fmt).option("recursiveFileLookup", True).load(path)


def from_rows(spark: SparkSession, rows: Iterable[tuple], schema: StructType | str) -> DataFrame:
    """A small lookup table from literal rows."""
    return spark.createDataFrame(list(rows), schema)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """A relational table read in parallel key ranges.

    Spark splits ``[lower, upper)`` into ``num_partitions`` strides; the first
    and last ranges are open-ended, so rows outside the bounds are still read
    exactly once.
    """
    return spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=num_partitions,
        properties=properties or {},
    )

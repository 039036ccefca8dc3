"""Exports: unquoted delimited extracts, single-file CSV reports, compressed
copies and format conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

NULL_TEXT = "\\N"


class ExportRefused(ValueError):
    """An export was refused before its folder was touched."""


def delimited_lines(df: DataFrame, sep: str = "|", null_text: str = NULL_TEXT) -> DataFrame:
    """Each row as one unquoted line: fields in order, NULL as ``null_text``."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit(null_text)) for c in df.columns]
    return df.select(F.concat_ws(sep, *fields).alias("line"))


def export_delimited(
    df: DataFrame, path: str, sep: str = "|", null_text: str = NULL_TEXT, mode: str = "overwrite"
) -> None:
    """Replace ``path`` with headerless ``sep``-delimited lines.

    Refused before anything is written when a text value contains the
    separator or a line break, since unquoted lines could not be read back.
    """
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    if text_cols:
        bad = None
        for c in text_cols:
            cond = F.col(c).contains(sep) | F.col(c).contains("\n") | F.col(c).contains("\r")
            bad = cond if bad is None else bad | cond
        if df.where(bad).limit(1).count() > 0:
            raise ExportRefused(f"refused: a text value contains {sep!r} or a line break")
    delimited_lines(df, sep, null_text).write.mode(mode).text(path)


CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


def export_single_csv(df: DataFrame, path: str, header: bool = True, mode: str = "overwrite") -> None:
    """Write a small result as exactly one CSV file with a header line.

    The final single-task step comes after a shuffle, so upstream work stays
    parallel. Values holding the separator, a quote or a line break are quoted.
    """
    w = df.repartition(1).write.mode(mode)
    for k, v in CSV_OPTIONS.items():
        w = w.option(k, v)
    w.option("header", str(header).lower()).csv(path)


def read_csv_report(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV written by ``export_single_csv`` with declared types."""
    r = spark.read.schema(schema).option("multiLine", "true")
    for k, v in CSV_OPTIONS.items():
        r = r.option(k, v)
    return r.csv(path)


def write_compressed(df: DataFrame, path: str, fmt: str, codec: str, mode: str = "overwrite") -> None:
    """Write compressed files; an unknown codec fails with an error.

    Delimited text keeps full timestamp precision and writes NULL as ``\\N``.
    """
    w = df.write.mode(mode).format(fmt).option("compression", codec)
    if fmt == "csv":
        for k, v in CSV_OPTIONS.items():
            if k != "header":
                w = w.option(k, v)
        w = w.option("nullValue", NULL_TEXT).option("header", "false")
    w.save(path)


def read_compressed_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read back delimited text written by ``write_compressed``."""
    r = spark.read.schema(schema).option("nullValue", NULL_TEXT).option("header", "false")
    for k, v in CSV_OPTIONS.items():
        if k != "header":
            r = r.option(k, v)
    return r.csv(path)


AVAILABLE_FORMATS = ("parquet", "orc", "csv", "json", "text")


def convert_format(df: DataFrame, table: str, fmt: str) -> None:
    """Store rows as a new table in another file format.

    A format that is not available fails before any table is created.
    """
    if fmt not in AVAILABLE_FORMATS:
        raise ValueError(f"format {fmt!r} is not available; use one of {AVAILABLE_FORMATS}")
    df.write.mode("errorifexists").format(fmt).saveAsTable(table)

"""Ingest of pipe-delimited claim files as they land, with a quarantine.

Files are read in splits, so a large file spreads over many tasks, and every
line keeps its file name and its number within the file. A line is valid when it has exactly five fields, a whole-number line number, a
``yyyy-MM-dd HH:mm:ss`` load time and a decimal amount, each field possibly
``\\N`` for NULL. Valid lines go to the typed table; every other line goes to
quarantine with its raw text and the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_kit.catalog.ddl import publish_folder_view
from warehouse_kit.functions.text import split_fields
from warehouse_kit.sources.readers import number_scanned_lines, scanned_line_columns

NULL_TEXT = "\\N"
TS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
VALID_COLUMNS = ["file_name", "line_no", "claim_nbr", "claim_sqnc_nbr", "load_dtm", "claim_status", "paid_amt"]


def _nullable(field: Column) -> Column:
    return F.when(field != F.lit(NULL_TEXT), field)


def classify_claim_lines(lines: DataFrame) -> DataFrame:
    """Typed fields plus ``reason`` (NULL for a valid line) for each claim line."""
    parts = split_fields(F.col("line"), "|")
    nbr, seq, ts, status, amt = (_nullable(F.get(parts, i)) for i in range(5))
    seq_int = seq.try_cast("int")
    ts_ok = ts.rlike(TS_PATTERN) & F.try_to_timestamp(ts, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    amt_dec = amt.try_cast("decimal(18,2)")
    reason = (
        F.when(F.size(parts) != 5, F.lit("expected 5 fields"))
        .when(seq.isNotNull() & (~seq.rlike(r"^-?[0-9]+$") | seq_int.isNull()), F.lit("line number is not a whole number"))
        .when(ts.isNotNull() & ~ts_ok, F.lit("load time is not yyyy-MM-dd HH:mm:ss"))
        .when(amt.isNotNull() & (~amt.rlike(r"^-?[0-9]+(\.[0-9]+)?$") | amt_dec.isNull()), F.lit("amount is not a decimal number"))
    )
    return lines.select(
        "file_name",
        "line_no",
        "line",
        nbr.alias("claim_nbr"),
        seq_int.alias("claim_sqnc_nbr"),
        F.when(ts_ok, F.to_timestamp_ntz(ts, F.lit("yyyy-MM-dd HH:mm:ss"))).alias("load_dtm"),
        status.alias("claim_status"),
        amt_dec.alias("paid_amt"),
        reason.alias("reason"),
    )


QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason"]


def _has_files(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except Exception:
        return False


def run_claim_ingest(
    spark: SparkSession,
    watch_folder: str,
    valid_path: str,
    quarantine_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    tables: tuple[str, str] | None = None,
) -> None:
    """Process every file that has landed in ``watch_folder`` exactly once.

    Each micro-batch writes its valid and quarantined lines under its own
    ``batch_id`` partition with a dynamic overwrite, so a batch replayed after
    a restart replaces its own output instead of adding to it. With
    ``tables`` (valid, quarantine) both are published under those names.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = reader.load(watch_folder).select(*scanned_line_columns())

    def write(batch: DataFrame, batch_id: int) -> None:
        # Files are read in splits; lines are numbered per file from split counts.
        classified = classify_claim_lines(number_scanned_lines(batch)).withColumn(
            "batch_id", F.lit(batch_id)
        )
        classified.persist()
        try:
            for path, rows, cols in (
                (valid_path, classified.where(F.col("reason").isNull()), VALID_COLUMNS),
                (quarantine_path, classified.where(F.col("reason").isNotNull()), QUARANTINE_COLUMNS),
            ):
                (
                    rows.select(*cols, "batch_id")
                    .write.mode("overwrite")
                    .option("partitionOverwriteMode", "dynamic")
                    .partitionBy("batch_id")
                    .parquet(path)
                )
        finally:
            classified.unpersist()
        if tables:
            for name, path, cols in ((tables[0], valid_path, VALID_COLUMNS), (tables[1], quarantine_path, QUARANTINE_COLUMNS)):
                if _has_files(batch.sparkSession, path):
                    publish_folder_view(batch.sparkSession, name, path, cols)

    query = (
        files.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()

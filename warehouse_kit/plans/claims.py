"""Claim audit trail jobs: version ranking, current state, merges of new
versions, materialised and shared results, compressed copies and layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_kit.catalog.ddl import create_managed_table, global_view, table_columns, temp_view
from warehouse_kit.functions.dates import load_time
from warehouse_kit.operators.layout import checkpoint_result, merge_partitions, resize_partitions
from warehouse_kit.operators.versions import latest_versions, merge_latest_into, rank_versions, value_changes
from warehouse_kit.sinks.exports import convert_format, read_compressed_csv, write_compressed
from warehouse_kit.sources.readers import source_table
from warehouse_kit.workspace import new_workspace

RECORD = ["claim_nbr", "claim_sqnc_nbr"]
CLAIM_COLUMNS = [
    "claim_nbr", "claim_sqnc_nbr", "load_dtm", "event_dtm", "claim_status", "paid_amt",
    "member_id", "img_cd", "source_file",
]


def claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return source_table(spark, data_dir, "claim_audit_trail")


def claim_audit_version_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loaded version numbered newest first, with a gapped rank and a row number."""
    src = claims(spark, data_dir).select(*RECORD, "load_dtm")
    return rank_versions(src, RECORD, "load_dtm", "rankingnum", "row_number")


def claim_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state: each claim line's most recently loaded versions, ties kept."""
    return latest_versions(claims(spark, data_dir).select(*CLAIM_COLUMNS), RECORD, "load_dtm")


CLAIM_LATEST_VERSION_SQL = """
SELECT DISTINCT c.* FROM claim_audit_trail c
JOIN (SELECT claim_nbr, claim_sqnc_nbr, MAX(load_dtm) AS m FROM claim_audit_trail GROUP BY 1, 2) l
  ON c.claim_nbr = l.claim_nbr AND c.claim_sqnc_nbr = l.claim_sqnc_nbr AND c.load_dtm = l.m
"""


def claim_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of status in each claim line's history, oldest first.

    Statuses are compared upper-cased and trimmed; versions without a status
    are left out. A line's versions are put in load order (load time, then
    event time, then status, NULLs first), and a version is a change when its
    status differs from the previous version's; the first version with a
    status opens the history with an empty ``from_status``. Repeated copies
    and re-sent versions with an unchanged status add nothing. Each change
    carries the load and event times of the version that made it.
    """
    status = F.nullif(F.upper(F.trim(F.col("claim_status"))), F.lit(""))
    versions = (
        claims(spark, data_dir)
        .select(*RECORD, "load_dtm", "event_dtm", status.alias("to_status"))
        .where(F.col("to_status").isNotNull())
    )
    order = [F.col("load_dtm").asc_nulls_first(), F.col("event_dtm").asc_nulls_first(), F.col("to_status")]
    changes = value_changes(versions, RECORD, order, "to_status", "change_no", "from_status")
    return changes.select(*RECORD, "change_no", "from_status", "to_status", "load_dtm", "event_dtm")


CLAIM_STATUS_TRANSITIONS_SQL = """
WITH v AS (
  SELECT claim_nbr, claim_sqnc_nbr, load_dtm, event_dtm, NULLIF(UPPER(TRIM(claim_status)), '') AS to_status
  FROM claim_audit_trail
), o AS (
  SELECT *, LAG(to_status) OVER (
    PARTITION BY claim_nbr, claim_sqnc_nbr
    ORDER BY load_dtm ASC NULLS FIRST, event_dtm ASC NULLS FIRST, to_status) AS from_status,
    ROW_NUMBER() OVER (
    PARTITION BY claim_nbr, claim_sqnc_nbr
    ORDER BY load_dtm ASC NULLS FIRST, event_dtm ASC NULLS FIRST, to_status) AS n
  FROM v WHERE to_status IS NOT NULL
), c AS (SELECT * FROM o WHERE n = 1 OR from_status <> to_status)
SELECT claim_nbr, claim_sqnc_nbr,
  CAST(ROW_NUMBER() OVER (
    PARTITION BY claim_nbr, claim_sqnc_nbr
    ORDER BY load_dtm ASC NULLS FIRST, event_dtm ASC NULLS FIRST, to_status) AS INTEGER) AS change_no,
  from_status, to_status, load_dtm, event_dtm
FROM c
"""


def claim_late_versions(spark: SparkSession, data_dir: str, min_lag_days: int = 14) -> DataFrame:
    """Per load date: claim versions, versions loaded at least ``min_lag_days``
    days after the change they record, and the largest lag, to size claim
    reload windows.

    Exact repeats count once; their copies collapse map-side before any
    shuffle. Versions without an event time count as loaded but not late.
    """
    versions = claims(spark, data_dir).select(*CLAIM_COLUMNS).dropDuplicates()
    lag = F.datediff(F.to_date("load_dtm"), F.to_date("event_dtm"))
    return (
        versions.select(F.to_date("load_dtm").alias("load_date"), lag.alias("lag_days"))
        .groupBy("load_date")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.count_if(F.col("lag_days") >= min_lag_days).cast("bigint").alias("late_versions"),
            F.max("lag_days").cast("int").alias("max_lag_days"),
        )
    )


CLAIM_LATE_VERSIONS_SQL = """
SELECT CAST(load_dtm AS DATE) AS load_date, COUNT(*) AS versions,
       COUNT(*) FILTER (WHERE date_diff('day', CAST(event_dtm AS DATE), CAST(load_dtm AS DATE)) >= 14) AS late_versions,
       CAST(MAX(date_diff('day', CAST(event_dtm AS DATE), CAST(load_dtm AS DATE))) AS INTEGER) AS max_lag_days
FROM (SELECT DISTINCT * FROM claim_audit_trail)
GROUP BY 1
"""


def current_state_upsert(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-01-01 00:00:00", buckets: int = 16
) -> DataFrame:
    """Merge the versions loaded since ``cutoff`` into the state as of ``cutoff``.

    The state folder is built from the earlier loads, then the later loads are
    merged in twice; the second merge changes nothing.
    """
    ws = new_workspace(spark, "claim_upsert")
    target, staging = ws.folder("claims_current"), ws.folder("claims_current_staging")
    src = claims(spark, data_dir).select(*CLAIM_COLUMNS)
    before = F.col("load_dtm") < F.lit(cutoff).cast("timestamp_ntz")
    merge_latest_into(spark, src.where(before), target, staging + "_0", RECORD, "load_dtm", buckets)
    batch = src.where(~before)
    merge_latest_into(spark, batch, target, staging + "_1", RECORD, "load_dtm", buckets)
    merge_latest_into(spark, batch, target, staging + "_2", RECORD, "load_dtm", buckets)
    return spark.read.parquet(target).select(*CLAIM_COLUMNS)


def checkpointed_claim_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current claim state materialised in the checkpoint folder, free of its sources."""
    return checkpoint_result(claim_latest_version(spark, data_dir))


def load_audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current claim lines stamped with the run's timestamp, date and epoch seconds."""
    return claim_latest_version(spark, data_dir).select(
        *RECORD,
        load_time("timestamp").alias("load_ts"),
        load_time("date").alias("load_date"),
        load_time("epoch").cast("bigint").alias("load_epoch_s"),
    )


def shared_global_view(spark: SparkSession, data_dir: str, name: str = "claims_current") -> DataFrame:
    """Publish the claim state to every session; returns what a new session reads."""
    state = claim_latest_version(spark, data_dir)
    temp_view(state, name)
    qualified = global_view(state, name)
    other = spark.newSession()
    return other.table(qualified)


def compressed_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit trail as gzip delimited text and zstd Parquet; returns the Parquet copy."""
    ws = new_workspace(spark, "compressed")
    src = claims(spark, data_dir)
    text_path, parquet_path = ws.folder("claims_csv_gz"), ws.folder("claims_parquet_zstd")
    write_compressed(src, text_path, "csv", "gzip")
    write_compressed(src, parquet_path, "parquet", "zstd")
    read_compressed_csv(spark, text_path, src.schema)
    return spark.read.parquet(parquet_path)


def table_format_conversion(spark: SparkSession, data_dir: str, fmt: str = "orc") -> DataFrame:
    """The audit trail stored as a new table in another columnar format."""
    ws = new_workspace(spark, "convert")
    table = ws.table("claims_orc")
    convert_format(claims(spark, data_dir), table, fmt)
    return spark.table(table)


def resize_claim_partitions(spark: SparkSession, data_dir: str, spread: int = 64, merged: int = 4) -> DataFrame:
    """Spread the audit trail over ``spread`` partitions by claim, then merge to ``merged``."""
    src = claims(spark, data_dir).select("claim_nbr", "claim_sqnc_nbr", "load_dtm")
    wide = resize_partitions(src, spread, ["claim_nbr"]).withColumn("part_id", F.spark_partition_id())
    return merge_partitions(wide, merged)


def managed_table_declare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declare a managed Parquet table with the audit trail's columns and load it."""
    ws = new_workspace(spark, "declare_managed")
    table = ws.table("claims_managed")
    src = claims(spark, data_dir)
    create_managed_table(spark, table, src.schema, "parquet")
    src.write.insertInto(table)
    return table_columns(spark, table).select("position", "col_name", "data_type")


CLAIM_ROWS_SQL = "SELECT * FROM claim_audit_trail"

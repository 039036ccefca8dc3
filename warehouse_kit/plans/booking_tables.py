"""Jobs that store booking lines in tables and manage those tables:
partitioned loads and reloads, load guards, exports, in-place updates,
de-duplication, compaction, inventories, statistics and declarations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_kit.catalog.ddl import (
    create_external_table,
    create_partitioned_table,
    describe_table,
    drop_partitions,
    set_location,
    table_columns,
    table_ddl,
)
from warehouse_kit.catalog.rewrite import staged_refresh, update_rows
from warehouse_kit.catalog.stats import column_stats, partition_column_stats, partition_stats, table_stats
from warehouse_kit.functions.text import canonical_name
from warehouse_kit.operators.layout import compact_partitions, file_inventory, partition_profile
from warehouse_kit.plans.bookings import arch_dashboard, bookings
from warehouse_kit.sinks.exports import export_single_csv, export_delimited, read_csv_report
from warehouse_kit.sinks.writes import (
    append_partitioned,
    check_partition_load,
    insert_from,
    overwrite_partitions_at,
    create_bucketed_table,
    create_skewed_table,
    write_partitioned_files,
)
from warehouse_kit.workspace import new_workspace

PARTITION = "load_day"
BOOKING_SCHEMA_COLS = [
    "booking_id", "quote_num", "project_id", "ato_arch_name", "sku", "sku_desc", "total_bookings",
    "sales_rep_empno", "booked_at_text", "created_utc", "source_epoch_ms", "log_source_time",
    "source_system", "load_day",
]


def bookings_daily_partition_append(spark: SparkSession, data_dir: str, split_day: int = 20250101) -> DataFrame:
    """Append booking lines in two batches to a load-day-partitioned table."""
    ws = new_workspace(spark, "daily_append")
    table = ws.table("bookings_daily")
    src = bookings(spark, data_dir)
    early = F.col(PARTITION) < F.lit(split_day)
    append_partitioned(src.where(early), table, [PARTITION])
    append_partitioned(src.where(~F.coalesce(early, F.lit(False))), table, [PARTITION])
    return spark.table(table).select(*src.columns)


def bookings_partition_reload(
    spark: SparkSession, data_dir: str, first_day: int = 20250301, last_day: int = 20250331
) -> DataFrame:
    """Reload a month of partitions with de-duplicated rows; other days keep their files.

    The target is a load-day-partitioned Parquet folder. The overwrite uses
    the dynamic partition mode as a writer option, so no session setting
    changes and only the reloaded days are replaced.
    """
    ws = new_workspace(spark, "partition_reload")
    path = ws.folder("bookings_by_day")
    src = bookings(spark, data_dir)
    write_partitioned_files(src, path, [PARTITION])
    reload = src.where(F.col(PARTITION).between(first_day, last_day)).dropDuplicates()
    overwrite_partitions_at(reload, path, [PARTITION])
    return spark.read.parquet(path).select(*src.columns)


def partition_load_guard(spark: SparkSession, data_dir: str, max_partitions: int = 1_000, max_files: int = 10_000) -> DataFrame:
    """Rows per target load day; the load is refused when empty or over the limits."""
    ws = new_workspace(spark, "load_guard")
    src = bookings(spark, data_dir)
    counts = check_partition_load(src, [PARTITION], max_partitions=max_partitions, max_files=max_files)
    append_partitioned(src, ws.table("bookings_loaded"), [PARTITION])
    return counts


def bookings_delimited_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headerless pipe-delimited booking fields; returns the lines read back."""
    ws = new_workspace(spark, "delimited_export")
    path = ws.folder("export")
    fields = bookings(spark, data_dir).select("booking_id", "quote_num", "ato_arch_name", "total_bookings", PARTITION)
    export_delimited(fields, path, "|")
    return spark.read.text(path).select(F.col("value").alias("line"))


DASHBOARD_SCHEMA = (
    "ato_arch_name STRING, quote_num STRING, TOT_BKGS DECIMAL(28,2), MAX_BKG DECIMAL(18,2), MIN_BKG DECIMAL(18,2)"
)


def single_file_csv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard rows as one CSV file with a header; returns the file read back."""
    ws = new_workspace(spark, "csv_report")
    path = ws.folder("dashboard_csv")
    export_single_csv(arch_dashboard(bookings(spark, data_dir)), path)
    return read_csv_report(spark, path, DASHBOARD_SCHEMA)


def bookings_update_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set keyed-in architecture names to their canonical form, in place."""
    ws = new_workspace(spark, "update_rows")
    table = ws.table("bookings_arch")
    cols = ["booking_id", "quote_num", "ato_arch_name", "total_bookings", PARTITION]
    append_partitioned(bookings(spark, data_dir).select(*cols), table, [PARTITION])
    canon = canonical_name("ato_arch_name")
    update_rows(
        spark, table, canon != F.col("ato_arch_name"), {"ato_arch_name": canon}, ws.table("bookings_arch_work")
    )
    return spark.table(table).select(*cols)


def dedupe_bookings_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite a booking table from a query over itself, dropping re-sent copies."""
    ws = new_workspace(spark, "dedupe")
    table = ws.table("bookings_all")
    bookings(spark, data_dir).write.saveAsTable(table)
    staged_refresh(spark, spark.table(table).dropDuplicates(), table, ws.table("bookings_all_work"))
    return spark.table(table)


def compact_small_files(spark: SparkSession, data_dir: str, files_per_day: int = 6) -> DataFrame:
    """Store daily partitions as many small files, then compact the small partitions.

    Each day first receives ``files_per_day`` files, as repeated small loads
    would leave it.
    """
    ws = new_workspace(spark, "compact")
    path = ws.folder("bookings_small_files")
    cols = ["booking_id", "quote_num", "total_bookings", PARTITION]
    src = bookings(spark, data_dir).select(*cols)
    spread = src.repartition(files_per_day, F.pmod(F.xxhash64("booking_id"), F.lit(files_per_day)))
    spread.write.mode("overwrite").partitionBy(PARTITION).parquet(path)
    compact_partitions(spark, path, PARTITION, ws.folder("compaction_staging"))
    return spark.read.parquet(path).select(*cols)


def _store_partitioned(spark: SparkSession, data_dir: str, job: str, name: str, cols: list[str] | None = None) -> tuple[str, DataFrame]:
    ws = new_workspace(spark, job)
    table = ws.table(name)
    src = bookings(spark, data_dir)
    if cols:
        src = src.select(*cols)
    append_partitioned(src, table, [PARTITION])
    return table, src


def file_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data files, bytes and rows per load-day partition of a stored booking table."""
    table, _ = _store_partitioned(spark, data_dir, "file_inventory", "bookings_by_day")
    return file_inventory(spark.table(table), [PARTITION])


def partition_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partitions of the booking table as read and the rows each holds."""
    return partition_profile(bookings(spark, data_dir))


def table_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and size of a stored booking table, kept in the catalog."""
    ws = new_workspace(spark, "table_stats")
    table = ws.table("bookings_stats_target")
    bookings(spark, data_dir).write.format("parquet").saveAsTable(table)
    return table_stats(spark, table)


def column_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog column statistics for the numeric booking columns."""
    ws = new_workspace(spark, "column_stats")
    table = ws.table("bookings_col_stats")
    bookings(spark, data_dir).write.format("parquet").saveAsTable(table)
    return column_stats(spark, table, ["total_bookings", "source_epoch_ms", PARTITION])


def partition_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog statistics for every load-day partition of a booking table."""
    table, _ = _store_partitioned(spark, data_dir, "partition_stats", "bookings_by_day")
    return partition_stats(spark, table, PARTITION)


def partition_column_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booked-amount statistics computed separately for every load day."""
    return partition_column_stats(bookings(spark, data_dir), PARTITION, ["total_bookings"])


PARTITION_COLUMN_STATS_SQL = """
SELECT load_day, 'total_bookings' AS col_name, MIN(total_bookings) AS min_value,
       MAX(total_bookings) AS max_value, COUNT(*) - COUNT(total_bookings) AS null_count,
       COUNT(DISTINCT total_bookings) AS distinct_count
FROM bookings GROUP BY load_day
"""


def describe_table_job(spark: SparkSession, data_dir: str, day: int = 20250305) -> DataFrame:
    """Columns, types and partition flags of a booking table, with one partition's rows."""
    table, _ = _store_partitioned(spark, data_dir, "describe", "bookings_by_day")
    return describe_table(spark, table, {PARTITION: day})


def show_create_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statement recreating a partitioned, bucketed booking table."""
    ws = new_workspace(spark, "show_create")
    table = ws.table("bookings_ddl_source")
    create_bucketed_table(bookings(spark, data_dir), table, ["quote_num"], 256, partition_by=[PARTITION])
    stmt = table_ddl(spark, table, as_name="bookings_ddl_source")
    # A frame of Python rows would start a Python worker in every task to hold this one text.
    return spark.sql("SELECT :stmt AS createtab_stmt", args={"stmt": stmt})


def partitioned_table_declare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declare a booking table partitioned by load day and load the lines into it."""
    ws = new_workspace(spark, "declare_partitioned")
    table = ws.table("bookings_declared")
    src = bookings(spark, data_dir)
    create_partitioned_table(spark, table, src.schema, [PARTITION])
    src.write.insertInto(table)
    return table_columns(spark, table)


def bucketed_bookings_table(spark: SparkSession, data_dir: str, buckets: int = 256) -> DataFrame:
    """Booking lines in ``buckets`` buckets by quote number, sorted within buckets.

    The rows are hash-partitioned like the buckets first, so each task writes
    one bucket file; the hot placeholder quote's bucket is split over a few
    tasks (several files of one bucket), as bucketing allows.
    """
    ws = new_workspace(spark, "bucketed")
    table = ws.table("bookings_by_quote")
    src = bookings(spark, data_dir)
    create_bucketed_table(src, table, ["quote_num"], buckets, sort_by=["quote_num"])
    return spark.table(table).select(*src.columns)


# Quote numbers declared heavy: the placeholder for lines without a quote.
HEAVY_QUOTES = ["-999"]


def skewed_quote_table(spark: SparkSession, data_dir: str, values: list[str] | None = None) -> DataFrame:
    """Booking lines with declared heavy quotes stored in their own partitions."""
    ws = new_workspace(spark, "skewed_table")
    table = ws.table("bookings_skewed")
    rows = bookings(spark, data_dir).select("booking_id", "quote_num", "total_bookings")
    create_skewed_table(rows, table, "quote_num", values or HEAVY_QUOTES)
    return spark.table(table)


def drop_default_partition(spark: SparkSession, data_dir: str, day: int = 20240101) -> DataFrame:
    """Drop the NULL load-day partition and one named day."""
    cols = ["booking_id", "quote_num", "total_bookings", PARTITION]
    table, _ = _store_partitioned(spark, data_dir, "drop_partition", "bookings_by_day", cols)
    drop_partitions(spark, table, [{PARTITION: None}, {PARTITION: day}])
    return spark.table(table)


def relocate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point an external booking table from the 2024 folder to the other folder."""
    ws = new_workspace(spark, "relocate")
    cols = ["booking_id", "quote_num", "total_bookings", PARTITION]
    src = bookings(spark, data_dir).select(*cols)
    in_2024 = F.col(PARTITION).between(20240101, 20241231)
    folder_a, folder_b = ws.folder("bookings_2024"), ws.folder("bookings_other")
    write_partitioned_files(src.where(in_2024), folder_a, [PARTITION])
    write_partitioned_files(src.where(~F.coalesce(in_2024, F.lit(False))), folder_b, [PARTITION])
    table = ws.table("bookings_relocated")
    create_external_table(spark, table, src.schema, folder_a, partition_by=[PARTITION])
    set_location(spark, table, folder_b)
    return spark.table(table).select(*cols)


def multi_target_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split booking lines into credits and debits tables in one multi-insert statement."""
    ws = new_workspace(spark, "multi_insert")
    cols = ["booking_id", "quote_num", "total_bookings"]
    schema = "booking_id BIGINT, quote_num STRING, total_bookings DECIMAL(18,2)"
    credits, debits = ws.table("credits"), ws.table("debits")
    for t in (credits, debits):
        spark.sql(f"CREATE TABLE {t} ({schema}) USING parquet")
    insert_from(
        bookings(spark, data_dir),
        [(credits, cols, "total_bookings < 0"), (debits, cols, "total_bookings >= 0")],
        view=f"bookings_src_{ws.database}",
    )
    return spark.table(credits).select(F.lit("credits").alias("target"), *cols).unionByName(
        spark.table(debits).select(F.lit("debits").alias("target"), *cols)
    )


MULTI_TARGET_INSERT_SQL = """
SELECT CASE WHEN total_bookings < 0 THEN 'credits' ELSE 'debits' END AS target,
       booking_id, quote_num, total_bookings
FROM bookings WHERE total_bookings IS NOT NULL
"""


def bucketed_project_join(spark: SparkSession, data_dir: str, buckets: int = 16) -> DataFrame:
    """Join booking lines and project resources stored bucketed alike on project_id.

    Both tables are written in ``buckets`` buckets; the join then reads
    matching buckets side by side with no shuffle of either table.
    """
    from warehouse_kit.operators.joins import bucket_join
    from warehouse_kit.sources.readers import source_table

    ws = new_workspace(spark, "bucket_join")
    left, right = ws.table("bookings_by_project"), ws.table("resources_by_project")
    sides = (
        (bookings(spark, data_dir).select("booking_id", "project_id"), left),
        (
            source_table(spark, data_dir, "project_resources").select(
                "project_id", "resource_empno", "resource_role", "alloc_hours"
            ),
            right,
        ),
    )
    for df, table in sides:
        create_bucketed_table(df, table, ["project_id"], buckets, sort_by=["project_id"])
    return bucket_join(spark, left, right, "project_id", "inner").select(
        "booking_id", "project_id", "resource_empno", "resource_role", "alloc_hours"
    )


BUCKETED_PROJECT_JOIN_SQL = """
SELECT b.booking_id, b.project_id, r.resource_empno, r.resource_role, r.alloc_hours
FROM bookings b JOIN project_resources r ON b.project_id = r.project_id
"""


BOOKING_ROWS_SQL = "SELECT * FROM bookings"

PARTITION_RELOAD_SQL = """
SELECT * FROM bookings WHERE load_day IS NULL OR load_day NOT BETWEEN 20250301 AND 20250331
UNION ALL
SELECT DISTINCT * FROM bookings WHERE load_day BETWEEN 20250301 AND 20250331
"""

PARTITION_LOAD_GUARD_SQL = "SELECT load_day, COUNT(*) AS row_count FROM bookings GROUP BY load_day"

DELIMITED_EXPORT_SQL = r"""
SELECT concat_ws('|', coalesce(CAST(booking_id AS VARCHAR), '\N'), coalesce(quote_num, '\N'),
                 coalesce(ato_arch_name, '\N'), coalesce(CAST(total_bookings AS VARCHAR), '\N'),
                 coalesce(CAST(load_day AS VARCHAR), '\N')) AS line
FROM bookings
"""

UPDATE_ROWS_SQL = """
SELECT booking_id, quote_num, upper(trim(ato_arch_name, ' ')) AS ato_arch_name, total_bookings, load_day
FROM bookings
"""

DISTINCT_BOOKINGS_SQL = "SELECT DISTINCT * FROM bookings"

COMPACT_SMALL_FILES_SQL = "SELECT booking_id, quote_num, total_bookings, load_day FROM bookings"

SKEWED_QUOTE_TABLE_SQL = """
SELECT booking_id, quote_num, total_bookings, CASE WHEN quote_num = '-999' THEN 0 ELSE -1 END AS skew_slot
FROM bookings
"""

DROP_DEFAULT_PARTITION_SQL = """
SELECT booking_id, quote_num, total_bookings, load_day FROM bookings
WHERE load_day IS NOT NULL AND load_day <> 20240101
"""

RELOCATE_TABLE_SQL = """
SELECT booking_id, quote_num, total_bookings, load_day FROM bookings
WHERE load_day IS NULL OR load_day NOT BETWEEN 20240101 AND 20241231
"""

"""Stored results that follow the loads: each load changes only what its rows touch.

Every job takes the loads one after the other. Running a load again, whole or after it
stopped, leaves the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_kit.catalog.ddl import create_partitioned_table
from warehouse_kit.catalog.rewrite import in_partitions, update_rows
from warehouse_kit.catalog.switch import replace_partitions
from warehouse_kit.functions.dates import instant_to_utc_wallclock, local_date_of_instant
from warehouse_kit.operators.joins import skew_join
from warehouse_kit.operators.numbering import with_sequence
from warehouse_kit.plans.bookings import bookings, with_arch
from warehouse_kit.sinks.writes import append_partitioned
from warehouse_kit.workspace import new_workspace

#: Last load day of the first of two loads.
FIRST_LOAD_UNTIL = 20250630
DATE = "created_date_pst"


def two_loads(lines: DataFrame, until: int = FIRST_LOAD_UNTIL) -> list[DataFrame]:
    """Booking lines loaded up to a day, and all others, those without a load day included."""
    first = F.coalesce(F.col("load_day") <= until, F.lit(False))
    return [lines.where(first), lines.where(~first)]


# --- daily totals -------------------------------------------------------------


def refresh_daily_totals(spark: SparkSession, arriving: DataFrame, line_table: str, total_table: str) -> int:
    """Bring totals by date and architecture up to date with arriving lines; returns the number of dates touched.

    ``arriving`` holds ``booking_id``, ``created_date_pst``, ``arch_name`` and ``total_bookings``. Both tables are
    partitioned by date: one keeps each booking line once, so that a late line meets only the
    lines of its own date, and the other keeps the totals. Dates without a new line keep
    their files in both, and the totals change in one step at the end.
    """
    known = spark.table(line_table)
    # One row per date.
    dates = [tuple(r) for r in arriving.select(DATE).distinct().collect()]
    if not dates:
        return 0
    earlier = in_partitions(known, [DATE], dates)
    lines = earlier.unionByName(arriving.select(known.columns)).dropDuplicates(["booking_id", DATE])
    replace_partitions(lines, line_table)
    totals = in_partitions(spark.table(line_table), [DATE], dates).groupBy(DATE, "arch_name").agg(
        F.sum("total_bookings").alias("booked_total"), F.count(F.lit(1)).alias("line_count")
    )
    replace_partitions(totals, total_table)
    return len(dates)


def daily_totals_late_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals published after a first load and refreshed with the later one."""
    ws = new_workspace(spark, "daily_totals")
    lines, totals = ws.table("booking_lines"), ws.table("daily_bookings")
    create_partitioned_table(spark, lines, f"booking_id BIGINT, arch_name STRING, total_bookings DECIMAL(18,2), {DATE} DATE", [DATE])
    create_partitioned_table(spark, totals, f"arch_name STRING, booked_total DECIMAL(28,2), line_count BIGINT, {DATE} DATE", [DATE])
    fields = bookings(spark, data_dir).select(
        "booking_id", "ato_arch_name", "total_bookings", "load_day", local_date_of_instant("created_utc").alias(DATE)
    )
    source = with_arch(spark, data_dir, fields)
    for load in two_loads(source):
        refresh_daily_totals(spark, load, lines, totals)
    return spark.table(totals).select(DATE, "arch_name", "booked_total", "line_count")


DAILY_TOTALS_SQL = """
WITH lines AS (SELECT DISTINCT booking_id, created_utc, ato_arch_name, total_bookings FROM bookings)
SELECT CAST(timezone('America/Los_Angeles', created_utc) AS DATE) AS created_date_pst, a.arch_name,
       SUM(total_bookings) AS booked_total, COUNT(*) AS line_count
FROM lines LEFT JOIN architectures a ON upper(trim(ato_arch_name, ' ')) = a.arch_name
GROUP BY ALL
"""


# --- lines without a load day -------------------------------------------------


def repair_null_days(spark: SparkSession, table: str, work_table: str) -> int:
    """Give lines without a load day the UTC day of their creation, which moves them to its partition."""
    day = F.date_format(instant_to_utc_wallclock("created_utc"), "yyyyMMdd").cast("int")
    return update_rows(spark, table, F.col("load_day").isNull(), {"load_day": day}, work_table)


def booking_null_day_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking lines stored by load day, those of the default partition moved to the day they were created."""
    ws = new_workspace(spark, "null_days")
    table, source = ws.table("bookings_by_day"), bookings(spark, data_dir)
    append_partitioned(source, table, ["load_day"])
    repair_null_days(spark, table, ws.table("bookings_by_day_work"))
    return spark.table(table).select(*source.columns)


NULL_DAY_REPAIR_SQL = """
SELECT * REPLACE (coalesce(load_day, CAST(strftime(timezone('UTC', created_utc), '%Y%m%d') AS INTEGER)) AS load_day)
FROM bookings
"""


# --- distinct values by period ------------------------------------------------

#: Columns whose distinct values are estimated, with the names of the estimates.
COUNTED = {"quote_num": "approx_quotes", "project_id": "approx_projects", "sku": "approx_skus"}
#: 2^14 registers keep the error of an estimate near 1 %.
REGISTERS = 14


def summarise_days(load: DataFrame, number: int, table: str) -> None:
    """Store row count and distinct-value sketches of every load day of one load, which reads this load only."""
    sketches = [F.hll_sketch_agg(c, F.lit(REGISTERS)).alias(c) for c in COUNTED]
    days = load.groupBy("load_day").agg(F.count(F.lit(1)).alias("row_count"), *sketches)
    replace_partitions(days.withColumn("load", F.lit(number)), table)


def distinct_by_period(days: DataFrame) -> DataFrame:
    """Rows and estimated distinct values by day, month, year and overall, merged from stored days."""
    periods = {"day": F.col("load_day"), "month": F.floor(F.col("load_day") / 100), "year": F.floor(F.col("load_day") / 10000), "all": F.lit(None)}
    levels = F.array(*[F.struct(F.lit(n).alias("level"), p.cast("int").alias("period")) for n, p in periods.items()])
    estimates = [F.hll_sketch_estimate(F.hll_union_agg(c)).alias(name) for c, name in COUNTED.items()]
    told = days.select("*", F.inline(levels))
    return told.groupBy("level", "period").agg(F.sum("row_count").alias("row_count"), *estimates)


def distinct_bookings_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct quotes, projects and products by period over two loads, each read once."""
    table = new_workspace(spark, "distinct_periods").table("booking_days")
    sketches = ", ".join(f"{c} BINARY" for c in COUNTED)
    create_partitioned_table(spark, table, f"load_day INT, row_count BIGINT, {sketches}, load INT", ["load"])
    for number, load in enumerate(two_loads(bookings(spark, data_dir)), 1):
        summarise_days(load, number, table)
    return distinct_by_period(spark.table(table))


# --- lasting keys -------------------------------------------------------------


def assign_quote_keys(spark: SparkSession, load: DataFrame, number: int, key_table: str, line_table: str) -> None:
    """Give the quotes that a load brings first the next free keys, then store its lines with their keys."""
    known = spark.table(key_table)
    earlier = known.where(F.col("first_load") != number)
    if known.where(F.col("first_load") == number).isEmpty():
        highest = known.agg(F.coalesce(F.max("quote_key"), F.lit(0)).alias("top")).first().top
        fresh = load.select("quote_num").distinct().join(earlier, "quote_num", "left_anti")
        keyed = with_sequence(fresh, ["quote_num"], "place")
        keys = keyed.select("quote_num", (F.col("place") + highest).alias("quote_key"))
        replace_partitions(keys, key_table, into={"first_load": number})
    lines = skew_join(load, spark.table(key_table).select("quote_num", "quote_key"), "quote_num")
    replace_partitions(lines, line_table, into={"load": number})


def quote_key_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quote number's lasting key and the load that it came with first, after two loads."""
    ws = new_workspace(spark, "quote_keys")
    keys, lines, source = ws.table("quote_keys"), ws.table("booking_lines"), bookings(spark, data_dir)
    create_partitioned_table(spark, keys, "quote_num STRING, quote_key BIGINT, first_load INT", ["first_load"])
    create_partitioned_table(spark, lines, source.withColumns({"quote_key": F.lit(0).cast("bigint"), "load": F.lit(0)}).schema, ["load"])
    for number, load in enumerate(two_loads(source), 1):
        assign_quote_keys(spark, load, number, keys, lines)
    return spark.table(keys)

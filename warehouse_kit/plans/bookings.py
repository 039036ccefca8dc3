"""Bookings analytics: dashboard extracts, per-quote totals, rankings,
daily rollups, approximate statistics and joins to the master tables.

Booking lines carry a hot placeholder quote ('-999', about a tenth of the
rows) and a house project; aggregates rely on map-side partial aggregation
and the joins split or salt the hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_kit.functions.dates import (
    day_of_week,
    from_epoch,
    instant_to_utc_wallclock,
    local_date_of_instant,
    parse_date,
    parse_date_prefix,
    parse_timestamp,
    serial_day,
    to_epoch_seconds,
)
from warehouse_kit.functions.text import canonical_name
from warehouse_kit.operators.aggregates import (
    approx_distinct_per_group,
    approx_quantiles_per_group,
    group_summary,
    skewed_summary,
)
from warehouse_kit.operators.joins import (
    broadcast_join,
    or_join,
    salted_join,
    shuffle_join,
    skew_join,
)
from warehouse_kit.operators.numbering import with_sequence, with_unique_id
from warehouse_kit.operators.windows import limit_rows, top_n_per_group
from warehouse_kit.sinks.writes import save_table
from warehouse_kit.sources.readers import from_rows, source_table
from warehouse_kit.workspace import new_workspace

BOOKED_AT_FORMAT = "MM/dd/yyyy HH:mm:ss"
PLACEHOLDER_QUOTE = "-999"
HOUSE_PROJECT = "PRJ000000000"
DASHBOARD_ARCH = "COLLABORATION"

# Names of the booking source systems, as agreed with the feeding teams.
SOURCE_SYSTEM_NAMES = [
    ("ERP", "Enterprise resource planning"),
    ("CRM", "Customer relationship management"),
    ("RESELLER", "Partner channel"),
]


def bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return source_table(spark, data_dir, "bookings")


def with_arch(spark: SparkSession, data_dir: str, df: DataFrame, how: str = "left") -> DataFrame:
    """Attach ``arch_name`` (canonical) to rows by their keyed-in architecture.

    The architecture table is copied to every task after a bounded size
    check, so the booking lines are never shuffled for this join.
    """
    arch = source_table(spark, data_dir, "architectures").select(
        F.col("arch_name").alias("_arch_key"), "arch_name"
    )
    keyed = df.withColumn("_arch_key", canonical_name("ato_arch_name"))
    return broadcast_join(keyed, arch, "_arch_key", how).drop("_arch_key")


def arch_dashboard(df: DataFrame) -> DataFrame:
    """Collaboration lines per stored architecture spelling and quote."""
    kept = df.where(canonical_name("ato_arch_name") == F.lit(DASHBOARD_ARCH))
    return group_summary(
        kept, ["ato_arch_name", "quote_num"], "total_bookings", ("TOT_BKGS", "MAX_BKG", "MIN_BKG")
    )


def bookings_arch_dashboard(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Executive dashboard extract, saved as a table that each run replaces."""
    target = table or new_workspace(spark, "arch_dashboard").table("bookings_arch_dashboard")
    save_table(arch_dashboard(bookings(spark, data_dir)), target, mode="overwrite")
    return spark.table(target)


def quote_booking_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booked total and line count per quote number, the placeholder included."""
    return bookings(spark, data_dir).groupBy("quote_num").agg(
        F.sum("total_bookings").alias("total_bookings"), F.count(F.lit(1)).alias("line_count")
    )


QUOTE_BOOKING_TOTALS_SQL = """
SELECT quote_num, SUM(total_bookings) AS total_bookings, COUNT(*) AS line_count
FROM bookings GROUP BY quote_num
"""


def skewed_quote_aggregate(spark: SparkSession, data_dir: str, n: int = 16) -> DataFrame:
    """Per-quote sum, largest and smallest line, aggregated in two salted stages."""
    return skewed_summary(
        bookings(spark, data_dir).select("booking_id", "quote_num", "total_bookings"),
        ["quote_num"],
        "total_bookings",
        ("tot_bkgs", "max_bkg", "min_bkg"),
        n=n,
        salt_by=["booking_id"],
    )


SKEWED_QUOTE_AGGREGATE_SQL = """
SELECT quote_num, SUM(total_bookings) AS tot_bkgs, MAX(total_bookings) AS max_bkg,
       MIN(total_bookings) AS min_bkg
FROM bookings GROUP BY quote_num
"""


def top_quotes_per_architecture(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` quotes with the largest totals per canonical architecture, ties kept."""
    src = bookings(spark, data_dir).where(
        (F.col("quote_num") != F.lit(PLACEHOLDER_QUOTE)) & F.col("total_bookings").isNotNull()
    )
    keyed = src.select(canonical_name("ato_arch_name").alias("arch_key"), "quote_num", "total_bookings")
    per_quote = group_summary(keyed, ["arch_key", "quote_num"], "total_bookings", ("total_price", "max_line", "min_line"))
    arch = source_table(spark, data_dir, "architectures").select(F.col("arch_name").alias("arch_key"), "arch_name")
    named = broadcast_join(per_quote, arch, "arch_key", "inner").drop("arch_key")
    top = top_n_per_group(named, ["arch_name"], [F.col("total_price").desc()], n, name="spend_rank")
    return top.select("arch_name", "quote_num", "total_price", "max_line", "min_line", "spend_rank")


TOP_QUOTES_PER_ARCHITECTURE_SQL = """
WITH g AS (
  SELECT a.arch_name, b.quote_num, SUM(b.total_bookings) AS total_price,
         MAX(b.total_bookings) AS max_line, MIN(b.total_bookings) AS min_line
  FROM bookings b JOIN architectures a ON upper(trim(b.ato_arch_name, ' ')) = a.arch_name
  WHERE b.quote_num <> '-999' AND b.total_bookings IS NOT NULL
  GROUP BY a.arch_name, b.quote_num
), r AS (
  SELECT *, CAST(RANK() OVER (PARTITION BY arch_name ORDER BY total_price DESC) AS INTEGER) AS spend_rank FROM g
)
SELECT * FROM r WHERE spend_rank <= 3
"""


def distinct_booking_lines(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per booking_id (rows equal in booking_id are re-sent copies)."""
    return df.select("booking_id", *[c for c in cols if c != "booking_id"]).dropDuplicates(["booking_id"])


def pacific_daily_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals per canonical architecture by US Pacific creation date, copies counted once."""
    lines = distinct_booking_lines(bookings(spark, data_dir), ["created_utc", "ato_arch_name", "total_bookings"])
    dated = lines.withColumn("created_date_pst", local_date_of_instant("created_utc"))
    named = with_arch(spark, data_dir, dated)
    return named.groupBy("created_date_pst", "arch_name").agg(
        F.sum("total_bookings").alias("booked_total"), F.count(F.lit(1)).alias("line_count")
    )


def ordered_limit(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` largest booking lines by amount (NULLs last, then booking_id)."""
    src = bookings(spark, data_dir).select("booking_id", "quote_num", "total_bookings")
    return limit_rows(src, n, [F.col("total_bookings").desc_nulls_last(), F.col("booking_id").asc()])


ORDERED_LIMIT_SQL = """
SELECT booking_id, quote_num, total_bookings FROM bookings
ORDER BY total_bookings DESC NULLS LAST, booking_id ASC LIMIT 100
"""


def source_system_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts per source system, named from a literal lookup table."""
    lookup = from_rows(spark, SOURCE_SYSTEM_NAMES, "source_system STRING, system_name STRING")
    counts = bookings(spark, data_dir).groupBy("source_system").agg(F.count(F.lit(1)).alias("line_count"))
    return broadcast_join(counts, lookup, "source_system", "left").select("source_system", "system_name", "line_count")


SOURCE_SYSTEM_LOOKUP_SQL = """
WITH lookup(source_system, system_name) AS (VALUES
  ('ERP', 'Enterprise resource planning'), ('CRM', 'Customer relationship management'),
  ('RESELLER', 'Partner channel'))
SELECT b.source_system, l.system_name, COUNT(*) AS line_count
FROM bookings b LEFT JOIN lookup l ON b.source_system = l.source_system
GROUP BY b.source_system, l.system_name
"""


def approx_distinct_quotes_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct quote numbers per load day (HyperLogLog++, about 1% error)."""
    return approx_distinct_per_group(bookings(spark, data_dir), ["load_day"], "quote_num", "approx_quotes")


def approx_booking_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line amounts per canonical architecture."""
    named = with_arch(spark, data_dir, bookings(spark, data_dir).select("ato_arch_name", "total_bookings"))
    return approx_quantiles_per_group(named, ["arch_name"], "total_bookings", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def gapless_row_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every booking line numbered 1..N in creation order, then booking_id."""
    src = bookings(spark, data_dir).select("booking_id", "created_utc")
    return with_sequence(src, ["created_utc", "booking_id"], "seq")


def unique_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard rows, each tagged with a unique id."""
    return with_unique_id(arch_dashboard(bookings(spark, data_dir)), "id")


# --- dates -----------------------------------------------------------------


def booked_time_normalisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking time text to date, wall-clock timestamp and epoch seconds."""
    src = bookings(spark, data_dir).select("booking_id", "booked_at_text")
    ts = parse_timestamp("booked_at_text", BOOKED_AT_FORMAT)
    return src.select(
        "booking_id",
        "booked_at_text",
        F.to_date(ts).alias("booked_date"),
        ts.alias("booked_ts"),
        to_epoch_seconds(ts).alias("booked_epoch_s"),
    )


def booking_day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monday-1 day number of each booking's local booking date."""
    d = parse_date("booked_at_text", BOOKED_AT_FORMAT)
    return bookings(spark, data_dir).select(
        "booking_id", d.alias("booked_date"), day_of_week(d).cast("int").alias("dow")
    )


def log_source_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date in the first 11 characters of the log source time."""
    return bookings(spark, data_dir).select(
        "booking_id", "log_source_time", parse_date_prefix("log_source_time", 11, "dd-MMM-yyyy").alias("log_date")
    )


def pacific_created_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """US Pacific calendar date of each booking's creation instant."""
    return bookings(spark, data_dir).select(
        "booking_id", "created_utc", local_date_of_instant("created_utc").alias("created_date_pst")
    )


def epoch_ms_to_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epoch milliseconds to a whole-second UTC wall-clock time and its text."""
    ts = from_epoch("source_epoch_ms", "ms")
    return bookings(spark, data_dir).select(
        "booking_id", "source_epoch_ms", ts.alias("source_ts"), ts.cast("string").alias("source_ts_text")
    )


def spreadsheet_serial_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spreadsheet serial day of each booking's epoch-millisecond creation time."""
    return bookings(spark, data_dir).select(
        "booking_id", "source_epoch_ms", serial_day("source_epoch_ms", "ms").alias("serial_day")
    )


SPREADSHEET_SERIAL_DAY_SQL = """
SELECT booking_id, source_epoch_ms, source_epoch_ms / 86400000.0 + 25569 AS serial_day FROM bookings
"""


# --- joins -----------------------------------------------------------------


def rep_bookings_inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking lines with their credited sales employee (keys named differently)."""
    b = bookings(spark, data_dir).select("booking_id", "quote_num", "total_bookings", "sales_rep_empno")
    e = source_table(spark, data_dir, "employees").select("empno", "ename", "deptno")
    return broadcast_join(b, e, b["sales_rep_empno"] == e["empno"], "inner").select("booking_id", "quote_num", "total_bookings", "sales_rep_empno", "empno", "ename", "deptno")


REP_BOOKINGS_INNER_JOIN_SQL = """
SELECT b.booking_id, b.quote_num, b.total_bookings, b.sales_rep_empno, e.empno, e.ename, e.deptno
FROM bookings b JOIN employees e ON b.sales_rep_empno = e.empno
"""


def architecture_broadcast_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every booking line with its canonical architecture's id and group."""
    arch = source_table(spark, data_dir, "architectures").select(
        F.col("arch_name").alias("_arch_key"), "arch_id", "arch_group"
    )
    b = bookings(spark, data_dir).select(
        "booking_id", "ato_arch_name", "total_bookings", canonical_name("ato_arch_name").alias("_arch_key")
    )
    return broadcast_join(b, arch, "_arch_key", "left").select(
        "booking_id", "ato_arch_name", "total_bookings", "arch_id", "arch_group"
    )


ARCHITECTURE_BROADCAST_JOIN_SQL = """
SELECT b.booking_id, b.ato_arch_name, b.total_bookings, a.arch_id, a.arch_group
FROM bookings b LEFT JOIN architectures a ON upper(trim(b.ato_arch_name, ' ')) = a.arch_name
"""


def bookings_projects_shuffle_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking lines joined to project master rows by a shuffle join (no broadcast)."""
    b = bookings(spark, data_dir).select("booking_id", "project_id", "total_bookings")
    p = source_table(spark, data_dir, "projects").select("project_id", "project_name", "owner_empno")
    return shuffle_join(b, p, "project_id", "inner").select(
        "booking_id", "project_id", "project_name", "owner_empno", "total_bookings"
    )


BOOKINGS_PROJECTS_JOIN_SQL = """
SELECT b.booking_id, b.project_id, p.project_name, p.owner_empno, b.total_bookings
FROM bookings b JOIN projects p ON b.project_id = p.project_id
"""


def project_skew_join(spark: SparkSession, data_dir: str, threshold: int = 100_000) -> DataFrame:
    """Left join of booking lines to projects with heavy project ids handled apart."""
    b = bookings(spark, data_dir).select("booking_id", "project_id", "total_bookings")
    p = source_table(spark, data_dir, "projects").select("project_id", "project_name", "owner_empno")
    return skew_join(b, p, "project_id", threshold, "left").select(
        "booking_id", "project_id", "project_name", "owner_empno", "total_bookings"
    )


PROJECT_SKEW_JOIN_SQL = """
SELECT b.booking_id, b.project_id, p.project_name, p.owner_empno, b.total_bookings
FROM bookings b LEFT JOIN projects p ON b.project_id = p.project_id
"""


def salted_resource_join(spark: SparkSession, data_dir: str, n: int = 16) -> DataFrame:
    """Booking lines joined to project resources, the house project salted over ``n`` tasks."""
    b = bookings(spark, data_dir).select("booking_id", "project_id")
    r = source_table(spark, data_dir, "project_resources").select(
        "project_id", "resource_empno", "resource_role", "alloc_hours"
    )
    return salted_join(b, r, "project_id", n, "inner", hot_keys=[HOUSE_PROJECT], salt_by=["booking_id"]).select(
        "booking_id", "project_id", "resource_empno", "resource_role", "alloc_hours"
    )


SALTED_RESOURCE_JOIN_SQL = """
SELECT b.booking_id, b.project_id, r.resource_empno, r.resource_role, r.alloc_hours
FROM bookings b JOIN project_resources r ON b.project_id = r.project_id
"""


def rep_or_owner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each booking line paired with the employees who are its rep or its project's owner."""
    b = bookings(spark, data_dir).select("booking_id", "project_id", "sales_rep_empno")
    owners = source_table(spark, data_dir, "projects").select("project_id", "owner_empno")
    keyed = b.where(F.col("project_id").isNotNull())
    with_owner = shuffle_join(keyed, owners, "project_id", "left").unionByName(
        b.where(F.col("project_id").isNull()).withColumn("owner_empno", F.lit(None).cast("bigint"))
    )
    e = source_table(spark, data_dir, "employees").select("empno", "ename")
    pairs = or_join(with_owner, e, [("sales_rep_empno", "empno"), ("owner_empno", "empno")])
    return pairs.select("booking_id", "project_id", "sales_rep_empno", "owner_empno", "empno", "ename")


REP_OR_OWNER_JOIN_SQL = """
WITH b AS (
  SELECT b.booking_id, b.project_id, b.sales_rep_empno, p.owner_empno
  FROM bookings b LEFT JOIN projects p ON b.project_id = p.project_id
)
SELECT b.booking_id, b.project_id, b.sales_rep_empno, b.owner_empno, e.empno, e.ename
FROM b JOIN employees e ON e.empno = b.sales_rep_empno OR e.empno = b.owner_empno
"""


def bookings_late_arrivals(spark: SparkSession, data_dir: str, min_lag_days: int = 10) -> DataFrame:
    """Per load day: lines, lines landed at least ``min_lag_days`` after their UTC
    creation date, and the largest lag, to size reload windows.

    Re-sent copies count once (by booking_id); lines without a load day are
    left out.
    """
    lines = distinct_booking_lines(bookings(spark, data_dir), ["created_utc", "load_day"]).where(
        F.col("load_day").isNotNull()
    )
    landed = F.try_to_date(F.col("load_day").cast("string"), "yyyyMMdd")
    created = F.to_date(instant_to_utc_wallclock("created_utc"))
    lag = F.datediff(landed, created)
    return (
        lines.withColumn("lag_days", lag)
        .groupBy("load_day")
        .agg(
            F.count(F.lit(1)).alias("total_lines"),
            F.count_if(F.col("lag_days") >= min_lag_days).cast("bigint").alias("late_lines"),
            F.max("lag_days").cast("int").alias("max_lag_days"),
        )
    )


BOOKINGS_LATE_ARRIVALS_SQL = """
WITH l AS (
  SELECT DISTINCT booking_id, created_utc, load_day FROM bookings WHERE load_day IS NOT NULL
), g AS (
  SELECT load_day,
         date_diff('day', CAST(timezone('UTC', created_utc) AS DATE),
                   CAST(try_strptime(CAST(load_day AS VARCHAR), '%Y%m%d') AS DATE)) AS lag_days
  FROM l
)
SELECT load_day, COUNT(*) AS total_lines, COUNT(*) FILTER (WHERE lag_days >= 10) AS late_lines,
       CAST(MAX(lag_days) AS INTEGER) AS max_lag_days
FROM g GROUP BY load_day
"""


BOOKING_ROWS_SQL = "SELECT * FROM bookings"

ARCH_DASHBOARD_SQL = """
SELECT ato_arch_name, quote_num, SUM(total_bookings) AS TOT_BKGS, MAX(total_bookings) AS MAX_BKG,
       MIN(total_bookings) AS MIN_BKG
FROM bookings WHERE upper(trim(ato_arch_name, ' ')) = 'COLLABORATION'
GROUP BY ato_arch_name, quote_num
"""

BOOKED_TIME_NORMALISATION_SQL = """
WITH p AS (
  SELECT booking_id, booked_at_text,
         CASE WHEN regexp_full_match(booked_at_text, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(booked_at_text, '%m/%d/%Y %H:%M:%S') END AS ts
  FROM bookings)
SELECT booking_id, booked_at_text, CAST(ts AS DATE) AS booked_date, ts AS booked_ts,
       CAST(epoch(ts) AS BIGINT) AS booked_epoch_s
FROM p
"""

BOOKING_DAY_OF_WEEK_SQL = """
WITH p AS (
  SELECT booking_id,
         CAST(CASE WHEN regexp_full_match(booked_at_text, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(booked_at_text, '%m/%d/%Y %H:%M:%S') END AS DATE) AS d
  FROM bookings)
SELECT booking_id, d AS booked_date, CAST(isodow(d) AS INTEGER) AS dow FROM p
"""

LOG_SOURCE_DAY_SQL = """
SELECT booking_id, log_source_time,
       CASE WHEN length(log_source_time) >= 11
            AND regexp_full_match(substr(log_source_time, 1, 11), '[0-9]{2}-[A-Za-z]{3}-[0-9]{4}')
            THEN CAST(try_strptime(substr(log_source_time, 1, 11), '%d-%b-%Y') AS DATE) END AS log_date
FROM bookings
"""

PACIFIC_CREATED_DATE_SQL = """
SELECT booking_id, created_utc, CAST(created_utc AT TIME ZONE 'America/Los_Angeles' AS DATE) AS created_date_pst
FROM bookings
"""

EPOCH_MS_TO_DATETIME_SQL = """
WITH p AS (
  SELECT booking_id, source_epoch_ms,
         make_timestamp(CAST(floor(source_epoch_ms / 1000) AS BIGINT) * 1000000) AS ts
  FROM bookings)
SELECT booking_id, source_epoch_ms, ts AS source_ts, strftime(ts, '%Y-%m-%d %H:%M:%S') AS source_ts_text FROM p
"""

PACIFIC_DAILY_BOOKINGS_SQL = """
WITH d AS (SELECT DISTINCT * FROM bookings)
SELECT CAST(d.created_utc AT TIME ZONE 'America/Los_Angeles' AS DATE) AS created_date_pst, a.arch_name,
       SUM(d.total_bookings) AS booked_total, COUNT(DISTINCT d.booking_id) AS line_count
FROM d LEFT JOIN architectures a ON upper(trim(d.ato_arch_name, ' ')) = a.arch_name
GROUP BY 1, 2
"""

GAPLESS_ROW_NUMBERS_SQL = """
SELECT booking_id, created_utc, row_number() OVER (ORDER BY created_utc, booking_id) AS seq FROM bookings
"""

"""Multi-statement SQL load scripts run as one job."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from warehouse_kit.catalog.info import session_setting
from warehouse_kit.sources.readers import source_table
from warehouse_kit.workspace import new_workspace, quote_ident


def run_query(spark: SparkSession, sql: str, params: dict) -> DataFrame:
    """Run SQL with named parameters; column and table names bind through
    ``IDENTIFIER(:name)`` and values as ``:name``, never pasted into the text.

    A parameter the statement uses but ``params`` lacks is an error.
    """
    return spark.sql(sql, args=params)


def run_sql_job(
    spark: SparkSession, script: str, conf: Mapping[str, str] | None = None, result_table: str | None = None
) -> DataFrame:
    """Run a ``BEGIN ... END`` SQL script and return its result.

    ``conf`` settings (``SET`` does not work inside a script) apply while
    the script runs and are restored afterwards. Spark runs a script
    eagerly and hands back the rows of its last statement already gathered
    on the driver, so a script whose result can grow with the data should
    write it into a table and name that table as ``result_table``: the job
    then returns a read of the table, which stays distributed.
    """
    with ExitStack() as stack:
        for k, v in (conf or {}).items():
            stack.enter_context(session_setting(spark, k, v))
        result = spark.sql(script)
    return spark.table(result_table) if result_table else result


def daily_load_script(database: str, source_view: str) -> str:
    """A load script: build a daily totals table from the bookings; an empty
    source still leaves one row with zero counts, so the load is visible."""
    db, src = quote_ident(database), quote_ident(source_view)
    return f"""
BEGIN
  CREATE TABLE {db}.daily_bookings USING parquet AS
    SELECT load_day, COUNT(*) AS line_count, SUM(total_bookings) AS booked_total
    FROM {src} GROUP BY load_day;
  INSERT INTO {db}.daily_bookings
    SELECT NULL, 0, CAST(0 AS DECIMAL(28,2)) WHERE NOT EXISTS (SELECT 1 FROM {src});
  SELECT load_day, line_count, booked_total FROM {db}.daily_bookings;
END
"""


def sql_script_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily bookings load script with its settings; returns the daily totals."""
    ws = new_workspace(spark, "sql_script")
    view = f"bookings_{ws.database}"
    source_table(spark, data_dir, "bookings").createOrReplaceTempView(view)
    result = f"{quote_ident(ws.database)}.daily_bookings"
    loaded = run_sql_job(spark, daily_load_script(ws.database, view), {"spark.sql.shuffle.partitions": "16"}, result)
    return loaded.select("load_day", "line_count", "booked_total")


DAILY_LOAD_SCRIPT_SQL = """
SELECT load_day, COUNT(*) AS line_count, SUM(total_bookings) AS booked_total FROM bookings GROUP BY load_day
"""

"""Project jobs: the staged project-tasks refresh, per-project rollups and
taking ownership of an external project table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_kit.catalog.ddl import create_external_table, set_properties
from warehouse_kit.catalog.rewrite import make_managed, staged_refresh
from warehouse_kit.operators.joins import broadcast_join, fanout_left_join, left_join_chain
from warehouse_kit.sources.readers import source_table
from warehouse_kit.workspace import new_workspace

TASK_COLUMNS = [
    "sk_as_project_id", "project_id", "project_name", "project_status", "customer_id",
    "customer_name", "resource_empno", "resource_role", "alloc_hours",
]


def project_surrogate_key(col: str = "project_id"):
    """The digits after the ``PRJ`` prefix as BIGINT; NULL when not a whole number."""
    return F.when(F.col(col).rlike(r"^PRJ[0-9]+$"), F.substring(F.col(col), 4, 1_000_000).try_cast("bigint"))


def project_tasks(spark: SparkSession, data_dir: str, hot_rows: int = 100_000, spread: int = 64) -> DataFrame:
    """Every project with its customers and resources through two left joins.

    A project gets one row per (customer, resource) pair of its own. A
    project with ``hot_rows`` or more customer or resource rows (such as a
    house project) has its side rows spread over ``spread`` tasks and its
    left rows copied to each (``fanout_left_join``), so its pairs are made by
    many tasks, not one.
    """
    projects = source_table(spark, data_dir, "projects").select("project_id", "project_name", "project_status")
    customers = source_table(spark, data_dir, "project_customers").select("project_id", "customer_id", "customer_name")
    resources = source_table(spark, data_dir, "project_resources").select(
        "project_id", "resource_empno", "resource_role", "alloc_hours"
    )
    with_customers = fanout_left_join(projects, customers, "project_id", hot_rows, spread)
    joined = fanout_left_join(with_customers, resources, "project_id", hot_rows, spread)
    return joined.select(project_surrogate_key().alias("sk_as_project_id"), *TASK_COLUMNS[1:])


PROJECT_TASKS_SQL = """
SELECT CASE WHEN regexp_matches(p.project_id, '^PRJ[0-9]+$')
            THEN TRY_CAST(substr(p.project_id, 4) AS BIGINT) END AS sk_as_project_id,
       p.project_id, p.project_name, p.project_status, c.customer_id, c.customer_name,
       r.resource_empno, r.resource_role, r.alloc_hours
FROM projects p
LEFT JOIN project_customers c ON p.project_id = c.project_id
LEFT JOIN project_resources r ON p.project_id = r.project_id
"""


def read_properties(spark: SparkSession, path: str) -> dict[str, str]:
    """``key=value`` lines of a small properties file on any Spark file system.

    ``#`` starts a comment.
    """
    props = {}
    for row in spark.read.text(path).collect():
        line = row.value.strip()
        if not line or line.startswith("#") or "=" not in line:
            continue
        k, v = line.split("=", 1)
        props[k.strip()] = v.strip()
    return props


def run_project_tasks_refresh(spark: SparkSession, properties_path: str, job_name: str, run_time: str) -> int:
    """Batch entry point: rebuild the project-tasks target through a staged work table.

    The properties file names, under ``<job_name>.``, the source folder
    (``source.dir``), the work table and its folder (``work.table``,
    ``work.path``) and the target table and its folder (``target.table``,
    ``target.path``). The result is written to the work table (replacing any
    stale content), counted, read back and used to overwrite the target at
    its folder. A stop at any point is repaired by running the job again with
    the same arguments. Returns the number of rows loaded.
    """
    props = read_properties(spark, properties_path)

    def prop(key: str) -> str:
        full = f"{job_name}.{key}"
        if full not in props:
            raise KeyError(f"property {full} missing from {properties_path}")
        return props[full]

    stamp = dt.datetime.fromisoformat(run_time)
    rows = staged_refresh(
        spark,
        project_tasks(spark, prop("source.dir")),
        prop("target.table"),
        prop("work.table"),
        work_path=prop("work.path"),
        target_path=prop("target.path"),
    )
    set_properties(spark, prop("target.table"), {"last_run_time": stamp.isoformat(), "last_run_rows": str(rows)})
    return rows


def write_job_properties(spark: SparkSession, path: str, job_name: str, values: dict[str, str]) -> None:
    """Write a one-file properties folder readable by ``read_properties``."""
    lines = [(f"{job_name}.{k}={v}",) for k, v in values.items()]
    spark.createDataFrame(lines, "value STRING").coalesce(1).write.mode("overwrite").text(path)


def project_tasks_job_properties(spark: SparkSession, data_dir: str, job_name: str = "project_tasks") -> tuple:
    """A workspace and a properties file for one project-tasks refresh."""
    ws = new_workspace(spark, job_name)
    path = ws.folder(f"{job_name}.properties")
    write_job_properties(spark, path, job_name, {
        "source.dir": data_dir,
        "work.table": ws.table("project_tasks_work"),
        "work.path": ws.folder("project_tasks_work"),
        "target.table": ws.table("project_tasks"),
        "target.path": ws.folder("project_tasks"),
    })
    return ws, path


def project_tasks_incremental_refresh(spark: SparkSession, data_dir: str, run_time: str = "2026-01-01T02:00:00") -> DataFrame:
    """Run the staged project-tasks refresh once; returns the target read back."""
    ws, props = project_tasks_job_properties(spark, data_dir)
    run_project_tasks_refresh(spark, props, "project_tasks", run_time)
    return spark.table(ws.table("project_tasks")).select(*TASK_COLUMNS)


def project_booking_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per project: owner, booked total and lines, distinct customers, resource hours.

    Each side is aggregated per project first, so every join is one row per
    project and no booking or resource row fans out.
    """
    projects = source_table(spark, data_dir, "projects").select("project_id", "project_name", "owner_empno")
    bookings = (
        source_table(spark, data_dir, "bookings")
        .select("booking_id", "project_id", "total_bookings")
        .where(F.col("project_id").isNotNull())
        .dropDuplicates(["booking_id"])
        .groupBy("project_id")
        .agg(F.sum("total_bookings").alias("booked_total"), F.count(F.lit(1)).alias("booking_lines"))
    )
    customers = (
        source_table(spark, data_dir, "project_customers")
        .where(F.col("project_id").isNotNull())
        .groupBy("project_id")
        .agg(F.countDistinct("customer_id").alias("customer_count"))
    )
    resources = (
        source_table(spark, data_dir, "project_resources")
        .where(F.col("project_id").isNotNull())
        .dropDuplicates()
        .groupBy("project_id")
        .agg(F.sum("alloc_hours").alias("resource_hours"))
    )
    owners = source_table(spark, data_dir, "employees").select(
        F.col("empno").alias("owner_empno"), F.col("ename").alias("owner_ename")
    )
    rolled = left_join_chain(projects, [bookings, customers, resources], "project_id")
    named = broadcast_join(rolled, owners, "owner_empno", "left")
    return named.select(
        "project_id",
        "project_name",
        "owner_ename",
        "booked_total",
        F.coalesce("booking_lines", F.lit(0)).cast("bigint").alias("booking_lines"),
        F.coalesce("customer_count", F.lit(0)).cast("bigint").alias("customer_count"),
        "resource_hours",
    )


PROJECT_BOOKING_ROLLUP_SQL = """
WITH b AS (
  SELECT project_id, SUM(total_bookings) AS booked_total, COUNT(*) AS booking_lines
  FROM (SELECT DISTINCT * FROM bookings) GROUP BY project_id
), c AS (
  SELECT project_id, COUNT(DISTINCT customer_id) AS customer_count FROM project_customers GROUP BY project_id
), r AS (
  SELECT project_id, SUM(alloc_hours) AS resource_hours
  FROM (SELECT DISTINCT * FROM project_resources) GROUP BY project_id
)
SELECT p.project_id, p.project_name, e.ename AS owner_ename, b.booked_total,
       COALESCE(b.booking_lines, 0) AS booking_lines, COALESCE(c.customer_count, 0) AS customer_count,
       r.resource_hours
FROM projects p
LEFT JOIN employees e ON p.owner_empno = e.empno
LEFT JOIN b ON p.project_id = b.project_id
LEFT JOIN c ON p.project_id = c.project_id
LEFT JOIN r ON p.project_id = r.project_id
"""


def external_to_managed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declare the project master as an external table, then make it managed."""
    ws = new_workspace(spark, "to_managed")
    folder = ws.folder("projects_files")
    src = source_table(spark, data_dir, "projects")
    src.write.mode("overwrite").parquet(folder)
    table = ws.table("projects")
    create_external_table(spark, table, src.schema, folder)
    make_managed(spark, table)
    return spark.table(table)


PROJECT_ROWS_SQL = "SELECT * FROM projects"

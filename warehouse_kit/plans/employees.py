"""Staff roster jobs: salary rankings, hire dates, reporting levels, pay
reshaping, parameterised SQL, and the table-definition changes the roster
tables go through (create, insert, overwrite, add, rename, retype, move)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warehouse_kit.catalog.ddl import add_columns, create_table, rename_table
from warehouse_kit.catalog.rewrite import change_column, move_table, rename_column, replace_columns
from warehouse_kit.functions.dates import parse_pivot_year_date
from warehouse_kit.operators.hierarchy import resolve_levels, team_totals
from warehouse_kit.operators.joins import broadcast_join, cross_join
from warehouse_kit.operators.transforms import unpivot
from warehouse_kit.operators.windows import nth_highest, rank_by_counting, top_n_per_group
from warehouse_kit.plans.scripts import run_query
from warehouse_kit.sinks.writes import create_table_as, insert_append, insert_overwrite, insert_values, save_table
from warehouse_kit.sources.readers import source_table
from warehouse_kit.workspace import checkpoint_dir, new_workspace

EMP_COLUMNS = ["empno", "ename", "job", "mgr", "hiredate", "sal", "comm", "deptno"]


def employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return source_table(spark, data_dir, "employees")


def employee_salary_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary rank within department, highest first; ties share a rank and leave a gap."""
    src = employees(spark, data_dir).select("empno", "ename", "deptno", "sal")
    return rank_by_counting(src, ["deptno"], "sal", "rank")


EMPLOYEE_SALARY_RANK_SQL = """
SELECT empno, ename, deptno, sal,
       CAST(RANK() OVER (PARTITION BY deptno ORDER BY sal DESC NULLS LAST) AS INTEGER) AS rank
FROM employees
"""


def second_highest_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees holding the second-highest distinct salary of their department."""
    return nth_highest(employees(spark, data_dir).select("empno", "ename", "deptno", "sal"), ["deptno"], "sal", 2)


SECOND_HIGHEST_SALARY_SQL = """
WITH d AS (
  SELECT deptno, sal, DENSE_RANK() OVER (PARTITION BY deptno ORDER BY sal DESC) AS dr
  FROM (SELECT DISTINCT deptno, sal FROM employees WHERE sal IS NOT NULL)
)
SELECT e.empno, e.ename, e.deptno, e.sal FROM employees e
JOIN d ON e.deptno IS NOT DISTINCT FROM d.deptno AND e.sal = d.sal WHERE d.dr = 2
"""


def top_two_salaries(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """The ``n`` best-paid employees per department, ties included."""
    src = employees(spark, data_dir).select("empno", "ename", "deptno", "sal")
    return top_n_per_group(src, ["deptno"], [F.col("sal").desc_nulls_last()], n, name="rank")


TOP_TWO_SALARIES_SQL = """
SELECT * FROM (
  SELECT empno, ename, deptno, sal,
         CAST(RANK() OVER (PARTITION BY deptno ORDER BY sal DESC NULLS LAST) AS INTEGER) AS rank
  FROM employees) WHERE rank <= 2
"""


def hire_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hire date text (one-digit days, two-digit years) to a date."""
    return employees(spark, data_dir).select(
        "empno", "hiredate", parse_pivot_year_date("hiredate", 50).alias("hire_date")
    )


def employee_reporting_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level in the management chain and top manager of every employee."""
    src = employees(spark, data_dir).select("empno", "mgr")
    levels = resolve_levels(src, "empno", "mgr", "level", "top_empno", no_parent_values=(0,))
    return src.join(levels, "empno", "left").select("empno", "mgr", "level", "top_empno")


def manager_team_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every employee booked alone, and together with everyone below them in the management chain."""
    lines = source_table(spark, data_dir, "bookings").select("booking_id", F.col("sales_rep_empno").alias("empno"), "total_bookings")
    own = lines.where("empno IS NOT NULL").dropDuplicates().groupBy("empno").agg(F.sum("total_bookings").cast("decimal(28,2)").alias("own_bookings"))
    checkpoint_dir(spark)
    staff = employees(spark, data_dir).select("empno", "ename", F.when(F.col("mgr") != 0, F.col("mgr")).alias("mgr")).join(own, "empno", "left").checkpoint()
    sums = staff.select("empno", "mgr", F.lit(1).cast("bigint").alias("team_size"), F.col("own_bookings").alias("team_bookings"))
    teams = team_totals(sums, "empno", "mgr", ["team_size", "team_bookings"])
    return staff.join(teams, "empno").select("empno", "ename", "team_size", "own_bookings", F.col("team_bookings").cast("decimal(28,2)").alias("team_bookings"))


MANAGER_TEAM_BOOKINGS_SQL = """
WITH RECURSIVE team(boss, member) AS (
  SELECT empno, empno FROM employees
  UNION
  SELECT e.mgr, t.member FROM team t JOIN employees e ON e.empno = t.boss
  WHERE e.mgr <> 0 AND e.mgr IN (SELECT empno FROM employees)
),
own AS (
  SELECT sales_rep_empno AS empno, sum(total_bookings) AS amount
  FROM (SELECT DISTINCT booking_id, sales_rep_empno, total_bookings FROM bookings) GROUP BY 1
)
SELECT e.empno, e.ename, count(*), any_value(mine.amount), sum(own.amount)
FROM employees e JOIN team t ON t.boss = e.empno LEFT JOIN own ON own.empno = t.member LEFT JOIN own mine ON mine.empno = e.empno
GROUP BY 1, 2
"""


def unpivot_pay_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary and commission as (measure, amount) rows; NULL amounts kept."""
    return unpivot(employees(spark, data_dir), ["empno"], ["sal", "comm"], "measure", "amount")


UNPIVOT_PAY_COLUMNS_SQL = """
SELECT empno, 'sal' AS measure, sal AS amount FROM employees
UNION ALL SELECT empno, 'comm', comm FROM employees
"""


def parameterized_column_query(
    spark: SparkSession, data_dir: str, column1: str = "ename", column2: str = "sal", dept: int = 30
) -> DataFrame:
    """Select caller-named columns of the employees of one department."""
    view = "employees_" + new_workspace(spark, "param_query").database
    employees(spark, data_dir).createOrReplaceTempView(view)
    return run_query(
        spark,
        "SELECT IDENTIFIER(:column1), IDENTIFIER(:column2) FROM IDENTIFIER(:source) WHERE deptno = :dept",
        {"column1": column1, "column2": column2, "source": view, "dept": dept},
    )


def create_table_as_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new Parquet table of employees with their department name."""
    ws = new_workspace(spark, "ctas")
    table = ws.table("emp_dept")
    depts = source_table(spark, data_dir, "departments").select("deptno", "dname")
    query = broadcast_join(employees(spark, data_dir), depts, "deptno", "inner").select(
        "empno", "ename", "job", "deptno", "dname", "sal"
    )
    create_table_as(query, table, "parquet", view=f"ctas_{ws.database}")
    return spark.table(table)


CREATE_TABLE_AS_SELECT_SQL = """
SELECT e.empno, e.ename, e.job, e.deptno, d.dname, e.sal
FROM employees e JOIN departments d ON e.deptno = d.deptno
"""


def insert_append_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append department 30 to a table of department 10 whose columns are in another order."""
    ws = new_workspace(spark, "insert_append")
    table = ws.table("emp_pay")
    create_table(spark, table, "deptno INT, sal INT, empno BIGINT, ename STRING")
    src = employees(spark, data_dir)
    insert_append(src.where(F.col("deptno") == 10).select("deptno", "sal", "empno", "ename"), table)
    insert_append(src.where(F.col("deptno") == 30).select("empno", "ename", "sal", "deptno"), table)
    return spark.table(table)


INSERT_APPEND_SELECT_SQL = """
SELECT deptno, sal, empno, ename FROM employees WHERE deptno IN (10, 30)
"""


def insert_overwrite_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a roster table's rows with the managers, keeping its definition and comment."""
    ws = new_workspace(spark, "insert_overwrite")
    table = ws.table("emp_roster")
    src = employees(spark, data_dir)
    create_table(spark, table, src.schema, "parquet", comment="Staff roster")
    insert_append(src, table)
    insert_overwrite(src.where(F.col("job") == F.lit("MANAGER")), table)
    return spark.table(table)


INSERT_OVERWRITE_SELECT_SQL = "SELECT * FROM employees WHERE job = 'MANAGER'"


def insert_literal_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add two departments by literal rows naming only some columns."""
    ws = new_workspace(spark, "insert_values")
    table = ws.table("departments")
    create_table(spark, table, "deptno INT, dname STRING, loc STRING")
    insert_append(source_table(spark, data_dir, "departments"), table)
    insert_values(spark, table, ["deptno", "dname"], [(130, "ANALYTICS"), (140, "DATA OPS")])
    return spark.table(table)


INSERT_LITERAL_ROWS_SQL = """
SELECT deptno, dname, loc FROM departments
UNION ALL SELECT 130, 'ANALYTICS', NULL UNION ALL SELECT 140, 'DATA OPS', NULL
"""


def department_architecture_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (department, architecture) pair, the frame of a coverage report."""
    depts = source_table(spark, data_dir, "departments").select("deptno", "dname")
    arch = source_table(spark, data_dir, "architectures").select("arch_id", "arch_name")
    return cross_join(depts, arch)


DEPARTMENT_ARCHITECTURE_MATRIX_SQL = """
SELECT d.deptno, d.dname, a.arch_id, a.arch_name FROM departments d CROSS JOIN architectures a
"""


def _roster_table(spark: SparkSession, data_dir: str, job: str) -> tuple:
    ws = new_workspace(spark, job)
    table = ws.table("emp_roster")
    save_table(employees(spark, data_dir), table, fmt="parquet")
    return ws, table


def add_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add region and bonus columns to a stored roster."""
    ws, table = _roster_table(spark, data_dir, "add_columns")
    add_columns(spark, table, "region STRING, bonus INT")
    return spark.table(table)


def rename_column_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the roster's sal column to salary, keeping position and values."""
    ws, table = _roster_table(spark, data_dir, "rename_column")
    rename_column(spark, table, "sal", "salary", ws.table("emp_roster_work"))
    return spark.table(table)


def change_column_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename sal to monthly_sal as DECIMAL(12,2) in one change."""
    ws, table = _roster_table(spark, data_dir, "change_column")
    change_column(spark, table, "sal", "monthly_sal", "decimal(12,2)", ws.table("emp_roster_work"))
    return spark.table(table)


def replace_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only empno, ename, deptno and sal, in that order."""
    ws, table = _roster_table(spark, data_dir, "replace_columns")
    replace_columns(spark, table, ["empno", "ename", "deptno", "sal"], ws.table("emp_roster_work"))
    return spark.table(table)


def rename_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename emp_roster to emp_roster_old within its database."""
    ws, table = _roster_table(spark, data_dir, "rename_table")
    new_name = ws.table("emp_roster_old")
    rename_table(spark, table, new_name)
    return spark.table(new_name)


def move_table_between_databases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move a managed and an external roster table from a work to a service database."""
    work = new_workspace(spark, "work_db")
    service = new_workspace(spark, "service_db")
    src = employees(spark, data_dir)
    managed, external = work.table("emp_managed"), work.table("emp_external")
    save_table(src, managed, fmt="parquet")
    src.write.format("parquet").option("path", work.folder("emp_external_files")).saveAsTable(external)
    move_table(spark, managed, service.database)
    moved = move_table(spark, external, service.database)
    return spark.table(moved)



HIRE_DATE_PARSE_SQL = """
SELECT empno, hiredate,
       CASE WHEN regexp_full_match(hiredate, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}')
            THEN CAST(try_strptime(
                   regexp_extract(hiredate, '^([0-9]{1,2}-[A-Za-z]{3}-)', 1)
                   || CASE WHEN CAST(right(hiredate, 2) AS INTEGER) >= 50 THEN '19' ELSE '20' END
                   || right(hiredate, 2), '%d-%b-%Y') AS DATE) END AS hire_date
FROM employees
"""

EMPLOYEE_REPORTING_LEVELS_SQL = """
WITH RECURSIVE
tops AS (
  SELECT empno FROM employees
  WHERE mgr IS NULL OR mgr = 0 OR mgr NOT IN (SELECT empno FROM employees)
),
walk(empno, cur, steps) AS (
  SELECT empno, empno, 0 FROM employees
  UNION ALL
  SELECT w.empno, e.mgr, w.steps + 1 FROM walk w JOIN employees e ON e.empno = w.cur
  WHERE w.cur NOT IN (SELECT empno FROM tops) AND w.steps <= (SELECT COUNT(*) FROM employees)
)
SELECT e.empno, e.mgr, CAST(w.steps + 1 AS INTEGER) AS level, w.cur AS top_empno
FROM employees e LEFT JOIN walk w ON w.empno = e.empno AND w.cur IN (SELECT empno FROM tops)
"""

EMPLOYEE_ROWS_SQL = "SELECT * FROM employees"

ADD_COLUMNS_SQL = "SELECT *, CAST(NULL AS VARCHAR) AS region, CAST(NULL AS INTEGER) AS bonus FROM employees"

RENAME_COLUMN_SQL = "SELECT empno, ename, job, mgr, hiredate, sal AS salary, comm, deptno FROM employees"

CHANGE_COLUMN_TYPE_SQL = """
SELECT empno, ename, job, mgr, hiredate, CAST(sal AS DECIMAL(12,2)) AS monthly_sal, comm, deptno FROM employees
"""

REPLACE_COLUMNS_SQL = "SELECT empno, ename, deptno, sal FROM employees"

PARAMETERIZED_COLUMN_QUERY_SQL = "SELECT ename, sal FROM employees WHERE deptno = 30"

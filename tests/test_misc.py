"""Readers, reshaping, views, parameter binding, caching and checkpoints."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from warehouse_kit.catalog.ddl import create_database, drop_database, global_view, list_tables, temp_view
from warehouse_kit.operators.layout import cache_result, checkpoint_result, merge_partitions, partition_profile, resize_partitions
from warehouse_kit.operators.text import text_lines
from warehouse_kit.operators.transforms import cast_columns, derive_columns, format_rows, unpivot
from warehouse_kit.plans.scripts import run_query, run_sql_job
from warehouse_kit.sinks.writes import create_skewed_table, read_skewed_value
from warehouse_kit.sources.readers import read_csv_inferred, read_csv_typed, read_lines_of_files, read_recursive, read_text_fields
from warehouse_kit.workspace import new_workspace


@pytest.fixture
def ws(spark):
    return new_workspace(spark, "test_misc")


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def _write_text(path, name, text):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_text_fields_and_rendering(spark, ws):
    folder = _local(ws.folder("people"))
    # Made-up people feed lines: padded age, missing comma, extra field, empty line.
    _write_text(folder, "people.txt", "Michael, 29\nAndy,30\nJustin\nAnn,  41,extra\n\n")
    df = read_text_fields(spark, folder, "name age")
    rows = sorted((r.name, r.age) for r in df.collect())
    assert rows == sorted([("Michael", "29"), ("Andy", "30"), ("Justin", None), ("Ann", "41"), ("", None)])
    rendered = format_rows(df.where(F.col("name") == "Andy"), "Name: %s", "name").collect()
    assert rendered[0].value == "Name: Andy"


def test_csv_readers_keep_text_exactly(spark, ws):
    folder = _local(ws.folder("keys"))
    # Made-up load-key lines: leading zeros, empty key, NULL marker text, short line.
    _write_text(folder, "k.out", "T1,0007,2024-01-01 00:00:00\nT2,,x\nT3,\\N,y\nT4,0001\n")
    rows = read_csv_typed(spark, folder, "t STRING, k STRING, d STRING").collect()
    assert sorted(tuple(r) for r in rows) == sorted(
        [("T1", "0007", "2024-01-01 00:00:00"), ("T2", None, "x"), ("T3", "\\N", "y"), ("T4", "0001", None)]
    )
    counts = _local(ws.folder("counts"))
    _write_text(counts, "a.csv", "table_name,row_count,checked_at\nx,5,2024-01-02 03:04:05\ny,,2024-01-02 03:04:06\n")
    _write_text(counts, "b.csv", "table_name,row_count,checked_at\nz,7,2024-02-02 00:00:00\n")
    inferred = read_csv_inferred(spark, counts)
    assert inferred.schema.simpleString() == "struct<table_name:string,row_count:int,checked_at:timestamp>"
    assert inferred.count() == 3


def test_csv_readers_keep_blank_lines(spark, ws):
    folder = _local(ws.folder("blank_keys"))
    _write_text(folder, "k.out", "T1,1\n\nT2, 2 \n")
    rows = read_csv_typed(spark, folder, "t STRING, k STRING").collect()
    assert [tuple(r) for r in rows] == [("T1", "1"), (None, None), ("T2", " 2 ")]
    counts = _local(ws.folder("blank_counts"))
    _write_text(counts, "a.csv", "name,n\nx,5\n\n")
    assert sorted(map(str, read_csv_inferred(spark, counts).collect())) == ["Row(name='x', n=5)", "Row(name=None, n=None)"]


def test_numbered_lines_of_whole_files(spark, ws):
    folder = _local(ws.folder("tree"))
    _write_text(os.path.join(folder, "a", "b"), "f1.txt", "one\n\nthree\n")
    _write_text(folder, "f2.txt", "solo")
    got = sorted(tuple(r) for r in read_lines_of_files(spark, folder, recursive=True).collect())
    assert got == [("f1.txt", 1, "one"), ("f1.txt", 2, ""), ("f1.txt", 3, "three"), ("f2.txt", 1, "solo")]
    texts = spark.createDataFrame([(1, "a\nb"), (2, "")], "id INT, text STRING")
    assert text_lines(texts, "id", "text").count() == 3


def test_numbered_lines_of_files_read_in_many_splits(spark, ws):
    from warehouse_kit.catalog.info import session_setting

    folder = _local(ws.folder("split_lines"))
    big = "".join(f"row {i} {'x' * (i % 37)}\n" for i in range(30_000))
    _write_text(folder, "big.txt", big)
    _write_text(os.path.join(folder, "sub"), "big.txt", "same name\r\nother folder\n\n")
    _write_text(folder, "empty.txt", "")
    _write_text(folder, "last.txt", "no final break")
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "65536"):
        df = read_lines_of_files(spark, folder, recursive=True)
        assert df.rdd.getNumPartitions() > 5
        got = sorted(tuple(r) for r in df.collect())
    want = [("big.txt", i + 1, line) for i, line in enumerate(big.split("\n")[:-1])]
    want += [("big.txt", 1, "same name\r"), ("big.txt", 2, "other folder"), ("big.txt", 3, "")]
    want += [("last.txt", 1, "no final break")]
    assert got == sorted(want)


def test_recursive_read_ignores_folder_names(spark, ws):
    root = ws.folder("nested")
    spark.range(3).write.parquet(root + "/feed=x/2024/01")
    spark.range(2).write.parquet(root + "/y")
    df = read_recursive(spark, root)
    assert df.columns == ["id"] and df.count() == 5


def test_reshaping(spark):
    df = spark.createDataFrame([(1, "5", None), (2, "x", 3)], "id INT, s STRING, c INT")
    assert [r.s for r in cast_columns(df, {"s": "int"}, strict=False).orderBy("id").collect()] == [5, None]
    with pytest.raises(Exception):
        cast_columns(df, {"s": "int"}, strict=True).collect()
    out = derive_columns(df, add={"d": F.col("id") * 2}, drop=["c"], rename={"s": "text"})
    assert out.columns == ["id", "text", "d"]
    long = unpivot(df, ["id"], ["c"], "measure", "amount")
    assert long.count() == 2 and long.where(F.col("amount").isNull()).count() == 1


def test_views_and_catalog_listing(spark, ws):
    df = spark.range(4)
    temp_view(df, "only_here")
    qualified = global_view(df, "shared_everywhere")
    other = spark.newSession()
    assert other.table(qualified).count() == 4
    assert not other.catalog.tableExists("only_here")
    spark.range(1).write.saveAsTable(ws.table("alpha_one"))
    spark.range(1).write.saveAsTable(ws.table("beta_one"))
    temp_view(df, "alpha_view")
    assert [r.tableName for r in list_tables(spark, ws.database, "ALPHA*").collect()] == ["alpha_one"]
    assert list_tables(spark, ws.database, "gamma*").count() == 0
    create_database(spark, ws.database + "_extra", comment="scratch")
    drop_database(spark, ws.database + "_extra")


def test_parameters_are_bound_not_pasted(spark):
    spark.createDataFrame([(1, "a", 10), (2, "b", 30)], "empno INT, ename STRING, deptno INT").createOrReplaceTempView("emp_params")
    sql = "SELECT IDENTIFIER(:c) FROM emp_params WHERE deptno = :dept"
    assert [r.ename for r in run_query(spark, sql, {"c": "ename", "dept": 30}).collect()] == ["b"]
    # A made-up hostile value: it must be compared as text, not run as SQL.
    assert run_query(spark, sql.replace(":dept", ":name").replace("deptno", "ename"), {"c": "ename", "name": "b' OR '1'='1"}).count() == 0
    with pytest.raises(Exception):
        run_query(spark, sql, {"c": "ename"}).collect()


def test_sql_script_returns_last_result(spark, ws):
    script = f"BEGIN CREATE TABLE {ws.database}.t USING parquet AS SELECT 1 AS x; INSERT INTO {ws.database}.t VALUES (2); SELECT SUM(x) AS s FROM {ws.database}.t; END"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    assert run_sql_job(spark, script, {"spark.sql.shuffle.partitions": "3"}).first().s == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_sql_script_result_table_is_read_not_gathered(spark, ws):
    table = f"{ws.database}.totals"
    script = f"BEGIN CREATE TABLE {table} USING parquet AS SELECT id % 7 AS k, COUNT(*) AS n FROM range(1000) GROUP BY 1; END"
    result = run_sql_job(spark, script, {"spark.sql.shuffle.partitions": "3"}, table)
    assert "LocalTableScan" not in result._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.k, r.n) for r in result.collect()) == [(k, len(range(k, 1000, 7))) for k in range(7)]


def test_checkpoint_is_independent_of_sources(spark, ws):
    src = ws.folder("src")
    spark.range(10).write.parquet(src)
    kept = checkpoint_result(spark.read.parquet(src).where("id % 2 = 0"))
    spark.range(100, 103).write.mode("overwrite").parquet(src)
    assert sorted(r.id for r in kept.collect()) == [0, 2, 4, 6, 8]
    cached = cache_result(spark.range(5))
    assert cached.count() == 5
    cached.unpersist()


def test_partition_profile_and_resize(spark):
    df = spark.range(1000)
    wide = resize_partitions(df, 16, ["id"])
    assert wide.rdd.getNumPartitions() == 16
    assert merge_partitions(wide, 4).rdd.getNumPartitions() == 4
    prof = partition_profile(wide).collect()
    assert sum(r.row_count for r in prof) == 1000 and len({r.part_id for r in prof}) == len(prof)


def test_skewed_table_reads_one_slice(spark, ws):
    t = ws.table("skewed")
    df = spark.createDataFrame([(1, "-999"), (2, "-999"), (3, "007"), (4, None)], "id INT, q STRING")
    create_skewed_table(df, t, "q", ["-999"])
    heavy = read_skewed_value(spark, t, "q", "-999", ["-999"])
    plan = heavy._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(skew_slot" in plan and "= 0)" in plan
    assert sorted(r.id for r in heavy.collect()) == [1, 2]
    assert sorted((r.id, r.skew_slot) for r in spark.table(t).collect()) == [(1, 0), (2, 0), (3, -1), (4, -1)]


def test_epoch_day_ordering_is_stable():
    assert dt.date(1970, 1, 1).toordinal() - dt.date(1899, 12, 30).toordinal() == 25569

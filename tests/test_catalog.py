"""Table changes, loads and exports: rows kept or changed as asked, layout
kept, and failed changes leave the table as it was."""

import os

import pytest
from pyspark.sql import functions as F

from warehouse_kit.catalog.ddl import (
    create_external_table,
    create_table,
    drop_partitions,
    list_partitions,
    repair_partitions,
    set_location,
    table_ddl,
)
from warehouse_kit.catalog.delimited import create_delimited_table, read_delimited_table, set_null_format
from warehouse_kit.catalog.info import session_setting, table_info
from warehouse_kit.catalog.rewrite import (
    change_column,
    make_managed,
    move_table,
    rename_column,
    replace_columns,
    staged_refresh,
    update_rows,
)
from warehouse_kit.operators.layout import compact_partitions, copy_dataset, file_inventory
from warehouse_kit.sinks.exports import ExportRefused, export_delimited
from warehouse_kit.sinks.writes import (
    PartitionLoadRefused,
    append_partitioned,
    check_partition_load,
    overwrite_partitions,
    overwrite_partitions_at,
)
from warehouse_kit.workspace import new_workspace


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


@pytest.fixture
def ws(spark):
    return new_workspace(spark, "test")


def _emp(spark):
    return spark.createDataFrame(
        [(1, "A", 100, 10), (2, "B", None, 10), (3, "C", 300, None)], "empno BIGINT, ename STRING, sal INT, deptno INT"
    )


def test_rename_and_retype_keep_position_and_fail_cleanly(spark, ws):
    t = ws.table("emp")
    _emp(spark).write.saveAsTable(t)
    rename_column(spark, t, "sal", "salary", ws.table("w1"))
    assert spark.table(t).columns == ["empno", "ename", "salary", "deptno"]
    with pytest.raises(ValueError):
        rename_column(spark, t, "salary", "ename", ws.table("w2"))
    change_column(spark, t, "salary", "monthly", "decimal(12,2)", ws.table("w3"))
    assert spark.table(t).schema["monthly"].dataType.simpleString() == "decimal(12,2)"
    before = sorted(spark.table(t).collect())
    with pytest.raises(Exception):
        change_column(spark, t, "ename", "ename_int", "int", ws.table("w4"))
    assert sorted(spark.table(t).collect()) == before
    with pytest.raises(ValueError):
        replace_columns(spark, t, ["empno", "nope"], ws.table("w5"))
    replace_columns(spark, t, ["empno", "deptno"], ws.table("w6"))
    assert spark.table(t).columns == ["empno", "deptno"]


def test_update_keeps_partitioning_and_rows(spark, ws):
    t = ws.table("arch")
    df = spark.createDataFrame(
        [(1, " iot ", 1), (1, " iot ", 1), (2, "IOT\t", 2), (3, None, None)], "id INT, name STRING, day INT"
    )
    append_partitioned(df, t, ["day"])
    canon = F.upper(F.trim("name"))
    update_rows(spark, t, canon != F.col("name"), {"name": canon}, ws.table("arch_work"))
    assert table_info(spark, t).partition_by == ["day"]
    got = sorted((r.id, r.name, r.day) for r in spark.table(t).collect())
    assert got == sorted([(1, "IOT", 1), (1, "IOT", 1), (2, "IOT\t", 2), (3, None, None)])


def test_update_rewrites_only_partitions_with_matches(spark, ws):
    t = ws.table("days")
    rows = [(i, "x" if i % 10 else "fix me", i % 5) for i in range(1, 51)] + [(0, "y", None)]
    append_partitioned(spark.createDataFrame(rows, "id INT, name STRING, day INT"), t, ["day"])

    def files():
        got = spark.table(t).select("day", F.col("_metadata.file_path").alias("f")).distinct().collect()
        return {(r.day, r.f) for r in got}

    before = files()
    # Rows 10, 20, ... all sit in day 0.
    rewritten = update_rows(spark, t, F.col("name") == "fix me", {"name": F.lit("fixed")}, ws.table("days_work"))
    after = files()
    assert rewritten == sum(1 for r in rows if r[2] == 0)
    assert {x for x in before if x[0] != 0} == {x for x in after if x[0] != 0}
    assert not {x for x in before if x[0] == 0} & {x for x in after if x[0] == 0}
    want = sorted((i, "fixed" if n == "fix me" else n, d) for i, n, d in rows)
    assert sorted(tuple(r) for r in spark.table(t).select("id", "name", "day").collect()) == want


def test_update_on_two_partition_columns_with_null_values(spark, ws):
    t = ws.table("two_keys")
    rows = [(i, "old" if i % 7 == 0 else "keep", i % 3, None if i % 4 == 0 else f"r{i % 4}") for i in range(84)]
    df = spark.createDataFrame(rows, "id INT, v STRING, a INT, b STRING")
    append_partitioned(df, t, ["a", "b"])

    def files():
        got = spark.table(t).select("a", "b", F.col("_metadata.file_path").alias("f")).distinct().collect()
        return {(r.a, r.b, r.f) for r in got}

    before = files()
    rewritten = update_rows(spark, t, (F.col("v") == "old") & (F.col("a") == 0), {"v": F.lit("new")}, ws.table("two_keys_work"))
    touched = {(a, b) for i, v, a, b in rows if v == "old" and a == 0}
    assert rewritten == sum(1 for r in rows if (r[2], r[3]) in touched)
    after = files()
    assert {x for x in before if x[:2] not in touched} == {x for x in after if x[:2] not in touched}
    want = sorted((i, "new" if v == "old" and a == 0 else v, a, b) for i, v, a, b in rows)
    assert sorted(tuple(r) for r in spark.table(t).select("id", "v", "a", "b").collect()) == want


def test_staged_refresh_failure_leaves_target(spark, ws):
    t = ws.table("target")
    spark.range(5).write.saveAsTable(t)
    bad = spark.range(3).select(F.assert_true(F.col("id") < 0).alias("id"))
    with pytest.raises(Exception):
        staged_refresh(spark, bad, t, ws.table("target_work"))
    assert spark.table(t).count() == 5


def test_overwrite_only_present_partitions(spark, ws):
    t = ws.table("days")
    df = spark.createDataFrame([(1, 1), (2, 1), (3, 2), (4, None)], "id INT, day INT")
    append_partitioned(df, t, ["day"])
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    overwrite_partitions(spark.createDataFrame([(9, 1)], "id INT, day INT"), t, ["day"])
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == before
    got = sorted((r.id, -1 if r.day is None else r.day) for r in spark.table(t).collect())
    assert got == [(3, 2), (4, -1), (9, 1)]


def test_path_overwrite_keeps_other_partitions(spark, ws):
    path = ws.folder("p")
    spark.createDataFrame([(1, 1), (2, 2)], "id INT, day INT").write.partitionBy("day").parquet(path)
    overwrite_partitions_at(spark.createDataFrame([(5, 2)], "id INT, day INT"), path, ["day"])
    assert sorted((r.id, r.day) for r in spark.read.parquet(path).collect()) == [(1, 1), (5, 2)]


def test_drop_default_partition_and_repair_skips_bad_folders(spark, ws):
    folder = ws.folder("days")
    t = ws.table("days")
    create_table(spark, t, "id INT, day INT", path=folder, partition_by=["day"])
    spark.createDataFrame([(1, 1), (2, None), (3, 3)], "id INT, day INT").write.mode("append").partitionBy("day").parquet(folder)
    spark.createDataFrame([(7,)], "id INT").write.parquet(folder + "/day=notaday")
    spark.createDataFrame([(8,)], "id INT").write.parquet(folder + "/tmp_copy")
    repair_partitions(spark, t)
    repair_partitions(spark, t)
    assert sorted(r.id for r in spark.table(t).collect()) == [1, 2, 3]
    drop_partitions(spark, t, [{"day": None}, {"day": 3}])
    assert [r.id for r in spark.table(t).collect()] == [1]
    assert spark.table(t).schema["day"].dataType.simpleString() == "int"
    assert len(list_partitions(spark, t)) == 1


def test_partition_guard_refuses_and_writes_nothing(spark):
    df = spark.range(30).withColumn("day", F.col("id") % 10)
    with pytest.raises(PartitionLoadRefused, match="max_partitions=5"):
        check_partition_load(df, ["day"], max_partitions=5)
    with pytest.raises(PartitionLoadRefused):
        check_partition_load(df.limit(0), ["day"])
    assert check_partition_load(df, ["day"], max_partitions=10).count() == 10


def test_delimited_table_null_marker(spark, ws):
    folder = ws.folder("lines")
    # Made-up claim extract lines, including short and malformed ones.
    lines = ["000123|1|2024-01-02 03:04:05|PAID|1.5", "000124|x|\\N||", "000125|2"]
    spark.createDataFrame([(x,) for x in lines], "value STRING").coalesce(1).write.text(folder)
    t = ws.table("claims")
    create_delimited_table(spark, t, folder, "a STRING, b STRING, c STRING, d STRING, e STRING", "|")
    raw = {r.a: r for r in read_delimited_table(spark, t).collect()}
    assert raw["000124"].c == "\\N"
    set_null_format(spark, t, "\\N")
    got = {r.a: r for r in read_delimited_table(spark, t).collect()}
    assert got["000124"].c is None and got["000124"].d == "" and got["000125"].c is None
    typed = ws.table("typed")
    create_delimited_table(spark, typed, folder, "a STRING, b INT, c TIMESTAMP_NTZ, d STRING, e DECIMAL(18,2)", "|", "\\N")
    rows = {r.a: r for r in read_delimited_table(spark, typed).collect()}
    assert rows["000124"].b is None and rows["000123"].b == 1 and str(rows["000123"].e) == "1.50"


def test_export_refuses_separator_and_round_trips(spark, ws):
    path = ws.folder("export")
    bad = spark.createDataFrame([("a|b",)], "s STRING")
    with pytest.raises(ExportRefused):
        export_delimited(bad, path)
    assert not os.path.exists(_local(path))
    df = spark.createDataFrame([(1, " x\t", None), (-2, "", 3.5)], "i BIGINT, s STRING, d DOUBLE")
    export_delimited(df, path)
    assert sorted(r.value for r in spark.read.text(path).collect()) == sorted(["1| x\t|\\N", "-2||3.5"])


def test_compaction_lowers_file_count_and_keeps_rows(spark, ws):
    path = ws.folder("small")
    df = spark.range(2000).select("id", (F.col("id") % 3).alias("day"))
    df.repartition(8).write.partitionBy("day").parquet(path)
    before = {r.day: r.file_count for r in file_inventory(spark.read.parquet(path), ["day"]).collect()}
    compact_partitions(spark, path, "day", ws.folder("staging"))
    after = {r.day: r.file_count for r in file_inventory(spark.read.parquet(path), ["day"]).collect()}
    assert all(after[d] <= 2 and after[d] < before[d] for d in before)
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == list(range(2000))


def test_copy_replaces_destination(spark, ws):
    dst = ws.folder("dst")
    spark.createDataFrame([("stale",)], "x STRING").write.parquet(dst)
    src = spark.createDataFrame([(1, 1), (1, 1), (2, None)], "id INT, day INT")
    copy = copy_dataset(src, dst, ["day"])
    assert sorted((r.id, r.day or 0) for r in copy.collect()) == [(1, 1), (1, 1), (2, 0)]


def test_copy_reads_its_source_for_the_layout_and_for_the_copy_only(spark, ws):
    read = spark.sparkContext.accumulator(0)

    def seen(batches):
        for rows in batches:
            read.add(len(rows))
            yield rows

    src = spark.range(300).selectExpr("id", "CAST(id % 100 AS INT) AS day").mapInPandas(seen, "id bigint, day int")
    assert copy_dataset(src, ws.folder("watched"), ["day"]).count() == 300
    assert read.value == 2 * 300


def test_copy_of_no_rows_and_of_one_hot_day(spark, ws):
    rows = spark.range(0, 900, 1, 4).selectExpr("id % 50 AS id", "IF(id % 9 = 0, 5, NULL) AS day")
    for name, src in (("none", rows.where("id < 0")), ("no_frame", spark.createDataFrame([], rows.schema)), ("hot", rows)):
        for by in (["day"], []):
            copy = copy_dataset(src, ws.folder(f"{name}_{len(by)}"), by)
            assert copy.schema == src.schema and copy.exceptAll(src).isEmpty() and src.exceptAll(copy).isEmpty()


def test_copy_that_lacks_a_row_is_refused(spark, ws, monkeypatch):
    from warehouse_kit.sinks import writes

    spread = writes.spread_by_key
    monkeypatch.setattr(writes, "spread_by_key", lambda df, *args, **more: spread(df, *args, **more).where("id <> 3"))
    with pytest.raises(RuntimeError, match="differs from its source"):
        copy_dataset(spark.range(9).selectExpr("id", "id % 2 AS day"), ws.folder("lossy"), ["day"])


def test_show_create_table_recreates_layout(spark, ws):
    t = ws.table("b")
    spark.createDataFrame([(1, "q", 5)], "id BIGINT, quote STRING, day INT").write.partitionBy("day").bucketBy(4, "quote").saveAsTable(t)
    stmt = table_ddl(spark, t, as_name="b_copy")
    other = new_workspace(spark, "empty")
    spark.catalog.setCurrentDatabase(other.database)
    try:
        spark.sql(stmt)
        info = table_info(spark, other.table("b_copy"))
    finally:
        spark.catalog.setCurrentDatabase("default")
    assert info.partition_by == ["day"] and info.bucket_by == ["quote"] and info.num_buckets == 4
    assert spark.table(other.table("b_copy")).columns == ["id", "quote", "day"]


def test_show_create_table_result_needs_no_python_worker(spark, ws):
    from warehouse_kit.plans.booking_tables import show_create_table_job

    lines = spark.createDataFrame([("007", 20250101), ("007", 20250101), ("-999", None)], "quote_num STRING, load_day INT")
    lines.write.parquet(ws.folder("feeds") + "/bookings.parquet")
    told = show_create_table_job(spark, ws.folder("feeds"))
    assert told.columns == ["createtab_stmt"] and "INTO 256 BUCKETS" in told.first()[0] and told.count() == 1
    assert "ExistingRDD" not in told._jdf.queryExecution().executedPlan().toString()


def test_buckets_of_a_partition_are_written_together(spark, ws):
    from warehouse_kit.sinks.writes import create_bucketed_table

    rows = spark.range(4800).selectExpr("id", "CAST(id % 97 AS STRING) AS quote", "CAST(nullif(id % 12, 0) AS INT) AS day")
    one_key = spark.range(4800).selectExpr("id", "'q' AS quote", "1 AS day")
    writers = {}
    for name, df in (("spread", rows), ("one_key", one_key)):
        create_bucketed_table(df, ws.table(name), ["quote"], 16, partition_by=["day"])
        stored = spark.table(ws.table(name))
        assert stored.count() == 4800 and stored.exceptAll(df).isEmpty()
        task = F.regexp_extract("_metadata.file_name", "^part-([0-9]+)", 1)
        writers[name] = stored.select("day", task.alias("task")).distinct().count()
    # Each of the 8 tasks fills whole days, but for those at the ends of its range.
    assert writers["spread"] <= 12 + 8
    assert writers["one_key"] > 4


def test_row_fingerprint_sees_moved_nulls_lost_and_extra_rows(spark):
    from warehouse_kit.operators.layout import row_fingerprint

    schema = "a STRING, b STRING, n INT"
    base = [("x", None, 1), (None, "x", 1), ("y", "y", None), ("y", "y", None)]
    fp = row_fingerprint(spark.createDataFrame(base, schema))
    assert fp == row_fingerprint(spark.createDataFrame(list(reversed(base)), schema).repartition(3))
    for changed in (
        [("x", None, 1), ("x", None, 1), ("y", "y", None), ("y", "y", None)],
        base[:3],
        base + [("z", None, 0)],
        [(None, "x", 1), (None, "x", 1), ("y", "y", None), ("y", "y", None)],
    ):
        assert row_fingerprint(spark.createDataFrame(changed, schema)) != fp
    assert row_fingerprint(spark.createDataFrame([], schema))[0] == 0


def test_refresh_that_fails_late_keeps_the_old_rows(spark, ws, monkeypatch):
    from warehouse_kit.catalog import rewrite

    t = ws.table("own")
    spark.range(5).write.saveAsTable(t)
    spark.sql(f"COMMENT ON TABLE {t} IS 'five rows'")
    real = rewrite.rename_table

    def fail_on_copy(spark, table, new_name):
        if "__new_" in table:
            raise OSError("stopped")
        real(spark, table, new_name)

    monkeypatch.setattr(rewrite, "rename_table", fail_on_copy)
    with pytest.raises(OSError):
        staged_refresh(spark, spark.table(t).where("id < 3"), t, ws.table("own_work"))
    assert spark.table(t).count() == 5
    monkeypatch.undo()
    staged_refresh(spark, spark.table(t).where("id < 3"), t, ws.table("own_work"))
    assert sorted(r.id for r in spark.table(t).collect()) == [0, 1, 2]
    assert table_info(spark, t).comment == "five rows"
    assert [r.tableName for r in spark.sql(f"SHOW TABLES IN {ws.database}").collect()] == ["own"]


def test_refresh_stopped_in_the_overwrite_is_finished_from_its_work_table(spark, ws, monkeypatch):
    from warehouse_kit.sinks import writes

    t = ws.table("outside")
    spark.range(6).write.option("path", ws.folder("outside")).saveAsTable(t)
    real = writes.insert_overwrite

    def stop_half_way(df, table):
        real(df.where("id < 1"), table)
        raise OSError("stopped")

    monkeypatch.setattr(writes, "insert_overwrite", stop_half_way)
    with pytest.raises(OSError):
        staged_refresh(spark, spark.table(t).where("id < 4"), t, ws.table("outside_work"))
    monkeypatch.undo()
    assert spark.table(t).count() == 1
    try:
        staged_refresh(spark, spark.table(t).where("id < 4"), t, ws.table("outside_work"))
    except Exception:  # planned on files that the finished refresh replaced
        staged_refresh(spark, spark.table(t).where("id < 4"), t, ws.table("outside_work"))
    assert sorted(r.id for r in spark.table(t).collect()) == [0, 1, 2, 3]


def test_changes_keep_comment_and_properties(spark, ws):
    t = ws.table("noted")
    create_table(spark, t, "id INT, day INT", comment="kept", properties={"team": "sales"}, partition_by=["day"])
    spark.createDataFrame([(1, 1), (2, None)], "id INT, day INT").write.insertInto(t)
    rename_column(spark, t, "id", "number", ws.table("w"))
    info = table_info(spark, t)
    assert info.comment == "kept" and info.properties["team"] == "sales" and info.partition_by == ["day"]
    assert sorted(r.number for r in spark.table(t).collect()) == [1, 2]


def test_moved_tables_read_the_same(spark, ws):
    other = new_workspace(spark, "moved")
    piped = ws.table("piped")
    rows = [("a b", 1), (None, 2)]
    df = spark.createDataFrame(rows, "name STRING, n INT")
    df.write.format("csv").options(sep="|", header=True).option("path", ws.folder("piped")).saveAsTable(piped)
    moved = move_table(spark, piped, other.database)
    assert sorted(map(str, spark.table(moved).collect())) == sorted(map(str, df.collect()))
    days = ws.table("days")
    create_table(spark, days, "id INT, day STRING", partition_by=["day"], comment="by day")
    spark.createDataFrame([(1, "007"), (2, "a b:c"), (3, None)], "id INT, day STRING").write.insertInto(days)
    moved = move_table(spark, days, other.database)
    assert sorted((r.id, r.day) for r in spark.table(moved).collect()) == [(1, "007"), (2, "a b:c"), (3, None)]
    assert table_info(spark, moved).comment == "by day" and not spark.catalog.tableExists(days)


@pytest.mark.parametrize("by", [[], ["day"]])
def test_external_table_becomes_managed(spark, ws, by):
    t = ws.table("outside")
    rows = [(1, "007"), (2, "a b:c"), (3, None)]
    spark.createDataFrame(rows, "id INT, day STRING").write.partitionBy(*by).option("path", ws.folder("files")).saveAsTable(t)
    assert make_managed(spark, t) == 3
    assert not table_info(spark, t).is_external and table_info(spark, t).partition_by == by
    assert sorted((r.id, r.day) for r in spark.table(t).collect()) == rows


def test_text_partitions_survive_repair_relocation_and_copy(spark, ws):
    rows = [(1, "007"), (2, "a b:c"), (3, "1+1=2%"), (4, None)]
    df = spark.createDataFrame(rows, "id INT, day STRING")
    df.write.partitionBy("day").parquet(ws.folder("first"))
    df.where("id = 2").write.partitionBy("day").parquet(ws.folder("first") + "/tmp_copy")
    t = ws.table("days")
    create_external_table(spark, t, df.schema, ws.folder("first"), partition_by=["day"])
    assert sorted((r.id, r.day) for r in spark.table(t).collect()) == rows
    df.where("id = 2").write.partitionBy("day").parquet(ws.folder("second"))
    set_location(spark, t, ws.folder("second"))
    assert [(r.id, r.day) for r in spark.table(t).collect()] == [(2, "a b:c")]
    copy = copy_dataset(df.where("id < 2"), ws.folder("copy"), ["day"])
    assert [(r.id, r.day) for r in copy.collect()] == [(1, "007")]


def test_compaction_of_files_read_in_many_splits(spark, ws):
    path = ws.folder("groups")
    df = spark.range(60_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("x"), F.lit(1).alias("day"))
    df.repartition(6).write.option("parquet.block.size", 100_000).partitionBy("day").parquet(path)
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "200000"):
        compact_partitions(spark, path, "day", ws.folder("staging"), target_bytes=2_000_000)
    after = file_inventory(spark.read.parquet(path), ["day"]).first()
    assert after.row_count == 60_000 and after.file_count <= 4


def _steps_of_a_switch():
    from warehouse_kit.catalog import switch

    return [(switch, name) for name in ("create_table", "partition_values", "set_properties", "_add_empty", "_catalog", "_drop_empty", "drop_table")]


@pytest.mark.parametrize("step", range(7))
def test_readers_find_old_or_new_rows_wherever_a_change_stops(spark, ws, monkeypatch, step):
    t = ws.table(f"switched_{step}")
    rows = [(i, i % 4 if i % 5 else None) for i in range(40)]
    append_partitioned(spark.createDataFrame(rows, "id INT, day INT"), t, ["day"])
    old = sorted(rows, key=str)
    new = sorted([(i, 7 if d is None else d) for i, d in rows if d != 3] + [(i, 3) for i, d in rows if d == 3], key=str)
    module, name = _steps_of_a_switch()[step]

    def stop(*args, **kwargs):
        raise ConnectionError("the job was stopped here")

    def change():
        update_rows(spark, t, F.col("day").isNull(), {"day": F.lit(7)}, ws.table("switched_work"))

    with monkeypatch.context() as patched:
        patched.setattr(module, name, stop)
        with pytest.raises(ConnectionError):
            change()
        found = sorted([tuple(r) for r in spark.table(t).select("id", "day").collect()], key=str)
        assert found in (old, new)
    change()
    # A further change also drops what a stopped one left without rows.
    update_rows(spark, t, F.col("id") == 1, {"id": F.lit(1)}, ws.table("switched_work"))
    assert sorted([tuple(r) for r in spark.table(t).select("id", "day").collect()], key=str) == new
    assert sorted(r[0] for r in spark.sql(f"SHOW PARTITIONS {t}").collect()) == [f"day={d}" for d in (0, 1, 2, 3, 7)]


def test_a_moved_table_keeps_its_switched_partitions(spark, ws):
    t = ws.table("moved_after_change")
    spark.range(20).selectExpr("id", "id % 3 AS day").write.partitionBy("day").option("path", ws.folder("moved_after_change")).saveAsTable(t)
    update_rows(spark, t, F.col("id") < 9, {"id": F.col("id") + 100}, ws.table("w"))
    want = sorted(spark.table(t).collect())
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {ws.database}_service")
    assert sorted(spark.table(move_table(spark, t, f"{ws.database}_service")).collect()) == want

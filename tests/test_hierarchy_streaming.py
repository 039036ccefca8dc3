"""Reporting levels against a brute-force walk, and the streaming jobs on
small landed batches, including a restart."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from warehouse_kit.operators.hierarchy import resolve_levels
from warehouse_kit.operators import versions
from warehouse_kit.operators.versions import latest_versions, merge_latest_into
from warehouse_kit.streaming.arch_totals import run_arch_totals
from warehouse_kit.streaming.claim_state import run_claim_state
from warehouse_kit.streaming.landing_ingest import run_claim_ingest
from warehouse_kit.workspace import new_workspace


def _brute_levels(rows):
    ids = {e for e, _ in rows}
    parent = dict(rows)
    out = {}
    for e, _ in rows:
        seen, cur, level = set(), e, 1
        while True:
            p = parent[cur]
            if p is None or p == 0 or p not in ids:
                out[e] = (level, cur)
                break
            if cur in seen:
                out[e] = (None, None)
                break
            seen.add(cur)
            cur, level = p, level + 1
    return out


def test_levels_long_chains_loops_and_orphans(spark):
    rows = [(1, 0), (2, 1), (3, 2), (4, 99), (5, 5), (6, 7), (7, 6), (8, 6), (9, None)]
    rows += [(100 + i, 100 + i - 1 if i else 0) for i in range(40)]
    df = spark.createDataFrame(rows, "empno BIGINT, mgr BIGINT")
    got = {r.empno: (r.level, r.top_id) for r in resolve_levels(df, "empno", "mgr").collect()}
    assert got == _brute_levels(rows)


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_arch_totals_stream_counts_each_line_once_across_restart(spark):
    ws = new_workspace(spark, "test_stream")
    batches = [
        [(1, " iot ", "10.00"), (2, "IOT", "5.00")],
        [(1, " iot ", "10.00"), (3, "iot\t", "1.00"), (4, None, None)],
        [(2, "IOT", "5.00"), (5, "Mobility", "2.50")],
    ]
    arch = spark.createDataFrame([("IOT",), ("MOBILITY",)], "arch_name STRING")
    src = ws.folder("src")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, "booking_id BIGINT, ato_arch_name STRING, total_bookings STRING").select(
            "booking_id", "ato_arch_name", F.col("total_bookings").cast("decimal(18,2)").alias("total_bookings")
        ).coalesce(1).write.mode("append").parquet(src)
        run_arch_totals(spark, src, spark.read.parquet(src).schema, arch, ws.folder("out"), ws.folder("ck"), 1)
    got = {r.arch_name: (str(r.booked_total) if r.booked_total is not None else None, r.line_count)
           for r in spark.read.parquet(ws.folder("out")).collect()}
    assert got == {"IOT": ("15.00", 2), "MOBILITY": ("2.50", 1), None: ("1.00", 2)}


def test_claim_state_stream_equals_batch_latest(spark):
    ws = new_workspace(spark, "test_claims")
    t = [dt.datetime(2024, 1, d) for d in range(1, 6)]
    rows = [("001", 1, t[2], "PAID"), ("001", 1, t[4], "VOID"), ("001", 1, t[4], "VOID"), ("001", 1, t[1], "NEW"),
            ("002", 1, t[0], "A"), ("002", 1, t[0], "B"), ("003", 2, t[3], None)]
    df = spark.createDataFrame(rows, "claim_nbr STRING, claim_sqnc_nbr INT, load_dtm TIMESTAMP_NTZ, status STRING")
    src = ws.folder("src")
    for i in (1, 3, 0, 2, 4, 5, 6):
        df.limit(0).unionByName(spark.createDataFrame([rows[i]], df.schema)).coalesce(1).write.mode("append").parquet(src)
    for _ in range(2):
        run_claim_state(spark, src, df.schema, ws.folder("state"), ws.folder("stage"), ws.folder("ck"),
                        ["claim_nbr", "claim_sqnc_nbr"], buckets=4, files_per_batch=2)
    got = spark.read.parquet(ws.folder("state")).select(*df.columns)
    want = latest_versions(df, ["claim_nbr", "claim_sqnc_nbr"], "load_dtm")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_merge_stopped_while_replacing_buckets_loses_nothing(spark, monkeypatch):
    ws = new_workspace(spark, "test_stopped_merge")
    target, staging = _local(ws.folder("state")), ws.folder("stage")
    old = spark.range(40).select("id", F.lit(1).alias("version"))
    new = spark.range(20).select("id", F.lit(2).alias("version"))
    merge_latest_into(spark, old, target, staging, ["id"], "version", 4)

    def stop_between_delete_and_rename(*args):
        os.rename(f"{target}/record_bucket=1", ws.folder("lost").removeprefix("file:"))
        raise OSError("stopped")

    monkeypatch.setattr(versions, "_replace_buckets", stop_between_delete_and_rename)
    with pytest.raises(OSError):
        merge_latest_into(spark, new, target, staging, ["id"], "version", 4)
    monkeypatch.undo()
    merge_latest_into(spark, new, target, staging, ["id"], "version", 4)
    got = sorted((r.id, r.version) for r in spark.read.parquet(target).collect())
    assert got == [(i, 2 if i < 20 else 1) for i in range(40)]


def test_landing_ingest_quarantines_bad_lines_once(spark):
    ws = new_workspace(spark, "test_ingest")
    watch = _local(ws.folder("watch"))
    os.makedirs(watch)
    # Made-up claim extract files: good lines, NULL markers and malformed lines.
    with open(os.path.join(watch, "a.dat"), "w") as fh:
        fh.write("000001|1|2024-01-02 03:04:05|PAID|1.50\n000002|x|2024-01-02 03:04:05|PAID|1\n\\N|\\N|\\N|\\N|\\N\n")
    run_claim_ingest(spark, ws.folder("watch"), ws.folder("ok"), ws.folder("bad"), ws.folder("ck"))
    with open(os.path.join(watch, "b.dat"), "w") as fh:
        fh.write("000003|2\n000004|2|2024-13-01 00:00:00|PAID|1\n000005|3|2024-02-02 00:00:00|DENIED|2.25\n")
    run_claim_ingest(spark, ws.folder("watch"), ws.folder("ok"), ws.folder("bad"), ws.folder("ck"))
    run_claim_ingest(spark, ws.folder("watch"), ws.folder("ok"), ws.folder("bad"), ws.folder("ck"))
    ok = sorted((r.file_name, r.line_no) for r in spark.read.parquet(ws.folder("ok")).collect())
    bad = sorted((r.file_name, r.line_no) for r in spark.read.parquet(ws.folder("bad")).collect())
    assert ok == [("a.dat", 1), ("a.dat", 3), ("b.dat", 3)]
    assert bad == [("a.dat", 2), ("b.dat", 1), ("b.dat", 2)]


def test_landing_ingest_numbers_lines_of_a_file_read_in_many_splits(spark):
    from warehouse_kit.catalog.info import session_setting

    ws = new_workspace(spark, "test_ingest_splits")
    watch = _local(ws.folder("watch"))
    os.makedirs(watch)
    # Made-up claim extract: every 9th line has a bad amount.
    lines = [f"{i:012d}|1|2024-01-02 03:04:05|PAID|{'oops' if i % 9 == 0 else '1.25'}" for i in range(1, 4001)]
    with open(os.path.join(watch, "big.dat"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "16384"):
        run_claim_ingest(spark, ws.folder("watch"), ws.folder("ok"), ws.folder("bad"), ws.folder("ck"))
    ok = spark.read.parquet(ws.folder("ok")).select("line_no", "claim_nbr").collect()
    bad = sorted(r.line_no for r in spark.read.parquet(ws.folder("bad")).collect())
    assert sorted((r.line_no, r.claim_nbr) for r in ok) == [(i, f"{i:012d}") for i in range(1, 4001) if i % 9]
    assert bad == [i for i in range(1, 4001) if i % 9 == 0]

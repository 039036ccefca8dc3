"""Stored results that follow the loads, on small loads made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from warehouse_kit.catalog.ddl import create_partitioned_table
from warehouse_kit.catalog.switch import partition_locations
from warehouse_kit.plans import late_loads
from warehouse_kit.workspace import new_workspace

LINES = "booking_id bigint, created_date_pst date, arch_name string, total_bookings decimal(18,2)"


@pytest.fixture
def totals(spark):
    ws = new_workspace(spark, "late_loads_test")
    lines, daily = ws.table("lines"), ws.table("daily")
    create_partitioned_table(spark, lines, "booking_id BIGINT, arch_name STRING, total_bookings DECIMAL(18,2), created_date_pst DATE", ["created_date_pst"])
    create_partitioned_table(spark, daily, "arch_name STRING, booked_total DECIMAL(28,2), line_count BIGINT, created_date_pst DATE", ["created_date_pst"])
    return lines, daily


def test_late_lines_change_only_their_dates_and_a_second_run_nothing(spark, totals, monkeypatch):
    lines, daily = totals
    one, two, three = (dt.date(2025, 1, d) for d in (1, 2, 3))
    first = spark.createDataFrame([(1, one, "A", Decimal(5)), (2, two, "A", None), (3, two, "B", Decimal(7))], LINES)
    late = spark.createDataFrame([(3, two, "B", Decimal(7)), (4, two, "B", Decimal(1)), (5, three, None, Decimal(2)), (6, None, "A", Decimal(3))], LINES)
    late_loads.refresh_daily_totals(spark, first, lines, daily)
    before, files = sorted(spark.table(daily).collect(), key=str), partition_locations(spark, daily)

    def stop(*args, **kwargs):
        raise ConnectionError("the job was stopped here")

    # The lines are stored, but the run ends before the totals are.
    replace = late_loads.replace_partitions
    with monkeypatch.context() as patched:
        patched.setattr(late_loads, "replace_partitions", lambda df, table: stop() if table == daily else replace(df, table))
        with pytest.raises(ConnectionError):
            late_loads.refresh_daily_totals(spark, late, lines, daily)
    assert sorted(spark.table(daily).collect(), key=str) == before

    expected = {(one, "A", 5, 1), (two, "A", None, 1), (two, "B", 8, 2), (three, None, 2, 1), (None, "A", 3, 1)}
    for _ in range(2):
        assert late_loads.refresh_daily_totals(spark, late, lines, daily) == 3
        rows = spark.table(daily).select("created_date_pst", "arch_name", "booked_total", "line_count").collect()
        assert len(rows) == len(expected) and set(map(tuple, rows)) == expected
    after = partition_locations(spark, daily)
    assert after[("2025-01-01",)] == files[("2025-01-01",)] and after[("2025-01-02",)] != files[("2025-01-02",)]
    assert late_loads.refresh_daily_totals(spark, late.limit(0), lines, daily) == 0


def test_quote_keys_last_and_lines_carry_them(spark):
    ws = new_workspace(spark, "quote_keys_test")
    keys, lines = ws.table("keys"), ws.table("lines")
    create_partitioned_table(spark, keys, "quote_num STRING, quote_key BIGINT, first_load INT", ["first_load"])
    create_partitioned_table(spark, lines, "booking_id BIGINT, quote_num STRING, quote_key BIGINT, load INT", ["load"])
    loads = [[(1, "-999"), (1, "-999"), (2, "007")], [(3, "7"), (4, "007"), (5, "-999")]]
    seen = {}
    # Both loads, then both again.
    for number, rows in [*enumerate(loads, 1), *enumerate(loads, 1)]:
        late_loads.assign_quote_keys(spark, spark.createDataFrame(rows, "booking_id bigint, quote_num string"), number, keys, lines)
        found = {r.quote_num: r.quote_key for r in spark.table(keys).collect()}
        assert seen.items() <= found.items() and len(set(found.values())) == len(found) == spark.table(keys).count()
        seen = found
    assert seen["7"] > max(seen["-999"], seen["007"]) > 0
    stored = sorted((r.booking_id, r.quote_num, r.quote_key) for r in spark.table(lines).collect())
    assert stored == sorted((i, q, seen[q]) for rows in loads for i, q in rows)


@pytest.fixture
def quote_tables(spark):
    ws = new_workspace(spark, "quote_keys_test")
    keys, lines = ws.table("keys"), ws.table("lines")
    create_partitioned_table(spark, keys, "quote_num STRING, quote_key BIGINT, first_load INT", ["first_load"])
    create_partitioned_table(spark, lines, "booking_id BIGINT, quote_num STRING, quote_key BIGINT, load INT", ["load"])
    return keys, lines


def test_lines_without_quote_and_a_load_without_lines(spark, quote_tables):
    keys, lines = quote_tables
    rows = [(1, None), (1, None), (2, "a/b=c"), (2, "a/b=c"), (3, "")]
    load = spark.createDataFrame(rows, "booking_id bigint, quote_num string")
    late_loads.assign_quote_keys(spark, load, 1, keys, lines)
    key_of = {r.quote_num: r.quote_key for r in spark.table(keys).collect()}
    assert set(key_of) == {None, "a/b=c", ""}
    # A line without a quote has no key to be found by.
    want = sorted(((i, q, None if q is None else key_of[q], 1) for i, q in rows), key=str)
    # Neither a further load without lines nor the first one sent again without them changes anything.
    for number in (1, 2, 1):
        assert sorted((tuple(r) for r in spark.table(lines).collect()), key=str) == want
        assert spark.sql(f"SHOW PARTITIONS {lines}").count() == 1
        late_loads.assign_quote_keys(spark, load.limit(0), number, keys, lines)


def test_a_load_is_read_for_its_quotes_its_hot_quotes_and_its_lines_only(spark, quote_tables):
    read = spark.sparkContext.accumulator(0)

    def seen(batches):
        for rows in batches:
            read.add(len(rows))
            yield rows

    load = spark.range(400).selectExpr("id AS booking_id", "CAST(id % 90 AS STRING) AS quote_num").mapInPandas(seen, "booking_id bigint, quote_num string")
    late_loads.assign_quote_keys(spark, load, 1, *quote_tables)
    assert spark.table(quote_tables[1]).count() == 400
    # The last step reads the lines with a quote and those without one.
    assert read.value == 4 * 400


def test_distinct_values_by_period_are_close(spark, sf001):
    found = {(r.level, r.period): r for r in late_loads.distinct_bookings_by_period(spark, sf001).collect()}
    days = late_loads.bookings(spark, sf001).withColumn("month", F.floor(F.col("load_day") / 100).cast("int"))
    exact = [F.count(F.lit(1)).alias("row_count"), *[F.count_distinct(c).alias(name) for c, name in late_loads.COUNTED.items()]]
    months = [(("month", r.month), r) for r in days.groupBy("month").agg(*exact).collect()]
    for key, want in [*months, (("all", None), days.agg(*exact).first())]:
        assert found[key].row_count == want.row_count
        for name in late_loads.COUNTED.values():
            assert abs(found[key][name] - want[name]) <= 0.1 * want[name]
    assert sum(level == "month" for level, _ in found) == len(months)

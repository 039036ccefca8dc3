"""Rankings and numbering against brute-force Python versions."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from warehouse_kit.operators.numbering import with_sequence, with_unique_id
from warehouse_kit.operators.versions import latest_versions, rank_versions
from warehouse_kit.operators.windows import nth_highest, rank_by_counting, top_n_per_group

EMP = [
    (1, 10, 5000), (2, 10, 5000), (3, 10, 2450), (4, 10, None), (5, 20, 3000), (6, 20, 2975),
    (7, None, 800), (8, None, 800), (9, None, None), (10, 30, None), (11, 99, 100),
]


def _emp(spark):
    return spark.createDataFrame(EMP, "empno INT, deptno INT, sal INT")


def _brute_rank(rows):
    out = {}
    for e, d, s in rows:
        group = [x for x in rows if x[1] == d]
        if s is None:
            out[e] = 1 + sum(1 for x in group if x[2] is not None)
        else:
            out[e] = 1 + sum(1 for x in group if x[2] is not None and x[2] > s)
    return out


def test_rank_by_counting_matches_brute_force(spark):
    got = {r.empno: r["rank"] for r in rank_by_counting(_emp(spark), ["deptno"], "sal", "rank").collect()}
    assert got == _brute_rank(EMP)


def test_top_two_with_ties(spark):
    got = {r.empno for r in top_n_per_group(_emp(spark), ["deptno"], [F.col("sal").desc_nulls_last()], 2).collect()}
    ranks = _brute_rank(EMP)
    assert got == {e for e, r in ranks.items() if r <= 2}


def test_second_highest_distinct_salary(spark):
    got = {r.empno for r in nth_highest(_emp(spark), ["deptno"], "sal", 2).collect()}
    assert got == {3, 6}


def test_sequence_is_gapless_and_ordered(spark):
    base = dt.datetime(2024, 1, 1)
    rows = [(i % 37, base + dt.timedelta(minutes=(i * 7) % 50)) for i in range(500)]
    rows += [(3, base), (3, base)]  # exact repeats
    df = spark.createDataFrame(rows, "booking_id INT, created TIMESTAMP")
    got = with_sequence(df, ["created", "booking_id"], "seq", bins=5).collect()
    assert sorted(r.seq for r in got) == list(range(1, len(rows) + 1))
    ordered = sorted(got, key=lambda r: r.seq)
    keys = [(r.created, r.booking_id) for r in ordered]
    assert keys == sorted(keys)


def test_unique_ids(spark):
    df = with_unique_id(spark.range(1000).repartition(7), "id2")
    assert df.select("id2").distinct().count() == 1000


def test_latest_versions_keeps_ties_and_collapses_repeats(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = [
        ("001", 1, t1, "A"), ("001", 1, t2, "B"), ("001", 1, t2, "C"), ("001", 1, t2, "C"),
        ("01", 1, t1, "D"), ("001", 2, t1, None),
    ]
    df = spark.createDataFrame(rows, "c STRING, s INT, t TIMESTAMP_NTZ, v STRING")
    got = sorted((tuple(r) for r in latest_versions(df, ["c", "s"], "t").collect()), key=str)
    assert got == sorted([("001", 1, t2, "B"), ("001", 1, t2, "C"), ("01", 1, t1, "D"), ("001", 2, t1, None)], key=str)
    ranked = rank_versions(df, ["c", "s"], "t", "rk", "rn").where((F.col("c") == "001") & (F.col("s") == 1)).collect()
    assert sorted(r.rk for r in ranked) == [1, 1, 1, 4]
    assert sorted(r.rn for r in ranked) == [1, 2, 3, 4]


def test_window_rank_and_counting_rank_agree_at_scale(spark):
    df = spark.range(20000).select(
        (F.col("id") % 3).alias("g"), F.when(F.col("id") % 11 == 0, None).otherwise(F.col("id") % 97).alias("v")
    )
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())
    plain = df.withColumn("r", F.rank().over(w)).groupBy("g", "v", "r").count()
    counted = rank_by_counting(df, ["g"], "v", "r").groupBy("g", "v", "r").count()
    assert plain.exceptAll(counted).count() == 0 and counted.exceptAll(plain).count() == 0


def test_late_arrivals_against_brute_force(spark, tmp_path):
    from warehouse_kit.plans.bookings import bookings_late_arrivals

    # Made-up booking lines: copies, a NULL load day and lags around the limit.
    rows = [
        (1, dt.datetime(2024, 1, 1, 23, 0), 20240111),
        (1, dt.datetime(2024, 1, 1, 23, 0), 20240111),
        (2, dt.datetime(2024, 1, 2, 1, 0), 20240111),
        (3, dt.datetime(2024, 1, 11, 0, 0), 20240111),
        (4, dt.datetime(2024, 1, 1, 0, 0), None),
    ]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "booking_id BIGINT, created_utc TIMESTAMP, load_day INT").write.parquet(
        f"{folder}/bookings.parquet"
    )
    got = {r.load_day: (r.total_lines, r.late_lines, r.max_lag_days) for r in bookings_late_arrivals(spark, folder).collect()}
    assert got == {20240111: (3, 1, 10)}


def test_group_sequence_and_running_totals_with_a_hot_group(spark):
    from warehouse_kit.operators.numbering import running_before, with_group_sequence

    rows = [("HOT", i % 50, i) for i in range(3000)] + [(None, 1, 1), (None, 1, 2), ("cold", 5, 3)]
    df = spark.createDataFrame(rows, "g STRING, v INT, id INT")
    seq = with_group_sequence(df, ["g"], [F.col("v").desc(), F.col("id")], "rn", bins=7).collect()
    by_group = {}
    for r in seq:
        by_group.setdefault(r.g, []).append((r.rn, r.v, r.id))
    for g, items in by_group.items():
        items.sort()
        assert [rn for rn, _, _ in items] == list(range(1, len(items) + 1))
        assert [(-v, i) for _, v, i in items] == sorted((-v, i) for _, v, i in items)
    weighted = running_before(df.withColumn("w", F.lit(2)), ["g"], ["id"], "w", "before", bins=5)
    hot = sorted((r.id, r.before) for r in weighted.where(F.col("g") == "HOT").collect())
    assert hot == [(i, 2 * i) for i in range(3000)]


def test_claim_version_ranking_properties(spark, sf001):
    from warehouse_kit.plans.claims import claim_audit_version_ranking

    rows = claim_audit_version_ranking(spark, sf001).collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/claim_audit_trail.parquet").count()
    groups = {}
    for r in rows:
        groups.setdefault((r.claim_nbr, r.claim_sqnc_nbr), []).append(r)
    for items in groups.values():
        assert sorted(r.row_number for r in items) == list(range(1, len(items) + 1))
        for r in items:
            assert r.rankingnum == 1 + sum(1 for o in items if o.load_dtm > r.load_dtm)
        by_number = sorted(items, key=lambda r: r.row_number)
        loads = [r.load_dtm for r in by_number]
        assert loads == sorted(loads, reverse=True)


def test_value_changes_against_brute_force_with_a_hot_record(spark):
    from warehouse_kit.operators.versions import value_changes

    # One record holds most rows; NULL record keys form one record; repeats add nothing.
    hot = [("HOT", 1, i, ["A", "A", "B", None, "B", "C"][i % 6]) for i in range(600)]
    rows = hot + [
        (None, None, 1, "X"), (None, None, 2, "X"), (None, None, 3, "Y"),
        ("c", 2, 5, "P"), ("c", 2, 5, "P"), ("c", 2, 7, "P"), ("c", 2, 9, "Q"),
    ]
    df = spark.createDataFrame(rows, "r STRING, s INT, t INT, v STRING")
    got = [tuple(r) for r in value_changes(df, ["r", "s"], ["t"], "v", "n", "prev").collect()]

    want = []
    groups = {}
    for r in rows:
        groups.setdefault((r[0], r[1]), []).append(r)
    for key, items in groups.items():
        items.sort(key=lambda x: x[2])
        n, prev, first = 0, None, True
        for it in items:
            if first or it[3] != prev:
                n += 1
                want.append((*key, it[2], it[3], n, None if first else prev))
            prev, first = it[3], False
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert sum(1 for r in got if r[0] == "HOT") == 500


def test_nth_highest_with_a_hot_group_against_brute_force(spark):
    rows = [(i, 1, i % 97) for i in range(2000)] + [(3000 + i, None, v) for i, v in enumerate([5, 5, 3, None])] + [(4000, 2, 1)]
    df = spark.createDataFrame(rows, "id INT, g INT, v INT")
    for n in (1, 3, 97, 98):
        got = {r.id for r in nth_highest(df, ["g"], "v", n).collect()}
        want = set()
        for g in {r[1] for r in rows}:
            values = sorted({r[2] for r in rows if r[1] == g and r[2] is not None}, reverse=True)
            if len(values) >= n:
                want |= {r[0] for r in rows if r[1] == g and r[2] == values[n - 1]}
        assert got == want


def test_hot_group_operators_plan_no_window_over_a_whole_group(spark):
    from warehouse_kit.operators.versions import value_changes

    df = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("b", 1, "x")], "r STRING, t INT, v STRING")
    for out in (value_changes(df, ["r"], ["t"], "v"), nth_highest(df, ["r"], "t", 1)):
        plan = out._jdf.queryExecution().executedPlan().toString()
        windows = [line for line in plan.splitlines() if "Window [" in line]
        assert windows and all("_bin" in line for line in windows)


def test_tied_rows_are_numbered_over_several_ranges(spark):
    from warehouse_kit.operators.numbering import running_before

    ties = spark.range(20_000).selectExpr("'a' AS g", "1 AS o", "id")
    numbered = running_before(ties, ["g"], ["o"], None, "n", bins=8)
    found = numbered.selectExpr("count(DISTINCT n) AS d", "min(n) AS low", "max(n) AS high").first()
    assert (found.d, found.low, found.high) == (20_000, 0, 19_999)

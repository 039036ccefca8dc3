"""Join rewrites equal the plain join under NULL keys, repeats and hot keys;
plans avoid the shuffles and products they promise to avoid."""

from collections import Counter

from pyspark.sql import functions as F

from warehouse_kit.operators.joins import broadcast_join, cross_join, or_join, salted_join, skew_join


def _left(spark):
    rows = [(i, "HOT" if i % 3 else f"K{i % 7}", float(i)) for i in range(300)]
    rows += [(1000, None, 1.0), (1001, None, 2.0), (5, "HOT", 5.0), (2000, "NOMATCH", 0.0)]
    return spark.createDataFrame(rows, "id INT, k STRING, v DOUBLE")


def _right(spark):
    rows = [("HOT", "h1"), ("HOT", "h2"), ("K0", "a"), ("K1", "b"), ("K1", "b"), (None, "n"), ("K5", "c")]
    return spark.createDataFrame(rows, "k STRING, r STRING")


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_skew_join_equals_plain_join(spark):
    left, right = _left(spark), _right(spark)
    for how in ("inner", "left"):
        plain = left.join(right, "k", how).select("id", "k", "v", "r")
        skewed = skew_join(left, right, "k", threshold=50, how=how).select("id", "k", "v", "r")
        assert _bag(skewed) == _bag(plain)


def test_salted_join_equals_plain_join(spark):
    left, right = _left(spark), _right(spark)
    for how in ("inner", "left"):
        plain = left.join(right, "k", how).select("id", "k", "v", "r")
        for hot in (None, ["HOT"], []):
            salted = salted_join(left, right, "k", n=5, how=how, hot_keys=hot).select("id", "k", "v", "r")
            assert _bag(salted) == _bag(plain)


def test_or_join_equals_disjunctive_join_without_product(spark):
    b = spark.createDataFrame(
        [(1, 10, 20), (2, 10, 10), (3, None, 20), (4, None, None), (4, None, None), (5, 30, 99)],
        "bid INT, rep INT, owner INT",
    )
    e = spark.createDataFrame([(10, "a"), (20, "b"), (30, "c"), (None, "z")], "empno INT, ename STRING")
    got = or_join(b, e, [("rep", "empno"), ("owner", "empno")])
    want = b.join(e, (b.rep == e.empno) | (b.owner == e.empno))
    assert _bag(got.select("bid", "empno")) == _bag(want.select("bid", "empno"))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_broadcast_join_keeps_big_side_in_place(spark):
    big = spark.range(10000).withColumn("k", (F.col("id") % 5).cast("int"))
    small = spark.createDataFrame([(i, f"n{i}") for i in range(5)], "k INT, name STRING")
    joined = broadcast_join(big, small, "k", "left")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert joined.count() == 10000


def test_broadcast_join_falls_back_when_too_big(spark):
    big = spark.range(1000).withColumn("k", F.col("id") % 50)
    other = spark.range(100).withColumnRenamed("id", "k")
    joined = broadcast_join(big, other, "k", "inner", max_rows=10)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
    assert joined.count() == 1000


def test_cross_join_returns_every_pair_of_large_sides(spark):
    assert cross_join(spark.range(12_000), spark.range(3)).count() == 36_000


def test_size_check_bounds_rows_and_bytes(spark):
    from warehouse_kit.operators.sizing import fits

    wide = spark.range(50).selectExpr("id", "repeat('x', 1000) AS `pad.text`")
    assert fits(wide, 50) and not fits(wide, 49)
    assert not fits(wide, 50, max_bytes=40_000) and fits(wide, 50, max_bytes=60_000)
    assert fits(spark.range(0), 0)


def test_fanout_left_join_equals_plain_left_join(spark):
    from collections import Counter

    from warehouse_kit.operators.joins import fanout_left_join

    left = spark.createDataFrame(
        [("HOT", "a"), ("HOT", "b"), ("HOT", "b"), ("cold", "c"), ("none", "d"), (None, "e")], "k STRING, l STRING"
    )
    right_rows = [("HOT", i % 40) for i in range(300)] + [("cold", 1), ("cold", 1), (None, 9), ("orphan", 3)]
    right = spark.createDataFrame(right_rows, "k STRING, r INT")
    plain = Counter(tuple(r) for r in left.join(right, "k", "left").collect())
    for max_keys in (10, 0):
        got = fanout_left_join(left, right, "k", threshold=50, n=7, max_keys=max_keys)
        assert got.columns == ["k", "l", "r"]
        assert Counter(tuple(r) for r in got.collect()) == plain
    assert sum(plain.values()) == 3 * 300 + 2 + 1 + 1

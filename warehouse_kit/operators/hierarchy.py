"""Parent-link hierarchies, resolved by pointer doubling.

Each round replaces every node's pointer by its pointer's pointer, so a chain
of length L resolves in about log2(L) rounds of one join each; no round
collects the tree or walks it on the driver. The state is checkpointed each
round to keep the plan short. Only nodes still unresolved take the join, so
later rounds touch fewer rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warehouse_kit.workspace import checkpoint_dir


def resolve_levels(
    df: DataFrame,
    id_col: str,
    parent_col: str,
    level_name: str = "level",
    top_name: str = "top_id",
    no_parent_values: tuple = (0,),
) -> DataFrame:
    """Level (tops are 1) and top ancestor of every node.

    A node is a top when its parent is NULL, one of ``no_parent_values`` or
    not the id of any node. Nodes on or under a loop get NULL level and top.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    nodes = df.select(F.col(id_col).alias("_id"), F.col(parent_col).alias("_parent")).dropDuplicates(["_id"])
    ids = nodes.select(F.col("_id").alias("_pid"), F.lit(True).alias("_known"))
    linked = nodes.join(ids, nodes["_parent"] == ids["_pid"], "left")
    is_top = (
        F.col("_parent").isNull()
        | F.col("_parent").isin(list(no_parent_values))
        | F.col("_known").isNull()
    )
    state = linked.select(
        "_id",
        F.when(is_top, F.col("_id")).otherwise(F.col("_parent")).alias("_ptr"),
        F.when(is_top, F.lit(0)).otherwise(F.lit(1)).alias("_dist"),
        is_top.alias("_done"),
    ).checkpoint()
    total = state.count()
    rounds = max(1, math.ceil(math.log2(max(total, 2)))) + 1
    for _ in range(rounds):
        if state.where(~F.col("_done")).limit(1).count() == 0:
            break
        # Resolved nodes pass through; only pending nodes take the join.
        a = state.where(~F.col("_done")).alias("a")
        b = state.alias("b")
        step = a.join(b, F.col("a._ptr") == F.col("b._id"), "left").select(
            F.col("a._id").alias("_id"),
            F.col("b._ptr").alias("_ptr"),
            (F.col("a._dist") + F.col("b._dist")).alias("_dist"),
            F.coalesce(F.col("b._done"), F.lit(False)).alias("_done"),
        )
        state = state.where(F.col("_done")).unionByName(step).checkpoint()
    resolved = state.select(
        F.col("_id").alias(id_col),
        F.when(F.col("_done"), F.col("_dist") + 1).cast("int").alias(level_name),
        F.when(F.col("_done"), F.col("_ptr")).alias(top_name),
    )
    return resolved


def _loops(links: DataFrame) -> DataFrame:
    """Members of loops (``_id``) with the least id of their loop (``_loop``), from ``_id`` and ``_next`` links."""
    state = links.where("_next IS NOT NULL").withColumn("_loop", F.col("_id")).checkpoint()
    count, steps, shrinking = state.count(), 1, True
    # Chains that end drop out as their pointers pass the end. What no longer shrinks
    # leads into loops, and after as many steps as rows all pointers are on them.
    while count and (shrinking or steps < count):
        a, b = state.alias("a"), state.alias("b")
        state = a.join(b, F.col("a._next") == F.col("b._id")).select(
            "a._id", "b._next", F.least("a._loop", "b._loop").alias("_loop")
        ).checkpoint()
        left = state.count()
        count, steps, shrinking = left, 2 * steps, left < count
    on_loop = state.select(F.col("_next").alias("_id")).distinct()
    return state.join(on_loop, "_id").select("_id", "_loop")


def team_totals(df: DataFrame, id_col: str, parent_col: str, value_cols: list[str]) -> DataFrame:
    """Sum of every value over each node and all nodes below it.

    Ids must be unique. A parent that is no node's id leads nowhere. The members of a loop are
    all below each other and share one total. NULL values are ignored; a sum without
    any value is NULL. Each round adds the totals of twice as many levels, so the
    number of joins grows with the logarithm of the depth, and no list of members is built.
    """
    checkpoint_dir(df.sparkSession)
    nodes = df.select(F.col(id_col).alias("_id"), F.col(parent_col).alias("_parent"), *value_cols)
    ids = nodes.select(F.col("_id").alias("_next"))
    links = nodes.join(ids, F.col("_parent") == F.col("_next"), "left").select("_id", "_next", *value_cols).checkpoint()
    loops = _loops(links.select("_id", "_next"))
    # A loop becomes one node, called by its least id.
    above = loops.select(F.col("_id").alias("_next"), F.col("_loop").alias("_above"))
    joined = links.join(loops, "_id", "left").join(above, "_next", "left").select(
        "_id", F.coalesce("_loop", "_id").alias("_node"), F.coalesce("_above", "_next").alias("_up"), *value_cols
    ).checkpoint()
    outside = F.when(F.col("_up") != F.col("_node"), F.col("_up"))
    state = joined.groupBy("_node").agg(F.max(outside).alias("_up"), *[F.sum(c).alias(c) for c in value_cols]).checkpoint()
    while not state.where("_up IS NOT NULL").isEmpty():
        below = state.where("_up IS NOT NULL").groupBy(F.col("_up").alias("_node")).agg(*[F.sum(c).alias(f"_add_{c}") for c in value_cols])
        further = state.select(F.col("_node").alias("_up"), F.col("_up").alias("_further"))
        sums = [F.coalesce(F.col(c) + F.col(f"_add_{c}"), F.col(c), F.col(f"_add_{c}")).cast(state.schema[c].dataType).alias(c) for c in value_cols]
        state = state.join(below, "_node", "left").join(further, "_up", "left").select("_node", F.col("_further").alias("_up"), *sums).checkpoint()
    return joined.select("_id", "_node").join(state, "_node").select(F.col("_id").alias(id_col), *value_cols)

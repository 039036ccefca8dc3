"""Exact duplicates by sorting contents.

Texts are compared without their white space. Sampled splitters deal the sorted
order out to tasks, each task sorts its range (spilling to disk as needed), and
equal texts end up next to each other, where they are compared in full. A group
of copies may span many tasks: only the texts at the edges of the ranges are
compared across them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from warehouse_kit.llm.storage import stored

WHITE_SPACE = "[ \\t-\\r]+"


def _number_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal texts of one sorted range from 0; the text itself
    stays on the first and last row of the range only."""
    part, run, last, held = TaskContext.get().partitionId(), -1, None, None
    names = ["row", "length", "sha256", "part", "run", "edge"]

    def give(rows: list[pa.Array], edges: list[str | None]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*rows, pa.array(edges, pa.string())], names)

    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        texts = batch.column("content")
        differs = [last is None or texts[0].as_py() != last]
        if n > 1:
            differs = pa.concat_arrays([pa.array(differs), pc.not_equal(texts.slice(1), texts.slice(0, n - 1))])
        else:
            differs = pa.array(differs)
        runs = pc.add(pc.cumulative_sum(pc.cast(differs, pa.int64())), run)
        first, last, run = last is None, texts[n - 1].as_py(), runs[n - 1].as_py()
        rows = [batch.column("row"), batch.column("length"), batch.column("sha256"), pa.array([part] * n, pa.int32()), runs]
        edges: list[str | None] = [None] * n
        if first:
            edges[0] = texts[0].as_py()
        if held:
            yield give(*held)
        held = (rows, edges)
    if held:
        held[1][-1] = last
        yield give(*held)


def exact_duplicates(df: DataFrame, key: str, text: str) -> DataFrame:
    """Group rows whose texts are equal but for white space, and say which row stays.

    Of equal texts the row with the most characters stays, then the one with the
    smallest key, then the first read; a NULL key comes last. Returns one row per
    input row: ``key``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of
    the text without white space). A NULL text counts as empty, and empty texts
    are equal. An empty table gives an empty result; other columns are not read.
    """
    original = F.coalesce(F.col(text), F.lit(""))
    # Ordering by a short prefix and a digest keeps the sampled splitters small;
    # the key after them lets one large group of copies spread over many ranges.
    content = df.select(
        F.struct(F.col(key).isNull().alias("last"), F.col(key).alias("id"), F.monotonically_increasing_id().alias("at")).alias("row"),
        F.length(original).cast("bigint").alias("length"),
        F.regexp_replace(original, WHITE_SPACE, "").alias("content"),
    ).select("*", F.substring("content", 1, 16).alias("_prefix"), F.unhex(F.sha2("content", 256)).alias("sha256"))
    order = ["_prefix", "sha256", "row"]
    ranges = content.repartitionByRange(*order).sortWithinPartitions(*order)
    key_type = df.schema[key].dataType.simpleString()
    rows = stored(
        ranges.select("row", "length", "sha256", "content").mapInArrow(
            _number_runs,
            f"row struct<last:boolean,id:{key_type},at:bigint>, length bigint, sha256 binary, part int, run bigint, edge string",
        )
    )

    # One row per range: does its first text continue the last one of the range before?
    edges = rows.where("edge IS NOT NULL")
    ends = edges.groupBy("part").agg(F.max("run").alias("last_run"))
    order_of_parts = Window.orderBy("part")
    ranks = ends.select("part", "last_run", F.row_number().over(order_of_parts).alias("at"))
    texts = edges.join(F.broadcast(ranks), "part").select("at", "run", "last_run", "edge")
    closing = texts.where("run = last_run").select((F.col("at") + 1).alias("at"), F.col("edge").alias("_before")).distinct()
    opening = texts.where("run = 0").select("at", "edge").distinct()
    joined = opening.join(closing, "at").where(F.col("edge") == F.col("_before")).select("at", F.lit(1).alias("_joined"))
    before = order_of_parts.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranks.join(joined, "at", "left")
        .withColumn("_joined", F.coalesce("_joined", F.lit(0)))
        .select(
            "part",
            (
                F.coalesce(F.sum(F.col("last_run") + 1).over(before), F.lit(0))
                - F.sum("_joined").over(order_of_parts.rowsBetween(Window.unboundedPreceding, 0))
            ).alias("_offset"),
        )
    )

    # Runs lie inside one range each, so a large group is many runs: decide per run first.
    best = F.min(F.struct((-F.col("length")).alias("short"), F.col("row")))
    runs = rows.groupBy("part", "run").agg(best.alias("best"), F.count(F.lit(1)).alias("n"))
    runs = runs.join(F.broadcast(offsets), "part").select("part", "run", "best", "n", (F.col("run") + F.col("_offset")).alias("group"))
    groups = runs.groupBy("group").agg(F.min("best").alias("keep"), F.sum("n").alias("group_size"))
    decided = runs.select("part", "run", "group").join(groups, "group").select("part", "run", F.col("keep.row").alias("keep"), "group_size")
    return rows.select("row", "sha256", "part", "run").join(decided, ["part", "run"]).select(
        F.col("row.id").alias(key),
        F.col("keep.id").alias("keep_id"),
        F.col("group_size").cast("bigint"),
        (F.col("row.at") == F.col("keep.at")).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
    )

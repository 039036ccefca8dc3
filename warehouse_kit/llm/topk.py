"""Exact search for the largest inner products, longest vectors first.

Vectors are sorted by length and dealt into blocks. A query first meets the
longest ones, which gives it a score to beat. No vector can beat it whose length
times the query's stays below, so the query goes on to the leading blocks only.
Within a block, vectors are rotated onto the axes of their singular value
decomposition: a few leading coordinates give most of the product, and the
Cauchy-Schwarz inequality bounds the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from warehouse_kit.llm.storage import stored
from warehouse_kit.operators.numbering import with_sequence

#: Numbers in one block of vectors (4 MB), and the most queries that meet it at once.
BLOCK_NUMBERS, QUERIES = 1 << 19, 1024
#: Vectors multiplied at once, and the part of their rotated coordinates that comes first.
STEP, LEADING = 2048, 0.25


def _matrix(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return whole.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The products of all pairs of coordinates, summed over the task's vectors."""
    total: np.ndarray | float = 0.0
    for batch in batches:
        if batch.num_rows:
            x = _matrix(batch.column("vector"), batch.num_rows)
            total = total + x.T @ x
    if isinstance(total, np.ndarray):
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["gram"])


def _pack(group: pa.Table) -> pa.Table:
    """One row for a block: its ids, its vectors end to end, and a number for each vector."""
    flat = _matrix(group.column("vector"), len(group)).ravel()
    lists = [pa.array([x]) for x in (group.column("id").to_numpy(), flat, group.column("bound").to_numpy())]
    return pa.table({"block": group.column("block")[:1], "ids": lists[0], "vectors": lists[1], "bounds": lists[2]})


def pack(rows: DataFrame, order: list[Column | str], size: int) -> DataFrame:
    """Blocks of ``size`` rows (id, vector, bound) in order; only the last may be smaller."""
    placed = with_sequence(rows, order, "place").withColumn("block", F.floor((F.col("place") - 1) / size))
    return placed.groupBy("block").applyInArrow(_pack, "block bigint, ids array<bigint>, vectors array<double>, bounds array<double>")


def best_products(
    queries: np.ndarray, query_ids: np.ndarray, floor: np.ndarray, vectors: np.ndarray, ids: np.ndarray, axes: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(query index, id, score) of the vectors that may be among a query's best, and the raised floors.

    All have scores of at least ``floor``; of more than ``k``, the best are taken, ties to smaller ids.
    """
    lead = max(1, round(LEADING * len(axes)))
    q, v = queries @ axes, vectors @ axes
    rest = np.sqrt((q[:, lead:] ** 2).sum(axis=1))[:, None] * np.sqrt((v[:, lead:] ** 2).sum(axis=1))
    # Far more than the rotated sums can be off by rounding.
    margin = 1e-9 * (1 + np.abs(q).sum(axis=1) * np.abs(v).max(initial=0))
    able = q[:, :lead] @ v[:, :lead].T + rest >= (floor - margin)[:, None]
    able &= query_ids[:, None] != ids
    if able.mean() > 0.05:
        scores = np.where(able, queries @ vectors.T, -np.inf)
        if len(ids) > k:
            floor = np.maximum(floor, np.partition(scores, -k, axis=1)[:, -k])
        row, column = np.nonzero(able & (scores >= floor[:, None]))
        score = scores[row, column]
    else:
        row, column = np.nonzero(able)
        score = np.einsum("ij,ij->i", queries[row], vectors[column])
        row, column, score = (x[score >= floor[row]] for x in (row, column, score))
    order = np.lexsort((ids[column], -score, row))
    row, column, score = row[order], column[order], score[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], ids[column[first]], score[first], floor


def _level(length: Column) -> Column:
    """Lengths on a scale of a few hundred steps."""
    return F.floor(F.log2(F.greatest(length, F.lit(0.0)) + 1) * 8).cast("int")


def top_inner_products(df: DataFrame, key: str, vector: str, is_query: str, k: int, scale: float = 64.0) -> DataFrame:
    """The ``k`` largest inner products of every query row with all other rows.

    Components are compared as the whole numbers floor(``scale`` * x). ``is_query`` is a SQL
    condition on the key, which it calls ``id``. Returns ``query_id``, ``rank`` (from 1), ``vec_id``
    and ``score``; ties go to the smaller id, and queries have fewer rows where there
    are fewer vectors. Scores are exact up to 2^53.

    Rows with a NULL key, a NULL or empty vector, or NULL, NaN or infinite components
    take no part. Shorter vectors count as padded with zeros. Rows that share a key
    are not each other's results. Other columns are not read; an empty table gives an
    empty result.
    """
    spark = df.sparkSession
    whole = F.transform(F.col(vector), lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("double"))
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(float("inf")), F.lit(False)))
    clean = df.where(F.col(key).isNotNull() & (F.size(vector) > 0) & finite).select(F.col(key).cast("bigint").alias("id"), whole.alias("vector"))
    width = clean.agg(F.max(F.size("vector"))).first()[0]
    if width is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    padded = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector")))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    clean = stored(clean.withColumn("vector", padded).withColumn("bound", length))

    sums = clean.select("vector").mapInArrow(_gram, "gram array<double>").select(F.posexplode("gram"))
    gram = sums.groupBy("pos").agg(F.sum("col").alias("s")).orderBy("pos").toArrow().column("s").to_numpy()
    axes = np.linalg.eigh(gram.reshape(width, width))[1][:, ::-1].copy()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, vectors, query_ids, queries, floor = (
                    batch.column(n)[i].values.to_numpy(zero_copy_only=False) for n in ("ids", "vectors", "query_ids", "queries", "floors")
                )
                vectors, queries = vectors.reshape(len(ids), -1), queries.reshape(len(query_ids), -1)
                for lo in range(0, len(ids), STEP):
                    row, found, score, floor = best_products(
                        queries, query_ids, floor, vectors[lo : lo + STEP], ids[lo : lo + STEP], axes, k
                    )
                    yield pa.RecordBatch.from_arrays([pa.array(query_ids[row]), pa.array(found), pa.array(score)], ["query_id", "vec_id", "score"])

    def best(meetings: DataFrame, *others: DataFrame) -> DataFrame:
        found = meetings.mapInArrow(search, "query_id bigint, vec_id bigint, score double")
        for other in others:
            found = found.union(other.select(found.columns))
        ranks = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.distinct().withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= k)

    def pack_queries(rows: DataFrame, order: list[Column | str]) -> DataFrame:
        return pack(rows, order, QUERIES).select(F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), F.col("bounds").alias("floors"))

    blocks = stored(pack(clean, [F.desc("bound"), "id"], max(1, BLOCK_NUMBERS // width)))
    asking = clean.where(is_query)
    unbounded = pack_queries(asking.withColumn("bound", F.lit(float("-inf"))), ["id"])
    # The block of the longest vectors has a fixed size, so every task can have a copy.
    first = stored(best(unbounded.join(F.broadcast(blocks.where("block = 0")))))

    # How many leading blocks hold vectors of at least a length, by level: a few hundred rows.
    levels = blocks.groupBy(_level(F.array_max("bounds")).alias("level")).agg(F.max("block").alias("last")).collect()
    reach = [max([r["last"] for r in levels if r["level"] >= x], default=0) for x in range(max(r["level"] for r in levels) + 2)]
    floors = first.where(F.col("rank") == k).select("query_id", F.col("score").alias("floor"))
    needed = F.when(F.col("floor") > 0, F.col("floor") / F.col("bound") * (1 - 1e-9)).otherwise(0.0)
    last = F.get(F.array(*[F.lit(int(x)) for x in reach]), F.least(_level(needed), F.lit(len(reach) - 1)))
    beaten = stored(
        asking.join(floors, F.col("id") == F.col("query_id"), "left")
        .select("id", "vector", F.coalesce("floor", F.lit(float("-inf"))).alias("bound"), last.alias("last"))
        .where("last > 0")
    )
    # Queries of similar reach share a pack, which meets the blocks that its first one needs.
    further = pack_queries(beaten, [F.desc("last"), "id"]).withColumn("id", F.get("query_ids", F.lit(0)))
    reached = further.join(beaten.select("id", "last").distinct(), "id").withColumn("block", F.explode(F.sequence(F.lit(1), "last")))
    result = best(reached.join(blocks, "block").select("ids", "vectors", "query_ids", "queries", "floors"), first)
    return result.select("query_id", "rank", "vec_id", F.col("score").cast("bigint"))

"""Pack tokenised documents into training sequences with little padding.

Documents longer than a sequence fill whole sequences first. What is left of each
document is a piece to be combined with others: a cutting-stock problem over the
counts of pieces by length, whatever the number of documents. Column generation
solves its linear program: a knapsack over the current prices proposes the next
pattern of lengths until none pays. Patterns are used a whole number of times, and
the pieces of each length, ranked, take the places that the patterns have for them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from warehouse_kit.llm.batches import row_runs
from warehouse_kit.llm.storage import stored
from warehouse_kit.llm.tokens import word_encoder
from warehouse_kit.operators.numbering import running_before

#: Lengths are planned in steps of so many tokens.
UNIT = 8
#: Bytes of text that are tokenised together.
CHUNK = 1 << 21


def best_pattern(prices: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes that fits into ``room``, by dynamic programming."""
    value, taken = np.zeros(room + 1), np.full(room + 1, -1)
    for c in range(1, room + 1):
        fits = np.searchsorted(sizes, c, "right")
        value[c] = value[c - 1]
        if fits:
            worth = value[c - sizes[:fits]] + prices[:fits]
            i = int(worth.argmax())
            if worth[i] > value[c] + 1e-12:
                value[c], taken[c] = worth[i], i
    pattern, c = np.zeros(len(sizes), np.int64), room
    while c > 0:
        if taken[c] < 0:
            c -= 1
        else:
            pattern[taken[c]] += 1
            c -= sizes[taken[c]]
    return float(value[room]), pattern


def cutting_patterns(sizes: np.ndarray, demand: np.ndarray, room: int, gap: float = 5e-4) -> list[tuple[np.ndarray, int]]:
    """(pattern, times) that place every piece exactly once; sizes ascend.

    The linear program is solved to within ``gap`` of its least number of sequences.
    What rounding down leaves, less than one sequence for each pattern, is placed
    first-fit by falling size.
    """
    m = len(sizes)
    patterns = np.diag(room // sizes)
    inverse, times = np.diag(1 / (room // sizes)), demand / (room // sizes)
    for _ in range(50 * m):
        value, new = best_pattern(inverse.sum(axis=0), sizes, room)
        if value <= 1 + gap:
            break
        change = inverse @ new
        ratio = np.where(change > 1e-9, times / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        step = ratio[out]
        times = np.maximum(times - step * change, 0)
        times[out] = step
        patterns[:, out] = new
        inverse[out] /= change[out]
        others = np.arange(m) != out
        inverse[others] -= np.outer(change[others], inverse[out])

    left, plan = demand.astype(np.int64).copy(), []
    for p, n in zip(patterns.T, np.floor(times + 1e-9).astype(np.int64)):
        used = p > 0
        n = min(int(n), int((left[used] // p[used]).min()))
        if n > 0:
            plan.append((p.copy(), n))
            left -= n * p
    open_: list[list] = []
    for i in range(m - 1, -1, -1):
        for _ in range(left[i]):
            into = next((x for x in open_ if x[1] >= sizes[i]), None)
            if into is None:
                into = [np.zeros(m, np.int64), room]
                open_.append(into)
            into[0][i] += 1
            into[1] -= sizes[i]
    return plan + [(p, 1) for p, _ in open_]


def token_pieces(df: DataFrame, key: str, text: str, tokenizer: str, room: int, end_id: int) -> DataFrame:
    """Cut every document's ids, ``end_id`` after them, at multiples of ``room``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for lo, count in row_runs(batch.column("text"), CHUNK):
                ids, lengths = encoder.encode(batch.column("text").slice(lo, count))
                data, at, rows = ids.astype("<u4").tobytes(), 0, []
                for i, n in enumerate((4 * lengths).tolist(), lo):
                    own = data[at : at + n] + end
                    at += n
                    for s in range(0, len(own), 4 * room):
                        piece = own[s : s + 4 * room]
                        rows.append((i, s // 4, len(piece) // 4, zlib.crc32(piece), len(own) // 4))
                of, *columns = (pa.array(c, pa.int64()) for c in zip(*rows))
                yield pa.RecordBatch.from_arrays([batch.column("id").take(of), *columns], ["id", "start", "length", "ids_crc32", "doc_tokens"])

    kind = df.schema[key].dataType.simpleString()
    slim = df.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return slim.mapInArrow(cut, f"id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint")


def pack_documents(df: DataFrame, key: str, text: str, tokenizer: str, room: int = 2048, end_id: int = 1) -> DataFrame:
    """Place all tokens of all documents in sequences of at most ``room`` tokens.

    Returns one row per piece: ``key``, ``start`` (tokens of the document before it),
    ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers), ``doc_tokens`` (with
    the end token), ``sequence_id`` (gapless from 0) and ``offset`` in the sequence.

    ``tokenizer`` is the path of a tokenizer file that every machine can read. A NULL or
    empty text is its end token alone. Rows with the same or a NULL key are documents
    of their own. Other columns are not read; an empty table gives an empty result.
    """
    pieces = stored(token_pieces(df, key, text, tokenizer, room, end_id).withColumn("size", F.ceil(F.col("length") / UNIT)).withColumn("_row", F.monotonically_increasing_id()))
    alone = F.col("length") == room
    counts = dict(pieces.where(~alone).groupBy("size").count().collect())
    sizes = np.array(sorted(counts), dtype=np.int64)
    plan = cutting_patterns(sizes, np.array([counts[s] for s in sizes.tolist()], dtype=np.float64), -(-room // UNIT)) if counts else []

    # Ranks [first, last) of a size go to sequences from ``sequence`` on, ``each`` to one.
    places, taken, sequences = [], dict.fromkeys(sizes.tolist(), 0), 0
    for pattern, times in plan:
        for i in np.flatnonzero(pattern).tolist():
            size, each = int(sizes[i]), int(pattern[i])
            places.append((size, taken[size], taken[size] + each * times, each, sequences))
            taken[size] += each * times
        sequences += times
    spark = df.sparkSession
    table = spark.createDataFrame(places, "at bigint, first bigint, last bigint, each bigint, sequence bigint")

    ranked = running_before(pieces.withColumn("size", F.when(alone, 0).otherwise(F.col("size"))), ["size"], ["_row"], None, "rank")
    whole = ranked.where("size = 0").withColumn("sequence_id", F.col("rank") + F.lit(sequences))
    # At most a few places for each size and pattern, whatever the number of documents.
    shared = ranked.join(F.broadcast(table), (F.col("size") == F.col("at")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last")))
    shared = shared.withColumn("sequence_id", F.col("sequence") + F.floor((F.col("rank") - F.col("first")) / F.col("each")))
    placed = shared.select(whole.columns).union(whole)
    before = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(
        F.col("id").alias(key), "start", "length", "ids_crc32", "doc_tokens",
        F.col("sequence_id").cast("bigint"), F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"),
    )

"""From shared keys to verified groups, without listing the pairs of a group.

A similarity join finds candidates by keys that similar records tend to share.
``candidate_groups`` joins records over common keys into groups; ``verified_links``
compares the members of each group, in blocks, and returns links that connect
exactly the records that similar pairs connect. Rows stay linear in the records
even where thousands of them are alike.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warehouse_kit.llm.storage import stored

#: Members and total weight (symbols to compare) of one block of a group.
BLOCK_ROWS = 1000
BLOCK_WEIGHT = 1 << 19
#: Links that a task shortens at a time; fewer are not worth a task of their own.
CHUNK_LINKS = 1 << 20
#: 64-bit words of the largest bit set that ``sift`` copies to every task (16 MiB).
SIEVE_WORDS = 1 << 21


def sift(df: DataFrame, by: Column, ids: DataFrame, also: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` whose ``by`` may be among ``ids`` (column ``id``), and those where it is not.

    No row moves: every task looks ``by`` up in a set of hashed bits, 16 or more for an id
    until the set is full. A few rows pass without need, so a join must follow, with less
    to shuffle. Rows where ``also`` holds pass in any case. ``ids`` is read twice.
    """
    words = min(1 << max(ids.count() // 4, 1).bit_length(), SIEVE_WORDS)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(words, dtype=np.int64)
        for batch in batches:
            np.bitwise_or.at(bits, batch.column("word").to_numpy(), batch.column("bits").to_numpy())
        yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, words], pa.int32()), pa.array(bits))], ["_sieve"])

    def word(x: Column) -> Column:
        return F.pmod(x, F.lit(words)).cast("int")

    def bit(x: Column) -> Column:
        return F.shiftrightunsigned(x, 58).cast("int")

    hashed = ids.select(F.xxhash64("id").alias("hash"))
    one = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit(F.col("hash")))
    filled = hashed.groupBy(word(F.col("hash")).alias("word")).agg(F.bit_or(one).alias("bits"))
    # Without ids there is still one, empty, set.
    filled = filled.union(df.sparkSession.range(1).select(F.lit(0), F.lit(0).cast("bigint")))
    sieve = F.broadcast(filled.coalesce(1).mapInArrow(fill, "_sieve array<bigint>"))
    hash_ = F.xxhash64(by)
    passes = F.getbit(F.get("_sieve", word(hash_)), bit(hash_)) == 1
    if also is not None:
        passes = also | passes
    return df.join(sieve, passes, "left_semi"), df.join(sieve, passes, "left_anti")


def _hubs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In rows sorted by (key, probe, id), link each id to the first one that offers its key."""
    last_key, last_hub = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        key, id_, probe = (batch.column(n).to_numpy(zero_copy_only=False) for n in ("key", "id", "probe"))
        first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        hub, offered = id_[first].copy(), ~probe[first]
        if key[0] == last_key:
            offered[0] = last_hub is not None
            hub[0] = last_hub if offered[0] else 0
        sizes = np.diff(np.r_[first, len(key)])
        hubs = np.repeat(hub, sizes)
        use = np.repeat(offered, sizes) & (hubs != id_)
        last_key, last_hub = key[-1], hub[-1] if offered[-1] else None
        pairs = np.unique(np.stack([id_[use], hubs[use]]), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])


def shared_key_links(keys: DataFrame) -> DataFrame:
    """Links (a, b) that connect all records with a common key.

    Takes ``key`` long, ``id`` long and ``probe`` boolean. A key that records only probe
    for, and none offers, links nothing.
    """
    dealt = keys.select("key", "probe", "id").repartition("key").sortWithinPartitions("key", "probe", "id")
    return dealt.mapInArrow(_hubs, "a bigint, b bigint").distinct()


def _stars(links: pa.Table) -> pa.RecordBatch:
    """Links (hi, lo) that connect the same nodes, each one to the smallest it reaches here."""
    ends = np.concatenate([links.column("hi").to_numpy(), links.column("lo").to_numpy()])
    nodes, code = np.unique(ends, return_inverse=True)
    a, b = code[: len(links)], code[len(links) :]
    least = np.arange(len(nodes))
    while (least[a] != least[b]).any():
        low = np.minimum(least[a], least[b])
        np.minimum.at(least, least[a], low)
        np.minimum.at(least, least[b], low)
        while (least[least] != least).any():
            least = least[least]
    moved = least != np.arange(len(nodes))
    columns = [pa.array(nodes[moved], links.schema.field("hi").type), pa.array(nodes[least[moved]], links.schema.field("lo").type)]
    return pa.RecordBatch.from_arrays(columns, ["hi", "lo"])


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shorten the paths among the links of a task, a bounded number of links at a time."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= CHUNK_LINKS:
            yield _stars(pa.Table.from_batches(held))
            held, rows = [], 0
    if rows:
        yield _stars(pa.Table.from_batches(held))


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node that each node (``a`` or ``b``) of the links can reach: (node, component).

    Any orderable ids will do. Each round shortens the paths among the links of every
    task, ``CHUNK_LINKS`` at a time. While there are links for several tasks, it also
    joins across them: every node points its larger neighbours, then its smaller ones,
    to the smallest node that it knows. All steps only ever move links to smaller
    nodes, so a round that changes nothing leaves one star for each component.
    """
    now = stored(links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")))
    seen = None
    while True:
        tasks = -(-now.count() // CHUNK_LINKS)
        now = stored(now.coalesce(max(tasks, 1)).mapInArrow(_contract, now.schema))
        state = now.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)")).alias("s")).first()
        if tasks <= 1 or state == seen:
            return now.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
                now.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
            )
        seen = state
        least = now.groupBy("hi").agg(F.min("lo").alias("m")).select(F.col("hi").alias("at"), "m")
        # Larger neighbours go to the node's own minimum, which is the node itself at a star's centre.
        large = now.join(least, F.col("lo") == F.col("at"), "left").select("hi", F.coalesce("m", "lo").alias("lo")).distinct()
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(least, "hi")
        now = stored(small.select("hi", F.col("m").alias("lo")).union(small.where("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))).distinct())


def candidate_groups(links: DataFrame, weights: DataFrame) -> DataFrame:
    """Where each linked record is to be compared: (id, group, low, high, block).

    ``weights`` has ``id`` and ``weight``. A group of moderate size is one block, compared
    with itself (low = high = 0). A larger one is dealt out to blocks, and every two
    blocks meet once; its members then have a row for each meeting.
    """
    members = connected_components(links).join(weights, F.col("node") == F.col("id")).select("id", F.col("component").alias("group"), "weight")
    sizes = members.groupBy("group").agg(
        F.greatest(F.ceil(F.sum("weight") / BLOCK_WEIGHT), F.ceil(F.count(F.lit(1)) / BLOCK_ROWS), F.lit(1)).cast("int").alias("blocks")
    )
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (
        members.join(sizes, "group")
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("_other", other)
        .select("id", "group", F.least("block", "_other").alias("low"), F.greatest("block", "_other").alias("high"), "block")
    )


def verified_links(members: DataFrame, similar: Callable[[list[str], np.ndarray], np.ndarray]) -> DataFrame:
    """Links (a, b) between the similar records of every meeting of two blocks.

    ``members`` adds ``text`` to the rows of ``candidate_groups``. ``similar`` takes texts and
    their block numbers and returns the index pairs that are alike, as an array of
    shape (n, 2). A union-find keeps one link per record.
    """

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        root = list(range(len(ids)))

        def find(i: int) -> int:
            while root[i] != i:
                root[i] = root[root[i]]
                i = root[i]
            return i

        if len(ids) > 1:
            for i, j in similar(table.column("text").to_pylist(), table.column("block").to_numpy()).tolist():
                i, j = find(i), find(j)
                root[max(i, j)] = min(i, j)
        roots = np.array([find(i) for i in range(len(ids))])
        moved = np.flatnonzero(roots != np.arange(len(ids)))
        return pa.table({"a": ids[moved], "b": ids[roots[moved]]})

    return members.groupBy("group", "low", "high").applyInArrow(compare, "a bigint, b bigint")

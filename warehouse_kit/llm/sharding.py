"""Spread records over weighted shards by rendezvous hashing.

Every (key, shard) pair has a fixed pseudo-random score, and a record goes to
the shard with the highest one. A further shard therefore draws records to
itself only: no record moves between the shards that were there before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warehouse_kit.operators.numbering import running_before


def shard_score(key: Column, shard: int, weight: float) -> Column:
    """Score of a key on a shard: weight / -ln(u), u uniform in (0, 1).

    The chance that a shard scores highest is its share of all weights. Keys are
    compared as text, so a number and its text are the same key; NULL is one key.
    """
    bits = F.shiftrightunsigned(F.xxhash64(key.cast("string"), F.lit(shard)), 11)
    return F.lit(float(weight)) / -F.ln((bits + F.lit(0.5)) / F.lit(float(1 << 53)))


def best_shard(key: Column, weights: Sequence[float]) -> Column:
    """The record's shard, from 0; equal scores go to the lower number."""
    scores = [F.struct(shard_score(key, i, w).alias("score"), F.lit(-i).alias("back")) for i, w in enumerate(weights)]
    return -F.array_max(F.array(*scores))["back"]


def assign_shards(
    df: DataFrame, key: str, text: str, weights: Sequence[float], added_weight: float = 1.0, overhead: int = 8
) -> DataFrame:
    """Shard, place in the shard and size of every record.

    Returns ``key``, ``size`` (UTF-8 bytes of the text plus ``overhead`` bytes of
    framing), ``text_crc32``, ``shard``, ``slot`` (gapless from 0 in each shard, in
    key order) and ``grown_shard``, the shard once one of ``added_weight`` joins.

    A NULL text has no bytes; an empty table gives an empty result. Rows with the
    same key, NULL included, share a shard. Other columns are not read.
    """
    if not weights or min(*weights, added_weight) <= 0:
        raise ValueError("every shard needs a positive weight")
    content = F.coalesce(F.col(text), F.lit(""))
    slim = df.select(
        F.col(key).alias("_key"),
        (F.octet_length(content) + overhead).cast("bigint").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
        best_shard(F.col(key), weights).alias("shard"),
        best_shard(F.col(key), [*weights, added_weight]).alias("grown_shard"),
        F.monotonically_increasing_id().alias("_row"),
    )
    placed = running_before(slim, ["shard"], ["_key", "_row"], None, "slot")
    return placed.select(F.col("_key").alias(key), "size", "text_crc32", "shard", F.col("slot").cast("bigint"), "grown_shard")

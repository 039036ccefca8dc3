"""Near-duplicate documents by SuperMinHash signatures.

Signatures are cut into bands; documents that share a band become candidates,
are compared on their full shingle sets, and are grouped over the links that hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warehouse_kit.llm.linking import candidate_groups, connected_components, shared_key_links, verified_links
from warehouse_kit.llm.shingles import band_keys, shingle_sets, signatures, similar_sets
from warehouse_kit.llm.storage import stored

#: A pair at 75 % similarity is missed by all 40 bands of 5 ranks once in 50,000 times.
BANDS, BAND_ROWS = 40, 5
#: Characters of text that are hashed together.
CHUNK = 1 << 20


def _chunks(texts: list[str | None]) -> Iterator[slice]:
    first, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text or "")
        if held >= CHUNK or i == len(texts) - 1:
            yield slice(first, i + 1)
            first, held = i + 1, 0


def near_duplicates(df: DataFrame, key: str, text: str, words: int = 5, percent: int = 75) -> DataFrame:
    """Connect documents whose sets of ``words``-word shingles are at least ``percent`` % alike.

    Returns ``key``, ``n_shingles`` (size of the whole text's set), ``component_id`` (smallest
    key reachable over links, itself included) and ``kept`` (key = component_id).

    A shorter text is one shingle; a text without words, or NULL, has none and links
    with nothing. Equal sets are one record until the end, so copies cost no pairs.
    Rows with a NULL key link with nothing and are kept. ``key`` must be a whole number;
    rows that share it count as one document. Other columns are not read.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids = batch.column("text").to_pylist(), batch.column("id")
            for part in _chunks(texts):
                sets = shingle_sets(texts[part], words)
                keys = band_keys(signatures(sets, BANDS * BAND_ROWS), BAND_ROWS).view(np.int64)
                bands = pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * BANDS, keys.ravel())
                one = [int(np.add.reduce(s).view(np.int64)) for s in sets]
                two = [int(np.bitwise_xor.reduce(s * (s | np.uint64(1)), initial=np.uint64(0)).view(np.int64)) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(part.start, part.stop - part.start),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.StructArray.from_arrays([pa.array(one, pa.int64()), pa.array(two, pa.int64())], ["a", "b"]),
                        bands,
                    ],
                    ["id", "n_shingles", "digest", "bands"],
                )

    docs = df.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
    signed = stored(docs.mapInArrow(sign, "id bigint, n_shingles bigint, digest struct<a:bigint,b:bigint>, bands array<bigint>"))
    linked = signed.where("n_shingles > 0 AND id IS NOT NULL")
    classes = linked.groupBy("digest", "n_shingles").agg(F.min("id").alias("first"))
    members = stored(linked.join(classes, ["digest", "n_shingles"]).select("id", "first", "n_shingles", F.when(F.col("id") == F.col("first"), F.col("bands")).alias("bands")))

    distinct = members.where("id = first")
    buckets = distinct.select(F.explode("bands").alias("key"), "id", F.lit(False).alias("probe"))
    meetings = candidate_groups(shared_key_links(buckets), distinct.select("id", F.col("n_shingles").alias("weight")))
    compared = meetings.join(docs, "id")
    links = verified_links(compared, lambda texts, blocks: similar_sets(shingle_sets(texts, words), blocks, percent))

    found = connected_components(links)
    reached = members.join(found, F.col("first") == F.col("node"), "left")
    groups = reached.groupBy(F.col("id").alias("_id")).agg(F.min(F.coalesce("component", "first")).alias("_component"))
    component = F.coalesce("_component", "id")
    return signed.join(groups, F.col("id") == F.col("_id"), "left").select(
        F.col("id").alias(key), "n_shingles", component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")
    )


def drop_near_duplicates(df: DataFrame, key: str, text: str, words: int = 5, percent: int = 75) -> DataFrame:
    """The rows of ``df`` without near copies: of each group, the one with the smallest key stays.

    Every row counts by itself, whether or not others have its key or it has none; rows
    without a key come last. All columns return under their names and in their order.
    """
    rows = stored(df.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("id")))
    found = near_duplicates(rows.select("id", F.col("row")[text].alias("text")), "id", "text", words, percent)
    keys = rows.select("id", F.col("row")[key].alias("key"))
    first = F.min(F.struct(F.col("key").isNull().alias("last"), "key", "id"))
    kept = found.join(keys, "id").groupBy("component_id").agg(first.alias("first")).select(F.col("first.id").alias("id"))
    return rows.join(kept, "id", "left_semi").select("row.*")

"""Near-equal lines across a corpus, by a segment-partition edit join.

A line within ``edits`` changes of another one keeps at least one of its
``edits`` + 1 segments whole. Lines of similar length therefore meet over the hash of
a segment and of the substrings where it can have moved to. Those that meet are
verified by a bit-parallel edit distance in a narrow band.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warehouse_kit.llm.hashing import RunHashes, mix
from warehouse_kit.llm.linking import candidate_groups, connected_components, shared_key_links, sift, verified_links
from warehouse_kit.llm.storage import stored


def length_classes(longest: int, edits: int) -> np.ndarray:
    """Smallest length of each class of similar lengths, from the shortest that can be compared."""
    bounds = [2 * edits + 1]
    while bounds[-1] <= longest:
        bounds.append(bounds[-1] + max(edits + 1, bounds[-1] // 8))
    return np.array(bounds)


def segment_keys(lines: Sequence[str], edits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(key, probe, index of the line) of every segment and every substring to look up.

    Lines must have more than ``edits`` characters twice over. All lines of a length class
    have segments of one size, the first half of them counted from the line's start and the
    others from its end, so that few shifts are possible. A line less than ``edits`` characters
    above the class below, or just that far, has keys in that class too.
    """
    codes = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    length = np.array([len(line) for line in lines], dtype=np.int64)
    at = np.cumsum(length) - length
    hashes, bounds = RunHashes(codes), length_classes(length.max(initial=0), edits)
    own = np.searchsorted(bounds, length, "right") - 1
    below = np.searchsorted(bounds, length - edits, "right") - 1
    lower = np.flatnonzero((below >= 0) & (below < own))
    owners, kind = np.concatenate([np.arange(len(lines)), lower]), np.concatenate([own, below[lower]])
    size, length, at = bounds[kind] // (edits + 1), length[owners], at[owners]
    keys, probes, found = [], [], []
    for i in range(edits + 1):
        # Some whole segment has i changes before it and at most the rest behind it.
        reach = min(i, edits - i)
        start = i * size if i == reach else length - (edits + 1 - i) * size
        place = (kind * (edits + 1) + i).astype(np.uint64)
        for shift in range(-reach, reach + 1):
            begin = start + shift
            ok = (begin >= 0) & (begin + size <= length)
            first = at[ok] + begin[ok]
            keys.append(mix(hashes.of(first, first + size[ok]) + place[ok]))
            probes.append(np.full(ok.sum(), shift != 0))
            found.append(owners[ok])
    return np.concatenate(keys), np.concatenate(probes), np.concatenate(found)


def within_edits(a: str, b: str, edits: int) -> bool:
    """Whether the Levenshtein distance is at most ``edits``.

    Bits 0 to 2 * ``edits`` of each column stand for the cells around the diagonal, as
    differences to their neighbours; the value is followed down the band's lower
    edge and then along the last row.
    """
    if a == b:
        return True
    lead = 0
    while lead < min(len(a), len(b)) and a[lead] == b[lead]:
        lead += 1
    a, b = a[lead:], b[lead:]
    while a and b and a[-1] == b[-1]:
        a, b = a[:-1], b[:-1]
    rows, columns = len(a), len(b)
    if abs(rows - columns) > edits:
        return False
    top, mask = 1 << (2 * edits), (2 << (2 * edits)) - 1
    up, down, value = mask & ~((1 << edits) - 1), 0, min(edits, rows)
    most = 2 * edits + columns - rows
    for j in range(1, columns + 1):
        equal, first = 0, j - edits
        for i in range(max(first, 1), min(j + edits, rows) + 1):
            if a[i - 1] == b[j - 1]:
                equal |= 1 << (i - first)
        same = ((((equal & up) + up) ^ up) | equal | down) & mask
        right, left = (down | ~(same | up)) & mask, same & up
        if j + edits <= rows:
            value += not same & top
            if value > most:
                return False
        else:
            last = 1 << (rows - first)
            value += bool(right & last) - bool(left & last)
        up, down = (left | ~((same >> 1) | right)) & mask, (same >> 1) & right
    return value <= edits


def near_lines(lines: Sequence[str], blocks: np.ndarray, edits: int) -> np.ndarray:
    """Index pairs of lines within ``edits`` changes; two blocks are compared with each other only.

    One change moves at most two character counts by one, which rules most pairs out.
    """
    counts = np.stack([np.bincount(np.frombuffer(x.encode("utf-32-le", "surrogatepass"), np.uint32) % 32, minlength=32) for x in lines])
    lengths = np.array([len(x) for x in lines])
    across = blocks.min() != blocks.max()
    order = np.argsort(lengths, kind="stable")
    found = []
    for at, i in enumerate(order):
        near = order[at + 1 : np.searchsorted(lengths[order], lengths[i] + edits, "right")]
        if across:
            near = near[blocks[near] != blocks[i]]
        near = near[np.abs(counts[near] - counts[i]).sum(axis=1) <= 2 * edits]
        found += [(i, j) for j in near if within_edits(lines[i], lines[j], edits)]
    return np.array(found, dtype=np.int64).reshape(-1, 2)


def repeated_lines(df: DataFrame, key: str, text: str, edits: int = 2, shortest: int = 20) -> DataFrame:
    """For every line of every text, its first near-equal occurrence and whether it stays.

    Returns ``key``, ``line`` (number from 0), ``first_key``, ``first_line`` and ``kept``. Lines
    within ``edits`` changes of each other, directly or over others, are one group, and
    the one with the smallest (key, line) stays. In lines of fewer than ``shortest``
    characters a change can turn one word into another, so they only repeat equal ones.

    ``key`` must tell documents apart. With a NULL key, lines repeat others only when
    equal to them, and come after all others. A NULL text has no lines; an empty one
    has one empty line. Other columns are not read.
    """
    return _repeats(df, key, text, edits, shortest).drop("_length")


def _repeats(df: DataFrame, key: str, text: str, edits: int, shortest: int) -> DataFrame:
    """``repeated_lines`` with the ``_length`` of each line."""
    if shortest <= 2 * edits:
        raise ValueError("lines need more than twice as many characters as edits")
    docs = df.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text IS NOT NULL")
    lines = docs.select("key", F.posexplode(F.split("text", "\n")).alias("line", "content"))
    id_ = F.xxhash64("content").alias("id")
    seen = stored(lines.select("key", "line", F.unhex(F.md5("content")).alias("digest"), id_, F.length("content").alias("weight")))

    def offer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, once = np.unique(batch.column("id").to_numpy(), return_index=True)
            texts = batch.column("content").take(pa.array(once)).to_pylist()
            for lo in range(0, len(texts), 4096):
                keys, probes, owners = segment_keys(texts[lo : lo + 4096], edits)
                columns = [pa.array(keys.view(np.int64)), pa.array(probes), pa.array(ids[lo : lo + 4096][owners])]
                yield pa.RecordBatch.from_arrays(columns, ["key", "probe", "id"])

    long = lines.where(F.length("content") >= shortest).select("content", id_)
    shared = stored(shared_key_links(long.mapInArrow(offer, "key bigint, probe boolean, id bigint")))
    # Few lines meet others; only their texts move.
    met, _ = sift(long, F.col("id"), shared.select(F.explode(F.array("a", "b")).alias("id")))
    texts = stored(met.groupBy("id").agg(F.min("content").alias("text")))
    meetings = candidate_groups(shared, texts.select("id", F.length("text").alias("weight")))
    links = verified_links(meetings.join(texts, "id"), lambda texts, blocks: near_lines(texts, blocks, edits))
    near = stored(connected_components(links))

    own = F.struct(F.col("key").isNull().alias("last"), "key", "line")
    distinct = seen.groupBy("digest", "id").agg(F.min(own).alias("first"), F.count(F.lit(1)).alias("times"))
    repeated, _ = sift(distinct, F.col("id"), near.select(F.col("node").alias("id")), F.col("times") > 1)
    grouped = repeated.join(near, F.col("id") == F.col("node"), "left")
    # Lines without near-equal ones are told apart by the whole digest.
    grouped = stored(grouped.select("digest", "id", "first", F.struct("component", F.when(F.col("component").isNull(), F.col("digest"))).alias("group")))
    firsts = grouped.groupBy("group").agg(F.min("first").alias("_first"))
    decided = grouped.select("digest", "group").join(firsts, "group").select("digest", "_first")
    some, single = sift(seen, F.col("id"), grouped)
    first = F.coalesce("_first", own)
    return some.join(decided, "digest", "left").select(
        F.col("key").alias(key), "line", first["key"].alias("first_key"), first["line"].alias("first_line"),
        (first == own).alias("kept"), F.col("weight").alias("_length"),
    ).union(single.select("key", "line", "key", "line", F.lit(True), "weight"))


def drop_repeated_lines(df: DataFrame, key: str, text: str, edits: int = 2, shortest: int = 20) -> DataFrame:
    """The rows of ``df`` without repeated lines; rows of which no words are left go.

    Repeats of fewer than ``shortest`` characters stay in the texts: they are list marks,
    short answers and blank lines, which their surroundings need. All columns return
    under their names and in their order. Rows with NULL text stay.

    Every row counts by itself, whether or not others have its key or it has none.
    Rows with the smallest key come first, and those without one last.
    """
    place = F.struct(F.col(key).isNull().alias("last"), F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"))
    rows = stored(df.select(F.struct("*").alias("row"), place.alias("_at")))
    found = _repeats(rows.select("_at", F.col("row")[text].alias("_text")), "_at", "_text", edits, shortest)
    gone = stored(
        found.where(~F.col("kept") & (F.col("_length") >= shortest))
        .groupBy(F.col("_at.row").alias("_id")).agg(F.collect_set("line").alias("_gone"))
    )
    # Only texts that may lose lines move.
    some, whole = sift(rows, F.col("_at.row"), gone.select(F.col("_id").alias("id")))
    some = some.join(gone, F.col("_at.row") == F.col("_id"), "left")
    left = F.array_join(F.filter(F.split(F.col("row")[text], "\n"), lambda x, i: ~F.array_contains("_gone", i)), "\n")
    cleaned = some.withColumn("_left", F.when(F.col("_gone").isNull(), F.col("row")[text]).otherwise(left))
    return cleaned.where("_gone IS NULL OR _left RLIKE '[^ \\\\t-\\\\r]'").select(
        *[(F.col("_left") if c == text else F.col("row")[c]).alias(c) for c in df.columns]
    ).union(whole.select("row.*"))

"""Fill-in-the-middle training texts: each document cut at two places and put in a new order.

The places are ranks of characters, while texts are stored as UTF-8 bytes. A learned
index leads from one to the other: straight lines, fitted to the byte offsets of all
characters within an error bound, predict an offset, and one stored byte for each
character corrects the prediction exactly.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
#: Start of the prefix, of the suffix and of the middle.
MARKERS = ("<P>", "<S>", "<M>")
#: The largest error of a fitted line, so that corrections fit into a byte.
BOUND = 127
#: Characters that are tried as one line before they are halved.
BLOCK = 4096
#: Bytes of text that are indexed at once, unless one text is longer.
CHUNK = 1 << 22


class RankIndex:
    """Byte offset of every character of some UTF-8 bytes, by the character's rank."""

    def __init__(self, data: np.ndarray):
        offsets = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        self.size = len(offsets) - 1
        self.corrections = np.zeros(len(offsets), np.int8)
        first = np.arange(0, len(offsets), BLOCK)
        last = np.minimum(first + BLOCK - 1, self.size)
        lines = []
        while len(first):
            slope = (offsets[last] - offsets[first]) / np.maximum(last - first, 1)
            length = last - first + 1
            starts = np.cumsum(length) - length
            rank = np.arange(length.sum()) + np.repeat(first - starts, length)
            error = offsets[rank] - _on_line(rank, *(np.repeat(x, length) for x in (first, offsets[first], slope)))
            good = np.maximum.reduceat(np.abs(error), starts) <= BOUND
            lines.append((first[good], offsets[first[good]], slope[good]))
            fitted = np.repeat(good, length)
            self.corrections[rank[fitted]] = error[fitted]
            first, last = first[~good], last[~good]
            middle = (first + last) // 2
            first, last = np.concatenate([first, middle + 1]), np.concatenate([middle, last])
        self.first, self.start, self.slope = (np.concatenate(x) for x in zip(*lines))
        order = np.argsort(self.first)
        self.first, self.start, self.slope = self.first[order], self.start[order], self.slope[order]

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        """Where the characters of these ranks begin; the rank after the last gives the end."""
        line = np.searchsorted(self.first, ranks, "right") - 1
        return _on_line(ranks, self.first[line], self.start[line], self.slope[line]) + self.corrections[ranks]


def _on_line(rank: np.ndarray, first: np.ndarray, start: np.ndarray, slope: np.ndarray) -> np.ndarray:
    return start + np.rint((rank - first) * slope).astype(np.int64)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with all bytes of their texts and the offsets that part these."""
    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK, "right")) - 1)
            yield batch.slice(first, last - first), data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
            first = last


def move_middles(
    df: DataFrame,
    key: str,
    text: str,
    keep: dict[str, Column],
    seed: int = 1,
    plain_percent: int = 10,
    suffix_first_percent: int = 20,
    markers: Sequence[str] = MARKERS,
) -> DataFrame:
    """Cut every text at two places drawn from its key, and put the middle last.

    Returns the columns of ``keep``, then ``n`` (characters), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``. Form ``psm`` is prefix, suffix, middle, and ``spm`` is
    suffix, prefix, middle, each after its marker; the other texts stay ``plain``, with
    NULL for the parts: ``plain_percent`` of them, empty and NULL texts (both give an
    empty output) and texts that hold a marker. ``seed`` and key decide alone, so that
    equal keys are cut by the same draws; a NULL key counts as an empty one.
    """
    if any(a[i:] and b.startswith(a[i:]) for a in markers for b in markers for i in range(a == b, len(a))):
        raise ValueError(f"markers must not overlap: {markers}")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)]
    whole = F.coalesce(F.col(text), F.lit(""))
    plain = (whole == "") | (draws[2] % 100 >= 100 - plain_percent)
    for marker in markers:
        plain = plain | F.contains(whole, F.lit(marker))
    form = F.when(plain, PLAIN).when(draws[3] % 100 < suffix_first_percent, SUFFIX_FIRST).otherwise(PREFIX_FIRST)
    prefix_mark, suffix_mark, middle_mark = (m.encode() for m in markers)

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, ends in _pieces(batches):
            index = RankIndex(data)
            # Texts begin at characters, so ranks of their starts are found by counting.
            ranks = np.r_[0, np.cumsum((data & 0xC0) != 0x80)][ends]
            count = np.diff(ranks)
            one, two = (batch.column(c).to_numpy() % (count + 1) for c in ("one", "two"))
            low, high = np.minimum(one, two), np.maximum(one, two)
            low_at, high_at = index.offsets(ranks[:-1] + low), index.offsets(ranks[:-1] + high)
            forms, held, out = batch.column("form").to_pylist(), data.tobytes(), []
            for form, start, a, b, end in zip(forms, ends[:-1].tolist(), low_at.tolist(), high_at.tolist(), ends[1:].tolist()):
                if form == PLAIN:
                    out.append(held[start:end])
                    continue
                parts = [prefix_mark + held[start:a], suffix_mark + held[b:end]]
                out.append(b"".join(parts if form == PREFIX_FIRST else parts[::-1]) + middle_mark + held[a:b])
            none = np.array([f == PLAIN for f in forms], bool)
            columns = [
                batch.column("kept"), pa.array(count), batch.column("form"),
                pa.array(low, mask=none), pa.array(high - low, mask=none), pa.array(out, pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["kept", "n", "form", "prefix_chars", "middle_chars", "output"])

    rows = df.select(
        F.struct(*[c.alias(n) for n, c in keep.items()]).alias("kept"), whole.cast("binary").alias("text"),
        form.alias("form"), draws[0].alias("one"), draws[1].alias("two"),
    )
    kept = rows.schema["kept"].dataType.simpleString()
    moved = rows.mapInArrow(move, f"kept {kept}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output binary")
    return moved.select("kept.*", "n", "form", "prefix_chars", "middle_chars", F.col("output").cast("string").alias("output"))


def original_text(output: Column, form: Column, markers: Sequence[str] = MARKERS) -> Column:
    """The text that ``move_middles`` made an output of, from the output and its form alone."""
    prefix_mark, suffix_mark, middle_mark = markers
    ordered, middle = F.substring_index(output, middle_mark, 1), F.substring_index(output, middle_mark, -1)
    prefix = F.when(form == PREFIX_FIRST, F.substring_index(ordered, suffix_mark, 1)).otherwise(ordered)
    suffix = F.when(form == SUFFIX_FIRST, F.substring_index(ordered, prefix_mark, 1)).otherwise(ordered)
    moved = F.concat(F.substring_index(prefix, prefix_mark, -1), middle, F.substring_index(suffix, suffix_mark, -1))
    return F.when(form == PLAIN, output).otherwise(moved)

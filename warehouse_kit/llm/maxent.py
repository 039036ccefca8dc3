"""Log-probabilities of texts under a hashed maximum-entropy language model.

A word's probability is that of its class, given the words before it, times the word's
share of its class. Frequent words are classes of their own; the others are classed by
their ending. The class comes from a softmax over features of the three classes
before: runs of one and two, and those beyond a gap, each hashed to a row of weights.

Tasks train on their own texts from common weights, which are then averaged, in
several rounds over different texts, so that every text is used once. Words are
counted over all training texts. Only a bounded number of frequent words is copied to
every task; the others meet their counts in a join.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warehouse_kit.llm.hashing import mix
from warehouse_kit.llm.storage import stored
from warehouse_kit.operators.sizing import quote_name

#: Frequent words that each are a class, and endings that each are one.
WORD_CLASSES, ENDING_CLASSES = 40, 55
CLASSES = WORD_CLASSES + ENDING_CLASSES + 1
#: Bytes of a word that make its ending.
ENDING = 2
#: Rows of weights that features are hashed to.
CELLS = 1 << 14
#: Words whose counts every task holds; none is longer than ``LONGEST`` and a digest.
FREQUENT = 1 << 17
LONGEST = 64
#: Parts of the training texts, out of 16, that the rounds use.
ROUNDS = (1, 3, 12)
#: Tokens for one gradient step, bytes of text that are split at once, weights in a row that is sent.
STEP, CHUNK, BLOCK = 4096, 1 << 22, 256
#: The end of a text counts as an empty word.
END = b""


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of the texts in a row, each text's with an end after them, and where each text's begin.

    A-Z are lower-cased; words are what space and the characters 9 to 13 separate. A word of more than
    ``LONGEST`` bytes stands as a space and its digest.
    """
    texts = texts.cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]].copy()
    ends = ends - ends[0]
    data[(data >= 65) & (data <= 90)] += 32
    letter = (data != 32) & ((data < 9) | (data > 13))
    first = letter.copy()
    first[1:] &= ~letter[:-1]
    # A text's first letter begins a word whatever the text before ends with.
    opening = ends[:-1][np.diff(ends) > 0]
    first[opening] = letter[opening]
    starts = np.flatnonzero(first)
    place = np.cumsum(letter) - 1
    bounds = np.searchsorted(starts, ends)
    letters_before = np.r_[0, place + 1][ends[1:]]
    offsets = np.insert(place[starts], bounds[1:], letters_before)
    offsets = np.append(offsets, letter.sum()).astype(np.int64)
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data[letter])])
    coded = words.dictionary_encode()
    distinct = coded.dictionary.cast(pa.binary())
    long = np.flatnonzero(np.asarray(pc.binary_length(distinct)) > LONGEST)
    if len(long):
        values = distinct.to_pylist()
        for i in long:
            values[i] = b" " + hashlib.sha256(values[i]).hexdigest().encode()
        distinct = pa.array(values, pa.binary())
    return pa.DictionaryArray.from_arrays(coded.indices, distinct), bounds + np.arange(len(bounds))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``CHUNK`` bytes of text, or one longer text."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column("text")).to_numpy().astype(np.int64))
        first = 0
        while first < len(sizes):
            before = sizes[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(sizes, before + CHUNK, "right")))
            yield batch.slice(first, last - first)
            first = last


@dataclass
class LanguageModel:
    """Word counts and weights. ``counts`` (word, n) is a table; the rest fits into every task."""

    counts: DataFrame
    tokens: int
    types: int
    #: The most frequent words, with the end of a text before them.
    frequent: pa.Array
    frequent_counts: np.ndarray
    endings: pa.Array
    #: log10 of what the words of each class have together, one unseen word included.
    class_sizes: np.ndarray
    weights: np.ndarray


def _class_finder(model: LanguageModel) -> Callable[[pa.Array], np.ndarray]:
    """A function from words to their classes that tasks can hold."""
    own, endings = pa.array(model.frequent[:WORD_CLASSES].to_pylist(), pa.binary()), model.endings

    def classes(words: pa.Array) -> np.ndarray:
        ending = pc.index_in(pc.binary_slice(words, -ENDING), endings)
        found = pc.coalesce(pc.index_in(words, own), pc.add(ending, WORD_CLASSES), pa.scalar(CLASSES - 1, pa.int32()))
        return found.to_numpy()

    return classes


def features(classes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Rows of weights that each token's features lead to (features x tokens)."""
    place = np.arange(len(classes)) - np.repeat(bounds[:-1], np.diff(bounds))
    one, two, three = (np.where(place >= d, np.roll(classes, d), CLASSES).astype(np.uint64) + np.uint64(1) for d in (1, 2, 3))
    none = np.uint64(0)
    seen = [(one, none, none), (none, two, none), (none, none, three), (one, two, none)]
    shift = np.uint64(20)
    return np.stack([mix((a << shift | b) << shift | c) & np.uint64(CELLS - 1) for a, b, c in seen]).astype(np.int64)


def log_shares(weights: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Natural log-probability of every class for each token (tokens x classes)."""
    out = weights[cells[0]]
    for row in cells[1:]:
        out += weights[row]
    out -= out.max(axis=1, keepdims=True)
    out -= np.log(np.exp(out).sum(axis=1, keepdims=True))
    return out


def train(weights: np.ndarray, squares: np.ndarray, cells: np.ndarray, classes: np.ndarray, rate: float = 1.0) -> None:
    """Gradient steps over the tokens, each row of weights at its own falling rate."""
    cells = cells.astype(np.int16)
    for lo in range(0, len(classes), STEP):
        own, target = cells[:, lo : lo + STEP], classes[lo : lo + STEP]
        gradient = -np.exp(log_shares(weights, own))
        gradient[np.arange(len(target)), target] += 1
        for row in own:
            order = np.argsort(row, kind="stable")
            first = np.flatnonzero(np.diff(row[order], prepend=-1))
            cell, total = row[order[first]], np.add.reduceat(gradient[order], first, axis=0)
            squares[cell] += np.einsum("ij,ij->i", total, total)
            weights[cell] += total * (rate / np.sqrt(squares[cell] + 1))[:, None]


def learn_language_model(df: DataFrame, text: str) -> LanguageModel:
    """Count the words of all texts and fit the weights to them.

    NULL texts count as empty ones, which have an end only. With no rows at all, every
    text gets the probability 1.
    """
    draw = F.pmod(F.xxhash64(*[F.col(quote_name(c)) for c in df.columns]), F.lit(sum(ROUNDS)))
    rows = df.select(F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"), draw.alias("draw"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            words, _ = split_words(batch.column("text"))
            yield pa.RecordBatch.from_arrays([words.dictionary, pa.array(np.bincount(words.indices.to_numpy()))], ["word", "n"])

    counts = stored(rows.select("text").mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n")))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("word").alias("types")).first()
    # Words by steps of 9 % in frequency: the upper steps that fit together are the frequent ones.
    level = F.floor(F.log2("n") * 8)
    steps = sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True)
    fitting = [r.level for r, held in zip(steps, np.cumsum([r["count"] for r in steps])) if held < FREQUENT]
    top = counts.where((level >= min(fitting, default=1 << 10)) | (F.col("word") == F.lit(END))).toArrow()
    top = top.sort_by([("n", "descending"), ("word", "ascending")]).combine_chunks()
    first = pc.equal(top["word"], pa.scalar(END, pa.binary()))
    top = pa.concat_tables([top.filter(first), top.filter(pc.invert(first))])
    words, sizes = top["word"].combine_chunks(), top["n"].to_numpy()
    own = [F.lit(w) for w in words[:WORD_CLASSES].to_pylist()]
    ending = F.substring(F.col("word"), -ENDING, ENDING)
    # At most 2^16 endings of two bytes.
    found = counts.where(~F.col("word").isin(own)).groupBy(ending.alias("ending")).agg(F.sum("n").alias("n"), F.count("n").alias("types"))
    ranked = sorted(found.collect(), key=lambda r: (-r.n, r.ending))
    size = np.zeros((CLASSES, 2))
    size[: len(own)] = np.stack([sizes[: len(own)], np.ones(len(own))], axis=1)
    for i, r in enumerate(ranked):
        size[WORD_CLASSES + min(i, ENDING_CLASSES)] += r.n, r.types
    endings = pa.array([bytes(r.ending) for r in ranked[:ENDING_CLASSES]], pa.binary())
    weights = np.zeros((CELLS, CLASSES), np.float32)
    model = LanguageModel(counts, total.n, total.types, words, sizes, endings, np.log10(size[:, 0] + 0.5 * (size[:, 1] + 1)), weights)
    for i, part in enumerate(ROUNDS):
        first = sum(ROUNDS[:i])
        model.weights = _averaged(rows.where(F.col("draw").between(first, first + part - 1)).select("text"), model)
    return model


def _averaged(rows: DataFrame, model: LanguageModel) -> np.ndarray:
    """The model's weights after every task has trained on its rows, averaged by how often a task used them."""
    start, classes = model.weights, _class_finder(model)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, squares, used = start.copy(), np.zeros(CELLS, np.float32), np.zeros(CELLS)
        for batch in _pieces(batches):
            words, bounds = split_words(batch.column("text"))
            own = classes(words.dictionary)[words.indices.to_numpy()]
            cells = features(own, bounds)
            train(weights, squares, cells, own)
            used += np.bincount(cells.ravel(), minlength=CELLS)
        for lo in np.flatnonzero(used.reshape(-1, BLOCK).any(axis=1)) * BLOCK:
            change = (weights - start)[lo : lo + BLOCK].astype(np.float16)
            yield pa.RecordBatch.from_arrays([pa.array([lo]), pa.array([used[lo : lo + BLOCK].tobytes()]), pa.array([change.tobytes()])], ["at", "used", "change"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                used = np.frombuffer(row["used"])[:, None]
                change = np.frombuffer(row["change"], np.float16).reshape(BLOCK, CLASSES)
                total = sums.setdefault(row["at"], np.zeros((BLOCK, CLASSES + 1)))
                total += np.concatenate([used, used * change], axis=1)
        for at, total in sums.items():
            mean = (total[:, 1:] / np.maximum(total[:, :1], 1)).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([mean.tobytes()])], ["at", "change"])

    trained = rows.mapInArrow(fit, "at bigint, used binary, change binary")
    weights = start.copy()
    for row in trained.repartition("at").mapInArrow(add, "at bigint, change binary").toLocalIterator():
        weights[row.at : row.at + BLOCK] += np.frombuffer(row.change, np.float32).reshape(BLOCK, CLASSES)
    return weights


def score_texts(df: DataFrame, text: str, model: LanguageModel, keep: dict[str, Column]) -> DataFrame:
    """The log10 probability of every whole text, under the model and under word counts alone.

    Returns the columns of ``keep``, then ``n_tokens`` (words and one end), ``n_known`` (of
    these, seen in training), ``train_tokens``, ``base_score`` (words drawn one by one by their
    smoothed counts) and ``score`` (the model's). NULL and empty texts are an end only.
    Repeated rows are scored each.
    """
    weights, sizes, classes, frequent = model.weights, model.class_sizes, _class_finder(model), model.frequent
    logs = np.log10(model.frequent_counts + 0.5)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            words, bounds = split_words(batch.column("text"))
            word, distinct = words.indices.to_numpy(), words.dictionary
            own = classes(distinct)[word]
            cells, model_logs = features(own, bounds), -sizes[own]
            for lo in range(0, len(own), STEP):
                target = own[lo : lo + STEP]
                shares = log_shares(weights, cells[:, lo : lo + STEP])
                model_logs[lo : lo + STEP] += shares[np.arange(len(target)), target] / np.log(10)
            at = pc.fill_null(pc.index_in(distinct, frequent), -1).to_numpy()
            common = (at >= 0)[word]
            count_logs = np.where(at >= 0, logs[at], 0)[word] if len(logs) else np.zeros(len(word))
            owner = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
            rare, times = np.unique(owner[~common] * len(distinct) + word[~common], return_counts=True)
            each = pa.StructArray.from_arrays([distinct.take(pa.array(rare % len(distinct))), pa.array(times)], ["word", "n"])
            parts = np.searchsorted(rare, np.arange(batch.num_rows + 1) * len(distinct)).astype(np.int32)
            columns = [
                batch.column("kept"), pa.array(np.diff(bounds)), pa.array(np.add.reduceat(common, bounds[:-1], dtype=np.int64)),
                pa.array(np.add.reduceat(count_logs, bounds[:-1])), pa.array(np.add.reduceat(model_logs, bounds[:-1])),
                pa.ListArray.from_arrays(pa.array(parts), each),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["kept", "tokens", "known", "counted", "modelled", "rare"])

    rows = df.select(F.struct(*[c.alias(n) for n, c in keep.items()]).alias("kept"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    schema = f"kept {rows.schema['kept'].dataType.simpleString()}, tokens bigint, known bigint, counted double, modelled double, rare array<struct<word:binary,n:bigint>>"
    scored = stored(rows.mapInArrow(score, schema).withColumn("id", F.monotonically_increasing_id()))
    # A word outside the frequent ones is too rare to crowd a task of this join.
    rare = scored.select("id", F.explode("rare").alias("held")).select("id", "held.word", F.col("held.n").alias("times"))
    met = rare.join(model.counts, "word", "left").groupBy("id").agg(
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_counted"),
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("rare_known"),
    )
    counted = F.col("counted") + F.coalesce("rare_counted", F.lit(0.0))
    return scored.join(met, "id", "left").select(
        "kept.*",
        F.col("tokens").alias("n_tokens"),
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        (counted - F.col("tokens") * F.lit(float(np.log10(model.tokens + 0.5 * (model.types + 1))))).alias("base_score"),
        (counted + F.col("modelled")).alias("score"),
    )

"""Language identification that allows for several languages in one text.

Every word of a text is taken as written in one of the learned languages, each of
which gives the word a likelihood by its character trigrams. Expectation
maximisation estimates the share of each language in the text; a further language
is accepted only where it raises the likelihood by more than a penalty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warehouse_kit.llm.batches import row_runs
from warehouse_kit.llm.hashing import mix

UNKNOWN = "und"
#: Trigrams are counted in 2^16 hashed cells.
CELLS = 1 << 16
#: Bytes of text that are looked at together.
CHUNK = 1 << 18


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def word_trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(cell of each letter's trigram, first letter of each word, first word of each text, and one past the last).

    Letters are lower-cased, and everything else counts as a gap between words.
    """
    lowered = [t.lower() for t in texts]
    codes = np.frombuffer((" " + " ".join(lowered) + " ").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = _letters()[codes]
    plain = np.where(letter, codes, 0).astype(np.uint64)
    at = np.flatnonzero(letter)
    cells = mix(plain[at - 1] << np.uint64(42) | plain[at] << np.uint64(21) | plain[at + 1]) & np.uint64(CELLS - 1)
    words = np.flatnonzero(~letter[at - 1])
    texts_at = np.cumsum([1] + [len(t) + 1 for t in lowered])
    return cells.astype(np.int64), words, np.searchsorted(at[words], texts_at)


def _chunks(batches: Iterator[pa.RecordBatch], texts_of: Callable[[pa.RecordBatch], pa.Array]) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Batches cut to about ``CHUNK`` bytes of text, with NULL texts as empty ones."""
    for batch in batches:
        texts = texts_of(batch)
        for first, count in row_runs(texts, CHUNK):
            yield batch.slice(first, count), [t or "" for t in texts.slice(first, count).to_pylist()]


def learn_languages(df: DataFrame, text: str, language: str, sample: int = 5000, smoothing: float = 0.1) -> tuple[list[str], np.ndarray]:
    """Log-probability of each trigram cell in each language: (names, array of languages x cells).

    Learns from about ``sample`` rows of each language, drawn by a hash of the text,
    and from all rows of a language that has fewer. Rows without language or text
    teach nothing.
    """
    rows = df.select(F.col(text).alias("text"), F.col(language).alias("language")).where("text IS NOT NULL AND language IS NOT NULL")
    sizes = {r["language"]: r["n"] for r in rows.groupBy("language").agg(F.count(F.lit(1)).alias("n")).collect()}
    names = sorted(sizes)
    if not names:
        return [], np.zeros((0, CELLS), np.float32)
    share = F.create_map(*[F.lit(x) for n in names for x in (n, min(1.0, sample / sizes[n]))])
    draw = F.shiftrightunsigned(F.xxhash64("text"), 11) / F.lit(float(1 << 53))
    drawn = rows.where(draw < share[F.col("language")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(names), CELLS), np.int64)
        for batch, texts in _chunks(batches, lambda b: b.column("text")):
            cells, words, bounds = word_trigrams(texts)
            known = np.array([names.index(x) for x in batch.column("language").to_pylist()])
            letters = np.diff(np.r_[words, len(cells)][bounds])
            total += np.bincount(np.repeat(known, letters) * CELLS + cells, minlength=total.size).reshape(total.shape)
        spoken, cell = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(spoken), pa.array(cell), pa.array(total[spoken, cell])], ["l", "c", "n"])

    counts = drawn.mapInArrow(count, "l bigint, c bigint, n bigint").groupBy("l", "c").agg(F.sum("n").alias("n")).toArrow()
    table = np.full((len(names), CELLS), smoothing)
    table[counts["l"].to_numpy(), counts["c"].to_numpy()] += counts["n"].to_numpy()
    return names, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def language_shares(words: np.ndarray, bounds: np.ndarray, rounds: int = 12, penalty: float = 3.0) -> np.ndarray:
    """Share of each language in each text, from the words' log-likelihoods (words x languages).

    Starts from the best single language. Where all languages together can't beat it
    by the penalty, no set can, and it stands. Elsewhere the most frequent ones are
    tried as sets of 2, 3 and so on, at ``penalty`` * ln(1 + words) for each language.
    """
    count = np.diff(bounds)
    out = np.zeros((len(count), words.shape[1]))
    full = np.flatnonzero(count)
    if not len(full):
        return out
    starts, size = bounds[:-1][full], count[full]
    single = np.add.reduceat(words, starts, axis=0, dtype=np.float64)
    best = single.max(axis=1)
    chosen = np.zeros_like(single)
    chosen[np.arange(len(full)), single.argmax(axis=1)] = 1
    cost = penalty * np.log1p(size)
    # No mixture does better than the best language of every single word.
    open_ = np.flatnonzero(np.add.reduceat(words.max(axis=1), starts, dtype=np.float64) - best > cost)
    if len(open_):
        own = np.concatenate([np.arange(s, s + n) for s, n in zip(starts[open_], size[open_])])
        size = size[open_]
        first, text = np.cumsum(size) - size, np.repeat(np.arange(len(open_)), size)
        peak = words[own].max(axis=1, keepdims=True)
        like = np.exp(words[own] - peak)
        base = np.add.reduceat(peak[:, 0], first, dtype=np.float64)

        def fit(share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            for _ in range(rounds):
                joint = like * share[text]
                total = joint.sum(axis=1, keepdims=True)
                share = np.add.reduceat(joint / np.maximum(total, 1e-300), first, axis=0) / size[:, None]
            seen = (like * share[text]).sum(axis=1)
            return share, base + np.add.reduceat(np.log(np.maximum(seen, 1e-300)), first)

        everything, _ = fit(np.full((len(open_), words.shape[1]), 1 / words.shape[1]))
        order = np.argsort(-everything, axis=1, kind="stable")
        score, result = best[open_].copy(), chosen[open_]
        for k in range(2, words.shape[1] + 1):
            start = np.zeros_like(everything)
            np.put_along_axis(start, order[:, :k], 1 / k, axis=1)
            share, fitted = fit(start)
            fitted -= (k - 1) * cost[open_]
            better = fitted > score
            score[better], result[better] = fitted[better], share[better]
        chosen[open_] = result
    out[full] = chosen
    return out


def identify_languages(df: DataFrame, text: str, model: tuple[list[str], np.ndarray], keep: dict[str, Column]) -> DataFrame:
    """The main language of every text, with its share of the words.

    Returns the columns of ``keep``, then ``lang_pred``, ``score`` (0 to 1) and ``shares`` (map
    of every language found). A text that is NULL or has no letter is ``und`` with score
    0, and so is every text when there was nothing to learn from. Equal shares go to
    the first name. Only the text decides; the whole of it is read. A kept column with
    the name of ``text`` must be the text itself, which then goes to Python only once.
    """
    names, table = model
    by_cell = np.ascontiguousarray(table.T)
    with_rows = text in keep

    def texts_of(batch: pa.RecordBatch) -> pa.Array:
        return pc.struct_field(batch.column("kept"), text) if with_rows else batch.column("text")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _chunks(batches, texts_of):
            cells, words, bounds = word_trigrams(texts)
            if names and len(words):
                shares = language_shares(np.add.reduceat(by_cell[cells], words, axis=0), bounds)
            else:
                shares = np.zeros((len(texts), len(names) or 1))
            top, score = shares.argmax(axis=1), np.minimum(shares.max(axis=1), 1.0)
            found = pa.array([names[i] if s > 0 else UNKNOWN for i, s in zip(top, score)])
            several = [[(names[i], float(row[i])) for i in np.flatnonzero(row > 0)] for row in shares]
            columns = [batch.column("kept"), found, pa.array(score), pa.array(several, pa.map_(pa.string(), pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, ["kept", "lang_pred", "score", "shares"])

    sent = [F.struct(*[c.alias(n) for n, c in keep.items()]).alias("kept")]
    rows = df.select(sent if with_rows else [*sent, F.col(text).alias("text")])
    kept = rows.schema["kept"].dataType.simpleString()
    found = rows.mapInArrow(predict, f"kept {kept}, lang_pred string, score double, shares map<string,double>")
    return found.select("kept.*", "lang_pred", "score", "shares")

"""Token ids of whole texts, with every distinct word of a batch encoded once."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer


def take_runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs values[start : start + length], one after the other."""
    ends = np.cumsum(lengths)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)]


class WordEncoder:
    """Encodes with a tokenizer that drops white space, so that words can be encoded apart.

    Gives the ids that ``Tokenizer.encode(text, add_special_tokens=False)`` gives.
    """

    #: Words that are encoded in one call, parted at the tokens that end a word.
    TOGETHER = 64
    #: Words that are remembered from batch to batch; beyond, all are forgotten.
    MOST = 200_000

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self._forget()
        size = self.tokenizer.get_vocab_size()
        self.ends = np.array([str(self.tokenizer.id_to_token(i)).endswith("</w>") for i in range(size)])

    def _each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many each text has."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.array([len(ids) for ids in found], dtype=np.int64)
        return np.fromiter((i for ids in found for i in ids), np.uint32, int(lengths.sum())), lengths

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.values, self.lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _letters(self, words: list[str]) -> np.ndarray:
        """Places of words of letters only in ``values`` and ``lengths``; each ends with a word-end token."""
        if len(self.known) > self.MOST:
            self._forget()
        new = [w for w in words if w not in self.known]
        ids, lengths = self._each([" ".join(new[i : i + self.TOGETHER]) for i in range(0, len(new), self.TOGETHER)])
        ends = np.flatnonzero(self.ends[ids]) + 1
        ids, lengths = (ids, np.diff(ends, prepend=0)) if len(ends) == len(new) else self._each(new)
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.values, self.lengths = np.concatenate([self.values, ids]), np.concatenate([self.lengths, lengths])
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary
        # "Word," has the ids of "word" and of ",": fewer words to encode.
        plain = pc.match_substring_regex(words, "^[^\\P{L}İ]+[,.]?$").to_numpy(zero_copy_only=False)
        chosen = words.filter(pa.array(plain))
        stems = pc.ascii_lower(pc.utf8_rtrim(chosen, ",.")).dictionary_encode()
        others = words.filter(pa.array(~plain)).to_pylist()

        places = self._letters(stems.dictionary.to_pylist())
        parts = [(self.values, self.lengths), self._each(others), self._each([",", "."])]
        values, lengths = (np.concatenate(x) for x in zip(*parts))
        starts, n = np.cumsum(lengths) - lengths, len(self.lengths)
        first = np.empty(len(words), np.int64)
        first[plain], first[~plain] = places[stems.indices.to_numpy()], n + np.arange(len(others))
        mark = np.full(len(words), -1)
        mark[plain] = np.where(pc.ends_with(chosen, ","), 0, np.where(pc.ends_with(chosen, "."), 1, -1))
        second = n + len(others) + np.maximum(mark, 0)
        runs = np.stack([starts[first], starts[second]], axis=1).ravel()
        sizes = np.stack([lengths[first], np.where(mark >= 0, lengths[second], 0)], axis=1)
        values, lengths = take_runs(values, runs, sizes.ravel()), sizes.sum(axis=1)
        starts = np.cumsum(lengths) - lengths

        at = coded.indices.to_numpy()
        sums = np.r_[0, np.cumsum(lengths[at])]
        return take_runs(values, starts[at], lengths[at]), np.diff(sums[split.offsets.to_numpy() - split.offsets[0].as_py()])


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The process's encoder for a tokenizer file, with the words that it has seen."""
    # A task has one core; further threads would each hold memory of their own.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path)

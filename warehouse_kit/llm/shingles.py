"""Sets of word shingles, their SuperMinHash signatures and their overlap, in numpy."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from warehouse_kit.llm.hashing import RunHashes, mix

STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: Sequence[str | None], words: int) -> list[np.ndarray]:
    """Each text's distinct runs of ``words`` words as sorted 64-bit hashes.

    A-Z are lower-cased; words are what space and the characters 9 to 13 separate. A
    text with fewer words is one run of all of them; without any, the set is empty.
    """
    parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    symbols = np.frombuffer(b" " + b" ".join(parts) + b" ", dtype=np.uint8).copy()
    symbols[(symbols >= 65) & (symbols <= 90)] += 32
    blank = (symbols == 32) | ((symbols >= 9) & (symbols <= 13))
    change = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts, ends = change[::2], change[1::2]
    hashes = RunHashes(symbols).of(starts, ends)
    bounds = np.searchsorted(starts, np.cumsum([1] + [len(p) + 1 for p in parts]))
    out = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        own = hashes[lo:hi]
        width = min(words, len(own))
        if width == 0:
            out.append(own)
            continue
        runs = np.full(len(own) - width + 1, width, dtype=np.uint64)
        for k in range(width):
            runs = runs * STEP + own[k : len(own) - width + 1 + k]
        out.append(np.unique(mix(runs)))
    return out


def signatures(sets: Sequence[np.ndarray], size: int) -> np.ndarray:
    """SuperMinHash signatures, one row of ``size`` (at most 256) values for each non-empty set.

    In step j every element claims one more place of a random permutation, with
    rank j plus a random fraction; a place keeps the lowest rank. Once all places of a
    set hold ranks below j + 1, later steps cannot change it, so large sets stop after
    a few steps. The places of one signature never share an element's rank, which
    makes them vary less than independent minima.
    """
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    elements = np.concatenate([*sets, np.zeros(0, np.uint64)]).astype(np.uint64)
    ranks = np.full(len(sets) * size, np.inf)
    steps = np.arange(1, size + 1, dtype=np.uint64) * STEP
    for lo in range(0, len(elements), 1 << 17):
        own, seed = owner[lo : lo + (1 << 17)], elements[lo : lo + (1 << 17)]
        places = np.tile(np.arange(size, dtype=np.uint8), (len(own), 1))
        live = np.arange(len(own))
        for j in range(size):
            draw = mix(seed[live] + steps[j])
            k = j + ((draw & np.uint64(0xFFFFFFFF)) * np.uint64(size - j) >> np.uint64(32)).astype(np.int64)
            chosen = places[live, k]
            places[live, k] = places[live, j]
            np.minimum.at(ranks, own[live] * size + chosen, j + (draw >> np.uint64(32)) * 2.0**-32)
            highest = ranks.reshape(-1, size)[own[0] : own[-1] + 1].max(axis=1)
            live = live[highest[own[live] - own[0]] >= j + 1]
            if not len(live):
                break
    return ranks.reshape(-1, size)


def band_keys(ranks: np.ndarray, rows: int) -> np.ndarray:
    """One key for each band of ``rows`` places: equal where the band's ranks are."""
    bits = ranks.view(np.uint64).reshape(len(ranks), -1, rows)
    keys = np.broadcast_to(np.arange(bits.shape[1], dtype=np.uint64), bits.shape[:2]).copy()
    for k in range(rows):
        keys = mix(keys * STEP + bits[:, :, k])
    return keys


def similar_sets(sets: Sequence[np.ndarray], blocks: np.ndarray, percent: int) -> np.ndarray:
    """Index pairs whose intersection is at least ``percent`` hundredths of the union.

    Two blocks are compared with each other, one with itself. Only what several sets
    hold can intersect, so sets are put aside as soon as too little of them is shared.
    """
    sizes = np.array([len(s) for s in sets])
    owner, elements = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
    while True:
        _, code, count = np.unique(elements, return_inverse=True, return_counts=True)
        shared = count[code] > 1
        left = np.bincount(owner[shared], minlength=len(sets))
        keep = shared & (100 * left >= percent * sizes)[owner]
        if keep.all():
            break
        owner, elements = owner[keep], elements[keep]
    rows, at = np.unique(owner, return_inverse=True)
    if not len(rows):
        return np.zeros((0, 2), np.int64)
    overlap = np.zeros((len(rows), len(rows)), np.float32)
    order = np.argsort(code, kind="stable")
    at, code = at[order], code[order]
    for first in range(0, len(count), 4096):
        lo, hi = np.searchsorted(code, [first, first + 4096])
        held = np.zeros((len(rows), 4096), np.float32)
        held[at[lo:hi], code[lo:hi] - first] = 1
        overlap += held @ held.T
    n = sizes[rows]
    overlap = overlap.astype(np.int64)
    alike = np.triu(100 * overlap >= percent * (n[:, None] + n[None, :] - overlap), 1)
    if blocks.min() != blocks.max():
        alike &= blocks[rows][:, None] != blocks[rows][None, :]
    return rows[np.argwhere(alike)]

"""Sketches of word-shingle sets: one-permutation MinHash with optimal densification.

One hash per shingle serves all bins: its top bits name the bin, the rest is
the value, and each bin keeps its smallest value. An empty bin takes the value
of a filled one, found by a probe sequence that depends on the bin alone, so
equal positions of two sketches still agree with the sets' Jaccard similarity.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from postline.llm.words import Words, mix, slices

BIN_BITS = 7
BINS = 1 << BIN_BITS
#: Bits of a shingle's hash; the others hold the text's number within a slice.
SHINGLE_BITS = 52
_VALUE_BITS = SHINGLE_BITS - BIN_BITS
_MOST_TEXTS = 1 << (64 - SHINGLE_BITS)
_EMPTY = np.uint64(1 << 63)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text: sorted hashes, and where each text's begin.

    A text of fewer than ``size`` words, but not none, is one shingle.
    """
    words = Words(texts, fold_case=True)
    begin, text = words.windows(size)
    n = np.diff(words.first)
    short = np.flatnonzero((n > 0) & (n < size))
    hashes = np.concatenate((words.runs(begin, begin + size), words.runs(words.first[short], words.first[short + 1])))
    text = np.concatenate((text, short)).astype(np.uint64)
    keys = np.sort((text << np.uint64(SHINGLE_BITS)) | (hashes >> np.uint64(64 - SHINGLE_BITS)))
    if len(keys):
        keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))]
    edges = np.arange(len(texts) + 1, dtype=object) << SHINGLE_BITS
    edges = np.array([min(int(e), (1 << 64) - 1) for e in edges], dtype=np.uint64)
    return keys & np.uint64((1 << SHINGLE_BITS) - 1), np.searchsorted(keys, edges)


def set_slices(texts: pa.Array):
    """Row ranges whose texts ``shingle_sets`` can take together."""
    for begin, end in slices(texts):
        for at in range(begin, end, _MOST_TEXTS - 1):
            yield at, min(end, at + _MOST_TEXTS - 1)


def min_hashes(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of ``BINS`` values per set; rows of empty sets hold no value."""
    sets = len(first) - 1
    owner = np.repeat(np.arange(sets, dtype=np.int64), np.diff(first))
    cell = (owner << BIN_BITS) | (shingles >> np.uint64(_VALUE_BITS)).astype(np.int64)
    lead = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1]))) if len(cell) else np.zeros(0, np.int64)
    values = np.full(sets * BINS, _EMPTY, dtype=np.uint64)
    values[cell[lead]] = shingles[lead] & np.uint64((1 << _VALUE_BITS) - 1)
    filled = values != _EMPTY
    empty = np.flatnonzero(~filled & np.repeat(np.diff(first) > 0, BINS))
    attempt = 0
    while len(empty):
        attempt += 1
        probe = mix((empty & (BINS - 1)).astype(np.uint64) + np.uint64(attempt * BINS)) & np.uint64(BINS - 1)
        source = (empty & ~(BINS - 1)) | probe.astype(np.int64)
        found = filled[source]
        values[empty[found]] = values[source[found]]
        empty = empty[~found]
    return values.reshape(sets, BINS)


def band_keys(values: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` consecutive values."""
    parts = values[:, : bands * rows].reshape(len(values), bands, rows)
    key = np.zeros(parts.shape[:2], dtype=np.uint64)
    for i in range(rows):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, i])
    return key

"""Word and word-sequence hashes of whole Arrow batches, computed with NumPy.

A batch of texts is one byte buffer. Words are runs of bytes other than ASCII
white space. Each byte of a word is multiplied with a random number for its place,
so no two words are built to have one hash. The hash of a run of words comes from
prefix sums of a polynomial, so its cost does not depend on the run's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_WORD_BASE = 0xC2B2AE3D27D4EB4F
#: Texts are hashed in slices of about so many bytes, which bounds memory.
SLICE_BYTES = 2_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers that spreads every input bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    if fold_case:
        values[65:91] = values[97:123]
    return values


_VALUES = {fold: _byte_values(fold) for fold in (False, True)}
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, *range(9, 14)]] = True
_PLACE_BITS = 12
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of ``base`` and of its inverse, modulo 2**64."""
    if base not in _POWERS or len(_POWERS[base][0]) < n:
        size = max(n, 1 << 16)
        both = []
        for b in (base, pow(base, -1, 1 << 64)):
            p = np.full(size, b, dtype=np.uint64)
            p[0] = 1
            both.append(np.multiply.accumulate(p))
        _POWERS[base] = (both[0], both[1])
    up, down = _POWERS[base]
    return up[:n], down[:n]


def _places(count: int, seed: int) -> np.ndarray:
    """One random odd number for each of ``count`` places."""
    return mix(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(seed)) | np.uint64(1)


_NEAR_PLACES = _places(1 << _PLACE_BITS, 0x9E3779B97F4A7C15)


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``most`` bytes each; a longer text stands alone."""
    sizes = np.nan_to_num(np.asarray(pa.compute.binary_length(texts).fill_null(0)), nan=0)
    begin, total = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if total and total + size > most:
            yield begin, i
            begin, total = i, 0
        total += size
    if begin < len(sizes):
        yield begin, len(sizes)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts and the offset of each text; null counts as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    offs = np.frombuffer(offsets, dtype=np.int64)[filled.offset : filled.offset + len(filled) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offs[0] : offs[-1]], offs - offs[0]


class Words:
    """The words of a slice of texts.

    ``starts`` and ``ends`` are byte positions, ``first`` gives the index of
    each text's first word, with the number of words at its end.
    """

    def __init__(self, texts: pa.Array, fold_case: bool = False):
        raw, offsets = text_bytes(texts)
        n = len(raw)
        self.raw, self.offsets = raw, offsets
        inside = np.zeros(n + 2, dtype=bool)
        np.logical_not(_IS_SPACE[raw], out=inside[1:-1])
        breaks = np.zeros(n + 1, dtype=bool)
        breaks[offsets] = True
        self.starts = np.flatnonzero(inside[1:] & (~inside[:-1] | breaks))
        self.ends = np.flatnonzero(inside[:-1] & (~inside[1:] | breaks))
        self.first = np.searchsorted(self.starts, offsets)
        self.fold_case = fold_case
        self._sums: np.ndarray | None = None

    def hashes(self) -> np.ndarray:
        """One 64-bit hash for each word."""
        begun = np.zeros(len(self.raw), dtype=np.int64)
        begun[self.starts] = self.starts
        place = np.arange(len(self.raw)) - np.maximum.accumulate(begun)
        terms = _VALUES[self.fold_case][self.raw] * _NEAR_PLACES[place & ((1 << _PLACE_BITS) - 1)]
        blocks = int((self.ends - self.starts).max(initial=0)) >> _PLACE_BITS
        if blocks:
            block = np.minimum(place >> _PLACE_BITS, blocks)
            terms *= np.concatenate((np.ones(1, np.uint64), _places(blocks, 0xD6E8FEB86659FD93)))[block]
        sums = np.zeros(len(self.raw) + 1, dtype=np.uint64)
        np.cumsum(terms, out=sums[1:])
        return mix(sums[self.ends] - sums[self.starts])

    def runs(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """One 64-bit hash for each run of words ``begin`` to ``end`` (exclusive)."""
        up, down = powers(_WORD_BASE, len(self.starts) + 1)
        if self._sums is None:
            self._sums = np.zeros(len(self.starts) + 1, dtype=np.uint64)
            np.cumsum(self.hashes() * up[:-1], out=self._sums[1:])
        return mix((self._sums[end] - self._sums[begin]) * down[begin])

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The first word of each window of ``size`` words of one text, and its text."""
        count = np.maximum(np.diff(self.first) - size + 1, 0)
        text = np.repeat(np.arange(len(count)), count)
        ahead = np.repeat(self.first[:-1] - np.concatenate(([0], np.cumsum(count)[:-1])), count)
        return np.arange(len(text)) + ahead, text

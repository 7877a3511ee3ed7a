"""Word shingles of many texts at once, as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from keyfold.llm.text_units import text_bytes

PIECE_BYTES = 1 << 20

_RANDOM = np.random.default_rng(20240229)
_BYTE = _RANDOM.integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of one text start and end."""
    edges = np.flatnonzero(np.diff(~_SPACE[data], prepend=False, append=False))
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, A-Z read as a-z, and per text the place where its words start (n + 1).
    Words are runs of anything but ASCII white space. They are hashed a piece of the texts at a time."""
    solid = ~_SPACE[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    inner = offsets[:-1][offsets[:-1] < len(data)]
    first[inner] = solid[inner]
    starts = np.flatnonzero(first)
    hashes = np.zeros(len(starts), np.uint64)
    start = 0
    while start < len(starts):
        stop = max(int(np.searchsorted(starts, starts[start] + PIECE_BYTES)), start + 1)
        end = starts[stop] if stop < len(starts) else len(data)
        own = starts[start:stop]
        lengths = np.diff(np.append(own, end))
        within = np.arange(own[0], end) - np.repeat(own, lengths)
        powers = np.cumprod(np.full(int(lengths.max()), _BASE))
        terms = _BYTE[data[own[0] : end]] * powers[within] * solid[own[0] : end]
        hashes[start:stop] = mix(np.add.reduceat(terms, own - own[0]))
        start = stop
    return hashes, np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted distinct shingles of ``words`` consecutive words of each text. A text with fewer
    words is one shingle, and one without words (or NULL) has none."""
    hashes, firsts = word_hashes(*text_bytes(texts))
    factors = mix(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    n = max(len(hashes) - words + 1, 0)
    windows = np.zeros(n, np.uint64)
    for k in range(words):
        windows += hashes[k : k + n] * factors[k]
    windows = mix(windows)
    sets = []
    for start, stop in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
        if stop - start >= words:
            own = np.sort(windows[start : stop - words + 1])
            sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        elif stop > start:
            whole = (hashes[start:stop] * factors[: stop - start]).sum(dtype=np.uint64) + np.uint64(stop - start)
            sets.append(mix(np.array([whole])))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets

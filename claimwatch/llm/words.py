"""Vectorised hashing of the words and word windows of many texts at once.

A word is a longest run of characters other than space, tab, newline, vertical tab, form feed and
carriage return. Hashes are 64-bit polynomial sums, so that the hash of any window follows from
two prefix sums; texts are hashed in slices so that memory stays near eight bytes per text byte of
a slice, however long the input is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

U = np.uint64
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BASE = 0x9E3779B97F4A7C15
SLICE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    x = x ^ (x >> U(30))
    x *= U(0xBF58476D1CE4E5B9)
    x ^= x >> U(27)
    x *= U(0x94D049BB133111EB)
    x ^= x >> U(31)
    return x


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * U(BASE))
FOLDED_CODES = BYTE_CODES.copy()
FOLDED_CODES[65:91] = BYTE_CODES[97:123]  # A-Z count as a-z

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE ** i and its inverse modulo 2 ** 64 for i < n."""
    if len(_powers[0]) < n:
        for k, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each begins; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0)
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks)
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), at


def slices(at: np.ndarray):
    """Ranges of texts that together hold a slice's bytes, or one text that holds more."""
    first = 0
    while first < len(at) - 1:
        last = max(first + 1, int(np.searchsorted(at, at[first] + SLICE_BYTES, side="right")) - 1)
        yield first, last
        first = last


def span_hashes(codes: np.ndarray):
    """A function that gives the hash of any spans of a sequence of codes."""
    up, down = powers(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:-1], out=sums[1:])
    return lambda starts, ends: mix((sums[ends] - sums[starts]) * down[starts])


def word_spans(piece: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a slice begin and end; ``own`` has the places where its texts do."""
    blank = np.ones(len(piece) + 1, bool)  # blank[i + 1] is for byte i
    blank[1:] = SPACE[piece]
    begins = blank[:-1].copy()
    begins[own[own < len(piece)]] = True
    stops = np.ones(len(piece) + 1, bool)
    stops[:-1] = blank[1:]
    stops[own] = True
    return np.flatnonzero(begins & ~blank[1:]), np.flatnonzero(stops[1:] & ~blank[1:]) + 1


def hash_words(texts: pa.Array | pa.ChunkedArray, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the index of each text's first word (one more at the end)."""
    data, at = text_bytes(texts)
    codes = FOLDED_CODES if fold_case else BYTE_CODES
    parts, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for first, last in slices(at):
        piece, own = data[at[first]:at[last]], at[first:last + 1] - at[first]
        starts, ends = word_spans(piece, own)
        parts.append(span_hashes(codes[piece])(starts, ends))
        counts.append(np.diff(np.searchsorted(starts, own)))
    return np.concatenate(parts), np.cumsum(np.concatenate(counts))


def hash_windows(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each word, the hash of the ``size`` words from it on, and whether its text holds so many."""
    n = len(words)
    room = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(n)
    full = room >= size
    return span_hashes(words)(np.arange(n), np.minimum(np.arange(n) + size, n)), full

"""Words of many texts at once: numpy helpers over the byte buffers of Arrow text columns.

Texts are cut into words by a table of word bytes, so one pass over a buffer finds and hashes the
words of all its texts without a Python loop over words. Both word definitions used here treat
every byte of a non-ASCII character as part of a word, which makes working on UTF-8 bytes exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 1 << 18

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Anything but ASCII white space (space and 0x09 to 0x0D).
SPACED_WORDS = np.ones(256, dtype=bool)
SPACED_WORDS[[0x20, *range(0x09, 0x0E)]] = False

#: Digits, letters and every non-ASCII character; to be applied to lower-cased text.
ALPHANUMERIC_WORDS = np.zeros(256, dtype=bool)
ALPHANUMERIC_WORDS[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_of(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; slices of usual size share one table."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if n <= 4 * SLICE_BYTES:
            _powers[base] = table
    return table[:n]


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Row slices of a text column: first row, bytes, and offsets of the rows in those bytes.

    A null counts as an empty text.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order (A-Z lower-cased), and the number of words before each row.

    The second array has one more entry than there are rows, so row ``i`` owns the words from
    ``bounds[i]`` to ``bounds[i + 1]``.
    """
    lowered = _LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = word_bytes[lowered]
    edges = np.zeros(len(data) + 1, dtype=bool)
    edges[offsets] = True  # words never span two rows
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edges))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edges))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[lowered] * _powers_of(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _powers_of(_BASE_INVERSE, len(data) + 1)[starts])
    return hashes, np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Per row, the sorted distinct hashes of its runs of ``size`` words.

    A row with fewer words, but at least one, has its whole sequence as its only shingle.
    """
    joined = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
    for k in range(size):
        joined = joined * np.uint64(_BASE) + words[k:len(words) - size + 1 + k]
    joined = mix(joined)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - start >= size:
            own = np.sort(joined[start:end - size + 1])
            yield own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif end > start:
            value = np.uint64(end - start)
            for word in words[start:end]:
                value = np.uint64((int(value) * _BASE + int(word)) % 2**64)
            yield mix(np.array([value], dtype=np.uint64))
        else:
            yield np.zeros(0, dtype=np.uint64)

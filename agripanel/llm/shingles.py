"""Word shingles of many texts at once, as 48-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from agripanel.llm.common import text_bytes

#: Upper-case A-Z become lower-case; space and the control characters from tab to carriage return part words.
LOWERED = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
PARTS = np.array([b == 32 or 9 <= b <= 13 for b in range(256)])
HASH_BITS = 48
_random = np.random.default_rng(20240229)
BYTE_VALUES = np.where(PARTS, 0, _random.integers(1, 1 << 63, 256, dtype=np.int64)).astype(np.uint64)
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit numbers in which every bit counts."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_sets(texts: pa.Array, size: int) -> np.ndarray:
    """The distinct shingles of each text, sorted: the text's number in the upper 16 bits, the hash below.

    A text with fewer than ``size`` words has its whole word sequence as one shingle; one without
    words has none.  ``texts`` holds at most 65,536 rows without nulls.
    """
    raw, bounds = text_bytes(texts)
    if not len(raw):
        return np.empty(0, np.uint64)
    data = LOWERED[raw]
    inside = ~PARTS[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    firsts = bounds[:-1][(bounds[:-1] < len(data)) & (np.diff(bounds) > 0)]
    opens[firsts] = inside[firsts]
    starts = np.flatnonzero(opens)
    if not len(starts):
        return np.empty(0, np.uint64)
    gaps = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, gaps)
    powers = np.cumprod(np.full(gaps.max(), FACTOR))
    words = mix(np.add.reduceat(BYTE_VALUES[data[starts[0] :]] * powers[place], starts - starts[0]))

    text = np.searchsorted(bounds, starts, side="right") - 1
    counts = np.bincount(text, minlength=len(texts))
    ends = np.cumsum(counts)
    index = np.arange(len(words))
    whole = (index + size <= ends[text]) | ((counts[text] < size) & (index == (ends - counts)[text]))
    index, text = index[whole], text[whole]
    total = np.zeros(len(index), np.uint64)
    for k in range(size):
        there = index + k < ends[text]
        total += np.where(there, (words[np.minimum(index + k, len(words) - 1)] + np.uint64(k)) * powers_of(k), np.uint64(0))
    keys = (text.astype(np.uint64) << np.uint64(HASH_BITS)) | (mix(total) >> np.uint64(64 - HASH_BITS))
    keys.sort()
    return keys[np.append(True, keys[1:] != keys[:-1])]


def powers_of(k: int) -> np.uint64:
    return np.uint64(pow(int(FACTOR), 2 * k + 1, 1 << 64))


def owner(keys: np.ndarray) -> np.ndarray:
    """The number of the text that each key of :func:`shingle_sets` belongs to."""
    return (keys >> np.uint64(HASH_BITS)).astype(np.int64)

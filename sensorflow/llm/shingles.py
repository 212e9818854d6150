"""Hashes of runs of consecutive words, computed over a whole text at once.

Words are what ``contamination.words`` finds: letters, digits and characters outside ASCII, with A-Z
in lower case.
"""

from __future__ import annotations

import numpy as np

from sensorflow.llm.contamination import words

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones((2, 1), np.uint64)


def _powers_up_to(n: int) -> np.ndarray:
    """Powers of the base and of its inverse modulo 2**64."""
    global _powers
    if _powers.shape[1] < n:
        factors = np.ones((2, max(n, 1 << 16)), np.uint64)
        factors[0, 1:], factors[1, 1:] = _BASE, _INVERSE
        _powers = np.cumprod(factors, axis=1)
    return _powers


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that each bit depends on all."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def shingles(text: str | None, size: int) -> np.ndarray:
    """The hash of each run of ``size`` words, in order; one hash for a shorter text, none without words."""
    found = words(text)
    if not found:
        return np.zeros(0, np.uint64)
    data = np.frombuffer(b" ".join(found), np.uint8).astype(np.uint64) + np.uint64(1)
    power, inverse = _powers_up_to(len(data) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(data * power[: len(data)], dtype=np.uint64)))
    gaps = np.flatnonzero(data == 33)  # the space between two words
    starts, ends = np.concatenate(([0], gaps + 1)), np.concatenate((gaps, [len(data)]))
    size = min(size, len(found))
    starts, ends = starts[: len(found) - size + 1], ends[size - 1 :]
    return mixed((sums[ends] - sums[starts]) * inverse[starts])

"""Distinct counts in numpy, for state that Python functions keep.

Spark's sketch functions work on columns only.  These registers follow the same
HyperLogLog scheme with 2^14 places, and take 64-bit hashes that Spark computes."""

from __future__ import annotations

import numpy as np

PLACES = 1 << 14


def add(registers: np.ndarray, hashes: np.ndarray) -> None:
    """Count 64-bit hashes: each place keeps the longest run of leading zeros seen."""
    h = hashes.astype(np.int64).view(np.uint64)
    length = np.frexp((h >> np.uint64(14)).astype(np.float64))[1]  # of the other 50 bits
    np.maximum.at(registers, (h & np.uint64(PLACES - 1)).astype(np.int64), (51 - length).astype(np.uint8))


def estimate(registers: np.ndarray) -> int:
    """About how many distinct hashes were counted (standard error 1 %)."""
    empty = np.count_nonzero(registers == 0)
    if empty and (few := PLACES * np.log(PLACES / empty)) < 3 * PLACES:
        return round(few)
    return round(0.7213 / (1 + 1.079 / PLACES) * PLACES ** 2 / np.ldexp(1.0, -registers.astype(np.int32)).sum())

"""Choosing a few positions of a sequence by content, so that equal stretches choose equal positions."""

from __future__ import annotations

import numpy as np

POSITION_BITS = 26


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values, so that small ones are as good as random."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def gram_hashes(codes: np.ndarray, k: int) -> np.ndarray:
    """A 64-bit hash of every k consecutive codes (as many values as codes; the last k - 1 wrap around)."""
    factor = np.uint64(0x9E3779B97F4A7C15)
    power, span = mixed(codes.astype(np.uint64) + factor), 1  # sums for 1, 2, 4, ... codes make up any k
    out, done = np.zeros(len(codes), np.uint64), 0
    while k:
        if k & 1:
            out = out * factor + np.roll(power, -done)
            done += span
        k >>= 1
        if k:
            with np.errstate(over="ignore"):
                factor_here = factor * np.uint64(2 * span + 1) | np.uint64(1)
            power = power * factor_here + np.roll(power, -span)
            span *= 2
    return mixed(out)


def window_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """For every start i, the position of the smallest of hashes[i : i + window]; the leftmost if several are."""
    low = np.uint64((1 << POSITION_BITS) - 1)
    key = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    least, span = key, 1
    while span * 2 <= window:
        least = np.minimum(least[: len(least) - span], least[span:])
        span *= 2
    n = len(key) - window + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    return (np.minimum(least[:n], least[window - span : window - span + n]) & low).astype(np.int64)

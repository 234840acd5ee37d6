"""Vectorised 64-bit hashing and bounded membership filters."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE = 0x9E3779B97F4A7C15
#: A fixed random number for every byte.
BYTES = np.random.default_rng(20).integers(0, 1 << 64, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit over all others."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of ``BASE`` modulo 2**64."""
    out = np.full(max(n, 1), BASE, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def rolling(data: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` bytes from every position on; ``width`` is a power of two."""
    h, w = BYTES[data], 1
    while w < width:
        h = h[:-w] * np.uint64(pow(BASE, w, 1 << 64)) + h[w:]
        w *= 2
    return h


def presence(keys: DataFrame, key: str, log2_bits: int = 26) -> np.ndarray:
    """A bitmap of the low bits of long keys, of a fixed size however many keys there are.

    A set bit means that a key may be present; the more keys, the more false
    alarms.  Test keys with ``maybe_present``.
    """
    low = F.col(key).bitwiseAND(F.lit((1 << log2_bits) - 1))
    words = (keys.groupBy(F.shiftright(low, 6).cast("int").alias("word"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(`{key}` & 63 as int))")).alias("bits")).toPandas())
    bitmap = np.zeros(1 << (log2_bits - 6), np.uint64)
    bitmap[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    return bitmap


def maybe_present(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    low = keys.view(np.uint64) & np.uint64(len(bitmap) * 64 - 1)
    return (bitmap[low >> np.uint64(6)] >> (low & np.uint64(63)) & np.uint64(1)).astype(bool)

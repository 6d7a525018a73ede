"""A bitmap of hashes that tells every task which rows cannot matter, before they are shuffled."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2^28 bits are 32 MB. A filter of more hashes is fuller and only lets more other rows pass.
MOST_BITS = 28


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """Bitmap of a column of distinct 64-bit hashes, with 16 bits each up to ``MOST_BITS``. Spark folds it to words of 64 bits first."""
    (column,) = hashes.columns
    bits = min(MOST_BITS, max(6, (16 * hashes.count()).bit_length()))
    slot = F.col(column).bitwiseAND((1 << bits) - 1)
    folded = hashes.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast({column} & 63 as int))")).alias("bits")).toArrow()
    out = np.zeros(1 << (bits - 6), np.int64)
    out[folded["word"].to_numpy()] = folded["bits"].to_numpy()
    return out.view(np.uint8)


def may_hold(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each hash, whether it may be one of those in the bitmap; never false for one that is."""
    slot = hashes.view(np.uint64) & np.uint64(len(bitmap) * 8 - 1)
    return (bitmap[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1

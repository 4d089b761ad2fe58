"""A Bloom filter for dropping unmatched rows before a join's shuffle.

False positives are possible, but false negatives are not. The filter size is capped, so
a very large set only raises the false positive rate.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# At most 32 MiB of 64-bit cells.
MAX_CELLS = 1 << 22
_CELLS_PER_HASH = 8

# The upper 32 bits of a hash select a cell, and the six bits at each of these offsets select a bit within it.
_BIT_CHOICES = (0, 6, 12)


class BloomFilter:
    def __init__(self, cells: Broadcast):
        self._cells = cells

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return whether each 64-bit hash may be in the set. Runs on executors."""
        cells, hashes = self._cells.value, hashes.view(np.int64)
        cell_bits = cells[hashes >> 32 & len(cells) - 1]
        return reduce(
            np.bitwise_and,
            (cell_bits >> (hashes >> shift & 63) for shift in _BIT_CHOICES),
            1,
        ).astype(bool)

    def condition(self, hashes: Column) -> Column:
        """Wrap ``may_hold`` in an Arrow UDF for use as a filter predicate."""

        def evaluate(values: pa.Array) -> pa.Array:
            return pa.array(self.may_hold(values.to_numpy()))

        return F.arrow_udf(evaluate, "boolean")(hashes)


def build_bloom_filter(df: DataFrame, hashes: Column) -> BloomFilter:
    """Build a Bloom filter from the 64-bit ``hashes`` of ``df``. Scans ``df`` twice."""
    cells = np.zeros(
        min(1 << (df.count() * _CELLS_PER_HASH).bit_length(), MAX_CELLS), np.int64
    )
    bit_indices = [
        F.shiftright(hashes, shift).bitwiseAND(63).cast("int") for shift in _BIT_CHOICES
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
        for bit_index in bit_indices
    ]
    cell_index = F.shiftright(hashes, 32).bitwiseAND(len(cells) - 1).alias("cell")
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    cell_masks = df.groupBy(cell_index).agg(F.bit_or(mask).alias("bits")).toArrow()
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return BloomFilter(df.sparkSession.sparkContext.broadcast(cells))

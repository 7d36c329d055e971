"""Bloom filters that drop rows with no matching join key before the shuffle.

Filter size is capped. Beyond the cap the false positive rate rises, but the join stays exact.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, expr

from smogcast.llm.kernels import map_rows

MAX_BYTES = 2**27


class BloomFilter:
    """A broadcast Bloom filter of 64-bit hashes. Each hash sets two bits in a single word."""

    def __init__(self, df: DataFrame, hashed: Column):
        """Build the filter from the `hashed` values of `df`, which should be cheap to count."""
        n_words = min(2 ** (4 * df.count()).bit_length(), MAX_BYTES // 8)
        slot = expr(f"shiftright(hash, 12) & {n_words - 1}").alias("slot")
        bits = expr(
            "shiftleft(1L, int(hash & 63)) | shiftleft(1L, int(shiftright(hash, 6) & 63))"
        )
        by_slot = df.select(hashed.alias("hash")).groupBy(slot)
        slot_masks = by_slot.agg(bit_or(bits).alias("bits")).toArrow()
        words = np.zeros(n_words, np.int64)
        words[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
        self._words = df.sparkSession.sparkContext.broadcast(words)

    def test(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that may be in the filter."""
        words = self._words.value[hashes >> 12 & len(self._words.value) - 1]
        return (words >> (hashes & 63) & words >> (hashes >> 6 & 63) & 1).astype(bool)

    def passes(self, hashed: Column) -> Column:
        """Return the membership test as a boolean column. Only the hashes are sent to Python."""

        def kernel(chunk: pa.RecordBatch) -> dict:
            return {"passes": self.test(chunk["hashed"].to_numpy())}

        return map_rows(kernel, "passes boolean", hashed=hashed)["passes"]

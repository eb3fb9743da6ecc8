"""A size-bounded blocked Bloom filter implemented with DataFrame operations."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS_PER_BLOCK = 8
KEYS_PER_BLOCK = 40
MAX_BLOCKS = 2**20


def with_bloom_hits(
    df: DataFrame,
    keys_df: DataFrame,
    key: str | Sequence[str],
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add ``is_hit``, true for all rows whose ``key`` is in ``keys_df`` and a few false positives.

    One hash selects a block of eight 64-bit words, and a second selects one bit in each word. The
    blocks are broadcast. Exceeding the capacity of ``max_blocks`` only raises the false positive
    rate. Keys containing a null never match.
    """
    key_cols = [key] if isinstance(key, str) else key
    n_blocks = min(max_blocks, keys_df.count() // KEYS_PER_BLOCK + 1)
    block_index = F.pmod(F.xxhash64(*key_cols), F.lit(n_blocks))
    bit_hash = F.xxhash64(F.lit("bits"), *key_cols)
    one = F.lit(1).cast("long")
    bit_masks = {
        f"word_{i}": F.call_function(
            "shiftleft", one, F.shiftright(bit_hash, 6 * i).bitwiseAND(63)
        )
        for i in range(WORDS_PER_BLOCK)
    }
    blocks = keys_df.groupBy(block_index.alias("block")).agg(
        *(F.bit_or(mask).alias(word) for word, mask in bit_masks.items())
    )
    bit_checks = (F.col(word).bitwiseAND(mask) != 0 for word, mask in bit_masks.items())
    is_hit = reduce(
        operator.and_, [*map(F.isnotnull, key_cols), *bit_checks]
    ).eqNullSafe(True)
    joined = df.join(F.broadcast(blocks), block_index == F.col("block"), "left")
    return joined.select(*df.columns, is_hit.alias("is_hit"))

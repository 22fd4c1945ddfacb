"""A blocked Bloom filter of 64-bit hashes, built with Spark and probed by tasks one slice at a time."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from feedforge.operators.grouping import summarize
from feedforge.session import register_modules_by_value

register_modules_by_value(__name__)

# Filters are capped at this size, so larger key sets have a higher false positive rate.
MAX_FILTER_BYTES = 64 << 20

# A block is eight 32-bit words and fits in one cache line. A key sets one bit in each word of one block:
# the low 40 bits of its hash select those bits, five per word, and the high 24 select the block.
_WORDS, _BLOCK_BYTES, _BLOCK_SHIFT = 8, 32, 40


def build_bloom_filter(
    hashes: DataFrame, bits_per_key: int = 16, max_bytes: int = MAX_FILTER_BYTES
) -> np.ndarray:
    """Build the filter's blocks from the single column of ``hashes``, using one aggregation group per block."""
    n_blocks = max(
        min(hashes.count() * bits_per_key // 8, max_bytes) // _BLOCK_BYTES, 1
    )
    bucketed = hashes.toDF("hash").selectExpr(
        "hash", f"shiftrightunsigned(hash, {_BLOCK_SHIFT}) % {n_blocks} AS block"
    )
    word_aggs = {
        f"word_{n}": f"bit_or(shiftleft(1, int(shiftright(hash, {5 * n}) & 31)))"
        for n in range(_WORDS)
    }
    block_table = summarize(bucketed, ["block"], **word_aggs).toArrow()
    blocks = np.zeros((n_blocks, _WORDS), np.int32)
    blocks[block_table["block"].to_numpy()] = np.column_stack(
        [block_table[name].to_numpy() for name in word_aggs]
    )
    return blocks.view(np.uint32)


def might_contain(blocks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes whose bits are all set in the filter."""
    hashes = hashes.view(np.uint64)
    probed_blocks = blocks.take(
        ((hashes >> _BLOCK_SHIFT) % len(blocks)).astype(np.int64), axis=0
    )
    matches = np.ones(len(hashes), np.uint32)
    for n in range(_WORDS):
        matches &= probed_blocks[:, n] >> ((hashes >> 5 * n).astype(np.uint32) & 31)
    return matches.astype(bool)

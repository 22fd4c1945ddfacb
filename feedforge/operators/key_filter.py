"""Semi-join reduction: drop rows that cannot match at scan time, before a join shuffles them.

Spark injects a runtime filter only if the small side of a join has a selective predicate. A
batch of incoming documents has none, and may still be too large to broadcast.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, get

from feedforge.operators.grouping import summarize

# Gives a false positive rate of about 0.1%.
BITS_PER_KEY = 32
# Beyond this size cap, additional keys raise the false positive rate. Join results are unaffected.
MAX_FILTER_BYTES = 32 << 20


class KeyBloomFilter:
    """A Bloom filter over the rows of ``keys``, built in a single aggregation and probed in Spark SQL.

    Each key sets four bits of one 64-bit word: the low 24 hash bits select the bits, and the rest select the word.

    Args:
        keys: The key columns; duplicate rows are allowed.
        n_keys: The row count of ``keys``, if already known.
    """

    def __init__(self, keys: DataFrame, n_keys: int | None = None) -> None:
        n_keys = keys.count() if n_keys is None else n_keys
        n_words = min(n_keys * BITS_PER_KEY // 8, MAX_FILTER_BYTES) // 8 + 1
        hash_expr = f"xxhash64({', '.join(keys.columns)})"
        self._types = keys.dtypes
        self._word = f"int(shiftrightunsigned({hash_expr}, 24) % {n_words})"
        self._mask = " | ".join(
            f"shiftleft(1L, int(shiftright({hash_expr}, {6 * i}) & 63))"
            for i in range(4)
        )

        key_masks = keys.selectExpr(f"{self._word} AS word", f"{self._mask} AS mask")
        word_indices, masks = (
            summarize(key_masks, ["word"], masks="bit_or(mask)").toArrow().columns
        )
        bitset = np.zeros(n_words, np.int64)
        bitset[word_indices.to_numpy()] = masks.to_numpy()
        # A scalar subquery sends the bitset to every task without embedding it in the query plan.
        bitset_table = pa.table(
            {"_words": pa.ListArray.from_arrays([0, n_words], bitset)}
        )
        self._words = keys.sparkSession.createDataFrame(bitset_table)

    def _passes(self, rows: DataFrame) -> Column:
        if not set(self._types) <= set(rows.dtypes):
            raise TypeError(
                f"the rows lack the key columns {self._types}, so equal keys would not hash alike"
            )
        mask = expr(self._mask)
        return get(self._words.scalar(), expr(self._word)).bitwiseAND(mask) == mask

    def __call__(self, rows: DataFrame) -> DataFrame:
        """Return all ``rows`` with a matching key, plus any false positives."""
        return rows.where(self._passes(rows))

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` rejected by the filter, which are guaranteed not to match any key."""
        return rows.where(~self._passes(rows))


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, n_keys: int | None = None
) -> DataFrame:
    """Semi-join ``rows`` to ``keys``, applying a Bloom filter first to minimize the shuffle. Reads ``keys`` twice."""
    return KeyBloomFilter(keys, n_keys)(rows).join(keys, keys.columns, "left_semi")

"""Count the tokens in each document without materializing token ids or shuffling.

A tokenizer encodes each pre-token independently, so a text's token count is the sum over its pre-tokens.
These counts come from a two-tier lookup: a compact table of frequent pre-tokens that is sent to all
executors, and an LRU cache that each Python worker fills as it encodes the rest.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from feedforge.llm.arrays import make_struct_array, row_sums, iter_slices
from feedforge.llm.frames import share, make_text_udf, sanitize_text, with_struct_fields
from feedforge.llm.pretokens import MAX_KEY_BYTES, TokenCountTable
from feedforge.llm.tokenizing import TEXT_SLICE_BYTES, default_tokenizer_path
from feedforge.llm.vocabularies import Vocabulary, read_vocabulary
from feedforge.session import register_modules_by_value

register_modules_by_value(__name__)

# Maximum number of pre-tokens in the lookup table, at 34 bytes each.
MAX_TABLE_ENTRIES = 1 << 17
# Maximum number and size of the lines sampled to build the table. The sample does not affect the counts.
MAX_SAMPLE_LINES = 16_000
MAX_SAMPLE_LINE_BYTES = 4096
# Maximum number and size of the pre-tokens in each worker's cache.
MAX_CACHE_ENTRIES = 500_000
MAX_CACHED_BYTES = 64

_LINES_PER_DOCUMENT = 8


class TokenCounter:
    """Counts tokens exactly as the tokenizer's own library does, with no added tokens, truncation or padding."""

    def __init__(
        self, vocabulary: Vocabulary, table: TokenCountTable | None = None
    ) -> None:
        self._vocabulary = vocabulary
        self._table = table or TokenCountTable(pa.array([], pa.binary()), [])
        self._special = "|".join(
            map(re.escape, sorted(vocabulary.special, key=len, reverse=True))
        )

    @cached_property
    def cache(self) -> Callable[[bytes], int]:
        """An LRU-cached function that returns the token count of a pre-token."""
        return lru_cache(MAX_CACHE_ENTRIES)(self._vocabulary.n_tokens)

    def with_table_of(self, sample: pa.Array, max_entries: int) -> TokenCounter:
        """Return a counter with a lookup table of the most frequent short pre-tokens that repeat in ``sample``."""
        pretokens = pa.chunked_array(
            [self._vocabulary.cut(sample[rows])[0] for rows in iter_slices(sample)],
            pa.binary(),
        )
        counts = pa.RecordBatch.from_struct_array(pc.value_counts(pretokens))
        eligible = counts.filter(
            (pc.field("counts") > 1)
            & (pc.binary_length(pc.field("values")) <= MAX_KEY_BYTES)
        )
        top_pretokens = eligible.sort_by([("counts", "descending")])["values"][
            :max_entries
        ]
        token_counts = list(map(self._vocabulary.n_tokens, top_pretokens.to_pylist()))
        return TokenCounter(
            self._vocabulary, TokenCountTable(top_pretokens, token_counts)
        )

    def _lengths(self, unique_pretokens: pa.BinaryArray) -> np.ndarray:
        token_counts = self._table(unique_pretokens)
        is_short = pc.binary_length(unique_pretokens).to_numpy() <= MAX_CACHED_BYTES
        for count_fn, misses in (
            (self.cache, is_short & (token_counts == 0)),
            (self._vocabulary.n_tokens, ~is_short),
        ):
            token_counts[misses] = list(
                map(
                    count_fn,
                    unique_pretokens.filter(misses).to_numpy(zero_copy_only=False),
                )
            )
        return token_counts

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        """Return ``n_bytes`` and ``n_tokens`` per text. Special tokens split it into segments and count as one each."""
        segments = texts
        bounds = np.arange(len(texts) + 1)
        if self._special:
            segment_lists = pc.split_pattern_regex(texts, self._special)
            segments = segment_lists.flatten()
            bounds = segment_lists.offsets.to_numpy()
        pretokens, segment_bounds = self._vocabulary.cut(segments)
        encoded = pretokens.dictionary_encode()
        n_ordinary = row_sums(
            self._lengths(encoded.dictionary)[encoded.indices.to_numpy()],
            segment_bounds[bounds],
        )
        return make_struct_array(
            n_bytes=pc.binary_length(texts).cast(pa.int64()),
            n_tokens=n_ordinary + np.diff(bounds) - 1,
        )


def _sample_lines(docs: DataFrame) -> pa.Array:
    fraction = min(MAX_SAMPLE_LINES / _LINES_PER_DOCUMENT / max(docs.count(), 1), 1.0)
    lines = docs.sample(fraction, seed=0).selectExpr(
        f"explode(split({sanitize_text()}, '\\n')) AS line"
    )
    sampled_rows = lines.where(
        f"octet_length(line) BETWEEN 1 AND {MAX_SAMPLE_LINE_BYTES}"
    ).take(MAX_SAMPLE_LINES)
    return pa.array([line for (line,) in sampled_rows], pa.string())


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    max_table_entries: int = MAX_TABLE_ENTRIES,
) -> DataFrame:
    """Compute exact UTF-8 byte and token counts for the full ``text`` of each row.

    No BOS or EOS token is added. Matching each library, a special token's string in a text counts as
    a single token with a ``tokenizers`` file, and as ordinary text with a SentencePiece model.
    Rows are counted independently, regardless of id or length, so duplicates are kept and get equal counts.
    Null text is treated as empty, and empty input produces empty output.

    Args:
        docs: Rows with a ``text`` column.
        tokenizer_path: A file supported by ``read_vocabulary``. It does not need to exist on the executors.
        max_table_entries: Maximum lookup table size. Entries are chosen from a sample of at most
            ``MAX_SAMPLE_LINES`` lines, which affects only how often the workers have to encode.

    Returns:
        ``docs`` with ``n_bytes`` and ``n_tokens`` added, replacing any existing columns with those names.
    """
    counter = TokenCounter(read_vocabulary(tokenizer_path or default_tokenizer_path()))
    get_counter = share(
        docs.sparkSession, counter.with_table_of(_sample_lines(docs), max_table_entries)
    )
    return with_struct_fields(
        docs,
        make_text_udf(get_counter, "n_bytes BIGINT, n_tokens BIGINT", TEXT_SLICE_BYTES)(
            sanitize_text()
        ),
    )

"""Count the words that follow each frequent prefix, using the MapReduce stripes pattern.

A stripe maps a prefix to the counts of its next words. Each task computes partial stripes for its own
texts, and a single shuffle brings each prefix's stripes together to be summed element-wise.

There is one pass per prefix length. A phrase can be frequent only if both subphrases formed by dropping
its first or last word are frequent, so each pass prunes with a Bloom filter of the previous pass's results.
Pruned next words are counted under the ``END`` marker, which keeps stripes small and their totals exact.
Each pass processes its prefixes in rounds, so only a fraction of the stripes is on disk at any time.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from feedforge.llm.arrays import (
    hash_strings,
    join_words,
    factorize_rows,
    row_indices,
    pack,
    row_sums,
    mix64,
    unpack,
)
from feedforge.llm.bloom import MAX_FILTER_BYTES, build_bloom_filter, might_contain
from feedforge.llm.coded_text import (
    END,
    EncodedChunk,
    iter_chunks,
    encode_texts,
    hash_words,
)
from feedforge.llm.frames import releasing_shuffles, share, stage, make_text_udf
from feedforge.llm.varbyte import decode_varbytes, encode_varbytes
from feedforge.operators.grouping import union_all
from feedforge.session import register_modules_by_value

register_modules_by_value(__name__)

# A prefix's stripe is split by next word, with one part per this many occurrences of the prefix.
OCCURRENCES_PER_PART = 5_000
# Maximum hot prefixes sent to every task for splitting, at 16 bytes each. The rest are too rare to cause skew.
MAX_CUT_PREFIXES = 1_000_000
# Rounds per pass when a frequent prefix starts at every word. Fewer occurrences need fewer rounds.
MAX_ROUNDS = 4

# Shuffle format of a stripe: a tab-separated key (prefix, part, language), space-separated words, and their counts.
_STRIPE_SCHEMA = "key STRING, words STRING, counts BINARY"
_SUMMARY_SCHEMA = "key STRING, total BIGINT, extensions MAP<STRING, BIGINT>"


@dataclass(frozen=True)
class _Stripes:
    """A batch of stripes. Stripe ``n`` is the slice ``bounds[n]:bounds[n + 1]`` of ``words`` and ``counts``."""

    keys: pa.StringArray
    bounds: np.ndarray
    words: pa.StringArray
    counts: np.ndarray

    @classmethod
    def added_up(cls, batch: pa.RecordBatch) -> _Stripes:
        """Merge consecutive rows with the same key into one stripe, summing the counts per word."""
        key_runs = pc.run_end_encode(batch["key"])
        word_lists = pc.split_pattern(batch["words"], " ")
        words = word_lists.flatten().dictionary_encode()
        counts = decode_varbytes(unpack(batch["counts"])[0])[0]
        bounds = word_lists.offsets.to_numpy()[np.append(0, key_runs.run_ends)]
        pair_keys = (
            row_indices(bounds) * len(words.dictionary) + words.indices.to_numpy()
        )
        order = np.argsort(pair_keys, kind="stable")
        starts = np.flatnonzero(np.diff(pair_keys[order], prepend=-1))
        sums = np.add.reduceat(counts[order], starts)
        return cls(
            key_runs.values,
            np.searchsorted(starts, bounds),
            word_lists.flatten().take(order[starts]),
            sums,
        )

    def as_rows(self, first_stripe: int = 0) -> pa.RecordBatch:
        start = self.bounds[first_stripe]
        bounds = self.bounds[first_stripe:] - self.bounds[first_stripe]
        data, byte_bounds = encode_varbytes(self.counts[start:])
        entries = {
            "words": join_words(self.words[start:], bounds),
            "counts": pack(data, byte_bounds[bounds]),
        }
        return pa.record_batch({"key": self.keys[first_stripe:], **entries})

    def summaries(self, min_count: int) -> pa.RecordBatch:
        frequent = np.flatnonzero(
            (self.counts >= min_count) & (pc.binary_length(self.words).to_numpy() > 0)
        )
        bounds = np.searchsorted(frequent, self.bounds).astype(np.int32)
        extensions = pa.MapArray.from_arrays(
            bounds, self.words.take(frequent), self.counts[frequent]
        )
        totals = row_sums(self.counts, self.bounds)
        return pa.record_batch(
            {"key": self.keys, "total": totals, "extensions": extensions}
        )


@dataclass(frozen=True)
class _Prefixes:
    """The candidate prefixes for one counting pass.

    Attributes:
        n_words: Prefix length in words.
        frequent: A Bloom filter of the prefix hashes, or None for the empty prefix.
        cut_hashes: Hashes of the hot prefixes whose stripes are split, in ascending order.
        n_parts: Number of parts for each hot prefix, followed by the default for all other prefixes.
        n_turns: Number of rounds. Prefixes are assigned to a round by the hash of their first word.
    """

    n_words: int
    frequent: np.ndarray | None
    cut_hashes: np.ndarray
    n_parts: np.ndarray
    n_turns: int = 1

    def _begin_at(self, chunk: EncodedChunk, positions: np.ndarray) -> np.ndarray:
        """Return a mask of the positions where a candidate prefix may start."""
        prefix_codes = [
            chunk.codes.take(positions + n, mode="clip") for n in range(self.n_words)
        ]
        in_filter = might_contain(
            self.frequent,
            _combine_hashes(chunk.hashes[codes] for codes in prefix_codes),
        )
        return reduce(
            np.logical_and, (codes != END for codes in prefix_codes), in_filter
        )

    def _occurrences(
        self, chunk: EncodedChunk, round_idx: int
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the codes of this round's prefix occurrences (one array per word position) and their next words."""
        in_round = chunk.hashes % self.n_turns == round_idx
        in_round[END] = False
        positions = np.flatnonzero(in_round[chunk.codes])
        if self.frequent is None:
            return [], chunk.codes[positions]
        positions = positions[self._begin_at(chunk, positions)]
        next_codes = np.where(
            self._begin_at(chunk, positions + 1),
            chunk.codes[positions + self.n_words],
            END,
        )
        return [chunk.codes[positions + n] for n in range(self.n_words)], next_codes

    def count(self, chunk: EncodedChunk, round_idx: int) -> _Stripes:
        """Compute a chunk's stripes for one round.

        Hashes are used only for filtering, round assignment and splitting. Words are identified by their text.
        """
        prefix_codes, next_codes = self._occurrences(chunk, round_idx)
        prefix_ids, unique_indices = factorize_rows(
            *prefix_codes or [chunk.lang_nos[next_codes]]
        )
        pair_keys, counts = np.unique(
            prefix_ids * len(chunk.hashes) + next_codes, return_counts=True
        )
        langs = chunk.langs.take(
            chunk.lang_nos[[*prefix_codes, next_codes][0][unique_indices]]
        )
        prefix_codes = [codes[unique_indices] for codes in prefix_codes] or [
            np.full(len(unique_indices), END)
        ]
        prefix_ids, next_codes = np.divmod(pair_keys, len(chunk.hashes))

        hashes = _combine_hashes(chunk.hashes[codes] for codes in prefix_codes)
        hot_idx = np.searchsorted(self.cut_hashes, hashes)
        n_parts = self.n_parts[
            np.where(
                np.append(self.cut_hashes, np.uint64(0))[hot_idx] == hashes, hot_idx, -1
            )
        ]
        # Each part covers a hash range, and therefore a code range, so its entries stay contiguous.
        part_ids = chunk.hashes[next_codes] * n_parts[prefix_ids] >> 32
        starts = np.flatnonzero(
            np.diff(prefix_ids << 32 | part_ids.view(np.int64), prepend=-1)
        )
        prefixes = pc.binary_join_element_wise(
            *(
                chunk.spellings.take(codes[prefix_ids[starts]])
                for codes in prefix_codes
            ),
            " ",
        )
        key_fields = (
            prefixes,
            pc.cast(part_ids[starts], pa.string()),
            langs.take(prefix_ids[starts]),
        )
        keys = pc.binary_join_element_wise(*key_fields, "\t")
        return _Stripes(
            keys,
            np.append(starts, len(pair_keys)),
            chunk.spellings.take(next_codes),
            counts,
        )


def _combine_hashes(hashes: Iterable[np.ndarray]) -> np.ndarray:
    """Combine word hashes, given as one array per word position, into phrase hashes."""
    return reduce(
        lambda acc, word_hashes: mix64(acc + word_hashes), hashes, np.uint64(0)
    )


def _hash_phrases(phrases: pa.Array, langs: pa.Array) -> pa.Array:
    string_hashes = hash_strings(pc.split_pattern(phrases, " ").flatten()).reshape(
        len(phrases), -1
    )
    return pa.array(
        _combine_hashes(hash_words(hash_strings(langs), string_hashes.T)).view(np.int64)
    )


def _run_counting_pass(
    chunks: DataFrame, prefixes: _Prefixes, min_count: int
) -> DataFrame:
    """Return the merged stripes of all rounds, staging each round before the next one starts."""
    get_prefixes = share(chunks.sparkSession, prefixes)

    def count_partition(
        round_idx: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return (
            get_prefixes().count(chunk, round_idx).as_rows()
            for chunk in iter_chunks(batches)
        )

    def merge_stripes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge stripes by key. Input is sorted, so only the last key's partial sum carries over between batches."""
        pending = []
        for batch in batches:
            merged = _Stripes.added_up(pa.concat_batches([*pending, batch]))
            pending = [merged.as_rows(len(merged.keys) - 1)]
            yield merged.summaries(min_count)[:-1]
        yield from (_Stripes.added_up(rows).summaries(min_count) for rows in pending)

    def run_round(round_idx: int) -> DataFrame:
        by_key = (
            chunks.mapInArrow(partial(count_partition, round_idx), _STRIPE_SCHEMA)
            .repartition("key")
            .sortWithinPartitions("key")
        )
        key_exprs = (
            r"split(key, '\t', 3)[2] AS lang",
            r"substring_index(key, '\t', 1) AS prefix",
        )
        return stage(
            by_key.mapInArrow(merge_stripes, _SUMMARY_SCHEMA).selectExpr(
                *key_exprs, "total", "extensions"
            ),
            "stripes",
        )

    return union_all(map(run_round, range(prefixes.n_turns)))


def extract_frequent_phrases(stripes: DataFrame) -> DataFrame:
    """Explode the extensions from ``count_stripes`` into ``lang``, ``prefix``, full ``phrase`` and count ``a``."""
    entries = stripes.selectExpr("lang", "prefix", "explode(extensions) AS (word, a)")
    return entries.selectExpr(
        "lang", "prefix", "concat_ws(' ', nullif(prefix, ''), word) AS phrase", "a"
    )


def _build_next_prefixes(
    stripes: DataFrame, n_words: int, total_words: int, max_filter_bytes: int
) -> _Prefixes:
    phrases = extract_frequent_phrases(stripes)
    hash_col = make_text_udf(lambda: _hash_phrases, "BIGINT")("phrase", "lang")
    hot_prefixes = (
        phrases.where(f"a > {OCCURRENCES_PER_PART}")
        .orderBy(desc("a"))
        .limit(MAX_CUT_PREFIXES)
    )
    hashes, counts = (
        col.to_numpy().view(np.uint64)
        for col in hot_prefixes.select(hash_col, "a").toArrow().columns
    )
    order = np.argsort(hashes)
    bloom_filter = build_bloom_filter(
        phrases.select(hash_col), max_bytes=max_filter_bytes
    )
    n_parts = np.append(counts[order] // OCCURRENCES_PER_PART + 1, np.uint64(1))
    n_rounds = math.ceil(
        MAX_ROUNDS * phrases.selectExpr("sum(a)").first()[0] / total_words
    )
    return _Prefixes(n_words, bloom_filter, hashes[order], n_parts, n_rounds)


def count_stripes(
    texts: DataFrame,
    max_words: int,
    min_count: int,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Compute merged stripes for the empty prefix and every frequent prefix shorter than ``max_words``.

    Args:
        texts: Rows with non-null ``lang`` and ``text`` columns.
        max_words: Maximum phrase length in words.
        min_count: Minimum occurrences within a language for a phrase to be frequent.
        max_filter_bytes: Maximum Bloom filter size. Once it is reached, false positives cause more
            unnecessary stripes to be counted.

    Returns:
        One row per stripe part: ``lang``, ``prefix``, the ``total`` of its counts, and its frequent
        entries as ``extensions``. The totals of a prefix's parts sum to the prefix's count.
    """
    spark = texts.sparkSession
    chunks = encode_texts(texts)
    n_unigram_parts = np.array(
        [8 * int(spark.conf.get("spark.sql.shuffle.partitions"))], np.uint64
    )
    with releasing_shuffles(spark):
        passes = [
            _run_counting_pass(
                chunks,
                _Prefixes(0, None, np.empty(0, np.uint64), n_unigram_parts),
                min_count,
            )
        ]
        total_words = passes[0].selectExpr("sum(total)").first()[0]
        while (
            len(passes) < max_words
            and not extract_frequent_phrases(passes[-1]).isEmpty()
        ):
            prefixes = _build_next_prefixes(
                passes[-1], len(passes), total_words, max_filter_bytes
            )
            passes.append(_run_counting_pass(chunks, prefixes, min_count))
    return union_all(passes)

"""Detect and remove benchmark contamination in training documents.

Benchmark items are indexed as suffix automata, and each task streams its documents through them.
If the automata do not all fit in a task's memory, they are applied in multiple passes. Each pass
scans the corpus and writes only matching documents, so the full corpus is never copied. Results do
not depend on how the items are partitioned.
"""

from __future__ import annotations

import math
import pickle
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from feedforge.llm.arrays import (
    NOT_SPACE_OR_PUNCTUATION,
    TokenizedTexts,
    count_words,
    nest,
    make_struct_array,
    row_sums,
)
from feedforge.llm.frames import (
    WORD_PATTERN,
    temp_column_name,
    share,
    stage,
    make_text_udf,
    sanitize_text,
    with_struct_fields,
)
from feedforge.llm.suffix_automaton import SuffixAutomaton
from feedforge.operators.grouping import summarize, union_all
from feedforge.operators.skew import skew_aware_lookup
from feedforge.session import register_modules_by_value

register_modules_by_value(__name__)

# Approximate bytes of item text per automaton. An automaton uses 10x this in memory, and 100x while being built.
MAX_AUTOMATON_BYTES = 1 << 20
# Maximum number of automata a task holds in memory per pass.
AUTOMATA_PER_TURN = 8
# Longer items are split into overlapping chunks to stay within the limits above. This does not affect results.
ITEM_CHUNK_WORDS = 10_000

# Minimum bytes per word in size estimates, since short words need as many states as long ones.
_BYTES_PER_WORD = 6
_SPANS_TYPE = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
_MATCHES_SCHEMA = f"n_words BIGINT, n_hit BIGINT, item_ids ARRAY<STRING>, spans {_SPANS_TYPE}, clean_text STRING"
_EMPTY_MATCH_EXPRS = (
    f"CAST(array() AS {_SPANS_TYPE})",
    "CAST(array() AS ARRAY<STRING>)",
)


class _Matcher:
    """Matches texts against a set of automata and merges the spans and item ids with prior matches."""

    def __init__(self, packed: Iterable[bytes]) -> None:
        self._automata = [
            (SuffixAutomaton(**arrays), item_ids)
            for arrays, item_ids in map(pickle.loads, packed)
        ]

    def _search(
        self, words: TokenizedTexts, match_mask: np.ndarray
    ) -> tuple[pa.ListArray, dict[int, set[str | None]]]:
        """Flag matched words in ``match_mask`` in place. Return the flagged spans and matched item ids per text."""
        bounds = words.bounds.tolist()
        item_ids_by_row = defaultdict(set)
        for automaton, item_ids in self._automata:
            for first, stop, item_indices in automaton.windows_in(words):
                match_mask[first:stop] = True
                item_ids_by_row[bisect_right(bounds, first) - 1].update(
                    item_ids[i] for i in item_indices
                )
        first, last = words.runs(match_mask)
        start, end = words.offsets(first, last)
        return (
            nest(
                make_struct_array(start=start, end=end),
                np.searchsorted(first, words.bounds),
            ),
            item_ids_by_row,
        )

    def _without(self, text: str, spans: list[dict[str, int]]) -> str:
        """Remove ``spans`` from ``text``, repeating for any new matches that the removal creates."""
        while spans:
            starts, ends = [0, *(span["end"] for span in spans)], [
                *(span["start"] for span in spans),
                len(text),
            ]
            text = "".join(text[start:end] for start, end in zip(starts, ends))
            words = TokenizedTexts.of(pa.array([text]), NOT_SPACE_OR_PUNCTUATION)
            spans = self._search(words, np.zeros(len(words.codes), bool))[0][0].as_py()
        return text

    def __call__(
        self, texts: pa.Array, prior_spans: pa.Array, prior_ids: pa.Array
    ) -> pa.StructArray:
        words = TokenizedTexts.of(texts, NOT_SPACE_OR_PUNCTUATION)
        match_mask = words.touched_by(prior_spans)
        spans, item_ids_by_row = self._search(words, match_mask)
        n_hit = row_sums(match_mask.astype(np.int64), words.bounds)
        item_ids = [[] for _ in n_hit]
        clean_texts = [None] * len(n_hit)
        for row in np.flatnonzero(n_hit).tolist():
            item_ids[row] = sorted(
                item_ids_by_row[row].union(prior_ids[row].as_py()) - {None}
            )
            clean_texts[row] = self._without(texts[row].as_py(), spans[row].as_py())
        return make_struct_array(
            n_words=np.diff(words.bounds),
            n_hit=n_hit,
            item_ids=pa.array(item_ids, pa.list_(pa.string())),
            spans=spans,
            clean_text=pa.array(clean_texts, pa.string()),
        )


def _split_long_items(items: DataFrame, overlap: int) -> DataFrame:
    """Split long items into overlapping chunks so that any ``overlap`` consecutive words fall within one chunk."""
    words_expr = f"regexp_extract_all({sanitize_text()}, {WORD_PATTERN}, 0) AS words"
    start_expr = f"explode(sequence(1, greatest(size(words) - {overlap} + 1, 1), {ITEM_CHUNK_WORDS})) AS start"
    chunk_expr = f"slice(words, start, {ITEM_CHUNK_WORDS + overlap - 1})"
    exploded = items.selectExpr("string(item_id) AS item_id", words_expr).selectExpr(
        "*", start_expr
    )
    return exploded.selectExpr(
        "item_id",
        f"array_join({chunk_expr}, ' ') AS text",
        f"size({chunk_expr}) AS n_words",
    )


class _BenchmarkIndex:
    """Suffix automata for all benchmark items, built in parallel from size-based shards and staged in a table."""

    def __init__(
        self, items: DataFrame, min_words: int, min_coverage: float, max_bytes: int
    ) -> None:
        if min_words < 1 or not 0 < min_coverage <= 1:
            raise ValueError(
                "min_words must be at least 1, and min_coverage above 0 and at most 1"
            )
        chunks = stage(
            _split_long_items(
                items, overlap=math.ceil(min_words / min_coverage)
            ).distinct(),
            "test-items",
        )
        total_bytes_expr = f"sum(greatest(octet_length(concat_ws(' ', item_id, text)), {_BYTES_PER_WORD} * n_words))"
        n_shards = (
            chunks.selectExpr(total_bytes_expr).first()[0] or 0
        ) // max_bytes + 1
        n_passes = math.ceil(n_shards / AUTOMATA_PER_TURN)

        def build_automaton(key: tuple[pa.Scalar], shard: pa.Table) -> pa.Table:
            words = TokenizedTexts.of(
                shard["text"].combine_chunks(), NOT_SPACE_OR_PUNCTUATION
            )
            min_coverage_words = np.ceil(
                np.round(min_coverage * np.diff(words.bounds), 9)
            ).astype(np.int64)
            automaton = SuffixAutomaton.of(
                words, np.minimum(min_words, min_coverage_words)
            )
            serialized = pickle.dumps((vars(automaton), shard["item_id"].to_pylist()))
            return pa.table(
                {"packed": [serialized], "turn": [key[0].as_py() % n_passes]}
            )

        sharded_chunks = chunks.selectExpr(
            "*", f"pmod(xxhash64(item_id, text), {n_shards}) AS portion"
        )
        shards = sharded_chunks.repartition(2 * n_shards, "portion").groupBy("portion")
        self._automata = stage(
            shards.applyInArrow(build_automaton, "packed BINARY, turn BIGINT"),
            "automata",
            ["turn"],
        )
        self._turns = [
            turn for (turn,) in self._automata.select("turn").distinct().collect()
        ] or [0]

    def _search(self, turn: int) -> Column:
        matcher = _Matcher(
            self._automata.where(f"turn = {turn}").toArrow()["packed"].to_pylist()
        )
        return make_text_udf(
            share(self._automata.sparkSession, matcher), _MATCHES_SCHEMA
        )(sanitize_text(), *_EMPTY_MATCH_EXPRS)

    def _cut_once(self, texts: DataFrame) -> DataFrame:
        """Return the ``digest`` and match results, merged across all passes, for each text with a match."""
        pass_results = (
            texts.withColumn("found", self._search(turn)) for turn in self._turns
        )
        matches = union_all(
            stage(df.where("found.n_hit > 0").dropDuplicates(["digest"]), "hits")
            for df in pass_results
        )
        agg_exprs = {
            name: f"flatten(collect_list(found.{name}))"
            for name in ("spans", "item_ids")
        }
        merged = summarize(matches, ["digest"], text="any_value(text)", **agg_exprs)
        result_col = make_text_udf(lambda: _Matcher(()), _MATCHES_SCHEMA)(
            "text", *agg_exprs
        )
        return stage(merged.select("digest", result_col.alias("found")), "cut-texts")

    def _cut_until_clean(self, texts: DataFrame) -> DataFrame:
        """Repeat ``_cut_once`` until no matches remain. Return the initial matches with the final ``clean_text``."""
        iterations = [self._cut_once(texts)]
        while not iterations[-1].isEmpty():
            iterations.append(
                self._cut_once(
                    iterations[-1].selectExpr("digest", "found.clean_text AS text")
                )
            )
        history = union_all(
            df.selectExpr("*", f"{i} AS cut") for i, df in enumerate(iterations)
        )
        results = summarize(
            history,
            ["digest"],
            found="min_by(found, cut)",
            clean="max_by(found.clean_text, cut)",
        )
        return results.select(
            "digest", col("found").withField("clean_text", col("clean")).alias("found")
        )

    def mark(self, docs: DataFrame, name: str) -> DataFrame:
        """Add the match results to ``docs`` as the struct column ``name``."""
        if len(self._turns) == 1:
            return docs.withColumn(name, self._search(*self._turns))
        keyed = docs.selectExpr(
            "struct(*) AS row",
            f"sha2({sanitize_text()}, 256) AS digest",
            f"{sanitize_text()} AS text",
        )
        matches = self._cut_until_clean(keyed.drop("row"))
        with_counts = keyed.select(
            "row",
            "digest",
            make_text_udf(lambda: count_words, "BIGINT")("text").alias("n_words"),
        )
        no_match_expr = f"CAST(struct(n_words, 0, array(), array(), NULL) AS STRUCT<{_MATCHES_SCHEMA}>)"
        annotated = skew_aware_lookup(
            with_counts, matches, ["digest"], "to_json(row)", "left"
        )
        return annotated.selectExpr(
            "row.*", f"coalesce(found, {no_match_expr}) AS {name}"
        )


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    max_automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Find word sequences in ``docs`` that occur in a benchmark item and meet a length or coverage threshold.

    Words are delimited by ASCII whitespace, control characters and punctuation, and A-Z is lowercased.
    Each row is evaluated independently and in full, regardless of its id, so duplicate rows get
    identical results. Null texts have no words and never match. Items are deduplicated; an item with a
    null id is matched but omitted from ``item_ids``. Empty ``docs`` yields no rows, and empty ``items``
    yields no matches.

    Args:
        docs: Documents with a ``text`` column.
        items: Benchmark items with ``item_id`` and ``text`` columns.
        min_words: Number of consecutive shared words that counts as a match.
        min_coverage: A shorter sequence also matches if it covers at least this fraction of an item's words.
        max_automaton_bytes: Approximate bytes of item text per automaton. Does not affect the result.

    Returns:
        ``docs`` with these columns added or replaced: ``n_words``, ``n_hit`` (number of matched words),
        ``item_ids`` (sorted as strings), ``spans`` (zero-based, end-exclusive code point offsets of the
        matches) and ``clean_text``. ``clean_text`` is null if nothing matched; otherwise it is the text
        with all matches removed, including any new matches that the removal creates.
    """
    temp_col = temp_column_name()
    annotated = _BenchmarkIndex(
        items, min_words, min_coverage, max_automaton_bytes
    ).mark(docs, temp_col)
    return with_struct_fields(annotated, col(temp_col)).drop(temp_col)


def remove_contamination(
    docs: DataFrame,
    items: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    max_hit_share: float = 0.5,
    max_automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Remove the matches reported by ``find_contamination`` from ``text``, preserving the input columns.

    A document is dropped if its fraction of matched words exceeds ``max_hit_share``, since the remaining
    text is likely to be the item's answer. Rows without matches, including null texts, are unchanged.
    """
    temp_col = temp_column_name()
    annotated = _BenchmarkIndex(
        items, min_words, min_coverage, max_automaton_bytes
    ).mark(docs, temp_col)
    filtered = annotated.where(
        f"{temp_col}.n_hit <= {float(max_hit_share)}D * {temp_col}.n_words"
    )
    return filtered.withColumn(
        "text", expr(f"coalesce({temp_col}.clean_text, text)")
    ).drop(temp_col)

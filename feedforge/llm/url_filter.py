"""Filters URLs by host and path rules and by a URL blocklist, which may be far too large to broadcast.

A size-bounded blocked Bloom filter over both is broadcast instead. Only Bloom filter hits are
joined with the full list, which removes the false positives; all other pages are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from feedforge.llm.arrays import lengths_to_bounds, nest
from feedforge.llm.bloom import MAX_FILTER_BYTES, build_bloom_filter, might_contain
from feedforge.llm.frames import hash_join, lower_ascii, share, stage
from feedforge.llm.urls import canonical_url, extract_host, extract_path
from feedforge.operators.conform import compute_once
from feedforge.operators.grouping import summarize, union_all
from feedforge.operators.skew import salted_join
from feedforge.session import register_modules_by_value

register_modules_by_value(__name__)

# Each page is probed for several candidate rules, so the false positive rate per probe must be low.
_BITS_PER_ENTRY = 24
_PAGE_COLUMNS = ["page_id", "host", "path", "canonical_url"]
_ENTRY_COLUMNS = ["is_rule", "key"]


def _make_bloom_probe_udf(
    spark: SparkSession, blocks: np.ndarray
) -> Callable[[Column], Column]:
    """Build a UDF that applies ``might_contain`` to each hash in an array column."""
    get_blocks = share(spark, blocks)

    def probe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_blocks = get_blocks()
        for hashes in batches:
            yield nest(
                might_contain(local_blocks, hashes.flatten().to_numpy()),
                lengths_to_bounds(hashes.value_lengths().to_numpy()),
            )

    # Marked nondeterministic only to keep the optimizer from inlining it into a lambda, where it cannot run.
    return arrow_udf(probe, "ARRAY<BOOLEAN>").asNondeterministic()


def _build_rule_entries(rules: DataFrame) -> DataFrame:
    """Return one row per distinct valid rule, with its ``key`` (host and path concatenated) and ``verdict``."""
    normalized = rules.selectExpr(
        f"{lower_ascii('host')} AS host",
        "coalesce(path, '') AS path",
        "lower(verdict) AS verdict",
    )
    valid_rules = normalized.where(
        "host RLIKE '^[^/]+$' AND left(path, 1) IN ('', '/') AND verdict IN ('allow', 'block')"
    )
    keyed_rules = valid_rules.selectExpr(
        "host || path AS key",
        "size(split(host, '[.]')) AS n_labels",
        "length(path) AS n_chars",
        "verdict",
    )
    return summarize(
        keyed_rules, ["key", "n_labels", "n_chars"], verdict="max(verdict)"
    ).selectExpr("*", "true AS is_rule")


def _build_url_entries(blocked_urls: DataFrame) -> DataFrame:
    keys = blocked_urls.selectExpr(f"{canonical_url('url')} AS key").distinct()
    return keys.selectExpr("key", "'block' AS verdict", "false AS is_rule")


def _candidate_rule_keys(entries: DataFrame) -> str:
    """Build SQL combining each domain suffix of ``host`` with each prefix of ``path``, at the lengths rules use."""
    rule_lengths = entries.selectExpr(
        "collect_set(n_labels)", "collect_set(n_chars)"
    ).first()
    n_labels, n_chars = (
        f"CAST(array({', '.join(map(str, sorted(lengths)))}) AS ARRAY<INT>)"
        for lengths in rule_lengths
    )
    domains = (
        f"array_distinct(transform({n_labels}, n -> substring_index(host, '.', -n)))"
    )
    prefix_lengths = f"filter({n_chars}, n -> n <= length(path))"
    return f"flatten(transform({domains}, domain -> transform({prefix_lengths}, n -> domain || left(path, n))))"


class UrlFilter:
    """A prebuilt crawl policy that can be applied to any number of page DataFrames.

    Args:
        rules: Rows of ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A rule matches its host
            and all subdomains when its path is a prefix of the URL's path; a null path matches all paths.
            Rules with no host, an unknown verdict, or a path that does not start with ``/`` are ignored.
        blocked_urls: A blocklist of individual pages, whose ``url`` need not be canonical. Regardless of its
            size, each page needs only one probe, on its ``canonical_url``. Nulls and duplicates are ignored.
        max_filter_bytes: The maximum size of the Bloom filter. Once it is reached, more false positives
            enter the join, but the verdicts are unaffected.
    """

    def __init__(
        self,
        rules: DataFrame,
        blocked_urls: DataFrame | None = None,
        max_filter_bytes: int = MAX_FILTER_BYTES,
    ) -> None:
        url_entries = [] if blocked_urls is None else [_build_url_entries(blocked_urls)]
        self._entries = stage(
            union_all([_build_rule_entries(rules), *url_entries]), "url-entries"
        ).where("key IS NOT NULL")
        blocks = build_bloom_filter(
            self._entries.selectExpr("xxhash64(key)"), _BITS_PER_ENTRY, max_filter_bytes
        )
        self._probe, self._rule_keys = _make_bloom_probe_udf(
            rules.sparkSession, blocks
        ), _candidate_rule_keys(self._entries)

    def screen(self, pages: DataFrame) -> DataFrame:
        """Return each page with its ``hits``: the candidate entries for it that pass the Bloom filter."""
        canonical_url_expr = f"{canonical_url('url')} AS canonical_url"
        parsed = pages.selectExpr(
            "page_id",
            f"{extract_host('url')} AS host",
            f"{extract_path('url')} AS path",
            canonical_url_expr,
        )
        keyed = compute_once(
            parsed, keys=f"array_prepend({self._rule_keys}, canonical_url)"
        )
        probed = keyed.withColumn(
            "passes", self._probe(expr("transform(keys, key -> xxhash64(key))"))
        )
        hits_expr = "transform(keys, (key, n) -> IF(passes[n], named_struct('is_rule', n > 0, 'key', key), NULL))"
        return probed.selectExpr(*_PAGE_COLUMNS, f"array_compact({hits_expr}) AS hits")

    def judge(self, pages: DataFrame) -> DataFrame:
        """Assign each page the verdict of the longest rule that matches its ``url`` before canonicalization.

        If no rule matches, the page is blocked if its canonical URL is on the blocklist, and allowed otherwise.
        Ties on rule length go to the longer host, and a rule with conflicting verdicts resolves to ``block``.

        Each row is evaluated independently, regardless of its id or URL length, so duplicate rows are kept.
        A null URL or one without ``://`` has an empty host and path, and is allowed. Columns other than
        ``page_id`` and ``url`` are ignored, and empty input returns no rows.

        Returns:
            ``page_id``, ``host``, ``path``, ``rule`` (such as ``example.org/fr/``, or null), ``verdict``
            and ``canonical_url``.
        """
        probed = stage(
            self.screen(pages).selectExpr(
                "*", "monotonically_increasing_id() AS row_id"
            ),
            "probed-urls",
        )
        candidates = probed.selectExpr(*_PAGE_COLUMNS, "row_id", "inline(hits)")
        key_counts = stage(
            summarize(candidates, _ENTRY_COLUMNS, n_pages="count(*)"), "asked-entries"
        )
        confirmed = stage(
            hash_join(
                self._entries.select(*_ENTRY_COLUMNS, "verdict"),
                key_counts,
                _ENTRY_COLUMNS,
            ),
            "confirmed-entries",
        )
        # The number of confirmed URLs grows with the number of pages, so they are never broadcast.
        matched = salted_join(
            candidates, confirmed.hint("merge"), _ENTRY_COLUMNS, "n_pages", "row_id"
        )
        priority_expr = "struct(is_rule, length(key), length(substring_index(key, '/', 1)), key, verdict)"
        best_matches = summarize(
            matched,
            ["row_id", *_PAGE_COLUMNS],
            best=f"max(IF(verdict IS NULL, NULL, {priority_expr}))",
        )
        verdict_exprs = (
            "IF(best.is_rule, best.key, NULL) AS rule",
            "coalesce(best.verdict, 'allow') AS verdict",
        )
        all_pages = union_all([best_matches, probed.where("size(hits) = 0")])
        return all_pages.selectExpr(
            "page_id", "host", "path", *verdict_exprs, "canonical_url"
        )

    def blocked_in_any_spelling(self, pages: DataFrame) -> DataFrame:
        """Return the canonical ``url`` of each page that is blocked after canonicalization.

        Pass the result as ``blocked_urls`` to catch pages that bypass a rule via a port, percent-encoding or ``..``.
        """
        verdicts = self.judge(
            pages.selectExpr("page_id", f"{canonical_url('url')} AS url")
        )
        return verdicts.where("verdict = 'block'").selectExpr("canonical_url AS url")

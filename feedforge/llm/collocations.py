"""Collocation mining: finds strongly associated phrases such as terms, names, idioms and boilerplate.

All statistics come from the merged stripes. Their frequent entries are the candidates, their totals give
the counts of each candidate's parts and the overall word count, and their maxima show whether a phrase
occurs mostly as the prefix of a longer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedforge.llm.bloom import MAX_FILTER_BYTES
from feedforge.llm.frames import stage, sanitize_text
from feedforge.llm.stripes import count_stripes, extract_frequent_phrases
from feedforge.operators.grouping import first_per_key, summarize, union_all
from feedforge.operators.sequences import ordered_scan, running_sum
from feedforge.operators.skew import skew_aware_join, skew_aware_lookup

# The Dice coefficient of a phrase's two parts, in millionths. Uses DECIMAL as the product can overflow 64 bits.
SCORE_EXPR = "2000000 * CAST(a AS DECIMAL(20, 0)) DIV (CAST(l AS DECIMAL(20, 0)) + r)"


def _filter_subsumed_phrases(stripes: DataFrame, subsumed_percent: int) -> DataFrame:
    """Return the candidates not contained in a longer one with at least ``subsumed_percent`` of their count.

    Any intermediate phrase is at least as frequent as the longer one, so it is enough to check
    one-word extensions on either side.
    """
    candidates = extract_frequent_phrases(stripes.where("prefix <> ''"))
    right_extensions = stripes.selectExpr(
        "lang", "prefix AS phrase", "array_max(map_values(extensions)) AS longer"
    )
    left_extensions = candidates.selectExpr(
        "lang", "substring(phrase, instr(phrase, ' ') + 1) AS phrase", "a AS longer"
    )
    extensions = right_extensions.union(left_extensions).where(
        "longer IS NOT NULL AND contains(phrase, ' ')"
    )
    counts = summarize(
        union_all([candidates, extensions]),
        ["lang", "phrase"],
        a="max(a)",
        longer="max(longer)",
    )
    to_decimal = "CAST({} AS DECIMAL(20, 0))".format
    return counts.where(
        f"100 * {to_decimal('coalesce(longer, 0)')} < {subsumed_percent} * {to_decimal('a')}"
    ).drop("longer")


def _score_weakest_split(candidates: DataFrame, totals: DataFrame) -> DataFrame:
    """Add ``l``, ``r`` and ``score`` for each candidate's lowest-scoring split.

    Both parts of a frequent phrase are frequent prefixes, so each has a match in ``totals``.
    """
    tokenized = candidates.selectExpr("*", "split(phrase, ' ') AS words")
    parts_expr = "array(array_join(slice(words, 1, k), ' '), array_join(slice(words, k + 1, size(words)), ' '))"
    splits = tokenized.selectExpr("*", "explode(sequence(1, size(words) - 1)) AS k")
    parts = splits.selectExpr(
        *candidates.columns, "k", f"posexplode({parts_expr}) AS (side, prefix)"
    )
    part_counts = skew_aware_join(
        parts, totals, ["lang", "prefix"], "phrase"
    ).repartition("lang", "phrase")
    split_counts = summarize(
        part_counts,
        [*candidates.columns, "k"],
        l="min_by(total, side)",
        r="max_by(total, side)",
    )
    return first_per_key(
        split_counts.selectExpr("*", f"{SCORE_EXPR} AS score"),
        ["lang", "phrase"],
        ["score", "k"],
    ).drop("k")


def mine_collocations(
    docs: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    subsumed_percent: int = 80,
    top: int | None = 2000,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Rank each language's frequent phrases by the Dice coefficient of their parts.

    Texts are lowercased (A-Z only), split into segments at ``.,;:!?`` and line breaks, then split into
    words at spaces and tabs. Every occurrence of a phrase within a segment is counted, including overlaps.
    A phrase's score is the lowest Dice coefficient over all of its two-part splits, with ties going to
    the earliest split.

    Each row is processed in full and rows are not deduplicated by id, so duplicates are counted again.
    A null ``text`` is treated as empty and a null ``lang`` as ``und``; other columns are ignored. The
    result is empty if the input is empty or has no frequent phrases.

    Args:
        docs: DataFrame with ``text`` and ``lang`` columns.
        max_words: Maximum number of words in a candidate. The minimum is two.
        min_count: Minimum number of occurrences of a candidate in its language.
        subsumed_percent: Drop a candidate contained in a longer one with at least this percentage of its count.
        top: Number of phrases to return per language, or None for all.
        max_filter_bytes: Passed to ``count_stripes``. Does not affect the result.

    Returns:
        ``lang``, ``rank`` (1-based), ``phrase``, its count ``a``, the counts ``l`` and ``r`` of its parts,
        the language's word count ``n``, and the ``score`` in millionths. Ties on score are broken
        by descending count, then by the phrase's byte order.
    """
    if max_words < 2 or min_count < 1 or subsumed_percent < 1:
        raise ValueError(
            "max_words must be at least 2, and min_count and subsumed_percent at least 1"
        )
    texts = docs.selectExpr(
        "coalesce(make_valid_utf8(string(lang)), 'und') AS lang",
        f"{sanitize_text()} AS text",
    )
    stripes = count_stripes(texts, max_words, min_count, max_filter_bytes)
    totals = stage(
        summarize(stripes, ["lang", "prefix"], total="sum(total)").where(
            f"total >= {min_count}"
        ),
        "totals",
    )
    scored = _score_weakest_split(
        stage(_filter_subsumed_phrases(stripes, subsumed_percent), "candidates"), totals
    )
    ranked = ordered_scan(
        scored, ["lang"], ["-score", "-a", "phrase"], rank=running_sum("1")
    )
    top_phrases = ranked if top is None else ranked.where(f"rank <= {top}")
    with_totals = skew_aware_lookup(
        top_phrases,
        totals.where("prefix = ''").selectExpr("lang", "total AS n"),
        ["lang"],
        "phrase",
    )
    return with_totals.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

"""Tests for the prompts, completions and loss masks of preference pairs. All chat turns are synthetic."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import groupby, takewhile

import pytest

from feedforge.llm.preferences import (
    ChatTemplate,
    format_preference_turns,
    format_preferences,
)
from tests.archives import create_df
from tests.comparing import assert_rows_equal
from tests.llm.corpora import with_clashing_columns

SIMPLE_TEMPLATE = ChatTemplate("[", "]", "$", "\n", "bot")


def format_pairs(spark, chosen, rejected, *options, shape=format_preferences):
    dfs = (
        create_df(spark, rows, "conv_id bigint, turn bigint, role string, text string")
        for rows in (chosen, rejected)
    )
    return shape(*map(with_clashing_columns, dfs), *options)


def get_loss_mask_spans(row, side):
    return [row[side][span.start : span.end] for span in row[f"{side}_mask"]]


def test_common_prefix_becomes_prompt_and_loss_mask_covers_replies(spark):
    prefix = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi")]
    suffix = [(1, 3, "user", "Bye"), (1, 4, "assistant", "é\U0001f697<|im_end|>")]
    result = format_pairs(
        spark,
        [*prefix, (1, 2, "assistant", "Hello"), *suffix],
        [*prefix, (1, 2, "assistant", "No"), suffix[0]],
    )
    (row,) = result.collect()
    assert (
        row.prompt
        == "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\nHi<|im_end|>\n"
    )
    assert (
        row.rejected
        == "<|im_start|>assistant\nNo<|im_end|>\n<|im_start|>user\nBye<|im_end|>\n"
    )
    assert get_loss_mask_spans(row, "chosen") == [
        "Hello<|im_end|>",
        "é\U0001f697<|im_end|><|im_end|>",
    ]
    assert (row.n_prompt_turns, get_loss_mask_spans(row, "rejected"), row.usable) == (
        2,
        ["No<|im_end|>"],
        True,
    )
    assert not re.search(
        "Python|Pandas|InArrow", result._jdf.queryExecution().executedPlan().toString()
    )


def render(turns):
    return "".join(f"[{role}]{text}$\n" for role, text in turns)


@pytest.fixture(scope="module")
def pairs():
    """Return conversation pairs that diverge early, late or never, skewed so one has over a third of all turns."""
    rng = random.Random(1)

    def make_turns(n_turns):
        return [
            (rng.choice(["bot", "me"]), rng.choice(["a", "é$"])) for _ in range(n_turns)
        ]

    prefixes = [
        make_turns(n) for n in (*rng.choices(range(1, 9), k=60), 513, 600, 2000)
    ]
    return [
        (prefix + make_turns(rng.randrange(8)), prefix + make_turns(rng.randrange(8)))
        for prefix in prefixes
    ]


def add_turn_numbers(pairs):
    """Flatten pairs into rows, numbering chosen turns 0, 1000, 2000, ... and rejected turns 1, 2, 3, ..."""
    chosen = [
        (n, 1000 * k, *turn)
        for n, pair in enumerate(pairs)
        for k, turn in enumerate(pair[0])
    ]
    return chosen, [
        (n, k, *turn)
        for n, pair in enumerate(pairs)
        for k, turn in enumerate(pair[1], 1)
    ]


def compute_expected_pairs(pairs):
    for conv_id, pair in enumerate(pairs):
        n = len(
            list(takewhile(lambda turn_pair: turn_pair[0] == turn_pair[1], zip(*pair)))
        )
        replies = [
            [f"{text}$" for role, text in turns[n:] if role == "bot"] for turns in pair
        ]
        yield conv_id, n, render(pair[0][:n]), render(pair[0][n:]), render(
            pair[1][n:]
        ), *replies, all(replies)


def test_returns_one_row_per_pair_matching_reference(spark, pairs):
    rows = format_pairs(spark, *add_turn_numbers(pairs), SIMPLE_TEMPLATE).collect()
    actual = [
        (
            *row[:5],
            get_loss_mask_spans(row, "chosen"),
            get_loss_mask_spans(row, "rejected"),
            row.usable,
        )
        for row in rows
    ]
    assert_rows_equal(actual, compute_expected_pairs(pairs))


def test_conversation_split_across_tasks_matches_reference(unaided, monkeypatch, pairs):
    monkeypatch.setattr("feedforge.operators.sequences.MAX_WINDOW_ROWS", 100)
    rows = format_pairs(
        unaided,
        *add_turn_numbers(pairs),
        SIMPLE_TEMPLATE,
        shape=format_preference_turns,
    ).collect()
    actual = []
    for (conv_id, n, usable), turns in groupby(sorted(rows), lambda row: row[:3]):
        texts, replies = defaultdict(str), defaultdict(list)
        for row in turns:
            texts[row.part] += row.text
            replies[row.part] += [row.text[span.start : span.end] for span in row.mask]
        parts = (texts[part] for part in ("prompt", "chosen", "rejected"))
        actual.append(
            (conv_id, n, *parts, replies["chosen"], replies["rejected"], usable)
        )
    assert_rows_equal(actual, compute_expected_pairs(pairs))


def test_handles_nulls_duplicates_unpaired_conversations_and_empty_input(spark):
    long_text = "x" * 2_000_000
    shared = [
        (1, 5, None, None),
        (1, 5, None, ""),
        (2, 0, "me", "b"),
        (2, 0, "bot", "a"),
        (None, 0, "me", "a"),
        (2, None, "me", "a"),
    ]
    result = format_pairs(
        spark,
        [*shared, *shared, (3, 0, "bot", long_text)],
        [*shared, (4, 0, "me", "a")],
        SIMPLE_TEMPLATE,
    )
    assert_rows_equal(
        result.select("conv_id", "prompt", "chosen", "rejected", "usable"),
        [
            (1, "[unknown]$\n", "", "", False),
            (2, "[bot]a$\n[me]b$\n", "", "", False),
            (3, "", f"[bot]{long_text}$\n", "", False),
            (4, "", "", "[me]a$\n", False),
        ],
    )
    assert format_pairs(spark, [], []).isEmpty()

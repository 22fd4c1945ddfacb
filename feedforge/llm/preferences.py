"""Formats chosen and rejected conversations as a shared prompt and two loss-masked completions, in pure Spark SQL."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from feedforge.functions.sql import literal
from feedforge.llm.frames import sanitize_text
from feedforge.operators.grouping import summarize, union_all
from feedforge.operators.sequences import ordered_scan, running_sum
from feedforge.operators.skew import salted_lookup

_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``before_role``, its role, ``after_role``, its text, ``end`` and then ``between``.

    Loss is computed on the text and ``end`` marker of ``trained_role`` turns. Defaults to ChatML.
    """

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    between: str = "\n"
    trained_role: str = "assistant"

    def render(self, turns: str) -> str:
        """Return a SQL expression that renders an array of turns as text."""
        prefix, separator, suffix = map(
            literal, (self.before_role, self.after_role, self.end + self.between)
        )
        return f"array_join(transform({turns}, t -> concat({prefix}, t.role, {separator}, t.text, {suffix})), '')"

    def mask(self, turns: str) -> str:
        """Return SQL for the rendered text's loss spans, computed from lengths so markers in a turn cannot shift them."""
        start = (
            f"so_far.at + {len(self.before_role + self.after_role)} + length(t.role)"
        )
        end = f"{start} + length(t.text) + {len(self.end)}"
        appended = (
            f"array_append(so_far.spans, named_struct('start', {start}, 'end', {end}))"
        )
        spans = f"IF(t.role = {literal(self.trained_role)}, {appended}, so_far.spans)"
        initial_state = "named_struct('at', 0L, 'spans', CAST(array() AS ARRAY<STRUCT<start: BIGINT, end: BIGINT>>))"
        next_state = (
            f"named_struct('at', {end} + {len(self.between)}, 'spans', {spans})"
        )
        return f"aggregate({turns}, {initial_state}, (so_far, t) -> {next_state}, so_far -> so_far.spans)"


def _turns(rows: DataFrame, side: str) -> DataFrame:
    """Normalize one side's turns to their ``text`` and ``place``, the key used to sort and compare them."""
    valid_rows = rows.where("conv_id IS NOT NULL AND turn IS NOT NULL")
    normalized = valid_rows.selectExpr(
        "conv_id",
        "bigint(turn) AS turn",
        "coalesce(string(role), 'unknown') AS role",
        f"{sanitize_text()} AS text",
    )
    return normalized.selectExpr(
        "conv_id",
        f"'{side}' AS side",
        "struct(turn, role, md5(text) AS digest) AS place",
        "text",
    )


def _find_completion_starts(turns: DataFrame, trained_role: str) -> DataFrame:
    """For each conversation, find the ``place`` at which each side's completion starts, or null if it has none.

    Only digests are ranked and compared, and the turns of a long conversation stay distributed across tasks.
    """
    distinct_turns = summarize(turns, ["conv_id", "side", "place"], n_rows="count(*)")
    ranked = ordered_scan(
        distinct_turns, ["conv_id", "side"], ["place"], position=running_sum("1")
    )
    pivot_exprs = {side: f"max(IF(side = '{side}', place, NULL))" for side in _SIDES}
    aligned = summarize(
        ranked, ["conv_id", "position"], **pivot_exprs, n_rows="sum(n_rows)"
    )

    turns_match = "chosen.role <=> rejected.role AND chosen.digest <=> rejected.digest"
    last_trained = (
        f"max(IF({side}.role = {literal(trained_role)}, position, 0))"
        for side in _SIDES
    )
    divergence_points = summarize(
        aligned,
        ["conv_id"],
        fork=f"min(IF({turns_match}, NULL, struct(position, chosen, rejected)))",
        n_turns="count(*)",
        both_trained_up_to=f"least({', '.join(last_trained)})",
        n_rows="sum(n_rows)",
    )
    usable = "coalesce(fork.position <= both_trained_up_to, false) AS usable"
    n_prompt_turns = "coalesce(fork.position - 1, n_turns) AS n_prompt_turns"
    return divergence_points.selectExpr(
        "conv_id", "fork", "n_rows", n_prompt_turns, usable
    )


def _parts(chosen: DataFrame, rejected: DataFrame, template: ChatTemplate) -> DataFrame:
    """Label each turn with its ``part``: prompt, chosen or rejected. Prompt turns come from the chosen side only."""
    turns = union_all(map(_turns, (chosen, rejected), _SIDES))
    joined = salted_lookup(
        turns,
        _find_completion_starts(turns, template.trained_role),
        ["conv_id"],
        "n_rows",
        "place",
        "inner",
    )
    completion_start = "IF(side = 'chosen', fork.chosen, fork.rejected)"
    part = f"CASE WHEN place >= {completion_start} THEN side WHEN side = 'chosen' THEN 'prompt' END AS part"
    return joined.selectExpr(
        "conv_id", "n_prompt_turns", "usable", part, "place.*", "text"
    ).where("part IS NOT NULL")


def format_preferences(
    chosen: DataFrame, rejected: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render each conversation pair's common prefix as the prompt and the remaining turns as its two completions.

    Both inputs have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Each side is
    sorted by turn number, with ties broken by role and then the MD5 of the text. The sides are then
    compared by role and text only, so their turn numbers need not match. Rows are deduplicated, and
    those with a null ``conv_id`` or ``turn`` are dropped. A null role becomes ``unknown``, null text is
    treated as empty, and text is never truncated. If a conversation is missing from one side, that side's
    completion is empty. Empty input gives an empty result.

    Returns:
        One row per ``conv_id``, regardless of turn count: ``n_prompt_turns``, ``prompt``, ``chosen``,
        ``rejected``, ``chosen_mask`` and ``rejected_mask`` (each completion's loss spans, as 0-based,
        end-exclusive code point offsets), and ``usable`` (whether both masks are non-empty).
        Use ``format_preference_turns`` if a pair's text may be too large for one row.
    """
    aggregations = {
        f"{part}_turns": f"sort_array(collect_set(IF(part = '{part}', struct(turn, role, digest, text), NULL)))"
        for part in ("prompt", *_SIDES)
    }
    return summarize(
        _parts(chosen, rejected, template),
        ["conv_id", "n_prompt_turns", "usable"],
        **aggregations,
    ).selectExpr(
        "conv_id",
        "n_prompt_turns",
        *(
            f"{template.render(f'{part}_turns')} AS {part}"
            for part in ("prompt", *_SIDES)
        ),
        *(f"{template.mask(f'{side}_turns')} AS {side}_mask" for side in _SIDES),
        "usable",
    )


def format_preference_turns(
    chosen: DataFrame, rejected: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Like ``format_preferences``, but return one row per turn so that no task has to hold a whole conversation.

    Returns:
        The conversation's ``conv_id``, ``n_prompt_turns`` and ``usable``, then the turn's ``part``
        (``prompt``, ``chosen`` or ``rejected``), its sort keys within that part (``turn``, ``role`` and ``digest``),
        its rendered ``text`` and the loss ``mask`` for that text.
    """
    turns = _parts(chosen, rejected, template).distinct()
    turn_array = "array(struct(role, text))"
    return turns.selectExpr(
        "* EXCEPT (text)",
        f"{template.render(turn_array)} AS text",
        f"{template.mask(turn_array)} AS mask",
    )

"""Shared utilities for model jobs: the training cut-off, text features and holdout evaluation."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame

from feedforge.operators.grouping import summarize
from feedforge.sources.filesystem import Folder

log = logging.getLogger(__name__)

# Default cut-off: records dated before this day are used for training.
TRAINING_CUT_OFF = date(2025, 1, 1)


def first_word(key: str) -> str:
    """Return a SQL expression for the first word of a label key."""
    return f"substring_index({key}, ' ', 1)"


def report_scores(
    holdout_df: DataFrame, output_dir: str, metric: str, model: str, baseline: str
) -> None:
    """Average the ``model`` and ``baseline`` scores of labelled rows, and write them to ``scores.json``."""
    means = summarize(
        holdout_df,
        [],
        n_held_out="count(*)",
        model=f"avg({model})",
        baseline=f"avg({baseline})",
    )
    scores = {"metric": metric, **means.first().asDict()}
    Folder(holdout_df.sparkSession, output_dir).publish_json("scores.json", scores)
    log.info("held-out scores in %s: %s", output_dir, scores)

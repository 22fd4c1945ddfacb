"""Map sheet columns to feed columns using only their cell values, ignoring headers and positions."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from feedforge.functions import clean_all, instant
from feedforge.models.scoring import report_scores
from feedforge.operators.grouping import lookup, summarize
from feedforge.operators.headers import extract_data_rows
from feedforge.operators.skew import skew_aware_lookup
from feedforge.plans.loads import QUARTERLY_RUNS
from feedforge.plans.sheets import get_sheet_bindings
from feedforge.session import resolve_job_folder, materialize
from feedforge.sources.archive import Archive

SHEET_COLUMN_KEY = ["feed", "file_id", "position"]

# Weight of token similarity between two columns, relative to the fraction of values seen in training.
SIMILARITY_WEIGHT = 0.3

# A value's tokens are the value itself, its first word, and its pattern (digits as 9, runs of letters as A or a).
_MASKED_DIGITS_EXPR = "translate(value, '012345678', '999999999')"
_VALUE_PATTERN_EXPR = rf"regexp_replace(regexp_replace({_MASKED_DIGITS_EXPR}, r'\p{{Ll}}+', 'a'), r'\p{{Lu}}+', 'A')"
_FIRST_WORD_EXPR = r"regexp_extract(value, r'\A\p{L}*', 0)"
_TOKENS_EXPR = f"transform(array(value, {_FIRST_WORD_EXPR}, {_VALUE_PATTERN_EXPR}), (_token, _kind) -> xxhash64(_kind, _token))"


def get_distinct_column_values(archive: Archive) -> DataFrame:
    """Return each sheet column's distinct cleaned values, with the feed column it is ``bound_to``, if any."""
    bindings = get_sheet_bindings(archive).selectExpr(
        "feed",
        "file_id",
        "modified_time",
        "header_row",
        "map_from_arrays(array_compact(positions), bound) AS names",
    )
    rows = extract_data_rows(archive.sheets, bindings)
    cells = rows.selectExpr(
        "*", f"posexplode({clean_all('cells')}) AS (position, value)"
    )
    labelled = cells.selectExpr(
        *SHEET_COLUMN_KEY,
        "modified_time",
        "try_element_at(names, position) AS bound_to",
        "value",
    )
    return labelled.where("value IS NOT NULL").distinct()


def _compute_token_frequencies(values: DataFrame, group_keys: list[str]) -> DataFrame:
    """Compute the fraction (``share``) of each group's values that contain each ``token``."""
    tokens = values.selectExpr(
        *group_keys, f"posexplode({_TOKENS_EXPR}) AS (kind, token)"
    )
    counts = summarize(tokens, [*group_keys, "kind", "token"], n="count(*)")
    with_totals = lookup(
        counts, summarize(values, group_keys, n_values="count(*)"), group_keys
    )
    return with_totals.selectExpr(
        *group_keys, "token", "kind = 0 AS is_value", "n / n_values AS share"
    )


def _select_top_candidate(votes: DataFrame, output_column: str) -> DataFrame:
    """Select the ``candidate`` with the highest total ``vote`` per sheet column, breaking ties alphabetically."""
    totals = summarize(votes, [*SHEET_COLUMN_KEY, "candidate"], total="sum(vote)")
    return summarize(
        totals,
        SHEET_COLUMN_KEY,
        **{output_column: "min(struct(total IS NULL, -total, candidate)).candidate"},
    )


@dataclass(frozen=True)
class ColumnMappingModel:
    """Matches a sheet column to a known feed column by value overlap and token similarity.

    Similarity is the Bhattacharyya coefficient of the two columns' token frequencies. The model is a table
    of those frequencies. It grows with the vocabulary, so it is joined without a broadcast hint.
    """

    profiles: DataFrame

    @classmethod
    def fit(cls, values: DataFrame) -> ColumnMappingModel:
        """Train on the ``get_distinct_column_values`` output for bound columns."""
        frequencies = _compute_token_frequencies(values, ["feed", "bound_to"])
        return cls(
            materialize(
                frequencies.selectExpr(
                    "feed", "token", "bound_to AS candidate", "share AS usual_share"
                )
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ColumnMappingModel:
        return cls(spark.read.parquet(path))

    def save(self, path: str) -> None:
        self.profiles.write.parquet(path)

    def predict(self, values: DataFrame) -> DataFrame:
        """Return a ``predicted`` feed column per sheet column from ``get_distinct_column_values``; null for unseen feeds.

        If a column has no known tokens, all candidates tie and the alphabetically first one is chosen.
        """
        frequencies = materialize(_compute_token_frequencies(values, SHEET_COLUMN_KEY))
        joined = skew_aware_lookup(
            frequencies, self.profiles, ["feed", "token"], "file_id, position", "left"
        )
        # Integer sums are order-independent, so identical columns get identical predictions.
        vote_expr = f"bigint(1e12 * (IF(is_value, share, 0) + {SIMILARITY_WEIGHT} * sqrt(share * usual_share)))"
        top_candidates = _select_top_candidate(
            joined.selectExpr(*SHEET_COLUMN_KEY, "candidate", f"{vote_expr} AS vote"),
            "elected",
        )
        with_fallback = top_candidates.join(self.lowest_names(), "feed", "left")
        return with_fallback.selectExpr(
            *SHEET_COLUMN_KEY, "coalesce(elected, lowest) AS predicted"
        )

    def lowest_names(self) -> DataFrame:
        """Return each feed's alphabetically first candidate as ``lowest``, broadcast since there is one row per feed."""
        return broadcast(summarize(self.profiles, ["feed"], lowest="min(candidate)"))


def column_mapping_model(
    spark: SparkSession,
    archive: str,
    cut_off: datetime = QUARTERLY_RUNS[0],
    output: str | None = None,
) -> DataFrame:
    """Predict a feed column for every unbound sheet column, and for all columns of files from ``cut_off`` onwards.

    The baseline predicts the training column that shares the most distinct values with the sheet column.
    """
    folder = resolve_job_folder(spark, "column-mappings", output)
    values = materialize(get_distinct_column_values(Archive(spark, archive)))
    training_filter = f"(bound_to IS NOT NULL AND modified_time < {instant(cut_off)})"
    training_df = values.where(training_filter)
    scoring_df = values.where(f"NOT {training_filter}")
    model = ColumnMappingModel.fit(training_df)
    model.save(f"{folder}/model")
    scored = materialize(
        scoring_df.select(*SHEET_COLUMN_KEY, "bound_to")
        .distinct()
        .join(model.predict(scoring_df), SHEET_COLUMN_KEY)
    )

    known_values = training_df.selectExpr(
        "feed", "value", "bound_to AS candidate", "1 AS vote"
    ).distinct()
    overlap = skew_aware_lookup(
        scoring_df.where("bound_to IS NOT NULL"),
        known_values,
        ["feed", "value"],
        "file_id, position",
    )
    baseline_predictions = _select_top_candidate(overlap, "overlapping")
    held_out = scored.where("bound_to IS NOT NULL").join(
        baseline_predictions, SHEET_COLUMN_KEY, "left"
    )
    report_scores(
        held_out.join(model.lowest_names(), "feed", "left"),
        folder,
        "accuracy",
        model="int(predicted <=> bound_to)",
        baseline="int(coalesce(overlapping, lowest) <=> bound_to)",
    )
    return scored

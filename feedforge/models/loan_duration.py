"""Predict the duration, in days, of a replacement vehicle loan."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedforge.feeds import REPLACEMENTS
from feedforge.functions import label_key, literal
from feedforge.models.scoring import TRAINING_CUT_OFF, report_scores
from feedforge.operators.conform import compute_once
from feedforge.operators.quantiles import compute_exact_medians
from feedforge.operators.skew import skew_aware_lookup
from feedforge.session import resolve_job_folder, materialize, materialize_and_measure
from feedforge.sources.archive import Archive
from feedforge.sources.filesystem import Folder

# Minimum sample size for a loan reason's own median to be considered reliable.
MIN_LOANS = 8
# Minimum share of all loans for a reason to count as standard. This caps the standard reasons at 100.
MIN_STANDARD_REASON_SHARE = 0.01
MAX_EDIT_DISTANCE = 2

# Sentinel key for the aggregate over all reasons. Label keys never contain an asterisk.
_GLOBAL_KEY = "*"


def with_loan_reason(loans: DataFrame) -> DataFrame:
    """Add the ``motive`` feature (the normalised loan reason) to loans with a cleaned ``motif_rl``."""
    return compute_once(loans, motive=label_key("motif_rl"))


@dataclass(frozen=True)
class LoanDurationModel:
    """Predicts the median duration for each loan reason, which minimises the absolute error.

    A rare reason is usually a standard reason with a typo or a trailing remark, in which case the
    standard reason's median is used. Expects the output of ``with_loan_reason``.

    Attributes:
        medians: ``motive``, ``median`` and ``n_values`` for every reason in the training data.
        standard: The median of each standard reason, in descending order of frequency.
        overall: The global median, or None if the training data was empty.
    """

    medians: DataFrame
    standard: Mapping[str, float]
    overall: float | None

    @classmethod
    def fit(cls, loans: DataFrame) -> LoanDurationModel:
        """Fit the model on loans with positive ``actual_days``."""
        exploded = loans.selectExpr(
            f"explode(array(motive, '{_GLOBAL_KEY}')) AS motive", "actual_days"
        )
        medians, metrics = materialize_and_measure(
            compute_exact_medians(exploded, ["motive"], "actual_days"),
            n_loans="coalesce(max(n_values), 0)",
        )
        frequent = medians.where(
            f"motive <> '' AND n_values >= {MIN_STANDARD_REASON_SHARE * metrics['n_loans']}"
        ).collect()
        standard = {
            row.motive: row.median
            for row in sorted(frequent, key=lambda row: (-row.n_values, row.motive))
        }
        return cls(medians, standard, standard.pop(_GLOBAL_KEY, None))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LoanDurationModel:
        return cls(
            spark.read.parquet(f"{path}/medians"),
            **Folder(spark, path).read_json("fallbacks.json"),
        )

    def save(self, path: str) -> None:
        self.medians.write.parquet(f"{path}/medians")
        fallbacks = {"standard": self.standard, "overall": self.overall}
        Folder(self.medians.sparkSession, path).publish_json(
            "fallbacks.json", fallbacks
        )

    def predict(self, loans: DataFrame) -> DataFrame:
        """Add ``predicted_days`` and the ``plain_median`` baseline, which uses no fuzzy matching."""
        overall_expr = f"double({self.overall or 'NULL'})"
        fuzzy_match_exprs = [
            f"IF(startswith(motive, {literal(reason + ' ')}) "
            f"OR levenshtein(motive, {literal(reason)}, {MAX_EDIT_DISTANCE}) >= 0, double({median}), NULL)"
            for reason, median in self.standard.items()
        ]
        candidates = ", ".join(
            [
                f"IF(n_values >= {MIN_LOANS}, median, NULL)",
                *fuzzy_match_exprs,
                "median",
                overall_expr,
            ]
        )
        return skew_aware_lookup(
            loans, self.medians, ["motive"], ", ".join(loans.columns), "left"
        ).selectExpr(
            *loans.columns,
            f"coalesce({candidates}) AS predicted_days",
            f"coalesce(median, {overall_expr}) AS plain_median",
        )


def replacement_duration_model(
    spark: SparkSession,
    archive: str,
    cut_off: date = TRAINING_CUT_OFF,
    output: str | None = None,
) -> DataFrame:
    """Predict the duration of new and open loans for replacement fleet planning."""
    output_dir = resolve_job_folder(spark, "loan-durations", output)
    current_loans = Archive(spark, archive).current_rows(
        REPLACEMENTS, "motif_rl", "date_debut_rl", "nbr_jours_rl"
    )
    loans = materialize(
        with_loan_reason(current_loans).selectExpr(
            "reference_rl",
            "motive",
            "IF(nbr_jours_rl > 0, nbr_jours_rl, NULL) AS actual_days",
            f"(nbr_jours_rl > 0 AND date_debut_rl < DATE'{cut_off}') IS TRUE AS trains",
        )
    )
    model = LoanDurationModel.fit(loans.where("trains"))
    model.save(f"{output_dir}/model")
    predictions = model.predict(loans.where("NOT trains"))
    report_scores(
        predictions.where("actual_days IS NOT NULL"),
        output_dir,
        "mean absolute error",
        model="abs(predicted_days - actual_days)",
        baseline="abs(plain_median - actual_days)",
    )
    return predictions.select("reference_rl", "actual_days", "predicted_days")

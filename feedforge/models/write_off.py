"""Predict the probability that an accident results in a vehicle write-off."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from feedforge.feeds import CLAIMS
from feedforge.functions import ascii_lower, label_key, text_array
from feedforge.models.scoring import TRAINING_CUT_OFF, report_scores
from feedforge.operators.conform import compute_once
from feedforge.operators.grouping import summarize
from feedforge.operators.skew import skew_aware_lookup
from feedforge.session import resolve_job_folder, materialize, materialize_and_measure
from feedforge.sources.archive import Archive

N_FEATURES = 1 << 16
# Features are not standardised, so that rare tokens are regularised more strongly than common ones.
L2_REG_PARAM = 0.002
LATE_DECLARATION_DAYS = 5

INPUT_COLUMNS = ("lieu_accident", "documents_de_bases", "date_sin", "date_declaration")

# Tokens: the full `papers` value, its prefix and suffix (robust to typos), the late flag,
# and each word of `papers` and `place`.
_TOKENS_EXPR = (
    "array_compact(concat(array(concat('papers ', papers), concat('opens ', left(papers, 4)), "
    "concat('ends ', right(papers, 4)), IF(is_late, 'late', NULL)), "
    "transform(split(papers, ' '), _word -> concat('paper ', _word)), "
    "transform(split(place, ' '), _word -> concat('place ', _word))))"
)


def with_claim_features(claims: DataFrame) -> DataFrame:
    """Add features derived from ``INPUT_COLUMNS``: documents filed, accident location and a late declaration flag."""
    return compute_once(
        claims,
        papers=label_key("documents_de_bases"),
        place=label_key("lieu_accident"),
        is_late=f"datediff(date_declaration, date_sin) > {LATE_DECLARATION_DAYS}",
    )


@dataclass(frozen=True)
class WriteOffModel:
    """Logistic regression classifier for write-offs. Expects the output of ``with_claim_features``."""

    pipeline: PipelineModel

    @classmethod
    def fit(cls, claims: DataFrame, path: str | None = None) -> WriteOffModel:
        """Fit on claims with a ``label`` of 0 or 1, and save the model to ``path`` or the shared folder.

        Identical examples are aggregated into weighted rows, so the solver iterates over a small table. A
        pseudo-count of 0.5 per class acts as a prior, keeping the fit defined on single-class or empty input.
        """
        weighted = summarize(
            claims.selectExpr(f"{_TOKENS_EXPR} AS tokens", "label"),
            ["tokens", "label"],
            weight="count(*)",
        )
        prior = claims.sparkSession.range(2, numPartitions=1).selectExpr(
            text_array([]), "id", "0.5D"
        )
        hashing_tf = HashingTF(
            inputCol="tokens", outputCol="features", numFeatures=N_FEATURES, binary=True
        )
        train_df = materialize(hashing_tf.transform(weighted.union(prior)))
        classifier = LogisticRegression(
            weightCol="weight",
            regParam=L2_REG_PARAM,
            standardization=False,
            maxIter=25,
            tol=1e-4,
        )
        # Save and reload: a newly fitted model references the session through its training summary,
        # so it cannot be serialised to tasks.
        path = resolve_job_folder(claims.sparkSession, "write-off-model", path)
        PipelineModel([hashing_tf, classifier.fit(train_df)]).save(path)
        return cls.load(path)

    @classmethod
    def load(cls, path: str) -> WriteOffModel:
        return cls(PipelineModel.load(path))

    def predict(self, claims: DataFrame) -> DataFrame:
        """Add the predicted write-off ``probability``."""
        predictions = self.pipeline.transform(
            claims.selectExpr("*", f"{_TOKENS_EXPR} AS tokens")
        )
        return predictions.select(
            *claims.columns, vector_to_array("probability")[1].alias("probability")
        )


def write_off_model(
    spark: SparkSession,
    archive: str,
    cut_off: date = TRAINING_CUT_OFF,
    output: str | None = None,
) -> DataFrame:
    """Predict the write-off probability of new and undecided claims.

    The baseline is the write-off rate among training claims with the same documents filed.
    """
    output_dir = resolve_job_folder(spark, "write-offs", output)
    features = with_claim_features(
        Archive(spark, archive).current_rows(CLAIMS, *INPUT_COLUMNS, "epave")
    )
    labelled = features.selectExpr(
        "*",
        f"CASE {ascii_lower('epave')} WHEN 'oui' THEN 1 WHEN 'non' THEN 0 END AS label",
    )
    claims, metrics = materialize_and_measure(
        labelled.selectExpr(
            "*", f"(label IS NOT NULL AND date_sin < DATE'{cut_off}') IS TRUE AS trains"
        ),
        share="coalesce(avg(IF(trains, label, NULL)), 0.5D)",
    )
    train_df = claims.where("trains")
    model = WriteOffModel.fit(train_df, f"{output_dir}/model")
    predictions = model.predict(claims.where("NOT trains"))

    baseline_rates = summarize(train_df, ["papers"], share="avg(label)")
    report_scores(
        skew_aware_lookup(
            predictions.where("label IS NOT NULL"),
            baseline_rates,
            ["papers"],
            "ref_sin",
            "left",
        ),
        output_dir,
        "mean squared error",
        model="pow(probability - label, 2)",
        baseline=f"pow(coalesce(share, {metrics['share']}) - label, 2)",
    )
    return predictions.select("ref_sin", "label", "probability")

"""Predict an article's category from its description."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession

from feedforge.feeds import PURCHASES
from feedforge.functions import label_key, literal
from feedforge.models.scoring import TRAINING_CUT_OFF, first_word, report_scores
from feedforge.operators.conform import compute_once
from feedforge.operators.grouping import summarize
from feedforge.operators.skew import skew_aware_lookup
from feedforge.session import resolve_job_folder, materialize_and_measure
from feedforge.sources.archive import Archive

N_FEATURES = 1 << 16

# Descriptions give the article before the brand, and are often abbreviated or mistyped. The features
# are therefore description prefixes of several lengths, plus each word and its four-character prefix.
_TOKENS_EXPR = (
    "concat(transform(array(2, 3, 4, 6, 8, 10, 12, 14, 17), _n -> concat('^', left(description_key, _n))), "
    "flatten(transform(split(description_key, ' '), _word -> array(left(_word, 4), concat(_word, '$')))))"
)


def with_description_key(df: DataFrame) -> DataFrame:
    """Add the model's input to rows with a cleaned ``description_article_cb``."""
    return compute_once(df, description_key=label_key("description_article_cb"))


@dataclass(frozen=True)
class ArticleCategoryModel:
    """Multinomial naive Bayes on hashed words and prefixes. Expects the output of ``with_description_key``."""

    pipeline: PipelineModel

    @classmethod
    def fit(cls, df: DataFrame) -> ArticleCategoryModel:
        """Train on rows labelled with ``cat_article_cb``. Requires at least one row."""
        indexer = StringIndexer(inputCol="cat_article_cb", outputCol="label").fit(df)
        examples = summarize(
            df, ["description_key", "cat_article_cb"], weight="double(count(*))"
        )
        hashing_tf = HashingTF(
            inputCol="tokens", outputCol="features", numFeatures=N_FEATURES, binary=True
        )
        features = hashing_tf.transform(
            indexer.transform(examples.selectExpr("*", f"{_TOKENS_EXPR} AS tokens"))
        )
        classifier = NaiveBayes(weightCol="weight", smoothing=0.01).fit(features)
        label_converter = IndexToString(
            inputCol="prediction", outputCol="predicted", labels=indexer.labels
        )
        return cls(PipelineModel([hashing_tf, classifier, label_converter]))

    @classmethod
    def load(cls, path: str) -> ArticleCategoryModel:
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        self.pipeline.save(path)

    @property
    def commonest(self) -> str:
        """The most frequent category in the training data."""
        return self.pipeline.stages[-1].getLabels()[0]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the predicted category as the ``predicted`` column."""
        scored = self.pipeline.transform(
            df.selectExpr("*", f"{_TOKENS_EXPR} AS tokens")
        )
        return scored.selectExpr(*df.columns, "predicted")


def article_category_model(
    spark: SparkSession,
    archive: str,
    cut_off: date = TRAINING_CUT_OFF,
    output: str | None = None,
) -> DataFrame:
    """Return the predicted and actual categories of new and uncategorised purchase lines.

    The baseline predicts the most frequent category among descriptions with the same first word.
    """
    folder = resolve_job_folder(spark, "article-categories", output)
    lines = Archive(spark, archive).current_rows(
        PURCHASES, "description_article_cb", "cat_article_cb", "date_cb"
    )
    lines, metrics = materialize_and_measure(
        with_description_key(
            lines.where("description_article_cb IS NOT NULL")
        ).selectExpr(
            "file_id",
            "row_no",
            "cat_article_cb",
            "description_key",
            f"(cat_article_cb IS NOT NULL AND date_cb < DATE'{cut_off}') IS TRUE AS trains",
        ),
        n_training="count_if(trains)",
    )
    training_df = lines.where("trains")
    scoring_df = lines.where("NOT trains")
    if not metrics["n_training"]:
        return scoring_df.selectExpr(
            "file_id", "row_no", "cat_article_cb", "CAST(NULL AS STRING) AS predicted"
        )

    model = ArticleCategoryModel.fit(training_df)
    model.save(f"{folder}/model")
    scored = model.predict(scoring_df)

    first_word_expr = f"{first_word('description_key')} AS word"
    counts = summarize(
        training_df.selectExpr("*", first_word_expr),
        ["word", "cat_article_cb"],
        n="count(*)",
    )
    baseline_predictions = summarize(
        counts, ["word"], usual="min(struct(-n, cat_article_cb)).cat_article_cb"
    )
    held_out = scored.where("cat_article_cb IS NOT NULL").selectExpr(
        "*", first_word_expr
    )
    report_scores(
        skew_aware_lookup(
            held_out, baseline_predictions, ["word"], "file_id, row_no", "left"
        ),
        folder,
        "accuracy",
        model="int(predicted = cat_article_cb)",
        baseline=f"int(coalesce(usual, {literal(model.commonest)}) = cat_article_cb)",
    )
    return scored.select("file_id", "row_no", "cat_article_cb", "predicted")

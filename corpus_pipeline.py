"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the corpus directory containing the
labels and benchmark data. All stages except the last preserve the input columns. Text is never
truncated, other columns pass through regardless of name or value, and empty input yields empty output.
See each stage's underlying operator for tie-breaking and the handling of null and duplicate ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, struct

from feedforge.llm.decontamination import remove_contamination
from feedforge.llm.frames import temp_column_name
from feedforge.llm.jaccard_join import drop_near_duplicates
from feedforge.llm.line_dedup import drop_repeated_lines
from feedforge.llm.packing import pack_documents
from feedforge.llm.queries import read_table, train_toxicity_model
from feedforge.llm.toxicity import drop_toxic
from feedforge.session import resolve_job_folder, write_table

# Drop documents that lose more than this fraction of their characters to line deduplication; only fragments remain.
MAX_REPEATED_SHARE = 0.8


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the updated text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars",
        coalesce(length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with a predicted toxicity probability above 0.5.

    Rows are scored on text alone, so duplicates get the same result. Rows with null or empty text are kept.
    """
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long lines shared by five or more documents, and drop documents that lose too much text.

    The dropped documents are near-duplicates in groups of five or more, which the next stage could no longer detect.
    Rows with the same id count as one document. Rows with null or empty text are kept.
    """
    original_row_col = temp_column_name()
    deduped_df = drop_repeated_lines(
        docs.select("doc_id", "text", struct("*").alias(original_row_col))
    )
    is_mostly_removed = rf"text NOT RLIKE r'\S' OR length(text) < (1 - {MAX_REPEATED_SHARE}) * length({original_row_col}.text)"
    filtered_df = deduped_df.where(f"n_dropped = 0 OR NOT ({is_mostly_removed})")
    return _refresh_char_counts(
        filtered_df.select(
            col(original_row_col).withField("text", col("text")).alias(original_row_col)
        ).select(f"{original_row_col}.*")
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates.

    Duplicate rows are reduced to one. Rows with null or empty text never count as duplicates and are all kept.
    """
    return drop_near_duplicates(docs)


def without_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages and drop documents that consist mostly of them.

    Rows are checked on text alone, so duplicates get the same result. Rows with null or empty text are kept.
    """
    return _refresh_char_counts(
        remove_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences, returning each chunk's token ids, checksum and position.

    All rows are packed, including duplicates. Null or empty text yields only the end-of-document token.
    """
    return pack_documents(docs).selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_repeated_lines),
    ("jaccard_join", without_near_duplicates),
    ("decontamination", without_test_items),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the corpus. Each stage's result is written under ``output`` and read back."""
    output_dir = resolve_job_folder(spark, "corpus-pipeline", output)
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        docs = write_table(stage_fn(spark, docs, sf_dir), f"{output_dir}/{stage_name}")
    return docs

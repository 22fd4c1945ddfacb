"""Export documents as JSON Lines for loading into a document database."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedforge.functions import (
    canonical_json,
    literal,
    multiset_fingerprint,
    record,
    row_hashes,
)
from feedforge.operators.conform import canonical_text_exprs, compute_once
from feedforge.operators.grouping import summarize
from feedforge.session import observe_metrics

_VALIDATION_AGGREGATES = {
    "n_documents": "count(*)",
    "content": f"to_json({multiset_fingerprint('_hashes')})",
}


def export_documents(
    documents: DataFrame, path: str, keep_nulls: bool = True
) -> DataFrame:
    """Write one JSON object per row to a new folder, renaming ``doc_id`` to ``_id``, and validate the output.

    Returns:
        The export as read back, with each raw line in ``doc_json`` alongside its parsed fields.

    Raises:
        RuntimeError: If the row count or content fingerprint read back differs from the input's.
    """
    df = documents.withColumnRenamed("doc_id", "_id")
    columns = df.columns
    double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
    struct_expr = record(
        {**{name: name for name in columns}, **canonical_text_exprs(df, double_columns)}
    )
    hashed_df, expected = observe_metrics(
        compute_once(df, _hashes=row_hashes(columns)), **_VALIDATION_AGGREGATES
    )
    hashed_df.selectExpr(
        canonical_json(struct_expr, keep_nulls=keep_nulls, unquoted=double_columns)
    ).write.text(path)

    parse_expr = f"from_json(value, {literal(df.schema.simpleString())})"
    parsed_df = compute_once(
        df.sparkSession.read.text(path, lineSep="\n"), document=parse_expr
    )
    exported_df = parsed_df.selectExpr("value AS doc_json", "document.*")
    actual = (
        summarize(
            compute_once(exported_df, _hashes=row_hashes(columns)),
            [],
            **_VALIDATION_AGGREGATES,
        )
        .first()
        .asDict()
    )
    if actual != expected.get:
        raise RuntimeError(
            f"the export in {path} reads back as {actual}, not {expected.get}"
        )
    return exported_df

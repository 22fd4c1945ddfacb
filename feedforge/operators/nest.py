"""Nest lines under their document in a canonical order and compute their content signature.

Every document produces one header row and one numbered row per line. Only the execution strategy
depends on size: a small document's lines are sorted and hashed as an array, while a large document's are
numbered across the cluster and hashed incrementally, so that no task holds them all in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import groupby, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from feedforge.functions import canonical_json, content_signature, record
from feedforge.operators.conform import canonical_text_exprs, with_columns
from feedforge.operators.grouping import summarize
from feedforge.operators.sequences import ordered_scan, running_sum
from feedforge.operators.skew import skew_aware_lookup
from feedforge.session import (
    resolve_job_folder,
    materialize,
    register_modules_by_value,
    write_table,
)

register_modules_by_value(__name__)

# Maximum size of the text sorted and hashed as a single array. Does not affect results.
MAX_ARRAY_BYTES = 8 * 1024 * 1024


@dataclass(frozen=True)
class LineLayout:
    """The schema and sort order of a document's lines.

    Attributes:
        fields: The fields of a line, all stored as strings; fields missing from the input are null.
        sort_fields: Sorted lexicographically, with null as the empty string, so "10" comes before "2".
            Ties keep their order in the sheet.
        signature: Name of the output column for the signature of the sorted lines.
    """

    fields: tuple[str, ...]
    sort_fields: tuple[str, ...]
    signature: str

    def sort_terms(
        self, line_col: str = "line", row_no_col: str = "row_no"
    ) -> list[str]:
        return [
            *(f"coalesce({line_col}.{name}, '')" for name in self.sort_fields),
            row_no_col,
        ]


@dataclass(frozen=True)
class NestedDocuments:
    """Documents and their lines, if any.

    Attributes:
        carriers: The document rows, with the lines of small documents nested in a ``lines`` array.
            The ``lines`` property reflects any filtering or extension of these rows.
        streamed: ``file_id``, ``doc_id``, ``line_no`` and ``line`` for large documents, if any.
        is_staged: Whether ``carriers`` is already materialized in the shared folder, and so is cheap to reread.
    """

    carriers: DataFrame
    streamed: DataFrame | None = None
    is_staged: bool = False

    @property
    def has_lines(self) -> bool:
        return "lines" in self.carriers.columns

    def staged(self) -> NestedDocuments:
        """Materialize the documents in the shared folder, unless they are already staged or have no lines."""
        if self.is_staged or not self.has_lines:
            return self
        return replace(self, carriers=materialize(self.carriers), is_staged=True)

    @property
    def documents(self) -> DataFrame:
        """One row per document."""
        return self.carriers.drop("lines")

    @property
    def lines(self) -> DataFrame:
        """One row per line: ``file_id``, ``doc_id``, ``line_no`` (zero-based, in canonical order) and the ``line`` struct."""
        keys = ["file_id", "doc_id"]
        lines = self.carriers.selectExpr(*keys, "posexplode(lines) AS (line_no, line)")
        if self.streamed is None:
            return lines
        large_document_keys = self.carriers.where("lines IS NULL").select(*keys)
        return lines.unionByName(
            skew_aware_lookup(
                self.streamed, large_document_keys, keys, "line_no", "left_semi"
            )
        )


def conform_lines(rows: DataFrame, layout: LineLayout) -> DataFrame:
    """Add a ``line`` struct containing the layout's fields as strings."""
    return rows.selectExpr(
        "*", f"{record(canonical_text_exprs(rows, layout.fields))} AS line"
    )


def estimate_line_bytes(columns: Iterable[str]) -> str:
    """Build an expression that estimates a row's JSON size in bytes without parsing its raw cells."""
    columns = list(columns)
    return f"octet_length(concat_ws('', {', '.join(columns)})) + {sum(len(name) + 6 for name in columns)}"


def nest_lines(
    rows: DataFrame,
    keys: Sequence[str],
    layout: LineLayout,
    header_aggregates: Mapping[str, str],
) -> DataFrame:
    """Group rows into one document per ``keys``, with ``header_aggregates``, ``n_lines``, ``lines`` and a signature.

    ``rows`` must be typed and include ``row_no``; duplicate lines are kept. Every document must
    fit in a single row. Use ``stream_lines`` for documents that may not.
    """
    collect_expr = "collect_list(struct(row_no, line))"
    grouped = summarize(
        conform_lines(rows, layout),
        keys,
        **header_aggregates,
        n_lines="count(*)",
        lines=collect_expr,
    )
    sort_struct = f"struct({', '.join(layout.sort_terms('_entry.line', '_entry.row_no'))}, _entry.line AS line)"
    ordered = with_columns(
        grouped, lines=f"sort_array(transform(lines, _entry -> {sort_struct})).line"
    )
    return ordered.selectExpr(
        "*", f"{content_signature('lines')} AS {layout.signature}"
    )


def stream_lines(
    rows: DataFrame,
    keys: Sequence[str],
    layout: LineLayout,
    header_aggregates: Mapping[str, str],
) -> tuple[DataFrame, DataFrame]:
    """Return the documents without ``lines``, and each ``line`` with its ``line_no``: ``nest_lines`` with no size limit."""
    one_based_lines = ordered_scan(
        conform_lines(rows, layout), keys, layout.sort_terms(), line_no=running_sum("1")
    )
    zero_based_lines = with_columns(one_based_lines, line_no="int(line_no - 1)")
    numbered_lines = write_table(
        zero_based_lines, resolve_job_folder(rows.sparkSession, "numbered-lines")
    )
    keyed_lines = numbered_lines.selectExpr(
        "*", f"to_json(struct({', '.join(keys)})) AS document"
    )
    json_fragments = keyed_lines.selectExpr(
        "document",
        "line_no",
        f"concat(IF(line_no = 0, '[', ','), {canonical_json('line')}) AS text",
    )
    sorted_fragments = json_fragments.repartition("document").sortWithinPartitions(
        "document", "line_no"
    )
    signatures = materialize(
        sorted_fragments.mapInArrow(
            _compute_signatures, "document string, signature string"
        )
    )
    headers = summarize(
        keyed_lines, ["document", *keys], **header_aggregates, n_lines="count(*)"
    )
    documents = headers.join(
        signatures.withColumnRenamed("signature", layout.signature), "document"
    ).drop("document")
    return documents, numbered_lines.select(*keys, "line_no", "line")


def _compute_signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each document's JSON incrementally, one batch at a time, since SHA-256 is inherently sequential."""

    def iter_chunks() -> Iterator[tuple[str, pa.Buffer]]:
        for batch in batches:
            runs = pc.run_end_encode(batch["document"])
            for document_key, (start, stop) in zip(
                runs.values.to_pylist(), pairwise([0, *runs.run_ends.to_pylist()])
            ):
                fragments = pa.ListArray.from_arrays([start, stop], batch["text"])
                yield document_key, pc.binary_join(fragments, "")[0].as_buffer()

    for document_key, chunks in groupby(iter_chunks(), key=lambda chunk: chunk[0]):
        digest = hashlib.sha256()
        for _, buffer in chunks:
            digest.update(buffer)
        digest.update(b"]")
        yield pa.record_batch(
            {"document": [document_key], "signature": [digest.hexdigest()]}
        )

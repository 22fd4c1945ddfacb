"""Write and read orders as JSON Lines, one object per order, without holding an entire order in memory.

Both directions stream one line item at a time. Spark's text source appends a separator to each record on
write and splits on it on read. The separator need not be a newline, so one text line can span many records.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, count, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from feedforge.functions import canonical_json, instant_text, record
from feedforge.operators.conform import canonical_text_exprs, compute_once
from feedforge.session import (
    resolve_job_folder,
    materialize,
    register_modules_by_value,
    write_table,
)

register_modules_by_value(__name__)

_DIGEST_SCHEMA = pa.schema(
    {
        "doc_id": pa.string(),
        "n_lines": pa.int32(),
        "n_bytes": pa.int64(),
        "document_hash": pa.string(),
        "lines_hash": pa.string(),
    }
)
_FRAGMENT_FIELDS = {
    "file": pa.string(),
    "block": pa.int64(),
    "n": pa.int64(),
    "opens": pa.bool_(),
    "text": pa.binary(),
}
_DIGEST_OR_FRAGMENT_SCHEMA = pa.unify_schemas(
    [_DIGEST_SCHEMA, pa.schema(_FRAGMENT_FIELDS)]
)
# The lower 33 bits of this ID are the row index within the partition.
_IS_FIRST_ROW_EXPR = "monotonically_increasing_id() % shiftleft(1L, 33) = 0"


def build_order_envelopes(orders: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with the JSON text before (``head``) and after (``tail``) its line items.

    Fields follow column order and include nulls, with ``doc_id`` renamed to ``_id`` and ``lines`` in place
    of ``n_lines``. Doubles are serialized as numbers and everything else as strings, with timestamps in UTC.
    """
    df = orders.withColumnRenamed("doc_id", "_id")
    timestamp_exprs = {
        name: instant_text(name) for name, dtype in df.dtypes if dtype == "timestamp"
    }
    text_exprs = canonical_text_exprs(df, df.columns) | timestamp_exprs
    double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
    lines_idx = df.columns.index("n_lines")

    def to_json(names: Sequence[str]) -> str:
        return canonical_json(
            record({name: text_exprs[name] for name in names}), unquoted=double_columns
        )

    json_df = compute_once(
        df,
        _before=to_json(df.columns[:lines_idx]),
        _after=to_json(df.columns[lines_idx + 1 :]),
    )
    return json_df.selectExpr(
        "_id AS doc_id",
        """concat(left(_before, length(_before) - 1), ',"lines":[') AS head""",
        "concat('],', substring(_after, 2)) AS tail",
    )


def write_orders(lines: DataFrame, fields: Sequence[str], path: str) -> None:
    """Write orders to a new folder, each as a single text line within one file.

    Args:
        lines: Line items with ``doc_id``, ``line_no`` and ``fields``, plus their order's ``n_lines``,
            ``head`` and ``tail``.
        fields: The string fields of a line item, in output order.
        path: The output folder. Files are written without a trailing newline.
    """
    envelope_exprs = (
        "IF(line_no = 0, head, ',') AS head",
        "IF(line_no = n_lines - 1, tail, '') AS tail",
    )
    framed_df = lines.selectExpr("doc_id", "line_no", *fields, *envelope_exprs)
    # Spark skips this shuffle if the input is already partitioned by doc_id. The JSON is built after the shuffle.
    sorted_df = framed_df.repartition("doc_id").sortWithinPartitions(
        "doc_id", "line_no"
    )
    line_json_expr = canonical_json(f"struct({', '.join(fields)})")
    # Every record ends with one closing brace. Strip it, since the writer adds it back as the separator.
    text_df = sorted_df.selectExpr("*", f"{_IS_FIRST_ROW_EXPR} AS opens").selectExpr(
        rf"rtrim('}}', concat(IF(line_no = 0 AND NOT opens, '\n', ''), head, {line_json_expr}, tail))"
    )
    text_df.write.option("maxRecordsPerFile", 0).text(path, lineSep="}")


def _compute_digest(chunks: Iterable[bytes], delimiter: bytes) -> dict[str, str | int]:
    """Incrementally compute one order's digest. Chunks must be split only at the start of a line item."""
    chunks = iter(chunks)
    head, separator, rest = next(chunks).partition(delimiter)
    doc_hash = hashlib.sha256(head)
    lines_hash = hashlib.sha256(b"[")
    n_lines = 0
    n_bytes = len(head)
    for chunk, next_chunk in pairwise(chain([separator + rest], chunks, [None])):
        doc_hash.update(chunk)
        n_lines = n_lines + chunk.count(delimiter)
        n_bytes = n_bytes + len(chunk)
        if next_chunk is None:
            suffix = chunk[(start := chunk.rindex(delimiter)) :].decode()
            chunk = (
                chunk[:start]
                + suffix[: json.JSONDecoder().raw_decode(suffix)[1] + len("]")].encode()
            )
        lines_hash.update(chunk)
    values = (
        json.loads(head + b"]}")["_id"],
        n_lines,
        n_bytes,
        doc_hash.hexdigest(),
        lines_hash.hexdigest(),
    )
    return dict(zip(_DIGEST_SCHEMA.names, values))


def _join_batches_by_split(
    batches: Iterable[pa.RecordBatch], delimiter: bytes
) -> Iterator[tuple[tuple[str, int], bytes]]:
    """Concatenate each batch's records by input split, yielding ``((file, split offset), chunk)`` pairs."""
    for batch in batches:
        run_ends = {
            end
            for name in ("file", "block")
            for end in pc.run_end_encode(batch[name]).run_ends.to_pylist()
        }
        for start, stop in pairwise([0, *sorted(run_ends)]):
            records = pa.ListArray.from_arrays(
                [start, stop], batch["value"].cast(pa.binary())
            )
            split = batch["file"][start].as_py(), batch["block"][start].as_py()
            yield split, delimiter + pc.binary_join(records, delimiter)[0].as_py()


def _digest_split(
    file: str, block: int, chunks: Iterable[bytes], delimiter: bytes
) -> Iterator[list[dict]]:
    """For each chunk, yield digests of its complete orders and fragments of the orders at its boundaries."""
    counter = count()

    def to_fragments(chunk: bytes, starts_order: bool) -> Iterator[dict]:
        head, *lines = chunk.split(delimiter)
        for i, fragment in enumerate(
            filter(None, [head, *(delimiter + line for line in lines)])
        ):
            yield {
                "file": file,
                "block": block,
                "n": next(counter),
                "opens": starts_order and i == 0,
                "text": fragment,
            }

    for i, chunk in enumerate(chunks):
        starts_file = block == i == 0
        first, *orders = (
            chunk.removeprefix(delimiter) if starts_file else chunk
        ).split(b"\n")
        last = orders.pop() if orders else b""
        yield [
            *to_fragments(first, starts_file),
            *(_compute_digest([order], delimiter) for order in orders),
            *to_fragments(last, True),
        ]


def digest_orders(spark: SparkSession, path: str, fields: Sequence[str]) -> DataFrame:
    """Compute a digest per order from the output of ``write_orders``, splitting it at the start of each line item.

    Orders are hashed by the task that reads them. Only those at a batch boundary are shuffled.

    Returns:
        One row per order with ``doc_id``, ``n_lines``, ``n_bytes``, and the SHA-256 of the full JSON object
        (``document_hash``) and of its ``lines`` array (``lines_hash``).
    """
    # Quotes inside values are escaped, so this sequence only occurs at the start of a line item.
    delimiter = f'{{"{fields[0]}":'.encode()

    def digest_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split, group in groupby(
            _join_batches_by_split(batches, delimiter), key=itemgetter(0)
        ):
            for rows in _digest_split(*split, map(itemgetter(1), group), delimiter):
                yield pa.RecordBatch.from_pylist(rows, _DIGEST_OR_FRAGMENT_SCHEMA)

    def assign_order_index(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, bytes]]:
        n_orders = 0
        for batch in batches:
            for starts_order, fragment in zip(
                batch["opens"].to_pylist(), batch["text"].to_pylist()
            ):
                n_orders += starts_order
                yield n_orders, fragment

    def digest_fragments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(assign_order_index(batches), key=itemgetter(0)):
            yield pa.RecordBatch.from_pylist(
                [_compute_digest(map(itemgetter(1), group), delimiter)], _DIGEST_SCHEMA
            )

    split_exprs = ("_metadata.file_path AS file", "_metadata.file_block_start AS block")
    records = spark.read.text(path, lineSep=delimiter.decode()).selectExpr(
        *split_exprs, "value"
    )
    scanned_df = records.mapInArrow(
        digest_batches, from_arrow_schema(_DIGEST_OR_FRAGMENT_SCHEMA)
    )
    scan_results = write_table(scanned_df, resolve_job_folder(spark, "order-digests"))
    fragments = (
        scan_results.where("text IS NOT NULL")
        .repartition("file")
        .sortWithinPartitions("file", "block", "n")
    )
    boundary_digests = fragments.select("opens", "text").mapInArrow(
        digest_fragments, from_arrow_schema(_DIGEST_SCHEMA)
    )
    return (
        scan_results.where("text IS NULL")
        .select(*_DIGEST_SCHEMA.names)
        .unionByName(materialize(boundary_digests))
    )

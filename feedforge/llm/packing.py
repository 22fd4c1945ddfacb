"""Packs tokenized documents into fixed-length training sequences, using local search to minimize their number.

A full-length piece is already a sequence. Shorter pieces are hash-partitioned into groups of bounded
size, which are bin-packed in parallel. Underfull sequences are rehashed into new groups and repacked
until the sequence count stops falling. Packing only uses lengths; the token ids are joined back at the end.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from feedforge.llm.arrays import (
    lengths_to_bounds,
    row_indices,
    pack,
    positions_in_row,
    split_batches,
)
from feedforge.llm.bins import best_fit_decreasing, improve_packing
from feedforge.llm.frames import hash_join, stage, sanitize_text
from feedforge.llm.tokenizing import TEXT_SLICE_BYTES, broadcast_encoder
from feedforge.operators.grouping import summarize, union_all
from feedforge.session import register_modules_by_value

register_modules_by_value(__name__)

_PLACEMENT_SCHEMA = (
    "piece_id BIGINT, length BIGINT, sequence_id BIGINT, offset BIGINT, fill BIGINT"
)


def split_documents(
    docs: DataFrame, capacity: int, tokenizer: str | None, end_id: int
) -> DataFrame:
    """Tokenize each document and split it into pieces of ``capacity`` tokens. The first piece may be shorter."""
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer, end_id)

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = get_encoder()
        for batch in split_batches(batches, "text", TEXT_SLICE_BYTES):
            ids, bounds = encode(batch["text"])
            n_pieces = -(-np.diff(bounds) // capacity)
            doc_idx = row_indices(lengths_to_bounds(n_pieces))
            piece_idx = positions_in_row(lengths_to_bounds(n_pieces))
            splits = np.append(
                0, bounds[doc_idx + 1] - (n_pieces[doc_idx] - 1 - piece_idx) * capacity
            )
            spans = {
                "piece": piece_idx.astype(np.int32),
                "start": splits[:-1] - bounds[doc_idx],
                "length": np.diff(splits),
            }
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    **spans,
                    "ids": pack(ids, splits),
                }
            )

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", f"{sanitize_text()} AS text")
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY",
    )


def _pack_groups(pieces: DataFrame, group_expr: str, capacity: int) -> DataFrame:
    """Bin-pack each group, starting from any existing assignment. A sequence's id is the id of its first piece."""

    def pack_group(table: pa.Table) -> pa.Table:
        table = table.sort_by("piece_id")
        sizes = table["length"].to_pylist()
        if "sequence_id" in table.column_names:
            items_by_sequence = defaultdict(list)
            for item, sequence_id in enumerate(table["sequence_id"].to_pylist()):
                items_by_sequence[sequence_id].append(item)
            bins = list(items_by_sequence.values())
        else:
            bins = best_fit_decreasing(sizes, capacity)
        bins = improve_packing(bins, sizes, capacity)

        packed = table.take([item for items in bins for item in sorted(items)])
        bounds = lengths_to_bounds(np.array([len(items) for items in bins]))
        offsets = lengths_to_bounds(packed["length"].to_numpy())
        bin_idx = row_indices(bounds)
        sequences = {
            "sequence_id": packed["piece_id"].take(bounds[bin_idx]),
            "offset": offsets[:-1] - offsets[bounds[bin_idx]],
        }
        fills = np.diff(offsets[bounds])[bin_idx]
        return pa.table(
            {
                "piece_id": packed["piece_id"],
                "length": packed["length"],
                **sequences,
                "fill": fills,
            }
        )

    return (
        pieces.selectExpr("*", f"{group_expr} AS lot")
        .groupBy("lot")
        .applyInArrow(pack_group, _PLACEMENT_SCHEMA)
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int, group_size: int = 30_000, min_saving: float = 0.0
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, along with its sequence's token count, ``fill``.

    Args:
        pieces: Rows with a unique ``piece_id`` and a ``length`` from 1 to ``capacity``.
        capacity: Sequence length in tokens.
        group_size: Approximate number of pieces that a task packs at a time.
        min_saving: Keep repacking underfull sequences while an iteration eliminates more than this fraction of them.
    """
    remaining = pieces.select("piece_id", "length")
    completed = []
    n_pieces, n_previous = remaining.count(), None
    for iteration in count():
        n_groups = n_pieces // group_size + 1
        group_expr = f"pmod(xxhash64({'sequence_id' if iteration else 'piece_id'}, {iteration}), {n_groups})"
        packed = stage(_pack_groups(remaining, group_expr, capacity), "placed-pieces")
        remaining = packed.where(f"fill < {capacity}")
        completed.append(packed.where(f"fill = {capacity}"))
        n_sequences, n_underfull, n_pieces = packed.selectExpr(
            "count_if(offset = 0)",
            f"count_if(offset = 0 AND fill < {capacity})",
            f"count_if(fill < {capacity})",
        ).first()
        if (
            n_groups == 1
            or iteration
            and n_previous - n_sequences <= min_saving * n_previous
        ):
            return union_all([remaining, *completed])
        n_previous = n_underfull


def pack_documents(
    docs: DataFrame,
    capacity: int = 1024,
    tokenizer: str | None = None,
    end_id: int = 2,
    **search_options: float,
) -> DataFrame:
    """Pack ``docs`` into sequences of at most ``capacity`` tokens, splitting only documents that exceed it.

    Every row is treated as a document, even if its id is null or duplicated, and ends with ``end_id``. Null text
    is treated as empty and so yields one token. Columns other than ``doc_id`` and ``text`` are ignored. Pieces
    of equal length are interchangeable and are assigned in read order, partition by partition.
    Empty input gives an empty result. ``search_options`` is passed to ``assign_pieces_to_sequences``.

    Returns:
        One row per piece: ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document),
        ``length``, ``ids`` (little-endian uint32), ``sequence_id`` and ``offset`` (token offset
        in the sequence, with pieces contiguous from 0).
    """
    with_ids = split_documents(docs, capacity, tokenizer, end_id).withColumn(
        "piece_id", monotonically_increasing_id()
    )
    pieces = stage(with_ids, "pieces")
    columns = [name for name in pieces.columns if name != "piece_id"]
    full_pieces = pieces.where(f"length = {capacity}").selectExpr(
        *columns, "piece_id AS sequence_id", "0L AS offset"
    )
    short_pieces = pieces.where(f"length < {capacity}")
    assignments = assign_pieces_to_sequences(
        short_pieces, capacity, **search_options
    ).select("piece_id", "sequence_id", "offset")
    return full_pieces.union(
        hash_join(short_pieces, assignments, ["piece_id"]).select(
            *columns, "sequence_id", "offset"
        )
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate ``pack_documents`` output into one row per sequence, with ``ids``, ``doc_ids`` and ``offsets``.

    The offsets mark piece boundaries that attention must not cross. A sequence never has more pieces than tokens.
    """
    grouped = summarize(
        pieces,
        ["sequence_id"],
        parts="sort_array(collect_list(struct(offset, doc_id, ids)))",
    )
    ids_expr = (
        "aggregate(parts, binary(''), (so_far, part) -> concat(so_far, part.ids))"
    )
    return grouped.selectExpr(
        "sequence_id",
        f"{ids_expr} AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )

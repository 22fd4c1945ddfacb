"""Stores a corpus as token ids, compressed with a single canonical Huffman code built from the whole corpus.

A token store is a directory containing:

``shards/``
    Files of consecutive documents. Each row has ``doc_id``, ``shard``, ``offset`` (its token offset within
    the shard), ``n_tokens``, the encoded ``bits``, and ``checkpoints``: the bit offset of each block of
    ids, so that blocks can be decoded independently. Parquet is only the container; Spark commits its
    files atomically on any file system, even if executors are lost.
``format.json``
    The block size, each id's code length, and the token count of each shard. It is written last.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from feedforge.llm.arrays import lengths_to_bounds, nest, pack, split_batches, unpack
from feedforge.llm.frames import share, stage, sanitize_text
from feedforge.llm.huffman import CanonicalHuffmanCode, compute_code_lengths
from feedforge.llm.tokenizing import (
    ID_TYPE,
    TEXT_SLICE_BYTES,
    broadcast_encoder,
    vocabulary_size,
)
from feedforge.operators.grouping import summarize
from feedforge.session import register_modules_by_value
from feedforge.sources.filesystem import Folder

register_modules_by_value(__name__)

_ENCODED_SCHEMA = (
    "doc_id BIGINT, n_tokens BIGINT, shard INT, checkpoints ARRAY<BIGINT>, bits BINARY"
)
_STORED_SCHEMA = f"{_ENCODED_SCHEMA}, offset BIGINT"
# A unique string key that sorts in numeric doc_id order, nulls first. Ties are broken by text hash, then row id.
_SORT_KEY = (
    "concat_ws('-', coalesce(lpad(hex(doc_id ^ shiftleft(1L, 63)), 16, '0'), ''), "
    "hex(xxhash64(text)), hex(monotonically_increasing_id()))"
)
_SAMPLES_PER_SHARD = 16


def _tokenize(
    docs: DataFrame, tokenizer: str | None, end_id: int, id_type: str
) -> DataFrame:
    """Tokenize each document, returning its ``doc_id``, sort key (``place``), ``n_tokens`` and ``ids``."""
    make_encoder = broadcast_encoder(docs.sparkSession, tokenizer, end_id)

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = make_encoder()
        for batch in split_batches(batches, "text", TEXT_SLICE_BYTES):
            ids, bounds = encode(batch["text"])
            encoded = {
                "n_tokens": np.diff(bounds),
                "ids": pack(ids.astype(id_type), bounds),
            }
            yield pa.record_batch(
                {"place": batch["place"], "doc_id": batch["doc_id"], **encoded}
            )

    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", f"{sanitize_text()} AS text"
    ).selectExpr("*", f"{_SORT_KEY} AS place")
    return texts.mapInArrow(
        tokenize, "place STRING, doc_id BIGINT, n_tokens BIGINT, ids BINARY"
    )


def _count_ids(tokenized: DataFrame, id_type: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct token ids and their counts. Each task emits at most one row per vocabulary entry."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in split_batches(batches, "ids"):
            counts = np.bincount(unpack(batch["ids"], id_type)[0], minlength=len(total))
            counts[: len(total)] += total
            total = counts
        yield pa.record_batch({"id": np.flatnonzero(total), "n": total[total > 0]})

    partial_counts = tokenized.select("ids").mapInArrow(count, "id BIGINT, n BIGINT")
    counts = summarize(partial_counts, ["id"], n="sum(n)").toArrow().sort_by("id")
    return counts["id"].to_numpy(), counts["n"].to_numpy()


def _sample_shard_boundaries(tokenized: DataFrame, tokens_per_shard: int) -> np.ndarray:
    """Choose the starting sort key of every shard but the first, from a small sample weighted by token count."""
    sample = tokenized.where(
        f"pmod(xxhash64(place), {tokens_per_shard // _SAMPLES_PER_SHARD + 1}) < n_tokens"
    )
    sort_keys = np.array(sample.select("place").toArrow()["place"].to_pylist(), bytes)
    return np.sort(sort_keys)[_SAMPLES_PER_SHARD::_SAMPLES_PER_SHARD]


def _compress(
    tokenized: DataFrame,
    id_type: str,
    code: CanonicalHuffmanCode,
    shard_boundaries: np.ndarray,
) -> DataFrame:
    get_broadcast = share(tokenized.sparkSession, (code, shard_boundaries))

    def compress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_code, boundaries = get_broadcast()
        for batch in split_batches(batches, "ids"):
            data, byte_bounds, checkpoints, block_bounds = local_code.encode(
                *unpack(batch["ids"], id_type)
            )
            shard_ids = np.searchsorted(
                boundaries, np.array(batch["place"].to_pylist(), bytes), "right"
            )
            rows = batch.drop_columns("ids").append_column(
                "shard", pa.array(shard_ids, pa.int32())
            )
            rows = rows.append_column("checkpoints", nest(checkpoints, block_bounds))
            yield rows.append_column("bits", pack(data, byte_bounds))

    return tokenized.mapInArrow(compress, f"place STRING, {_ENCODED_SCHEMA}")


def _add_offsets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each document's zero-based token offset within its shard. Each task must receive whole, sorted shards."""
    running_totals: Counter[int] = Counter()
    for batch in batches:
        shards, first_indices = np.unique(batch["shard"].to_numpy(), return_index=True)
        offsets = []
        for shard, n_tokens in zip(
            shards, np.split(batch["n_tokens"].to_numpy(), first_indices[1:])
        ):
            offsets.append(running_totals[shard] + lengths_to_bounds(n_tokens)[:-1])
            running_totals[shard] += n_tokens.sum()
        yield batch.append_column("offset", pa.array(np.concatenate(offsets)))


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer: str | None = None,
    end_id: int = 0,
    max_code_bits: int = 18,
    block_size: int = 256,
    shard_bytes: int = 128 << 20,
) -> None:
    """Tokenize ``docs`` and write their token ids, in ascending ``doc_id`` order, to a new store at ``path``.

    Texts are tokenized once and compressed before they are sorted, so only compressed data is shuffled.

    Every row is one document, of any length, terminated by ``end_id``; a null text is treated as empty.
    Rows with a null ``doc_id`` sort first, and rows with duplicate ids are all kept, ordered by text hash.
    Columns other than ``doc_id`` and ``text`` are ignored. Empty input produces an empty store.

    Args:
        docs: The documents to tokenize.
        path: The output directory, which must not already contain a store.
        tokenizer: Path to a ``tokenizers`` file. Defaults to the byte-level BPE in ``TOKENIZER_DIR``.
        end_id: The token id appended to each document.
        max_code_bits: The maximum code length. Readers use a lookup table of ``2 ** max_code_bits`` entries.
        block_size: The number of tokens between checkpoints.
        shard_bytes: The approximate maximum size of a shard file.
    """
    spark = docs.sparkSession
    id_type = (
        "<u2" if max(vocabulary_size(tokenizer) - 1, end_id) < 1 << 16 else ID_TYPE
    )
    tokenized = stage(_tokenize(docs, tokenizer, end_id, id_type), "token-ids")
    ids, counts = _count_ids(tokenized, id_type)
    code_lengths = compute_code_lengths(counts, max_code_bits)

    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    boundaries = _sample_shard_boundaries(
        tokenized,
        counts.sum()
        // max(counts @ code_lengths // 8 // shard_bytes + 1, n_partitions),
    )
    n_shards = len(boundaries) + 1
    compressed = _compress(
        tokenized,
        id_type,
        CanonicalHuffmanCode(ids, code_lengths, block_size),
        boundaries,
    )
    shards = compressed.repartitionById(n_shards, "shard").sortWithinPartitions("place")
    with_offsets = shards.drop("place").mapInArrow(_add_offsets, _STORED_SCHEMA)
    with_offsets.write.parquet(f"{path}/shards", compression="snappy")

    shard_sizes = dict(
        summarize(
            _read_shards(spark, path), ["shard"], n_tokens="sum(n_tokens)"
        ).collect()
    )
    metadata = {
        "block_size": block_size,
        "shard_tokens": [shard_sizes.get(shard, 0) for shard in range(n_shards)],
    }
    Folder(spark, path).publish_json(
        "format.json",
        {**metadata, "ids": ids.tolist(), "code_bits": code_lengths.tolist()},
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_STORED_SCHEMA).parquet(f"{path}/shards")


def read_token_store(spark: SparkSession, path: str, where: str = "true") -> DataFrame:
    """Read and decode a store's documents, optionally filtered by a ``where`` predicate on ``doc_id``.

    Returns:
        ``doc_id``, ``start`` (the document's global token offset), ``n_tokens``, and ``ids`` as
        little-endian unsigned 32-bit integers.
    """
    metadata = Folder(spark, path).read_json("format.json")
    code = CanonicalHuffmanCode(
        np.array(metadata["ids"]),
        np.array(metadata["code_bits"]),
        metadata["block_size"],
    )
    get_broadcast = share(
        spark, (code, lengths_to_bounds(np.array(metadata["shard_tokens"])))
    )

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_code, shard_offsets = get_broadcast()
        for batch in split_batches(batches, "bits"):
            bounds = lengths_to_bounds(batch["n_tokens"].to_numpy())
            ids = local_code.decode(
                *unpack(batch["bits"]),
                batch["checkpoints"].flatten().to_numpy(),
                bounds,
            )
            start = (
                shard_offsets[batch["shard"].to_numpy()] + batch["offset"].to_numpy()
            )
            decoded = {
                "n_tokens": batch["n_tokens"],
                "ids": pack(ids.astype(ID_TYPE, copy=False), bounds),
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "start": start, **decoded}
            )

    filtered = _read_shards(spark, path).where(where)
    return filtered.mapInArrow(
        decode, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
    )

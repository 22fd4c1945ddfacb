"""Dictionary-encoded text, so that jobs making several passes over a corpus tokenise it only once."""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from feedforge.llm.arrays import (
    TokenizedTexts,
    coalesce_batches,
    hash_strings,
    join_words,
    factorize_rows,
    row_indices,
    mix64,
)
from feedforge.llm.varbyte import decode_varbytes, encode_varbytes
from feedforge.session import materialize, register_modules_by_value

register_modules_by_value(__name__)

# Approximate amount of text that shares one vocabulary. A longer text gets its own.
CHUNK_BYTES = 4 << 20
# End-of-segment code. Its vocabulary entry is the empty string.
END = 0

_SEGMENT_DELIMITER_MASK = bytes(byte in b".,;:!?\n\x0b\x0c\r" for byte in range(256))
_WORD_BYTE_MASK = bytes(
    not is_delimiter and byte not in b" \t"
    for byte, is_delimiter in enumerate(_SEGMENT_DELIMITER_MASK)
)


def hash_words(lang_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Combine language and word hashes into language-specific 32-bit word hashes."""
    return (mix64(lang_hashes) + word_hashes).astype(np.uint32)


@dataclass(frozen=True)
class EncodedChunk:
    """A batch of texts split into segments at ``.,;:!?`` and line breaks, then into words at spaces and tabs.

    Attributes:
        langs: The distinct languages in the batch.
        spellings: The word for each code, with A-Z lowercased. A word has one code per language.
        lang_nos: The index into ``langs`` for each code.
        hashes: The hash for each code. Codes are assigned in hash order.
        codes: The encoded words, with ``END`` after every segment.
    """

    langs: pa.StringArray
    spellings: pa.StringArray
    lang_nos: np.ndarray
    hashes: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> EncodedChunk:
        words = TokenizedTexts.of(batch["text"], _WORD_BYTE_MASK)
        langs = batch["lang"].dictionary_encode()
        lang_ids = langs.indices.to_numpy()[row_indices(words.bounds)]
        term_ids, unique_indices = factorize_rows(lang_ids, words.codes)
        lang_ids = lang_ids[unique_indices]
        vocab_ids = words.codes[unique_indices]
        hashes = hash_words(
            hash_strings(langs.dictionary)[lang_ids],
            hash_strings(words.vocabulary)[vocab_ids],
        )
        order = np.argsort(hashes)
        code_by_term = np.empty(len(hashes), np.int32)
        code_by_term[order] = np.arange(1, len(order) + 1)

        is_boundary = np.append(~words.continuing(), True)
        delimiter_offsets = np.flatnonzero(
            np.frombuffer(words.data.tobytes().translate(_SEGMENT_DELIMITER_MASK), bool)
        )
        is_boundary[np.searchsorted(words.starts, delimiter_offsets)] = True
        return cls(
            langs.dictionary,
            pa.concat_arrays([pa.array([""]), words.vocabulary.take(vocab_ids[order])]),
            np.insert(lang_ids[order], END, 0),
            np.insert(hashes[order], END, 0),
            np.insert(code_by_term[term_ids], np.flatnonzero(is_boundary), END),
        )

    def packed(self) -> bytes:
        """Serialise and compress the chunk. Codes are stored as frequency ranks, so most take one or two bytes."""
        by_frequency = np.argsort(-np.bincount(self.codes), kind="stable")
        ranks, _ = encode_varbytes(np.argsort(by_frequency)[self.codes])
        joined_vocab = join_words(self.spellings, np.array([0, len(self.spellings)]))
        code_deltas = np.diff(by_frequency, prepend=0).astype(np.int32)
        sink = pa.BufferOutputStream()
        with pa.CompressedOutputStream(sink, "zstd") as stream:
            stream.write(
                pickle.dumps(
                    (
                        self.langs,
                        joined_vocab,
                        self.lang_nos,
                        np.diff(self.hashes),
                        code_deltas,
                        ranks,
                    )
                )
            )
        return sink.getvalue().to_pybytes()

    @classmethod
    def unpacked(cls, payload: pa.Buffer) -> EncodedChunk:
        langs, joined_vocab, lang_ids, hash_deltas, code_deltas, ranks = pickle.loads(
            pa.input_stream(payload, "zstd").read()
        )
        hashes = np.cumsum(np.insert(hash_deltas, END, 0), dtype=np.uint32)
        codes = np.cumsum(code_deltas)[decode_varbytes(ranks)[0]]
        return cls(
            langs,
            pc.split_pattern(joined_vocab, " ").flatten(),
            lang_ids,
            hashes,
            codes,
        )


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[EncodedChunk]:
    """Deserialise the chunks in batches of ``encode_texts`` output."""
    return (
        EncodedChunk.unpacked(payload.as_buffer())
        for batch in batches
        for payload in batch["chunk"]
    )


def encode_texts(texts: DataFrame) -> DataFrame:
    """Encode rows with non-null ``lang`` and ``text``, and materialise one row per ``EncodedChunk``.

    A checkpoint suits megabyte-sized rows: it is read row by row, while Parquet is read thousands of rows at a time.
    """

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, "text", CHUNK_BYTES):
            yield pa.record_batch({"chunk": [EncodedChunk.of(batch).packed()]})

    return materialize(texts.mapInArrow(encode_batches, "chunk BINARY"))

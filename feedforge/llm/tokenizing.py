"""Encodes texts to token ids with a ``tokenizers`` file, caching the ids of each distinct word per task."""

from __future__ import annotations

import codecs
import json
import os
import re
from collections.abc import Callable
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from feedforge.llm.arrays import pack, unpack
from feedforge.llm.frames import share
from feedforge.session import register_modules_by_value

register_modules_by_value(__name__)

# Token ids are packed into one binary value per text, as little-endian unsigned 32-bit integers.
ID_TYPE = "<u4"
# Larger than the slice size used elsewhere, since each distinct word in a slice costs a cache lookup.
TEXT_SLICE_BYTES = 2 << 20
# A task clears its word cache once it reaches approximately this size.
MAX_MEMO_BYTES = 96 << 20
_CACHE_ENTRY_BYTES = 130

# Latin, Greek or Cyrillic letters after an optional space: a single pre-token for a byte-level pre-tokenizer.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ωЀ-ҁ]+$"
# ASCII punctuation, excluding the characters used in special tokens.
_PUNCTUATION_MASK = bytes(
    chr(byte) in punctuation and chr(byte) not in "_|/<>" for byte in range(256)
)
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)
# A byte-level vocabulary maps non-printable bytes to characters starting at U+0100.
_UNPRINTABLE_BYTES = (*range(0x21), *range(0x7F, 0xA1), 0xAD)
_BYTE_TO_UNICODE = "".join(
    chr(0x100 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte)
    for byte in range(256)
)


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def vocabulary_size(tokenizer: str | None) -> int:
    """Return the largest token id in a ``tokenizers`` file, plus one."""
    return (
        max(
            Tokenizer.from_file(tokenizer or default_tokenizer_path())
            .get_vocab()
            .values()
        )
        + 1
    )


def spelled(data: bytes) -> str:
    """Map bytes to the Unicode characters that represent them in a byte-level vocabulary."""
    return codecs.charmap_decode(data, "strict", _BYTE_TO_UNICODE)[0]


def is_plain_byte_level(spec: dict) -> bool:
    """Return whether a tokenizer only splits on special tokens and the byte-level regex, then merges per pre-token."""
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    added_tokens = spec.get("added_tokens", ())
    return (
        not spec.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not spec["model"].get("dropout")
        and all(re.fullmatch(r"<[\w|/<>]+", token["content"]) for token in added_tokens)
        and not any(
            token.get(option)
            for token in added_tokens
            for option in ("lstrip", "rstrip", "single_word")
        )
    )


def _find_word_bounds(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return byte offsets where a byte-level pre-tokenizer always splits, regardless of the wider context.

    These fall before a space or line feed not preceded by whitespace, between such a line feed and a
    letter, and between a letter and a punctuation mark.
    """
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((next_bytes == 0x20) | (next_bytes == 0x0A)) & (
        prev_bytes > 0x20
    )
    ambiguous_offsets = np.flatnonzero(is_boundary[1:-1] & (prev_bytes >= 0x80)) + 1
    is_boundary[ambiguous_offsets] = ~np.isin(
        data[ambiguous_offsets - 2], _UNICODE_SPACE_BYTES
    )
    is_letter_end = (data | 0x20) - ord("a") < 26
    is_boundary[1:-1] |= (
        is_boundary[:-2]
        & (prev_bytes == 0x0A)
        & (is_letter_end[1:] | (next_bytes == 0xC3))
    )
    is_letter_end[1:] |= (prev_bytes == 0xC3) & (next_bytes | 0x20 != 0xB7)
    is_boundary[1:-1] |= is_letter_end[:-1] & np.frombuffer(
        next_bytes.tobytes().translate(_PUNCTUATION_MASK), bool
    )
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)


class TextEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A byte-level BPE encodes each word independently, so texts are split into words and only cache
    misses are passed to the tokenizer. Any other tokenizer receives whole texts.
    """

    def __init__(self, spec: str) -> None:
        self._tokenizer = Tokenizer.from_str(spec)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = is_plain_byte_level(json.loads(spec))
        self._memo: dict[str, bytes] = {}
        self._memo_bytes = 0

    def __call__(self, texts: pa.Array) -> pa.BinaryArray:
        """Return each text's token ids, packed as ``ID_TYPE``."""
        if not self._by_word:
            return pa.array(map(self._encode, texts.to_pylist()), pa.binary())
        if self._memo_bytes > MAX_MEMO_BYTES:
            self._memo, self._memo_bytes = {}, 0
        data, text_bounds = unpack(texts)
        word_bounds = _find_word_bounds(data, text_bounds)
        words = pack(data, word_bounds).view(pa.string()).dictionary_encode()
        ids, id_bounds = unpack(
            self._encode_words(words.dictionary).take(words.indices), ID_TYPE
        )
        return pack(ids, id_bounds[np.searchsorted(word_bounds, text_bounds)])

    def _encode(self, text: str) -> bytes:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
        ).tobytes()

    def _encode_words(self, distinct_words: pa.StringArray) -> pa.BinaryArray:
        words = distinct_words.to_numpy(zero_copy_only=False)
        cached = pa.array(list(map(self._memo.get, words)), pa.binary())
        miss_indices = pc.indices_nonzero(cached.is_null()).to_numpy()
        is_plain = pc.match_substring_regex(
            distinct_words.take(miss_indices), _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        encoded = np.empty(len(miss_indices), object)
        encoded[is_plain] = self._merge_letters(words[miss_indices[is_plain]])
        encoded[~is_plain] = np.fromiter(
            map(self._encode, words[miss_indices[~is_plain]]), object
        )
        self._memo.update(zip(words[miss_indices], encoded))
        encoded = pa.array(encoded, pa.binary())
        self._memo_bytes += 2 * encoded.nbytes + _CACHE_ENTRY_BYTES * len(encoded)
        return pc.replace_with_mask(cached, cached.is_null(), encoded)

    def _merge_letters(self, words: np.ndarray) -> np.ndarray:
        """Encode plain words directly with the model, since pre-tokenizing would cost more than the merges."""
        tokenize = self._tokenizer.model.tokenize
        ids = []
        bounds = [0]
        for word in spelled(".".join(words).encode()).split(".")[: len(words)]:
            ids += [token.id for token in tokenize(word)]
            bounds.append(len(ids))
        return pack(np.array(ids, ID_TYPE), np.array(bounds)).to_numpy(
            zero_copy_only=False
        )


def broadcast_encoder(
    spark: SparkSession, tokenizer: str | None, end_id: int
) -> Callable[[], Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]]:
    """Broadcast a tokenizer and return an encoder factory to call once per task.

    The encoder maps texts to their flattened token ids and bounds, appending ``end_id`` to each text.
    The tokenizer file is read on the driver, so executors do not need access to it.
    """
    get_spec = share(
        spark, Path(tokenizer or default_tokenizer_path()).read_text(encoding="utf-8")
    )

    def make_encoder() -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        encoder = TextEncoder(get_spec())

        def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            ids, bounds = unpack(encoder(texts), ID_TYPE)
            return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))

        return encode

    return make_encoder

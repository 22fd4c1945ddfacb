"""Tokenizer adapters with a common two-step interface: split texts into pre-tokens, then encode each independently."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from feedforge.llm.arrays import pack, unpack
from feedforge.llm.pretokens import PreTokenizer
from feedforge.llm.tokenizing import is_plain_byte_level, spelled
from feedforge.session import register_modules_by_value

register_modules_by_value(__name__)

# The character SentencePiece uses to represent a space.
_SPACE_MARKER = "▁"
# Protobuf fields that override those of a serialized SentencePiece model when appended to it. The first sets the
# model type to BPE; the second disables the normalizer's character map, dummy prefix and whitespace removal.
_BPE_PROTO_OVERRIDE = b"\x12\x02\x18\x02"
_NO_NORMALISER_PROTO_OVERRIDE = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


class Vocabulary(ABC):
    """A tokenizer loaded from a file's ``content``, which is the only state pickled and sent to executors.

    Attributes:
        special: Special tokens, which always encode as one token. They are split off before pre-tokenization.
    """

    special: Sequence[str] = ()

    def __init__(self, content: bytes) -> None:
        self._content = content

    def __reduce__(self) -> tuple[type[Vocabulary], tuple[bytes]]:
        return type(self), (self._content,)

    @abstractmethod
    def cut(self, texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
        """Pre-tokenize ``texts``, returning the flattened pre-tokens and each text's bounds."""

    @abstractmethod
    def n_tokens(self, pretoken: bytes) -> int:
        """Return the token count of a pre-token, which is independent of its context."""


class _JsonVocabulary(Vocabulary):
    def __init__(self, content: bytes) -> None:
        super().__init__(content)
        self._tokenizer = Tokenizer.from_buffer(content)
        self._merge = self._tokenizer.model.tokenize
        self.special = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]


class ByteVocabulary(_JsonVocabulary):
    """A plain byte-level BPE that pre-tokenizes texts in batches."""

    def __init__(self, content: bytes) -> None:
        super().__init__(content)
        self._cut = PreTokenizer()

    def cut(self, texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
        return self._cut(texts)

    def n_tokens(self, pretoken: bytes) -> int:
        return len(self._merge(spelled(pretoken)))


class WordVocabulary(_JsonVocabulary):
    """A fallback for other ``tokenizers`` files that runs their normalizer and pre-tokenizer one text at a time."""

    def cut(self, texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
        normalizer = self._tokenizer.normalizer
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        normalized = map(
            str if normalizer is None else normalizer.normalize_str, texts.to_pylist()
        )
        words = pa.array(
            [[word for word, _ in pre_tokenize(text) if text] for text in normalized],
            pa.list_(pa.string()),
        )
        return words.flatten().cast(pa.binary()), words.offsets.to_numpy()

    def n_tokens(self, pretoken: bytes) -> int:
        return len(self._merge(pretoken.decode()))


class PieceVocabulary(Vocabulary):
    """A SentencePiece BPE. Each pre-token is a word of the normalized text, including its leading spaces."""

    def __init__(self, content: bytes) -> None:
        super().__init__(content)
        self._normalize = SentencePieceProcessor(model_proto=content).normalize
        self._encode = SentencePieceProcessor(
            model_proto=content + _NO_NORMALISER_PROTO_OVERRIDE
        ).encode

    def cut(self, texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
        normalized = pa.array(map(self._normalize, texts.to_pylist()), pa.string())
        data, text_bounds = unpack(pc.replace_substring(normalized, _SPACE_MARKER, " "))
        is_space = data == ord(" ")
        bounds = np.union1d(
            text_bounds, np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
        )
        return pack(data, bounds), np.searchsorted(bounds, text_bounds)

    def n_tokens(self, pretoken: bytes) -> int:
        return len(self._encode(pretoken.decode()))


def _is_bpe_within_words(content: bytes) -> bool:
    model, bpe_model = (
        SentencePieceProcessor(model_proto=proto)
        for proto in (content, content + _BPE_PROTO_OVERRIDE)
    )
    has_multiword_pieces = any(
        _SPACE_MARKER in model.id_to_piece(i).lstrip(_SPACE_MARKER)
        for i in range(model.get_piece_size())
    )
    return (
        model.serialized_model_proto() == bpe_model.serialized_model_proto()
        and not has_multiword_pieces
    )


def _has_independent_words(spec: dict) -> bool:
    """Return whether texts are pre-tokenized, each word always encodes the same way, and added tokens ignore context."""
    options = ("lstrip", "rstrip", "single_word", "normalized")
    return (
        bool(spec.get("pre_tokenizer"))
        and '"prepend_scheme": "first"' not in json.dumps(spec["pre_tokenizer"])
        and not spec["model"].get("dropout")
        and not any(
            token.get(option)
            for token in spec.get("added_tokens", ())
            for option in options
        )
    )


def read_vocabulary(path: str) -> Vocabulary:
    """Load a SentencePiece model from a ``.model`` file, or a ``tokenizers`` tokenizer from any other file.

    Raises:
        ValueError: If a text's token count is not guaranteed to equal the sum over its pre-tokens.
    """
    content = Path(path).read_bytes()
    if path.endswith(".model"):
        if _is_bpe_within_words(content):
            return PieceVocabulary(content)
    elif is_plain_byte_level(spec := json.loads(content)):
        return ByteVocabulary(content)
    elif _has_independent_words(spec):
        return WordVocabulary(content)
    raise ValueError(
        f"{path} does not encode each pre-token on its own, so its tokens cannot be counted by pre-token"
    )

"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from feedforge.llm.tokenizing import default_tokenizer_path
from tests.archives import create_df

Document = tuple[int | None, str | None]

# Output and intermediate column names used by the operators.
CLASHING_NAMES = (
    "row_key",
    "line",
    "lines",
    "line_hash",
    "batch",
    "keeper",
    "n_lines",
    "n_dropped",
    "score",
    "spans",
    "ids",
    "start",
    "offset",
    "length",
    "piece",
    "node",
    "cell",
    "digest",
    "leader",
    "leads",
    "component_id",
    "n_shingles",
    "n_words",
    "n_hit",
    "clean_text",
    "host",
    "path",
    "rule",
    "verdict",
    "keys",
    "vote",
    "page",
    "side",
    "chosen",
    "forked",
    "n",
    "rank",
    "block",
    "shard",
    "lot",
    "prefix",
    "phrase",
    "a",
    "route",
    "term",
    "query",
    "weight",
    "n_bytes",
    "n_tokens",
    "part",
    "position",
    "canonical_url",
    "a.b c",
)


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(2, 7)))
        for _ in range(count)
    ]


def generate_text(seed: int, n_words: int) -> str:
    return " ".join(words(seed, n_words))


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in CLASHING_NAMES
            if name not in rows.columns
        ),
    )


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, plus extra columns that test for name collisions."""
    return with_clashing_columns(create_df(spark, rows, "doc_id bigint, text string"))


def make_edge_case_documents(first_id: int = 9000) -> Sequence[Document]:
    """Build documents with nulls, empty and blank texts, a text longer than a slice, and duplicate rows and IDs."""
    texts = [
        None,
        "",
        " \t\n ",
        "\n\n",
        "É\u00a0ß 漢字 \U0001f697\x00 <|endoftext|>",
        generate_text(first_id, 420_000),
    ]
    duplicate_row = (first_id - 1, generate_text(first_id + 1, 30))
    same_id_row = (first_id - 1, generate_text(first_id + 2, 30))
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        same_id_row,
        (None, generate_text(first_id + 3, 30)),
        (None, None),
    ]


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


@cache
def _tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer_path())


@cache
def token_ids(text: str | None) -> list[int]:
    return _tokenizer().encode(text or "", add_special_tokens=False).ids

"""Spark helpers for the corpus operators: text normalization, result staging and model broadcasting."""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from string import ascii_lowercase, ascii_uppercase
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr

from feedforge.llm.arrays import SLICE_BYTES, iter_slices
from feedforge.session import resolve_job_folder, register_modules_by_value

register_modules_by_value(__name__)

Model = TypeVar("Model")

# Maximum serialized size of a broadcast model.
MAX_MODEL_BYTES = 160 * 1024 * 1024
# Approximate maximum number of build-side rows per task in a hash join.
MAX_HASHED_ROWS = 500_000

# Identifies documents even when ids are null or duplicated. Rows with the same key get the same result.
ROW_KEY = "struct(doc_id, xxhash64(text) AS text_hash)"
# SQL regex that matches the same words as ``arrays.NOT_SPACE_OR_PUNCTUATION``.
WORD_PATTERN = r"r'[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'"


def sanitize_text(column: str = "text") -> str:
    """Return a SQL expression that replaces null with an empty string and invalid UTF-8 with U+FFFD."""
    return f"coalesce(make_valid_utf8(string({column})), '')"


def lower_ascii(text: str) -> str:
    """Return a SQL expression that lowercases A-Z in ``text`` and leaves other characters unchanged."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def stage(rows: DataFrame, name: str, partition_by: Iterable[str] = ()) -> DataFrame:
    """Materialize ``rows`` as Parquet in shared storage and read them back, so they survive executor loss."""
    path = resolve_job_folder(rows.sparkSession, name)
    rows.write.partitionBy(*partition_by).parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def hash_join(
    rows: DataFrame, staged: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join wide ``rows`` to a narrow staged table, using a shuffle hash join to avoid a sort.

    The hash table cannot spill to disk, so the partition count scales with the staged table's row count.
    """
    default_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(default_partitions, staged.count() // MAX_HASHED_ROWS + 1)
    build_side = staged.repartition(n_partitions, *keys).hint("shuffle_hash")
    # Staging makes struct fields nullable. Cast the keys first, as an implicit cast in the join would add a shuffle.
    probe_side = rows.withColumns(
        {key: col(key).cast(build_side.schema[key].dataType) for key in keys}
    )
    return probe_side.repartition(n_partitions, *keys).join(build_side, keys, how)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each job. Intended for chains of jobs that stage their results."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def share(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast ``model`` and return a function that tasks call to load it.

    The model is deserialized once per Python worker, so anything it caches is reused across tasks.

    Raises:
        ValueError: If the serialized model exceeds ``MAX_MODEL_BYTES``.
    """
    serialized = cloudpickle.dumps(model)
    if len(serialized) > MAX_MODEL_BYTES:
        raise ValueError(
            f"a model of {len(serialized)} bytes is too large to send to every executor"
        )
    broadcast = spark.sparkContext.broadcast({"packed": serialized})

    def load_model() -> Model:
        worker_cache = broadcast.value
        if "model" not in worker_cache:
            worker_cache["model"] = pickle.loads(worker_cache.pop("packed"))
        return worker_cache["model"]

    return load_model


def make_text_udf(
    transform_factory: Callable[[], Callable[..., pa.Array]],
    return_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that processes batches in slices, without splitting individual texts.

    Each task calls ``transform_factory`` once, then calls the returned function with a slice of each
    argument. Slice boundaries are based on the byte size of the first argument.
    """

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = transform_factory()
        for batch in batches:
            columns = batch.flatten()
            for row_slice in iter_slices(columns[0], max_bytes):
                yield transform(*(column[row_slice] for column in columns))

    # Marked nondeterministic only to stop the optimizer from evaluating the UDF twice when a filter uses its result.
    udf = arrow_udf(transform_batches, return_type).asNondeterministic()
    return lambda *exprs: udf(expr(f"struct({', '.join(exprs)})"))


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a top-level column, replacing any column with the same name."""
    temp_col = temp_column_name()
    df = rows.withColumn(temp_col, struct_col)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)

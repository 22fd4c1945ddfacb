"""Deduplicates lines shared by many documents, using an LSM-style index of line hashes in sorted runs.

The index stores hashes rather than text. Each text is read once to hash its lines and once to rewrite it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from feedforge.functions.sql import let, literal
from feedforge.llm.frames import (
    ROW_KEY,
    hash_join,
    lower_ascii,
    temp_column_name,
    stage,
    sanitize_text,
    with_struct_fields,
)
from feedforge.operators.grouping import summarize
from feedforge.operators.skew import salted_lookup
from feedforge.session import resolve_job_folder
from feedforge.sources.filesystem import Folder

_TRIM_CHARS = literal(" \t\n\v\f\r")
_LINES_EXPR = f"split({sanitize_text()}, '\\n')"
_RUN_SCHEMA = "line_hash BINARY, n_docs BIGINT, n_lines BIGINT, keeper BIGINT"


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name, since bucketing requires the catalog. The table is dropped on exit; its files remain."""
    table_name = f"line_run_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _merge(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Merge two runs, summing their counts. ``keeper`` is set only in the run where a line first appeared."""
    joined = older.alias("a").join(newer.alias("b").hint("merge"), "line_hash", "full")
    count_exprs = (
        f"coalesce(a.{name}, 0) + coalesce(b.{name}, 0) AS {name}"
        for name in ("n_docs", "n_lines")
    )
    return joined.selectExpr(
        "line_hash", *count_exprs, "coalesce(a.keeper, b.keeper) AS keeper"
    )


class LineIndex:
    """Incremental index of each line's document frequency and the document that retains it (``keeper``).

    Each batch adds a run at level 0, and ``fanout`` runs at one level are compacted into one run at the
    next, which keeps the run count low and write amplification logarithmic. All runs are bucketed and
    sorted by hash in the same way, so a batch can be joined against them without shuffling them.

    A batch is committed once its state file is published, so an interrupted job can reopen the index
    and resume from ``n_batches``. Runs replaced by compaction are not deleted.

    Args:
        spark: The Spark session.
        folder: Location of an existing index, or where to create a new one.
        buckets: Number of buckets for a new index. Defaults to the number of shuffle partitions.
        fanout: Number of runs at one level that triggers compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        buckets: int | None = None,
        fanout: int = 3,
    ) -> None:
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._fanout = fanout
        latest_state_file = self._folder.last_name("state-*.json")
        state = self._folder.read_json(latest_state_file) if latest_state_file else {}
        self.n_batches: int = state.get("n_batches", 0)
        self.levels: list[list[str]] = state.get("levels", [])
        self._buckets: int = (
            state.get("buckets")
            or buckets
            or int(spark.conf.get("spark.sql.shuffle.partitions"))
        )

    def add(self, lines: DataFrame) -> None:
        """Index a batch of ``doc_id`` and ``line_hash`` rows. Its documents must not appear in any earlier batch.

        The ``keeper`` of a new line is the largest ``doc_id`` that contains it in this batch.
        """
        per_doc_counts = summarize(lines, ["line_hash", "doc_id"], n_lines="count(*)")
        line_stats = summarize(
            per_doc_counts,
            ["line_hash"],
            n_docs="count(*)",
            n_lines="sum(n_lines)",
            keeper="max(doc_id)",
        )
        line_stats = self._read(
            self._write(line_stats.withColumn("keeper", col("keeper").cast("bigint")))
        )
        new_lines = reduce(
            lambda acc, run: acc.join(run.hint("merge"), "line_hash", "left_anti"),
            self._runs(),
            line_stats,
        )
        keepers = new_lines.select("line_hash", "keeper").hint("merge")
        run_name = self._write(
            line_stats.drop("keeper").join(keepers, "line_hash", "left")
        )

        levels = [list(level) for level in self.levels] + [[]]
        for level in levels:
            level.append(run_name)
            if len(level) < self._fanout:
                break
            run_name = self._write(reduce(_merge, map(self._read, level)))
            level.clear()
        levels = levels if levels[-1] else levels[:-1]
        state = {
            "n_batches": self.n_batches + 1,
            "levels": levels,
            "buckets": self._buckets,
        }
        self._folder.publish_json(f"state-{self.n_batches:08d}.json", state)
        self.n_batches, self.levels = self.n_batches + 1, levels

    def entries(self) -> DataFrame:
        """Return one row per ``line_hash``, with its ``n_docs``, ``n_lines`` and ``keeper``."""
        return reduce(
            _merge, self._runs() or [self._spark.createDataFrame([], _RUN_SCHEMA)]
        )

    def _runs(self) -> list[DataFrame]:
        return [
            self._read(run_name)
            for level in reversed(self.levels)
            for run_name in level
        ]

    def _write(self, entries: DataFrame) -> str:
        with _temp_table_name(self._spark) as table_name:
            writer = entries.repartition(self._buckets, "line_hash").write.format(
                "parquet"
            )
            writer = writer.bucketBy(self._buckets, "line_hash").sortBy("line_hash")
            writer.saveAsTable(table_name, path=f"{self._folder.uri}/{table_name}")
        return table_name

    def _read(self, run_name: str) -> DataFrame:
        with _temp_table_name(self._spark) as table_name:
            self._spark.sql(
                f"CREATE TABLE {table_name} ({_RUN_SCHEMA}) USING parquet CLUSTERED BY (line_hash) SORTED BY (line_hash) "
                f"INTO {self._buckets} BUCKETS LOCATION {literal(f'{self._folder.uri}/{run_name}')}"
            )
            return self._spark.table(table_name)


def hash_lines(docs: DataFrame, min_length: int = 40) -> DataFrame:
    """Return ``row_key``, ``doc_id``, ``line_no`` and a 128-bit ``line_hash`` for each line of at least ``min_length``.

    Lines are normalized before hashing by trimming ASCII whitespace and lower-casing A-Z.
    ``min_length`` is measured in code points of the normalized line.
    """
    keyed_docs = docs.selectExpr(f"{ROW_KEY} AS row_key", "text")
    lines = keyed_docs.selectExpr(
        "row_key", f"posexplode({_LINES_EXPR}) AS (line_no, line)"
    )
    trimmed_lines = lines.selectExpr(
        "row_key", "line_no", f"btrim(line, {_TRIM_CHARS}) AS line"
    )
    eligible_lines = trimmed_lines.where(f"length(line) >= {min_length}")
    return eligible_lines.selectExpr(
        "row_key",
        "row_key.doc_id",
        "line_no",
        f"unhex(md5({lower_ascii('line')})) AS line_hash",
    )


def drop_indexed_lines(
    docs: DataFrame, lines: DataFrame, index: LineIndex, min_docs: int = 5
) -> DataFrame:
    """Remove frequent lines from every document except their ``keeper``. ``lines`` is the output of ``hash_lines(docs)``."""
    frequent_lines = index.entries().where(f"n_docs >= {min_docs}").drop("n_docs")
    matched = salted_lookup(
        lines, frequent_lines, ["line_hash"], "n_lines", "row_key, line_no", "inner"
    )
    duplicates = summarize(
        matched.where("NOT doc_id <=> keeper"),
        ["row_key"],
        line_nos="collect_set(line_no)",
    )
    key_col = temp_column_name()
    dropped_col = temp_column_name()
    # The line numbers grow with the corpus, so they are never broadcast. A hash join avoids sorting the texts.
    lines_to_drop = stage(duplicates, "lost-lines").toDF(key_col, dropped_col)
    joined = hash_join(
        docs.withColumn(key_col, expr(ROW_KEY)), lines_to_drop, [key_col], "left"
    )

    deduped_text_expr = f"array_join(transform(array_except(sequence(0, size(lines) - 1), {dropped_col}), i -> lines[i]), '\\n')"
    result_expr = f"""named_struct(
        'text', IF({dropped_col} IS NULL, string(text), {deduped_text_expr}),
        'n_lines', bigint(size(lines)),
        'n_dropped', bigint(coalesce(array_size({dropped_col}), 0)))"""
    return with_struct_fields(
        joined, expr(let("lines", _LINES_EXPR, result_expr))
    ).drop(key_col, dropped_col)


def drop_repeated_lines(
    docs: DataFrame,
    min_length: int = 40,
    min_docs: int = 5,
    n_batches: int = 4,
    output: str | None = None,
) -> DataFrame:
    """Deduplicate lines found in at least ``min_docs`` documents, keeping each in the document with the largest id.

    Documents are added to a new ``LineIndex`` at ``output`` in ``n_batches`` ranges of descending
    ``doc_id``, so the first batch containing a line also contains its ``keeper``. The result does not
    depend on the range boundaries.

    Returns:
        Every row of ``docs``, with ``text`` rewritten, ``n_lines`` before dropping and ``n_dropped``.
        These replace columns of the same names; other columns pass through. A null or empty text counts
        as one empty line and is unchanged. Rows that share a ``doc_id`` count as one document, as do
        all rows with a null id, which ranks lowest. Repeats of a line within its ``keeper`` are retained.
        Texts are never truncated, and empty input returns an empty result.
    """
    spark = docs.sparkSession
    index = LineIndex(spark, resolve_job_folder(spark, "line-index", output))
    if index.n_batches:
        raise FileExistsError(
            f"{output} already holds an index; use LineIndex.add to extend it"
        )
    quantiles = ", ".join(f"{i / n_batches}D" for i in range(1, n_batches + 1))
    boundaries = (
        docs.selectExpr(
            f"approx_percentile(bigint(doc_id), array({quantiles}), 100)"
        ).first()[0]
        or []
    )[:-1]
    batch_expr = " + ".join(
        ["0", *(f"IF(doc_id > {boundary}, 0, 1)" for boundary in boundaries)]
    )
    lines = stage(
        hash_lines(docs, min_length).selectExpr("*", f"{batch_expr} AS batch"),
        "line-hashes",
        ["batch"],
    )
    for batch_id in range(len(boundaries) + 1):
        index.add(lines.where(f"batch = {batch_id}"))
    return drop_indexed_lines(docs, lines, index, min_docs)

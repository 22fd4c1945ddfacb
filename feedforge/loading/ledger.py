"""Logs completed runs and backfills missed ones."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from feedforge.functions.dates import as_utc
from feedforge.loading.loader import Loader
from feedforge.loading.reports import LoadReport
from feedforge.session import run_concurrently
from feedforge.sources.filesystem import Folder

RUN_SCHEMA = (
    "feed string, run_time timestamp, inserted bigint, updated bigint, skipped bigint, purged bigint, stored bigint, "
    "total_rows bigint, kept_rows bigint, dropped_rows bigint, problems bigint, details string"
)


class RunLog:
    """An append-only log, stored as one JSON file per feed and run."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)

    @classmethod
    def beside(cls, loader: Loader) -> RunLog:
        """Open the run log in the loader's store directory."""
        return cls(loader.spark, f"{loader.folder}/run_log")

    @staticmethod
    def _name(feed: str, run_time: datetime) -> str:
        return f"{as_utc(run_time):%Y%m%dT%H%M%S.%fZ}-{feed}.json"

    def has(self, feed: str, run_time: datetime) -> bool:
        return self._folder.has(self._name(feed, run_time))

    def append(self, report: LoadReport) -> None:
        """Record a run. Runs are idempotent, so only the first report is kept."""
        if not self.has(report.feed, report.run_time):
            self._folder.publish_json(
                self._name(report.feed, report.run_time), report.to_json()
            )

    def read(self) -> DataFrame:
        if self._folder.last_name("*.json") is None:
            return self.spark.createDataFrame([], RUN_SCHEMA)
        return self.spark.read.schema(RUN_SCHEMA).json(self._folder.path)


def catch_up(loader: Loader, run_times: Iterable[datetime]) -> RunLog:
    """Backfill the runs in ``run_times`` that are missing from the loader's run log, oldest first.

    Their rows are read in a single scan. Each run is merged while the next run's documents are prepared.

    Each store keeps the report of the last run that wrote to it. If a job stopped between that write and
    its log entry, the entry is recovered from the report, since a rerun would count everything as skipped.
    """
    run_log = RunLog.beside(loader)
    for feed in loader.feeds:
        commit_metadata = loader.store(feed).head.note
        if "run_time" in commit_metadata:
            run_log.append(LoadReport.from_json(commit_metadata))
    missing_feeds = {
        run_time: [
            feed for feed in loader.feeds if not run_log.has(feed.name, run_time)
        ]
        for run_time in sorted(map(as_utc, run_times))
    }
    pending_loaders = {
        run_time: Loader(loader.source, loader.folder, feeds, loader.shapes)
        for run_time, feeds in missing_feeds.items()
        if feeds
    }
    run_inputs = (
        dict(zip(pending_loaders, loader.open_runs(list(pending_loaders))))
        if pending_loaders
        else {}
    )

    def load(run_time: datetime) -> None:
        for report in pending_loaders[run_time].load(
            run_inputs.pop(run_time), run_time
        ):
            run_log.append(report)

    def prepare(run_time: datetime) -> None:
        run_inputs[run_time] = pending_loaders[run_time].prepare_ahead(
            run_inputs[run_time]
        )

    for run_time, next_run_time in pairwise(pending_loaders):
        run_concurrently(
            loader.spark, partial(load, run_time), partial(prepare, next_run_time)
        )
    if pending_loaders:
        load(max(pending_loaders))
    return run_log

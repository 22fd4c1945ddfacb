"""Command-line interface. Run ``python -m feedforge --help`` to list the commands."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from feedforge.catalog import JOBS
from feedforge.feeds import FEEDS, Feed, get_feed
from feedforge.functions import literal
from feedforge.functions.dates import COMPACT_DATE_FORMAT, FRENCH_DATE_FORMATS
from feedforge.loading import Loader, RunLog, catch_up
from feedforge.loading.documents import DOCUMENT_SPECS, with_header_comparison
from feedforge.loading.downstream import (
    open_existing_store,
    publish_tables,
    read_published_tables,
)
from feedforge.loading.export import export_stores
from feedforge.loading.lookup import lookup_documents
from feedforge.loading.mirror import ChangeFiles, Mirror
from feedforge.plans.adhoc import run_query
from feedforge.session import build_session
from feedforge.sources.archive import Archive
from feedforge.sources.exports import (
    ExportSource,
    RowTableSource,
    SheetTableSource,
    WorkbookFolder,
    WorkbookTableSource,
)

SOURCES = {
    "folder": WorkbookFolder,
    "rows": RowTableSource,
    "sheets": SheetTableSource,
    "workbooks": WorkbookTableSource,
}
DATE_FORMATS = {"compact": (COMPACT_DATE_FORMAT,), "french": FRENCH_DATE_FORMATS}


def _parse_sheet_arg(text: str) -> str | int:
    return int(text) if text.isdecimal() else text


def _add_load_command(subparsers: argparse._SubParsersAction) -> None:
    load = subparsers.add_parser("load", help="merge exports into the keyed stores")
    load.set_defaults(run=_run_load)
    load.add_argument("--stores", required=True, help="folder of the stores")
    load.add_argument("--input", help="tree of XLSX files, or an archive")
    load.add_argument(
        "--source",
        choices=SOURCES,
        default="folder",
        help="what to read: files, or an archive's tables",
    )
    load.add_argument(
        "--feed", action="append", choices=list(DOCUMENT_SPECS), help="default: all"
    )
    load.add_argument(
        "--file",
        action="append",
        help="load this path (or an archive's file id) instead of picking",
    )
    load.add_argument(
        "--name-pattern", help="regular expression for the feed's file names"
    )
    load.add_argument(
        "--sheet", type=_parse_sheet_arg, help="sheet name, or position from 0"
    )
    header_group = load.add_mutually_exclusive_group()
    header_group.add_argument(
        "--header-row", type=int, help="position of the header, from 0"
    )
    header_group.add_argument(
        "--find-header",
        action="store_true",
        help="take each file's row with most known labels",
    )
    load.add_argument(
        "--years",
        nargs=2,
        type=int,
        metavar=("FIRST", "LAST"),
        help="years in which a date is believed",
    )
    load.add_argument(
        "--date-spelling",
        action="append",
        choices=DATE_FORMATS,
        help="also read such dates",
    )
    load.add_argument(
        "--detect-date-order",
        action="store_true",
        help="read month-first columns month first",
    )
    load.add_argument(
        "--bind-drifted",
        action="store_true",
        help="also bind labels that are slightly misspelled",
    )
    load.add_argument(
        "--compare-headers",
        action="store_true",
        help="rewrite purchase orders whose header changes",
    )
    load.add_argument(
        "--dry-run",
        action="store_true",
        help="report what would change and leave the stores alone",
    )
    run_time_group = load.add_mutually_exclusive_group()
    run_time_group.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="ISO time, by default in UTC and now",
    )
    run_time_group.add_argument(
        "--catch-up",
        nargs="+",
        type=datetime.fromisoformat,
        help="run times; logged ones are skipped",
    )


def _add_delivery_commands(subparsers: argparse._SubParsersAction) -> None:
    export = subparsers.add_parser(
        "export", help="write stores as JSON Lines, for a document database"
    )
    export.set_defaults(run=_run_export)
    export.add_argument("--stores", required=True, help="folder of the stores")
    export.add_argument(
        "--feed", action="append", choices=list(DOCUMENT_SPECS), help="default: all"
    )
    export.add_argument(
        "--since",
        type=datetime.fromisoformat,
        help="only documents written at or after this time",
    )
    export.add_argument(
        "--output", required=True, help="folder that gets a subfolder per feed"
    )

    changes = subparsers.add_parser(
        "changes", help="write what a mirror of a store must insert, update and delete"
    )
    changes.set_defaults(run=_run_changes)
    changes.add_argument("--stores", required=True, help="folder of the stores")
    changes.add_argument("--feed", required=True, choices=list(DOCUMENT_SPECS))
    changes.add_argument(
        "--since",
        required=True,
        type=datetime.fromisoformat,
        help="time of the first run to include",
    )
    changes.add_argument(
        "--output",
        required=True,
        help="folder for the Parquet tables 'documents' and 'lines'",
    )

    mirror = subparsers.add_parser(
        "mirror", help="apply the output of 'changes' to ordinary tables"
    )
    mirror.set_defaults(run=_run_mirror)
    mirror.add_argument("--changes", required=True, help="folder that 'changes' wrote")
    mirror.add_argument(
        "--output", required=True, help="folder of the tables 'documents' and 'lines'"
    )

    publish = subparsers.add_parser(
        "publish", help="publish stores as ordinary tables of a catalog database"
    )
    publish.set_defaults(run=_publish)
    publish.add_argument("--stores", required=True, help="folder of the stores")
    publish.add_argument(
        "--feed", action="append", choices=list(DOCUMENT_SPECS), help="default: all"
    )
    publish.add_argument(
        "--database", required=True, help="the database, which is made if need be"
    )
    publish.add_argument("--output", required=True, help="folder for the tables' files")

    lookup = subparsers.add_parser(
        "lookup", help="find the published documents of plates or chassis numbers"
    )
    lookup.set_defaults(run=_run_lookup)
    lookup.add_argument("--tables", required=True, help="folder that 'publish' wrote")
    identifier_group = lookup.add_mutually_exclusive_group(required=True)
    identifier_group.add_argument(
        "--identifier",
        help="one plate, chassis number or provisional plate, typed any way",
    )
    identifier_group.add_argument(
        "--identifiers", help="text files with one on each line"
    )
    lookup.add_argument(
        "--output",
        required=True,
        help="folder for 'documents' and the orders' '<feed>_lines'",
    )


def _add_archive_commands(subparsers: argparse._SubParsersAction) -> None:
    job = subparsers.add_parser("job", help="run a job on an archive")
    job.set_defaults(run=_run_job)
    job.add_argument("name", choices=JOBS, metavar="name")
    job.add_argument("--archive", required=True)
    job.add_argument(
        "--output",
        required=True,
        help="folder for the table 'result' and whatever else the job writes",
    )

    sql = subparsers.add_parser(
        "sql", help="run a statement with the cell functions on an archive's raw tables"
    )
    sql.set_defaults(run=_run_sql)
    sql.add_argument("statement")
    sql.add_argument("--archive", required=True)
    sql.add_argument("--output", required=True, help="folder for a Parquet table")

    partition = subparsers.add_parser(
        "partition", help="copy an archive with its feed tables partitioned by day"
    )
    partition.set_defaults(run=_run_partition)
    partition.add_argument("--archive", required=True)
    partition.add_argument(
        "--feed", action="append", choices=list(DOCUMENT_SPECS), help="default: all"
    )
    partition.add_argument("--output", required=True, help="folder of the new archive")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="feedforge", description="Load spreadsheet exports and report on them."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    _add_load_command(subparsers)
    _add_delivery_commands(subparsers)
    _add_archive_commands(subparsers)
    subparsers.add_parser("list", help="list the jobs")
    return parser


def _validate_load_options(options: argparse.Namespace) -> None:
    """Reject missing or incompatible load options before starting a Spark session."""
    if not options.input and not (options.file and options.source == "folder"):
        raise ValueError("missing settings: --input")
    if (options.file or options.name_pattern) and len(options.feed or ()) != 1:
        raise ValueError("--file and --name-pattern need exactly one --feed")
    if options.catch_up and (options.file or options.dry_run):
        raise ValueError("--catch-up cannot be combined with --file or --dry-run")


def _resolve_source(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[ExportSource, DataFrame | None]:
    """Return the export source and, if ``--file`` was given, a DataFrame with each requested ``file_id``."""
    if not options.file:
        return SOURCES[options.source](spark, options.input), None
    if options.source == "folder":
        source = WorkbookFolder(spark, *options.file)
        return source, source.listing
    file_ids_df = spark.createDataFrame(
        [(int(file_id),) for file_id in options.file], "file_id bigint"
    )
    return SOURCES[options.source](spark, options.input), file_ids_df


def _select_feeds(options: argparse.Namespace) -> Sequence[Feed]:
    return [get_feed(name) for name in options.feed] if options.feed else FEEDS


def _run_load(spark: SparkSession, options: argparse.Namespace) -> None:
    setting_names = (
        "name_pattern",
        "sheet",
        "header_row",
        "detect_date_order",
        "bind_drifted",
    )
    overrides = {
        name: value
        for name in setting_names
        if (value := getattr(options, name)) is not None
    }
    if options.find_header:
        overrides["header_row"] = None
    if options.years:
        overrides["years"] = tuple(options.years)
    if options.date_spelling:
        overrides["date_spellings"] = tuple(
            fmt for name in options.date_spelling for fmt in DATE_FORMATS[name]
        )
    feeds = [replace(feed, **overrides) for feed in _select_feeds(options)]

    source, requested_df = _resolve_source(spark, options)
    files_df = (
        None
        if requested_df is None
        else requested_df.selectExpr(f"{literal(feeds[0].name)} AS feed", "file_id")
    )
    loader = Loader(
        source,
        options.stores,
        feeds,
        with_header_comparison() if options.compare_headers else DOCUMENT_SPECS,
    )
    if options.catch_up:
        catch_up(loader, options.catch_up)
        return
    reports = loader.run(
        options.run_time or datetime.now(timezone.utc), files_df, options.dry_run
    )
    for report in reports:
        if not options.dry_run:
            RunLog.beside(loader).append(report)
        print(json.dumps(report.to_json()))
    if empty_feeds := [report.feed for report in reports if not report.total_rows]:
        raise FileNotFoundError(f"no usable export for {', '.join(empty_feeds)}")


def _run_export(spark: SparkSession, options: argparse.Namespace) -> None:
    export_stores(
        spark, options.stores, options.output, _select_feeds(options), options.since
    )


def _run_changes(spark: SparkSession, options: argparse.Namespace) -> None:
    ChangeFiles.write(
        open_existing_store(spark, options.stores, get_feed(options.feed)),
        options.since,
        options.output,
    )


def _run_mirror(spark: SparkSession, options: argparse.Namespace) -> None:
    Mirror(spark, options.output).apply(ChangeFiles.open(spark, options.changes))


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    print(
        json.dumps(
            publish_tables(
                spark,
                options.stores,
                options.database,
                options.output,
                _select_feeds(options),
            )
        )
    )


def _run_lookup(spark: SparkSession, options: argparse.Namespace) -> None:
    tables = read_published_tables(spark, options.tables)
    matches = lookup_documents(
        tables,
        (
            spark.read.text(options.identifiers)
            if options.identifiers
            else options.identifier
        ),
    )
    matches.documents.write.parquet(f"{options.output}/documents")
    for feed in FEEDS:
        if f"{feed.name}_lines" in tables:
            matches.lines(feed.name).write.parquet(
                f"{options.output}/{feed.name}_lines"
            )


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> None:
    run_query(Archive(spark, options.archive), options.statement).write.parquet(
        options.output
    )


def _run_partition(spark: SparkSession, options: argparse.Namespace) -> None:
    Archive(spark, options.archive).partitioned_copy(
        options.output, _select_feeds(options)
    )


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = JOBS[options.name]
    job_kwargs = (
        {"output": f"{options.output}/tables"}
        if "output" in inspect.signature(job).parameters
        else {}
    )
    job(spark, options.archive, **job_kwargs).write.parquet(f"{options.output}/result")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return exit code 2 for an invalid option or path, or a feed with no loadable rows."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("feedforge").setLevel(logging.INFO)
    try:
        if options.command == "list":
            for name, job in JOBS.items():
                print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
            return 0
        if options.command == "load":
            _validate_load_options(options)
        options.run(SparkSession.getActiveSession() or build_session(), options)
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        print(f"feedforge: {error}", file=sys.stderr)
        return 2
    return 0

"""Data quality jobs that report issues in the exports and the rows that loads exclude."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedforge.feeds import CLAIMS, CONTRACTS, DATE, FEEDS, IDENTIFIERS, REGISTER, Feed
from feedforge.functions import (
    clean_all,
    full_plate,
    literal,
    normalize_date,
    plate_key,
    record,
    to_number,
)
from feedforge.loading.documents import DOCUMENT_SPECS
from feedforge.operators.conform import (
    clean_columns,
    compute_once,
    has_all,
    has_any,
    parse_cells,
)
from feedforge.operators.date_order import date_orders
from feedforge.operators.grouping import lookup, summarize, union_all
from feedforge.operators.routing import route_files
from feedforge.session import (
    map_concurrently,
    resolve_job_folder,
    observe_metrics,
    write_table,
)
from feedforge.sources.archive import Archive


def rejected_rows(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Quarantine the rows that cannot be loaded, with all their raw values, under ``<feed>/reason=<reason>``.

    The reason is ``file`` if the source file is not accepted, ``no_key`` if the order or
    loan number is missing, and ``no_vehicle`` if the row has no vehicle identifier.

    Raises:
        RuntimeError: If the usable and quarantined row counts do not add up to a table's row count.
    """
    tables = Archive(spark, archive)
    folder = resolve_job_folder(spark, "quarantine", output)

    def quarantine_rows(feed: Feed) -> DataFrame:
        required_keys = (
            [] if feed in (CONTRACTS, REGISTER, CLAIMS) else [feed.record_key]
        )
        raw = tables.raw(feed)
        with_file_metadata = lookup(raw, tables.files(feed), ["file_id"], "left")
        with_raw_values = with_file_metadata.selectExpr(
            "*", f"struct({', '.join(feed.columns)}) AS raw"
        )
        reason_expr = (
            f"CASE WHEN modified_time IS NULL THEN 'file' WHEN NOT {has_all(*required_keys)} THEN 'no_key' "
            f"WHEN NOT {has_any(*feed.identifier_keys)} THEN 'no_vehicle' END"
        )
        validated = parse_cells(
            with_raw_values, feed, [*required_keys, *feed.identifier_keys]
        )
        validated = validated.selectExpr(
            "file_id", "row_no", "raw.*", f"{reason_expr} AS reason"
        )
        validated, observation = observe_metrics(
            validated, usable="count_if(reason IS NULL)"
        )
        rejected = write_table(
            validated.where("reason IS NOT NULL"),
            f"{folder}/{feed.name}",
            partition_by=["reason"],
        )

        count_deltas = union_all(
            [raw.selectExpr("1 AS n"), rejected.selectExpr("-1 AS n")]
        )
        n_unaccounted = (
            summarize(count_deltas, [], n="coalesce(sum(n), 0)").first().n
            - observation.get["usable"]
        )
        if n_unaccounted:
            raise RuntimeError(
                f"{n_unaccounted} rows of {feed.table} are neither usable nor quarantined"
            )
        return rejected.selectExpr(
            f"{literal(feed.name)} AS feed",
            "file_id",
            "row_no",
            "reason",
            "imm AS raw_imm",
        )

    return union_all(map_concurrently(spark, quarantine_rows, FEEDS))


def cell_quality_profile(spark: SparkSession, archive: str) -> DataFrame:
    """Count the values that are null, blank, altered by cleaning or unparseable, per feed and column.

    Cells are grouped by raw value before cleaning, and by cleaned value before date and
    number parsing, so the expensive steps run once per distinct value.
    """
    tables = Archive(spark, archive)
    columns = [(feed, field) for feed in FEEDS for field in feed.fields]
    cells = union_all(
        tables.raw(feed)
        .selectExpr(f"posexplode(array({', '.join(feed.columns)})) AS (position, raw)")
        .selectExpr(
            f"position + {columns.index((feed, feed.fields[0]))} AS column_no",
            "raw",
            "1L AS n",
        )
        for feed in FEEDS
    )
    # Add a zero-count row per column so that the columns of empty tables still appear in the profile.
    placeholders = spark.range(len(columns), numPartitions=1).selectExpr(
        "int(id) AS column_no", "0L AS n"
    )
    raw_counts = summarize(
        union_all([cells, placeholders]), ["column_no", "raw"], n="sum(n)"
    )
    cleaned_counts = summarize(
        clean_columns(raw_counts.selectExpr("*", "raw AS text"), ["text"]),
        ["column_no", "text"],
        n="sum(n)",
        n_null="sum(IF(raw IS NULL, n, 0))",
        n_altered="sum(IF(raw <> text, n, 0))",
    )

    metadata_structs = ", ".join(
        record(
            {
                "feed": literal(feed.name),
                "name": literal(field.name),
                "kind": literal(
                    "key" if field.name in IDENTIFIERS else field.kind.value
                ),
            }
        )
        for feed, field in columns
    )
    metadata_expr = f"array({metadata_structs})[column_no]"
    invalid_expr = (
        f"CASE {metadata_expr}.kind WHEN 'date' THEN {normalize_date('text')} IS NULL "
        f"WHEN 'number' THEN {to_number('text')} IS NULL WHEN 'key' THEN {plate_key('text')} IS NULL ELSE false END"
    )
    metrics = {
        "n_rows": "sum(n)",
        "n_null": "sum(n_null)",
        "n_blank": "sum(IF(text IS NULL, n - n_null, 0))",
        "n_altered": "sum(n_altered)",
        "n_invalid": f"sum(IF(text IS NOT NULL AND {invalid_expr}, n, 0))",
        "n_distinct": "count(text)",
        "max_length": "max(length(text))",
    }
    profile = summarize(cleaned_counts, ["column_no"], **metrics)
    return profile.selectExpr(
        f"{metadata_expr}.feed AS feed",
        f"{metadata_expr}.name AS column_name",
        *metrics,
    )


def ambiguous_date_exports(spark: SparkSession, archive: str) -> DataFrame:
    """Find exports that contain month-first dates, whose ambiguous dates may be silently misparsed.

    A date such as 03/25 can only be month-first, and 25/03 only day-first. A date such as 03/04 is
    ambiguous, and the loads always parse it as day-first.
    """
    tables = Archive(spark, archive)

    def explode_date_cells(feed: Feed) -> DataFrame:
        cleaned_expr = clean_all(f"array({', '.join(feed.columns_of(DATE))})")
        return tables.raw(feed).selectExpr(
            f"{literal(feed.name)} AS feed",
            "file_id",
            f"explode({cleaned_expr}) AS text",
        )

    leading_expr = r"int(regexp_substr(text, r'\A\d\d?(?=[-./]\d\d?[-./])'))"
    parsed = compute_once(
        union_all(map(explode_date_cells, FEEDS)),
        day=normalize_date("text"),
        leading_number=leading_expr,
    )
    counts = summarize(
        parsed,
        ["feed", "file_id"],
        n_day_first="count_if(leading_number = day(day) AND leading_number > 12)",
        n_month_first="count_if(leading_number <> day(day))",
        n_ambiguous="count_if(leading_number <> month(day) AND leading_number <= 12)",
    )
    return counts.where("n_month_first > 0").join(
        route_files(tables.listing, FEEDS), ["feed", "file_id"], "left_semi"
    )


def date_order_by_file(spark: SparkSession, archive: str) -> DataFrame:
    """Detect month-first date columns in each export, using the same check as a load with date order detection.

    Without detection, a load swaps day and month in ``n_ambiguous`` dates of each month-first column.
    """
    tables = Archive(spark, archive)
    feed_dfs = (
        date_orders(tables.raw(feed), feed).selectExpr(
            f"{literal(feed.name)} AS feed", "*"
        )
        for feed in FEEDS
    )
    return union_all(feed_dfs).join(
        route_files(tables.listing, FEEDS), ["feed", "file_id"], "left_semi"
    )


def dedup_counts(spark: SparkSession, archive: str) -> DataFrame:
    """Count the rows kept and dropped by latest-per-vehicle deduplication in each contract and claims file.

    ``tied`` counts the vehicles that need row order as a tiebreaker.
    """
    tables = Archive(spark, archive)

    def get_dated_rows(feed: Feed) -> DataFrame:
        date_columns = DOCUMENT_SPECS[feed.name].latest_by
        return tables.accepted_rows(feed, "imm_norm", *date_columns).selectExpr(
            f"{literal(feed.name)} AS feed",
            "file_id",
            "imm_norm",
            f"coalesce({', '.join(date_columns)}) AS day",
        )

    dedup_keys = ["feed", "file_id", "imm_norm"]
    daily_counts = summarize(
        union_all(map(get_dated_rows, (CONTRACTS, CLAIMS))),
        [*dedup_keys, "day"],
        n="count(*)",
    )
    vehicle_counts = summarize(
        daily_counts, dedup_keys, n_rows="sum(n)", n_best="max_by(n, struct(day))"
    )
    return summarize(
        vehicle_counts,
        ["feed", "file_id"],
        total_rows="sum(n_rows)",
        kept="count(*)",
        dropped="sum(n_rows) - count(*)",
        tied="count_if(n_best > 1)",
    )


def plate_key_collisions(spark: SparkSession, archive: str) -> DataFrame:
    """Find plate keys shared by multiple vehicles, as indicated by differing non-Latin letters or VINs."""
    rows = Archive(spark, archive).accepted_rows(
        REGISTER, "imm", "imm_norm", "vin_norm"
    )
    plates = summarize(
        rows.where("imm_norm IS NOT NULL"),
        ["imm_norm"],
        full_plates=f"sort_array(collect_set({full_plate('imm')}))",
        n_vins="count(DISTINCT vin_norm)",
        n_rows="count(*)",
    )
    return plates.where("size(full_plates) > 1 OR n_vins > 1")

"""Streaming jobs that derive events from overlapping snapshots: new lines, workshop visits and claim-loan pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from feedforge.feeds import CLAIMS, FLEET, REPLACEMENTS, SERVICE, Feed
from feedforge.functions import content_signature, record
from feedforge.operators.conform import canonical_text_exprs
from feedforge.operators.current import read_file_rows
from feedforge.operators.grouping import summarize
from feedforge.plans.rentals import MAX_WAIT_DAYS
from feedforge.session import resolve_job_folder
from feedforge.sources.archive import Archive
from feedforge.sources.store import DELETED_COLUMN, AppendTable, KeyedStore
from feedforge.streaming.batches import (
    Inbox,
    run_available_now,
    get_accepted_files,
    for_each_batch,
    is_batch_committed,
    materialize_stream,
)
from feedforge.streaming.state import compute_visit_changes, pre_deduplicate

# Deduplication key for billed lines.
LINE_DEDUP_KEY = ("nds_ds", "imm_norm", "date_ds", "code_art", "qte_ds", "mt_ht_ds")
# Session gap: service dates at most this many days apart belong to the same visit.
VISIT_GAP_DAYS = 3

VISIT_KEY = ("imm_norm", "first_day")
PAIR_KEY = ("imm_norm", "ref_sin", "reference_rl")


def build_new_fleet_lines_writer(
    stream_df: DataFrame, listing_df: DataFrame, folder: str
) -> DataStreamWriter:
    """Build a writer that appends each distinct billed line to ``lines`` once, with its ``first_seen`` timestamp.

    A line is new if it has appeared in only one batch. An aggregation detects this after combining duplicates
    map-side, whereas ``dropDuplicates`` would shuffle all duplicates of a line to a single task.
    """
    lines_df = read_file_rows(
        stream_df, get_accepted_files(listing_df, FLEET), FLEET, LINE_DEDUP_KEY
    ).dropna(subset=["nds_ds", "imm_norm"])
    timestamped_df = lines_df.selectExpr("*", "current_timestamp() AS batch_time")
    deduplicated_df = summarize(
        timestamped_df,
        LINE_DEDUP_KEY,
        first_seen="min(batch_time)",
        last_seen="max(batch_time)",
    )
    signature_expr = content_signature(
        record(canonical_text_exprs(lines_df, LINE_DEDUP_KEY))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_lines_df = (
            batch_df.where("first_seen = last_seen")
            .drop("last_seen")
            .selectExpr(f"{signature_expr} AS line_sig", "*")
        )
        log = AppendTable(batch_df.sparkSession, f"{folder}/lines")
        # A replayed batch must still be evaluated, or Spark will not commit its state.
        staged_part = log.stage(new_lines_df)
        if not is_batch_committed(log, batch_id):
            log.commit(staged_part, {"batch_id": batch_id})

    return for_each_batch(deduplicated_df, folder, process_batch)


def _get_first_occurrences(
    stream_df: DataFrame, listing_df: DataFrame, feed: Feed, date_column: str
) -> DataFrame:
    """Deduplicate a feed by plate, record key and date, emitting each combination in the batch where it first appears."""
    columns = ["imm_norm", feed.record_key, date_column]
    occurrences_df = (
        read_file_rows(stream_df, get_accepted_files(listing_df, feed), feed, columns)
        .select(*columns)
        .dropna()
    )
    return pre_deduplicate(occurrences_df, columns).dropDuplicates()


def _build_upsert_writer(
    stream_df: DataFrame, path: str, key: Sequence[str]
) -> DataStreamWriter:
    store = KeyedStore(stream_df.sparkSession, path, key)
    return for_each_batch(stream_df, path, lambda batch_df, _: store.write(batch_df))


def _compute_link_deltas(service_days_df: DataFrame) -> DataFrame:
    """Compute per-batch deltas (+1/-1) for the links from each service day of an order to its previous one, if any."""
    service_days_expr = (
        "sort_array(collect_list(struct(unix_date(date_ds) AS day, batch_time)))"
    )
    timestamped_df = service_days_df.selectExpr(
        "*", "current_timestamp() AS batch_time"
    )
    orders_df = summarize(
        timestamped_df,
        ["imm_norm", "nds_ds"],
        seen=service_days_expr,
        latest="max(batch_time)",
    )

    def build_links_expr(days_expr: str) -> str:
        link_expr = record(
            {
                "day": "day",
                "day_before": f"coalesce(get({days_expr}, n - 1), unix_date(DATE'0001-01-01'))",
            }
        )
        return f"transform({days_expr}, (day, n) -> {link_expr})"

    existing_days_expr = "filter(seen, own -> own.batch_time < latest).day"
    links_df = orders_df.selectExpr(
        "imm_norm",
        f"{build_links_expr('seen.day')} AS now",
        f"{build_links_expr(existing_days_expr)} AS before",
    )
    deltas_expr = "stack(2, 1L, array_except(now, before), -1L, array_except(before, now)) AS (n_orders, links)"
    return links_df.selectExpr("imm_norm", deltas_expr).selectExpr(
        "imm_norm", "inline(links)", "n_orders"
    )


def build_workshop_visits_writers(
    stream_df: DataFrame, listing_df: DataFrame, folder: str
) -> list[DataStreamWriter]:
    """Build the writers that maintain ``visits``. A late row can merge two visits, so batches may include deletes.

    The first query tracks each order's service days. The second tracks only the order count per plate and
    pair of successive service days, which is enough for an exact count of distinct orders per visit.
    """
    links_writer, links_df = materialize_stream(
        _compute_link_deltas(
            _get_first_occurrences(stream_df, listing_df, SERVICE, "date_ds")
        ),
        folder,
        "update",
    )
    date_exprs = (
        f"date_from_unix_date({name}) AS {name}" for name in ("first_day", "last_day")
    )
    visits_df = compute_visit_changes(links_df, "imm_norm", VISIT_GAP_DAYS).selectExpr(
        "imm_norm", *date_exprs, "n_orders", f"is_gone AS {DELETED_COLUMN}"
    )
    return [
        links_writer,
        _build_upsert_writer(visits_df, f"{folder}/visits", VISIT_KEY),
    ]


def build_claim_loan_pairs_writers(
    claims_df: DataFrame, loans_df: DataFrame, listing_df: DataFrame, folder: str
) -> list[DataStreamWriter]:
    """Build the writers that maintain ``pairs``: accidents matched to same-plate loans starting within ``MAX_WAIT_DAYS``.

    The first query explodes each claim into its candidate loan start dates and equi-joins the streams on plate
    and date. This produces only matching pairs, each in the batch where its second side arrives.
    The second query keeps the minimum wait per pair.
    """
    accidents_df = _get_first_occurrences(claims_df, listing_df, CLAIMS, "date_sin")
    exploded_claims_df = accidents_df.selectExpr(
        "*", f"explode(sequence(0, {MAX_WAIT_DAYS})) AS wait_days"
    ).selectExpr(
        "imm_norm",
        "ref_sin",
        "wait_days",
        "date_add(date_sin, wait_days) AS date_debut_rl",
    )
    loan_starts_df = _get_first_occurrences(
        loans_df, listing_df, REPLACEMENTS, "date_debut_rl"
    )
    joined_df = exploded_claims_df.join(loan_starts_df, ["imm_norm", "date_debut_rl"])
    matches_writer, matches_df = materialize_stream(
        joined_df.select(*PAIR_KEY, "wait_days"), folder, "append"
    )
    return [
        matches_writer,
        _build_upsert_writer(
            summarize(matches_df, PAIR_KEY, wait_days="min(wait_days)"),
            f"{folder}/pairs",
            PAIR_KEY,
        ),
    ]


def stream_new_fleet_lines(
    spark: SparkSession, archive: str, output: str | None = None, inbox: Inbox = Inbox()
) -> DataFrame:
    """Stream the fleet lines through ``build_new_fleet_lines_writer``."""
    tables = Archive(spark, archive)
    folder = resolve_job_folder(spark, "fleet-line-stream", output)
    run_available_now(
        build_new_fleet_lines_writer(
            inbox.stream(tables, FLEET.table, FLEET.schema), tables.listing, folder
        )
    )
    return AppendTable(spark, f"{folder}/lines").read().drop("first_seen")


def stream_workshop_visits(
    spark: SparkSession, archive: str, output: str | None = None, inbox: Inbox = Inbox()
) -> DataFrame:
    """Stream the service lines through ``build_workshop_visits_writers``."""
    tables = Archive(spark, archive)
    folder = resolve_job_folder(spark, "visit-stream", output)
    run_available_now(
        build_workshop_visits_writers(
            inbox.stream(tables, SERVICE.table, SERVICE.schema), tables.listing, folder
        )
    )
    return KeyedStore(spark, f"{folder}/visits", VISIT_KEY).read()


def stream_claim_loan_pairs(
    spark: SparkSession, archive: str, output: str | None = None, inbox: Inbox = Inbox()
) -> DataFrame:
    """Stream the claim and replacement rows through ``build_claim_loan_pairs_writers``."""
    tables = Archive(spark, archive)
    folder = resolve_job_folder(spark, "pair-stream", output)
    claims_df, loans_df = (
        inbox.stream(tables, feed.table, feed.schema) for feed in (CLAIMS, REPLACEMENTS)
    )
    run_available_now(
        build_claim_loan_pairs_writers(claims_df, loans_df, tables.listing, folder)
    )
    return KeyedStore(spark, f"{folder}/pairs", PAIR_KEY).read()

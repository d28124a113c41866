"""Data quality audits of the stored pieces."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from piecework.fleet import CLOCK_DRIFT, DIAGNOSTIC, LAYOUT, OPERATIONAL, TABLE_RULES
from piecework.functions import clock
from piecework.functions.text import ascii_upper
from piecework.layout import FRAGMENT_COL, GROUP_COL, STORED_AT_COL
from piecework.operators import audit, triage, verdicts
from piecework.operators.fragment import count_rows
from piecework.operators.keyed import union_all
from piecework.operators.ordering import add_row_numbers
from piecework.operators.rebuild import rebuild_skew_safe
from piecework.sources.listings import read_csv_report, write_csv_reports
from piecework.sources.pieces import import_missing_groups
from piecework.sources.scratch import materialize
from piecework.sources.store import Store
from piecework.sources.tables import (
    read_input_pieces,
    read_key_deletions,
    read_logs,
    read_table,
)
from piecework.workflows import deletion, loading
from piecework.workflows.auditing import (
    REBUILT,
    REPORT,
    SUMMARY,
    audit_alongside,
    audit_and_score,
)

# Loss summary column headers by language: loss location, error type and lost record count.
SUMMARY_HEADINGS = {
    "en": ("missing_fragment", "error_type", "error_count"),
    "vi": ("Vị trí mất dữ liệu", "Loại lỗi", "Số record bị mất"),
}


def rebuild_and_verify(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the rebuilt table and validate its row count against the source."""
    pieces = read_input_pieces(spark, data_dir)
    rebuilt = Store(spark, output_dir).save(REBUILT, rebuild_skew_safe(pieces))
    return verdicts.compare_counts(
        count_rows(read_logs(spark, data_dir)), count_rows(rebuilt)
    )


def validate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rebuilt row count from keys only and validate it against the source."""
    rebuilt_count = audit.count_rebuilt_rows(read_input_pieces(spark, data_dir))
    return verdicts.compare_counts(
        count_rows(read_logs(spark, data_dir)), rebuilt_count
    )


def audit_stored_pieces(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the rebuilt table, orphan report and loss summary, and return the audit scorecard."""
    source = read_logs(spark, data_dir)
    pieces = read_input_pieces(spark, data_dir)
    return audit_and_score(Store(spark, output_dir), source, pieces)


def orphan_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a report of all orphan rows and the piece each one's counterpart is missing from."""
    report = audit.orphan_report(read_input_pieces(spark, data_dir))
    return Store(spark, output_dir).save(REPORT, report)


def orphan_report_by_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all orphans, comparing keys only within mismatched (vehicle, hour) slices.

    Scans the pieces twice but shuffles little data, which suits routine audits of healthy pieces.
    """
    slices = [F.col("vin"), clock.period_index(F.col("ts"), clock.HOUR)]
    return audit.orphan_report(
        audit.filter_mismatched_slices(read_input_pieces(spark, data_dir), slices)
    )


def loss_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    language: str = "en",
) -> DataFrame:
    """Write the lost record count per piece, with English or Vietnamese column headers."""
    summary = _build_loss_summary(spark, data_dir).toDF(*SUMMARY_HEADINGS[language])
    return Store(spark, output_dir).save(SUMMARY, summary).orderBy(summary.columns[0])


def export_audit_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the deleted rows, orphan report and loss summary as sorted CSV reports.

    Writes to ``listings`` in the output directory and returns the first two, read back from CSV.
    """
    sort_columns = [*LAYOUT.key, FRAGMENT_COL, *OPERATIONAL.columns]
    deleted = read_table(spark, data_dir, "deleted_records").select(*sort_columns)
    report = materialize(audit.orphan_report(read_input_pieces(spark, data_dir)))
    numbered_reports = {
        "deleted": add_row_numbers(deleted, sort_columns, has_ties=True),
        "report": add_row_numbers(report, LAYOUT.piece_key, has_ties=True),
    }
    summary = audit.loss_summary(report).orderBy(audit.MISSING_PIECE)
    report_dir = f"{Store(spark, output_dir).root}/listings"
    write_csv_reports(spark, {**numbered_reports, "summary": summary}, report_dir)
    exported_dfs = (
        read_csv_report(spark, f"{report_dir}/{name}", df.schema).withColumn(
            "listing_name", F.lit(name)
        )
        for name, df in numbered_reports.items()
    )
    columns = [*LAYOUT.piece_key, *OPERATIONAL.columns, audit.MISSING_PIECE]
    return union_all(exported_dfs).select("listing_name", "row_position", *columns)


def report_loss_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-line summary of where records were lost."""
    return verdicts.format_loss_locations(_build_loss_summary(spark, data_dir))


def report_loss_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``PASS`` if there are no orphan rows, and ``FAIL`` otherwise."""
    return verdicts.compute_loss_status(_build_loss_summary(spark, data_dir))


def preview_deletion_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the orphans both column groups would have after applying the pending key deletions."""
    pieces = read_input_pieces(spark, data_dir)
    targets = read_key_deletions(spark, data_dir)
    return audit.orphan_report(pieces, without=targets)


def preview_deletion_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the pending key deletions, reporting losses and rebuilt counts before and after."""
    pieces = read_input_pieces(spark, data_dir)
    targets = read_key_deletions(spark, data_dir)
    fragment_stats = materialize(audit.preview_deletion(pieces, targets))
    count_before, count_after = (
        fragment_stats.agg(F.coalesce(F.sum(name), F.lit(0)).alias("record_count"))
        for name in ("rebuilt_before", "rebuilt_after")
    )
    summary = fragment_stats.select(F.inline("losses"))
    return verdicts.build_scorecard(
        count_rows(read_logs(spark, data_dir)), count_before, count_after, summary
    )


def lenient_orphan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphans, emulating a collation that ignores case and trailing spaces in keys."""
    pieces = read_input_pieces(spark, data_dir)
    return triage.find_orphans_after_normalization(
        pieces, "vin", ascii_upper(F.rtrim("vin"))
    )


def rank_vehicles_by_loss(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Rank the vehicles that lost the most records in each piece."""
    return audit.rank_by_orphan_count(
        audit.find_losses(read_input_pieces(spark, data_dir)), "vin", "ts", top
    )


def report_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys, their join fan-out in the rebuild and whether their values conflict."""
    return triage.find_duplicate_keys(read_input_pieces(spark, data_dir))


def report_misplaced_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows in the wrong fragment, and say whether moving them would reunite a reading."""
    return triage.find_misplaced_rows(read_input_pieces(spark, data_dir))


def clock_shift_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphans whose counterpart is up to one second off due to rounding or clock drift."""
    pieces = read_input_pieces(spark, data_dir)
    return triage.match_time_shifted_orphans(
        pieces, DIAGNOSTIC, OPERATIONAL, "ts", CLOCK_DRIFT
    )


def reconcile_orphans_with_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile missing Operational rows against ``deleted_records`` to find unexplained losses."""
    deleted_records = read_table(spark, data_dir, "deleted_records")
    return triage.reconcile_losses(
        read_input_pieces(spark, data_dir), OPERATIONAL, deleted_records
    )


def orphan_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each loss by likely cause, separating misplaced or miskeyed rows from missing ones."""
    deleted_records = read_table(spark, data_dir, "deleted_records")
    return triage.classify_loss_causes(
        read_input_pieces(spark, data_dir),
        deletions=deleted_records.withColumn(GROUP_COL, F.lit(OPERATIONAL.name)),
        normal_form=ascii_upper(F.trim("vin")),
        time="ts",
        tolerance=CLOCK_DRIFT,
    )


def audit_delta(
    spark: SparkSession,
    data_dir: str,
    earlier: datetime = datetime(2025, 3, 17),
    later: datetime = datetime(2025, 3, 24),
) -> DataFrame:
    """Compare two audits to find orphans that are new, still open or resolved by late arrivals."""
    return audit.compare_audits(
        read_input_pieces(spark, data_dir), STORED_AT_COL, earlier, later
    )


def audit_during_writes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit stored copies of the pieces during and after a feed load and key deletions.

    Returns one row per audit and piece. ``unexplained_count`` never increases between audits: a
    load writes both column groups atomically, and a deletion commits together with its record.
    """
    store = Store(spark, output_dir)
    import_missing_groups(store, read_input_pieces(spark, data_dir))
    feed = read_table(spark, data_dir, "reading_feed")
    targets = read_key_deletions(spark, data_dir)
    writes = {
        "loading": lambda: loading.append_readings(store, feed, TABLE_RULES, LAYOUT),
        "deleting": lambda: deletion.delete_keys(store, LAYOUT, targets),
    }
    return audit_alongside(store, LAYOUT, writes)


def _build_loss_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.loss_summary(audit.find_losses(read_input_pieces(spark, data_dir)))

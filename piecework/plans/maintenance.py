"""Deletion, repair and maintenance jobs for the pieces.

Jobs that modify pieces operate on copies in the output directory, creating them first if needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from piecework.fleet import CLOCK_DRIFT, DIAGNOSTIC, LAYOUT, OPERATIONAL
from piecework.functions import clock
from piecework.functions.text import ascii_upper
from piecework.layout import FRAGMENT_COL, STORED_AT_COL
from piecework.operators import mending
from piecework.operators.keyed import flag_existing_keys
from piecework.sources.pieces import import_missing_groups, read_pieces_or_default
from piecework.sources.store import Store
from piecework.sources.tables import (
    read_input_pieces,
    read_key_deletions,
    read_logs,
    read_table,
)
from piecework.workflows import compaction, deletion, recovery, refresh, repair

WEEKLY_CUTOFFS = tuple(datetime(2025, 3, day) for day in (10, 17, 24, 31))


def delete_by_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Back up and delete the requested keys from individual pieces; return the remaining rows."""
    store = _init_store_with_pieces(spark, data_dir, output_dir)
    return deletion.delete_keys(
        store, LAYOUT, read_key_deletions(spark, data_dir)
    ).stacked()


def erase_vehicles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the source, pieces and backups without the requested vehicles; return erasure receipts.

    VIN matching ignores case and surrounding spaces, so all variants are erased.
    """
    receipt_columns = {
        "vehicle_logs": "source_rows",
        "operational_pieces": "operational_rows",
        "diagnostic_pieces": "diagnostic_rows",
        "deleted_records": "copy_rows",
    }
    tables = {name: read_table(spark, data_dir, name) for name in receipt_columns}
    requests = read_table(spark, data_dir, "delete_requests")
    targets = requests.where(F.col("request_kind") == "vehicle")
    receipts = deletion.erase(
        Store(spark, output_dir), tables, targets, ascii_upper(F.trim("vin"))
    )
    return receipts.withColumnsRenamed({"identity": "vin", **receipt_columns})


def archive_old_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = datetime(2025, 3, 17),
) -> DataFrame:
    """Archive readings older than the cutoff, always moving both column groups together."""
    store = _init_store_with_pieces(spark, data_dir, output_dir)
    return deletion.summarize_archive(
        deletion.archive(store, LAYOUT, "ts", cutoff), LAYOUT, "ts"
    )


def restore_deleted_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore deleted Operational rows from backup and flag those with a matching Diagnostic row."""
    store = Store(spark, output_dir)
    pieces = read_input_pieces(spark, data_dir)
    store.adopt(OPERATIONAL.name, pieces[OPERATIONAL.name], [FRAGMENT_COL], LAYOUT.time)
    deleted_records = read_table(spark, data_dir, "deleted_records")
    restored = repair.restore_deleted_rows(store, LAYOUT, OPERATIONAL, deleted_records)
    flagged = flag_existing_keys(
        restored, pieces[DIAGNOSTIC.name], LAYOUT.piece_key, "has_partner"
    )
    return flagged.select(*restored.columns, "has_partner")


def repair_from_source(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resync the pieces with the source, updating only mismatched keys, and return those keys."""
    store = _init_store_with_pieces(spark, data_dir, output_dir)
    return repair.repair_from_source(store, LAYOUT, read_logs(spark, data_dir))


def clean_stored_pieces(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Move misplaced rows to the correct fragment and deduplicate by key, without the source."""
    store = Store(spark, output_dir)
    pieces = read_pieces_or_default(store, read_input_pieces(spark, data_dir))
    return repair.clean_and_store_pieces(store, pieces, STORED_AT_COL).stacked()


def recover_and_reaudit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore, rematch and deduplicate rows without the source; report what each stage recovered.

    VINs are trimmed and uppercased, and timestamps are matched with a one-second tolerance.
    """
    store = Store(spark, output_dir)
    pieces = read_input_pieces(spark, data_dir)
    deleted_records = read_table(spark, data_dir, "deleted_records")
    return recovery.recover_pieces(
        store, pieces, deleted_records, ascii_upper(F.trim("vin")), CLOCK_DRIFT
    )


def apply_vin_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve chained VIN corrections to their final value and move the stored rows accordingly."""
    store = _init_store_with_pieces(spark, data_dir, output_dir)
    return repair.apply_corrections(
        store, LAYOUT, read_table(spark, data_dir, "vin_corrections")
    )


def best_effort_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild with orphans retained, adding a recent last known temperature where it is missing."""
    pieces = read_input_pieces(spark, data_dir)
    rebuilt = mending.best_effort_rebuild(
        pieces, "engine_temp", "ts", timedelta(minutes=10)
    )
    return rebuilt.withColumnRenamed("last_known", "last_known_temp")


def refresh_rebuild(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[datetime] = WEEKLY_CUTOFFS,
) -> DataFrame:
    """Incrementally refresh the rebuilt table and orphan report with arrivals up to each cutoff."""
    store = Store(spark, output_dir)
    pieces = read_input_pieces(spark, data_dir)
    for step, arrival_filter in enumerate(
        clock.interval_conditions(F.col(STORED_AT_COL), cutoffs), start=1
    ):
        refresh.refresh_incrementally(
            store, step, pieces.where(arrival_filter), time="ts"
        )
    return store.read(refresh.HISTORY).withColumnRenamed("step", "round_number")


def compact_pieces(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the pieces' daily files into fewer files sorted by key, leaving the data unchanged."""
    store = Store(spark, output_dir)
    import_missing_groups(store, read_input_pieces(spark, data_dir), daily_files=True)
    snapshot_before = store.snapshot()
    return compaction.build_compaction_report(
        snapshot_before, compaction.compact(store, LAYOUT), LAYOUT
    )


def _init_store_with_pieces(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Store:
    store = Store(spark, output_dir)
    import_missing_groups(store, read_input_pieces(spark, data_dir))
    return store

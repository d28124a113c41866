"""Test that the tables written by deletions, repairs and migrations account for every input row."""

from datetime import datetime
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from piecework.fleet import LAYOUT
from piecework.functions import clock
from piecework.layout import Pieces
from piecework.operators.audit import orphan_report
from piecework.operators.fragment import split
from piecework.operators.rebuild import rebuild
from piecework.plans import layouts, maintenance
from piecework.sources.pieces import append_pieces, read_pieces, save_pieces
from piecework.sources.tables import read_input_pieces, read_logs
from piecework.workflows import auditing, compaction, refresh, repair
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    bag,
    list_data_files,
    get_partition_dates,
    create_logs_df,
    reading,
    get_test_data_dir,
    write_tables,
)


@pytest.fixture(scope="module")
def tables():
    return generate_edge_case_tables(seed=2)


@pytest.fixture(scope="module")
def data_dir(spark, tables, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), tables)


@pytest.fixture
def found(spark, data_dir):
    return read_input_pieces(spark, data_dir)


def read_stored_fragments(store):
    return read_pieces(store.snapshot(), LAYOUT)


def test_remaining_and_removed_rows_reconcile_with_input_across_reruns(
    spark, store, data_dir, found
):
    for _ in range(2):
        maintenance.delete_by_keys(spark, data_dir, store.root)
        removed = bag(store.read("Removed"))
        remaining = bag(read_stored_fragments(store).stacked_whole())
        assert removed and removed + remaining == bag(found.stacked_whole())


def test_erased_vehicles_are_purged_from_all_output_files(
    spark, store, data_dir, tables, tmp_path
):
    receipts = maintenance.erase_vehicles(spark, data_dir, store.root).collect()
    erased_vins = {receipt.vin.encode() for receipt in receipts}

    def is_erased(vin):
        return vin.encode().strip(b" ").upper() in erased_vins

    for table_name in (
        "vehicle_logs",
        "operational_pieces",
        "diagnostic_pieces",
        "deleted_records",
    ):
        vin_index = store.read(table_name).columns.index("vin")
        retained_rows = [
            row for row in tables[table_name] if not is_erased(row[vin_index])
        ]
        assert len(retained_rows) < len(tables[table_name])
        assert_same_rows(store.read(table_name), retained_rows)
        files = (tmp_path / "store" / table_name).rglob("*.parquet")
        assert sum(pq.read_metadata(path).num_rows for path in files) == len(
            retained_rows
        )
    assert_same_rows(maintenance.erase_vehicles(spark, data_dir, store.root), receipts)
    with pytest.raises(ValueError, match="earlier versions"):
        maintenance.erase_vehicles(spark, get_test_data_dir("sf0.001"), store.root)


def test_archived_and_live_rows_reconcile_with_input_across_reruns(
    spark, store, data_dir, found
):
    for day in (10, 17, 17):
        maintenance.archive_old_readings(
            spark, data_dir, store.root, datetime(2025, 3, day)
        )
    for group, input_df in found:
        archived_df = store.read(f"{group.name}Archive")
        assert bag(archived_df.drop("day")) + bag(store.read(group.name)) == bag(
            input_df
        )
        assert any(
            "/fragment_name=H3/day=2025-03-09/" in path
            for path in archived_df.inputFiles()
        )


def test_restore_inserts_only_missing_rows_and_is_idempotent(
    spark, store, data_dir, found
):
    restored_df = maintenance.restore_deleted_records(spark, data_dir, store.root).drop(
        "has_partner"
    )
    assert maintenance.restore_deleted_records(spark, data_dir, store.root).isEmpty()
    inserted_df = store.read("Operational").exceptAll(found["Operational"])
    assert bag(found["Operational"]) < bag(store.read("Operational"))
    assert bag(inserted_df.drop("stored_at")) == bag(restored_df)


def test_repair_matches_source_and_retains_replaced_rows(spark, store, data_dir, found):
    maintenance.repair_from_source(spark, data_dir, store.root)
    assert bag(read_stored_fragments(store).stacked()) == bag(
        split(read_logs(spark, data_dir), LAYOUT).stacked()
    )
    removed = bag(found.stacked_whole()) - bag(
        read_stored_fragments(store).stacked_whole()
    )
    assert bag(store.read("Replaced")) == removed
    assert maintenance.repair_from_source(spark, data_dir, store.root).isEmpty()


def test_repair_is_not_committed_when_verification_fails(spark, store):
    save_pieces(store, split(create_logs_df(spark, [reading(1)]), LAYOUT))
    with pytest.raises(repair.VerificationError):
        repair.repair_from_source(
            store, LAYOUT, create_logs_df(spark, [reading(2), reading(2, speed=1)])
        )
    assert store.latest_version() == 1


def test_cleaning_quarantines_every_dropped_row(spark, store, data_dir, found):
    cleaned = bag(maintenance.clean_stored_pieces(spark, data_dir, store.root))
    retained, quarantined, input_rows = (
        bag(df.drop("fragment_name", "reason"))
        for df in (
            read_stored_fragments(store).stacked_whole(),
            store.read("SetAside"),
            found.stacked_whole(),
        )
    )
    assert retained + quarantined == input_rows
    assert (
        bag(
            repair.clean_and_store_pieces(
                store, read_stored_fragments(store), "stored_at"
            ).stacked()
        )
        == cleaned
    )
    assert store.read("SetAside").count() == quarantined.total()


def test_vin_corrections_move_rows_without_losing_or_merging_any(
    spark, store, data_dir, tables
):
    result = maintenance.apply_vin_corrections(spark, data_dir, store.root).collect()
    corrections = {
        r.old_vin: (r.target_fragment, r.final_vin) for r in result if r.moved_rows
    }
    assert corrections
    for group in LAYOUT.group_names:
        expected = []
        for fragment, ts, vin, *rest in tables[f"{group.lower()}_pieces"]:
            fragment, vin = corrections.get(vin, (fragment, vin))
            expected.append((fragment, ts, vin, *rest))
        assert_same_rows(store.read(group), expected)


def test_incremental_refresh_matches_full_recomputation(store, found):
    arrival_time = F.col("stored_at")
    cutoffs = [datetime(2025, 3, 10), datetime(2025, 3, 24)]
    cumulative_filter = F.lit(False)
    previous_files = set()
    for step, batch_filter in enumerate(
        clock.interval_conditions(arrival_time, cutoffs), start=1
    ):
        for _ in range(2):
            refresh.refresh_incrementally(
                store, step, found.where(batch_filter), time="ts"
            )
        cumulative_filter |= batch_filter
        assert store.latest_version() == step
        assert bag(store.read("Rebuilt")) == bag(
            rebuild(found.where(cumulative_filter))
        )
        assert bag(store.read("Report")) == bag(
            orphan_report(found.where(cumulative_filter))
        )
        assert previous_files < (previous_files := list_data_files(store, "Rebuilt"))


def test_refresh_reads_only_the_date_partition_of_late_arriving_rows(
    spark, store, daily_folders, opened_paths
):
    pieces = split(
        create_logs_df(spark, [reading(1, 1440 * day) for day in range(3)]), LAYOUT
    )
    empty_frames = pieces.map(lambda df: df.limit(0)).frames
    early_df = pieces["Operational"]
    late_df = pieces["Diagnostic"].where("day(ts) = 13")
    refresh.refresh_incrementally(
        store, 1, Pieces(LAYOUT, empty_frames | {"Operational": early_df}), "ts"
    )
    opened_paths.clear()
    refresh.refresh_incrementally(
        store, 2, Pieces(LAYOUT, empty_frames | {"Diagnostic": late_df}), "ts"
    )
    assert get_partition_dates(opened_paths) == {"2025-03-13"}
    assert not any("Rebuilt" in path for path in opened_paths)
    assert_same_rows(store.read("RefreshHistory"), [(1, 3, 0, 3, 0), (2, 1, 1, 2, 1)])


def test_recovery_row_counts_reconcile_across_reruns(spark, store, data_dir, found):
    for _ in range(2):
        *_, final_stage = maintenance.recover_and_reaudit(
            spark, data_dir, store.root
        ).collect()
    stage_counts = bag(store.read("RecoveryLog").select("stage_name"))
    retained_count = read_stored_fragments(store).stacked().count()
    quarantined_count = store.read("SetAside").count()
    assert (
        retained_count + quarantined_count
        == found.stacked().count() + stage_counts["restored",]
    )
    assert stage_counts["respelt",] and stage_counts["moved",]
    stored_counts = store.read("Report").count(), store.read("Rebuilt").count()
    assert (final_stage.orphan_count, final_stage.rebuilt_count) == stored_counts


@pytest.mark.parametrize("target_bytes", [1, 4_000, 2**30])
def test_compaction_reduces_file_count_and_sorts_by_key(spark, store, target_bytes):
    for day in range(4):
        readings = [reading(n * 37 % 100 + 1, day) for n in range(100)] + [
            reading(50)
        ] * 50
        with store.transaction() as txn:
            append_pieces(
                txn, split(create_logs_df(spark, readings).coalesce(1), LAYOUT)
            )
    rows_before = bag(read_stored_fragments(store).stacked())
    compaction.compact(store, LAYOUT, target_bytes)
    assert bag(read_stored_fragments(store).stacked()) == rows_before
    for group in LAYOUT.group_names:
        files = (
            pq.ParquetFile(path.removeprefix("file://"))
            for path in list_data_files(store, group)
        )
        keys_per_file = sorted(
            [(r["vin"], r["ts"]) for r in file.read().to_pylist()] for file in files
        )
        assert (
            len(keys_per_file) == 1
            if target_bytes == 2**30
            else 1 < len(keys_per_file) < 4
        )
        assert all(
            a <= b
            for a, b in pairwise(
                key for file_keys in keys_per_file for key in file_keys
            )
        )


def test_compaction_splits_highly_compressible_data_by_target_rows(spark, store):
    for minute in range(6):
        readings_df = create_logs_df(
            spark, [reading(vin, minute) for vin in range(1, 101)]
        ).coalesce(1)
        with store.transaction() as txn:
            append_pieces(txn, split(readings_df, LAYOUT))
    rows_before = bag(read_stored_fragments(store).stacked())
    compaction.compact(store, LAYOUT, target_rows=200)
    assert bag(read_stored_fragments(store).stacked()) == rows_before
    for group in LAYOUT.group_names:
        paths = (path.removeprefix("file://") for path in list_data_files(store, group))
        row_counts = [pq.read_metadata(path).num_rows for path in paths]
        assert len(row_counts) == 3 and max(row_counts) < 250


@pytest.mark.parametrize("layout_name", ["current", "fine"])
def test_refragmented_rows_are_within_their_new_range_or_quarantined(
    spark, store, layout_name
):
    data_dir = get_test_data_dir("sf0.001")
    layouts.refragment_pieces(spark, data_dir, store.root, layout_name)
    ranges = pq.read_table(f"{data_dir}/fragment_ranges.parquet").to_pylist()
    ranges_by_fragment = {
        r["fragment_name"]: r for r in ranges if r["layout_name"] == layout_name
    }
    assigned_df = read_stored_fragments(store).stacked_whole()
    for row in assigned_df.collect():
        key_range = ranges_by_fragment[row.fragment_name]
        assert key_range["vin_low"] <= row.vin <= key_range["vin_high"]
    input_df = read_input_pieces(spark, data_dir).stacked_whole().drop("fragment_name")
    unassigned_df = store.read("Unplaced").drop("old_fragment")
    assert bag(assigned_df.drop("fragment_name")) + bag(unassigned_df) == bag(input_df)


def test_regrouping_writes_new_group_schemas_and_quarantines_irregular_keys(
    spark, store, data_dir, found
):
    regrouped_df = layouts.regroup_columns(spark, data_dir, store.root)
    key_columns = ["fragment_name", "ts", "vin"]
    assert store.read("Motion").columns == [*key_columns, "speed", "location_name"]
    assert store.read("Engine").columns == [*key_columns, "fuel_level", "engine_temp"]
    assert (
        regrouped_df.count() + store.read("Irregular").count()
        == found.stacked().count()
    )
    input_df = found.stacked_whole()
    assert bag(store.read("Irregular").select(input_df.columns)) < bag(input_df)


def test_uncommitted_partial_load_is_not_reported_as_a_loss(spark, store):
    def get_audit_totals(snapshot):
        audit_df = auditing.audit_snapshot(snapshot, LAYOUT)
        return audit_df.agg(F.sum("record_count"), F.sum("missing_count")).first()

    save_pieces(store, split(create_logs_df(spark, [reading(1)]), LAYOUT))
    new_pieces = split(create_logs_df(spark, [reading(2)]), LAYOUT)
    pinned_snapshot = store.snapshot()
    with store.transaction() as txn:
        txn.append("Operational", new_pieces["Operational"])
        assert get_audit_totals(txn) == (3, 1)
        assert get_audit_totals(store.snapshot()) == (2, 0)
        txn.append("Diagnostic", new_pieces["Diagnostic"])
    assert (get_audit_totals(pinned_snapshot), get_audit_totals(store.snapshot())) == (
        (2, 0),
        (4, 0),
    )

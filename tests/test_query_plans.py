"""Test the physical plan properties required to run at scale."""

import re
from collections import Counter
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from piecework.fleet import CLOCK_DRIFT, LAYOUT
from piecework.layout import Pieces
from piecework.operators import audit, keyed
from piecework.operators.fragment import split
from piecework.operators.ordering import add_row_numbers
from piecework.operators.rebuild import rebuild, rebuild_fragment, rebuild_skew_safe
from piecework.plans import auditing, estimates, runs
from piecework.sources import scratch
from piecework.sources.bucketed import save_bucketed
from piecework.sources.generator import generate_readings
from piecework.sources.piece_tables import read_piece_tables, write_piece_tables
from piecework.sources.pieces import read_piece, save_pieces, stamped
from piecework.sources.tables import read_input_pieces, read_key_deletions, read_logs
from piecework.workflows.recovery import recover_pieces
from tests.support import (
    assert_same_rows,
    create_df,
    create_logs_df,
    measured,
    reading,
    get_test_data_dir,
)


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.fixture(autouse=True)
def as_if_large(configure):
    """Scale thresholds down to the test data so that Spark plans as it would for large tables."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "12",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )


@pytest.fixture
def found(spark):
    return read_input_pieces(spark, get_test_data_dir("sf0.001"))


@pytest.fixture
def fresh(spark):
    return split(read_logs(spark, get_test_data_dir("sf0.001")), LAYOUT)


def with_skewed_keys(df, *columns):
    """Skew the given columns by assigning the first reading's values to about a third of rows."""
    hot_values = {
        "vin": F.lit("VIN000001"),
        "ts": F.expr("timestamp_ntz'2026-05-18 08:01'"),
    }
    is_hot = F.xxhash64("vin") % 3 == 0
    return df.withColumns(
        {c: F.when(is_hot, hot_values[c]).otherwise(F.col(c)) for c in columns}
    )


def test_split_does_not_shuffle(fresh):
    assert "Exchange" not in get_executed_plan(fresh.stacked())


def test_audit_reads_only_keys_and_shuffles_once(found):
    plan = get_executed_plan(audit.find_losses(found))
    schemas = set(re.findall(r"ReadSchema: struct<(.*?)>", plan))
    assert schemas == {"fragment_name:string,ts:timestamp_ntz,vin:string"}
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_preview_deletion_shuffles_keys_once(spark, found):
    plan = get_executed_plan(
        audit.preview_deletion(
            found, read_key_deletions(spark, get_test_data_dir("sf0.001"))
        )
    )
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*vin", plan)) == 1
    assert plan.count("_pieces.parquet") == 2


def test_deletion_counts_skips_rebuild(spark, store):
    runs.deletion_counts(spark, get_test_data_dir("sf0.001"), store.root)
    assert set(store.snapshot().table_names) == {
        "Deleted",
        "DeletionCounts",
        *LAYOUT.group_names,
    }


def test_matching_slices_are_filtered_without_shuffle(found, monkeypatch):
    monkeypatch.setattr(scratch, "BROADCAST_ROWS", 0)
    plan = get_executed_plan(
        audit.filter_mismatched_slices(found, [F.col("vin")]).stacked()
    )
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_approx_orphan_screen_shuffles_far_fewer_rows_than_exact_audit(
    spark, monkeypatch
):
    monkeypatch.setattr(scratch, "BROADCAST_ROWS", 0)
    with measured(spark) as exact_metrics:
        auditing.orphan_report(spark, get_test_data_dir("sf0.01"))
    with measured(spark) as approx_metrics:
        estimates.approx_orphan_screen(spark, get_test_data_dir("sf0.01")).collect()
    assert 0 < 5 * approx_metrics.shuffled_rows < exact_metrics.shuffled_rows


def test_recovery_stages_shuffle_only_affected_keys(spark, store, nothing_is_small):
    rows = [reading(n) for n in range(1, 3001)]
    pieces = split(create_logs_df(spark, rows), LAYOUT).map(stamped)
    misplaced_df = pieces["Operational"].where("vin = 'VIN000007'")
    misplaced_df = misplaced_df.withColumns(
        {"vin": F.lower("vin"), "fragment_name": F.lit("H4")}
    )
    corrupted_pieces = Pieces(
        LAYOUT,
        {**pieces.frames, "Operational": pieces["Operational"].union(misplaced_df)},
    )
    backup_df = create_df(spark, "deleted_records", [])
    with measured(spark) as metrics:
        stages = recover_pieces(
            store, corrupted_pieces, backup_df, F.upper("vin"), CLOCK_DRIFT
        ).collect()
    orphaned_stats = (3001, 3000, 1, 3000, "FAIL")
    matched_stats = (3001, 3000, 0, 3001, "PASS")
    expected = [
        *[orphaned_stats] * 3,
        *[matched_stats] * 2,
        (3000, 3000, 0, 3000, "PASS"),
    ]
    assert [stage[1:] for stage in stages] == expected
    assert_same_rows(store.read("Rebuilt"), rows)
    assert metrics.shuffled_rows < 9 * len(rows)


def test_many_piece_tables_are_read_in_single_scan(spark, tmp_path):
    fragment_names = [f"F {n}" for n in range(560)]
    tables_dir = tmp_path / "tables"
    df = create_df(
        spark,
        "fragment_name string, n int",
        [(name, 1) for name in fragment_names[::8]],
    )
    write_piece_tables(df, str(tables_dir), always=fragment_names)
    result_df = read_piece_tables(spark, str(tables_dir), df.select("n").schema)
    assert len(list(tables_dir.glob("fragment_name=*"))) == 560
    assert get_executed_plan(result_df).count("FileScan") == 1
    assert_same_rows(result_df, df.collect())


def test_rerun_reuses_bucketed_tables(spark, store):
    def get_files_by_table():
        tables = spark.catalog.listTables(pattern="readings_*")
        return {
            table.name: set(spark.table(table.name).inputFiles()) for table in tables
        }

    runs.scorecard_colocated(spark, get_test_data_dir("sf0.001"), store.root, buckets=2)
    initial_files = get_files_by_table()
    initial_dirs = list(Path(store.root, "bucketed").iterdir())
    runs.scorecard_colocated(spark, get_test_data_dir("sf0.001"), store.root, buckets=2)
    assert (get_files_by_table(), list(Path(store.root, "bucketed").iterdir())) == (
        initial_files,
        initial_dirs,
    )
    scorecard_df = runs.scorecard_colocated(
        spark, get_test_data_dir("sf0.01"), store.root, buckets=2
    )
    assert (
        get_files_by_table().keys() == initial_files.keys()
        and get_files_by_table() != initial_files
    )
    assert dict(scorecard_df.collect())["Validation result"] == "PASS"


def test_skew_safe_rebuild_spreads_many_to_many_key_across_tasks(spark):
    duplicates = [reading(1, speed=n, temp=n % 50) for n in range(150)]
    pieces = split(
        create_logs_df(spark, [*duplicates, reading(2), reading(3), reading(3)]), LAYOUT
    )
    rebuilt_df = rebuild_skew_safe(pieces, heavy_copies=20).withColumn(
        "task", F.spark_partition_id()
    )
    rows = rebuilt_df.collect()
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 6
    assert_same_rows([row[:-1] for row in rows], rebuild(pieces).collect())


def test_rebuild_fragment_spreads_hot_key_across_tasks(spark):
    duplicates = [reading(1, speed=n % 40, temp=n % 30) for n in range(1500)]
    rebuilt_df = rebuild_fragment(
        split(create_logs_df(spark, [*duplicates, reading(9000)]), LAYOUT), "H1"
    )
    partition_sizes = [
        size for _, size in rebuilt_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 1500**2
        and max(partition_sizes) < sum(partition_sizes) / 6
    )


def test_fragment_filter_is_pushed_down_to_both_scans(found):
    assert (
        get_executed_plan(rebuild_fragment(found, "H3")).count(
            "EqualTo(fragment_name,H3)"
        )
        == 2
    )


def test_read_piece_uses_partition_pruning(store, fresh):
    save_pieces(store, fresh)
    plan = get_executed_plan(read_piece(store.snapshot(), "H3", "Diagnostic"))
    assert re.search(r"PartitionFilters: \[[^]]*H3", plan)


def test_ranking_applies_partial_limit_before_shuffle(found):
    assert "10, Partial" in get_executed_plan(
        audit.rank_by_orphan_count(audit.find_losses(found), "vin", "ts")
    )


def test_bucketed_pieces_are_rebuilt_and_audited_without_shuffle(fresh, tmp_path):
    pieces = save_bucketed(fresh, str(tmp_path), f"test_{uuid4().hex}", buckets=4)
    assert "Exchange" not in get_executed_plan(rebuild(pieces))
    assert "Exchange" not in get_executed_plan(audit.count_rows_per_key(pieces))
    assert audit.find_losses(pieces).isEmpty()


def test_rebuild_uses_skew_join_for_hot_key(spark):
    readings_df = generate_readings(spark, 10_000)
    skewed_pieces = split(
        scratch.materialize(with_skewed_keys(readings_df, "vin", "ts")), LAYOUT
    )
    pieces = Pieces(
        LAYOUT,
        {
            **split(readings_df, LAYOUT).frames,
            "Operational": skewed_pieces["Operational"],
        },
    )
    assert "skew=true" in get_executed_plan(rebuild(pieces))


@pytest.mark.parametrize("limit", ["BROADCAST_BYTES", "BROADCAST_ROWS"])
def test_skew_safe_join_broadcasts_small_table_and_falls_back_to_skew_join(
    spark, monkeypatch, limit
):
    readings_df = with_skewed_keys(generate_readings(spark, 10_000), "vin")
    counts_df = readings_df.groupBy("vin").count()
    assert "BroadcastHashJoin" in get_executed_plan(
        keyed.skew_safe_join(readings_df, counts_df, ["vin"])
    )
    monkeypatch.setattr(scratch, limit, 1000)
    assert "skew=true" in get_executed_plan(
        keyed.skew_safe_join(readings_df, counts_df, ["vin"])
    )


def test_add_row_numbers_spreads_hot_vin_across_partitions(spark):
    numbered_df = add_row_numbers(
        with_skewed_keys(generate_readings(spark, 12_000), "vin"), LAYOUT.key
    )
    partition_sizes = numbered_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) < 1_500

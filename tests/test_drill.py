from collections import Counter
from datetime import datetime
from itertools import combinations
from statistics import correlation

import pyarrow.parquet as pq
import pytest

from piecework.fleet import VALID_RANGES, LAYOUT, TABLE_RULES
from piecework.operators.constraints import ConstraintError
from piecework.plans.runs import (
    DEFAULT_FAULT,
    generated_run_scorecard,
    load_and_fragment,
)
from piecework.sources.generator import LOCATIONS, generate_readings
from piecework.sources.pieces import read_piece
from piecework.sources.store import Store
from piecework.workflows import drill
from tests.support import assert_same_rows, create_logs_df, reading, write_tables

SMALL_FLEET_READINGS = [
    reading(vin, minute) for vin in (1, 5001, 7500) for minute in range(20)
]


@pytest.fixture(scope="module")
def standard_run(spark, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("standard")))
    source_df = generate_readings(spark, 10_000)
    return drill.run_drill(
        store, source_df, TABLE_RULES, LAYOUT, DEFAULT_FAULT, keep_source=True
    )


def keys(snapshot, table):
    return set(snapshot.read(table).select("vin", "ts").collect())


def test_standard_run_matches_documented_scorecard(standard_run):
    assert drill.build_drill_scorecard(standard_run).collect() == [
        ("Original records", "10000"),
        ("Reconstructed records before failure", "10000"),
        ("Reconstructed records after failure", "9970"),
        ("Missing records", "30"),
        ("Missing location", "H3_Operational = 30 records"),
        ("Validation result", "FAIL"),
    ]


def test_standard_run_writes_the_output_of_every_step(standard_run):
    names = [
        f"H{k}{group}" for k in "1234" for group in ("", "_Operational", "_Diagnostic")
    ]
    assert_same_rows(
        standard_run.read("Counts"), [("Source", 10_000), *((n, 2500) for n in names)]
    )
    assert_same_rows(standard_run.read("CountCheck"), [(10_000, 10_000, "PASS")])
    assert_same_rows(standard_run.read("DeletionCounts"), [(30, 2470)])
    assert_same_rows(
        standard_run.read("RebuiltBefore"), standard_run.read("Source").collect()
    )
    expected_summary = [("H3_Operational", "Missing Operational Record", 30)]
    assert_same_rows(standard_run.read("Summary"), expected_summary)
    lost_keys = keys(standard_run, "RebuiltBefore") - keys(standard_run, "RebuiltAfter")
    assert lost_keys == keys(standard_run, "Deleted") == keys(standard_run, "Report")


def test_deletion_rewrites_only_the_target_piece(standard_run):
    initial_snapshot = standard_run.store.snapshot(version=1)
    for fragment in LAYOUT.fragment_names:
        for group in LAYOUT.groups:
            files_before, files_after = (
                set(read_piece(snapshot, fragment, group.name).inputFiles())
                for snapshot in (initial_snapshot, standard_run)
            )
            partition_files = {
                path for path in files_before if f"fragment_name={fragment}/" in path
            }
            assert (partition_files <= files_after) == (
                (fragment, group.name) != ("H3", "Operational")
            )
            file_columns = pq.read_schema(
                min(partition_files).removeprefix("file://")
            ).names
            assert file_columns == LAYOUT.columns_of(group)


def test_generated_readings_are_uniform_and_independent(standard_run):
    rows = sorted(standard_run.read("Source").collect())
    assert rows[0][:2] == (datetime(2026, 5, 18, 8, 1), "VIN000001")
    assert rows[-1][:2] == (datetime(2026, 5, 25, 6, 40), "VIN010000")
    value_ranges = {
        name: range(low, high + 1) for name, (low, high) in VALID_RANGES.items()
    }
    samples = []
    for name, values in {**value_ranges, "location_name": LOCATIONS}.items():
        counts, expected = Counter(row[name] for row in rows), len(rows) / len(values)
        assert set(counts) == set(values)
        assert all(
            abs(count - expected) < 5 * expected**0.5 for count in counts.values()
        )
        samples.append([values.index(row[name]) for row in rows])
    assert all(abs(correlation(a, b)) < 0.04 for a, b in combinations(samples, 2))


def test_generated_readings_are_deterministic_per_seed(spark):
    baseline, same_seed, other_seed = (
        generate_readings(spark, 50, seed).collect() for seed in (1, 1, 2)
    )
    assert baseline == same_seed != other_seed


def test_drill_handles_fewer_rows_than_fragments(spark):
    scorecard = dict(generated_run_scorecard(spark, size=3).collect())
    assert scorecard["Reconstructed records after failure"] == "2"
    assert scorecard["Missing location"] == "H3_Operational = 1 records"


def test_crashed_drill_resumes_without_repeating_completed_steps(
    spark, store, monkeypatch
):
    def crash_after_one_write(txn, pieces, table):
        txn.replace(table, pieces["Diagnostic"])
        txn.wait_for(table)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(drill, "store_audit", crash_after_one_write)
        drill.run_drill(
            store,
            create_logs_df(spark, SMALL_FLEET_READINGS),
            TABLE_RULES,
            LAYOUT,
            DEFAULT_FAULT,
        )
    crash_snapshot = store.snapshot()
    assert "RebuiltAfter" not in crash_snapshot

    final_snapshot = drill.resume_drill(Store(spark, store.root), LAYOUT)
    assert keys(final_snapshot, "Report") == keys(crash_snapshot, "Deleted")
    assert final_snapshot.read("RebuiltAfter").count() == 30
    for table in crash_snapshot.table_names:
        assert set(final_snapshot.read(table).inputFiles()) == set(
            crash_snapshot.read(table).inputFiles()
        )
    assert drill.resume_drill(store, LAYOUT).version == final_snapshot.version


def test_new_drill_overwrites_the_previous_run(spark, store):
    source_df = create_logs_df(spark, SMALL_FLEET_READINGS)
    drill.run_drill(
        store,
        source_df,
        TABLE_RULES,
        LAYOUT,
        DEFAULT_FAULT,
        keep_source=True,
        stop_after="delete",
    )
    second_run = drill.run_drill(
        store,
        source_df,
        TABLE_RULES,
        LAYOUT,
        drill.FaultSpec("H1", "Diagnostic", rows=2),
    )
    assert_same_rows(
        second_run.read("Summary"), [("H1_Diagnostic", "Missing Diagnostic Record", 2)]
    )
    assert "Source" not in second_run


def test_drill_rejects_invalid_input_before_committing(spark, store):
    with pytest.raises(ConstraintError, match="repeated_key"):
        drill.run_drill(
            store,
            create_logs_df(spark, SMALL_FLEET_READINGS * 2),
            TABLE_RULES,
            LAYOUT,
            DEFAULT_FAULT,
        )
    with pytest.raises(ValueError, match="no piece H9_Operational"):
        drill.run_drill(
            store,
            create_logs_df(spark, []),
            TABLE_RULES,
            LAYOUT,
            drill.FaultSpec("H9", "Operational", 1),
        )
    with pytest.raises(ValueError, match="no drill"):
        drill.resume_drill(store, LAYOUT)
    assert store.latest_version() == 0


def test_rejected_load_leaves_empty_readable_pieces(spark, store, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", {"vehicle_logs": [*SMALL_FLEET_READINGS, reading("V" * 21)]}
    )
    counts = load_and_fragment(spark, data_dir, store.root).collect()
    assert [row.record_count for row in counts] == [0] * 13
    piece_df = read_piece(store.snapshot(), "H1", "Diagnostic")
    assert (piece_df.columns, piece_df.count()) == (["ts", "vin", "engine_temp"], 0)

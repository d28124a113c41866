"""Test the tables written by the loading workflows and the idempotency of reruns."""

import pytest
from pyspark.sql import functions as F

from piecework.fleet import LAYOUT, TABLE_RULES
from piecework.operators.constraints import ConstraintError
from piecework.operators.fragment import split
from piecework.operators.rebuild import rebuild
from piecework.plans.loading import load_export_files, load_table
from piecework.sources.pieces import read_pieces, save_pieces
from piecework.sources.store import Store
from piecework.workflows import loading
from tests.awkward import HEADER
from tests.support import (
    assert_same_rows,
    at,
    list_data_files,
    create_feed_df,
    create_df,
    create_logs_df,
    measured,
    reading,
    get_test_data_dir,
    write_tables,
)

STORED_READINGS = [reading(1), reading(5001)]


@pytest.fixture
def loaded(spark, store):
    loading.load(store, create_logs_df(spark, STORED_READINGS), TABLE_RULES)
    return store


@pytest.mark.parametrize(
    "bad_rows, rule",
    [
        ([reading(9, speed=None)], "not_null_speed"),
        ([reading("V" * 21)], "length_vin"),
        ([(at(), "VIN9", 1, 1, "x" * 101, 1)], "length_location_name"),
        ([reading(9), reading(9, speed=1)], "repeated_key"),
        ([reading(1, speed=1)], "stored_key"),
    ],
)
def test_one_violation_rejects_the_whole_load(spark, loaded, bad_rows, rule):
    with pytest.raises(ConstraintError) as exc_info:
        loading.load(
            loaded, create_logs_df(spark, [reading(2), *bad_rows]), TABLE_RULES
        )
    assert exc_info.value.violations == {rule: 1}
    assert_same_rows(loaded.read("Source"), STORED_READINGS)


def test_existing_vin_with_new_timestamp_is_loaded_and_cast_to_schema(spark, loaded):
    string_speed_df = create_logs_df(spark, [reading(1, minute=1)]).withColumn(
        "speed", F.col("speed").cast("string")
    )
    assert_same_rows(
        loading.load(loaded, string_speed_df, TABLE_RULES),
        [*STORED_READINGS, reading(1, minute=1)],
    )


def test_load_batches_writes_only_accepted_batches_and_is_idempotent(spark, loaded):
    batches = {1: [2, 3], 2: [3, 4], 3: [4, 5], 4: [6, 1]}
    rows = [
        (0, batch_id, at(), *reading(vin))
        for batch_id, vins in batches.items()
        for vin in vins
    ]
    for accepted_ids in ([1, 3], []):
        outcomes_df = loading.load_batches(
            loaded, create_df(spark, "reading_feed", rows), TABLE_RULES
        )
        assert_same_rows(
            outcomes_df.where("outcome = 'accepted'").select("batch_id"),
            zip(accepted_ids),
        )
        assert_same_rows(
            loaded.read("Source"),
            STORED_READINGS + [reading(vin) for vin in (2, 3, 4, 5)],
        )


def test_rejected_messages_are_quarantined_once_with_all_columns(spark, loaded):
    rejected = {
        "repeated_key": (1, at(5), reading(2, speed=1)),
        "stored_key": (3, at(), reading(1)),
        "null_value": (4, at(), reading("V" * 21, speed=None)),
        "too_long": (5, at(), reading("V" * 21)),
    }
    messages_df = create_feed_df(
        spark, [(2, at(4), reading(2)), *rejected.values()] * 2
    )
    for _ in range(2):
        assert loading.load_messages(loaded, messages_df, TABLE_RULES).count() == 5
        assert_same_rows(loaded.read("Source"), [*STORED_READINGS, reading(2)])
        quarantined = [
            (n, n, received_at, *row, outcome)
            for outcome, (n, received_at, row) in rejected.items()
        ]
        assert_same_rows(loaded.read("Quarantine"), quarantined)


def test_upsert_is_idempotent(spark, loaded):
    expected_rows = [reading(1, speed=2), reading(2), reading(5001)]
    stale_or_invalid = [
        (8, at(-1), reading(1, speed=9)),
        (9, at(1), reading(1, speed=None)),
    ]
    messages_df = create_feed_df(
        spark,
        [*((n, at(), row) for n, row in enumerate(expected_rows)), *stale_or_invalid],
    )
    for actions in (["updated", "inserted", "unchanged"], ["unchanged"] * 3):
        result_df = loading.upsert(loaded, messages_df, TABLE_RULES)
        assert_same_rows(
            result_df, [(*row, action) for row, action in zip(expected_rows, actions)]
        )
        assert_same_rows(loaded.read("Source"), expected_rows)
        assert [row.message_id for row in loaded.read("Quarantine").collect()] == [9]


def test_upserting_a_large_feed_does_not_shuffle_the_target_table(
    spark, store, nothing_is_small
):
    rows = [reading(n) for n in range(1, 3001)]
    store.save("Source", create_logs_df(spark, rows), time="ts")
    updates = [reading(1, speed=2), reading(2), reading(5001)]
    messages_df = create_feed_df(
        spark, [(n, at(), row) for n, row in enumerate(updates)]
    )
    with measured(spark) as metrics:
        merged = loading.upsert(store, messages_df, TABLE_RULES).collect()
    unchanged = [(*row, "unchanged") for row in rows[1:]]
    assert_same_rows(
        merged, [(*updates[0], "updated"), (*updates[2], "inserted"), *unchanged]
    )
    assert metrics.shuffled_rows < len(rows) / 10


def test_append_by_day_is_atomic_across_column_groups_and_idempotent(spark, store):
    save_pieces(store, split(create_logs_df(spark, STORED_READINGS), LAYOUT))
    initial_files = list_data_files(store, "Operational")
    messages = [(day, at(days=day), reading(10 + day)) for day in range(3)]
    loading.append_by_day(
        store, create_feed_df(spark, messages[:2]), TABLE_RULES, LAYOUT
    )
    history_df = loading.append_by_day(
        store, create_feed_df(spark, messages), TABLE_RULES, LAYOUT
    )

    expected = [(at(days=day).date(), "H1", 1, 2 + day) for day in range(3)]
    assert_same_rows(history_df.where("fragment_name = 'H1'"), expected)
    assert initial_files < list_data_files(store, "Operational")
    all_readings = STORED_READINGS + [row for *_, row in messages]
    assert_same_rows(rebuild(read_pieces(store.snapshot(), LAYOUT)), all_readings)
    for version in range(1, store.latest_version() + 1):
        assert (
            len({df.count() for _, df in read_pieces(store.snapshot(version), LAYOUT)})
            == 1
        )


def test_append_by_day_commits_once_per_day_despite_interruption(spark, store):
    class InterruptingStore(Store):
        def transaction(self, from_empty=False):
            if self.latest_version() == 18:
                raise KeyboardInterrupt
            return super().transaction(from_empty)

    save_pieces(store, split(create_logs_df(spark, STORED_READINGS), LAYOUT))
    messages_df = create_feed_df(
        spark, [(day, at(days=day), reading(10 + day)) for day in range(40)]
    )
    with pytest.raises(KeyboardInterrupt):
        loading.append_by_day(
            InterruptingStore(spark, store.root), messages_df, TABLE_RULES, LAYOUT
        )
    history_df = loading.append_by_day(store, messages_df, TABLE_RULES, LAYOUT)
    assert store.latest_version() == 1 + 40
    expected = [(at(days=day).date(), "H1", 1, 2 + day) for day in range(40)]
    assert_same_rows(history_df.where("fragment_name = 'H1'"), expected)


def test_load_table_stays_within_spark_job_limit(spark):
    with measured(spark) as metrics:
        load_table(spark, get_test_data_dir("sf0.01")).collect()
    assert metrics.jobs <= 25


def test_export_with_long_non_ascii_file_name_is_loaded(spark, tmp_path):
    file_name = "é ü" * 70
    line = "2025-03-12 08:00:00.000,VIN000001,50,40,Quay,90"
    data_dir = write_tables(tmp_path / "in", {"export_lines": [(1, file_name, line)]})
    assert_same_rows(load_export_files(spark, data_dir), [(file_name, *reading(1))])


def test_csv_files_are_loaded_and_malformed_lines_quarantined(spark, store, tmp_path):
    valid_line = '2025-03-12 08:00:00.000,VIN000001,50,40,"Quay",90'
    # Synthetic example of a line truncated in transfer.
    malformed_line = "2025-03-12 08:01:00.000,VIN0"
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "week 1+2.csv").write_bytes(
        "\r\n".join([HEADER, valid_line, "", malformed_line]).encode("utf-8-sig")
    )
    imported_df = load_export_files(
        spark, "", store.root, csv_dir=str(tmp_path / "csv")
    )
    assert_same_rows(imported_df, [("week 1+2.csv", *reading(1))])
    assert_same_rows(store.read("MalformedLines"), [("week 1+2.csv", malformed_line)])

"""Test that streaming results are independent of micro-batch boundaries, restarts and replays."""

import json
import re
from contextlib import contextmanager
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from piecework.cli import jobs
from piecework.fleet import LAYOUT, TABLE_RULES
from piecework.functions import clock
from piecework.layout import Pieces
from piecework.operators.fragment import split
from piecework.operators.rebuild import rebuild
from piecework.plans import result_sql
from piecework.sources.pieces import read_pieces, save_pieces
from piecework.sources.store import Store
from piecework.sources.tables import SCHEMAS
from piecework.streaming import halves
from piecework.streaming.deletes import apply_deletes
from piecework.streaming.feed import enforce_unique_key, fragment_feed
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    at,
    get_partition_dates,
    create_feed_df,
    create_df,
    create_logs_df,
    measured,
    reading,
    write_tables,
)

STREAMING_JOBS = [name for name in jobs() if name.startswith("stream_")]
THREE_DAY_READINGS = [reading(1, 1440 * day) for day in range(3)]


class CrashingStore(Store):
    """Store that fails after committing the second micro-batch, before Spark checkpoints it."""

    @contextmanager
    def transaction(self, from_empty=False):
        with super().transaction(from_empty) as txn:
            yield txn
        if any(
            name.startswith("last_batch") and batch_id == 1
            for name, batch_id in txn.marks.items()
        ):
            raise OSError("connection lost")


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=3)
    )


def test_feed_appends_to_existing_pieces_and_deduplicates_late_redelivery(
    spark, store, tmp_path
):
    save_pieces(store, split(create_logs_df(spark, [reading(1)]), LAYOUT))
    first = (1, at(), reading(2))
    second = (2, at(days=30), reading(3))
    for messages in ([first], [second], [first, second]):
        create_feed_df(spark, messages).write.mode("append").parquet(
            str(tmp_path / "in")
        )
        stream_df = spark.readStream.schema(SCHEMAS["reading_feed"]).parquet(
            str(tmp_path / "in")
        )
        writer = fragment_feed(stream_df, store, TABLE_RULES, LAYOUT)
        writer.trigger(availableNow=True).start().awaitTermination()
    assert_same_rows(
        rebuild(read_pieces(store.snapshot(), LAYOUT)), map(reading, (1, 2, 3))
    )


def test_redelivered_delete_request_keeps_original_receipt(spark, store, tmp_path):
    save_pieces(store, split(create_logs_df(spark, [reading(1), reading(2)]), LAYOUT))
    request_df = create_df(
        spark, "delete_requests", [(7, "vehicle", None, None, "VIN000001", None, at())]
    )
    for _ in range(2):
        request_df.write.mode("append").parquet(str(tmp_path / "in"))
        stream_df = spark.readStream.schema(request_df.schema).parquet(
            str(tmp_path / "in")
        )
        apply_deletes(stream_df, store, LAYOUT).trigger(
            availableNow=True
        ).start().awaitTermination()
        assert_same_rows(store.read("Receipts"), [(7, 1, 1)])
        assert [row.vin for row in store.read("Diagnostic").collect()] == ["VIN000002"]


def run_available_now(df, base_dir, build_writer):
    df.write.parquet(str(base_dir / "in"))
    stream_df = df.sparkSession.readStream.schema(df.schema).parquet(
        str(base_dir / "in")
    )
    build_writer(stream_df).trigger(availableNow=True).start().awaitTermination()


def test_key_delete_reads_only_matching_date_partition(
    spark, store, tmp_path, daily_folders, opened_paths
):
    save_pieces(store, split(create_logs_df(spark, THREE_DAY_READINGS), LAYOUT))
    request = (7, "reading", "H1", "Diagnostic", "VIN000001", at(days=1), at())
    opened_paths.clear()
    requests_df = create_df(spark, "delete_requests", [request])
    run_available_now(
        requests_df, tmp_path, lambda stream_df: apply_deletes(stream_df, store, LAYOUT)
    )
    assert get_partition_dates(opened_paths) == {"2025-03-13"}
    assert_same_rows(store.read("Receipts"), [(7, 0, 1)])


def test_unique_key_check_reads_only_matching_date_partition(
    spark, store, tmp_path, daily_folders, opened_paths
):
    def build_writer(stream_df):
        writer = enforce_unique_key(
            stream_df,
            create_logs_df(spark, THREE_DAY_READINGS),
            store,
            TABLE_RULES,
            "ts",
        )
        opened_paths.clear()
        return writer

    run_available_now(
        create_feed_df(
            spark, [(1, at(), THREE_DAY_READINGS[1]), (2, at(), reading(2, 1440))]
        ),
        tmp_path,
        build_writer,
    )
    assert get_partition_dates(opened_paths) == {"2025-03-13"}
    assert_same_rows(store.read("Passed"), [(2, *reading(2, 1440))])


class FragmentStreamHarness:
    """Feed one file stream per column group with (vin, arrival minute) test records."""

    def __init__(self, spark, base_dir, build_writer):
        self.spark, self.folder = spark, base_dir
        stream_dfs = {}
        for group in LAYOUT.group_names:
            (base_dir / group).mkdir()
            schema = SCHEMAS[f"{group.lower()}_pieces"]
            stream_dfs[group] = spark.readStream.schema(schema).parquet(
                str(base_dir / group)
            )
        self.writer = build_writer(Pieces(LAYOUT, stream_dfs)).trigger(
            availableNow=True
        )

    def deliver(self, operational=(), diagnostic=()):
        inputs_by_group = {
            "Operational": (operational, (50, 40, "Quay")),
            "Diagnostic": (diagnostic, (90,)),
        }
        for group, (arrivals, measures) in inputs_by_group.items():
            rows = [
                ("H1", at(), vin, *measures, at(minute)) for vin, minute in arrivals
            ]
            group_df = create_df(self.spark, f"{group.lower()}_pieces", rows)
            group_df.write.mode("append").parquet(str(self.folder / group))
        query = self.writer.start()
        query.awaitTermination()
        return query


def test_join_state_survives_restarts_and_evicts_expired_rows(spark, store, tmp_path):
    harness = FragmentStreamHarness(
        spark, tmp_path, lambda pieces: halves.pair_halves(pieces, store)
    )
    harness.deliver(operational=[("just in time", 0), ("too late", 0)])
    query = harness.deliver(
        operational=[("recent", 60)],
        diagnostic=[("just in time", 10), ("too late", 10.0001), ("newest", 61)],
    )
    assert_same_rows(
        store.read("Paired").select("vin", "completed_at"), [("just in time", at(10))]
    )
    # Only the last two rows remain in state. One is near a time bucket boundary, so both buckets hold it.
    assert json.loads(query.lastProgress.json)["stateOperators"][0]["numRowsTotal"] == 3


def test_rows_behind_watermark_are_recorded_and_state_uses_rocksdb(
    spark, store, tmp_path
):
    harness = FragmentStreamHarness(
        spark, tmp_path, lambda pieces: halves.pair_halves(pieces, store)
    )
    harness.deliver(
        operational=[("slow", 0), ("close", 0), ("a", 4)], diagnostic=[("b", 4)]
    )
    query = harness.deliver(
        diagnostic=[("slow", 1), ("on the mark", 3), ("close", 3.001)]
    )
    assert_same_rows(store.read("Paired").select("vin"), [("close",)])
    assert_same_rows(store.read("Late").select("vin"), [("slow",), ("on the mark",)])
    (state_metrics,) = json.loads(query.recentProgress[0].json)["stateOperators"]
    assert state_metrics["numRowsDroppedByWatermark"] > 0
    assert any(name.startswith("rocksdb") for name in state_metrics["customMetrics"])


def test_only_rows_near_known_batch_boundary_enter_join_state(spark, store, tmp_path):
    batch_boundaries = [(at(100) - datetime.min) // clock.MICROSECOND]
    harness = FragmentStreamHarness(
        spark,
        tmp_path,
        lambda pieces: halves.pair_halves(pieces, store, cuts=batch_boundaries),
    )
    early_arrivals = [(f"early {n}", n) for n in range(50)]
    query = harness.deliver(
        operational=[
            *early_arrivals,
            ("one near", 85),
            ("both near", 95),
            ("across", 91),
            ("last", 100),
        ],
        diagnostic=[
            *early_arrivals,
            ("one near", 95),
            ("both near", 96),
            ("too late", 90),
        ],
    )
    assert (
        json.loads(query.recentProgress[0].json)["stateOperators"][0]["numRowsUpdated"]
        == 6
    )
    harness.deliver(
        operational=[("too late", 100.001)], diagnostic=[("across", 101), ("last", 110)]
    )
    expected = [
        *early_arrivals,
        ("one near", 95),
        ("both near", 96),
        ("across", 101),
        ("last", 110),
    ]
    paired_df = store.read("Paired").select("vin", "completed_at")
    assert_same_rows(paired_df, [(vin, at(minute)) for vin, minute in expected])


def test_orphan_alerts_fire_after_other_stream_passes_deadline(spark, store, tmp_path):
    def get_alerted_vins():
        return sorted(row.vin for row in store.read("Alerts").collect())

    harness = FragmentStreamHarness(
        spark, tmp_path, lambda pieces: halves.alert_on_orphans(pieces, store)
    )
    harness.deliver(operational=[("lost", 0), ("lost", 0), ("slow", 0), ("last", 60)])
    harness.deliver(diagnostic=[("stray", 10)])
    assert get_alerted_vins() == ["stray"]
    harness.deliver(diagnostic=[("slow", 10), ("lost", 11)])
    assert get_alerted_vins() == ["lost", "lost", "lost", "stray"]
    assert [row.vin for row in store.read("Waiting").collect()] == ["last"]
    for _ in range(2):
        halves.flush_pending_alerts(store, LAYOUT)
        assert get_alerted_vins() == ["last", "lost", "lost", "lost", "stray"]


def test_orphan_alerts_shuffle_on_time_rows_only_once(
    spark, store, monkeypatch, nothing_is_small
):
    monkeypatch.setattr(
        halves,
        "into_store",
        lambda df, _store, _name, process_batch: (df, process_batch),
    )
    pieces = split(create_logs_df(spark, [reading(n) for n in range(1, 3001)]), LAYOUT)
    arrival_time = F.col("ts") + F.make_dt_interval(
        mins=F.substring("vin", 4, 6).cast("int")
    )
    group_dfs = pieces.map(lambda df: df.withColumn("stored_at", arrival_time)).frames
    group_dfs["Diagnostic"] = group_dfs["Diagnostic"].where("vin != 'VIN000007'")
    batch_df, process_batch = halves.alert_on_orphans(Pieces(LAYOUT, group_dfs), store)
    with measured(spark) as metrics, store.transaction() as txn:
        process_batch(txn, batch_df)
    assert_same_rows(
        store.read("Alerts"), [("H1_Diagnostic", "VIN000007", at(), at(17))]
    )
    assert metrics.shuffled_rows < 1.2 * batch_df.count()

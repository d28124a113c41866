from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from piecework.plans.loading import snapshot_table
from piecework.sources import scratch
from piecework.sources.periods import TimePartitioning
from piecework.sources.store import ConcurrentWriteError, Store
from tests.support import (
    assert_same_rows,
    at,
    list_data_files,
    create_df,
    get_test_data_dir,
)

SCHEMA = "part string, n int"
ROWS = [("a", 1), ("a", 2), ("b", 3), ("b", 3)]


@pytest.fixture
def table(spark, store):
    return store.save("t", create_df(spark, SCHEMA, ROWS), partition_by=["part"])


def test_table_can_be_overwritten_by_query_on_itself(store, table):
    store.save("t", table.where("part <> 'a'"), partition_by=["part"])
    assert_same_rows(store.read("t"), ROWS[2:])
    assert_same_rows(table, ROWS)
    assert_same_rows(store.snapshot(version=1).read("t"), ROWS)


def test_failed_write_rolls_back_transaction(store, table):
    failing_df = table.withColumn(
        "n", F.when(F.col("n") < 3, 0).otherwise(F.raise_error("lost disk"))
    )
    with pytest.raises(Exception, match="lost disk"), store.transaction() as txn:
        txn.replace("other", table)
        txn.replace("t", failing_df)
        txn.marks["done"] = True
    snapshot = store.snapshot()
    assert (snapshot.version, snapshot.table_names, snapshot.marks) == (1, ["t"], {})
    assert_same_rows(snapshot.read("t"), ROWS)


def test_uncommitted_changes_are_visible_only_inside_transaction(store, table):
    with store.transaction() as txn:
        txn.append("t", table)
        assert (txn.read("t").count(), store.read("t").count()) == (8, 4)
    assert store.read("t").count() == 8


def test_concurrent_write_rejects_later_commit(store, table):
    with pytest.raises(ConcurrentWriteError), store.transaction() as stale_txn:
        stale_txn.append("t", table)
        store.save("t", table.where("n = 1"))
    assert_same_rows(store.read("t"), ROWS[:1])


@pytest.mark.parametrize("partition_by", [[], ["part"]])
def test_empty_table_preserves_schema(spark, store, partition_by):
    saved_df = store.save("t", create_df(spark, SCHEMA, []), partition_by)
    assert (saved_df.dtypes, saved_df.count()) == (
        [("part", "string"), ("n", "int")],
        0,
    )


def test_special_partition_values_round_trip(spark, tmp_path):
    values = [
        "",
        None,
        " ",
        "007",
        "a/b",
        "é%2F*",
        "~41",
        "_x",
        "__HIVE_DEFAULT_PARTITION__",
        "a\n",
    ]
    rows = [(value, n) for n, value in enumerate(values)]
    store = Store(spark, str(tmp_path / "root with spaces"))
    assert_same_rows(store.save("t", create_df(spark, SCHEMA, rows), ["part"]), rows)
    with store.transaction() as txn:
        assert_same_rows(
            txn.delete("t", create_df(spark, "n int", [(5,)])), [rows.pop(5)]
        )
    assert_same_rows(store.read("t"), rows)


def test_single_key_delete_rewrites_only_one_partition(
    spark, store, configure, daily_folders, opened_paths
):
    rows = [(f"H{n % 2}", at(days=n // 200), n) for n in range(1000)]
    schema = "part string, ts timestamp_ntz, n int"
    configure({"spark.sql.files.maxRecordsPerFile": "1"})
    initial_files = set(
        store.save(
            "t", create_df(spark, schema, rows), ["part"], time="ts"
        ).inputFiles()
    )
    configure({"spark.sql.files.maxRecordsPerFile": "0"})
    opened_paths.clear()
    with store.transaction() as txn:
        txn.delete(
            "t", create_df(spark, schema, [rows[0], rows[0], (None, None, None)])
        )

    (opened_path,) = opened_paths
    assert opened_path.endswith("/part=H0/first_day=2025-03-12")
    assert (len(initial_files), len(initial_files & list_data_files(store, "t"))) == (
        1000,
        900,
    )
    assert all(
        path.stat().st_size < 1500 for path in Path(store.root).glob("_versions/*.json")
    )
    assert_same_rows(store.read("t"), rows[1:])


def test_read_near_prunes_partitions_by_available_key_columns(
    spark, store, daily_folders
):
    rows = [(part, time) for part in ("a", None) for time in (at(), at(days=1), None)]
    store.save(
        "t",
        create_df(spark, "part string, ts timestamp_ntz", rows),
        ["part"],
        time="ts",
    )

    def read_pruned(schema, *keys):
        return store.snapshot().read_near("t", create_df(spark, schema, keys))

    assert_same_rows(read_pruned("part string", (None,), ("unknown",)), rows[3:])
    assert_same_rows(read_pruned("ts timestamp_ntz", (at(hours=15.9),)), rows[::3])
    assert_same_rows(read_pruned("other int", (1,)), rows)
    assert read_pruned("part string").isEmpty()


@pytest.mark.parametrize(
    "rows, days, lengths",
    [
        (0, 1, [1]),
        (200_000, 4, [1]),
        (10**5, 28, range(6, 9)),
        (10**5, 10**4, range(2000, 3000)),
    ],
)
def test_time_partitioning_is_daily_unless_partitions_are_too_small(
    spark, rows, days, lengths
):
    dates_df = spark.range(rows).select(
        F.expr(f"date_from_unix_date(id % {days}) AS ts")
    )
    assert TimePartitioning.fit(dates_df, "ts").days in lengths


def test_latest_version_is_correct_for_any_history_length(store):
    for version in range(10):
        assert store.latest_version() == version
        with store.transaction():
            pass


def test_transaction_from_empty_drops_existing_tables_but_keeps_files(store, table):
    with store.transaction(from_empty=True) as txn:
        txn.replace("other", table)
    assert store.snapshot().table_names == ["other"]
    assert_same_rows(table, ROWS)


def test_unused_folders_lists_paths_unreferenced_by_retained_versions(
    spark, store, table
):
    initial_dir_a, initial_dir_b = store.snapshot().folders("t")
    assert store.unused_folders() == []
    with store.transaction() as txn:
        txn.delete("t", create_df(spark, SCHEMA, ROWS[:1]))
    assert (store.unused_folders(keep_versions=2), store.unused_folders()) == (
        [],
        [initial_dir_a],
    )
    store.save("t", table)
    assert initial_dir_b.removesuffix("/part=b") in store.unused_folders()


def test_discard_replaced_deletes_only_writes_from_same_store_instance(
    spark, store, table
):
    second_store = Store(spark, store.root)
    for _ in range(2):
        second_store.save("t", table.where("part = 'b'"), ["part"])
    second_store.discard_replaced()
    assert spark.read.parquet(f"{store.root}/t").count() == len(ROWS) + 2
    store.discard_replaced()
    assert_same_rows(
        spark.read.parquet(f"{store.root}/t").select("part", "n"), ROWS[2:]
    )


def test_overwritten_working_table_has_no_rows_from_dropped_fragment(spark, store):
    snapshot_table(spark, get_test_data_dir("sf0.001"), store.root)
    fragments_df = (
        spark.read.parquet(f"{store.root}/working").select("fragment_name").distinct()
    )
    assert_same_rows(fragments_df, zip(["H1", "H2", "H4"]))


def test_default_root_is_unique_path_under_checkpoint_dir(spark):
    assert Store(spark).root.startswith(scratch.get_checkpoint_dir(spark))
    assert Store(spark).root != Store(spark).root


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_scope_cleans_up_only_data_materialized_inside_it(spark):
    def exists_on_disk(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    outer_df = scratch.materialize(spark.range(3))
    with scratch.scope():
        inner_df = scratch.materialize(spark.range(3))
        assert exists_on_disk(inner_df)
    assert exists_on_disk(outer_df) and not exists_on_disk(inner_df)

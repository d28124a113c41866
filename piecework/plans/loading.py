"""Jobs that generate, validate, load and list readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from piecework.fleet import VALID_RANGES, LAYOUT, TABLE_RULES
from piecework.functions.hashing import DEFAULT_SEED
from piecework.layout import FRAGMENT_COL
from piecework.operators.constraints import count_violations, profile_value_ranges
from piecework.operators.fragment import count_rows, split
from piecework.operators.keyed import union_all
from piecework.operators.ordering import add_row_numbers
from piecework.sources import exports
from piecework.sources.generator import generate_readings
from piecework.sources.pieces import import_missing_groups
from piecework.sources.store import Store
from piecework.sources.tables import read_logs, read_table, resolve_row_count
from piecework.workflows import loading


def generate_logs(
    spark: SparkSession,
    data_dir: str | None = None,
    size: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate reproducible synthetic readings; ``size`` defaults to the source row count."""
    size = resolve_row_count(spark, data_dir, size)
    return generate_readings(spark, size, seed)


def count_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the source table."""
    return count_rows(read_logs(spark, data_dir), "original_record_count")


def list_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the whole source table in key order, with row numbers."""
    return add_row_numbers(read_logs(spark, data_dir), TABLE_RULES.key)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's violations of each source table constraint."""
    feed = read_table(spark, data_dir, "reading_feed")
    return count_violations(feed, TABLE_RULES, stored=read_logs(spark, data_dir))


def profile_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's measures per day: nulls, min/max and out-of-range sensor values."""
    feed = read_table(spark, data_dir, "reading_feed")
    messages = feed.select(
        loading.MESSAGE_ID, loading.received_day(), *VALID_RANGES
    ).distinct()
    profile = profile_value_ranges(messages, [loading.RECEIVED_DAY], VALID_RANGES)
    return profile.withColumnRenamed("row_count", "message_count")


def load_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each of the feed's batches atomically to a stored copy of the source."""
    store = _init_store_with_source(spark, data_dir, output_dir)
    return loading.load_batches(
        store, read_table(spark, data_dir, "reading_feed"), TABLE_RULES
    )


def load_with_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the feed's valid messages to a stored copy of the source and quarantine the rest."""
    store = _init_store_with_source(spark, data_dir, output_dir)
    return loading.load_messages(
        store, read_table(spark, data_dir, "reading_feed"), TABLE_RULES
    )


def upsert_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into a stored copy of the source, keeping the latest record per key."""
    store = _init_store_with_source(spark, data_dir, output_dir)
    return loading.upsert(
        store, read_table(spark, data_dir, "reading_feed"), TABLE_RULES
    )


def append_to_pieces(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each day's new readings to the source's pieces, atomically across column groups."""
    store = Store(spark, output_dir)
    import_missing_groups(store, split(read_logs(spark, data_dir), LAYOUT))
    return loading.append_by_day(
        store, read_table(spark, data_dir, "reading_feed"), TABLE_RULES, LAYOUT
    )


def load_export_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load a directory of CSV exports as a typed table and quarantine malformed lines.

    If ``csv_dir`` is omitted, the ``export_lines`` table is written out as files and loaded.
    """
    store = Store(spark, output_dir)
    if csv_dir is None:
        csv_dir = store.new_folder("exports")
        exports.write_lines(read_table(spark, data_dir, "export_lines"), csv_dir)
    valid_df, malformed_df = exports.parse_lines(
        exports.read_lines(spark, csv_dir), TABLE_RULES
    )
    with store.transaction() as txn:
        txn.replace("Imported", valid_df)
        txn.replace("MalformedLines", malformed_df)
    return txn.read("Imported")


def snapshot_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Snapshot a working table, drop fragment H3 from the working table, and aggregate both.

    The working table is overwritten with a result read from itself; the snapshot is unaffected.
    The working table's superseded files, written earlier in this run, are then deleted.
    """
    store = Store(spark, output_dir)
    partition_columns = [FRAGMENT_COL]
    working = store.save(
        "working", read_table(spark, data_dir, "operational_pieces"), partition_columns
    )
    with store.transaction() as txn:
        txn.replace("snapshot", working, partition_columns)
        txn.replace(
            "working", working.where(F.col(FRAGMENT_COL) != "H3"), partition_columns
        )
    store.discard_replaced()
    tables = (
        txn.read(name).withColumn("table_name", F.lit(name))
        for name in ("snapshot", "working")
    )
    return (
        union_all(tables)
        .groupBy("table_name", FRAGMENT_COL)
        .agg(F.count("*").alias("record_count"), F.sum("speed").alias("speed_sum"))
    )


def _init_store_with_source(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Store:
    store = Store(spark, output_dir)
    store.adopt(loading.SOURCE, read_logs(spark, data_dir), time="ts")
    return store

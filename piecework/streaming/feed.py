"""Streaming jobs that process the feed of incoming readings.

None of them uses a watermark: a reading may arrive weeks late or have a wrong timestamp and must
still be handled correctly. Previously seen records are looked up in the stored tables, which
already contain them, so no streaming state accumulates on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from piecework.functions import clock
from piecework.layout import FRAGMENT_COL, STORED_AT_COL, Layout
from piecework.operators.fragment import fragment_for_key, split
from piecework.operators.keyed import (
    anti_join_large_table,
    first_per_key,
    last_per_key,
    union_all,
)
from piecework.rules import TableRules
from piecework.sources.pieces import append_pieces, read_pieces, stamped
from piecework.sources.scratch import broadcast_if_small, materialize
from piecework.sources.store import Snapshot, Store, Transaction
from piecework.streaming.sink import into_store
from piecework.workflows.loading import (
    ARRIVAL_ORDER,
    MESSAGE_ID,
    RECEIVED_DAY,
    received_day,
)

MESSAGES = "Messages"
UNROUTED = "Unrouted"
PASSED = "Passed"
EXISTING_KEYS = "ExistingKeys"
LATEST = "Latest"


def fragment_feed(
    feed_df: DataFrame, store: Store, rules: TableRules, layout: Layout
) -> DataStreamWriter:
    """Write each message once to its pieces, or to ``Unrouted`` if invalid or outside all ranges.

    ``Messages`` tracks processed messages for deduplication. Pieces created by this job include
    each row's ``message_id``; pieces already in the store keep their existing schema.
    """
    is_routable = rules.is_valid() & fragment_for_key(layout).isNotNull()
    reject_reason = F.when(rules.is_valid(), "uncovered").otherwise("invalid")

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        messages_df = materialize(
            batch_df.distinct().withColumn(RECEIVED_DAY, received_day())
        )
        if MESSAGES in txn:
            # A redelivered message keeps its received day, so Parquet can skip data for other days.
            batch_days = (
                day for (day,) in messages_df.select(RECEIVED_DAY).distinct().collect()
            )
            in_batch_days = F.col(RECEIVED_DAY).isin(
                [*map(clock.calendar_day, batch_days)]
            )
            processed_df = txn.read(MESSAGES).where(in_batch_days)
            messages_df = materialize(
                anti_join_large_table(messages_df, processed_df, [MESSAGE_ID])
            )
        routed_pieces = split(
            messages_df.where(is_routable), layout, shared=[MESSAGE_ID]
        )
        append_pieces(txn, routed_pieces.map(stamped), scattered=True)
        txn.append(
            UNROUTED,
            messages_df.where(~is_routable).withColumn("destination", reject_reason),
        )
        txn.append(MESSAGES, messages_df.select(MESSAGE_ID, RECEIVED_DAY))

    return into_store(feed_df, store, "fragment_feed", process_batch)


def read_routed_messages(snapshot: Snapshot, layout: Layout) -> DataFrame:
    """Reconstruct every message stored by ``fragment_feed``, along with its destination."""
    routed_df, *other_dfs = read_pieces(snapshot, layout).frames.values()
    for group_df in other_dfs:
        routed_df = routed_df.join(
            group_df.drop(*layout.piece_key, STORED_AT_COL), MESSAGE_ID
        )
    columns = [MESSAGE_ID, "destination", *layout.columns]
    routed_df = routed_df.withColumnRenamed(FRAGMENT_COL, "destination")
    return routed_df.select(*columns).union(snapshot.read(UNROUTED).select(*columns))


def enforce_unique_key(
    feed_df: DataFrame,
    existing_df: DataFrame,
    store: Store,
    rules: TableRules,
    time_col: str,
) -> DataStreamWriter:
    """Append to ``Passed`` the first valid message for each key not already in ``existing_df``.

    The existing keys are copied into the store once, on the first call. Both they and ``Passed``
    are partitioned by date on the key column ``time_col``, so a batch reads only the dates it needs.
    """
    store.adopt(EXISTING_KEYS, existing_df.select(*rules.key), time=time_col)

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        deduped_df = materialize(first_per_key(batch_df, rules.key, ARRIVAL_ORDER))
        table_names = (name for name in (EXISTING_KEYS, PASSED) if name in txn)
        seen_df = union_all(txn.read_near(name, deduped_df) for name in table_names)
        passed_df = anti_join_large_table(deduped_df, seen_df, rules.key).select(
            MESSAGE_ID, *rules.columns
        )
        txn.append(
            PASSED, passed_df, periods=txn.periods(EXISTING_KEYS), scattered=True
        )

    return into_store(
        feed_df.where(rules.is_valid()), store, "enforce_key", process_batch
    )


def track_latest(
    feed_df: DataFrame, store: Store, rules: TableRules, key_col: str, time_col: str
) -> DataStreamWriter:
    """Upsert the latest valid reading for each ``key_col`` value into ``Latest``.

    Readings timestamped after they were received are ignored. Existing and new rows are merged by
    taking the maximum, so the result is unaffected by processing order or duplicates.
    """
    order_cols = [time_col, *ARRIVAL_ORDER]

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        latest_df = last_per_key(batch_df, [key_col], order_cols)
        if LATEST in txn:
            updates_df = materialize(latest_df)
            current_df = txn.read(LATEST)
            lookup_df = broadcast_if_small(updates_df)
            candidates_df = current_df.join(
                lookup_df, key_col, "left_semi"
            ).unionByName(updates_df)
            latest_df = last_per_key(candidates_df, [key_col], order_cols).union(
                current_df.join(lookup_df, key_col, "left_anti")
            )
        txn.replace(LATEST, latest_df.select(*batch_df.columns))

    valid_df = feed_df.where(
        rules.is_valid() & (F.col(time_col) <= F.col("received_at"))
    )
    return into_store(valid_df, store, "track_latest", process_batch)

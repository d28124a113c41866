"""Load rows into the keyed source table and its pieces."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from piecework.functions import clock
from piecework.layout import FRAGMENT_COL, Layout
from piecework.operators import admission
from piecework.operators.constraints import enforce_constraints
from piecework.operators.fragment import (
    count_rows,
    fragment_counts,
    fragment_for_key,
    count_rows_per_piece,
    split,
    split_by_key_range,
)
from piecework.operators.keyed import (
    anti_join_large_table,
    first_per_key,
    tally,
    union_all,
)
from piecework.rules import TableRules
from piecework.sources.pieces import append_pieces, read_pieces, replace_pieces, stamped
from piecework.sources.scratch import broadcast_if_small, is_broadcastable, materialize
from piecework.sources.sieve import split_by_bloom_filter
from piecework.sources.store import Snapshot, Store, Transaction

SOURCE = "Source"
COUNTS = "Counts"
QUARANTINE = "Quarantine"
OUTCOMES = "Outcomes"
INTAKE = "Intake"

# Feed rows include these two columns. Rows with the same ID are duplicates of one message.
MESSAGE_ID = "message_id"
ARRIVAL_ORDER = ("received_at", MESSAGE_ID)
RECEIVED_DAY = "received_day"


def received_day() -> Column:
    return F.col("received_at").cast("date").alias(RECEIVED_DAY)


def split_and_store(
    txn: Transaction, source_df: DataFrame, layout: Layout, keep_source: bool
) -> None:
    """Write the source as pieces, and record row counts for the source, stored fragments and pieces."""
    if keep_source:
        txn.replace(SOURCE, source_df)
        source_df = txn.read(SOURCE)
    replace_pieces(txn, split(source_df, layout))
    pieces = read_pieces(txn, layout)
    counts_df = (
        count_rows(source_df)
        .select(F.lit(SOURCE).alias("table_name"), "record_count")
        .union(fragment_counts(pieces[layout.group_names[0]], layout))
        .union(count_rows_per_piece(pieces))
    )
    txn.replace(COUNTS, counts_df)


def load(store: Store, df: DataFrame, rules: TableRules) -> DataFrame:
    """Append rows to the source table, creating it if needed, and return the table.

    Raises ``ConstraintError`` and writes nothing if any row violates a constraint.
    """
    typed_df = df.select(
        *(F.col(field.name).cast(field.dataType) for field in rules.schema)
    )
    with store.transaction() as txn:
        enforce_constraints(
            typed_df, rules, txn.read_near(SOURCE, typed_df) if SOURCE in txn else None
        )
        txn.append(SOURCE, typed_df)
    return txn.read(SOURCE)


def load_batches(store: Store, feed_df: DataFrame, rules: TableRules) -> DataFrame:
    """Append or reject each batch in the feed atomically, and return the outcome per batch."""
    with store.transaction() as txn:
        existing_df = txn.read_near(SOURCE, feed_df)
        outcomes_df = materialize(
            admission.classify_batches(feed_df, existing_df, rules)
        )
        accepted_batches = broadcast_if_small(outcomes_df).where(
            F.col("outcome") == "accepted"
        )
        accepted_df = feed_df.join(
            accepted_batches, admission.BATCH_ID_COL, "left_semi"
        )
        txn.append(SOURCE, accepted_df, scattered=not is_broadcastable(outcomes_df))
    return outcomes_df


def load_messages(store: Store, feed_df: DataFrame, rules: TableRules) -> DataFrame:
    """Append valid messages, quarantine the rest with all columns, and return all outcomes to date.

    Messages processed by a previous run keep their original outcome.
    """
    with store.transaction() as txn:
        unprocessed_df = _filter_unprocessed_messages(feed_df, txn, OUTCOMES)
        existing_df = txn.read_near(SOURCE, feed_df)
        classified_df = materialize(
            admission.classify_rows(unprocessed_df, existing_df, rules, ARRIVAL_ORDER)
        )
        is_loaded = F.col("outcome") == "loaded"
        txn.append(SOURCE, classified_df.where(is_loaded), scattered=True)
        txn.append(QUARANTINE, classified_df.where(~is_loaded))
        txn.append(OUTCOMES, classified_df.select(MESSAGE_ID, *rules.key, "outcome"))
    return txn.read(OUTCOMES)


def upsert(store: Store, feed_df: DataFrame, rules: TableRules) -> DataFrame:
    """Upsert the latest valid message per key into the source table and quarantine invalid messages.

    Returns the full table with a ``merge_action`` column. Only partitions containing an updated row
    are rewritten, and almost all rows whose key is not in the feed avoid a shuffle.
    """
    key_cols = list(rules.key)
    with store.transaction() as txn:
        txn.append(
            QUARANTINE,
            admission.find_invalid_rows(
                _filter_unprocessed_messages(feed_df, txn, QUARANTINE), rules
            ),
        )
        existing_df = txn.read_near(SOURCE, feed_df)
        updates_df = materialize(
            admission.classify_upserts(feed_df, existing_df, rules, ARRIVAL_ORDER)
        )
        txn.delete(
            SOURCE,
            updates_df.where(F.col("merge_action") == "updated").select(*key_cols),
        )
        txn.append(SOURCE, updates_df, scattered=True)
    table_df = txn.read(SOURCE)
    actions_df = updates_df.select(*key_cols, "merge_action")
    if is_broadcastable(updates_df):
        merged_df = table_df.join(F.broadcast(actions_df), key_cols, "left")
    else:
        candidates_df, unmatched_df = split_by_bloom_filter(
            table_df, updates_df.select(*key_cols)
        )
        merged_df = union_all(
            [candidates_df.join(actions_df, key_cols, "left"), unmatched_df]
        )
    return merged_df.select(*rules.columns, "merge_action").fillna(
        {"merge_action": "unchanged"}
    )


def _filter_unprocessed_messages(
    feed_df: DataFrame, snapshot: Snapshot, processed_table: str
) -> DataFrame:
    """Deduplicate the feed and drop messages already recorded in ``processed_table``."""
    if processed_table not in snapshot:
        return feed_df.distinct()
    return anti_join_large_table(
        materialize(feed_df.distinct()), snapshot.read(processed_table), [MESSAGE_ID]
    )


def append_readings(
    store: Store, feed_df: DataFrame, rules: TableRules, layout: Layout
) -> None:
    """Atomically append the feed's new keys to all column groups without rewriting existing data."""
    with store.transaction() as txn:
        new_df = _select_new_readings(txn, feed_df, rules, layout)
        append_pieces(txn, split(new_df, layout).map(stamped), scattered=True)


def _select_new_readings(
    snapshot: Snapshot, feed_df: DataFrame, rules: TableRules, layout: Layout
) -> DataFrame:
    """Return the earliest valid message for each key that is in a key range and not yet in any piece."""
    eligible_df = feed_df.where(rules.is_valid() & fragment_for_key(layout).isNotNull())
    earliest_df = materialize(first_per_key(eligible_df, layout.key, ARRIVAL_ORDER))
    existing_df = union_all(
        snapshot.read_near(group, earliest_df) for group in layout.group_names
    )
    return anti_join_large_table(earliest_df, existing_df, layout.key)


def append_by_day(
    store: Store, feed_df: DataFrame, rules: TableRules, layout: Layout
) -> DataFrame:
    """Like ``append_readings``, but commit once per received day and return ``intake_history``.

    Days completed by a previous run are skipped unless they have new readings.
    """
    dated_df = feed_df.withColumn(RECEIVED_DAY, received_day())
    # The earliest message per key wins, so one lookup against the stored keys covers all days.
    new_df = _select_new_readings(store.snapshot(), dated_df, rules, layout)
    new_df = materialize(
        split_by_key_range(new_df, layout).repartitionByRange(RECEIVED_DAY, *layout.key)
    )
    days_df = dated_df.select(RECEIVED_DAY).distinct()
    day_fragments_df = days_df.withColumn(
        FRAGMENT_COL, F.explode(F.lit(layout.fragment_names))
    )
    counts_df = tally(
        {"added_count": new_df, "_slots": day_fragments_df},
        [RECEIVED_DAY, FRAGMENT_COL],
    )
    intake_df = materialize(counts_df.drop("_slots"))
    pending_df = intake_df
    if INTAKE in (snapshot := store.snapshot()):
        unprocessed_df = intake_df.join(
            snapshot.read(INTAKE), RECEIVED_DAY, "left_anti"
        )
        pending_df = unprocessed_df.unionByName(
            intake_df.where(F.col("added_count") > 0)
        )
    for (day,) in sorted(pending_df.select(RECEIVED_DAY).distinct().collect()):
        day_filter = F.col(RECEIVED_DAY) == clock.calendar_day(day)
        with store.transaction() as txn:
            append_pieces(txn, split(new_df.where(day_filter), layout).map(stamped))
            txn.append(INTAKE, intake_df.where(day_filter).coalesce(1))
    store.adopt(INTAKE, intake_df)
    return intake_history(store.snapshot(), layout)


def intake_history(snapshot: Snapshot, layout: Layout) -> DataFrame:
    """Return the number of readings added and the running stored total per day and fragment."""
    intake_df = snapshot.read(INTAKE)
    daily_counts = intake_df.groupBy(RECEIVED_DAY, FRAGMENT_COL).agg(
        F.sum("added_count").alias("added_count")
    )
    newest_first = Window.partitionBy(FRAGMENT_COL).orderBy(F.desc(RECEIVED_DAY))
    added_later = F.sum("added_count").over(newest_first) - F.col("added_count")
    current_counts = fragment_counts(snapshot.read(layout.group_names[0]), layout)
    return daily_counts.join(current_counts, FRAGMENT_COL).select(
        *daily_counts.columns,
        (F.col("record_count") - added_later).alias("total_count"),
    )

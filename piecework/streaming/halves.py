"""Streaming jobs on the rows written to each piece, passed as ``Pieces`` of streaming DataFrames.

Every row has a ``stored_at`` column with the time it was written to its piece.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from piecework.functions import clock
from piecework.functions.logic import all_of, any_of, verdict
from piecework.layout import (
    FRAGMENT_COL,
    GROUP_COL,
    STORED_AT_COL,
    Layout,
    Pieces,
    piece_name,
)
from piecework.operators.audit import MISSING_PIECE
from piecework.operators.keyed import replicate_rows, union_all
from piecework.operators.timeline import (
    asof_join_nearest,
    time_bucket,
    candidate_time_buckets,
)
from piecework.sources.periods import TimePartitioning
from piecework.sources.scratch import materialize
from piecework.sources.sieve import semi_join_keys
from piecework.sources.store import Store, Transaction
from piecework.streaming.sink import into_store

PAIRED = "Paired"
LATE = "Late"
WAITING = "Waiting"
ALERTS = "Alerts"
BALANCE = "HourlyBalance"

DEFAULT_MAX_WAIT = timedelta(minutes=10)

_STREAM_CLOCKS_KEY = "stream_clocks"
_PAIRING_CLOCKS_KEY = "pairing_clocks"
# Each fragment has 24 balance rows per day, so a month of data is still a small partition.
_BALANCE_PARTITIONING = TimePartitioning("hour_start", days=32)


def pair_halves(
    streams: Pieces,
    store: Store,
    max_wait: timedelta = DEFAULT_MAX_WAIT,
    watermark_delay: timedelta = timedelta(minutes=1),
    cuts: Sequence[int] | None = None,
) -> DataStreamWriter:
    """Join rows of two column groups arriving at most ``max_wait`` apart and append to ``Paired``.

    A buffered row is evicted from state once the watermark shows that it can no longer match. A row
    may lag the latest row of its stream by up to ``watermark_delay``. Rows behind the watermark of
    both streams are not joined; they are recorded in ``Late`` so a batch rebuild can recover them.
    Run with ``session.ROCKSDB_STATE_STORE_SETTINGS``, or all join state stays on the executor heap.

    Keeping a row in state costs far more than joining it. If both streams are ordered and in sync,
    and their batch boundaries are known, pass those as ``cuts``, in ``clock.to_micros`` units. Only
    rows within ``max_wait`` of a boundary then enter state; the rest have all their matches in the
    same micro-batch and are joined there.
    """
    layout = streams.layout
    pairs_df = _pairs(streams, max_wait, watermark_delay, cuts, of_waiting=True)
    metadata_cols = [GROUP_COL, *layout.piece_key, STORED_AT_COL]
    passthrough_cols = (
        metadata_cols if cuts is None else [*metadata_cols, *layout.measures]
    )
    arrivals_df = streams.stacked(STORED_AT_COL).select(*passthrough_cols)

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        batch_df, is_pair = materialize(batch_df), F.col(GROUP_COL).isNull()
        txn.append(PAIRED, batch_df.where(is_pair).select(*pairs_df.columns))
        if cuts is not None:
            group_dfs = {
                group.name: batch_df.where(F.col(GROUP_COL) == group.name).select(
                    *metadata_cols, *group.columns
                )
                for group in layout.groups
            }
            batch_pairs_df = _pairs(
                Pieces(layout, group_dfs),
                max_wait,
                watermark_delay,
                cuts,
                of_waiting=False,
            )
            txn.append(PAIRED, batch_pairs_df)
        batch_arrivals_df = batch_df.where(~is_pair).select(*metadata_cols)
        txn.append(
            LATE, _find_late_rows(txn, batch_arrivals_df, layout, watermark_delay)
        )

    # Spark only counts rows dropped by the watermark, so union in all input keys to identify them.
    return into_store(
        union_all([pairs_df, arrivals_df]), store, "pair_halves", process_batch
    )


def _pairs(
    pieces: Pieces,
    max_wait: timedelta,
    watermark_delay: timedelta,
    cuts: Sequence[int] | None,
    of_waiting: bool,
) -> DataFrame:
    """Join the two column groups on their key within ``max_wait``.

    With ``of_waiting``, return the pairs in which both rows may have to wait for another batch.
    Otherwise, return all remaining pairs.
    """
    layout = pieces.layout
    left_group, right_group = layout.group_names
    arrival_time = F.col(STORED_AT_COL)

    def needs_state(side: str) -> Column:
        if cuts is None:
            return F.lit(True)
        event_micros = F.unix_micros(f"_{side}_time")
        max_wait_micros = max_wait // clock.MICROSECOND
        boundaries = F.lit(list(cuts)).cast("array<long>")
        return F.exists(
            boundaries,
            lambda boundary: F.abs(event_micros - boundary) <= max_wait_micros,
        )

    def prepare_join_side(side: str, group: str, bucket: Column) -> DataFrame:
        # Watermarks need a zoned timestamp after 1970. Only differences matter, so any epoch works.
        event_time = F.timestamp_micros(clock.to_micros(arrival_time)).alias(
            f"_{side}_time"
        )
        df = pieces[group].select("*", event_time)
        if of_waiting:
            df = df.withWatermark(
                f"_{side}_time", _format_interval(watermark_delay)
            ).where(needs_state(side))
        else:
            df = df.withColumn(f"_{side}_waits", needs_state(side))
        return df.select("*", bucket.alias("_period")).alias(side)

    # Adding an arrival time bucket to the join key spreads a hot key across many tasks.
    left_df = prepare_join_side("left", left_group, time_bucket(arrival_time, max_wait))
    right_df = prepare_join_side(
        "right", right_group, F.explode(candidate_time_buckets(arrival_time, max_wait))
    )
    join_keys = [*layout.piece_key, "_period"]
    keys_match = all_of(
        F.col(f"left.{name}") == F.col(f"right.{name}") for name in join_keys
    )
    tolerance = F.expr(f"INTERVAL {_format_interval(max_wait)}")
    within_tolerance = F.col("_right_time").between(
        F.col("_left_time") - tolerance, F.col("_left_time") + tolerance
    )
    joined_df = left_df.join(right_df, keys_match & within_tolerance)
    if not of_waiting:
        joined_df = joined_df.where(~(F.col("_left_waits") & F.col("_right_waits")))
    return joined_df.select(
        *(
            f"left.{name}" if name in join_keys else name
            for name in (FRAGMENT_COL, *layout.columns)
        ),
        F.greatest(f"left.{STORED_AT_COL}", f"right.{STORED_AT_COL}").alias(
            "completed_at"
        ),
    )


def _find_late_rows(
    txn: Transaction, arrivals_df: DataFrame, layout: Layout, watermark_delay: timedelta
) -> DataFrame:
    """Return the batch's rows that the join dropped as late, and advance the tracked watermark.

    The watermark lags the slower stream by ``watermark_delay``, at millisecond precision. Spark
    applies it to late rows starting two batches after the one that advanced it.
    """
    initial_state = {
        "newest": dict.fromkeys(layout.group_names, 0),
        "in_force": -1,
        "next": -1,
    }
    state = txn.marks.setdefault(_PAIRING_CLOCKS_KEY, initial_state)
    event_micros = clock.to_micros(F.col(STORED_AT_COL))
    late_df = arrivals_df.where(event_micros <= state["in_force"])
    for group, max_micros in (
        arrivals_df.groupBy(GROUP_COL).agg(F.max(event_micros)).collect()
    ):
        state["newest"][group] = max(state["newest"][group], max_micros // 1000 * 1000)
    watermark = min(state["newest"].values()) - watermark_delay // clock.MICROSECOND
    state.update(in_force=state["next"], next=watermark)
    return late_df


def _format_interval(duration: timedelta) -> str:
    return f"{duration.total_seconds():f} seconds"


def alert_on_orphans(
    streams: Pieces, store: Store, max_wait: timedelta = DEFAULT_MAX_WAIT
) -> DataStreamWriter:
    """Append to ``Alerts`` each row with no match in the other column group within ``max_wait``.

    Each of the two streams must be ordered by ``stored_at``; one may lag the other. A row stays in
    ``Waiting`` until the other stream passes its deadline. That table is used instead of a stateful
    outer join, which would pair all duplicates of a key and could not be flushed at the end.
    """
    layout = streams.layout
    metadata_cols = [GROUP_COL, *layout.piece_key, STORED_AT_COL]
    first_group, second_group = layout.group_names
    tracking_cols = {
        "awaited": F.when(F.col(GROUP_COL) == first_group, second_group).otherwise(
            first_group
        ),
        "due_at": F.col(STORED_AT_COL) + F.lit(max_wait),
        "unpaired": F.lit(1).cast("long"),
    }

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        pending_df = (
            batch_df.unionByName(txn.read(WAITING)) if WAITING in txn else batch_df
        )
        is_overdue = _is_overdue(_advance_clocks(txn, batch_df))
        irregular_keys_df = materialize(
            _find_irregular_keys(pending_df, layout, max_wait)
        )
        grouped = semi_join_keys(pending_df, irregular_keys_df).groupBy(
            *metadata_cols, "awaited", "due_at"
        )
        candidates_df = materialize(grouped.agg(F.sum("unpaired").alias("unpaired")))
        checked_df = _mark_paired(candidates_df, layout, max_wait)
        paired_df = pending_df.join(
            irregular_keys_df, layout.piece_key, "left_anti"
        ).withColumn("unpaired", F.lit(0))
        txn.append(ALERTS, _build_alerts(checked_df.where(is_overdue), layout))
        txn.replace(WAITING, checked_df.unionByName(paired_df).where(~is_overdue))

    arrivals_df = (
        streams.stacked(STORED_AT_COL).select(*metadata_cols).withColumns(tracking_cols)
    )
    return into_store(arrivals_df, store, "alert_on_orphans", process_batch)


def _find_irregular_keys(
    rows: DataFrame, layout: Layout, max_wait: timedelta
) -> DataFrame:
    """Return the keys that are missing from a group or whose rows span more than ``max_wait``."""
    first_group_count = F.count_if(F.col(GROUP_COL) == layout.group_names[0])
    within_max_wait = F.max(STORED_AT_COL) - F.min(STORED_AT_COL) <= F.lit(max_wait)
    is_regular = (
        first_group_count.between(1, F.count("*") - 1) & within_max_wait
    ).alias("is_usual")
    return (
        rows.groupBy(*layout.piece_key)
        .agg(is_regular)
        .where("NOT is_usual")
        .drop("is_usual")
    )


def _mark_paired(rows: DataFrame, layout: Layout, max_wait: timedelta) -> DataFrame:
    """Set ``unpaired`` to 0 for rows that have a match within ``max_wait``."""
    candidates_df = rows.select(
        F.col(GROUP_COL).alias("awaited"), *layout.piece_key, STORED_AT_COL
    )
    joined_df = asof_join_nearest(
        rows, candidates_df, ["awaited", *layout.piece_key], STORED_AT_COL, max_wait
    )
    unpaired_count = F.when(
        F.coalesce("earlier", "later").isNull(), F.col("unpaired")
    ).otherwise(0)
    return joined_df.withColumn("unpaired", unpaired_count).select(*rows.columns)


def flush_pending_alerts(store: Store, layout: Layout) -> None:
    """Emit alerts for all pending unmatched rows. Call only once the streams have ended for good."""
    with store.transaction() as txn:
        pending_df = txn.read(WAITING)
        txn.append(ALERTS, _build_alerts(pending_df, layout))
        txn.create(WAITING, pending_df.schema)


def _advance_clocks(txn: Transaction, rows: DataFrame) -> dict[str, str]:
    """Update and return each stream's high-water mark, which is committed with the transaction."""
    high_water_marks = txn.marks.setdefault(_STREAM_CLOCKS_KEY, {})
    for group, max_stored_at in (
        rows.groupBy(GROUP_COL).agg(F.max(STORED_AT_COL)).collect()
    ):
        high_water_marks[group] = max(
            high_water_marks.get(group, ""), max_stored_at.isoformat()
        )
    return high_water_marks


def _is_overdue(high_water_marks: dict[str, str]) -> Column:
    """Return whether the stream a row is waiting on has passed the row's deadline."""
    return any_of(
        (F.col("awaited") == group)
        & (F.col("due_at") < clock.timestamp_ntz_lit(datetime.fromisoformat(latest_ts)))
        for group, latest_ts in high_water_marks.items()
    )


def _build_alerts(expired_df: DataFrame, layout: Layout) -> DataFrame:
    missing_piece = piece_name(F.col("awaited")).alias(MISSING_PIECE)
    return replicate_rows(
        expired_df.select(missing_piece, *layout.key, "due_at", "unpaired"), "unpaired"
    )


def balance_hours(
    streams: Pieces, store: Store, time: str, deadline: timedelta = timedelta(hours=2)
) -> DataStreamWriter:
    """Upsert each piece's on-time row count per hour of ``time`` into ``HourlyBalance``.

    A row stored ``deadline`` or more after the start of its hour counts as late. There is no
    watermark, so no row is ever dropped; the state holds one row per fragment and hour.
    """
    hour_start = clock.truncate_to_hour(F.col(time))
    is_late = F.col(STORED_AT_COL) >= hour_start + F.lit(deadline)
    count_cols = {
        f"{group.lower()}_count": group for group in streams.layout.group_names
    }
    hourly_df = (
        streams.stacked(STORED_AT_COL)
        .groupBy(FRAGMENT_COL, hour_start.alias("hour_start"))
        .agg(
            *(
                F.count_if(~is_late & (F.col(GROUP_COL) == g)).alias(name)
                for name, g in count_cols.items()
            ),
            F.count_if(is_late).alias("late_count"),
        )
        .select("*", verdict(F.least(*count_cols) == F.greatest(*count_cols)))
    )

    def upsert_batch(txn: Transaction, batch_df: DataFrame) -> None:
        if BALANCE in txn:
            batch_df = materialize(batch_df)
            txn.delete(BALANCE, batch_df.select(FRAGMENT_COL, "hour_start"))
        txn.append(BALANCE, batch_df, periods=_BALANCE_PARTITIONING, scattered=True)

    return into_store(hourly_df, store, "balance_hours", upsert_batch).outputMode(
        "update"
    )

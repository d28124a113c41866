"""Pieces in a ``Store``: one table per column group, partitioned by fragment and date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from piecework.layout import FRAGMENT_COL, STORED_AT_COL, Layout, Pieces
from piecework.sources.periods import TimePartitioning
from piecework.sources.store import Snapshot, Store, Transaction

STORED_DAY = "stored_day"


def read_pieces(snapshot: Snapshot, layout: Layout) -> Pieces:
    """Read all pieces from a single snapshot."""
    return Pieces(
        layout, {group.name: snapshot.read(group.name) for group in layout.groups}
    )


def read_piece(snapshot: Snapshot, fragment: str, group: str) -> DataFrame:
    """Read one piece, scanning only its partitions. An empty piece retains its schema."""
    return (
        snapshot.read(group).where(F.col(FRAGMENT_COL) == fragment).drop(FRAGMENT_COL)
    )


def stamped(rows: DataFrame) -> DataFrame:
    """Set ``stored_at`` to the current time, for appending to pieces that track ingestion time."""
    return rows.withColumn(STORED_AT_COL, F.localtimestamp())


def choose_time_partitioning(pieces: Pieces) -> TimePartitioning | None:
    """Choose a time partitioning for the pieces, or ``None`` if the layout has no time column."""
    layout = pieces.layout
    return layout.time and TimePartitioning.fit(
        pieces[layout.group_names[0]], layout.time, [FRAGMENT_COL]
    )


def replace_pieces(txn: Transaction, pieces: Pieces, scattered: bool = False) -> None:
    """Overwrite the stored pieces. See ``Transaction.append`` for ``scattered``."""
    time_partitioning = choose_time_partitioning(pieces)
    for group, df in pieces:
        txn.create(group.name, df.schema, [FRAGMENT_COL], time_partitioning)
        txn.append(group.name, df, scattered=scattered)


def append_pieces(txn: Transaction, pieces: Pieces, scattered: bool = False) -> None:
    """Append rows to the stored pieces, creating any missing tables."""
    all_exist = all(group in txn for group in pieces.layout.group_names)
    time_partitioning = None if all_exist else choose_time_partitioning(pieces)
    for group, df in pieces:
        txn.append(
            group.name, df, [FRAGMENT_COL], time_partitioning, scattered=scattered
        )


def save_pieces(store: Store, pieces: Pieces) -> Pieces:
    """Overwrite all pieces in a single transaction and return the stored pieces."""
    with store.transaction() as txn:
        replace_pieces(txn, pieces)
    return read_pieces(txn, pieces.layout)


def read_pieces_or_default(store: Store, default_pieces: Pieces) -> Pieces:
    """Read each column group from the store, falling back to ``default_pieces`` if it is absent."""
    snapshot = store.snapshot()
    group_dfs = {
        g.name: snapshot.read(g.name) if g.name in snapshot else df
        for g, df in default_pieces
    }
    return Pieces(default_pieces.layout, group_dfs)


def import_missing_groups(
    store: Store, pieces: Pieces, daily_files: bool = False
) -> None:
    """Copy missing column groups into the store, leaving existing ones unchanged.

    With ``daily_files``, each piece is partitioned by ingestion date.
    """
    snapshot = store.snapshot()
    missing_groups = {
        group.name: df for group, df in pieces if group.name not in snapshot
    }
    if not missing_groups:
        return
    partition_cols = [FRAGMENT_COL, STORED_DAY] if daily_files else [FRAGMENT_COL]
    time_partitioning = None if daily_files else choose_time_partitioning(pieces)
    with store.transaction() as txn:
        for name, df in missing_groups.items():
            if daily_files:
                dated_df = df.withColumn(STORED_DAY, F.col(STORED_AT_COL).cast("date"))
                df = dated_df.hint("rebalance", *partition_cols)
            txn.replace(name, df, partition_cols, time_partitioning)

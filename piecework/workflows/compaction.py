"""Compact the small files produced by appends into fewer files sorted by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from piecework.layout import FRAGMENT_COL, GROUP_COL, PIECE_COL, Layout, piece_name
from piecework.operators.keyed import union_all
from piecework.sources.pieces import STORED_DAY, read_pieces
from piecework.sources.store import Snapshot, Store

TARGET_FILE_BYTES = 128 * 2**20
SMALL_FILE_BYTES = 2**20
# Each file is sorted by a single task, and rows take at least 10x their on-disk size in memory.
TARGET_FILE_ROWS = 3_000_000


def compute_file_stats(snapshot: Snapshot, layout: Layout) -> DataFrame:
    """Return the ``files`` and ``small_files`` counts and total ``bytes`` of each non-empty piece."""
    file_dfs = (
        snapshot.files(group).withColumn(GROUP_COL, F.lit(group))
        for group in layout.group_names
    )
    return (
        union_all(file_dfs)
        .groupBy(GROUP_COL, FRAGMENT_COL)
        .agg(
            F.count("*").alias("files"),
            F.count_if(F.col("file_size") < SMALL_FILE_BYTES).alias("small_files"),
            F.sum("file_size").alias("bytes"),
        )
    )


def compact(
    store: Store,
    layout: Layout,
    target_bytes: int = TARGET_FILE_BYTES,
    target_rows: int = TARGET_FILE_ROWS,
) -> Snapshot:
    """Rewrite each piece into files of about ``target_bytes``, range-partitioned by key.

    Files are also capped at roughly ``target_rows`` rows. The data itself is unchanged.
    A piece's file count never increases, and it decreases if at least two files were small.
    Time partitioning is preserved, so such a piece keeps at least one file per period.
    """
    max_files = F.col("files") - (F.col("small_files") > 1).cast("int")
    estimated_files = F.greatest(
        F.col("bytes") / target_bytes, F.col("count") / target_rows
    )
    target_files = F.least(F.ceil(estimated_files), max_files).alias("wanted")
    with store.transaction() as txn:
        row_counts = (
            read_pieces(txn, layout).stacked().groupBy(GROUP_COL, FRAGMENT_COL).count()
        )
        piece_stats = compute_file_stats(txn, layout).join(
            row_counts, [GROUP_COL, FRAGMENT_COL], "left"
        )
        plan = piece_stats.select(GROUP_COL, FRAGMENT_COL, target_files).collect()
        for group, df in read_pieces(txn, layout):
            group_plan = [row for row in plan if row[GROUP_COL] == group.name]
            multi_file_counts = {
                row[FRAGMENT_COL]: row.wanted for row in group_plan if row.wanted > 1
            }
            periods = txn.periods(group.name)
            range_cols = [periods.first_day(), *layout.key] if periods else layout.key
            txn.create(group.name, df.drop(STORED_DAY).schema, [FRAGMENT_COL], periods)
            small_df = df.where(~F.col(FRAGMENT_COL).isin(list(multi_file_counts)))
            # Use extra range partitions: hash partitioning could send several full-sized pieces to one task.
            single_file_df = small_df.repartitionByRange(
                2 * (len(group_plan) - len(multi_file_counts)) or 1, FRAGMENT_COL
            )
            txn.append(group.name, single_file_df, sort_by=layout.key)
            for fragment, num_files in multi_file_counts.items():
                piece_df = df.where(F.col(FRAGMENT_COL) == fragment)
                # Salt the key so that its duplicates can span multiple files.
                salted_df = piece_df.withColumn(
                    "_copy", F.monotonically_increasing_id()
                )
                repartitioned_df = salted_df.repartitionByRange(
                    num_files, *range_cols, "_copy"
                )
                txn.append(group.name, repartitioned_df, sort_by=layout.key)
    return txn


def build_compaction_report(
    before: Snapshot, after: Snapshot, layout: Layout
) -> DataFrame:
    """Return each compacted piece's row count, key count, key range and before/after file counts."""
    range_col = layout.range_column
    report_df = (
        read_pieces(after, layout)
        .stacked()
        .groupBy(piece_name(), *layout.key)
        .count()
        .groupBy(PIECE_COL)
        .agg(
            F.sum("count").alias("record_count"),
            F.count("*").alias("key_count"),
            F.min(range_col).alias(f"min_{range_col}"),
            F.max(range_col).alias(f"max_{range_col}"),
        )
    )
    for name, snapshot in {"files_before": before, "files_after": after}.items():
        file_counts = compute_file_stats(snapshot, layout).select(
            piece_name(), F.col("files").alias(name)
        )
        report_df = report_df.join(file_counts, PIECE_COL)
    return report_df

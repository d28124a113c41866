"""Check consistency between pieces without reading the source table.

An *orphan* is a row with no matching row in a sibling piece. A row lost from every column group
leaves no orphan and cannot be detected here; use ``compare`` for that.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from piecework.functions import clock
from piecework.functions.hashing import checksum_agg
from piecework.functions.logic import (
    all_of,
    any_of,
    bit_mask,
    explode_structs,
    make_struct,
)
from piecework.layout import (
    FRAGMENT_COL,
    GROUP_COL,
    ColumnGroup,
    Layout,
    Pieces,
    piece_name,
)
from piecework.operators.keyed import replicate_rows, tally, tally_colocated
from piecework.operators.rebuild import rebuilt_row_count
from piecework.sources.scratch import materialize

MISSING_PIECE = "missing_fragment"

# At one bit per slice the bitmap is 4 MB, small enough to broadcast regardless of table size.
MAX_SLICES = 2**25


def count_rows_per_key(pieces: Pieces, without: DataFrame | None = None) -> DataFrame:
    """Return one row per fragment and key, with its row count in each column group.

    ``without`` lists keys, each with its ``column_group`` and fragment, to treat as deleted.
    Functions built on these key counts also accept it, to allow a dry run of a deletion.
    """
    if without is None:
        count_fn = tally_colocated if pieces.colocated else tally
        return count_fn(
            {group.count_column: df for group, df in pieces}, pieces.layout.piece_key
        )
    remaining_counts = _key_counts_after_deletion(pieces, without).drop(
        "rebuilt_before"
    )
    return remaining_counts.where(any_of(map(holds, pieces.layout.groups)))


def _key_counts_after_deletion(pieces: Pieces, deleted_keys: DataFrame) -> DataFrame:
    """Return key counts with ``deleted_keys`` zeroed, plus each key's ``rebuilt_before`` row count."""
    layout = pieces.layout
    stored_dfs = {group.count_column: df for group, df in pieces}
    deleted_dfs = {
        f"_listed_{g.count_column}": deleted_keys.where(F.col(GROUP_COL) == g.name)
        for g, _ in pieces
    }
    remaining_counts = (
        F.when(F.col(f"_listed_{name}") > 0, 0).otherwise(F.col(name)).alias(name)
        for name in stored_dfs
    )
    key_counts = (tally_colocated if pieces.colocated else tally)(
        stored_dfs | deleted_dfs, layout.piece_key
    )
    return key_counts.select(
        *layout.piece_key,
        *remaining_counts,
        rebuilt_row_count(layout).alias("rebuilt_before"),
    )


def preview_deletion(pieces: Pieces, deleted_keys: DataFrame) -> DataFrame:
    """Return each fragment's rebuilt row count before and after deleting ``deleted_keys``.

    Both come from a single pass over the key counts. ``losses`` contains the rows that
    ``loss_summary`` would return for the fragment after the deletion.
    """
    layout = pieces.layout
    losses = (
        make_struct(
            missing_fragment=piece_name(F.lit(group.name)),
            error_type=_format_error_type(group),
            error_count=F.sum(_orphan_count(layout, group)),
        )
        for group in layout.groups
    )
    return (
        _key_counts_after_deletion(pieces, deleted_keys)
        .groupBy(FRAGMENT_COL)
        .agg(
            F.sum("rebuilt_before").alias("rebuilt_before"),
            F.sum(rebuilt_row_count(layout)).alias("rebuilt_after"),
            F.filter(F.array(*losses), lambda loss: loss["error_count"] > 0).alias(
                "losses"
            ),
        )
    )


def holds(group: ColumnGroup) -> Column:
    """Return a predicate on key counts that is true if ``group`` contains the key."""
    return F.col(group.count_column) > 0


def is_complete(layout: Layout) -> Column:
    """Return a predicate on key counts that is true if every group contains the key."""
    return all_of(map(holds, layout.groups))


def count_rebuilt_rows(pieces: Pieces, without: DataFrame | None = None) -> DataFrame:
    """Return one row with the rebuilt table's ``record_count``, without running the rebuild."""
    total = F.coalesce(F.sum(rebuilt_row_count(pieces.layout)), F.lit(0))
    return count_rows_per_key(pieces, without).agg(total.alias("record_count"))


def find_losses(pieces: Pieces, without: DataFrame | None = None) -> DataFrame:
    """Return one row per key and piece it is missing from, with its orphan count as ``error_count``."""
    return find_losses_from_counts(count_rows_per_key(pieces, without), pieces.layout)


def find_losses_from_counts(key_counts: DataFrame, layout: Layout) -> DataFrame:
    """Compute the result of ``find_losses`` from precomputed key counts."""
    return (
        key_counts.where(~is_complete(layout))
        .select(
            *layout.piece_key,
            explode_structs(
                _build_loss_struct(layout, group) for group in layout.groups
            ),
        )
        .where(F.col("error_count").isNotNull())
    )


def _build_loss_struct(layout: Layout, missing_group: ColumnGroup) -> Column:
    """Build the loss record for a key missing from a group, based on the first group containing it."""
    present_group_name = F.coalesce(*(F.when(holds(g), g.name) for g in layout.groups))
    return make_struct(
        error_type=_format_error_type(missing_group),
        missing_fragment=piece_name(F.lit(missing_group.name)),
        missing_column=missing_group.caption or ", ".join(missing_group.columns),
        description=F.concat(
            present_group_name,
            F.lit(
                f" record exists, but matching {missing_group.name} record is missing."
            ),
        ),
        error_count=_orphan_count(layout, missing_group),
    )


def _format_error_type(missing_group: ColumnGroup) -> str:
    return f"Missing {missing_group.name} Record"


def _orphan_count(layout: Layout, missing_group: ColumnGroup) -> Column:
    """Given key counts, return the orphan count for a key absent from ``missing_group``, else null."""
    first_nonzero_count = F.coalesce(
        *(F.when(holds(g), F.col(g.count_column)) for g in layout.groups)
    )
    return F.when(~holds(missing_group), first_nonzero_count)


def orphan_report_row_count(layout: Layout) -> Column:
    """Given key counts, return the number of rows in the orphan report for each key."""
    return sum(
        F.coalesce(_orphan_count(layout, group), F.lit(0)) for group in layout.groups
    )


def orphan_report(pieces: Pieces, without: DataFrame | None = None) -> DataFrame:
    """Return one row per orphan and piece missing its match, with the key, piece and columns."""
    return replicate_rows(find_losses(pieces, without), "error_count")


def filter_mismatched_slices(pieces: Pieces, slice_exprs: Sequence[Column]) -> Pieces:
    """Keep only the slices whose keys differ between groups. The result includes every orphan.

    A slice is the rows of a fragment with equal values for the key expressions ``slice_exprs``,
    identified by a hash modulo ``MAX_SLICES``. Sums of key hashes are aggregated map-side and
    compared per slice. A broadcast bitmap of the mismatched slices then filters rows during the
    scan, so rows of consistent slices are never shuffled.
    """
    layout = pieces.layout
    slice_id = F.pmod(F.xxhash64(FRAGMENT_COL, *slice_exprs), F.lit(MAX_SLICES))
    checksums = (
        pieces.stacked()
        .groupBy(GROUP_COL, slice_id.alias("_slice"))
        .agg(checksum_agg(layout.piece_key))
    )
    is_healthy = (F.count("*") == len(layout.groups)) & (
        F.min("digest") == F.max("digest")
    )
    bitmap = (
        checksums.withColumn("digest", F.xxhash64("digest"))
        .groupBy("_slice")
        .agg(is_healthy.alias("is_healthy"))
        .where("NOT is_healthy")
        .groupBy(F.shiftright("_slice", 6).alias("_word"))
        .agg(F.bit_or(bit_mask(F.col("_slice"))).alias("_damaged"))
    )
    in_word = F.shiftright(slice_id, 6) == F.col("_word")
    is_mismatched = in_word & (F.col("_damaged").bitwiseAND(bit_mask(slice_id)) != 0)
    broadcast_bitmap = F.broadcast(materialize(bitmap))
    return pieces.map(lambda df: df.join(broadcast_bitmap, is_mismatched, "left_semi"))


def loss_summary(losses: DataFrame) -> DataFrame:
    """Count orphans per missing piece and error type, from an orphan report or ``find_losses``."""
    orphan_count = (
        F.sum("error_count") if "error_count" in losses.columns else F.count("*")
    )
    return losses.groupBy(MISSING_PIECE, "error_type").agg(
        orphan_count.alias("error_count")
    )


def rank_by_orphan_count(
    losses: DataFrame, by: str, time_col: str, top_n: int = 10
) -> DataFrame:
    """Return each missing piece's ``top_n`` values of ``by`` by orphan count, with their time range."""
    totals = losses.groupBy(MISSING_PIECE, by).agg(
        F.sum("error_count").alias("error_count"),
        F.min(time_col).alias(f"first_{time_col}"),
        F.max(time_col).alias(f"last_{time_col}"),
    )
    # Spark pushes the rank limit down into each task before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy(MISSING_PIECE).orderBy(F.desc("error_count"), by)
    )
    ranked_df = totals.select(
        MISSING_PIECE, rank.alias("loss_rank"), *totals.columns[1:]
    )
    return ranked_df.where(F.col("loss_rank") <= top_n)


def get_first_arrivals(pieces: Pieces, arrival_col: str) -> DataFrame:
    """Return an ``arrived`` struct per fragment and key, with each group's first arrival or null."""
    first_arrivals = {
        name: F.min(F.when(F.col(GROUP_COL) == name, F.col(arrival_col)))
        for name in pieces.layout.group_names
    }
    by_key = pieces.stacked(arrival_col).groupBy(*pieces.layout.piece_key)
    return by_key.agg(make_struct(**first_arrivals).alias("arrived"))


def compare_audits(
    pieces: Pieces, arrival_col: str, earlier_cutoff: datetime, later_cutoff: datetime
) -> DataFrame:
    """Classify each loss found at either cutoff as ``healed``, ``open`` or ``new`` at the later one.

    An audit as of a cutoff includes only the rows whose ``arrival_col`` is before it.
    """
    layout = pieces.layout

    def is_lost(group: ColumnGroup, cutoff: datetime) -> Column:
        has_arrived = {
            other: F.coalesce(
                F.col("arrived")[other.name] < clock.timestamp_ntz_lit(cutoff),
                F.lit(False),
            )
            for other in layout.groups
        }
        return any_of(has_arrived.values()) & ~has_arrived[group]

    def build_status_struct(group: ColumnGroup) -> Column:
        lost_before = is_lost(group, earlier_cutoff)
        lost_after = is_lost(group, later_cutoff)
        status = (
            F.when(lost_before & lost_after, "open")
            .when(lost_before, "healed")
            .when(lost_after, "new")
        )
        return make_struct(
            missing_fragment=piece_name(F.lit(group.name)), orphan_status=status
        )

    return (
        get_first_arrivals(pieces, arrival_col)
        .select(*layout.key, explode_structs(map(build_status_struct, layout.groups)))
        .where(F.col("orphan_status").isNotNull())
        .select(MISSING_PIECE, *layout.key, "orphan_status")
    )

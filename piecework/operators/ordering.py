"""Global row numbers and running totals without a single-partition window.

Rows are range-partitioned into blocks that are processed in parallel. Only one total per block
is collected, and each block is then offset by the totals of the preceding blocks. Partitioning
uses all ordering columns, so a skewed value in the first column spans many blocks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from piecework.sources.scratch import checkpoint

_BLOCK = "_block"


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str = "row_position",
    has_ties: bool = False,
) -> DataFrame:
    """Sort ``df`` ascending by ``order_by`` and prepend a 1-based row number column.

    Set ``has_ties`` when many rows may be equal on all ``order_by`` columns. This adds a
    tiebreaker so that those rows can also span multiple blocks.
    """
    if has_ties:
        with_tiebreaker = checkpoint(
            df.withColumn("_tie", F.monotonically_increasing_id())
        )
        return add_row_numbers(with_tiebreaker, [*order_by, "_tie"], output_col).drop(
            "_tie"
        )
    # IDs are consecutive within a partition. Checkpoint to keep them stable across retries.
    sorted_df = checkpoint(
        _range_partition(df, order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_id", F.monotonically_increasing_id())
    )
    block_stats = sorted_df.groupBy(_BLOCK).agg(F.count("*"), F.min("_id")).collect()
    row_offsets = _compute_block_offsets(
        {block: size for block, size, _ in block_stats}
    )
    id_offsets = {
        block: row_offsets[block] + 1 - first_id for block, _, first_id in block_stats
    }
    return sorted_df.select(
        (F.col("_id") + _lookup_by_block(id_offsets)).alias(output_col), *df.columns
    )


def add_running_totals(
    df: DataFrame, order_by: Sequence[str], value_exprs: Mapping[str, Column]
) -> DataFrame:
    """Add a cumulative sum column, including the current row, for each entry in ``value_exprs``.

    Values must be integers. Nulls are treated as 0.
    """
    running_window = (
        Window.partitionBy(_BLOCK)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    terms = {
        name: F.coalesce(term.cast("long"), F.lit(0))
        for name, term in value_exprs.items()
    }
    partitioned_df = checkpoint(_range_partition(df, order_by))
    sum_exprs = (F.sum(term).alias(name) for name, term in terms.items())
    block_totals = partitioned_df.groupBy(_BLOCK).agg(*sum_exprs).collect()

    def running_total(name: str) -> Column:
        offsets = _compute_block_offsets(
            {row[_BLOCK]: row[name] for row in block_totals}
        )
        return F.sum(terms[name]).over(running_window) + _lookup_by_block(offsets)

    return partitioned_df.withColumns(
        {name: running_total(name) for name in value_exprs}
    ).drop(_BLOCK)


def _range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    return df.repartitionByRange(*order_by).withColumn(_BLOCK, F.spark_partition_id())


def _compute_block_offsets(block_totals: Mapping[int, int]) -> dict[int, int]:
    blocks = sorted(block_totals)
    return dict(
        zip(blocks, accumulate((block_totals[block] for block in blocks), initial=0))
    )


def _lookup_by_block(values: Mapping[int, int]) -> Column:
    literals = (
        f"{values.get(block, 0)}L" for block in range(max(values, default=0) + 1)
    )
    return F.expr(f"array({', '.join(literals)})")[F.col(_BLOCK)]

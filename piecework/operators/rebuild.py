"""Rebuild a table by joining its pieces.

Rows match if they have the same key in sibling pieces. The fragment name is part of every join
key, so a single join covers all fragments and a misplaced row remains unmatched.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from piecework.functions.hashing import DEFAULT_SEED
from piecework.layout import FRAGMENT_COL, GROUP_COL, Layout, Pieces
from piecework.operators.keyed import replicate_rows
from piecework.session import get_shuffle_partitions
from piecework.sources.scratch import broadcast_if_small, materialize, row_count

HEAVY_KEY_THRESHOLD = 1_000
# Expected number of sampled rows for a key at the heavy-key threshold.
_HEAVY_KEY_SAMPLE_HITS = 10


def join_column_groups(pieces: Pieces) -> DataFrame:
    """Inner join all column groups on the piece key, keeping every column.

    The join shuffles on the full key, which distributes a high-volume vehicle evenly. Adaptive
    query execution splits the duplicates of a single hot key.
    """
    return reduce(
        lambda left, right: left.join(right, pieces.layout.piece_key),
        (df for _, df in pieces),
    )


def rebuild(pieces: Pieces, with_fragment: bool = False) -> DataFrame:
    """Rebuild the table from its pieces. Unmatched rows are dropped and duplicate keys fan out."""
    fragment_cols = [FRAGMENT_COL] if with_fragment else []
    return join_column_groups(pieces).select(*fragment_cols, *pieces.layout.columns)


def rebuild_skew_safe(
    pieces: Pieces, with_fragment: bool = False, heavy_copies: int = HEAVY_KEY_THRESHOLD
) -> DataFrame:
    """Like ``rebuild``, but handle keys that are heavily duplicated in several groups at once.

    Such keys have a small input but a very large join output, which adaptive query execution does
    not anticipate. Keys with roughly ``heavy_copies`` or more rows are detected by sampling and
    expanded across many tasks. Sampling affects only the query plan, not the result.
    """
    key = pieces.layout.piece_key
    sample = pieces.stacked().sample(
        min(1.0, _HEAVY_KEY_SAMPLE_HITS / heavy_copies), DEFAULT_SEED
    )
    heavy_counts = (
        sample.groupBy(GROUP_COL, *key)
        .count()
        .where(2 * F.col("count") >= _HEAVY_KEY_SAMPLE_HITS)
    )
    if not row_count(heavy_counts := materialize(heavy_counts)):
        return rebuild(pieces, with_fragment)
    num_salts = F.least(
        F.max("count"), F.lit(get_shuffle_partitions(sample.sparkSession))
    ).alias("_salts")
    heaviest_group = F.max_by(GROUP_COL, "count").alias("_heaviest")
    heavy_keys = broadcast_if_small(
        materialize(heavy_counts.groupBy(*key).agg(heaviest_group, num_salts))
    )
    regular_df = rebuild(
        pieces.map(lambda df: df.join(heavy_keys, key, "left_anti")), with_fragment
    )
    skewed_df = _join_heavy_keys(pieces.map(lambda df: df.join(heavy_keys, key)))
    return regular_df.union(skewed_df.select(*regular_df.columns))


def _join_heavy_keys(pieces: Pieces) -> DataFrame:
    """Salt each key's distinct rows in its heaviest group, replicate the other groups, and join."""
    layout, salted_dfs = pieces.layout, []
    for group, df in pieces:
        num_partitions = get_shuffle_partitions(df.sparkSession)
        hashed_salt = F.array(F.pmod(F.hash(*group.columns), "_salts"))
        all_salts = F.sequence(F.lit(0), F.col("_salts") - 1)
        salt = F.explode(
            F.when(F.col("_heaviest") == group.name, hashed_salt).otherwise(all_salts)
        )
        grouped = df.groupBy(
            FRAGMENT_COL, *layout.columns_of(group), "_heaviest", "_salts"
        )
        counted_df = grouped.agg(F.count("*").alias(group.count_column))
        salted_df = counted_df.withColumn("_salt", salt).repartition(
            num_partitions, *layout.piece_key, "_salt"
        )
        salted_dfs.append(salted_df.drop("_heaviest", "_salts"))
    joined_df = reduce(
        lambda left, right: left.join(right, [*layout.piece_key, "_salt"]), salted_dfs
    )
    weighted_df = joined_df.select(
        FRAGMENT_COL, *layout.columns, rebuilt_row_count(layout).alias("copies")
    )
    return replicate_rows(weighted_df, "copies")


def rebuild_fragment(pieces: Pieces, fragment: str) -> DataFrame:
    """Rebuild a single fragment from its own pieces, handling heavily duplicated keys."""
    return rebuild_skew_safe(pieces.where(F.col(FRAGMENT_COL) == fragment))


def rebuilt_row_count(layout: Layout) -> Column:
    """Return the number of rebuilt rows for a key: the product of its per-group row counts."""
    return reduce(operator.mul, (F.col(group.count_column) for group in layout.groups))


def weighted_rebuild(pieces: Pieces) -> DataFrame:
    """Rebuild the table, counting identical rows in ``copies`` instead of repeating them."""
    layout = pieces.layout
    counts_by_group = {
        group.name: df.groupBy(FRAGMENT_COL, *layout.columns_of(group)).agg(
            F.count("*").alias(group.count_column)
        )
        for group, df in pieces
    }
    joined_df = join_column_groups(Pieces(layout, counts_by_group))
    return joined_df.select(*layout.columns, rebuilt_row_count(layout).alias("copies"))

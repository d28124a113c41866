"""Approximate orphan detection using Bloom filters of the pieces' keys.

The filters are split into *blocks* of eight 64-bit words, and a key sets one bit in each word
(Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom filters", 2007). Each time
slice of a fragment has its own blocks. Rows are stored roughly in time order, so a block is
aggregated map-side by the task that scans its keys, and only about one row per 32 keys is shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from piecework.functions import clock
from piecework.functions.logic import (
    any_of,
    bit_mask,
    explode_structs,
    int_div,
    make_struct,
)
from piecework.layout import FRAGMENT_COL, GROUP_COL, Pieces, piece_name
from piecework.operators.audit import MISSING_PIECE
from piecework.operators.keyed import tally
from piecework.sources.scratch import materialize, collect_aggregates

# Two bytes per key, for a false positive rate of about 1 in 750.
_KEYS_PER_BLOCK = 32
_KEYS_PER_SLICE = 20_000
# Row limits for the two broadcast tables: the slice sizes and the folded filter diffs.
_MAX_SLICES = 2**18
_FOLDED_BLOCKS = 2**17

_WORDS = [f"word_{index}" for index in range(8)]
_BLOCK_KEY = ["slice", "block"]


@dataclass(frozen=True)
class BloomFilterGrid:
    """Parameters shared by sibling filters: slice length in ``seconds`` and ``sizes`` in blocks."""

    time: str
    seconds: int
    sizes: DataFrame

    @classmethod
    def fit(cls, pieces: Pieces, time_col: str) -> BloomFilterGrid:
        dates_df = pieces[pieces.layout.group_names[0]].select(
            F.col(time_col).cast("date")
        )
        num_keys, num_days = collect_aggregates(
            dates_df, F.count("*"), F.approx_count_distinct(time_col)
        )
        num_slices = min(
            num_keys // _KEYS_PER_SLICE, _MAX_SLICES // len(pieces.layout.ranges)
        )
        seconds = (
            math.ceil(timedelta(num_days).total_seconds() / max(num_slices, 1)) or 1
        )
        slice_dfs = {
            g.count_column: df.select(_slice_id(time_col, seconds)) for g, df in pieces
        }
        num_blocks = int_div(F.array_max(F.array(*slice_dfs)), _KEYS_PER_BLOCK) + 1
        sizes = tally(slice_dfs, ["slice"]).select("slice", num_blocks.alias("blocks"))
        return cls(time_col, seconds, materialize(sizes))

    def locate(self, pieces: Pieces) -> DataFrame:
        """Return each row's group and key, with its filter block and a bit mask for each word."""
        key = pieces.layout.piece_key
        block = F.pmod(F.xxhash64(F.lit("block"), *key), F.col("blocks")).alias("block")
        masks = (
            bit_mask(F.shiftright("_bits", 6 * i)).alias(word)
            for i, word in enumerate(_WORDS)
        )
        return (
            pieces.stacked()
            .select(
                GROUP_COL,
                *key,
                _slice_id(self.time, self.seconds),
                F.xxhash64(*key).alias("_bits"),
            )
            .join(F.broadcast(self.sizes), "slice")
            .select(GROUP_COL, *key, "slice", block, *masks)
        )


def build_bloom_filters(pieces: Pieces, grid: BloomFilterGrid) -> DataFrame:
    """Build Bloom filters for all pieces, with one row per ``column_group`` and block."""
    return (
        grid.locate(pieces)
        .groupBy(GROUP_COL, *_BLOCK_KEY)
        .agg(*(F.bit_or(w).alias(w) for w in _WORDS))
    )


def find_orphans_with_bloom_filters(
    pieces: Pieces, grid: BloomFilterGrid, filters: DataFrame
) -> DataFrame:
    """Return keys absent from a sibling's filter. All are true losses, but a few may be missed.

    The filters are diffed to find bits that are unset in one group but set in another. The diffs
    are folded into a fixed-size broadcast table that prefilters keys map-side. Only keys that pass
    are shuffled and checked against the diffs of their own block. With millions of losses the
    prefilter becomes less selective, which affects performance but not the result.
    """
    diff_cols = {word: f"lacked_{word}" for word in _WORDS}

    def missing_bits(group: str) -> Column:
        group_bits = {
            w: F.bit_or(F.when(F.col(GROUP_COL) == group, F.col(w)).otherwise(0))
            for w in _WORDS
        }
        return make_struct(
            lacking=group,
            **{diff_cols[w]: F.bit_or(w).bitwiseXOR(group_bits[w]) for w in _WORDS},
        )

    diffs = filters.groupBy(*_BLOCK_KEY).agg(
        explode_structs(map(missing_bits, pieces.layout.group_names))
    )
    diffs = materialize(
        diffs.where(any_of(F.col(name) != 0 for name in diff_cols.values()))
    )
    fold_id = F.pmod(F.xxhash64(*_BLOCK_KEY), F.lit(_FOLDED_BLOCKS)).alias("fold")
    prefilter = diffs.groupBy(fold_id).agg(
        *(F.bit_or(name).alias(name) for name in diff_cols.values())
    )
    has_missing_bit = any_of(
        F.col(word).bitwiseAND(F.col(name)) != 0 for word, name in diff_cols.items()
    )
    return (
        grid.locate(pieces)
        .select("*", fold_id)
        .join(F.broadcast(prefilter), "fold")
        .where(has_missing_bit)
        .drop(*diff_cols.values())
        .join(diffs, _BLOCK_KEY)
        .where(has_missing_bit)
        .select(piece_name(F.col("lacking")).alias(MISSING_PIECE), *pieces.layout.key)
        .distinct()
    )


def _slice_id(time_col: str, seconds: int) -> Column:
    period = clock.period_index(F.col(time_col), timedelta(seconds=seconds))
    return F.pmod(F.xxhash64(FRAGMENT_COL, period), F.lit(_MAX_SLICES)).alias("slice")

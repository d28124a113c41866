"""Filter a large table by a set of keys without shuffling the whole table.

Key sets too large to broadcast are summarized in a Bloom filter of about ten bits per key. It
eliminates nearly all non-matching rows during the scan, so only the candidates need an exact join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from piecework.functions.logic import all_of, bit_mask
from piecework.sources.scratch import is_broadcastable, materialize, row_count

# Split-block Bloom filter: each key sets one bit per word of one block. MAX_BLOCKS equals 32 MB.
MAX_BLOCKS = 2**19
_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 48


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches of the file-backed ``keys_df``.

    Rows with equal keys land in the same output, and matching is null-safe. The false positive
    rate is about 1%, and rises once the filter reaches its maximum size.
    """
    common_schema = rows.select(*keys_df.columns).union(keys_df).schema
    key_cols = [F.col(field.name).cast(field.dataType) for field in common_schema]
    num_blocks = min(row_count(keys_df) // _KEYS_PER_BLOCK + 1, MAX_BLOCKS)
    hash_cols = {
        "_block": F.pmod(F.hash(*key_cols), F.lit(num_blocks)),
        "_hash": F.xxhash64(*key_cols),
    }
    bit_masks = {
        f"_word_{n}": bit_mask(F.shiftright("_hash", 6 * n))
        for n in range(_WORDS_PER_BLOCK)
    }
    word_aggs = (F.bit_or(mask).alias(word) for word, mask in bit_masks.items())
    bloom_filter_df = materialize(
        keys_df.withColumns(hash_cols).groupBy("_block").agg(*word_aggs)
    )
    probed_df = rows.withColumns(hash_cols).join(
        F.broadcast(bloom_filter_df), "_block", "left"
    )
    might_match = all_of(
        F.col(word).bitwiseAND(mask).eqNullSafe(mask)
        for word, mask in bit_masks.items()
    )
    # Materialize so that Spark cannot push a downstream semi join below the Bloom filter.
    candidates_df = materialize(probed_df.where(might_match).select(*rows.columns))
    return candidates_df, probed_df.where(~might_match).select(*rows.columns)


def semi_join_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Left semi join ``rows`` to the file-backed ``keys_df`` on all of the latter's columns."""
    candidates_df, keys_df = (
        (rows, F.broadcast(keys_df))
        if is_broadcastable(keys_df)
        else (split_by_bloom_filter(rows, keys_df)[0], keys_df)
    )
    return candidates_df.join(keys_df, keys_df.columns, "left_semi").select(
        *rows.columns
    )

"""Near-duplicate detection using SimHash fingerprints.

Fingerprints are deduplicated before the search, so exact copies add no search cost. If the bits
are split into ``d + 1`` disjoint blocks, two fingerprints within Hamming distance ``d`` match on
at least one block. Each fingerprint is therefore assigned to ``d + 1`` buckets (the ``cell``
column), keyed by a block's bit mask and the masked value, and each bucket is searched with a
``GrayIndex``. A bucket too large for one task is split recursively on its remaining bits, without
losing any matches.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from piecework.llm.arrays import sizes_to_segment_ids
from piecework.llm.frames import (
    ColumnBatch,
    with_text_columns,
    skew_safe_join,
    doc_key_columns,
    map_batches,
    quoted,
)
from piecework.llm.gray_index import GrayIndex
from piecework.llm.words import WHITESPACE_SPLIT_CASEFOLD, TokenizedTexts
from piecework.operators.graph import connected_components
from piecework.sources.scratch import broadcast_if_small, materialize, row_count

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
HASH_SEED = 42
BUCKET_CAPACITY = 1_000_000

_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def with_fingerprint(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, text_column: str = "text"
) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint`` column, replacing any existing column of that name.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A bit is set if it is set in
    the XXH64 hash of more than half the shingles, counting duplicates. A text shorter than one
    shingle is treated as a single shingle. Null texts and texts with no words get fingerprint 0.
    """
    return with_text_columns(
        docs,
        text_column,
        "fingerprint long",
        partial(_compute_fingerprints, shingle_words),
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    cell_capacity: int = BUCKET_CAPACITY,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the integer id, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, and ``component_id``
    is the smallest id in the connected component. Texts with no words are grouped like any others.
    Duplicate rows are preserved. Null ids never rank first, so ``component_id`` is null only if
    every id in the group is null. Other columns are ignored, and empty input gives empty output.
    """
    fingerprints_df = _materialize_fingerprints(
        docs, shingle_words, id_column, text_column
    )
    representatives_df = _find_group_representatives(
        fingerprints_df, max_distance, cell_capacity
    )
    duplicates_df = representatives_df.where("followed").select(
        "fingerprint", F.col("leader.id").alias("first")
    )
    return skew_safe_join(
        fingerprints_df, duplicates_df, ["fingerprint"], F.col("doc")
    ).select(
        F.col("id").alias(id_column),
        "fingerprint",
        F.coalesce("first", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    cell_capacity: int = BUCKET_CAPACITY,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``group_near_duplicates`` group.

    The row with the smallest id is kept, with ties broken by a hash of the text. Among rows with
    the same id and text, an arbitrary one is kept.
    """
    fingerprints_df = _materialize_fingerprints(
        docs, shingle_words, id_column, text_column
    )
    representatives_df = _find_group_representatives(
        fingerprints_df, max_distance, cell_capacity
    ).where("leads")
    keys_df = materialize(representatives_df.select("leader.doc", "leader.variant"))
    keyed_df = docs.select(
        *doc_key_columns(id_column, text_column), F.struct("*").alias("row")
    )
    deduped_df = keyed_df.dropDuplicates(keys_df.columns)
    # The rows are already partitioned and sorted by the join key, so a broadcast would not help.
    return deduped_df.join(keys_df.hint("merge"), keys_df.columns).select("row.*")


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    cell_capacity: int = BUCKET_CAPACITY,
) -> DataFrame:
    """Return edges (``a``, ``b``) connecting distinct near-duplicate ``fingerprint`` values.

    The edges give the same connected components as the full set of pairs within ``max_distance``.
    Each bucket emits at most one edge per fingerprint, regardless of how many pairs it contains.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be between 0 and 63")
    buckets_df = _assign_buckets(
        fingerprints, max_distance + 1, max(cell_capacity, 2**max_distance)
    )
    sorted_df = buckets_df.repartition("cell").sortWithinPartitions("cell")
    return map_batches(
        sorted_df, "a long, b long", partial(_search_buckets, max_distance)
    )


def _compute_fingerprints(shingle_words: int, texts: Sequence[bytes]) -> ColumnBatch:
    words = TokenizedTexts(texts, WHITESPACE_SPLIT_CASEFOLD)
    starts, ends, shingle_counts = words.windows(shingle_words, or_whole=True)
    digests = map(
        xxhash.xxh64_intdigest, words.phrases(starts, ends), repeat(HASH_SEED)
    )
    hash_bytes = np.fromiter(digests, "<u8", len(starts)).view(np.uint8).reshape(-1, 8)
    bin_offsets = 256 * sizes_to_segment_ids(shingle_counts)
    histograms = (
        np.bincount(bin_offsets + byte, minlength=256 * len(texts))
        for byte in hash_bytes.T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BYTE_TO_BITS for histogram in histograms]
    )
    packed = np.packbits(
        2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little"
    )
    return {"fingerprint": packed.view("<i8").ravel()}


def _materialize_fingerprints(
    docs: DataFrame, shingle_words: int, id_column: str, text_column: str
) -> DataFrame:
    texts_df = docs.select(
        *doc_key_columns(id_column, text_column),
        quoted(id_column).alias("id"),
        quoted(text_column).alias("text"),
    )
    return materialize(with_fingerprint(texts_df, shingle_words).drop("text"))


def _find_group_representatives(
    fingerprints_df: DataFrame, max_distance: int, cell_capacity: int
) -> DataFrame:
    """Return each fingerprint with its group's representative (first) document as ``leader``.

    ``leads`` is true if the representative has this fingerprint, and ``followed`` is true if any
    other document has it.
    """
    first_doc = F.min(F.struct("doc", "variant", "id")).alias("own")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            first_doc, F.count("*").alias("copies")
        )
    )
    edges_df = link_fingerprints(
        distinct_df.select("fingerprint"), max_distance, cell_capacity
    )
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "fingerprint"
    )
    members_df = materialize(distinct_df.join(components_df, "fingerprint"))
    representatives_df = members_df.groupBy("component").agg(
        F.min("own").alias("leader")
    )
    assigned_df = skew_safe_join(
        members_df, representatives_df, ["component"], F.col("fingerprint")
    )
    representative = F.coalesce("leader", "own")
    return distinct_df.join(
        assigned_df.select("fingerprint", "leader"), "fingerprint", "left"
    ).select(
        "fingerprint",
        representative.alias("leader"),
        (representative == F.col("own")).alias("leads"),
        ((representative != F.col("own")) | (F.col("copies") > 1)).alias("followed"),
    )


def _assign_buckets(
    fingerprints: DataFrame, num_blocks: int, capacity: int
) -> DataFrame:
    """Assign each ``fingerprint`` to buckets (``cell``) of at most ``capacity`` rows.

    Every near-duplicate pair shares at least one bucket.
    """
    completed_dfs = []
    pending_df, masks = fingerprints.select(
        "fingerprint", F.lit(0).cast("long").alias("mask")
    ), [0]
    while True:
        child_masks = F.create_map(
            *(entry for mask in masks for entry in _refine_masks(mask, num_blocks))
        )
        pending_df = pending_df.select(
            "fingerprint", F.explode(child_masks[F.col("mask")]).alias("mask")
        )
        bucket_id = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
        pending_df = pending_df.withColumn("cell", bucket_id)
        if completed_dfs:
            pending_df = materialize(pending_df.distinct())
        sizes_df = pending_df.groupBy("cell", "mask").count()
        oversized_df = materialize(
            sizes_df.where(F.col("count") > capacity).drop("count")
        )
        if not row_count(oversized_df):
            break
        masks = [
            row["mask"] for row in oversized_df.select("mask").distinct().collect()
        ]
        completed_dfs.append(
            pending_df.join(
                broadcast_if_small(oversized_df), oversized_df.columns, "left_anti"
            )
        )
        pending_df = pending_df.join(
            broadcast_if_small(oversized_df), oversized_df.columns, "left_semi"
        )
    return reduce(DataFrame.unionByName, [*completed_dfs, pending_df]).select(
        "cell", "fingerprint"
    )


def _refine_masks(mask: int, num_blocks: int) -> tuple[Column, Column]:
    """Return ``mask`` and its child masks, each of which adds one block of the unset bits."""
    unset_bits = [bit for bit in range(64) if not mask >> bit & 1]
    block_masks = np.array(
        [
            sum(1 << bit for bit in unset_bits[block::num_blocks])
            for block in range(num_blocks)
        ],
        "u8",
    )
    child_masks = [
        F.lit(mask | bits).cast("long") for bits in block_masks.view("i8").tolist()
    ]
    return F.lit(mask).cast("long"), F.array(*child_masks)


def _search_buckets(
    max_distance: int, batches: Iterator[dict]
) -> Iterator[ColumnBatch]:
    for bucket_ids, fingerprints in _rebatch_by_bucket(batches):
        a, b = GrayIndex(bucket_ids, fingerprints.view(np.uint64)).spanning_links(
            max_distance
        )
        yield {"a": a.view(np.int64), "b": b.view(np.int64)}


def _rebatch_by_bucket(batches: Iterator[dict]) -> Iterator[np.ndarray]:
    """Rebatch input sorted by bucket so that no bucket is split across batches."""
    buffered = []
    for batch in batches:
        rows = np.stack([batch["cell"], batch["fingerprint"]])
        if last_bucket_start := np.searchsorted(rows[0], rows[0, -1]):
            yield np.hstack([*buffered, rows[:, :last_bucket_start]])
            buffered = []
        buffered.append(rows[:, last_bucket_start:])
    if buffered:
        yield np.hstack(buffered)

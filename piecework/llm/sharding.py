"""Shuffle a whole table uniformly at random and write it as shards of equal row counts.

This is a two-pass external shuffle. Rows are assigned by seeded hash to buckets that fit in memory;
each bucket is then permuted with Fisher-Yates and written. Concatenating the buckets gives the
shuffled table, and shards are equal ranges of it. Only built-in Spark expressions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, NumericType, StringType, StructField

from piecework.llm.frames import quoted
from piecework.operators.ordering import add_running_totals
from piecework.session import get_shuffle_partitions
from piecework.sources.scratch import broadcast_if_small, materialize, row_count

BUCKET_BYTES = 32 * 2**20
# Enough buckets to keep every core busy, even on a small table.
MIN_BUCKETS = 1024

_ROW_OVERHEAD_BYTES = 64
_COPIES_PER_TASK = 10_000
_STEP_BITS = 32


def shuffle_into_shards(
    rows: DataFrame,
    num_shards: int,
    seed: int = 42,
    bucket_bytes: int = BUCKET_BYTES,
    min_buckets: int = MIN_BUCKETS,
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, both zero-based and contiguous.

    Shard sizes differ by at most one row. The order depends on the row values and the arguments,
    not on input partitioning. Nulls are treated as ordinary values, and each copy of a duplicate
    row gets its own random position. Input columns named ``shard`` or ``slot`` are replaced. With
    fewer rows than shards, some shards are empty.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    rows = rows.drop("shard", "slot")
    hash_columns = [_to_hashable_column(field) for field in rows.schema]
    byte_lengths = (
        F.coalesce(F.octet_length(column.cast("string")), F.lit(0))
        for column in hash_columns
    )
    row_size = sum(byte_lengths, F.lit(_ROW_OVERHEAD_BYTES).cast("long")).alias("size")
    row_hash = F.xxhash64(
        F.lit(seed), *hash_columns, *(column.isNull() for column in hash_columns)
    ).alias("draw")

    row_stats = materialize(rows.select(row_hash, row_size))
    total_bytes = row_stats.agg(F.sum("size")).first()[0] or 0
    num_buckets = max(min_buckets, math.ceil(total_bytes / bucket_bytes))
    bucket = F.pmod("draw", F.lit(num_buckets)).alias("bucket")
    duplicate_hashes = materialize(
        row_stats.groupBy("draw").count().where(F.col("count") > 1)
    )
    bucket_counts = (
        _salt_duplicate_rows(row_stats, duplicate_hashes).groupBy(bucket).count()
    )
    bucket_layout = add_running_totals(
        bucket_counts, ["bucket"], {"end": F.col("count")}
    ).select(
        "bucket",
        (F.col("end") - F.col("count")).alias("offset"),
        F.col("count").alias("size"),
    )
    bucket_layout = with_fisher_yates_positions(
        bucket_layout, "size", F.xxhash64(F.lit(seed), "bucket")
    )

    salted = _salt_duplicate_rows(
        rows.select(row_hash, F.struct("*").alias("row")), duplicate_hashes
    )
    index_in_bucket = (
        F.row_number().over(Window.partitionBy("bucket").orderBy("draw")) - 1
    )
    shuffled = (
        salted.select("*", bucket)
        .withColumn("index", index_in_bucket)
        .join(bucket_layout.hint("merge"), "bucket")
        .select(
            "row", (F.col("offset") + F.col("places")[F.col("index")]).alias("position")
        )
    )
    total_rows = max(row_count(row_stats), 1)
    return shuffled.withColumn(
        "shard", F.expr(f"position * {num_shards} div {total_rows}")
    ).select(
        "row.*",
        F.col("shard").cast("int"),
        F.expr(
            f"position - (shard * {total_rows} + {num_shards - 1}) div {num_shards}"
        ).alias("slot"),
    )


def write_shards(
    rows: DataFrame, output_dir: str, num_shards: int, **options: int
) -> DataFrame:
    """Write the result of ``shuffle_into_shards`` to a new ``output_dir`` and read it back.

    Each shard is a ``shard=<n>`` partition directory of Parquet files, each sorted by ``slot``.
    """
    sharded = shuffle_into_shards(rows, num_shards, **options)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
    stored = rows.sparkSession.read.schema(sharded.schema).parquet(output_dir)
    return stored.select(*map(quoted, sharded.columns))


def fisher_yates_swap_index(seed: Column, step: Column) -> Column:
    """Return the index in ``[0, step]`` that the Fisher-Yates shuffle swaps with at ``step``."""
    return F.pmod(F.xxhash64(seed, step), step + 1)


def with_fisher_yates_positions(
    rows: DataFrame, size_column: str, seed: Column
) -> DataFrame:
    """Add ``places``, the final position of each element after a Fisher-Yates shuffle.

    ``size_column`` holds the element count ``n``, which must be at least 1. The shuffle is
    ``for i in range(n): swap(a[i], a[fisher_yates_swap_index(seed, i)])``. Spark arrays are
    immutable, so the swaps are traced instead of performed, in O(n log n). Step ``i`` puts element
    ``i`` at its swap index. The next step ``t`` to select that index moves the element to ``t``,
    the next step to select ``t`` moves it again, and so on. Sorting the swap events gives each next
    step, and pointer doubling follows the chains to their ends.
    """
    steps = F.sequence(F.lit(0).cast("long"), F.col(size_column) - 1)

    def pack_event(position: Column, step: Column) -> Column:
        return F.shiftleft(position, _STEP_BITS) + step

    def unpack_position(event: Column) -> Column:
        return F.shiftright(event, _STEP_BITS)

    def unpack_step(event: Column) -> Column:
        return event % 2**_STEP_BITS

    def build_move(event: Column, index: Column) -> Column:
        next_event = F.get("_events", index + 1)
        is_displaced = unpack_position(next_event) == unpack_position(event)
        return F.struct(
            unpack_step(event).alias("step"),
            unpack_position(event).alias("position"),
            F.when(is_displaced, unpack_step(next_event)).alias("to"),
        )

    def double_pointers(pointers: Column, _: Column) -> Column:
        return F.transform(
            pointers, lambda pointer: F.get(pointers, pointer.cast("int"))
        )

    swap_events = F.transform(
        steps, lambda step: pack_event(fisher_yates_swap_index(seed, step), step)
    )
    # Filter out self-swaps instead of deduplicating with array_union, which hashes a long by the
    # XOR of its halves: every (step, step) event would collide at 0.
    swap_steps = F.filter(
        steps, lambda step: fisher_yates_swap_index(seed, step) != step
    )
    arrival_events = F.transform(swap_steps, lambda step: pack_event(step, step))
    arrival_moves = F.filter("_moves", lambda m: m["position"] == m["step"])
    swap_moves = F.filter(
        "_moves", lambda m: m["position"] == fisher_yates_swap_index(seed, m["step"])
    )
    next_pointers = F.transform(
        arrival_moves, lambda m: F.coalesce(m["to"], m["position"])
    )
    doubling_rounds = F.sequence(F.lit(0), F.ceil(F.log2(size_column)))
    final_positions = F.transform(
        F.sort_array(swap_moves),
        lambda m: F.coalesce(F.get("_ends", m["to"].cast("int")), m["position"]),
    )
    return (
        rows.withColumn("_events", F.sort_array(F.concat(swap_events, arrival_events)))
        .withColumn("_moves", F.transform("_events", build_move))
        .withColumn(
            "_ends",
            F.aggregate(
                doubling_rounds, next_pointers.cast("array<long>"), double_pointers
            ),
        )
        # The explode stops the optimizer from inlining the pointer doubling into the loop that reads it.
        .withColumn("_ends", F.explode(F.array("_ends")))
        .select(*map(quoted, rows.columns), final_positions.alias("places"))
    )


def _to_hashable_column(field: StructField) -> Column:
    is_primitive = isinstance(field.dataType, (StringType, BinaryType, NumericType))
    return (
        quoted(field.name) if is_primitive else F.to_json(F.struct(quoted(field.name)))
    )


def _salt_duplicate_rows(rows: DataFrame, duplicate_hashes: DataFrame) -> DataFrame:
    """Salt the ``draw`` hash of each duplicate row so that its copies spread across buckets.

    Duplicates are collapsed to counts before any shuffle, then regenerated with a copy index
    across many tasks.
    """
    if not row_count(duplicate_hashes):
        return rows
    hash_lookup = broadcast_if_small(duplicate_hashes)
    duplicate_counts = (
        rows.join(hash_lookup, "draw", "left_semi").groupBy(*rows.columns).count()
    )
    chunk_starts = F.sequence(F.lit(0), F.col("count") - 1, F.lit(_COPIES_PER_TASK))
    chunk_end = F.least(F.col("first") + _COPIES_PER_TASK, F.col("count")) - 1
    salted_copies = (
        duplicate_counts.withColumn("first", F.explode(chunk_starts))
        .repartition(get_shuffle_partitions(rows.sparkSession), "draw", "first")
        .withColumn("copy", F.explode(F.sequence("first", chunk_end)))
        .withColumn("draw", F.xxhash64("draw", "copy"))
    )
    return rows.join(hash_lookup, "draw", "left_anti").union(
        salted_copies.select(*rows.columns)
    )

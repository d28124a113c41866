import re
from collections import Counter
from statistics import correlation

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from piecework.llm.sharding import (
    shuffle_into_shards,
    fisher_yates_swap_index,
    with_fisher_yates_positions,
    write_shards,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    get_executed_plan,
    create_documents_df_with_ids,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def assert_shards_balanced_and_contiguous(rows, num_shards):
    sizes = [sum(row.shard == shard for row in rows) for shard in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1
    expected = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_positions_match_sequential_fisher_yates_shuffle(spark):
    buckets_df = spark.range(60).withColumn("size", F.expr("if(id = 0, 3000, id)"))
    steps = F.sequence(F.lit(0), F.col("size") - 1)
    swap_indices = F.transform(
        steps, lambda step: fisher_yates_swap_index(F.col("id"), step)
    )
    swaps_df = buckets_df.withColumn("partners", swap_indices)
    for bucket in with_fisher_yates_positions(swaps_df, "size", F.col("id")).collect():
        permutation = list(range(bucket.size))
        for step, swap_index in enumerate(bucket.partners):
            permutation[step], permutation[swap_index] = (
                permutation[swap_index],
                permutation[step],
            )
        assert [permutation[position] for position in bucket.places] == list(
            range(bucket.size)
        )


def test_permutes_bucket_with_maximum_row_count(spark):
    bucket_df = spark.range(1).withColumn("size", F.col("id") + 500_000)
    positions = (
        with_fisher_yates_positions(bucket_df, "size", F.col("id")).first().places
    )
    assert sorted(positions) == list(range(500_000)) != positions


def test_permutations_are_uniformly_distributed(spark):
    buckets_df = spark.range(12_000).withColumn("size", F.lit(4))
    shuffled_df = with_fisher_yates_positions(buckets_df, "size", F.col("id"))
    counts = [count for _, count in shuffled_df.groupBy("places").count().collect()]
    assert len(counts) == 24 and all(
        abs(count - 500) < 5 * 500**0.5 for count in counts
    )


def test_order_depends_on_seed_but_not_on_partitioning(spark):
    def collect_assignments(num_partitions, seed):
        df = spark.range(2003, numPartitions=num_partitions)
        shuffled_df = shuffle_into_shards(
            df, 16, seed, bucket_bytes=20_000, min_buckets=1
        )
        assert not re.search(
            "Python|InArrow|InPandas|Broadcast", get_executed_plan(shuffled_df)
        )
        return sorted(shuffled_df.collect())

    baseline = collect_assignments(2, seed=1)
    assert baseline == collect_assignments(7, seed=1) != collect_assignments(2, seed=2)
    assert_shards_balanced_and_contiguous(baseline, 16)
    for column in ("shard", "slot"):
        assert abs(correlation(range(2003), [row[column] for row in baseline])) < 0.1


def test_duplicate_rows_are_distributed_across_shards(spark):
    skewed_df = spark.range(3000).select(F.expr("if(id % 3 = 0, null, id) AS id"))
    shuffled_rows = shuffle_into_shards(skewed_df, 10).collect()
    assert_shards_balanced_and_contiguous(shuffled_rows, 10)
    duplicates_per_shard = Counter(row.shard for row in shuffled_rows if row.id is None)
    assert (
        duplicates_per_shard.total() == 1000
        and max(duplicates_per_shard.values()) < 150
    )


def test_shard_files_preserve_all_rows_and_are_sorted_by_slot(spark, tmp_path):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "long " * 400_000]),
        (None, None),
        (None, None),
        (3, "one"),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df_with_ids(spark, rows)
    ).withColumn("tags", F.expr("map('k', 1)"))
    written_rows = write_shards(
        docs_df, str(tmp_path / "shards"), 5, min_buckets=2
    ).collect()
    assert_same_rows([(row.doc_id, row.text) for row in written_rows], rows)
    assert_shards_balanced_and_contiguous(written_rows, 5)
    assert_columns_preserved(written_rows[0], ["shard", "slot"])
    for path in (tmp_path / "shards").glob("shard=*/*.parquet"):
        slots = pq.ParquetFile(path).read(["slot"])["slot"].to_pylist()
        assert slots == sorted(slots)


@pytest.mark.parametrize("count", [0, 3])
def test_handles_fewer_rows_than_shards(spark, tmp_path, count):
    written_rows = write_shards(
        documents(spark, ["a"] * count), str(tmp_path / "shards"), 16
    ).collect()
    assert len(written_rows) == count
    assert_shards_balanced_and_contiguous(written_rows, 16)

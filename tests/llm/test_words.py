import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from piecework.llm import frames
from piecework.llm.arrays import merge_spans
from piecework.llm.words import ALPHANUMERIC_SPLIT, WHITESPACE_SPLIT, TokenizedTexts
from piecework.sources import scratch
from tests.llm import brute_force
from tests.llm.support import documents, get_executed_plan, create_documents_df_with_ids
from tests.support import assert_same_rows, create_df

TEXT_LIST_STRATEGY = st.lists(st.text("aB_ é\n\x00\x0b9漢", max_size=40), max_size=5)


@settings(deadline=None, database=None)
@given(TEXT_LIST_STRATEGY)
def test_tokenization_matches_regex_and_hashes_are_consistent_without_collisions(texts):
    splitters = {
        WHITESPACE_SPLIT: brute_force.spaced_words,
        ALPHANUMERIC_SPLIT: brute_force.alphanumeric_words,
    }
    for split_rule, reference_split in splitters.items():
        words = TokenizedTexts([text.encode() for text in texts], split_rule)
        expected = [word.encode() for text in texts for word in reference_split(text)]
        indices = np.arange(len(words))
        assert list(words.phrases(indices, indices + 1)) == expected
        assert words.counts.tolist() == [len(reference_split(text)) for text in texts]
        hashes = words.hashes().tolist()
        assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_merges_overlapping_nested_and_adjacent_spans():
    starts, ends = merge_spans(np.array([9, 0, 1, 5]), np.array([10, 5, 2, 7]))
    assert (starts.tolist(), ends.tolist()) == ([0, 9], [7, 10])


def test_filter_on_derived_column_evaluates_udf_once(spark):
    with_size_df = frames.with_text_columns(
        documents(spark, ["a", "bcd", None]),
        "text",
        "size long",
        lambda texts: {"size": map(len, texts)},
    )
    filtered_df = with_size_df.where("size > 1")
    assert get_executed_plan(filtered_df).count("ArrowEvalPython") == 1
    assert_same_rows(filtered_df, [(1, "bcd", 3)])


def test_skew_safe_join_spreads_hot_key_across_partitions_without_broadcast(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(scratch, "BROADCAST_ROWS", 0)
    configure({"spark.sql.shuffle.partitions": "8"})
    skewed_df = spark.range(3000).withColumn("key", F.expr("if(id % 3 = 0, 0, id)"))
    lookup_df = create_df(spark, "key long, fact string", [(0, "hot"), (1, "cold")])
    joined_df = frames.skew_safe_join(skewed_df, lookup_df, ["key"], F.col("id"))
    partition_counts = (
        joined_df.groupBy("fact", F.spark_partition_id()).count().collect()
    )
    hot_key_counts = [count for fact, _, count in partition_counts if fact == "hot"]
    assert (sum(hot_key_counts), sum(count for *_, count in partition_counts)) == (
        1000,
        3000,
    ) and max(hot_key_counts) < 500


def test_training_sample_is_bounded_and_has_one_row_per_valid_id(spark):
    docs_df = create_documents_df_with_ids(
        spark, [(n % 20, f"t{n}") for n in range(40)] + [(None, "no id")]
    )
    label_rows = [(n, 1) for n in range(2, 500)] + [
        (0, None),
        (1, 7),
        (2, 0),
        (None, 1),
    ]
    labels_df = create_df(spark, "doc_id long, label int", label_rows)
    full_sample_df = frames.sample_labelled_docs(
        docs_df, labels_df, 100, "doc_id", "text"
    ).select("id", "label")
    assert_same_rows(full_sample_df, [(n, int(n > 2)) for n in range(2, 20)])
    assert (
        frames.sample_labelled_docs(docs_df, labels_df, 5, "doc_id", "text").count()
        == 5
    )

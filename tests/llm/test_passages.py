from random import Random

import pytest

from piecework.llm.passages import remove_repeated_passages
from piecework.llm.suffix_array import SparseSuffixMatcher
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    collect_sorted,
    create_documents_df_with_ids,
    generate_text,
    with_conflicting_columns,
)

PASSAGE = generate_text("passage", 50)


def get_word_positions(spans):
    return {position for span in spans for position in range(span.start, span.end)}


def generate_overlapping_texts(count):
    """Yield texts built from overlapping slices of one source; every third shares a passage (skew)."""
    rng = Random(5)
    source = generate_text("source", 400, vocabulary=4).split()
    for n in range(count):
        words = source[:30] if n % 3 == 0 else []
        for _ in range(rng.randrange(5)):
            start = rng.randrange(len(source))
            words += [
                *source[start : start + rng.randrange(30)],
                f"x{rng.randrange(9)}",
            ]
        yield " ".join(words)


@pytest.mark.parametrize("run_limit, batch_rows", [(512, 10_000), (3, 37)])
def test_spans_match_brute_force_for_any_run_limit_and_batch_size(
    spark, configure, run_limit, batch_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)})
    texts = [*generate_overlapping_texts(120), *EDGE_CASE_TEXTS[1:], "a b c " * 30]
    rows = [*enumerate(texts), (0, texts[0]), (7, texts[7])]
    options = {"passage_words": 12, "head_words": 3, "run_limit": run_limit}
    actual = remove_repeated_passages(
        create_documents_df_with_ids(spark, rows), **options
    ).collect()
    expected = brute_force.find_repeated_word_positions(rows, 12)
    assert len(actual) == len(rows)
    for row in actual:
        repeated, removed = expected[row.doc_id]
        assert (
            get_word_positions(row.repeated_spans),
            get_word_positions(row.removed_spans),
        ) == (repeated, removed)
        assert (row.n_repeated_words, row.n_removed_words) == (
            len(repeated),
            len(removed),
        )
        words = enumerate(brute_force.spaced_words(texts[row.doc_id]))
        assert brute_force.spaced_words(row.text) == [
            word for n, word in words if n not in removed
        ]


def test_keeps_only_first_occurrence_of_fifty_word_passage(spark):
    long_text = f"{generate_text(1, 200_000)}\n"
    truncated_passage = PASSAGE.rpartition(" ")[0]
    rows = [
        (-5, f"first {PASSAGE}"),
        (1, f"before\n{PASSAGE.replace(' ', '  ')}\tafter"),
        (2, f"{truncated_passage} other"),
        (3, long_text + PASSAGE),
        (4, None),
        (5, ""),
        (None, PASSAGE),
    ]
    actual = collect_sorted(
        remove_repeated_passages(
            with_conflicting_columns(create_documents_df_with_ids(spark, rows))
        )
    )
    expected_texts = [
        rows[0][1],
        "before\nafter",
        rows[2][1],
        long_text.rstrip(),
        None,
        "",
        "",
    ]
    assert [row.text for row in actual] == expected_texts
    assert [row.n_repeated_words for row in actual] == [50, 50, 0, 50, 0, 0, 50]
    assert_columns_preserved(actual[0])


def test_samples_about_five_percent_of_suffixes():
    anchors = SparseSuffixMatcher(50, 12, 512).sample(
        [generate_text(1, 20_000).encode()]
    )["anchors"]
    assert 900 < len(anchors.flatten()) < 1100


def test_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()

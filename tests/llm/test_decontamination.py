from random import Random

import pytest

from piecework.llm.decontamination import drop_contaminated, find_contamination
from piecework.llm.words import WHITESPACE_SPLIT, TokenizedTexts
from piecework.llm.wu_manber import WuManberMatcher
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    get_executed_plan,
    collect_sorted,
    create_documents_df_with_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df

BENCHMARK_ITEM = generate_text("item", 13)


def benchmark(spark, items):
    return create_df(spark, "item_id long, text string", items)


def build_searcher(patterns):
    tokenized = TokenizedTexts(
        [pattern.encode() for pattern in patterns], WHITESPACE_SPLIT
    )
    return WuManberMatcher(tokenized, tokenized.bounds[:-1], tokenized.bounds[1:])


def find_occurrences(searcher, words):
    starts, pattern_ids = searcher.search(words)
    text_ids = words.text_of(starts)
    return list(
        zip(
            text_ids.tolist(),
            (starts - words.bounds[text_ids]).tolist(),
            pattern_ids.tolist(),
        )
    )


@pytest.mark.parametrize("vocabulary", [2, 5, 50])
def test_search_finds_all_occurrences_within_text_boundaries(vocabulary):
    rng = Random(vocabulary)
    texts = [generate_text(n, rng.randrange(600), vocabulary).split() for n in range(8)]
    all_words = [word for words in texts for word in words]
    starts = (rng.randrange(len(all_words)) for _ in range(200))
    patterns = sorted(
        {tuple(all_words[start : start + rng.randint(1, 13)]) for start in starts}
    )
    searcher = build_searcher(map(" ".join, patterns))
    actual = find_occurrences(
        searcher,
        TokenizedTexts([" ".join(words).encode() for words in texts], WHITESPACE_SPLIT),
    )
    assert sorted(actual) == sorted(
        (text_id, start, pattern_id)
        for text_id, words in enumerate(texts)
        for pattern_id, pattern in enumerate(patterns)
        for start, ngram in enumerate(brute_force.build_ngrams(words, len(pattern)))
        if ngram == pattern
    )


def test_search_skips_most_words(monkeypatch):
    searcher = build_searcher([BENCHMARK_ITEM])
    words = TokenizedTexts([generate_text(1, 20_000).encode()], WHITESPACE_SPLIT)
    hashed_indices, original_hashes = [], words.hashes
    monkeypatch.setattr(
        words,
        "hashes",
        lambda indices: hashed_indices.extend(indices) or original_hashes(indices),
    )
    assert find_occurrences(searcher, words) == []
    assert len(hashed_indices) < 0.4 * len(words)


def test_search_avoids_comparing_all_patterns_with_common_prefix(monkeypatch):
    prefix = "which of the following is the best description"
    patterns = [prefix, *(f"{prefix} of topic{n} in our time" for n in range(3000))]
    searcher = build_searcher(patterns)
    words = TokenizedTexts([" ".join(patterns).encode()], WHITESPACE_SPLIT)
    compared, original_phrases = [], words.phrases
    monkeypatch.setattr(
        words,
        "phrases",
        lambda *span: compared.extend(span[0]) or original_phrases(*span),
    )
    matched_ids = [pattern_id for _, _, pattern_id in find_occurrences(searcher, words)]
    assert sorted(matched_ids) == [0] * 3000 + list(range(3001))
    assert len(compared) < 1.1 * len(matched_ids)


@pytest.mark.parametrize("block_bytes", [2**20, 250])
def test_hits_match_brute_force_for_any_block_size(spark, block_bytes):
    long_item = generate_text("long", 40)
    items = [
        (10, long_item),
        (9, long_item),
        (9, long_item),
        (3, "ÉCOLE école"),
        (4, "ha " * 20),
        (None, "one"),
    ]
    items += [(5, None), (6, ""), (7, "?!")]
    words = long_item.split()
    texts = [
        *EDGE_CASE_TEXTS,
        long_item.upper().replace(" ", ",\n"),
        " ".join(words[:12]),
        " ".join(words[12:25] + ["gap"] + words[20:]),
        f"{generate_text(1, 200_000)} {long_item}",
    ]
    result_df = find_contamination(
        documents(spark, texts), benchmark(spark, items), block_bytes=block_bytes
    )
    rows = collect_sorted(result_df.drop("text"))
    expected = list(brute_force.find_benchmark_matches(texts, items))
    assert [(row.hit_words, row.item_ids) for row in rows] == expected
    assert [r.n_words for r in rows] == [
        len(brute_force.alphanumeric_words(t)) for t in texts
    ]


def test_five_percent_contamination_threshold_is_inclusive(spark):
    docs_df = documents(
        spark,
        [f"{generate_text(1, num_words)} {BENCHMARK_ITEM}" for num_words in (247, 248)]
        + [None],
    )
    result_df = find_contamination(docs_df, benchmark(spark, [(1, BENCHMARK_ITEM)]))
    assert [row.contaminated for row in collect_sorted(result_df)] == [
        True,
        False,
        False,
    ]
    assert "Join" not in get_executed_plan(result_df)


def test_preserves_clean_rows_with_duplicates_null_ids_and_conflicting_columns(spark):
    docs_df = create_documents_df_with_ids(
        spark, [(1, "clean"), (1, "clean"), (None, None), (None, BENCHMARK_ITEM)]
    )
    docs_df = with_conflicting_columns(docs_df)
    benchmark_df = benchmark(spark, [(1, BENCHMARK_ITEM)])
    clean_rows = collect_sorted(drop_contaminated(docs_df, benchmark_df))
    assert [(row.doc_id, row.text) for row in clean_rows] == [
        (1, "clean"),
        (1, "clean"),
        (None, None),
    ]
    assert_columns_preserved(clean_rows[0])
    assert_columns_preserved(
        find_contamination(docs_df, benchmark_df).first(), ["n_words", "hit_words"]
    )


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            documents(spark, [BENCHMARK_ITEM]), benchmark(spark, [])
        ).count()
        == 1
    )
    assert find_contamination(
        documents(spark, []), benchmark(spark, [(1, BENCHMARK_ITEM)])
    ).isEmpty()

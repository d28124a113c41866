"""Benchmark decontamination: find corpus passages that also appear in benchmark items.

Benchmark n-grams are compiled into Wu-Manber patterns and shipped to the tasks, so the corpus is
scanned without a shuffle. A benchmark too large to ship at once is split into blocks, with one
corpus scan per block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from piecework.llm.arrays import (
    SpanHasher,
    run_start_mask,
    merge_spans,
    sizes_to_segment_ids,
    ranges,
)
from piecework.llm.frames import (
    ColumnBatch,
    with_text_columns,
    skew_safe_join,
    to_list_array,
    quoted,
)
from piecework.llm.words import ALPHANUMERIC_SPLIT, TokenizedTexts
from piecework.llm.wu_manber import WuManberMatcher
from piecework.sources.scratch import materialize

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD_PERCENT = 5
# A block's lookup tables use about eight times as much memory as its text.
BLOCK_BYTES = 8 * 2**20

_MATCHES_SCHEMA = "n_words long, hit_words array<int>, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    percent: int = CONTAMINATION_THRESHOLD_PERCENT,
    block_bytes: int = BLOCK_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Annotate ``docs`` with their n-gram overlap with ``benchmark`` (``item_id``, ``text``).

    Words are runs of digits, letters and non-ASCII characters, with ASCII letters lowercased. An
    n-gram is ``window_words`` consecutive words of an item, or the entire item if it is shorter.
    These columns are added, replacing any with the same names:

    - ``n_words``: the document's word count;
    - ``hit_words``: the sorted, zero-based positions of words covered by a matching n-gram;
    - ``item_ids``: the ids of items with a matching n-gram, as sorted strings;
    - ``contaminated``: whether there is a match and at least ``percent``% of words are covered.

    Null and empty texts have no words, so such documents are clean and such items never match.
    An item with a null id can match but is not listed. Duplicate items count once, duplicate
    documents each keep their row, and an empty benchmark leaves all documents clean.
    """
    blocks = _iter_benchmark_blocks(benchmark, window_words, block_bytes)
    matches_df = with_text_columns(
        docs, text_column, _MATCHES_SCHEMA, next(blocks).findings
    )
    digest = F.sha2(quoted(text_column), 256).alias("digest")
    texts = docs.select(digest, quoted(text_column).alias("text"))
    extra_hit_dfs = [
        materialize(
            with_text_columns(texts, "text", _MATCHES_SCHEMA, block.findings)
            .where(F.size("hit_words") > 0)
            .select("digest", "hit_words", "item_ids")
            .distinct()
        )
        for block in blocks
    ]
    if extra_hit_dfs:
        keyed_df = matches_df.select(
            F.struct("*").alias("row"), digest, quoted(id_column).alias("id")
        )
        matches_df = _merge_hits(keyed_df, reduce(DataFrame.union, extra_hit_dfs))
    hit_count = F.size("hit_words").cast("long")
    is_contaminated = (hit_count > 0) & (100 * hit_count >= percent * F.col("n_words"))
    return matches_df.withColumn("contaminated", is_contaminated)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options: int,
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving the input columns."""
    packed_df = docs.select(
        F.struct("*").alias("row"),
        quoted(id_column).alias("doc_id"),
        quoted(text_column).alias("text"),
    )
    flagged_df = find_contamination(packed_df, benchmark, **options)
    return flagged_df.where(~F.col("contaminated")).select("row.*")


class _BenchmarkBlock:
    """An inverted index from distinct n-grams to the items in one block that contain them."""

    def __init__(
        self, item_ids: Sequence[str | None], texts: Sequence[bytes], window_words: int
    ):
        words = TokenizedTexts(texts, ALPHANUMERIC_SPLIT)
        starts, ends, ngrams_per_item = words.windows(window_words, or_whole=True)
        hashes = SpanHasher(words.hashes())(starts, ends)
        order = np.argsort(hashes)
        run_starts = np.flatnonzero(run_start_mask(hashes[order]))
        self._ids = list(item_ids)
        self._items = sizes_to_segment_ids(ngrams_per_item)[order].astype(np.int32)
        self._item_bounds = np.append(run_starts, len(order)).astype(np.int32)
        self._searcher = WuManberMatcher(
            words, starts[order[run_starts]], ends[order[run_starts]]
        )

    def findings(self, texts: Sequence[bytes]) -> ColumnBatch:
        words = TokenizedTexts(texts, ALPHANUMERIC_SPLIT)
        match_starts, pattern_ids = self._searcher.search(words)
        span_starts, span_ends = merge_spans(
            match_starts, match_starts + self._searcher.sizes[pattern_ids]
        )
        hit_indices = ranges(span_starts, span_ends - span_starts)
        positions = hit_indices - words.bounds[words.text_of(hit_indices)]
        patterns_per_text = np.split(
            pattern_ids, np.searchsorted(match_starts, words.bounds[1:-1])
        )
        return {
            "n_words": words.counts,
            "hit_words": to_list_array(
                positions, np.searchsorted(hit_indices, words.bounds)
            ),
            "item_ids": [
                self._item_ids(np.unique(ids)) if len(ids) else []
                for ids in patterns_per_text
            ],
        }

    def _item_ids(self, pattern_ids: np.ndarray) -> list[str]:
        starts = self._item_bounds[pattern_ids]
        ends = self._item_bounds[pattern_ids + 1]
        item_indices = np.unique(self._items[ranges(starts, ends - starts)])
        return sorted({self._ids[index] for index in item_indices.tolist()} - {None})


def _iter_benchmark_blocks(
    benchmark: DataFrame, window_words: int, block_bytes: int
) -> Iterator[_BenchmarkBlock]:
    """Hash-partition the benchmark into blocks of about ``block_bytes`` and collect them lazily."""
    items_df = benchmark.where(F.col("text").isNotNull()).select(
        F.col("item_id").cast("string"), F.col("text").cast("binary")
    )
    items_df = materialize(items_df.distinct())
    total_bytes = items_df.agg(
        F.sum(F.length("text") + F.coalesce(F.length("item_id"), F.lit(0)))
    ).first()[0]
    num_blocks = max(1, math.ceil((total_bytes or 0) / block_bytes))
    for block_index in range(num_blocks):
        block = items_df.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_index
        ).toArrow()
        yield _BenchmarkBlock(
            block["item_id"].to_pylist(), block["text"].to_pylist(), window_words
        )


def _merge_hits(matches_df: DataFrame, extra_hits_df: DataFrame) -> DataFrame:
    array_columns = ("hit_words", "item_ids")
    merged_df = extra_hits_df.groupBy("digest").agg(
        *(F.flatten(F.collect_list(n)).alias(n) for n in array_columns)
    )
    row = F.col("row")
    for name in array_columns:
        merged_array = F.array_sort(F.array_union(F.col("row")[name], name))
        row = row.withField(name, F.coalesce(merged_array, F.col("row")[name]))
    return (
        skew_safe_join(matches_df, merged_df, ["digest"], F.col("id"))
        .select(row.alias("row"))
        .select("row.*")
    )

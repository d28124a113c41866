"""Corpus-wide exact substring deduplication using a sparse suffix array.

1. Sample the suffixes at minimiser positions (anchors, about one word in twenty) as narrow rows.
2. Sort them globally by their leading words (head), then by their surrounding words (context).
   Comparing adjacent rows resolves nearly all of them as either unique or inside a longer duplicate.
3. The unresolved suffixes lie at duplicate boundaries. Fetch the words for those only, sort them
   lexicographically, and extend matches between adjacent rows in both directions.
4. Join the resulting spans back to their documents and remove them.

To avoid skew, the first sort includes the location in its range partitioning key and the second is
split into runs of bounded size, so even a passage shared by a third of all documents is distributed
evenly. See ``suffix_array`` for the terminology and per-task logic. Anchor and span lists grow with
the corpus and are never broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from piecework.llm.arrays import merge_spans, sizes_to_segment_ids
from piecework.llm.frames import (
    ColumnBatch,
    with_text_columns,
    skew_safe_join,
    doc_key_columns,
    to_list_array,
    map_batches,
    quoted,
    to_struct_array,
)
from piecework.llm.suffix_array import SparseSuffixMatcher
from piecework.llm.words import WHITESPACE_SPLIT, TokenizedTexts
from piecework.session import configured
from piecework.sources.scratch import materialize

PASSAGE_WORDS = 50
HEAD_WORDS = 12
MAX_RUN_SIZE = 128

_DOC_KEY = ["doc", "variant"]
_BOUNDS_SCHEMA = "start int, anchor int, end int"
_ANCHORS_SCHEMA = f"anchors array<struct<head long, context long, {_BOUNDS_SCHEMA}>>"
_COMPARED_SCHEMA = (
    f"doc long, variant long, {_BOUNDS_SCHEMA}, repeated boolean, later boolean, unsettled boolean, "
    "run long, partial boolean"
)
_SUFFIXES_SCHEMA = "suffixes array<struct<run long, partial boolean, anchor int, before binary, suffix binary>>"
_EXTENDED_SCHEMA = (
    "doc long, variant long, start int, end int, later boolean, window long"
)
_SPANS_TYPE = "array<struct<start int, end int>>"
_REMOVAL_SCHEMA = (
    f"kept_text binary, repeated_spans {_SPANS_TYPE}, removed_spans {_SPANS_TYPE}"
)

# Each step is materialized, so its shuffle files can be cleaned up as soon as it finishes.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def find_repeated_spans(
    docs: DataFrame,
    passage_words: int = PASSAGE_WORDS,
    head_words: int = HEAD_WORDS,
    run_limit: int = MAX_RUN_SIZE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the word ``spans`` of each document that has repeats, keyed by ``doc_key_columns``.

    Spans may overlap. Together they cover every sequence of ``passage_words`` words that also
    occurs elsewhere. Spans flagged ``later`` cover the sequences that have an earlier occurrence.
    ``head_words`` and ``run_limit`` affect only performance.
    """
    if passage_words < 1:
        raise ValueError("a passage needs at least one word")
    matcher = SparseSuffixMatcher(
        passage_words, min(head_words, passage_words), run_limit
    )
    texts = docs.select(
        *doc_key_columns(id_column, text_column), quoted(text_column).alias("text")
    )
    span_columns = [*_DOC_KEY, "start", "end", "later"]
    with configured(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        compared = materialize(_compare_heads(texts, matcher))
        extended = materialize(
            _extend_matches(texts, compared.where("unsettled"), matcher)
        )
        spans = (
            compared.where("repeated")
            .select(*span_columns)
            .union(extended.where(F.col("window").isNull()).select(*span_columns))
            .union(
                _match_across_runs(extended.where(F.col("window").isNotNull())).select(
                    *span_columns
                )
            )
        )
        spans_agg = F.collect_list(F.struct("start", "end", "later")).alias("spans")
        return materialize(spans.groupBy(*_DOC_KEY).agg(spans_agg))


def remove_repeated_passages(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options: int,
) -> DataFrame:
    """Deduplicate passages across ``docs``, keeping only the first occurrence of each.

    Words are split on ASCII whitespace and must match exactly; the whitespace itself may differ.
    Occurrences are ordered by integer id (nulls last), then by position, so repeats within a
    document are removed too. ``options`` are passed to ``find_repeated_spans``. The following
    columns are added, replacing any with the same names:

    - ``repeated_spans`` and ``n_repeated_words``: all text that also occurs elsewhere, as
      zero-based, half-open spans over the original words;
    - ``removed_spans`` and ``n_removed_words``: the subset that was removed.

    All rows are kept, even if their text becomes empty. Null, empty and short texts are unchanged.
    Rows with the same id and text count as one document, not as duplicates of each other; different
    texts with the same id are ordered by text hash. Empty input returns no rows.
    """
    spans = find_repeated_spans(
        docs, id_column=id_column, text_column=text_column, **options
    )
    rows = docs.select(
        *doc_key_columns(id_column, text_column), F.struct("*").alias("row")
    )
    rows = rows.join(spans.hint("merge"), _DOC_KEY, "left")
    text = F.col("row")[text_column]
    deduplicated = with_text_columns(
        rows,
        F.when(F.col("spans").isNotNull(), text),
        _REMOVAL_SCHEMA,
        _remove_spans,
        "spans",
    )
    added_columns = {}
    for kind in ("repeated", "removed"):
        added_columns[f"{kind}_spans"] = F.col(f"{kind}_spans")
        added_columns[f"n_{kind}_words"] = F.aggregate(
            f"{kind}_spans",
            F.lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        )
    input_columns = {
        name: F.col("row")[name] for name in docs.drop(*added_columns).columns
    }
    input_columns[text_column] = F.coalesce(F.col("kept_text").cast("string"), text)
    return deduplicated.select(
        *(
            column.alias(name)
            for name, column in (input_columns | added_columns).items()
        )
    )


def _compare_heads(texts: DataFrame, matcher: SparseSuffixMatcher) -> DataFrame:
    sampled = with_text_columns(texts, "text", _ANCHORS_SCHEMA, matcher.sample).select(
        *_DOC_KEY, F.inline("anchors")
    )
    sort_keys = ["head", "context", *_DOC_KEY, "anchor"]
    sorted_anchors = (
        materialize(sampled)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    return map_batches(sorted_anchors, _COMPARED_SCHEMA, matcher.compare_heads)


def _extend_matches(
    texts: DataFrame, anchors: DataFrame, matcher: SparseSuffixMatcher
) -> DataFrame:
    anchor = F.struct("run", "partial", "start", "anchor", "end")
    anchors_by_doc = materialize(
        anchors.groupBy(*_DOC_KEY).agg(F.collect_list(anchor).alias("anchors"))
    )
    texts_with_anchors = texts.join(anchors_by_doc.hint("merge"), _DOC_KEY)
    fetched = with_text_columns(
        texts_with_anchors, "text", _SUFFIXES_SCHEMA, matcher.fetch, "anchors"
    )
    suffixes = fetched.select(*_DOC_KEY, F.inline("suffixes"))
    sorted_suffixes = suffixes.repartition("run").sortWithinPartitions("run", "suffix")
    return map_batches(sorted_suffixes, _EXTENDED_SCHEMA, matcher.extend)


def _match_across_runs(windows: DataFrame) -> DataFrame:
    """Given each window's first occurrence per run, return those that also occur in another run."""
    location = F.struct(*_DOC_KEY, "start")
    min_max_aggs = F.min(location).alias("first"), F.max(location).alias("last")
    duplicate_windows = (
        windows.groupBy("window").agg(*min_max_aggs).where("first != last").drop("last")
    )
    matched = skew_safe_join(windows, duplicate_windows, ["window"], location, "inner")
    return matched.withColumn("later", location != F.col("first"))


def _remove_spans(texts: Sequence[bytes], spans: pa.Array) -> ColumnBatch:
    words = TokenizedTexts(texts, WHITESPACE_SPLIT)
    flat_spans = spans.flatten()
    is_later = flat_spans.field("later").to_numpy(zero_copy_only=False)
    # Pad each text by one position so that spans from different texts are never merged.
    text_offsets = words.bounds + np.arange(len(words.bounds))
    span_offsets = text_offsets[
        sizes_to_segment_ids(spans.value_lengths().fill_null(0).to_numpy())
    ]
    starts = span_offsets + flat_spans.field("start").to_numpy()
    ends = span_offsets + flat_spans.field("end").to_numpy()

    def merge_selected(selection: np.ndarray | slice) -> pa.Array:
        start, end = merge_spans(starts[selection], ends[selection])
        bounds = np.searchsorted(start, text_offsets)
        base = np.repeat(text_offsets[:-1], np.diff(bounds))
        return to_list_array(
            to_struct_array(start=start - base, end=end - base), bounds
        )

    removed_spans = merge_selected(is_later)
    kept_texts = [
        (
            _remove_spans_from_text(texts[text_index], words, text_index, text_spans)
            if text_spans
            else None
        )
        for text_index, text_spans in enumerate(removed_spans.to_pylist())
    ]
    return {
        "kept_text": kept_texts,
        "repeated_spans": merge_selected(slice(None)),
        "removed_spans": removed_spans,
    }


def _remove_spans_from_text(
    text: bytes, words: TokenizedTexts, text_index: int, spans: Sequence[dict]
) -> bytes:
    """Remove each span with its trailing whitespace, or its leading whitespace if it ends the text."""
    starts = (
        words.starts[words.bounds[text_index] : words.bounds[text_index + 1]]
        - words.origins[text_index]
    )
    byte_offsets = np.append(starts, len(text))
    boundaries = [
        0,
        *(byte_offsets[span[side]] for span in spans for side in ("start", "end")),
        len(text),
    ]
    kept_text = b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return kept_text.rstrip() if spans[-1]["end"] == len(starts) else kept_text

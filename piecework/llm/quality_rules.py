"""Quality filtering with two fixed thresholds and gradient-boosted trees over text statistics.

Monotonic constraints keep the trees interpretable as rules: more symbols, capitals or repetition
can only lower a score, and more words can only raise it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from piecework.llm.arrays import mix64, sizes_to_segment_ids, segment_sums
from piecework.llm.boosted_trees import BoostedTrees, fit_boosted_trees
from piecework.llm.frames import (
    ColumnBatch,
    with_text_columns,
    sample_labelled_docs,
    collect_training_arrays,
    matrix_to_list_array,
)
from piecework.llm.words import WHITESPACE_SPLIT, TokenizedTexts

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_SCORE = 0.5
MAX_TRAINING_ROWS = 20_000

# Each feature is (numerator statistic, denominator statistic, monotonic constraint).
FEATURES = (
    ("n_words", None, 1),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
    ("n_symbols", "word_chars", -1),
    ("n_capitals", "word_chars", -1),
    ("n_digits", "word_chars", -1),
    ("n_punctuation", "n_words", 0),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_doubled_words", "n_words", -1),
)

_CHARACTER_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": bytes(range(ord("A"), ord("Z") + 1)),
    "n_digits": b"0123456789",
    "n_punctuation": b".,;:!?",
}
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_WHITE_SPACE = b" \t\n\v\f\r"
_REPEAT_WORDS = 3
_STATISTIC_NAMES = (
    *(
        "n_words",
        "word_chars",
        "n_lines",
        "n_dup_lines",
        "n_repeat_words",
        "n_doubled_words",
    ),
    *_CHARACTER_CLASSES,
)


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> BoostedTrees:
    """Fit the trees on at most ``max_training_rows`` documents that have a ``label`` in ``labels``.

    Label 1 is good. If no document is labelled bad, the trees reject none.
    """
    sample = sample_labelled_docs(
        docs, labels, max_training_rows, id_column, text_column
    )
    features_df = with_text_columns(
        sample, "text", "features array<double>", _extract_features
    )
    features, targets = collect_training_arrays(features_df, len(FEATURES))
    return fit_boosted_trees(
        features, targets, [constraint for _, _, constraint in FEATURES]
    )


def apply_quality_rules(
    docs: DataFrame,
    trees: BoostedTrees,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
    min_score: float = MIN_SCORE,
    text_column: str = "text",
) -> DataFrame:
    """Add text statistics and filter results to ``docs``, replacing any columns with the same names.

    Words are split on ASCII whitespace and lines on line feeds; blank lines are ignored.

    - ``n_words``, ``n_lines`` and ``word_chars``, the number of code points in words;
    - ``n_symbols`` (``#*$%&|<>``), ``n_capitals``, ``n_digits`` and ``n_punctuation``, all ASCII;
    - ``n_dup_lines``: lines that duplicate an earlier line;
    - ``n_repeat_words``: words in a trigram that occurs more than once in the text;
    - ``n_doubled_words``: words equal to the next word;
    - ``score``: the predicted probability that the text is good;
    - ``base_failed``: fewer than ``min_words`` words, or over ``max_repeat_percent`` repeated;
    - ``kept``: not ``base_failed``, and a score of at least ``min_score``.

    Null and empty texts have all counts 0 and fail. Duplicate rows get the same result, and empty
    input returns no rows.
    """
    schema = ", ".join([*(f"{name} long" for name in _STATISTIC_NAMES), "score double"])
    scored = with_text_columns(docs, text_column, schema, partial(_score, trees))
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < min_words) | is_repetitive
    is_kept = ~base_failed & (F.col("score") >= min_score)
    return scored.withColumns({"base_failed": base_failed, "kept": is_kept})


def _extract_features(texts: Sequence[bytes]) -> ColumnBatch:
    return {
        "features": matrix_to_list_array(
            _build_feature_matrix(_compute_text_statistics(texts))
        )
    }


def _score(trees: BoostedTrees, texts: Sequence[bytes]) -> ColumnBatch:
    statistics = _compute_text_statistics(texts)
    return {
        **statistics,
        "score": trees.probabilities(_build_feature_matrix(statistics)),
    }


def _build_feature_matrix(statistics: ColumnBatch) -> np.ndarray:
    return np.column_stack(
        [
            statistics[numerator] / np.maximum(statistics.get(denominator, 1), 1)
            for numerator, denominator, _ in FEATURES
        ]
    )


def _compute_text_statistics(texts: Sequence[bytes]) -> dict[str, np.ndarray]:
    def count_bytes_excluding(characters: bytes) -> np.ndarray:
        return np.array([len(text.translate(None, characters)) for text in texts])

    words = TokenizedTexts(texts, WHITESPACE_SPLIT)
    sizes = np.array([len(text) for text in texts])
    lines_by_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    # Salt the hashes with the text index so that words only match within the same text.
    hashes = words.hashes() + sizes_to_segment_ids(words.counts).astype(np.uint64)
    ngram_starts, _, _ = words.windows(_REPEAT_WORDS)
    ngram_hashes = np.zeros(len(ngram_starts), np.uint64)
    for offset in range(_REPEAT_WORDS):
        ngram_hashes = mix64(ngram_hashes) + hashes[ngram_starts + offset]
    is_repeated, is_doubled = np.zeros((2, len(words)), bool)
    is_repeated[
        ngram_starts[pd.Index(ngram_hashes).duplicated(keep=False), None]
        + np.arange(_REPEAT_WORDS)
    ] = True
    is_doubled[:-1] = hashes[:-1] == hashes[1:]
    return {
        "n_words": words.counts,
        "word_chars": count_bytes_excluding(_WHITE_SPACE + _CONTINUATION_BYTES),
        "n_lines": np.array([len(lines) for lines in lines_by_text]),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_by_text]
        ),
        "n_repeat_words": segment_sums(is_repeated, words.bounds),
        "n_doubled_words": segment_sums(is_doubled, words.bounds),
        **{
            name: sizes - count_bytes_excluding(characters)
            for name, characters in _CHARACTER_CLASSES.items()
        },
    }

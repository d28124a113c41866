"""A quality classifier built on word vectors learned by random indexing.

Every word has a fixed sparse *index vector* with a few +1/-1 entries, and its *context vector* is
the sum of its neighbours' index vectors across the corpus (Sahlgren, "An introduction to random
indexing", 2005). These integer sums need one scan and are independent of partitioning. A document's
features are its pooled word vectors, which are scored by a small ``MLPClassifier``.

Tokenization is case-sensitive, and runs of punctuation and line breaks count as words. Words are
hashed into a fixed number of buckets, which bounds the model size regardless of the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from piecework.llm.arrays import mix64
from piecework.llm.frames import (
    ColumnBatch,
    with_text_columns,
    sample_labelled_docs,
    map_batches,
    quoted,
    iter_text_slices,
    collect_training_arrays,
    matrix_to_list_array,
)
from piecework.llm.network import MLPClassifier, fit_mlp
from piecework.llm.words import WORD_PUNCT_SPLIT, TokenizedTexts

MIN_SCORE = 0.7
MAX_TRAINING_ROWS = 20_000
NUM_HASH_BUCKETS = 2**15
EMBEDDING_DIM = 64

_INDEX_VECTOR_SIGNS = (1, -1, 1, -1)
_NUM_FEATURES = 3 * EMBEDDING_DIM + 1
_WORD_BATCH_SIZE = 8192
# Smoothing prior: pooling adds this many average words to reduce the noise in short texts.
_PRIOR_WORDS = 16


@dataclass(frozen=True)
class QualityModel:
    """Word vectors (one row per hash bucket, centred on the corpus mean) and their classifier."""

    word_vectors: np.ndarray
    network: MLPClassifier


def learn_word_vectors(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """Learn a vector per hash bucket from all words in ``docs``, combining context and index vectors."""
    texts = docs.select(
        F.coalesce(quoted(text_column), F.lit("")).cast("binary").alias("text")
    )
    sum_columns = [*(f"sum_{dim}" for dim in range(EMBEDDING_DIM)), "uses"]
    schema = ", ".join(f"{name} long" for name in ["slot", *sum_columns])
    totals = (
        map_batches(texts, schema, _sum_context_vectors)
        .groupBy("slot")
        .sum(*sum_columns)
        .toArrow()
    )
    dense_totals = np.zeros((NUM_HASH_BUCKETS, len(sum_columns)))
    dense_totals[totals["slot"].to_numpy()] = np.column_stack(
        [c.to_numpy() for c in totals.columns[1:]]
    )
    context_vectors = _l2_normalize(dense_totals[:, :-1])
    frequencies = dense_totals[:, -1] / max(dense_totals[:, -1].sum(), 1)

    index_vectors = np.zeros((NUM_HASH_BUCKETS, EMBEDDING_DIM))
    for sign, dimensions in zip(_INDEX_VECTOR_SIGNS, _index_dimensions()):
        index_vectors[np.arange(NUM_HASH_BUCKETS), dimensions] += sign
    combined = _l2_normalize(
        _l2_normalize(index_vectors)
        + (context_vectors - frequencies @ context_vectors) * (frequencies > 0)[:, None]
    )
    return (combined - frequencies @ combined).astype(np.float32)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Learn word vectors from all ``docs`` and train the classifier on the labelled ones.

    ``labels`` has the id column and ``label`` (1 for good); at most ``max_training_rows`` are used.
    If no document is labelled bad, every score is 1.
    """
    word_vectors = learn_word_vectors(docs, text_column)
    sample = sample_labelled_docs(
        docs, labels, max_training_rows, id_column, text_column
    )
    features_df = with_text_columns(
        sample,
        "text",
        "features array<float>",
        partial(_extract_features, word_vectors),
    )
    return QualityModel(
        word_vectors, fit_mlp(*collect_training_arrays(features_df, _NUM_FEATURES))
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    min_score: float = MIN_SCORE,
    text_column: str = "text",
) -> DataFrame:
    """Add ``score``, the probability that a document is good, and the ``predicted`` label.

    ``predicted`` is 1 when ``score >= min_score``. Both replace existing columns with the same
    names. The score depends only on the full text, so duplicate texts get the same score. Null and
    empty texts are scored as texts with no words. Empty input returns no rows.
    """
    scored = with_text_columns(
        docs, text_column, "score double", partial(_score, model)
    )
    return scored.withColumn("predicted", (F.col("score") >= min_score).cast("int"))


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    min_score: float = MIN_SCORE,
    text_column: str = "text",
) -> DataFrame:
    """Filter ``docs`` to the rows that ``score_quality`` predicts are good, preserving all columns."""
    packed = docs.select(F.struct("*").alias("row"), quoted(text_column).alias("text"))
    return (
        score_quality(packed, model, min_score).where("predicted = 1").select("row.*")
    )


def _index_dimensions() -> np.ndarray:
    """Return the dimension of each nonzero index vector entry, indexed by ``[sign, bucket]``."""
    hashes = mix64(
        np.arange(1, len(_INDEX_VECTOR_SIGNS) * NUM_HASH_BUCKETS + 1, dtype=np.uint64)
    )
    return (
        (hashes % EMBEDDING_DIM)
        .astype(np.uint8)
        .reshape(len(_INDEX_VECTOR_SIGNS), NUM_HASH_BUCKETS)
    )


def hash_words_to_buckets(words: TokenizedTexts) -> np.ndarray:
    return (words.hashes() & (NUM_HASH_BUCKETS - 1)).astype(np.int64)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _sum_context_vectors(batches: Iterator[dict]) -> Iterator[ColumnBatch]:
    """Yield one partition's partial context vector sums and word counts for its non-empty buckets."""
    index_dimensions = _index_dimensions()
    sums = np.zeros(NUM_HASH_BUCKETS * EMBEDDING_DIM, np.int64)
    counts = np.zeros(NUM_HASH_BUCKETS, np.int64)
    for batch in batches:
        for text_slice in iter_text_slices(
            np.fromiter(map(len, batch["text"]), np.int64)
        ):
            words = TokenizedTexts(batch["text"][text_slice], WORD_PUNCT_SPLIT)
            buckets = hash_words_to_buckets(words)
            counts += np.bincount(buckets, minlength=NUM_HASH_BUCKETS)
            bigram_starts, _, _ = words.windows(2)
            left = buckets[bigram_starts]
            right = buckets[bigram_starts + 1]
            for row_offset, neighbour in (
                (left * EMBEDDING_DIM, right),
                (right * EMBEDDING_DIM, left),
            ):
                for sign, dimensions in zip(_INDEX_VECTOR_SIGNS, index_dimensions):
                    np.add.at(sums, row_offset + dimensions[neighbour], sign)
    used_buckets = np.flatnonzero(counts)
    columns = sums.reshape(NUM_HASH_BUCKETS, EMBEDDING_DIM)[used_buckets].T
    yield {
        "slot": used_buckets,
        "uses": counts[used_buckets],
        **{f"sum_{dim}": c for dim, c in enumerate(columns)},
    }


def _pool(word_vectors: np.ndarray, texts: Sequence[bytes]) -> np.ndarray:
    """Pool each text into per-dimension mean, RMS and lag-1 autocorrelation, plus its log length."""
    words = TokenizedTexts(texts, WORD_PUNCT_SPLIT)
    buckets = hash_words_to_buckets(words)
    sums, squares, products = np.zeros((3, len(texts), EMBEDDING_DIM))
    for text_index, (start, end) in enumerate(pairwise(words.bounds.tolist())):
        for batch_start in range(start, end, _WORD_BATCH_SIZE):
            vectors_with_next = word_vectors[
                buckets[batch_start : min(batch_start + _WORD_BATCH_SIZE + 1, end)]
            ]
            vectors = vectors_with_next[:_WORD_BATCH_SIZE]
            sums[text_index] += np.einsum("wd->d", vectors)
            squares[text_index] += np.einsum("wd,wd->d", vectors, vectors)
            products[text_index] += np.einsum(
                "wd,wd->d", vectors_with_next[:-1], vectors_with_next[1:]
            )
    counts = words.counts[:, None] + _PRIOR_WORDS
    squares += _PRIOR_WORDS / EMBEDDING_DIM
    pooled = [
        sums / counts,
        np.sqrt(squares / counts),
        products / squares,
        np.log(counts),
    ]
    return np.hstack(pooled, dtype=np.float32)


def _extract_features(word_vectors: np.ndarray, texts: Sequence[bytes]) -> ColumnBatch:
    return {"features": matrix_to_list_array(_pool(word_vectors, texts))}


def _score(model: QualityModel, texts: Sequence[bytes]) -> ColumnBatch:
    # Round for determinism: a matrix product's low-order bits can vary with a row's batch position.
    return {
        "score": model.network.probabilities(_pool(model.word_vectors, texts)).round(9)
    }

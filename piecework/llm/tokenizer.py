"""Corpus encoding and decoding that matches the output of the SentencePiece library.

For each slice of texts, a task encodes every distinct word once using ``merge_rounds``, then
assembles each text's token ids from the per-word results. No shuffle is required.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from piecework.llm.arrays import sizes_to_offsets, ranges, segment_sums
from piecework.llm.frames import ColumnBatch, with_text_columns, to_list_array
from piecework.llm.merge_rounds import TOMBSTONE, MergeTable
from piecework.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    SentencePieceModel,
)

# Use larger slices than usual, because each distinct word is encoded only once per slice.
_SLICE_BYTES = 2 * 2**20
_SPACE = ord(" ")
_ESCAPED_BYTE_RE = re.compile("[\udc80-\udcff]")


def load_tokenizer(spark: SparkSession, model_path: str) -> Tokenizer:
    """Load a SentencePiece ``.model`` file from any file system accessible to Spark."""
    content = spark.read.format("binaryFile").load(model_path).first()["content"]
    return Tokenizer(SentencePieceModel.parse(bytes(content)))


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    also_decode: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``token_ids`` column encoding each full text, without BOS or EOS tokens.

    If ``also_decode`` is true, the round-tripped text is added as ``decoded`` in the same pass.
    Existing columns with these names are replaced. Null and empty texts produce no tokens, and
    invalid UTF-8 bytes are treated as U+FFFD. Rows are encoded independently, so duplicate rows
    get identical results and empty input gives empty output.
    """
    schema = "token_ids array<int>" + ", decoded string" * also_decode
    encode_fn = partial(_encode_batch, tokenizer, also_decode)
    return with_text_columns(
        docs, text_column, schema, encode_fn, slice_bytes=_SLICE_BYTES
    )


def decode(
    df: DataFrame, tokenizer: Tokenizer, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a ``decoded`` column, replacing any existing column of that name.

    A null or empty list decodes to an empty string. Null and out-of-vocabulary ids are treated as
    the unknown token.
    """
    null_text = F.lit(None).cast("string")
    return with_text_columns(
        df, null_text, "decoded string", partial(_decode_batch, tokenizer), ids_column
    )


class Tokenizer:
    """Encodes and decodes text using lookup tables built from a SentencePiece model.

    A symbol is either a piece id or, for an unknown character, the vocabulary size plus its code point.
    """

    def __init__(self, model: SentencePieceModel):
        self._size = len(model.texts)
        self._unknown = model.kinds.index(UNKNOWN)
        self._prefix = b" " if model.dummy_prefix else b""
        pieces = list(zip(model.texts, model.kinds))
        vocab = {
            text: piece_id
            for piece_id, (text, kind) in enumerate(pieces)
            if kind == NORMAL
        }
        symbols = {c: self._size + ord(c) for text in vocab for c in text} | vocab
        ranks = np.unique(np.negative(model.scores), return_inverse=True)[1].tolist()
        self._merges = MergeTable(
            {
                (symbols[text[:split]], symbols[text[split:]]): (
                    ranks[piece_id],
                    piece_id,
                )
                for text, piece_id in vocab.items()
                for split in range(1, len(text))
                if text[:split] in symbols and text[split:] in symbols
            }
        )
        char_ids = {
            ord(text): piece_id for text, piece_id in vocab.items() if len(text) == 1
        }
        self._letters = pd.Index(char_ids)
        self._letter_ids = np.array(list(char_ids.values()))
        char_bigrams = {
            ord(a) << 32 | ord(b) for text in vocab for a, b in zip(text, text[1:])
        }
        self._joinable = pd.Index(sorted(char_bigrams), np.int64)

        surfaces = [
            _piece_to_bytes(text, kind, model.unknown_surface) for text, kind in pieces
        ]
        byte_ids = {
            surfaces[n][0]: n for n, kind in enumerate(model.kinds) if kind == BYTE
        }
        self._byte_ids = [byte_ids[byte] for byte in range(256)]
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._silent = np.equal(model.kinds, CONTROL)
        self._spaced = np.array(
            [kind == NORMAL and text[0] == " " for text, kind in pieces]
        )

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts, returning the concatenated token ids and per-text offsets."""
        space_mark = SPACE_MARK.encode()
        normalized = [
            text
            and self._prefix + _replace_invalid_utf8(text).replace(space_mark, b" ")
            for text in texts
        ]
        data = b"".join(normalized)
        text_offsets = sizes_to_offsets([len(text) for text in normalized])
        is_space = np.frombuffer(data, np.uint8) == _SPACE
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_string(), len(word_offsets) - 1, buffers)
        words = words.dictionary_encode()

        ids, id_offsets = self._encode_words(words.dictionary)
        word_indices = words.indices.to_numpy()
        token_counts = np.diff(id_offsets)[word_indices]
        return (
            ids[ranges(id_offsets[word_indices], token_counts)],
            sizes_to_offsets(token_counts)[np.searchsorted(word_offsets, text_offsets)],
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """Decode the ``ids`` between each pair of consecutive offsets into UTF-8 text."""
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._unknown)
        pieces = pa.LargeListArray.from_arrays(offsets, self._surfaces.take(ids))
        texts = pc.binary_join(pieces, pa.scalar(b"", pa.large_binary())).to_pylist()
        non_control = np.flatnonzero(~self._silent[ids])
        first_ids = np.append(ids[non_control], self._unknown)[
            np.searchsorted(non_control, offsets[:-1])
        ]
        prefix_lengths = self._spaced[first_ids] * len(self._prefix)
        return [
            _replace_invalid_utf8(text[prefix_length:])
            for text, prefix_length in zip(texts, prefix_lengths.tolist())
        ]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_offsets = sizes_to_offsets(pc.utf8_length(words).to_numpy())
        chars = "".join(words.to_pylist())
        code_points = np.frombuffer(chars.encode("utf-32-le"), "<u4").astype(np.int64)
        char_indices = self._letters.get_indexer(code_points)
        symbols = np.where(
            char_indices >= 0, self._letter_ids[char_indices], self._size + code_points
        )
        # A merge cannot span a character bigram that appears in no piece, so split words there.
        is_segment_start = np.ones(len(code_points) + 1, bool)
        is_segment_start[1:-1] = (
            self._joinable.get_indexer(code_points[:-1] << 32 | code_points[1:]) < 0
        )
        is_segment_start[word_offsets] = True
        merged = self._merges.apply(symbols, np.diff(np.flatnonzero(is_segment_start)))

        is_unknown = merged >= self._size
        fallback_bytes = [
            chr(code_point).encode() for code_point in code_points[is_unknown].tolist()
        ]
        token_counts = (merged != TOMBSTONE).astype(np.int64)
        token_counts[is_unknown] = [len(char_bytes) for char_bytes in fallback_bytes]
        ids = np.repeat(merged, token_counts).astype(np.int32)
        ids[np.repeat(is_unknown, token_counts)] = [
            self._byte_ids[byte] for byte in b"".join(fallback_bytes)
        ]
        return ids, sizes_to_offsets(segment_sums(token_counts, word_offsets))


def _piece_to_bytes(text: str, kind: int, unknown_surface: bytes) -> bytes:
    if kind == BYTE:
        return bytes([int(text.strip("<>"), 16)])
    return {CONTROL: b"", UNKNOWN: unknown_surface}.get(kind, text.encode())


def _replace_invalid_utf8(text: bytes) -> bytes:
    """Replace each invalid UTF-8 byte with U+FFFD."""
    try:
        text.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE_RE.sub("�", text.decode(errors="surrogateescape")).encode()
    return text


def _encode_batch(
    tokenizer: Tokenizer, also_decode: bool, texts: Sequence[bytes]
) -> ColumnBatch:
    ids, offsets = tokenizer.encode(texts)
    decoded = {"decoded": tokenizer.decode(ids, offsets)} if also_decode else {}
    return {"token_ids": to_list_array(ids, offsets), **decoded}


def _decode_batch(
    tokenizer: Tokenizer, _: Sequence[bytes], ids: pa.Array
) -> ColumnBatch:
    offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    return {
        "decoded": tokenizer.decode(ids.flatten().fill_null(-1).to_numpy(), offsets)
    }

"""Licence scanning with a positional inverted index of rare words.

Each key phrase is indexed by its highest-IDF words (with IDF computed over the templates) and their
offsets. A text's words are looked up in the index, postings that imply the same phrase start are
intersected, and each candidate is verified by direct comparison. A template matches when all its
key phrases, and enough of its other words, occur near their expected relative positions.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from piecework.llm.arrays import find_equal_pairs
from piecework.llm.frames import ColumnBatch, with_text_columns
from piecework.llm.licence_templates import TEMPLATES, LicenceTemplate
from piecework.llm.words import ALPHANUMERIC_SPLIT, TokenizedTexts

MIN_SCORE = 0.6
SLACK_WORDS = 3

_RARE_WORDS_PER_PHRASE = 2
_FILTER_BITS = 16
_MATCH_SCHEMA = "struct<label string, base boolean, start long, end long, score double>"


def scan_licences(
    docs: DataFrame,
    templates: Sequence[LicenceTemplate] = TEMPLATES,
    min_score: float = MIN_SCORE,
    slack_words: int = SLACK_WORDS,
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_words`` and ``licences`` columns to ``docs``, replacing any with the same names.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. Each match
    has its template's ``label`` and ``base``, the half-open word span from its first key phrase to
    its last, and a ``score``: the IDF-weighted fraction of the template's words found within
    ``slack_words`` of their expected position. Matches are ordered by ``start``, then by template,
    and may overlap. Null and empty texts have no words and no matches. Rows are scanned
    independently, so duplicate rows get identical results and empty input gives empty output.
    """
    index = _LicenceIndex(templates, min_score, slack_words)
    return with_text_columns(
        docs, text_column, f"n_words long, licences array<{_MATCH_SCHEMA}>", index.scan
    )


class _ParsedTemplate(NamedTuple):
    """A tokenized template. ``optional`` holds (word, key phrase index, offset from the phrase)."""

    template: LicenceTemplate
    words: list[bytes]
    key_phrases: list[tuple[int, tuple[bytes, ...]]]
    optional: list[tuple[bytes, int, int]]


def _parse_template(template: LicenceTemplate) -> _ParsedTemplate:
    words, key_phrases, optional_offsets = [], [], []
    for part_idx, part in enumerate(
        re.split(r"\{\{(.*?)\}\}", template.wording, flags=re.S)
    ):
        tokens = part.encode().translate(ALPHANUMERIC_SPLIT.spelling).split()
        if part_idx % 2 and tokens:
            key_phrases.append((len(words), tuple(tokens)))
        else:
            optional_offsets += [
                (len(words) + i, max(len(key_phrases) - 1, 0))
                for i in range(len(tokens))
            ]
        words += tokens
    if not key_phrases:
        raise ValueError(f"a template for {template.label} has no key phrase")
    optional = [
        (words[offset], i, offset - key_phrases[i][0]) for offset, i in optional_offsets
    ]
    return _ParsedTemplate(template, words, key_phrases, optional)


class _LicenceIndex:
    def __init__(
        self, templates: Sequence[LicenceTemplate], min_score: float, slack: int
    ):
        self._min_score, self._slack = min_score, slack
        self._wordings = [_parse_template(template) for template in templates]
        doc_freqs = Counter(
            word for parsed in self._wordings for word in set(parsed.words)
        )
        self._idf = {
            word: math.log(1 + len(templates) / n) for word, n in doc_freqs.items()
        }
        self._phrases = sorted(
            {p for parsed in self._wordings for _, p in parsed.key_phrases}
        )

        rare_offsets = [self._rarest_offsets(phrase) for phrase in self._phrases]
        postings = [
            (i, offset) for i, offsets in enumerate(rare_offsets) for offset in offsets
        ]
        keys = TokenizedTexts(
            [self._phrases[i][offset] for i, offset in postings], ALPHANUMERIC_SPLIT
        ).hashes()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._postings = np.array(postings, np.int64).reshape(-1, 2)[order]
        self._votes_needed = np.array(
            [len(offsets) for offsets in rare_offsets], np.int64
        )
        self._filter = np.zeros(2**_FILTER_BITS, bool)
        self._filter[keys >> (64 - _FILTER_BITS)] = True

    def _rarest_offsets(self, phrase: Sequence[bytes]) -> list[int]:
        by_rarity = sorted(
            range(len(phrase)), key=lambda i: (self._idf[phrase[i]], len(phrase[i]))
        )
        return by_rarity[-_RARE_WORDS_PER_PHRASE:]

    def scan(self, texts: Sequence[bytes]) -> ColumnBatch:
        words = TokenizedTexts(texts, ALPHANUMERIC_SPLIT)
        licences = [[] for _ in texts]
        for text_idx, starts in self._phrase_starts(words).items():
            matches = (
                m
                for parsed in self._wordings
                for m in self._matches(parsed, words, text_idx, starts)
            )
            licences[text_idx] = sorted(matches, key=lambda match: match["start"])
        return {"n_words": words.counts, "licences": licences}

    def _phrase_starts(
        self, words: TokenizedTexts
    ) -> dict[int, dict[tuple, list[int]]]:
        """Return the sorted start positions of each key phrase, grouped by text index."""
        hashes = words.hashes()
        positions = np.flatnonzero(self._filter[hashes >> (64 - _FILTER_BITS)])
        probe_idx, posting_idx = find_equal_pairs(self._keys, hashes[positions])
        phrase_ids, offsets = self._postings[posting_idx].T
        candidate_keys = (positions[probe_idx] - offsets) * len(
            self._phrases
        ) + phrase_ids
        candidate_keys, hit_counts = np.unique(candidate_keys, return_counts=True)
        candidate_starts, phrase_ids = np.divmod(candidate_keys, len(self._phrases))
        is_valid = (hit_counts == self._votes_needed[phrase_ids]) & (
            candidate_starts >= 0
        )
        candidates = np.column_stack(
            [candidate_starts, phrase_ids, words.text_of(candidate_starts)]
        )[is_valid]
        starts = defaultdict(lambda: defaultdict(list))
        bounds = words.bounds.tolist()
        for start, phrase_id, text_idx in candidates.tolist():
            phrase = self._phrases[phrase_id]
            end = start + len(phrase)
            if end <= bounds[text_idx + 1] and words.phrase(start, end) == b" ".join(
                phrase
            ):
                starts[text_idx][phrase].append(start)
        return starts

    def _matches(
        self,
        parsed: _ParsedTemplate,
        words: TokenizedTexts,
        text_idx: int,
        starts: dict,
    ) -> Iterator[dict]:
        for start in starts.get(parsed.key_phrases[0][1], ()):
            if positions := self._align(parsed, start, starts):
                text_start, text_end = words.bounds[text_idx : text_idx + 2].tolist()
                score = self._score(
                    parsed, positions, words, range(text_start, text_end)
                )
                if score >= self._min_score:
                    yield {
                        "label": parsed.template.label,
                        "base": parsed.template.base,
                        "start": start - text_start,
                        "end": positions[-1]
                        + len(parsed.key_phrases[-1][1])
                        - text_start,
                        "score": score,
                    }

    def _align(
        self, parsed: _ParsedTemplate, start: int, starts: dict
    ) -> list[int] | None:
        """Return each key phrase's position, or None if any is not near its expected offset."""
        positions = [start]
        for (prev_offset, prev_phrase), (offset, phrase) in pairwise(
            parsed.key_phrases
        ):
            expected = positions[-1] + offset - prev_offset
            candidates = starts.get(phrase, ())
            idx = bisect_left(
                candidates,
                max(expected - self._slack, positions[-1] + len(prev_phrase)),
            )
            if idx == len(candidates) or candidates[idx] > expected + self._slack:
                return None
            positions.append(candidates[idx])
        return positions

    def _score(
        self,
        parsed: _ParsedTemplate,
        positions: list[int],
        words: TokenizedTexts,
        text_span: range,
    ) -> float:
        """Return the IDF-weighted fraction of template words found. Key phrases already match."""
        missing_weight = 0.0
        for word, phrase_idx, offset in parsed.optional:
            start = max(positions[phrase_idx] + offset - self._slack, text_span.start)
            end = min(positions[phrase_idx] + offset + self._slack + 1, text_span.stop)
            if start >= end or word not in words.phrase(start, end).split():
                missing_weight += self._idf[word]
        return 1 - missing_weight / sum(map(self._idf.get, parsed.words))

"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict

import xxhash


def lowercase_ascii(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def alphanumeric_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_ngrams(words, size):
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def find_benchmark_matches(texts, items, ngram_size=13):
    """Yield the matched word positions and matching benchmark item ids for each text."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := alphanumeric_words(text):
            for ngram in build_ngrams(words, min(ngram_size, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    for text in texts:
        words, matched_positions, matched_ids = alphanumeric_words(text), set(), set()
        for length in lengths:
            for start, ngram in enumerate(build_ngrams(words, length)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        yield sorted(matched_positions), sorted(
            str(item_id) for item_id in matched_ids - {None}
        )


def find_repeated_word_positions(docs, ngram_size):
    """Map each doc id to its word positions in repeated n-grams and in non-first occurrences."""
    ngrams_by_doc = {
        doc_id: build_ngrams(spaced_words(text), ngram_size)
        for doc_id, text in sorted(set(docs))
    }
    counts = Counter(ngram for ngrams in ngrams_by_doc.values() for ngram in ngrams)
    seen, result = set(), {}
    for doc_id, ngrams in ngrams_by_doc.items():
        repeated, removed = set(), set()
        for start, ngram in enumerate(ngrams):
            if counts[ngram] > 1:
                repeated.update(range(start, start + ngram_size))
                if ngram in seen:
                    removed.update(range(start, start + ngram_size))
                seen.add(ngram)
        result[doc_id] = (repeated, removed)
    return result


def simhash(text):
    words = spaced_words(lowercase_ascii(text))
    shingles = build_ngrams(words, min(3, len(words))) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def find_near_duplicate_pairs(fingerprints, max_distance=3):
    """Yield all key pairs whose fingerprints are within the given Hamming distance."""
    entries = list(fingerprints.items())
    for index, (a, fingerprint_a) in enumerate(entries):
        for b, fingerprint_b in entries[:index]:
            if ((fingerprint_a ^ fingerprint_b) % 2**64).bit_count() <= max_distance:
                yield a, b


def compute_text_statistics(text):
    words = spaced_words(text)
    lines = [line for line in (text or "").split("\n") if spaced_words(line)]
    counts = Counter(trigrams := build_ngrams(words, 3))
    repeated = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
    }


def compute_lcs_length(left, right):
    lengths = [0] * (len(right) + 1)
    for value in left:
        previous = lengths[:]
        for n, other in enumerate(right):
            lengths[n + 1] = (
                previous[n] + 1 if value == other else max(lengths[n], previous[n + 1])
            )
    return lengths[-1]

"""Brute-force reference implementations of the corpus operators, plus synthetic test texts."""

import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from fractions import Fraction
from hashlib import sha256

import numpy as np

DOCS_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    " two halves of\x1cone\x85word ",
    "ÉTÉ 😀 \x00 #*$%&|<>",
]


def split_words(text: str | None) -> list[str]:
    return re.findall("[^ \t-\r]+", text or "")


def sliding_windows(words: Sequence[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def generate_text(seed: int, num_words: int, vocabulary: int = 10**9) -> str:
    """Generate ``num_words`` random words. With the default vocabulary size, each is effectively unique."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def repetition_counts(text: str | None, width: int = 8) -> tuple[int, ...]:
    """Count words, word characters, symbols, duplicate lines, and the words and characters in repeated n-grams."""
    words = split_words(text)
    ngrams = sliding_windows(words, width)
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(width)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        sum(len(words[position]) for position in repeated_positions),
    )


def build_shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = split_words((text or "").encode().lower().decode())
    return set(sliding_windows(words, min(width, len(words)))) if words else set()


def near_duplicate_rows(
    docs: Sequence[tuple], width: int, min_similarity: str
) -> list[tuple]:
    """Return (id, shingle count, component, keep flag) per document, using exact Jaccard on pairs sharing a shingle."""
    shingle_sets = {doc_id: build_shingles(text, width) for doc_id, text in docs}
    threshold = Fraction(min_similarity)
    inverted_index = defaultdict(list)
    parent = {doc_id: doc_id for doc_id in shingle_sets}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for doc_id, shingles in shingle_sets.items():
        for other_id, overlap in Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        ).items():
            if threshold.denominator * overlap >= threshold.numerator * (
                len(shingles) + len(shingle_sets[other_id]) - overlap
            ):
                low, high = sorted([find_root(doc_id), find_root(other_id)])
                parent[high] = low
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return [
        (doc_id, len(shingles), find_root(doc_id), find_root(doc_id) == doc_id)
        for doc_id, shingles in shingle_sets.items()
    ]


def deduplicate_word_spans(docs: Iterable[tuple], width: int) -> dict[int, list[str]]:
    """Return each document's words after removing those covered by a previously seen n-gram."""
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(docs):
        words, duplicate_positions = split_words(text), set()
        for start, ngram in enumerate(sliding_windows(words, width)):
            if ngram in seen:
                duplicate_positions.update(range(start, start + width))
            seen.add(ngram)
        deduplicated[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in duplicate_positions
        ]
    return deduplicated


def nearest_neighbor_rows(
    vectors: Sequence[tuple], query_ids: Iterable[int], k: int
) -> list[tuple]:
    """Return (query id, rank, neighbor id, inner product) for each query's ``k`` nearest neighbors."""
    ids = np.array([row[0] for row in vectors])
    matrix = np.array([row[1] for row in vectors], float)
    rows = []
    for query_id in query_ids:
        scores = np.cumsum(matrix * matrix[ids == query_id], axis=1)[:, -1]
        top_indices = [
            idx for idx in np.lexsort((ids, -scores))[: k + 1] if ids[idx] != query_id
        ][:k]
        rows += [
            (query_id, rank, int(ids[idx]), float(scores[idx]))
            for rank, idx in enumerate(top_indices, 1)
        ]
    return rows


def deduplicate_byte_spans(
    texts: Iterable[str | None], width: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return, per text in order, the (start, length) spans of previously seen byte n-grams and the remaining bytes."""
    seen, results = set(), []
    for text in texts:
        content = (text or "").encode()
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - width + 1):
            if content[start : start + width] in seen:
                duplicate_mask[start : start + width] = b"\x01" * width
            seen.add(content[start : start + width])
        spans = [
            (run.start(), len(run[0])) for run in re.finditer(b"\x01+", duplicate_mask)
        ]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(content, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results


def divergence_rows(
    docs: Sequence[tuple], min_docs: int, top_terms: int
) -> list[tuple]:
    """Compute source divergence for (language, source, text) rows, using one term frequency table per source."""
    rows, docs_by_lang = [], defaultdict(list)
    for lang, source, text in docs:
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        docs_by_lang[lang or ""].append((source or "", terms))
    for lang, lang_docs in docs_by_lang.items():
        doc_freqs = Counter(term for _, terms in lang_docs for term in set(terms))
        vocabulary = [term for term, count in doc_freqs.items() if count >= min_docs]
        counts = defaultdict(Counter)
        for source, terms in lang_docs:
            counts[source].update(terms)

        def compute_smoothed_freqs(term_counts: Counter) -> dict[str, int]:
            total = sum(term_counts[term] + 5 for term in vocabulary)
            return {
                term: 1 + 10**9 * (term_counts[term] + 5) // total
                for term in vocabulary
            }

        lang_freqs, source_freqs = compute_smoothed_freqs(
            sum(counts.values(), Counter())
        ), {
            name: compute_smoothed_freqs(term_counts)
            for name, term_counts in counts.items()
        }
        for source, p in source_freqs.items():
            pairs = [
                (-sum(abs(p[t] - q[t]) for t in vocabulary), other)
                for other, q in source_freqs.items()
                if other != source
            ]
            terms = [
                (lang_freqs[t] - p[t], t)
                for t in vocabulary
                if counts[source][t] and p[t] > lang_freqs[t]
            ]
            for row_type, ranked in (
                ("pair", sorted(pairs)),
                ("term", sorted(terms)[:top_terms]),
            ):
                rows += [
                    (lang, source, row_type, item, -value, rank)
                    for rank, (value, item) in enumerate(ranked, 1)
                ]
    return rows


def infill_row(key: int | None, text: str | None, seed: int = 1) -> tuple:
    """Return the expected fill-in-the-middle row: (token count, form, prefix chars, middle chars, output)."""
    text = text or ""
    tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = sha256(f"{seed}:{key}".encode()).hexdigest()
    draws = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if key is None or not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text
    low, high = sorted(draw % (len(tokens) + 1) for draw in draws[:2])
    prefix, middle, suffix = (
        "".join(part) for part in (tokens[:low], tokens[low:high], tokens[high:])
    )
    if draws[3] % 100 < 20:
        return (
            len(tokens),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(tokens),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )

"""Brute-force reference implementations of the corpus operators, favouring clarity over speed."""

import hashlib
import math
import re
import string
from collections import Counter, defaultdict
from fractions import Fraction

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER_CASE)
    )


def windows(items, length: int) -> list:
    return [items[start : start + length] for start in range(len(items) - length + 1)]


def find_contiguous_runs(positions: set[int]) -> list[tuple[int, int]]:
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )


def contamination(texts: list, items: list[tuple], window: int = 10) -> list[tuple]:
    """Return (word count, matched word positions, sorted matching item ids) for each text."""
    ids_by_pattern = defaultdict(set)
    for item_id, text in items:
        if words := tuple(plain_words(text)):
            for pattern in windows(words, min(window, len(words))):
                ids_by_pattern[pattern].add(item_id)
    lengths = {len(pattern) for pattern in ids_by_pattern}
    results = []
    for text in texts:
        words, hit_positions, matched_ids = tuple(plain_words(text)), set(), set()
        for length in lengths:
            for start, ngram in enumerate(windows(words, length)):
                if ngram in ids_by_pattern:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ids_by_pattern[ngram]
        results.append(
            (
                len(words),
                hit_positions,
                sorted(str(item) for item in matched_ids - {None}),
            )
        )
    return results


def repeats(texts: list, length: int) -> list[tuple]:
    """Remove repeated spans and return (byte count, removed spans, remaining bytes) for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(window) for text in encoded for window in windows(text, length)
    )
    results = []
    for text in encoded:
        repeat_mask = bytearray(len(text))
        for start, window in enumerate(windows(text, length)):
            if counts[hash(window)] > 1:
                repeat_mask[start : start + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", repeat_mask)]
        results.append(
            (
                len(text),
                spans,
                bytes(
                    b for b, is_repeated in zip(text, repeat_mask) if not is_repeated
                ),
            )
        )
    return results


def base_counts(text: str | None) -> tuple:
    """Compute the base quality metrics for a text.

    Returns the counts of words, word characters, symbols, duplicate lines and words in repeated
    trigrams, followed by whether the text fails the base rules.
    """
    words = tuple(spaced_words(text))
    lines = [line for line in (text or "").split("\n") if spaced_words(line)]
    trigrams = windows(words, 3)
    counts = Counter(trigrams)
    repeated_positions = {
        pos + k
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def find_jaccard_components(
    docs: list[tuple], shingle_size: int = 5, threshold=Fraction(4, 5)
) -> list[tuple]:
    """Return (id, distinct shingle count, component id, neighbour count) for each (id, text)."""
    tokenized = [
        tuple(spaced_words((text or "").translate(_LOWER_CASE))) for _, text in docs
    ]
    shingle_sets = [
        set(windows(words, min(shingle_size, len(words)))) if words else set()
        for words in tokenized
    ]
    inverted_index = defaultdict(list)
    for row, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(row)
    neighbours = []
    for row, shingles in enumerate(shingle_sets):
        overlaps = Counter(
            other
            for shingle in shingles
            for other in inverted_index[shingle]
            if other != row
        )
        union_sizes = {
            other: len(shingles) + len(shingle_sets[other]) - n
            for other, n in overlaps.items()
        }
        neighbours.append(
            [
                other
                for other, n in overlaps.items()
                if n >= threshold * union_sizes[other]
            ]
        )
    component_ids = {}
    for row in range(len(docs)):
        if row not in component_ids:
            visited, frontier = {row}, {row}
            while (
                frontier := {other for node in frontier for other in neighbours[node]}
                - visited
            ):
                visited |= frontier
            ids = [docs[node][0] for node in visited if docs[node][0] is not None]
            component_ids |= dict.fromkeys(visited, min(ids, default=None))
    return [
        (docs[r][0], len(shingle_sets[r]), component_ids[r], len(neighbours[r]))
        for r in range(len(docs))
    ]


def find_strict_secrets(text: str | None) -> list[tuple[str, int, int]]:
    text, key_pattern = text or "", "password|passwd|secret|token|api_?key"
    assignment_pattern = (
        rf"""({key_pattern})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    matches = [
        *[
            ("assign", m)
            for m in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(m[2]) >= 6
        ],
        *[("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        *[("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    ]
    return sorted(
        [(kind, *match.span()) for kind, match in matches], key=lambda span: span[1]
    )


def find_licence_names(text: str | None) -> list[tuple[int, str]]:
    """Return (word offset, label) for every occurrence of a licence family name."""
    labels_by_name = {
        "gnu general public license": "gpl",
        "apache license": "apache",
        "cc by": "cc-by",
        "mit license": "mit",
    }
    words = plain_words(text)
    return sorted(
        (start, label)
        for name, label in labels_by_name.items()
        for start, ngram in enumerate(windows(words, len(name.split())))
        if " ".join(ngram) == name
    )


def partial_match_bits(text: bytes, training_texts: list[bytes], order: int) -> float:
    """Compute the PPM code length in bits, byte by byte, using escape method C with exclusion."""
    counts_by_context = defaultdict(Counter)
    for sample in training_texts:
        for pos, byte in enumerate(sample):
            for depth in range(min(order, pos) + 1):
                counts_by_context[sample[pos - depth : pos]][byte] += 1
    bits = 0.0
    for pos, byte in enumerate(text):
        excluded = set()
        for depth in range(min(order, pos), -1, -1):
            if counts := counts_by_context[text[pos - depth : pos]]:
                total_count = sum(
                    counts[other] for other in counts.keys() - excluded
                ) + len(counts)
                bits += math.log2(total_count / (counts[byte] or len(counts)))
                excluded.update(counts)
                if counts[byte]:
                    break
        else:
            bits += math.log2(256 - len(excluded))
    return bits

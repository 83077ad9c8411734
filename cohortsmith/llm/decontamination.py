"""Benchmark contamination detection using multi-pattern search (Wu and Manber, 1994).

The search operates on words and inspects only the suffix block of the current window. A shift
table gives the distance the window can advance without skipping a match. When the shift is zero,
the block's hash selects a bucket of patterns, a prefix hash filters the bucket, and the remaining
candidates are verified by direct comparison.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, octet_length, pmod, size, xxhash64

from cohortsmith.llm.arrays import (
    GOLDEN_RATIO_64,
    NOT_ALPHANUMERIC,
    RANGES_SCHEMA,
    TokenizedTexts,
    as_bytes,
    sizes_to_offsets,
    expand_ranges,
    merge_ranges,
    assign_window_ids,
    offsets_to_run_ids,
    mix64,
    unpack_ranges,
)
from cohortsmith.llm.corpus import annotate, store, sum_range_lengths
from cohortsmith.storage import release

BLOCK_WORDS = 3
# Each text chunk is split into lanes of this many words, which are scanned in lockstep.
LANE_WORDS = 128
_PREFIX_MASKS = np.array([256**length - 1 for length in range(9)], np.uint64)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_pattern_bytes: int = 8_000_000,
) -> DataFrame:
    """Flag the word spans in each document that match an n-gram of a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. A
    pattern is ``window`` consecutive words of an item (``item_id``, ``text``), or all words of a
    shorter one. Adds ``n_words``, ``hit_spans`` (maximal runs of matched words, zero-based, end
    exclusive), ``n_hit``, ``contaminated`` and ``item_ids`` (distinct, sorted strings).

    Tasks hold the patterns in memory, so a benchmark larger than ``max_pattern_bytes`` is processed
    in multiple passes. Documents are never shuffled.

    Null or empty texts have no words and produce no patterns. Long texts are not truncated. Items
    with a null id still match but are omitted from ``item_ids``, and duplicate items count once.
    Duplicate rows get identical results, existing output columns are overwritten, and empty input
    produces empty output.
    """
    if window < 1:
        raise ValueError("A window must have at least one word")
    empty_array = array()
    annotated = docs.withColumns(
        {
            "hit_spans": empty_array.cast(RANGES_SCHEMA),
            "item_ids": empty_array.cast("array<string>"),
        }
    )
    materialized = []
    for chunk_index, items in enumerate(
        _iter_benchmark_chunks(benchmark, max_pattern_bytes)
    ):
        if chunk_index:
            annotated = store(annotated)
            release(*materialized)
            materialized = [annotated]
        annotated = _search(annotated, items, window)
    n_hit = sum_range_lengths("hit_spans")
    return annotated.withColumns(
        {"n_hit": n_hit, "contaminated": size("hit_spans") > 0}
    )


class PatternTable:
    """Wu-Manber shift table, hash buckets and source items for patterns of a single length."""

    def __init__(
        self, items: TokenizedTexts, codes: np.ndarray, starts: np.ndarray, length: int
    ):
        self.items = items
        self.length = length
        self.block = min(BLOCK_WORDS, length)
        self.slot_bits = (16 * len(starts)).bit_length()
        window_ids = assign_window_ids(codes, starts, length)
        pattern_ids, first_indices = np.unique(window_ids, return_index=True)
        self.owners = offsets_to_run_ids(items.bounds)[
            starts[np.argsort(window_ids)]
        ].astype(np.int32)
        self.owner_bounds = sizes_to_offsets(np.bincount(window_ids))

        starts = starts[first_indices]
        last_block = length - self.block
        self.shifts = np.full(1 << self.slot_bits, min(last_block + 1, 255), np.uint8)
        for offset in range(last_block + 1):
            slots = self._slots(self._block_hashes(items, starts + offset))
            self.shifts[slots] = min(last_block - offset, 255)
        keys = self._bucket_keys(slots, self._block_hashes(items, starts))
        order = np.argsort(keys)
        self.keys = keys[order]
        self.starts = starts[order]
        self.kinds = pattern_ids[order]

    def search(
        self, words: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, word offset within the text and pattern id of every match."""
        starts, slots = self._stops(words)
        keys = self._bucket_keys(slots, self._block_hashes(words, starts))
        left, right = (
            np.searchsorted(self.keys, keys, side) for side in ("left", "right")
        )
        starts, entries = np.repeat(starts, right - left), expand_ranges(
            left, right - left
        )
        text_ids = np.searchsorted(words.bounds, starts, "right") - 1
        is_equal = [
            words.phrase(text_start, self.length)
            == self.items.phrase(pattern_start, self.length)
            for text_start, pattern_start in zip(
                starts.tolist(), self.starts[entries].tolist()
            )
        ]
        is_match = np.array(is_equal, bool) & (
            starts + self.length <= words.bounds[text_ids + 1]
        )
        return (
            text_ids[is_match],
            (starts - words.bounds[text_ids])[is_match],
            self.kinds[entries[is_match]],
        )

    def items_of(
        self, text_ids: np.ndarray, pattern_ids: np.ndarray
    ) -> set[tuple[int, int]]:
        """Return the distinct (text index, item index) pairs for the given matches."""
        text_ids, pattern_ids = np.unique(np.stack([text_ids, pattern_ids]), axis=1)
        starts = self.owner_bounds[pattern_ids]
        sizes = self.owner_bounds[pattern_ids + 1] - starts
        item_indices = self.owners[expand_ranges(starts, sizes)]
        return set(zip(np.repeat(text_ids, sizes).tolist(), item_indices.tolist()))

    def _stops(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and suffix slots of candidate (zero-shift) windows."""
        n_windows = len(words) - self.length + 1
        cursors = np.arange(0, n_windows, LANE_WORDS)
        lane_ends = np.minimum(cursors + LANE_WORDS, n_windows)
        candidates = [np.empty((2, 0), np.int64)]
        while len(cursors):
            slots = self._slots(
                self._block_hashes(words, cursors + self.length - self.block)
            )
            shifts = self.shifts[slots]
            candidates.append(np.stack([cursors, slots])[:, shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, lane_ends = (
                cursors[cursors < lane_ends],
                lane_ends[cursors < lane_ends],
            )
        return tuple(np.concatenate(candidates, axis=1))

    def _block_hashes(
        self, words: TokenizedTexts, block_starts: np.ndarray
    ) -> np.ndarray:
        """Hash each block using the length and first eight bytes of each of its words."""
        uint64_view = np.ndarray(
            len(words.content) - 7, "<u8", words.content, strides=1
        )
        hashes = np.zeros(len(block_starts), np.uint64)
        for offset in range(self.block):
            starts = words.starts[block_starts + offset]
            lengths = words.ends[block_starts + offset] - starts
            prefixes = uint64_view[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]
            hashes = (hashes + prefixes) * GOLDEN_RATIO_64 + lengths.view(np.uint64)
        return mix64(hashes)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self.slot_bits)).view(np.int64)

    @staticmethod
    def _bucket_keys(suffix_slots: np.ndarray, prefix_hashes: np.ndarray) -> np.ndarray:
        return suffix_slots << 24 | (prefix_hashes >> np.uint64(40)).view(np.int64)


def _iter_benchmark_chunks(benchmark: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    """Hash-partition items into tables of at most ``max_bytes``, plus each table's longest item."""
    items = benchmark.select(col("item_id").cast("string").alias("item_id"), "text")
    items, text_bytes = items.where(col("text") != "").distinct(), octet_length("text")
    n_chunks = 1
    while True:
        chunk_id = pmod(xxhash64("item_id", "text"), lit(n_chunks))
        sizes = items.groupBy(chunk_id).agg(
            (F.sum(text_bytes) - F.max(text_bytes)).alias("size")
        )
        largest_size = sizes.agg(F.max("size")).first()[0] or 0
        if largest_size <= max_bytes:
            return (items.where(chunk_id == i).toArrow() for i in range(n_chunks))
        n_chunks = math.ceil(1.1 * n_chunks * largest_size / max_bytes)


def _search(docs: DataFrame, benchmark: pa.Table, window: int) -> DataFrame:
    """Search for one chunk of benchmark items and merge the matches with earlier results."""
    benchmark_ids = benchmark["item_id"].to_pylist()
    items = _tokenize(benchmark["text"])
    codes, _ = items.encode()
    tables = [
        PatternTable(items, codes, _find_pattern_starts(items, length, window), length)
        for length in np.unique(np.minimum(items.counts, window)).tolist()
        if length
    ]

    def search_chunk(
        texts: pa.Array, existing_spans: pa.Array, existing_ids: pa.Array
    ) -> tuple:
        words = _tokenize(texts)
        hits = [unpack_ranges(existing_spans)]
        item_ids = [set(ids) for ids in existing_ids.to_pylist()]
        for table in tables:
            rows, starts, pattern_ids = table.search(words)
            hits.append((rows, starts, starts + table.length))
            for row, item_index in table.items_of(rows, pattern_ids):
                item_ids[row].add(benchmark_ids[item_index])
        spans = merge_ranges(*map(np.concatenate, zip(*hits)), len(texts))
        return words.counts, spans, [sorted(ids - {None}) for ids in item_ids]

    schema = f"n_words bigint, hit_spans {RANGES_SCHEMA}, item_ids array<string>"
    return annotate(docs, search_chunk, schema, "hit_spans", "item_ids")


def _find_pattern_starts(items: TokenizedTexts, length: int, window: int) -> np.ndarray:
    if length == window:
        return items.window_starts(window)
    return items.bounds[:-1][items.counts == length]


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(as_bytes(texts), NOT_ALPHANUMERIC, lower=True)

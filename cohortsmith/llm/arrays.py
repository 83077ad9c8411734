"""Flat-array utilities for vectorized processing of texts, words and ranges within a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Tasks process rows in chunks of this many bytes of text to limit memory usage.
CHUNK_BYTES = 2 * 1024 * 1024
# An odd constant with well-mixed bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
RANGES_SCHEMA = "array<struct<start: bigint, end: bigint>>"


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert each text to UTF-8 bytes, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def chunks(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of at most ``CHUNK_BYTES``. An oversized text gets its own slice."""
    return slice_by_budget(pc.binary_length(texts).fill_null(0).to_numpy(), CHUNK_BYTES)


def split_batches(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of one column; see ``chunks``."""
    return (
        batch[row_slice] for batch in batches for row_slice in chunks(batch[column])
    )


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield slices whose sizes total at most ``budget``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Expand ranges, given by their starts and sizes, into a flat array of indices."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each run. Empty runs sum to 0."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    nonempty_runs = np.flatnonzero(np.diff(offsets))
    sums[nonempty_runs] = np.add.reduceat(
        values, offsets[nonempty_runs], dtype=sums.dtype
    )
    return sums


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal rows."""
    return np.append(np.flatnonzero(is_run_start(*columns)), len(columns[0]))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective avalanche mix to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(32))) * GOLDEN_RATIO_64
    return (values ^ (values >> np.uint64(29))) * GOLDEN_RATIO_64


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def hash_items(items: Iterable[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each item."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, items), np.uint64)


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and their offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unpack_ranges(ranges: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of every range in a ``RANGES_SCHEMA`` column."""
    sizes = pc.list_value_length(ranges).fill_null(0).to_numpy()
    starts, ends = (field.to_numpy() for field in ranges.flatten().flatten())
    return offsets_to_run_ids(sizes_to_offsets(sizes)), starts, ends


def merge_ranges(
    row_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, num_rows: int
) -> pa.Array:
    """Merge each row's overlapping or adjacent ranges into a sorted ``RANGES_SCHEMA`` list."""
    stride = int(ends.max(initial=0)) + 1
    order = np.argsort(row_ids * stride + starts)
    row_ids, starts = row_ids[order], starts[order]
    running_max_end = np.maximum.accumulate(row_ids * stride + ends[order])
    is_range_start = np.ones(len(order), bool)
    is_range_start[1:] = (row_ids * stride + starts)[1:] > running_max_end[:-1]
    merged = [
        starts[is_range_start],
        running_max_end[np.roll(is_range_start, -1)] % stride,
    ]
    offsets = np.searchsorted(row_ids[is_range_start], np.arange(num_rows + 1))
    return to_list_array(pa.StructArray.from_arrays(merged, ["start", "end"]), offsets)


class TokenizedTexts:
    """A batch of texts tokenized into words, indexed consecutively across the batch.

    Word ``i`` is ``content[starts[i]:ends[i]]``, where ``content`` has every separator replaced by
    a space. Text ``t`` spans word indices ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    def __init__(
        self, texts: list[bytes], separators: bytes = WHITE_SPACE, lower: bool = False
    ):
        translation_table = bytes.maketrans(separators, b" " * len(separators))
        # Pad the buffer so an 8-byte read from the start of any word stays in bounds.
        padded = b" ".join([b"", *texts, b" " * 8])
        self.content = padded.translate(
            translation_table.lower() if lower else translation_table
        )
        self.data = np.frombuffer(self.content, np.uint8)
        in_word = self.data != ord(" ")
        word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = word_boundaries[::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.byte_bounds = sizes_to_offsets([len(text) + 1 for text in texts])
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def phrase(self, start: int, length: int) -> list[bytes]:
        """Return ``length`` consecutive words beginning at word index ``start``."""
        return self.content[self.starts[start] : self.ends[start + length - 1]].split()

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return their token IDs and the vocabulary."""
        word_bytes = self.content.translate(None, b" ")
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(self.ends - self.starts)),
            pa.py_buffer(word_bytes),
        ]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(self), buffers
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every n-gram of ``length`` words that fits within one text."""
        return expand_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def byte_counts(self) -> np.ndarray:
        """Return a histogram of the 256 byte values for each text, excluding separators."""
        counts = np.zeros((len(self.counts), 256), np.int64)
        for row, (start, end) in zip(counts, pairwise(self.byte_bounds.tolist())):
            row[:] = np.bincount(self.data[start:end], minlength=256)
        counts[:, ord(" ")] = 0
        return counts

    def in_repeated_window(self, token_ids: np.ndarray, length: int) -> np.ndarray:
        """Flag the words in any n-gram of ``length`` words that repeats within the same text."""
        starts = self.window_starts(length)
        window_ids = assign_window_ids(
            token_ids, starts, length, within=offsets_to_run_ids(self.bounds)[starts]
        )
        repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
        is_covered = np.zeros(len(self), bool)
        for offset in range(length):
            is_covered[repeated_starts + offset] = True
        return is_covered


def assign_window_ids(
    token_ids: np.ndarray, starts: np.ndarray, length: int, within=0
) -> np.ndarray:
    """Assign a zero-based ID to each distinct combination of window tokens and ``within``."""
    window_ids = np.zeros(len(starts), np.int64) + within
    base = int(token_ids.max(initial=0)) + 1
    for offset in range(length):
        window_ids = pd.factorize(window_ids * base + token_ids[starts + offset])[0]
    return window_ids

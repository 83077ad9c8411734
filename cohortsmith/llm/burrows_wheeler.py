"""Build Burrows-Wheeler transforms (BWTs) of string collections and merge them without re-sorting.

The merge refines an *interleave*: the order of the shards' rows in the combined BWT (Holt and
McMillan, 2014). Blocks of rows that are still tied give the longest common prefix (LCP) lengths
(Egidi and Manzini, 2017). This implementation doubles the compared prefix length on each pass, so
comparing 200 bytes takes eight passes rather than 200.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from cohortsmith.llm.arrays import sizes_to_offsets, offsets_to_run_ids, is_run_start

# String terminator. Bytes map to symbols starting at 1, and terminators sort by string index.
END_SYMBOL = 0


@dataclass(frozen=True)
class Transform:
    """A BWT, storing the preceding symbol, string index and offset of each sorted suffix."""

    last: np.ndarray
    strings: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: Sequence[bytes]) -> "Transform":
        """Build the BWT of one shard."""
        offsets = sizes_to_offsets([len(string) + 1 for string in strings])
        symbols = (
            np.frombuffer(b"\0".join([*strings, b""]), np.uint8).astype(np.uint16) + 1
        )
        symbols[offsets[1:] - 1] = END_SYMBOL
        suffix_array = _build_suffix_array(symbols)
        string_ids = offsets_to_run_ids(offsets)[suffix_array]
        return cls(
            symbols[suffix_array - 1], string_ids, suffix_array - offsets[string_ids]
        )


def merge(
    transforms: Sequence[np.ndarray], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the rows of several BWTs using only their ``last`` columns.

    Returns the global row indices sorted by their first ``depth`` symbols, and the LCP length of
    each row with the next, capped at ``depth``.
    """
    offsets = sizes_to_offsets([len(last) for last in transforms])
    size = offsets[-1]
    # Equal symbols have the same relative order in the last and first columns. This gives the
    # inverse LF mapping, from a suffix's row to the row of that suffix without its first symbol.
    next_rows = [
        base + np.argsort(last, kind="stable")
        for base, last in zip(offsets, transforms)
    ]
    next_rows = np.concatenate(next_rows)
    keys = np.concatenate(transforms)[next_rows] + size
    terminator_rows = np.flatnonzero(keys == END_SYMBOL + size)
    next_rows[terminator_rows] = keys[terminator_rows] = terminator_rows

    passes, prefix_len = [], 1
    while True:
        # Keys are already sorted within each shard, so this only merges sorted runs.
        interleave = np.argsort(keys, kind="stable")
        ranks = np.empty(size, np.int64)
        ranks[interleave] = np.cumsum(is_run_start(keys[interleave])) - 1
        passes.append((prefix_len, ranks, next_rows))
        if prefix_len >= depth:
            return interleave, np.minimum(_compute_lcp(interleave, passes), depth)
        keys = ranks * size + ranks[next_rows]
        next_rows = next_rows[next_rows]
        prefix_len = 2 * prefix_len


def find_repeat_offsets(
    strings: Sequence[bytes], length: int, num_shards: int
) -> tuple[np.ndarray, ...]:
    """Return the string index and offset of each occurrence of a repeated ``length``-byte span.

    Strings are assigned to shards round-robin, so similar adjacent strings go to different shards.
    This keeps each shard cheap to sort and defers long comparisons to the merge.
    """
    bwts = [Transform.of(strings[shard::num_shards]) for shard in range(num_shards)]
    interleave, lcp = merge([bwt.last for bwt in bwts], length)
    is_repeated = np.zeros(len(interleave), bool)
    is_repeated[:-1] = lcp == length
    is_repeated[1:] |= lcp == length
    rows = interleave[is_repeated]
    string_ids = np.concatenate(
        [bwt.strings * num_shards + shard for shard, bwt in enumerate(bwts)]
    )
    return string_ids[rows], np.concatenate([bwt.offsets for bwt in bwts])[rows]


def _compute_lcp(interleave: np.ndarray, passes: list[tuple]) -> np.ndarray:
    """Compute the LCP lengths of adjacent rows by binary lifting over the merge passes.

    Rows with equal rank in a pass share that pass's prefix. Skip it, then check the previous pass.
    """
    left = interleave[:-1].copy()
    right = interleave[1:].copy()
    lcp = np.zeros(len(left), np.int64)
    for prefix_len, ranks, next_rows in reversed(passes):
        tied = np.flatnonzero(ranks[left] == ranks[right])
        lcp[tied] += prefix_len
        left[tied], right[tied] = next_rows[left[tied]], next_rows[right[tied]]
    return lcp


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, skipping suffixes once their rank is unique."""
    size = len(symbols)
    order = np.argsort(symbols, kind="stable")
    ranks = np.empty(size, np.int64)
    tied, prefix_len = np.arange(size), 1
    is_group_start = is_run_start(symbols[order]) | (symbols[order] == END_SYMBOL)
    while len(tied):
        ranks[order[tied]] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.roll(is_group_start, -1))]
        suffixes = order[tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_len]
        key_order = np.argsort(keys)
        order[tied], is_group_start, prefix_len = (
            suffixes[key_order],
            is_run_start(keys[key_order]),
            2 * prefix_len,
        )
    return order

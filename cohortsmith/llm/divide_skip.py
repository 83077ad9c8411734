"""T-occurrence search over an inverted index using DivideSkip (Li, Lu and Lu, 2008).

To find the records that appear in at least T of a query's posting lists, the lists are split into
long and short ones. The short lists are merged with a heap, skipping records that cannot reach the
threshold, and the remaining candidates are looked up in the long lists by binary search. Identical
lists are deduplicated into a single weighted list.
"""

import heapq
import math
from bisect import bisect_left

import numpy as np

from cohortsmith.llm.arrays import offsets_to_run_ids, find_run_offsets

# Cost of a binary search probe relative to one merge step, as measured in the paper.
PROBE_COST = 0.0085


class InvertedIndex:
    """An index from each token to the sorted posting list of records that contain it.

    Record ``r`` contains ``tokens[offsets[r]:offsets[r + 1]]``. A token's weight is its frequency
    within a record, which must be the same in every record that contains it.
    """

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray):
        self.records = len(offsets) - 1
        token_ids = np.unique(tokens, return_inverse=True)[1]
        # Encode each posting as list id * record count + record id.
        entries = token_ids * self.records + offsets_to_run_ids(offsets)
        self.entries, weights = np.unique(entries, return_counts=True)
        list_ids, record_ids = np.divmod(self.entries, self.records)
        self.weights = weights[find_run_offsets(list_ids)[:-1]]
        self.members = record_ids.tolist()
        record_order = np.argsort(record_ids, kind="stable")
        split_points = np.searchsorted(
            record_ids[record_order], np.arange(1, self.records)
        )
        self.lists_of = np.split(list_ids[record_order], split_points)

    def search(
        self, query_id: int, threshold: int, id_range: range
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and overlaps of records in ``id_range`` with query overlap >= ``threshold``."""
        list_ids = self.lists_of[query_id]
        starts = np.searchsorted(self.entries, list_ids * self.records + id_range.start)
        ends = np.searchsorted(self.entries, list_ids * self.records + id_range.stop)
        longest_first = np.argsort(starts - ends, kind="stable")[
            : np.count_nonzero(ends > starts)
        ]
        list_ids, starts, ends = (
            list_ids[longest_first],
            starts[longest_first],
            ends[longest_first],
        )
        weights = self.weights[list_ids]

        max_length = (ends - starts).max(initial=1)
        max_long_weight = min(
            threshold / (PROBE_COST * math.log2(max_length) + 1), threshold - 1
        )
        n_long = np.searchsorted(np.cumsum(weights), max_long_weight, "right")
        short_lists = (values[n_long:].tolist() for values in (starts, ends, weights))
        candidates, overlaps = self._merge_skip(
            *short_lists, threshold - int(weights[:n_long].sum())
        )

        probes = list_ids[:n_long, None] * self.records + candidates
        is_present = (
            self.entries.take(np.searchsorted(self.entries, probes), mode="clip")
            == probes
        )
        overlaps = overlaps + weights[:n_long] @ is_present
        return candidates[overlaps >= threshold], overlaps[overlaps >= threshold]

    def _merge_skip(
        self, cursors: list, ends: list, weights: list, threshold: int
    ) -> np.ndarray:
        """Return the ids and total list weights of records whose total reaches ``threshold``."""
        record_ids, matches = self.members, []
        heap = sorted((record_ids[cursor], i) for i, cursor in enumerate(cursors))
        while heap:
            min_record = heap[0][0]
            record = None
            weight = 0
            popped = []
            while heap and (weight < threshold or heap[0][0] == record):
                record, i = heapq.heappop(heap)
                weight += weights[i]
                popped.append(i)
            if weight < threshold:
                break
            # No record before the last one popped can reach the threshold, so skip ahead to it.
            if record == min_record:
                matches.append((record, weight))
                record += 1
            for i in popped:
                cursors[i] = bisect_left(record_ids, record, cursors[i], ends[i])
                if cursors[i] < ends[i]:
                    heapq.heappush(heap, (record_ids[cursors[i]], i))
        return np.array(matches, np.int64).reshape(-1, 2).T

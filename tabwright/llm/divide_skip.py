"""T-occurrence search over the posting lists of one bounded block, using DivideSkip (Li, Lu and Lu, 2008)."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import batched

import numpy as np

from tabwright.llm.batches import sizes_to_offsets
from tabwright.llm.shingles import ShingleSimilarity

# Cost of a binary search probe relative to a heap operation, taken from the paper.
PROBE_COST = 0.0085
PROBE_BATCH_SIZE = 8_192


def merge_skip(
    postings: Sequence[int],
    ranges: Iterable[tuple[int, int]],
    min_count: int,
    candidates: Sequence[int],
) -> Iterator[tuple[int, int]]:
    """Yield ``(record, count)`` for ``candidates`` in at least ``min_count`` posting lists, in ascending order.

    Each posting list is a non-empty sorted range of ``postings``. No record below the ``min_count``-th smallest
    head can reach the threshold, so those lists are popped from the heap and advanced by binary search.
    """
    heap = [(postings[start], start, stop) for start, stop in ranges]
    heapify(heap)
    while len(heap) >= min_count:
        popped = [heappop(heap) for _ in range(min_count)]
        if (position := bisect_left(candidates, popped[-1][0])) == len(candidates):
            return
        record, count = candidates[position], 0
        while heap and heap[0][0] <= record:
            popped.append(heappop(heap))
        for _, start, stop in popped:
            start = bisect_left(postings, record, start, stop)
            if start < stop and postings[start] == record:
                start, count = start + 1, count + 1
            if start < stop:
                heappush(heap, (postings[start], start, stop))
        if count >= min_count:
            yield record, count


class InvertedIndex:
    """Index over non-empty shingle sets that maps each shingle to a sorted posting list of records.

    Record ``r`` corresponds to input set ``order[r]``. Records are sorted by descending mean shingle
    frequency, which groups near-duplicates after their most representative member. ``shared`` counts
    each record's shingles that also appear in another record.
    """

    def __init__(self, sets: Sequence[np.ndarray]):
        sizes = np.array([len(shingles) for shingles in sets])
        self._bounds = sizes_to_offsets(sizes)
        _, self._lists, self._lengths = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        frequencies = self._lengths[self._lists]
        self.order = np.argsort(
            -np.add.reduceat(frequencies, self._bounds[:-1]) / sizes, kind="stable"
        )
        self.sizes = sizes[self.order]
        self.shared = np.add.reduceat(frequencies > 1, self._bounds[:-1])[self.order]
        self._entries = np.sort(
            self._lists * len(sets) + np.repeat(np.argsort(self.order), sizes)
        )
        self._postings, self._starts = memoryview(
            self._entries % len(sets)
        ), sizes_to_offsets(self._lengths)

    def candidates(
        self, similarity: ShingleSimilarity
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each eligible record with the later records that pass the size and ``shared`` count filters."""
        sizes, shared_counts = self.sizes, self.shared
        eligible = np.flatnonzero(shared_counts >= similarity.least_overlap(sizes))
        for position, record in enumerate(eligible):
            candidates = eligible[position + 1 :]
            min_overlaps = similarity.pair_overlap(sizes[candidates], sizes[record])
            yield record, candidates[
                np.minimum(shared_counts[candidates], shared_counts[record])
                >= min_overlaps
            ]

    def search(
        self, record: int, min_overlap: int, candidates: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of ``candidates`` with exact overlaps, a superset of those that reach ``min_overlap``.

        Posting lists are split into long and short lists. The short lists are merged with a threshold that
        assumes a record appears in every long list. The long lists are then probed only for the resulting records.
        """
        set_index = self.order[record]
        list_ids = self._lists[self._bounds[set_index] : self._bounds[set_index + 1]]
        list_ids = list_ids[
            np.argsort(-self._lengths[list_ids], kind="stable")[: self.shared[record]]
        ]
        n_long = int(
            min_overlap / (PROBE_COST * math.log2(self._lengths[list_ids[0]]) + 1)
        )
        long_list_ids = list_ids[:n_long]
        short_list_ids = list_ids[n_long:]
        ranges = zip(
            self._starts[short_list_ids].tolist(),
            self._starts[short_list_ids + 1].tolist(),
        )
        hits = merge_skip(
            self._postings, ranges, min_overlap - n_long, memoryview(candidates)
        )
        for batch in batched(hits, PROBE_BATCH_SIZE // len(list_ids) + 1):
            records, counts = np.array(batch).T
            probe_keys = long_list_ids * len(self.sizes) + records[:, None]
            probed_entries = self._entries.take(
                np.searchsorted(self._entries, probe_keys), mode="clip"
            )
            yield records, counts + (probed_entries == probe_keys).sum(axis=1)


def merge_similar_labels(
    sets: Sequence[np.ndarray], labels: np.ndarray, similarity: ShingleSimilarity
) -> np.ndarray:
    """Merge the ``labels`` of similar sets, assigning each connected component its smallest label.

    Each record is compared only with later records outside its component. This preserves connectivity
    and reduces the cost of a near-duplicate cluster to about one search per member.
    """
    index = InvertedIndex(sets)
    labels, sizes = labels[index.order], index.sizes
    for record, candidates in index.candidates(similarity):
        while len(candidates := candidates[labels[candidates] != labels[record]]):
            min_overlap = int(
                similarity.pair_overlap(sizes[candidates].min(), sizes[record])
            )
            for hits, overlaps in index.search(record, min_overlap, candidates):
                if len(
                    matches := hits[
                        overlaps >= similarity.pair_overlap(sizes[hits], sizes[record])
                    ]
                ):
                    labels_to_merge = np.append(labels[matches], labels[record])
                    labels[np.isin(labels, labels_to_merge, kind="sort")] = (
                        labels_to_merge.min()
                    )
                    candidates = candidates[candidates > hits[-1]]
                    break
            else:
                break
    return labels[np.argsort(index.order)]


def count_similar_sets(
    sets: Sequence[np.ndarray],
    weights: np.ndarray,
    skip_groups: Sequence[Sequence[int]],
    similarity: ShingleSimilarity,
) -> np.ndarray:
    """For each set, sum the ``weights`` (duplicate counts) of similar sets that share none of its ``skip_groups``."""
    index, records_by_group = InvertedIndex(sets), defaultdict(list)
    weights = weights[index.order]
    sizes = index.sizes
    totals = np.zeros(len(sets), np.int64)
    for record, set_index in enumerate(index.order):
        for group in skip_groups[set_index]:
            records_by_group[group].append(record)
    records_by_group = {
        group: np.array(records) for group, records in records_by_group.items()
    }
    for record, candidates in index.candidates(similarity):
        is_new_pair = np.ones(len(sets), bool)
        for group in skip_groups[index.order[record]]:
            is_new_pair[records_by_group[group]] = False
        if len(candidates := candidates[is_new_pair[candidates]]):
            min_overlap = int(
                similarity.pair_overlap(sizes[candidates].min(), sizes[record])
            )
            for hits, overlaps in index.search(record, min_overlap, candidates):
                matches = hits[
                    overlaps >= similarity.pair_overlap(sizes[hits], sizes[record])
                ]
                totals[matches] += weights[record]
                totals[record] += weights[matches].sum()
    return totals[np.argsort(index.order)]

"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007), for a single shard within a task.

Only suffixes whose positions fall on the cover are sampled and ranked up front. For any two positions,
a common offset of less than one period moves both into the sample. Comparing two suffixes therefore
takes at most one period of bytes and two ranks, regardless of the length of their common prefix.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lapledger.llm.arrays import group_start_mask

# Every residue modulo the period is the difference of two members of the cover.
PERIOD, COVER = 57, (0, 1, 3, 13, 32, 36, 43, 52)
SUFFIXES_PER_BUCKET = 32_768

_SAMPLES_PER_SPLITTER = 32
# For each distance between two positions, the residue to shift the first to so that both are in the sample.
_COVER_RESIDUE_BY_DISTANCE = np.array(
    [
        next(residue for residue in COVER if (residue + distance) % PERIOD in COVER)
        for distance in range(PERIOD)
    ]
)
_COVER_INDEX = np.searchsorted(COVER, np.arange(PERIOD))


def get_prefixes(text: np.ndarray, positions: np.ndarray, length: int) -> np.ndarray:
    """Return the ``length`` bytes at each position as fixed-width strings that NumPy can sort and compare."""
    return sliding_window_view(text, length)[positions].view(f"S{length}").ravel()


class SuffixSorter:
    """Sorts suffixes of the byte array ``text``, keeping only one bucket's prefixes in memory at a time."""

    def __init__(self, text: np.ndarray, bucket_suffixes: int = SUFFIXES_PER_BUCKET):
        self._padded = np.pad(text, (0, PERIOD))
        self._bucket_suffixes = bucket_suffixes
        self._random = np.random.default_rng(0)
        self._sample_ranks = self._rank_sample(len(text))

    def sorted_buckets(self, suffixes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the suffix array of the distinct positions in ``suffixes``, one bucket at a time."""
        sample_size = len(suffixes) // self._bucket_suffixes * _SAMPLES_PER_SPLITTER
        candidates = self._sort(np.unique(self._random.choice(suffixes, sample_size)))
        splitters = candidates[_SAMPLES_PER_SPLITTER // 2 :: _SAMPLES_PER_SPLITTER]
        chunks = np.array_split(suffixes, len(splitters) + 1)
        bucket_ids = np.concatenate(
            [self._bucket_numbers(chunk, splitters) for chunk in chunks]
        )
        for bucket_id in range(len(splitters) + 1):
            yield self._sort(suffixes[bucket_ids == bucket_id])

    def _rank_sample(self, text_length: int) -> np.ndarray:
        """Rank the sampled suffixes by their first ``PERIOD`` bytes, then refine by prefix doubling.

        This works because a sampled position plus one period is also in the sample.
        """

        def append_sentinels(ranks: np.ndarray, count: int) -> np.ndarray:
            return np.concatenate([ranks, -1 - np.arange(count)])

        sample = np.add.outer(np.arange(0, text_length, PERIOD), COVER).ravel()
        unique_keys, ranks = np.unique(
            self._heads(sample[sample < text_length]), return_inverse=True
        )
        step = len(COVER)
        while len(unique_keys) < len(ranks):
            rank_pairs = (
                ranks * (len(ranks) + step) + append_sentinels(ranks, step)[step:]
            )
            unique_keys, ranks = np.unique(rank_pairs, return_inverse=True)
            step *= 2
        return append_sentinels(ranks, len(COVER))

    def _heads(self, suffixes: np.ndarray) -> np.ndarray:
        return get_prefixes(self._padded, suffixes, PERIOD)

    def _compare_tied(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs of suffixes whose first ``PERIOD`` bytes are equal, returning -1, 0 or 1 for each."""

        def get_ranks(positions: np.ndarray) -> np.ndarray:
            return self._sample_ranks[
                positions // PERIOD * len(COVER) + _COVER_INDEX[positions % PERIOD]
            ]

        shift = (_COVER_RESIDUE_BY_DISTANCE[(right - left) % PERIOD] - left) % PERIOD
        return np.sign(get_ranks(left + shift) - get_ranks(right + shift))

    def _bucket_numbers(
        self, suffixes: np.ndarray, splitters: np.ndarray
    ) -> np.ndarray:
        """Count the splitters before each suffix. Binary search breaks ties to avoid skew on repetitive text."""
        prefixes = self._heads(suffixes)
        splitter_prefixes = self._heads(splitters)
        low, high = (
            np.searchsorted(splitter_prefixes, prefixes, side)
            for side in ("left", "right")
        )
        while len(tied := np.flatnonzero(low < high)):
            middle = (low[tied] + high[tied]) // 2
            is_greater = self._compare_tied(suffixes[tied], splitters[middle]) > 0
            low[tied[is_greater]], high[tied[~is_greater]] = (
                middle[is_greater] + 1,
                middle[~is_greater],
            )
        return low

    def _sort(self, bucket: np.ndarray) -> np.ndarray:
        """Sort by prefix, then break ties in all groups at once with a vectorized quicksort on sample ranks."""
        prefixes = self._heads(bucket)
        prefix_order = np.argsort(prefixes)
        suffix_array = bucket[prefix_order]
        indices = np.arange(len(bucket))
        is_group_start = group_start_mask(prefixes[prefix_order])
        while (tied := ~(is_group_start & np.roll(is_group_start, -1))).any():
            indices = indices[tied]
            is_group_start = is_group_start[tied]
            tied_suffixes = suffix_array[indices]
            group_starts = np.flatnonzero(is_group_start)
            group_sizes = np.diff(group_starts, append=len(indices))
            pivots = np.repeat(
                tied_suffixes[group_starts + self._random.integers(group_sizes)],
                group_sizes,
            )
            partition_keys = 3 * np.cumsum(is_group_start) + self._compare_tied(
                tied_suffixes, pivots
            )
            order = np.argsort(partition_keys, kind="stable")
            suffix_array[indices], is_group_start = tied_suffixes[
                order
            ], group_start_mask(partition_keys[order])
        return suffix_array

"""Winnowing fingerprints (anchors) for matching duplicate byte windows without shuffling every window.

A window's anchor is the minimum hash of its n-grams (Schleimer et al., 2003). Identical windows have
the same anchor, and adjacent windows usually share one, so they can be shuffled as a single run.
"""

from collections.abc import Callable

import numpy as np

from lapledger.llm.arrays import group_start_mask

# Windows per chunk, sized so their hashes fit in the CPU cache.
_CHUNK_SIZE = 16_384
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, ...]:
    """Group each text's windows of ``window_size`` bytes into runs that share the same anchor occurrence.

    Returns each run's text index, start offset within that text, window count and anchor. A run never
    contains two identical windows, because their anchors would be at different positions.
    """
    if len(data) < window_size:
        return (np.zeros(0, np.int64),) * 4
    chunks = [
        _find_anchor_changes(data, i, window_size)
        for i in range(0, len(data) - window_size + 1, _CHUNK_SIZE)
    ]
    changes, positions, anchors = map(np.concatenate, zip(*chunks))
    changes, anchors = (
        changes[is_new_anchor := group_start_mask(positions)],
        anchors[is_new_anchor],
    )

    window_stops = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    boundaries = np.sort(np.concatenate([changes, offsets, window_stops]))
    boundaries = boundaries[group_start_mask(boundaries)]
    text_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < window_stops[text_indices]
    text_indices = text_indices[in_bounds]
    starts = boundaries[:-1][in_bounds]
    sizes = np.diff(boundaries)[in_bounds]
    return (
        text_indices,
        starts - offsets[text_indices],
        sizes,
        anchors[np.searchsorted(changes, starts, "right") - 1],
    )


def _find_anchor_changes(
    data: np.ndarray, start: int, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window offsets where the anchor changes in one chunk, with each anchor's position and hash."""
    ngram_size = max(window_size // 3, 1)
    chunk = data[start : start + _CHUNK_SIZE + window_size - 1].astype(np.uint64)
    hashes = _mix_hash(
        _reduce_sliding_windows(
            chunk, ngram_size, lambda left, right: _mix_hash(left) + right
        )
    )
    # Pack the position into the low bits so the minimum also encodes its index and ties resolve to the leftmost.
    position_mask = np.uint64((1 << (_CHUNK_SIZE + window_size).bit_length()) - 1)
    packed_hashes = (hashes & ~position_mask) | np.arange(len(hashes), dtype=np.uint64)
    window_minima = _reduce_sliding_windows(
        packed_hashes, window_size - ngram_size + 1, np.minimum
    )
    changes = np.flatnonzero(group_start_mask(window_minima))
    positions = (window_minima[changes] & position_mask).astype(np.int64)
    return changes + start, positions + start, hashes[positions].view(np.int64)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    return (values ^ (values >> 29)) * _HASH_MULTIPLIER


def _reduce_sliding_windows(
    values: np.ndarray, window_size: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window of ``window_size`` values with ``combine``, doubling the span at each step."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values

"""NumPy and Arrow helpers used inside Spark tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def group_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), dtype=bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def slices_by_weight(weights, max_weight: int) -> Iterator[slice]:
    """Split rows into slices with a total weight of at most ``max_weight``, excluding each slice's last row."""
    starts = np.flatnonzero(
        group_start_mask(sizes_to_offsets(weights)[:-1] // max_weight)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(weights)])


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null ``texts``, and their offsets into it."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def decoded(texts: pa.Array) -> Iterator[str]:
    """Lazily decode binary ``texts``. Spark strings may contain malformed UTF-8, which is replaced with U+FFFD."""
    return ((text.as_py() or b"").decode("utf-8", "replace") for text in texts)

"""Vectorized NumPy operations on batches of texts, avoiding per-byte and per-word Python loops."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_SPAN = 64


class Texts(NamedTuple):
    """A batch of UTF-8 texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a view of a string or binary column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def size(self) -> int:
        """The number of texts."""
        return len(self.offsets) - 1

    def portions(self, max_bytes: int = 1 << 20) -> Iterator["Texts"]:
        """Split the batch into chunks of at most `max_bytes`; a longer text gets its own chunk."""
        start = 0
        while start < self.size:
            max_stop = (
                np.searchsorted(self.offsets, self.offsets[start] + max_bytes, "right")
                - 1
            )
            stop = max(int(max_stop), start + 1)
            offsets = self.offsets[start : stop + 1]
            yield Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])
            start = stop

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of maximal runs in `mask`, split at text boundaries."""
        in_run = np.zeros(len(mask) + 1, bool)
        np.logical_and(mask[1:], mask[:-1], out=in_run[1:-1])
        in_run[self.offsets] = False
        return (
            np.flatnonzero(mask & ~in_run[:-1]),
            np.flatnonzero(mask & ~in_run[1:]) + 1,
        )

    def per_text(self, starts: np.ndarray) -> np.ndarray:
        """Count how many of the ascending byte offsets in `starts` fall within each text."""
        return np.diff(np.searchsorted(starts, self.offsets))


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes in the inclusive ASCII range from `first` to `last`."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == ord(" ")) | between(data, "\t", "\r")


def ascii_lower(data: np.ndarray) -> np.ndarray:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    return data + between(data, "A", "Z") * np.uint8(ord("a") - ord("A"))


def owners(counts: np.ndarray) -> np.ndarray:
    """Return each item's group index, given the sizes of contiguous groups."""
    return np.repeat(np.arange(len(counts)), counts)


def places(counts: np.ndarray) -> np.ndarray:
    """Return each item's index within its group, given the sizes of contiguous groups."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays of 64-bit integers elementwise into order-sensitive hashes."""
    return splitmix64(first * np.uint64(0x9E3779B97F4A7C15) + second)


def load_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def keep_first_bytes(windows: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Zero all but the first `counts` bytes of each value from `load_uint64_windows`."""
    return windows & _LOW_BYTE_MASKS[np.minimum(counts, 8)]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span."""
    windows = load_uint64_windows(data)
    lengths = ends - starts
    hashes = chain(
        lengths.astype(np.uint64), keep_first_bytes(windows[starts], lengths)
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_SPAN, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = chain(
            hashes[pending],
            keep_first_bytes(windows[starts[pending] + offset], remaining),
        )
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes

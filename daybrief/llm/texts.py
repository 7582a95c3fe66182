"""Vectorized word splitting and hashing for texts stored in a contiguous UTF-8 buffer."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daybrief.llm.arrays import (
    ArrowColumn,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)

WHITE_SPACE = b" \t\n\v\f\r"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class Texts:
    """Concatenated texts, each terminated by a newline so that words never span two texts."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: ArrowColumn) -> "Texts":
        """Build from a string column, treating nulls as empty strings."""
        texts = column.cast(pa.large_binary()).fill_null(b"")
        lengths = np.asarray(pc.binary_length(texts))
        return cls(
            b"\n".join([*texts.to_pylist(), b""]), lengths_to_offsets(lengths + 1)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def values(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    def lowered(self) -> "Texts":
        """Return a copy with ASCII letters lowercased and all other characters unchanged."""
        return Texts(self.data.lower(), self.offsets)

    def is_any_of(self, byte_set: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in ``byte_set``."""
        lookup_table = bytes(value in byte_set for value in range(256))
        return np.frombuffer(self.data.translate(lookup_table), bool)

    def byte_counts(self) -> np.ndarray:
        """Return a histogram of the 256 byte values for each text."""
        counts = np.zeros((len(self), 256), np.int64)
        data = self.values
        for row, start, end in zip(counts, self.offsets, self.offsets[1:] - 1):
            row[:] = np.bincount(data[start:end], minlength=256)
        return counts

    def windows(self, width: int) -> np.ndarray:
        """Return the trailing window of ``width`` bytes (at most 7) at each byte and end of text.

        Each window is packed into an integer, with its last byte as the least significant. 0xFF,
        which never occurs in UTF-8, serves as both the end-of-text marker and the left padding.
        """
        full_windows, text_starts = self.last_eight_bytes()
        is_valid = np.ones(len(full_windows), bool)
        is_valid[(text_starts + np.diff(self.offsets))[:, None] + np.arange(7)] = False
        windows = full_windows[is_valid].byteswap(inplace=True).view(np.int64)
        windows &= (1 << 8 * width) - 1
        return windows

    def last_eight_bytes(self, spare: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Return a big-endian view of the 8-byte ``windows`` and each text's start index in it.

        Each text is followed by seven padding entries, and the last by ``spare`` additional ones.
        """
        padding = b"\xff" * 8
        texts = (
            self.data[start : end - 1] for start, end in pairwise(self.offsets.tolist())
        )
        padded = padding.join([b"", *texts, bytes(spare)])
        full_windows = np.ndarray(
            len(padded) - 8, ">i8", padded, offset=1, strides=(1,)
        )
        return full_windows, self.offsets[:-1] + 7 * np.arange(len(self))

    def split(self, separators: bytes = WHITE_SPACE) -> "Parts":
        """Split into non-empty parts on ``separators``, which must include the newline."""
        edges = np.flatnonzero(np.diff(self.is_any_of(separators), prepend=True))
        starts = edges[::2].copy()
        return Parts(
            self.data,
            starts,
            edges[1::2] - starts,
            np.searchsorted(starts, self.offsets),
        )


@dataclass(frozen=True)
class Parts:
    """Words or lines stored as byte ranges of ``data``, grouped by text using ``offsets``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of parts in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each part's full contents, processed in 8-byte blocks."""
        blocks = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))

        def hash_blocks(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            content = blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
            return splitmix64(
                splitmix64(content) + lengths.view(np.uint64) * _HASH_MULTIPLIER
            )

        hashes = hash_blocks(self.starts, self.lengths)
        long_parts = np.flatnonzero(self.lengths > 8)
        tail_counts = (self.lengths[long_parts] - 1) // 8
        part_idx = np.repeat(long_parts, tail_counts)
        tail_offsets = 8 * concat_ranges(1, tail_counts)
        tail_hashes = hash_blocks(
            self.starts[part_idx] + tail_offsets, self.lengths[part_idx] - tail_offsets
        )
        hashes[long_parts] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(tail_counts)[:-1]
        )
        return hashes.view(np.int64)

    def grams(self, n: int, keep_short: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all n-grams of consecutive parts, and their per-text offsets.

        A text with fewer than ``n`` parts yields no n-grams. With ``keep_short``, it yields a
        single n-gram of all its parts, provided it has any.
        """
        counts = self.counts
        text_starts = self.offsets[:-1] + (n - 1) * np.arange(len(counts))
        num_windows = len(self.starts) + (n - 1) * len(counts)
        padded_hashes = np.zeros(num_windows + n - 1, np.uint64)
        padded_hashes[concat_ranges(text_starts, counts)] = self.hashes().view(
            np.uint64
        )
        hashes = padded_hashes[:num_windows].copy()
        for shift in range(1, n):
            hashes *= _HASH_MULTIPLIER
            hashes += padded_hashes[shift : shift + num_windows]
        ngram_counts = np.maximum(counts - n + 1, (counts > 0) & keep_short)
        return hashes[concat_ranges(text_starts, ngram_counts)].view(
            np.int64
        ), lengths_to_offsets(ngram_counts)

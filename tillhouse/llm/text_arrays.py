"""Flat NumPy representations of text blocks, for vectorised processing of many documents at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd 64-bit multipliers: the golden ratio and the two SplitMix64 finaliser constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@dataclass(frozen=True)
class TextBuffer:
    """Concatenated UTF-8 texts: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBuffer:
        """Build a buffer from an Arrow string or binary array, treating nulls as empty."""
        array = texts.cast(pa.large_binary()).fill_null(b"")
        _, offset_buffer, data = array.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.Array:
        """Convert the texts to an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> TextBuffer:
        """Extract each byte range as a separate text. Ranges may overlap."""
        return TextBuffer(
            self.data[expand_ranges(starts, ends)], lengths_to_offsets(ends - starts)
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> TextBuffer:
        """Return the texts with the given byte ranges removed. Ranges must be ascending and disjoint."""
        lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(self.data)
        )
        keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
        return TextBuffer(
            self.data[keep_mask],
            self.bounds
            - lengths_to_offsets(ends - starts)[np.searchsorted(starts, self.bounds)],
        )

    def lower_ascii(self) -> TextBuffer:
        """Return the texts with ASCII letters lowercased."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        return TextBuffer(
            self.data + is_upper * np.uint8(ord("a") - ord("A")), self.bounds
        )

    def words(self) -> TokenSpans:
        """Split the texts into words on ASCII whitespace."""
        return self._split(
            (self.data == ord(" "))
            | (self.data - np.uint8(ord("\t")) <= ord("\r") - ord("\t"))
        )

    def lines(self) -> TokenSpans:
        """Split the texts into non-empty lines."""
        return self._split(self.data == ord("\n"))

    def _split(self, is_separator: np.ndarray) -> TokenSpans:
        may_start = np.append(True, is_separator)
        may_end = np.append(is_separator, True)
        may_start[self.bounds] = may_end[self.bounds] = True
        starts = np.flatnonzero(may_start[:-1] & ~is_separator)
        ends = np.flatnonzero(may_end[1:] & ~is_separator) + 1
        return TokenSpans(self.data, starts, ends, np.searchsorted(starts, self.bounds))


@dataclass(frozen=True)
class TokenSpans:
    """Non-empty token ranges in ``data``. Tokens ``bounds[i]:bounds[i + 1]`` belong to text ``i``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Compute a 64-bit hash of each token, processing it in eight-byte chunks."""
        chunk_counts = (self.ends - self.starts + 7) >> 3
        chunk_offsets = lengths_to_offsets(chunk_counts)
        positions = np.repeat(
            self.starts - 8 * chunk_offsets[:-1], chunk_counts
        ) + 8 * np.arange(chunk_offsets[-1])
        remaining = (np.repeat(self.ends, chunk_counts) - positions).view(np.uint64)
        values = pack_uint64_prefixes(self.data)[positions] >> (
            64 - 8 * np.minimum(remaining, 8)
        )
        salt = mixed(np.array([seed + 1], np.uint64)) | 1
        return sum_segments(mixed(values + remaining * salt), chunk_offsets)


def decode_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode valid, non-null UTF-8 texts into a flat array of code points and per-text offsets."""
    code_points = np.frombuffer(
        TextBuffer.of(texts).data.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return code_points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def pack_uint64_prefixes(data: np.ndarray) -> np.ndarray:
    """Pack the eight bytes at each position, including the end, into a zero-padded uint64 that preserves sort order."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit integers."""
    values = values ^ (values >> 30)
    for multiplier, shift in zip(_MIX_MULTIPLIERS, (27, 31)):
        values *= multiplier
        values ^= values >> shift
    return values


def hash_ngrams(token_hashes: np.ndarray, length: int, stride: int = 1) -> np.ndarray:
    """Hash each n-gram of ``length`` token hashes spaced ``stride`` apart, ignoring text boundaries."""
    count = max(len(token_hashes) - (length - 1) * stride, 0)
    ngram_hashes = token_hashes[:count].copy()
    for offset in range(stride, length * stride, stride):
        ngram_hashes *= GOLDEN_RATIO_64
        ngram_hashes ^= token_hashes[offset : offset + count]
    return ngram_hashes


def mark_duplicates(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that have already occurred in the same group."""
    codes = (
        pa.array(hashes + group_ids.astype(np.uint64) * GOLDEN_RATIO_64)
        .dictionary_encode()
        .indices.to_numpy()
    )
    # Dictionary codes are assigned in order of appearance, so only a new value increases the running maximum.
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def get_window_ranges(
    offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's range of valid start positions for a window of ``length`` elements."""
    return offsets[:-1], np.maximum(offsets[1:] - length + 1, offsets[:-1])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def find_segment_ids(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the id of the segment containing each of the given positions."""
    return np.searchsorted(offsets, positions, side="right") - 1


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Expand offsets into one segment id per position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal consecutive values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def expand_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Expand the ranges, in order, into a flat array of positions."""
    offsets = lengths_to_offsets(ends - starts)
    return np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to 0."""
    is_nonempty = offsets[1:] > offsets[:-1]
    nonempty_sums = np.add.reduceat(values, offsets[:-1][is_nonempty])
    sums = np.zeros((len(is_nonempty), *values.shape[1:]), nonempty_sums.dtype)
    sums[is_nonempty] = nonempty_sums
    return sums


def merge_ranges(
    offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges within each text. Starts and ends must be ascending."""
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (
        np.diff(find_segment_ids(offsets, starts)) > 0
    )
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def flatten_list_array(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and per-list offsets, treating null lists as empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def group_ranges_by_text(
    offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Group ascending ranges into one list of ``(start, end)`` per text, relative to the start of that text."""
    text_starts = offsets[find_segment_ids(offsets, starts)]
    return to_list_array(
        to_struct_array(start=starts - text_starts, end=ends - text_starts),
        np.searchsorted(starts, offsets),
    )

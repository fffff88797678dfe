"""Vectorized tokenization, hashing and range operations on text batches, using Arrow and NumPy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays for a slice of this size use about 100 MB.
SLICE_BYTES = 4 * 2**20

_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of identical rows, followed by the final end offset."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def ranks(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each key. Keys must be non-negative."""
    bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + bits > 63:
        return np.unique(keys, return_inverse=True)[1]
    # Sorting keys with their index packed into the low bits is much faster than ``argsort``.
    packed = np.sort(keys << bits | np.arange(len(keys)))
    result = np.empty(len(keys), np.int64)
    result[packed & (2**bits - 1)] = parent_indices(
        np.diff(run_offsets(packed >> bits))
    )
    return result


def find_consecutive_runs(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive ``positions``."""
    offsets = run_offsets(positions - np.arange(len(positions)))
    return offsets[:-1], np.diff(offsets)


def merge_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort spans and merge overlapping or adjacent ones within each row."""
    start_keys = np.sort(rows << 32 | starts)
    end_keys = np.sort(rows << 32 | ends)
    is_boundary = np.ones(len(start_keys) + 1, bool)
    is_boundary[1:-1] = start_keys[1:] > end_keys[:-1]
    start_keys = start_keys[is_boundary[:-1]]
    end_keys = end_keys[is_boundary[1:]]
    return start_keys >> 32, start_keys & 0xFFFFFFFF, end_keys & 0xFFFFFFFF


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Convert sorted, disjoint spans to a boolean mask of length ``size``."""
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def build_span_lists(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, num_rows: int
) -> pa.Array:
    """Build one list of ``(start, end)`` structs per row. Spans must be sorted by row."""
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return to_list_array(spans, np.searchsorted(rows, np.arange(num_rows + 1)))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Split ``values`` at ``offsets`` into an Arrow list array."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``values`` at ``offsets`` into binary strings, which Spark treats as opaque bytes."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary(
    strings: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack text or binary strings into a flat array of ``dtype`` and their offsets in it."""
    strings = _combine_chunks(strings).cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def compress_strings(strings: pa.Array) -> pa.Array:
    """Compress each text or binary string with Zstandard, prefixed by its uncompressed length.

    Spark's default shuffle codec only removes repeats, which are rare in lists of distinct words.
    """
    codec, (data, offsets) = pa.Codec("zstd", 1), unpack_binary(strings)
    values = (data[start:end] for start, end in pairwise(offsets))
    encoded = [
        len(value).to_bytes(4) + codec.compress(value, asbytes=True) for value in values
    ]
    return pa.array(encoded, pa.binary())


def decompress_strings(strings: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Decompress the output of ``compress_strings``."""
    codec = pa.Codec("zstd")
    return [
        codec.decompress(value[4:], int.from_bytes(value[:4]), asbytes=True)
        for value in strings.to_pylist()
    ]


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window at each offset in ``data`` as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def keep_low_bytes(values: np.ndarray, num_bytes: np.ndarray | int) -> np.ndarray:
    """Zero all but the lowest ``num_bytes`` bytes of each ``uint64_windows`` value."""
    return values & _LOW_BYTE_MASKS[np.minimum(num_bytes, 8)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte range in ``data``. Ranges can be any length."""
    windows = uint64_windows(data)
    hashes = mix64(keep_low_bytes(windows[starts], lengths))
    long_ranges = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_ranges] - 1) // 8
    range_ids = np.repeat(long_ranges, extra_chunks)
    offsets = 8 * concat_ranges(1, extra_chunks)
    chunks = keep_low_bytes(
        windows[starts[range_ids] + offsets], lengths[range_ids] - offsets
    )
    np.add.at(hashes, range_ids, mix64(mix64(chunks) + offsets.view(np.uint64)))
    return mix64(hashes + lengths.astype(np.uint64))


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``SLICE_BYTES`` of ``text``."""
    for batch in batches:
        text_offsets = unpack_binary(batch["text"])[1][:-1]
        for start, end in pairwise(run_offsets(text_offsets // SLICE_BYTES)):
            yield batch.slice(start, end - start)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts as a flat word array. Text ``i`` is ``flat[bounds[i]:bounds[i + 1]]``."""

    flat: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
        """Tokenize ``texts`` on ASCII whitespace. Texts must not be null."""
        tokens = pc.ascii_split_whitespace(_combine_chunks(texts))
        # Leading or trailing whitespace produces an empty token.
        tokenized = cls(tokens.values, tokens.offsets.to_numpy().astype(np.int64))
        return tokenized.without(pc.binary_length(tokenized.flat).to_numpy() == 0)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def without(self, drop_mask: np.ndarray) -> TokenizedTexts:
        """Return the texts without the words where ``drop_mask`` is true."""
        drop_indices = np.flatnonzero(drop_mask)
        flat = self.flat.filter(~drop_mask) if len(drop_indices) else self.flat
        return TokenizedTexts(
            flat, self.bounds - np.searchsorted(drop_indices, self.bounds)
        )

    def passages(self, starts: np.ndarray, lengths: np.ndarray) -> TokenizedTexts:
        """Extract each word range as a separate text."""
        return TokenizedTexts(
            self.flat.take(concat_ranges(starts, lengths)), lengths_to_offsets(lengths)
        )

    def joined(self) -> pa.Array:
        """Join each text's words with single spaces."""
        return pc.binary_join(
            to_list_array(self.flat.cast(pa.string()), self.bounds), " "
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and ``flat`` offset of each ``width``-word n-gram within a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return parent_indices(counts), concat_ranges(self.bounds[:-1], counts)


class NgramHasher:
    """Computes 64-bit word n-gram hashes in constant time each, using prefix sums."""

    def __init__(self, words: TokenizedTexts) -> None:
        data, offsets = unpack_binary(words.flat)
        self.of_words = hash_byte_ranges(data, offsets[:-1], np.diff(offsets))
        powers = np.cumprod(np.full(len(words.flat), _HASH_BASE, np.uint64))
        self._sums = np.cumulative_sum(self.of_words * powers, include_initial=True)
        self._inverses = np.cumprod(
            np.full(len(words.flat), pow(_HASH_BASE, -1, 2**64), np.uint64)
        )

    def at(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Hash the n-grams of ``lengths`` words beginning at ``starts``."""
        return mix64(
            (self._sums[starts + lengths] - self._sums[starts]) * self._inverses[starts]
        )

"""Exact substring deduplication across documents, using a distributed suffix array.

A *window* is a substring of the minimum match length, and its *anchor* (minimizer) is the smallest
hash of its k-grams. Equal windows have equal anchors, so the suffix array can be partitioned by
anchor. Adjacent windows usually share an anchor and are shuffled to the task that sorts its
partition as a single *segment* of text. Segments whose anchor occurs only once are not shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from minutebars.llm import arrays
from minutebars.llm.blocks import (
    BLOCK_BYTES,
    DocumentBlocks,
    assign_buckets,
    next_hop_partitions,
)
from minutebars.llm.suffix_sort import suffix_ranks

MIN_BYTES = 50
# Anchors with more segments than this are spread across all tasks to avoid skew.
HOT_ANCHOR_THRESHOLD = 8192

# Both batch sizes keep the working arrays within the CPU cache.
_HASH_BATCH_SIZE = 2**15
_SORT_BATCH_SIZE = 2**16
_SEGMENT_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("length", "<i4"),
        ("anchor", "<u4"),
        ("bucket", "<u4"),
    ]
)
_PACKET_SCHEMA = (
    "stop long, n_segments long, n_bytes long, segments binary, data binary"
)
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    crowd: int = HOT_ANCHOR_THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` that also occur in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, the maximal ``removed`` byte ranges of the UTF-8 text and the
    remaining bytes as ``kept``, which is binary because a removal may split a character. Matching
    is bytewise on the input and never spans a document boundary. Duplicates that occur only within
    one document are preserved.

    Null text is treated as empty, and text shorter than ``min_bytes`` is unchanged. Rows with a
    null id are dropped, duplicate ids resolve to the greatest text, and other columns are ignored.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    blocks = DocumentBlocks.of(docs, block_bytes)

    def find_bucket_duplicates(parcels: pa.Table) -> pa.Table:
        return _find_duplicate_spans(parcels, min_bytes)

    build_packets = partial(
        _build_initial_packets, buckets=blocks.count, span=blocks.spans[0], crowd=crowd
    )
    packets_df = blocks.with_counts(
        partial(_Segments.of, width=min_bytes), build_packets, _PACKET_SCHEMA
    )
    packets_df = reduce(_forward_packets, blocks.spans[1:], packets_df)
    duplicates_df = packets_df.groupBy("stop").applyInArrow(
        find_bucket_duplicates, "doc_id long, start int, end int"
    )
    return blocks.with_rows(duplicates_df, _remove_duplicate_spans, _RESULT_SCHEMA)


@dataclass(frozen=True)
class _Segments:
    """A block's text and its segments, each given by a start offset in ``data`` and a window count."""

    doc_ids: np.ndarray
    data: np.ndarray
    bounds: np.ndarray
    width: int
    starts: np.ndarray
    windows: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, width: int) -> _Segments:
        data, doc_offsets = arrays.unpack_binary(block["text"])
        run_starts, anchors = _anchor_runs(data, width)
        start_limits = np.maximum(doc_offsets[1:] - width + 1, doc_offsets[:-1])
        # Periodic text has the same anchor throughout, so split long runs to cap the segment size.
        split_counts = (np.diff(run_starts, append=len(data)) - 1) // width
        forced_splits = np.repeat(
            run_starts, split_counts
        ) + width * arrays.concat_ranges(1, split_counts)
        split_points = np.sort(
            np.concatenate([run_starts, forced_splits, doc_offsets, start_limits])
        )
        starts = split_points[:-1]
        window_counts = np.diff(split_points)
        starts = starts[window_counts > 0]
        window_counts = window_counts[window_counts > 0]
        fits_in_doc = (
            starts < start_limits[np.searchsorted(doc_offsets, starts, "right") - 1]
        )
        starts = starts[fits_in_doc]
        window_counts = window_counts[fits_in_doc]
        keys = arrays.mix64(anchors[np.searchsorted(run_starts, starts, "right") - 1])
        return cls(
            block["doc_id"].to_numpy(),
            data,
            doc_offsets,
            width,
            starts,
            window_counts,
            keys,
        )

    def located(self, starts: np.ndarray, window_counts: np.ndarray) -> np.ndarray:
        """Convert runs of windows in ``data`` to document-relative byte ranges."""
        doc_indices = np.searchsorted(self.bounds, starts, "right") - 1
        segments = np.zeros(len(starts), _SEGMENT_DTYPE)
        segments["doc_id"], segments["start"] = (
            self.doc_ids[doc_indices],
            starts - self.bounds[doc_indices],
        )
        segments["length"] = window_counts + self.width - 1
        return segments


def _anchor_runs(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and anchor of each run of consecutive windows sharing an anchor."""
    # K-grams of two fifths of a window rarely repeat by chance but still produce long segments.
    kgram_length = max(2 * width // 5, 1)
    kgrams_per_window = width - kgram_length + 1
    words = arrays.uint64_windows(data)
    positions = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for batch_start in range(0, len(data) - width + 1, _HASH_BATCH_SIZE):
        n_kgrams = (
            min(_HASH_BATCH_SIZE, len(data) - width + 1 - batch_start)
            + kgrams_per_window
            - 1
        )
        hashes = np.zeros(n_kgrams, np.uint64)
        for offset in range(0, kgram_length, 8):
            hashes += arrays.keep_low_bytes(
                words[batch_start + offset :][:n_kgrams], kgram_length - offset
            )
            hashes = arrays.mix64(hashes)
        covered = 1
        while covered < kgrams_per_window:
            step = min(covered, kgrams_per_window - covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        run_starts = arrays.run_offsets(hashes)[:-1]
        positions.append(batch_start + run_starts)
        anchors.append(hashes[run_starts])
    positions = np.concatenate(positions)
    anchors = np.concatenate(anchors)
    run_starts = arrays.run_offsets(anchors)[:-1]
    return positions[run_starts], anchors[run_starts]


def _min_doc_id_per_window(
    data: np.ndarray,
    starts: np.ndarray,
    window_counts: np.ndarray,
    anchors: np.ndarray,
    doc_ids: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return, for each window of each segment, the minimum doc id of the segments containing it."""
    window_offsets = arrays.lengths_to_offsets(window_counts)
    order = np.argsort(anchors)
    min_doc_ids = np.empty(window_offsets[-1], np.int64)
    anchor_offsets = arrays.run_offsets(anchors[order])
    batch_ids = (
        arrays.lengths_to_offsets(window_counts[order])[anchor_offsets[:-1]]
        // _SORT_BATCH_SIZE
    )
    for start, end in pairwise(anchor_offsets[arrays.run_offsets(batch_ids)]):
        batch = order[start:end]
        segment_ids = np.repeat(batch, window_counts[batch])
        suffix_starts = arrays.concat_ranges(starts[batch], window_counts[batch])
        ranks = suffix_ranks(data, suffix_starts, anchors[segment_ids], width)
        min_id_by_rank = np.full(len(ranks), np.iinfo(np.int64).max)
        np.minimum.at(min_id_by_rank, ranks, doc_ids[segment_ids])
        min_doc_ids[
            arrays.concat_ranges(window_offsets[batch], window_counts[batch])
        ] = min_id_by_rank[ranks]
    return min_doc_ids


def _build_initial_packets(
    block: _Segments, counts: np.ndarray, buckets: int, span: int, crowd: int
) -> pa.Table:
    """Pack the block's candidate duplicate segments for the first shuffle hop to their buckets.

    Windows of hot anchors (more than ``crowd`` segments) are first sorted within the block. Local
    duplicates are already resolved, so they are emitted in a row without text. The remaining
    windows are shuffled individually, keyed by a hash of all their bytes.
    """
    is_hot, width = counts > crowd, block.width
    starts = block.starts[is_hot]
    window_counts = block.windows[is_hot]
    doc_ids = block.located(starts, window_counts)["doc_id"]
    min_ids = _min_doc_id_per_window(
        block.data, starts, window_counts, block.keys[is_hot], doc_ids, width
    )
    positions = arrays.concat_ranges(starts, window_counts)
    is_duplicate = min_ids < np.repeat(doc_ids, window_counts)
    run_offsets = arrays.run_offsets(arrays.parent_indices(window_counts), is_duplicate)
    resolved = block.located(positions[run_offsets[:-1]], np.diff(run_offsets))[
        is_duplicate[run_offsets[:-1]]
    ]

    unresolved_starts = positions[~is_duplicate]
    is_cold_candidate = (counts > 1) & ~is_hot
    window_hashes = arrays.hash_byte_ranges(
        block.data, unresolved_starts, np.full(len(unresolved_starts), width)
    )
    keys = np.concatenate([block.keys[is_cold_candidate], window_hashes])
    starts = np.concatenate([block.starts[is_cold_candidate], unresolved_starts])
    segments = block.located(
        starts,
        np.concatenate(
            [block.windows[is_cold_candidate], np.ones_like(unresolved_starts)]
        ),
    )
    segments["anchor"], segments["bucket"] = keys.astype(np.uint32), assign_buckets(
        keys, buckets
    )
    source_partition = int(
        assign_buckets(arrays.mix64(block.doc_ids[:1].view(np.uint64)), buckets)[0]
    )
    return _route_segments(
        source_partition, span, resolved, segments, starts, block.data
    )


def _forward_packets(parcels: DataFrame, span: int) -> DataFrame:
    """Shuffle packets to their target partitions and repack their segments for the next hop."""

    def repack(packets: pa.Table) -> pa.Table:
        resolved, segments, data = _contents(packets)
        starts = arrays.lengths_to_offsets(segments["length"])[:-1]
        return _route_segments(
            packets["stop"][0].as_py(), span, resolved, segments, starts, data
        )

    return parcels.groupBy("stop").applyInArrow(repack, _PACKET_SCHEMA)


def _route_segments(
    source_partition: int,
    span: int,
    resolved: np.ndarray,
    segments: np.ndarray,
    starts: np.ndarray,
    data: np.ndarray,
) -> pa.Table:
    """Build one compressed packet of ``resolved`` segments and one of ``segments`` per next hop."""
    next_partitions = next_hop_partitions(
        source_partition, segments["bucket"].astype(np.int64), span
    )
    order = np.argsort(next_partitions, kind="stable")
    packets = [_serialize_packet(source_partition, resolved, data[:0])]
    for start, end in pairwise(arrays.run_offsets(next_partitions[order])):
        indices = order[start:end]
        text = data[arrays.concat_ranges(starts[indices], segments["length"][indices])]
        packets.append(
            _serialize_packet(next_partitions[indices[0]], segments[indices], text)
        )
    return pa.Table.from_pylist(packets)


def _serialize_packet(
    partition: int, segments: np.ndarray, data: np.ndarray
) -> dict[str, int | bytes]:
    # Transpose the records into byte planes so that the many zero bytes compress well.
    byte_planes = segments.view(np.uint8).reshape(-1, _SEGMENT_DTYPE.itemsize).T
    return {
        "stop": partition,
        "n_segments": len(segments),
        "n_bytes": len(data),
        "segments": pa.compress(byte_planes.tobytes(), "zstd", asbytes=True),
        "data": pa.compress(data.tobytes(), "zstd", asbytes=True),
    }


def _deserialize_packet(parcel: dict) -> tuple[np.ndarray, np.ndarray]:
    byte_planes = pa.decompress(
        parcel["segments"], parcel["n_segments"] * _SEGMENT_DTYPE.itemsize, "zstd"
    )
    records = (
        np.frombuffer(byte_planes, np.uint8)
        .reshape(_SEGMENT_DTYPE.itemsize, -1)
        .T.flatten()
    )
    data = pa.decompress(parcel["data"], parcel["n_bytes"], "zstd")
    return records.view(_SEGMENT_DTYPE), np.frombuffer(data, np.uint8)


def _contents(parcels: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack packets into resolved segments, unresolved segments and the latter's concatenated text."""
    resolved = [np.zeros(0, _SEGMENT_DTYPE)]
    unresolved = [np.zeros(0, _SEGMENT_DTYPE)]
    texts = []
    for segments, data in map(_deserialize_packet, parcels.to_pylist()):
        (unresolved if len(data) else resolved).append(segments)
        texts.append(data)
    return np.concatenate(resolved), np.concatenate(unresolved), np.concatenate(texts)


def _find_duplicate_spans(parcels: pa.Table, width: int) -> pa.Table:
    """Return the byte ranges in a bucket's segments that also occur in a document with a smaller id."""
    duplicates, segments, data = _contents(parcels)
    if len(segments):
        duplicates = np.concatenate(
            [duplicates, _find_duplicate_runs(segments, data, width)]
        )
    ends = duplicates["start"] + duplicates["length"]
    return pa.table(
        {"doc_id": duplicates["doc_id"], "start": duplicates["start"], "end": ends}
    )


def _find_duplicate_runs(
    segments: np.ndarray, data: np.ndarray, width: int
) -> np.ndarray:
    """Return the duplicated ranges of ``segments``, sorting each distinct segment text only once."""
    offsets = arrays.lengths_to_offsets(segments["length"])
    window_counts = segments["length"] - width + 1
    text_ids = arrays.pack_binary(data, offsets).dictionary_encode().indices.to_numpy()
    order = np.lexsort((segments["doc_id"], text_ids))
    distinct = order[arrays.run_offsets(text_ids[order])[:-1]]
    anchors = segments["anchor"][distinct]
    doc_ids = segments["doc_id"][distinct]
    min_ids = _min_doc_id_per_window(
        data, offsets[distinct], window_counts[distinct], anchors, doc_ids, width
    )

    all_min_ids = min_ids[
        arrays.concat_ranges(
            arrays.lengths_to_offsets(window_counts[distinct])[text_ids], window_counts
        )
    ]
    is_duplicate = all_min_ids < np.repeat(segments["doc_id"], window_counts)
    segment_ids = arrays.parent_indices(window_counts)
    run_offsets = arrays.run_offsets(segment_ids, is_duplicate)
    lengths = np.diff(run_offsets)[is_duplicate[run_offsets[:-1]]]
    run_offsets = run_offsets[:-1][is_duplicate[run_offsets[:-1]]]
    duplicates = segments[segment_ids[run_offsets]]
    duplicates["start"] += (
        run_offsets - arrays.lengths_to_offsets(window_counts)[segment_ids[run_offsets]]
    )
    duplicates["length"] = lengths + width - 1
    return duplicates


def _remove_duplicate_spans(block: pa.Table, repeats: pa.Table) -> pa.Table:
    """Remove the byte ranges in ``repeats`` from the block's documents."""
    data, doc_offsets = arrays.unpack_binary(block["text"])
    doc_indices = np.searchsorted(
        block["doc_id"].to_numpy(), repeats["doc_id"].to_numpy()
    )
    doc_indices, starts, ends = arrays.merge_spans(
        doc_indices, repeats["start"].to_numpy(), repeats["end"].to_numpy()
    )
    is_removed = arrays.spans_to_mask(
        doc_offsets[doc_indices] + starts, doc_offsets[doc_indices] + ends, len(data)
    )
    offset_shifts = arrays.lengths_to_offsets(ends - starts)[
        np.searchsorted(doc_indices, np.arange(len(doc_offsets)))
    ]
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_bytes": np.diff(doc_offsets),
            "removed": arrays.build_span_lists(doc_indices, starts, ends, len(block)),
            "kept": arrays.pack_binary(data[~is_removed], doc_offsets - offset_shifts),
        }
    )

"""Partition documents into size-bounded blocks and compute corpus-wide key counts.

Every deduplication operator starts by counting billions of short strings, nearly all of which occur
once. Shuffling one row per string and position in both directions would cost ten times the size of
the text. Instead, a block sends each distinct key once, as four bytes in a packed row, and receives
the totals in the same order, so positions are never shuffled.

There are as many buckets as blocks. If millions of blocks each wrote to every bucket, a packed row
would hold only one key. Rows are therefore routed as in a butterfly network: each hop narrows the
bucket range, no sender writes more than ``FAN_OUT`` rows, and each receiving partition (the
``stop`` column) repacks its keys.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from minutebars.llm.arrays import pack_binary, run_offsets, unpack_binary
from minutebars.llm.columns import select_doc_text

# A Python worker needs about thirty times this much memory.
BLOCK_BYTES = 4 * 2**20
# At the default block size, one hop handles 137 GB of text and two hops handle 4 PB.
FAN_OUT = 2**15

_COUNT_REQUEST_SCHEMA = "sender long, stop long, keys binary, counts binary"
_COUNT_RESPONSE_SCHEMA = "sender long, stop long, counts binary"


class KeyedBlock(Protocol):
    """Items an operator extracted from a block, each with a 64-bit hash key to count."""

    keys: np.ndarray


@dataclass(frozen=True)
class DocumentBlocks:
    """Documents hash-partitioned by id into ``count`` blocks.

    Hashing avoids skew when duplicates or long texts cluster in the input, and makes recomputing a
    lost block deterministic. All steps of a query share a single shuffle of the texts.

    Each step receives a block as a table of ``doc_id`` and ``text``, sorted by id. Rows with a null
    id are dropped, and the rest are deduplicated by id, keeping the text that sorts last.
    """

    docs: DataFrame
    count: int

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DocumentBlocks:
        """Create blocks of up to roughly ``block_bytes`` of text, with at least one per core."""
        docs = select_doc_text(docs).filter(F.col("doc_id").isNotNull())
        total_bytes = (
            docs.agg(F.sum(F.octet_length("text") + F.lit(32).cast("long"))).first()[0]
            or 0
        )
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        return cls(docs, max(total_bytes // block_bytes + 1, parallelism))

    @property
    def spans(self) -> list[int]:
        """The number of buckets a partition covers at each hop from blocks to buckets."""
        num_hops = max(math.ceil(math.log(self.count, FAN_OUT)), 1)
        radix = math.ceil(self.count ** (1 / num_hops))
        return [radix**remaining_hops for remaining_hops in reversed(range(num_hops))]

    def with_counts[K: KeyedBlock](
        self,
        extract_fn: Callable[[pa.Table], K],
        process_fn: Callable[[K, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``process_fn(extract_fn(block), counts)`` per block, with corpus-wide key counts.

        Counts are never underestimated and are consistent across blocks. About one key in several
        thousand collides with another, so counts can prune candidates but cannot confirm a match.
        """
        buckets, spans = self.count, self.spans

        def request_counts(block: pa.Table) -> pa.Table:
            bucketed_keys = _to_bucketed_keys(
                extract_fn(_deduplicate_documents(block)).keys, buckets
            )
            return _build_count_requests(
                block["block"][0],
                *np.unique(bucketed_keys, return_counts=True),
                spans[0],
            )

        def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            items = extract_fn(_deduplicate_documents(block))
            inverse = np.unique(
                _to_bucketed_keys(items.keys, buckets), return_inverse=True
            )[1]
            return process_fn(items, _merge_count_responses(responses)[inverse])

        responses = _resolve_count_requests(
            self._grouped(self.docs).applyInArrow(
                request_counts, _COUNT_REQUEST_SCHEMA
            ),
            spans[1:],
        )
        return (
            self._grouped(self.docs)
            .cogroup(_realias_and_group_by(responses, "sender"))
            .applyInArrow(process_block, schema)
        )

    def with_rows(
        self,
        df: DataFrame,
        process_fn: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``process_fn(block, block_rows)`` per block, partitioning ``df`` by ``doc_id``."""

        def process_block(block: pa.Table, block_rows: pa.Table) -> pa.Table:
            return process_fn(_deduplicate_documents(block), block_rows)

        return (
            self._grouped(self.docs)
            .cogroup(self._grouped(df))
            .applyInArrow(process_block, schema)
        )

    def _grouped(self, df: DataFrame) -> GroupedData:
        block_id = F.pmod(F.xxhash64("doc_id"), F.lit(self.count))
        return _realias_and_group_by(df.select(block_id.alias("block"), "*"), "block")


def assign_buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Map 64-bit hashes to bucket ids by scaling their upper 32 bits."""
    return ((keys >> 32) * buckets >> 32).view(np.int64)


def next_hop_partitions(sender: int, buckets: np.ndarray, span: int) -> np.ndarray:
    """Return the partition to which ``sender`` routes each bucket on a hop of the given ``span``.

    Each group of ``span`` buckets has ``span`` partitions, with senders assigned round-robin. Each
    partition thus receives about one sender's worth of data. On the last hop, the partition is the
    bucket itself.
    """
    return buckets // span * span + sender % span


def _realias_and_group_by(df: DataFrame, key: str) -> GroupedData:
    # Re-alias the columns so a DataFrame can be cogrouped with one derived from it.
    return df.select(*(F.col(name).alias(name) for name in df.columns)).groupBy(key)


def _deduplicate_documents(block: pa.Table) -> pa.Table:
    block = block.select(["doc_id", "text"])
    block = block.sort_by([("doc_id", "ascending"), ("text", "descending")])
    first_indices = run_offsets(block["doc_id"].to_numpy())[:-1]
    return block.take(first_indices) if len(first_indices) < len(block) else block


def _to_bucketed_keys(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Replace the upper 32 bits of each key with its bucket id."""
    return assign_buckets(keys, buckets) << 32 | (keys & 0xFFFFFFFF).view(np.int64)


def _build_count_requests(
    sender: pa.Scalar, bucketed_keys: np.ndarray, counts: np.ndarray, span: int
) -> pa.Table:
    """Pack a sender's sorted distinct keys and local counts into one row per next-hop partition."""
    partitions = next_hop_partitions(sender.as_py(), bucketed_keys >> 32, span)
    offsets = run_offsets(partitions)
    return pa.table(
        {
            "sender": pa.repeat(sender, len(offsets) - 1),
            "stop": partitions[offsets[:-1]],
            # Omit the bucket id on the last hop, where the destination implies it.
            "keys": pack_binary(
                bucketed_keys if span > 1 else bucketed_keys.astype(np.uint32), offsets
            ),
            "counts": pack_binary(counts.astype(np.uint32), offsets),
        }
    )


def _resolve_count_requests(requests: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Return corpus-wide counts for ``requests``, routed over the remaining hops in ``spans``."""

    def aggregate_counts(received: pa.Table) -> pa.Table:
        key_counts = _KeyCounts(received, np.uint32)
        return key_counts.answers(key_counts.counts)

    def forward_requests(received: pa.Table) -> pa.Table:
        key_counts = _KeyCounts(received, np.int64)
        return _build_count_requests(
            received["stop"][0], key_counts.keys, key_counts.counts, spans[0]
        )

    def relay_responses(received: pa.Table, responses: pa.Table) -> pa.Table:
        return _KeyCounts(received, np.int64).answers(_merge_count_responses(responses))

    if not spans:
        return _realias_and_group_by(requests, "stop").applyInArrow(
            aggregate_counts, _COUNT_RESPONSE_SCHEMA
        )
    responses = _resolve_count_requests(
        _realias_and_group_by(requests, "stop").applyInArrow(
            forward_requests, _COUNT_REQUEST_SCHEMA
        ),
        spans[1:],
    )
    return (
        _realias_and_group_by(requests, "stop")
        .cogroup(_realias_and_group_by(responses, "sender"))
        .applyInArrow(relay_responses, _COUNT_RESPONSE_SCHEMA)
    )


class _KeyCounts:
    """The sorted distinct ``keys`` in a partition's requests, with their summed ``counts``."""

    def __init__(self, requests: pa.Table, dtype: type) -> None:
        self._addresses = requests.select(["sender", "stop"])
        keys, self._bounds = unpack_binary(requests["keys"], dtype)
        self.keys, self._asked = np.unique(keys, return_inverse=True)
        sums = np.bincount(self._asked, unpack_binary(requests["counts"], np.uint32)[0])
        self.counts = np.minimum(sums, np.iinfo(np.uint32).max).astype(np.uint32)

    def answers(self, totals: np.ndarray) -> pa.Table:
        """Build one response row per request, given ``totals`` aligned with ``keys``."""
        return self._addresses.append_column(
            "counts", pack_binary(totals[self._asked], self._bounds)
        )


def _merge_count_responses(responses: pa.Table) -> np.ndarray:
    """Concatenate the counts returned to one sender, in the order of its requested keys."""
    return unpack_binary(responses.sort_by("stop")["counts"], np.uint32)[0]

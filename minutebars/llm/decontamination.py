"""Benchmark decontamination: fuzzy-match benchmark items to keep test data out of training.

An item that allows k edits is split into k + 1 segments. Each edit affects one segment, so every
passage within k edits contains at least one segment unchanged. Exact segment matches are found by
hashing, and the surrounding tokens are verified with Myers' bit-parallel edit distance ("A fast
bit-vector algorithm for approximate string matching based on dynamic programming", 1999).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterator, Sequence
from functools import partial, reduce
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebars.llm import arrays
from minutebars.llm.arrays import NgramHasher, TokenizedTexts
from minutebars.llm.columns import text_or_empty, select_doc_text
from minutebars.session import materialize

EDIT_PERCENT = 20
# Shorter items must match exactly, since any edit effectively makes them a different item.
MIN_TOKENS = 8
# Target size of each benchmark broadcast. Larger benchmarks need one pass per chunk.
BENCHMARK_CHUNK_BYTES = 32 * 2**20

_MATCH_COLUMNS = ("doc_id", "item_id", "item_tokens", "edits", "end_token")
# Scripts written without spaces between words, plus sound marks shared by hiragana and katakana.
_UNSPACED_SCRIPTS = (
    r"\p{Han}\p{Hiragana}\p{Katakana}\p{Bopomofo}\p{Yi}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"
    r"\p{Tibetan}\p{Tai_Le}\p{New_Tai_Lue}\p{Tai_Tham}\p{Tai_Viet}\p{Javanese}\p{Balinese}"
    r"\x{30FC}\x{FF70}\x{FF9E}\x{FF9F}"
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_percent: int = EDIT_PERCENT,
    min_tokens: int = MIN_TOKENS,
    part_bytes: int = BENCHMARK_CHUNK_BYTES,
) -> DataFrame:
    """Return one row per document and matching ``benchmark`` item (``item_id``, ``text``).

    Texts are tokenized into lowercase words, with punctuation treated as whitespace. In scripts
    without spaces, each character is a token. A passage matches if its token-level Levenshtein
    distance to the item is at most ``edit_percent`` of the item's token count. Items shorter than
    ``min_tokens`` must match exactly. Returns ``doc_id``, ``item_id``, ``item_tokens``, the minimum
    ``edits`` over all passages, and the ``end_token`` of the first passage with that distance. No
    text is shuffled.

    Null texts and items with no tokens never match. Rows in both inputs are processed
    independently, even if their IDs are null or duplicated. Other columns are ignored.
    """
    schema = ", ".join(f"{name} long" for name in _MATCH_COLUMNS)
    match_dfs = (
        select_doc_text(docs).mapInArrow(partial(_scan, index=index), schema)
        for index in _iter_index_loaders(
            benchmark, edit_percent, min_tokens, part_bytes
        )
    )
    return reduce(lambda acc, df: acc.union(df), match_dfs)


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_percent: int = EDIT_PERCENT,
    min_tokens: int = MIN_TOKENS,
    part_bytes: int = BENCHMARK_CHUNK_BYTES,
) -> DataFrame:
    """Drop the rows that ``find_leaks`` would match, preserving all columns.

    The filter needs no shuffle. For large benchmarks, the remaining rows are materialized between
    chunks so that no task holds two chunks in memory.
    """
    for chunk_id, index in enumerate(
        _iter_index_loaders(benchmark, edit_percent, min_tokens, part_bytes)
    ):
        docs = (materialize(docs) if chunk_id else docs).filter(
            ~_contains_benchmark_item(index)
        )
    return docs


def find_closest_passage(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of ``pattern`` in ``text``.

    Each distance matrix column is stored as two bit vectors marking its +1 and -1 vertical deltas.
    """
    symbol_masks = defaultdict(int)
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        distance += (horiz_pos >> last_row & 1) - (horiz_neg >> last_row & 1)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = diag_zero & horiz_pos << 1 & full_mask
        best = min(best, (distance, end))
    return best


def _iter_index_loaders(
    benchmark: DataFrame, edit_percent: int, min_tokens: int, part_bytes: int
) -> Iterator[Callable[[], _BenchmarkIndex]]:
    """Broadcast each benchmark chunk and yield a function that builds its index inside a task."""
    if not 0 <= edit_percent < 100 or min_tokens < 1:
        raise ValueError("edit_percent must be from 0 to 99, and min_tokens positive")
    items = benchmark.select(
        F.col("item_id").cast("long"), text_or_empty().alias("text")
    )
    total_bytes = (
        items.agg(F.sum(F.octet_length("text") + F.lit(16).cast("long"))).first()[0]
        or 0
    )
    n_chunks = total_bytes // part_bytes + 1

    def load_index(broadcast_items: Broadcast) -> _BenchmarkIndex:
        return _BenchmarkIndex(broadcast_items.value, edit_percent, min_tokens)

    for chunk_id in range(n_chunks):
        chunk = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_chunks)) == chunk_id
        )
        yield partial(
            load_index, benchmark.sparkSession.sparkContext.broadcast(chunk.toArrow())
        )


def _tokenize(column: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
    boundary_pattern = rf"[^\pL\pN\pM\x00-\x7F]|([{_UNSPACED_SCRIPTS}])"
    column = pc.replace_substring_regex(
        pc.utf8_lower(column), boundary_pattern, r" \1 "
    )
    # ASCII punctuation is common, and a translation table replaces it much faster than a regex.
    data, offsets = arrays.unpack_binary(column)
    punctuation_to_space = bytes.maketrans(
        punctuation.encode(), b" " * len(punctuation)
    )
    data = np.frombuffer(data.tobytes().translate(punctuation_to_space), np.uint8)
    return TokenizedTexts.of(arrays.pack_binary(data, offsets).view(pa.string()))


class _BenchmarkIndex:
    """Index of benchmark item segments, sorted by hash. Short items have a single segment."""

    def __init__(self, items: pa.Table, edit_percent: int, min_tokens: int) -> None:
        self.item_ids = items["item_id"].combine_chunks()
        self.items = _tokenize(items["text"])
        self.sizes = self.items.counts
        self.budgets = np.where(
            self.sizes >= min_tokens, self.sizes * edit_percent // 100, 0
        )
        n_segments = (self.budgets + 1) * (self.sizes > 0)
        item_idx = arrays.parent_indices(n_segments)
        segment_idx = arrays.concat_ranges(0, n_segments)
        offsets = segment_idx * self.sizes[item_idx] // n_segments[item_idx]
        lengths = (segment_idx + 1) * self.sizes[item_idx] // n_segments[
            item_idx
        ] - offsets
        hashes = NgramHasher(self.items).at(
            self.items.bounds[item_idx] + offsets, lengths
        )
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.item = item_idx[order]
        self.offsets = offsets[order]
        self.lengths = np.unique(lengths)
        # A hash-prefix lookup table rejects nearly all windows before the binary search.
        prefix_bits = (64 * len(hashes)).bit_length() + 1
        self.shift = 64 - prefix_bits
        self.seen = np.zeros(2**prefix_bits, bool)
        self.seen[hashes >> self.shift] = True

    def candidates(self, tokens: TokenizedTexts) -> Iterator[tuple[int, int, int, int]]:
        """Return ``(row, item index, start, end)`` for each candidate span of ``tokens.flat``."""
        hasher = NgramHasher(tokens)
        hits = [np.zeros((3, 0), np.int64)]
        for length in self.lengths:
            rows, starts = tokens.windows(length)
            window_hashes = hasher.at(starts, length)
            candidate_idx = np.flatnonzero(self.seen[window_hashes >> self.shift])
            left = np.searchsorted(self.hashes, window_hashes[candidate_idx], "left")
            right = np.searchsorted(self.hashes, window_hashes[candidate_idx], "right")
            hit_idx = np.repeat(candidate_idx, right - left)
            hits.append(
                np.stack(
                    [
                        rows[hit_idx],
                        starts[hit_idx],
                        arrays.concat_ranges(left, right - left),
                    ]
                )
            )
        rows, starts, segment_idx = np.concatenate(hits, axis=1)

        item_idx = self.item[segment_idx]
        item_starts = starts - self.offsets[segment_idx]
        span_starts = np.maximum(
            item_starts - self.budgets[item_idx], tokens.bounds[rows]
        )
        span_ends = np.minimum(
            item_starts + self.sizes[item_idx] + self.budgets[item_idx],
            tokens.bounds[rows + 1],
        )
        pair_keys, pair_idx = np.unique(rows << 32 | item_idx, return_inverse=True)
        pair_idx, span_starts, span_ends = arrays.merge_spans(
            pair_idx, span_starts, span_ends
        )
        columns = (
            pair_keys[pair_idx] >> 32,
            pair_keys[pair_idx] & 0xFFFFFFFF,
            span_starts,
            span_ends,
        )
        return zip(*(column.tolist() for column in columns), strict=True)

    def matches(self, tokens: TokenizedTexts) -> np.ndarray:
        """Return row, item index, edit distance and end arrays for each pair's first best match."""
        best_matches = {}
        for row, item_idx, span_start, span_end in self.candidates(tokens):
            pattern = self.items.flat.slice(
                self.items.bounds[item_idx], self.sizes[item_idx]
            )
            edits, end = find_closest_passage(
                pattern.to_pylist(), tokens.flat[span_start:span_end].to_pylist()
            )
            if edits <= self.budgets[item_idx]:
                match = edits, span_start + end - tokens.bounds[row]
                best_matches[row, item_idx] = min(
                    match, best_matches.get((row, item_idx), match)
                )
        records = [(*pair, *match) for pair, match in best_matches.items()]
        return np.array(records, np.int64).reshape(-1, 4).T


def _scan(
    batches: Iterator[pa.RecordBatch], index: Callable[[], _BenchmarkIndex]
) -> Iterator[pa.RecordBatch]:
    benchmark_index = index()
    for batch in arrays.slice_batches(batches):
        rows, item_idx, edits, ends = benchmark_index.matches(_tokenize(batch["text"]))
        ids = batch["doc_id"].take(rows), benchmark_index.item_ids.take(item_idx)
        yield pa.record_batch(
            [*ids, benchmark_index.sizes[item_idx], edits, ends], list(_MATCH_COLUMNS)
        )


def _contains_benchmark_item(index: Callable[[], _BenchmarkIndex]) -> Column:
    @F.arrow_udf("boolean")
    def is_contaminated(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        benchmark_index = index()
        for batch in arrays.slice_batches(
            pa.record_batch({"text": column}) for column in columns
        ):
            rows = benchmark_index.matches(_tokenize(batch["text"]))[0]
            yield pa.array(np.bincount(rows, minlength=len(batch)) > 0)

    return is_contaminated(text_or_empty())

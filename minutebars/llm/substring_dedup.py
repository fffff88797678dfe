"""Substring deduplication by compacting the de Bruijn graph of a corpus.

Each n-gram of ``width`` words is an *edge* from its prefix *node* to its suffix node, each of
``width - 1`` words. Dropping edges that occur only once reduces each document to a few *walks*
through the graph of repeated edges. Splitting the walks at nodes where they branch, merge, begin
or end gives the graph's maximal nonbranching *paths* (Minkin, Pham and Medvedev, "TwoPaCo", 2017).
Any two occurrences of an edge then lie in two complete occurrences of the same path, so a long
duplicate is detected with one comparison instead of one per n-gram, and without iteration.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebars.llm import arrays
from minutebars.llm.arrays import NgramHasher, TokenizedTexts
from minutebars.llm.blocks import BLOCK_BYTES, DocumentBlocks
from minutebars.llm.columns import let
from minutebars.llm.scratch import scratch_tables
from minutebars.operators.rows import join_skewed
from minutebars.session import materialize

MIN_WORDS = 20

_WALK_SCHEMA = "doc_id long, start long, length long, text string"
_VISIT_SCHEMA = "doc_id long, start long, offset int, node long, flanks long"
_RESULT_SCHEMA = "doc_id long, n_words long, removed array<struct<start: long, end: long>>, kept string"


def remove_repeated_words(
    docs: DataFrame, width: int = MIN_WORDS, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every word covered by an n-gram of ``width`` words that also occurs earlier.

    Earlier means a smaller id, or an earlier start in the same document. Returns ``doc_id``,
    ``n_words``, the maximal ``removed`` ranges of word indices, and the ``kept`` words joined by
    single spaces. N-grams come from the original input, unnormalized, and never span documents.

    Null text has no words, and texts shorter than ``width`` keep all their words. Rows with a null
    id are dropped, and duplicate ids keep only the maximum text. Other columns are ignored.
    """
    if width < 2:
        raise ValueError("width must be at least 2, as an edge joins two nodes")
    blocks = DocumentBlocks.of(docs, block_bytes)
    with scratch_tables(docs.sparkSession) as write_scratch:
        walks = blocks.with_counts(
            partial(_Edges.of, width=width), _find_repeated_walks, _WALK_SCHEMA
        )
        walks = write_scratch(walks.withColumn("digest", _digest(F.col("text"))))
        # Deduplicate the walks, since only the first occurrence needs to be split into paths.
        duplicate_walks = write_scratch(_find_duplicate_spans(walks))
        walks = write_scratch(
            walks.join(duplicate_walks, ["doc_id", "start"], "left_anti").drop("digest")
        )
        paths = write_scratch(find_nonbranching_paths(walks, width))
        repeats = materialize(_find_duplicate_spans(paths).union(duplicate_walks))
    return blocks.with_rows(repeats, _remove_duplicate_spans, _RESULT_SCHEMA)


def find_nonbranching_paths(walks: DataFrame, width: int) -> DataFrame:
    """Split ``walks`` into nonbranching paths at the graph's junction nodes.

    Walks and paths are identified by their source span: ``doc_id``, ``start`` and ``length``. Each
    walk also has its ``text``, and each path has the ``digest`` of exactly the words in its span.
    """
    visits = walks.mapInArrow(partial(_emit_node_visits, width=width), _VISIT_SCHEMA)
    junctions = (
        visits.groupBy("node")
        .agg((F.min("flanks") != F.max("flanks")).alias("branches"))
        .filter("branches")
        .select("node")
    )
    split_points = (
        join_skewed(visits.drop("flanks"), junctions, ["node"], "left_semi")
        .groupBy("doc_id", "start")
        .agg(F.collect_list("offset").alias("cuts"))
    )
    endpoints = F.array(F.lit(0), (F.col("length") - width + 1).cast("int"))
    boundaries = F.sort_array(F.array_union(endpoints, F.coalesce("cuts", F.array())))

    def build_path(words: Column, first_node: Column, last_node: Column) -> Column:
        length = last_node - first_node + width - 1
        return F.struct(
            (F.col("start") + first_node).alias("start"),
            length.cast("long").alias("length"),
            _digest(F.array_join(F.slice(words, first_node + 1, length), " ")).alias(
                "digest"
            ),
        )

    def split_walk(words: Column, nodes: Column) -> Column:
        first_nodes, last_nodes = (
            F.slice(nodes, start, F.size(nodes) - 1) for start in (1, 2)
        )
        return F.zip_with(
            first_nodes, last_nodes, lambda first, last: build_path(words, first, last)
        )

    paths = let(
        F.split("text", " "), lambda words: let(boundaries, partial(split_walk, words))
    )
    return walks.join(split_points, ["doc_id", "start"], "left").select(
        "doc_id", F.inline(paths)
    )


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _find_duplicate_spans(spans: DataFrame) -> DataFrame:
    """Return the spans whose digest also occurs at an earlier ``(doc_id, start)``."""
    spans = spans.select("digest", "doc_id", "start", "length")
    position = F.struct("doc_id", "start")
    first_occurrences = spans.groupBy("digest").agg(F.min(position).alias("origin"))
    duplicates = join_skewed(spans, first_occurrences, ["digest"]).filter(
        position > F.col("origin")
    )
    return duplicates.select("doc_id", "start", "length")


@dataclass(frozen=True)
class _Edges:
    """A tokenized block, with the document row, start offset and hash of each n-gram."""

    doc_ids: np.ndarray
    words: TokenizedTexts
    width: int
    rows: np.ndarray
    starts: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, width: int) -> _Edges:
        words = TokenizedTexts.of(block["text"])
        rows, starts = words.windows(width)
        keys = NgramHasher(words).at(starts, width)
        return cls(block["doc_id"].to_numpy(), words, width, rows, starts, keys)


def _find_repeated_walks(edges: _Edges, counts: np.ndarray) -> pa.Table:
    """Return the maximal runs of a block's edges that occur more than once in the corpus."""
    rows = edges.rows[counts > 1]
    starts = edges.starts[counts > 1]
    run_starts, run_lengths = arrays.find_consecutive_runs(starts)
    rows = rows[run_starts]
    starts = starts[run_starts]
    lengths = run_lengths + edges.width - 1
    return pa.table(
        {
            "doc_id": edges.doc_ids[rows],
            "start": starts - edges.words.bounds[rows],
            "length": lengths,
            "text": edges.words.passages(starts, lengths).joined(),
        }
    )


def _emit_node_visits(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per node of each walk, with a hash of its incoming and outgoing edges."""
    for walks in arrays.slice_batches(batches):
        words = TokenizedTexts.of(walks["text"])
        hasher, (rows, starts) = NgramHasher(words), words.windows(width - 1)
        offsets = starts - words.bounds[rows]
        ends = starts + width - 1
        prev_hashes = hasher.of_words[starts - 1] * (offsets > 0)
        next_hashes = hasher.of_words.take(ends, mode="clip") * (
            ends < words.bounds[rows + 1]
        )
        yield pa.record_batch(
            {
                "doc_id": walks["doc_id"].take(rows),
                "start": walks["start"].take(rows),
                "offset": offsets.astype(np.int32),
                "node": hasher.at(starts, width - 1).view(np.int64),
                "flanks": (arrays.mix64(prev_hashes) + next_hashes).view(np.int64),
            }
        )


def _remove_duplicate_spans(block: pa.Table, repeats: pa.Table) -> pa.Table:
    """Remove the spans in ``repeats`` from the block's documents."""
    words = TokenizedTexts.of(block["text"])
    starts = repeats["start"].to_numpy()
    rows = np.searchsorted(block["doc_id"].to_numpy(), repeats["doc_id"].to_numpy())
    rows, starts, ends = arrays.merge_spans(
        rows, starts, starts + repeats["length"].to_numpy()
    )
    doc_offsets = words.bounds[rows]
    removed_mask = arrays.spans_to_mask(
        doc_offsets + starts, doc_offsets + ends, len(words.flat)
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_words": words.counts,
            "removed": arrays.build_span_lists(rows, starts, ends, len(block)),
            "kept": words.without(removed_mask).joined(),
        }
    )

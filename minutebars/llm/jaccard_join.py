"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

The join uses grouped prefix filtering (Bouros, Ge and Mamoulis, "Spatio-textual similarity joins",
2012). With shingles sorted by ascending frequency, two similar sets must overlap in their first
few shingles, the *prefix*. Documents with the same size and prefix get the same filter results, so
the filters run on these *groups*, and only the group pairs that pass are expanded and verified.

A cluster of n near duplicates has O(n^2) edges, but n are enough to connect it. Each document is
therefore first compared with two likely candidates. The main join then only considers pairs that
are not yet connected. The result is still exact, since no other edge could change a component.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebars.llm import arrays
from minutebars.llm.arrays import NgramHasher, TokenizedTexts
from minutebars.llm.blocks import BLOCK_BYTES, DocumentBlocks
from minutebars.llm.scratch import MaterializeFn, scratch_tables
from minutebars.operators.graph import connected_components
from minutebars.operators.rows import join_skewed
from minutebars.session import materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80

_PROFILE_SCHEMA = "doc_id long, size long, twins binary, group binary, n_prefix int, shared array<long>"


def find_near_duplicate_groups(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the connected component's lowest ID).

    Each document is represented by its set of ``width``-word shingles, with ASCII letters
    lowercased. Shorter documents form a single shingle. Two documents are connected if their
    Jaccard similarity is at least ``percent`` percent. Shingles are compared by 64-bit hashes.

    Null or blank text has no shingles and never matches. Rows with a null ID are dropped, and rows
    sharing an ID are deduplicated, keeping the text that sorts last. Other columns are ignored.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent from 1 to 100")
    shingle_fn = partial(_Shingles.of, width=width)
    profile_fn = partial(_build_profiles, percent=percent)
    with scratch_tables(docs.sparkSession) as materialize_fn:
        profiles = materialize_fn(
            DocumentBlocks.of(docs, block_bytes).with_counts(
                shingle_fn, profile_fn, _PROFILE_SCHEMA
            )
        )
        # Keep one representative member per `twins` key, then group members by size and prefix.
        matchable = profiles.filter(F.col("twins").isNotNull())
        members = materialize_fn(
            _deduplicate_by_key(
                matchable, "twins", "size", "group", "n_prefix", "shared"
            )
        )
        prefixes = members.withColumns(
            {
                "n_shared": F.size("shared"),
                "prefix": F.slice("shared", 1, F.col("n_prefix")),
            }
        )
        groups = materialize_fn(
            _deduplicate_by_key(prefixes, "group", "size", "n_shared", "prefix")
        )
        postings = _build_prefix_postings(groups)

        # The initial pairs form clusters, each of which is a subset of a final component.
        initial_pairs = materialize_fn(
            _initial_candidate_pairs(members, groups, postings, percent)
        )
        labels = members.select("twins", "group", "doc_id")
        labels = materialize_fn(
            connected_components(
                labels, _verify_pairs(initial_pairs, members, percent), "doc_id"
            )
        )
        labels = labels.withColumnRenamed("component", "cluster")

        remaining_pairs = materialize_fn(
            _cross_cluster_candidate_pairs(labels, postings, percent, materialize_fn)
        )
        labels = materialize_fn(
            connected_components(
                labels, _verify_pairs(remaining_pairs, members, percent), "cluster"
            )
        )
        return materialize(_assign_component_ids(profiles, labels))


def drop_near_duplicates(docs: DataFrame, **kwargs: int) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate group, preserving all columns.

    ``kwargs`` are passed to ``find_near_duplicate_groups``. Rows with a null ID are dropped, and
    rows sharing an ID are deduplicated, keeping one whose text sorts last.
    """
    groups = find_near_duplicate_groups(docs, **kwargs)
    canonical_ids = groups.filter(F.col("doc_id") == F.col("component_id")).select(
        "doc_id"
    )
    canonical_docs = docs.select("doc_id", F.struct("*").alias("row")).join(
        canonical_ids, "doc_id", "left_semi"
    )
    sort_key = F.struct("row.text", F.col("row").dropFields("text").cast("string"))
    return (
        canonical_docs.groupBy("doc_id")
        .agg(F.max_by("row", sort_key).alias("row"))
        .select("row.*")
    )


def _meets_jaccard_threshold(overlap, size, other_size, percent: int):
    """Check if two sets sharing ``overlap`` shingles meet the threshold, for columns or arrays."""
    return overlap * (100 + percent) >= (size + other_size) * percent


@dataclass(frozen=True)
class _Shingles:
    """The distinct shingles of each document in a block, sorted by document row and hash."""

    doc_ids: np.ndarray
    rows: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, width: int) -> _Shingles:
        words = TokenizedTexts.of(pc.ascii_lower(block["text"]))
        counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
        rows = arrays.parent_indices(counts)
        starts = arrays.concat_ranges(words.bounds[:-1], counts)
        hashes = NgramHasher(words).at(starts, np.minimum(words.counts, width)[rows])
        unique_hashes, hash_idx = np.unique(hashes, return_inverse=True)
        pair_keys = np.sort(rows << 32 | hash_idx)
        pair_keys = pair_keys[arrays.run_offsets(pair_keys)[:-1]]
        return cls(
            block["doc_id"].to_numpy(),
            pair_keys >> 32,
            unique_hashes[pair_keys & 0xFFFFFFFF],
        )


def _build_profiles(shingles: _Shingles, counts: np.ndarray, percent: int) -> pa.Table:
    """Compute each document's set size and, if it can match, its ``shared`` shingles, rarest first.

    Shingles unique to one document sort first and never match, so only their count is needed. They
    fill the entire prefix of most documents. Documents have the same ``twins`` key if they match
    each other and have identical shared shingles, so one can represent them all.
    """
    rows, doc_ids = shingles.rows, shingles.doc_ids
    sizes = np.bincount(rows, minlength=len(doc_ids))
    n_shared = np.bincount(rows[counts > 1], minlength=len(doc_ids))
    min_overlap = np.maximum(-(-sizes * percent // 100), 1)
    n_prefix = np.maximum(n_shared - min_overlap + 1, 0)

    shared_idx = np.flatnonzero((counts > 1) & (n_prefix > 0)[rows])
    shared_idx = shared_idx[
        np.argsort(rows[shared_idx] << 32 | counts[shared_idx], kind="stable")
    ]
    shared = shingles.keys[shared_idx].view(np.int64)
    offsets = arrays.lengths_to_offsets(n_shared * (n_prefix > 0))
    dedup_keys = [None] * len(doc_ids)
    group_keys = [None] * len(doc_ids)
    needs_unique_key = ~_meets_jaccard_threshold(n_shared, sizes, sizes, percent)
    for row in np.flatnonzero(n_prefix):
        doc_shingles = shared[offsets[row] : offsets[row + 1]]
        header = [sizes[row], n_shared[row]]
        dedup_keys[row] = _digest(
            [*header, doc_ids[row] * needs_unique_key[row]], doc_shingles
        )
        group_keys[row] = _digest(header, doc_shingles[: n_prefix[row]])
    return pa.table(
        {
            "doc_id": doc_ids,
            "size": sizes,
            "twins": pa.array(dedup_keys, pa.binary()),
            "group": pa.array(group_keys, pa.binary()),
            "n_prefix": n_prefix.astype(np.int32),
            "shared": arrays.to_list_array(shared, offsets),
        }
    )


def _digest(header: list[int], shingles: np.ndarray) -> bytes:
    return blake2b(np.concatenate([header, shingles]), digest_size=16).digest()


def _deduplicate_by_key(df: DataFrame, key: str, *dependent_cols: str) -> DataFrame:
    """Return one row per ``key``, with the lowest ``doc_id`` and the columns the key determines."""
    agg_exprs = (F.first(name).alias(name) for name in dependent_cols)
    return df.groupBy(key).agg(F.min("doc_id").alias("doc_id"), *agg_exprs)


def _build_prefix_postings(groups: DataFrame) -> DataFrame:
    """Return one row per group and prefix shingle, with the group's lowest ID as ``head``.

    ``rest`` counts the group's shingles from that position onward. It is an upper bound on the
    overlap with any set that shares no earlier shingle.
    """
    shingles = F.posexplode("prefix").alias("position", "shingle")
    return (
        groups.select("doc_id", "size", "n_shared", shingles)
        .withColumn("rest", F.col("n_shared") - F.col("position"))
        .select("shingle", F.col("doc_id").alias("head"), "size", "rest")
    )


def _passes_positional_filter(percent: int) -> Column:
    """Check two postings of a shingle with the positional filter, which implies the size filter."""
    return _meets_jaccard_threshold(
        F.least("rest", "other.rest"), F.col("size"), F.col("other.size"), percent
    )


def _posting_priority() -> Column:
    """Score a posting. Higher-scoring postings can pass the positional filter with more sets."""
    return (F.col("rest") / F.col("size")).alias("promise")


def _initial_candidate_pairs(
    members: DataFrame, groups: DataFrame, postings: DataFrame, percent: int
) -> DataFrame:
    """Pair each member with the ``head`` of its own group and of the top-priority other group."""
    posting = F.struct(_posting_priority(), "head", "size", "rest")
    top_postings = (
        postings.groupBy("shingle")
        .agg(F.max(posting).alias("other"), F.count("*").alias("n_groups"))
        .filter(F.col("n_groups") > 1)
        .select("shingle", "other")
    )
    best_candidates = (
        join_skewed(postings, top_postings, ["shingle"])
        .filter(
            (F.col("head") != F.col("other.head")) & _passes_positional_filter(percent)
        )
        .groupBy("head")
        .agg(F.max("other")["head"].alias("leader"))
    )
    representatives = groups.select("group", F.col("doc_id").alias("head")).join(
        best_candidates, "head", "left"
    )
    return (
        members.join(representatives, "group")
        .select(
            F.col("doc_id").alias("one"),
            F.explode(F.array("head", "leader")).alias("another"),
        )
        .filter(F.col("one") != F.col("another"))
        .withColumns({"left": F.col("one"), "right": F.col("another")})
    )


def _cross_cluster_candidate_pairs(
    labels: DataFrame, postings: DataFrame, percent: int, materialize_fn: MaterializeFn
) -> DataFrame:
    """Return all pairs of members from different clusters whose groups pass the filters.

    A *subgroup* is the part of a group within one cluster. Each shingle has a main cluster whose
    subgroups are never joined to each other, so a large cluster's cost is linear in its subgroups.
    """
    representatives = labels.groupBy("group").agg(F.min("doc_id").alias("head"))
    members = materialize_fn(
        join_skewed(labels, representatives, ["group"]).select(
            "head", "cluster", "doc_id"
        )
    )
    subgroups = postings.join(members.select("head", "cluster").distinct(), "head")
    cross_cluster_shingles = (
        subgroups.groupBy("shingle")
        .agg(
            (F.min("cluster") < F.max("cluster")).alias("contested"),
            F.max_by("cluster", _posting_priority()).alias("main"),
        )
        .filter("contested")
    )
    subgroups = materialize_fn(
        join_skewed(
            subgroups,
            materialize_fn(cross_cluster_shingles.drop("contested")),
            ["shingle"],
        )
    )

    in_main_cluster = F.col("cluster") == F.col("main")
    # The smaller set of a pair must match within a shorter prefix, so only that prefix is indexed.
    prefix_index = subgroups.filter(
        _meets_jaccard_threshold(F.col("rest"), F.col("size"), F.col("size"), percent)
    ).select(
        "shingle",
        in_main_cluster.alias("side"),
        F.struct("head", "cluster", "size", "rest").alias("other"),
    )
    probe_sides = F.when(in_main_cluster, F.lit([False])).otherwise(
        F.lit([False, True])
    )
    is_larger = F.struct("size", "cluster") > F.struct("other.size", "other.cluster")
    subgroup_pairs = (
        subgroups.withColumn("side", F.explode(probe_sides))
        .join(prefix_index, ["shingle", "side"])
        .filter(
            (F.col("cluster") != F.col("other.cluster"))
            & is_larger
            & _passes_positional_filter(percent)
        )
        .select("head", "cluster", "other.head", "other.cluster")
        .toDF("left_head", "left", "right_head", "right")
        .distinct()
    )
    return (
        subgroup_pairs.join(
            members.toDF("left_head", "left", "one"), ["left_head", "left"]
        )
        .join(members.toDF("right_head", "right", "another"), ["right_head", "right"])
        .select("one", "another", "left", "right")
    )


def _verify_pairs(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Return edges (``left``, ``right``) whose ``one`` and ``another`` meet the threshold."""
    shingle_sets = members.select("doc_id", F.struct("size", "shared"))
    overlap = F.size(F.array_intersect("a.shared", "b.shared")).cast("long")
    return (
        pairs.join(shingle_sets.toDF("one", "a"), "one")
        .join(shingle_sets.toDF("another", "b"), "another")
        .filter(
            _meets_jaccard_threshold(overlap, F.col("a.size"), F.col("b.size"), percent)
        )
        .select("left", "right")
    )


def _assign_component_ids(profiles: DataFrame, labels: DataFrame) -> DataFrame:
    min_ids = labels.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    component_lookup = join_skewed(labels, min_ids, ["component"]).select(
        "twins", "smallest"
    )
    profiles = profiles.select("doc_id", F.col("size").alias("n_shingles"), "twins")
    singletons = profiles.filter(F.col("twins").isNull()).withColumn(
        "smallest", F.col("doc_id")
    )
    all_docs = profiles.join(component_lookup, "twins").unionByName(singletons)
    return all_docs.select(
        "doc_id", "n_shingles", F.col("smallest").alias("component_id")
    )

"""Language model scoring with a word-level probabilistic suffix tree.

See Ron, Singer and Tishby, "The power of amnesia", 1996. Each node is a *context*, and its parent
is the same context without its first word. A context is retained only if its next-token
distribution diverges from its parent's. Each token is scored in the longest retained context.

The tree grows with the corpus, so each level is a distributed table of space-separated n-grams (the
``run`` column). A context scales its parent's probability of a token by some factor, so the log
probability of a text is a sum over its n-grams, which are looked up with a join.

Two size-bounded broadcasts reduce work without affecting results: the most frequent n-grams, which
would be hot keys in the join, and a Bloom filter that rejects most n-grams missing from a table.
There are too many other n-grams for one row each, so each batch emits one packed row per *bucket*.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minutebars.llm import arrays
from minutebars.llm.arrays import TokenizedTexts
from minutebars.llm.blocks import assign_buckets
from minutebars.llm.columns import row_key, text_or_empty
from minutebars.llm.scratch import MaterializeFn, scratch_tables, stored
from minutebars.session import get_job_dir

MAX_DEPTH = 3
MIN_COUNT = 8
# Pseudocount given to the parent's distribution when smoothing a context's counts.
PRIOR_WEIGHT = 32.0
# Appended to every text, and prepended as context for its first word. Real words are never empty.
END_TOKEN = ""
# Maximum number of n-grams broadcast per length. The rest are looked up with the join.
MAX_HOT_NGRAMS = 2**18
# Maximum number of 64-bit Bloom filter cells. A saturated filter lets more n-grams into the shuffle.
FILTER_CELLS = 2**22
# Target number of corpus tokens per bucket when counting n-grams.
TOKENS_PER_BUCKET = 2**19
# Target size of a lookup bucket, in bytes of text to score and in model n-grams.
BUCKET_BYTES = 2**24
NGRAMS_PER_BUCKET = 2**19

_SCORE_TERMS = ("known", "base", "gain")
_PACKED_COUNTS_SCHEMA = "bucket long, runs binary, counts binary"
_LOOKUP_REQUEST_SCHEMA = "bucket long, runs binary, uses binary, sums binary"
_TOTALS_SCHEMA = "doc_id long, n_tokens double, known double, base double, gain double"

# Packed record layouts: a text's key, its occurrence count for an n-gram, and its partial sums.
_TEXT_KEY_DTYPE = np.dtype([("doc_id", "i8"), ("no_id", "?"), ("text_hash", "i8")])
_SUM_FIELDS = ("copies", "n_tokens", *_SCORE_TERMS)
_USAGE_DTYPE = np.dtype([("text", _TEXT_KEY_DTYPE), ("times", "u4")])
_SUM_DTYPE = np.dtype(
    [("text", _TEXT_KEY_DTYPE), *((name, "f8") for name in _SUM_FIELDS)]
)


@dataclass(frozen=True)
class SuffixTree:
    """A trained model with contexts of up to ``depth`` tokens.

    ``runs`` holds an n-gram (``run``) and its ``count`` for every token, every ``retained`` context,
    and every frequent one-word extension of such a context. Each occurrence of the n-gram in a text
    adds ``known`` to the in-vocabulary token count, ``base`` to the sum of log10 unigram counts,
    and ``gain`` to the tree's score relative to the unigram model at the root.
    """

    runs: DataFrame
    n_tokens: int
    n_distinct: int
    depth: int

    @property
    def root_total(self) -> int:
        """Total unigram count, with add-one smoothing over the vocabulary and the unknown token."""
        return self.n_tokens + self.n_distinct + 1

    def contexts(self) -> list[tuple[str, ...]]:
        """Collect the retained contexts to the driver, each as a tuple of words in text order."""
        return [
            tuple(row.run.split(" ")) for row in self.runs.where("retained").collect()
        ]

    def hot_runs(self, limit: int = MAX_HOT_NGRAMS) -> DataFrame:
        """Return the most frequent n-grams, at most ``limit`` of each length."""
        ngrams_df = self.runs.withColumn("length", F.size(F.split("run", " ")))
        histogram_df = ngrams_df.groupBy("length", "count").agg(
            F.count("*").alias("ties")
        )
        rank = F.sum("ties").over(Window.partitionBy("length").orderBy(F.desc("count")))
        top_counts_df = histogram_df.withColumn("rank", rank).where(
            F.col("rank") <= limit
        )
        thresholds_df = F.broadcast(
            top_counts_df.groupBy("length").agg(F.min("count").alias("least"))
        )
        return (
            ngrams_df.join(thresholds_df, "length")
            .where("count >= least")
            .select(self.runs.columns)
        )

    def score(self, docs: DataFrame, hot_limit: int = MAX_HOT_NGRAMS) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` and the log10 probabilities of each full text.

        ``score`` uses the whole tree and ``base_score`` only the root. Null or blank text is scored
        as just the end token. Ids may be null, and rows are deduplicated by id and text. Other
        columns are ignored. ``hot_limit`` does not affect the results.
        """
        sc = docs.sparkSession.sparkContext
        hot_ngrams = self.hot_runs(hot_limit).select("run", *_SCORE_TERMS).toArrow()
        lookup_broadcast = sc.broadcast((hot_ngrams, _build_bloom_filter(self.runs)))
        keyed_df = docs.select(row_key().alias("key"), text_or_empty().alias("text"))
        total_bytes = (
            keyed_df.agg(F.sum(F.octet_length("text") + _SUM_DTYPE.itemsize)).first()[0]
            or 0
        )
        min_buckets = (
            max(total_bytes // BUCKET_BYTES, self.runs.count() // NGRAMS_PER_BUCKET) + 1
        )
        buckets = max(min_buckets, 8 * sc.defaultParallelism)

        def resolve_requests(requests: pa.Table, runs: pa.Table) -> pa.Table:
            return _resolve_lookup_requests(requests, runs, buckets)

        build_requests = partial(
            _build_lookup_requests,
            shared=lookup_broadcast,
            depth=self.depth,
            buckets=buckets,
        )
        requests = (
            keyed_df.select("key.*", "text")
            .mapInArrow(build_requests, _LOOKUP_REQUEST_SCHEMA)
            .groupBy("bucket")
        )
        ngrams = self.runs.select("run", *_SCORE_TERMS)
        schema = f"{ngrams.schema.toDDL()}, bucket long"
        ngrams = ngrams.mapInArrow(
            partial(_with_buckets, buckets=buckets), schema
        ).groupBy("bucket")
        partial_sums_df = requests.cogroup(ngrams).applyInArrow(
            resolve_requests, "bucket long, sums binary"
        )
        totals_df = partial_sums_df.groupBy("bucket").applyInArrow(
            _aggregate_text_totals, _TOTALS_SCHEMA
        )
        base_score = F.col("base") - F.col("n_tokens") * math.log10(self.root_total)
        return totals_df.select(
            "doc_id",
            F.col("n_tokens").cast("long"),
            F.col("known").cast("long").alias("n_known"),
            base_score.alias("base_score"),
            (base_score + F.col("gain")).alias("score"),
        )


def train(
    docs: DataFrame,
    max_depth: int = MAX_DEPTH,
    *,
    min_count: int = MIN_COUNT,
    prior_weight: float = PRIOR_WEIGHT,
) -> SuffixTree:
    """Train a model with contexts of up to ``max_depth`` tokens on the full ``text`` of every row.

    Tokens are the ASCII-lowercased words followed by ``END_TOKEN``. An n-gram is *frequent* if it
    occurs at least ``min_count`` times, regardless of corpus size. That requires both of its
    (n-1)-grams to be frequent, so each level takes one exact count of those candidates. A context
    models the words that extend it to a frequent n-gram and backs off to its parent for the rest.

    Null text is treated as empty, duplicate rows are all counted, and an empty corpus gives every
    token probability 1. The tree is written as a Parquet table in a new subdirectory of the shared
    directory.
    """
    if prior_weight <= 0:
        raise ValueError("prior_weight must be positive")
    corpus_df = docs.select(text_or_empty().alias("text"))
    sc = docs.sparkSession.sparkContext
    with scratch_tables(docs.sparkSession) as materialize:
        token_counts_df = corpus_df.mapInArrow(_count_tokens, "run string, count long")
        vocab_df = materialize(
            token_counts_df.groupBy("run").agg(F.sum("count").alias("count"))
        )
        n_tokens, n_distinct = vocab_df.agg(
            F.nvl(F.sum("count"), F.lit(0)), F.count("*")
        ).first()
        unigram_prob = (F.col("count") + 1) / (n_tokens + n_distinct + 1)
        levels = [
            vocab_df.where(F.col("count") >= min_count).withColumn(
                "probability", unigram_prob
            )
        ]

        def filter_frequent(bucket: pa.Table) -> pa.Table:
            return _filter_frequent_ngrams(bucket, min_count)

        buckets = max(n_tokens // TOKENS_PER_BUCKET + 1, 8 * sc.defaultParallelism)
        for depth in range(1, max_depth + 1):
            bloom_broadcast = sc.broadcast(_build_bloom_filter(levels[-1]))
            count_candidates = partial(
                _count_candidate_ngrams,
                below=bloom_broadcast,
                depth=depth,
                buckets=buckets,
            )
            candidates = corpus_df.mapInArrow(
                count_candidates, _PACKED_COUNTS_SCHEMA
            ).groupBy("bucket")
            # Materialize the counts to free the candidates' shuffle files before the joins need the disk.
            ngrams_df = materialize(
                candidates.applyInArrow(filter_frequent, "run string, count long")
            )
            levels.append(
                materialize(
                    _with_smoothed_probability(
                        ngrams_df, levels[-1], depth, prior_weight
                    )
                )
            )
            bloom_broadcast.destroy()
        ngrams_df = _build_scoring_ngrams(
            vocab_df, levels, n_tokens, prior_weight, materialize
        )
        ngrams_df = stored(ngrams_df, get_job_dir(docs.sparkSession, None))
    return SuffixTree(ngrams_df, n_tokens, n_distinct, len(levels) - 1)


def _with_smoothed_probability(
    runs: DataFrame, below: DataFrame, depth: int, prior_weight: float
) -> DataFrame:
    """Add the ``probability`` of each n-gram's last token given the preceding ``context``.

    The previous level, ``below``, supplies the context's count (``seen``) and the parent's
    probability (``inherited``), which the estimate is smoothed towards.
    """
    contexts_df = below.select(
        F.col("run").alias("context"), F.col("count").alias("seen")
    )
    parents_df = below.select(
        F.col("run").alias("parent"), F.col("probability").alias("inherited")
    )
    smoothed_count = F.col("count") + prior_weight * F.col("inherited")
    return (
        runs.withColumn("parent", F.substring_index("run", " ", -depth))
        .join(parents_df, "parent")
        .withColumn("context", F.substring_index("run", " ", depth))
        .join(contexts_df, "context")
        .withColumn("probability", smoothed_count / (F.col("seen") + prior_weight))
        .drop("parent")
    )


def _evaluate_context_divergence(
    level_df: DataFrame, n_tokens: int, prior_weight: float
) -> DataFrame:
    """Compute whether each ``context`` ``diverges``, and its ``backoff`` weight for unmodeled words.

    A context's log-likelihood gain is its count times its Kullback-Leibler divergence from its
    parent. The gain must exceed the Bayesian information criterion (BIC) penalty for the words the
    context models, so noise is pruned at any corpus size.
    """
    count = F.col("count")
    context_count = F.col("seen")
    residual_count = context_count - F.sum(count)
    scaled_residual = F.when(
        residual_count > 0, residual_count / (1 - F.sum("inherited"))
    )
    gain = F.sum(count * F.log(count / context_count / F.col("inherited")))
    gain += F.nvl(residual_count * F.log(scaled_residual / context_count), F.lit(0.0))
    diverges = gain > (F.count("*") + 1) / 2 * math.log(max(n_tokens, 1))
    # Using 1 - sum(probability) would round to zero when the next word is almost certain.
    backoff = (F.nvl(scaled_residual, F.lit(0.0)) + prior_weight) / (
        context_count + prior_weight
    )
    agg_exprs = diverges.alias("diverges"), backoff.alias("backoff")
    return level_df.groupBy("context", "seen").agg(*agg_exprs)


def _build_scoring_ngrams(
    vocab_df: DataFrame,
    levels: list[DataFrame],
    n_tokens: int,
    prior_weight: float,
    materialize: MaterializeFn,
) -> DataFrame:
    """Build ``SuffixTree.runs`` from the divergent contexts and their suffixes, deepest level first.

    Every occurrence of a context adds its log backoff weight to the score. If a word that it models
    follows, the longer n-gram cancels that weight and applies the word's own factor instead.
    """
    unigram_terms = {
        "known": F.lit(1.0),
        "base": F.log10(F.col("count") + 1),
        "gain": F.lit(0.0),
    }
    dfs = [vocab_df.withColumns({**unigram_terms, "retained": F.lit(False)})]
    children_df = None
    for depth in reversed(range(1, len(levels))):
        stats_df = _evaluate_context_divergence(levels[depth], n_tokens, prior_weight)
        is_retained = F.col("diverges")
        if children_df is not None:
            suffixes_df = children_df.select(
                F.substring_index("context", " ", -depth).alias("suffix")
            )
            stats_df = stats_df.join(
                suffixes_df.distinct(), F.col("context") == F.col("suffix"), "left"
            )
            is_retained |= F.col("suffix").isNotNull()
        children_df = retained_df = materialize(
            stats_df.where(is_retained).select("context", "seen", "backoff")
        )

        contexts_df = retained_df.select(
            "context", "seen", F.log10("backoff"), F.lit(True)
        )
        extensions_df = levels[depth].join(retained_df.drop("seen"), "context")
        gain = F.log10(F.col("probability") / F.col("inherited") / F.col("backoff"))
        dfs.append(contexts_df.toDF("run", "count", "gain", "retained"))
        dfs.append(extensions_df.select("run", "count", gain.alias("gain")))
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    return combined_df.groupBy("run").agg(
        F.max("count").alias("count"),
        F.nvl(F.max("retained"), F.lit(False)).alias("retained"),
        *(F.nvl(F.sum(term), F.lit(0.0)).alias(term) for term in _SCORE_TERMS),
    )


class _TokenBatch:
    """Dictionary-encoded texts: distinct ``tokens``, token ids (``numbers``) and offsets (``bounds``).

    Each text is padded with ``END_TOKEN`` at both ends. The leading one is used only as context.
    """

    def __init__(self, texts: pa.Array) -> None:
        words = TokenizedTexts.of(pc.ascii_lower(texts))
        encoded = words.flat.cast(pa.string()).dictionary_encode()
        self.tokens = pa.concat_arrays([encoded.dictionary, pa.array([END_TOKEN])])
        self.bounds = words.bounds + 2 * np.arange(len(words.bounds))
        self.numbers = np.full(self.bounds[-1], len(encoded.dictionary))
        self.numbers[arrays.concat_ranges(self.bounds[:-1] + 1, words.counts)] = (
            encoded.indices.to_numpy()
        )

    @cached_property
    def _of_tokens(self) -> np.ndarray:
        return _hash_tokens(self.tokens)

    def starts(self) -> np.ndarray:
        """Return a boolean mask marking the first position of each text."""
        is_start = np.zeros(len(self.numbers), bool)
        is_start[self.bounds[:-1]] = True
        return is_start

    def distinct(self, ends: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Return one end position per distinct ``(depth + 1)``-gram, and the n-gram id at each end."""
        ngram_ids = self.numbers[ends]
        vocab_size = len(self.tokens)
        for lag in range(1, depth + 1):
            ngram_ids = arrays.ranks(ngram_ids * vocab_size + self.numbers[ends - lag])
        distinct_ends = np.full(ngram_ids.max(initial=-1) + 1, 0)
        distinct_ends[ngram_ids] = ends
        return distinct_ends, ngram_ids

    def hashes(self, ends: np.ndarray, depth: int) -> np.ndarray:
        """Hash the n-gram of ``depth + 1`` tokens ending at each position in ``ends``."""
        token_hashes = self._of_tokens
        ngram_hashes = np.zeros(len(ends), np.uint64)
        for position in range(depth + 1):
            ngram_hashes += arrays.mix64(token_hashes + position)[
                self.numbers[ends - (depth - position)]
            ]
        return ngram_hashes

    def spelled(self, ends: np.ndarray, depth: int) -> pa.Array:
        """Decode the n-gram of ``depth + 1`` tokens ending at each position in ``ends`` to a string."""
        columns = (
            self.tokens.take(self.numbers[ends - lag]) for lag in range(depth, -1, -1)
        )
        return pc.binary_join_element_wise(*columns, " ")


class _HotNgramIndex:
    """Hash index of the broadcast n-grams and their score ``terms``, built once per task."""

    def __init__(self, table: pa.Table) -> None:
        # On a hash collision, only the first n-gram is indexed. The others fall back to the join.
        hashes, first_indices = np.unique(
            _hash_ngrams(table["run"].combine_chunks()), return_index=True
        )
        self._index = pd.Index(hashes)
        self._runs = table["run"].take(first_indices).combine_chunks()
        self.terms = {
            term: np.append(table[term].to_numpy()[first_indices], 0)
            for term in _SCORE_TERMS
        }

    def find(self, runs: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return each n-gram's index in ``terms``. A miss returns -1, where all terms are zero."""
        indices = self._index.get_indexer(hashes)
        is_match = pc.equal(
            runs, self._runs.take(pa.array(indices, mask=indices < 0))
        ).fill_null(False)
        return np.where(is_match.to_numpy(zero_copy_only=False), indices, -1)


def _hash_tokens(tokens: pa.Array) -> np.ndarray:
    data, offsets = arrays.unpack_binary(tokens)
    return arrays.hash_byte_ranges(data, offsets[:-1], np.diff(offsets))


def _hash_ngrams(runs: pa.Array) -> np.ndarray:
    """Hash n-gram strings to the same values as ``_TokenBatch.hashes``."""
    tokens = pc.split_pattern(runs, " ")
    offsets = tokens.offsets.to_numpy()
    positions = arrays.concat_ranges(0, np.diff(offsets)).view(np.uint64)
    return np.add.reduceat(
        arrays.mix64(_hash_tokens(tokens.values) + positions), offsets[:-1]
    )


def _with_buckets(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bucket_ids = assign_buckets(_hash_ngrams(batch["run"]), buckets)
        yield pa.record_batch(
            [*batch.columns, pa.array(bucket_ids)], [*batch.schema.names, "bucket"]
        )


def _partition_by_bucket(
    hashes: np.ndarray, buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort ``hashes`` by bucket, the non-empty buckets and their offsets."""
    bucket_ids = assign_buckets(hashes, buckets)
    order = np.argsort(bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable")
    offsets = arrays.run_offsets(bucket_ids[order])
    return order, bucket_ids[order[offsets[:-1]]], offsets


def _pack_ngrams(runs: pa.Array, offsets: np.ndarray) -> pa.Array:
    return arrays.compress_strings(
        pc.binary_join(arrays.to_list_array(runs, offsets), "\n")
    )


def _unpack_ngrams(packed: pa.ChunkedArray) -> pa.Array:
    return pc.split_pattern(
        pa.array(arrays.decompress_strings(packed), pa.large_binary()), "\n"
    ).values


def _bloom_bits(hashes: np.ndarray) -> np.ndarray:
    return 1 << (hashes & 63) | 1 << (hashes >> 6 & 63)


def _build_bloom_filter(runs: DataFrame) -> np.ndarray:
    """Build a Bloom filter with two bits per n-gram, using the same hash as ``_TokenBatch``."""
    n_cells = min(runs.count() // 4 + 1, FILTER_CELLS)

    def compute_bitmasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = _hash_ngrams(batch["run"])
            cell_ids = assign_buckets(hashes, n_cells)
            bits = _bloom_bits(hashes)
            yield pa.record_batch(
                {"cell": cell_ids.astype(np.int32), "bits": bits.view(np.int64)}
            )

    bitmasks = runs.select("run").mapInArrow(compute_bitmasks, "cell int, bits long")
    bitmasks = bitmasks.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    cells = np.zeros(n_cells, np.int64)
    cells[bitmasks["cell"].to_numpy()] = bitmasks["bits"].to_numpy()
    return cells.view(np.uint64)


def _bloom_might_contain(cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test each hash against the Bloom filter. May give false positives, never false negatives."""
    bits = _bloom_bits(hashes)
    return cells[assign_buckets(hashes, len(cells))] & bits == bits


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in arrays.slice_batches(batches):
        batch = _TokenBatch(rows["text"])
        counts = np.bincount(np.delete(batch.numbers, batch.bounds[:-1]))
        yield pa.record_batch({"run": batch.tokens, "count": counts})


def _count_candidate_ngrams(
    batches: Iterator[pa.RecordBatch], below: Broadcast, depth: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield per-batch counts of the n-grams whose (n-1)-grams both pass the Bloom filter ``below``.

    Most candidates turn out to be rare, so they are packed into one row per bucket to cut overhead.
    """
    for rows in arrays.slice_batches(batches):
        batch = _TokenBatch(rows["text"])
        contexts_per_text = np.maximum(np.diff(batch.bounds) - (depth - 1), 0)
        ends = arrays.concat_ranges(batch.bounds[:-1] + (depth - 1), contexts_per_text)
        maybe_frequent = np.zeros(len(batch.numbers), bool)
        maybe_frequent[ends] = _bloom_might_contain(
            below.value, batch.hashes(ends, depth - 1)
        )
        ends = 1 + np.flatnonzero(
            maybe_frequent[:-1] & maybe_frequent[1:] & ~batch.starts()[1:]
        )

        distinct_ends, ngram_ids = batch.distinct(ends, depth)
        order, bucket_ids, offsets = _partition_by_bucket(
            batch.hashes(distinct_ends, depth), buckets
        )
        if len(ends):
            yield pa.record_batch(
                {
                    "bucket": bucket_ids,
                    "runs": _pack_ngrams(
                        batch.spelled(distinct_ends[order], depth), offsets
                    ),
                    "counts": arrays.pack_binary(
                        np.bincount(ngram_ids)[order].astype(np.uint32), offsets
                    ),
                }
            )


def _filter_frequent_ngrams(bucket: pa.Table, min_count: int) -> pa.Table:
    """Sum the per-batch counts and return the n-grams that occur at least ``min_count`` times."""
    ngrams = _unpack_ngrams(bucket["runs"]).dictionary_encode()
    counts = np.bincount(
        ngrams.indices.to_numpy(), arrays.unpack_binary(bucket["counts"], np.uint32)[0]
    )
    frequent_ids = np.flatnonzero(counts >= min_count)
    frequent_ngrams = ngrams.dictionary.take(frequent_ids).cast(pa.string())
    return pa.table(
        {"run": frequent_ngrams, "count": counts[frequent_ids].astype(np.int64)}
    )


def _build_lookup_requests(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, depth: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield each text's partial ``sums`` for hot n-grams and occurrence counts (``uses``) for the rest.

    Every record carries its text key, so results do not depend on how the texts are batched.
    """
    (hot_ngrams, bloom_filter), column_names = shared.value, [
        "bucket",
        "runs",
        "uses",
        "sums",
    ]
    hot_depths = pc.count_substring(hot_ngrams["run"], " ")
    hot_levels = [
        _HotNgramIndex(hot_ngrams.filter(pc.equal(hot_depths, level)))
        for level in range(depth + 1)
    ]
    for rows in arrays.slice_batches(batches):
        batch = _TokenBatch(rows["text"])
        n_texts = len(rows)
        token_text_ids = arrays.parent_indices(np.diff(batch.bounds))
        is_start = batch.starts()
        sums = _init_sums(rows)
        cold_usages = []
        cold_ngrams = []
        sums["copies"], sums["n_tokens"] = 1, np.diff(batch.bounds) - 1
        ends = np.flatnonzero(~is_start)
        for level, hot_ngrams in enumerate(hot_levels):
            if level:
                # An n-gram can only be in the tree if its (n-1)-token suffix is too.
                ends = ends[~is_start[ends - (level - 1)]]
                ends = ends[
                    _bloom_might_contain(bloom_filter, batch.hashes(ends, level))
                ]
            distinct_ends, ngram_ids = batch.distinct(ends, level)
            ngrams = batch.spelled(distinct_ends, level)
            text_ids = token_text_ids[ends]
            hashes = batch.hashes(distinct_ends, level)
            match_indices = hot_ngrams.find(ngrams, hashes)[ngram_ids]
            for term in ["gain"] if level else _SCORE_TERMS:
                sums[term] += np.bincount(
                    text_ids, hot_ngrams.terms[term][match_indices], n_texts
                )
            misses = np.flatnonzero(match_indices < 0)
            pair_keys, counts = np.unique(
                text_ids[misses] << 32 | ngram_ids[misses], return_counts=True
            )
            cold_ngram_ids = pair_keys & 0xFFFFFFFF
            cold_usages.append((pair_keys >> 32, counts, hashes[cold_ngram_ids]))
            cold_ngrams.append(ngrams.take(cold_ngram_ids))
        packed_sums = _pack_sums(sums, buckets)
        nulls = pa.nulls(len(packed_sums["bucket"]), pa.binary())
        yield pa.record_batch(
            [packed_sums["bucket"], nulls, nulls, packed_sums["sums"]], column_names
        )

        cold_text_ids, counts, hashes = map(
            np.concatenate, zip(*cold_usages, strict=True)
        )
        if len(cold_text_ids):
            text_order = np.argsort(cold_text_ids, kind="stable")
            order, bucket_ids, offsets = _partition_by_bucket(
                hashes[text_order], buckets
            )
            order = text_order[order]
            usages = np.empty(len(cold_text_ids), _USAGE_DTYPE)
            usages["text"], usages["times"] = (
                sums["text"].take(cold_text_ids[order]),
                counts[order],
            )
            ngrams = _pack_ngrams(pa.concat_arrays(cold_ngrams).take(order), offsets)
            usages = arrays.compress_strings(arrays.pack_binary(usages, offsets))
            yield pa.record_batch(
                [bucket_ids, ngrams, usages, pa.nulls(len(bucket_ids), pa.binary())],
                column_names,
            )


def _resolve_lookup_requests(
    requests: pa.Table, runs: pa.Table, buckets: int
) -> pa.Table:
    """Join a bucket's lookup requests to its model n-grams and pack each text's partial sums."""
    requested_ngrams = _unpack_ngrams(requests["runs"].drop_null())
    match_indices = pc.index_in(
        requested_ngrams, runs["run"].cast(requested_ngrams.type).combine_chunks()
    )
    match_indices = match_indices.fill_null(-1).to_numpy()
    usages = _unpack_records(requests["uses"], _USAGE_DTYPE)
    group_starts = _text_group_starts(usages)
    sums = np.zeros(len(group_starts), _SUM_DTYPE)
    sums["text"] = usages["text"].take(group_starts)
    for term in _SCORE_TERMS:
        term_values = np.append(runs[term].to_numpy(), 0)[match_indices]
        sums[term] = np.add.reduceat(usages["times"] * term_values, group_starts)
    sums = np.concatenate([sums, _unpack_records(requests["sums"], _SUM_DTYPE)])
    return pa.table(_pack_sums(_sum_by_text(sums), buckets))


def _aggregate_text_totals(answers: pa.Table) -> pa.Table:
    """Aggregate a bucket's partial sums by text, dividing by ``copies`` so duplicates count once."""
    sums = _sum_by_text(_unpack_records(answers["sums"], _SUM_DTYPE))
    doc_ids = pa.array(sums["text"]["doc_id"].copy(), mask=sums["text"]["no_id"].copy())
    totals = {name: sums[name] / sums["copies"] for name in ("n_tokens", *_SCORE_TERMS)}
    return pa.table({"doc_id": doc_ids, **totals})


def _init_sums(rows: pa.RecordBatch) -> np.ndarray:
    sums = np.zeros(len(rows), _SUM_DTYPE)
    sums["text"]["doc_id"] = rows["doc_id"].fill_null(0).to_numpy()
    sums["text"]["no_id"] = rows["doc_id"].is_null().to_numpy(zero_copy_only=False)
    sums["text"]["text_hash"] = rows["text_hash"].to_numpy()
    return sums


def _sum_by_text(sums: np.ndarray) -> np.ndarray:
    """Aggregate partial ``sums`` into one record per text key."""
    sums = sums.take(
        np.lexsort([sums["text"][name] for name in reversed(_TEXT_KEY_DTYPE.names)])
    )
    group_starts = _text_group_starts(sums)
    totals = sums.take(group_starts)
    for name in _SUM_FIELDS:
        totals[name] = np.add.reduceat(sums[name], group_starts)
    return totals


def _text_group_starts(records: np.ndarray) -> np.ndarray:
    return arrays.run_offsets(
        *(records["text"][name] for name in _TEXT_KEY_DTYPE.names)
    )[:-1]


def _pack_sums(sums: np.ndarray, buckets: int) -> dict[str, pa.Array]:
    """Hash-partition ``sums`` by text key and pack them into one row per bucket."""
    keys = sums["text"]["doc_id"] ^ sums["text"]["text_hash"]
    order, bucket_ids, offsets = _partition_by_bucket(
        arrays.mix64(keys.view(np.uint64)), buckets
    )
    packed = arrays.compress_strings(arrays.pack_binary(sums.take(order), offsets))
    return {"bucket": pa.array(bucket_ids), "sums": packed}


def _unpack_records(packed: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(arrays.decompress_strings(packed.drop_null())), dtype)

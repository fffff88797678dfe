"""Weighted source mixing, using only built-in Spark expressions.

Each source's documents are concatenated in pseudorandom order and split into *blocks* with a fixed
word count. The output is a sequence of *slots*, grouped into shards. We sample each source's slot
count per shard, map each slot to a block with a pseudorandom permutation of the source's block
indices, and join on the block index. Planning uses only counts, so text is shuffled once, at the
end. The result is deterministic and independent of partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minutebars.llm.columns import let, row_key, text_or_empty, words
from minutebars.operators.rows import join_skewed
from minutebars.session import materialize

BLOCK_WORDS = 1024
SHARD_BLOCKS = 4096
MAX_EPOCHS = 3

_SWAP_OR_NOT_ROUNDS = 32
_CHUNKS_PER_TASK = 4

WeightFn = Callable[[Column], Column]


def weights_by_name(weights: Mapping[str, float], default: float = 0.0) -> WeightFn:
    """Look up weights by source name, using ``default`` for unlisted and null sources."""
    weight_map = F.map_from_arrays(
        F.lit(list(weights)), F.lit([float(w) for w in weights.values()])
    )
    return lambda source: F.coalesce(
        F.try_element_at(weight_map, source), F.lit(default)
    )


def round_robin_weights(weights: Sequence[float]) -> WeightFn:
    """Assign ``weights`` round-robin to sources in code-point order, with nulls last."""

    def get_weight(source: Column) -> Column:
        source_index = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return F.lit([float(w) for w in weights])[source_index % len(weights)]

    return get_weight


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a mix. ``pool`` wraps the source in a struct to make a null-safe join key.

    ``sources`` holds each pool's ``source_size`` and ``target`` in words. ``layout`` holds each
    document's ``size`` and ``offset`` within its pool. ``slots`` maps each ``shard`` and ``slot``
    to a pool, a ``block`` and the ``length`` to read from that block.
    """

    sources: DataFrame
    layout: DataFrame
    slots: DataFrame
    block_words: int

    def taken(self) -> DataFrame:
        """Return each input row's ``size`` and words ``taken``, with its source's size and ``target``."""
        group_cols = "pool", "key", "number", "size"
        sampled_counts = (
            self._passages("left")
            .groupBy(*group_cols)
            .agg(F.sum("n_words").alias("taken"))
        )
        return join_skewed(sampled_counts, self.sources, ["pool"]).select(
            "key.doc_id", "size", "source_size", "target", "taken", "pool.source"
        )

    def passages(self, docs: DataFrame) -> DataFrame:
        """Extract the sampled passages from the ``docs`` this plan was built for.

        Each row is one document's portion of a block: ``shard``, ``slot``, ``position`` within the
        block, ``source``, ``doc_id``, ``first_word``, ``n_words`` and the passage ``text``.
        """
        passage_cols = (
            "shard",
            "slot",
            "position",
            "pool.source",
            "key.doc_id",
            "first_word",
            "n_words",
        )
        sampled = self._passages("inner").filter(F.col("n_words") > 0)
        sampled = sampled.groupBy("key").agg(
            F.collect_list(F.struct(*passage_cols)).alias("passages")
        )
        texts = docs.select(row_key().alias("key"), "text").repartition("key")

        def extract_passages(doc_words: Column) -> Column:
            def with_text(passage: Column) -> Column:
                start, count = (
                    passage[name].cast("int") for name in ("first_word", "n_words")
                )
                passage_words = F.slice(doc_words, start + 1, count)
                return passage.withField("text", F.concat_ws(" ", passage_words))

            return F.transform("passages", with_text)

        joined = texts.dropDuplicates(["key"]).join(sampled, "key")
        return joined.select(F.inline(let(words(F.col("text")), extract_passages)))

    def _passages(self, how: str) -> DataFrame:
        """Join each document to the slots of the blocks it overlaps."""
        doc_start = F.col("offset")
        doc_end = F.col("offset") + F.col("size")
        block_range = (
            _div(pos, self.block_words)
            for pos in (doc_start, F.greatest(doc_start, doc_end - 1))
        )
        blocks = self.layout.withColumn("block", F.explode(F.sequence(*block_range)))
        block_start = F.col("block") * self.block_words
        overlap_start = F.greatest(doc_start, block_start)
        overlap_end = F.least(doc_end, block_start + F.nvl("length", F.lit(0)))
        return blocks.join(
            _disable_broadcast(self.slots), ["pool", "block"], how
        ).withColumns(
            {
                "position": overlap_start - block_start,
                "first_word": overlap_start - doc_start,
                "n_words": F.greatest(overlap_end - overlap_start, F.lit(0)),
            }
        )


def plan_mix(
    docs: DataFrame,
    weights: WeightFn,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    block_words: int = BLOCK_WORDS,
    shard_blocks: int = SHARD_BLOCKS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the total word count of ``docs``, weighted by ``source``.

    Each source's target is capped at ``max_epochs`` times its size, and the excess is redistributed
    by weight. Each source contributes its target, rounded to a whole word. Blocks are sampled
    without replacement within an epoch, and only the last block of an epoch can be partial.

    Null text has no words, null is a separate source, and a source with no weight contributes
    nothing. Every row is a document, even with a null or duplicate id. Other columns are ignored.
    """
    if share < 0 or min(max_epochs, block_words, shard_blocks) < 1:
        raise ValueError(
            "share must not be negative, and epochs and lengths must be positive"
        )
    size = F.size(words(text_or_empty())).cast("long").alias("size")
    doc_sizes = materialize(
        docs.select(F.struct("source").alias("pool"), row_key().alias("key"), size)
    )
    sources = materialize(
        _compute_source_targets(doc_sizes, weights, share, max_epochs, block_words)
    )

    randomized = doc_sizes.withColumn(
        "order", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key"), 1)
    )
    layout = _with_offsets(
        randomized, F.col("order") / 2.0**63, ["order", "key"], "size"
    ).drop("order")
    return MixPlan(
        sources,
        layout,
        _assign_blocks_to_slots(sources, block_words, shard_blocks, seed),
        block_words,
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``0 .. size - 1`` seeded by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, "An enciphering scheme based on a card
    shuffle", 2012), which works for any size and needs no sort.
    """

    def permute(key_hash: Column) -> Column:
        def apply_round(current: Column, round_num: Column) -> Column:
            partner = F.pmod(
                F.pmod(F.xxhash64(key_hash, round_num), size) - current, size
            )
            should_swap = (
                F.xxhash64(key_hash, round_num, F.greatest(current, partner)) < 0
            )
            return F.when(should_swap, partner).otherwise(current)

        return F.aggregate(
            F.sequence(F.lit(1), F.lit(_SWAP_OR_NOT_ROUNDS)),
            index.cast("long"),
            apply_round,
        )

    return let(F.xxhash64(key), permute)


def _disable_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join, because the planner underestimates the size of exploded data."""
    return rows.hint("merge")


def _num_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _repartition_for_explode(rows: DataFrame, key: str) -> DataFrame:
    """Repartition to a fixed count so AQE does not coalesce small partitions before an explode."""
    return rows.repartition(_num_shuffle_partitions(rows), key)


def _div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _num_blocks(n_words: Column, block_words: int) -> Column:
    return _div(n_words + block_words - 1, block_words)


def _exclusive_running_sum(value_col: str, window) -> Column:
    return F.sum(value_col).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col(value_col)


def _compute_source_targets(
    doc_sizes: DataFrame,
    weights: WeightFn,
    share: float,
    max_epochs: int,
    block_words: int,
) -> DataFrame:
    """Compute each source's ``target`` word count and the number of block draws (``tickets``) it needs.

    Uses water-filling: sources with the lowest cap-to-weight ratio are capped first. Assuming the
    wrong number of capped sources underestimates the words per unit of weight, so take the maximum.
    """
    by_cap_ratio = Window.orderBy(
        F.try_divide("cap", "weight").asc_nulls_last(), "pool"
    )
    all_sources = by_cap_ratio.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    by_cap_ratio_desc = Window.orderBy(
        F.try_divide("cap", "weight").desc_nulls_first(), F.desc("pool")
    )
    remaining_budget = share * F.sum("source_size").over(
        all_sources
    ) - _exclusive_running_sum("cap", by_cap_ratio)

    size = F.greatest("source_size", F.lit(1))
    quota = F.col("quota")
    partial_epoch_blocks = _num_blocks(quota % size, block_words)
    return (
        doc_sizes.groupBy("pool")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.greatest(weights(F.col("pool.source")), F.lit(0.0)))
        .withColumn("cap", F.col("source_size") * max_epochs)
        .withColumn(
            "level",
            F.try_divide(remaining_budget, F.sum("weight").over(by_cap_ratio_desc)),
        )
        .withColumn("level", F.nvl(F.max("level").over(all_sources), F.lit(0.0)))
        .withColumn("target", F.least("cap", F.col("level") * F.col("weight")))
        .withColumn("quota", F.round("target").cast("long"))
        .withColumn(
            "tickets",
            _div(quota, size) * _num_blocks(size, block_words) + partial_epoch_blocks,
        )
        .withColumn("first_ticket", _exclusive_running_sum("tickets", by_cap_ratio))
        .withColumn("all_tickets", F.sum("tickets").over(all_sources))
        .drop("cap", "level")
    )


def _with_offsets(
    rows: DataFrame, progress: Column, order: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``offset``, the exclusive running sum of ``value_col`` within each pool.

    ``progress`` increases from 0 to 1 along ``order`` and splits each pool into chunks that are
    summed in parallel, spreading large pools across all tasks. ``number`` distinguishes duplicates.
    """
    rows = rows.withColumn(
        "chunk", F.floor(progress * _CHUNKS_PER_TASK * _num_shuffle_partitions(rows))
    )
    chunk_totals = rows.groupBy("pool", "chunk").agg(F.sum(value_col).alias(value_col))
    base_offset = _exclusive_running_sum(
        value_col, Window.partitionBy("pool").orderBy("chunk")
    )
    chunk_offsets = _disable_broadcast(
        chunk_totals.select("pool", "chunk", base_offset.alias("base"))
    )
    chunk_window = Window.partitionBy("pool", "chunk").orderBy(*order)
    return (
        rows.withColumn("offset", _exclusive_running_sum(value_col, chunk_window))
        .withColumn("number", F.row_number().over(chunk_window))
        .join(chunk_offsets, ["pool", "chunk"])
        .withColumn("offset", F.col("base") + F.col("offset"))
        .drop("chunk", "base")
    )


def _sample_shard_counts(sources: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Sample the number of slots each source gets in each shard.

    Block draws are randomly permuted across shards. This is a multinomial sample per shard,
    conditioned on every source meeting its quota, so per-shard counts vary but totals are exact.
    """

    def explode_range(start: Column, end: Column, step: int) -> Column:
        return F.explode(F.sequence(start, end - 1, F.lit(step).cast("long")))

    # Repartition between the two explodes so that one task does not generate all of a source's rows.
    end = F.col("first_ticket") + F.col("tickets")
    permuted_index = permute_index(F.col("ticket"), F.col("all_tickets"), F.lit(seed))
    return (
        sources.filter(F.col("tickets") > 0)
        .withColumn("run", explode_range(F.col("first_ticket"), end, shard_blocks))
        .transform(_repartition_for_explode, "run")
        .withColumn(
            "ticket",
            explode_range(F.col("run"), F.least(F.col("run") + shard_blocks, end), 1),
        )
        .withColumn("shard", _div(permuted_index, shard_blocks))
        .groupBy("pool", "source_size", "quota", "all_tickets", "shard")
        .count()
    )


def _assign_blocks_to_slots(
    sources: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Assign a block to each slot. Each source's draws are numbered consecutively across shards."""
    progress = F.col("shard") * shard_blocks / F.col("all_tickets")
    counts = _with_offsets(
        _sample_shard_counts(sources, shard_blocks, seed), progress, ["shard"], "count"
    )
    last_draw = F.col("offset") + F.col("count") - 1
    draws = _repartition_for_explode(counts, "shard").withColumn(
        "draw", F.explode(F.sequence("offset", last_draw))
    )

    size, draw = F.col("source_size"), F.col("draw")
    blocks_per_epoch = _num_blocks(size, block_words)
    full_blocks = _div(size, block_words)
    epoch = _div(draw, blocks_per_epoch)
    epoch_step = draw % blocks_per_epoch
    # The partial block stays last in each epoch, so the word count before any draw is known.
    words_drawn = epoch * size + epoch_step * block_words
    permuted_block = permute_index(
        epoch_step, full_blocks, F.struct(F.lit(seed), "pool", epoch)
    )
    sort_key = F.xxhash64(F.lit(seed), "pool", "draw")
    shard_window = Window.partitionBy("shard").orderBy(sort_key, "pool", "draw")
    length = F.least(
        F.lit(block_words),
        size - epoch_step * block_words,
        F.col("quota") - words_drawn,
    )
    return draws.select(
        "shard",
        (F.row_number().over(shard_window) - 1).alias("slot"),
        "pool",
        F.when(epoch_step < full_blocks, permuted_block)
        .otherwise(epoch_step)
        .alias("block"),
        length.alias("length"),
    )

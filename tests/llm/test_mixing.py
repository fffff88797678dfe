"""Test that source mixing meets its targets, upsamples evenly and emits the words it reports."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from minutebars.llm import jobs
from minutebars.llm.mixing import (
    weights_by_name,
    permute_index,
    plan_mix,
    round_robin_weights,
)
from minutebars.session import overridden
from tests.compare import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
    split_words,
)

DOCUMENT_SCHEMA = "doc_id long, source string, text string"
SMALL_SHARD_OPTIONS = {"block_words": 16, "shard_blocks": 50}


def allocate_by_water_filling(sizes, weights):
    """Allocate all words by weight, redistributing the excess until no source exceeds its cap."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        level = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            s: 3 * sizes[s]
            for s, weight in uncapped.items()
            if level * weight > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: level * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def assert_meets_targets(rows):
    sizes, sampled_counts = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_counts[row.source] += row.taken
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = allocate_by_water_filling(
        sizes, dict(zip(sorted_sources, cycle([5, 2, 1])))
    )
    for row in rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert abs(sampled_counts[row.source] - row.target) <= 0.5
        epochs = sampled_counts[row.source] // max(row.source_size, 1)
        assert epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    doc_counts = {"B": 4, "a": 150, "b": 30, "c": 17, "é": 40, "😀": 1, "": 9, None: 25}
    texts = [
        (source, generate_text(rng, rng.randrange(90)))
        for source, n in doc_counts.items()
        for _ in range(n)
    ]
    texts += [
        ("blank", None),
        ("a", generate_text(rng, 3000)),
        *(("b", text) for text in EDGE_CASE_TEXTS),
    ]
    return [(doc_id, *text) for doc_id, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))


@pytest.fixture(scope="module")
def mix(docs):
    return plan_mix(docs, round_robin_weights([5, 2, 1]), **SMALL_SHARD_OPTIONS)


@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_permutations_are_one_to_one_and_differ_by_key(spark, size):
    permuted_cols = [
        permute_index(F.col("id"), F.lit(size), F.lit(key)).alias(key) for key in "ab"
    ]
    permutation_a, permutation_b = zip(
        *spark.range(size).select(*permuted_cols).collect(), strict=True
    )
    assert sorted(permutation_a) == sorted(permutation_b) == list(range(size))
    assert sum(a == b for a, b in zip(permutation_a, permutation_b, strict=True)) < 8


def test_each_source_meets_target_and_is_upsampled_evenly(mix, rows):
    allocations = mix.taken().collect()
    assert sorted((row.doc_id, row.size) for row in allocations) == [
        (doc_id, len(split_words(text))) for doc_id, _, text in rows
    ]
    assert_meets_targets(allocations)


def test_passages_fill_blocks_and_match_reported_word_counts(mix, docs, rows):
    blocks = defaultdict(list)
    sampled_counts = Counter()
    for passage in sorted(
        mix.passages(docs).collect(), key=lambda passage: passage.position
    ):
        words = split_words(rows[passage.doc_id][2])[passage.first_word :][
            : passage.n_words
        ]
        assert (
            passage.text == " ".join(words)
            and passage.source == rows[passage.doc_id][1]
        )
        assert passage.position == len(blocks[passage.shard, passage.slot])
        blocks[passage.shard, passage.slot] += words
        sampled_counts[passage.doc_id] += len(words)
    assert sampled_counts == Counter(
        {row.doc_id: row.taken for row in mix.taken().collect()}
    )
    assert sorted(blocks) == [divmod(index, 50) for index in range(len(blocks))]
    length_counts = Counter(map(len, blocks.values()))
    assert max(length_counts) == 16 and len(blocks) - length_counts[16] <= 3 * 9


def test_shards_sample_blocks_randomly_without_replacement_per_epoch(mix):
    slots = sorted(mix.slots.collect(), key=lambda slot: slot.shard)
    source_slots = [slot for slot in slots if slot.pool.source == "b"]
    slots_per_shard = Counter(
        slot.shard for slot in source_slots if slot.shard < slots[-1].shard
    )
    assert len(set(slots_per_shard.values())) > 3
    assert all(
        abs(count - 50 * len(source_slots) / len(slots)) < 14
        for count in slots_per_shard.values()
    )

    n_blocks = len({slot.block for slot in source_slots})
    usage_counts = Counter()
    assert len(source_slots) > n_blocks
    for shard in sorted(slots_per_shard):
        usage_counts.update(slot.block for slot in source_slots if slot.shard == shard)
        assert (
            max(usage_counts.values())
            - min(usage_counts[block] for block in range(n_blocks))
            <= 1
        )


def test_mix_depends_on_seed_but_not_partitioning(spark, mix, docs):
    def collect_allocations(seed):
        repartitioned_mix = plan_mix(
            docs.repartition(5),
            round_robin_weights([5, 2, 1]),
            seed=seed,
            **SMALL_SHARD_OPTIONS,
        )
        return sorted(repartitioned_mix.taken().collect())

    expected = sorted(mix.taken().collect())
    with overridden(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert collect_allocations(0) == expected != collect_allocations(1)


def test_handles_named_weights_duplicate_rows_and_long_text(spark):
    rows = (
        [(1, "a", "x y")] * 2
        + [(None, "a", None)] * 2
        + [(2, "b", "z " * 200_000), (3, None, "w")]
    )
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    mix = plan_mix(docs, weights_by_name({"a": 1, "b": 1}), share=0.5)
    allocations = Counter((row.doc_id, row.taken) for row in mix.taken().collect())
    assert allocations == {(1, 6): 2, (None, 0): 2, (2, 99_991): 1, (3, 0): 1}
    word_counts = Counter(
        word for row in mix.passages(docs).collect() for word in row.text.split()
    )
    assert word_counts == {"x": 6, "y": 6, "z": 99_991}


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_input_without_words_returns_empty_mix(spark, rows):
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    mix = plan_mix(docs, round_robin_weights([1]))
    assert mix.taken().collect() == [(1, 0, 0, 0.0, 0, None)] * len(rows)
    assert mix.passages(docs).collect() == []


def test_job_meets_targets(spark, market_dir):
    assert_meets_targets(jobs.source_mix(spark, market_dir).collect())


def test_slots_are_not_broadcast_even_with_few_sources(mix):
    plan = get_physical_plan(mix.taken())
    assert len(re.findall(r"\(\d+\) BroadcastExchange", plan)) <= 1
    assert re.search(r"SortMergeJoin\nLeft keys \[2\]: \[pool#\d+, block#", plan)

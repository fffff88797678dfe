"""Test that scores match a dict-based suffix tree and that contexts improve held-out scores."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pyarrow.parquet as pq
import pytest

from minutebars.llm import jobs, suffix_tree_lm
from minutebars.llm.suffix_tree_lm import END_TOKEN, PRIOR_WEIGHT, train
from tests.compare import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    lowercase_ascii,
    generate_text,
    with_conflicting_columns,
    split_words,
)


class ReferenceSuffixTree:
    def __init__(self, texts, depth=3, min_count=8):
        self.depth, self.counts = depth, Counter()
        for text in texts:
            for history, token in self.steps(text):
                self.counts.update(
                    (*history[n:], token) for n in range(len(history) + 1)
                )
        unigram_counts = [
            count for ngram, count in self.counts.items() if len(ngram) == 1
        ]
        self.n_tokens = sum(unigram_counts)
        self.root_total = sum(unigram_counts) + len(unigram_counts) + 1
        self.named = defaultdict(list)
        for ngram, count in self.counts.items():
            if len(ngram) > 1 and count >= min_count:
                self.named[ngram[:-1]].append(ngram[-1])
        divergent_contexts = [
            context for context in self.named if self.diverges(context)
        ]
        self.retained = {
            context[n:] for context in divergent_contexts for n in range(len(context))
        }

    def steps(self, text):
        tokens = (END_TOKEN, *split_words(lowercase_ascii(text)), END_TOKEN)
        return [
            (tokens[max(n - self.depth, 0) : n], tokens[n])
            for n in range(1, len(tokens))
        ]

    @cache
    def probability(self, context, token):
        if not context:
            return (self.counts[token,] + 1) / self.root_total
        backoff_prob = self.probability(context[1:], token)
        frequent_tokens = self.named[context]
        if token in frequent_tokens:
            smoothed_count = self.counts[*context, token] + PRIOR_WEIGHT * backoff_prob
            return smoothed_count / (self.counts[context] + PRIOR_WEIGHT)
        remaining_mass = [
            1 - sum(self.probability(ctx, next_token) for next_token in frequent_tokens)
            for ctx in (context, context[1:])
        ]
        return backoff_prob * remaining_mass[0] / remaining_mass[1]

    def diverges(self, context):
        context_count = self.counts[context]
        frequent_tokens = self.named[context]
        outcomes = [
            (self.counts[*context, token], self.probability(context[1:], token))
            for token in frequent_tokens
        ]
        outcomes.append(
            (
                context_count - sum(n for n, _ in outcomes),
                1 - sum(p for _, p in outcomes),
            )
        )
        log_likelihood_gain = sum(
            n * math.log(n / context_count / p) for n, p in outcomes if n
        )
        return log_likelihood_gain > len(outcomes) / 2 * math.log(self.n_tokens)

    def state(self, history):
        suffixes = (history[n:] for n in range(len(history)))
        return next((suffix for suffix in suffixes if suffix in self.retained), ())

    def row(self, text):
        steps = self.steps(text)
        return {
            "n_tokens": len(steps),
            "n_known": sum(self.counts[token,] > 0 for _, token in steps),
            "base_score": sum(
                math.log10(self.probability((), token)) for _, token in steps
            ),
            "score": sum(
                math.log10(self.probability(self.state(history), token))
                for history, token in steps
            ),
        }


def generate_phrase_corpus(seed, count):
    """Generate texts that mix random words with phrases whose last word depends on the first."""
    rng = random.Random(seed)
    phrases = ["Buy at the open", "sell at the close", "at once", "a", "b", "c"]

    def sample_fragment():
        return rng.choice(phrases) if rng.random() < 0.9 else generate_text(rng, 1)

    return [
        " ".join(sample_fragment() for _ in range(rng.randrange(30)))
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def trained(spark):
    texts = generate_phrase_corpus(1, 300) + EDGE_CASE_TEXTS
    return train(
        with_conflicting_columns(make_documents_df(spark, enumerate(texts)))
    ), ReferenceSuffixTree(texts)


def test_prunes_uninformative_contexts(trained):
    tree, reference = trained
    assert sorted(tree.contexts()) == sorted(reference.retained)
    assert ("buy", "at", "the") in reference.retained
    assert reference.named["a", "buy"] and ("a", "buy") not in reference.retained


def test_probabilities_sum_to_one_for_every_state(trained):
    reference = trained[1]
    tokens = [ngram[0] for ngram in reference.counts if len(ngram) == 1] + [
        "never-seen"
    ]
    for state in [(), *reference.retained]:
        assert sum(
            reference.probability(state, token) for token in tokens
        ) == pytest.approx(1)


def test_scores_match_reference_and_beat_unigram_baseline_on_unseen_texts(
    spark, trained
):
    tree, reference = trained
    rows = list(
        enumerate(
            [
                *generate_phrase_corpus(2, 60),
                *EDGE_CASE_TEXTS,
                " ".join(generate_phrase_corpus(3, 2000)),
            ]
        )
    )
    rows.append((None, "one a"))
    actual = collect_by_id(
        tree.score(with_conflicting_columns(make_documents_df(spark, rows + rows[:70])))
    )
    assert actual == {
        doc_id: pytest.approx(reference.row(text)) for doc_id, text in rows
    }
    base_score, score = (
        sum(row[name] for row in actual.values()) for name in ("base_score", "score")
    )
    assert score > 0.6 * base_score


def test_broadcast_ngrams_respect_per_level_limit(spark):
    tree = train(
        make_documents_df(spark, enumerate(generate_phrase_corpus(4, 200))), min_count=1
    )
    level_sizes = Counter(row.run.count(" ") for row in tree.hot_runs(20).collect())
    assert len(level_sizes) == 4 and all(
        0 < size <= 20 for size in level_sizes.values()
    )
    assert tree.n_distinct > 100


def test_learns_phrase_at_min_count_in_large_corpus(spark):
    filler_df = spark.range(900).selectExpr(
        "id AS doc_id", "repeat('a ', 10000) AS text"
    )
    phrases_df = make_documents_df(
        spark, enumerate(["buy at the open"] * 8 + ["sell on a close"] * 7)
    )
    tree = train(filler_df.union(phrases_df))
    contexts = tree.contexts()
    assert (
        tree.n_tokens > 9_000_000 and ("buy",) in contexts and ("sell",) not in contexts
    )
    actual = collect_by_id(tree.score(phrases_df))[0]
    assert actual["score"] > actual["base_score"] + 20


@pytest.mark.parametrize("cells", [1, suffix_tree_lm.FILTER_CELLS])
def test_scores_are_independent_of_broadcast_settings(spark, monkeypatch, cells):
    monkeypatch.setattr(suffix_tree_lm, "FILTER_CELLS", cells)
    rows = list(enumerate(generate_phrase_corpus(5, 200) + EDGE_CASE_TEXTS * 9))
    tree = train(make_documents_df(spark, rows))
    reference = ReferenceSuffixTree(text for _, text in rows)
    assert sorted(tree.contexts()) == sorted(reference.retained)
    expected = {doc_id: pytest.approx(reference.row(text)) for doc_id, text in rows}
    for hot_limit in (10, 0):
        assert (
            collect_by_id(
                tree.score(make_documents_df(spark, rows + rows[:50]), hot_limit)
            )
            == expected
        )


def test_scoring_shuffles_packed_rows_without_exploding_ngrams(spark, trained):
    tree, reference = trained
    rows = list(enumerate(generate_phrase_corpus(6, 500)))
    scored_df = tree.score(make_documents_df(spark, rows), hot_limit=0)
    assert "Generate" not in get_physical_plan(scored_df)
    assert collect_by_id(scored_df) == {
        doc_id: pytest.approx(reference.row(text)) for doc_id, text in rows
    }


def test_distinct_texts_with_same_id_are_scored_separately(spark, trained, monkeypatch):
    monkeypatch.setattr(suffix_tree_lm, "BUCKET_BYTES", 4)
    tree, reference = trained
    rows = [
        (doc_id, text)
        for doc_id in (None, 0, -(2**63))
        for text in ("", "buy at the open")
    ]
    scored_rows = tree.score(make_documents_df(spark, rows * 3), hot_limit=2).collect()
    expected = {
        (doc_id, len(reference.steps(text))): reference.row(text)["score"]
        for doc_id, text in rows
    }
    assert len(scored_rows) == len(rows)
    assert {
        (row.doc_id, row.n_tokens): row.score for row in scored_rows
    } == pytest.approx(expected)


def test_empty_training_set_yields_zero_log_probability(spark):
    tree = train(make_documents_df(spark, []))
    assert tree.score(make_documents_df(spark, [(1, "a b")])).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert tree.score(make_documents_df(spark, [])).collect() == []


def test_job_trains_on_six_sevenths_of_documents(spark, data_root):
    docs = pq.read_table(data_root / "sf0.001/documents.parquet").to_pylist()
    held_out = {
        doc["doc_id"]: zlib.crc32(b"%d" % doc["doc_id"]) % 7 == 2 for doc in docs
    }
    reference = ReferenceSuffixTree(
        doc["text"] for doc in docs if not held_out[doc["doc_id"]]
    )
    actual = collect_by_id(jobs.suffix_tree_scores(spark, str(data_root / "sf0.001")))
    for doc in docs:
        split_fields = {
            "held_out": held_out[doc["doc_id"]],
            "train_tokens": reference.n_tokens,
        }
        assert actual[doc["doc_id"]] == pytest.approx(
            reference.row(doc["text"]) | split_fields
        )
    assert (
        sum(
            row["score"] - row["base_score"]
            for row in actual.values()
            if row["held_out"]
        )
        > 0
    )

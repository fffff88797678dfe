"""Test quality metrics against a Python reference and each rule against a text that violates it."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from minutebars.llm import jobs
from minutebars.llm.quality_rules import (
    RULES,
    QualityRule,
    assess_quality,
    drop_low_quality,
)
from tests.compare import get_physical_plan
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    generate_text,
    generate_overlapping_corpus,
    with_conflicting_columns,
    split_words,
)


def compute_expected_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    ]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {start + offset for start in repeat_starts for offset in range(8)}
        ),
    }


def test_counts_match_python_reference(spark):
    rng = random.Random(0)
    long_text = generate_text(rng, 50_000)
    edge_cases = [
        "a\n \na\n \na\r\n#<b>%",
        "w " * 8,
        "w " * 9,
        f"{long_text}\n{long_text[-300:]}",
    ]
    rows = [*generate_overlapping_corpus(1), *enumerate(edge_cases)]
    actual = collect_by_id(
        assess_quality(with_conflicting_columns(make_documents_df(spark, rows)))
    )
    for doc_id, text in rows:
        assert compute_expected_counts(text).items() <= actual[doc_id].items()


def test_each_rule_rejects_only_text_that_violates_it(spark):
    # Synthetic texts, each built to violate exactly one rule.
    rng = random.Random(1)
    words = generate_text(rng, 80).split()
    lines = [generate_text(rng, 7) for _ in range(12)]
    failing_texts = {
        "words": generate_text(rng, 19),
        "repeated_word_share": " ".join(words + words[:20]),
        "word_length": " ".join(word if len(word) < 4 else word * 4 for word in words),
        "symbols_per_word": " | ".join(words),
        "exclamations_per_word": " !! ".join(words),
        "stop_word_share": " ".join(f"{word}q" for word in words),
        "words_per_line": "\n".join(words),
        "duplicate_line_share": "\n".join(
            f"{line}\nhome\nback\nnext" for line in lines
        ),
        "bullet_line_share": "\n".join(f" - {line}" for line in lines),
        "ellipsis_line_share": "\n".join(f"{line}... " for line in lines),
    }
    assert list(failing_texts) == [rule.measure for rule in RULES]
    texts = [
        *failing_texts.values(),
        " ".join(words),
        "\n".join(lines),
        generate_text(rng, 20),
    ]
    actual = collect_by_id(assess_quality(make_documents_df(spark, enumerate(texts))))
    verdicts = [(actual[n]["failed"], actual[n]["kept"]) for n in range(len(texts))]
    assert verdicts == [([name], False) for name in failing_texts] + [([], True)] * 3


def test_threshold_is_inclusive(spark):
    words = [f"word{n}" for n in range(85)]
    rows = [(1, " ".join(words + words[:15])), (2, " ".join(words[:84] + words[:15]))]
    actual = collect_by_id(
        assess_quality(
            make_documents_df(spark, rows),
            [QualityRule("repeated_word_share", high=0.3)],
        )
    )
    assert (actual[1]["kept"], actual[2]["kept"]) == (True, False)


def test_filter_evaluates_every_row_and_preserves_columns(spark):
    text = generate_text(random.Random(2), 60)
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [(1, text), (1, text), (None, text), (2, None), (3, "")]
        )
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == {1: 2, None: 1}
    assert drop_low_quality(docs_df, rules=()).count() == 5
    assert assess_quality(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("arguments", [("no_such_measure", 1), ("words",)])
def test_rule_requires_known_measure_and_bound(arguments):
    with pytest.raises(ValueError):
        QualityRule(*arguments)


def test_job_matches_labels_in_single_pass_without_python_udfs(spark, market_dir):
    result_df = jobs.quality_verdicts(spark, market_dir)
    actual = collect_by_id(result_df)
    for doc in pq.read_table(f"{market_dir}/documents.parquet").to_pylist():
        counts = compute_expected_counts(doc["text"])
        failed = (
            counts["n_words"] < 20
            or 100 * counts["n_repeat_words"] > 30 * counts["n_words"]
        )
        assert {**counts, "base_failed": failed}.items() <= actual[
            doc["doc_id"]
        ].items()

    labels = pq.read_table(f"{market_dir}/labels.parquet").to_pylist()
    labeled_rows = [(actual[label["doc_id"]], label["quality"]) for label in labels]
    label_matches = [
        row["kept"] == quality
        for row, quality in labeled_rows
        if not row["base_failed"]
    ]
    assert sum(label_matches) > 0.99 * len(label_matches)
    plan = get_physical_plan(result_df)
    assert (
        not re.search("Exchange|Python|Arrow", plan)
        and plan.count("regexp_extract_all(") == 2
    )

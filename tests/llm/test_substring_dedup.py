"""Test substring deduplication against brute force and check walks split only at junctions."""

from __future__ import annotations

import random

import pytest

from minutebars.llm import jobs, sql
from minutebars.llm.substring_dedup import (
    find_nonbranching_paths,
    remove_repeated_words,
)
from tests.compare import assert_matches_sql
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    generate_text,
    runs,
    generate_overlapping_corpus,
    with_conflicting_columns,
    split_words,
)


def brute_force(rows, width=20):
    seen, expected = set(), {}
    for doc_id, text in sorted(rows):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - width + 1):
            if (window := tuple(words[start : start + width])) in seen:
                removed_positions.update(range(start, start + width))
            seen.add(window)
        deduplicated_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        expected[doc_id] = {
            "n_words": len(words),
            "removed": runs(removed_positions),
            "kept": deduplicated_text,
        }
    return expected


@pytest.mark.parametrize(("seed", "width"), [(1, 20), (2, 20), (3, 9), (4, 2)])
def test_matches_brute_force(spark, seed, width):
    rows = generate_overlapping_corpus(seed)
    result_df = remove_repeated_words(
        with_conflicting_columns(make_documents_df(spark, rows)), width
    )
    assert collect_by_id(result_df) == brute_force(rows, width)


def test_splits_walks_at_merges_branches_and_endpoints(spark):
    walks = [
        (1, 0, 8, "a b c d e f g h"),
        (2, 10, 6, "x c d e f y"),
        (3, 0, 4, "p q r s"),
    ]
    walks_df = spark.createDataFrame(
        walks, "doc_id long, start long, length long, text string"
    )
    paths = {
        row[:3]: row.digest for row in find_nonbranching_paths(walks_df, 3).collect()
    }
    assert sorted(paths) == [
        (1, 0, 4),
        (1, 2, 4),
        (1, 4, 4),
        (2, 10, 3),
        (2, 11, 4),
        (2, 13, 3),
        (3, 0, 4),
    ]
    assert paths[1, 2, 4] == paths[2, 11, 4] and len(set(paths.values())) == 6


def test_detects_junction_where_equally_frequent_walks_intersect(spark):
    rows = list(
        enumerate(f"{prefix} m n {suffix}" for prefix in "ab" for suffix in "cd")
    )
    assert collect_by_id(
        remove_repeated_words(make_documents_df(spark, rows), 3)
    ) == brute_force(rows, 3)


def test_scans_long_texts_without_truncation(spark):
    rng = random.Random(1)
    long_text = generate_text(rng, 100_000)
    rows = [
        (1, long_text),
        (2, f"{generate_text(rng, 30)} {long_text}"),
        (3, "z " * 100_000),
        (4, long_text[-500:]),
    ]
    assert collect_by_id(
        remove_repeated_words(make_documents_df(spark, rows))
    ) == brute_force(rows)


def test_drops_null_ids_and_deduplicates_by_id(spark):
    text = generate_text(random.Random(2), 40)
    rows = [(None, text), (1, text), (1, text), (1, None), (2, text)]
    expected = brute_force([(1, text), (2, text)])
    assert (
        collect_by_id(remove_repeated_words(make_documents_df(spark, rows))) == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_words(make_documents_df(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, market_dir):
    assert_matches_sql(
        jobs.repeated_passages(spark, market_dir), sql.REPEATED_PASSAGES, market_dir
    )

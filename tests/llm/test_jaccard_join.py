"""Test near-duplicate connected components against an all-pairs Jaccard comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from minutebars.llm import jobs, sql
from minutebars.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from tests.compare import assert_matches_sql
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    apply_random_edits,
    lowercase_ascii,
    generate_text,
    generate_overlapping_corpus,
    with_conflicting_columns,
    split_words,
)


def brute_force(rows, width=5, percent=80):
    shingles = {}
    for doc_id, text in rows:
        words = split_words(lowercase_ascii(text))
        starts = range(max(len(words) - width + 1, min(len(words), 1)))
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    components = {doc_id: {doc_id} for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if left and 100 * len(left & right) >= percent * len(left | right):
            components.update(
                dict.fromkeys(
                    merged := components[left_id] | components[right_id], merged
                )
            )
    return {
        id_: {"n_shingles": len(shingles[id_]), "component_id": min(components[id_])}
        for id_ in shingles
    }


@pytest.mark.parametrize(
    ("seed", "width", "percent"), [(1, 5, 80), (2, 2, 50), (3, 5, 100)]
)
def test_matches_brute_force(spark, seed, width, percent):
    rows = generate_overlapping_corpus(seed)
    result_df = find_near_duplicate_groups(
        with_conflicting_columns(make_documents_df(spark, rows)), width, percent, 4000
    )
    assert collect_by_id(result_df) == brute_force(rows, width, percent)


def test_finds_edges_beyond_most_likely_candidates(spark):
    # Random subsets of a small vocabulary often share prefixes but rarely meet the threshold.
    rng = random.Random(4)
    rows = [
        (n, " ".join(rng.sample("abcdefghijklmnop", rng.randint(7, 11))))
        for n in range(400)
    ]
    expected = brute_force(rows, width=1)
    assert 100 < len({row["component_id"] for row in expected.values()}) < 350
    assert (
        collect_by_id(
            find_near_duplicate_groups(make_documents_df(spark, rows), width=1)
        )
        == expected
    )


def test_handles_threshold_casing_transitive_matches_long_texts_and_invalid_ids(spark):
    rng = random.Random(5)
    words = generate_text(rng, 400).split()
    long_text = generate_text(rng, 60_000)
    at_threshold = generate_text(rng, 104).split()
    below_threshold = generate_text(rng, 104).split()
    texts = [
        *(" ".join(words[shift : shift + 100]) for shift in range(0, 300, 10)),
        *map(
            " ".join,
            [at_threshold, at_threshold[:84], below_threshold, below_threshold[:83]],
        ),
        *[
            "Few Words",
            "few  words",
            "few",
            "É",
            "é",
            long_text,
            apply_random_edits(rng, long_text, 500),
        ],
    ]
    rows = list(enumerate(texts))
    actual = collect_by_id(
        find_near_duplicate_groups(
            make_documents_df(spark, [*rows, *rows[:3], (None, texts[0])])
        )
    )
    assert actual == brute_force(rows)
    assert [actual[n]["component_id"] for n in (29, 31, 33, 35, 38, 40)] == [
        0,
        30,
        33,
        34,
        38,
        39,
    ]


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(random.Random(6), 50)
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [(3, text), (2, text), (2, text), (None, text), (4, None)]
        )
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert {
        id_: row["text"] for id_, row in collect_by_id(deduplicated_df).items()
    } == {2: text, 4: None}


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, market_dir):
    result_df = jobs.jaccard_components(spark, market_dir)
    assert_matches_sql(result_df, sql.JACCARD_COMPONENTS, market_dir)

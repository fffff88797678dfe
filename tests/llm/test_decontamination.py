"""Test benchmark decontamination against a full edit-distance matrix per document and item."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from minutebars.llm import jobs
from minutebars.llm.decontamination import find_closest_passage, drop_leaks, find_leaks
from tests.compare import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)


def reference_edit_distance(pattern, text):
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, text_token in enumerate(text, 1):
        previous, column = column, [0]
        for row, pattern_token in enumerate(pattern):
            column.append(
                min(
                    previous[row] + (pattern_token != text_token),
                    previous[row + 1] + 1,
                    column[-1] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


def reference_tokenize(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def brute_force(docs, items, percent=20):
    for item_id, item in items:
        pattern = reference_tokenize(item)
        max_edit_percent = percent if len(pattern) >= 8 else 0
        for doc_id, text in docs:
            edits, end = reference_edit_distance(pattern, reference_tokenize(text))
            if pattern and 100 * edits <= max_edit_percent * len(pattern):
                yield doc_id, item_id, len(pattern), edits, end


def make_benchmark_df(spark, items):
    return make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


@settings(max_examples=300)
@given(st.text("abc", min_size=1, max_size=90), st.text("abcd", max_size=120))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert find_closest_passage(pattern, text) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize(
    ("percent", "part_bytes"), [(20, 2**20), (35, 700), (0, 2**20)]
)
def test_matches_brute_force_regardless_of_benchmark_partitioning(
    spark, percent, part_bytes
):
    rng = random.Random(percent)
    items = [generate_text(rng, count) for count in (7, 8, 9, 15, 24, 40, 70)]
    items += [" ".join(rng.choices("abc", k=12)) for _ in range(3)]
    texts = [
        f"{generate_text(rng, rng.randrange(9))} {apply_random_edits(rng, item, edits)} {generate_text(rng, rng.randrange(9))}"
        for item in items
        for edits in range(0, len(item.split()) // 2, 2)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        items[3].upper().replace(" ", "!! “"),
        " ".join(rng.choices("abc", k=300)),
    ]
    docs, items = list(enumerate(texts)), list(enumerate([*items, None, ""]))
    input_dfs = with_conflicting_columns(
        make_documents_df(spark, docs)
    ), with_conflicting_columns(make_benchmark_df(spark, items))
    leaks_df = find_leaks(*input_dfs, edit_percent=percent, part_bytes=part_bytes)
    expected = sorted(brute_force(docs, items, percent))
    assert sorted(leaks_df.collect()) == expected
    clean_df = drop_leaks(*input_dfs, edit_percent=percent, part_bytes=part_bytes)
    contaminated_ids = {match[0] for match in expected}
    assert sorted(row[:2] for row in clean_df.collect()) == [
        d for d in docs if d[0] not in contaminated_ids
    ]


def test_finds_item_at_end_of_long_document_but_not_across_documents(spark):
    rng = random.Random(1)
    item = generate_text(rng, 30).split()
    rows = enumerate(
        map(" ".join, [item[:15], item[15:], [generate_text(rng, 200_000), *item]]), 1
    )
    leaks_df = find_leaks(
        make_documents_df(spark, rows, partitions=1),
        make_benchmark_df(spark, [(7, " ".join(item))]),
    )
    assert leaks_df.collect() == [(3, 7, 30, 0, 200_030)]


def test_short_items_require_exact_match(spark):
    # The questions and texts are synthetic test data.
    benchmark_df = make_benchmark_df(
        spark, enumerate(["Which river flows past the old mill?", "Zorvath", "?!"])
    )
    texts = [
        "Quiz: which river flows past the old mill? Answer below.",
        "Which river flows past the new mill?",
        "They called it Zorvath.",
        "The zorvathian age?!",
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    assert sorted(find_leaks(docs_df, benchmark_df).collect()) == [
        (0, 0, 7, 0, 8),
        (2, 1, 1, 0, 4),
    ]
    assert sorted(
        row.doc_id for row in drop_leaks(docs_df, benchmark_df).collect()
    ) == [1, 3]


def test_finds_items_mid_sentence_in_scripts_without_spaces(spark):
    # The questions and texts are synthetic test data.
    chinese = "哪条河流经过那座老磨坊"
    thai = "แม่น้ำสายใด"
    benchmark_df = make_benchmark_df(spark, enumerate([chinese, thai]))
    texts = [
        f"请问{chinese}呢",
        f"请问{chinese.replace('老', '新')}呢",
        f"ถาม{thai}นะ",
        "那座老磨坊",
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    expected = [(0, 0, 11, 0, 13), (1, 0, 11, 1, 13), (2, 1, 11, 0, 14)]
    assert sorted(find_leaks(docs_df, benchmark_df).collect()) == expected
    assert [row.doc_id for row in drop_leaks(docs_df, benchmark_df).collect()] == [3]


def test_rows_with_null_or_duplicate_ids_are_checked_independently(spark):
    rng = random.Random(2)
    item = generate_text(rng, 20)
    clean_text = generate_text(rng, 20)
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [(1, item), (1, item), (1, clean_text), (None, item), (None, None)]
        )
    )
    benchmark_df = make_benchmark_df(spark, [(None, item)])
    assert Counter(row[:2] for row in find_leaks(docs_df, benchmark_df).collect()) == {
        (1, None): 2,
        (None, None): 1,
    }
    clean_df = drop_leaks(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert {row[:2] for row in clean_df.collect()} == {(1, clean_text), (None, None)}


def test_empty_documents_or_benchmark_return_no_matches(spark):
    rows = [(1, generate_text(random.Random(3), 20))]
    assert (
        find_leaks(
            make_documents_df(spark, rows), make_benchmark_df(spark, [])
        ).collect()
        == []
    )
    assert (
        find_leaks(
            make_documents_df(spark, []), make_benchmark_df(spark, rows)
        ).collect()
        == []
    )
    assert (
        drop_leaks(
            make_documents_df(spark, rows), make_benchmark_df(spark, [])
        ).collect()
        == rows
    )
    assert (
        drop_leaks(
            make_documents_df(spark, []), make_benchmark_df(spark, rows)
        ).collect()
        == []
    )


def test_drop_leaks_does_not_shuffle(spark, market_dir):
    table_names = "documents", "benchmark"
    clean_df = drop_leaks(
        *(spark.read.parquet(f"{market_dir}/{name}.parquet") for name in table_names)
    )
    assert "Exchange" not in get_physical_plan(clean_df)


def test_job_finds_all_verbatim_items_without_false_positives(spark, market_dir):
    docs, items = (
        dict(
            zip(
                *pq.read_table(f"{market_dir}/{name}.parquet")
                .select([0, 1])
                .to_pydict()
                .values()
            )
        )
        for name in ("documents", "benchmark")
    )
    leaks = jobs.benchmark_leaks(spark, market_dir).collect()
    verbatim = {
        (d, i) for d, text in docs.items() for i, item in items.items() if item in text
    }
    assert verbatim and verbatim <= {row[:2] for row in leaks}
    for row in leaks:
        pair = [(row.doc_id, docs[row.doc_id])], [(row.item_id, items[row.item_id])]
        assert [row] == list(brute_force(*pair))

"""Test suffix sorting against ``sorted`` and byte-level deduplication against brute force."""

from __future__ import annotations

import random
from bisect import bisect_left
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from minutebars.llm import jobs
from minutebars.llm.suffix_dedup import remove_repeated_bytes
from minutebars.llm.suffix_sort import suffix_ranks
from tests.compare import get_physical_plan
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    generate_text,
    runs,
    generate_overlapping_corpus,
    with_conflicting_columns,
)


def brute_force(rows, width=50):
    seen, expected = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        windows = [
            data[start : start + width] for start in range(len(data) - width + 1)
        ]
        duplicate_runs = runs(
            start for start, window in enumerate(windows) if window in seen
        )
        removed_offsets = {
            offset
            for run in duplicate_runs
            for offset in range(run["start"], run["end"] + width - 1)
        }
        deduplicated_bytes = bytes(
            byte for offset, byte in enumerate(data) if offset not in removed_offsets
        )
        expected[doc_id] = {
            "n_bytes": len(data),
            "removed": runs(removed_offsets),
            "kept": deduplicated_bytes,
        }
        seen.update(windows)
    return expected


@settings(max_examples=200)
@given(st.randoms(use_true_random=True), st.integers(1, 40), st.integers(1, 30))
def test_ranks_match_suffix_array_positions(rng, depth, shallow_depth):
    data = bytes(rng.choices([0, 1, 128, 255], [rng.choice([1, 60]), 1, 1, 1], k=300))
    starts = np.arange(len(data) - depth + 1)
    buckets = np.array([rng.randrange(2) for _ in starts])
    suffixes = [(buckets[start], data[start : start + depth]) for start in starts]
    ranks = suffix_ranks(
        np.frombuffer(data, np.uint8), starts, buckets, depth, shallow_depth
    )
    sorted_suffixes = sorted(suffixes)
    assert ranks.tolist() == [
        bisect_left(sorted_suffixes, suffix) for suffix in suffixes
    ]


@pytest.mark.parametrize(
    ("seed", "width", "crowd"),
    [(1, 50, 8192), (2, 50, 3), (3, 50, 0), (4, 7, 20), (5, 1, 8192)],
)
def test_matches_brute_force_including_skewed_anchors(spark, seed, width, crowd):
    rows = generate_overlapping_corpus(seed)
    result_df = remove_repeated_bytes(
        with_conflicting_columns(make_documents_df(spark, rows)), width, crowd, 4000
    )
    assert collect_by_id(result_df) == brute_force(rows, width)


def test_match_requires_full_window_within_one_document(spark):
    shared = "".join(random.Random(0).choices("abcdefgh", k=50))
    rows = [
        (1, shared[:25]),
        (2, shared[25:]),
        (3, shared),
        (4, shared[:49]),
        (5, f"<{shared}>"),
    ]
    actual = collect_by_id(
        remove_repeated_bytes(make_documents_df(spark, rows, partitions=1))
    )
    assert {doc_id for doc_id, row in actual.items() if row["removed"]} == {5}
    assert actual[5]["kept"] == b"<>"


def test_scans_long_texts_without_truncation(spark):
    rng = random.Random(1)
    shared_suffix = generate_text(rng, 60)
    rows = [
        (1, f"{generate_text(rng, 90_000)} {shared_suffix}"),
        (2, "z" * 300_000 + shared_suffix),
        (3, "z" * 70_000),
    ]
    assert collect_by_id(
        remove_repeated_bytes(make_documents_df(spark, rows))
    ) == brute_force(rows)


def test_drops_null_ids_and_deduplicates_by_id(spark):
    text = generate_text(random.Random(2), 40)
    rows = [(None, text), (1, text), (1, text), (1, ""), (2, text)]
    expected = brute_force([(1, text), (2, text)])
    assert (
        collect_by_id(remove_repeated_bytes(make_documents_df(spark, rows))) == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(make_documents_df(spark, [])).collect() == []


def test_job_matches_brute_force_and_shuffles_texts_once(spark, data_root):
    table = pq.read_table(data_root / "sf0.001/documents.parquet").to_pydict()
    result_df = jobs.repeated_bytes(spark, str(data_root / "sf0.001"))
    assert collect_by_id(result_df) == {
        doc_id: {
            "n_bytes": row["n_bytes"],
            "n_removed": row["n_bytes"] - len(row["kept"]),
            "n_spans": len(row["removed"]),
            "kept_sha256": sha256(row["kept"]).hexdigest(),
        }
        for doc_id, row in brute_force(
            zip(table["doc_id"], table["text"], strict=True)
        ).items()
    }
    final_plan = get_physical_plan(result_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 1

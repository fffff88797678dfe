"""Tests that corpus-wide counts and deduplication are independent of the number of shuffle hops."""

from __future__ import annotations

from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from minutebars.llm import blocks
from minutebars.llm.arrays import NgramHasher, TokenizedTexts
from minutebars.llm.blocks import (
    BLOCK_BYTES,
    FAN_OUT,
    DocumentBlocks,
    next_hop_partitions,
)
from minutebars.llm.substring_dedup import remove_repeated_words
from minutebars.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    generate_overlapping_corpus,
    split_words,
)


@pytest.mark.parametrize("count", [1, 7, FAN_OUT, FAN_OUT + 1, 10**13 // BLOCK_BYTES])
def test_routing_reaches_target_bucket_within_fan_out_limit(count):
    for partition in 0, count // 2, count - 1:
        target_buckets = np.arange(count)
        for span in DocumentBlocks(None, count).spans:
            next_partitions = next_hop_partitions(partition, target_buckets, span)
            assert len(np.unique(next_partitions)) <= FAN_OUT
            partition = next_partitions[len(next_partitions) // 3]
            target_buckets = target_buckets[next_partitions == partition]
        assert target_buckets.tolist() == [partition]


@pytest.mark.parametrize(("fan_out", "hops"), [(30, 1), (6, 2), (4, 3)])
def test_counts_match_python_reference(spark, monkeypatch, fan_out, hops):
    def extract_keys(block):
        tokenized = TokenizedTexts.of(block["text"])
        return SimpleNamespace(
            words=tokenized.flat, keys=NgramHasher(tokenized).of_words
        )

    def build_counts_table(extracted, counts):
        return pa.table({"word": extracted.words, "count": counts.astype(np.int64)})

    monkeypatch.setattr(blocks, "FAN_OUT", fan_out)
    rows = [
        (doc_id, text or "")
        for doc_id, text in generate_overlapping_corpus(hops, count=30)
    ]
    doc_blocks = DocumentBlocks(make_documents_df(spark, rows), 29)
    assert len(doc_blocks.spans) == hops
    word_counts = (
        doc_blocks.with_counts(
            extract_keys, build_counts_table, "word string, count long"
        )
        .distinct()
        .collect()
    )
    assert sorted(word_counts) == sorted(
        Counter(word for _, text in rows for word in split_words(text)).items()
    )


@pytest.mark.parametrize(
    ("remove", "settings"),
    [(remove_repeated_bytes, {"crowd": 20}), (remove_repeated_words, {})],
)
def test_deduplication_is_independent_of_hop_count(
    spark, monkeypatch, remove, settings
):
    docs_df = make_documents_df(spark, generate_overlapping_corpus(5))
    expected = collect_by_id(remove(docs_df))
    monkeypatch.setattr(blocks, "FAN_OUT", 4)
    assert len(DocumentBlocks.of(docs_df, 4000).spans) > 2
    assert collect_by_id(remove(docs_df, block_bytes=4000, **settings)) == expected

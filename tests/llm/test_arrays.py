"""Tests for the array helpers against plain Python, and for corpus-wide key counts in blocks."""

from __future__ import annotations

from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from minutebars.llm import arrays
from minutebars.llm.arrays import NgramHasher, TokenizedTexts
from minutebars.llm.blocks import DocumentBlocks
from minutebars.llm.scratch import scratch_tables
from minutebars.sources.files import Folder
from tests.llm.corpora import (
    make_documents_df,
    runs,
    generate_overlapping_corpus,
    split_words,
)

TEXTS = st.lists(st.text("ab é\x00\t\n\x0b\x1c\u00a0", max_size=60), max_size=6)


@settings(max_examples=300)
@given(TEXTS)
def test_tokenizes_on_ascii_whitespace_only(texts):
    tokenized = TokenizedTexts.of(pa.array(["skipped", *texts], pa.string()).slice(1))
    assert tokenized.joined().to_pylist() == [
        " ".join(split_words(text)) for text in texts
    ]
    assert tokenized.counts.tolist() == [len(split_words(text)) for text in texts]


@settings(max_examples=300)
@given(TEXTS, st.integers(1, 3))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, ngram_size):
    tokenized = TokenizedTexts.of(
        pa.array([*texts, "x" * 16 + "y" * 8, "x" * 8 + "y" * 8 + "x" * 8])
    )
    starts = tokenized.windows(ngram_size)[1]
    words = tokenized.flat.to_pylist()
    ngrams = [tuple(words[start : start + ngram_size]) for start in starts]
    hashes = NgramHasher(tokenized).at(starts, ngram_size).tolist()
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


@settings(max_examples=300)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 30), st.integers(1, 5))))
def test_merges_overlapping_and_adjacent_spans(spans):
    row_indices, starts, lengths = np.array(spans, np.int64).reshape(-1, 3).T
    merged = arrays.build_span_lists(
        *arrays.merge_spans(row_indices, starts, starts + lengths), 3
    )
    for row_index, actual in enumerate(merged.to_pylist()):
        row_spans = [
            range(start, start + length)
            for span_row, start, length in spans
            if span_row == row_index
        ]
        assert actual == runs({position for span in row_spans for position in span})


def test_slice_batches_limits_size_without_splitting_texts():
    texts = ["x" * (arrays.SLICE_BYTES // 3)] * 10
    batches = list(arrays.slice_batches([pa.record_batch({"text": texts})]))
    assert max(map(len, batches)) <= 4
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts


def test_each_block_receives_corpus_wide_counts(spark):
    def extract_keys(block):
        tokenized = TokenizedTexts.of(block["text"])
        return SimpleNamespace(
            keys=NgramHasher(tokenized).of_words, words=tokenized.flat
        )

    def build_counts_table(extracted, counts):
        return pa.table({"word": extracted.words, "n": counts.astype(np.int64)})

    rows = generate_overlapping_corpus(0)
    blocks = DocumentBlocks.of(make_documents_df(spark, rows), block_bytes=2000)
    word_counts = (
        blocks.with_counts(extract_keys, build_counts_table, "word string, n long")
        .distinct()
        .collect()
    )
    assert blocks.count > 30
    assert sorted(word_counts) == sorted(
        Counter(word for _, text in rows for word in split_words(text)).items()
    )


def test_scratch_tables_are_removed_after_use(spark):
    with scratch_tables(spark) as materialize:
        scratch_df = materialize(spark.range(3))
        data_file = Folder(spark, scratch_df.inputFiles()[0])
        assert scratch_df.count() == 3 and data_file.is_file()
    assert not data_file.is_file()


def test_computes_dense_ranks_for_small_and_large_keys():
    for keys in ([], [7, 0, 7, 3], [2**62, 5, 2**62, 2**61]):
        expected = [sorted(set(keys)).index(key) for key in keys]
        assert arrays.ranks(np.array(keys, np.int64)).tolist() == expected


def test_string_compression_round_trip():
    strings = [b"", b"\x00\xff\n", b"word " * 1000]
    compressed = arrays.compress_strings(pa.array(strings))
    assert arrays.decompress_strings(compressed) == strings and compressed.nbytes < 200

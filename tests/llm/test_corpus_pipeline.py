"""Tests that each stage's output propagates to the final mix. Documents and credentials are fake."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def write_input_tables(spark, data_dir, rows, benchmark_text):
    docs_df = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = spark.createDataFrame(
        [(0, benchmark_text)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return docs_df.dtypes


def test_pipeline_removes_injected_bad_data_and_resumes_on_rerun(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(1)
    benchmark_text = generate_text(rng, 30)
    clean_texts = [generate_text(rng, 150) for _ in range(9)] + [
        generate_text(rng, 50_000)
    ]
    texts = {
        **dict(enumerate(clean_texts)),
        10: f"{generate_text(rng, 80)} password = madeup123 {generate_text(rng, 20)}",
        11: f"{generate_text(rng, 80)} {apply_random_edits(rng, benchmark_text, 3)}",
        12: clean_texts[0],
        13: apply_random_edits(rng, clean_texts[1], 2),
        None: generate_text(rng, 60),
        14: " | ".join(generate_text(rng, 80).split()),
        **dict(enumerate(EDGE_CASE_TEXTS, 15)),
    }
    rows = [
        (doc_id, text, None, rng.choice(["a", None]), len(text or ""))
        for doc_id, text in texts.items()
    ]
    input_dtypes = write_input_tables(spark, tmp_path, rows + rows[:2], benchmark_text)
    passages = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}") for name in STAGE_NAMES[:-1]
    ]
    assert all(stage_df.dtypes == input_dtypes for stage_df in stage_dfs)
    docs_by_stage = [
        {row.doc_id: row for row in stage_df.collect()} for stage_df in stage_dfs
    ]
    assert list(map(set, docs_by_stage)) == [
        {*range(14), None},
        {*range(12)},
        {*range(11)},
        {*range(11)},
    ]
    assert stage_dfs[-1].count() == 11
    for doc_id, row in docs_by_stage[-1].items():
        assert row.text == texts[doc_id].replace("madeup123", "[SECRET]")
        assert row.n_chars == len(row.text)
    assert all(
        passage.text in docs_by_stage[-1][passage.doc_id].text for passage in passages
    )
    n_words = sum(len(row.text.split()) for row in docs_by_stage[-1].values())
    assert sum(passage.n_words for passage in passages) == pytest.approx(n_words, abs=1)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name in STAGE_NAMES]
    )
    assert corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").count() == len(
        passages
    )


@pytest.mark.parametrize("name", STAGE_NAMES)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, tmp_path, side_by_side, name
):
    text = generate_text(random.Random(2), 60)
    rows = [(1, text, "en", "a", 1)] * 2 + [
        (None,) * 5,
        (2, None, None, "a", 0),
        (3, "", "", "", 0),
    ]
    expected_counts = {
        "quality_rules": {1: 2},
        "near_duplicates": {1: 1, 2: 1, 3: 1},
        "decontamination": {1: 2, None: 1, 2: 1, 3: 1},
        "secret_scan": {1: 2, None: 1, 2: 1, 3: 1},
        "source_mix": {1: 2},
    }

    def check_stage(stage_name: str) -> None:
        write_input_tables(spark, tmp_path / stage_name, rows, None)
        docs_df = spark.read.parquet(f"{tmp_path}/{stage_name}/documents.parquet")
        result_df = dict(corpus_pipeline.STAGES)[stage_name](
            spark, docs_df, str(tmp_path / stage_name)
        )
        assert (
            Counter(row.doc_id for row in result_df.collect())
            == expected_counts[stage_name]
        )

    side_by_side(check_stage)


def test_empty_input_returns_empty_mix(spark, tmp_path):
    write_input_tables(spark, tmp_path, [], None)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

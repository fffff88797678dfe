"""Test secret scanning against a Python regex reference. All credentials here are fake."""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256

import pytest

from minutebars.llm import jobs
from minutebars.llm.secret_scan import DETECTORS, SECRET, find_secrets, mask_secrets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    runs,
    with_conflicting_columns,
)

ACCESS = "AKIA" + "MADEUP00" * 2
HEX = "0123abcd" * 3
OPAQUE = "MadeUp42" * 5
FRAGMENTS = [
    *[
        ACCESS,
        ACCESS[:-1],
        HEX,
        HEX[1:],
        OPAQUE,
        "token",
        "API_KEY",
        "Password",
        "abcdef",
        "abc",
    ],
    *[
        "user=alice",
        "pwd: s3!x",
        "host=db.test:5432",
        "db://bob:hunter2@db.test/x",
        "key",
    ],
    "-----BEGIN TEST PRIVATE KEY-----\n",
    *["=", ": ", ' = "', "'", " ", " ", "\n", "\n \n", "😀é", "filler " * 12],
]


def generate_fragment_texts(seed):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(300)
    ] + EDGE_CASE_TEXTS


def brute_force(text, max_distance):
    candidates = [
        (*match.span(detector.group), rank, detector)
        for rank, detector in enumerate(DETECTORS)
        for match in re.finditer(detector.pattern, text or "", re.ASCII)
        if len(match[detector.group]) >= detector.min_length
    ]

    def is_credential_pair(candidate, other):
        first_start, second_start = sorted([candidate[0], other[0]])
        is_nearby = second_start - min(candidate[1], other[1]) <= max_distance
        is_nearby_in_paragraph = is_nearby and not re.search(
            r"\n[ \t\r]*\n", text[first_start:second_start]
        )
        is_complementary = (candidate[3].role == SECRET) != (other[3].role == SECRET)
        return (
            is_nearby_in_paragraph and is_complementary and candidate[:2] != other[:2]
        )

    findings = [
        candidate
        for candidate in candidates
        if not candidate[3].weak
        or any(is_credential_pair(candidate, other) for other in candidates)
    ]
    findings.sort(key=lambda finding: (finding[0], finding[2]))
    return [
        {"start": start, "kind": detector.name, "end": end}
        for start, end, _, detector in findings
    ]


@pytest.mark.parametrize("reach", [200, 9])
def test_matches_brute_force(spark, reach):
    texts = generate_fragment_texts(reach)
    actual = collect_by_id(
        find_secrets(
            with_conflicting_columns(make_documents_df(spark, enumerate(texts))),
            reach=reach,
        )
    )
    assert actual == {
        n: {"spans": brute_force(text, reach)} for n, text in enumerate(texts)
    }
    assert len(
        {span["kind"] for row in actual.values() for span in row["spans"]}
    ) == len(DETECTORS)


def test_weak_matches_require_nearby_complementary_match_in_same_paragraph(spark):
    expected = {
        OPAQUE: [],
        "user=alice at https://db.test/login": [],
        f"{OPAQUE} pwd=abcd": [],
        f"{ACCESS}\n\n{OPAQUE}": ["access"],
        f"{ACCESS}{' ' * 201}{OPAQUE}": ["access"],
        f"{ACCESS}{' ' * 200}{OPAQUE}": ["access", "opaque"],
        "host=db.test user=alice pwd=abcd": ["host", "account", "passphrase"],
        "db://bob:hunter2@db.test/x": ["url", "url_password"],
        f"user=bob -----BEGIN PRIVATE KEY-----\n{'madeup\n' * 9}-----": [
            "account",
            "private_key",
        ],
    }
    actual = collect_by_id(find_secrets(make_documents_df(spark, enumerate(expected))))
    kinds = [
        [span["kind"] for span in actual[n]["spans"]] for n in range(len(expected))
    ]
    assert kinds == list(expected.values())


def test_masks_exactly_the_detected_spans(spark):
    texts = generate_fragment_texts(3)
    docs_df = with_conflicting_columns(make_documents_df(spark, enumerate(texts)))
    masked_df = mask_secrets(docs_df, mask="#")
    assert masked_df.columns == docs_df.columns
    for doc_id, row in collect_by_id(masked_df).items():
        text = texts[doc_id]
        spans = (range(span["start"], span["end"]) for span in brute_force(text, 200))
        for run in reversed(runs({offset for span in spans for offset in span})):
            text = f"{text[: run['start']]}#{text[run['end'] :]}"
        assert row["text"] == text


def test_handles_very_long_texts(spark):
    rows = [
        (1, "user=bob pwd=abcd " * 5000),
        (2, f"x://{'z' * 500_000} {'f' * 500_000}"),
    ]
    actual = collect_by_id(find_secrets(make_documents_df(spark, rows)))
    assert len(actual[1]["spans"]) == 10_000
    assert actual[2]["spans"][-1] == {"start": 500_005, "kind": "hex", "end": 1_000_005}


def test_masks_single_secret_at_start_or_end_of_long_text(spark):
    clean_text = "word é😀\n" * 200_000
    rows = enumerate([HEX + clean_text, clean_text + HEX, clean_text + HEX[1:]])
    masked = collect_by_id(mask_secrets(make_documents_df(spark, rows), mask="#"))
    assert [masked[n]["text"] for n in range(3)] == [
        f"#{clean_text}",
        f"{clean_text}#",
        clean_text + HEX[1:],
    ]


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    docs_df = make_documents_df(
        spark, [(1, HEX), (1, HEX), (1, f" {HEX}"), (None, HEX), (None, "clean")]
    )
    actual = Counter(
        (row.doc_id, *(span.start for span in row.spans))
        for row in find_secrets(docs_df).collect()
    )
    assert actual == {(1, 0): 2, (1, 1): 1, (None, 0): 1, (None,): 1}
    masked = Counter(map(tuple, mask_secrets(docs_df, mask="#").collect()))
    assert masked == {(1, "#"): 2, (1, " #"): 1, (None, "#"): 1, (None, "clean"): 1}
    assert find_secrets(make_documents_df(spark, [])).collect() == []


def test_job_counts_and_hashes_strong_matches(spark, tmp_path):
    key_names = "password|passwd|secret|token|api_?key"
    strong_detectors = {
        "assign": (
            rf"""(?ai)({key_names})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    texts = [
        *generate_fragment_texts(4),
        "token: token : abcdefg",
        f"apikey={ACCESS}",
        "to\u212aen=abcdefg",
    ]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for doc_id, row in collect_by_id(jobs.secret_spans(spark, str(tmp_path))).items():
        spans = sorted(
            (match.start(), rank, f"{name}:{match.start()}:{match.end()}")
            for rank, (name, (pattern, group, min_length)) in enumerate(
                strong_detectors.items()
            )
            for match in re.finditer(pattern, texts[doc_id] or "")
            if len(match[group]) >= min_length
        )
        formatted_spans = [span[2] for span in spans]
        assert (
            row["base_sha256"] == sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row["spans"].split(","))
        assert [row[f"n_{name}"] for name in strong_detectors] == [
            sum(s[1] == n for s in spans) for n in range(3)
        ]


def test_job_span_includes_assignment_key_but_only_value_is_masked(spark, tmp_path):
    docs_df = make_documents_df(spark, [(1, f'😀 Token = "{HEX}" secret=short')])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    row = jobs.secret_spans(spark, str(tmp_path)).first()
    assert row.spans == "assign:2:35,hex:11:35"
    assert row.base_sha256 == sha256(row.spans.encode()).hexdigest()
    assert (row.n_assign, row.n_access, row.n_hex) == (1, 0, 1)
    assert mask_secrets(docs_df, mask="#").first().text == '😀 Token = "#" secret=short'

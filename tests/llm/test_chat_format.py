"""Tests that conversations round-trip through formatting and parsing. All turns are synthetic."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256

from minutebars.llm import jobs
from minutebars.llm.__main__ import main
from minutebars.llm.chat_format import (
    END,
    SEPARATOR,
    START,
    format_conversations,
    parse_conversations,
)
from tests.compare import get_physical_plan
from tests.llm.corpora import collect_by_id, with_conflicting_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_FRAGMENTS = [
    START,
    SEPARATOR,
    END,
    "<",
    "|",
    "\\",
    "<\\|",
    "\n",
    "assistant",
    "é😀",
    "%41+",
    "$0",
    " ",
]


def group_sorted_turns(rows):
    turns_by_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_id[conv_id].append((turn is None, turn, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in turns_by_id.items()
    }


def compute_digests(turns):
    loss_text = "".join(text for role, text in turns if role == "assistant")
    return {
        "n_turns": len(turns),
        "turns_sha256": sha256(
            "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        ).hexdigest(),
        "loss_chars": len(loss_text),
        "loss_sha256": sha256(loss_text.encode()).hexdigest(),
    }


def test_merges_consecutive_same_role_turns_into_one_message(spark):
    rows = [
        (1, 2, "assistant", "b"),
        (1, 0, "user", "é <|im_end|>"),
        (1, 1, "assistant", "a"),
    ]
    (row,) = format_conversations(spark.createDataFrame(rows, TURN_SCHEMA)).collect()
    assert row.text == (
        "<|im_start|>user\né <\\|im_end|><|im_end|>\n"
        "<|im_start|>assistant\na<|im_sep|>b<|im_end|>\n"
    )
    assert [row.text.encode()[start:end] for start, end in row.loss_spans] == [
        b"a",
        b"b",
    ]


def test_round_trips_adversarial_null_tied_and_duplicate_turns(spark):
    rng = random.Random(1)

    def generate_adversarial_text():
        return "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randrange(6)))

    def generate_row():
        role = rng.choice(
            ["user", "assistant", "assistant", None, generate_adversarial_text()]
        )
        text = generate_adversarial_text() if rng.random() < 0.9 else None
        return rng.choice([None, *range(60)]), rng.choice([None, *range(6)]), role, text

    rows = [generate_row() for _ in range(600)]
    rows += rows[:50]
    turns_df = with_conflicting_columns(spark.createDataFrame(rows, TURN_SCHEMA))
    parsed = collect_by_id(
        parse_conversations(format_conversations(turns_df)), "conv_id"
    )
    digests = collect_by_id(jobs.chat_digests(turns_df), "conv_id")
    assert parsed.keys() == group_sorted_turns(rows).keys()
    for conv_id, expected in group_sorted_turns(rows).items():
        assert [tuple(turn.values()) for turn in parsed[conv_id]["turns"]] == expected
        assert digests[conv_id] == {
            **compute_digests(expected),
            "formatted_chars": len(parsed[conv_id]["text"]),
        }


def test_handles_very_long_texts_and_conversations(spark):
    rows = [(1, n, ("user", "assistant")[n % 2], f"turn {n}") for n in range(60_000)]
    rows.append((2, 0, "assistant", "<|é" * 500_000))
    digests = collect_by_id(
        jobs.chat_digests(spark.createDataFrame(rows, TURN_SCHEMA)), "conv_id"
    )
    assert all(
        compute_digests(turns).items() <= digests[conv_id].items()
        for conv_id, turns in group_sorted_turns(rows).items()
    )


def test_merges_any_number_of_consecutive_same_role_turns(spark):
    lengths = 1, 2, 32, 33, 34, 65, 100_000
    rows = [
        (length, n, "assistant", str(n)) for length in lengths for n in range(length)
    ]
    rows += [(length, length, "user", "thanks") for length in lengths]
    formatted = collect_by_id(
        format_conversations(spark.createDataFrame(rows, TURN_SCHEMA)), "conv_id"
    )
    for length in lengths:
        body = SEPARATOR.join(map(str, range(length)))
        assert (
            formatted[length]["text"]
            == f"{START}assistant\n{body}{END}{START}user\nthanks{END}"
        )
        assert len(formatted[length]["loss_spans"]) == length


def test_splits_long_conversation_into_parts(spark):
    turns_df = spark.createDataFrame(
        [(1, n, "assistant", str(n)) for n in range(10)], TURN_SCHEMA
    )
    parts = collect_by_id(
        parse_conversations(format_conversations(turns_df, part_turns=4)), "part"
    )
    assert {n: part["loss_text"] for n, part in parts.items()} == {
        0: "0123",
        1: "4567",
        2: "89",
    }


def test_cli_saves_one_text_per_conversation(spark, market_dir, tmp_path):
    main(["chat_texts", market_dir, f"--save={tmp_path}/texts"])
    conv_ids_df = spark.read.parquet(f"{market_dir}/conversations.parquet").select(
        "conv_id"
    )
    assert (
        spark.read.parquet(f"{tmp_path}/texts").count()
        == conv_ids_df.distinct().count()
    )


def test_loss_roles_are_configurable(spark):
    turns_df = spark.createDataFrame(
        [(1, 0, "tool call", "a"), (1, 1, "assistant", "b")], TURN_SCHEMA
    )
    assert (
        parse_conversations(format_conversations(turns_df, ["tool call"]))
        .first()
        .loss_text
        == "a"
    )


def test_empty_input_returns_no_rows(spark):
    assert jobs.chat_digests(spark.createDataFrame([], TURN_SCHEMA)).collect() == []


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark, market_dir):
    plan = get_physical_plan(
        jobs.chat_digests(spark.read.parquet(f"{market_dir}/conversations.parquet"))
    )
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1 and not re.search(
        "Python|Arrow", plan
    )

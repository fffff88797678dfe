r"""Format conversations as training text with a loss mask, and parse them, using native Spark only.

A message is ``<|im_start|>role\ntext<|im_end|>\n``. Consecutive turns with the same role are merged
into one message, separated by ``<|im_sep|>``. Text is escaped by inserting a backslash after every
``<`` that precedes ``|`` or a backslash, which prevents special token injection and is reversible.
Roles are percent-encoded, which leaves typical role names unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebars.llm.columns import indices, let, text_or_empty

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"
TRAINED_ROLES = ("assistant",)

# F.aggregate copies its accumulator array at every step, so merge long same-role runs in chunks.
_MERGE_CHUNK_SIZE = 32


def format_conversations(
    turns: DataFrame,
    trained_roles: Collection[str] = TRAINED_ROLES,
    part_turns: int | None = None,
) -> DataFrame:
    """Return ``conv_id``, ``part``, formatted ``text``, and ``loss_spans`` for ``trained_roles``.

    ``turns`` must have ``conv_id``, ``turn``, ``role`` and ``text``. Each trained turn gets one
    span of zero-based, end-exclusive UTF-8 byte offsets, matching byte-level tokenizers.

    By default, a conversation becomes a single text (part 0) and must fit in one row. Set
    ``part_turns`` to split very long conversations into parts spanning that many turn numbers.

    A null text or role is treated as empty. Null turn numbers sort last, and ties are broken by
    role, then text. Duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form
    one conversation. Other columns are ignored.
    """
    turn = F.struct(
        F.col("turn").isNull(),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        text_or_empty().alias("text"),
    )

    def escape_turn(raw_turn: Column) -> Column:
        return F.struct(
            F.url_encode(raw_turn["role"]).alias("role"),
            F.regexp_replace(raw_turn["text"], r"<(?=[|\\])", r"<\\").alias("text"),
            raw_turn["role"].isin(list(trained_roles)).alias("trained"),
        )

    part = F.floor(F.col("turn") / part_turns) if part_turns else F.lit(0).cast("long")
    segments = F.col("pieces")
    return (
        turns.withColumn("part", part)
        .groupBy("conv_id", "part")
        .agg(
            let(
                F.transform(F.sort_array(F.collect_list(turn)), escape_turn),
                _build_segments,
            ).alias("pieces")
        )
        .withColumns(
            {
                "text": F.array_join(segments["text"], ""),
                "loss_spans": _loss_spans(segments),
            }
        )
        .drop("pieces")
    )


def parse_conversations(formatted_df: DataFrame) -> DataFrame:
    """Parse formatted text, adding ``turns`` (``role``, ``text``) and ``loss_text`` columns.

    ``loss_text`` is the unescaped text of all loss spans, concatenated without a separator.
    """

    def parse_message(message: Column) -> Column:
        role, body = (F.split(message, "\n", 2)[i] for i in (0, 1))
        role = F.url_decode(F.substr(role, F.lit(len(START) + 1)))
        return let(
            role,
            lambda role: _transform_texts(body, lambda text: _make_turn(role, text)),
        )

    def extract_loss_text(text_bytes: Column) -> Column:
        def extract_span(span: Column) -> Column:
            length = span["end"] - span["start"]
            return _unescape(
                F.substr(text_bytes, span["start"] + 1, length).cast("string")
            )

        return F.array_join(F.transform("loss_spans", extract_span), "")

    messages = F.array_remove(F.split("text", re.escape(END)), "")
    return formatted_df.withColumns(
        {
            "turns": F.flatten(F.transform(messages, parse_message)),
            "loss_text": let(F.col("text").cast("binary"), extract_loss_text),
        }
    )


def _make_segment(text: Column | str, trained: Column | bool = False) -> Column:
    return F.struct(F.lit(text).alias("text"), F.lit(trained).alias("trained"))


def _build_segments(turns: Column) -> Column:
    """Build delimiter and text segments from sorted ``turns``, one message per same-role run."""

    def is_message_start(i: Column) -> Column:
        return ~turns[i]["role"].eqNullSafe(F.get(turns, i - 1)["role"])

    def build_messages(starts: Column) -> Column:
        def build_message(start: Column, i: Column) -> Column:
            end = F.coalesce(F.get(starts, i + 1), F.size(turns))
            return _merge_turns(turns, start, end)

        return F.flatten(F.transform(starts, build_message))

    return let(F.filter(indices(F.size(turns)), is_message_start), build_messages)


def _merge_turns(turns: Column, start: Column, end: Column) -> Column:
    """Merge the turns in ``[start, end)`` into the segments of a single message."""
    first_turn = turns[start]
    header = F.concat(F.lit(START), first_turn["role"], F.lit("\n"))

    def append_turn(acc: Column, turn: Column) -> Column:
        return F.concat(
            acc,
            F.array(
                _make_segment(SEPARATOR), _make_segment(turn["text"], turn["trained"])
            ),
        )

    def merge_chunk(chunk_start: Column) -> Column:
        chunk = F.slice(
            turns, chunk_start + 1, F.least(end - chunk_start, F.lit(_MERGE_CHUNK_SIZE))
        )
        empty_segments = F.array().cast("array<struct<text: string, trained: boolean>>")
        return F.aggregate(chunk, empty_segments, append_turn)

    first_segments = F.array(
        _make_segment(header), _make_segment(first_turn["text"], first_turn["trained"])
    )
    remaining_chunks = F.transform(
        F.sequence(start + 1, end, F.lit(_MERGE_CHUNK_SIZE)), merge_chunk
    )
    return F.concat(
        first_segments, F.flatten(remaining_chunks), F.array(_make_segment(END))
    )


def _loss_spans(segments: Column) -> Column:
    """Return the byte spans of the trained segments in the concatenated text.

    End offsets are prefix sums of the segment lengths. A Hillis-Steele scan computes them in
    O(log n) passes, whereas appending one at a time would copy the array for every segment.
    """

    def scan_step(sums: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            sums, lambda x, i: x + F.nvl(F.get(sums, i - stride), F.lit(0))
        )

    def make_span(segment: Column, end: Column) -> Column:
        start = end - F.octet_length(segment["text"])
        return F.when(
            segment["trained"], F.struct(start.alias("start"), end.alias("end"))
        )

    lengths = F.transform(
        segments, lambda segment: F.octet_length(segment["text"]).cast("long")
    )
    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size(segments))))
    return F.array_compact(
        F.zip_with(segments, F.aggregate(steps, lengths, scan_step), make_span)
    )


def _transform_texts(body: Column, func: Callable[[Column], Column]) -> Column:
    return F.transform(F.split(body, re.escape(SEPARATOR)), func)


def _make_turn(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), _unescape(text).alias("text"))


def _unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<\\"), F.lit("<"))

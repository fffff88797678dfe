"""Jobs that run each text operator with production settings on a directory of landed tables.

For operators that output an entire corpus, the job reports counts and digests instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from minutebars.llm import suffix_tree_lm
from minutebars.llm.chat_format import format_conversations, parse_conversations
from minutebars.llm.decontamination import find_leaks
from minutebars.llm.jaccard_join import find_near_duplicate_groups
from minutebars.llm.mixing import plan_mix, round_robin_weights
from minutebars.llm.quality_rules import BASE_RULES, assess_quality
from minutebars.llm.secret_scan import BASE_DETECTORS, find_secrets
from minutebars.llm.substring_dedup import remove_repeated_words
from minutebars.llm.suffix_dedup import remove_repeated_bytes
from minutebars.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from minutebars.sources.landed import read_table

SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model with one in seven documents held out, then score all documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = suffix_tree_lm.train(docs.filter(~held_out))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    stats_cols = held_out.alias("held_out"), "n_tokens", "n_known", train_tokens
    return model.score(docs).select("doc_id", *stats_cols, "base_score", "score")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quality metrics and results. ``base_failed`` flags short or repetitive documents."""
    base_failed = F.arrays_overlap(
        "failed", F.lit([rule.measure for rule in BASE_RULES])
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    result_cols = (
        base_failed.alias("base_failed"),
        "kept",
        F.array_join("failed", ",").alias("failed"),
    )
    return assess_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id", *count_cols, *result_cols
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the lowest ID in its near-duplicate group."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contaminated documents, returning one row per document and matching benchmark item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics after removing byte sequences seen in earlier documents."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        _total_length("removed").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[tuple[str, str, str]] = URL_RULES,
) -> DataFrame:
    """Allow or block each page according to ``rules``, given as (host, path, action) tuples."""
    rule_structs = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    rules_df = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rule_structs))
        .toDF("host", "path", "action")
    )
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules_df)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``; count and hash base detector matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(span_strings, ",")

    base_kinds = [detector.name for detector in BASE_DETECTORS]
    return find_secrets(
        read_table(spark, data_dir, "documents"), whole=base_kinds
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(name)).cast("long").alias(f"n_{name}")
            for name in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics after removing all previously seen passages."""
    return remove_repeated_words(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        _total_length("removed").alias("n_removed"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text with a loss mask."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format and re-parse conversations, then hash the resulting turns and loss text."""
    turn_strings = F.transform(
        "turns", lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text)
    )
    return parse_conversations(format_conversations(turns)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turn_strings, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )


def source_mix(
    spark: SparkSession, data_dir: str, weights: Sequence[float] = SOURCE_WEIGHTS
) -> DataFrame:
    """Report the words sampled per document, with ``weights`` assigned to sources round-robin."""
    return plan_mix(
        read_table(spark, data_dir, "documents"), round_robin_weights(weights)
    ).taken()


def _total_length(spans_col: str) -> Column:
    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans_col, zero, lambda total, span: total + span["end"] - span["start"]
    )

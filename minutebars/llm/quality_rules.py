"""Rule-based quality filtering: a table of thresholds, compiled into one Spark projection.

The measures follow Rae et al., "Scaling language models", 2021. All are built-in row-level
expressions, so the filter needs no shuffle or Python UDF and supports both batch and streaming.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebars.llm.columns import WORD_PATTERN, indices, let, text_or_empty, words

REPEAT_WINDOW = 8

# The most common function words in English, French, German and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he i in is it not of on or she that the they
    this to was we were which will with you
    au aux avec ce dans de des du elle en est et il je la le les ne nous ou par pas pour que qui se
    sur un une vous
    als auch auf das dem den der des die ein eine er es für ich im in ist mit nicht sich sie und von
    wir zu
    al como con de del el en es la las lo los no o para pero por que se su un una y
    """.split())

# Measures available to rules, as (numerator, denominator). Plain counts have no denominator.
MEASURES = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class QualityRule:
    """Inclusive ``low`` and ``high`` bounds on a measure, for texts of at least ``from_words`` words."""

    measure: str
    low: float | None = None
    high: float | None = None
    from_words: int = 0

    def __post_init__(self) -> None:
        if self.measure not in MEASURES:
            raise ValueError(
                f"unknown measure {self.measure!r}; choose from {', '.join(MEASURES)}"
            )
        if self.low is None and self.high is None:
            raise ValueError(f"the rule on {self.measure} has no bound")

    def broken(self, counts: Column) -> Column:
        """Return whether ``counts`` violate the rule. A ratio with a zero denominator always passes."""
        numerator, denominator = MEASURES[self.measure]
        value = (
            F.try_divide(counts[numerator], counts[denominator])
            if denominator
            else counts[numerator]
        )
        bounds = (operator.lt, self.low), (operator.gt, self.high)
        out_of_bounds = reduce(
            operator.or_,
            (op(value, bound) for op, bound in bounds if bound is not None),
        )
        return F.coalesce(out_of_bounds, F.lit(False)) & (
            counts["n_words"] >= self.from_words
        )


BASE_RULES = (
    QualityRule("words", low=20),
    QualityRule("repeated_word_share", high=0.3),
)
RULES = (
    *BASE_RULES,
    QualityRule("word_length", low=2.5, high=12),
    QualityRule("symbols_per_word", high=0.1),
    QualityRule("exclamations_per_word", high=0.3),
    # A short text can lack stop words by chance.
    QualityRule("stop_word_share", low=0.02, from_words=50),
    QualityRule("words_per_line", low=2),
    QualityRule("duplicate_line_share", high=0.5),
    QualityRule("bullet_line_share", high=0.9),
    QualityRule("ellipsis_line_share", high=0.3),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, the counts used by ``MEASURES``, the ``failed`` measures and a ``kept`` flag.

    Each row is evaluated independently on its full text, even with a null or duplicate id. Null
    text has no words, so it counts as too short. Other columns are ignored.
    """
    # A generator keeps the optimizer from copying the whole expression into each column or filter.
    return docs.select(
        "doc_id", F.inline(F.array(verdict(text_or_empty(), rules, stop_words)))
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as ``kept``, preserving all columns."""
    return docs.filter(verdict(text_or_empty(), rules, stop_words)["kept"])


def verdict(
    text: Column, rules: Sequence[QualityRule], stop_words: Collection[str]
) -> Column:
    """Return a struct of the counts for ``text``, the ``failed`` measures and a ``kept`` flag."""
    count_fns = _count_expressions(text, stop_words)

    def compute_counts(parsed: Column) -> Column:
        counts = (
            count_fn(parsed).cast("long").alias(name)
            for name, count_fn in count_fns.items()
        )
        return F.struct(*counts)

    def apply_rules(counts: Column) -> Column:
        violations = F.array(
            *(F.when(rule.broken(counts), rule.measure) for rule in rules)
        )
        failed = F.array_compact(violations.cast("array<string>"))
        columns = (counts[name].alias(name) for name in count_fns)
        return F.struct(
            *columns, failed.alias("failed"), (F.size(failed) == 0).alias("kept")
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        let(F.struct(words(text).alias("words"), lines.alias("lines")), compute_counts),
        apply_rules,
    )


def _count_expressions(
    text: Column, stop_words: Collection[str]
) -> dict[str, Callable[[Column], Column]]:
    """Map each count name to a function of the text's ``words`` and non-blank ``lines``."""

    def count_matching(
        field: str, predicate: Callable[[Column], Column]
    ) -> Callable[[Column], Column]:
        return lambda parsed: F.size(F.filter(parsed[field], predicate))

    return {
        "n_words": lambda parsed: F.size(parsed["words"]),
        "word_chars": lambda parsed: F.length(F.concat_ws("", parsed["words"])),
        "n_symbols": lambda _: F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": lambda parsed: _count_duplicates(parsed["lines"]),
        "n_repeat_words": lambda parsed: _count_repeated_words(parsed["words"]),
        "n_exclamations": lambda _: F.size(F.split(text, "!")) - 1,
        "n_stop_words": count_matching(
            "words", lambda word: F.lower(word).isin(sorted(stop_words))
        ),
        "n_lines": lambda parsed: F.size(parsed["lines"]),
        "n_bullet_lines": count_matching(
            "lines", lambda line: line.rlike(r"^\s*[-*•]\s")
        ),
        "n_ellipsis_lines": count_matching("lines", _ends_with_ellipsis),
    }


def _ends_with_ellipsis(line: Column) -> Column:
    line = F.rtrim(line, F.lit(" \t\r"))
    return line.endswith("...") | line.endswith("…")


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram of ``REPEAT_WINDOW`` words.

    A hash check rules out most texts. N-gram strings are built and sorted only for the rest.
    """
    ngram_starts = indices(F.size(words) - REPEAT_WINDOW + 1)

    def build_ngram(start: Column) -> Column:
        phrase = F.concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW))
        return F.struct(phrase.alias("phrase"), start.alias("start"))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            before, after = (
                F.get(sorted_ngrams, i + step)["phrase"] for step in (-1, 1)
            )
            return (ngram["phrase"] == before) | (ngram["phrase"] == after)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    exact_count = let(
        let(
            F.sort_array(F.transform(ngram_starts, build_ngram)), find_duplicate_starts
        ),
        count_covered,
    )
    return F.when(
        let(_window_hashes(words), _count_duplicates) > 0, exact_count
    ).otherwise(0)


def _window_hashes(words: Column) -> Column:
    """Hash the n-gram starting at each word, using prefix doubling."""

    def extend_hashes(step: int) -> Callable[[Column], Column]:
        return lambda hashes: F.transform(
            hashes,
            lambda prefix_hash, i: F.xxhash64(prefix_hash, F.get(hashes, i + step)),
        )

    hashes, width = F.transform(words, lambda word: F.xxhash64(word)), 1
    while width < REPEAT_WINDOW:
        step = min(width, REPEAT_WINDOW - width)
        hashes, width = let(hashes, extend_hashes(step)), width + step
    return hashes

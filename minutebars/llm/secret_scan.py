"""Credential detection and masking, using only built-in Spark expressions.

Strong matches, such as a password assignment, are always reported. Weak matches, such as a user
name, server address or long random-looking token, are too common to report alone. A credential has
several *parts*, so a weak match is reported only when a complementary part is nearby.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minutebars.llm.columns import let, row_key, text_or_empty
from minutebars.session import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
# Maximum distance in code points between linked parts, which must also start in the same paragraph.
MAX_LINK_DISTANCE = 200
MASK = "[SECRET]"


@dataclass(frozen=True)
class Detector:
    """Detects one kind of credential part from the leftmost non-overlapping matches of ``pattern``.

    Capture ``group`` holds the part and must end the match. Parts shorter than ``min_length`` are
    ignored. Only texts containing one of the ``cues`` are searched, so every match must contain one.
    Detectors without cues can share a ``screen``: a cheaper prefilter regex with no false negatives.
    """

    name: str
    role: str | None
    pattern: str
    group: int = 0
    min_length: int = 1
    weak: bool = False
    cues: Sequence[str] = ("",)
    screen: str | None = None


def _assignment_pattern(name_pattern: str, value_pattern: str) -> str:
    return rf"""((?i:{name_pattern}))["']?\x20*[:=]\x20*["']?({value_pattern})"""


_ASSIGNMENT_OPERATORS = (":", "=")
_NAME_START = "(?<![A-Za-z0-9])"
_ACCOUNT_FIELD_NAMES = (
    "user(?:_?name)?|login|uid|(?:client|account|app|access_?key)_?id"
)
_SECRET_VALUE = _assignment_pattern(
    "password|passwd|secret|token|api_?key", "[A-Za-z0-9+/_.=-]+"
)
_ACCOUNT = _NAME_START + _assignment_pattern(_ACCOUNT_FIELD_NAMES, "[A-Za-z0-9_.@-]+")
_PASSPHRASE = _NAME_START + _assignment_pattern(
    "pwd?|pass(?:phrase)?|pin|key", r"""[^\s"',;]+"""
)
_HOST = _NAME_START + _assignment_pattern(
    "host(?:name)?|server", r"[A-Za-z0-9.-]++(?::[0-9]++|(?!://))"
)
_URL = r"(?<![A-Za-z0-9+.-])[A-Za-z][A-Za-z0-9+.-]*+://[^\s/?#\x22'<>]++"
_URL_PASSWORD = r"://[^\s/:@]++:([^\s/@]++)(?=@)"
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----\s*+([A-Za-z0-9+/=\s]*[A-Za-z0-9+/=])"
)
# These two classes are tested at every character. Java checks an enumerated character class with
# a single table lookup, whereas it tests ranges one by one.
_HEX = f"[{digits}abcdef]"
_BASE64 = f"[{ascii_letters}{digits}+/]"
# A run of 32 or more base64 characters that mixes digits and both cases.
_MIXED_CHARS_LOOKAHEAD = "".join(
    f"(?={_BASE64}*?[{char_range}])" for char_range in ("0-9", "a-z", "A-Z")
)
_OPAQUE_TOKEN = (
    f"(?<!{_BASE64})(?={_BASE64}{{32}}){_MIXED_CHARS_LOOKAHEAD}{_BASE64}++=*"
)
# Skips shorter runs without backtracking, reading each character once.
_LONG_BASE64_RUN = (
    rf"\A(?:{_BASE64}{{0,23}}+[^{ascii_letters}{digits}+/])*+{_BASE64}{{24}}"
)

BASE_DETECTORS = (
    Detector(
        "assign",
        SECRET,
        _SECRET_VALUE,
        group=2,
        min_length=6,
        cues=_ASSIGNMENT_OPERATORS,
    ),
    Detector("access", IDENTIFIER, "AKIA[A-Z0-9]{16,}", cues=("AKIA",)),
    Detector("hex", SECRET, _HEX + "{24,}", screen=_LONG_BASE64_RUN),
)
DETECTORS = (
    *BASE_DETECTORS,
    Detector(
        "private_key",
        SECRET,
        _PRIVATE_KEY,
        group=1,
        min_length=32,
        cues=("PRIVATE KEY",),
    ),
    Detector(
        "account",
        IDENTIFIER,
        _ACCOUNT,
        group=2,
        min_length=3,
        weak=True,
        cues=_ASSIGNMENT_OPERATORS,
    ),
    Detector(
        "passphrase",
        SECRET,
        _PASSPHRASE,
        group=2,
        min_length=4,
        weak=True,
        cues=_ASSIGNMENT_OPERATORS,
    ),
    Detector("opaque", SECRET, _OPAQUE_TOKEN, weak=True, screen=_LONG_BASE64_RUN),
    Detector("url_password", SECRET, _URL_PASSWORD, group=1, weak=True, cues=("://",)),
    Detector("url", ENDPOINT, _URL, weak=True, cues=("://",)),
    Detector(
        "host",
        ENDPOINT,
        _HOST,
        group=2,
        min_length=4,
        weak=True,
        cues=_ASSIGNMENT_OPERATORS,
    ),
)
_PARAGRAPH_BREAK = Detector("blank_line", None, r"\n[\x20\t\r]*+\n")


def find_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    reach: int = MAX_LINK_DISTANCE,
    whole: Sequence[str] = (),
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``: the ``start``, ``kind`` and ``end`` of each finding.

    Spans are zero-based, end-exclusive code point ranges, sorted by start and then by ``detectors``
    order. A weak secret requires an identifier or endpoint within ``reach`` in the same paragraph,
    and a weak identifier or endpoint likewise requires a secret. No text is shuffled.

    A span covers only the credential part, such as an assigned value. For detectors named in
    ``whole`` it covers the full match, including the field name.

    Null text is treated as empty and has no spans. Each row is scanned independently, even with a
    null or duplicate id. Other columns are ignored.
    """
    start = F.col("start") - F.when(
        F.col("kind").isin(*whole), F.col("lead")
    ).otherwise(0)
    spans = F.sort_array(
        F.collect_list(F.struct(start.alias("start"), "rank", "kind", "end"))
    )
    findings = _compute_findings(
        docs.filter(_may_contain_secret(detectors)), detectors, reach
    )
    spans_by_key = findings.groupBy("key").agg(spans.alias("spans"))
    spans = F.transform("spans", lambda span: span.dropFields("rank"))
    scanned = docs.select(row_key().alias("key")).join(spans_by_key, "key", "left")
    return scanned.select("key.doc_id", F.coalesce(spans, F.array()).alias("spans"))


def mask_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    reach: int = MAX_LINK_DISTANCE,
    mask: str = MASK,
) -> DataFrame:
    """Replace each finding in ``text`` with ``mask``, preserving all rows and columns of ``docs``.

    Overlapping or adjacent findings share one mask. Text with no findings, including null, is
    unchanged. Only texts with a strong match or a possible secret are shuffled for the join.
    """
    candidate_docs = materialize(docs.filter(_may_contain_secret(detectors)))
    doc_window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = F.struct(
        F.nvl("masked_to", F.lit(0)).alias("start"), F.col("start").alias("end")
    )
    starts_new_span = F.nvl(F.col("start") > F.col("masked_to"), F.lit(True))
    unmasked_ranges = (
        _compute_findings(candidate_docs, detectors, reach)
        .withColumn("masked_to", prev_max_end)
        .groupBy("key")
        .agg(
            F.collect_list(F.when(starts_new_span, gap)).alias("gaps"),
            F.max("end").alias("tail"),
        )
        .withColumn("gaps", F.sort_array("gaps"))
    )
    text = F.col("row.text")
    segments = F.transform(
        "gaps", lambda span: F.substr(text, span.start + 1, span.end - span.start)
    )
    masked_text = F.array_join(
        F.array_append(segments, F.substr(text, F.col("tail") + 1)), mask
    )
    keyed_docs = candidate_docs.select(
        row_key().alias("key"), F.struct("*").alias("row")
    )
    masked_row = F.col("row").withField("text", F.coalesce(masked_text, text))
    masked_docs = (
        keyed_docs.join(unmasked_ranges, "key", "left")
        .select(masked_row.alias("row"))
        .select("row.*")
    )
    return docs.filter(~_may_contain_secret(detectors)).union(masked_docs)


def _may_contain_secret(detectors: Sequence[Detector]) -> Column:
    """Build a prefilter predicate: a text needs a strong match or a secret to have any findings."""
    primary_detectors = (d for d in detectors if not d.weak or d.role == SECRET)
    checks = dict.fromkeys(
        (tuple(d.cues), d.screen or d.pattern) for d in primary_detectors
    )
    return reduce(
        operator.or_,
        (_matches_cues_and_pattern(text_or_empty(), *check) for check in checks),
        F.lit(False),
    )


def _matches_cues_and_pattern(
    text: Column, cues: Sequence[str], pattern: str
) -> Column:
    return reduce(operator.or_, (text.contains(cue) for cue in cues)) & text.rlike(
        pattern
    )


def _compute_findings(
    docs: DataFrame, detectors: Sequence[Detector], reach: int
) -> DataFrame:
    """Return strong matches, plus weak matches linked to a complementary part by an interval join.

    The join uses bins of width ``reach``. Matches from one detector never overlap, so each bin
    stays small regardless of how many matches a text has.
    """
    if reach < 1:
        raise ValueError("reach must be positive")
    candidates = materialize(_extract_candidates(docs, detectors))
    is_secret = F.col("role") == SECRET

    def explode_bins(margin: int) -> Column:
        low = F.col("start") - margin
        high = F.col("end") + margin
        return F.explode(F.sequence(F.floor(low / reach), F.floor(high / reach))).alias(
            "cell"
        )

    weak_matches = candidates.filter("weak").select(
        "*", (~is_secret).alias("secret"), explode_bins(reach)
    )
    other_span = F.struct("start", "end").alias("other")
    all_matches = candidates.select(
        "key", "scope", is_secret.alias("secret"), other_span, explode_bins(0)
    )
    is_nearby = (
        F.greatest("start", "other.start") - F.least("end", "other.end") <= reach
    )
    # A span matched by two detectors must not link to itself.
    spans_differ = F.struct("start", "end") != F.col("other")
    linked = weak_matches.join(all_matches, ["key", "scope", "cell", "secret"]).filter(
        is_nearby & spans_differ
    )
    columns = "key", "start", "rank", "kind", "end", "lead"
    return (
        candidates.filter(~F.col("weak"))
        .select(*columns)
        .union(linked.select(*columns).distinct())
    )


def _extract_candidates(docs: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Extract each candidate match with its span and paragraph index (``scope``).

    Spark's regex extraction does not return offsets, so each end offset is computed as the running
    sum of the lengths of the matches and the gaps between them.
    """
    text = text_or_empty()
    all_detectors = (*detectors, _PARAGRAPH_BREAK)
    *match_arrays, breaks = (
        _matches(text, d, rank) for rank, d in enumerate(all_detectors)
    )
    matches = let(
        F.concat(*match_arrays),
        lambda arr: F.when(F.size(arr) > 0, F.concat(arr, breaks)),
    )
    match_rows = (
        docs.select(row_key().alias("key"), F.inline(matches))
        .repartition("key")
        .distinct()
    )

    def get_detector_attr(attribute: str) -> Column:
        return F.array(*(F.lit(getattr(d, attribute)) for d in all_detectors))[
            F.col("rank")
        ]

    detector_window = Window.partitionBy("key", "rank").orderBy("number")
    doc_window = Window.partitionBy("key").orderBy("start")
    return (
        match_rows.withColumn("kind", get_detector_attr("name"))
        .withColumns(
            {"role": get_detector_attr("role"), "weak": get_detector_attr("weak")}
        )
        .withColumn("end", F.sum("advance").over(detector_window))
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("scope", F.count_if(F.col("role").isNull()).over(doc_window))
        .filter(
            F.col("role").isNotNull()
            & (F.col("length") >= get_detector_attr("min_length"))
        )
        .select("key", "scope", "start", "end", "lead", "rank", "kind", "role", "weak")
    )


def _matches(text: Column, detector: Detector, rank: int) -> Column:
    """Return each match's end relative to the previous match's end, and its group's offset and length."""

    def extract_group(group: int) -> Column:
        return F.regexp_extract_all(text, F.lit(detector.pattern), group)

    def measure_match(match: Column, index: Column) -> Column:
        return F.struct(
            F.lit(rank).alias("rank"),
            index.alias("number"),
            (F.length(match["gap"]) + F.length(match["whole"])).alias("advance"),
            (F.length(match["whole"]) - F.length(match["part"])).alias("lead"),
            F.length(match["part"]).alias("length"),
        )

    gaps = F.split(text, detector.pattern).alias("gap")
    matches = F.arrays_zip(
        gaps,
        extract_group(0).alias("whole"),
        extract_group(detector.group).alias("part"),
    )
    matches = F.filter(matches, lambda match: match["whole"].isNotNull())
    result = F.when(
        _matches_cues_and_pattern(text, detector.cues, detector.pattern),
        F.transform(matches, measure_match),
    )
    return result.otherwise(F.array())

"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit(""))


def select_doc_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` (empty if null) to avoid column name collisions."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def row_key() -> Column:
    """Build a key that distinguishes documents with null or equal IDs. Duplicate rows share it."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), _text_hash().alias("text_hash")
    )


def _text_hash() -> Column:
    return F.xxhash64(text_or_empty())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it.

    Spark does not eliminate common subexpressions in array lambdas and recomputes them per element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def indices(count: Column) -> Column:
    """Return the integers in ``[0, count)``. Plain ``sequence`` would give ``[0, -1]`` for 0."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())

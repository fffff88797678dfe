"""Builders for small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Row = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    block bucket key row size count start end kept failed words rank kind range action host path
    pool number offset order chunk slot shard spans gaps tail group twins component_id a.b
""".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "  padded\tWORDS \n",
    "no\u00a0break\u2003and\x1c\x85other spaces",
    "nul\x00inside É é 😀 İ ß",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def generate_text(rng: random.Random, count: int) -> str:
    """Generate ``count`` words. About a third are stop words, and the rest rarely repeat."""

    def generate_word() -> str:
        if rng.random() < 1 / 3:
            return rng.choice(["the", "of", "and", "to", "in"])
        return "".join(rng.choices("ghiklmnoprstuéñ", k=rng.randint(3, 11)))

    return " ".join(generate_word() for _ in range(count))


def apply_random_edits(rng: random.Random, text: str, edit_count: int) -> str:
    """Apply ``edit_count`` random word replacements, insertions or deletions to ``text``."""
    words = text.split()
    for _ in range(edit_count):
        index, (delete_count, insert_count) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[index : index + delete_count] = [
            f"x{rng.randrange(10**9)}"
        ] * insert_count
    return " ".join(words)


def generate_overlapping_corpus(seed: int, count: int = 120) -> list[Row]:
    """Generate duplicate, near-duplicate, spliced, repetitive and edge-case texts with random IDs."""
    rng = random.Random(seed)
    texts = [generate_text(rng, rng.randint(30, 150)) for _ in range(10)]
    boilerplate = generate_text(rng, 30)

    def sample_excerpt() -> str:
        words = rng.choice(texts).split()
        start = rng.randrange(len(words))
        return " ".join(words[start : start + rng.randint(10, 90)])

    text_factories = [
        lambda: rng.choice(texts),
        lambda: apply_random_edits(
            rng, f"{rng.choice(texts)} a b c", rng.randint(1, 3)
        ),
        lambda: "\n".join(sample_excerpt() for _ in range(3)),
        lambda: f"{generate_text(rng, rng.randint(1, 6))} {boilerplate} {generate_text(rng, rng.randint(1, 6))}",
        lambda: " ".join([generate_text(rng, rng.randint(1, 25))] * rng.randint(2, 30)),
        lambda: " ".join(rng.choices("ab", k=200)),
    ]
    while len(texts) < count:
        texts.append(rng.choice(text_factories)())
    texts += EDGE_CASE_TEXTS * 2 + ["a" * 300, "a" * 400, "w " * 90, "w " * 20]
    return list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts, strict=True))


def make_documents_df(
    spark: SparkSession, rows: Iterable[Row], partitions: int = 3
) -> DataFrame:
    ids, texts = list(zip(*rows, strict=True)) or ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("other") for name in CONFLICTING_COLUMNS})


def collect_by_id(df: DataFrame, key_column: str = "doc_id") -> dict[int | None, dict]:
    """Collect rows into a dict keyed by ``key_column``, asserting that the keys are unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {row.pop(key_column): row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def runs(positions: Iterable[int]) -> list[dict[str, int]]:
    """Merge consecutive ``positions`` into maximal half-open spans."""
    spans = []
    for position in sorted(positions):
        if spans and spans[-1]["end"] == position:
            spans[-1]["end"] += 1
        else:
            spans.append({"start": position, "end": position + 1})
    return spans

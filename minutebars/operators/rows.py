"""Generic DataFrame helpers for deduplication, joins, query planning and column names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from minutebars.session import materialize

MAX_BROADCAST_ROWS = 500_000
_NUM_SALT_BUCKETS = 64


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order``. Rows that tie must be exact duplicates.

    Uses an aggregate rather than a window, so each task reduces a hot key to one row before the
    shuffle. With a single order column, numeric rows can still use a hash aggregate.
    """
    value_columns = [name for name in rows.columns if name not in keys]
    if len(order) == 1:
        latest_values = [F.max_by(name, order[0]).alias(name) for name in value_columns]
        return rows.groupBy(*keys).agg(*latest_values).select(*rows.columns)
    record = F.struct(*order, *(name for name in value_columns if name not in order))
    latest_records = rows.groupBy(*keys).agg(F.max(record).alias("winner"))
    return latest_records.select(*keys, "winner.*").select(*rows.columns)


def join_skewed(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``lookup`` table grouped by ``keys``.

    Adaptive query execution broadcasts a table that is small at runtime, and otherwise splits skewed
    partitions across tasks. It does neither if that would add a shuffle, as happens when the join
    shares its partitioning with an adjacent operator. The partitioning is therefore hidden from the
    planner both before and after the join.
    """
    joined = rows.join(_hide_partitioning(lookup, keys), list(keys), how)
    return _hide_partitioning(joined, keys)


def _hide_partitioning(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pass ``keys`` unchanged through a generator so the planner treats them as new columns."""
    value_columns = (name for name in rows.columns if name not in keys)
    return rows.select(F.inline(F.array(F.struct(*keys))), *value_columns)


def broadcast_join_by_day(
    rows: DataFrame, daily_stats: DataFrame, date_column: str, how: str = "inner"
) -> DataFrame:
    """Broadcast join ``daily_stats`` to ``rows``. Its size is bounded by the number of dates."""
    return rows.join(F.broadcast(daily_stats), date_column, how)


def join_by_day(
    rows: DataFrame,
    lookup: DataFrame,
    date_column: str,
    how: str = "inner",
    most: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with several narrow rows per date, avoiding one task per date.

    The lookup table is broadcast if its row count does not exceed ``most``. Otherwise the join key
    is salted to spread each date across tasks, and the lookup rows are replicated for every salt.
    """
    lookup = materialize(lookup)
    if lookup.count() <= most:
        return rows.join(F.broadcast(lookup), date_column, how)
    salted = rows.withColumn(
        "_salt", F.pmod(F.hash(*rows.columns), F.lit(_NUM_SALT_BUCKETS))
    )
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALT_BUCKETS - 1)))
    )
    return salted.join(
        replicated.hint("shuffle_hash"), [date_column, "_salt"], how
    ).drop("_salt")


def evaluate_once(rows: DataFrame) -> DataFrame:
    """Add an optimization barrier that keeps downstream operators from merging into upstream ones.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which repeats
    an expensive parse for every reference. It also specializes an aggregate for each consumer, which
    prevents shuffle reuse. It does neither across a generator. The rows are unchanged.
    """
    return rows.select(F.inline(F.array(F.struct(*rows.columns))))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty and can prune from unions and joins."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(1).select(*null_columns).limit(0)


def lowercase_columns(rows: DataFrame) -> DataFrame:
    """Lowercase all column names, raising ``ValueError`` if any would collide."""
    names = [name.lower() for name in rows.columns]
    if len(set(names)) < len(names):
        raise ValueError(f"column names differ only in case: {rows.columns}")
    return rows.toDF(*names)

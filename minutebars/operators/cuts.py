"""Skew-aware chunking for ordered calculations on rows with unbounded density over time.

A week of minute bars always fits in one task, but an hour of a symbol's trades may not: all trades
in an auction share one timestamp. Rows are chunked by hour, and hot hours are split further.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebars.functions.clock import MICROS_PER_MINUTE
from minutebars.session import materialize

# The sample is capped at twice this many per task, so 20,000 tasks broadcast under 20 MB of splits.
SPLITS_PER_TASK = 10
# An hour with fewer sampled split points than this is well under one task's share of the rows.
HOT_HOUR_SPLIT_THRESHOLD = 3


def _with_hour_and_sort_key(df: DataFrame, micros: Column, tie: Column) -> DataFrame:
    sort_key = F.struct(micros.alias("micros"), tie.alias("tie"))
    return df.withColumns(
        {"_hour": F.floor(micros / (60 * MICROS_PER_MINUTE)), "_place": sort_key}
    )


@dataclass(frozen=True)
class Cuts:
    """Split points for each ``key``'s hot hours, for rows ordered by ``micros`` and ``tie``."""

    key: str
    micros: Column
    tie: Column
    table: DataFrame
    most_per_hour: int

    @classmethod
    def drawn_from(
        cls, df: DataFrame, micros: Column, tie: Column, key: str = "symbol"
    ) -> Cuts:
        """Build a splitter from a random sample, so split points concentrate where rows are dense.

        The sample only affects load balancing. Any split points give the same results, so ``df``
        may be a cheaper approximation of the real input, such as the same table before cleaning.
        """
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        sample_size = SPLITS_PER_TASK * num_partitions
        sampled = df.sample(sample_size / max(df.count(), sample_size), seed=0).limit(
            2 * sample_size
        )
        splits = materialize(
            _with_hour_and_sort_key(sampled, micros, tie)
            .groupBy(key, "_hour")
            .agg(F.sort_array(F.collect_set("_place")).alias("_cuts"))
            .filter(F.size("_cuts") >= HOT_HOUR_SPLIT_THRESHOLD)
        )
        return cls(
            key, micros, tie, splits, splits.agg(F.max(F.size("_cuts"))).first()[0] or 0
        )

    def with_chunk(self, df: DataFrame) -> DataFrame:
        """Add a ``chunk`` number that is non-decreasing in each key's sort order.

        A binary search counts the split points in a row's hour that are at or before its sort key.
        """
        df = _with_hour_and_sort_key(df, self.micros, self.tie).withColumn(
            "_part", F.lit(0)
        )
        if self.most_per_hour:
            df = df.join(F.broadcast(self.table), [self.key, "_hour"], "left")
        for bit in reversed(range(self.most_per_hour.bit_length())):
            candidate = F.col("_part") + 2**bit
            split_reached = F.get("_cuts", candidate - 1) <= F.col("_place")
            df = df.withColumn(
                "_part", F.when(split_reached, candidate).otherwise(F.col("_part"))
            )
        chunk = F.col("_hour") * (self.most_per_hour + 1) + F.col("_part")
        return df.withColumn("chunk", chunk).drop("_hour", "_place", "_cuts", "_part")

"""Single-writer Parquet tables that support overwrite, append and merge.

Parquet has no ``MERGE``, so a merge uses a join to find the partitions that contain changed rows
and overwrites only those.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from minutebars.functions.numbers import any_of
from minutebars.operators.rows import latest_per_key, create_empty_df
from minutebars.session import cached
from minutebars.sources.files import Folder
from minutebars.sources.layout import (
    DAY_COLUMN,
    LOAD_ID_COLUMN,
    MINUTE_COLUMN,
    TableLayout,
)
from minutebars.sources.staging import StagedCommit, write_partitions

# Load ID assigned to day partitions that have been overwritten or compacted.
BASE_LOAD_ID = "base"
# About a trading day of appends.
MAX_FILES = 500

# Maximum number of ranges in a batch's time filter. Using several keeps outliers from widening a scan.
_NUM_TIME_RANGES = 16

# Reduces a DataFrame to one row per key, given the key columns.
MergeFunction = Callable[[DataFrame, Sequence[str]], DataFrame]


def save(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the unpartitioned table at ``path`` with ``df`` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class Table:
    """A Parquet table at ``path``, optionally registered in the catalog as ``catalog_name``."""

    path: str
    layout: TableLayout
    catalog_name: str | None = None

    def is_empty(self, spark: SparkSession) -> bool:
        """Return True if no data has been written yet."""
        return not Folder(spark, self.path).has("[^_.]*")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows, excluding internal metadata columns."""
        return self._scan_days(spark, None).select(*self.layout.shown)

    def stored(
        self, spark: SparkSession, days: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the rows for ``days`` (all days by default), including hidden columns."""
        return self._scan_days(spark, days).select(*self.layout.schema.names)

    def days(self, spark: SparkSession) -> list[str]:
        """List the table's day partitions."""
        return Folder(spark, self.path).values(DAY_COLUMN)

    def days_of(self, df: DataFrame) -> list[str] | None:
        """Return the distinct days in ``df``, or None if the table is unpartitioned."""
        return self._extent(df)[0]

    def stored_near(self, df: DataFrame) -> DataFrame:
        """Read existing rows in time ranges that cover ``df``, skipping files outside them."""
        days, time_filter = self._extent(df)
        return self._scan_days(df.sparkSession, days).filter(time_filter)

    def read_stream(self, spark: SparkSession, batch_bytes: int) -> DataFrame:
        """Stream the output of ``append_stream`` in micro-batches of about ``batch_bytes``."""
        reader = spark.readStream.schema(self.layout.stored_schema)
        return reader.option("maxBytesPerTrigger", batch_bytes).parquet(self.path)

    def append_stream(self, stream: DataFrame) -> DataStreamWriter:
        """Return a writer that appends a stream exactly once, using Spark's file sink commit log."""
        writer = self.layout.for_storage(stream).writeStream.format("parquet")
        return writer.option("path", self.path).partitionBy(*self.layout.partitions)

    def append_new(self, df: DataFrame) -> None:
        """Append rows whose key is not in the table yet. Existing files are never rewritten."""
        if self.is_empty(df.sparkSession):
            write_partitions(df, self.path, self.layout, "append")
            return
        with cached(df):
            existing_keys = self.stored_near(df).select(
                F.struct(*self.layout.key).alias("_key")
            )
            new_df = df.join(
                existing_keys, F.struct(*self.layout.key) == F.col("_key"), "left_anti"
            )
            write_partitions(new_df, self.path, self.layout, "append")

    def new_in_load(self, df: DataFrame, load_id: str) -> DataFrame:
        """Return rows whose key no other load has written. A retried load gets the same result."""
        self._settled_staging(df.sparkSession)
        if self.is_empty(df.sparkSession):
            return df
        other_loads_df = self.stored_near(df).filter(F.col(LOAD_ID_COLUMN) != load_id)
        return df.join(other_loads_df, list(self.layout.key), "left_anti")

    def put_load(self, df: DataFrame, load_id: str) -> None:
        """Write ``df``, overwriting any earlier attempt at the same load. Its keys must be new."""
        write_partitions(
            _with_load_id(df, load_id), self.path, self.layout, "overwrite"
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``, which must not be derived from this table."""
        self._settled_staging(df.sparkSession)
        write_partitions(
            _with_load_id(df, BASE_LOAD_ID),
            self.path,
            self.layout,
            "overwrite",
            "static",
        )
        self._sync_catalog(df.sparkSession)

    def seed(self, df: DataFrame) -> None:
        """Seed the table with ``df``, unless an earlier run has already finished seeding it."""
        parent, _, name = self.path.rpartition("/")
        parent_dir = Folder(df.sparkSession, parent)
        if not parent_dir.has(f"_{name}_seeded"):
            self.replace(df)
            parent_dir.mark(f"_{name}_seeded")
        self._settled_staging(df.sparkSession)

    def upsert(self, df: DataFrame, load_id: str | None = None) -> None:
        """Idempotently upsert ``df``, replacing older versions of each key."""
        if self.layout.version:
            keep_latest = partial(latest_per_key, order=self.layout.version)
            self.merge(self.layout.winners(df), keep_latest, load_id)
        else:
            self.append_new(self.layout.winners(df))

    def merge(
        self, df: DataFrame, merge_fn: MergeFunction, load_id: str | None = None
    ) -> None:
        """Merge ``df`` (one row per key), inserting new keys and applying ``merge_fn`` to matches.

        If ``merge_fn`` is additive, a load must not be merged twice: pass a ``load_id`` and check
        ``has_applied`` first. The latest load can then be retried if it was interrupted.
        """
        spark = df.sparkSession
        df = df.select(*self.layout.schema.names)
        staging = self._settled_staging(spark)
        if self.layout.by_load:
            self._merge_by_load(df, merge_fn, load_id or str(uuid.uuid4()), staging)
        elif self.is_empty(spark):
            self.rewrite(df, load_id=load_id)
        else:
            with cached(df):
                days = self.days_of(df)
                merged_df = merge_fn(
                    self.stored(spark, days).union(df), self.layout.key
                )
                self.rewrite(merged_df, days, load_id)

    def rewrite(
        self,
        df: DataFrame,
        days: Sequence[str] | None = None,
        load_id: str | None = None,
    ) -> None:
        """Overwrite ``days`` (all by default) with ``df``, which may be derived from this table."""
        spark = df.sparkSession
        staging = self._settled_staging(spark)
        if load_id is None and self.is_empty(spark):
            self.replace(df)
            return
        staged_df = staging.hold(_with_load_id(df, BASE_LOAD_ID))
        days_to_clear = {day for day in self.days(spark) if days is None or day in days}
        if days_to_clear and not self.layout.by_load:
            days_to_clear -= set(self.days_of(staged_df))
        staging.commit(load_id or str(uuid.uuid4()), days_to_clear)
        self._sync_catalog(spark)

    def compact(
        self, spark: SparkSession, before: date, open_load: str = ""
    ) -> list[str]:
        """Compact each day earlier than ``before`` into one load and return the compacted days.

        A later correction rewrites the whole day, so exclude days that are still corrected often.
        Days that contain ``open_load`` are skipped, because that load may still be retried.
        """
        self._settled_staging(spark)
        table_dir = Folder(spark, self.path)
        past_days = (day for day in self.days(spark) if day < before.isoformat())
        loads_by_day = {
            day: table_dir.values(f"{DAY_COLUMN}={day}/{LOAD_ID_COLUMN}")
            for day in past_days
        }
        days_to_compact = [
            day
            for day, loads in loads_by_day.items()
            if len(loads) > 1 and open_load not in loads
        ]
        if days_to_compact:
            self.rewrite(self.stored(spark, days_to_compact), days_to_compact)
        return days_to_compact

    def gather_files(self, spark: SparkSession, most: int = MAX_FILES) -> None:
        """Compact a small unpartitioned table once it has more than ``most`` data files."""
        self._settled_staging(spark)
        if Folder(spark, self.path).count("part-*") > most:
            self.rewrite(self.stored(spark).hint("rebalance"))

    def has_applied(self, spark: SparkSession, load_id: str) -> bool:
        """Return True if ``load_id`` was the last load to modify existing rows."""
        return self._settled_staging(spark).has_applied(load_id)

    def _merge_by_load(
        self,
        df: DataFrame,
        merge_fn: MergeFunction,
        load_id: str,
        staging: StagedCommit,
    ) -> None:
        """Write new keys to this load's partitions and rewrite only partitions with matching keys.

        An earlier attempt at this load is overwritten without being read, to avoid double counting.
        """
        spark = df.sparkSession
        key = list(self.layout.key)
        if self.is_empty(spark):
            self.put_load(df, load_id)
            self._register(spark, [(day, load_id) for day in self.days(spark)])
            return
        with cached(df):
            days, time_filter = self._extent(df)
            existing_df = self._scan_days(spark, days).filter(
                time_filter & (F.col(LOAD_ID_COLUMN) != load_id)
            )
            matched_df = existing_df.join(df, key, "left_semi").select(
                F.col(DAY_COLUMN).cast("string"), LOAD_ID_COLUMN
            )
            partitions = matched_df.distinct().collect()
            if partitions:
                target_df = self._scan(
                    spark,
                    [f"{self.path}/{_partition_path(*part)}" for part in partitions],
                )
                source_df = df.join(
                    target_df.select(*key, LOAD_ID_COLUMN), key, "left"
                ).fillna({LOAD_ID_COLUMN: load_id})
                combined_df = target_df.select(*source_df.columns).union(source_df)
                staging.hold(merge_fn(combined_df, [*key, LOAD_ID_COLUMN]))
                staging.commit(load_id)
            else:
                self.put_load(df, load_id)
        self._register(spark, [(day, load_id) for day in days])

    def _extent(self, df: DataFrame) -> tuple[list[str] | None, Column]:
        """Return the days in ``df`` and a filter covering its minutes. Collects one row per hour."""
        if not self.layout.partitions:
            return None, F.lit(True)
        minute = self.layout.minute()
        hours = (
            df.groupBy(self.layout.day().alias(DAY_COLUMN), F.floor(minute / 60))
            .agg(F.min(minute).alias("first"), F.max(minute).alias("last"))
            .select("first", "last", F.col(DAY_COLUMN).cast("string"))
        )
        hours = sorted(hours.dropna().collect())
        if not hours:
            return [], F.lit(False)
        gaps = [(earlier.last, later.first) for earlier, later in pairwise(hours)]
        largest_gaps = sorted(
            sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _NUM_TIME_RANGES - 1]
        )
        bounds = [
            hours[0].first,
            *(bound for gap in largest_gaps for bound in gap),
            hours[-1].last,
        ]
        time_filter = any_of(
            map(F.col(MINUTE_COLUMN).between, bounds[::2], bounds[1::2])
        )
        return (
            sorted({hour[DAY_COLUMN] for hour in hours}),
            time_filter | F.col(MINUTE_COLUMN).isNull(),
        )

    def _settled_staging(self, spark: SparkSession) -> StagedCommit:
        """Complete any commit interrupted by a crash and return the table's staging area."""
        staging = StagedCommit(spark, self.path, self.layout)
        staging.finish()
        return staging

    def _scan_days(self, spark: SparkSession, days: Sequence[str] | None) -> DataFrame:
        """Read day partitions by path rather than by filter, to avoid listing the whole table."""
        if days is None:
            return self._scan(spark, [] if self.is_empty(spark) else [self.path])
        existing_days = sorted(set(days).intersection(self.days(spark)))
        return self._scan(
            spark, [f"{self.path}/{DAY_COLUMN}={day}" for day in existing_days]
        )

    def _scan(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        schema = self.layout.stored_schema
        if not paths:
            return create_empty_df(spark, schema)
        return spark.read.schema(schema).option("basePath", self.path).parquet(*paths)

    def _sync_catalog(self, spark: SparkSession) -> None:
        if self.catalog_name and self.layout.partitions:
            spark.sql(f"REPAIR TABLE {self.catalog_name} SYNC PARTITIONS")

    def _register(
        self, spark: SparkSession, partitions: Sequence[tuple[str, str]]
    ) -> None:
        """Add the given partitions to the catalog if they exist, without listing the whole table."""
        if self.catalog_name is None:
            return
        table_dir = Folder(spark, self.path)
        clauses = [
            f"PARTITION ({DAY_COLUMN} = '{day}', {LOAD_ID_COLUMN} = '{load_id}')"
            for day, load_id in partitions
            if table_dir.has(_partition_path(day, load_id))
        ]
        if clauses:
            spark.sql(
                f"ALTER TABLE {self.catalog_name} ADD IF NOT EXISTS {' '.join(clauses)}"
            )


def _with_load_id(df: DataFrame, load_id: str) -> DataFrame:
    return df.withColumn(LOAD_ID_COLUMN, F.lit(load_id))


def _partition_path(day: str, load_id: str) -> str:
    return f"{DAY_COLUMN}={day}/{LOAD_ID_COLUMN}={load_id}"

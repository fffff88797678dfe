"""Table storage layout: schema, key and partitioning."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from minutebars.functions.clock import MICROS_PER_MINUTE, ntz_to_micros, local_date
from minutebars.operators.rows import latest_per_key
from minutebars.schemas import DATE, TIMESTAMP, LONG, STRING, struct

DAY_COLUMN = "trade_date"
LOAD_ID_COLUMN = "load_id"
# Parquet readers skip files using min/max statistics for numeric columns, but not for timestamps.
MINUTE_COLUMN = "epoch_minute"


@dataclass(frozen=True)
class TableLayout:
    """The storage layout of a table.

    Attributes:
        schema: The stored columns, excluding those used only for partitioning.
        key: The columns that uniquely identify a row.
        version: The ordering columns used to select the latest row per key. If empty, rows with
            the same key must be identical.
        hidden: Metadata columns that are not exposed to readers.
        partition_time: The time column used to derive the date partition and the epoch minute.
        by_load: Whether each date has a subpartition for every load that inserted new keys, so
            that a correction rewrites one load's rows rather than the whole day.
    """

    schema: StructType
    key: Sequence[str] = ()
    version: Sequence[str] = ()
    hidden: Sequence[str] = ()
    partition_time: str | None = None
    by_load: bool = False

    def __post_init__(self) -> None:
        if self.by_load and not (self.key and self.partition_time):
            raise ValueError(
                "a table that is kept by load needs a key and a partition time"
            )

    @property
    def shown(self) -> list[str]:
        """The columns exposed to readers."""
        return [name for name in self.schema.names if name not in self.hidden]

    @property
    def partitions(self) -> list[str]:
        """The partition columns, outermost first."""
        if self.partition_time is None:
            return []
        return [DAY_COLUMN, LOAD_ID_COLUMN] if self.by_load else [DAY_COLUMN]

    @property
    def stored_schema(self) -> StructType:
        """The schema, plus the epoch minute and partition columns if the table is partitioned."""
        types = {MINUTE_COLUMN: LONG, DAY_COLUMN: DATE, LOAD_ID_COLUMN: STRING}
        derived_columns = [MINUTE_COLUMN, *self.partitions] if self.partitions else []
        extra_fields = {
            name: types[name]
            for name in derived_columns
            if name not in self.schema.names
        }
        return struct(self.schema, **extra_fields)

    def day(self) -> Column:
        """Return the partition date expression. Time zone-aware timestamps use their UTC date."""
        time_col = F.col(self.partition_time)
        is_tz_aware = self.schema[self.partition_time].dataType == TIMESTAMP
        return local_date(time_col, "UTC") if is_tz_aware else time_col.cast("date")

    def minute(self) -> Column:
        """Return an expression for the partition time in whole minutes since the Unix epoch."""
        time_col = F.col(self.partition_time)
        is_tz_aware = self.schema[self.partition_time].dataType == TIMESTAMP
        micros = (
            F.unix_micros(time_col)
            if is_tz_aware
            else ntz_to_micros(time_col.cast("timestamp_ntz"))
        )
        return F.floor(micros / MICROS_PER_MINUTE)

    def completed(self, df: DataFrame) -> DataFrame:
        """Add any hidden columns missing from ``df`` as typed nulls."""
        missing_fields = (
            self.schema[name] for name in self.hidden if name not in df.columns
        )
        return df.select(
            "*", *(F.lit(None).cast(f.dataType).alias(f.name) for f in missing_fields)
        )

    def for_storage(self, df: DataFrame) -> DataFrame:
        """Add the derived columns to ``df`` and select exactly the columns of ``stored_schema``."""
        if self.partition_time:
            df = df.withColumns({MINUTE_COLUMN: self.minute(), DAY_COLUMN: self.day()})
        return self.completed(df).select(*self.stored_schema.names)

    def winners(self, df: DataFrame) -> DataFrame:
        """Deduplicate ``df`` by key, keeping the latest row if the table has version columns."""
        df = self.completed(df).select(*self.schema.names)
        if self.version:
            return latest_per_key(df, self.key, self.version)
        return df.dropDuplicates(list(self.key))

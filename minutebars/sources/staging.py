"""Crash-safe partition overwrites for Parquet tables.

Spark overwrites a partition by deleting it and moving the new one in. If the new rows were derived
from the old ones, a crash between those steps leaves nothing to recompute them from. The new rows
are therefore staged next to the table first, so copying them into it can be retried safely.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from minutebars.operators.rows import create_empty_df
from minutebars.sources.files import Folder
from minutebars.sources.layout import DAY_COLUMN, TableLayout


def write_partitions(
    rows: DataFrame,
    path: str,
    layout: TableLayout,
    mode: str,
    overwriting: str = "dynamic",
) -> None:
    """Write ``rows``, rebalancing so small partitions get one file and large ones many tasks."""
    output_df = layout.for_storage(rows)
    if layout.partitions:
        output_df = output_df.hint("rebalance", *layout.partitions)
    writer = output_df.write.mode(mode).option("partitionOverwriteMode", overwriting)
    writer.partitionBy(*layout.partitions).parquet(path)


class StagedCommit:
    """The latest staged commit to the table at ``table_path``. Marker files track its progress."""

    def __init__(
        self, spark: SparkSession, table_path: str, layout: TableLayout
    ) -> None:
        self._spark = spark
        self._table_path = table_path
        self._layout = layout
        self._path = f"{table_path}_staging"
        self._markers = Folder(spark, self._path)

    def hold(self, rows: DataFrame) -> DataFrame:
        """Write the new partition contents to the staging directory and return the staged rows."""
        self._layout.for_storage(rows).write.mode("overwrite").parquet(self._path)
        return self._held()

    def commit(self, load_id: str, days_to_clear: Iterable[str] = ()) -> None:
        """Truncate the partitions for ``days_to_clear``, then apply the staged overwrite."""
        for day in days_to_clear:
            self._markers.mark(f"_cleared={day}")
        self._markers.mark(f"_pending={load_id}")
        self.finish()

    def finish(self) -> None:
        """Apply any commit still marked as pending. This operation is idempotent."""
        for load_id in self._markers.values("_pending"):
            for day in self._markers.values("_cleared"):
                self._clear(day)
            write_partitions(self._held(), self._table_path, self._layout, "overwrite")
            self._markers.rename(f"_pending={load_id}", f"_applied={load_id}")

    def has_applied(self, load_id: str) -> bool:
        """Return whether the latest commit belongs to ``load_id`` and has completed."""
        return load_id in self._markers.values("_applied")

    def _held(self) -> DataFrame:
        return self._spark.read.schema(self._layout.stored_schema).parquet(self._path)

    def _clear(self, day: str) -> None:
        empty_df = create_empty_df(self._spark, self._layout.stored_schema).drop(
            DAY_COLUMN
        )
        writer = empty_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy(*self._layout.partitions[1:]).parquet(
            f"{self._table_path}/{DAY_COLUMN}={day}"
        )

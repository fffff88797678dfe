"""Table compaction triggered by the streaming query that writes to the table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebars.sources.tables import Table


class DailyCompactor:
    """Compacts a table's earlier day partitions whenever the stream reaches a new day.

    The current day is the most frequent day in the batch, so outliers do not trigger early compaction.
    """

    def __init__(self, table: Table) -> None:
        self._table = table
        self._today: date | None = None

    def before(self, batch_df: DataFrame, load_id: str) -> None:
        """Compact earlier days if the batch starts a new day. Call before writing the batch."""
        if self._table.is_empty(batch_df.sparkSession):
            return
        batch_day = batch_df.agg(F.mode(self._table.layout.day())).first()[0]
        if batch_day not in (None, self._today):
            self._table.compact(batch_df.sparkSession, batch_day, open_load=load_id)
            self._today = batch_day

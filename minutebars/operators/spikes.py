"""Detect bars whose volume is far above the rolling median of the preceding minutes.

Spark has no rolling median, and would collect and sort the entire lookback window for every bar.
Instead, each symbol's bars are split into chunks of a few hours, and each chunk is processed in one
pass with a sorted sliding window, so the cost per bar is logarithmic even for very dense data.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pandas.api.indexers import BaseIndexer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minutebars.functions import clock
from minutebars.session import register_module_by_value

register_module_by_value(__name__)

_LOOKBACKS_PER_CHUNK = 2
_SPIKE_SCHEMA = "symbol string, date timestamp_ntz, volume double, history_count long, median_volume double"


def volume_spikes(
    bars: DataFrame,
    lookback_minutes: int = 60,
    min_history: int = 5,
    factor: float = 5.0,
) -> DataFrame:
    """Return bars whose volume exceeds ``factor`` times the median of their lookback window."""
    lookback = lookback_minutes * clock.MICROS_PER_MINUTE
    detect_spikes = partial(
        _detect_spikes_in_batches,
        lookback=lookback,
        min_history=min_history,
        factor=factor,
    )
    spikes = split_into_chunks(bars, lookback).mapInArrow(detect_spikes, _SPIKE_SCHEMA)
    return spikes.withColumn("spike_ratio", F.col("volume") / F.col("median_volume"))


def split_into_chunks(bars: DataFrame, lookback: int) -> DataFrame:
    """Split bars into sorted chunks, adding ``offset`` in microseconds and a first-row flag ``opens``.

    Each chunk also includes copies of the bars in its lookback window, which have negative offsets.
    """
    chunk_length = _LOOKBACKS_PER_CHUNK * lookback
    micros = F.col("micros")
    first_chunk, last_chunk = (
        time - F.pmod(time, F.lit(chunk_length)) for time in (micros, micros + lookback)
    )
    chunk_window = Window.partitionBy("symbol", "chunk").orderBy("micros")
    return (
        bars.select(
            "symbol",
            "date",
            "volume",
            clock.ntz_to_micros(F.col("date")).alias("micros"),
        )
        .withColumn(
            "chunk",
            F.explode(
                F.sequence(first_chunk, last_chunk, F.lit(chunk_length).cast("long"))
            ),
        )
        .withColumn("offset", micros - F.col("chunk"))
        .withColumn("opens", F.row_number().over(chunk_window) == 1)
        .drop("micros", "chunk")
    )


class _LookbackIndexer(BaseIndexer):
    """Window indexer that starts at each row's ``index_array`` entry and ends just before the row."""

    def get_window_bounds(self, num_values, min_periods, center, closed, step):
        return self.index_array, np.arange(num_values)


def _align_batches_to_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup record batches into tables so that no chunk is split across tables."""
    buffer = []
    for batch in batches:
        if len(chunk_starts := np.flatnonzero(batch["opens"])):
            yield pa.Table.from_batches([*buffer, batch[: chunk_starts[-1]]])
            buffer, batch = [], batch[chunk_starts[-1] :]
        buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)


def _detect_spikes_in_batches(
    batches: Iterator[pa.RecordBatch], lookback: int, min_history: int, factor: float
) -> Iterator[pa.RecordBatch]:
    for bars in filter(len, _align_batches_to_chunks(batches)):
        # Place the chunks on one time axis, spaced so that no lookback window overlaps another chunk.
        spacing = (_LOOKBACKS_PER_CHUNK + 2) * lookback
        times = (
            np.cumsum(bars["opens"].to_numpy()) * spacing + bars["offset"].to_numpy()
        )
        window_starts = np.searchsorted(times, times - lookback)
        volumes = bars["volume"].to_numpy()
        history_counts = np.arange(len(bars)) - window_starts
        medians = (
            pd.Series(volumes)
            .rolling(_LookbackIndexer(window_starts), min_periods=1)
            .median()
            .to_numpy()
        )
        bars_with_stats = bars.append_column("history_count", [history_counts])
        bars_with_stats = bars_with_stats.append_column("median_volume", [medians])
        is_spike = (
            (history_counts >= min_history)
            & (medians > 0)
            & (volumes > factor * medians)
        )
        is_in_chunk = bars["offset"].to_numpy() >= 0
        yield from bars_with_stats.filter(is_spike & is_in_chunk).drop_columns(
            ["offset", "opens"]
        ).to_batches()

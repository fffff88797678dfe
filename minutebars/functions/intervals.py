"""Bar intervals, identified by quote-provider labels such as ``5m``, ``1h``, ``1d`` and ``1wk``."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from minutebars.functions import clock

_PERIOD_START_FUNCS = {
    "1d": lambda day: day,
    "1wk": clock.week_start,
    "1mo": lambda day: F.trunc(day, "month"),
    "3mo": lambda day: F.trunc(day, "quarter"),
}

# All UTC offsets in current use are multiples of 15 minutes.
_ZONE_STEP_MINUTES = 15


@dataclass(frozen=True)
class BarInterval:
    """An intraday interval of ``minute_count`` minutes, or a calendar period if that is None."""

    label: str
    minute_count: int | None

    @classmethod
    def parse(cls, label: str) -> BarInterval:
        """Parse an interval label. Minute and hour intervals must divide a day evenly."""
        if label in _PERIOD_START_FUNCS:
            return cls(label, None)
        if match := re.fullmatch(r"([1-9]\d*)([mh])", label):
            minute_count = int(match[1]) * (60 if match[2] == "h" else 1)
            if 24 * 60 % minute_count == 0:
                return cls(label, minute_count)
        raise ValueError(f"unsupported bar interval {label!r}")

    @property
    def within_week(self) -> bool:
        """Whether every bar falls within a single calendar week."""
        return self.minute_count is not None or self.label in ("1d", "1wk")

    def first_instant(self, instant: Column, zone: str) -> Column:
        """Return the start of the bar containing ``instant``.

        Intraday intervals use elapsed time, so the repeated hour at the end of DST produces
        separate bars. Calendar periods begin at midnight in ``zone``.
        """
        if self.minute_count is not None:
            return clock.floor_instant(instant, self.minute_count)
        return clock.local_midnight(
            _PERIOD_START_FUNCS[self.label](clock.local_date(instant, zone)), zone
        )

    def first_clock(self, ntz: Column) -> Column:
        """Return the start of the bar containing the wall-clock timestamp ``ntz``."""
        if self.minute_count is not None:
            return clock.floor_ntz(ntz, self.minute_count)
        return _PERIOD_START_FUNCS[self.label](ntz.cast("date")).cast("timestamp_ntz")


def common_step_minutes(intervals: Iterable[BarInterval]) -> int:
    """Return the largest step, in minutes, that never crosses a bar boundary of ``intervals``."""
    return math.gcd(
        *(interval.minute_count or _ZONE_STEP_MINUTES for interval in intervals)
    )

"""Default exchange and polling settings shared by the jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import time
from zoneinfo import ZoneInfo

# Feed conventions: exchange time zone, ticker suffix, CSS class of the company table on
# listing pages, topic name and warehouse namespace.
ZONE = "Europe/Warsaw"
SYMBOL_SUFFIX = ".WA"
LISTING_TABLE_CLASS = "table table-text table-text-left custom-border"
TOPIC = "stock_data"
NAMESPACE = "dw_stock"

# Continuous trading, in minutes after midnight. The closing auction prints in the minute after it.
SESSION_MINUTES = range(9 * 60, 17 * 60)


@dataclass(frozen=True)
class PollSchedule:
    """The time window in which polls may publish, and the lag of the published bar.

    The quote provider is delayed by 15 minutes and its latest bar is still forming, so the latest
    complete bar is 16 minutes old. Both window bounds are whole minutes and are inclusive.
    """

    zone: str = ZONE
    first_poll: time = time(9, 15)
    last_poll: time = time(17, 15)
    lag_minutes: int = 16
    weekdays_only: bool = False

    def __post_init__(self) -> None:
        try:
            ZoneInfo(self.zone)
        except KeyError as error:
            raise ValueError(f"unknown time zone {self.zone!r}") from error
        if self.first_poll > self.last_poll:
            raise ValueError("first_poll must not be later than last_poll")
        if self.lag_minutes < 0:
            raise ValueError("lag_minutes must not be negative")

    @property
    def minutes(self) -> range:
        """The polling window, in minutes after midnight."""
        first, last = (
            60 * bound.hour + bound.minute
            for bound in (self.first_poll, self.last_poll)
        )
        return range(first, last + 1)


SCHEDULE = PollSchedule()


def column_to_symbol(column_name: str, suffix: str = SYMBOL_SUFFIX) -> str:
    """Convert a wide-table column name to a symbol: ``abc`` and ``ABC.WA`` both give ``ABC.WA``."""
    return column_name.removesuffix(suffix).upper() + suffix

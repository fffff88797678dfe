"""Batch jobs that rebuild, merge and repair the warehouse tables."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutebars.market import SCHEDULE, PollSchedule
from minutebars.operators import bars, messages, polls, retention
from minutebars.operators.calendar import build_calendar
from minutebars.schemas import BAR, BAR_KEY, LONG, STORED_BAR, STRING, struct
from minutebars.session import get_job_dir, materialize
from minutebars.sources.landed import read_table
from minutebars.sources.layout import TableLayout
from minutebars.sources.tables import Table, save
from minutebars.sources.warehouse import CALENDAR, FACTS, KEYED_LAYOUTS

COMPACTED_BARS = TableLayout(
    struct(BAR, version_count=LONG, row_count=LONG), key=BAR_KEY, partition_time="date"
)
MERGED_FACTS = replace(
    KEYED_LAYOUTS[FACTS],
    schema=struct(BAR, seq=LONG, merge_action=STRING),
    version=["seq"],
    hidden=["seq"],
)
BACKFILL = TableLayout(BAR, key=BAR_KEY, partition_time="date")
LOADED_BARS = TableLayout(STORED_BAR, partition_time="date")

# Bars before this local time are past their retention period.
RETENTION_CUTOFF = datetime(2024, 12, 5)

# Sequence number for history loaded before the topic, so that any message supersedes it.
_MIN_SEQ = -(2**63)


def build_calendar_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the calendar dimension from the timestamps of the stored bars.

    The dimension contains only observed timestamps and overwrites any existing calendar.
    """
    calendar = Table(
        f"{get_job_dir(spark, out_dir)}/{CALENDAR}", KEYED_LAYOUTS[CALENDAR]
    )
    calendar.replace(build_calendar(read_table(spark, data_dir, "stored_bars")))
    return calendar.read(spark)


def compact_stored_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the append-only facts into a keyed table, saving rows without a key separately.

    Each key keeps its most recently loaded values, along with its version count and row count.
    """
    job_dir = get_job_dir(spark, out_dir)
    stored_bars = read_table(spark, data_dir, "stored_bars")
    compacted = Table(f"{job_dir}/compacted_bars", COMPACTED_BARS)
    compacted.replace(bars.compact(stored_bars))
    save(stored_bars.filter(~bars.has_key()), f"{job_dir}/bars_without_key")
    return compacted.read(spark)


def merge_topic_into_facts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the topic's bars into a keyed fact table seeded with the stored history.

    Only the date partitions with incoming bars are read and rewritten. Returns the facts with
    each row's ``merge_action``.
    """
    job_dir = get_job_dir(spark, out_dir)
    facts = Table(f"{job_dir}/merged_facts", MERGED_FACTS)
    history = bars.get_latest_bars(read_table(spark, data_dir, "stored_bars"))
    seed_columns = {"seq": F.lit(_MIN_SEQ), "merge_action": F.lit("untouched")}
    facts.seed(history.withColumns(seed_columns))

    incoming_bars = messages.latest_bars(read_table(spark, data_dir, "bar_messages"))
    facts.merge(
        incoming_bars.withColumn("merge_action", F.lit("inserted")),
        bars.merge_with_action,
    )
    return facts.read(spark)


def backfill_missed_bars(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    schedule: PollSchedule = SCHEDULE,
) -> DataFrame:
    """Backfill polled bars that are missing from both the topic and the warehouse.

    Each response also includes earlier minutes, so later polls fill the gap left by a skipped
    one. The bars are appended to a backfill table idempotently.
    """
    polled_bars = polls.get_latest_complete_bars(
        read_table(spark, data_dir, "universe_polls"),
        read_table(spark, data_dir, "tracked_symbols"),
        schedule,
    )
    stored_bars = read_table(spark, data_dir, "stored_bars")
    published_bars = messages.decode_valid_bars(
        read_table(spark, data_dir, "bar_messages")
    )
    delivered_keys = (
        stored_bars.select(*BAR_KEY).union(published_bars.select(*BAR_KEY)).distinct()
    )

    backfill = Table(f"{get_job_dir(spark, out_dir)}/backfilled_bars", BACKFILL)
    backfill.append_new(polled_bars.join(delivered_keys, list(BAR_KEY), "left_anti"))
    return backfill.read(spark)


def archive_expired_bars(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keep_from: datetime = RETENTION_CUTOFF,
) -> DataFrame:
    """Archive expired bars, drop unused calendar rows and return daily stats for all three tables.

    Each symbol's latest bar is retained regardless of age. Only date partitions up to ``keep_from``
    are rewritten. The archive is written first and every step is idempotent, so rerunning after
    an interruption neither loses nor duplicates rows.
    """
    job_dir = get_job_dir(spark, out_dir)
    facts, archive = (
        Table(f"{job_dir}/{name}_bars", LOADED_BARS) for name in ("kept", "archived")
    )
    calendar = Table(f"{job_dir}/kept_calendar", KEYED_LAYOUTS[CALENDAR])
    stored_bars = read_table(spark, data_dir, "stored_bars")
    facts.seed(stored_bars)
    calendar.seed(build_calendar(stored_bars))
    archive.seed(stored_bars.limit(0))

    days = [day for day in facts.days(spark) if day <= keep_from.date().isoformat()]
    latest_dates = materialize(retention.get_latest_dates(facts.read(spark)))
    flagged_bars = retention.with_expired_flag(
        facts.stored(spark, days), latest_dates, keep_from
    )
    expired_bars = flagged_bars.filter("expired").drop("expired")
    archived_bars = archive.stored(spark, days).join(
        expired_bars, "load_seq", "left_anti"
    )
    archive.rewrite(archived_bars.unionByName(expired_bars), days)
    facts.rewrite(flagged_bars.filter("NOT expired"), days)
    calendar.rewrite(
        retention.filter_referenced_calendar_rows(
            calendar.read(spark), facts.read(spark)
        )
    )
    return retention.compute_daily_table_stats(
        facts.read(spark), archive.read(spark), calendar.read(spark)
    )

"""Jobs that load the topic into the warehouse."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from minutebars.market import (
    LISTING_TABLE_CLASS,
    NAMESPACE,
    SCHEDULE,
    SYMBOL_SUFFIX,
    PollSchedule,
)
from minutebars.operators import messages, repairs
from minutebars.operators.calendar import build_calendar
from minutebars.plans.inputs import get_landed_topic, stream_bars
from minutebars.plans.listings import refresh_symbol_list
from minutebars.schemas import BAR, LONG, MESSAGE, STRING, struct
from minutebars.session import cached, get_job_dir
from minutebars.sources.files import Folder
from minutebars.sources.landed import read_table, stream_table
from minutebars.sources.layout import TableLayout
from minutebars.sources.tables import Table, save
from minutebars.sources.topics import FolderTopic, Topic
from minutebars.sources.warehouse import (
    APPEND_ONLY_LAYOUTS,
    CALENDAR,
    COMPANIES,
    EXCHANGES,
    FACTS,
    KEYED_LAYOUTS,
    FolderStore,
    Store,
)
from minutebars.streaming import loader, producer
from minutebars.streaming.runner import StreamRunner

log = logging.getLogger(__name__)

RECOVERED_BARS = TableLayout(
    struct(BAR, seq=LONG, repairs=ArrayType(STRING)), key=["seq"]
)
UNREPAIRED_MESSAGES = TableLayout(struct(MESSAGE, reject_reason=STRING), key=["seq"])


def decode_bar_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every message into typed columns, with nulls for unparseable payloads or fields.

    No message is dropped, and a type mismatch in one field does not affect the others.
    """
    return messages.decode(read_table(spark, data_dir, "bar_messages")).select(
        "seq", *BAR.names
    )


def quarantine_bad_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the topic into accepted bars and a quarantine table, and list the rejected messages.

    This keeps a bad record from failing a load. The quarantine stores each raw payload with its
    reject reason: ``malformed``, ``bad_date`` or ``missing_symbol``. Both counts are logged.
    """
    job_dir = get_job_dir(spark, out_dir)
    parsed = messages.decode(read_table(spark, data_dir, "bar_messages"))
    with cached(messages.drop_valid_payloads(parsed)) as decoded:
        save(messages.filter_valid_messages(decoded), f"{job_dir}/accepted_bars")
        quarantine = save(
            messages.filter_rejected_messages(decoded), f"{job_dir}/rejected_messages"
        )
        total_count, rejected_count = decoded.agg(
            F.count("*"), F.count("reject_reason")
        ).first()
    log.info(
        "accepted %d messages and rejected %d",
        total_count - rejected_count,
        rejected_count,
    )
    payload_bytes = F.octet_length("value").alias("payload_bytes")
    return quarantine.select("seq", "sent_at", "reject_reason", payload_bytes)


def _resolve_store(
    spark: SparkSession,
    out_dir: str | None,
    namespace: str,
    may_join_trial: bool = False,
) -> FolderStore:
    """Return the keyed store under ``out_dir`` if given, or the existing store for ``namespace``.

    Falls back to a trial store in a new directory, which owns the namespace until the next store
    replaces it. With ``may_join_trial``, a load reuses a trial store only if it has no checkpoints.
    """
    if out_dir is None and (existing_store := FolderStore.holding(spark, namespace)):
        is_unused = not Folder(spark, _get_work_dir(existing_store)).has("checkpoints")
        if not existing_store.trial or (may_join_trial and is_unused):
            return existing_store
    return FolderStore(
        f"{get_job_dir(spark, out_dir)}/keyed_store", namespace, out_dir is None
    )


def _get_work_dir(store: FolderStore) -> str:
    """Return the directory for the checkpoints and auxiliary tables of a keyed store's loads."""
    return store.root.removesuffix("/keyed_store")


def repair_rejected_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recover bars from invalid messages where the repair is unambiguous, and quarantine the rest.

    Returns one row per invalid message. Recovered bars are stored with the names of the applied
    repairs, and unrepaired messages with their raw payload. Both writes are idempotent.
    """
    job_dir = get_job_dir(spark, out_dir)
    recovered = Table(f"{job_dir}/recovered_bars", RECOVERED_BARS)
    quarantine = Table(f"{job_dir}/unrepaired_messages", UNREPAIRED_MESSAGES)
    invalid = messages.filter_rejected_messages(
        messages.decode(read_table(spark, data_dir, "bar_messages"))
    )
    with cached(repairs.repair_messages(invalid)) as repair_results:
        recovered.append_new(repair_results.filter("recovered"))
        quarantine.append_new(repair_results.filter("NOT recovered"))
    recovered_flag = F.lit(True).alias("recovered")
    recovered_df = recovered.read(spark).select(
        "seq", recovered_flag, "repairs", *BAR.names
    )
    unrepaired_df = quarantine.read(spark).select(
        "seq", F.lit(False).alias("recovered")
    )
    return recovered_df.unionByName(unrepaired_df, allowMissingColumns=True)


def create_warehouse_schema(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    namespace: str = NAMESPACE,
) -> DataFrame:
    """Create the star schema if it does not exist, and seed the company and exchange dimensions.

    Returns a schema description with one row per table and column. ``load_warehouse_stream``
    populates the same tables when given the same ``out_dir`` and ``namespace``.
    """
    store = _resolve_store(spark, out_dir, namespace)
    store.create(spark)
    store.table(COMPANIES).seed(read_table(spark, data_dir, "stock_info"))
    store.table(EXCHANGES).seed(read_table(spark, data_dir, "exchange_info"))
    # Every load reruns schema creation first, so do the same to describe the state a load will see.
    store.create(spark)
    return store.describe(spark)


def stream_fact_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: Topic | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert bars into a keyed fact table, so that a resent or corrected bar replaces the old one.

    The last message in log order overwrites all values, even with nulls, regardless of its arrival
    time or micro-batch.
    """
    job_dir = get_job_dir(spark, out_dir)
    facts = Table(f"{job_dir}/keyed_facts", KEYED_LAYOUTS[FACTS])
    writer = loader.fact_upsert(stream_bars(spark, data_dir, topic), facts)
    StreamRunner(spark, job_dir, every).run(keyed_facts=writer)
    return facts.read(spark)


def load_keyed_facts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: Topic | None = None,
    keyed_store: Store | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert a topic with any partition count into keyed facts; return each bar's latest message.

    Corrections take precedence by broker timestamp, even from another partition with lower offsets.
    Redelivery is safe, and each invalid record is quarantined once. ``source_no`` and ``seq`` are
    the message's partition and offset.
    """
    job_dir = get_job_dir(spark, out_dir)
    store = keyed_store or FolderStore.at(f"{job_dir}/keyed_store")
    store.create(spark)
    quarantine = Table(f"{job_dir}/rejected_records", loader.QUARANTINE)
    records = (topic or get_landed_topic(data_dir)).read_stream(spark)
    writer = loader.validated_fact_upsert(records, store.table(FACTS), quarantine)
    StreamRunner(spark, job_dir, every).run(checked_facts=writer)
    return store.table(FACTS).stored(spark).select(*BAR.names, "source_no", "seq")


def stream_fact_append(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: Topic | None = None,
    append_store: Store | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append every valid message's bar to a fact table, including duplicates and corrections."""
    job_dir = get_job_dir(spark, out_dir)
    facts = (append_store or FolderStore.at(f"{job_dir}/appended")).table(
        FACTS, APPEND_ONLY_LAYOUTS
    )
    writer = loader.fact_append(stream_bars(spark, data_dir, topic), facts)
    StreamRunner(spark, job_dir, every).run(appended_facts=writer)
    return facts.read(spark)


def stream_calendar_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: Topic | None = None,
    every: str | None = None,
) -> DataFrame:
    """Seed the calendar dimension from the stored bars, then upsert the topic's timestamps.

    Rows are unique by key, so replaying the topic from the start is idempotent.
    """
    job_dir = get_job_dir(spark, out_dir)
    calendar = Table(f"{job_dir}/keyed_calendar", KEYED_LAYOUTS[CALENDAR])
    calendar.seed(build_calendar(read_table(spark, data_dir, "stored_bars")))
    writer = loader.calendar_upsert(stream_bars(spark, data_dir, topic), calendar)
    StreamRunner(spark, job_dir, every).run(keyed_calendar=writer)
    return calendar.read(spark)


def stream_calendar_append(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: Topic | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append each timestamp's calendar row exactly once, even with duplicate or late data.

    Deduplication state is unbounded, growing by a few hundred timestamps per trading day.
    """
    job_dir = get_job_dir(spark, out_dir)
    calendar = Table(f"{job_dir}/appended_calendar", APPEND_ONLY_LAYOUTS[CALENDAR])
    writer = loader.calendar_append(stream_bars(spark, data_dir, topic), calendar)
    StreamRunner(spark, job_dir, every).run(appended_calendar=writer)
    return calendar.read(spark)


def stream_calendar_bounded_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: Topic | None = None,
    every: str | None = None,
    memory: str = "30 minutes",
) -> DataFrame:
    """Append calendar rows, using a watermark to evict old timestamps from deduplication state.

    State stays bounded on an unbounded stream. No timestamp is appended twice, but one that first
    arrives at least ``memory`` (the watermark delay) behind the latest may be dropped.
    """
    job_dir = get_job_dir(spark, out_dir)
    calendar = Table(f"{job_dir}/timely_calendar", APPEND_ONLY_LAYOUTS[CALENDAR])
    writer = loader.watermarked_calendar_append(
        stream_bars(spark, data_dir, topic), calendar, memory
    )
    StreamRunner(spark, job_dir, every).run(timely_calendar=writer)
    return calendar.read(spark)


def load_warehouse_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: Topic | None = None,
    keyed_store: Store | None = None,
    append_store: Store | None = None,
    every: str | None = None,
    namespace: str = NAMESPACE,
    batch_bytes: int = loader.SINK_BATCH_BYTES,
) -> DataFrame:
    """Stream facts and calendar rows to keyed and append-only stores; return sink totals by time.

    This is the consumer job. It creates missing tables, quarantines invalid messages and
    checkpoints the four sinks independently. If the keyed store is unreachable, the two append-only
    sinks continue. Whenever the bars reach a new day, it compacts the keyed facts of earlier days.
    """
    if keyed_store is None:
        keyed_store = _resolve_store(spark, out_dir, namespace, may_join_trial=True)
        out_dir = _get_work_dir(keyed_store)
    job_dir = get_job_dir(spark, out_dir)
    warehouse_loader = loader.WarehouseLoader(
        topic or get_landed_topic(data_dir),
        keyed_store,
        append_store or FolderStore.at(f"{job_dir}/append_store"),
        job_dir,
        batch_bytes,
    )
    return warehouse_loader.totals_by_time(spark, warehouse_loader.run(spark, every))


def listing_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: Topic | None = None,
    schedule: PollSchedule = SCHEDULE,
    table_class: str = LISTING_TABLE_CLASS,
    suffix: str = SYMBOL_SUFFIX,
) -> DataFrame:
    """Scrape symbols, publish their due bars, and upsert those into the fact and calendar tables.

    A rerun with the same ``out_dir`` processes only the polls that landed since the last run.
    """
    job_dir = get_job_dir(spark, out_dir)
    topic = topic or FolderTopic(f"{job_dir}/listed_topic")
    facts = Table(f"{job_dir}/listed_facts", KEYED_LAYOUTS[FACTS])
    calendar = Table(f"{job_dir}/listed_calendar", KEYED_LAYOUTS[CALENDAR])
    runner = StreamRunner(spark, job_dir)

    symbols = refresh_symbol_list(spark, data_dir, job_dir, table_class, suffix)
    polls = stream_table(spark, data_dir, "universe_polls")
    runner.run(
        listed_topic=producer.publish_polls(polls, lambda: symbols, topic, schedule)
    )

    bars = stream_bars(spark, data_dir, topic)
    runner.run(listed_facts=loader.keyed_upsert(bars, facts, calendar))
    return facts.read(spark)

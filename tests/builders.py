"""Builders for small test tables. All symbols, companies and prices are synthetic."""

from __future__ import annotations

import inspect
import json
import os
import uuid
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from minutebars import schemas
from minutebars.cli import discover_jobs
from minutebars.market import LISTING_TABLE_CLASS, ZONE
from minutebars.plans.prices import WATCHLIST_COLUMNS
from minutebars.sources.landed import DECLARED_SCHEMAS

WIDE_POLL = schemas.struct(
    schemas.PACKED_POLL[:3], **dict.fromkeys(WATCHLIST_COLUMNS, schemas.CELL[1:])
)
LANDED_SCHEMAS = {**DECLARED_SCHEMAS, "watchlist_polls": WIDE_POLL}


def clock(text: str) -> datetime:
    """Parse an ISO 8601 string as a wall-clock datetime."""
    return datetime.fromisoformat(text)


def utc(text: str) -> datetime:
    """Parse ``text`` as a UTC timestamp."""
    return clock(text).replace(tzinfo=UTC)


def parse_warsaw_time(text: str) -> datetime:
    """Parse ``text`` in the exchange's time zone and convert it to UTC."""
    return clock(text).replace(tzinfo=ZoneInfo(ZONE)).astimezone(UTC)


def make_arrow_table(rows: Sequence[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all columns by default) as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return [
        tuple(row.values())
        for row in selected_df.sort(*selected_df.columns).toArrow().to_pylist()
    ]


def write_landed_file(
    data_dir: Path, table_name: str, rows: Sequence[tuple] | pa.Table
) -> None:
    """Append one Parquet file to the landed table ``table_name``."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = (
        rows
        if isinstance(rows, pa.Table)
        else make_arrow_table(rows, LANDED_SCHEMAS[table_name])
    )
    file_index = len(list(table_dir.iterdir()))
    file_path = table_dir / f"{file_index:04d}.parquet"
    pq.write_table(table, file_path)
    # File streams read the oldest files first, so modification times must be unique.
    os.utime(file_path, (file_path.stat().st_mtime + file_index,) * 2)


def make_payload(
    at: datetime, symbol: object = "AAA.WA", close: object = 10.5, **overrides
) -> bytes:
    """Build the JSON payload of a bar message; ``overrides`` replace or add fields."""
    epoch_millis = (at - datetime(1970, 1, 1)) // timedelta(milliseconds=1)
    prices = dict.fromkeys(("Close", "High", "Low", "Open"), close)
    fields = {"Date": epoch_millis, "Symbol": symbol, **prices, "Volume": 1.0}
    return json.dumps(fields | overrides).encode()


def make_message(
    seq: int, time: str, symbol: str = "AAA.WA", close: float | None = 10.5
) -> tuple:
    """Build a topic row containing a bar dated 2024-01-02."""
    return (
        seq,
        utc("2024-01-02 18:00"),
        make_payload(clock(f"2024-01-02 {time}"), symbol, close),
    )


def make_stored_bar(
    load_seq: int, at: datetime, symbol: str, close: float, volume: float = 1
) -> tuple:
    """Build a ``stored_bars`` row with all OHLC prices set to ``close``."""
    return load_seq, at, symbol, close, close, close, close, volume


def make_listing_page(companies: Sequence[tuple[str, str]]) -> str:
    """Build an HTML listing page from ``(name, ticker)`` pairs."""
    rows = (
        f"<tr><td>{name}</td><td>-</td><td>{ticker}</td></tr>"
        for name, ticker in companies
    )
    return f'<table class="{LISTING_TABLE_CLASS}"><tr><th>Name</th></tr>{"".join(rows)}</table>'


def get_isolated_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name, with unique namespaces so that they can run concurrently."""
    return {
        name: (
            partial(job, namespace=f"dw_{uuid.uuid4().hex}")
            if "namespace" in inspect.signature(job).parameters
            else job
        )
        for name, job in discover_jobs().items()
    }


def delete_last_commits(out_dir: Path) -> None:
    """Delete each checkpoint's last commit to simulate a crash just before the batch committed."""
    for commits_dir in out_dir.glob("checkpoints/*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)

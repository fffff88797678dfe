"""Readers for the landed feeds. Each table is a Parquet file or directory, ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from minutebars import schemas
from minutebars.sources.files import Folder

# Declaring a schema avoids a schema inference job. The wide poll responses have no declared
# schema because their columns depend on the symbols.
DECLARED_SCHEMAS = {
    "trade_ticks": schemas.TICK,
    "universe_polls": schemas.PACKED_POLL,
    "bar_messages": schemas.MESSAGE,
    "stored_bars": schemas.STORED_BAR,
    "staged_bars": schemas.STORED_BAR,
    "listing_pages": schemas.PAGE,
    "tracked_symbols": schemas.SYMBOL,
    "watchlist": schemas.SYMBOL,
    "stock_info": schemas.COMPANY,
    "stock_info_updates": schemas.COMPANY_UPDATE,
    "exchange_info": schemas.EXCHANGE,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the landed table ``name``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landed table as a batch DataFrame."""
    reader = (
        spark.read.schema(DECLARED_SCHEMAS[name])
        if name in DECLARED_SCHEMAS
        else spark.read
    )
    return reader.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Read a landed table as a stream of its existing and newly arriving files."""
    schema = DECLARED_SCHEMAS.get(name) or read_table(spark, data_dir, name).schema
    return stream_files(spark, table_path(data_dir, name), schema, batch_bytes)


def stream_files(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int | None = None
) -> DataFrame:
    """Read the Parquet files at ``path`` as a stream, oldest first.

    Each micro-batch reads all pending files, or roughly ``batch_bytes`` of them if set. Only set
    ``batch_bytes`` when files arrive in feed order.
    """
    # By default, Spark ignores new files whose modification time is more than a week old.
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    if Folder(spark, path).is_file():
        # The file source rejects a single file path, but accepts a glob matching only that file.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    return reader.parquet(path)

"""Database access through Spark connectors: table I/O, DDL generation and outage detection."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from minutebars.session import cached
from minutebars.sources.layout import TableLayout

# Per-dialect column type names, where they differ from Spark's.
_TYPES_BY_DIALECT = {
    "sql": {
        "string": "VARCHAR(1024)",
        "double": "DOUBLE PRECISION",
        "timestamp": "TIMESTAMP WITH TIME ZONE",
        "timestamp_ntz": "TIMESTAMP",
    },
    "cql": {"string": "TEXT", "timestamp_ntz": "TIMESTAMP"},
}
# Java exceptions that indicate an unreachable or unresponsive server.
_OUTAGE_EXCEPTIONS = {
    "AllNodesFailedException",
    "ConnectException",
    "ConnectTimeoutException",
    "NoRouteToHostException",
    "SQLTransientConnectionException",
    "SocketException",
    "SocketTimeoutException",
    "UnknownHostException",
}


@dataclass(frozen=True)
class ConnectorTable:
    """A table accessed through a Spark data source."""

    format: str
    options: Mapping[str, str] = field(repr=False)
    layout: TableLayout

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows, excluding the hidden metadata columns."""
        return self.stored(spark).select(*self.layout.shown)

    def stored(self, spark: SparkSession) -> DataFrame:
        """Read all rows, including any version columns."""
        return spark.read.format(self.format).options(**self.options).load()

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        writer = df.select(*self.layout.shown, *self.layout.version).write.format(
            self.format
        )
        writer.options(**self.options).mode("append").save()

    def append_stream(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends each micro-batch. A retried batch is written again."""
        return stream_df.writeStream.foreachBatch(
            lambda batch_df, _: self.append(batch_df)
        )

    def append_new(self, df: DataFrame) -> None:
        """Append the rows that have a new key or a newer version than the stored row."""
        key = F.struct(*self.layout.key)
        version = F.struct(*self.layout.version)
        with cached(df):
            existing_df = self.stored(df.sparkSession)
            if time_col := self.layout.partition_time:
                bounds = df.agg(
                    F.min(time_col).cast("string"), F.max(time_col).cast("string")
                ).first()
                start, end = (
                    F.lit(bound).cast(existing_df.schema[time_col].dataType)
                    for bound in bounds
                )
                existing_df = existing_df.filter(F.col(time_col).between(start, end))
            existing_df = existing_df.select(
                key.alias("_key"), version.alias("_version")
            )
            is_superseded = (key == F.col("_key")) & (version <= F.col("_version"))
            self.append(df.join(existing_df, is_superseded, "left_anti"))

    def upsert(self, df: DataFrame, load_id: str | None = None) -> None:
        """Upsert the latest row per key, unless the same or a newer version is already stored.

        The database must replace rows by key on insert.
        """
        self.append_new(self.layout.winners(df))


def build_namespace_ddl(namespace: str, dialect: str) -> str:
    """Build the DDL to create a schema or keyspace if it does not exist."""
    if dialect == "cql":
        replication = "{'class': 'SimpleStrategy', 'replication_factor': 1}"
        return f"CREATE KEYSPACE IF NOT EXISTS {namespace} WITH replication = {replication}"
    return f"CREATE SCHEMA IF NOT EXISTS {namespace}"


def build_table_ddl(table_name: str, layout: TableLayout, dialect: str) -> str:
    """Build the DDL to create a table with a primary key if it does not exist."""
    types = {column.name: column.dataType.simpleString() for column in layout.schema}
    column_defs = (
        f'"{name}" {_TYPES_BY_DIALECT[dialect].get(dtype, dtype.upper())}'
        for name, dtype in types.items()
    )
    key = ", ".join(f'"{column}"' for column in layout.key)
    return f"CREATE TABLE IF NOT EXISTS {table_name} ({', '.join(column_defs)}, PRIMARY KEY ({key}))"


def is_outage(error: Exception) -> bool:
    """Return whether ``error`` is a connection failure or timeout, not a configuration error."""
    is_java_error = isinstance(error, Py4JJavaError)
    cause = error.java_exception if is_java_error else getattr(error, "_origin", None)
    while cause is not None:
        if cause.getClass().getSimpleName() in _OUTAGE_EXCEPTIONS:
            return True
        cause = cause.getCause()
    return isinstance(error, ConnectionError | TimeoutError)

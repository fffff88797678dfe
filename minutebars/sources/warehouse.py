"""The star schema and its storage backends: Parquet folders or a database connector."""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import reduce
from pathlib import Path
from string import Template
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutebars import schemas
from minutebars.market import NAMESPACE
from minutebars.operators.rows import create_empty_df
from minutebars.sources.connectors import (
    ConnectorTable,
    build_namespace_ddl,
    build_table_ddl,
)
from minutebars.sources.files import Folder
from minutebars.sources.layout import TableLayout
from minutebars.sources.tables import Table

FACTS = "stock_data_fact"
CALENDAR = "date_dim"
COMPANIES = "stock_info_dim"
EXCHANGES = "exchange_info_dim"

_SEQUENCED_BAR = schemas.struct(schemas.BAR, schemas.SOURCE, seq=schemas.LONG)
# Namespace comment that identifies a trial store.
_TRIAL_MARKER = "trial warehouse"

# Table layouts for the keyed store, where rows are upserted by key.
KEYED_LAYOUTS = {
    FACTS: TableLayout(
        _SEQUENCED_BAR,
        key=schemas.BAR_KEY,
        version=schemas.MESSAGE_ORDER,
        hidden=schemas.MESSAGE_ORDER,
        partition_time="date",
        by_load=True,
    ),
    CALENDAR: TableLayout(schemas.CALENDAR, key=["datetime"]),
    COMPANIES: TableLayout(schemas.COMPANY, key=["symbol"]),
    EXCHANGES: TableLayout(schemas.EXCHANGE, key=["exchange"]),
}

# Table layouts for the append-only store, where rows are never updated.
APPEND_ONLY_LAYOUTS = {
    FACTS: TableLayout(
        _SEQUENCED_BAR, hidden=schemas.MESSAGE_ORDER, partition_time="date"
    ),
    CALENDAR: KEYED_LAYOUTS[CALENDAR],
}


@dataclass(frozen=True)
class FolderStore:
    """Parquet tables under ``root``, registered in the catalog under ``namespace``.

    Another store can take over the namespace of a ``trial`` store, whose files are left in place.
    """

    root: str
    namespace: str = NAMESPACE
    trial: bool = False

    @classmethod
    def at(cls, root: str) -> FolderStore:
        """Return a store whose namespace is derived from a hash of ``root``, to avoid collisions."""
        return cls(root, f"{NAMESPACE}_{zlib.crc32(root.encode()):08x}")

    @classmethod
    def holding(cls, spark: SparkSession, namespace: str) -> FolderStore | None:
        """Return the store registered under ``namespace``, or None if it is not in the catalog."""
        if not spark.catalog.databaseExists(f"`{namespace}`"):
            return None
        database = spark.catalog.getDatabase(f"`{namespace}`")
        root = Folder(spark, unquote(database.locationUri)).uri
        return cls(root, namespace, trial=database.description == _TRIAL_MARKER)

    def table(
        self, name: str, layouts: Mapping[str, TableLayout] = KEYED_LAYOUTS
    ) -> Table:
        """Return the table with the given name."""
        return Table(f"{self.root}/{name}", layouts[name], f"`{self.namespace}`.{name}")

    def create(
        self, spark: SparkSession, layouts: Mapping[str, TableLayout] = KEYED_LAYOUTS
    ) -> None:
        """Create the namespace and any missing tables, preserving existing data."""
        root = Folder(spark, self.root)
        namespace = f"`{self.namespace}`"
        root.create()
        comment = f"'{_TRIAL_MARKER if self.trial else ''}'"
        create_sql = f"CREATE DATABASE IF NOT EXISTS {namespace} COMMENT {comment} LOCATION {{at}}"
        spark.sql(create_sql, at=root.uri)
        registered_store = FolderStore.holding(spark, self.namespace)
        if registered_store.root != root.uri:
            if not registered_store.trial:
                raise ValueError(
                    f"the namespace {self.namespace} already lives in {registered_store.root}"
                )
            _unregister_tables(spark, namespace)
            spark.sql(f"ALTER DATABASE {namespace} SET LOCATION {{at}}", at=root.uri)
            spark.sql(f"COMMENT ON DATABASE {namespace} IS {comment}")
        for name in layouts:
            table = self.table(name, layouts)
            if not spark.catalog.tableExists(table.catalog_name):
                _register_table(spark, table)

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return one row of catalog metadata per visible column, with its table's row count."""
        return reduce(
            DataFrame.unionByName,
            (_describe_table(spark, self.table(name)) for name in KEYED_LAYOUTS),
        )


def _register_table(spark: SparkSession, table: Table) -> None:
    """Register a table in the catalog, including any data already in its folder."""
    layout = table.layout
    folder = Folder(spark, table.path)
    folder.create()
    partitioning = (
        f"PARTITIONED BY ({', '.join(layout.partitions)})" if layout.partitions else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table.catalog_name} ({layout.stored_schema.toDDL()})"
        f" USING parquet {partitioning} LOCATION {{at}} TBLPROPERTIES (key = {{key}})",
        at=folder.uri,
        key=",".join(layout.key),
    )
    if layout.partitions and not table.is_empty(spark):
        spark.catalog.recoverPartitions(table.catalog_name)


def _unregister_tables(spark: SparkSession, namespace: str) -> None:
    """Drop the star schema tables from the catalog. They are external, so their files are kept."""
    for name in (f"{namespace}.{table}" for table in KEYED_LAYOUTS):
        if (
            spark.catalog.tableExists(name)
            and spark.catalog.getTable(name).tableType == "EXTERNAL"
        ):
            spark.sql(f"DROP TABLE {name}")


def _describe_table(spark: SparkSession, table: Table) -> DataFrame:
    internal_columns = set(table.layout.stored_schema.names).difference(
        table.layout.shown
    )
    catalog_schema = spark.table(table.catalog_name).drop(*internal_columns).schema
    key = spark.sql(f"SHOW TBLPROPERTIES {table.catalog_name} (key)").first()["value"]
    key_positions = {
        column: position for position, column in enumerate(key.split(","), 1)
    }
    columns = (
        F.struct(
            F.lit(table.catalog_name.rpartition(".")[2]).alias("table_name"),
            F.lit(column.name).alias("column_name"),
            F.lit(position).alias("column_position"),
            F.lit(column.dataType.simpleString()).alias("data_type"),
            F.lit(key_positions.get(column.name)).cast("int").alias("key_position"),
        )
        for position, column in enumerate(catalog_schema, 1)
    )
    row_count_df = table.read(spark).agg(F.count("*").alias("row_count"))
    return row_count_df.select(F.inline(F.array(*columns)), "row_count")


@dataclass(frozen=True)
class ConnectorStore:
    """A database accessed through a Spark data source such as ``jdbc``.

    Attributes:
        format: The data source format.
        options: Data source options. ``{table}`` in a value is replaced with the table name.
        replaces_by_key: Whether writes upsert by primary key, as they do in Cassandra. Most
            connectors are insert-only and cannot be used as the keyed store.
        namespace: The schema or keyspace that ``ddl`` creates.
        dialect: The DDL dialect, either ``sql`` or ``cql``.
        execute: Runs one statement on the database, which Spark's writers cannot do. If omitted,
            the keyed tables must have been created from ``ddl`` beforehand.
    """

    format: str
    options: Mapping[str, str] = field(repr=False)
    replaces_by_key: bool = False
    namespace: str = NAMESPACE
    dialect: str = "sql"
    execute: Callable[[str], object] | None = field(default=None, repr=False)

    def table(
        self, name: str, layouts: Mapping[str, TableLayout] = KEYED_LAYOUTS
    ) -> ConnectorTable:
        """Return the table with the given name."""
        if layouts is KEYED_LAYOUTS and not self.replaces_by_key:
            raise ValueError(
                f"a {self.format} store cannot upsert unless it replaces_by_key"
            )
        options = {
            option: value.replace("{table}", name)
            for option, value in self.options.items()
        }
        return ConnectorTable(self.format, options, layouts[name])

    def ddl(self) -> list[str]:
        """Return the DDL statements for the namespace and keyed tables, including primary keys."""
        table_ddls = (
            build_table_ddl(f"{self.namespace}.{n}", KEYED_LAYOUTS[n], self.dialect)
            for n in KEYED_LAYOUTS
        )
        return [build_namespace_ddl(self.namespace, self.dialect), *table_ddls]

    def create(
        self, spark: SparkSession, layouts: Mapping[str, TableLayout] = KEYED_LAYOUTS
    ) -> None:
        """Create any missing tables, raising an error if the database is unreachable.

        Writing an empty DataFrame through a SQL connector creates a table without a primary key.
        Keyed tables are therefore only created from ``ddl``, then read to verify that they exist.
        """
        tables = [self.table(name, layouts) for name in layouts]
        if layouts is not KEYED_LAYOUTS:
            for table in tables:
                table.append(create_empty_df(spark, table.layout.schema))
            return
        for statement in self.ddl() if self.execute else ():
            self.execute(statement)
        for table in tables:
            table.read(spark)


Store = FolderStore | ConnectorStore
Sink = Table | ConnectorTable


def open_store(address: str) -> Store:
    """Open the store at ``address``, which is either a ``.json`` config file or a folder.

    The file contains ``root`` and ``namespace``, or the attributes of a ``ConnectorStore``. In an
    option, ``${NAME}`` expands to an environment variable, which keeps secrets out of the file.
    """
    if not address.endswith(".json"):
        return FolderStore.at(address)
    settings = json.loads(Path(address).read_text("utf-8"))
    if "root" in settings:
        return FolderStore(**settings)
    options = {
        name: Template(str(value)).substitute(os.environ)
        for name, value in settings["options"].items()
    }
    return ConnectorStore(**settings | {"options": options})

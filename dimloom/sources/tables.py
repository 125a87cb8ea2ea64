"""Reading the operational source tables from Parquet or JDBC.

A ``SourceSet`` names where each source lives. Builders only ever receive
DataFrames, so any connector that returns the declared schema will do.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.sources.schemas import SLICE_COLUMNS, SOURCE_OF_TABLE, SOURCE_SCHEMAS


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` with their declared types.

    Site codes may arrive as text from some systems; ``try_cast`` turns
    unparseable values such as 'NULL' into NULL instead of failing under ANSI
    mode.
    """
    schema = SOURCE_SCHEMAS[table]
    lower = {c.lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        src = lower.get(f.name.lower())
        if src is None:
            raise ValueError(f"{table}: source has no column {f.name!r}; has {df.columns}")
        c = F.col(src)
        # An empty metadata drops what the connector attached (JDBC scale,
        # signedness), so the schema is exactly the declared one.
        cols.append((c if df.schema[src].dataType == f.dataType
                     else c.try_cast(f.dataType)).alias(f.name, metadata={}))
    return df.select(*cols)


@dataclass(frozen=True)
class ParquetSource:
    """Source tables stored as ``<root>/<table>.parquet`` (file or folder)."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}.parquet"

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Batch read with the declared schema; nothing is inferred."""
        return spark.read.schema(SOURCE_SCHEMAS[table]).parquet(self.path(table))


@dataclass(frozen=True)
class JdbcSource:
    """Source tables in a database reached over JDBC.

    ``tables`` maps each logical table name to the database table or to a
    parenthesised query; unmapped tables use their logical name. Each table is
    read in ``slices`` parallel ranges of its id column, one connection each.
    """

    connection: object
    tables: Mapping[str, str] = field(default_factory=dict)
    fetch_size: int = 10000
    slices: int = 8

    def read(self, spark: SparkSession, table: str, **partitioning) -> DataFrame:
        from dimloom.sources.jdbc import jdbc_table_scan

        partitioning = {"partition_column": SLICE_COLUMNS[table], "num_partitions": self.slices} | partitioning
        return conform(jdbc_table_scan(spark, self.connection, self.tables.get(table, table),
                                       fetch_size=self.fetch_size, schema=SOURCE_SCHEMAS[table],
                                       **partitioning), table)


@dataclass(frozen=True)
class CatalogSource:
    """Source tables in a database that takes over filters and grouped aggregates, so
    that a maximum per site doesn't bring every row across the connection.

    ``schema`` is the database's schema. Table names are as the database spells them: the
    logical name, in upper case if ``upper``.
    """

    connection: object
    schema: str
    upper: bool = False

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        from dimloom.sources.jdbc import database_catalog

        name = table.upper() if self.upper else table
        return conform(spark.table(f"{database_catalog(spark, self.connection)}.{self.schema}.{name}"), table)


@dataclass(frozen=True)
class SourceSet:
    """Where each source lives: the operational store and the central upload
    service may be different databases, joined in one Spark plan."""

    ods: object
    central: object

    @classmethod
    def parquet(cls, root: str) -> "SourceSet":
        src = ParquetSource(root)
        return cls(ods=src, central=src)

    def source_of(self, table: str):
        return getattr(self, SOURCE_OF_TABLE[table])

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return self.source_of(table).read(spark, table)


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one source table stored as Parquet under ``source_dir``."""
    return ParquetSource(source_dir).read(spark, table)

"""Warehouse targets kept as committed Parquet snapshots.

A target table is a folder holding one sub-folder per write, ``v<seq>-<id>``.
A write is committed when Spark's job commit has placed the ``_SUCCESS``
marker in its folder; readers take the committed snapshot with the highest
sequence number. A write that stops part-way leaves an uncommitted folder that
no reader sees, so a table is always either its old rows or its new rows, never
a mix, and rerunning a stopped refresh needs no clean-up. Old snapshots are
kept; removing them is left to the operator's retention policy.

The table's definition (column names and types, including extra columns such
as an identity column) is the schema of its latest snapshot; a replacement
keeps it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_MARKER = "_SUCCESS"


def missing_target_columns(output_columns: Iterable[str], target_columns: Iterable[str]) -> list[str]:
    """Output columns with no target column of the same name, ignoring case."""
    have = {c.lower() for c in target_columns}
    return [c for c in output_columns if c.lower() not in have]


def align_to_definition(df: DataFrame, definition: T.StructType) -> DataFrame:
    """Shape ``df`` to a table definition: target column order and types,
    matching names ignoring case; target-only columns are NULL."""
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for f in definition.fields:
        src = by_lower.get(f.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif df.schema[src].dataType == f.dataType:
            cols.append(F.col(src).alias(f.name))
        else:
            cols.append(F.col(src).cast(f.dataType).alias(f.name))
    return df.select(*cols)


class ColumnMismatch(ValueError):
    """A dimension has columns its target table lacks; nothing was written."""

    def __init__(self, table: str, missing: Sequence[str]):
        super().__init__(f"target {table} lacks columns {list(missing)}; nothing was written")
        self.table = table
        self.missing = list(missing)


@dataclass(frozen=True)
class ParquetTarget:
    """A warehouse of snapshot-committed Parquet tables under ``root``."""

    root: str

    def table_path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    # -- file system helpers (Hadoop FileSystem, so HDFS and object stores work)
    def _fs(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _snapshots(self, spark: SparkSession, name: str) -> list[tuple[int, str, int | None]]:
        """``(sequence, path, batch)`` of every snapshot folder, committed or not, in order."""
        p, fs = self._fs(spark, self.table_path(name))
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            if not st.isDirectory():
                continue
            parsed = _parse_snapshot_name(st.getPath().getName())
            if parsed is None:
                continue
            seq, batch = parsed
            out.append((seq, st.getPath().toString(), batch))
        return sorted(out, key=lambda s: s[:2])

    def latest_snapshot(self, spark: SparkSession, name: str, before_batch: int | None = None) -> str | None:
        """Path of the newest committed snapshot.

        With ``before_batch``, only snapshots written for an earlier stream
        batch (or outside any batch) count, which gives the table as it was
        before that batch, however often the batch was started. Older
        snapshots than the one found are never opened.
        """
        for _, path, batch in reversed(self._snapshots(spark, name)):
            if before_batch is None or batch is None or batch < before_batch:
                p, fs = self._fs(spark, f"{path}/{COMMIT_MARKER}")
                if fs.exists(p):
                    return path
        return None

    def exists(self, spark: SparkSession, name: str) -> bool:
        return self.latest_snapshot(spark, name) is not None

    def definition(self, spark: SparkSession, name: str) -> T.StructType | None:
        """The table's definition, or None when the table does not exist."""
        latest = self.latest_snapshot(spark, name)
        return None if latest is None else spark.read.parquet(latest).schema

    def columns(self, spark: SparkSession, name: str) -> list[str] | None:
        d = self.definition(spark, name)
        return None if d is None else d.fieldNames()

    def read(self, spark: SparkSession, name: str, before_batch: int | None = None) -> DataFrame:
        latest = self.latest_snapshot(spark, name, before_batch)
        if latest is None:
            raise FileNotFoundError(f"target table {name} has no committed snapshot under {self.root}")
        return spark.read.parquet(latest)

    def row_count(self, spark: SparkSession, name: str) -> DataFrame:
        """One row ``row_count``, counted by reading the table back."""
        return self.read(spark, name).agg(F.count(F.lit(1)).alias("row_count"))

    def _write_snapshot(self, df: DataFrame, name: str, batch: int | None = None,
                        publish: bool = True) -> str:
        spark = df.sparkSession
        snapshots = self._snapshots(spark, name)
        nxt = snapshots[-1][0] + 1 if snapshots else 1
        tag = "" if batch is None else f"-b{batch:012d}"
        path = f"{self.table_path(name)}/v{nxt:012d}{tag}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if not publish:
            # The job still commits its files, but leaves no marker: the
            # snapshot stays invisible until ``publish`` places it.
            writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        writer.parquet(path)
        return path

    # -- tables that a stream adds to: plain Parquet, partitioned by batch

    def batches_path(self, name: str) -> str:
        return f"{self.table_path(name)}/batches"

    def append(self, df: DataFrame, name: str, batch: int, partition_by: str | None = None) -> None:
        """Write ``df`` as the rows of stream batch ``batch``; a batch that runs again replaces them."""
        # Rows of a partition are brought together first, so each gets one file.
        writer = df.repartition(partition_by).write.partitionBy(partition_by) if partition_by else df.write
        writer.mode("overwrite").parquet(f"{self.batches_path(name)}/batch={batch}")

    def has_batches(self, spark: SparkSession, name: str) -> bool:
        p, fs = self._fs(spark, self.batches_path(name))
        return fs.exists(p)

    def read_batches(self, spark: SparkSession, name: str, schema: T.StructType,
                     before_batch: int | None = None) -> DataFrame:
        """Every row that the batches (or those before ``before_batch``) wrote; empty if none."""
        if not self.has_batches(spark, name):
            return spark.createDataFrame([], schema)
        rows = spark.read.schema(T.StructType([*schema, T.StructField("batch", T.LongType())])).parquet(self.batches_path(name))
        return (rows if before_batch is None else rows.where(F.col("batch") < before_batch)).select(*schema.names)

    def publish(self, spark: SparkSession, path: str) -> None:
        """Make a staged snapshot visible by placing its commit marker."""
        jvm = spark.sparkContext._jvm
        p, fs = self._fs(spark, path)
        fs.create(jvm.org.apache.hadoop.fs.Path(p, COMMIT_MARKER), False).close()

    def create(self, df: DataFrame, name: str) -> str:
        """Create (or re-create) the table with ``df``'s schema and rows."""
        return self._write_snapshot(df, name)

    def check(self, df: DataFrame, name: str) -> list[str]:
        """Output columns the existing table lacks (empty when absent)."""
        cols = self.columns(df.sparkSession, name)
        return [] if cols is None else missing_target_columns(df.columns, cols)

    def overwrite(self, df: DataFrame, name: str, batch: int | None = None, publish: bool = True) -> str:
        """Replace every row, keeping the definition; create the table when absent.

        The column check runs before anything is written, and the new rows
        only become visible once the whole write has committed. With
        ``publish=False`` they stay invisible until ``publish`` is called with
        the returned path.
        """
        spark = df.sparkSession
        definition = self.definition(spark, name)
        if definition is None:
            return self._write_snapshot(df, name, batch, publish)
        missing = missing_target_columns(df.columns, definition.fieldNames())
        if missing:
            raise ColumnMismatch(name, missing)
        return self._write_snapshot(align_to_definition(df, definition), name, batch, publish)


def _parse_snapshot_name(base: str) -> tuple[int, int | None] | None:
    """``(sequence, batch)`` from ``v<seq>[-b<batch>]-<id>``, or None."""
    parts = base.split("-")
    if len(parts) < 2 or not parts[0].startswith("v") or not parts[0][1:].isdigit():
        return None
    batch = None
    if len(parts) >= 3 and parts[1].startswith("b") and parts[1][1:].isdigit():
        batch = int(parts[1][1:])
    return int(parts[0][1:]), batch

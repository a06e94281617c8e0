"""Tables that are stored in batches, each of which counts as a whole or not at all.

A batch is a Parquet folder for each table it adds rows to. It is written
first and counts once the log beside it says so, in one small file that
appears at once. A job that stops before that leaves files that no reader
looks at, and can simply run again. The same entry can retire the batches that
the new one replaces, so readers see either the old copy or the new one.

Files of retired batches stay where they are: jobs that started before may
still read them, and only their owner knows when to delete them. One job at a
time may write to a store.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scorebook.sources.sinks import read_parquet_if_present

LOG_DDL = "batch string, table_name string, path string, counts boolean"


def _log(spark: SparkSession, root: str) -> list[tuple[str, str, str]]:
    """``(batch, table, path)`` of everything that counts."""
    log = read_parquet_if_present(spark, f"{root}/log")
    rows = log.collect() if log is not None else []
    retired = {r.path for r in rows if not r.counts}
    return sorted((r.batch, r.table_name, r.path) for r in rows if r.counts and r.path not in retired)


def paths(spark: SparkSession, root: str, table: str) -> dict[str, str]:
    """The folders of a table that count, by batch."""
    return {batch: path for batch, name, path in _log(spark, root) if name == table}


def read(spark: SparkSession, root: str, table: str, schema: StructType | str, only: Iterable[str] | None = None) -> DataFrame:
    """The rows of a table, or of its batches in ``only``; none when nothing has been stored."""
    found = paths(spark, root, table)
    wanted = [path for batch, path in found.items() if only is None or batch in only]
    return spark.read.schema(schema).parquet(*wanted) if wanted else spark.createDataFrame([], schema)


def enter(spark: SparkSession, root: str, added: dict[str, str], retired: Iterable[tuple[str, str]] = ()) -> str:
    """Make folders of complete rows (table -> path) count as one new batch, in place of ``retired`` (table, path)."""
    batch = uuid.uuid4().hex
    rows = [(batch, table, path, True) for table, path in added.items()] + [(batch, table, path, False) for table, path in retired]
    spark.createDataFrame(rows, LOG_DDL).coalesce(1).write.mode("append").parquet(f"{root}/log")
    return batch


def add(spark: SparkSession, root: str, tables: dict[str, DataFrame], retired: Iterable[tuple[str, str]] = ()) -> str:
    """Write rows of one or more tables and make them count together; returns the batch."""
    folder = f"{root}/batches/{uuid.uuid4().hex}"
    for table, rows in tables.items():
        rows.write.parquet(f"{folder}/{table}")
    return enter(spark, root, {table: f"{folder}/{table}" for table in tables}, retired)


def compact(spark: SparkSession, root: str, table: str, schema: StructType | str, file_bytes: int = 128 << 20) -> int:
    """Rewrite a table's small files into few files of about ``file_bytes``; returns how many new files there are.

    Folders whose files are on average at least half that size stay as they
    are. The rows of all others go round-robin to the new files, which makes
    these even, and the new folder replaces the old ones once it is complete.
    """
    small, total = [], 0
    for path in paths(spark, root, table).values():
        files = spark.read.schema(schema).parquet(path).select("_metadata.file_path", "_metadata.file_size").distinct()
        count, size = files.selectExpr("count(*)", "coalesce(sum(file_size), 0)").first()
        if count and size < count * file_bytes / 2:
            small.append((path, count))
            total += size
    wanted = max(1, round(total / file_bytes))
    if sum(count for _, count in small) <= wanted:
        return 0
    rows = spark.read.schema(schema).parquet(*[path for path, _ in small])
    add(spark, root, {table: rows.repartition(wanted)}, [(table, path) for path, _ in small])
    return wanted

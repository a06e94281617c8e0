"""What the text operators share: their input layout, stored intermediate tables and byte-wise splitting."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.session import run_folder

#: Runs of ASCII white space, as a Java pattern. ``bytes.split()`` cuts at the same characters.
SPACES = r"[\x20\x09-\x0D]+"


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, text`` of the documents, with '' for a NULL text; no other column is carried along."""
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def let(value: Column, body) -> Column:
    """``body(value)``, with ``value`` computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows of ``df``, written once below the shared checkpoint folder and read from there.

    Cuts the lineage: a lost executor costs a read of these files, not a run of what made them.
    """
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def byte_rows(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each value of a string column, without decoding them; NULL gives b''."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary())
    for value in column:
        yield value.as_py() or b""


def joined_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column in one array, and where each value starts (with the end as last entry)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    starts = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)[starts[0]:starts[-1]]
    return data, starts - starts[0]


def batches(columns: dict[str, Iterable], schema: pa.Schema, rows: int = 20_000) -> Iterator[pa.RecordBatch]:
    """Columns held in memory as record batches of at most ``rows`` rows."""
    table = pa.table([pa.array(columns[f.name], f.type) for f in schema], schema=schema)
    yield from table.to_batches(max_chunksize=rows)


def bit_filter(keys: DataFrame, bits: int) -> np.ndarray:
    """A set of 64-bit keys (the only column) as a filter of ``bits`` bits: none is missed, few others pass.

    The tasks' bits are merged by Spark; ``bits / 8`` bytes reach the driver, however many keys there are.
    """
    bit = F.pmod(F.col(keys.columns[0]), F.lit(bits))
    filled = keys.groupBy(F.shiftright(bit, 6).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), (bit % 64).cast("int"))).alias("bits")).toArrow()
    words = np.zeros(bits // 64, np.uint64)
    words[filled["word"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)
    return words


def passes(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the 64-bit keys the filter lets through."""
    at = keys.astype(np.uint64) & np.uint64(len(words) * 64 - 1)
    return (words[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)

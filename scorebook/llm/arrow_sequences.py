"""Token ids as Arrow files of equal-length sequences, for training jobs that read at random without copying.

Each file holds record batches with two fixed-size-list columns: ``ids`` and ``mask`` (false where the last
sequence of the file is padded). Every sequence lies at a known place of a buffer, so a reader that maps the file
slices any of them, ids and mask alike, without decoding the others. A second Arrow file beside it lists the
documents. Files follow one another in ascending order of document id.

A task writes under names of its own attempt, and only the files that its result lists count. An attempt that is
lost or repeated leaves files that nothing refers to, never a half-written or doubled one in the data set.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorebook.llm.inputs import byte_rows, stored, texts
from scorebook.llm.token_ids import token_ids
from scorebook.session import run_folder

SEQUENCES_PER_BATCH = 512
DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])
FILES = "path string, first_doc_id bigint, n_documents bigint, n_tokens bigint"


def file_system(path: str) -> tuple[pa.fs.FileSystem, str]:
    """The store a path or URI names (local, hdfs, s3, gs, abfs) and the path in it."""
    return pa.fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))


def sequence_schema(length: int, vocabulary: int) -> pa.Schema:
    """Ids take two bytes each where the vocabulary allows it."""
    ids = pa.uint16() if vocabulary <= 1 << 16 else pa.uint32()
    return pa.schema([("ids", pa.list_(pa.field("item", ids, nullable=False), length)),
                      ("mask", pa.list_(pa.field("item", pa.bool_(), nullable=False), length))])


class SequenceFile:
    """Writes a stream of ids as full sequences; the last one is padded when the file is closed."""

    def __init__(self, path: str, length: int, vocabulary: int):
        self.schema, self.length = sequence_schema(length, vocabulary), length
        self.dtype = self.schema.field("ids").type.value_type.to_pandas_dtype()
        fs, place = file_system(path)
        fs.create_dir(place.rsplit("/", 1)[0], recursive=True)
        self.sink = fs.open_output_stream(place)
        self.writer = pa.ipc.new_file(self.sink, self.schema)
        self.waiting: list[np.ndarray] = []
        self.n_waiting = 0

    def add(self, ids: bytes) -> None:
        self.waiting.append(np.frombuffer(ids, "<u4").astype(self.dtype))
        self.n_waiting += len(ids) // 4
        if self.n_waiting >= self.length * SEQUENCES_PER_BATCH:
            self._write(self.n_waiting // self.length)

    def _write(self, sequences: int) -> None:
        flat = np.concatenate([*self.waiting, np.zeros(0, self.dtype)])
        n, used = sequences * self.length, min(sequences * self.length, len(flat))
        for at in range(0, n, self.length * SEQUENCES_PER_BATCH):  # a long document fills several batches
            size = min(n - at, self.length * SEQUENCES_PER_BATCH)
            ids = np.zeros(size, self.dtype)
            part = flat[at:at + size]
            ids[:len(part)] = part
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(values), type=field.type)
                     for values, field in zip((ids, np.arange(size) < len(part)), self.schema)]
            self.writer.write_batch(pa.record_batch(lists, schema=self.schema))
        self.waiting, self.n_waiting = [flat[used:]], len(flat) - used

    def close(self) -> None:
        if self.n_waiting:
            self._write(-(-self.n_waiting // self.length))
        self.writer.close()
        self.sink.close()


def write_sequences(docs: DataFrame, tokenizer: str, folder: str | None = None, end_id: int = 1,
                    length: int = 2048, vocabulary: int = 1 << 16,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, add ``end_id``, and write the ids below ``folder``; one row per file written.

    A NULL or empty text is its end id alone. Rows with one id stand together, ordered by text; a NULL id
    comes first. ``folder`` (by default a new one below the checkpoint folder) must be reachable from every
    executor. The returned table is stored, so reading it does not write again.
    """
    folder = folder or run_folder(docs.sparkSession, "sequences")

    def write(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = token_ids(tokenizer), np.array([end_id], "<u4").tobytes()
        path, out, listed = f"{folder}/{uuid.uuid4().hex}", None, []
        total = 0
        for part in parts:
            for doc_id, text in zip(part.column("doc_id").to_pylist(), byte_rows(part.column("text"))):
                out = out or SequenceFile(f"{path}.arrow", length, vocabulary)
                ids = encode(text) + end
                out.add(ids)
                listed.append((doc_id, total, len(ids) // 4))
                total += len(ids) // 4
        if out:
            out.close()
            fs, place = file_system(f"{path}.documents.arrow")
            with fs.open_output_stream(place) as sink, pa.ipc.new_file(sink, DOCUMENTS) as writer:
                writer.write_table(pa.table(list(zip(*listed)), schema=DOCUMENTS))
            yield pa.RecordBatch.from_pylist([{"path": path, "first_doc_id": listed[0][0], "n_documents": len(listed), "n_tokens": total}])

    ordered = texts(docs, id_col, text_col).repartitionByRange("doc_id", "text").sortWithinPartitions("doc_id", "text")
    return stored(ordered.mapInArrow(write, FILES), "sequence-files")


def read_documents(files: DataFrame) -> DataFrame:
    """One row per document of the written files: where its ids start in the whole stream, how many, their crc32.

    ``files`` is what ``write_sequences`` returned. The crc32 is of the ids as little-endian 32-bit integers,
    taken from the sequences that the files hold.
    """
    before = Window.orderBy(F.col("first_doc_id").asc_nulls_first(), "path").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("before", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))  # one row per file

    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for file in part.select(["path", "before"]).to_pylist():
                yield from _read_file(file["path"], file["before"])

    return placed.repartition(max(1, files.count())).mapInArrow(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def _read_file(path: str, before: int) -> Iterator[pa.RecordBatch]:
    fs, place = file_system(path)
    opened = (lambda p: pa.memory_map(p)) if isinstance(fs, pa.fs.LocalFileSystem) else fs.open_input_file
    documents = pa.ipc.open_file(opened(f"{place}.documents.arrow")).read_all()
    data = pa.ipc.open_file(opened(f"{place}.arrow"))
    starts, sizes = documents["start"].to_numpy(), documents["n_tokens"].to_numpy()
    sums = np.zeros(len(starts), np.int64)
    at = k = 0
    for i in range(data.num_record_batches):
        ids = data.get_batch(i).column("ids").flatten().to_numpy(zero_copy_only=True).astype("<u4")
        while k < len(starts) and starts[k] < at + len(ids):
            end = starts[k] + sizes[k]
            sums[k] = zlib.crc32(ids[max(0, starts[k] - at):end - at], int(sums[k]))
            if end > at + len(ids):  # goes on in the next batch
                break
            k += 1
        at += len(ids)
    table = documents.set_column(1, "start", pa.array(starts + before)).append_column("ids_crc32", pa.array(sums))
    yield from table.to_batches(max_chunksize=20_000)

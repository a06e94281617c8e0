"""Reading zip archives of match files where they are stored.

``zip_members`` is a Spark data source over a folder of zip files. Every
archive is cut into slices of its bytes, and a task reads the members that
start within its slice: it opens the archive's directory, seeks to them and
leaves the rest alone. So one large archive is shared by many tasks, and none
is ever held in memory. Small archives are read several to a task. Files are
opened through ``pyarrow.fs``, on any storage it knows by the path's scheme.
"""

from __future__ import annotations

import datetime as dt
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

#: Bytes of archives that one task reads.
SLICE_BYTES = 64 << 20
MEMBER_DDL = ("archive string, member_name string, body string, member_mtime timestamp_ntz, "
              "landed_at timestamp_ntz, problem string")


@dataclass(frozen=True)
class ArchiveSlice:
    """The members of an archive that start in a range of its bytes."""

    path: str
    arrived: dt.datetime
    start: int
    stop: int


@dataclass
class Slices(InputPartition):
    """What one task reads."""

    slices: list[ArchiveSlice]


def _storage(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def plan_slices(files: list[tuple[str, dt.datetime, int]], slice_bytes: int) -> list[Slices]:
    """Slices of (path, time, size) files, dealt to tasks of at most ``slice_bytes`` each."""
    tasks, room = [], 0
    for path, arrived, size in files:
        for start in range(0, max(size, 1), slice_bytes):
            part = ArchiveSlice(path, arrived, start, start + slice_bytes)
            taken = min(size - start, slice_bytes)
            if taken > room:
                tasks.append(Slices([]))
                room = slice_bytes
            tasks[-1].slices.append(part)
            room -= taken
    return tasks


def read_slice(part: ArchiveSlice) -> Iterator[tuple]:
    """A slice's members; of a name listed twice in an archive, only the last entry counts.

    An archive that is no complete zip gives one row without a member, and a
    member that cannot be read, or is no UTF-8 text, a row without a body;
    ``problem`` says why.
    """
    storage, path = _storage(part.path)
    name = path.rsplit("/", 1)[-1]
    with storage.open_input_file(path) as file:
        try:
            archive = zipfile.ZipFile(file)
        except (zipfile.BadZipFile, OSError, EOFError, ValueError) as error:
            if part.start == 0:
                yield name, None, None, None, part.arrived, str(error)
            return
        for member in {m.filename: m for m in archive.infolist() if not m.is_dir()}.values():
            if part.start <= member.header_offset < part.stop:
                body = problem = None
                try:
                    body = archive.read(member).decode("utf-8")
                except (zipfile.BadZipFile, zlib.error, EOFError, OSError, ValueError, RuntimeError) as error:
                    problem = str(error)
                yield name, member.filename, body, _written(member), part.arrived, problem


def _written(member: zipfile.ZipInfo) -> dt.datetime | None:
    try:
        return dt.datetime(*member.date_time)
    except ValueError:  # a zeroed or invalid date field
        return None


class ZipReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.path, self.slice_bytes = options["path"], int(options.get("sliceBytes", SLICE_BYTES))

    def partitions(self) -> list[Slices]:
        storage, folder = _storage(self.path)
        scheme = self.path.partition("://")[0] + "://" if "://" in self.path else ""
        files = [f for f in storage.get_file_info(fs.FileSelector(folder)) if f.is_file and f.path.endswith(".zip")]
        # Paths on named storage keep their host; local ones are plain paths.
        root = self.path.rstrip("/") if scheme and scheme != "file://" else None
        return plan_slices(
            [(f"{root}/{f.base_name}" if root else f.path, f.mtime.astimezone(dt.timezone.utc).replace(tzinfo=None), f.size)
             for f in sorted(files, key=lambda f: f.path)], self.slice_bytes) or [Slices([])]

    def read(self, partition: Slices) -> Iterator[tuple]:
        for part in partition.slices:
            yield from read_slice(part)


class ZipMembers(DataSource):
    """``spark.read.format("zip_members").load(folder)``; option ``sliceBytes`` sets how much a task reads."""

    @classmethod
    def name(cls) -> str:
        return "zip_members"

    def schema(self) -> str:
        return MEMBER_DDL

    def reader(self, schema) -> ZipReader:
        return ZipReader(self.options)


def read_archives(spark: SparkSession, folder: str, arrivals: DataFrame | None = None,
                  slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Every member of the zip archives in ``folder``, in the ``match_files`` layout, with ``problem``.

    An archive arrived when its file was last written, unless ``arrivals``
    (``archive, landed_at``, one row per archive) says otherwise, as it must
    for copies of the files first received.
    """
    spark.dataSource.register(ZipMembers)
    members = spark.read.format("zip_members").option("sliceBytes", slice_bytes).load(folder)
    if arrivals is None:
        return members
    known = arrivals.select("archive", F.col("landed_at").cast("timestamp_ntz").alias("_arrived"))
    return members.join(known, "archive", "left").withColumn(
        "landed_at", F.coalesce("_arrived", "landed_at")).drop("_arrived")


def unreadable_archives(members: DataFrame) -> DataFrame:
    """Archives that are no complete zip: ``archive, landed_at, problem``."""
    return members.where(F.col("member_name").isNull()).select("archive", "landed_at", "problem")

"""Best-fit packing of documents into training sequences, all documents of a length at a time.

Documents are sorted by length and open sequences by the room they have left. In each superstep the documents of
the greatest length not yet placed look up their successor among the gaps, the tightest one that holds them;
ranks decide which document gets which gap (the k-th document the k-th gap, so no two collide); the gaps shrink,
and the step repeats until every document has a place. Lengths and rooms are whole numbers up to the sequence
length, so a step moves ranges of ranks, not rows: the plan has a few thousand ranges however many documents there
are. Spark does all that grows: encoding, ranking, and looking up each document's range.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.llm.inputs import byte_rows, stored
from scorebook.llm.token_ids import token_ids

PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids_crc32", pa.int64()), ("part", pa.string()), ("nth", pa.int64()), ("stretch", pa.int64())])


def pieces(docs: DataFrame, tokenizer: str, size: int = 1024, end_id: int = 2,
           id_col: str = "doc_id", text_col: str = "text", stretch: Column | None = None) -> DataFrame:
    """Every document's ids cut into pieces of at most ``size``; only the first of several may be shorter.

    ``part`` and ``nth`` number the pieces of each length within the task that made them. ``stretch`` is carried along.
    """
    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, end = token_ids(tokenizer), np.array([end_id], "<u4").tobytes()
        part_id, seen = str(TaskContext.get().partitionId()), Counter()
        for part in parts:
            rows = []
            for doc_id, at, text in zip(part.column("doc_id").to_pylist(), part.column("stretch").to_pylist(), byte_rows(part.column("text"))):
                ids = encode(text) + end
                total = len(ids) // 4
                cuts = [0, *range(total % size or size, total + 1, size)]
                for k, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((doc_id, k, start, stop - start, zlib.crc32(ids[4 * start:4 * stop]), part_id, seen[stop - start], at))
                    seen[stop - start] += 1
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), PIECES)], schema=PIECES) if rows else (
                pa.RecordBatch.from_pylist([], schema=PIECES))

    placed = docs.withColumn("_stretch", F.lit(0) if stretch is None else stretch)
    rows = placed.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.col("_stretch").cast("bigint").alias("stretch"))
    return rows.mapInArrow(
        cut, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, part string, nth bigint, stretch bigint")


def plan(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length: (length, first rank, end rank, first sequence, offset).

    The pieces ranked ``first`` to ``end - 1`` go to as many consecutive sequences, all at one offset.
    """
    gaps: defaultdict[int, list[tuple[int, int]]] = defaultdict(list)  # room left -> ranges of sequences
    placed, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, n = 0, counts[length]
        while rank < n:
            room = min((r for r, ranges in gaps.items() if r >= length and ranges), default=None)
            if room is None:  # no gap holds this length: open as many sequences as the rest can fill
                fresh = -(-(n - rank) // (size // length))
                gaps[size].append((opened, fresh))
                opened += fresh
                continue
            first, free = gaps[room].pop()
            taken = min(free, n - rank)
            placed.append((length, rank, rank + taken, first, size - room))
            if taken < free:
                gaps[room].append((first + taken, free - taken))
            if room > length:
                gaps[room - length].append((first, taken))
            rank += taken
    return placed


def pack(docs: DataFrame, tokenizer: str, size: int = 1024, end_id: int = 2,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: what it holds, and its sequence and offset there.

    A NULL or empty text is its end id alone. Repeated rows are packed as often as they occur. Offsets within a
    sequence start at 0 and leave no gap. An empty table gives no rows.
    """
    spark = docs.sparkSession
    cut = stored(pieces(docs, tokenizer, size, end_id, id_col, text_col), "pieces")
    tallies = cut.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = tallies.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    counts = {r["length"]: r["n"] for r in tallies.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most `size` rows
    places = spark.createDataFrame(plan(counts, size), "length bigint, first bigint, end bigint, sequence bigint, offset bigint")
    ranked = cut.join(ranks, ["length", "part"]).withColumn("rank", F.col("before") + F.col("nth"))
    found = ranked.join(F.broadcast(places), "length").where("rank >= first and rank < end")
    return found.select("doc_id", "piece", "start", "length", "ids_crc32",
                        (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset")


def pack_stretches(docs: DataFrame, tokenizer: str, stretch: Column, size: int = 1024, end_id: int = 2,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """As ``pack``, but each stretch of documents fills sequences of its own, numbered stretch after stretch.

    The order of the stretches thus survives packing. Within a stretch the sequences are shuffled, since best fit
    makes those of the longest pieces first. One task holds the pieces of a stretch, without their ids.
    """
    def place(table: pa.Table) -> pa.Table:
        length, number = table["length"].to_numpy(), table["stretch"][0].as_py() or 0
        by = np.lexsort((table["start"].to_numpy(), table["ids_crc32"].to_numpy(), table["doc_id"].fill_null(-1 << 63).to_numpy(), length))
        sequence, offset = np.empty(len(by), np.int64), np.empty(len(by), np.int64)
        for n, first, end, opened, at in plan(Counter(length.tolist()), size):
            chosen = by[np.searchsorted(length[by], n) + np.arange(first, end)]
            sequence[chosen], offset[chosen] = opened + np.arange(end - first), at
        sequence = np.random.default_rng(abs(number)).permutation(sequence.max() + 1)[sequence]
        return table.select(["stretch", "doc_id", "piece", "start", "length", "ids_crc32"]).append_column(
            "sequence", pa.array(sequence)).append_column("offset", pa.array(offset))

    cut = pieces(docs, tokenizer, size, end_id, id_col, text_col, stretch)
    packed = stored(cut.groupBy("stretch").applyInArrow(
        place, "stretch bigint, doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence bigint, offset bigint"), "packed-stretches")
    before = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    firsts = packed.groupBy("stretch").agg((F.max("sequence") + 1).alias("n"))  # one row per stretch
    firsts = firsts.select(F.col("stretch").alias("_stretch"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return packed.join(F.broadcast(firsts), F.col("stretch").eqNullSafe(F.col("_stretch"))).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("sequence")).alias("sequence_id"), "offset")

"""Removing passages that repeat anywhere in a collection, by suffix arrays over the places where they can.

A byte goes if a string of ``length`` bytes covers it that also starts earlier (in a smaller id, or before in the
same document). Sorting every suffix of a collection is out of reach, and needless. Each window of ``length`` bytes
is filed under its anchor, the 16 bytes in it with the least hash: equal windows have equal anchors. Neighbouring
windows with one anchor form a segment, about one for every 40 bytes.

1. A segment found whole at an earlier place is a repeat, and one whose anchor occurs nowhere else is none. Common
   phrases make anchors that many texts share by chance. But equal windows agree in ``length`` bytes around the
   anchor, so at least half of the others follow it or precede it: a segment that no other matches on either side is
   none as well.
2. What is left are segments that agree in part, at the ends of repeated passages and around edits. Bundles of
   them, by anchor, are sorted as suffix arrays in two stages: suffixes smaller than their successors are sorted
   directly, the others follow by scanning the buckets of first bytes. Neighbours with a common prefix of
   ``length`` bytes are equal windows, of which all but the earliest are repeats.
3. An anchor with so many segments that a bundle cannot hold them has its windows grouped by digest instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from scorebook.functions.nested import free_name
from scorebook.llm.inputs import bit_filter, byte_rows, passes, stored, texts

GRAM = 16
CHUNK_BYTES = 1 << 21
#: Bits of the filter for segments to look at again: 16 or more for each, between these bounds.
FILTER_BITS, MOST_FILTER_BITS = 1 << 26, 1 << 30
#: Segments of one anchor that a bundle takes, and segments in a bundle on average.
MOST_IN_BUNDLE, BUNDLE = 20_000, 10_000
_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
PLACE = ["doc_id", "key", "start", "stop"]


def words_at(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from every position as one number in which the first byte weighs most; zeros follow the end."""
    padded = np.append(data, np.zeros(8, np.uint8))
    return np.ndarray((len(data),), ">u8", padded.tobytes(), strides=(1,)).astype(np.uint64)


def _side(word: np.ndarray, at: np.ndarray, size: int, inside: np.ndarray) -> np.ndarray:
    """A 32-bit hash of the ``size`` bytes from each position; 0 where they do not lie inside the segment."""
    found, at = np.zeros(len(at), np.uint64), np.where(inside, at, 0)
    for k in range(0, size, 8):
        found = (found ^ word[at + min(k, max(size - 8, 0))] >> np.uint64(8 * max(8 - size, 0))) * _M1
        found ^= found >> np.uint64(32)
    return np.where(inside, found & np.uint64(0xFFFFFFFF) | np.uint64(1), np.uint64(0))


def segments(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end, anchor hash and sides of the segments of texts laid end to end; ``ends`` are the texts' ends.

    The sides are hashes of as many bytes before the anchor (the upper half of the number) and after it as equal
    windows have in common on one side at least.
    """
    n = len(data) - length + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 4
    word = words_at(data)
    grams = ((word[:-8] * _M1) ^ (word[8:] * _M2) ^ (word[:-8] >> np.uint64(29))) * _M1
    grams = (grams ^ grams >> np.uint64(32)) * _M2
    # The hash, then the position: the least of a window is its first gram with the least hash.
    least, span = grams & ~np.uint64(CHUNK_BYTES * 64 - 1) | np.arange(len(grams), dtype=np.uint64), 1
    width = length - GRAM + 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    least = least[:n]
    inside = np.arange(n) + length <= ends[np.searchsorted(ends, np.arange(n), side="right")]
    start = np.flatnonzero(inside & np.append(True, (least[1:] != least[:-1]) | ~inside[:-1]))
    last = np.flatnonzero(inside & np.append((least[1:] != least[:-1]) | ~inside[1:], True))
    stop, anchor, size = last + length, (least[start] & np.uint64(CHUNK_BYTES * 64 - 1)).astype(np.int64), width // 2
    before = _side(word, anchor - size, size, anchor - size >= start)
    after = _side(word, anchor + GRAM, size, anchor + GRAM + size <= stop)
    return start, stop, grams[anchor].view(np.int64), (before << np.uint64(32) | after).view(np.int64)


def _chunks(part: pa.RecordBatch, length: int) -> Iterator[tuple]:
    """Texts of a batch laid end to end in pieces of bounded size: bytes, ends, and id, key and shift of each.

    A text too long for a piece is cut so that its pieces overlap and every window lies whole in one of them.
    """
    held, size = [], 0
    for doc_id, key, text in zip(part.column("doc_id").to_pylist(), part.column("key").to_pylist(), byte_rows(part.column("text"))):
        for at in range(0, max(1, len(text) - length + 1), CHUNK_BYTES):
            piece = text[at:at + CHUNK_BYTES + length - 1]
            held.append((piece, doc_id, key, at))
            size += len(piece)
            if size >= CHUNK_BYTES:
                yield _laid(held)
                held, size = [], 0
    if held:
        yield _laid(held)


def _laid(held: list[tuple]) -> tuple:
    pieces, ids, keys, shifts = zip(*held)
    return b"".join(pieces), np.cumsum([len(p) for p in pieces]), pa.array(ids, pa.int64()), np.array(keys, np.int64), np.array(shifts, np.int64)


def _segment_rows(docs: DataFrame, length: int, wanted: np.ndarray | None) -> DataFrame:
    """A row for every segment, with the hash of its bytes, or for the wanted ones with the bytes themselves."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def find(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for text, ends, ids, keys, shifts in _chunks(part, length):
                start, stop, anchor, sides = segments(np.frombuffer(text, np.uint8), ends, length)
                doc = np.searchsorted(ends, start, side="right")
                first = np.concatenate([[0], ends[:-1]])[doc] - shifts[doc]  # where the document begins, seen from here
                if shared.value is not None:
                    chosen = passes(shared.value, keys[doc] ^ (start - first))
                    start, stop, anchor, sides, doc, first = (x[chosen] for x in (start, stop, anchor, sides, doc, first))
                view = memoryview(text)
                spans = [view[a:b] for a, b in zip(start.tolist(), stop.tolist())]
                content = (pa.array(np.array([xxh3_64_intdigest(s) for s in spans], np.uint64).view(np.int64)) if shared.value is None
                           else pa.array([bytes(s) for s in spans], pa.binary()))
                yield from _sliced(pa.record_batch([pa.array(anchor), pa.array(sides), content, ids.take(pa.array(doc)), pa.array(keys[doc]),
                                                    pa.array(start - first), pa.array(stop - first)], names=["anchor", "sides", "content", *PLACE]))

    kind = "bigint" if wanted is None else "binary"
    return docs.mapInArrow(find, f"anchor bigint, sides bigint, content {kind}, doc_id bigint, key bigint, start bigint, stop bigint")


def _sliced(batch: pa.RecordBatch, rows: int = 20_000) -> Iterator[pa.RecordBatch]:
    yield from (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``data`` in the order of the suffixes from there, by their first ``depth`` bytes at least."""
    n = len(data)
    following = np.append(data[1:], 0).astype(np.int16)
    differs = np.flatnonzero((data != following) | (np.arange(n) == n - 1))
    turn = differs[np.searchsorted(differs, np.arange(n))]  # where the run of equal bytes ends
    small = (data[turn] < following[turn]) & (turn < n - 1)

    # First stage: suffixes smaller than their successors, eight bytes at a time, as long as some are alike.
    order = np.flatnonzero(small)
    word = np.append(words_at(data), np.zeros(depth + 8, np.uint64))
    group, open_ = np.zeros(len(order), np.int64), np.arange(len(order))
    for at in range(0, depth, 8):
        by = np.lexsort((word[order[open_] + at], group[open_]))
        order[open_] = order[open_][by]
        key, old = word[order[open_] + at], group[open_]
        new = np.append(True, (key[1:] != key[:-1]) | (old[1:] != old[:-1]))[:len(key)]
        group[open_] = np.maximum.accumulate(np.where(new, open_, 0))
        alone = new & np.append(new[1:], True)[:len(new)]
        open_ = open_[~alone]
        if not len(open_):
            break

    # Second stage: in the bucket of each first byte the greater suffixes come first, in the order of their successors.
    rank, result = np.full(n + 1, -1, np.int64), np.empty(n, np.int64)
    ends = np.cumsum(np.bincount(data, minlength=256))
    smalls = np.cumsum(np.bincount(data[order], minlength=256))
    for byte in np.flatnonzero(np.bincount(data, minlength=256)):
        own = order[smalls[byte - 1] if byte else 0:smalls[byte]]
        result[ends[byte] - len(own):ends[byte]] = own
        rank[own] = np.arange(ends[byte] - len(own), ends[byte])
    great = np.flatnonzero(~small)
    great = great[np.argsort(data[great], kind="stable")]
    bounds = np.searchsorted(data[great], np.arange(257))
    for byte in np.flatnonzero(np.diff(bounds)):
        bucket, at = great[bounds[byte]:bounds[byte + 1]], ends[byte - 1] if byte else 0
        run = turn[bucket] - bucket  # a longer run of the byte sorts later
        bucket = bucket[np.argsort(run, kind="stable")]
        for wave in np.split(bucket, np.flatnonzero(np.diff(np.sort(run))) + 1):
            wave = wave[np.argsort(rank[wave + 1], kind="stable")]
            result[at:at + len(wave)] = wave
            rank[wave] = np.arange(at, at + len(wave))
            at += len(wave)
    return result


def repeated_windows(contents: list[bytes], order: np.ndarray, start: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of the contents that equal an earlier one: the content's number and the first byte within it.

    ``order`` ranks the contents' documents and ``start`` is where each content begins in its own.
    """
    data = np.frombuffer(b"\xff".join(contents) + b"\xff", np.uint8)  # no UTF-8 text holds this byte
    sizes = np.array([len(c) + 1 for c in contents])
    firsts = np.cumsum(sizes) - sizes
    place = suffix_array(data, length)
    owner = np.repeat(np.arange(len(contents)), sizes)[place]
    inner = place - firsts[owner]
    whole = inner + length < sizes[owner]
    place, owner, inner = place[whole], owner[whole], inner[whole]
    word = np.append(words_at(data), np.zeros(length, np.uint64))
    same = np.ones(max(len(place) - 1, 0), bool)
    for at in [*range(0, length - 8, 8), length - 8]:
        same &= word[place[1:] + at] == word[place[:-1] + at]
    group = np.cumsum(np.append(True, ~same)[:len(place)])
    by = np.lexsort((start[owner] + inner, order[owner], group))
    later = by[1:][group[by][1:] == group[by][:-1]]
    return owner[later], inner[later]


def _runs(owner: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring windows of one owner as one range of bytes."""
    by = np.lexsort((first, owner))
    owner, first = owner[by], first[by]
    cut = np.append(True, (owner[1:] != owner[:-1]) | (first[1:] != first[:-1] + 1))[:len(first)]
    last = np.append(cut[1:], True)[:len(first)]
    return owner[cut], first[cut], first[last] + length


def _in_bundles(partial: DataFrame, bundles: int, length: int) -> DataFrame:
    """Repeats among the segments of each bundle."""
    def match(table: pa.Table) -> pa.Table:
        # Rows that agree in id and text bring the same segments: each counts once, or it would repeat itself.
        places = np.stack([table[c].fill_null(-1 << 63).to_numpy() for c in PLACE[:3]])
        table = table.take(pa.array(np.unique(places, axis=1, return_index=True)[1]))
        # What the filter let through by chance has an anchor of its own.
        _, which, counts = np.unique(table["anchor"].to_numpy(), return_inverse=True, return_counts=True)
        table = table.filter(pa.array(counts[which] > 1))
        if not table.num_rows:
            return table.select(PLACE)
        doc, key, start = (table[c].fill_null(-1 << 63).to_numpy() for c in PLACE[:3])
        by = np.lexsort((key, doc))
        order = np.empty(len(by), np.int64)
        order[by] = np.cumsum(np.append(False, (doc[by][1:] != doc[by][:-1]) | (key[by][1:] != key[by][:-1]))[:len(by)])
        owner, first, stop = _runs(*repeated_windows(table["content"].to_pylist(), order, start, length), length)
        found = table.select(["doc_id", "key"]).take(pa.array(owner))
        return found.append_column("start", pa.array(start[owner] + first)).append_column("stop", pa.array(start[owner] + stop))

    bundle = F.pmod(F.xxhash64("anchor"), F.lit(bundles))
    return partial.groupBy(bundle).applyInArrow(match, "doc_id bigint, key bigint, start bigint, stop bigint")


def _by_digest(partial: DataFrame, length: int) -> DataFrame:
    """Repeats among any number of segments: every window is a row, and equal ones are found by digest."""
    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for row in part.to_pylist():
                c = row["content"]
                n = len(c) - length + 1
                yield pa.record_batch([pa.array([xxh3_128_digest(c[i:i + length]) for i in range(n)], pa.binary()),
                                       pa.array([row["doc_id"]] * n, pa.int64()), pa.array([row["key"]] * n, pa.int64()),
                                       pa.array(range(row["start"], row["start"] + n), pa.int64())], names=["digest", *PLACE[:3]])

    windows = partial.mapInArrow(cut, "digest binary, doc_id bigint, key bigint, start bigint")
    place = F.struct("doc_id", "key", "start")
    least = windows.groupBy("digest").agg(F.min(place).alias("least"), F.count("*").alias("n")).where("n > 1").drop("n")
    return windows.join(least, "digest").where(~place.eqNullSafe(F.col("least"))).select(*PLACE[:3], (F.col("start") + length).alias("stop"))


def repeated_ranges(docs: DataFrame, length: int = 100, most_in_bundle: int = MOST_IN_BUNDLE) -> DataFrame:
    """``doc_id, key, start, stop``: ranges of bytes to remove, which may overlap. ``docs``: ``doc_id, key, text``."""
    anchor, same, place = Window.partitionBy("anchor"), Window.partitionBy("anchor", "content"), F.struct("doc_id", "key", "start")
    filed = _segment_rows(docs, length, None).repartition("anchor").withColumn("first", F.min(place).over(same).eqNullSafe(place))
    filed = filed.withColumn("low", F.min("content").over(anchor)).withColumn("high", F.max("content").over(anchor))
    filed = filed.where("NOT first OR low < high")
    sides = [F.shiftrightunsigned("sides", 32), F.col("sides").bitwiseAND(F.lit(0xFFFFFFFF))]
    for side, name in zip(sides, ("before", "after")):
        alike = Window.partitionBy("anchor", name)
        filed = filed.withColumn(name, side).withColumn(name, (F.col(name) != 0) & (F.min("content").over(alike) < F.max("content").over(alike)))
    filed = stored(filed.where("NOT first OR before OR after").select("anchor", "first", *PLACE), "segments")
    partial = filed.where("first")
    several = partial.count()

    found = [filed.where("NOT first").select(*PLACE)]
    wanted = bit_filter(partial.select(F.col("key").bitwiseXOR(F.col("start"))),
                        min(max(FILTER_BITS, 1 << (16 * several).bit_length()), MOST_FILTER_BITS))
    contents = _segment_rows(docs, length, wanted).drop("sides")
    crowded = stored(partial.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > most_in_bundle).select("anchor"), "crowded-anchors")
    if crowded.count():
        contents = stored(contents, "segment-contents")
        found.append(_by_digest(contents.join(crowded, "anchor", "left_semi"), length))
        contents = contents.join(crowded, "anchor", "left_anti")
    found.append(_in_bundles(contents, 1 + several // BUNDLE, length))
    return reduce(DataFrame.union, found)


def _cut(text: bytes, starts: list[int] | None, stops: list[int] | None) -> tuple[bytes, int]:
    """What is left of a text without these ranges, and how many separate runs they form."""
    kept, at, runs, end = [], 0, 0, -1
    for start, stop in sorted(zip(starts or (), stops or ())):
        if start > end:
            runs += 1
        if start > at:
            kept.append(text[at:start])
        end = at = max(at, stop)
    return b"".join([*kept, text[at:]]), runs


def _with_ranges(docs: DataFrame, length: int, id_col: str, text_col: str, most_in_bundle: int) -> tuple[DataFrame, str, str]:
    """The documents with the starts and stops of ranges to remove from each (NULL: none), and these columns' names."""
    taken = {c.lower() for c in docs.columns}
    doc, content, starts, stops = (free_name(c, taken) for c in ("_id", "_key", "_starts", "_stops"))
    key = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    ranges = repeated_ranges(texts(docs, id_col, text_col).withColumn("key", F.xxhash64("text")), length, most_in_bundle)
    ranges = ranges.groupBy(F.col("doc_id").alias(doc), F.col("key").alias(content)).agg(
        F.collect_list("start").alias(starts), F.collect_list("stop").alias(stops))
    return docs.join(ranges, (key == F.col(content)) & docs[id_col].eqNullSafe(F.col(doc)), "left").drop(doc, content), starts, stops


def repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text",
            most_in_bundle: int = MOST_IN_BUNDLE) -> DataFrame:
    """What repeats in each document: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``.

    Texts are UTF-8 bytes; a NULL text is empty, and no match crosses documents. Of rows with one id the one whose
    text has the lesser hash counts as earlier; rows that agree in id and text count as one and keep a row each.
    A NULL id comes first.
    """
    def report(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rows = []
            for text, a, b in zip(byte_rows(part.column("text")), part.column("_starts").to_pylist(), part.column("_stops").to_pylist()):
                kept, spans = _cut(text, a, b)
                rows.append((len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.record_batch([part.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.string()]))],
                                  names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    ranged, _, _ = _with_ranges(texts(docs, id_col, text_col), length, "doc_id", "text", most_in_bundle)
    return ranged.mapInArrow(report, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")


def without_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, all columns kept, with the repeated bytes taken out of their texts.

    A character that a cut leaves incomplete goes as well. A document that was all repeats keeps its row, with an
    empty text; a NULL text stays NULL.
    """
    @F.pandas_udf("string")
    def keep(text: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.Series:
        return pd.Series([t if a is None else _cut(t.encode(), a.tolist(), b.tolist())[0].decode(errors="ignore") for t, a, b in zip(text, starts, stops)])

    ranged, starts, stops = _with_ranges(docs, length, id_col, text_col, MOST_IN_BUNDLE)
    return ranged.withColumn(text_col, keep(text_col, starts, stops)).select(*docs.columns)

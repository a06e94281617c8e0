"""Groups of documents whose word shingles overlap, by an exact set-similarity join with adaptive prefixes.

Two documents link when their sets of five-word shingles have a Jaccard similarity of at least ``similarity``.
All sets are sorted alike, with shingles that many documents share last. Linked sets must then share a shingle
among the first few of each (the prefix), and must share ``k`` if the prefixes are ``k - 1`` longer. A document
whose prefix holds frequent shingles would meet many candidates, so its prefix is lengthened and more matches are
asked of it. Sets that only share a long passage also share many of these, so where they meet, their parities
are compared first: 2,048 bits a set, of which two sets cannot differ in more than they have shingles that are not
common. For long sets these bits are too few to tell much, so pairs of them are compared once more in parities that
grow with the set. What is left is verified on the whole sets.

Near copies meet in most of their prefix, so shingles whose sets have the same least and greatest node are one
entry, with the number of shingles that each set has there. Two sets share at most the smaller number, so counts
can only come out too high, and no link is lost.

Copies of one set are one node throughout. Large groups of near copies are not compared pair by pair: each
node is first compared with a few that share prefix shingles, and pairs that these links already join need no
further look. When another such round, which reads all texts again, would cost as much as comparing the open pairs in
full, or no longer halves them, they are compared in full, so no link between different groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from scorebook.llm.inputs import bit_filter, byte_rows, passes, stored, texts
from scorebook.operators.graphs import connected_components

#: Shingles are counted in this many bins to find the frequent ones; a bin shared by chance only costs time.
COUNT_BINS = 1 << 22
#: Bits of the filter that spares documents without candidates a second look.
FILTER_BITS = 1 << 24
#: Sets of a shingle with which all others are compared in one round.
HUBS = 4
#: Pairs of prefixes that can be compared in the time that a round takes for each text: some 750 against 2.5 microseconds.
PAIRS_PER_TEXT = 300
#: Parity words of a set, 64 bits each.
PARITY_WORDS = 32
_MULTIPLIER, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def shingles(text: bytes, words: int = 5) -> np.ndarray:
    """The sorted distinct 64-bit hashes of a text's word shingles, A-Z in lower case.

    A text of fewer words is one shingle; a text without words has none.
    """
    found = text.lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    width = min(words, len(found))
    hashes = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
    n = len(found) - width + 1
    mixed = np.full(n, width, np.uint64)
    for k in range(width):
        mixed = (mixed ^ hashes[k:k + n]) * _MULTIPLIER
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed * _MIX)


def parity(s: np.ndarray, words: int = PARITY_WORDS) -> np.ndarray:
    """Whether an odd number of a set's shingles falls into each of 64 bins a word, as ``words`` integers.

    A shingle of both sets changes both alike, so the bits that differ are no more than the shingles that do.
    ``words`` is a power of two. The first half of the words, changed by the second, is the parity in half as many.
    """
    odd = np.bincount((s & np.uint64(64 * words - 1)).astype(np.int64), minlength=64 * words) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def long_parity(s: np.ndarray) -> np.ndarray | None:
    """The parity of a long set in two to four bins a shingle; None if ``parity`` has as many."""
    words = 1 << max(0, (len(s) - 1) // 32).bit_length()
    return parity(s, words) if words > PARITY_WORDS else None


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _survey(docs: DataFrame, words: int) -> DataFrame:
    """Rows of two kinds: every document with its set's size and identity, and bins with frequent shingles."""
    def survey(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, seen = np.zeros(COUNT_BINS, np.int32), 0
        for part in parts:
            rows = []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), byte_rows(part.column("text"))):
                s = shingles(text, words)
                np.add.at(counts, s & np.uint64(COUNT_BINS - 1), 1)
                seen += len(s)
                rows.append((doc_id, _signed(xxh3_64_intdigest(text)), len(s), _signed(xxh3_64_intdigest(s.tobytes())) if len(s) else None,
                             parity(s), long_parity(s)))
            columns = list(zip(*rows)) or [()] * 6
            yield pa.record_batch([*(pa.array(c, pa.int64()) for c in columns[:4]), *[pa.nulls(len(rows), pa.int64())] * 2,
                                   *(pa.array(c, bits) for c in columns[4:])], names=names)
        often = np.flatnonzero(counts > 4 + 2 * seen / COUNT_BINS)  # clearly above what chance puts in a bin
        yield pa.record_batch([*[pa.nulls(len(often), pa.int64())] * 4, pa.array(often), pa.array(counts[often], pa.int64()),
                               *[pa.nulls(len(often), bits)] * 2], names=names)

    names, bits = ["doc_id", "text_key", "n_shingles", "node", "bin", "seen", "parity", "long_parity"], pa.list_(pa.int64())
    return texts(docs).mapInArrow(survey, ", ".join(f"{n} bigint" for n in names[:-2]) + ", parity array<bigint>, long_parity array<bigint>")


def prefix(s: np.ndarray, frequency: np.ndarray, similarity: float) -> tuple[np.ndarray, int]:
    """The prefix of a set in the common order, and how many of its shingles a linked set must share.

    ``frequency`` holds the logarithm of how often each bin's shingles were seen, 0 for rare ones. The mean over
    the shortest prefix estimates what its candidates cost; each step of it adds one to the matches asked for.
    """
    level = frequency[s & np.uint64(len(frequency) - 1)]
    order = np.argsort(level, kind="stable")
    overlap = int(np.ceil(similarity * len(s) - 1e-9))
    shortest = len(s) - overlap + 1
    matches = min(1 + int(level[order[:shortest]].mean()), overlap, 255)
    return s[order[:shortest + matches - 1]], matches


def _postings(docs: DataFrame, frequency: np.ndarray, words: int, similarity: float) -> DataFrame:
    """``token, node, asked, place``: the prefix of every set, once per task that meets the set.

    ``asked`` holds the set's size times 256, plus the matches asked for (at most 255). ``place`` is where the
    shingle stands in the common order of the set, from 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequency)  # COUNT_BINS bytes

    def post(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for part in parts:
            tokens, nodes, asked, places = [np.zeros(0, np.uint64)], [], [], []
            for text in byte_rows(part.column("text")):
                s = shingles(text, words)
                node = _signed(xxh3_64_intdigest(s.tobytes()))
                if len(s) and node not in done:
                    done.add(node)
                    first, k = prefix(s, shared.value, similarity)
                    tokens.append(first)
                    nodes.append(np.full(len(first), node))
                    asked.append(np.full(len(first), len(s) * 256 + k))
                    places.append(np.arange(len(first), dtype=np.int32))
            if nodes:
                batch = pa.record_batch([np.concatenate(tokens).view(np.int64), np.concatenate(nodes), np.concatenate(asked), np.concatenate(places)],
                                        names=["token", "node", "asked", "place"])
                yield from (batch.slice(at, 50_000) for at in range(0, batch.num_rows, 50_000))

    return texts(docs).select("text").mapInArrow(post, "token bigint, node bigint, asked bigint, place int")


def _packed(s: np.ndarray) -> bytes:
    """The upper 48 bits of each hash: enough to compare two sets, and a quarter less to move."""
    return s.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) // 6, 8), np.uint8)
    wide[:, 2:] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return wide.view("<u8").ravel()


def _sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """``node, shingles`` of the wanted text keys; a few others pass the filter too."""
    bits = bit_filter(wanted.select("text_key"), FILTER_BITS)
    shared = docs.sparkSession.sparkContext.broadcast(bits)  # FILTER_BITS bits

    def collect(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for part in parts:
            nodes, sets = [], []
            for text in byte_rows(part.column("text")):
                if passes(shared.value, np.array([xxh3_64_intdigest(text)], np.uint64))[0]:
                    s = shingles(text, words)
                    node = _signed(xxh3_64_intdigest(s.tobytes()))
                    if node not in done:
                        done.add(node)
                        nodes.append(node)
                        sets.append(_packed(s))
            yield pa.record_batch([pa.array(nodes, pa.int64()), pa.array(sets, pa.binary())], names=["node", "shingles"])

    return texts(docs).select("text").mapInArrow(collect, "node bigint, shingles binary")


def _promising(met: DataFrame, similarity: float) -> DataFrame:
    """``a, b, n, most``: pairs that may share enough early shingles, ``n`` at most, to be similar as wholes.

    Similar sets of their sizes have ``most`` shingles apart.

    ``met`` has a row for every entry of shingles in which two prefixes meet. Two sets that are to have ``overlap`` shingles in
    common hold the first ``k`` of these among their first ``size - overlap + k``, as ``overlap - k`` must follow.
    Shingles that stand later in either set are left out before pairs are counted, and so are sets whose parities
    differ in more bits than the shingles that similar sets of their sizes may have apart.
    """
    size, size_2 = F.shiftright("asked", 8), F.shiftright("asked_2", 8)
    k = F.least(F.col("asked") % 256, F.col("asked_2") % 256)
    overlap = F.ceil(similarity / (1 + similarity) * (size + size_2) - 1e-6)
    near = F.least(size, size_2) >= (similarity - 1e-9) * F.greatest(size, size_2)
    early = (F.col("place") < size - overlap + k) & (F.col("place_2") < size_2 - overlap + k)
    apart = sum(F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("parity_2")[i])) for i in range(PARITY_WORDS))
    pair = met.where(near & early & (apart <= size + size_2 - 2 * overlap)).groupBy(F.least("node", "node_2").alias("a"), F.greatest("node", "node_2").alias("b"))
    return pair.agg(F.sum(F.least("shared", "shared_2")).alias("n"), F.first(k).alias("needed"),
                    F.first(size + size_2 - 2 * overlap).alias("most")).where("n >= needed").drop("needed")


def _close(pairs: DataFrame, parities: DataFrame) -> DataFrame:
    """The pairs, without those of long sets whose long parities differ in over ``most`` bits."""
    x, y = F.col("x"), F.col("y")
    words = F.least(F.size(x), F.size(y))

    def folded(bits: Column) -> Column:
        halves = F.zip_with(F.slice(bits, F.lit(1), words), F.slice(bits, words + 1, words), lambda one, other: one.bitwiseXOR(other))
        return F.when(F.size(bits) > words, halves).otherwise(bits)

    apart = F.aggregate(F.zip_with(folded(x), folded(y), lambda one, other: F.bit_count(one.bitwiseXOR(other))), F.lit(0), lambda n, bits: n + bits)
    # Sets of very different sizes, which only a low similarity lets through, are left to the last comparison.
    compared = x.isNotNull() & y.isNotNull() & (F.greatest(F.size(x), F.size(y)) <= 2 * words)
    long = parities.where("long_parity IS NOT NULL")
    both = pairs.join(long.select(F.col("node").alias("a"), F.col("long_parity").alias("x")), "a", "left").join(
        long.select(F.col("node").alias("b"), F.col("long_parity").alias("y")), "b", "left")
    return both.where(F.when(compared, apart <= F.col("most")).otherwise(True)).select("a", "b", "n")


def _linked(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a, b`` whose whole sets are similar enough."""
    def verify(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            keep = []
            for x, y in zip(part.column("x").to_pylist(), part.column("y").to_pylist()):
                x, y = _unpacked(x), _unpacked(y)
                small, large = sorted((x, y), key=len)
                found = 0
                if len(small) >= similarity * len(large) - 1e-9:
                    at = np.minimum(np.searchsorted(large, small), len(large) - 1)
                    found = int((large[at] == small).sum())
                keep.append(found >= similarity * (len(x) + len(y) - found) - 1e-9)
            yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(verify, "a bigint, b bigint")


def shingle_groups(docs: DataFrame, words: int = 5, similarity: float = 0.75,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    ``component_id`` is the smallest id among the documents that links reach, the document's own included. A
    NULL or blank text has no shingles and no links. Rows that repeat an id keep a row each, linked by their own
    texts. Shingles are compared by the upper 48 bits of their hashes.
    """
    docs = texts(docs, id_col, text_col)
    surveyed = stored(_survey(docs, words), "shingle-sets")
    bins = surveyed.where("bin IS NOT NULL").groupBy("bin").agg(F.sum("seen").alias("seen")).toArrow()  # at most COUNT_BINS
    frequency = np.zeros(COUNT_BINS, np.uint8)
    frequency[bins["bin"].to_numpy()] = np.log2(bins["seen"].to_numpy() + 1)
    found = surveyed.where("n_shingles IS NOT NULL").select("doc_id", "text_key", "n_shingles", "node", "parity", "long_parity")

    token = Window.partitionBy("token")
    postings = _postings(docs, frequency, words, similarity)
    postings = stored(postings.withColumn("low", F.min("node").over(token)).withColumn("high", F.max("node").over(token))
                      .where("low < high").select("token", "node", "asked", "place", "low", "high").distinct()  # still dealt by token
                      .groupBy(F.xxhash64("low", "high").alias("token"), "node", "asked")
                      .agg(F.min("place").alias("place"), F.count("*").alias("shared")), "shingle-postings")
    parities = stored(found.join(postings.select("node").distinct(), "node").groupBy("node").agg(
        F.first("parity").alias("parity"), F.first("long_parity").alias("long_parity")), "set-parities")

    labels, a_round = None, PAIRS_PER_TEXT * found.count()
    before, last, draw = None, False, 0
    while not last:
        # Only shingles whose nodes are not all in one group yet can lead to a new link.
        labelled = postings.withColumn("label", F.col("node")) if labels is None else postings.join(labels, "node", "left").withColumn(
            "label", F.coalesce("label", "node"))
        open_ = labelled.withColumn("low", F.min("label").over(token)).withColumn(
            "high", F.max("label").over(token)).where("low < high").select("token", "node", "asked", "place", "shared", "label")
        counts = open_.groupBy("token", "label").agg(F.count("*").alias("n")).groupBy("token").agg(
            (F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))).alias("pairs"), F.max_by("label", "n").alias("main"))
        open_ = stored(open_.join(counts, "token").join(parities.drop("long_parity"), "node"), "open-postings")
        pairs = open_.groupBy("token").agg(F.first("pairs").alias("pairs")).agg(F.coalesce(F.sum("pairs") / 2, F.lit(0))).first()[0]
        # After a first round, all pairs are compared once that costs no more than another one, or rounds no longer help.
        last = pairs == 0 or (before is not None and (pairs <= a_round or pairs > before / 2))
        if last:
            # A shingle's largest group is met by the nodes outside it, never by itself.
            other = open_.select("token", *[F.col(c).alias(f"{c}_2") for c in ("node", "asked", "place", "shared", "label", "parity")])
            met = open_.where("label != main").join(other, "token").where("label != label_2 AND (label_2 = main OR node < node_2)")
        else:
            # The set with the commonest prefix is asked for most matches: it lies in the middle of its near copies.
            places = [F.xxhash64("node", F.lit(draw * HUBS + i)) for i in range(HUBS)]
            places[0] = F.struct(-(F.col("asked") % 256), places[0])
            hubs = F.array_distinct(F.array(*[F.min_by(F.struct("node", "asked", "place", "shared", "label", "parity"), p).over(token) for p in places]))
            met = open_.withColumn("hubs", hubs).withColumn("hub", F.explode("hubs")).where("label != hub.label").select(
                "node", "asked", "place", "shared", "parity",
                *[F.col(f"hub.{c}").alias(f"{c}_2") for c in ("node", "asked", "place", "shared", "parity")])
        met = _close(_promising(met, similarity), parities)
        if not last:
            # Every node keeps the partner with which it shares most.
            ends = met.select("n", F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("end"))
            best = ends.groupBy("end.a").agg(F.max_by("end.b", F.struct("n", "end.b")).alias("b"))
            met = best.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        met = stored(met.select("a", "b"), "candidate-pairs")
        wanted = met.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        new = _linked(met, _sets(docs, found.join(wanted, "node"), words).dropDuplicates(["node"]), similarity)
        # Earlier links count as those between each node and its group's label.
        links = stored(new if labels is None else new.union(labels), "shingle-links")
        linked = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        labels = stored(connected_components(linked, links), "shingle-labels")
        before, draw = pairs, draw + 1

    grouped = found.join(labels, "node", "left").withColumn("group", F.coalesce("label", "node"))
    least = grouped.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(least, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))

"""Language-model scoring of whole texts by deleted interpolation.

The model predicts a text byte by byte, as lower-case words with one space between them and an end. Maximum-
likelihood estimates from contexts of 0 to 6 bytes are mixed, each order with the one below it. The weight of an
order depends on how often its context was seen (in buckets by powers of two), and is learned by expectation-
maximisation on counts held out from the estimates. Afterwards the held-out counts join the others.

Every distinct n-gram has a row with its exact count, so the model grows with the corpus. Seven bytes and their
count say all about the shorter n-grams they end with, and the mixture depends on nothing else: each row gets its
probability once, in groups of one context, and a text's score is a sum of looked-up values. Beside this score
stands a word-unigram score with exact counts. Frequent n-grams and words are looked up in a broadcast of bounded
size, all others by a join.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.llm.inputs import byte_rows, stored

ORDERS = 7
#: N-grams up to this order are few enough (at most 256 ** LOW) to be held in one place.
LOW = 3
#: The most frequent n-grams, looked up without a join; n-grams that a task gathers before it passes them on.
MOST_GRAMS, GATHERED = 1 << 22, 1 << 22
SLICE_BYTES = 1 << 19
BUCKETS = 40
#: Logarithms of likelihood ratios are counted in bins of an eighth of a power of two.
RATIOS = 512
_START = b"\n" * 7
_GRAM = (1 << 8 * ORDERS) - 1
#: An odd number whose products spread n-grams evenly over a table.
_MIX = 0x9E3779B97F4A7C15


def _slices(parts: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[list[bytes]], bytes, np.ndarray, np.ndarray]]:
    """Rows with their words, the model's view of them end to end, where each text starts there, and what counts."""
    for part in parts:
        held, size, at = [], 0, 0
        for k, text in enumerate(byte_rows(part.column("text"))):
            held.append(text.lower().split())
            size += len(text) + 8
            if size >= SLICE_BYTES or k == part.num_rows - 1:
                views = [_START + b" ".join(words) + b"\n" for words in held]
                sizes = np.array([len(v) for v in views])
                starts = np.cumsum(sizes) - sizes
                real = np.ones(sizes.sum(), bool)
                real[(starts[:, None] + np.arange(7)).ravel()] = False
                yield part.slice(at, len(held)), held, b"".join(views), starts, real
                at, held, size = k + 1, [], 0


def _grams(view: bytes) -> np.ndarray:
    """The seven bytes that end at each byte, as one number."""
    data = np.concatenate([np.full(7, 10, np.uint8), np.frombuffer(view, np.uint8)])
    return np.ndarray((len(view),), ">i8", data.tobytes(), strides=(1,)).astype(np.int64) & _GRAM


def _firsts(keys: np.ndarray) -> np.ndarray:
    """Where each distinct key begins among sorted ones."""
    return np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])


def _counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in ascending order, and how often each occurs. Sorts ``keys`` in place."""
    keys.sort()
    first = _firsts(keys)
    return keys[first], np.diff(first, append=len(keys))


def _merged(counted: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Several lists of distinct keys and their counts as one."""
    if len(counted) == 1:
        return counted[0]
    keys, counts = map(np.concatenate, zip(*counted))
    by = np.argsort(keys, kind="stable")
    keys = keys[by]
    first = _firsts(keys)
    return keys[first], np.add.reduceat(counts[by], first)


def gram_counts(rows: DataFrame, gathered: int = GATHERED) -> DataFrame:
    """``gram, n, back, uses``: how often each n-gram occurs in training texts, in those kept back, and in all.

    ``rows``: ``text, role``, where the role is 0 for training, 1 for training but kept back at first, else 2.
    A task sorts the n-grams of twice ``gathered`` bytes at once and holds about ``gathered`` distinct ones.
    """
    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting, size = [], [], 0
        for part, _, view, starts, real in _slices(parts):
            role = np.repeat(part.column("role").to_numpy().astype(np.int64), np.diff([*starts, len(view)]))
            waiting.append((_grams(view) << 8 | role)[real])
            size += len(view)
            if size >= 2 * gathered:
                held.append(_counted(np.concatenate(waiting)))
                waiting, size = [], 0
                if sum(len(keys) for keys, _ in held) > gathered:
                    held = [_merged(held)]
                    if len(held[0][0]) > gathered // 2:
                        yield from emit(*held.pop())
        if waiting:
            held.append(_counted(np.concatenate(waiting)))
        if held:
            yield from emit(*_merged(held))

    def emit(keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        gram, role = keys >> 8 & _GRAM, keys & 255
        first = _firsts(gram)
        sums = [np.add.reduceat(counts * counted, first) for counted in (role < 2, role == 1, role >= 0)]
        batch = pa.record_batch([gram[first], *sums], names=["gram", "n", "back", "uses"])
        yield from (batch.slice(at, 50_000) for at in range(0, batch.num_rows, 50_000))

    # A task's n-grams are distinct already: they are dealt out first and added up where they meet.
    found = rows.mapInArrow(count, "gram bigint, n bigint, back bigint, uses bigint").repartition("gram")
    return found.groupBy("gram").agg(*(F.sum(c).alias(c) for c in ("n", "back", "uses")))


def _sums(key: np.ndarray, n: np.ndarray) -> np.ndarray:
    """For each row the sum over all rows with its key."""
    which = np.unique(key, return_inverse=True)[1]
    return np.bincount(which, weights=n)[which]


def _estimate(gram: np.ndarray, n: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """How often the last byte follows the ``order - 1`` bytes before it, as a share; the bucket of that context."""
    key = gram & ((1 << 8 * order) - 1)
    context = _sums(key >> 8, n)
    return _sums(key, n) / np.maximum(context, 1), np.minimum(np.frexp(context + 1)[1] - 1, BUCKETS - 1)  # the logarithm, rounded down


def _mixed(p: np.ndarray, estimate: np.ndarray, bucket: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The probabilities ``p`` of the order below, mixed with an order's estimates."""
    return weights[bucket] * estimate + (1 - weights[bucket]) * p


def _tallied(p: np.ndarray, estimate: np.ndarray, bucket: np.ndarray, times: np.ndarray) -> np.ndarray:
    """How often each ratio between an order's estimate and the mixture below it occurs, by bucket."""
    ratio = np.clip(np.log2(np.maximum(estimate, 1e-30) / p) * 8 + RATIOS // 2, 0, RATIOS - 1).astype(np.int64)
    return np.bincount(bucket * RATIOS + ratio, weights=times, minlength=BUCKETS * RATIOS)


def _fitted(tallied: np.ndarray) -> np.ndarray:
    """An order's weight in each bucket, by expectation-maximisation over the tally.

    How likely a weight makes the held-out bytes depends only on the tallied ratios.
    """
    tallied = tallied.reshape(BUCKETS, RATIOS)
    ratio = 2.0 ** ((np.arange(RATIOS) + 0.5 - RATIOS // 2) / 8)
    ratio[0] = 0.0  # n-grams that the estimates do not know
    weight = np.full((BUCKETS, 1), 0.5)
    for _ in range(100):
        share = weight * ratio / (weight * ratio + 1 - weight)
        weight = ((tallied * share).sum(axis=1, keepdims=True) + 0.5) / (tallied.sum(axis=1, keepdims=True) + 1)
        weight = np.clip(weight, 1e-6, 1 - 1e-6)
    weight[0] = 0.0  # a context never seen says nothing
    return weight[:, 0]


def _by_context(grams: DataFrame, groups: int, low: tuple[np.ndarray, np.ndarray], n: Column, find, schema: str) -> DataFrame:
    """``find(table, p, estimates)`` for groups of n-grams that hold all others with the same last bytes of context.

    ``low`` are the short n-grams with their probabilities, ``p`` those of each row, ``estimates`` the longer orders'.
    """
    shared = grams.sparkSession.sparkContext.broadcast(low)

    def run(table: pa.Table) -> pa.Table:
        gram, counts = table["gram"].to_numpy(), table["seen"].to_numpy()
        keys, p = shared.value
        return find(table, p[np.searchsorted(keys, gram & ((1 << 8 * LOW) - 1))], [_estimate(gram, counts, k) for k in range(LOW + 1, ORDERS + 1)])

    context = F.shiftright("gram", 8).bitwiseAND(F.lit((1 << 8 * LOW) - 1))
    return grams.withColumn("seen", n).groupBy(F.pmod(F.xxhash64(context), F.lit(groups))).applyInArrow(run, schema)


def _chances(grams: DataFrame) -> DataFrame:
    """``gram, n, chance``: the log10 probability of each n-gram's last byte after the others; ``n`` are its uses."""
    groups = 1 + grams.count() // 250_000
    short = grams.groupBy(F.col("gram").bitwiseAND(F.lit((1 << 8 * LOW) - 1)).alias("gram")).agg(F.sum("n").alias("n"), F.sum("back").alias("back"))
    gram, n, back = (c.to_numpy() for c in short.toArrow().sort_by("gram").columns)
    weights, p = np.zeros((ORDERS, BUCKETS)), np.full(len(gram), 1 / 256)
    for order in range(LOW):
        estimate, bucket = _estimate(gram, n - back, order + 1)
        weights[order] = _fitted(_tallied(p, estimate, bucket, back))
        p = _mixed(p, estimate, bucket, weights[order])

    longer = range(LOW, ORDERS)
    names = ["times", "p", *(f"{x}{k}" for k in longer for x in ("estimate", "bucket"))]

    def kept_back(table: pa.Table, p: np.ndarray, estimates: list) -> pa.Table:
        times = table["back"].to_numpy()
        return pa.table([x[times > 0] for x in (times, p, *(x.astype(t) for pair in estimates for x, t in zip(pair, (np.float64, np.int64))))], names=names)

    schema = ", ".join(f"{c} {'bigint' if c[0] in 'tb' else 'double'}" for c in names)
    held = stored(_by_context(grams, groups, (gram, p), F.col("n") - F.col("back"), kept_back, schema), "held-out-grams")
    for order in longer:

        def tally(parts: Iterator[pa.RecordBatch], order: int = order, weights: np.ndarray = weights.copy()) -> Iterator[pa.RecordBatch]:
            tallied = np.zeros(BUCKETS * RATIOS)
            for part in parts:
                column = {c: part.column(c).to_numpy() for c in names}
                p = column["p"]
                for k in range(LOW, order):
                    p = _mixed(p, column[f"estimate{k}"], column[f"bucket{k}"], weights[k])
                tallied += _tallied(p, column[f"estimate{order}"], column[f"bucket{order}"], column["times"])
            seen = np.flatnonzero(tallied)
            yield pa.record_batch([seen, tallied[seen]], names=["cell", "n"])

        found = held.mapInArrow(tally, "cell bigint, n double").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        tallied = np.zeros(BUCKETS * RATIOS)
        tallied[found["cell"].to_numpy()] = found["n"].to_numpy()
        weights[order] = _fitted(tallied)

    p = np.full(len(gram), 1 / 256)
    for order in range(LOW):
        p = _mixed(p, *_estimate(gram, n, order + 1), weights[order])

    def chance(table: pa.Table, p: np.ndarray, estimates: list) -> pa.Table:
        for order, pair in zip(longer, estimates):
            p = _mixed(p, *pair, weights[order])
        return pa.table([table["gram"], table["uses"], np.log10(p)], names=["gram", "n", "chance"])

    return stored(_by_context(grams, groups, (gram, p), F.col("n"), chance, "gram bigint, n bigint, chance double"), "gram-chances")


def _vocabulary(training: DataFrame) -> DataFrame:
    """``word, n``: how often each word occurs in the texts."""
    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for part in parts:
            for text in byte_rows(part.column("text")):
                counts.update(text.lower().split())
                if len(counts) > 500_000:
                    yield from emit(counts)
                    counts.clear()
        yield from emit(counts)

    def emit(counts: Counter[bytes]) -> Iterator[pa.RecordBatch]:
        batch = pa.record_batch([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"])
        yield from (batch.slice(at, 50_000) for at in range(0, batch.num_rows, 50_000))

    found = training.select("text").mapInArrow(count, "word binary, n bigint").repartition("word")
    return stored(found.groupBy("word").agg(F.sum("n").alias("n")), "vocabulary")


def _frequent(words: DataFrame, most: int) -> DataFrame:
    """The most frequent words or n-grams, at most ``most``: all those from some count on, with its ``level``."""
    words = words.withColumn("level", F.floor(F.log2("n") * 8).cast("smallint"))
    levels = words.groupBy("level").agg(F.count("*").alias("words")).orderBy(F.desc("level")).collect()  # a few hundred
    total, least = 0, None
    for row in levels:
        total += row["words"]
        if total > most:
            break
        least = row["level"]
    return words.where(F.col("level") >= least) if least is not None else words.limit(0)


def _places(grams: np.ndarray, table: int, size: int) -> np.ndarray:
    """Where n-grams belong in the ``table``-th table, of ``size`` places (a power of two)."""
    mixed = grams.view(np.uint64) * np.uint64(pow(_MIX, table + 1, 1 << 64))
    return (mixed >> np.uint64(65 - size.bit_length())).view(np.int64)


def _tables(often: DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
    """``gram, chance, level`` as tables of n-grams and chances, each n-gram at its place in one of them.

    Of several n-grams with the same place the most frequent has it, the others go to the next table. So a look
    at the first table finds most bytes of a text.
    """
    found = often.select("gram", "chance", "level").toArrow().sort_by("level")
    grams, chances = found["gram"].to_numpy(), found["chance"].to_numpy()
    del found
    tables = []
    while len(grams):
        size = 1 << max(len(grams).bit_length() - 1, 4)
        held, chance, at = np.full(size, -1), np.zeros(size), _places(grams, len(tables), size)
        held[at], chance[at] = grams, chances  # the last one stays
        tables.append((held, chance))
        rest = held[at] != grams
        grams, chances = grams[rest], chances[rest]
    return tables


def _looked_up(grams: np.ndarray, tables: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The chance of each n-gram, 0 for those in no table, and where these are."""
    found, left = np.zeros(len(grams)), np.arange(len(grams))
    for k, (held, chance) in enumerate(tables):
        at = _places(grams, k, len(held))
        hit = held.take(at) == grams
        found[left[hit]] = chance.take(at[hit])
        left, grams = left[~hit], grams[~hit]
    return found, left


def score_texts(docs: DataFrame, held_out: Column, most_frequent: int = 200_000, keep_back: int = 16,
                id_col: str = "doc_id", text_col: str = "text", most_grams: int = MOST_GRAMS) -> DataFrame:
    """Score every text; learn from the rows where ``held_out`` is false.

    ``n_tokens`` counts the words and an end, ``n_known`` those seen in training, ``train_tokens`` all training
    tokens. ``base_score`` is the unigram score with half a count added to each, ``score`` the model's log10
    probability. One text in ``keep_back`` teaches the mixture weights first. A NULL or blank text is its end
    alone. One row per input row, repeated ids included. Without training rows every token is unknown.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = rows.where("NOT held_out").select("text")
    role = F.when(F.col("held_out"), 2).when(F.pmod(F.xxhash64("text"), F.lit(keep_back)) == 0, 1).otherwise(0)
    chances = _chances(stored(gram_counts(rows.select("text", role.alias("role"))), "gram-counts"))
    often = _tables(_frequent(chances, most_grams))

    vocabulary = _vocabulary(training)
    known, words = vocabulary.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    ends = training.count()
    tokens, distinct = words + ends, known + (ends > 0)
    scale = math.log10(tokens + 0.5 * (distinct + 1))
    common = _frequent(vocabulary, most_frequent).select("word", "n").collect()
    common.sort(key=lambda row: -row["n"])  # the words used most lie together in memory
    frequent = {bytes(w): math.log10(n + 0.5) - scale for w, n in common}
    shared = docs.sparkSession.sparkContext.broadcast((often, frequent))

    def score(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, frequent_ = shared.value
        for part, texts_, view, starts, real in _slices(parts):
            own = _grams(view)
            chance, missing = _looked_up(own, tables)
            model = np.add.reduceat(np.where(real, chance, 0.0), starts)
            far = np.zeros(len(own), bool)
            far[missing] = real[missing]
            bounds = np.append(0, np.cumsum(np.add.reduceat(far.astype(np.int32), starts))).astype(np.int32)
            out = []
            for found in texts_:
                scores = list(map(frequent_.get, found))
                seen = [s for s in scores if s is not None]
                rare = Counter(w for w, s in zip(found, scores) if s is None) if len(seen) < len(found) else {}
                out.append((len(found) + 1, len(seen), math.fsum(seen), list(rare.items())))
            n, seen, base, rare = zip(*out)
            yield pa.record_batch([part.column("doc_id"), part.column("held_out"), pa.array(n, pa.int64()), pa.array(seen, pa.int64()),
                                   pa.array(base, pa.float64()), pa.array(model, pa.float64()),
                                   pa.array(rare, pa.map_(pa.binary(), pa.int64())), pa.ListArray.from_arrays(bounds, own[far])],
                                  names=["doc_id", "held_out", "n_tokens", "seen", "base", "score", "rare", "far"])

    scored = rows.mapInArrow(score, "doc_id bigint, held_out boolean, n_tokens bigint, seen bigint, base double, score double, rare map<binary,bigint>, far array<bigint>")
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    rare = scored.select("row", F.explode("rare").alias("word", "times")).join(vocabulary, "word", "left")
    rare = rare.groupBy("row").agg(F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("more_seen"),
                                   F.sum(F.col("times") * (F.log10(F.coalesce("n", F.lit(0)) + 0.5) - scale)).alias("more_base"))
    far = scored.select("row", F.explode("far").alias("gram")).join(chances.drop("n"), "gram").groupBy("row").agg(F.sum("chance").alias("more_score"))
    end = math.log10(ends + 0.5) - scale
    return scored.drop("rare", "far").join(rare, "row", "left").join(far, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("seen") + F.coalesce("more_seen", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0)) + end).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"))

"""Hard negatives for contrastive training, by one-bit codes whose errors have a bound.

Vectors are scaled to integers, and an inner product of integers is a score. For each anchor, its positives are the most
similar rows of its label. The hard negatives of a positive are the most similar rows of other labels that score within a
band below it: similar enough to teach something, not so similar that they are likely to be mislabelled.

Scoring every pair in full is what the codes avoid. Every vector is rotated and keeps one bit for each dimension, its
sign, along with its component in the direction of that code (its alignment) and the length of what is left. Counting
common bits estimates an anchor's score with the aligned part. By the Cauchy-Schwarz inequality the rest adds no more than
the product of both remainders. So every score lies in a known interval, and only pairs whose interval reaches the band and
the best scores so far are scored. Nothing is missed: the result equals that of scoring all pairs.

Anchors go to the tasks in blocks of bounded size, and each task passes on its best few rows for each anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.llm.inputs import stored

#: Anchors in one broadcast, rows and anchors that are compared at a time, and pairs that are scored at a time.
ANCHORS, ROWS, TILE, PAIRS = 32_768, 4096, 64, 65_536
#: Bits for each dimension of an anchor.
ANCHOR_BITS = 4
FOUND_DDL = "anchor_id bigint, positive_id bigint, positive_score bigint, vec_id bigint, score bigint"


def rotation(dims: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(dims).standard_normal((dims, dims)))
    return q * np.sign(np.diag(r))


def packed(bits: np.ndarray) -> np.ndarray:
    """Rows of booleans as rows of 64-bit words."""
    octets = np.packbits(bits, axis=1)
    return np.pad(octets, ((0, 0), (0, -octets.shape[1] % 8))).view(np.uint64)


class Codes:
    """One-bit codes of vectors, with their alignment to the code and the length of the rest."""

    def __init__(self, vectors: np.ndarray, turn: np.ndarray):
        turned = vectors @ turn
        self.words = packed(turned >= 0)
        self.ones = (turned >= 0).sum(1)
        self.aligned = np.abs(turned).sum(1) / np.sqrt(len(turn))
        self.rest = np.sqrt(np.maximum((turned**2).sum(1) - self.aligned**2, 0))


class Queries:
    """Anchors with a few bits for each dimension, so that counting bits gives their product with a code."""

    def __init__(self, vectors: np.ndarray, turn: np.ndarray):
        turned, levels = vectors @ turn, 2**ANCHOR_BITS - 1
        self.least = turned.min(1)
        self.step = np.maximum(turned.max(1) - self.least, 1e-9) / levels
        whole = np.rint((turned - self.least[:, None]) / self.step[:, None]).astype(np.int64)
        self.planes = [packed(whole >> b & 1 == 1) for b in range(ANCHOR_BITS)]
        self.total = whole.sum(1)
        self.square = (turned**2).sum(1)
        self.error = np.sqrt(((turned - self.least[:, None] - self.step[:, None] * whole) ** 2).sum(1))

    def intervals(self, some: slice, codes: Codes, dims: int) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest score that each of some anchors can have with each coded row."""
        common = np.zeros((len(self.total[some]), len(codes.ones)))
        for b, plane in enumerate(self.planes):
            for word in range(plane.shape[1]):
                common += np.bitwise_count(plane[some, word, None] & codes.words[:, word]) * float(2**b)
        product = self.least[some, None] * (2 * codes.ones - dims) + self.step[some, None] * (2 * common - self.total[some, None])
        product /= np.sqrt(dims)
        off = self.error[some, None]
        across = np.sqrt(np.maximum(self.square[some, None] - np.maximum(np.abs(product) - off, 0) ** 2, 0))
        # One part in a billion covers the rounding of these sums.
        width = (codes.aligned * off + across * codes.rest) * (1 + 1e-9) + 1e-9 * np.sqrt(self.square[some, None]) * codes.aligned + 1e-6
        middle = codes.aligned * product
        return middle - width, middle + width


class Best:
    """For each anchor and band, the ``k`` best scores so far; a higher score is better, then a smaller id."""

    def __init__(self, bands: int, k: int):
        self.k, self.least = k, np.full(bands, np.iinfo(np.int64).min)
        self.band, self.id, self.score = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, band: np.ndarray, vec_id: np.ndarray, score: np.ndarray) -> None:
        good = score >= self.least[band]
        if not good.any():
            return
        touched = np.zeros(len(self.least), bool)
        touched[band[good]] = True
        old = touched[self.band]
        bands, ids, scores = (np.concatenate(x) for x in ((self.band[old], band[good]), (self.id[old], vec_id[good]), (self.score[old], score[good])))
        order = np.lexsort((ids, -scores, bands))
        bands, ids, scores = bands[order], ids[order], scores[order]
        rank = np.arange(len(bands)) - np.searchsorted(bands, bands)
        full = rank == self.k - 1
        self.least[bands[full]] = scores[full]
        top = rank < self.k
        self.band, self.id, self.score = (np.concatenate((a[~old], b[top])) for a, b in ((self.band, bands), (self.id, ids), (self.score, scores)))


def _search(anchors: dict[str, np.ndarray], k: int, same_label: bool):
    """Rows of a task's part that may be among the ``k`` best in the bands of each anchor.

    ``anchors`` holds ``id``, ``label`` and ``vector`` of each, and for its bands ``low`` and ``high`` (the scores that
    belong), ``positive`` and ``positive_score``, all with a row for each anchor and a column for each band.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, vectors, low, high = (anchors[c] for c in ("id", "label", "vector", "low", "high"))
        dims, bands = vectors.shape[1], low.shape[1]
        turn = rotation(dims)
        queries, best = Queries(vectors.astype(float), turn), Best(low.size, k)
        for batch in batches:
            for rows in (batch.slice(at, ROWS) for at in range(0, len(batch), ROWS)):
                row_id, row_label = (rows[c].to_numpy(zero_copy_only=False) for c in ("vec_id", "label"))
                values = rows["vector"].flatten().to_numpy(zero_copy_only=False).reshape(len(rows), dims)
                codes = Codes(values.astype(float), turn)
                for start in range(0, len(ids), TILE):
                    some = slice(start, start + TILE)
                    least, most = queries.intervals(some, codes, dims)
                    wanted = np.maximum(low, best.least.reshape(low.shape))[some]
                    open_band = wanted <= high[some]
                    reach = np.where(open_band, wanted, np.iinfo(np.int64).max).min(1)
                    limit = np.where(open_band, high[some], np.iinfo(np.int64).min).max(1)
                    alike = labels[some, None] == row_label
                    pairs = np.nonzero((most >= reach[:, None]) & (least <= limit[:, None])
                                       & (alike if same_label else ~alike) & (ids[some, None] != row_id))
                    for at in range(0, len(pairs[0]), PAIRS):
                        a, r = pairs[0][at:at + PAIRS] + start, pairs[1][at:at + PAIRS]
                        score = np.einsum("ij,ij->i", vectors[a], values[r])
                        for band in range(bands):
                            fits = (score >= low[a, band]) & (score <= high[a, band])
                            best.add(a[fits] * bands + band, row_id[r[fits]], score[fits])
        a, band = best.band // bands, best.band % bands
        yield pa.RecordBatch.from_pydict({
            "anchor_id": ids[a], "positive_id": anchors["positive"][a, band], "positive_score": anchors["positive_score"][a, band],
            "vec_id": best.id, "score": best.score})
    return search


def _first(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of what the tasks found for each anchor and positive, ranked from 1."""
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id, label, vector`` with components as integers: the floor of ``scale`` times their value.

    Rows without an id, a label or a vector and rows with a NULL or non-finite component are left out. Of rows that share
    an id, the one with the smallest label and vector stays.
    """
    sound = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
                          & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    one = sound.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(F.min(F.struct(F.col("label").cast("bigint").alias("label"), whole.alias("vector"))).alias("row"))
    return one.select("vec_id", "row.label", "row.vector")


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, band: tuple[int, int] = (50, 95),
                   scale: int = 256, anchors_at_once: int = ANCHORS) -> DataFrame:
    """For each anchor and positive, the most similar rows of other labels within ``band`` (per cent of the positive's score).

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``anchor`` tells anchors by ``vec_id``. Columns: ``anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score``. Equal scores are ranked by the smaller id. Vectors
    shorter than the longest count as filled up with zeros. See ``whole_vectors`` for rows that take no part. An anchor
    without positives, or a positive without rows in its band, gives no rows.
    """
    spark = vectors.sparkSession
    rows = stored(whole_vectors(vectors, scale), "whole-vectors")
    dims = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("bigint"), F.lit(dims) - F.size("vector")))
    rows = rows.select("vec_id", "label", filled.alias("vector")).repartition(spark.sparkContext.defaultParallelism * 2)
    asked = rows.where(anchor)
    blocks = 1 + asked.count() // anchors_at_once
    results = []
    for block in range(blocks):
        held = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        n = len(held)
        vector = held["vector"].combine_chunks().flatten().to_numpy().reshape(n, dims) if n else np.zeros((0, dims), np.int64)
        anchors = {"id": held["vec_id"].to_numpy(), "label": held["label"].to_numpy(), "vector": vector}
        everything = {"low": np.full((n, 1), np.iinfo(np.int64).min), "high": np.full((n, 1), np.iinfo(np.int64).max),
                      "positive": np.zeros((n, 1), np.int64), "positive_score": np.zeros((n, 1), np.int64)}
        near = _first(rows.mapInArrow(_search(anchors | everything, positives, True), FOUND_DDL), positives).toArrow()
        bands = {name: np.zeros((n, positives), np.int64) for name in ("low", "high", "positive", "positive_score")}
        bands["low"][:], bands["high"][:] = 1, 0  # no score belongs where an anchor has fewer positives
        order = np.argsort(anchors["id"])
        a = order[np.searchsorted(anchors["id"], near["anchor_id"].to_numpy(), sorter=order)] if n else np.zeros(0, np.int64)
        place, score = near["rank"].to_numpy() - 1, near["score"].to_numpy()
        bands["positive"][a, place], bands["positive_score"][a, place] = near["vec_id"].to_numpy(), score
        bands["low"][a, place], bands["high"][a, place] = -(-score * band[0] // 100), score * band[1] // 100
        results.append(stored(_first(rows.mapInArrow(_search(anchors | bands, negatives, False), FOUND_DDL), negatives), "hard-negatives"))
    return reduce(DataFrame.unionByName, results).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))

"""Language identification by error-correcting output codes over byte n-grams.

Each language gets a codeword of bits that differs from every other in half of its places. One binary classifier
per bit weighs byte trigrams for "the language's bit is 1" against "it is 0". A text's bits are read as margins, and
the language whose codeword loses least against them is chosen, so some classifiers may err without changing it.

Learning is one pass that counts trigrams per language into a fixed number of bins; the counts of all tasks are
summed by Spark, and only the model (languages x bins numbers) comes to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.llm.inputs import joined_bytes

BINS = 1 << 16
#: Texts are taken in slices of about this many bytes, to bound what a task holds.
SLICE_BYTES = 1 << 21
#: What each byte counts as: letters in lower case, bytes of other scripts as they are, all else a space.
_FOLD = np.array([b if b > 127 or chr(b).isalpha() else 32 for b in bytes(range(256)).lower()], np.uint32)


class Model(NamedTuple):
    languages: list[str]
    code: np.ndarray  # languages x bits, 1 or -1
    weights: np.ndarray  # bits x (bins + 1); the last bin is for what is no trigram of one text
    bit_weights: np.ndarray  # how far a bit's classifier tells its two sides apart


def codewords(n: int) -> np.ndarray:
    """Rows of a Hadamard matrix without its constant column: any two differ in half of their places."""
    rows = np.array([[1]])
    while len(rows) < 2 * n:
        rows = np.block([[rows, rows], [rows, -rows]])
    code = rows[1:n + 1, 1:]
    return code[:, np.abs(code.sum(axis=0)) < n] if n > 1 else code


def _slices(part: pa.RecordBatch, column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of a batch with the trigram bins of their texts and each text's first position."""
    ends = np.cumsum([len(x) + 1 for x in part.column(column).cast(pa.large_binary()).fill_null(b"").to_pylist()])
    cuts = np.flatnonzero(np.diff(ends // SLICE_BYTES, prepend=0)) + 1
    for lo, hi in zip([0, *cuts], [*cuts, part.num_rows]):
        if lo == hi:
            continue
        rows = part.slice(lo, hi - lo)
        data, starts = joined_bytes(rows.column(column))
        folded = _FOLD[data]
        grams = np.full(len(data) + 1, BINS, np.int64)
        grams[2:len(data)] = ((folded[:-2] << 16 | folded[1:-1] << 8 | folded[2:]) * np.uint32(2654435761)) >> 16
        grams[starts[:-1]] = grams[np.minimum(starts[:-1] + 1, len(data))] = BINS
        yield rows, grams, starts


def learn(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Model:
    """Fit the classifiers on every row with a text and a language."""
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    languages = sorted(r["lang"] for r in rows.select("lang").distinct().collect())

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {lang: i for i, lang in enumerate(languages)}
        counts = np.zeros(len(languages) * (BINS + 1), np.int64)
        for part in parts:
            for slice_, grams, starts in _slices(part, "text"):
                label = np.array([place[x] for x in slice_.column("lang").to_pylist()])
                counts += np.bincount(np.repeat(label, np.diff(starts)) * (BINS + 1) + grams[:-1], minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(seen), pa.array(counts[seen])], names=["cell", "n"])

    cells = rows.mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(languages) * (BINS + 1))
    counts[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    counts = counts.reshape(-1, BINS + 1)[:, :BINS]
    smooth = counts + 0.1
    shares = smooth / smooth.sum(axis=1, keepdims=True)  # languages weigh alike, however many texts they have
    code = codewords(len(languages))
    weights = np.zeros((code.shape[1], BINS + 1), np.float32)
    for bit, side in enumerate(code.T):
        if len(languages) > 1:
            weights[bit, :BINS] = np.log(shares[side > 0].mean(axis=0)) - np.log(shares[side < 0].mean(axis=0))
    expected = (shares @ weights[:, :BINS].T) * code if languages else np.ones((1, 1))
    return Model(languages, code, weights, np.maximum(expected.min(axis=0), 1e-3))


def decode(model: Model, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index of the codeword nearest to each row of margins, and how clearly (0: a tie, 1: no other is near)."""
    scaled = np.clip(margins / model.bit_weights, -5, 5)
    losses = (np.log1p(np.exp(-2 * scaled[:, None, :] * model.code)) * model.bit_weights).sum(axis=2)
    best = losses.argmin(axis=1)
    if losses.shape[1] == 1:
        return best, np.ones(len(best))
    first, second = np.partition(losses, 1, axis=1)[:, :2].T
    return best, 1 - first / np.maximum(second, 1e-12)


def identify(docs: DataFrame, model: Model, keep: dict[str, Column], text_col: str = "text",
             ambiguous_below: float = 0.2) -> DataFrame:
    """``lang_pred, score, ambiguous`` for every text, after the columns ``keep`` (name -> expression).

    A text that is NULL or has no letter is 'und' with score 0, as is every text if no language was learned.
    ``ambiguous`` marks a score below ``ambiguous_below``: two codewords are about as near.
    """
    names = list(keep)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size is set by BINS and the languages

    def predict(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for part in parts:
            for rows, grams, starts in _slices(part, "_text"):
                known = rows.column("_letters").to_numpy(zero_copy_only=False).astype(bool) & bool(m.languages)
                best, score = np.zeros(len(known), int), np.zeros(len(known))
                if m.languages:
                    grams = np.append(grams, BINS)
                    sizes = np.maximum(np.diff(starts) - 2, 1)
                    best, score = decode(m, np.stack([np.add.reduceat(w[grams], starts[:-1]) for w in m.weights], axis=1) / sizes[:, None])
                found = np.array([*m.languages, "und"], object)[np.where(known, best, len(m.languages))]
                score = np.where(known, score, 0.0)
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(k) for k in names), pa.array(found, pa.string()), pa.array(score),
                     pa.array(known & (score < ambiguous_below))], names=[*names, "lang_pred", "score", "ambiguous"])

    rows = docs.select(*[c.alias(k) for k, c in keep.items()], F.col(text_col).alias("_text"),
                       F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("_letters"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:len(keep)])
    return rows.mapInArrow(predict, f"{kept}, lang_pred string, score double, ambiguous boolean")

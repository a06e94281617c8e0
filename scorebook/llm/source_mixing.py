"""Mixing sources to target weights by proportionally fair scheduling.

A source's documents, in hashed order, form a stream that is cut into blocks of equal size. Block ``j`` of a source with
weight ``w`` is released at time ``(j - 1) / w`` and due by ``j / w``; each slot goes to the released block with the
earliest deadline. Times follow from the weights themselves, so nothing is rounded and no error builds up: at any point
of the mix each source is less than one block away from its exact share. When a source has run out, time passes faster
and the others go on in their proportions.

The schedule is planned with two queues, one row for each block. Its length has a bound (``most_slots``), as the blocks
of a very large mix are larger. The documents need one shuffle of small rows (id, source, size).
"""

from __future__ import annotations

from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorebook.llm.inputs import stored

#: The hashed order of a source is summed in this many ranges, so that a large source spreads over tasks.
RANGES = 1024


def fair_schedule(blocks: Mapping[str, int], weights: Mapping[str, float]) -> list[tuple[str, int]]:
    """The source and number (from 0) of the block in each slot.

    Time is that of an ideal mix, in which all sources that have blocks left flow at once: a slot takes one block's
    worth of all their weights together.
    """
    ends = sorted((n / weights[s], weights[s]) for s, n in blocks.items() if n)
    rates = [*accumulate(w for _, w in reversed(ends))][::-1]
    now, run_out = 0.0, 0
    waiting, released, slots = [(0.0, s, 0) for s, n in blocks.items() if n], [], []
    heapify(waiting)
    while waiting or released:
        # A billionth covers the rounding of sums and quotients.
        while waiting and (waiting[0][0] <= now + 1e-9 * max(1.0, now) or not released):
            _, source, block = heappop(waiting)
            heappush(released, ((block + 1) / weights[source], source, block))
        _, source, block = heappop(released)
        slots.append((source, block))
        if block + 1 < blocks[source]:
            heappush(waiting, ((block + 1) / weights[source], source, block + 1))
        left = 1.0
        while run_out < len(ends) and (ends[run_out][0] - now) * rates[run_out] <= left:
            left -= (ends[run_out][0] - now) * rates[run_out]
            now, run_out = ends[run_out][0], run_out + 1
        if run_out < len(ends):
            now += left / rates[run_out]
    return slots


def even_weights(sizes: dict[str, int], power: float = 0.5) -> dict[str, float]:
    """Targets between size and equality: each source's size to ``power`` (1: as it is, 0: all alike)."""
    return {s: max(1, n) ** power for s, n in sizes.items()}


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, block_chars: int = 1 << 16,
                most_slots: int = 1 << 18, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """Every document's place in the mix: read in the order of ``slot, place``.

    ``weights`` maps sources to target shares of the mix by characters; by default ``even_weights`` of the sizes.
    A document stands in the block where it starts, ``place`` characters in; no document is dropped or repeated. Blocks
    have ``block_chars`` characters, or more if the mix would take over ``most_slots`` of them.
    ``on_target`` says that no source had run out before this slot, so the mix so far has its target weights.
    A NULL source is the source ''; a source without a weight gets the smallest one. A NULL text has no size. Repeated
    rows keep a place each, and no rows give no places.
    """
    spark = docs.sparkSession
    rows = stored(docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(source_col), F.lit("")).alias("source"),
        F.coalesce(F.length(text_col), F.lit(0)).cast("bigint").alias("n_chars"),
        F.xxhash64(id_col, text_col).alias("draw"),
    ).withColumn("range", F.pmod("draw", F.lit(RANGES))), "mix-rows")
    ranges = rows.groupBy("source", "range").agg(F.sum("n_chars").alias("chars"))
    sizes = {r["source"]: r["chars"] for r in ranges.groupBy("source").agg(F.sum("chars").alias("chars")).collect()}
    weights = {s: w for s, w in (weights or even_weights(sizes)).items() if w > 0}
    weights |= {s: min(weights.values(), default=1.0) for s in sizes if s not in weights}
    block_chars = max(block_chars, -(-sum(sizes.values()) // most_slots))
    # An empty document may start where the last full block ends.
    planned = fair_schedule({s: n // block_chars + 1 for s, n in sizes.items()}, weights)
    last = {source: slot for slot, (source, _) in enumerate(planned)}

    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.select("source", "range", F.coalesce(F.sum("chars").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("source", "range").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("before") + F.coalesce(F.sum("n_chars").over(within), F.lit(0))
    blocks = rows.join(before, ["source", "range"]).withColumn("start", start).withColumn("block", F.floor(start / block_chars))
    slots = pd.DataFrame({"source": [s for s, _ in planned], "block": [b for _, b in planned], "slot": range(len(planned))})
    schedule = spark.createDataFrame(slots, "source string, block bigint, slot bigint")
    # At most ``most_slots`` rows and one for each source.
    return blocks.join(F.broadcast(schedule), ["source", "block"]).select(
        "doc_id", "source", "n_chars", "block", "slot", (F.col("start") - F.col("block") * block_chars).alias("place"),
        (F.col("slot") <= min(last.values(), default=0)).alias("on_target"))

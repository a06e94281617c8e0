"""Dense numbering over a global order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned on the order instead: each range numbers
its own rows, a table with one total per range (as many rows as partitions)
gives each range its offset, and the offsets are broadcast back. The result
equals the global window, and the work stays spread across the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def dense_number(
    df: DataFrame,
    order: Sequence[Column],
    out: str,
    weight: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Number rows 1..n in ``order`` (which must be a total order) as column ``out``.

    With ``weight``, each row stands for that many consecutive numbers and
    ``out`` is the first of them (a running sum, starting at 1).
    """
    w = F.col(weight) if weight else F.lit(1)
    numbered = grouped_running_sums(df, [], order, {out: w}, partitions)
    return numbered.withColumn(out, (F.col(out) - w + 1).cast("bigint"))


def surrogate_keys(df: DataFrame, key: str, order: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """Prepend a dense surrogate key numbering ``df`` in ``order``."""
    numbered = dense_number(df, order, key, partitions=partitions)
    return numbered.select(key, *[c for c in df.columns])


def grouped_running_sums(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    values: dict[str, Column],
    partitions: int | None = None,
    broadcast_rows: int = 1_000_000,
) -> DataFrame:
    """Inclusive running sums of ``values`` within each ``group``, in ``order``.

    A window partitioned by the group would put every row of a group into
    one task, and one team or venue can hold a large share of all rows. Here
    the rows are range-partitioned on (group, order) instead, so a large group
    spans many partitions: each partition sums its own rows, and a table with
    one row per (partition, group) gives every slice the total of the slices
    before it. That table is broadcast when its checked size allows.
    """
    n = _partitions(df, partitions)
    df = df.select("*", *[v.alias(f"_v_{k}") for k, v in values.items()]).checkpoint(eager=True)
    keys = [F.col(g).asc_nulls_first() for g in group] + list(order)
    ranged = df.repartitionByRange(n, *keys).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    within = Window.partitionBy("_pid", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = ranged.select("*", *[F.sum(f"_v_{k}").over(within).alias(f"_r_{k}") for k in values])
    totals = ranged.groupBy("_pid", *group).agg(*[F.sum(f"_v_{k}").alias(f"_t_{k}") for k in values])
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col("_pid").alias("_opid"), *[F.col(g).alias(f"_g_{g}") for g in group],
        *[F.coalesce(F.sum(f"_t_{k}").over(before), F.lit(0)).alias(f"_o_{k}") for k in values],
    ).checkpoint(eager=True)
    if offsets.count() <= broadcast_rows:
        offsets = F.broadcast(offsets)
    cond = [summed["_pid"] == offsets["_opid"]] + [summed[g].eqNullSafe(offsets[f"_g_{g}"]) for g in group]
    joined = summed.join(offsets, cond)
    return joined.select(
        *[F.col(c) for c in df.columns if not c.startswith("_v_")],
        *[(F.col(f"_o_{k}") + F.col(f"_r_{k}")).alias(k) for k in values],
    )

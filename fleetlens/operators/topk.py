"""Top-k operators: per group, with ties, by percentage, and repeatable samples.

Per-group top-k uses ``row_number() <= n`` directly over the ranking window, which
Spark plans with a ``WindowGroupLimit`` on the map side: each partition keeps only
its own n best rows per group before the shuffle, so a group that holds a large
share of all rows still sends at most n rows per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.session import checkpoint_dir


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``n`` rows of each group by ``order``, numbered 1..n in ``rank_col``.

    ``order`` must end in a unique tie-break so the result is deterministic.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def top_with_ties(df: DataFrame, value: str, n: int) -> DataFrame:
    """The ``n`` largest rows by ``value`` plus every row tied with the nth.

    The nth largest value is a scalar subquery over a global top-n (each partition
    keeps its n best values, then one small merge); rows are kept by comparing with
    it, so no single-partition window or cross join is needed.
    """
    nth = (
        df.select(value)
        .filter(F.col(value).isNotNull())
        .orderBy(F.col(value).desc())
        .limit(n)
        .agg(F.min(value))
    )
    return df.filter(F.col(value) >= nth.scalar())


def top_percent(df: DataFrame, order: Sequence[Column], pct: float) -> DataFrame:
    """The first ``ceil(rows * pct / 100)`` rows by ``order``, in that order.

    ``order`` must end in a unique tie-break. The rows are range-partitioned by ``order``
    and sorted within partitions, written once with ``checkpoint()`` (which fixes which row
    went to which partition), and numbered by adding the row counts of all earlier
    partitions; the rows below the cut-off stay where they are.
    """
    keep = int(df.agg(F.ceil(F.count("*") * F.lit(pct) / F.lit(100))).first()[0] or 0)
    checkpoint_dir(df.sparkSession)
    placed = (
        df.orderBy(*order)
        .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row"))
        .checkpoint(eager=True)
    )
    # One number per partition, so the driver can add them up.
    counts = sorted(tuple(r) for r in placed.groupBy("_part").count().collect())
    before = [(part, total - n) for (part, n), total in zip(counts, accumulate(n for _, n in counts))]
    offsets = df.sparkSession.createDataFrame(before, "_part int, _offset bigint")
    position = F.col("_offset") + F.col("_row") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return (
        placed.join(F.broadcast(offsets), "_part")
        .filter(position < keep)
        .orderBy("_part", "_row")
        .drop("_part", "_row", "_offset")
    )

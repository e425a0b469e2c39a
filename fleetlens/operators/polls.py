"""Operators over polled snapshots and cumulative counters.

Telemetry arrives as repeated polls: the same server exports a snapshot every few
minutes or days, polls may be exported twice, and rows may arrive out of time order.
These operators give the building blocks every report uses: exact de-duplication,
"the latest poll of each server", and "each poll paired with the previous poll of
the same key".
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.timeexpr import ntz

#: Wide rows that one task compares with each other.
TASK_ROWS = 200_000


def distinct_rows(df: DataFrame, group: Sequence[str] = (), rows: int | None = None) -> DataFrame:
    """Exact repeats count once.

    By default copies collapse before the shuffle, for which a task holds the distinct rows of all it reads.
    Wide tables with few copies name a ``group`` of columns: rows are shuffled by these first, into enough
    partitions that a task holds about ``TASK_ROWS``, and later steps keyed by the same columns need no further shuffle.
    A caller that knows the number of ``rows`` gives it, else they are counted first.
    """
    if not group:
        return df.dropDuplicates()
    tasks = math.ceil((df.count() if rows is None else rows) / TASK_ROWS)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Spark merges small partitions only where no number is given.
    return df.repartition(*([tasks] if tasks > usual else []), *group).dropDuplicates()


def merge_copies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, merging copies of the same row column by column.

    Exported snapshots sometimes carry a degraded copy of a row, identical except that
    a column is null. Taking the largest non-null value of each column per key repairs
    such copies; it is a grouped aggregate, so copies collapse map-side.
    """
    others = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(*[F.max(c).alias(c) for c in others]).select(*df.columns)


def latest_poll(
    df: DataFrame,
    keys: Sequence[str] = ("server_id",),
    ts: str = "collected_at",
    at_or_before: str | None = None,
) -> DataFrame:
    """Keep only the rows of each key's latest poll (optionally at or before a time).

    The latest time per key is a small aggregate (one row per server) computed with
    map-side partial aggregation, so a server holding most rows does not skew it; the
    rows are then kept with a semi join, which AQE turns into a broadcast when the
    per-server table is small and a sort-merge join otherwise.
    """
    if at_or_before is not None:
        df = df.filter(F.col(ts) <= ntz(at_or_before))
    last = df.groupBy(*keys).agg(F.max(ts).alias(ts))
    return df.join(last, [*keys, ts], "left_semi")


def pair_with_previous(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    carry: Sequence[str],
    tiebreak: Sequence[str] = (),
    bucket_seconds: int = 86400,
    bucket: Column | None = None,
) -> DataFrame:
    """Attach to each row the previous row of the same key, ordered by ``ts``.

    Adds ``prev_<ts>`` and ``prev_<c>`` for every ``c`` in ``carry``; rows that have no
    previous row are dropped, so the output has one row per consecutive pair.

    A plain ``lag`` over ``partitionBy(keys)`` sends every row of one key to one task,
    which fails when a single server or counter holds a large share of the history.
    Instead the key's timeline is cut into ``bucket_seconds`` buckets: ``lag`` runs
    inside each (key, bucket), and the first row of a bucket takes the last row of the
    nearest earlier bucket, found from a per-bucket aggregate that has only one row per
    key and bucket. Any consistent bucket width gives the same result. When ``ts`` is
    not a timestamp, pass ``bucket``: any expression that never decreases along the
    order (for example a sequence number divided by a large constant).
    """
    order_cols = [ts, *tiebreak]
    rec = F.struct(*[F.col(c) for c in dict.fromkeys([ts, *carry])])
    order_key = F.struct(*[F.col(c) for c in order_cols])
    if bucket is None:
        bucket = F.floor(
            F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(ts))
            / F.lit(bucket_seconds)
        )
    base = df.withColumn("_bucket", bucket).withColumn("_rec", rec)
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(*[F.col(c) for c in order_cols])
    within = base.withColumn("_prev", F.lag("_rec").over(in_bucket))

    # Aggregating the windowed rows (already clustered by key and bucket) lets both
    # branches share one shuffle of the input instead of scanning it twice.
    last_per_bucket = within.groupBy(*keys, "_bucket").agg(F.max_by("_rec", order_key).alias("_last"))
    across = Window.partitionBy(*keys).orderBy("_bucket")
    bucket_prev = last_per_bucket.select(
        *keys, "_bucket", F.lag("_last").over(across).alias("_bucket_prev")
    )

    paired = null_safe_join(within, bucket_prev, [*keys, "_bucket"], "left").withColumn(
        "_prev", F.coalesce(F.col("_prev"), F.col("_bucket_prev"))
    )
    prev_cols = [F.col(f"_prev.{c}").alias(f"prev_{c}") for c in dict.fromkeys([ts, *carry])]
    return (
        paired.filter(F.col("_prev").isNotNull())
        .select(*df.columns, *prev_cols)
    )


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join on ``keys`` where null keys match each other; the right key columns are dropped."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def any_fell(pairs: Sequence[tuple[str, str]]) -> Column:
    """True when any counter is lower than its previous value."""
    cond = F.lit(False)
    for cur, prev in pairs:
        cond = cond | (F.col(cur) < F.col(prev))
    return cond

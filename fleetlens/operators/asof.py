"""As-of join: attach to each left row the latest right row at or before its time.

Spark has no native as-of join. Both sides are unioned and ordered by time within
each key; each left row takes the last right row seen so far. To keep a key that
holds a large share of the rows from landing in one task, each key's timeline is cut
into buckets: the carry-forward runs inside (key, bucket), and left rows with no
right row earlier in their bucket take the last right row of the nearest earlier
bucket, found from a per-bucket aggregate with one row per key and bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.polls import null_safe_join


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_ts: str,
    right_ts: str,
    right_cols: Sequence[str],
    match: str = "_match",
    bucket_seconds: int = 86400,
) -> DataFrame:
    """Left rows plus a struct ``match`` of ``right_cols`` (and ``right_ts``) of the latest right row
    of the same key with ``right_ts <= left_ts``; null when there is none.

    Ties between right rows at the same time are broken by the right columns, largest last.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    rec_cols = list(dict.fromkeys([right_ts, *right_cols]))
    l_side = left.select(
        *[F.col(c) for c in left.columns],
        F.col(left_ts).alias("_t"),
        F.lit(1).alias("_side"),
        F.lit(None).cast(right.select(F.struct(*rec_cols)).schema[0].dataType).alias("_rec"),
    )
    r_side = right.select(
        *[F.col(k) for k in keys],
        F.col(right_ts).alias("_t"),
        F.lit(0).alias("_side"),
        F.struct(*rec_cols).alias("_rec"),
    )
    both = l_side.unionByName(r_side, allowMissingColumns=True).withColumn(
        "_bucket", F.floor(F.timestamp_diff("SECOND", epoch, F.col("_t")) / F.lit(bucket_seconds))
    )
    upto = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy("_t", "_side", "_rec")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carried = both.withColumn("_in", F.last("_rec", ignorenulls=True).over(upto))

    # One row per (key, bucket) seen on either side; ``_last`` is null where the bucket
    # holds only left rows, so those buckets still reach back to earlier ones.
    per_bucket = both.groupBy(*keys, "_bucket").agg(
        F.max_by("_rec", F.when(F.col("_side") == 0, F.struct("_t", "_rec"))).alias("_last")
    )
    earlier = (
        Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_prev = per_bucket.select(
        *keys, "_bucket", F.last("_last", ignorenulls=True).over(earlier).alias("_before")
    )
    lefts = carried.filter(F.col("_side") == 1)
    joined = null_safe_join(lefts, bucket_prev, [*keys, "_bucket"], "left")
    return joined.select(
        *[F.col(c) for c in left.columns], F.coalesce("_in", "_before").alias(match)
    )

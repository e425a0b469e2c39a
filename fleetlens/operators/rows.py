"""Row edits with the server's semantics, as transformations that return a new DataFrame.

Repair scripts change rows in place: set columns where a condition holds, set them
from a matching row of another table, or delete rows. On immutable files the same
edits are projections and joins whose result is written to a new path (or swapped in
with ``sinks.tables.replace_small_table`` / ``overwrite_partitions``). Conditions
follow three-valued logic: where a condition is null, the row is neither updated
nor deleted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def update_where(df: DataFrame, cond: Column, values: Mapping[str, Column | object]) -> DataFrame:
    """Set ``values`` (column name to new value) on rows where ``cond`` is true; other rows keep theirs."""
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns({
        c: F.when(hit, v if isinstance(v, Column) else F.lit(v)).otherwise(F.col(c)) for c, v in values.items()
    })


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Drop rows where ``cond`` is true; rows where it is false or null stay."""
    return df.filter(~F.coalesce(cond, F.lit(False)))


def update_from(
    df: DataFrame, src: DataFrame, on: Sequence[str], values: Mapping[str, str]
) -> DataFrame:
    """Set columns of ``df`` from the matching row of ``src``; unmatched rows keep their values.

    ``values`` maps a column of ``df`` to the ``src`` column it takes. ``src`` must
    hold at most one row per key: a key held twice fails the job (checked on the
    executors while joining, not by collecting keys). Null keys match nothing.
    """
    keys = list(on)
    per_key = src.groupBy(*keys).agg(
        F.count("*").alias("_copies"),
        *[F.first(s).alias(f"_src_{s}") for s in dict.fromkeys(values.values())],
        F.lit(True).alias("_matched"),
    )
    joined = df.join(per_key, keys, "left")
    checked = joined.withColumn(
        "_matched",
        F.when(F.col("_copies") > 1, F.raise_error(F.lit("update source holds a key more than once")))
        .otherwise(F.col("_matched")),
    )
    return checked.select(*[
        F.when(F.col("_matched"), F.col(f"_src_{values[c]}")).otherwise(F.col(c)).alias(c) if c in values
        else F.col(c)
        for c in df.columns
    ])

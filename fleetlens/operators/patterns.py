"""Match texts against a table of literal patterns, which may hold thousands for each server."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Characters of the piece that stands for a pattern.
PIECE = 8


def _pieces(text: Column) -> Column:
    last = F.greatest(F.length(text) - (PIECE - 1), F.lit(1))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), last), lambda at: F.substring(text, at, F.lit(PIECE))))


def rows_containing(df: DataFrame, text: str, patterns: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The distinct rows of ``df`` whose ``text`` contains a ``pattern`` of the same ``keys``, ignoring case.

    Each pattern is filed under the piece of it that the fewest other patterns of its key share. A text meets only the patterns
    whose piece it has, and these are then compared in full. Patterns shorter than a piece meet all texts of their key.
    Null texts and keys match nothing.
    """
    keys = list(keys)
    wanted = patterns.select(*keys, F.lower("pattern").alias("_pattern")).distinct()
    spread = wanted.filter(F.length("_pattern") >= PIECE).select("*", F.explode(_pieces(F.col("_pattern"))).alias("_piece"))
    shared = spread.withColumn("_shared", F.count("*").over(Window.partitionBy(*keys, "_piece")))
    filed = shared.groupBy(*keys, "_pattern").agg(F.min_by("_piece", F.struct("_shared", "_piece")).alias("_piece"))
    lowered = df.withColumn("_text", F.lower(text))
    met = lowered.withColumn("_piece", F.explode(_pieces(F.col("_text")))).join(filed, [*keys, "_piece"])
    short = lowered.join(wanted.filter(F.length("_pattern") < PIECE), keys)
    found = met.select(*df.columns, "_text", "_pattern").union(short.select(*df.columns, "_text", "_pattern"))
    return found.filter(F.contains("_text", "_pattern")).select(*df.columns).distinct()

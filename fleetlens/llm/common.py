"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE = r"[\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once per row, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """Words of a text, split at ASCII white space; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE), "")


def fresh(df: DataFrame, *names: str) -> list[str]:
    """The given column names, each lengthened until it clashes with no column of ``df``."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out


def running_sum(values: Column) -> Column:
    """Sums of the array's first 1, 2, ... values, in a number of passes that grows with the logarithm of its length."""

    def add_earlier(step: int) -> Callable[[Column], Column]:
        return lambda x: F.when(F.size(x) > step, F.transform(x, lambda v, i: v + F.coalesce(F.get(x, i - step), F.lit(0)))).otherwise(x)

    for k in range(31):
        values = let(values, add_earlier(1 << k))
    return values


def matches(text: Column, pattern: str) -> Column:
    """Matches of a pattern as an array of (start, end, value, before, after), offsets in code points.

    ``before`` and ``after`` are the texts between this match and its neighbours. The pattern must
    not match the empty string.
    """
    parts = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("between"))

    def placed(p: Column) -> Column:
        sizes = F.transform(p["found"], lambda v, i: F.length(v) + F.length(F.get(p["between"], i)))
        return let(running_sum(sizes), lambda ends: F.transform(p["found"], lambda v, i: F.struct(
            (F.get(ends, i) - F.length(v)).alias("start"), F.get(ends, i).alias("end"), v.alias("value"),
            F.get(p["between"], i).alias("before"), F.get(p["between"], i + 1).alias("after"))))

    return let(parts, placed)

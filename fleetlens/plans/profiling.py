"""Column profiling: range, headroom and the narrowest type of every integer column, text lengths.

These reports read any Parquet tables. Parquet carries no declared source widths,
so each integer column is measured against its Spark type's range, and text columns
are reported as unbounded.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.numeric import exact_ratio
from fleetlens.operators.profile import INTEGER_LIMITS, integer_profile, length_profile, table_row_counts
from fleetlens.operators.topk import top_n_per_group
from fleetlens.sources import read_any

# Tables profiled by the command-line reports.
PROFILED_TABLES = ("lineitem", "orders", "customer", "part", "supplier", "nation", "region", "events")
TEXT_TABLES = PROFILED_TABLES + ("documents", "pages", "conversations")

# Ranges of the narrow integer types a column may be moved to.
TINYINT_RANGE = (0, 255)
SMALLINT_RANGE = (-32768, 32767)
INT_RANGE = (-2147483648, 2147483647)


def _limit(type_name: Column) -> Column:
    out = F.lit(None).cast("decimal(38,0)")
    for name, limit in INTEGER_LIMITS.items():
        out = F.when(type_name == name, F.lit(limit).cast("decimal(38,0)")).otherwise(out)
    return out


def column_capacity_scan(tables: Mapping[str, DataFrame], pct: float = 20) -> DataFrame:
    """Rows, nulls, range and share of the type's limit used by every integer column, with a headroom flag."""
    prof = integer_profile(tables).withColumn("_limit", _limit(F.col("type_name")))
    lo = F.col("min_value").cast("decimal(38,0)")
    hi = F.col("max_value").cast("decimal(38,0)")
    biggest = F.greatest(F.abs(lo), F.abs(hi))
    headroom = (F.col("_limit") - F.coalesce(hi, F.lit(0).cast("decimal(38,0)"))).cast("decimal(38,0)")
    return prof.select(
        "table_name", "column_name", "type_name", "rows", "nulls", "min_value", "max_value",
        F.col("_limit").cast("bigint").alias("limit_value"),
        exact_ratio(biggest, F.col("_limit"), 2, scale=100, as_decimal=True).alias("pct_used"),
        headroom.alias("headroom"),
        (headroom * F.lit(100) < F.lit(pct).cast("decimal(10,4)") * F.col("_limit")).alias("low_headroom"),
    )


def profile_type_fullness(tables: Mapping[str, DataFrame], top: int = 10, pct: float = 80) -> DataFrame:
    """For the ``top`` largest tables, each integer column's maximum as a percent of its type limit.

    ``flagged`` tests the unrounded percent against ``pct``; a null or non-positive
    maximum counts as 0 percent full.
    """
    counts = table_row_counts(tables).withColumn("_g", F.lit(0))
    largest = top_n_per_group(counts, ["_g"], [F.col("rows").desc(), F.col("table_name")], top, "_r")
    prof = integer_profile(tables).join(largest.select("table_name"), "table_name", "left_semi")
    full = F.when(F.col("max_value") > 0, F.col("max_value") * 100.0 / _limit(F.col("type_name")).cast("double"))
    full = F.coalesce(full, F.lit(0.0))
    return prof.select("table_name", "column_name", "max_value", full.alias("pct_full")).withColumn(
        "flagged", F.col("pct_full") > pct
    )


def profile_length_capacity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Longest value of every text column in characters (trailing blanks ignored) and UTF-8 bytes."""
    return length_profile(tables).select(
        "table_name", "column_name", "max_chars", "max_bytes",
        F.lit(None).cast("bigint").alias("declared_length"), F.lit(True).alias("unbounded"),
    )


def narrowest_integer_type(lo: Column, hi: Column) -> Column:
    """The narrowest type holding ``[lo, hi]``: tinyint (0..255), smallint, int, else bigint; int when unknown."""
    def within(r: tuple[int, int]) -> Column:
        return (lo >= r[0]) & (hi <= r[1])

    return (
        F.when(lo.isNull() | hi.isNull(), "int")
        .when(within(TINYINT_RANGE), "tinyint")
        .when(within(SMALLINT_RANGE), "smallint")
        .when(within(INT_RANGE), "int")
        .otherwise("bigint")
    )


def recommend_integer_type(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The narrowest integer type that holds each integer column's observed range."""
    return integer_profile(tables).select(
        "table_name", "column_name", "min_value", "max_value",
        narrowest_integer_type(F.col("min_value"), F.col("max_value")).alias("recommended"),
    )


def rank_largest_integers(tables: Mapping[str, DataFrame], n: int = 10) -> DataFrame:
    """Per table the integer column with the highest maximum, with headroom against the narrow types; top ``n``."""
    prof = integer_profile(tables).filter(F.col("max_value").isNotNull())
    best = top_n_per_group(prof, ["table_name"], [F.col("max_value").desc(), F.col("column_name")], 1, "_b")
    ranked = top_n_per_group(
        best.withColumn("_g", F.lit(0)), ["_g"], [F.col("max_value").desc(), F.col("table_name")], n
    )
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "table_name", "column_name", "max_value",
        (F.lit(TINYINT_RANGE[1]) - F.col("max_value")).alias("headroom_tinyint"),
        (F.lit(SMALLINT_RANGE[1]) - F.col("max_value")).alias("headroom_smallint"),
        (F.lit(INT_RANGE[1]) - F.col("max_value")).alias("headroom_int"),
        exact_ratio("max_value", F.lit(INT_RANGE[1]), 2, scale=100).alias("pct_used_int"),
    )


def _declared_max(dtype: T.DataType) -> str | None:
    if isinstance(dtype, T.BooleanType):
        return "1"
    for name, limit in INTEGER_LIMITS.items():
        if dtype.simpleString() == name:
            return str(limit)
    if isinstance(dtype, T.DecimalType):
        p, s = dtype.precision, dtype.scale
        whole = "9" * (p - s) if p > s else "0"
        return whole + ("." + "9" * s if s else "")
    return None


def profile_numeric_capacity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Declared maximum less observed maximum for integer, bit (boolean) and decimal columns.

    A decimal(p, s) holds at most ``10^(p-s) - 10^-s``; booleans count as bits with
    maximum 1. Floating-point columns have no declared maximum and are skipped.
    """
    parts = []
    for name, df in tables.items():
        cols = [(f.name, f.dataType) for f in df.schema.fields if _declared_max(f.dataType) is not None]
        if not cols:
            continue
        aggs = [
            F.max(F.col(c).cast("int") if isinstance(t, T.BooleanType) else F.col(c))
            .cast("decimal(38,6)").alias(f"_m{i}")
            for i, (c, t) in enumerate(cols)
        ]
        structs = [
            F.struct(
                F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                F.lit("bit" if isinstance(t, T.BooleanType) else t.simpleString()).alias("type_name"),
                F.lit(_declared_max(t)).cast("decimal(38,6)").alias("declared_max"),
                F.col(f"_m{i}").alias("observed_max"),
            )
            for i, (c, t) in enumerate(cols)
        ]
        parts.append(df.agg(*aggs).select(F.inline(F.array(*structs))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("remaining", F.col("declared_max") - F.col("observed_max"))


def load_tables(spark: SparkSession, root: str, names: Sequence[str]) -> dict[str, DataFrame]:
    """Read the named tables of a folder, keyed by lower-case table name."""
    return {n.lower(): read_any(spark, root, n) for n in names}


def run_column_capacity_scan(spark: SparkSession, root: str) -> DataFrame:
    return column_capacity_scan(load_tables(spark, root, PROFILED_TABLES))


def run_profile_type_fullness(spark: SparkSession, root: str) -> DataFrame:
    return profile_type_fullness(load_tables(spark, root, PROFILED_TABLES))


def run_profile_length_capacity(spark: SparkSession, root: str) -> DataFrame:
    return profile_length_capacity(load_tables(spark, root, TEXT_TABLES))


def run_recommend_integer_type(spark: SparkSession, root: str) -> DataFrame:
    return recommend_integer_type(load_tables(spark, root, PROFILED_TABLES))


def run_rank_largest_integers(spark: SparkSession, root: str) -> DataFrame:
    return rank_largest_integers(load_tables(spark, root, PROFILED_TABLES))


def run_profile_numeric_capacity(spark: SparkSession, root: str) -> DataFrame:
    return profile_numeric_capacity(load_tables(spark, root, PROFILED_TABLES))


# Integer columns of the profiled tables with their Spark types, spelled out for the DuckDB statements below.
PROFILED_INTEGER_COLUMNS = (
    ("lineitem", "l_orderkey", "bigint"), ("lineitem", "l_partkey", "bigint"),
    ("lineitem", "l_suppkey", "bigint"), ("lineitem", "l_linenumber", "int"),
    ("orders", "o_orderkey", "bigint"), ("orders", "o_custkey", "bigint"),
    ("customer", "c_custkey", "bigint"), ("customer", "c_nationkey", "int"),
    ("part", "p_partkey", "bigint"), ("part", "p_size", "int"),
    ("supplier", "s_suppkey", "bigint"), ("supplier", "s_nationkey", "int"),
    ("nation", "n_nationkey", "int"), ("nation", "n_regionkey", "int"),
    ("region", "r_regionkey", "int"),
    ("events", "event_id", "bigint"), ("events", "user_id", "bigint"),
)

_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{ty}' AS type_name, count(*) AS rows, "
    f"count(*) - count({c}) AS nulls, CAST(min({c}) AS BIGINT) AS min_value, CAST(max({c}) AS BIGINT) AS max_value, "
    f"CAST({INTEGER_LIMITS[ty]} AS DECIMAL(38,0)) AS lim FROM {t}"
    for t, c, ty in PROFILED_INTEGER_COLUMNS
)

# DuckDB statement of column_capacity_scan with pct 20.
COLUMN_CAPACITY_SCAN_SQL = f"""
WITH p AS ({_PROFILE_SQL})
SELECT table_name, column_name, type_name, rows, nulls, min_value, max_value, CAST(lim AS BIGINT) AS limit_value,
  CAST(round(greatest(abs(CAST(min_value AS DECIMAL(38,0))), abs(CAST(max_value AS DECIMAL(38,0)))) * 100 / lim, 2) AS DECIMAL(38,2)) AS pct_used,
  CAST(lim - coalesce(max_value, 0) AS DECIMAL(38,0)) AS headroom,
  (lim - coalesce(max_value, 0)) * 100 < 20 * lim AS low_headroom
FROM p
"""

# DuckDB statement of recommend_integer_type.
RECOMMEND_INTEGER_TYPE_SQL = f"""
WITH p AS ({_PROFILE_SQL})
SELECT table_name, column_name, min_value, max_value,
  CASE WHEN min_value IS NULL OR max_value IS NULL THEN 'int'
       WHEN min_value >= 0 AND max_value <= 255 THEN 'tinyint'
       WHEN min_value >= -32768 AND max_value <= 32767 THEN 'smallint'
       WHEN min_value >= -2147483648 AND max_value <= 2147483647 THEN 'int' ELSE 'bigint' END AS recommended
FROM p
"""

# DuckDB statement of profile_type_fullness with top 10 and pct 80.
PROFILE_TYPE_FULLNESS_SQL = f"""
WITH p AS ({_PROFILE_SQL}),
t AS (SELECT DISTINCT table_name, rows FROM p),
k AS (SELECT table_name FROM t ORDER BY rows DESC, table_name LIMIT 10)
SELECT table_name, column_name, max_value,
  CASE WHEN max_value > 0 THEN max_value * 100.0 / CAST(lim AS DOUBLE) ELSE 0.0 END AS pct_full,
  CASE WHEN max_value > 0 THEN max_value * 100.0 / CAST(lim AS DOUBLE) ELSE 0.0 END > 80 AS flagged
FROM p WHERE table_name IN (SELECT table_name FROM k)
"""

# DuckDB statement of rank_largest_integers with n 10.
RANK_LARGEST_INTEGERS_SQL = f"""
WITH p AS ({_PROFILE_SQL}),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY max_value DESC, column_name) AS r
      FROM p WHERE max_value IS NOT NULL) WHERE r = 1),
k AS (SELECT *, CAST(row_number() OVER (ORDER BY max_value DESC, table_name) AS INTEGER) AS rank FROM b)
SELECT rank, table_name, column_name, max_value, 255 - max_value AS headroom_tinyint,
  32767 - max_value AS headroom_smallint, 2147483647 - max_value AS headroom_int,
  CAST(round(CAST(max_value AS DECIMAL(38,6)) * 100 / 2147483647, 2) AS DOUBLE) AS pct_used_int
FROM k WHERE rank <= 10
"""

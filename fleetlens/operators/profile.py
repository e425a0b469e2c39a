"""Column profiles: one aggregate per table, one output row per column.

Each table is scanned once. The aggregate holds, for every profiled column, the
counts and extremes it needs; the single result row is then turned into one row per
column with ``inline`` over an array of structs. Only the profiled columns are read
(column pruning), and the aggregate is computed partially in every task, so the
shuffle carries one small row per task whatever the table size.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)

# Largest value of each Spark integer type.
INTEGER_LIMITS = {
    "tinyint": 127,
    "smallint": 32767,
    "int": 2147483647,
    "bigint": 9223372036854775807,
}


def integer_columns(df: DataFrame) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields if isinstance(f.dataType, INTEGER_TYPES)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _stack(tables: Mapping[str, DataFrame], per_column, empty_schema: str) -> DataFrame:
    parts = []
    for name, df in tables.items():
        aggs, structs = per_column(df)
        if not structs:
            continue
        row = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
        parts.append(row.select(F.inline(F.array(*[s(name) for s in structs]))))
    if not parts:
        spark = next(iter(tables.values())).sparkSession if tables else None
        return spark.createDataFrame([], empty_schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


INTEGER_PROFILE_SCHEMA = (
    "table_name string, column_name string, type_name string, rows bigint, nulls bigint, "
    "min_value bigint, max_value bigint"
)


def integer_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per integer column: table, column, type, rows, nulls, min and max."""

    def per_column(df: DataFrame):
        aggs, structs = [], []
        for i, (col, type_name) in enumerate(integer_columns(df)):
            aggs += [
                F.count(F.col(col)).alias(f"_n{i}"),
                F.min(F.col(col)).cast("bigint").alias(f"_lo{i}"),
                F.max(F.col(col)).cast("bigint").alias(f"_hi{i}"),
            ]
            structs.append(
                lambda name, i=i, col=col, type_name=type_name: F.struct(
                    F.lit(name).alias("table_name"),
                    F.lit(col).alias("column_name"),
                    F.lit(type_name).alias("type_name"),
                    F.col("_rows").alias("rows"),
                    (F.col("_rows") - F.col(f"_n{i}")).alias("nulls"),
                    F.col(f"_lo{i}").alias("min_value"),
                    F.col(f"_hi{i}").alias("max_value"),
                )
            )
        return aggs, structs

    return _stack(tables, per_column, INTEGER_PROFILE_SCHEMA)


LENGTH_PROFILE_SCHEMA = "table_name string, column_name string, max_chars bigint, max_bytes bigint"


def length_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per text column: the longest value in characters (trailing blanks ignored) and in UTF-8 bytes."""

    def per_column(df: DataFrame):
        aggs, structs = [], []
        for i, col in enumerate(string_columns(df)):
            aggs += [
                F.max(F.length(F.rtrim(F.col(col)))).cast("bigint").alias(f"_c{i}"),
                F.max(F.octet_length(F.col(col))).cast("bigint").alias(f"_b{i}"),
            ]
            structs.append(
                lambda name, i=i, col=col: F.struct(
                    F.lit(name).alias("table_name"),
                    F.lit(col).alias("column_name"),
                    F.col(f"_c{i}").alias("max_chars"),
                    F.col(f"_b{i}").alias("max_bytes"),
                )
            )
        return aggs, structs

    return _stack(tables, per_column, LENGTH_PROFILE_SCHEMA)


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table with its row count (a metadata-only count where the format allows)."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

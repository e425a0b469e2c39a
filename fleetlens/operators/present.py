"""Presentation steps for report output: pick columns by wildcard and format counts.

A report's caller often wants only some of its columns, in their own order, named
with wildcards (``%`` any run, ``_`` one character, as in LIKE), and wants counts
shown with thousands separators, optionally padded so a column lines up. These
steps act on a finished report; the widest-value padding reads one table-wide
maximum through a scalar subquery, so no row is moved to a single partition.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _like_regex(pattern: str) -> re.Pattern:
    out = []
    for ch in pattern.strip().strip("[]"):
        out.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
    return re.compile("".join(out), re.IGNORECASE | re.DOTALL)


def select_by_patterns(df: DataFrame, patterns: Sequence[str] | str) -> DataFrame:
    """Keep the columns matching any of ``patterns``, in pattern order, then column order.

    ``patterns`` is a list or a comma-separated text of LIKE patterns, each optionally
    in brackets (``[session_id], %name``). A column matching several patterns appears
    once, at its first match. No matching column at all is an error.
    """
    if isinstance(patterns, str):
        patterns = [p for p in patterns.split(",") if p.strip()]
    chosen: list[str] = []
    for p in patterns:
        rx = _like_regex(p)
        chosen.extend(c for c in df.columns if rx.fullmatch(c) and c not in chosen)
    if not chosen:
        raise ValueError(f"no column matches any of {list(patterns)}")
    return df.select(*chosen)


def with_table_max(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Attach the table-wide maximum of ``expr`` to every row as column ``name``.

    The maximum is a scalar subquery (one partial and final aggregate), not a window
    over the whole table, so the rows keep their partitioning.
    """
    return df.withColumn(name, df.agg(F.max(expr)).scalar())


def count_text(value: Column) -> Column:
    """A count with thousands separators (``1,234,567``)."""
    return F.format_number(value.cast("decimal(20,0)"), 0)


def format_counts(df: DataFrame, cols: Sequence[str], mode: int = 1) -> DataFrame:
    """Show count columns as text: mode 0 leaves them as numbers, 2 adds thousands
    separators, 1 also pads each column on the left to its widest value.

    Nulls stay null in every mode.
    """
    if mode == 0:
        return df
    if mode not in (1, 2):
        raise ValueError("mode must be 0, 1 or 2")
    out = df.withColumns({c: count_text(F.col(c)) for c in cols})
    if mode == 2:
        return out
    widest = out.agg(*[F.max(F.length(c)).alias(c) for c in cols])
    return out.withColumns({
        c: F.lpad(F.col(c), F.coalesce(widest.select(c).scalar(), F.lit(0)), " ") for c in cols
    })

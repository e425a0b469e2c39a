"""Column expressions with T-SQL semantics that differ from Spark's built-ins.

Reports over exported data often have to reproduce how the server computed a value:
its week numbers, its DATEDIFF boundary counting, its zero-padding, its name quoting.
Each helper is a plain Column expression (no Python UDF), so it runs in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.functions.numeric import int_div
from fleetlens.functions.timeexpr import col_

# Units DATEDIFF counts boundaries of, with the truncation unit Spark uses for each.
_TRUNC_UNITS = {
    "YEAR": "year", "QUARTER": "quarter", "MONTH": "month", "WEEK": "week", "DAY": "day",
    "HOUR": "hour", "MINUTE": "minute", "SECOND": "second",
}


def week_of_year_sunday(d: Column | str) -> Column:
    """Week number with weeks starting on Sunday and 1 January always in week 1.

    2023-01-01 is week 1 and 2024-12-31 week 53 (ISO numbering would give 52 and 1).
    """
    day = F.to_date(col_(d))
    jan1 = F.trunc(day, "year")
    return (F.floor((F.dayofyear(day) + F.dayofweek(jan1) - 2) / 7) + 1).cast("int")


def datediff_boundaries(unit: str, start: Column | str, end: Column | str) -> Column:
    """Number of ``unit`` boundaries crossed from ``start`` to ``end`` (DATEDIFF semantics).

    31 December to 1 January is one year; 00:00:59 to 00:01:00 is one minute.
    """
    u = unit.upper()
    if u not in _TRUNC_UNITS:
        raise ValueError(f"unsupported unit {unit}")
    a = F.date_trunc(_TRUNC_UNITS[u], col_(start).cast("timestamp"))
    b = F.date_trunc(_TRUNC_UNITS[u], col_(end).cast("timestamp"))
    if u == "WEEK":
        # T-SQL weeks start on Sunday; date_trunc weeks start on Monday.
        a = F.date_trunc("week", F.date_add(F.to_date(col_(start)), 1).cast("timestamp"))
        b = F.date_trunc("week", F.date_add(F.to_date(col_(end)), 1).cast("timestamp"))
        return F.timestamp_diff("WEEK", a, b)
    return F.timestamp_diff(u, a, b)


def zero_pad_right(value: Column | str, width: int) -> Column:
    """``RIGHT(REPLICATE('0', width) + value, width)``: pad with zeros, keeping the rightmost digits."""
    return F.substring(F.concat(F.lit("0" * width), col_(value).cast("string")), -width, width)


def quote_name(name: Column | str, quote: str = "[") -> Column:
    """``QUOTENAME``: wrap in brackets (or quotes), doubling the closing character inside."""
    close = {"[": "]", "]": "]", '"': '"', "'": "'"}[quote]
    opening = "[" if quote in "[]" else quote
    return F.concat(F.lit(opening), F.replace(col_(name), F.lit(close), F.lit(close * 2)), F.lit(close))


def parse_name(name: Column | str, part: int) -> Column:
    """``PARSENAME``: part 1 is the object, 2 the schema, 3 the database, 4 the server (unquoted names)."""
    parts = F.split(col_(name), r"\.")
    n = F.size(parts)
    return F.when(n >= part, F.element_at(parts, n - part + 1))


def clean_control_chars(text: Column | str, line_breaks_to_space: bool = False) -> Column:
    """Control characters other than tab, LF and CR become ``?``; NUL is removed.

    With ``line_breaks_to_space``, CR and LF become blanks as well.
    """
    t = F.regexp_replace(col_(text), "\u0000", "")
    t = F.regexp_replace(t, r"[\x01-\x08\x0B\x0C\x0E-\x1F]", "?")
    if line_breaks_to_space:
        t = F.regexp_replace(t, r"[\r\n]", " ")
    return t


# Date-time text styles of CONVERT: style number and the equivalent Spark pattern.
DATE_STYLES = {
    0: "MMM d yyyy h:mma",
    108: "HH:mm:ss",
    112: "yyyyMMdd",
    114: "HH:mm:ss:SSS",
    120: "yyyy-MM-dd HH:mm:ss",
    121: "yyyy-MM-dd HH:mm:ss.SSS",
}


def date_style(ts: Column | str, style: int) -> Column:
    """Text of a time in one of the CONVERT styles 0, 108, 112, 114, 120 and 121."""
    return F.date_format(col_(ts), DATE_STYLES[style])


def format_count(value: Column | str) -> Column:
    """A whole number with thousands separators (``1,234,567``)."""
    return F.format_number(col_(value).cast("bigint"), 0)


def like_regex(pattern: str) -> str:
    """The regular expression (unanchored) of a T-SQL LIKE pattern with bracket classes."""
    out, i = [], 0
    while i < len(pattern):
        c = pattern[i]
        if c == "%":
            out.append(".*")
        elif c == "_":
            out.append(".")
        elif c == "[":
            j = pattern.index("]", i + 1)
            body = pattern[i + 1:j]
            if len(body) == 1:
                out.append(_escape(body))
            else:
                out.append("[" + body.replace("\\", "\\\\") + "]")
            i = j
        else:
            out.append(_escape(c))
        i += 1
    return "".join(out)


def like_with_classes(text: Column | str, pattern: str) -> Column:
    """T-SQL ``LIKE`` including character classes (``[A-C]``, ``[^0-9]``, ``[_]``).

    The pattern becomes an anchored regular expression: ``%`` any run, ``_`` one
    character, bracket classes kept; case is ignored, as the default collation does.
    """
    return col_(text).rlike("(?is)^" + like_regex(pattern) + "$")


def pattern_index(pattern: str, text: Column | str) -> Column:
    """``PATINDEX``: 1-based start of the first match of a LIKE pattern, 0 when none.

    A pattern without a leading ``%`` must match at the start, one without a
    trailing ``%`` at the end. Case is ignored.
    """
    lead, trail = pattern.startswith("%"), pattern.endswith("%") and len(pattern) > 1
    core = pattern[1 if lead else 0:len(pattern) - 1 if trail else len(pattern)]
    rx = ("" if lead else "^") + like_regex(core) + ("" if trail else "$")
    return F.regexp_instr(col_(text), F.lit("(?is)" + rx)).cast("int")


def char_index(needle: str, text: Column | str, start: int = 1) -> Column:
    """``CHARINDEX``: 1-based position of ``needle`` from ``start`` on, 0 when absent; case is ignored."""
    return F.locate(needle.lower(), F.lower(col_(text)), max(start, 1))


def stuff(text: Column | str, start: int, length: int, insert: str) -> Column:
    """``STUFF``: remove ``length`` characters at 1-based ``start`` and put ``insert`` there.

    Null when ``start`` is not inside the text or ``length`` is negative; a length past
    the end removes the rest.
    """
    t = col_(text)
    ok = (F.lit(start) >= 1) & (F.lit(start) <= F.length(t)) & (F.lit(length) >= 0)
    return F.when(ok, F.overlay(t, F.lit(insert), F.lit(start), F.lit(length)))


def hex_text(binary: Column | str) -> Column:
    """Binary as ``0x`` followed by upper-case hex digits."""
    return F.concat(F.lit("0x"), F.hex(col_(binary)))


def binary_from_hex_text(text: Column | str) -> Column:
    """Binary from ``0x...`` hex text (the prefix is optional); null when not hex."""
    return F.try_to_binary(F.regexp_replace(col_(text), "^0[xX]", ""), F.lit("hex"))


def wide_text(binary: Column | str) -> Column:
    """Text stored as UTF-16 little-endian bytes (the server's wide characters)."""
    return F.decode(col_(binary), "UTF-16LE")


def _escape(c: str) -> str:
    return "\\" + c if c in r".^$*+?{}[]\|()" else c


def integer_avg(value: Column | str) -> Column:
    """Average of an integer column as the server computes it: truncated to an integer (1 and 2 give 1)."""
    return int_div(F.sum(col_(value)), F.count(col_(value)))

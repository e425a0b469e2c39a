"""Text expressions: statement slicing by byte offsets and white-space trimming."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_EDGES = r"^\s+|\s+$"


def trim_whitespace(text: Column) -> Column:
    """Remove leading and trailing white space (blanks, tabs and line breaks)."""
    return F.regexp_replace(text, WHITESPACE_EDGES, "")


def statement_text(batch: Column, start: Column, end: Column) -> Column:
    """The statement a request runs, cut from its batch by byte offsets (2 bytes per character).

    The statement starts at character ``start/2 + 1`` and runs ``(end - start)/2 + 1``
    characters, or to the end of the batch when ``end`` is -1. If the start lies past
    the end of the text the whole batch is returned; a whole-batch statement
    (``start`` 0, ``end`` -1) is trimmed of surrounding white space.
    """
    first = F.floor(start / 2).cast("int")
    length = F.floor((end - start) / 2).cast("int") + 1
    return (
        F.when(batch.isNull(), F.lit(None).cast("string"))
        .when((start == 0) & (end == -1), trim_whitespace(batch))
        .when(first >= F.length(batch), batch)
        .when(end == -1, F.substring(batch, first + 1, 2147483647))
        .otherwise(F.substring(batch, first + 1, length))
    )

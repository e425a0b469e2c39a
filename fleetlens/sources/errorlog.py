"""Readers of raw server error-log files and of file-tree listings.

An error-log line starts with a 22-character time (``2024-03-01 00:24:06.90``), then
the process (``spid51``, ``Logon``, ``Backup``...) up to character 33, then the message.
Lines that start with a tab or blank continue the previous message: they get a null
time and process and are flagged, never stamped with another time. The archive
number comes from the file name (``ERRORLOG`` is 0, ``ERRORLOG.3`` is 3) and the
server from a ``server_id=`` folder in the path when there is one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SS"


def _lines(spark: SparkSession, path: str, encoding: str | None) -> DataFrame:
    if encoding is None or encoding.replace("-", "").lower() == "utf8":
        return spark.read.text(path).select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"))
    # Wide-character logs: the CSV reader decodes other encodings; a separator that
    # never occurs keeps each line whole.
    raw = (
        spark.read.option("encoding", encoding).option("sep", "\u0001").option("quote", "")
        .option("lineSep", "\n").schema("line string").csv(path)
    )
    return raw.select(F.regexp_replace("line", "\r$", "").alias("line"), F.col("_metadata.file_path").alias("file"))


def read_error_log_text(spark: SparkSession, path: str, encoding: str | None = None) -> DataFrame:
    """Parse error-log text files into ``server_id, log_number, log_date, process_info, text, is_continuation``."""
    lines = _lines(spark, path, encoding).filter(F.length("line") > 0)
    cont = F.col("line").rlike(r"^[\t ]")
    stamp = F.try_to_timestamp(F.substring("line", 1, 22), F.lit(LOG_TIME_FORMAT)).cast("timestamp_ntz")
    number = F.regexp_extract("file", r"ERRORLOG(?:\.(\d+))?$", 1)
    server = F.regexp_extract("file", r"server_id=(\d+)", 1)
    return lines.select(
        F.when(server != "", server.cast("bigint")).alias("server_id"),
        F.when(number != "", number.cast("bigint")).otherwise(F.lit(0).cast("bigint")).alias("log_number"),
        F.when(~cont, stamp).alias("log_date"),
        F.when(~cont & stamp.isNotNull(), F.trim(F.substring("line", 23, 11))).alias("process_info"),
        F.when(cont | stamp.isNull(), F.col("line")).otherwise(F.ltrim(F.substring("line", 34, 1 << 30))).alias("text"),
        (cont | stamp.isNull()).alias("is_continuation"),
    )


def list_files(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """``path, length, modified_at`` of every file under ``root`` matching ``glob``; contents are not read.

    The binary-file source skips empty files and names starting with ``_`` or ``.``;
    audits that must see those should use an exported inventory instead.
    """
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
        .load(root)
        .select("path", "length", F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"))
    )

"""Streaming readers of the exported telemetry files."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from fleetlens.sinks.tables import filesystem_of
from fleetlens.sources.tables import SCHEMAS, read_any, table_path


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` under ``root`` as a file stream with its declared schema, or else that of its stored files.

    A table stored as a folder streams every file that lands in it; a table stored as
    one file is picked out of its folder with a file-name filter, since a stream
    source must be a folder.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name] if name in SCHEMAS else read_any(spark, root, name).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, p = filesystem_of(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", posixpath.basename(path)).parquet(posixpath.dirname(path))

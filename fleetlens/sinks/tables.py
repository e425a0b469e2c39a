"""Idempotent writes to Parquet history tables without a transactional table format.

* ``append_new_rows`` appends only rows the table does not already hold, so rerunning
  a load (or resuming after a crash) never writes a row twice.
* ``merge_partitions`` upserts on a key: for the partitions a batch touches, it
  stages the merged content in a folder it creates, then replaces just those
  partitions with a dynamic partition overwrite.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import checkpoint_dir


def filesystem_of(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def table_exists(spark: SparkSession, path: str) -> bool:
    fs, p = filesystem_of(spark, path)
    return fs.exists(p)


def output_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's output tables, under ``fleetlens.output.dir`` or the checkpoint folder."""
    base = spark.conf.get("fleetlens.output.dir", None) or f"{checkpoint_dir(spark).rstrip('/')}/fleetlens-tables"
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def null_safe_anti_join(df: DataFrame, existing: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows of ``df`` with no equal row (nulls equal) in ``existing``."""
    ex = existing.select(*[F.col(c).alias(f"_x_{c}") for c in cols])
    cond = None
    for c in cols:
        term = df[c].eqNullSafe(ex[f"_x_{c}"])
        cond = term if cond is None else cond & term
    return df.join(ex, cond, "left_anti")


def touched_partitions(stored: DataFrame, batch: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """The rows of ``stored`` in the partitions ``batch`` writes to; only they can hold its rows.

    With one partition column the batch's distinct values (one per partition it
    touches, so their number is bounded by the partitions, not the rows) become an
    ``isin`` filter that prunes the scan to those folders; a history of years is not
    read to append a day. With several columns a semi join on them is used instead.
    """
    keys = list(partition_by)
    if len(keys) > 1:
        return stored.join(batch.select(*keys).distinct(), keys, "left_semi")
    key = keys[0]
    values = [r[0] for r in batch.select(key).distinct().collect()]
    present = [v for v in values if v is not None]
    cond = F.col(key).isin(present) if present else F.lit(False)
    if len(present) < len(values):
        cond = cond | F.col(key).isNull()
    return stored.filter(cond)


def append_new_rows(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), match_on: Sequence[str] | None = None
) -> int:
    """Append the rows of ``df`` that ``path`` does not hold yet (compared on ``match_on``, default all columns).

    Returns the number of rows appended. ``df`` should already be free of repeats.
    With ``partition_by``, only the partitions ``df`` writes to are compared, so the
    partition values must follow from the compared columns (a day taken from a time).
    A table that does not exist yet is created, empty if need be, so readers always
    find it with its schema.
    """
    spark = df.sparkSession

    def write(rows: DataFrame) -> None:
        writer = rows.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)

    if not table_exists(spark, path):
        # A first load can be the whole history, so it is written straight away and counted in the new files.
        write(df)
        return spark.read.schema(df.schema).parquet(path).count()
    stored = spark.read.schema(df.schema).parquet(path)
    if partition_by:
        stored = touched_partitions(stored, df, partition_by)
    fresh = null_safe_anti_join(df, stored, list(match_on or df.columns)).cache()
    try:
        n = fresh.count()
        if n:
            write(fresh)
        return n
    finally:
        fresh.unpersist()


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace the partitions of ``path`` present in ``df`` with ``df``'s rows; other partitions stay.

    The rows are staged in a folder this call creates (``df`` may read ``path``
    itself), then copied over with a dynamic partition overwrite; the staging folder
    is removed once that has succeeded, so a failed copy leaves its rows there.
    """
    spark = df.sparkSession
    staging = f"{path.rstrip('/')}_staging_{uuid.uuid4().hex[:12]}"
    df.write.mode("overwrite").partitionBy(partition_col).parquet(staging)
    (
        spark.read.schema(df.schema).parquet(staging)
        .select(*df.columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )
    fs, p = filesystem_of(spark, staging)
    fs.delete(p, True)


def merge_partitions(
    df: DataFrame,
    path: str,
    partition_col: str,
    resolve: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert ``df`` into the partitioned table at ``path``.

    ``resolve`` turns the union of existing and new rows of the touched partitions
    into the rows to keep (one per key). Partitions the batch does not touch are
    left as they are; nothing is deleted from them.
    """
    spark = df.sparkSession
    combined = df
    if table_exists(spark, path):
        existing = touched_partitions(spark.read.schema(df.schema).parquet(path), df, [partition_col])
        combined = existing.select(*df.columns).unionByName(df)
    overwrite_partitions(resolve(combined).select(*df.columns), path, partition_col)


def replace_small_table(df: DataFrame, path: str) -> None:
    """Replace a small table (such as a dimension with one row per server) via a staging copy, which stays if the replacement fails."""
    spark = df.sparkSession
    staging = f"{path.rstrip('/')}_staging_{uuid.uuid4().hex[:12]}"
    df.write.mode("overwrite").parquet(staging)
    spark.read.schema(df.schema).parquet(staging).write.mode("overwrite").parquet(path)
    fs, p = filesystem_of(spark, staging)
    fs.delete(p, True)


def schema_ddl(df: DataFrame) -> str:
    """The column list (``name type, ...``) a destination table needs to hold ``df``'s rows."""
    return df.schema.toDDL()


def append_snapshot(
    df: DataFrame, path: str, as_of: str, time_col: str = "collection_time", day_col: str = "collection_day"
) -> int:
    """Store a report's rows stamped with the time they were collected, partitioned by day.

    Rerunning with the same ``as_of`` appends nothing twice, so a collector that is
    retried after a failure leaves one copy. Returns the number of rows appended.
    """
    stamped = df.withColumn(time_col, F.lit(as_of).cast("timestamp_ntz")).withColumn(day_col, F.to_date(time_col))
    return append_new_rows(stamped.dropDuplicates(), path, partition_by=[day_col])

"""Storage reports over daily database-file polls: sizes, free space, volumes, growth.

Each poll lists every file of every database on a server with its size and used
pages (8 KB each) and the free space of the volume that holds it. Reports on "now"
use each server's latest poll; growth reports pair consecutive polls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.numeric import exact_ratio, int_div, safe_ratio
from fleetlens.functions.timeexpr import diff_micros
from fleetlens.operators.polls import distinct_rows, latest_poll, pair_with_previous
from fleetlens.operators.topk import top_n_per_group
from fleetlens.sources import read_table

PAGES_PER_MB = 128.0
BYTES_PER_GB = 1073741824.0


def _latest_files(db_file_sizes: DataFrame) -> DataFrame:
    return distinct_rows(latest_poll(db_file_sizes))


def database_sizes(db_file_sizes: DataFrame) -> DataFrame:
    """Data-file and log-file MB per database at each server's latest poll."""
    files = _latest_files(db_file_sizes)
    return files.groupBy("server_id", "database_id").agg(
        F.max("database_name").alias("database_name"),
        (F.sum(F.when(F.col("file_type") == 0, F.col("size_pages"))) * 8 / 1024.0).alias("data_mb"),
        F.coalesce(F.sum(F.when(F.col("file_type") == 1, F.col("size_pages"))) * 8 / 1024.0, F.lit(0.0)).alias("log_mb"),
    )


def file_free_space(db_file_sizes: DataFrame) -> DataFrame:
    """Size, used and free MB per file, and percent free and used per database.

    The database percents add up only files whose used pages are known (offline
    databases report none); they are null when no file is known.
    """
    files = _latest_files(db_file_sizes)
    db = Window.partitionBy("server_id", "database_id")
    known = F.col("used_pages").isNotNull()
    size_known = F.sum(F.when(known, F.col("size_pages"))).over(db)
    free_known = F.sum(F.when(known, F.col("size_pages") - F.col("used_pages"))).over(db)
    pct_free = exact_ratio(free_known, size_known, 2, scale=100)
    return files.select(
        "server_id",
        "database_id",
        "file_id",
        "logical_name",
        (F.col("size_pages") / PAGES_PER_MB).alias("size_mb"),
        (F.col("used_pages") / PAGES_PER_MB).alias("used_mb"),
        (F.col("size_pages") / PAGES_PER_MB - F.col("used_pages") / PAGES_PER_MB).alias("free_mb"),
        pct_free.alias("db_pct_free"),
        (F.lit(100.0) - pct_free).alias("db_pct_used"),
    )


def volume_capacity(db_file_sizes: DataFrame) -> DataFrame:
    """Total, used and free GB per volume holding database files, at the latest poll."""
    files = _latest_files(db_file_sizes)
    vols = files.groupBy("server_id", "mount_point").agg(
        F.max("volume_total_bytes").alias("total"), F.min("volume_available_bytes").alias("free")
    )
    return vols.select(
        "server_id",
        "mount_point",
        (F.col("total") / BYTES_PER_GB).alias("total_gb"),
        (F.col("total") / BYTES_PER_GB - F.col("free") / BYTES_PER_GB).alias("used_gb"),
        (F.col("free") / BYTES_PER_GB).alias("free_gb"),
        exact_ratio("free", "total", 2, scale=100).alias("pct_free"),
    )


def temp_growth(db_file_sizes: DataFrame, ratio: float = 2.0) -> DataFrame:
    """Per server and poll, tempdb's current pages over its initial pages, flagged above ``ratio``."""
    temp = distinct_rows(db_file_sizes.filter(F.col("database_name") == "tempdb"))
    agg = temp.groupBy("server_id", "collected_at").agg(
        F.sum("size_pages").alias("current_pages"), F.sum("initial_pages").alias("initial_pages")
    )
    growth = safe_ratio("current_pages", "initial_pages")
    return agg.select(
        "server_id", "collected_at", "current_pages", "initial_pages",
        growth.alias("growth"), (growth > F.lit(ratio)).alias("flagged"),
    )


def database_growth(db_file_sizes: DataFrame) -> DataFrame:
    """Change in allocated pages of each database between consecutive polls."""
    totals = (
        distinct_rows(db_file_sizes)
        .groupBy("server_id", "database_id", "collected_at")
        .agg(F.sum("size_pages").alias("total_pages"))
    )
    pairs = pair_with_previous(
        totals, keys=["server_id", "database_id"], ts="collected_at", carry=["total_pages"]
    )
    return pairs.select(
        "server_id",
        "database_id",
        "collected_at",
        "prev_collected_at",
        "total_pages",
        (F.col("total_pages") - F.col("prev_total_pages")).alias("delta_pages"),
        (diff_micros("prev_collected_at", "collected_at") / 86400e6).alias("days"),
    )


def database_config_audit(db_file_sizes: DataFrame, recovery: str = "FULL") -> DataFrame:
    """User databases (id above 4) at the latest poll that are not online or not in ``recovery``."""
    files = _latest_files(db_file_sizes).filter(F.col("database_id") > 4)
    dbs = files.groupBy("server_id", "database_id").agg(
        F.max("database_name").alias("database_name"),
        F.max("state").alias("state"),
        F.max("recovery_model").alias("recovery_model"),
    )
    checked = dbs.select(
        "*",
        (F.col("state") != "ONLINE").alias("not_online"),
        (F.col("recovery_model") != F.lit(recovery)).alias("wrong_recovery"),
    )
    return checked.filter(F.col("not_online") | F.col("wrong_recovery"))


def normalised_path(path: Column) -> Column:
    """A file path compared the way Windows file systems do: case-insensitive, either slash.

    ``D:\\DATA\\a.mdf``, ``d:/data/a.mdf`` and ``file:/D:/DATA/a.mdf`` become the same text.
    """
    p = F.lower(F.regexp_replace(path, r"\\", "/"))
    p = F.regexp_replace(p, r"^file:", "")
    p = F.regexp_replace(p, r"^/+([a-z]:/)", "$1")
    return F.regexp_replace(p, r"/{2,}", "/")


def reconcile_files(expected: DataFrame, db_file_sizes: DataFrame, listing: DataFrame) -> DataFrame:
    """Whether each expected database is attached and its data and log files exist on disk.

    ``expected`` lists ``server_id, database_name, data_path, log_path``; a database
    is attached when the server's latest file poll names it (ignoring case), and a
    file exists when the listing (``path``, as from ``sources.errorlog.list_files``)
    holds the same path after normalisation. The listing is reduced to its distinct
    paths before the joins.
    """
    attached = (
        latest_poll(db_file_sizes).select("server_id", F.lower(F.rtrim("database_name")).alias("_db")).distinct()
        .withColumn("attached", F.lit(True))
    )
    on_disk = listing.select(normalised_path(F.col("path")).alias("_path")).distinct()
    data = on_disk.select(F.col("_path").alias("_data"), F.lit(True).alias("data_file_exists"))
    log = on_disk.select(F.col("_path").alias("_log"), F.lit(True).alias("log_file_exists"))
    keyed = expected.select(
        "*", F.lower(F.rtrim("database_name")).alias("_db"),
        normalised_path(F.col("data_path")).alias("_data"), normalised_path(F.col("log_path")).alias("_log"),
    )
    return (
        keyed.join(attached, ["server_id", "_db"], "left")
        .join(data, "_data", "left")
        .join(log, "_log", "left")
        .select(
            "server_id", "database_name",
            F.coalesce("attached", F.lit(False)).alias("attached"),
            "data_path", F.coalesce("data_file_exists", F.lit(False)).alias("data_file_exists"),
            "log_path", F.coalesce("log_file_exists", F.lit(False)).alias("log_file_exists"),
        )
    )


def missing_files(db_file_sizes: DataFrame) -> DataFrame:
    """Reconcile every database file a server has ever reported with its latest poll.

    One row per (server, database, file) ever seen: when it was last seen, whether it
    is still present in the server's latest poll, and whether the database still has
    at least one data file and one log file there. A file that vanished, or a
    database left without a data or log file, shows ``present`` or the flags false.
    """
    files = distinct_rows(db_file_sizes)
    ever = files.groupBy("server_id", "database_id", "file_id").agg(
        F.max_by("database_name", "collected_at").alias("database_name"),
        F.max_by("logical_name", "collected_at").alias("logical_name"),
        F.max_by("file_type", "collected_at").alias("file_type"),
        F.max_by("physical_path", "collected_at").alias("physical_path"),
        F.max("collected_at").alias("last_seen_at"),
    )
    latest = latest_poll(files)
    now = latest.select("server_id", "database_id", "file_id", F.lit(True).alias("present"))
    db_now = latest.groupBy("server_id", "database_id").agg(
        F.max(F.col("file_type") == 0).alias("has_data_file"),
        F.max(F.col("file_type") == 1).alias("has_log_file"),
    )
    return (
        ever.join(now, ["server_id", "database_id", "file_id"], "left")
        .join(db_now, ["server_id", "database_id"], "left")
        .select(
            "server_id", "database_id", "database_name", "file_id", "logical_name", "file_type",
            "physical_path", "last_seen_at",
            F.coalesce("present", F.lit(False)).alias("present"),
            F.coalesce("has_data_file", F.lit(False)).alias("has_data_file"),
            F.coalesce("has_log_file", F.lit(False)).alias("has_log_file"),
        )
    )


def largest_folders(db_file_sizes: DataFrame, n: int = 10) -> DataFrame:
    """Per server, the folders holding the most database-file MB at the latest poll.

    A folder counts only the files directly in it (not its subfolders); size is whole
    MB of allocated pages. Ties go to the folder name.
    """
    files = _latest_files(db_file_sizes)
    folder = F.regexp_extract("physical_path", r"^(.*)[\\/][^\\/]*$", 1)
    per_folder = (
        files.withColumn("folder", folder)
        .groupBy("server_id", "folder")
        .agg(F.sum("size_pages").alias("pages"), F.count("*").alias("files"))
        .withColumn("size_mb", int_div("pages", F.lit(128)))
    )
    ranked = top_n_per_group(per_folder, ["server_id"], [F.col("size_mb").desc(), F.col("folder")], n)
    return ranked.select("server_id", "rank", "folder", "files", "size_mb")


def folder_sizes(listing: DataFrame, n: int = 10) -> DataFrame:
    """Folders of a file listing (``path, length``) ranked by whole MB of the files directly in them."""
    per_folder = (
        listing.withColumn("folder", F.regexp_extract("path", r"^(.*)/[^/]*$", 1))
        .groupBy("folder")
        .agg(F.sum("length").alias("bytes"), F.count("*").alias("files"))
        .withColumn("size_mb", int_div("bytes", F.lit(1048576)))
        .withColumn("_g", F.lit(0))
    )
    ranked = top_n_per_group(per_folder, ["_g"], [F.col("size_mb").desc(), F.col("folder")], n)
    return ranked.select("rank", "folder", "files", "size_mb")


def run_database_sizes(spark: SparkSession, root: str) -> DataFrame:
    return database_sizes(read_table(spark, root, "db_file_sizes"))


def run_file_free_space(spark: SparkSession, root: str) -> DataFrame:
    return file_free_space(read_table(spark, root, "db_file_sizes"))


def run_volume_capacity(spark: SparkSession, root: str) -> DataFrame:
    return volume_capacity(read_table(spark, root, "db_file_sizes"))


def run_temp_growth(spark: SparkSession, root: str) -> DataFrame:
    return temp_growth(read_table(spark, root, "db_file_sizes"))


def run_database_growth(spark: SparkSession, root: str) -> DataFrame:
    return database_growth(read_table(spark, root, "db_file_sizes"))


def run_database_config_audit(spark: SparkSession, root: str) -> DataFrame:
    return database_config_audit(read_table(spark, root, "db_file_sizes"))


def run_missing_files(spark: SparkSession, root: str) -> DataFrame:
    return missing_files(read_table(spark, root, "db_file_sizes"))


def run_largest_folders(spark: SparkSession, root: str) -> DataFrame:
    return largest_folders(read_table(spark, root, "db_file_sizes"))


_LATEST_FILES = """
latest AS (
  SELECT DISTINCT f.* FROM db_file_sizes f
  JOIN (SELECT server_id, max(collected_at) AS m FROM db_file_sizes GROUP BY server_id) x
    ON f.server_id = x.server_id AND f.collected_at = x.m
)"""

# DuckDB statement of database_sizes.
DATABASE_SIZES_SQL = f"""
WITH {_LATEST_FILES}
SELECT server_id, database_id, max(database_name) AS database_name,
  sum(CASE WHEN file_type = 0 THEN size_pages END) * 8 / 1024.0 AS data_mb,
  coalesce(sum(CASE WHEN file_type = 1 THEN size_pages END) * 8 / 1024.0, 0.0) AS log_mb
FROM latest GROUP BY server_id, database_id
"""

# DuckDB statement of file_free_space.
FILE_FREE_SPACE_SQL = f"""
WITH {_LATEST_FILES}, db AS (
  SELECT server_id, database_id,
    CAST(round(CAST(sum(CASE WHEN used_pages IS NOT NULL THEN size_pages - used_pages END) AS DECIMAL(38,6)) * 100
      / nullif(sum(CASE WHEN used_pages IS NOT NULL THEN size_pages END), 0), 2) AS DOUBLE) AS pct_free
  FROM latest GROUP BY server_id, database_id
)
SELECT l.server_id, l.database_id, file_id, logical_name,
  size_pages / 128.0 AS size_mb, used_pages / 128.0 AS used_mb,
  size_pages / 128.0 - used_pages / 128.0 AS free_mb,
  db.pct_free AS db_pct_free, 100.0 - db.pct_free AS db_pct_used
FROM latest l JOIN db USING (server_id, database_id)
"""

# DuckDB statement of volume_capacity.
VOLUME_CAPACITY_SQL = f"""
WITH {_LATEST_FILES}, v AS (
  SELECT server_id, mount_point, max(volume_total_bytes) AS total, min(volume_available_bytes) AS free
  FROM latest GROUP BY server_id, mount_point
)
SELECT server_id, mount_point, total / 1073741824.0 AS total_gb,
  total / 1073741824.0 - free / 1073741824.0 AS used_gb, free / 1073741824.0 AS free_gb,
  CAST(round(CAST(free AS DECIMAL(38,6)) * 100 / nullif(total, 0), 2) AS DOUBLE) AS pct_free
FROM v
"""

# DuckDB statement of temp_growth with ratio 2.
TEMP_GROWTH_SQL = """
WITH t AS (SELECT DISTINCT * FROM db_file_sizes WHERE database_name = 'tempdb'),
a AS (SELECT server_id, collected_at, sum(size_pages) AS current_pages, sum(initial_pages) AS initial_pages
      FROM t GROUP BY server_id, collected_at)
SELECT server_id, collected_at, current_pages, initial_pages,
  CAST(current_pages AS DOUBLE) / nullif(initial_pages, 0) AS growth,
  CAST(current_pages AS DOUBLE) / nullif(initial_pages, 0) > 2 AS flagged
FROM a
"""

# DuckDB statement of database_growth.
DATABASE_GROWTH_SQL = """
WITH t AS (
  SELECT server_id, database_id, collected_at, sum(size_pages) AS total_pages
  FROM (SELECT DISTINCT * FROM db_file_sizes) GROUP BY server_id, database_id, collected_at
), p AS (
  SELECT *, lag(collected_at) OVER w AS prev_collected_at, lag(total_pages) OVER w AS prev_total
  FROM t WINDOW w AS (PARTITION BY server_id, database_id ORDER BY collected_at)
)
SELECT server_id, database_id, collected_at, prev_collected_at, total_pages,
  total_pages - prev_total AS delta_pages,
  (epoch_us(collected_at) - epoch_us(prev_collected_at)) / 86400e6 AS days
FROM p WHERE prev_collected_at IS NOT NULL
"""

# DuckDB statement of database_config_audit with target recovery model FULL.
DATABASE_CONFIG_AUDIT_SQL = f"""
WITH {_LATEST_FILES}, d AS (
  SELECT server_id, database_id, max(database_name) AS database_name, max(state) AS state,
    max(recovery_model) AS recovery_model
  FROM latest WHERE database_id > 4 GROUP BY server_id, database_id
)
SELECT *, state <> 'ONLINE' AS not_online, recovery_model <> 'FULL' AS wrong_recovery
FROM d WHERE state <> 'ONLINE' OR recovery_model <> 'FULL'
"""

"""Reports for planning upkeep: backups per week, volumes that fill up, damaged pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.timeexpr import diff_micros, ntz
from fleetlens.operators.polls import distinct_rows
from fleetlens.sources import read_table
from fleetlens.sources.tables import read_any

MICROS_PER_DAY = 86_400_000_000

# Event types of pages that are damaged; later types say that a page was restored, repaired or deallocated.
DAMAGED = (1, 2, 3)


def backup_calendar(backup_sets: DataFrame) -> DataFrame:
    """Backups per database and week by kind, with their size and a dated name for the week's set.

    Weeks start on Sunday. Week 1 of a year holds 1 January, and the next one begins on the
    following Sunday. Backups without a start time belong to no week.
    """
    backups = distinct_rows(backup_sets).filter(F.col("started_at").isNotNull())
    day = F.to_date("started_at")
    count = lambda kind: F.count(F.when(F.col("kind") == kind, 1))
    weeks = backups.groupBy("server_id", "database_name", F.date_sub(day, F.dayofweek(day) - 1).alias("week_start")).agg(
        count("D").alias("fulls"), count("I").alias("differentials"), count("L").alias("logs"),
        F.sum("size_bytes").alias("size_bytes"),
    )
    week = F.ceil((F.dayofyear("week_start") - 1) / 7) + 1
    name = F.concat("database_name", F.format_string("_%04d_%02d", F.year("week_start"), week))
    return weeks.select(
        "server_id", "database_name", "week_start", name.alias("set_name"), "fulls", "differentials", "logs", "size_bytes"
    )


def disk_full_forecast(db_file_sizes: DataFrame, as_of: str) -> DataFrame:
    """Days until each volume is full, by a least-squares line through its free space before ``as_of``.

    ``days_left`` is null unless free space shrinks, and 0 where the line has reached zero already.
    Polls that report no free space for a volume are left out.
    """
    known = db_file_sizes.filter((F.col("collected_at") < ntz(as_of)) & F.col("volume_available_bytes").isNotNull())
    polls = known.groupBy("server_id", "mount_point", "collected_at").agg(F.min("volume_available_bytes").alias("free"))
    # Time counts from as_of, so the line's intercept is the free space expected then.
    days = diff_micros(ntz(as_of), F.col("collected_at")) / MICROS_PER_DAY
    lines = polls.withColumn("days", days).groupBy("server_id", "mount_point").agg(
        F.count("*").alias("polls"), F.max_by("free", "collected_at").alias("free_bytes"),
        F.regr_slope("free", "days").alias("bytes_per_day"), F.regr_intercept("free", "days").alias("expected"),
    )
    left = F.when(F.col("bytes_per_day") < 0, F.greatest(F.lit(0.0), -F.col("expected") / F.col("bytes_per_day")))
    return lines.select("server_id", "mount_point", "polls", "free_bytes", "bytes_per_day", left.alias("days_left"))


def suspect_page_report(server_exports: DataFrame, db_file_sizes: DataFrame) -> DataFrame:
    """Damaged pages whose latest event is no repair, with the database and file they are in.

    Names come from the file's latest poll and are null for files that were never polled.
    """
    page = ["server_id", "database_id", "file_id", "page_id"]
    events = server_exports.select("server_id", F.inline("suspect_pages"))
    pages = events.groupBy(*page).agg(
        F.min("last_update_at").alias("first_seen_at"),
        F.max(F.struct("last_update_at", "event_type", "error_count")).alias("latest"),
    ).filter(F.col("latest.event_type").isin(*DAMAGED))
    files = db_file_sizes.groupBy("server_id", "database_id", "file_id").agg(
        F.max(F.struct("collected_at", "database_name", "physical_path")).alias("file")
    )
    return pages.join(files, ["server_id", "database_id", "file_id"], "left").select(
        *page, "file.database_name", "file.physical_path", "latest.event_type", "latest.error_count",
        "first_seen_at", "latest.last_update_at",
    )


def run_backup_calendar(spark: SparkSession, root: str) -> DataFrame:
    return backup_calendar(read_table(spark, root, "backup_sets"))


def run_disk_full_forecast(spark: SparkSession, root: str) -> DataFrame:
    return disk_full_forecast(read_table(spark, root, "db_file_sizes"), "2024-03-29")


def run_suspect_page_report(spark: SparkSession, root: str) -> DataFrame:
    return suspect_page_report(read_any(spark, root, "server_exports"), read_table(spark, root, "db_file_sizes"))


# DuckDB statement of backup_calendar.
BACKUP_CALENDAR_SQL = """
WITH b AS (
  SELECT DISTINCT server_id, backup_id, database_name, kind, size_bytes, started_at, finished_at, first_lsn, last_lsn,
    CAST(started_at AS DATE) - CAST(dayofweek(started_at) AS INTEGER) AS week_start
  FROM backup_sets WHERE started_at IS NOT NULL
)
SELECT server_id, database_name, week_start,
  database_name || '_' || strftime(week_start, '%Y') || '_' ||
    lpad(CAST((dayofyear(week_start) + 5) // 7 + 1 AS VARCHAR), 2, '0') AS set_name,
  count(*) FILTER (kind = 'D') AS fulls, count(*) FILTER (kind = 'I') AS differentials,
  count(*) FILTER (kind = 'L') AS logs, CAST(sum(size_bytes) AS BIGINT) AS size_bytes
FROM b GROUP BY server_id, database_name, week_start
"""

"""Backup reports: history, sequence-number chains, restore pairs, stripes, retention, freshness.

One row per completed backup: kind D (full), I (differential) or L (log), its log
sequence numbers (``decimal(25,0)``), the stripe devices it was written to and the
database files it contains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.numeric import int_div
from fleetlens.functions.timeexpr import diff_micros, diff_seconds, ntz
from fleetlens.operators.polls import distinct_rows, latest_poll, pair_with_previous
from fleetlens.operators.topk import top_n_per_group, top_with_ties
from fleetlens.sinks.tables import output_folder
from fleetlens.sources import read_table

# Display names of backup kinds; other codes are shown as stored.
KIND_NAMES = {"D": "Full", "I": "Differential", "L": "Log"}

# Display names of restore kinds; other codes are shown as stored.
RESTORE_KIND_NAMES = {"D": "Database", "F": "File", "I": "Differential", "L": "Log"}

# System databases that are not user databases.
SYSTEM_DATABASES = ("master", "tempdb", "model", "msdb")

# Device names of striped backups end in _<i>of<N>.<extension>.
STRIPE_PATTERN = r"_(\d+)of(\d+)\.[^.\\/]*$"


def kind_name(kind: Column) -> Column:
    out = kind
    for code, name in reversed(list(KIND_NAMES.items())):
        out = F.when(kind == code, F.lit(name)).otherwise(out)
    return out


def backup_history(backup_sets: DataFrame, n: int = 10) -> DataFrame:
    """Each server's ``n`` latest backups, one row per stripe device, with kind name and size."""
    backups = distinct_rows(backup_sets)
    latest = top_n_per_group(
        backups, ["server_id"], [F.col("started_at").desc(), F.col("backup_id").desc()], n, "_r"
    )
    return latest.select(
        "server_id", "backup_id",
        F.posexplode("devices").alias("_pos", "device"),
        "database_name", "kind", "started_at", "finished_at", "first_lsn", "last_lsn", "size_bytes",
    ).select(
        "server_id", "backup_id",
        (F.col("_pos") + 1).cast("int").alias("stripe"),
        "device", "database_name",
        kind_name(F.col("kind")).alias("kind_name"),
        "started_at",
        diff_seconds("started_at", "finished_at").alias("seconds"),
        "first_lsn", "last_lsn",
        int_div("size_bytes", F.lit(1000000)).alias("size_mb"),
    )


def backup_lsn_timeline(
    backup_sets: DataFrame, server_id: int | None = None, database_name: str | None = None
) -> DataFrame:
    """Backups of a database with their sequence numbers, newest first; the chain is listed, not checked.

    A null ``server_id`` or ``database_name`` selects every value, so the default lists
    the timeline of every database of the fleet.
    """
    rows = backup_sets
    if server_id is not None:
        rows = rows.filter(F.col("server_id") == server_id)
    if database_name is not None:
        rows = rows.filter(F.col("database_name") == database_name)
    return (
        distinct_rows(rows)
        .orderBy(F.col("server_id"), F.col("database_name"), F.col("started_at").desc(), F.col("backup_id").desc())
        .select("server_id", "database_name", "backup_id", "kind", "is_copy_only", "started_at", "first_lsn",
                "last_lsn", "checkpoint_lsn", "base_lsn")
    )


def data_file_bytes(db_files: Column) -> Column:
    """Bytes of the data files (type D) listed in a backup; null when there are none."""
    data = F.filter(db_files, lambda f: f["file_type"] == "D")
    total = F.aggregate(data, F.lit(None).cast("bigint"),
                        lambda acc, f: F.when(f["size_bytes"].isNull(), acc)
                        .otherwise(F.coalesce(acc, F.lit(0).cast("bigint")) + f["size_bytes"]))
    return total


def latest_restore_pair(backup_sets: DataFrame) -> DataFrame:
    """Per database, the newest non-copy-only full backup and the newest differential based on it."""
    backups = distinct_rows(backup_sets)
    db = ["server_id", "database_name"]
    order = F.struct("started_at", "backup_id")
    fulls = (
        backups.filter((F.col("kind") == "D") & ~F.col("is_copy_only"))
        .groupBy(*db)
        .agg(F.max_by(F.struct("backup_id", "backup_uuid", "started_at", "devices", "db_files"), order).alias("f"))
    )
    diffs = backups.filter(F.col("kind") == "I").select(
        *db, F.col("base_uuid").alias("_base"), "backup_id", "started_at", "devices"
    )
    best_diff = (
        fulls.select(*db, F.col("f.backup_uuid").alias("_base"))
        .join(diffs, [*db, "_base"])
        .groupBy(*db)
        .agg(F.max_by(F.struct("backup_id", "started_at", "devices"), order).alias("d"))
    )
    return fulls.join(best_diff, db, "left").select(
        *db,
        F.col("f.backup_id").alias("full_backup_id"),
        F.col("f.started_at").alias("full_started_at"),
        F.col("f.devices").alias("full_devices"),
        F.col("d.backup_id").alias("diff_backup_id"),
        F.col("d.started_at").alias("diff_started_at"),
        F.col("d.devices").alias("diff_devices"),
        data_file_bytes(F.col("f.db_files")).alias("data_bytes"),
    )


def backup_chain_breaks(backup_sets: DataFrame) -> DataFrame:
    """Log backups that do not start where the previous log backup of the database ended.

    Log backups are ordered by first sequence number; the pairing buckets on that
    number so a database with a very long history is still spread over many tasks.
    """
    logs = distinct_rows(backup_sets.filter(F.col("kind") == "L")).select(
        "server_id", "database_name", "backup_id", "first_lsn", "last_lsn"
    )
    pairs = pair_with_previous(
        logs, keys=["server_id", "database_name"], ts="first_lsn", carry=["backup_id", "last_lsn"],
        tiebreak=["backup_id"], bucket=F.floor(F.col("first_lsn") / F.lit(10**15)),
    )
    return pairs.filter(F.col("first_lsn") > F.col("prev_last_lsn")).select(
        "server_id", "database_name",
        F.col("prev_backup_id"),
        "backup_id",
        F.col("prev_last_lsn"),
        "first_lsn",
        (F.col("first_lsn") - F.col("prev_last_lsn")).cast("decimal(26,0)").alias("gap"),
    )


def backup_stripe_audit(backup_sets: DataFrame) -> DataFrame:
    """For each backup, the stripes its device names promise (``_<i>of<N>``) and those missing.

    Computed per row with array functions, so it needs no shuffle besides removing
    exact repeats. A device name without the pattern is stripe 1 of 1.
    """
    backups = distinct_rows(backup_sets.select("server_id", "backup_id", "database_name", "devices"))

    def stripe(d: Column, group: int) -> Column:
        return F.when(d.rlike(STRIPE_PATTERN), F.regexp_extract(d, STRIPE_PATTERN, group).cast("int")).otherwise(1)

    present = F.array_distinct(F.transform("devices", lambda d: stripe(d, 1)))
    expected = F.array_max(F.transform("devices", lambda d: stripe(d, 2)))
    missing = F.array_except(F.sequence(F.lit(1), expected), present)
    return backups.select(
        "server_id", "backup_id", "database_name",
        expected.alias("stripes_expected"),
        F.size(present).alias("stripes_present"),
        missing.alias("missing"),
        (F.size(missing) == 0).alias("complete"),
    )


def backup_retention(
    backup_sets: DataFrame, as_of: str = "2024-03-29 00:00:00", days: int = 30, log_hours: int = 168
) -> DataFrame:
    """Mark each backup expired or kept: log backups keep ``log_hours``, others ``days``."""
    end = ntz(as_of)
    expired = F.when(
        F.col("kind") == "L", F.col("finished_at") < F.timestamp_add("HOUR", F.lit(-log_hours), end)
    ).otherwise(F.col("finished_at") < F.timestamp_add("DAY", F.lit(-days), end))
    return distinct_rows(backup_sets.select("server_id", "backup_id", "kind", "finished_at")).withColumn(
        "expired", expired
    )


def write_retention_split(retention: DataFrame, kept_path: str, expired_path: str) -> None:
    """Write the kept and expired backup rows to two Parquet tables (replacing earlier output)."""
    retention.filter(~F.col("expired")).drop("expired").write.mode("overwrite").parquet(kept_path)
    retention.filter(F.col("expired")).drop("expired").write.mode("overwrite").parquet(expired_path)


def backup_freshness(
    backup_sets: DataFrame, db_file_sizes: DataFrame, as_of: str = "2024-03-29 00:00:00", minutes: int = 300
) -> DataFrame:
    """Age in minutes of the newest backup of each online user database, with a verdict.

    Databases are those online in each server's latest file poll at or before ``as_of``.
    ``stale`` means older than ``minutes``; ``unknown`` means no backup at all.
    """
    dbs = (
        latest_poll(db_file_sizes, at_or_before=as_of)
        .filter((F.col("state") == "ONLINE") & ~F.col("database_name").isin(list(SYSTEM_DATABASES)))
        .select("server_id", "database_name")
        .distinct()
    )
    last = (
        backup_sets.filter(F.col("finished_at") <= ntz(as_of))
        .groupBy("server_id", "database_name")
        .agg(F.max_by(F.struct("finished_at", "kind"), F.struct("finished_at", "backup_id")).alias("b"))
    )
    age = F.round(diff_micros(F.col("b.finished_at"), ntz(as_of)) / F.lit(60e6)).cast("bigint")
    joined = dbs.join(last, ["server_id", "database_name"], "left")
    return joined.select(
        "server_id", "database_name",
        F.col("b.finished_at").alias("last_backup_at"),
        F.col("b.kind").alias("last_kind"),
        age.alias("age_minutes"),
    ).withColumn(
        "status",
        F.when(F.col("last_backup_at").isNull(), "unknown")
        .when(F.col("age_minutes") > minutes, "stale")
        .otherwise("fresh"),
    )


def largest_backups(backup_sets: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest backups of the fleet plus every backup tied with the nth."""
    backups = distinct_rows(backup_sets.select("server_id", "backup_id", "size_bytes"))
    return top_with_ties(backups, "size_bytes", n)


def _read(spark: SparkSession, root: str, name: str = "backup_sets") -> DataFrame:
    return read_table(spark, root, name)


def run_backup_history(spark: SparkSession, root: str) -> DataFrame:
    return backup_history(_read(spark, root))


def run_backup_lsn_timeline(spark: SparkSession, root: str) -> DataFrame:
    return backup_lsn_timeline(_read(spark, root))


def run_latest_restore_pair(spark: SparkSession, root: str) -> DataFrame:
    return latest_restore_pair(_read(spark, root))


def run_backup_chain_breaks(spark: SparkSession, root: str) -> DataFrame:
    return backup_chain_breaks(_read(spark, root))


def run_backup_stripe_audit(spark: SparkSession, root: str) -> DataFrame:
    return backup_stripe_audit(_read(spark, root))


def run_backup_retention(spark: SparkSession, root: str) -> DataFrame:
    marked = backup_retention(_read(spark, root))
    out = output_folder(spark, "backup_retention")
    write_retention_split(marked, f"{out}/kept", f"{out}/expired")
    return marked


def run_backup_freshness(spark: SparkSession, root: str) -> DataFrame:
    return backup_freshness(_read(spark, root), _read(spark, root, "db_file_sizes"))


def run_top_with_ties(spark: SparkSession, root: str) -> DataFrame:
    return largest_backups(_read(spark, root))


# DuckDB statement of backup_history with n 10.
BACKUP_HISTORY_SQL = """
WITH b AS (
  SELECT *, row_number() OVER (PARTITION BY server_id ORDER BY started_at DESC, backup_id DESC) AS r
  FROM (SELECT DISTINCT * FROM backup_sets)
), k AS (SELECT * FROM b WHERE r <= 10)
SELECT server_id, backup_id, CAST(s.i AS INTEGER) AS stripe, devices[s.i] AS device, database_name,
  CASE kind WHEN 'D' THEN 'Full' WHEN 'I' THEN 'Differential' WHEN 'L' THEN 'Log' ELSE kind END AS kind_name,
  started_at, CAST(trunc((epoch_us(finished_at) - epoch_us(started_at)) / 1000000) AS BIGINT) AS seconds,
  first_lsn, last_lsn, size_bytes // 1000000 AS size_mb
FROM k, LATERAL (SELECT unnest(range(1, len(devices) + 1)) AS i) s
"""

# DuckDB statement of backup_lsn_timeline over every database.
BACKUP_LSN_TIMELINE_SQL = """
SELECT DISTINCT server_id, database_name, backup_id, kind, is_copy_only, started_at, first_lsn, last_lsn, checkpoint_lsn, base_lsn
FROM backup_sets
"""

# DuckDB statement of latest_restore_pair.
LATEST_RESTORE_PAIR_SQL = """
WITH b AS (SELECT DISTINCT * FROM backup_sets),
f AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY server_id, database_name
    ORDER BY started_at DESC, backup_id DESC) AS r FROM b WHERE kind = 'D' AND NOT is_copy_only) WHERE r = 1
),
d AS (
  SELECT * FROM (SELECT i.*, row_number() OVER (PARTITION BY i.server_id, i.database_name
    ORDER BY i.started_at DESC, i.backup_id DESC) AS r
    FROM b i JOIN f ON i.server_id = f.server_id AND i.database_name = f.database_name AND i.base_uuid = f.backup_uuid
    WHERE i.kind = 'I') WHERE r = 1
)
SELECT f.server_id, f.database_name, f.backup_id AS full_backup_id, f.started_at AS full_started_at,
  f.devices AS full_devices, d.backup_id AS diff_backup_id, d.started_at AS diff_started_at, d.devices AS diff_devices,
  (SELECT sum(x.size_bytes) FROM unnest(f.db_files) t(x) WHERE x.file_type = 'D') AS data_bytes
FROM f LEFT JOIN d ON d.server_id = f.server_id AND d.database_name = f.database_name
"""

# DuckDB statement of backup_chain_breaks.
BACKUP_CHAIN_BREAKS_SQL = """
WITH l AS (
  SELECT *, lag(backup_id) OVER w AS prev_backup_id, lag(last_lsn) OVER w AS prev_last_lsn
  FROM (SELECT DISTINCT * FROM backup_sets WHERE kind = 'L')
  WINDOW w AS (PARTITION BY server_id, database_name ORDER BY first_lsn, backup_id)
)
SELECT server_id, database_name, prev_backup_id, backup_id, prev_last_lsn, first_lsn,
  CAST(first_lsn - prev_last_lsn AS DECIMAL(26,0)) AS gap
FROM l WHERE first_lsn > prev_last_lsn
"""

# DuckDB statement of backup_stripe_audit.
BACKUP_STRIPE_AUDIT_SQL = """
WITH b AS (SELECT DISTINCT server_id, backup_id, database_name, devices FROM backup_sets),
s AS (
  SELECT server_id, backup_id, database_name,
    list_distinct(list_transform(devices, lambda d: CASE WHEN regexp_matches(d, '_(\\d+)of(\\d+)\\.[^.\\\\/]*$')
      THEN CAST(regexp_extract(d, '_(\\d+)of(\\d+)\\.[^.\\\\/]*$', 1) AS INTEGER) ELSE 1 END)) AS present,
    list_max(list_transform(devices, lambda d: CASE WHEN regexp_matches(d, '_(\\d+)of(\\d+)\\.[^.\\\\/]*$')
      THEN CAST(regexp_extract(d, '_(\\d+)of(\\d+)\\.[^.\\\\/]*$', 2) AS INTEGER) ELSE 1 END)) AS expected
  FROM b
)
SELECT server_id, backup_id, database_name, expected AS stripes_expected, CAST(len(present) AS INTEGER) AS stripes_present,
  list_filter(CAST(range(1, expected + 1) AS INTEGER[]), lambda x: NOT list_contains(present, x)) AS missing,
  len(list_filter(range(1, expected + 1), lambda x: NOT list_contains(present, x))) = 0 AS complete
FROM s
"""

# DuckDB statement of backup_retention at 2024-03-29.
BACKUP_RETENTION_SQL = """
SELECT DISTINCT server_id, backup_id, kind, finished_at,
  CASE WHEN kind = 'L' THEN finished_at < TIMESTAMP '2024-03-29' - INTERVAL 168 HOUR
       ELSE finished_at < TIMESTAMP '2024-03-29' - INTERVAL 30 DAY END AS expired
FROM backup_sets
"""

# DuckDB statement of backup_freshness at 2024-03-29 with 300 minutes.
BACKUP_FRESHNESS_SQL = """
WITH f AS (
  SELECT d.* FROM db_file_sizes d
  JOIN (SELECT server_id, max(collected_at) AS m FROM db_file_sizes WHERE collected_at <= TIMESTAMP '2024-03-29'
        GROUP BY server_id) x ON d.server_id = x.server_id AND d.collected_at = x.m
), dbs AS (
  SELECT DISTINCT server_id, database_name FROM f
  WHERE state = 'ONLINE' AND database_name NOT IN ('master', 'tempdb', 'model', 'msdb')
), b AS (
  SELECT server_id, database_name, arg_max(finished_at, (finished_at, backup_id)) AS last_backup_at,
    arg_max(kind, (finished_at, backup_id)) AS last_kind
  FROM backup_sets WHERE finished_at <= TIMESTAMP '2024-03-29' GROUP BY ALL
), a AS (
  SELECT dbs.server_id, dbs.database_name, last_backup_at, last_kind,
    CAST(round((epoch_us(TIMESTAMP '2024-03-29') - epoch_us(last_backup_at)) / 60e6) AS BIGINT) AS age_minutes
  FROM dbs LEFT JOIN b ON b.server_id = dbs.server_id AND b.database_name = dbs.database_name
)
SELECT *, CASE WHEN last_backup_at IS NULL THEN 'unknown' WHEN age_minutes > 300 THEN 'stale' ELSE 'fresh' END AS status
FROM a
"""

# DuckDB statement of top_with_ties with n 10.
TOP_WITH_TIES_SQL = """
WITH b AS (SELECT DISTINCT server_id, backup_id, size_bytes FROM backup_sets)
SELECT * FROM b WHERE size_bytes >= (SELECT min(size_bytes) FROM (
  SELECT size_bytes FROM b WHERE size_bytes IS NOT NULL ORDER BY size_bytes DESC LIMIT 10))
"""

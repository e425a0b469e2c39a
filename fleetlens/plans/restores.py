"""Restores: which backups bring a database back to a moment, and what was restored when.

A restore starts from a full backup, may jump ahead with one differential and then replays log
backups. Log backups cover ranges of sequence numbers; each one must start no later than the point
restored so far, or the chain is broken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.timeexpr import diff_seconds, ntz
from fleetlens.operators.polls import distinct_rows
from fleetlens.plans.backups import RESTORE_KIND_NAMES
from fleetlens.plans.exports import entries
from fleetlens.sources.tables import read_any, read_table

DATABASE = ["server_id", "database_name"]


def restore_plan(backup_sets: DataFrame, restore_to: str = "2024-03-25 12:00:00") -> DataFrame:
    """For every database, the backups to restore, in order, to bring it back to ``restore_to``.

    The latest full backup finished by then comes first, then the latest differential based on it, if
    any, then log backups up to the first that started at or after the moment. Log backups that add
    nothing are skipped, and a gap ends the chain. ``reaches_target`` tells whether the chain got there.
    A database without a usable full backup has no rows.
    """
    moment = ntz(restore_to)
    backups = distinct_rows(backup_sets.select(*DATABASE, "backup_id", "kind", "is_copy_only", "backup_uuid", "base_uuid", "started_at", "finished_at", "first_lsn", "last_lsn", "devices"))
    done = backups.filter(F.col("finished_at") <= moment)
    newest = F.struct("finished_at", "backup_id")
    step = lambda name: F.max_by(F.struct("backup_id", "kind", "devices", "last_lsn", "backup_uuid"), newest).alias(name)
    full = done.filter((F.col("kind") == "D") & ~F.col("is_copy_only")).groupBy(*DATABASE).agg(step("full"))
    based = done.filter(F.col("kind") == "I").join(full.select(*DATABASE, F.col("full.backup_uuid").alias("base_uuid")), [*DATABASE, "base_uuid"])
    data = full.join(based.groupBy(*DATABASE).agg(step("differential")), DATABASE, "left").withColumn("from_lsn", F.coalesce("differential.last_lsn", "full.last_lsn"))

    parts = ["part", "backup_id", "kind", "devices", "first_lsn", "last_lsn", "from_lsn", "past"]
    first = data.select(*DATABASE, "from_lsn", F.posexplode(F.array_compact(F.array("full", "differential"))).alias("part", "b"))
    first = first.select(*DATABASE, "part", "b.backup_id", "b.kind", "b.devices", F.lit(None).cast("decimal(25,0)").alias("first_lsn"), "b.last_lsn", "from_lsn", F.lit(False).alias("past"))
    logs = backups.filter(F.col("kind") == "L").join(data.select(*DATABASE, "from_lsn"), DATABASE).filter(F.col("last_lsn") > F.col("from_lsn"))
    logs = logs.withColumns({"part": F.lit(2), "past": F.coalesce(F.col("started_at") >= moment, F.lit(False))})

    in_order = Window.partitionBy(*DATABASE).orderBy("part", "first_lsn", "backup_id")
    earlier, so_far = in_order.rowsBetween(Window.unboundedPreceding, -1), in_order.rowsBetween(Window.unboundedPreceding, 0)
    is_log = F.col("part") == 2
    # Logs that are skipped end below the point restored so far, so they don't change this maximum.
    reached = F.greatest("from_lsn", F.max(F.when(is_log, F.col("last_lsn"))).over(earlier))
    chain = first.select(*DATABASE, *parts).unionByName(logs.select(*DATABASE, *parts)).withColumn("reached", reached)
    chain = chain.filter(~is_log | (F.col("last_lsn") > F.col("reached")))
    chain = chain.withColumn("broken", F.max(is_log & (F.col("first_lsn") > F.col("reached"))).over(so_far)).filter(~F.col("broken"))
    chain = chain.withColumn("over", F.coalesce(F.max("past").over(earlier), F.lit(False))).filter(~F.col("over"))
    return chain.select(
        *DATABASE, F.row_number().over(in_order).alias("step"), "backup_id", "kind", "devices",
        F.max("past").over(Window.partitionBy(*DATABASE)).alias("reaches_target"),
    )


def restore_kind(code: Column) -> Column:
    """Name of a restore's kind; unknown codes stay as they are."""
    names = F.create_map(*[F.lit(x) for pair in RESTORE_KIND_NAMES.items() for x in pair])
    return F.coalesce(F.try_element_at(names, code), code)


def restore_history(server_exports: DataFrame, backup_sets: DataFrame) -> DataFrame:
    """Who restored what, when, from which devices to which files, newest first.

    One row per restore. Where the restored backup is still known, its source database and time are given too.
    """
    backups = distinct_rows(backup_sets.select("server_id", "backup_id", F.col("database_name").alias("source_database"), F.col("finished_at").alias("backup_finished_at"), F.col("devices").alias("from_devices")))
    return entries(server_exports, "restores").join(backups, ["server_id", "backup_id"], "left").select(
        "server_id", "restore_id", "restored_at", "user_name", "database_name", restore_kind(F.col("restore_type")).alias("restore_kind"),
        "backup_id", "source_database", "backup_finished_at", "from_devices", F.col("destination_files").alias("to_files"),
    ).orderBy(F.desc("restored_at"), "server_id", F.desc("restore_id"))


def restored_copy_lag(server_exports: DataFrame, backup_sets: DataFrame) -> DataFrame:
    """How far each restored copy of a database is behind its source, and how many log backups it still needs.

    A copy's state is its latest restore. Restores over the source itself, or from a backup that is no
    longer known, don't count.
    """
    backups = distinct_rows(backup_sets.select(*DATABASE, "backup_id", "kind", "finished_at", "last_lsn"))
    source = backups.select("server_id", "backup_id", F.col("database_name").alias("source_database"), F.col("finished_at").alias("restored_to"), F.col("last_lsn").alias("from_lsn"))
    restores = entries(server_exports, "restores").select(*DATABASE, "restore_id", "restored_at", "backup_id").join(source, ["server_id", "backup_id"])
    state = F.struct("source_database", "restored_at", "restored_to", "from_lsn")
    copies = restores.filter(F.lower("database_name") != F.lower("source_database")).groupBy(*DATABASE).agg(F.max_by(state, F.struct("restored_at", "restore_id")).alias("r")).select(*DATABASE, "r.*")
    logs = backups.filter("kind = 'L'").select("server_id", F.col("database_name").alias("source_database"), "finished_at", "last_lsn")
    # Counted per state first: one source can have many copies, but few distinct points they were restored to.
    points = copies.select("server_id", "source_database", "from_lsn").distinct()
    pending = points.join(logs, ["server_id", "source_database"]).filter(F.col("last_lsn") > F.col("from_lsn")).groupBy("server_id", "source_database", "from_lsn").agg(F.count("*").alias("pending_logs"), F.max("finished_at").alias("newest"))
    behind = F.greatest(diff_seconds("restored_to", "newest"), F.lit(0))
    return copies.join(pending, ["server_id", "source_database", "from_lsn"], "left").select(
        *DATABASE, "source_database", "restored_at", "restored_to", F.coalesce("pending_logs", F.lit(0)).alias("pending_logs"), F.coalesce(behind, F.lit(0)).cast("bigint").alias("lag_seconds")
    )


def run_restore_plan(spark: SparkSession, root: str) -> DataFrame:
    return restore_plan(read_table(spark, root, "backup_sets"))


def run_restore_history(spark: SparkSession, root: str) -> DataFrame:
    return restore_history(read_any(spark, root, "server_exports"), read_table(spark, root, "backup_sets"))


def run_restored_copy_lag(spark: SparkSession, root: str) -> DataFrame:
    return restored_copy_lag(read_any(spark, root, "server_exports"), read_table(spark, root, "backup_sets"))


# DuckDB statement of restore_plan for 2024-03-25 12:00, walking each chain step by step.
RESTORE_PLAN_SQL = """
WITH RECURSIVE b AS (SELECT DISTINCT * FROM backup_sets),
f AS (
  SELECT * FROM b WHERE kind = 'D' AND NOT is_copy_only AND finished_at <= TIMESTAMP '2024-03-25 12:00:00'
  QUALIFY row_number() OVER (PARTITION BY server_id, database_name ORDER BY finished_at DESC, backup_id DESC) = 1
),
d AS (
  SELECT b.* FROM b JOIN f ON b.server_id = f.server_id AND b.database_name = f.database_name AND b.base_uuid = f.backup_uuid
  WHERE b.kind = 'I' AND b.finished_at <= TIMESTAMP '2024-03-25 12:00:00'
  QUALIFY row_number() OVER (PARTITION BY b.server_id, b.database_name ORDER BY b.finished_at DESC, b.backup_id DESC) = 1
),
walk(server_id, database_name, step, backup_id, kind, devices, reached, past) AS (
  SELECT server_id, database_name, 1, backup_id, kind, devices, last_lsn, false FROM f
  UNION ALL
  SELECT * FROM (
    SELECT w.server_id, w.database_name, w.step + 1, n.backup_id, n.kind, n.devices, n.last_lsn,
      n.kind = 'L' AND n.started_at >= TIMESTAMP '2024-03-25 12:00:00'
    FROM walk w JOIN (SELECT * FROM d UNION ALL SELECT * FROM b WHERE kind = 'L') n
      ON n.server_id = w.server_id AND n.database_name = w.database_name
    WHERE NOT w.past AND (
      (w.step = 1 AND n.kind = 'I')
      OR (n.kind = 'L' AND n.last_lsn > w.reached AND n.first_lsn <= w.reached
          AND NOT (w.step = 1 AND EXISTS (SELECT 1 FROM d WHERE d.server_id = w.server_id AND d.database_name = w.database_name))))
    QUALIFY row_number() OVER (PARTITION BY w.server_id, w.database_name ORDER BY n.kind, n.first_lsn, n.backup_id) = 1
  )
)
SELECT server_id, database_name, CAST(step AS INTEGER) AS step, backup_id, kind, devices,
  bool_or(past) OVER (PARTITION BY server_id, database_name) AS reaches_target
FROM walk
"""

# DuckDB statement of restored_copy_lag.
RESTORED_COPY_LAG_SQL = """
WITH b AS (SELECT DISTINCT * FROM backup_sets),
r AS (SELECT DISTINCT server_id, r.* FROM (SELECT server_id, unnest(restores) AS r FROM server_exports)),
c AS (
  SELECT r.server_id, r.database_name, b.database_name AS source_database, r.restored_at, b.finished_at AS restored_to, b.last_lsn
  FROM r JOIN b ON b.server_id = r.server_id AND b.backup_id = r.backup_id WHERE lower(r.database_name) <> lower(b.database_name)
  QUALIFY row_number() OVER (PARTITION BY r.server_id, r.database_name ORDER BY r.restored_at DESC, r.restore_id DESC) = 1
)
SELECT c.server_id, c.database_name, c.source_database, c.restored_at, c.restored_to, count(l.backup_id) AS pending_logs,
  greatest(coalesce(max(epoch_us(l.finished_at) - epoch_us(c.restored_to)) // 1000000, 0), 0) AS lag_seconds
FROM c LEFT JOIN b l ON l.server_id = c.server_id AND l.database_name = c.source_database AND l.kind = 'L' AND l.last_lsn > c.last_lsn
GROUP BY ALL
"""

"""Availability-replica reports from polls of replica and database synchronization state.

Every two hours the current primary of each group reports every replica and database:
role (1 primary, 2 secondary), synchronization state, send and redo queues (KB) and
rates (KB/s), and the last commit time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.numeric import safe_ratio
from fleetlens.functions.timeexpr import diff_seconds
from fleetlens.operators.polls import distinct_rows, latest_poll
from fleetlens.sources import read_table

REPLICA_KEY = ["server_id", "collected_at", "group_name", "replica_server", "database_name"]


def queue_seconds(queue: Column, rate: Column) -> Column:
    """Seconds to drain a queue at a rate; -1 when the rate is 0 or null or the queue is null."""
    return F.when(queue.isNull() | rate.isNull() | (rate == 0), F.lit(-1.0)).otherwise(safe_ratio(queue, rate))


def replica_status(replica_health: DataFrame, group: str | None = None) -> DataFrame:
    """Per poll, group, replica and database: state, queues, rates and estimated send and redo time."""
    rows = replica_health if group is None else replica_health.filter(F.col("group_name") == group)
    return distinct_rows(rows).select(
        *REPLICA_KEY, "role", "sync_state", "is_failover_ready", "send_queue_kb", "send_rate_kbps",
        queue_seconds(F.col("send_queue_kb"), F.col("send_rate_kbps")).alias("send_time_s"),
        "redo_queue_kb", "redo_rate_kbps",
        queue_seconds(F.col("redo_queue_kb"), F.col("redo_rate_kbps")).alias("redo_time_s"),
        "last_commit_at",
    )


def replica_recovery_estimates(replica_health: DataFrame) -> DataFrame:
    """Per secondary database and poll: seconds of data that would be lost, and time to redo its queue."""
    rows = distinct_rows(replica_health)
    same_db = ["server_id", "collected_at", "group_name", "database_name"]
    primary = rows.filter(F.col("role") == 1).groupBy(*same_db).agg(
        F.max("last_commit_at").alias("primary_commit_at"), F.lit(True).alias("_has_primary")
    )
    secondary = rows.filter(F.col("role") == 2).join(primary, same_db, "left")
    loss = F.when(F.col("is_failover_ready"), F.lit(0).cast("bigint")).otherwise(
        diff_seconds(F.col("last_commit_at"), F.col("primary_commit_at"))
    )
    return secondary.select(
        *REPLICA_KEY, loss.alias("data_loss_s"),
        queue_seconds(F.col("redo_queue_kb"), F.col("redo_rate_kbps")).alias("recovery_s"),
    )


def replica_lag(replica_health: DataFrame) -> DataFrame:
    """For remote replicas, whole seconds from their last commit to the poll time."""
    rows = distinct_rows(replica_health.filter(~F.col("is_local")))
    return rows.select(*REPLICA_KEY, diff_seconds("last_commit_at", "collected_at").alias("lag_s"))


def replicas_not_synchronizing(replica_health: DataFrame) -> DataFrame:
    """Replica databases not synchronizing at each server's latest poll, smallest redo queue first."""
    rows = distinct_rows(latest_poll(replica_health))
    bad = rows.filter(F.upper(F.trim("sync_state")) == "NOT SYNCHRONIZING")
    return bad.select(*REPLICA_KEY, "sync_state", "is_suspended", "redo_queue_kb").orderBy(
        F.col("redo_queue_kb").asc_nulls_first(), *REPLICA_KEY
    )


def replica_backlog(replica_health: DataFrame, kb: int = 60) -> DataFrame:
    """Send or redo queues of at least ``kb`` KB, one row per queue, largest first."""
    rows = distinct_rows(replica_health)
    queues = rows.select(
        *REPLICA_KEY,
        F.explode(F.array(
            F.struct(F.lit("send").alias("queue"), F.col("send_queue_kb").alias("queue_kb")),
            F.struct(F.lit("redo").alias("queue"), F.col("redo_queue_kb").alias("queue_kb")),
        )).alias("q"),
    ).select(*REPLICA_KEY, "q.queue", "q.queue_kb")
    return queues.filter(F.col("queue_kb") >= kb).orderBy(F.col("queue_kb").desc(), *REPLICA_KEY, "queue")


def replica_roles(replica_health: DataFrame) -> DataFrame:
    """Each server's role per group at its latest poll, whether it leads, and health detection."""
    rows = distinct_rows(latest_poll(replica_health))
    roles = rows.groupBy(
        "server_id", "group_name", F.lower(F.trim("replica_server")).alias("replica_server")
    ).agg(F.max("role").alias("role"), F.max("has_health_detection").alias("has_health_detection"))
    return roles.select(
        "server_id", "group_name", "replica_server", "role", (F.col("role") == 1).alias("is_primary"),
        "has_health_detection",
    )


def _read(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "replica_health")


def run_replica_status(spark: SparkSession, root: str) -> DataFrame:
    return replica_status(_read(spark, root))


def run_replica_recovery_estimates(spark: SparkSession, root: str) -> DataFrame:
    return replica_recovery_estimates(_read(spark, root))


def run_replica_lag(spark: SparkSession, root: str) -> DataFrame:
    return replica_lag(_read(spark, root))


def run_replicas_not_synchronizing(spark: SparkSession, root: str) -> DataFrame:
    return replicas_not_synchronizing(_read(spark, root))


def run_replica_backlog(spark: SparkSession, root: str) -> DataFrame:
    return replica_backlog(_read(spark, root))


def run_replica_roles(spark: SparkSession, root: str) -> DataFrame:
    return replica_roles(_read(spark, root))


_KEY = "server_id, collected_at, group_name, replica_server, database_name"


def _qsec(q: str, r: str) -> str:
    return f"CASE WHEN {q} IS NULL OR {r} IS NULL OR {r} = 0 THEN -1.0 ELSE CAST({q} AS DOUBLE) / {r} END"


# DuckDB statement of replica_status for every group.
REPLICA_STATUS_SQL = f"""
SELECT DISTINCT {_KEY}, role, sync_state, is_failover_ready, send_queue_kb, send_rate_kbps,
  {_qsec('send_queue_kb', 'send_rate_kbps')} AS send_time_s, redo_queue_kb, redo_rate_kbps,
  {_qsec('redo_queue_kb', 'redo_rate_kbps')} AS redo_time_s, last_commit_at
FROM replica_health
"""

# DuckDB statement of replica_recovery_estimates.
REPLICA_RECOVERY_ESTIMATES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM replica_health),
p AS (SELECT server_id, collected_at, group_name, database_name, max(last_commit_at) AS pc FROM d WHERE role = 1 GROUP BY ALL)
SELECT d.server_id, d.collected_at, d.group_name, d.replica_server, d.database_name,
  CASE WHEN is_failover_ready THEN 0 ELSE CAST(trunc((epoch_us(p.pc) - epoch_us(d.last_commit_at)) / 1e6) AS BIGINT) END AS data_loss_s,
  {_qsec('redo_queue_kb', 'redo_rate_kbps')} AS recovery_s
FROM d LEFT JOIN p ON p.server_id = d.server_id AND p.collected_at = d.collected_at AND p.group_name = d.group_name
  AND p.database_name = d.database_name
WHERE d.role = 2
"""

# DuckDB statement of replica_lag.
REPLICA_LAG_SQL = f"""
SELECT DISTINCT {_KEY}, CAST(trunc((epoch_us(collected_at) - epoch_us(last_commit_at)) / 1e6) AS BIGINT) AS lag_s
FROM (SELECT DISTINCT * FROM replica_health) WHERE NOT is_local
"""

_LATEST = """
latest AS (
  SELECT DISTINCT r.* FROM replica_health r
  JOIN (SELECT server_id, max(collected_at) AS m FROM replica_health GROUP BY server_id) x
    ON r.server_id = x.server_id AND r.collected_at = x.m
)"""

# DuckDB statement of replicas_not_synchronizing.
REPLICAS_NOT_SYNCHRONIZING_SQL = f"""
WITH {_LATEST}
SELECT {_KEY}, sync_state, is_suspended, redo_queue_kb FROM latest
WHERE upper(trim(sync_state)) = 'NOT SYNCHRONIZING'
"""

# DuckDB statement of replica_backlog with 60 KB.
REPLICA_BACKLOG_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM replica_health)
SELECT {_KEY}, 'send' AS queue, send_queue_kb AS queue_kb FROM d WHERE send_queue_kb >= 60
UNION ALL
SELECT {_KEY}, 'redo', redo_queue_kb FROM d WHERE redo_queue_kb >= 60
"""

# DuckDB statement of replica_roles.
REPLICA_ROLES_SQL = f"""
WITH {_LATEST}
SELECT server_id, group_name, lower(trim(replica_server)) AS replica_server, max(role) AS role,
  max(role) = 1 AS is_primary, bool_or(has_health_detection) AS has_health_detection
FROM latest GROUP BY server_id, group_name, lower(trim(replica_server))
"""

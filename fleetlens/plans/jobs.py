"""Scheduled-job reports over agent job definitions and their run history.

History rows hold one row per step run plus one outcome row per run (step 0). Dates,
times and durations are packed integers: ``yyyymmdd``, ``hhmmss`` and ``hhmmss``
(hours may pass 24). Run status 0 failed, 1 succeeded, 2 retry, 4 in progress.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.timeexpr import (
    add_seconds, diff_micros, duration_label, ntz, packed_duration_seconds, packed_start,
)
from fleetlens.operators.polls import distinct_rows
from fleetlens.plans.fleet import latest_inventory
from fleetlens.sources import read_table


def job_names(agent_jobs: DataFrame) -> DataFrame:
    """One name per (server, job id), as stored."""
    return agent_jobs.groupBy("server_id", "job_id").agg(F.max("job_name").alias("job_name"))


def decoded_history(agent_job_history: DataFrame) -> DataFrame:
    """History rows (exact repeats once) with ``started_at``, ``duration_s`` and ``finished_at``."""
    h = distinct_rows(agent_job_history)
    return h.withColumn("started_at", packed_start("run_date", "run_time")).withColumn(
        "duration_s", packed_duration_seconds("run_duration")
    ).withColumn("finished_at", add_seconds("started_at", "duration_s"))


def job_runs(agent_job_history: DataFrame, agent_jobs: DataFrame) -> DataFrame:
    """Start, finish and duration of every history row, with a ``d.HH:MM:SS`` label and the job's name."""
    h = decoded_history(agent_job_history)
    return h.join(job_names(agent_jobs), ["server_id", "job_id"], "left").select(
        "server_id", "instance_id", "job_id", "job_name", "step_id", "run_status", "started_at",
        "finished_at", "duration_s", duration_label(F.col("duration_s")).alias("duration_label"),
    )


def latest_job_run(agent_job_history: DataFrame, agent_jobs: DataFrame, pattern: str = "%Backup%") -> DataFrame:
    """Per server, the most recently started run of a job whose name matches ``pattern`` (ignoring case)."""
    jobs = distinct_rows(agent_jobs).filter(F.rtrim("job_name").ilike(pattern)).select(
        "server_id", "job_id", "job_name"
    )
    runs = decoded_history(agent_job_history.filter(F.col("step_id") == 0)).join(jobs, ["server_id", "job_id"])
    rec = F.struct("job_id", "job_name", "instance_id", "started_at", "run_status")
    return (
        runs.groupBy("server_id")
        .agg(F.max_by(rec, F.struct("started_at", "instance_id")).alias("r"))
        .select("server_id", "r.*")
    )


def unsuccessful_job_steps(
    agent_job_history: DataFrame, agent_jobs: DataFrame, as_of: str = "2024-03-29 00:00:00", days: int = 4
) -> DataFrame:
    """Job steps that did not succeed in the ``days`` before ``as_of``."""
    end = ntz(as_of)
    h = decoded_history(agent_job_history.filter((F.col("step_id") > 0) & (F.col("run_status") != 1)))
    h = h.filter((F.col("started_at") >= F.timestamp_add("DAY", F.lit(-days), end)) & (F.col("started_at") < end))
    return h.join(job_names(agent_jobs), ["server_id", "job_id"], "left").select(
        "server_id", "instance_id", "job_name", "step_id", "step_name", "run_status", "started_at",
        F.rtrim("message").alias("message"),
    )


def jobs_last_failed(agent_jobs: DataFrame) -> DataFrame:
    """Agent jobs whose last recorded outcome is failure."""
    return distinct_rows(
        agent_jobs.filter(F.col("last_outcome") == 0).select("server_id", "job_id", "job_name", "is_enabled")
    )


def latest_history_row(agent_job_history: DataFrame) -> DataFrame:
    """Per (server, job), the history row with the largest instance id."""
    rec = F.struct(*[F.col(c) for c in agent_job_history.columns])
    return (
        agent_job_history.groupBy("server_id", "job_id")
        .agg(F.max_by(rec, F.struct("instance_id", rec)).alias("_r"))
        .select("_r.*")
    )


def job_progress(agent_job_history: DataFrame, as_of: str = "2024-03-29 00:00:00", minutes: int = 30) -> DataFrame:
    """For jobs still running at the end of the history, percent of an expected length elapsed, capped at 100."""
    last = latest_history_row(distinct_rows(agent_job_history)).filter(F.col("run_status") == 4)
    started = last.withColumn("started_at", packed_start("run_date", "run_time")).filter(
        F.col("started_at").isNotNull()
    )
    elapsed = diff_micros("started_at", ntz(as_of)) / F.lit(60e6)
    return started.select(
        "server_id", "job_id", "started_at", elapsed.alias("elapsed_min"),
        F.least(elapsed / F.lit(float(minutes)) * 100.0, F.lit(100.0)).alias("pct"),
    )


def normalized_name(name: Column) -> Column:
    return F.lower(F.trim(name))


def partner_name(name: Column) -> Column:
    """The partner of a server: its host name with the trailing number raised by one.

    The number keeps its width (``db009`` gives ``db010``) and widens on carry; an
    instance suffix after a backslash is kept. Hosts without a trailing number have
    no partner.
    """
    host = F.substring_index(name, "\\", 1)
    has_instance = F.instr(name, "\\") > 0
    instance = F.when(has_instance, F.concat(F.lit("\\"), F.substring_index(name, "\\", -1))).otherwise(F.lit(""))
    # substring_index with -1 gives the part after the last backslash; names carry at most one.
    prefix = F.regexp_extract(host, r"^(.*?)(\d+)$", 1)
    digits = F.regexp_extract(host, r"^(.*?)(\d+)$", 2)
    raised = (digits.cast("decimal(38,0)") + F.lit(1)).cast("string")
    padded = F.when(F.length(raised) >= F.length(digits), raised).otherwise(F.lpad(raised, F.length(digits), "0"))
    return F.when(digits != "", F.concat(prefix, padded, instance))


def disabled_jobs_by_pair(agent_jobs: DataFrame, fleet_servers: DataFrame) -> DataFrame:
    """Disabled jobs on each server and on its partner server.

    Server names come from each server's latest inventory row, lowered and trimmed.
    """
    servers = latest_inventory(fleet_servers).select(
        "server_id", normalized_name(F.col("server_name")).alias("server_name")
    ).withColumn("partner_name", partner_name(F.col("server_name")))
    partners = servers.select(F.col("server_id").alias("partner_id"), F.col("server_name").alias("partner_name"))
    paired = servers.join(partners, "partner_name", "left")
    disabled = distinct_rows(agent_jobs.filter(~F.col("is_enabled")).select("server_id", "job_id", "job_name"))
    own = paired.select("server_id", "server_name", "partner_name", F.col("server_id").alias("job_server_id"))
    other = paired.filter(F.col("partner_id").isNotNull()).select(
        "server_id", "server_name", "partner_name", F.col("partner_id").alias("job_server_id")
    )
    candidates = own.unionByName(other)
    return candidates.join(
        disabled.withColumnRenamed("server_id", "job_server_id"), "job_server_id"
    ).select("server_id", "server_name", "partner_name", "job_server_id", "job_id", "job_name").distinct()


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def run_job_runs(spark: SparkSession, root: str) -> DataFrame:
    return job_runs(_read(spark, root, "agent_job_history"), _read(spark, root, "agent_jobs"))


def run_latest_job_run(spark: SparkSession, root: str) -> DataFrame:
    return latest_job_run(_read(spark, root, "agent_job_history"), _read(spark, root, "agent_jobs"))


def run_unsuccessful_job_steps(spark: SparkSession, root: str) -> DataFrame:
    return unsuccessful_job_steps(_read(spark, root, "agent_job_history"), _read(spark, root, "agent_jobs"))


def run_jobs_last_failed(spark: SparkSession, root: str) -> DataFrame:
    return jobs_last_failed(_read(spark, root, "agent_jobs"))


def run_job_progress(spark: SparkSession, root: str) -> DataFrame:
    return job_progress(_read(spark, root, "agent_job_history"))


def run_disabled_jobs_by_pair(spark: SparkSession, root: str) -> DataFrame:
    return disabled_jobs_by_pair(_read(spark, root, "agent_jobs"), _read(spark, root, "fleet_servers"))


_DECODED = """
h AS (
  SELECT *, try_strptime(CAST(run_date AS VARCHAR) || lpad(CAST(run_time AS VARCHAR), 6, '0'), '%Y%m%d%H%M%S') AS started_at,
    CAST((run_duration // 10000) * 3600 + (run_duration // 100 % 100) * 60 + run_duration % 100 AS BIGINT) AS duration_s
  FROM (SELECT DISTINCT * FROM agent_job_history)
)"""

_NAMES = "names AS (SELECT server_id, job_id, max(job_name) AS job_name FROM agent_jobs GROUP BY ALL)"

# DuckDB statement of job_runs.
JOB_RUNS_SQL = f"""
WITH {_DECODED}, {_NAMES}
SELECT h.server_id, instance_id, h.job_id, job_name, step_id, run_status, started_at,
  started_at + to_seconds(duration_s) AS finished_at, duration_s,
  printf('%d.%02d:%02d:%02d', duration_s // 86400, duration_s // 3600 % 24, duration_s // 60 % 60, duration_s % 60) AS duration_label
FROM h LEFT JOIN names n ON n.server_id = h.server_id AND n.job_id = h.job_id
"""

# DuckDB statement of latest_job_run with pattern %Backup%.
LATEST_JOB_RUN_SQL = f"""
WITH {_DECODED},
j AS (SELECT DISTINCT server_id, job_id, job_name FROM agent_jobs WHERE rtrim(job_name) ILIKE '%Backup%'),
r AS (
  SELECT h.server_id, h.job_id, j.job_name, instance_id, started_at, run_status,
    row_number() OVER (PARTITION BY h.server_id ORDER BY started_at DESC NULLS LAST, instance_id DESC) AS rn
  FROM h JOIN j ON j.server_id = h.server_id AND j.job_id = h.job_id WHERE step_id = 0
)
SELECT server_id, job_id, job_name, instance_id, started_at, run_status FROM r WHERE rn = 1
"""

# DuckDB statement of unsuccessful_job_steps at 2024-03-29 over 4 days.
UNSUCCESSFUL_JOB_STEPS_SQL = f"""
WITH {_DECODED}, {_NAMES}
SELECT h.server_id, instance_id, job_name, step_id, step_name, run_status, started_at, rtrim(message) AS message
FROM h LEFT JOIN names n ON n.server_id = h.server_id AND n.job_id = h.job_id
WHERE step_id > 0 AND run_status <> 1 AND started_at >= TIMESTAMP '2024-03-25' AND started_at < TIMESTAMP '2024-03-29'
"""

# DuckDB statement of jobs_last_failed.
JOBS_LAST_FAILED_SQL = """
SELECT DISTINCT server_id, job_id, job_name, is_enabled FROM agent_jobs WHERE last_outcome = 0
"""

# DuckDB statement of job_progress at 2024-03-29 with 30 minutes.
JOB_PROGRESS_SQL = f"""
WITH {_DECODED},
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY server_id, job_id ORDER BY instance_id DESC) AS rn FROM h)
      WHERE rn = 1 AND run_status = 4 AND started_at IS NOT NULL)
SELECT server_id, job_id, started_at, (epoch_us(TIMESTAMP '2024-03-29') - epoch_us(started_at)) / 60e6 AS elapsed_min,
  least((epoch_us(TIMESTAMP '2024-03-29') - epoch_us(started_at)) / 60e6 / 30.0 * 100.0, 100.0) AS pct
FROM l
"""

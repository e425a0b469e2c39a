"""Structured Streaming twins of the batch reports.

Each stream reads the telemetry files as they arrive, keeps its progress in a
checkpoint folder, and writes a table whose final content equals the batch report
over the same rows. Restarting from the checkpoint neither loses nor repeats rows:
file sinks commit through their metadata log, and ``foreachBatch`` sinks write
idempotently (anti joins and partition replacement keyed by the data).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.plans import fileio, sessions, waits
from fleetlens.plans.logs import LOG_COLUMNS, NOISE_SUBSTRINGS, matches_any_substring, message_of
from fleetlens.plans.sessions import PROGRESS_COMMANDS, SESSION_DELTAS_SQL
from fleetlens.plans.waits import IDLE_WAITS
from fleetlens.sinks.tables import (
    append_new_rows, merge_partitions, output_folder, overwrite_partitions, touched_partitions,
)
from fleetlens.sources.tables import SCHEMAS
from fleetlens.sources.xmlevents import scheduler_monitor_records
from fleetlens.streaming.sources import stream_table
from fleetlens.streaming.state import paired_stream, start_keyed

#: Files that one micro-batch of a delta stream reads at most, so that a backlog is worked off in steps.
FILES_PER_TRIGGER = 1000


def event_time(col: str) -> F.Column:
    """Watermarks need a zoned timestamp; a zone-less time is read in the session zone."""
    return F.col(col).cast("timestamp")


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# ---------------------------------------------------------------- snapshot ingest

def dedupe_snapshots(stream: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Each distinct snapshot row once, even across files and batches.

    Rows more than ``delay`` behind the latest poll seen may be dropped as late.
    """
    cols = stream.columns
    return (
        stream.withColumn("_et", event_time("collected_at"))
        .withWatermark("_et", delay)
        .dropDuplicatesWithinWatermark(cols)
        .select(*cols)
    )


def start_snapshot_ingest(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = dedupe_snapshots(stream).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(sink)


def run_stream_snapshot_ingest(spark: SparkSession, root: str) -> DataFrame:
    out = output_folder(spark, "stream_snapshot_ingest")
    _finish(start_snapshot_ingest(stream_table(spark, root, "request_samples"), f"{out}/table", f"{out}/checkpoint"))
    return spark.read.schema(SCHEMAS["request_samples"]).parquet(f"{out}/table")


# ---------------------------------------------------------------- deltas between polls

def _start_deltas(deltas: DataFrame, sink: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = deltas.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return start_keyed(writer, deltas, sink)


def counter_deltas_stream(stream: DataFrame, ignore: Sequence[str] = IDLE_WAITS) -> DataFrame:
    """Continuous wait deltas, equal in the end to ``waits.wait_deltas``; one state per server and wait type."""
    counters = stream.filter(~F.col("wait_type").isin(list(ignore)))
    carry = ["waiting_tasks", "wait_ms", "signal_wait_ms"]
    return waits.deltas_of_pairs(paired_stream(counters, waits.WAIT_KEY, waits.WAIT_ORDER, carry))


def start_counter_deltas(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    return _start_deltas(counter_deltas_stream(stream), sink, checkpoint, available_now)


def run_stream_counter_deltas(spark: SparkSession, root: str) -> DataFrame:
    out = output_folder(spark, "stream_counter_deltas")
    deltas = counter_deltas_stream(stream_table(spark, root, "wait_counters", FILES_PER_TRIGGER))
    _finish(_start_deltas(deltas, f"{out}/table", f"{out}/checkpoint", True))
    return spark.read.schema(deltas.schema).parquet(f"{out}/table")


def session_deltas_stream(stream: DataFrame, expire: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Continuous per-request counter deltas between snapshots, equal to ``sessions.session_deltas``.

    Requests are many and short-lived, so a session's state holds its requests, and forgets one that was last
    seen ``expire`` before the session's newest snapshot. The state doesn't grow with the history.
    """
    order = ["collected_at", *sessions.SESSION_COUNTERS]
    pairs = paired_stream(
        sessions.running_counters(stream), ["server_id", "session_id"], order, sessions.SESSION_COUNTERS,
        within=["request_id", "started_at"], expire=expire,
    )
    return sessions.deltas_of_pairs(pairs)


def start_session_deltas(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    return _start_deltas(session_deltas_stream(stream), sink, checkpoint, available_now)


def run_stream_session_deltas(spark: SparkSession, root: str) -> DataFrame:
    out = output_folder(spark, "stream_session_deltas")
    deltas = session_deltas_stream(stream_table(spark, root, "request_samples", FILES_PER_TRIGGER))
    _finish(_start_deltas(deltas, f"{out}/table", f"{out}/checkpoint", True))
    return spark.read.schema(deltas.schema).parquet(f"{out}/table")


def io_stall_deltas_stream(stream: DataFrame) -> DataFrame:
    """Continuous stall deltas per database file, equal in the end to ``fileio.io_stall_deltas``."""
    order = ["collected_at", *fileio.STALL_COUNTERS]
    return fileio.deltas_of_pairs(paired_stream(stream, fileio.FILE_KEY, order, fileio.STALL_COUNTERS, one_per_time=True))


def start_io_stall_deltas(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    return _start_deltas(io_stall_deltas_stream(stream), sink, checkpoint, available_now)


# ---------------------------------------------------------------- log digest

def _digest_of_lines(lines: DataFrame) -> DataFrame:
    """Digest of distinct log lines, grouped in daily tumbling windows of their time."""
    return (
        lines.groupBy(
            "server_id", F.window("log_date", "1 day").alias("w"), "process_info",
            message_of(F.col("text")).alias("message"),
        )
        .agg(F.min("log_date").alias("first_seen"), F.count("*").alias("occurrences"))
        .select("server_id", F.to_date(F.col("w.start")).alias("day"), "process_info", "message", "first_seen",
                "occurrences")
    )


def log_digest_batch_writer(lines_path: str, digest_path: str):
    """``foreachBatch`` body: keep new distinct lines, then rebuild the digest of the days they touch.

    Lines are appended only if not already stored, and the touched days' digest is
    recomputed from all stored lines of those days, so re-running a batch after a
    failure changes nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        # The batch is read several times below; keep it so its stream plan runs once.
        lines = batch.select(*LOG_COLUMNS).dropDuplicates().withColumn("day", F.to_date("log_date")).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            append_new_rows(lines, lines_path, partition_by=["day"], match_on=LOG_COLUMNS)
            spark = batch.sparkSession
            stored = touched_partitions(spark.read.schema(lines.schema).parquet(lines_path), lines, ["day"]).select(
                *LOG_COLUMNS
            )
            overwrite_partitions(_digest_of_lines(stored), digest_path, "day")
        finally:
            lines.unpersist()

    return write


def log_lines_stream(stream: DataFrame, noise: Sequence[str] = NOISE_SUBSTRINGS) -> DataFrame:
    """Non-noise log lines with a time. The sink keeps each line once, however late it comes."""
    return stream.filter(F.col("log_date").isNotNull() & ~matches_any_substring(F.col("text"), noise)).select(*LOG_COLUMNS)


def start_log_digest(stream: DataFrame, folder: str, available_now: bool = True) -> StreamingQuery:
    writer = (
        log_lines_stream(stream).writeStream.option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(log_digest_batch_writer(f"{folder}/lines", f"{folder}/digest"))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


DIGEST_COLUMNS = ["server_id", "day", "process_info", "message", "first_seen", "occurrences"]
DIGEST_SCHEMA = (
    "server_id bigint, process_info string, message string, first_seen timestamp_ntz, occurrences bigint, day date"
)


def run_stream_log_digest(spark: SparkSession, root: str) -> DataFrame:
    out = output_folder(spark, "stream_log_digest")
    _finish(start_log_digest(stream_table(spark, root, "errorlog_lines"), out))
    return spark.read.schema(DIGEST_SCHEMA).parquet(f"{out}/digest").select(*DIGEST_COLUMNS)


# ---------------------------------------------------------------- alerts

def alert_rules(spark: SparkSession, replica_kb: int = 60) -> DataFrame:
    """Alert rules: error-log prefixes (corruption errors 823-825, deadlock 1205) and the replica queue limit."""
    rows = [
        ("corruption", "Error: 823,", None),
        ("corruption", "Error: 824,", None),
        ("corruption", "Error: 825,", None),
        ("deadlock", "Error: 1205,", None),
        ("replica_backlog", None, replica_kb),
    ]
    return spark.createDataFrame(rows, "rule string, prefix string, min_kb bigint")


ALERT_COLUMNS = ["server_id", "event_time", "rule", "detail", "value"]


def log_alerts(lines: DataFrame, rules: DataFrame) -> DataFrame:
    r = F.broadcast(rules.filter(F.col("prefix").isNotNull()))
    return lines.join(r, lines["text"].startswith(r["prefix"])).select(
        "server_id", F.col("log_date").alias("event_time"), "rule", F.col("text").alias("detail"),
        F.lit(None).cast("bigint").alias("value"), F.to_json(F.struct(*lines.columns)).alias("source"),
    )


def replica_alerts(health: DataFrame, rules: DataFrame) -> DataFrame:
    r = F.broadcast(rules.filter(F.col("min_kb").isNotNull()))
    biggest = F.greatest("send_queue_kb", "redo_queue_kb")
    return health.join(r, biggest >= r["min_kb"]).select(
        "server_id", F.col("collected_at").alias("event_time"), "rule",
        F.concat_ws("/", "replica_server", "database_name").alias("detail"), biggest.alias("value"),
        F.to_json(F.struct(*health.columns)).alias("source"),
    )


def alerts(errorlog_lines: DataFrame, replica_health: DataFrame, rules: DataFrame) -> DataFrame:
    """Batch twin of the alert stream: alert rows from distinct log lines and replica polls."""
    return log_alerts(errorlog_lines.select(*LOG_COLUMNS).dropDuplicates(), rules).unionByName(
        replica_alerts(replica_health.dropDuplicates(), rules)
    ).select(*ALERT_COLUMNS)


def alerts_stream(log_stream: DataFrame, replica_stream: DataFrame, rules: DataFrame) -> DataFrame:
    """Alert rows as lines and polls arrive, with the whole row that raised each as ``source``.

    Only rows that a rule selects are kept, and none is dropped as late: the sink
    compares sources, so a repeated row counts once and equal texts of two logs twice.
    """
    return log_alerts(log_stream.select(*LOG_COLUMNS), rules).unionByName(replica_alerts(replica_stream, rules))


ALERT_SCHEMA = "server_id bigint, event_time timestamp_ntz, rule string, detail string, value bigint, source string, day date"


def start_alerts(stream: DataFrame, folder: str, time: str = "event_time") -> StreamingQuery:
    """Append to ``folder/table`` the alerts that it doesn't hold yet, partitioned by the day of ``time``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        found = batch.withColumn("day", F.to_date(time)).dropDuplicates()
        append_new_rows(found, f"{folder}/table", partition_by=["day"])

    return (
        stream.writeStream.option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(write)
        .trigger(availableNow=True).start()
    )


def run_stream_alerts(spark: SparkSession, root: str) -> DataFrame:
    out = output_folder(spark, "stream_alerts")
    stream = alerts_stream(
        stream_table(spark, root, "errorlog_lines"), stream_table(spark, root, "replica_health"), alert_rules(spark)
    )
    _finish(start_alerts(stream, out))
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{out}/table").select(*ALERT_COLUMNS)


PAGE_ALERT_COLUMNS = ["server_id", "database_id", "file_id", "page_id", "event_type", "error_count", "last_update_at"]

# Page events that report damage: an unreadable page, a bad checksum, a torn page. Others say that it was repaired.
DAMAGED_PAGE_EVENTS = (1, 2, 3)


def page_alerts(server_exports: DataFrame) -> DataFrame:
    """Reports of damaged pages in a batch or stream of exports; repeated exports repeat them."""
    return server_exports.select("server_id", F.inline("suspect_pages")).filter(F.col("event_type").isin(*DAMAGED_PAGE_EVENTS)).select(*PAGE_ALERT_COLUMNS)


def run_stream_page_alerts(spark: SparkSession, root: str) -> DataFrame:
    out = output_folder(spark, "stream_page_alerts")
    found = page_alerts(stream_table(spark, root, "server_exports"))
    _finish(start_alerts(found, out, "last_update_at"))
    return spark.read.schema(found.schema).parquet(f"{out}/table").select(*PAGE_ALERT_COLUMNS)


# ---------------------------------------------------------------- latest-row state per key

def upsert_latest_writer(path: str, keys: Sequence[str], order: Sequence[str], partition_col: str):
    """``foreachBatch`` body: merge updated rows into ``path``, keeping per key the row largest in ``order``.

    Taking the largest row is idempotent, so a re-run batch leaves the table unchanged.
    """

    def resolve(rows: DataFrame) -> DataFrame:
        rec = F.struct(*[F.col(c) for c in rows.columns])
        return rows.groupBy(*keys).agg(
            F.max_by(rec, F.struct(*[F.col(c) for c in order], rec)).alias("_r")
        ).select("_r.*")

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_partitions(batch, path, partition_col, resolve)

    return write


JOB_STATE_COLUMNS = ["server_id", "job_id", "last_instance_id", "last_step_id", "last_status", "is_running"]


def job_progress_stream(history: DataFrame) -> DataFrame:
    """Per job, the history row with the largest instance id, kept as aggregation state (update mode)."""
    latest = history.groupBy("server_id", "job_id").agg(
        F.max_by(F.struct("instance_id", "step_id", "run_status"), "instance_id").alias("r")
    )
    return latest.select(
        "server_id", "job_id",
        F.col("r.instance_id").alias("last_instance_id"),
        F.col("r.step_id").alias("last_step_id"),
        F.col("r.run_status").alias("last_status"),
        (F.col("r.run_status") == 4).alias("is_running"),
    ).withColumn("_part", F.pmod(F.hash("server_id"), F.lit(64)))


def job_progress_batch(agent_job_history: DataFrame) -> DataFrame:
    """Batch twin of the job progress stream."""
    return job_progress_stream(agent_job_history.dropDuplicates()).select(*JOB_STATE_COLUMNS)


def run_stream_job_progress(spark: SparkSession, root: str) -> DataFrame:
    out = output_folder(spark, "stream_job_progress")
    query = (
        job_progress_stream(stream_table(spark, root, "agent_job_history"))
        .writeStream.outputMode("update").option("checkpointLocation", f"{out}/checkpoint")
        .foreachBatch(upsert_latest_writer(f"{out}/table", ["server_id", "job_id"], ["last_instance_id"], "_part"))
        .trigger(availableNow=True).start()
    )
    _finish(query)
    return spark.read.schema(
        "server_id bigint, job_id string, last_instance_id bigint, last_step_id int, last_status int, "
        "is_running boolean, _part int"
    ).parquet(f"{out}/table").select(*JOB_STATE_COLUMNS)


OPERATION_COLUMNS = ["server_id", "session_id", "started_at", "command", "database_name", "collected_at",
                     "percent_complete"]


def operation_progress_stream(requests: DataFrame) -> DataFrame:
    """Latest progress per operation (server, session, start), as update-mode aggregation state.

    The state is one small row per operation and is kept, so a row that arrives late
    still counts.
    """
    ops = requests.filter(F.col("command").isin(list(PROGRESS_COMMANDS)) & (F.col("percent_complete") > 0))
    latest = ops.groupBy("server_id", "session_id", "started_at").agg(
        F.max_by(F.struct("command", "database_name", "collected_at", "percent_complete"),
                 F.struct("collected_at", "percent_complete")).alias("r")
    )
    return latest.select(
        "server_id", "session_id", "started_at", "r.command", "r.database_name", "r.collected_at",
        "r.percent_complete", F.to_date("started_at").alias("_day"),
    )


def operation_progress_batch(request_samples: DataFrame) -> DataFrame:
    """Batch twin of the operation progress stream."""
    return operation_progress_stream(request_samples).select(*OPERATION_COLUMNS)


def run_stream_operation_progress(spark: SparkSession, root: str) -> DataFrame:
    out = output_folder(spark, "stream_operation_progress")
    query = (
        operation_progress_stream(stream_table(spark, root, "request_samples"))
        .writeStream.outputMode("update").option("checkpointLocation", f"{out}/checkpoint")
        .foreachBatch(upsert_latest_writer(
            f"{out}/table", ["server_id", "session_id", "started_at"], ["collected_at", "percent_complete"], "_day"))
        .trigger(availableNow=True).start()
    )
    _finish(query)
    return spark.read.schema(
        "server_id bigint, session_id bigint, started_at timestamp_ntz, command string, database_name string, "
        "collected_at timestamp_ntz, percent_complete double, _day date"
    ).parquet(f"{out}/table").select(*OPERATION_COLUMNS)


# ---------------------------------------------------------------- CPU windows

RECORD_COLUMNS = ["server_id", "record_id", "record_ticks", "event_time", "database_pct", "idle_pct"]
CPU_WINDOW_SCHEMA = (
    "server_id bigint, window_start timestamp_ntz, window_end timestamp_ntz, records bigint, database_pct double, "
    "idle_pct double, other_pct double, day date"
)
CPU_WINDOW_COLUMNS = [c.split()[0] for c in CPU_WINDOW_SCHEMA.split(", ")][:-1]


def cpu_records(server_polls: DataFrame) -> DataFrame:
    """Scheduler-monitor records in a batch or stream of polls, each at its own time.

    A record happened as long before its poll as the server's clock has run since. Polls overlap, so records recur.
    """
    raw = server_polls.select("server_id", "collected_at", F.inline("ring_buffers")).drop("record_id")
    age = F.col("record_ticks") - F.col("ms_ticks")
    return scheduler_monitor_records(raw).select(
        "server_id", "record_id", "record_ticks", F.timestamp_add("MILLISECOND", age, F.col("collected_at")).alias("event_time"),
        F.col("process_pct").alias("database_pct"), F.col("system_idle_pct").alias("idle_pct"),
    )


def cpu_windows(records: DataFrame, size: str = "60 minutes", slide: str = "15 minutes") -> DataFrame:
    """Mean database, idle and other CPU percent per server over sliding windows of ``cpu_records``.

    Record ids start anew with the server, so a record is known by its id and clock together, and counts once.
    """
    once = records.groupBy("server_id", "record_id", "record_ticks").agg(*[F.min(c).alias(c) for c in RECORD_COLUMNS[3:]])
    windows = once.groupBy("server_id", F.window("event_time", size, slide).alias("w")).agg(
        F.count("*").alias("records"), F.avg("database_pct").alias("database_pct"), F.avg("idle_pct").alias("idle_pct"),
        F.avg(100 - F.col("idle_pct") - F.col("database_pct")).alias("other_pct"),
    )
    return windows.select(
        "server_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "records", "database_pct", "idle_pct", "other_pct",
        F.to_date("w.start").alias("day"),
    )


def cpu_window_writer(records_path: str, windows_path: str):
    """``foreachBatch`` body: keep new records, then compute the windows that they fall into again.

    However late a record comes, its windows are mended, and no state is held for it. Windows reach past midnight, so
    those of the day before a record's day are computed too.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        records = batch.dropDuplicates().withColumn("day", F.to_date("event_time")).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            append_new_rows(records, records_path, partition_by=["day"])
            days = {r["day"] for r in records.select("day").distinct().collect()}
        finally:
            records.unpersist()
        if days:
            one = dt.timedelta(days=1)
            stored = spark.read.schema(records.schema).parquet(records_path).filter(F.col("day").isin(sorted({d + k * one for d in days for k in (-1, 0, 1)})))
            windows = cpu_windows(stored).filter(F.col("day").isin(sorted(days | {d - one for d in days})))
            overwrite_partitions(windows, windows_path, "day")

    return write


def start_cpu_windows(server_polls: DataFrame, folder: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``folder/table`` current with the CPU windows of a stream of polls."""
    writer = cpu_records(server_polls).writeStream.option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(
        cpu_window_writer(f"{folder}/records", f"{folder}/table")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_stream_cpu_windows(spark: SparkSession, root: str) -> DataFrame:
    out = output_folder(spark, "stream_cpu_windows")
    _finish(start_cpu_windows(stream_table(spark, root, "server_polls"), out))
    return spark.read.schema(CPU_WINDOW_SCHEMA).parquet(f"{out}/table").select(*CPU_WINDOW_COLUMNS)


# DuckDB statements of the streams' final tables.
STREAM_SNAPSHOT_INGEST_SQL = "SELECT DISTINCT * FROM request_samples"

STREAM_SESSION_DELTAS_SQL = SESSION_DELTAS_SQL

STREAM_PAGE_ALERTS_SQL = """
WITH p AS (SELECT server_id, unnest(suspect_pages, recursive := true) FROM server_exports)
SELECT DISTINCT server_id, database_id, file_id, page_id, event_type, error_count, last_update_at FROM p WHERE event_type IN (1, 2, 3)
"""

STREAM_JOB_PROGRESS_SQL = """
SELECT server_id, job_id, max(instance_id) AS last_instance_id,
  arg_max(step_id, instance_id) AS last_step_id, arg_max(run_status, instance_id) AS last_status,
  arg_max(run_status, instance_id) = 4 AS is_running
FROM agent_job_history GROUP BY ALL
"""

STREAM_OPERATION_PROGRESS_SQL = """
SELECT server_id, session_id, started_at,
  arg_max(command, (collected_at, percent_complete)) AS command,
  arg_max(database_name, (collected_at, percent_complete)) AS database_name,
  max(collected_at) AS collected_at,
  arg_max(percent_complete, (collected_at, percent_complete)) AS percent_complete
FROM request_samples
WHERE command IN ('BACKUP DATABASE', 'BACKUP LOG', 'RESTORE DATABASE', 'DBCC', 'DbccFilesCompact')
  AND percent_complete > 0
GROUP BY ALL
"""

STREAM_ALERTS_SQL = """
WITH l AS (SELECT DISTINCT server_id, log_number, log_date, process_info, text FROM errorlog_lines),
r AS (SELECT DISTINCT * FROM replica_health)
SELECT server_id, log_date AS event_time,
  CASE WHEN starts_with(text, 'Error: 1205,') THEN 'deadlock' ELSE 'corruption' END AS rule,
  text AS detail, CAST(NULL AS BIGINT) AS value
FROM l WHERE starts_with(text, 'Error: 823,') OR starts_with(text, 'Error: 824,')
  OR starts_with(text, 'Error: 825,') OR starts_with(text, 'Error: 1205,')
UNION ALL
SELECT server_id, collected_at, 'replica_backlog', concat_ws('/', replica_server, database_name),
  greatest(send_queue_kb, redo_queue_kb)
FROM r WHERE greatest(send_queue_kb, redo_queue_kb) >= 60
"""

"""Incidents over time: who held up whom and for how long, a first look per snapshot, and a history of all activity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.numeric import int_div
from fleetlens.functions.text import statement_text
from fleetlens.operators.asof import asof_join
from fleetlens.operators.graph import reachable_pairs
from fleetlens.operators.polls import distinct_rows
from fleetlens.plans.blocking import SNAPSHOT, blocked_below, blocking_edges, head_blockers, is_blocked
from fleetlens.plans.exports import entries, known_sessions
from fleetlens.plans.sessions import batch_texts, top_wait
from fleetlens.plans.waitinfo import scheduler_cpu_records
from fleetlens.sinks.tables import append_new_rows, output_folder
from fleetlens.sources.tables import read_any, read_table

CPU_RECORD_MINUTES = 15


def blocking_incidents(request_samples: DataFrame) -> DataFrame:
    """Each stretch of successive snapshots of a server in which one session, itself not blocked, held up others.

    Successive means next in the server's own order of snapshots, however far apart they are.
    ``max_blocked`` is the most sessions held up at once, directly or through others, and
    ``longest_wait_ms`` the longest wait of any of them. Cycles that no free session leads to give no row.
    """
    edges = blocking_edges(request_samples)
    heads = head_blockers(edges).withColumnRenamed("node", "root")
    waits = request_samples.filter(is_blocked()).groupBy(*SNAPSHOT, F.col("session_id").alias("node")).agg(F.max("wait_ms").alias("wait_ms"))
    held_up = (
        reachable_pairs(edges, SNAPSHOT).join(heads, [*SNAPSHOT, "root"], "left_semi").join(waits, [*SNAPSHOT, "node"])
        .groupBy(*SNAPSHOT, "root").agg(F.count("*").alias("blocked"), F.max("wait_ms").alias("wait_ms"))
    )
    # One row per server and snapshot, so a server's whole sequence is short.
    in_order = Window.partitionBy("server_id").orderBy("collected_at")
    places = request_samples.select(*SNAPSHOT).distinct().withColumn("place", F.row_number().over(in_order))
    # Within a stretch, place and row number grow together.
    of_head = Window.partitionBy("server_id", "root").orderBy("collected_at")
    stretches = held_up.join(places, SNAPSHOT).withColumn("stretch", F.col("place") - F.row_number().over(of_head))
    return stretches.groupBy("server_id", F.col("root").alias("head_session_id"), "stretch").agg(
        F.min("collected_at").alias("first_seen_at"), F.max("collected_at").alias("last_seen_at"), F.count("*").alias("snapshots"),
        F.max("blocked").alias("max_blocked"), F.max("wait_ms").alias("longest_wait_ms"),
    ).drop("stretch")


def incident_pulse(request_samples: DataFrame, server_polls: DataFrame) -> DataFrame:
    """First look at each snapshot: sessions blocked, common waits, maintenance commands, and who uses the CPU.

    The CPU figures are those of the server's latest scheduler record of the last 15 minutes; null if there is none.
    """
    rows = distinct_rows(request_samples, SNAPSHOT)
    waiting = lambda condition: F.count(F.when(condition, 1))
    command = F.upper("command")
    upkeep = command.startswith("BACKUP") | command.startswith("DBCC") | command.contains("INDEX")
    pulse = rows.groupBy(*SNAPSHOT).agg(
        F.count_distinct(F.when(is_blocked(), F.col("session_id"))).alias("blocked_sessions"),
        waiting(F.col("wait_type").startswith("PAGEIOLATCH")).alias("storage_waits"),
        waiting(F.col("wait_type") == "WRITELOG").alias("log_waits"),
        waiting(F.col("wait_type") == "ASYNC_NETWORK_IO").alias("network_waits"),
        F.array_sort(F.collect_set(F.when(upkeep, F.col("command")))).alias("maintenance"),
    )
    buffers = entries(server_polls, "ring_buffers").withColumnRenamed("record_ticks", "timestamp").drop("record_id")
    figures = ["database_pct", "idle_pct", "other_pct"]
    matched = asof_join(pulse, scheduler_cpu_records(buffers), ["server_id"], "collected_at", "record_time", ["record_id", *figures])
    recent = F.timestamp_add("MINUTE", F.lit(CPU_RECORD_MINUTES), F.col("_match.record_time")) >= F.col("collected_at")
    return matched.select(*pulse.columns, *[F.when(recent, F.col(f"_match.{c}")).cast("int").alias(c) for c in figures])


HISTORY_COLUMNS = [
    "server_id", "collected_at", "session_id", "request_id", "status", "login_name", "database_name", "started_at", "elapsed_ms", "cpu_ms",
    "reads", "statement", "wait_type", "wait_ms", "blocking_session_id", "blocked_count", "lock_count", "log_kb", "temp_pages", "memory_kb",
]


def hashes(name: str, columns: Sequence[str]) -> dict[str, Column]:
    """Columns ``name`` and ``name_2``: 128 bits that stand for the values of ``columns``. A hash skips nulls, so the second also covers which are null."""
    return {name: F.xxhash64(*columns), f"{name}_2": F.xxhash64(*[F.isnull(c) for c in columns], *columns)}


def activity_details(request_samples: DataFrame, tasks: DataFrame, snapshot_details: DataFrame, plan_cache_stats: DataFrame) -> DataFrame:
    """Everything known about each sampled request or idle session: statement, wait, blocking, locks, log, temp space and memory.

    A request's wait is the one of its tasks that explains most, or the sampled one if it has no task. Locks,
    log, temp space and memory are null where nothing was exported for the request. ``sample_hash`` tells apart
    samples of one request that differ only in columns left out here.
    """
    # Idle sessions have no request id; a number in its place lets every source join on the same key.
    session = [*SNAPSHOT, "session_id"]
    key = [*session, "request"]
    keyed = lambda df: df.withColumn("request", F.coalesce("request_id", F.lit(-1)))
    # All samples are shuffled twice. Hashes go in place of their long texts: of the whole sample to find copies, of the handle to find its text.
    whole, handle = hashes("sample_hash", request_samples.columns), hashes("sql_handle_hash", ["sql_handle"])
    offsets = ["statement_start_offset", "statement_end_offset"]
    kept = [c for c in request_samples.columns if c in HISTORY_COLUMNS or c in offsets]
    samples = request_samples.withColumns(whole | handle).select(*kept, *whole, *handle)
    rows = keyed(distinct_rows(samples, session))

    place = ["server_id", *handle, *offsets]
    running = F.col("status") != "sleeping"
    cut = statement_text(F.col("batch_text"), F.col("statement_start_offset"), F.col("statement_end_offset"))
    used = request_samples.filter(running).select("server_id", "sql_handle", *offsets).distinct()
    statements = used.join(batch_texts(plan_cache_stats), ["server_id", "sql_handle"]).withColumns(handle).select(*place, cut.alias("statement"))

    waits = keyed(top_wait(tasks.withColumnRenamed("state", "status"))).select(
        *key, F.struct("wait_type", "wait_ms").alias("task_wait")
    )
    locks = keyed(entries(snapshot_details, "locks")).groupBy(*key).agg(F.count("*").alias("lock_count"))
    log = keyed(entries(snapshot_details, "transactions").filter("began_at <= collected_at")).groupBy(*key).agg(
        int_div(F.sum("log_bytes"), F.lit(1024)).alias("log_kb")
    )
    held = F.expr("user_pages_allocated + internal_pages_allocated - user_pages_freed - internal_pages_freed")
    space = keyed(known_sessions(snapshot_details)).groupBy(*key).agg(
        F.max(F.when(held < 0, 0).otherwise(held)).alias("temp_pages"), F.max("used_kb").alias("memory_kb")
    )
    below = blocked_below(blocking_edges(request_samples))

    details = waits
    for more in (locks, log, space):
        details = details.join(more, key, "full")
    # The wide samples are shuffled once for all details of their session, and their statements, wider still, come last.
    found = ["task_wait", "lock_count", "log_kb", "temp_pages", "memory_kb"]
    of_session = details.groupBy(*session).agg(F.collect_list(F.struct("request", *found)).alias("details"))
    own = F.get(F.filter("details", lambda d: d["request"] == F.col("request")), F.lit(0))
    joined = rows.join(below, session, "left").join(of_session, session, "left").withColumn("own", own).select(
        *rows.columns, "blocked_below", *[F.col(f"own.{c}").alias(c) for c in found]
    ).join(statements, place, "left")
    wait = lambda name: F.when(F.col("task_wait").isNotNull(), F.col(f"task_wait.{name}")).otherwise(F.col(name))
    return joined.withColumns({
        "statement": F.when(running, F.col("statement")), "wait_type": wait("wait_type"), "wait_ms": wait("wait_ms"),
        "blocked_count": F.coalesce("blocked_below", F.lit(0)),
    }).select(*HISTORY_COLUMNS, "sample_hash")


def append_activity_history(details: DataFrame, path: str) -> int:
    """Append ``activity_details`` to the history table at ``path``, one folder per day; samples it already holds stay as they are.

    Returns the number of rows appended.
    """
    # Samples of one statement lie together, so that its long text takes little room.
    dated = details.withColumn("collected_on", F.to_date("collected_at")).sortWithinPartitions("collected_on", "statement", *SNAPSHOT)
    return append_new_rows(dated, path, ["collected_on"], [*SNAPSHOT, "session_id", "sample_hash", "collected_on"])


def run_blocking_incidents(spark: SparkSession, root: str) -> DataFrame:
    return blocking_incidents(read_table(spark, root, "request_samples"))


def run_incident_pulse(spark: SparkSession, root: str) -> DataFrame:
    return incident_pulse(read_table(spark, root, "request_samples"), read_any(spark, root, "server_polls"))


def run_activity_history(spark: SparkSession, root: str) -> DataFrame:
    path = f"{output_folder(spark, 'activity_history')}/table"
    details = activity_details(
        read_table(spark, root, "request_samples"), read_any(spark, root, "tasks"), read_any(spark, root, "snapshot_details"),
        read_table(spark, root, "plan_cache_stats"),
    )
    append_activity_history(details, path)
    return spark.read.schema(details.schema).parquet(path).select(*HISTORY_COLUMNS)


# DuckDB statement of blocking_incidents.
BLOCKING_INCIDENTS_SQL = """
WITH RECURSIVE b AS (
  SELECT server_id, collected_at, blocking_session_id AS src, session_id AS dst, max(wait_ms) AS wait_ms FROM request_samples
  WHERE blocking_session_id > 0 AND blocking_session_id <> session_id GROUP BY ALL
), r(server_id, collected_at, head, node) AS (
  SELECT server_id, collected_at, src, dst FROM b
  WHERE (server_id, collected_at, src) NOT IN (SELECT (server_id, collected_at, dst) FROM b)
  UNION
  SELECT r.server_id, r.collected_at, r.head, b.dst FROM r JOIN b ON b.server_id = r.server_id AND b.collected_at = r.collected_at AND b.src = r.node
), s AS (
  SELECT r.server_id, r.collected_at, head, count(DISTINCT node) AS blocked, max(wait_ms) AS wait_ms
  FROM r JOIN b ON b.server_id = r.server_id AND b.collected_at = r.collected_at AND b.dst = r.node GROUP BY ALL
), p AS (
  SELECT server_id, collected_at, row_number() OVER (PARTITION BY server_id ORDER BY collected_at) AS place
  FROM (SELECT DISTINCT server_id, collected_at FROM request_samples)
), g AS (
  SELECT s.*, place - row_number() OVER (PARTITION BY server_id, head ORDER BY collected_at) AS stretch FROM s JOIN p USING (server_id, collected_at)
)
SELECT server_id, head AS head_session_id, min(collected_at) AS first_seen_at, max(collected_at) AS last_seen_at, count(*) AS snapshots,
  max(blocked) AS max_blocked, max(wait_ms) AS longest_wait_ms
FROM g GROUP BY server_id, head, stretch
"""

# DuckDB statement of incident_pulse.
INCIDENT_PULSE_SQL = """
WITH p AS (
  SELECT server_id, collected_at,
    count(DISTINCT session_id) FILTER (blocking_session_id > 0 AND blocking_session_id <> session_id) AS blocked_sessions,
    count(*) FILTER (starts_with(wait_type, 'PAGEIOLATCH')) AS storage_waits,
    count(*) FILTER (wait_type = 'WRITELOG') AS log_waits, count(*) FILTER (wait_type = 'ASYNC_NETWORK_IO') AS network_waits,
    coalesce(list_sort(list(DISTINCT command) FILTER (command ILIKE 'BACKUP%' OR command ILIKE 'DBCC%' OR command ILIKE '%INDEX%')), []) AS maintenance
  FROM (SELECT DISTINCT * FROM request_samples) GROUP BY ALL
), e AS (
  SELECT server_id, collected_at AS polled_at, unnest(ring_buffers, recursive := true) FROM server_polls
), c AS (
  SELECT server_id, record_id, polled_at - to_milliseconds(ms_ticks - record_ticks) AS event_time,
    TRY_CAST(regexp_extract(record, '<ProcessUtilization>(\\d+)<', 1) AS INT) AS database_pct,
    TRY_CAST(regexp_extract(record, '<SystemIdle>(\\d+)<', 1) AS INT) AS idle_pct
  FROM e WHERE contains(record, '<SystemHealth>')
), l AS (
  SELECT p.server_id, p.collected_at, arg_max({'d': database_pct, 'i': idle_pct}, (event_time, record_id)) AS cpu
  FROM p JOIN c ON c.server_id = p.server_id AND event_time BETWEEN p.collected_at - INTERVAL 15 MINUTE AND p.collected_at GROUP BY ALL
)
SELECT p.*, cpu.d AS database_pct, cpu.i AS idle_pct, 100 - cpu.i - cpu.d AS other_pct FROM p LEFT JOIN l USING (server_id, collected_at)
"""

# DuckDB statement of activity_history.
ACTIVITY_HISTORY_SQL = """
WITH RECURSIVE s AS (SELECT DISTINCT * FROM request_samples),
e AS (SELECT DISTINCT server_id, collected_at, blocking_session_id AS src, session_id AS dst FROM s WHERE blocking_session_id > 0 AND blocking_session_id <> session_id),
r(server_id, collected_at, root, node) AS (
  SELECT * FROM e UNION
  SELECT r.server_id, r.collected_at, r.root, e.dst FROM r JOIN e ON e.server_id = r.server_id AND e.collected_at = r.collected_at AND e.src = r.node
), below AS (SELECT server_id, collected_at, root AS session_id, count(*) AS n FROM r WHERE root <> node GROUP BY ALL),
texts AS (
  SELECT server_id, sql_handle, arg_min(batch_text, (-epoch_us(collected_at), batch_text)) AS batch_text
  FROM plan_cache_stats WHERE batch_text IS NOT NULL GROUP BY ALL
), blanked AS (
  SELECT * REPLACE (CASE WHEN wait_type NOT IN ('CXPACKET', 'CXCONSUMER', 'CXSYNC_PORT', 'CXSYNC_CONSUMER') THEN wait_type END AS wait_type) FROM tasks
), waits AS (
  SELECT server_id, collected_at, session_id, request_id, wait_type, wait_ms FROM blanked
  QUALIFY row_number() OVER (PARTITION BY server_id, collected_at, session_id, request_id
    ORDER BY coalesce(starts_with(wait_type, 'LCK_'), false) DESC, wait_type IS NULL, wait_ms DESC NULLS LAST, blocking_session_id DESC NULLS LAST, wait_type DESC) = 1
), locked AS (
  SELECT server_id, collected_at, session_id, request_id, count(*) AS lock_count
  FROM (SELECT DISTINCT * FROM (SELECT server_id, collected_at, unnest(locks, recursive := true) FROM snapshot_details)) GROUP BY ALL
), logged AS (
  SELECT server_id, collected_at, session_id, request_id, CAST(sum(log_bytes) // 1024 AS BIGINT) AS log_kb
  FROM (SELECT DISTINCT * FROM (SELECT server_id, collected_at, unnest(transactions, recursive := true) FROM snapshot_details)) WHERE began_at <= collected_at GROUP BY ALL
), space AS (
  SELECT server_id, collected_at, session_id, nullif(request_id, -1) AS request_id, max(used_kb) AS memory_kb,
    max(greatest(user_pages_allocated + internal_pages_allocated - user_pages_freed - internal_pages_freed, 0)) AS temp_pages
  FROM (SELECT server_id, collected_at, unnest(session_details, recursive := true) FROM snapshot_details) GROUP BY ALL
)
SELECT s.server_id, s.collected_at, s.session_id, s.request_id, status, login_name, database_name, started_at, elapsed_ms, cpu_ms, reads,
  CASE
    WHEN status = 'sleeping' OR batch_text IS NULL OR statement_start_offset IS NULL OR statement_end_offset IS NULL THEN NULL
    WHEN statement_start_offset = 0 AND statement_end_offset = -1 THEN regexp_replace(batch_text, '^\\s+|\\s+$', '', 'g')
    WHEN statement_start_offset // 2 >= length(batch_text) THEN batch_text
    WHEN statement_end_offset = -1 THEN substring(batch_text, statement_start_offset // 2 + 1)
    ELSE substring(batch_text, statement_start_offset // 2 + 1, (statement_end_offset - statement_start_offset) // 2 + 1)
  END AS statement,
  CASE WHEN w.server_id IS NULL THEN s.wait_type ELSE w.wait_type END AS wait_type,
  CASE WHEN w.server_id IS NULL THEN s.wait_ms ELSE w.wait_ms END AS wait_ms,
  blocking_session_id, coalesce(n, 0) AS blocked_count, lock_count, log_kb, temp_pages, memory_kb
FROM s
LEFT JOIN below b ON b.server_id = s.server_id AND b.collected_at = s.collected_at AND b.session_id = s.session_id
LEFT JOIN texts t ON t.server_id = s.server_id AND t.sql_handle = s.sql_handle
LEFT JOIN waits w ON w.server_id = s.server_id AND w.collected_at = s.collected_at AND w.session_id = s.session_id AND w.request_id = s.request_id
LEFT JOIN locked k ON k.server_id = s.server_id AND k.collected_at = s.collected_at AND k.session_id = s.session_id AND k.request_id IS NOT DISTINCT FROM s.request_id
LEFT JOIN logged g ON g.server_id = s.server_id AND g.collected_at = s.collected_at AND g.session_id = s.session_id AND g.request_id IS NOT DISTINCT FROM s.request_id
LEFT JOIN space p ON p.server_id = s.server_id AND p.collected_at = s.collected_at AND p.session_id = s.session_id AND p.request_id IS NOT DISTINCT FROM s.request_id
"""

"""Session and request reports over 15-minute request snapshots.

Each snapshot row is one request (or an idle session, with a null request id) seen
on a server at ``collected_at``. A long request appears in several snapshots with
growing counters, so a request is identified by server, session, request id and
start time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.numeric import int_div, safe_ratio
from fleetlens.functions.text import statement_text
from fleetlens.functions.timeexpr import add_seconds, diff_ms
from fleetlens.operators.asof import asof_join
from fleetlens.operators.polls import distinct_rows, merge_copies, pair_with_previous
from fleetlens.plans.workload import STATEMENT_KEY
from fleetlens.plans.waitinfo import PARALLELISM_WAITS
from fleetlens.sources import read_table

SNAPSHOT_KEY = ["server_id", "collected_at", "session_id", "request_id"]
REQUEST_KEY = ["server_id", "session_id", "request_id", "started_at"]

# Commands whose progress the engine reports in percent_complete.
PROGRESS_COMMANDS = ("BACKUP DATABASE", "BACKUP LOG", "RESTORE DATABASE", "DBCC", "DbccFilesCompact")


def not_sleeping(request_samples: DataFrame) -> Column:
    return F.col("status") != "sleeping"


def active_requests(
    request_samples: DataFrame, user_only: bool = False, collector_program: str | None = None
) -> DataFrame:
    """Running requests per snapshot with who ran them, CPU, I/O and whole elapsed seconds.

    Idle sessions (status sleeping, or no request id) are not requests. ``user_only``
    drops the job agent's own sessions (program names starting ``SQLAgent``);
    ``collector_program`` drops the sessions of the program that took the snapshots.
    Rows are sorted by CPU, highest first, within each snapshot.
    """
    rows = request_samples.filter(
        (F.col("status") != "sleeping") & F.col("request_id").isNotNull()
    )
    if user_only:
        rows = rows.filter(~F.col("program_name").startswith("SQLAgent"))
    if collector_program is not None:
        rows = rows.filter(~F.col("program_name").eqNullSafe(F.lit(collector_program)))
    out = rows.select(
        "server_id", "collected_at", "session_id", "request_id", "status", "command", "login_name",
        "host_name", "program_name", "database_name", "cpu_ms", "reads", "writes",
        int_div("elapsed_ms", F.lit(1000)).alias("elapsed_s"), "plan_handle",
    )
    return merge_copies(out, SNAPSHOT_KEY).orderBy("server_id", "collected_at", F.col("cpu_ms").desc_nulls_last(), "session_id", "request_id")


def batch_texts(plan_cache_stats: DataFrame) -> DataFrame:
    """The latest known batch text of each (server, sql handle); the smallest text of several."""
    known = plan_cache_stats.filter(F.col("batch_text").isNotNull())
    return known.groupBy("server_id", "sql_handle").agg(
        F.min_by("batch_text", F.struct(-F.unix_micros(F.col("collected_at").cast("timestamp")), "batch_text")).alias("batch_text")
    )


def current_statement(request_samples: DataFrame, plan_cache_stats: DataFrame, full: bool = False) -> DataFrame:
    """Cut each running request's current statement out of its batch using the byte offsets.

    With ``full`` the whole batch text is returned instead of the statement.
    """
    reqs = merge_copies(
        request_samples.filter((F.col("status") != "sleeping") & F.col("sql_handle").isNotNull()).select(
            "server_id", "collected_at", "session_id", "request_id", "sql_handle",
            "statement_start_offset", "statement_end_offset",
        ),
        SNAPSHOT_KEY,
    )
    texts = batch_texts(plan_cache_stats)
    joined = reqs.join(texts, ["server_id", "sql_handle"], "left")
    return joined.select(
        "server_id", "collected_at", "session_id", "request_id", "sql_handle",
        (F.col("batch_text") if full else statement_text(
            F.col("batch_text"), F.col("statement_start_offset"), F.col("statement_end_offset")
        )).alias("statement"),
    )


SESSION_COUNTERS = ["cpu_ms", "reads", "physical_reads", "writes"]


def running_counters(request_samples: DataFrame) -> DataFrame:
    return request_samples.filter(F.col("status") != "sleeping").select(*REQUEST_KEY, "collected_at", *SESSION_COUNTERS)


def session_deltas(request_samples: DataFrame, signed: bool = False) -> DataFrame:
    """Change in a request's CPU, reads, physical reads and writes between consecutive snapshots.

    A negative change (a counter that went backwards) is reported as null, unless
    ``signed`` asks to keep it.
    """
    rows = distinct_rows(running_counters(request_samples))
    pairs = pair_with_previous(rows, keys=REQUEST_KEY, ts="collected_at", carry=SESSION_COUNTERS, tiebreak=SESSION_COUNTERS)
    return deltas_of_pairs(pairs, signed)


def deltas_of_pairs(pairs: DataFrame, signed: bool = False) -> DataFrame:
    """``session_deltas`` of request rows that carry the previous snapshot as ``prev_`` columns."""

    def delta(c: str) -> Column:
        d = F.col(c) - F.col(f"prev_{c}")
        return d if signed else F.when(d >= 0, d)

    return pairs.select(
        *REQUEST_KEY, "prev_collected_at", "collected_at",
        diff_ms("prev_collected_at", "collected_at").alias("interval_ms"),
        delta("cpu_ms").alias("cpu_delta_ms"),
        delta("reads").alias("reads_delta"),
        delta("physical_reads").alias("physical_reads_delta"),
        delta("writes").alias("writes_delta"),
    )


def runtime_vs_average(request_samples: DataFrame, plan_cache_stats: DataFrame) -> DataFrame:
    """Each running statement's elapsed time beside its cached average elapsed time.

    The statistics used are those of the same statement (both handles, both offsets)
    from the latest plan-cache poll at or before the snapshot, found by an as-of join.
    """
    reqs = merge_copies(
        request_samples.filter((F.col("status") != "sleeping") & F.col("sql_handle").isNotNull()).select(
            *SNAPSHOT_KEY, "sql_handle", "plan_handle", "statement_start_offset", "statement_end_offset",
            "elapsed_ms",
        ),
        SNAPSHOT_KEY,
    )
    stats = plan_cache_stats.select(*STATEMENT_KEY, "collected_at", "executions", "total_elapsed_us")
    matched = asof_join(
        reqs, stats, keys=STATEMENT_KEY, left_ts="collected_at", right_ts="collected_at",
        right_cols=["executions", "total_elapsed_us"],
    )
    avg = safe_ratio(F.col("_match.total_elapsed_us"), F.col("_match.executions")) / 1000.0
    return matched.select(*SNAPSHOT_KEY, "elapsed_ms", avg.alias("avg_elapsed_ms")).withColumn(
        "ratio", safe_ratio("elapsed_ms", "avg_elapsed_ms")
    )


def operation_progress(request_samples: DataFrame, commands: Sequence[str] = PROGRESS_COMMANDS) -> DataFrame:
    """Percent done, time running, time left and expected finish of long maintenance commands."""
    rows = merge_copies(
        request_samples.filter(F.col("command").isin(list(commands)) & (F.col("percent_complete") > 0)).select(
            *SNAPSHOT_KEY, "command", "database_name", "percent_complete", "elapsed_ms"
        ),
        SNAPSHOT_KEY,
    )
    running = int_div("elapsed_ms", F.lit(1000))
    remaining = F.round(
        running.cast("double") * (F.lit(100.0) - F.col("percent_complete")) / F.col("percent_complete")
    ).cast("bigint")
    return rows.select(
        *SNAPSHOT_KEY, "command", "database_name", "percent_complete",
        running.alias("running_s"),
        remaining.alias("remaining_s"),
    ).withColumn("expected_finish", add_seconds("collected_at", "remaining_s"))


def top_wait(request_samples: DataFrame) -> DataFrame:
    """One wait per request and snapshot: lock waits first, then the longest, then the highest blocker.

    A request can show as several rows; the report keeps, per (server, snapshot,
    session, request), the one wait that best explains why the request is stuck. Parallelism waits are blanked, since they only say the
    query runs in parallel. ``is_lock_wait`` marks lock waits.
    """
    rows = distinct_rows(request_samples.filter(F.col("status") != "sleeping"), SNAPSHOT_KEY)
    is_lock = F.coalesce(F.col("wait_type").startswith("LCK_"), F.lit(False))
    shown = F.when(~F.col("wait_type").isin(list(PARALLELISM_WAITS)), F.col("wait_type"))
    ranked = rows.select(
        "server_id", "collected_at", "session_id", "request_id", "blocking_session_id", "wait_ms",
        shown.alias("wait_type"), is_lock.alias("is_lock_wait"),
    )
    rec = F.struct(*[F.col(c) for c in ranked.columns])
    priority = F.struct(
        F.col("is_lock_wait"), F.col("wait_type").isNotNull(), F.col("wait_ms"), F.col("blocking_session_id"),
        (-F.coalesce(F.col("request_id"), F.lit(0))).alias("r"),
    )
    return (
        ranked.groupBy("server_id", "collected_at", "session_id", F.col("request_id").alias("_request"))
        .agg(F.max_by(rec, priority).alias("_w"))
        .select("_w.*")
    )


def _read(spark: SparkSession, root: str, name: str = "request_samples") -> DataFrame:
    return read_table(spark, root, name)


def run_active_requests(spark: SparkSession, root: str) -> DataFrame:
    return active_requests(_read(spark, root))


def run_current_statement(spark: SparkSession, root: str) -> DataFrame:
    return current_statement(_read(spark, root), _read(spark, root, "plan_cache_stats"))


def run_session_deltas(spark: SparkSession, root: str) -> DataFrame:
    return session_deltas(_read(spark, root))


def run_runtime_vs_average(spark: SparkSession, root: str) -> DataFrame:
    return runtime_vs_average(_read(spark, root), _read(spark, root, "plan_cache_stats"))


def run_operation_progress(spark: SparkSession, root: str) -> DataFrame:
    return operation_progress(_read(spark, root))


def run_top_wait(spark: SparkSession, root: str) -> DataFrame:
    return top_wait(_read(spark, root))


# DuckDB statement of active_requests.
ACTIVE_REQUESTS_SQL = """
SELECT server_id, collected_at, session_id, request_id, max(status) AS status, max(command) AS command,
  max(login_name) AS login_name, max(host_name) AS host_name, max(program_name) AS program_name,
  max(database_name) AS database_name, max(cpu_ms) AS cpu_ms, max(reads) AS reads, max(writes) AS writes,
  max(elapsed_ms // 1000) AS elapsed_s, max(plan_handle) AS plan_handle
FROM request_samples WHERE status <> 'sleeping' AND request_id IS NOT NULL
GROUP BY server_id, collected_at, session_id, request_id
"""

# DuckDB statement of current_statement.
CURRENT_STATEMENT_SQL = """
WITH t AS (
  SELECT server_id, sql_handle, arg_min(batch_text, (-epoch_us(collected_at), batch_text)) AS batch_text
  FROM plan_cache_stats WHERE batch_text IS NOT NULL GROUP BY ALL
), r AS (
  SELECT server_id, collected_at, session_id, request_id, max(sql_handle) AS sql_handle,
    max(statement_start_offset) AS s, max(statement_end_offset) AS e
  FROM request_samples WHERE status <> 'sleeping' AND sql_handle IS NOT NULL
  GROUP BY server_id, collected_at, session_id, request_id
)
SELECT r.server_id, collected_at, session_id, request_id, r.sql_handle,
  CASE
    WHEN batch_text IS NULL THEN NULL
    WHEN s = 0 AND e = -1 THEN regexp_replace(batch_text, '^\\s+|\\s+$', '', 'g')
    WHEN s // 2 >= length(batch_text) THEN batch_text
    WHEN e = -1 THEN substring(batch_text, s // 2 + 1)
    ELSE substring(batch_text, s // 2 + 1, (e - s) // 2 + 1)
  END AS statement
FROM r LEFT JOIN t ON r.server_id = t.server_id AND r.sql_handle = t.sql_handle
"""

# DuckDB statement of session_deltas.
SESSION_DELTAS_SQL = """
WITH d AS (
  SELECT DISTINCT server_id, session_id, request_id, started_at, collected_at, cpu_ms, reads, physical_reads, writes
  FROM request_samples WHERE status <> 'sleeping'
), p AS (
  SELECT *, lag(collected_at) OVER w AS prev_collected_at, lag(cpu_ms) OVER w AS pc, lag(reads) OVER w AS pr,
    lag(physical_reads) OVER w AS pp, lag(writes) OVER w AS pw
  FROM d WINDOW w AS (PARTITION BY server_id, session_id, request_id, started_at
                      ORDER BY collected_at, cpu_ms, reads, physical_reads, writes)
)
SELECT server_id, session_id, request_id, started_at, prev_collected_at, collected_at,
  CAST(floor((epoch_us(collected_at) - epoch_us(prev_collected_at)) / 1000) AS BIGINT) AS interval_ms,
  CASE WHEN cpu_ms >= pc THEN cpu_ms - pc END AS cpu_delta_ms,
  CASE WHEN reads >= pr THEN reads - pr END AS reads_delta,
  CASE WHEN physical_reads >= pp THEN physical_reads - pp END AS physical_reads_delta,
  CASE WHEN writes >= pw THEN writes - pw END AS writes_delta
FROM p WHERE prev_collected_at IS NOT NULL
"""

# DuckDB statement of runtime_vs_average.
RUNTIME_VS_AVERAGE_SQL = """
WITH r AS (
  SELECT server_id, collected_at, session_id, request_id, max(sql_handle) AS sql_handle,
    max(plan_handle) AS plan_handle, max(statement_start_offset) AS statement_start_offset,
    max(statement_end_offset) AS statement_end_offset, max(elapsed_ms) AS elapsed_ms
  FROM request_samples WHERE status <> 'sleeping' AND sql_handle IS NOT NULL
  GROUP BY server_id, collected_at, session_id, request_id
), m AS (
  SELECT r.server_id, r.collected_at, r.session_id, r.request_id, r.elapsed_ms,
    arg_max(CAST(p.total_elapsed_us AS DOUBLE) / nullif(p.executions, 0) / 1000.0,
            (p.collected_at, p.executions, p.total_elapsed_us)) AS avg_elapsed_ms
  FROM r LEFT JOIN plan_cache_stats p
    ON p.server_id = r.server_id AND p.sql_handle = r.sql_handle AND p.plan_handle IS NOT DISTINCT FROM r.plan_handle
   AND p.statement_start_offset IS NOT DISTINCT FROM r.statement_start_offset
   AND p.statement_end_offset IS NOT DISTINCT FROM r.statement_end_offset
   AND p.collected_at <= r.collected_at
  GROUP BY ALL
)
SELECT *, CAST(elapsed_ms AS DOUBLE) / nullif(avg_elapsed_ms, 0) AS ratio FROM m
"""

# DuckDB statement of operation_progress.
OPERATION_PROGRESS_SQL = """
WITH d AS (
  SELECT server_id, collected_at, session_id, request_id, max(command) AS command,
    max(database_name) AS database_name, max(percent_complete) AS percent_complete, max(elapsed_ms) AS elapsed_ms
  FROM request_samples
  WHERE command IN ('BACKUP DATABASE', 'BACKUP LOG', 'RESTORE DATABASE', 'DBCC', 'DbccFilesCompact')
    AND percent_complete > 0
  GROUP BY server_id, collected_at, session_id, request_id
), c AS (
  SELECT server_id, collected_at, session_id, request_id, command, database_name, percent_complete,
    elapsed_ms // 1000 AS running_s,
    CAST(round(CAST(elapsed_ms // 1000 AS DOUBLE) * (100.0 - percent_complete) / percent_complete) AS BIGINT) AS remaining_s
  FROM d
)
SELECT *, collected_at + to_seconds(remaining_s) AS expected_finish FROM c
"""

"""Wait statistics: what each server was waiting on between polls, and overall.

Wait counters are cumulative since the last restart. The reports either subtract
consecutive polls (``wait_deltas``) or rank the counters of the latest poll
(``wait_ranking``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.numeric import exact_ratio
from fleetlens.functions.timeexpr import diff_ms
from fleetlens.operators.polls import any_fell, distinct_rows, latest_poll, pair_with_previous
from fleetlens.sources import read_table

# Wait types that only mean a background task is idle; they are dropped by default.
IDLE_WAITS = (
    "SLEEP_TASK",
    "LAZYWRITER_SLEEP",
    "SQLTRACE_INCREMENTAL_FLUSH_SLEEP",
    "XE_TIMER_EVENT",
    "REQUEST_FOR_DEADLOCK_SEARCH",
    "CHECKPOINT_QUEUE",
    "WAITFOR",
    "BROKER_TO_FLUSH",
)

# Wait types that mean waiting on disk: data page reads and log writes.
IO_WAIT_PREFIXES = ("PAGEIOLATCH", "WRITELOG")

WAIT_KEY = ["server_id", "wait_type"]
# Polls of a key are ordered by time; the counters decide between rows of the same time.
WAIT_ORDER = ["collected_at", "waiting_tasks", "wait_ms", "signal_wait_ms", "max_wait_ms"]

WAIT_DELTA_COLUMNS = (
    "server_id", "wait_type", "prev_collected_at", "collected_at", "interval_ms", "tasks_delta",
    "wait_delta_ms", "signal_delta_ms", "resource_delta_ms", "avg_wait_ms", "was_reset",
)


def wait_deltas(wait_counters: DataFrame, ignore: Sequence[str] = IDLE_WAITS) -> DataFrame:
    """Change in cumulative wait counters between consecutive polls of each server and wait type.

    CPU (signal) wait is the signal change; resource wait is the total change less it;
    the average wait is the total change per newly waiting task, rounded to 1 place.
    A counter that fell means the server restarted: the pair is kept with
    ``was_reset`` and null deltas. Pairs in which nothing waited are dropped.
    """
    counters = distinct_rows(wait_counters.filter(~F.col("wait_type").isin(list(ignore))))
    return deltas_of_pairs(pair_with_previous(
        counters, keys=WAIT_KEY, ts="collected_at", carry=["waiting_tasks", "wait_ms", "signal_wait_ms"], tiebreak=WAIT_ORDER[1:],
    ))


def deltas_of_pairs(pairs: DataFrame) -> DataFrame:
    """``wait_deltas`` of counter rows that carry the previous poll as ``prev_`` columns."""
    reset = any_fell([
        ("waiting_tasks", "prev_waiting_tasks"),
        ("wait_ms", "prev_wait_ms"),
        ("signal_wait_ms", "prev_signal_wait_ms"),
    ])
    ok = ~F.col("was_reset")
    wait_delta = F.col("wait_ms") - F.col("prev_wait_ms")
    signal_delta = F.col("signal_wait_ms") - F.col("prev_signal_wait_ms")
    tasks_delta = F.col("waiting_tasks") - F.col("prev_waiting_tasks")
    return (
        pairs.withColumn("was_reset", reset)
        .filter(F.col("was_reset") | (F.col("wait_ms") != F.col("prev_wait_ms")))
        .select(
            "server_id",
            "wait_type",
            "prev_collected_at",
            "collected_at",
            diff_ms("prev_collected_at", "collected_at").alias("interval_ms"),
            F.when(ok, tasks_delta).alias("tasks_delta"),
            F.when(ok, wait_delta).alias("wait_delta_ms"),
            F.when(ok, signal_delta).alias("signal_delta_ms"),
            F.when(ok, wait_delta - signal_delta).alias("resource_delta_ms"),
            F.when(ok & (tasks_delta != 0), exact_ratio(wait_delta, tasks_delta, 1)).alias("avg_wait_ms"),
            "was_reset",
        )
    )


def wait_ranking(
    wait_counters: DataFrame,
    ignore: Sequence[str] = IDLE_WAITS,
    include: Sequence[str] | None = None,
    prefixes: Sequence[str] | None = None,
) -> DataFrame:
    """Cumulative waits of each server's latest poll, ranked by wait time.

    Idle types are removed; ``include`` keeps only the listed types and ``prefixes``
    only the types starting with one of them (``IO_WAIT_PREFIXES`` for disk waits).
    ``pct`` is each type's share of the server's kept wait time.
    """
    latest = distinct_rows(latest_poll(wait_counters))
    kept = latest.filter(~F.col("wait_type").isin(list(ignore)) & (F.col("wait_ms") > 0))
    if include is not None:
        kept = kept.filter(F.col("wait_type").isin(list(include)))
    if prefixes is not None:
        starts = F.lit(False)
        for prefix in prefixes:
            starts = starts | F.col("wait_type").startswith(prefix)
        kept = kept.filter(starts)
    per_server = Window.partitionBy("server_id")
    ranked = Window.partitionBy("server_id").orderBy(F.col("wait_ms").desc(), F.col("wait_type"))
    return kept.select(
        "server_id",
        "wait_type",
        "wait_ms",
        "signal_wait_ms",
        "waiting_tasks",
        exact_ratio("wait_ms", F.sum("wait_ms").over(per_server), 2, scale=100).alias("pct"),
        F.row_number().over(ranked).alias("rank"),
    )


def run_wait_deltas(spark: SparkSession, root: str) -> DataFrame:
    return wait_deltas(read_table(spark, root, "wait_counters"))


def run_wait_ranking(spark: SparkSession, root: str) -> DataFrame:
    return wait_ranking(read_table(spark, root, "wait_counters"))


_IDLE_SQL_LIST = ", ".join(f"'{w}'" for w in IDLE_WAITS)

# DuckDB statement of wait_deltas over the table registered as wait_counters.
WAIT_DELTAS_SQL = f"""
WITH d AS (
  SELECT DISTINCT * FROM wait_counters WHERE wait_type NOT IN ({_IDLE_SQL_LIST})
), p AS (
  SELECT *,
    lag(collected_at) OVER w AS prev_collected_at,
    lag(waiting_tasks) OVER w AS pt, lag(wait_ms) OVER w AS pw, lag(signal_wait_ms) OVER w AS ps
  FROM d
  WINDOW w AS (PARTITION BY server_id, wait_type
               ORDER BY collected_at, waiting_tasks, wait_ms, signal_wait_ms, max_wait_ms)
), r AS (
  SELECT *, (waiting_tasks < pt OR wait_ms < pw OR signal_wait_ms < ps) AS was_reset
  FROM p WHERE prev_collected_at IS NOT NULL
)
SELECT server_id, wait_type, prev_collected_at, collected_at,
  CAST(floor((epoch_us(collected_at) - epoch_us(prev_collected_at)) / 1000) AS BIGINT) AS interval_ms,
  CASE WHEN NOT was_reset THEN waiting_tasks - pt END AS tasks_delta,
  CASE WHEN NOT was_reset THEN wait_ms - pw END AS wait_delta_ms,
  CASE WHEN NOT was_reset THEN signal_wait_ms - ps END AS signal_delta_ms,
  CASE WHEN NOT was_reset THEN (wait_ms - pw) - (signal_wait_ms - ps) END AS resource_delta_ms,
  CASE WHEN NOT was_reset AND waiting_tasks <> pt
       THEN CAST(round(CAST(wait_ms - pw AS DECIMAL(38,6)) / CAST(waiting_tasks - pt AS DECIMAL(38,6)), 1) AS DOUBLE) END
       AS avg_wait_ms,
  was_reset
FROM r WHERE was_reset OR wait_ms <> pw
"""

# DuckDB statement of wait_ranking with the default idle list and no include list.
WAIT_RANKING_SQL = f"""
WITH l AS (
  SELECT DISTINCT w.* FROM wait_counters w
  JOIN (SELECT server_id, max(collected_at) AS m FROM wait_counters GROUP BY server_id) x
    ON w.server_id = x.server_id AND w.collected_at = x.m
), k AS (
  SELECT * FROM l WHERE wait_type NOT IN ({_IDLE_SQL_LIST}) AND wait_ms > 0
)
SELECT server_id, wait_type, wait_ms, signal_wait_ms, waiting_tasks,
  CAST(round(CAST(wait_ms AS DECIMAL(38,6)) * 100 / sum(wait_ms) OVER (PARTITION BY server_id), 2) AS DOUBLE) AS pct,
  CAST(row_number() OVER (PARTITION BY server_id ORDER BY wait_ms DESC, wait_type) AS INTEGER) AS rank
FROM k
"""

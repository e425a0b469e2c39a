"""Fleet-level reports: uptime, worker ceilings, daily sample coverage, longest requests.

``fleet_servers`` holds one inventory row per server per daily poll; request samples
hold one row per request or idle session per 15-minute snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.timeexpr import diff_minutes
from fleetlens.operators.polls import distinct_rows
from fleetlens.operators.topk import top_n_per_group
from fleetlens.sources import read_table


def latest_rows(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row with the largest ``order`` values (a partial+final aggregate)."""
    rec = F.struct(*[F.col(c) for c in df.columns])
    ranking = F.struct(*[F.col(c) for c in order], rec)
    return df.groupBy(*keys).agg(F.max_by(rec, ranking).alias("_row")).select("_row.*")


def latest_inventory(fleet_servers: DataFrame) -> DataFrame:
    """Each server's latest inventory row; among rows of the same poll, the largest tick count."""
    return latest_rows(fleet_servers, ["server_id"], ["collected_at", "ms_ticks"])


def effective_max_workers(max_workers: Column, cpu_count: Column) -> Column:
    """Configured worker ceiling, or the default ``512 + (cpus - 4) * 16`` when it is 0."""
    return F.when(max_workers > 0, max_workers).otherwise(F.lit(512) + (cpu_count - 4) * 16)


def server_uptime(fleet_servers: DataFrame) -> DataFrame:
    """Hours and minutes each server has been up at its latest poll, and whether the agent runs."""
    latest = latest_inventory(fleet_servers)
    up = diff_minutes("started_at", "collected_at")
    return latest.select(
        "server_id", "collected_at", "started_at",
        up.alias("up_minutes"),
        F.floor(up / 60).cast("bigint").alias("up_hours"),
        (up % 60).alias("up_rest_minutes"),
        "agent_running",
    )


def snapshot_request_counts(request_samples: DataFrame) -> DataFrame:
    """Number of distinct non-sleeping requests in each snapshot of each server."""
    active = request_samples.filter(F.col("status") != "sleeping").select(
        "server_id", "collected_at", "session_id", "request_id"
    )
    return distinct_rows(active).groupBy("server_id", "collected_at").agg(F.count("*").alias("n"))


def worker_ceiling(fleet_servers: DataFrame, request_samples: DataFrame) -> DataFrame:
    """Effective worker ceiling per server and its busiest sampled snapshot."""
    inv = latest_inventory(fleet_servers)
    peaks = (
        snapshot_request_counts(request_samples)
        .groupBy("server_id")
        .agg(
            F.max("n").alias("peak_requests"),
            F.min_by("collected_at", F.struct((-F.col("n")).alias("k"), F.col("collected_at"))).alias("peak_at"),
        )
    )
    return inv.join(peaks, "server_id", "left").select(
        "server_id",
        "cpu_count",
        effective_max_workers(F.col("max_workers"), F.col("cpu_count")).alias("ceiling"),
        F.coalesce("peak_requests", F.lit(0)).alias("peak_requests"),
        "peak_at",
    )


def date_spine(
    fleet_servers: DataFrame, request_samples: DataFrame, start: str = "2024-03-01", end: str = "2024-03-28"
) -> DataFrame:
    """Every server paired with every day from ``start`` to ``end``, with its sampled requests that day.

    The spine is generated per server with ``explode(sequence(...))`` (no cross join);
    the daily counts are a grouped aggregate joined onto it, zero when a day has none.
    """
    servers = fleet_servers.select("server_id").distinct()
    spine = servers.select(
        "server_id",
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("day"),
    )
    in_range = request_samples.filter(
        (F.col("collected_at") >= F.lit(start).cast("timestamp_ntz"))
        & (F.col("collected_at") < F.date_add(F.lit(end).cast("date"), 1).cast("timestamp_ntz"))
    )
    counts = (
        distinct_rows(in_range, ["server_id", "collected_at"])
        .groupBy("server_id", F.to_date("collected_at").alias("day"))
        .agg(F.count("*").alias("requests"))
    )
    return spine.join(counts, ["server_id", "day"], "left").select(
        "server_id", "day", F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests")
    )


def top_n_per_server(fleet_servers: DataFrame, request_samples: DataFrame, n: int = 3) -> DataFrame:
    """Per server, its ``n`` longest-running sampled requests, one per distinct request.

    A request is (server, session, request id, start time) among non-sleeping rows; its
    length is its largest elapsed time over all snapshots that saw it.
    """
    requests = (
        request_samples.filter(F.col("status") != "sleeping")
        .groupBy("server_id", "session_id", "request_id", "started_at")
        .agg(F.max("elapsed_ms").alias("elapsed_ms"))
        .join(fleet_servers.select("server_id").distinct(), "server_id", "left_semi")
    )
    order = [
        F.col("elapsed_ms").desc(), F.col("started_at"), F.col("session_id"), F.col("request_id"),
    ]
    return top_n_per_group(requests, ["server_id"], order, n).select(
        "server_id", "rank", "session_id", "started_at", "elapsed_ms"
    )


def run_server_uptime(spark: SparkSession, root: str) -> DataFrame:
    return server_uptime(read_table(spark, root, "fleet_servers"))


def run_worker_ceiling(spark: SparkSession, root: str) -> DataFrame:
    return worker_ceiling(read_table(spark, root, "fleet_servers"), read_table(spark, root, "request_samples"))


def run_date_spine(spark: SparkSession, root: str) -> DataFrame:
    return date_spine(read_table(spark, root, "fleet_servers"), read_table(spark, root, "request_samples"))


def run_top_n_per_server(spark: SparkSession, root: str) -> DataFrame:
    return top_n_per_server(read_table(spark, root, "fleet_servers"), read_table(spark, root, "request_samples"))


_LATEST_INV = """
inv AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY server_id ORDER BY collected_at DESC, ms_ticks DESC,
      server_name DESC, product_version DESC, started_at DESC) AS rn
    FROM fleet_servers) WHERE rn = 1
)"""

# DuckDB statement of server_uptime.
SERVER_UPTIME_SQL = f"""
WITH {_LATEST_INV}
SELECT server_id, collected_at, started_at,
  CAST(floor((epoch_us(collected_at) - epoch_us(started_at)) / 60000000.0) AS BIGINT) AS up_minutes,
  CAST(floor((epoch_us(collected_at) - epoch_us(started_at)) / 60000000.0) AS BIGINT) // 60 AS up_hours,
  CAST(floor((epoch_us(collected_at) - epoch_us(started_at)) / 60000000.0) AS BIGINT) % 60 AS up_rest_minutes,
  agent_running
FROM inv
"""

# DuckDB statement of worker_ceiling.
WORKER_CEILING_SQL = f"""
WITH {_LATEST_INV}, s AS (
  SELECT server_id, collected_at, count(*) AS n FROM (
    SELECT DISTINCT server_id, collected_at, session_id, request_id FROM request_samples WHERE status <> 'sleeping')
  GROUP BY server_id, collected_at
), p AS (
  SELECT server_id, max(n) AS peak_requests, arg_min(collected_at, (-n, collected_at)) AS peak_at
  FROM s GROUP BY server_id
)
SELECT inv.server_id, cpu_count,
  CASE WHEN max_workers > 0 THEN max_workers ELSE 512 + (cpu_count - 4) * 16 END AS ceiling,
  coalesce(peak_requests, 0) AS peak_requests, peak_at
FROM inv LEFT JOIN p USING (server_id)
"""

# DuckDB statement of date_spine for 2024-03-01 .. 2024-03-28.
DATE_SPINE_SQL = """
WITH s AS (SELECT DISTINCT server_id FROM fleet_servers),
d AS (SELECT CAST(x AS DATE) AS day FROM generate_series(DATE '2024-03-01', DATE '2024-03-28', INTERVAL 1 DAY) t(x)),
c AS (SELECT server_id, CAST(collected_at AS DATE) AS day, count(*) AS requests
      FROM (SELECT DISTINCT * FROM request_samples) GROUP BY ALL)
SELECT s.server_id, d.day, coalesce(c.requests, 0) AS requests
FROM s CROSS JOIN d LEFT JOIN c ON c.server_id = s.server_id AND c.day = d.day
"""

# DuckDB statement of top_n_per_server with n 3.
TOP_N_PER_SERVER_SQL = """
WITH r AS (
  SELECT server_id, session_id, request_id, started_at, max(elapsed_ms) AS elapsed_ms
  FROM request_samples WHERE status <> 'sleeping'
    AND server_id IN (SELECT server_id FROM fleet_servers)
  GROUP BY ALL
), k AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY server_id
    ORDER BY elapsed_ms DESC, started_at, session_id, request_id) AS INTEGER) AS rank FROM r
)
SELECT server_id, rank, session_id, started_at, elapsed_ms FROM k WHERE rank <= 3
"""

"""Plan-cache workload reports: most expensive statements and work between polls.

The plan cache is polled every two days. Each row holds one cached statement's
cumulative executions, CPU (microseconds), elapsed time and I/O since the plan was
compiled (``created_at``); a recompile starts the counters again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.numeric import int_div, safe_ratio
from fleetlens.operators.polls import distinct_rows, latest_poll, pair_with_previous
from fleetlens.operators.topk import top_n_per_group, top_percent
from fleetlens.sources import read_table

STATEMENT_KEY = ["server_id", "sql_handle", "plan_handle", "statement_start_offset", "statement_end_offset"]


def _tiebreak() -> list[Column]:
    return [
        F.col("sql_handle"),
        F.col("statement_start_offset"),
        F.col("plan_handle"),
        F.col("statement_end_offset"),
    ]


def latest_statements(plan_cache_stats: DataFrame) -> DataFrame:
    """Distinct cached statements of each server's latest plan-cache poll."""
    return distinct_rows(latest_poll(plan_cache_stats))


def _top_by(plan_cache_stats: DataFrame, measure: Column, name: str, n: int, by: str | None = None) -> DataFrame:
    stmts = latest_statements(plan_cache_stats).withColumn(name, measure)
    ranked = top_n_per_group(stmts, ["server_id"], [F.col(by or name).desc_nulls_last(), *_tiebreak()], n)
    return ranked.select(
        "server_id", "rank", "sql_handle", "plan_handle", "statement_start_offset",
        "statement_end_offset", "executions", name,
    )


def top_queries_total_cpu(plan_cache_stats: DataFrame, n: int = 10) -> DataFrame:
    """Per server, the statements with the highest total CPU, shown in whole milliseconds."""
    return _top_by(plan_cache_stats, int_div("total_cpu_us", F.lit(1000)), "total_cpu_ms", n, by="total_cpu_us")


def top_queries_avg_cpu(plan_cache_stats: DataFrame, n: int = 10) -> DataFrame:
    """Per server, the statements with the highest whole-millisecond CPU per execution."""
    avg = int_div(int_div("total_cpu_us", "executions"), F.lit(1000))
    return _top_by(plan_cache_stats, avg, "avg_cpu_ms", n)


def top_queries_last_cpu(plan_cache_stats: DataFrame, n: int = 10) -> DataFrame:
    """Per server, the statements whose latest execution used the most CPU."""
    return _top_by(plan_cache_stats, F.col("last_cpu_us"), "last_cpu_us", n)


def top_queries_io(
    plan_cache_stats: DataFrame, metric: str = "logical_reads", n: int = 10, database: str | None = None
) -> DataFrame:
    """Per server, the statements with the most total logical reads.

    ``metric`` may instead be ``logical_writes`` (total writes) or ``avg_logical_reads``
    (whole reads per execution); ``database`` limits the ranking to one database.
    """
    measures = {
        "logical_reads": F.col("logical_reads"),
        "logical_writes": F.col("logical_writes"),
        "avg_logical_reads": int_div("logical_reads", "executions"),
    }
    if metric not in measures:
        raise ValueError(f"metric must be one of {sorted(measures)}, not {metric!r}")
    if database is not None:
        plan_cache_stats = plan_cache_stats.filter(F.col("database_name") == database)
    return _top_by(plan_cache_stats, measures[metric], metric, n)


def expensive_queries(
    plan_cache_stats: DataFrame, n: int = 10, min_executions: int = 5, min_reads: int = 100, min_cpu_us: int = 100
) -> DataFrame:
    """Per server, the ``n`` frequent statements with the highest average reads, shown by average duration.

    Frequent means more than ``min_executions`` runs, with every run reading more than
    ``min_reads`` pages and using more than ``min_cpu_us`` of CPU. The statements are
    chosen by average logical plus physical reads, then numbered by average elapsed
    milliseconds.
    """
    stmts = latest_statements(plan_cache_stats).filter(
        (F.col("executions") > min_executions)
        & (F.col("min_logical_reads") > min_reads)
        & (F.col("min_cpu_us") > min_cpu_us)
    )
    stmts = stmts.select(
        "server_id", "sql_handle", "plan_handle", "statement_start_offset", "statement_end_offset",
        "executions",
        int_div(F.col("logical_reads") + F.col("physical_reads"), "executions").alias("avg_reads"),
        int_div(int_div("total_elapsed_us", "executions"), F.lit(1000)).alias("avg_elapsed_ms"),
    )
    chosen = top_n_per_group(stmts, ["server_id"], [F.col("avg_reads").desc(), *_tiebreak()], n, "_pick")
    shown = top_n_per_group(chosen, ["server_id"], [F.col("avg_elapsed_ms").desc(), *_tiebreak()], n)
    return shown.select(
        "server_id", "rank", "sql_handle", "plan_handle", "statement_start_offset", "executions",
        "avg_reads", "avg_elapsed_ms",
    )


def query_stats_deltas(plan_cache_stats: DataFrame) -> DataFrame:
    """Work done by each cached statement between consecutive plan-cache polls.

    A recompile (new ``created_at``) or falling execution count restarts the counters;
    the pair is then flagged ``was_reset`` and the later values are the work done.
    """
    stats = distinct_rows(
        plan_cache_stats.select(*STATEMENT_KEY, "collected_at", "created_at", "executions",
                                "total_cpu_us", "logical_reads")
    )
    pairs = pair_with_previous(
        stats, keys=STATEMENT_KEY, ts="collected_at",
        carry=["created_at", "executions", "total_cpu_us", "logical_reads"],
        tiebreak=["created_at", "executions", "total_cpu_us", "logical_reads"],
    )
    reset = (F.col("created_at") != F.col("prev_created_at")) | (F.col("executions") < F.col("prev_executions"))

    def delta(c: str) -> Column:
        return F.when(F.col("was_reset"), F.col(c)).otherwise(F.col(c) - F.col(f"prev_{c}"))

    out = pairs.withColumn("was_reset", reset).select(
        *STATEMENT_KEY, "prev_collected_at", "collected_at",
        delta("executions").alias("executions_delta"),
        delta("total_cpu_us").alias("cpu_us_delta"),
        delta("logical_reads").alias("logical_reads_delta"),
        "was_reset",
    )
    return out.withColumn("avg_cpu_us_delta", safe_ratio("cpu_us_delta", "executions_delta"))


def top_percent_cpu(plan_cache_stats: DataFrame, pct: float = 1) -> DataFrame:
    """The first ``ceil(rows * pct / 100)`` latest-poll statements of the fleet by total CPU."""
    stmts = latest_statements(plan_cache_stats).select(
        "server_id", "sql_handle", "plan_handle", "statement_start_offset", "statement_end_offset",
        "total_cpu_us",
    )
    order = [F.col("total_cpu_us").desc(), F.col("server_id"), *_tiebreak()]
    return top_percent(stmts, order, pct).select(
        "server_id", "sql_handle", "plan_handle", "statement_start_offset", "total_cpu_us"
    )


def routine_search(plan_cache_stats: DataFrame, pattern: str = "%DELETE TOP%") -> DataFrame:
    """Cached SQL batches whose text matches a wildcard pattern (ignoring case), fleet-wide.

    Routine definitions are not exported, so the search runs over the batch text the
    plan cache holds. One row per (server, database, sql handle): the schema-qualified
    objects the batch names (``schema.object``), when it was first compiled, when it
    last ran, and its first line.
    """
    hits = plan_cache_stats.filter(F.col("batch_text").ilike(pattern))
    per_batch = hits.groupBy("server_id", "database_name", "sql_handle").agg(
        F.max("batch_text").alias("batch_text"),
        F.min("created_at").alias("created_at"),
        F.max("last_run_at").alias("last_run_at"),
    )
    objects = F.array_sort(F.array_distinct(F.regexp_extract_all("batch_text", F.lit(r"\b(\w+\.\w+)\b"), 1)))
    return per_batch.select(
        "server_id", "database_name", "sql_handle", objects.alias("objects"), "created_at", "last_run_at",
        F.trim(F.substring_index("batch_text", "\n", 1)).alias("first_line"),
    )


def _read(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "plan_cache_stats")


def run_top_queries_total_cpu(spark: SparkSession, root: str) -> DataFrame:
    return top_queries_total_cpu(_read(spark, root))


def run_top_queries_avg_cpu(spark: SparkSession, root: str) -> DataFrame:
    return top_queries_avg_cpu(_read(spark, root))


def run_top_queries_last_cpu(spark: SparkSession, root: str) -> DataFrame:
    return top_queries_last_cpu(_read(spark, root))


def run_top_queries_io(spark: SparkSession, root: str) -> DataFrame:
    return top_queries_io(_read(spark, root))


def run_expensive_queries(spark: SparkSession, root: str) -> DataFrame:
    return expensive_queries(_read(spark, root))


def run_query_stats_deltas(spark: SparkSession, root: str) -> DataFrame:
    return query_stats_deltas(_read(spark, root))


def run_routine_search(spark: SparkSession, root: str) -> DataFrame:
    return routine_search(_read(spark, root))


def run_top_percent(spark: SparkSession, root: str) -> DataFrame:
    return top_percent_cpu(_read(spark, root))


_LATEST = """
latest AS (
  SELECT DISTINCT p.* FROM plan_cache_stats p
  JOIN (SELECT server_id, max(collected_at) AS m FROM plan_cache_stats GROUP BY server_id) x
    ON p.server_id = x.server_id AND p.collected_at = x.m
)"""

_TIE = "sql_handle, statement_start_offset, plan_handle, statement_end_offset"


def _top_sql(measure: str, name: str, by: str = "") -> str:
    return f"""
WITH {_LATEST}, m AS (SELECT *, {measure} AS {name} FROM latest),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY server_id ORDER BY {by or name} DESC NULLS LAST, {_TIE}) AS INTEGER) AS rank FROM m)
SELECT server_id, rank, sql_handle, plan_handle, statement_start_offset, statement_end_offset, executions, {name}
FROM r WHERE rank <= 10
"""


# DuckDB statements of the per-server top-10 statement reports.
TOP_QUERIES_TOTAL_CPU_SQL = _top_sql("total_cpu_us // 1000", "total_cpu_ms", "total_cpu_us")
TOP_QUERIES_AVG_CPU_SQL = _top_sql("(total_cpu_us // nullif(executions, 0)) // 1000", "avg_cpu_ms")
TOP_QUERIES_LAST_CPU_SQL = _top_sql("last_cpu_us", "last_cpu_us")
TOP_QUERIES_IO_SQL = _top_sql("logical_reads", "logical_reads")

# DuckDB statement of expensive_queries.
EXPENSIVE_QUERIES_SQL = f"""
WITH {_LATEST}, f AS (
  SELECT server_id, sql_handle, plan_handle, statement_start_offset, statement_end_offset, executions,
    (logical_reads + physical_reads) // executions AS avg_reads,
    (total_elapsed_us // executions) // 1000 AS avg_elapsed_ms
  FROM latest WHERE executions > 5 AND min_logical_reads > 100 AND min_cpu_us > 100
), c AS (
  SELECT *, row_number() OVER (PARTITION BY server_id ORDER BY avg_reads DESC, {_TIE}) AS pick FROM f
)
SELECT server_id,
  CAST(row_number() OVER (PARTITION BY server_id ORDER BY avg_elapsed_ms DESC, {_TIE}) AS INTEGER) AS rank,
  sql_handle, plan_handle, statement_start_offset, executions, avg_reads, avg_elapsed_ms
FROM c WHERE pick <= 10
"""

# DuckDB statement of query_stats_deltas.
QUERY_STATS_DELTAS_SQL = """
WITH d AS (
  SELECT DISTINCT server_id, sql_handle, plan_handle, statement_start_offset, statement_end_offset,
    collected_at, created_at, executions, total_cpu_us, logical_reads FROM plan_cache_stats
), p AS (
  SELECT *, lag(collected_at) OVER w AS prev_collected_at, lag(created_at) OVER w AS pc,
    lag(executions) OVER w AS pe, lag(total_cpu_us) OVER w AS pcpu, lag(logical_reads) OVER w AS pr
  FROM d WINDOW w AS (PARTITION BY server_id, sql_handle, plan_handle, statement_start_offset, statement_end_offset
                      ORDER BY collected_at, created_at, executions, total_cpu_us, logical_reads)
), r AS (
  SELECT *, (created_at <> pc OR executions < pe) AS was_reset FROM p WHERE prev_collected_at IS NOT NULL
), o AS (
  SELECT server_id, sql_handle, plan_handle, statement_start_offset, statement_end_offset, prev_collected_at, collected_at,
    CASE WHEN was_reset THEN executions ELSE executions - pe END AS executions_delta,
    CASE WHEN was_reset THEN total_cpu_us ELSE total_cpu_us - pcpu END AS cpu_us_delta,
    CASE WHEN was_reset THEN logical_reads ELSE logical_reads - pr END AS logical_reads_delta,
    was_reset
  FROM r
)
SELECT *, CAST(cpu_us_delta AS DOUBLE) / nullif(executions_delta, 0) AS avg_cpu_us_delta FROM o
"""

# DuckDB statement of top_percent with pct 1.
TOP_PERCENT_SQL = f"""
WITH {_LATEST}, s AS (
  SELECT server_id, sql_handle, plan_handle, statement_start_offset, statement_end_offset, total_cpu_us FROM latest
), r AS (
  SELECT *, row_number() OVER (ORDER BY total_cpu_us DESC, server_id, {_TIE}) AS pos,
    count(*) OVER () AS n FROM s
)
SELECT server_id, sql_handle, plan_handle, statement_start_offset, total_cpu_us
FROM r WHERE pos <= ceil(n * 1 / 100.0)
"""

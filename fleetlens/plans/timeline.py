"""One timeline per server of what its error log says and what changed on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.timeexpr import ntz
from fleetlens.operators.patterns import rows_containing
from fleetlens.operators.polls import distinct_rows
from fleetlens.plans.exports import STATISTICS_TYPE, TEMP_CHURN_TYPES, TEMP_DATABASE_ID, entries
from fleetlens.plans.logs import LOG_COLUMNS, NOISE_SUBSTRINGS, matches_any_substring
from fleetlens.sinks.tables import null_safe_anti_join
from fleetlens.sources.tables import read_any, read_table

# A standby database is restored again and again; each time its server logs these lines. %s stands for its name.
STANDBY_NOISE = (
    "Setting database option SINGLE_USER to ON for database %s",
    "Setting database option MULTI_USER to ON for database %s",
    "The database '%s' is marked RESTORING",
)
TRACE_COLUMNS = ["database_name", "object_type_name", "event_name", "login_name", "application_name"]


def standby_noise(db_file_sizes: DataFrame) -> DataFrame:
    """Routine messages (server_id, pattern) of every database that was ever seen restoring."""
    names = db_file_sizes.filter("state = 'RESTORING'").select("server_id", "database_name").distinct()
    filled = [F.concat(*[x for part in text.split("%s") for x in (F.col("database_name"), F.lit(part))][1:]) for text in STANDBY_NOISE]
    return names.select("server_id", F.explode(F.array(*filled)).alias("pattern"))


def log_and_change_timeline(
    errorlog_lines: DataFrame, server_exports: DataFrame, db_file_sizes: DataFrame, as_of: str = "2024-03-29 00:00:00", minutes: int = 1440
) -> DataFrame:
    """Error-log lines and schema changes of the last ``minutes`` before ``as_of``, without noise.

    Noise is routine messages, those of standby databases included, and changes of statistics and of the temp database's tables.
    A change that recurs shows once, at its first time in the range.
    """
    end = ntz(as_of)
    start = F.timestamp_add("MINUTE", F.lit(-minutes), end)
    within = lambda c: (F.col(c) >= start) & (F.col(c) < end)
    lines = distinct_rows(errorlog_lines.select(*LOG_COLUMNS).filter(within("log_date")))
    lines = lines.filter(~F.coalesce(matches_any_substring(F.col("text"), NOISE_SUBSTRINGS), F.lit(False)))
    lines = null_safe_anti_join(lines, rows_containing(lines, "text", standby_noise(db_file_sizes), ["server_id"]), LOG_COLUMNS)

    churn = (F.col("object_type") == STATISTICS_TYPE) | ((F.col("database_id") == TEMP_DATABASE_ID) & F.col("object_type").isin(*TEMP_CHURN_TYPES))
    changes = entries(server_exports, "trace_events").filter(F.col("object_type").isNotNull() & ~F.coalesce(churn, F.lit(False)) & within("started_at"))
    changes = changes.groupBy("server_id", *TRACE_COLUMNS).agg(F.min("started_at").alias("event_time"))
    unknown = F.lit(None).cast("string")
    return lines.select(
        "server_id", F.col("log_date").alias("event_time"), F.lit("log").alias("source"), "process_info", "text", *[unknown.alias(c) for c in TRACE_COLUMNS]
    ).union(changes.select("server_id", "event_time", F.lit("trace").alias("source"), unknown.alias("process_info"), unknown.alias("text"), *TRACE_COLUMNS))


def run_log_and_change_timeline(spark: SparkSession, root: str) -> DataFrame:
    return log_and_change_timeline(read_table(spark, root, "errorlog_lines"), read_any(spark, root, "server_exports"), read_table(spark, root, "db_file_sizes"))


# DuckDB statement of log_and_change_timeline for the day before 2024-03-29.
LOG_AND_CHANGE_TIMELINE_SQL = """
WITH l AS (SELECT DISTINCT * FROM errorlog_lines WHERE log_date >= TIMESTAMP '2024-03-28' AND log_date < TIMESTAMP '2024-03-29'),
s AS (SELECT DISTINCT server_id, lower(database_name) AS x FROM db_file_sizes WHERE state = 'RESTORING'),
t AS (SELECT server_id, unnest(trace_events, recursive := true) FROM server_exports)
SELECT server_id, log_date AS event_time, 'log' AS source, process_info, text, NULL AS database_name, NULL AS object_type_name,
  NULL AS event_name, NULL AS login_name, NULL AS application_name
FROM l WHERE NOT coalesce(contains(lower(text), 'log was backed up') OR contains(lower(text), 'database backed up')
    OR contains(lower(text), 'this is an informational message only') OR contains(lower(text), 'found 0 errors and repaired 0 errors'), false)
  AND NOT EXISTS (SELECT 1 FROM s WHERE s.server_id = l.server_id AND (
    contains(lower(l.text), 'setting database option single_user to on for database ' || x)
    OR contains(lower(l.text), 'setting database option multi_user to on for database ' || x)
    OR contains(lower(l.text), 'the database ''' || x || ''' is marked restoring')))
UNION ALL
SELECT server_id, min(started_at), 'trace', NULL, NULL, database_name, object_type_name, event_name, login_name, application_name
FROM t WHERE object_type IS NOT NULL AND object_type <> 21587 AND NOT coalesce(database_id = 2 AND object_type IN (8277, 22601), false)
  AND started_at >= TIMESTAMP '2024-03-28' AND started_at < TIMESTAMP '2024-03-29'
GROUP BY server_id, database_name, object_type_name, event_name, login_name, application_name
"""

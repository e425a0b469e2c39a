"""Error-log reports: search, error context, noise suppression, login failures, digests.

Error-log rows are (server, archive number, time, process, text). A message is often
two rows with the same time and process: an ``Error: N, Severity: S, State: T.``
line, then its text. Continuation lines carry no time or process.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.timeexpr import ntz
from fleetlens.operators.polls import distinct_rows, latest_poll
from fleetlens.sources import read_table

LOG_COLUMNS = ["server_id", "log_number", "log_date", "process_info", "text"]

# Case-insensitive substrings of routine messages left out of digests by default.
NOISE_SUBSTRINGS = (
    "Log was backed up",
    "Database backed up",
    "This is an informational message only",
    "found 0 errors and repaired 0 errors",
)

# Wildcard patterns (% any run, _ any character) of routine messages, matched against the whole text.
NOISE_PATTERNS = (
    "%Log was backed up%",
    "%Database backed up%",
    "%informational message only%",
    "%found 0 errors and repaired 0 errors%",
)


def _lines(errorlog_lines: DataFrame) -> DataFrame:
    return distinct_rows(errorlog_lines.select(*LOG_COLUMNS))


def contains_ci(text: Column, needle: str) -> Column:
    """Case-insensitive substring test."""
    return F.lower(text).contains(needle.lower())


def matches_any_substring(text: Column, needles: Sequence[str]) -> Column:
    cond = F.lit(False)
    for n in needles:
        cond = cond | contains_ci(text, n)
    return cond


def log_search(
    errorlog_lines: DataFrame, term1: str = "Login failed", term2: str = "",
    lo: str = "2024-03-01 00:00:00", hi: str = "2024-03-29 00:00:00",
) -> DataFrame:
    """Lines containing both terms (ignoring case) in ``[lo, hi)``, across all archives, newest first."""
    rows = errorlog_lines.filter(
        (F.col("log_date") >= ntz(lo)) & (F.col("log_date") < ntz(hi))
        & contains_ci(F.col("text"), term1) & contains_ci(F.col("text"), term2)
    )
    return _lines(rows).orderBy(F.col("log_date").desc())


def log_error_context(errorlog_lines: DataFrame) -> DataFrame:
    """Every line that shares server, time and process with a line starting ``Error:``."""
    lines = _lines(errorlog_lines)
    errors = (
        lines.filter(F.col("text").startswith("Error:"))
        .select("server_id", "log_date", "process_info")
        .distinct()
    )
    return lines.join(errors, ["server_id", "log_date", "process_info"], "left_semi").select(*LOG_COLUMNS)


def log_suppress_noise(errorlog_lines: DataFrame, patterns: Sequence[str] = NOISE_PATTERNS) -> DataFrame:
    """Lines that match none of the wildcard ``patterns`` (ignoring case); lines without text are kept.

    The patterns are a short argument list, so they become one filter expression that
    runs inside the scan's generated code, not a join.
    """
    noisy = F.lit(False)
    for p in patterns:
        noisy = noisy | F.coalesce(F.col("text").ilike(p), F.lit(False))
    return _lines(errorlog_lines.filter(~noisy))


def failed_login_digest(errorlog_lines: DataFrame) -> DataFrame:
    """Failed logins per server, day, user, client address and reason."""
    lines = _lines(errorlog_lines.filter(F.col("text").startswith("Login failed for user '")))
    reason_raw = F.regexp_extract("text", r"Reason: (.*?)(?: \[CLIENT|$)", 1)
    has_reason = F.col("text").contains("Reason: ")
    parsed = lines.select(
        "server_id",
        F.to_date("log_date").alias("day"),
        F.regexp_extract("text", r"'([^']*)'", 1).alias("user_name"),
        F.when(F.col("text").contains("[CLIENT: "),
               F.regexp_extract("text", r"\[CLIENT: ([^\]]*)\]", 1)).alias("client"),
        F.when(has_reason, F.trim(reason_raw)).alias("reason"),
        "log_date",
    )
    return parsed.groupBy("server_id", "day", "user_name", "client", "reason").agg(
        F.count("*").alias("attempts"), F.min("log_date").alias("first_at"), F.max("log_date").alias("last_at")
    )


def message_of(text: Column) -> Column:
    """A message is its text with trailing white space removed."""
    return F.regexp_replace(text, r"\s+$", "")


def log_digest(errorlog_lines: DataFrame, noise: Sequence[str] = NOISE_SUBSTRINGS) -> DataFrame:
    """First sighting per server and day of each non-noise message, with its number of distinct lines."""
    lines = _lines(
        errorlog_lines.filter(F.col("log_date").isNotNull() & ~matches_any_substring(F.col("text"), noise))
    )
    return lines.groupBy(
        "server_id", F.to_date("log_date").alias("day"), "process_info", message_of(F.col("text")).alias("message")
    ).agg(F.min("log_date").alias("first_seen"), F.count("*").alias("occurrences"))


def tempdb_growth_warnings(db_file_sizes: DataFrame, as_of: str, ratio: float) -> DataFrame:
    """Per server, a warning row when tempdb at its latest poll at or before ``as_of`` exceeds ``ratio``."""
    latest = distinct_rows(latest_poll(db_file_sizes, at_or_before=as_of))
    temp = latest.filter(F.col("database_name") == "tempdb").groupBy("server_id", "collected_at").agg(
        F.sum("size_pages").alias("cur"), F.sum("initial_pages").alias("init")
    )
    return temp.filter(F.try_divide(F.col("cur").cast("double"), F.col("init").cast("double")) > ratio).select(
        "server_id",
        F.col("collected_at").alias("event_time"),
        F.lit("tempdb").alias("source"),
        F.lit(None).cast("string").alias("process_info"),
        F.format_string("tempdb grew from %d to %d pages", F.col("init"), F.col("cur")).alias("text"),
    )


def health_digest(
    errorlog_lines: DataFrame, db_file_sizes: DataFrame, as_of: str = "2024-03-29 00:00:00",
    minutes: int = 1440, noise: Sequence[str] = NOISE_SUBSTRINGS, ratio: float = 2.0,
) -> DataFrame:
    """One timeline per server: the last ``minutes`` of error-log lines less noise, plus tempdb warnings."""
    end = ntz(as_of)
    start = F.timestamp_add("MINUTE", F.lit(-minutes), end)
    logs = _lines(
        errorlog_lines.filter(
            (F.col("log_date") >= start) & (F.col("log_date") < end)
            & ~matches_any_substring(F.col("text"), noise)
        )
    ).select(
        "server_id", F.col("log_date").alias("event_time"), F.lit("log").alias("source"), "process_info", "text"
    )
    return logs.unionByName(tempdb_growth_warnings(db_file_sizes, as_of, ratio))


def sample_key(seed: str) -> Column:
    """The text a repeatable sample hashes: every column joined by ``|``, then the seed."""
    return F.concat(
        F.col("server_id").cast("string"), F.lit("|"),
        F.col("log_number").cast("string"), F.lit("|"),
        F.coalesce(F.date_format("log_date", "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit("")), F.lit("|"),
        F.coalesce(F.col("process_info"), F.lit("")), F.lit("|"),
        F.col("text"), F.lit("|"), F.lit(seed),
    )


def sample_n(errorlog_lines: DataFrame, n: int = 100, seed: str = "a1") -> DataFrame:
    """A repeatable sample of ``n`` distinct lines: the smallest MD5 hashes of the line and seed.

    The hash is plain MD5 of a fixed text form, so any engine picks the same lines.
    """
    keyed = _lines(errorlog_lines).withColumn("_k", sample_key(seed))
    return keyed.orderBy(F.md5("_k"), "_k").limit(n).select(*LOG_COLUMNS)


def _read(spark: SparkSession, root: str, name: str = "errorlog_lines") -> DataFrame:
    return read_table(spark, root, name)


def run_log_search(spark: SparkSession, root: str) -> DataFrame:
    return log_search(_read(spark, root))


def run_log_error_context(spark: SparkSession, root: str) -> DataFrame:
    return log_error_context(_read(spark, root))


def run_log_suppress_noise(spark: SparkSession, root: str) -> DataFrame:
    return log_suppress_noise(_read(spark, root))


def run_failed_login_digest(spark: SparkSession, root: str) -> DataFrame:
    return failed_login_digest(_read(spark, root))


def run_log_digest(spark: SparkSession, root: str) -> DataFrame:
    return log_digest(_read(spark, root))


def run_health_digest(spark: SparkSession, root: str) -> DataFrame:
    return health_digest(_read(spark, root), _read(spark, root, "db_file_sizes"))


def run_sample_n(spark: SparkSession, root: str) -> DataFrame:
    return sample_n(_read(spark, root))


_NOISE_SQL = " OR ".join(f"contains(lower(text), '{n.lower()}')" for n in NOISE_SUBSTRINGS)

# DuckDB statement of log_search with its default terms and range.
LOG_SEARCH_SQL = """
SELECT DISTINCT server_id, log_number, log_date, process_info, text FROM errorlog_lines
WHERE log_date >= TIMESTAMP '2024-03-01' AND log_date < TIMESTAMP '2024-03-29'
  AND contains(lower(text), 'login failed')
"""

# DuckDB statement of log_error_context.
LOG_ERROR_CONTEXT_SQL = """
WITH l AS (SELECT DISTINCT * FROM errorlog_lines)
SELECT * FROM l WHERE EXISTS (
  SELECT 1 FROM l e WHERE e.server_id = l.server_id AND e.log_date = l.log_date
    AND e.process_info = l.process_info AND starts_with(e.text, 'Error:'))
"""

# DuckDB statement of log_suppress_noise with the default patterns.
LOG_SUPPRESS_NOISE_SQL = "SELECT DISTINCT * FROM errorlog_lines WHERE NOT coalesce(" + " OR ".join(
    f"text ILIKE '{p}'" for p in NOISE_PATTERNS) + ", false)"

# DuckDB statement of failed_login_digest.
FAILED_LOGIN_DIGEST_SQL = """
WITH l AS (SELECT DISTINCT * FROM errorlog_lines WHERE starts_with(text, 'Login failed for user '''))
SELECT server_id, CAST(log_date AS DATE) AS day,
  regexp_extract(text, '''([^'']*)''', 1) AS user_name,
  CASE WHEN contains(text, '[CLIENT: ') THEN regexp_extract(text, '\\[CLIENT: ([^\\]]*)\\]', 1) END AS client,
  CASE WHEN contains(text, 'Reason: ') THEN trim(regexp_extract(text, 'Reason: (.*?)(?: \\[CLIENT|$)', 1)) END AS reason,
  count(*) AS attempts, min(log_date) AS first_at, max(log_date) AS last_at
FROM l GROUP BY ALL
"""

# DuckDB statement of log_digest with the default noise list.
LOG_DIGEST_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM errorlog_lines WHERE log_date IS NOT NULL AND NOT ({_NOISE_SQL}))
SELECT server_id, CAST(log_date AS DATE) AS day, process_info, regexp_replace(text, '\\s+$', '') AS message,
  min(log_date) AS first_seen, count(*) AS occurrences
FROM l GROUP BY ALL
"""

# DuckDB statement of health_digest at 2024-03-29 over 1440 minutes with ratio 2.
HEALTH_DIGEST_SQL = f"""
WITH l AS (
  SELECT DISTINCT * FROM errorlog_lines
  WHERE log_date >= TIMESTAMP '2024-03-28' AND log_date < TIMESTAMP '2024-03-29' AND NOT ({_NOISE_SQL})
), f AS (
  SELECT DISTINCT d.* FROM db_file_sizes d
  JOIN (SELECT server_id, max(collected_at) AS m FROM db_file_sizes WHERE collected_at <= TIMESTAMP '2024-03-29'
        GROUP BY server_id) x ON d.server_id = x.server_id AND d.collected_at = x.m
), t AS (
  SELECT server_id, collected_at, sum(size_pages) AS cur, sum(initial_pages) AS init FROM f
  WHERE database_name = 'tempdb' GROUP BY ALL
)
SELECT server_id, log_date AS event_time, 'log' AS source, process_info, text FROM l
UNION ALL
SELECT server_id, collected_at, 'tempdb', NULL, 'tempdb grew from ' || init || ' to ' || cur || ' pages'
FROM t WHERE CAST(cur AS DOUBLE) / nullif(init, 0) > 2
"""

# DuckDB statement of sample_n with n 100 and seed a1.
SAMPLE_N_SQL = """
WITH l AS (SELECT DISTINCT * FROM errorlog_lines),
k AS (SELECT *, CAST(server_id AS VARCHAR) || '|' || CAST(log_number AS VARCHAR) || '|' ||
  coalesce(strftime(log_date, '%Y-%m-%d %H:%M:%S.%f'), '') || '|' || coalesce(process_info, '') || '|' ||
  text || '|' || 'a1' AS k FROM l)
SELECT server_id, log_number, log_date, process_info, text FROM k ORDER BY md5(k), k LIMIT 100
"""

"""What running requests wait for, hold and run: reports over tasks, locks, session details and plans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.numeric import int_div
from fleetlens.functions.timeexpr import elapsed_label
from fleetlens.operators.polls import distinct_rows, merge_copies
from fleetlens.plans.exports import POLL, REQUEST, entries, known_sessions, objects_by_id
from fleetlens.plans.waitinfo import PARALLELISM_WAITS, page_kind, wait_class
from fleetlens.sources.tables import read_any, read_table

STATEMENT = ["plan_handle", "statement_start_offset", "statement_end_offset"]

# Isolation level names by code.
ISOLATION_LEVELS = ("Unspecified", "Read Uncommitted", "Read Committed", "Repeatable Read", "Serializable", "Snapshot")


# ---------------------------------------------------------------- tasks

def _wait_label(n: Column, low: Column, average: Column, high: Column) -> Column:
    one = F.format_string("(%dms)", low)
    two = F.format_string("(%dx: %d/%dms)", n, low, high)
    more = F.format_string("(%dx: %d/%d/%dms)", n, low, average, high)
    return F.when((n == 1) | (low == high), one).when(n == 2, two).otherwise(more)


def task_wait_summary(tasks: DataFrame) -> DataFrame:
    """Per request and snapshot: its tasks, their pending I/O and context switches, and what they wait for.

    ``waits`` names each wait type with a time range over its tasks: ``(9ms)`` for one task or equal times,
    ``(2x: 3/9ms)`` for two, ``(3x: 3/6/9ms)`` with the average for more. Runnable tasks wait for a CPU and
    count as ``RUNNABLE``. Tasks are counted per wait type first, so one request may have very many.
    """
    rows = merge_copies(tasks, [*POLL, "task_number"]).withColumns({
        "wait": F.when(F.col("state") == "RUNNABLE", "RUNNABLE").otherwise(F.col("wait_type")),
        "waited": F.coalesce(F.when(F.col("state") == "RUNNABLE", F.col("runnable_ms")).otherwise(F.col("wait_ms")), F.lit(0)),
    })
    by_wait = rows.groupBy(*REQUEST, "wait").agg(
        F.count("*").alias("tasks"), F.sum("pending_io").alias("pending_io"), F.sum("context_switches").alias("context_switches"),
        F.min("waited").alias("low"), F.max("waited").alias("high"), int_div(F.sum("waited"), F.count("*")).alias("average"),
    )
    label = F.concat_ws(" ", "wait", _wait_label(F.col("tasks"), F.col("low"), F.col("average"), F.col("high")))
    named = F.collect_list(F.when(F.col("wait").isNotNull(), F.struct("wait", label.alias("label"))))
    return by_wait.groupBy(*REQUEST).agg(
        F.sum("tasks").alias("tasks"), F.sum("pending_io").alias("pending_io"), F.sum("context_switches").alias("context_switches"),
        F.array_join(F.array_sort(named)["label"], ", ").alias("waits"),
    )


def classify_wait_resources(tasks: DataFrame, db_file_sizes: DataFrame) -> DataFrame:
    """What each waiting task waits for, read from its resource description.

    Page waits name the database, file and kind of page; lock waits the database; exchanges the plan node; latches their
    class; remote calls the other server and its session. What a wait doesn't have is null.
    """
    text = F.col("resource_description")
    part = lambda pattern, group=1: F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))
    number = lambda pattern, group=1: part(pattern, group).try_cast("bigint")
    kind = wait_class(F.col("wait_type"))
    on_page, page = kind.isin("page_io", "page_latch"), r"^(\d+):(\d+):(\d+)"
    rows = merge_copies(tasks, [*POLL, "task_number"]).filter("wait_type is not null").withColumns({
        "wait_class": kind,
        "database_id": F.when(on_page, number(page)).when(kind == "lock", number(r"\bdbid=(\d+)")),
        "file_id": F.when(on_page, number(page, 2)),
        "page_kind": F.when(on_page, page_kind(number(page, 3))),
        "plan_node": F.when(F.col("wait_type").isin(*PARALLELISM_WAITS), number(r"\bnodeId=(\d+)")),
        "latch_class": F.when(kind == "latch", part(r"^(\S+)")),
        "remote_server": part(r"^(.*?) ?\(SPID=\d+\)"),
        "remote_session_id": number(r"\(SPID=(\d+)\)"),
    })
    names = db_file_sizes.groupBy("server_id", "database_id").agg(F.max_by("database_name", "collected_at").alias("database_name"))
    return rows.join(names, ["server_id", "database_id"], "left").select(
        *REQUEST, "task_number", "wait_type", "wait_ms", "blocking_session_id", "wait_class", "database_name", "file_id", "page_kind",
        "plan_node", "latch_class", "remote_server", "remote_session_id",
    )


# ---------------------------------------------------------------- locks

def database_lock_holders(snapshot_details: DataFrame, request_samples: DataFrame, database: str = "master") -> DataFrame:
    """Sessions that hold or await locks in ``database``, per snapshot, with who they are."""
    locks = entries(snapshot_details, "locks").filter(F.col("database_name") == database)
    count = lambda status: F.count(F.when(F.col("status") == status, 1))
    session = [*POLL, "session_id"]
    who = request_samples.groupBy(*session).agg(*[F.max(c).alias(c) for c in ("login_name", "host_name", "program_name")])
    held = locks.groupBy(*session, "database_name").agg(count("GRANT").alias("locks_held"), count("WAIT").alias("locks_awaited"))
    return held.join(who, session, "left")


def _attribute(name: str, value: str) -> Column:
    text = F.col(value).cast("string")
    for plain, escaped in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")):
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return F.coalesce(F.concat(F.lit(f' {name}="'), text, F.lit('"')), F.lit(""))


def _element(name: str, attributes: dict[str, str], content: Column | None = None) -> Column:
    start = F.concat(F.lit(f"<{name}"), *[_attribute(a, c) for a, c in attributes.items()])
    return F.concat(start, F.lit("/>")) if content is None else F.concat(start, F.lit(">"), content, F.lit(f"</{name}>"))


def _joined(sort_by: list[str], element: Column, around: str, only: Column | None = None) -> Column:
    """The elements of a group in the order of their attributes, inside one more element; empty if there are none."""
    row = F.struct(*sort_by, element.alias("element"))
    found = F.array_join(F.array_sort(F.collect_list(row if only is None else F.when(only, row)))["element"], "")
    return F.when(found != "", F.concat(F.lit(f"<{around}>"), found, F.lit(f"</{around}>"))).otherwise("")


def lock_documents(snapshot_details: DataFrame, catalog_objects: DataFrame, index_stats: DataFrame) -> DataFrame:
    """One XML document per request with all its locks: databases, their objects, and the kinds of lock on each.

    Locks are counted before anything is named or gathered, so a document grows with the kinds of lock on each
    object and not with their number. Objects that the catalog doesn't know are called ``(null)``.
    """
    page = F.regexp_extract("resource_description", r":(\d+)$", 1).try_cast("bigint")
    counted = entries(snapshot_details, "locks").groupBy(
        *REQUEST, "database_name", "resource_type", "entity_id", F.when(F.col("resource_type") == "PAGE", page_kind(page)).alias("page_type"), "mode", "status"
    ).agg(F.count("*").alias("locks"))
    newest = F.max(F.struct("collected_at", "object_id", "index_name"))
    indexes = index_stats.groupBy("server_id", F.col("partition_id").alias("entity_id")).agg(newest.alias("i"))
    indexes = indexes.select("server_id", "entity_id", F.lit(False).alias("is_object"), F.col("i.object_id").alias("indexed_id"), "i.index_name")
    placed = counted.withColumn("is_object", F.col("resource_type") == "OBJECT").join(indexes, ["server_id", "entity_id", "is_object"], "left")
    placed = placed.withColumn("object_id", F.when(F.col("is_object"), F.col("entity_id")).otherwise(F.col("indexed_id")))
    named = placed.join(objects_by_id(catalog_objects), ["server_id", "object_id"], "left")
    whole = F.col("resource_type") == "DATABASE"
    kinds = ["resource_type", "page_type", "index_name", "mode", "status"]
    levels = named.withColumns({"whole": whole, "object_name": F.when(~whole, F.coalesce("object_name", F.lit("(null)"))), "schema_name": F.when(~whole, F.col("schema_name"))})
    database, one_object = [*REQUEST, "database_name"], ["whole", "object_name", "schema_name"]
    levels = levels.groupBy(*database, *one_object, *kinds).agg(F.sum("locks").alias("locks"))

    counts = {"request_mode": "mode", "request_status": "status", "request_count": "locks"}
    lock = F.when(F.col("whole"), _element("Lock", counts)).otherwise(_element("Lock", {"resource_type": "resource_type", "page_type": "page_type", "index_name": "index_name"} | counts))
    per_object = levels.groupBy(*database, *one_object).agg(_joined(kinds, lock, "Locks").alias("locks"))
    whole_locks = F.coalesce(F.max(F.when(F.col("whole"), F.col("locks"))), F.lit(""))
    one = _element("Object", {"name": "object_name", "schema_name": "schema_name"}, F.col("locks"))
    per_database = per_object.groupBy(*database).agg(F.concat(whole_locks, _joined(["object_name", "schema_name"], one, "Objects", ~F.col("whole"))).alias("content"))
    databases = F.array_sort(F.collect_list(F.struct("database_name", _element("Database", {"name": "database_name"}, F.col("content")).alias("element"))))
    return per_database.groupBy(*REQUEST).agg(F.array_join(databases["element"], "").alias("locks"))


# ---------------------------------------------------------------- sessions

def session_context(snapshot_details: DataFrame, agent_jobs: DataFrame) -> DataFrame:
    """Settings of each request or idle session, the user tag it carries, and the agent job and step it runs.

    Applications put the end user's name at characters 20 to 39 of the session's context. Job steps show in the
    program name, where the job's id has the bytes of its first three groups reversed.
    """
    program = r"\(Job 0x([0-9A-Fa-f]{32}) : Step (\d+)\)"
    job = F.regexp_replace(F.upper(F.regexp_extract("program_name", program, 1)), "^(..)(..)(..)(..)(..)(..)(..)(..)(....)(.{12})$", "$4$3$2$1-$6$5-$8$7-$9-$10")
    names = agent_jobs.groupBy("server_id", F.upper("job_id").alias("job_id")).agg(F.max(F.rtrim("job_name")).alias("job_name"))
    level = F.get(F.array(*map(F.lit, ISOLATION_LEVELS)), F.col("isolation_level").cast("int"))
    return known_sessions(snapshot_details).withColumn("job_id", F.nullif(job, F.lit(""))).join(names, ["server_id", "job_id"], "left").select(
        *REQUEST, level.alias("isolation_level"), "quoted_identifier", "lock_timeout_ms", F.nullif(F.trim(F.substring("context_text", 20, 20)), F.lit("")).alias("user_tag"),
        "program_name", "job_id", "job_name", F.regexp_extract("program_name", program, 2).try_cast("int").alias("step_id"),
    )


def temp_consumers(snapshot_details: DataFrame, request_samples: DataFrame) -> DataFrame:
    """Running requests that hold space in the temp database, largest first within each snapshot, with who runs them."""
    left = lambda kind: (F.col(f"{kind}_pages_allocated") - F.col(f"{kind}_pages_freed")).alias(f"{kind}_pages")
    used = entries(snapshot_details, "session_details").filter("request_id >= 0 and (user_pages_allocated > 0 or internal_pages_allocated > 0)")
    who = request_samples.select(*REQUEST, "login_name", "host_name", "command", "started_at", "cpu_ms")
    return used.select(*REQUEST, left("user"), left("internal")).join(who, REQUEST).distinct().orderBy(
        *POLL, F.desc(F.col("user_pages") + F.col("internal_pages")), "session_id", "request_id"
    )


def readable_activity(request_samples: DataFrame) -> DataFrame:
    """The activity of each snapshot as people read it: elapsed labels, and figures with separators, aligned on the right.

    Idle sessions show only if they hold a transaction open. Widths are agreed within each snapshot, so one
    very large figure doesn't move the others' columns.
    """
    rows = distinct_rows(request_samples, POLL).filter(~((F.col("status") == "sleeping") & (F.coalesce("open_transactions", F.lit(0)) == 0)))
    snapshot = Window.partitionBy(*POLL)
    elapsed = F.when(F.col("elapsed_ms") >= 0, F.col("elapsed_ms"))
    digits = F.greatest(F.lit(2), F.max(F.length(int_div(elapsed, F.lit(86_400_000)).cast("string"))).over(snapshot))

    def figure(name: str) -> Column:
        text = F.format_number(name, 0)
        width = F.max(F.length(text)).over(snapshot)
        return F.lpad(text, width, " ").alias(name)

    return rows.select(
        *REQUEST, F.when(elapsed.isNotNull(), elapsed_label(elapsed, digits)).alias("elapsed"), "status", "login_name", "database_name", "wait_type",
        "blocking_session_id", figure("cpu_ms"), figure("reads"), figure("writes"),
    )


# ---------------------------------------------------------------- plans

def attach_plan_and_command(request_samples: DataFrame, snapshot_details: DataFrame, server_exports: DataFrame) -> DataFrame:
    """Each running request with its plan and the command it was sent as.

    The live plan comes first, then the cached plan of its statement, then that of its batch; ``plan_source`` says
    which. The command was read a moment later, so it counts only if it belongs to a request with the same start.
    """
    running = merge_copies(request_samples.filter(F.col("status") != "sleeping").select(*REQUEST, "started_at", "command", *STATEMENT), REQUEST)
    live = entries(snapshot_details, "request_plans")
    plans = live.groupBy(*REQUEST).agg(F.max("live_plan").alias("live_plan"))
    commands = live.groupBy(*REQUEST, "started_at").agg(F.max("outer_command").alias("outer_command"))
    cached = entries(server_exports, "cached_plans").groupBy("server_id", *STATEMENT).agg(F.max("plan").alias("plan"))
    whole = (F.col("statement_start_offset") == -1) & (F.col("statement_end_offset") == -1)
    batches = cached.filter(whole).select("server_id", "plan_handle", F.col("plan").alias("batch_plan"))
    found = (
        running.join(plans, REQUEST, "left").join(commands, [*REQUEST, "started_at"], "left")
        .join(cached.filter(~whole).withColumnRenamed("plan", "statement_plan"), ["server_id", *STATEMENT], "left")
        .join(batches, ["server_id", "plan_handle"], "left")
    )
    sources = ("live", "statement", "batch")
    return found.select(
        *REQUEST, "started_at", "command", *STATEMENT, F.coalesce(*[f"{s}_plan" for s in sources]).alias("query_plan"),
        F.coalesce(*[F.when(F.col(f"{s}_plan").isNotNull(), s) for s in sources]).alias("plan_source"), "outer_command",
    )


def run_task_wait_summary(spark: SparkSession, root: str) -> DataFrame:
    return task_wait_summary(read_any(spark, root, "tasks"))


def run_classify_wait_resources(spark: SparkSession, root: str) -> DataFrame:
    return classify_wait_resources(read_any(spark, root, "tasks"), read_table(spark, root, "db_file_sizes"))


def run_database_lock_holders(spark: SparkSession, root: str) -> DataFrame:
    return database_lock_holders(read_any(spark, root, "snapshot_details"), read_table(spark, root, "request_samples"))


def run_lock_documents(spark: SparkSession, root: str) -> DataFrame:
    return lock_documents(*[read_any(spark, root, t) for t in ("snapshot_details", "catalog_objects", "index_stats")])


def run_session_context(spark: SparkSession, root: str) -> DataFrame:
    return session_context(read_any(spark, root, "snapshot_details"), read_table(spark, root, "agent_jobs"))


def run_temp_consumers(spark: SparkSession, root: str) -> DataFrame:
    return temp_consumers(read_any(spark, root, "snapshot_details"), read_table(spark, root, "request_samples"))


def run_readable_activity(spark: SparkSession, root: str) -> DataFrame:
    return readable_activity(read_table(spark, root, "request_samples"))


def run_attach_plan_and_command(spark: SparkSession, root: str) -> DataFrame:
    return attach_plan_and_command(read_table(spark, root, "request_samples"), read_any(spark, root, "snapshot_details"), read_any(spark, root, "server_exports"))


# DuckDB statement of temp_consumers.
TEMP_CONSUMERS_SQL = """
WITH s AS (SELECT server_id, collected_at, unnest(session_details) AS s FROM snapshot_details)
SELECT DISTINCT r.server_id, r.collected_at, r.session_id, r.request_id,
  s.s.user_pages_allocated - s.s.user_pages_freed AS user_pages, s.s.internal_pages_allocated - s.s.internal_pages_freed AS internal_pages,
  r.login_name, r.host_name, r.command, r.started_at, r.cpu_ms
FROM s JOIN request_samples r ON r.server_id = s.server_id AND r.collected_at = s.collected_at AND r.session_id = s.s.session_id AND r.request_id = s.s.request_id
WHERE s.s.request_id >= 0 AND (s.s.user_pages_allocated > 0 OR s.s.internal_pages_allocated > 0)
"""

# DuckDB statement of readable_activity.
READABLE_ACTIVITY_SQL = """
WITH r AS (SELECT DISTINCT * FROM request_samples WHERE NOT (status = 'sleeping' AND coalesce(open_transactions, 0) = 0)),
t AS (
  SELECT *, CAST(CASE WHEN elapsed_ms >= 0 THEN elapsed_ms // 86400000 END AS VARCHAR) AS d,
    format('{:,}', cpu_ms) AS c, format('{:,}', reads) AS rd, format('{:,}', writes) AS w
  FROM r
)
SELECT server_id, collected_at, session_id, request_id,
  lpad(d, CAST(greatest(2, max(length(d)) OVER s) AS INTEGER), '0') || printf(' %02d:%02d:%02d.%03d',
    elapsed_ms // 3600000 % 24, elapsed_ms // 60000 % 60, elapsed_ms // 1000 % 60, elapsed_ms % 1000) AS elapsed,
  status, login_name, database_name, wait_type, blocking_session_id, lpad(c, CAST(max(length(c)) OVER s AS INTEGER), ' ') AS cpu_ms,
  lpad(rd, CAST(max(length(rd)) OVER s AS INTEGER), ' ') AS reads, lpad(w, CAST(max(length(w)) OVER s AS INTEGER), ' ') AS writes
FROM t WINDOW s AS (PARTITION BY server_id, collected_at)
"""

"""Reports over the nested exports: per-snapshot details, server polls and whole-server exports.

Each export holds lists of entries, such as the locks of a snapshot. A report explodes only the list
it needs, so Parquet reads no other, and counts exact repeats once. Objects and indexes are named through
the catalog, whose ids are unique on a server.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.numeric import int_div
from fleetlens.functions.timeexpr import diff_seconds
from fleetlens.operators.polls import latest_poll, merge_copies
from fleetlens.plans import counters, fileio
from fleetlens.plans.fleet import effective_max_workers
from fleetlens.plans.sessions import batch_texts
from fleetlens.plans.waitinfo import page_kind, scheduler_cpu_history
from fleetlens.sources.tables import read_any, read_table
from fleetlens.sources.xmlevents import deadlock_graphs

POLL = ["server_id", "collected_at"]
REQUEST = [*POLL, "session_id", "request_id"]
FIRST_USER_DATABASE = 5
BUILTIN_USERS = ("dbo", "guest", "INFORMATION_SCHEMA", "sys")

# Default-trace events: automatic shrinks, and object types whose changes are routine (statistics everywhere, tables and
# indexes in the temp database).
SHRINK_EVENT = "Data File Auto Shrink"
STATISTICS_TYPE = 21587
TEMP_DATABASE_ID = 2
TEMP_CHURN_TYPES = (8277, 22601)

# Largest value of an int column.
INT_LIMIT = 2**31 - 1


def entries(export: DataFrame, name: str) -> DataFrame:
    """Distinct entries of one list, with the server and, where the export has it, the time of the poll."""
    return export.select(*[c for c in POLL if c in export.columns], F.inline(name)).distinct()


def objects_by_id(catalog_objects: DataFrame) -> DataFrame:
    """Schema and name of each catalogued object."""
    named = merge_copies(catalog_objects.select("server_id", "object_id", "schema_name", "object_name"), ["server_id", "object_id"])
    return named.filter("object_id is not null")


def _entities(catalog_objects: DataFrame, index_stats: DataFrame) -> DataFrame:
    """Names of everything a lock can be on: objects by their id, indexes by their partition's."""
    objects = objects_by_id(catalog_objects)
    partitions = index_stats.groupBy("server_id", F.col("partition_id").alias("entity_id")).agg(F.max("object_id").alias("object_id"), F.max("index_name").alias("index_name"))
    indexes = partitions.join(objects, ["server_id", "object_id"]).select("server_id", F.lit(False).alias("is_object"), "entity_id", "schema_name", "object_name", "index_name")
    return objects.select("server_id", F.lit(True).alias("is_object"), F.col("object_id").alias("entity_id"), "schema_name", "object_name", F.lit(None).cast("string").alias("index_name")).union(indexes)


def lock_summary(snapshot_details: DataFrame, catalog_objects: DataFrame, index_stats: DataFrame) -> DataFrame:
    """Locks counted per request, database, object, index, resource type, page kind, mode and status.

    Locks are counted before they are named, as one request can hold very many. Names are null for
    locks on whole databases and for objects that the catalog doesn't know.
    """
    page = F.regexp_extract("resource_description", r"^\d+:(\d+)$", 1)
    kind = F.when((F.col("resource_type") == "PAGE") & (page != ""), page_kind(page.cast("bigint")))
    counted = entries(snapshot_details, "locks").groupBy(
        *REQUEST, "database_name", "resource_type", "entity_id", kind.alias("page_kind"), "mode", "status"
    ).agg(F.count("*").alias("locks")).withColumn("is_object", F.col("resource_type") == "OBJECT")
    names = ["schema_name", "object_name", "index_name"]
    return counted.join(_entities(catalog_objects, index_stats), ["server_id", "is_object", "entity_id"], "left").groupBy(
        *REQUEST, "database_name", *names, "resource_type", "page_kind", "mode", "status"
    ).agg(F.sum("locks").alias("locks"))


def blocked_objects(tasks: DataFrame, catalog_objects: DataFrame, index_stats: DataFrame) -> DataFrame:
    """Lock waits that another session causes, with the kind of lock and the object waited on."""
    text = F.col("resource_description")
    number = lambda key: F.try_to_number(F.nullif(F.regexp_extract(text, rf"\b{key}=(\d+)", 1), F.lit("")), F.lit("9" * 19)).cast("bigint")
    waits = merge_copies(tasks, [*POLL, "task_number"]).filter(F.col("wait_type").startswith("LCK") & (F.col("blocking_session_id") != F.col("session_id")))
    waits = waits.withColumns({
        "lock_type": F.regexp_extract(text, r"^\s*(\w+?)lock\b", 1),
        "is_object": text.contains("objid="),
        "entity_id": F.coalesce(number("objid"), number("hobtid")),
    })
    return waits.join(_entities(catalog_objects, index_stats), ["server_id", "is_object", "entity_id"], "left").select(
        *REQUEST, "task_number", "blocking_session_id", "wait_type", "wait_ms", "lock_type", "schema_name", "object_name", "index_name"
    )


def transaction_log_usage(snapshot_details: DataFrame) -> DataFrame:
    """Log written per request and database; transactions that began after the snapshot belong to the next one."""
    return entries(snapshot_details, "transactions").filter("began_at <= collected_at").groupBy(*REQUEST, "database_name").agg(
        F.sum("log_records").alias("log_records"),
        int_div(F.sum("log_bytes"), F.lit(1024)).alias("log_kb"),
        F.min("began_at").alias("earliest_began_at"),
        F.max(F.col("transaction_name") == "implicit_transaction").alias("is_implicit"),
    )


def known_sessions(snapshot_details: DataFrame) -> DataFrame:
    """Requests and idle sessions; the latter have no request id."""
    return entries(snapshot_details, "session_details").withColumn("request_id", F.when(F.col("request_id") >= 0, F.col("request_id")))


def session_temp_usage(snapshot_details: DataFrame) -> DataFrame:
    """Pages of the temp database that each request or idle session allocated and still holds (0 at least)."""
    allocated = F.col("user_pages_allocated") + F.col("internal_pages_allocated")
    held = allocated - F.col("user_pages_freed") - F.col("internal_pages_freed")
    return known_sessions(snapshot_details).select(*REQUEST, allocated.alias("allocated_pages"), F.greatest(held, F.lit(0)).alias("current_pages"))


def memory_grants(snapshot_details: DataFrame) -> DataFrame:
    """Query memory of each request that asked for some, with the limit of its pool; a request that waits has no grant yet."""
    return known_sessions(snapshot_details).filter("requested_kb is not null").select(
        *REQUEST, "requested_kb", "granted_kb", "used_kb", "peak_kb", F.col("granted_kb").isNull().alias("is_waiting"), "workload_group", "pool_name", "pool_max_kb"
    )


def session_cursors(snapshot_details: DataFrame, plan_cache_stats: DataFrame) -> DataFrame:
    """Open cursors of each session with their age in seconds, properties and, where the plan cache has it, text."""
    return entries(snapshot_details, "cursors").filter("is_open").join(batch_texts(plan_cache_stats), ["server_id", "sql_handle"], "left").select(
        *POLL, "session_id", "cursor_id", "cursor_name", "properties", "created_at",
        diff_seconds("created_at", "collected_at").alias("age_s"), "batch_text",
    )


def _file_io(server_polls: DataFrame, db_file_sizes: DataFrame) -> DataFrame:
    """File counters under the names that the file reports use."""
    names = db_file_sizes.groupBy("server_id", "database_id").agg(F.max_by("database_name", "collected_at").alias("database_name"))
    return entries(server_polls, "file_io").join(names, ["server_id", "database_id"], "left").select(
        *POLL, "database_id", "database_name", "file_id", F.col("reads").alias("num_reads"), F.col("writes").alias("num_writes"),
        F.col("read_stall_ms").alias("io_stall_read_ms"), F.col("write_stall_ms").alias("io_stall_write_ms"),
        (F.col("read_stall_ms") + F.col("write_stall_ms")).alias("io_stall_ms"),
    )


def index_usage(index_stats: DataFrame, catalog_objects: DataFrame) -> DataFrame:
    """Seeks, scans, lookups and updates of each index at its server's latest poll."""
    latest = merge_copies(latest_poll(index_stats), [*POLL, "partition_id"])
    return latest.join(objects_by_id(catalog_objects), ["server_id", "object_id"], "left").select(
        *POLL, "database_name", "schema_name", "object_name", "object_id", "index_id", "index_name", "partition_id", "seeks", "scans", "lookups", "updates"
    )


def schema_free_space(index_stats: DataFrame, catalog_objects: DataFrame) -> DataFrame:
    """Used and free MB of each schema's tables and indexes at the latest poll, and the free share of what they reserve."""
    latest = merge_copies(latest_poll(index_stats), [*POLL, "partition_id"])
    mb = lambda pages: F.round(pages / 128, 2)
    free = F.sum("reserved_pages") - F.sum("used_pages")
    return latest.join(objects_by_id(catalog_objects), ["server_id", "object_id"]).groupBy("server_id", "database_name", "schema_name").agg(
        mb(F.sum("used_pages")).alias("used_mb"), mb(free).alias("free_mb"),
        F.round(100 * free / F.nullif(F.sum("reserved_pages"), F.lit(0)), 2).alias("free_pct"),
    )


def largest_tables(index_stats: DataFrame, catalog_objects: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` tables of the fleet with the most reserved pages at their server's latest poll, with their rows.

    Rows are those of the table itself (its heap or clustered index); pages include all its indexes.
    """
    latest = merge_copies(latest_poll(index_stats), [*POLL, "partition_id"])
    sizes = latest.groupBy("server_id", "database_name", "object_id").agg(
        F.sum(F.when(F.col("index_id") <= 1, F.col("row_count"))).alias("row_count"), F.sum("reserved_pages").alias("reserved_pages"), F.sum("used_pages").alias("used_pages")
    )
    # Named after the choice, so only n rows are joined.
    top = sizes.orderBy(F.desc("reserved_pages"), "server_id", "object_id").limit(n)
    return top.join(objects_by_id(catalog_objects), ["server_id", "object_id"], "left").select(
        "server_id", "database_name", "schema_name", "object_name", "object_id", "row_count", "reserved_pages", "used_pages"
    ).orderBy(F.desc("reserved_pages"), "server_id", "object_id")


def identity_exhaustion(catalog_objects: DataFrame, index_stats: DataFrame, n: int = 10, advise_below: float = 20) -> DataFrame:
    """How many values each identity column has left below the int limit, as a percent of the table's rows.

    The ``n`` tables with the least left. A table without rows has no percent and comes last; a column below
    ``advise_below`` percent that isn't bigint yet should become so.
    """
    tables = merge_copies(catalog_objects.filter("identity_column is not null").select("server_id", "object_id", "database_name", "schema_name", "object_name", "identity_column", "identity_type", "identity_value"), ["server_id", "object_id"])
    latest = merge_copies(latest_poll(index_stats).filter("index_id <= 1"), [*POLL, "partition_id"])
    rows = latest.groupBy("server_id", "object_id").agg(F.sum("row_count").alias("row_count"))
    left = F.lit(INT_LIMIT).cast("decimal(20,0)") - F.coalesce("identity_value", F.lit(0))
    percent = F.try_divide(left * 100, F.col("row_count").cast("decimal(20,0)")).cast("double")
    found = tables.join(rows, ["server_id", "object_id"], "left").withColumns({"values_left": left, "pct_left": percent})
    advise = F.coalesce((F.col("pct_left") < advise_below) & (F.col("identity_type") != "bigint"), F.lit(False))
    return found.orderBy(F.asc_nulls_last("pct_left"), "server_id", "object_id").limit(n).select(
        "server_id", "database_name", "schema_name", "object_name", "identity_column", "identity_type", "identity_value", "row_count", "values_left", "pct_left", advise.alias("advise_bigint")
    )


def backup_due(server_polls: DataFrame, changed_pct: int = 50, log_bytes: int = 3_000_000, log_seconds: int = 3600) -> DataFrame:
    """Which databases need a full or a log backup, by their state at the server's latest poll.

    A full backup is due once ``changed_pct`` percent of the pages have changed since the last one. A log backup is
    due once the log since the last one has ``log_bytes`` or is ``log_seconds`` old; databases without log
    backups need none.
    """
    latest = latest_poll(entries(server_polls, "database_changes"))
    age = diff_seconds("last_log_backup_at", "collected_at")
    return latest.select(
        *POLL, "database_name", F.round(F.try_divide(100 * F.col("modified_pages"), F.col("allocated_pages")), 2).alias("changed_pct"), "log_bytes_since_backup", age.alias("log_age_s"),
        F.coalesce((F.col("allocated_pages") > 0) & (100 * F.col("modified_pages") >= changed_pct * F.col("allocated_pages")), F.lit(False)).alias("full_due"),
        F.coalesce((F.col("log_bytes_since_backup") >= log_bytes) | (age >= log_seconds), F.lit(False)).alias("log_due"),
    )


def deadlock_reports(server_polls: DataFrame) -> DataFrame:
    """One row per deadlock, newest first: time, graph, victims, and which sessions and resources were in it.

    A server's latest events are polled again and again; the same event counts once.
    """
    events = entries(server_polls, "xml_events").filter("event_name = 'xml_deadlock_report'").select("server_id", "event_xml").distinct()
    return deadlock_graphs(events, "event_xml").orderBy(F.desc("event_time"), "server_id", "graph")


def missing_indexes(server_exports: DataFrame, catalog_objects: DataFrame) -> DataFrame:
    """One row per column of each index that the server suggests, in the order it names them, with the column's role."""
    tagged = lambda role: F.transform(F.coalesce(f"{role}_columns", F.array().cast("array<string>")), lambda c: F.struct(c.alias("column_name"), F.lit(role).alias("role")))
    found = entries(server_exports, "missing_index_details").select(
        "server_id", "database_name", "object_id", "index_handle", "user_seeks", F.posexplode(F.concat(*map(tagged, ("equality", "inequality", "included")))).alias("position", "c")
    )
    return found.join(objects_by_id(catalog_objects), ["server_id", "object_id"], "left").select(
        "server_id", "database_name", "schema_name", "object_name", "index_handle", (F.col("position") + 1).alias("position"), "c.column_name", "c.role", "user_seeks"
    )


def statistics_freshness(server_exports: DataFrame, catalog_objects: DataFrame) -> DataFrame:
    """Last update, rows, sampled rows and steps of each table statistic; null if it was never updated."""
    return entries(server_exports, "table_stats").join(objects_by_id(catalog_objects), ["server_id", "object_id"], "left").select(
        "server_id", "database_name", "schema_name", "object_name", "stats_name", "updated_at", "row_count", "rows_sampled", "steps"
    )


def trace_change_digest(server_exports: DataFrame) -> DataFrame:
    """When each distinct schema change was first seen; statistics and the temp database's tables and indexes are left out."""
    temp = (F.col("database_id") == TEMP_DATABASE_ID) & F.col("object_type").isin(*TEMP_CHURN_TYPES)
    changes = entries(server_exports, "trace_events").filter(F.col("event_name").startswith("Object:") & (F.col("object_type") != STATISTICS_TYPE) & ~temp)
    return changes.groupBy("server_id", "database_name", "event_name", "object_type_name", "object_name", "login_name", "application_name").agg(F.min("started_at").alias("first_seen_at"))


def shrink_events(server_exports: DataFrame) -> DataFrame:
    """Data files that the server shrank by itself, newest first."""
    found = entries(server_exports, "trace_events").filter(F.col("event_name") == SHRINK_EVENT)
    return found.select("server_id", "started_at", "database_name", "login_name", "application_name").orderBy(F.desc("started_at"), "server_id", "database_name")


def routine_search(catalog_objects: DataFrame, pattern: str) -> DataFrame:
    """Stored procedures whose body matches a LIKE pattern, whatever the case; encrypted bodies never match."""
    procedures = merge_copies(catalog_objects.filter("object_type = 'P'"), ["server_id", "object_id"])
    return procedures.filter(F.col("definition").ilike(pattern)).select(
        "server_id", "database_name", F.concat_ws(".", "schema_name", "object_name").alias("routine_name"), "created_at", "modified_at", "definition"
    )


def _logins(server_exports: DataFrame, sid: str) -> DataFrame:
    found = entries(server_exports, "logins").groupBy("server_id", F.col("login_sid").alias(sid))
    return found.agg(F.max("login_name").alias("login_name"), F.max("default_database").alias("default_database"))


def user_role_report(server_exports: DataFrame) -> DataFrame:
    """Database users with access, one row for each role (public if they have none), with their login."""
    kind = F.when(F.col("account_type") == "S", "sql_user").when(F.col("account_type") == "U", "domain_user").when(F.col("account_type") == "G", "domain_group")
    users = entries(server_exports, "db_users").filter("has_access").withColumn("role_name", F.explode_outer("roles"))
    return users.join(_logins(server_exports, "user_sid"), ["server_id", "user_sid"], "left").select(
        "server_id", "database_name", "user_name", F.coalesce("role_name", F.lit("public")).alias("role_name"), kind.alias("account_kind"), "login_name", "default_database"
    )


def orphaned_users(server_exports: DataFrame) -> DataFrame:
    """Database users, other than built-in ones, whose security id no login of the server has."""
    users = entries(server_exports, "db_users").filter(~F.col("user_name").isin(*BUILTIN_USERS))
    return users.join(_logins(server_exports, "user_sid"), ["server_id", "user_sid"], "left_anti").select("server_id", "database_name", "user_name", "user_sid")


def ownership_audit(server_exports: DataFrame, grantor: str | None = None) -> DataFrame:
    """Who owns databases, jobs and endpoints, who is an administrator, and what ``grantor`` (or anyone) granted.

    ``finding`` tells which of the three a row is; an owner without a login has a null ``login_name``.
    """
    row = lambda finding, subject, detail: ["server_id", F.lit(finding).alias("finding"), F.col(subject).alias("subject"), "login_name", detail.alias("detail")]
    owners = entries(server_exports, "owned_assets").join(_logins(server_exports, "owner_sid"), ["server_id", "owner_sid"], "left")
    logins = entries(server_exports, "logins")
    grants = logins.select("server_id", "login_name", F.inline("grants"))
    grants = grants if grantor is None else grants.filter(F.col("grantor") == grantor)
    return (
        owners.select(row("owner", "asset_name", F.col("asset_kind")))
        .union(logins.filter(F.array_contains("server_roles", "sysadmin")).select(row("administrator", "login_name", F.lit("sysadmin"))))
        .union(grants.select(row("grant", "permission", F.concat_ws(" by ", "class_name", "grantor"))))
    )


def worker_saturation(server_polls: DataFrame, fleet_servers: DataFrame) -> DataFrame:
    """Worker threads in use and left at each poll, over the schedulers that are visible and online."""
    ceiling = effective_max_workers(F.col("max_workers"), F.col("cpu_count")).cast("bigint")
    limits = fleet_servers.groupBy("server_id").agg(F.max(F.struct("collected_at", ceiling.alias("ceiling")))["ceiling"].alias("ceiling"))
    used = entries(server_polls, "schedulers").filter("status = 'VISIBLE ONLINE'").groupBy(*POLL).agg(
        F.count("*").alias("cpus"), *[F.sum(c).alias(c) for c in ("active_workers", "runnable_tasks", "queued_work")]
    )
    return used.join(limits, "server_id", "left").select(
        *POLL, "cpus", "ceiling", "active_workers", (F.col("ceiling") - F.col("active_workers")).alias("free_workers"), "runnable_tasks", "queued_work"
    )


def database_settings_audit(server_polls: DataFrame, compatibility: int = 130, page_verify: str = "CHECKSUM") -> DataFrame:
    """One row per user database and setting that isn't as wanted at the server's latest poll of settings."""

    def rule(name: str, fails: Column, found: str) -> Column:
        return F.struct(F.lit(name).alias("rule"), F.col(found).cast("string").alias("found"), fails.alias("fails"))

    rules = F.array(
        rule("compatibility", F.col("compatibility_level") != compatibility, "compatibility_level"),
        rule("page_verify", F.upper("page_verify") != page_verify.upper(), "page_verify"),
        rule("read_only", F.col("is_read_only"), "is_read_only"),
    )
    latest = latest_poll(entries(server_polls, "database_settings")).filter(F.col("database_id") >= FIRST_USER_DATABASE)
    return latest.select("server_id", "database_id", "database_name", "log_reuse_wait", F.inline(rules)).filter("fails").select(
        "server_id", "database_id", "database_name", "rule", "found", "log_reuse_wait"
    )


def run_lock_summary(spark: SparkSession, root: str) -> DataFrame:
    return lock_summary(*[read_any(spark, root, t) for t in ("snapshot_details", "catalog_objects", "index_stats")])


def run_blocked_objects(spark: SparkSession, root: str) -> DataFrame:
    return blocked_objects(*[read_any(spark, root, t) for t in ("tasks", "catalog_objects", "index_stats")])


def run_transaction_log_usage(spark: SparkSession, root: str) -> DataFrame:
    return transaction_log_usage(read_any(spark, root, "snapshot_details"))


def run_session_temp_usage(spark: SparkSession, root: str) -> DataFrame:
    return session_temp_usage(read_any(spark, root, "snapshot_details"))


def run_memory_grants(spark: SparkSession, root: str) -> DataFrame:
    return memory_grants(read_any(spark, root, "snapshot_details"))


def run_session_cursors(spark: SparkSession, root: str) -> DataFrame:
    return session_cursors(read_any(spark, root, "snapshot_details"), read_table(spark, root, "plan_cache_stats"))


def run_io_stall_deltas(spark: SparkSession, root: str) -> DataFrame:
    return fileio.io_stall_deltas(_file_io(read_any(spark, root, "server_polls"), read_table(spark, root, "db_file_sizes")))


def run_io_latency(spark: SparkSession, root: str) -> DataFrame:
    files = read_table(spark, root, "db_file_sizes")
    return fileio.io_latency(_file_io(read_any(spark, root, "server_polls"), files), files)


def run_memory_counters(spark: SparkSession, root: str) -> DataFrame:
    return counters.memory_counters(entries(read_any(spark, root, "server_polls"), "perf_counters").withColumnRenamed("value", "cntr_value"))


def run_index_usage(spark: SparkSession, root: str) -> DataFrame:
    return index_usage(read_any(spark, root, "index_stats"), read_any(spark, root, "catalog_objects"))


def run_schema_free_space(spark: SparkSession, root: str) -> DataFrame:
    return schema_free_space(read_any(spark, root, "index_stats"), read_any(spark, root, "catalog_objects"))


def run_largest_tables(spark: SparkSession, root: str) -> DataFrame:
    return largest_tables(read_any(spark, root, "index_stats"), read_any(spark, root, "catalog_objects"))


def run_identity_exhaustion(spark: SparkSession, root: str) -> DataFrame:
    return identity_exhaustion(read_any(spark, root, "catalog_objects"), read_any(spark, root, "index_stats"))


def run_backup_due(spark: SparkSession, root: str) -> DataFrame:
    return backup_due(read_any(spark, root, "server_polls"))


def run_deadlock_reports(spark: SparkSession, root: str) -> DataFrame:
    return deadlock_reports(read_any(spark, root, "server_polls"))


def run_missing_indexes(spark: SparkSession, root: str) -> DataFrame:
    return missing_indexes(read_any(spark, root, "server_exports"), read_any(spark, root, "catalog_objects"))


def run_statistics_freshness(spark: SparkSession, root: str) -> DataFrame:
    return statistics_freshness(read_any(spark, root, "server_exports"), read_any(spark, root, "catalog_objects"))


def run_trace_change_digest(spark: SparkSession, root: str) -> DataFrame:
    return trace_change_digest(read_any(spark, root, "server_exports"))


def run_user_role_report(spark: SparkSession, root: str) -> DataFrame:
    return user_role_report(read_any(spark, root, "server_exports"))


def run_orphaned_users(spark: SparkSession, root: str) -> DataFrame:
    return orphaned_users(read_any(spark, root, "server_exports"))


def run_ownership_audit(spark: SparkSession, root: str) -> DataFrame:
    return ownership_audit(read_any(spark, root, "server_exports"))


def run_worker_saturation(spark: SparkSession, root: str) -> DataFrame:
    return worker_saturation(read_any(spark, root, "server_polls"), read_table(spark, root, "fleet_servers"))


def run_database_settings_audit(spark: SparkSession, root: str) -> DataFrame:
    return database_settings_audit(read_any(spark, root, "server_polls"))


def run_shrink_events(spark: SparkSession, root: str) -> DataFrame:
    return shrink_events(read_any(spark, root, "server_exports"))


def run_routine_search(spark: SparkSession, root: str) -> DataFrame:
    return routine_search(read_any(spark, root, "catalog_objects"), "%update%")


def run_cpu_history(spark: SparkSession, root: str) -> DataFrame:
    records = entries(read_any(spark, root, "server_polls"), "ring_buffers")
    return scheduler_cpu_history(records.withColumnRenamed("record_ticks", "timestamp").drop("record_id"))

"""Shred XML event buffers exported from the server into typed rows.

The server keeps recent events as XML: a ring-buffer target holds many ``<event>``
elements (deadlock reports among them), and each scheduler-monitor record is a small
``<Record>`` document with CPU figures. Exports carry that XML as text columns. These
readers parse it with ``from_xml`` under a fixed schema, one row per event, entirely
in generated code; a missing element gives null (never 0) and malformed text gives
null rather than failing the job. Parsing is per row, so it scales with the input
partitions and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Ring-buffer target: events with their name, time attribute and named data values.
# A data value typed as text keeps its inner XML (such as a whole deadlock graph).
RING_BUFFER_SCHEMA = (
    "event array<struct<_name string, _timestamp string, "
    "data array<struct<_name string, value string>>>>"
)

# Scheduler-monitor record: its id and the system idle and database process CPU percents.
SCHEDULER_RECORD_SCHEMA = (
    "_id bigint, SchedulerMonitorEvent struct<SystemHealth struct<SystemIdle int, ProcessUtilization int>>"
)

# Deadlock graph: victims, processes with their sessions, and for each kind of lock who owns it and who waits.
_PROCESSES = "array<struct<_id string, _mode string>>"
_LOCKED = f"array<struct<_objectname string, `owner-list` struct<owner {_PROCESSES}>, `waiter-list` struct<waiter {_PROCESSES}>>>"
LOCK_ELEMENTS = ("keylock", "pagelock", "ridlock", "objectlock")
DEADLOCK_SCHEMA = (
    "`victim-list` struct<victimProcess array<struct<_id string>>>, "
    "`process-list` struct<process array<struct<_id string, _spid bigint>>>, "
    f"`resource-list` struct<{', '.join(f'{kind} {_LOCKED}' for kind in LOCK_ELEMENTS)}>"
)

_ISO_TIME = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]"


def iso_time(text: Column) -> Column:
    """Zone-less time of an ISO-8601 text such as ``2024-03-01T10:00:00.123Z``; null if unreadable."""
    bare = F.regexp_replace(text, r"(Z|[+-]\d\d:\d\d)$", "")
    return F.try_to_timestamp(bare, F.lit(_ISO_TIME)).cast("timestamp_ntz")


def _data_value(data: Column, name: str) -> Column:
    return F.get(F.filter(data, lambda d: d["_name"] == name), 0)["value"]


def ring_buffer_events(df: DataFrame, xml_col: str = "target_data", event_name: str | None = None) -> DataFrame:
    """One row per ``<event>`` of each ring-buffer document, keeping the other columns.

    Adds ``event_name``, ``event_time`` (a data value named ``timestamp`` when present,
    else the event's ``timestamp`` attribute) and ``event_data``, the event's data
    values by name. Documents with no events, or that do not parse, give no rows.
    """
    keep = [c for c in df.columns if c != xml_col]
    events = df.select(*keep, F.explode(F.from_xml(F.col(xml_col), RING_BUFFER_SCHEMA)["event"]).alias("_e"))
    if event_name is not None:
        events = events.filter(F.col("_e._name") == event_name)
    data = F.col("_e.data")
    return events.select(
        *keep,
        F.col("_e._name").alias("event_name"),
        iso_time(F.coalesce(_data_value(data, "timestamp"), F.col("_e._timestamp"))).alias("event_time"),
        F.map_from_entries(
            F.transform(F.filter(data, lambda d: d["_name"].isNotNull()), lambda d: F.struct(d["_name"], d["value"]))
        ).alias("event_data"),
    )


def deadlock_graphs(df: DataFrame, xml_col: str) -> DataFrame:
    """The deadlock in each event document: one row per row of ``df``, whose other columns stay.

    Adds ``event_time``, ``graph`` (the deadlock graph as XML text), the sessions of the victims and of every process,
    the locked objects, and ``edges``: which session owns or waits for a lock of which kind on which object. Text that
    is no deadlock event gives nulls and empty lists.
    """
    event = F.from_xml(F.col(xml_col), EVENT_FILE_SCHEMA)
    keep = [c for c in df.columns if c != xml_col]
    found = df.select(*keep, iso_time(event["_timestamp"]).alias("event_time"), _data_value(event["data"], "xml_report").alias("graph"))
    parsed = found.withColumn("_g", F.from_xml("graph", DEADLOCK_SCHEMA))
    none = lambda kind: F.array().cast(kind)
    processes = F.coalesce(F.col("_g.process-list.process"), none("array<struct<_id: string, _spid: bigint>>"))
    victims = F.coalesce(F.col("_g.victim-list.victimProcess"), none("array<struct<_id: string>>"))

    def session_of(process: Column) -> Column:
        return F.get(F.filter(processes, lambda p: p["_id"] == process), F.lit(0))["_spid"]

    def edges_of(kind: str) -> Column:
        def of_lock(lock: Column) -> Column:
            sides = [("owns", lock["owner-list"]["owner"]), ("waits", lock["waiter-list"]["waiter"])]
            edge = lambda relation: lambda p: F.struct(
                session_of(p["_id"]).alias("session_id"), F.lit(relation).alias("relation"), p["_mode"].alias("mode"), F.lit(kind).alias("lock_type"), lock["_objectname"].alias("object_name"))
            return F.concat(*[F.transform(F.coalesce(who, none("array<struct<_id: string, _mode: string>>")), edge(relation)) for relation, who in sides])

        return F.coalesce(F.flatten(F.transform(F.col(f"_g.resource-list.{kind}"), of_lock)), none("array<struct<session_id: bigint, relation: string, mode: string, lock_type: string, object_name: string>>"))

    objects = F.concat(*[F.coalesce(F.transform(F.col(f"_g.resource-list.{kind}"), lambda r: r["_objectname"]), none("array<string>")) for kind in LOCK_ELEMENTS])
    return parsed.select(
        *keep, "event_time", "graph", F.transform(victims, lambda v: session_of(v["_id"])).alias("victim_session_ids"),
        F.transform(processes, lambda p: p["_spid"]).alias("session_ids"), F.array_distinct(objects).alias("object_names"), F.concat(*map(edges_of, LOCK_ELEMENTS)).alias("edges"),
    )


def scheduler_monitor_records(df: DataFrame, xml_col: str = "record") -> DataFrame:
    """Typed scheduler-monitor records: ``record_id``, ``system_idle_pct``, ``process_pct``.

    Other columns are kept. Records without a system-health part, or that do not
    parse, are dropped; a missing figure stays null.
    """
    keep = [c for c in df.columns if c != xml_col]
    rec = F.from_xml(F.col(xml_col), SCHEDULER_RECORD_SCHEMA)
    health = rec["SchedulerMonitorEvent"]["SystemHealth"]
    return (
        df.select(*keep, rec["_id"].alias("record_id"), health.alias("_h"))
        .filter(F.col("_h").isNotNull())
        .select(*keep, "record_id", F.col("_h.SystemIdle").alias("system_idle_pct"),
                F.col("_h.ProcessUtilization").alias("process_pct"))
    )


# One ``<event>`` element of an event file: name, time attribute and named data values.
EVENT_FILE_SCHEMA = "_name string, _timestamp string, data array<struct<_name string, value string>>"


def read_event_files(spark: SparkSession, path: str) -> DataFrame:
    """Events saved as XML files (one ``<event>`` element per event), one row per event.

    The XML source splits the files on ``<event>`` elements, so large files are read
    in parallel. Columns match ``ring_buffer_events``: ``event_name``, ``event_time``
    and ``event_data``, plus ``file`` (the file each event came from).
    """
    raw = (
        spark.read.format("xml").option("rowTag", "event").option("valueTag", "value")
        .schema(EVENT_FILE_SCHEMA).load(path)
    )
    data = F.col("data")
    return raw.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_name").alias("event_name"),
        iso_time(F.coalesce(_data_value(data, "timestamp"), F.col("_timestamp"))).alias("event_time"),
        F.map_from_entries(
            F.transform(F.filter(data, lambda d: d["_name"].isNotNull()), lambda d: F.struct(d["_name"], d["value"]))
        ).alias("event_data"),
    )

"""Meaning of wait types and page numbers, and CPU history from scheduler records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.topk import top_n_per_group
from fleetlens.sources.xmlevents import scheduler_monitor_records

# Wait types of intra-query parallelism; they say a query runs in parallel, not what it waits on.
PARALLELISM_WAITS = ("CXPACKET", "CXCONSUMER", "CXSYNC_PORT", "CXSYNC_CONSUMER")


def wait_class(wait_type: Column) -> Column:
    """Family of a wait type: lock, page_io, page_latch, latch, parallelism, network, log, memory, backup, other."""
    w = F.upper(wait_type)
    return (
        F.when(wait_type.isNull(), F.lit(None).cast("string"))
        .when(w.startswith("LCK_M_"), "lock")
        .when(w.startswith("PAGEIOLATCH_"), "page_io")
        .when(w.startswith("PAGELATCH_"), "page_latch")
        .when(w.startswith("LATCH_"), "latch")
        .when(w.isin(*PARALLELISM_WAITS), "parallelism")
        .when(w.isin("ASYNC_NETWORK_IO", "OLEDB"), "network")
        .when(w.isin("WRITELOG", "LOGBUFFER", "LOG_RATE_GOVERNOR"), "log")
        .when(w.isin("RESOURCE_SEMAPHORE", "RESOURCE_SEMAPHORE_QUERY_COMPILE", "CMEMTHREAD"), "memory")
        .when(w.startswith("BACKUP"), "backup")
        .otherwise("other")
    )


def page_kind(page_id: Column) -> Column:
    """Allocation-page kind of a data-file page number, first match wins.

    PFS pages are page 1 and every 8088th page; GAM page 2 and every 511232nd; SGAM
    page 3 and the page after each GAM; DCM and BCM pages sit 6 and 7 pages after
    each GAM interval start. Anything else is an ordinary page, shown as ``*``.
    """
    p = page_id.cast("bigint")
    return (
        F.when(p.isNull(), F.lit(None).cast("string"))
        .when((p == 1) | (p % 8088 == 0), "PFS")
        .when((p == 2) | (p % 511232 == 0), "GAM")
        .when((p == 3) | ((p - 1) % 511232 == 0), "SGAM")
        .when((p - 6) % 511232 == 0, "DCM")
        .when((p - 7) % 511232 == 0, "BCM")
        .otherwise("*")
    )


def scheduler_cpu_records(ring_buffers: DataFrame) -> DataFrame:
    """Database, idle and other CPU percent of every scheduler-monitor record.

    ``ring_buffers`` is an export of the server's scheduler-monitor ring buffer: per
    poll (``server_id``, ``collected_at``) the server's millisecond tick counter
    ``ms_ticks``, and per record its tick ``timestamp`` and ``record`` XML. A record
    happened ``ms_ticks - timestamp`` ms before its poll. Consecutive polls overlap,
    so each record is kept once per server, as seen by its latest poll (a grouped
    ``max_by``, combined map-side). Record ids start anew after a restart, so the tick is
    part of a record's key. ``other_pct`` is CPU used outside the database:
    ``100 - idle - database``.
    """
    recs = scheduler_monitor_records(ring_buffers.select("server_id", "collected_at", "ms_ticks", "timestamp", "record"))
    at = F.timestamp_add("MILLISECOND", F.col("timestamp") - F.col("ms_ticks"), F.col("collected_at"))
    fig = F.struct(at.alias("record_time"), "system_idle_pct", "process_pct")
    once = recs.groupBy("server_id", "record_id", "timestamp").agg(F.max_by(fig, "collected_at").alias("_r"))
    return once.select(
        "server_id", "record_id", "_r.record_time",
        F.col("_r.process_pct").alias("database_pct"),
        F.col("_r.system_idle_pct").alias("idle_pct"),
        (F.lit(100) - F.col("_r.system_idle_pct") - F.col("_r.process_pct")).alias("other_pct"),
    )


def scheduler_cpu_history(ring_buffers: DataFrame, n: int = 60) -> DataFrame:
    """The latest ``n`` records per server of ``scheduler_cpu_records``, ranked by time."""
    newest_first = [F.col("record_time").desc(), F.col("record_id").desc()]
    return top_n_per_group(scheduler_cpu_records(ring_buffers), ["server_id"], newest_first, n).select(
        "server_id", "rank", "record_id", "record_time", "database_pct", "idle_pct", "other_pct"
    )

"""Rows that come late, in a later load or at a great depth still count. All rows are made up for the tests."""

import datetime as dt

from fleetlens.plans import ingest, relational, sessions, workload
from fleetlens.sources.tables import SCHEMAS
from fleetlens.streaming import jobs
from fleetlens.streaming.sources import stream_table

DAY = dt.datetime(2024, 3, 1)


def rows_of(spark, table, rows):
    """Full rows of a table from dictionaries of the columns that matter."""
    schema = SCHEMAS[table]
    schema = spark.createDataFrame([], schema).schema if isinstance(schema, str) else schema
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def order_column(df):
    return "log_date" if "log_date" in df.columns else "collected_at"


def test_late_alerts_digests_and_operations_are_kept(spark, tmp_path):
    days = [20, 3, 28, 1, 15]
    at = [DAY + dt.timedelta(days=d) for d in days]
    lines = rows_of(spark, "errorlog_lines", [{"server_id": 1, "log_number": n, "log_date": t, "process_info": "spid9", "text": "Error: 824, Severity: 24, State: 2."} for t in at for n in (0, 1)])
    health = rows_of(spark, "replica_health", [{"server_id": 1, "collected_at": t, "replica_server": "r", "database_name": "d", "send_queue_kb": 100, "redo_queue_kb": 5} for t in at])
    samples = rows_of(spark, "request_samples", [{"server_id": 1, "session_id": 60, "collected_at": t, "started_at": t, "command": "BACKUP DATABASE", "percent_complete": 5.0} for t in at])
    root = str(tmp_path)
    for k, t in enumerate(at):
        for name, df in (("errorlog_lines", lines), ("replica_health", health), ("request_samples", samples)):
            df.where(df[order_column(df)] == t).coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")
        # Each load starts anew from its checkpoint, and the second of them brings nothing new.
        for _ in range(2 if k == 1 else 1):
            stream = jobs.alerts_stream(stream_table(spark, root, "errorlog_lines"), stream_table(spark, root, "replica_health"), jobs.alert_rules(spark))
            jobs._finish(jobs.start_alerts(stream, f"{root}/alerts"))
            jobs._finish(jobs.start_log_digest(stream_table(spark, root, "errorlog_lines"), f"{root}/digest"))
    found = spark.read.schema(jobs.ALERT_SCHEMA).parquet(f"{root}/alerts/table").select(*jobs.ALERT_COLUMNS)
    want = jobs.alerts(lines, health, jobs.alert_rules(spark))
    assert sorted(map(str, found.collect())) == sorted(map(str, want.collect())) and want.count() == 15
    digest = spark.read.schema(jobs.DIGEST_SCHEMA).parquet(f"{root}/digest/digest")
    assert sorted((r.day.day, r.occurrences) for r in digest.collect()) == sorted((t.day, 2) for t in at)
    assert jobs.run_stream_operation_progress(spark, root).count() == 5


def test_two_loads_equal_one(spark, tmp_path):
    servers = rows_of(spark, "fleet_servers", [{"server_id": 1, "collected_at": DAY + dt.timedelta(days=d), "server_name": "A", "started_at": DAY - dt.timedelta(days=s), "cpu_count": 4, "max_workers": 0} for d, s in ((0, 9), (1, 5), (2, 5))])
    path = str(tmp_path / "servers")
    for day in (0, 1, 2):
        out = ingest.upsert_server_inventory(spark, servers.where(servers["collected_at"] == DAY + dt.timedelta(days=day)), path).collect()
    assert out[0].restarts == 1
    waits = rows_of(spark, "wait_counters", [{"server_id": 1, "collected_at": DAY, "wait_type": "LOCK", "waiting_tasks": n, "wait_ms": n, "signal_wait_ms": 0, "max_wait_ms": 0} for n in (5, 9)])
    for n in (9, 5):
        waits.where(f"wait_ms = {n}").write.parquet(f"{tmp_path}/in{n}")
        history = ingest.ingest_wait_counters(spark, f"{tmp_path}/in{n}", f"{tmp_path}/history", f"{tmp_path}/bad")
    assert [r.wait_ms for r in history.collect()] == [9]
    assert [r.wait_ms for r in spark.read.parquet(f"{tmp_path}/bad").collect()] == [5]


def test_reports_by_hand(spark):
    stats = rows_of(spark, "plan_cache_stats", [{"server_id": 1, "collected_at": DAY, "sql_handle": h, "plan_handle": h, "statement_start_offset": 0, "statement_end_offset": -1, "executions": 1, "total_cpu_us": us} for h, us in (("a", 5001), ("b", 5900))])
    assert [r.sql_handle for r in workload.top_queries_total_cpu(stats).orderBy("rank").collect()] == ["b", "a"]
    at = lambda k: DAY + dt.timedelta(minutes=15 * k)
    used = [(0, 1, 600_000), (1, 1, 2_400_000), (2, 1, 2_400_000), (2, 2, 900_000)]
    samples = rows_of(spark, "request_samples", [{"server_id": 1, "collected_at": at(k), "session_id": 60, "request_id": q, "started_at": DAY, "status": "running", "wait_type": "PAGELATCH_SH", "wait_ms": q, "cpu_ms": ms} for k, q, ms in used])
    assert sessions.top_wait(samples).count() == 4
    assert [r.cpu_ms for r in sessions.active_requests(samples).collect()] == [600_000, 2_400_000, 2_400_000, 900_000]
    part = spark.createDataFrame([(1, None), (2, "x")], "p_partkey long, p_name string")
    lines = spark.createDataFrame([(1,), (3,)], "l_partkey long")
    assert {r.p_partkey: r.status for r in relational.part_order_coverage(part, lines).collect()} == {1: "shipped", 2: "never shipped", 3: "unknown part"}

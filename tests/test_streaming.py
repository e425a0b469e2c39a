import os

import pytest
from pyspark.sql import functions as F

from fleetlens.plans import logs, waits
from fleetlens.sources import read_table
from fleetlens.sources.tables import SCHEMAS
from fleetlens.streaming import jobs
from tests.oracle import assert_matches


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _split_by_time(spark, root, table, ts, folder, parts=6):
    """Write a table as ``parts`` files in time order, as an exporter would deliver them."""
    df = read_table(spark, root, table)
    bounds = df.select(F.min(ts).alias("lo"), F.max(ts).alias("hi")).first()
    span = (bounds.hi - bounds.lo) / parts
    files = []
    for i in range(parts):
        lo = bounds.lo + span * i
        hi = bounds.lo + span * (i + 1)
        cond = (F.col(ts) >= lo) & ((F.col(ts) < hi) if i < parts - 1 else F.lit(True))
        if i == 0:
            cond = cond | F.col(ts).isNull()
        path = os.path.join(folder, f"part{i}")
        df.filter(cond).coalesce(1).write.parquet(path)
        files.append(path)
    return files


def _feed(spark, files, landing):
    """Move prepared files into the landing folder the stream reads."""
    os.makedirs(landing, exist_ok=True)
    for f in files:
        for name in os.listdir(f):
            if name.endswith(".parquet"):
                os.link(os.path.join(f, name), os.path.join(landing, f"{os.path.basename(f)}-{name}"))


@pytest.mark.parametrize("table,ts", [("request_samples", "collected_at"), ("wait_counters", "collected_at"),
                                      ("errorlog_lines", "log_date")])
def test_restart_gives_batch_result(spark, sf001, tmp_path, table, ts):
    files = _split_by_time(spark, sf001, table, ts, str(tmp_path / "prep"))
    landing = str(tmp_path / "landing")
    out = str(tmp_path / "out")

    def run():
        stream = spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", 1).parquet(landing)
        if table == "request_samples":
            jobs._finish(jobs.start_snapshot_ingest(stream, f"{out}/table", f"{out}/ck"))
            return spark.read.schema(SCHEMAS[table]).parquet(f"{out}/table")
        if table == "wait_counters":
            jobs._finish(jobs.start_counter_deltas(stream, f"{out}/table", f"{out}/ck"))
            return spark.read.parquet(f"{out}/table")
        jobs._finish(jobs.start_log_digest(stream, out))
        return spark.read.schema(jobs.DIGEST_SCHEMA).parquet(f"{out}/digest").select(*jobs.DIGEST_COLUMNS)

    _feed(spark, files[:3], landing)
    run()
    _feed(spark, files[3:], landing)
    final = run()
    again = run()
    if table == "request_samples":
        expected = read_table(spark, sf001, table).distinct()
    elif table == "wait_counters":
        expected = waits.run_wait_deltas(spark, sf001)
    else:
        expected = logs.run_log_digest(spark, sf001)
    _same(final, expected)
    _same(again, expected)


def test_alerts_stream_matches_sql(spark, sf001):
    assert_matches(jobs.run_stream_alerts(spark, sf001), sf001, jobs.STREAM_ALERTS_SQL)


def test_job_progress_stream_matches_sql(spark, sf001):
    assert_matches(jobs.run_stream_job_progress(spark, sf001), sf001, jobs.STREAM_JOB_PROGRESS_SQL)


def test_operation_progress_stream_matches_sql(spark, sf001):
    assert_matches(jobs.run_stream_operation_progress(spark, sf001), sf001, jobs.STREAM_OPERATION_PROGRESS_SQL)


def test_counter_deltas_stream_on_odd_rows(spark, odd):
    _same(jobs.run_stream_counter_deltas(spark, odd), waits.run_wait_deltas(spark, odd))


def test_io_stall_stream_restart_gives_batch_result(spark, tmp_path):
    import datetime as dt
    import random

    from fleetlens.plans import fileio

    rng = random.Random(23)
    t0 = dt.datetime(2024, 3, 1)
    rows = []
    for server in (1, 2):
        for db, f in ((5, 1), (5, 2), (6, 1)):
            c = [0, 0, 0]
            for i in range(8):
                if server == 2 and i == 4:
                    c = [0, 0, 0]  # the server restarted: counters start over
                c = [v + rng.randrange(0, 500) for v in c]
                t = t0 + dt.timedelta(hours=3 * i)
                rows.append((server, t, db, f"db{db}", f, 10 * i, 0, c[0], 5 * i, 0, c[1], c[0] + c[1]))
    rows.append(rows[3])  # an exported copy
    twin = list(rows[5])
    twin[7] += 1  # the same file and time exported again with other counters
    rows.append(tuple(twin))
    rows.append((1, t0 + dt.timedelta(hours=30), 5, "db5", 1, None, None, None, None, None, None, None))
    batch_in = spark.createDataFrame(rows, SCHEMAS["file_io"])
    landing, prep = str(tmp_path / "landing"), tmp_path / "prep"
    files = []
    for i in range(4):
        lo, hi = t0 + dt.timedelta(hours=9 * i), t0 + dt.timedelta(hours=9 * (i + 1))
        part = batch_in.filter((F.col("collected_at") >= lo) & ((F.col("collected_at") < hi) | F.lit(i == 3)))
        path = str(prep / f"part{i}")
        part.coalesce(1).write.parquet(path)
        files.append(path)
    out = str(tmp_path / "out")

    def run():
        stream = spark.readStream.schema(SCHEMAS["file_io"]).option("maxFilesPerTrigger", 1).parquet(landing)
        jobs._finish(jobs.start_io_stall_deltas(stream, f"{out}/table", f"{out}/ck"))
        return spark.read.parquet(f"{out}/table")

    _feed(spark, files[:2], landing)
    run()
    _feed(spark, files[2:], landing)
    final = run()
    expected = fileio.io_stall_deltas(batch_in)
    _same(final.select(*expected.columns), expected)
    assert final.filter("was_reset").count() > 0


def test_session_delta_stream_restart_gives_batch_result(spark, sf001, tmp_path):
    from fleetlens.plans import sessions

    files = _split_by_time(spark, sf001, "request_samples", "collected_at", str(tmp_path / "prep"))
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")

    def run():
        stream = spark.readStream.schema(SCHEMAS["request_samples"]).option("maxFilesPerTrigger", 1).parquet(landing)
        jobs._finish(jobs.start_session_deltas(stream, f"{out}/table", f"{out}/ck"))
        return spark.read.parquet(f"{out}/table")

    _feed(spark, files[:3], landing)
    run()
    _feed(spark, files[3:], landing)
    final = run()
    _same(final, sessions.run_session_deltas(spark, sf001))


@pytest.mark.parametrize("table", ["wait_counters", "request_samples"])
def test_servers_that_deliver_one_after_the_other_lose_nothing(spark, sf001, tmp_path, table):
    """Four servers in four files, each with its whole history in time order, and a restart after two."""
    from fleetlens.plans import sessions

    df = read_table(spark, sf001, table)
    servers = sorted(r[0] for r in df.select("server_id").distinct().collect())
    groups = [servers[i::4] for i in range(4)] if len(servers) >= 4 else [[s] for s in servers]
    files = []
    for i, group in enumerate(groups):
        # The later a server comes, the older its polls are.
        shifted = df.filter(F.col("server_id").isin(group)).withColumn("collected_at", F.timestamp_add("DAY", F.lit(-40 * i), F.col("collected_at")))
        shifted.coalesce(1).write.parquet(str(tmp_path / f"part{i}"))
        files.append(str(tmp_path / f"part{i}"))
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    start, batch = (jobs.start_counter_deltas, waits.wait_deltas) if table == "wait_counters" else (jobs.start_session_deltas, sessions.session_deltas)

    def run():
        stream = spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", 1).parquet(landing)
        jobs._finish(start(stream, f"{out}/table", f"{out}/ck"))
        return spark.read.parquet(f"{out}/table")

    _feed(spark, files[:2], landing)
    run()
    _feed(spark, files[2:], landing)
    _same(run(), batch(spark.read.parquet(*files)))


def test_session_delta_stream_on_odd_rows(spark, odd):
    from fleetlens.plans import sessions

    _same(jobs.run_stream_session_deltas(spark, odd), sessions.run_session_deltas(spark, odd))


@pytest.mark.parametrize("table", ["request_samples", "wait_counters"])
def test_files_delivered_twice_count_once(spark, sf001, tmp_path, table):
    files = _split_by_time(spark, sf001, table, "collected_at", str(tmp_path / "prep"), parts=3)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    os.makedirs(landing)

    def deliver(paths, tag):
        for f in paths:
            for name in os.listdir(f):
                if name.endswith(".parquet"):
                    os.link(os.path.join(f, name), os.path.join(landing, f"{tag}-{os.path.basename(f)}-{name}"))

    def run():
        stream = spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", 1).parquet(landing)
        if table == "request_samples":
            jobs._finish(jobs.start_snapshot_ingest(stream, f"{out}/table", f"{out}/ck"))
            return spark.read.schema(SCHEMAS[table]).parquet(f"{out}/table")
        jobs._finish(jobs.start_counter_deltas(stream, f"{out}/table", f"{out}/ck"))
        return spark.read.parquet(f"{out}/table")

    deliver(files[:2], "first")
    run()
    deliver(files[1:], "again")  # the second file arrives a second time, under another name
    final = run()
    if table == "request_samples":
        expected = read_table(spark, sf001, table).distinct()
    else:
        expected = waits.run_wait_deltas(spark, sf001)
    _same(final, expected)


def _scheduler_record(rid, idle, proc):
    # A made-up scheduler-monitor record in the shape the server writes.
    proc_el = "" if proc is None else f"<ProcessUtilization>{proc}</ProcessUtilization>"
    return (f'<Record id="{rid}" type="RING_BUFFER_SCHEDULER_MONITOR"><SchedulerMonitorEvent><SystemHealth>'
            f"<SystemIdle>{idle}</SystemIdle>{proc_el}</SystemHealth></SchedulerMonitorEvent></Record>")


def _nested_polls(spark, name, fields, rows, extra=""):
    kind = "struct<" + ",".join(f"{f}:{t}" for f, t in fields.items()) + ">"
    return spark.createDataFrame(rows, f"server_id bigint{extra}, {name} array<{kind}>")


def test_cpu_windows_mend_windows_of_late_records(spark, tmp_path):
    """Polls overlap, and the first hour arrives last, after a restart."""
    import datetime as dt
    from collections import defaultdict

    start, rows, plain = dt.datetime(2024, 3, 1, 22), [], {}
    for server in (1, 2):
        for poll in range(8):
            at, listed = start + dt.timedelta(minutes=30 * poll), []
            for minute in range(40):
                ticks = 60_000 * (30 * poll - minute)
                busy, idle = (server * 7 + ticks // 60_000) % 40, 50
                body = f"<SystemHealth><ProcessUtilization>{busy}</ProcessUtilization><SystemIdle>{idle}</SystemIdle></SystemHealth>"
                listed.append((30 * poll * 60_000, 500 + ticks // 60_000, ticks, f'<Record id="{500 + ticks // 60_000}"><SchedulerMonitorEvent>{body}</SchedulerMonitorEvent></Record>'))
                plain[server, ticks] = (at - dt.timedelta(minutes=minute), busy, idle)
            rows.append((server, at, listed))
    fields = {"ms_ticks": "bigint", "record_id": "bigint", "record_ticks": "bigint", "record": "string"}
    polls = _nested_polls(spark, "ring_buffers", fields, rows + [(3, start, None)], ", collected_at timestamp_ntz")
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    early = F.col("collected_at") < start + dt.timedelta(minutes=100)
    for part in (~early, early):
        part_of = polls.filter(part)
        part_of.coalesce(1).write.mode("append").parquet(landing)
        jobs._finish(jobs.start_cpu_windows(spark.readStream.schema(polls.schema).parquet(landing), out))
    windows = defaultdict(list)
    for (server, _), (at, busy, idle) in plain.items():
        first = at.replace(minute=at.minute // 15 * 15)
        for k in range(4):
            windows[server, first - dt.timedelta(minutes=15 * k)].append((busy, idle))
    mean = lambda values: round(sum(values) / len(values), 6)
    want = {key: (len(v), mean([b for b, _ in v]), 50.0, mean([50 - b for b, _ in v])) for key, v in windows.items()}
    got = spark.read.parquet(f"{out}/table")
    assert {(r.server_id, r.window_start): (r.records, round(r.database_pct, 6), r.idle_pct, round(r.other_pct, 6)) for r in got.collect()} == want
    assert got.count() == len(want)
    _same(jobs.cpu_windows(jobs.cpu_records(polls)).select(*jobs.CPU_WINDOW_COLUMNS), got.select(*jobs.CPU_WINDOW_COLUMNS))


def test_page_alerts_are_kept_once(spark, sf001, odd, tmp_path):
    assert_matches(jobs.run_stream_page_alerts(spark, sf001), sf001, jobs.STREAM_PAGE_ALERTS_SQL)
    assert_matches(jobs.run_stream_page_alerts(spark, odd), odd, jobs.STREAM_PAGE_ALERTS_SQL)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    exports = spark.read.parquet(os.path.join(sf001, "server_exports.parquet")).select("server_id", "suspect_pages")
    for _ in range(2):
        exports.coalesce(1).write.mode("append").parquet(landing)
        jobs._finish(jobs.start_alerts(jobs.page_alerts(spark.readStream.schema(exports.schema).parquet(landing)), out, "last_update_at"))
    _same(spark.read.parquet(f"{out}/table").select(*jobs.PAGE_ALERT_COLUMNS), jobs.page_alerts(exports).distinct())

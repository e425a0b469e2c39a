"""File I/O, server counter and schema-size reports, checked against brute force on rows built here."""

import datetime as dt
import random
from decimal import Decimal

from fleetlens.plans import counters, fileio
from fleetlens.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 3, 1)


def _file_io_rows():
    rng = random.Random(11)
    rows = []
    for server in (1, 2):
        for db, f in ((5, 1), (5, 2), (6, 1)):
            reads = writes = sr = sw = 0
            for i in range(6):
                if i == 3 and server == 2:
                    reads = writes = sr = sw = 0  # counters start over after a restart
                reads += rng.randrange(0, 50)
                writes += rng.randrange(0, 50)
                sr += rng.randrange(0, 900)
                sw += rng.randrange(0, 900)
                t = T0 + dt.timedelta(minutes=15 * i, seconds=rng.randrange(0, 3))
                rows.append((server, t, db, f"db{db}", f, reads, reads * 8192, sr, writes, writes * 8192, sw, sr + sw))
    rows.append(rows[0])  # an exported copy of a poll
    rows.append((3, T0, 7, "db7", 1, 0, 0, 0, 0, 0, 0, 0))  # a file that never did I/O
    return rows


def test_io_stall_deltas_match_brute_force(spark):
    rows = _file_io_rows()
    df = spark.createDataFrame(rows, SCHEMAS["file_io"])
    got = sorted(
        (r.server_id, r.database_id, r.file_id, r.collected_at, r.read_stall_s, r.write_stall_s, r.total_stall_s,
         r.interval_s, r.was_reset)
        for r in fileio.io_stall_deltas(df).collect()
    )
    want = []
    by_file = {}
    for r in set(rows):
        by_file.setdefault((r[0], r[2], r[4]), []).append(r)
    for (s, db, f), polls in by_file.items():
        polls.sort(key=lambda r: r[1])
        for a, b in zip(polls, polls[1:]):
            reset = b[7] < a[7] or b[10] < a[10] or b[11] < a[11]

            def sec(i):
                return None if reset else Decimal(b[i] - a[i]) / 1000

            want.append((s, db, f, b[1], sec(7), sec(10), sec(11), int((b[1] - a[1]).total_seconds()), reset))
    assert got == sorted(want)
    assert any(w[-1] for w in want)


def test_io_latency_bands(spark):
    io = [
        (1, T0, 5, "db5", 1, 10, 0, 40, 0, 0, 0, 40),      # 4 ms reads, no writes
        (1, T0, 5, "db5", 2, 10, 0, 100, 10, 0, 150, 250),  # 10 ms good, 15 ms watch
        (1, T0, 6, "db6", 1, 3, 0, 70, 7, 0, 35, 105),      # 23 ms problem, 5 ms good
        (1, T0 - dt.timedelta(days=1), 6, "db6", 1, 1, 0, 1, 1, 0, 1, 2),  # an older poll
        (1, T0, 9, "db9", 1, 1, 0, 1, 1, 0, 1, 2),          # a file the file list does not have
    ]
    files = [
        (1, T0, 5, "db5", "ONLINE", "FULL", 1, 0, "d5", "/data/d5.mdf", "/data", 100, 50, 10, 1000, 500),
        (1, T0, 5, "db5", "ONLINE", "FULL", 2, 1, "l5", "/logs/l5.ldf", "/logs", 100, 50, 10, 1000, 500),
        (1, T0, 6, "db6", "ONLINE", "FULL", 1, 0, "d6", "/data/d6.mdf", "/data", 100, 50, 10, 1000, 500),
    ]
    out = fileio.io_latency(
        spark.createDataFrame(io, SCHEMAS["file_io"]), spark.createDataFrame(files, SCHEMAS["db_file_sizes"])
    )
    got = sorted((r.database_id, r.file_id, r.physical_path, r.read_latency_ms, r.read_band, r.write_latency_ms, r.write_band)
                 for r in out.collect())
    assert got == [
        (5, 1, "/data/d5.mdf", 4, "excellent", None, None),
        (5, 2, "/logs/l5.ldf", 10, "good", 15, "watch"),
        (6, 1, "/data/d6.mdf", 23, "problem", 5, "good"),
    ]


def test_memory_counters_convert_to_mb(spark):
    rows = [
        (1, T0, "SQLServer:Buffer Manager", "Page life expectancy", "", 4200),
        (1, T0, "SQLServer:Buffer Node", "Page life expectancy", "000", 3900),
        (1, T0, "MSSQL$SALES:Buffer Node", "Page life expectancy", "001", 3100),
        (1, T0, "SQLServer:Buffer Manager", "Stolen pages", "", 12900),
        (1, T0, "SQLServer:Memory Manager", "Stolen Server Memory (KB)", "", 999999),
        (1, T0, "SQLServer:Buffer Manager", "Stolen Server Memory (KB)", "", 5000),
        (1, T0 - dt.timedelta(hours=1), "SQLServer:Buffer Manager", "Page life expectancy", "", 1),
        (1, T0, "SQLServer:Buffer Manager", "Page reads/sec", "", 77),
    ]
    out = counters.memory_counters(spark.createDataFrame(rows, SCHEMAS["perf_counters"]))
    got = sorted((r.object_name, r.counter_name, r.instance_name, r.value, r.unit) for r in out.collect())
    assert got == [
        ("MSSQL$SALES:Buffer Node", "Page life expectancy", "001", 3100, "seconds"),
        ("SQLServer:Buffer Manager", "Page life expectancy", "", 4200, "seconds"),
        ("SQLServer:Buffer Manager", "Stolen pages", "", 100, "MB"),
        ("SQLServer:Buffer Node", "Page life expectancy", "000", 3900, "seconds"),
        ("SQLServer:Memory Manager", "Stolen Server Memory (KB)", "", 976, "MB"),
    ]
    reads = counters.memory_counters(spark.createDataFrame(rows, SCHEMAS["perf_counters"]),
                                     counters=[(":Buffer Manager", "Page reads/sec")]).collect()
    assert [(r.counter_name, r.value, r.unit) for r in reads] == [("Page reads/sec", 77, None)]

import datetime as dt

import pytest

from fleetlens.plans import sessions
from tests.oracle import assert_matches

CASES = [
    (sessions.run_active_requests, sessions.ACTIVE_REQUESTS_SQL),
    (sessions.run_current_statement, sessions.CURRENT_STATEMENT_SQL),
    (sessions.run_session_deltas, sessions.SESSION_DELTAS_SQL),
    (sessions.run_runtime_vs_average, sessions.RUNTIME_VS_AVERAGE_SQL),
    (sessions.run_operation_progress, sessions.OPERATION_PROGRESS_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_sessions_match_sql(spark, request, folder, run, sql):
    root = request.getfixturevalue(folder)
    assert_matches(run(spark, root), root, sql)


def test_statement_slicing(spark):
    from pyspark.sql import functions as F
    from fleetlens.functions.text import statement_text
    batch = "SELECT 1; SELECT 2"
    rows = [(batch, 20, -1), (batch, 0, 14), ("  SELECT 3 \r\n", 0, -1), (batch, 400, -1), (None, 0, -1)]
    df = spark.createDataFrame(rows, "b string, s bigint, e bigint")
    got = [r[0] for r in df.select(statement_text(F.col("b"), F.col("s"), F.col("e"))).collect()]
    assert got == ["SELECT 2", "SELECT 1", "SELECT 3", batch, None]


def test_top_wait_prefers_lock_waits(spark, sf001):
    df = sessions.run_top_wait(spark, sf001)
    assert df.count() == df.select("server_id", "collected_at", "session_id", "request_id").distinct().count()
    assert df.filter("wait_type in ('CXPACKET','CXCONSUMER')").count() == 0


def test_session_deltas_signed_keeps_negative_changes(spark):
    from fleetlens.sources.tables import SCHEMAS

    t0 = dt.datetime(2024, 3, 1, 12)
    cols = [c.split()[0] for c in SCHEMAS["request_samples"].split(", ")]

    def row(ts, cpu):
        base = dict.fromkeys(cols)
        base.update(server_id=1, collected_at=ts, session_id=51, request_id=0, status="running",
                    started_at=t0, cpu_ms=cpu, reads=10, physical_reads=1, writes=2)
        return tuple(base[c] for c in cols)

    df = spark.createDataFrame([row(t0, 100), row(t0 + dt.timedelta(minutes=15), 40)], SCHEMAS["request_samples"])
    assert [r.cpu_delta_ms for r in sessions.session_deltas(df).collect()] == [None]
    assert [r.cpu_delta_ms for r in sessions.session_deltas(df, signed=True).collect()] == [-60]


def test_active_requests_can_drop_the_collector(spark, sf001):
    from fleetlens.sources import read_table

    rows = read_table(spark, sf001, "request_samples")
    program = rows.filter("status <> 'sleeping' AND request_id IS NOT NULL").select("program_name").first()[0]
    every = sessions.active_requests(rows)
    kept = sessions.active_requests(rows, collector_program=program)
    assert kept.filter(kept.program_name == program).count() == 0
    assert kept.count() == every.count() - every.filter(every.program_name == program).count()


def test_current_statement_full_gives_the_batch(spark, sf001):
    from fleetlens.sources import read_table

    reqs, cache = read_table(spark, sf001, "request_samples"), read_table(spark, sf001, "plan_cache_stats")
    full = sessions.current_statement(reqs, cache, full=True)
    texts = sessions.batch_texts(cache)
    joined = full.join(texts, ["server_id", "sql_handle"], "left")
    assert joined.filter(~joined.statement.eqNullSafe(joined.batch_text)).count() == 0
    assert full.count() == sessions.current_statement(reqs, cache).count()


def test_the_smallest_of_the_latest_texts_counts(spark):
    t = dt.datetime(2024, 3, 1)
    rows = [(1, t, "h", "aa"), (1, t + dt.timedelta(1), "h", "b2"), (1, t + dt.timedelta(1), "h", "b1"), (1, t + dt.timedelta(2), "h", None)]
    plans = spark.createDataFrame(rows, "server_id bigint, collected_at timestamp_ntz, sql_handle string, batch_text string")
    assert [r.batch_text for r in sessions.batch_texts(plans).collect()] == ["b1"]


def test_all_parallelism_waits_are_blanked(spark):
    columns = "server_id bigint, collected_at timestamp_ntz, session_id bigint, request_id bigint, status string, blocking_session_id bigint, wait_ms bigint, wait_type string"
    kinds = ["CXPACKET", "CXCONSUMER", "CXSYNC_PORT", "CXSYNC_CONSUMER", "OLEDB"]
    rows = [(1, dt.datetime(2024, 3, 1), i, 0, "suspended", 0, 5, kind) for i, kind in enumerate(kinds)]
    assert [r.wait_type for r in sessions.top_wait(spark.createDataFrame(rows, columns)).orderBy("session_id").collect()] == [None] * 4 + ["OLEDB"]

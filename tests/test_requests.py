"""Reports on running requests, against DuckDB statements and on hand-made snapshots."""

import datetime as dt
import random
import xml.etree.ElementTree as ET
from collections import Counter

import pytest

from fleetlens.plans import exports, requests, timeline
from fleetlens.operators.patterns import rows_containing
from fleetlens.plans.waitinfo import page_kind
from tests.oracle import assert_matches

T = dt.datetime(2024, 3, 1, 12)
KEY = "server_id bigint, collected_at timestamp_ntz, session_id bigint, request_id bigint"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("run,sql", [
    (requests.run_temp_consumers, requests.TEMP_CONSUMERS_SQL),
    (requests.run_readable_activity, requests.READABLE_ACTIVITY_SQL),
    (timeline.run_log_and_change_timeline, timeline.LOG_AND_CHANGE_TIMELINE_SQL),
], ids=["temp", "readable", "timeline"])
def test_matches_sql(spark, request, folder, run, sql):
    root = request.getfixturevalue(folder)
    assert assert_matches(run(spark, root), root, sql) > 0


def export(spark, name, fields, listed, times=True):
    kind = "struct<" + ",".join(f.strip().replace(" ", ":", 1) for f in fields.split(";")) + ">"
    start, row = ("server_id bigint, collected_at timestamp_ntz", (1, T)) if times else ("server_id bigint", (1,))
    return spark.createDataFrame([(*row, listed), (*row, listed[:1]), (*row, None)], f"{start}, {name} array<{kind}>")


def test_figures_are_aligned_within_a_snapshot(spark, sf001):
    columns = "status string, login_name string, database_name string, wait_type string, blocking_session_id bigint, open_transactions bigint, elapsed_ms bigint, cpu_ms bigint, reads bigint, writes bigint"
    row = lambda t, session, elapsed, cpu, reads: (1, t, session, 0, "running", "a", "d", None, 0, 0, elapsed, cpu, reads, None)
    later = T + dt.timedelta(1)
    rows = [row(T, 1, 8_640_000_000_001, 1204, -1234567), row(T, 2, 61_001, 17, 2**62), row(T, 3, -5, 0, 0), row(later, 4, 0, 1, 2)]
    got = {r.session_id: (r.elapsed, r.cpu_ms, r.reads, r.writes) for r in requests.readable_activity(spark.createDataFrame(rows, f"{KEY}, {columns}")).collect()}
    big = f"{2**62:,}"
    assert got == {
        1: ("100000 00:00:00.001", "1,204", "-1,234,567".rjust(len(big)), None), 2: ("000000 00:01:01.001", "   17", big, None),
        3: (None, "    0", "0".rjust(len(big)), None), 4: ("00 00:00:00.000", "1", "2", None),
    }


def test_waits_of_tasks(spark):
    columns = f"{KEY}, task_number bigint, state string, wait_type string, wait_ms bigint, runnable_ms bigint, pending_io bigint, context_switches bigint, blocking_session_id bigint, resource_description string"
    task = lambda n, session, wait, ms, text=None, state="SUSPENDED": (1, T, session, 0, n, state, wait, ms if wait else None, None if wait else ms, 1, 10, None, text)
    rows = [
        task(1, 5, "CXPACKET", 3, "exchangeEvent id=Pipe nodeId=7"), task(2, 5, "CXPACKET", 6), task(3, 5, "CXPACKET", 10), task(3, 5, "CXPACKET", 10), task(4, 5, None, 2, state="RUNNABLE"),
        task(5, 6, "PAGELATCH_EX", 9, "5:1:8088"), task(6, 6, "LATCH_EX", 4, "ACCESS_METHODS_DATASET_PARENT"), task(7, 6, "OLEDB", 4, "far\\one (SPID=77)"),
        task(8, 7, "LCK_M_S", 1, "keylock hobtid=3 dbid=5 id=lock1"), task(9, 8, None, None, state="RUNNING"),
    ]
    tasks = spark.createDataFrame(rows, columns)
    got = {r.session_id: (r.tasks, r.pending_io, r.context_switches, r.waits) for r in requests.task_wait_summary(tasks).collect()}
    assert got[5] == (4, 4, 40, "CXPACKET (3x: 3/6/10ms), RUNNABLE (2ms)") and got[8] == (1, 1, 10, "")
    files = spark.createDataFrame([(1, T, 5, "sales")], "server_id bigint, collected_at timestamp_ntz, database_id bigint, database_name string")
    rows = {r.task_number: r for r in requests.classify_wait_resources(tasks, files).collect()}
    assert rows[1].plan_node == 7 and rows[5].database_name == "sales" and (rows[5].file_id, rows[5].page_kind) == (1, "PFS")
    assert rows[6].latch_class == "ACCESS_METHODS_DATASET_PARENT" and (rows[7].remote_server, rows[7].remote_session_id) == ("far\\one", 77)
    assert rows[8].database_name == "sales" and 4 not in rows


def test_lock_documents_count_every_lock(spark, sf001):
    """Each document is well-formed, and its counts add up to the locks of the request."""
    summary = exports.run_lock_summary(spark, sf001).groupBy(*exports.REQUEST, "database_name").agg({"locks": "sum"}).collect()
    want = {tuple(r)[:5]: r[5] for r in summary}
    got = Counter()
    for r in requests.run_lock_documents(spark, sf001).collect():
        for database in ET.fromstring(f"<all>{r.locks}</all>"):
            got[(*tuple(r)[:4], database.get("name"))] += sum(int(lock.get("request_count")) for lock in database.iter("Lock"))
    assert dict(got) == want


def test_lock_document_by_hand(spark):
    fields = "lock_number bigint; session_id bigint; request_id bigint; database_name string; resource_type string; resource_description string; entity_id bigint; mode string; status string"
    lock = lambda n, kind, entity, what="", mode="X", status="GRANT": (n, 5, None, 'a<"&', kind, what, entity, mode, status)
    held = [lock(1, "KEY", 70, "(a)"), lock(2, "KEY", 70, "(b)"), lock(3, "PAGE", 70, "1:8088", "IX"), lock(4, "OBJECT", 7, mode="S"), lock(5, "DATABASE", 0, mode="S"), lock(6, "OBJECT", 99, status="WAIT")]
    catalog = spark.createDataFrame([(1, 7, "dbo", "Orders")], "server_id bigint, object_id bigint, schema_name string, object_name string")
    indexes = spark.createDataFrame([(1, T, 70, 7, "PK"), (1, T - dt.timedelta(7), 70, 8, "old")], "server_id bigint, collected_at timestamp_ntz, partition_id bigint, object_id bigint, index_name string")
    (row,) = requests.lock_documents(export(spark, "locks", fields, held), catalog, indexes).collect()
    assert row.locks == (
        '<Database name="a&lt;&quot;&amp;"><Locks><Lock request_mode="S" request_status="GRANT" request_count="1"/></Locks><Objects>'
        '<Object name="(null)"><Locks><Lock resource_type="OBJECT" request_mode="X" request_status="WAIT" request_count="1"/></Locks></Object>'
        '<Object name="Orders" schema_name="dbo"><Locks><Lock resource_type="KEY" index_name="PK" request_mode="X" request_status="GRANT" request_count="2"/>'
        '<Lock resource_type="OBJECT" request_mode="S" request_status="GRANT" request_count="1"/>'
        '<Lock resource_type="PAGE" page_type="PFS" index_name="PK" request_mode="IX" request_status="GRANT" request_count="1"/></Locks></Object></Objects></Database>'
    )
    who = spark.createDataFrame([(1, T, 5, "ann", "h", "p")], "server_id bigint, collected_at timestamp_ntz, session_id bigint, login_name string, host_name string, program_name string")
    (holder,) = requests.database_lock_holders(export(spark, "locks", fields, held), who, 'a<"&').collect()
    assert (holder.locks_held, holder.locks_awaited, holder.login_name) == (5, 1, "ann")


def test_live_then_statement_then_batch_plan(spark):
    columns = f"{KEY}, status string, started_at timestamp_ntz, command string, plan_handle string, statement_start_offset bigint, statement_end_offset bigint"
    ask = lambda session, handle, start: (1, T, session, 0, "running", T, "SELECT", handle, start, 40)
    running = spark.createDataFrame([ask(1, "h", 0), ask(2, "h", 0), ask(3, "h", 8), ask(4, "x", 0)], columns)
    early = T - dt.timedelta(1)
    live = export(spark, "request_plans", "session_id bigint; request_id bigint; started_at timestamp_ntz; live_plan string; outer_command string",
                  [(1, 0, T, "<live/>", "EXEC a"), (2, 0, early, None, "EXEC earlier")])
    cached = export(spark, "cached_plans", "plan_handle string; statement_start_offset bigint; statement_end_offset bigint; plan string", [("h", 0, 40, "<s/>"), ("h", -1, -1, "<b/>")], times=False)
    got = {r.session_id: (r.query_plan, r.plan_source, r.outer_command) for r in requests.attach_plan_and_command(running, live, cached).collect()}
    assert got == {1: ("<live/>", "live", "EXEC a"), 2: ("<s/>", "statement", None), 3: ("<b/>", "batch", None), 4: (None, None, None)}


def test_session_settings_and_job_step(spark):
    fields = "session_id bigint; request_id bigint; program_name string; isolation_level bigint; quoted_identifier boolean; lock_timeout_ms bigint; context_text string"
    agent = "SQLAgent - TSQL JobStep (Job 0x33221100554477668899AABBCCDDEEFF : Step 3)"
    details = export(spark, "session_details", fields, [(1, 0, agent, 2, True, -1, None), (2, -1, "app", 9, None, 5, "ctx".ljust(19) + "zoe".ljust(20) + "v2")])
    jobs = spark.createDataFrame([(1, "00112233-4455-6677-8899-aabbccddeeff", "nightly ")], "server_id bigint, job_id string, job_name string")
    got = {r.session_id: (r.request_id, r.isolation_level, r.user_tag, r.job_name, r.step_id) for r in requests.session_context(details, jobs).collect()}
    assert got == {1: (0, "Read Committed", None, "nightly", 3), 2: (None, None, "zoe", None, None)}


def test_tables_identities_and_due_backups(spark):
    catalog = spark.createDataFrame([(1, o, "d", "dbo", f"t{o}", "id", k, v) for o, k, v in [(1, "int", 2**31 - 11), (2, "bigint", 2**40), (3, "int", None), (4, "int", 5)]],
                                    "server_id bigint, object_id bigint, database_name string, schema_name string, object_name string, identity_column string, identity_type string, identity_value bigint")
    stats = [(1, T, o, i, 10 * o + i, "d", rows, pages, pages + 1) for o, i, rows, pages in [(1, 1, 100, 5), (1, 2, 100, 50), (2, 0, 10, 7), (4, 1, 1000, 20)]]
    old = [(1, T - dt.timedelta(7), 9, 1, 91, "d", 5, 999, 999)]
    indexes = spark.createDataFrame(stats + stats[:1] + old, "server_id bigint, collected_at timestamp_ntz, object_id bigint, index_id bigint, partition_id bigint, database_name string, row_count bigint, used_pages bigint, reserved_pages bigint")
    found = [(r.object_name, r.values_left, r.pct_left, r.advise_bigint) for r in exports.identity_exhaustion(catalog, indexes).collect()]
    assert [f[0] for f in found] == ["t2", "t1", "t4", "t3"] and found[1] == ("t1", 10, 10.0, True) and not found[0][3] and found[3][2] is None
    assert [(r.object_name, r.row_count, r.reserved_pages, r.used_pages) for r in exports.largest_tables(indexes, catalog, 2).collect()] == [("t1", 100, 57, 55), ("t4", 1000, 21, 20)]
    fields = "database_name string; allocated_pages bigint; modified_pages bigint; log_bytes_since_backup bigint; last_log_backup_at timestamp_ntz"
    minute = lambda n: T - dt.timedelta(minutes=n)
    state = [("half", 10, 5, 10, minute(1)), ("old", 10, 4, 10, minute(60)), ("long", 10, 0, 3_000_000, minute(1)), ("simple", 0, 0, None, None)]
    due = {r.database_name: (r.full_due, r.log_due) for r in exports.backup_due(export(spark, "database_changes", fields, state)).collect()}
    assert due == {"half": (True, False), "old": (False, True), "long": (False, True), "simple": (False, False)}


def test_deadlock_is_one_row_with_its_edges(spark):
    lock = lambda owner, waiter, name: f'<keylock objectname="{name}"><owner-list><owner id="{owner}" mode="X"/></owner-list><waiter-list><waiter id="{waiter}" mode="S"/></waiter-list></keylock>'
    graph = ('<deadlock><victim-list><victimProcess id="p1"/></victim-list><process-list><process id="p1" spid="51"/><process id="p2" spid="52"/></process-list>'
             f'<resource-list>{lock("p1", "p2", "dbo.A")}{lock("p2", "p1", "dbo.B")}</resource-list></deadlock>')
    event = f'<event name="xml_deadlock_report" timestamp="2024-03-01T12:00:00.5Z"><data name="xml_report"><value>{graph}</value></data></event>'
    polls = export(spark, "xml_events", "event_name string; event_xml string", [("xml_deadlock_report", event), ("wait_info", event)])
    again = polls.withColumn("collected_at", polls["collected_at"] + dt.timedelta(days=3))
    (row,) = exports.deadlock_reports(polls.union(again)).collect()
    assert (row.event_time, row.victim_session_ids, row.session_ids, row.object_names) == (T + dt.timedelta(milliseconds=500), [51], [51, 52], ["dbo.A", "dbo.B"])
    assert ET.canonicalize(row.graph) == ET.canonicalize(graph)
    assert [tuple(e) for e in row.edges] == [(51, "owns", "X", "keylock", "dbo.A"), (52, "waits", "S", "keylock", "dbo.A"), (52, "owns", "X", "keylock", "dbo.B"), (51, "waits", "S", "keylock", "dbo.B")]


def test_thousands_of_patterns_equal_a_plain_comparison(spark):
    rng = random.Random(6)
    names = [f"{rng.choice(['sales', 'ZÜRICH', 'x', '100%'])}_{i}" for i in range(900)]
    patterns = [(1 + i % 2, text.replace("%s", n)) for i, n in enumerate(names) for text in timeline.STANDBY_NOISE] + [(1, "tiny")]
    lines = [(1 + i % 2, i, rng.choice([timeline.STANDBY_NOISE[i % 3].replace("%s", rng.choice(names)).upper() + rng.choice(["", "7", "."]), f"a TINY line {i}", f"line {i}", "", None, "Setting database option SINGLE_USER to ON"])) for i in range(600)]
    df = spark.createDataFrame(lines, "server_id bigint, n bigint, text string")
    got = sorted(r.n for r in rows_containing(df, "text", spark.createDataFrame(patterns, "server_id bigint, pattern string"), ["server_id"]).collect())
    want = [n for s, n, t in lines if t is not None and any(s == k and p.lower() in t.lower() for k, p in patterns)]
    assert got == want and 100 < len(want) < 500


def test_page_kinds(spark):
    df = spark.createDataFrame([(p,) for p in (1, 8088, 2, 511232, 3, 511233, 6, 7, 100, None)], "p bigint")
    assert [r[0] for r in df.select(page_kind(df["p"])).collect()] == ["PFS", "PFS", "GAM", "GAM", "SGAM", "SGAM", "DCM", "BCM", "*", None]

"""XML event shredding against hand-written documents; every document here is made up for the test."""

import datetime as dt

from fleetlens.plans.waitinfo import scheduler_cpu_history
from fleetlens.sources.xmlevents import ring_buffer_events, scheduler_monitor_records

RING = (
    '<RingBufferTarget truncated="0">'
    '<event name="xml_deadlock_report" package="sqlserver" timestamp="2024-03-01T10:00:00.123Z">'
    '<data name="xml_report"><type name="xml"/><value><deadlock><victim-list><victimProcess id="process1"/>'
    '</victim-list><process-list><process id="process1" spid="52"><inputbuf>UPDATE t SET a = 1</inputbuf>'
    '</process><process id="process2" spid="61"/></process-list></deadlock></value></data></event>'
    '<event name="wait_info" timestamp="2024-03-01T11:00:00Z"><data name="duration"><value>7</value></data></event>'
    '<event name="xml_deadlock_report" timestamp="2024-03-01T09:00:00Z"><data name="timestamp"><value>'
    '2024-03-02T09:30:00.5Z</value></data><data name="xml_report"><value><deadlock><victim-list>'
    '<victimProcess id="p9"/></victim-list></deadlock></value></data></event>'
    '</RingBufferTarget>'
)


def _targets(spark):
    rows = [(1, RING), (2, None), (3, "<RingBufferTarget/>"), (4, "<RingBufferTarget><event")]
    return spark.createDataFrame(rows, "server_id long, target_data string")


def test_ring_buffer_events_one_row_per_event(spark):
    out = ring_buffer_events(_targets(spark)).collect()
    assert [(r.server_id, r.event_name) for r in out] == [
        (1, "xml_deadlock_report"), (1, "wait_info"), (1, "xml_deadlock_report")]
    assert out[1].event_time == dt.datetime(2024, 3, 1, 11) and out[1].event_data == {"duration": "7"}


def _record(rid, idle, proc):
    proc_el = "" if proc is None else f"<ProcessUtilization>{proc}</ProcessUtilization>"
    return (f'<Record id="{rid}" type="RING_BUFFER_SCHEDULER_MONITOR"><SchedulerMonitorEvent><SystemHealth>'
            f"<SystemIdle>{idle}</SystemIdle>{proc_el}</SystemHealth></SchedulerMonitorEvent></Record>")


def test_scheduler_records_and_cpu_history(spark):
    t1, t2 = dt.datetime(2024, 3, 1, 12, 0), dt.datetime(2024, 3, 1, 12, 2)
    rows = [
        (1, t1, 1_000_000, 880_000, _record(1, 80, 15)),
        (1, t1, 1_000_000, 940_000, _record(2, 70, None)),
        (1, t2, 1_120_000, 940_000, _record(2, 70, None)),   # the same record seen by the next poll
        (1, t2, 1_120_000, 1_000_000, _record(3, 10, 85)),
        (1, t2, 1_120_000, 1_060_000, '<Record id="4"><Other/></Record>'),
        (2, t1, 5_000, 4_000, _record(9, 50, 50)),
    ]
    rb = spark.createDataFrame(
        rows, "server_id long, collected_at timestamp_ntz, ms_ticks long, timestamp long, record string")
    assert scheduler_monitor_records(rb).count() == 5
    out = scheduler_cpu_history(rb, n=2).orderBy("server_id", "rank").collect()
    got = [(r.server_id, r.rank, r.record_id, r.record_time, r.database_pct, r.idle_pct, r.other_pct) for r in out]
    assert got == [
        (1, 1, 3, dt.datetime(2024, 3, 1, 12, 0), 85, 10, 5),
        (1, 2, 2, dt.datetime(2024, 3, 1, 11, 59), None, 70, None),
        (2, 1, 9, dt.datetime(2024, 3, 1, 11, 59, 59), 50, 50, 0),
    ]


def test_event_files_read_one_row_per_event(spark, tmp_path):
    from fleetlens.sources.xmlevents import read_event_files

    # A made-up event file in the server's event XML shape.
    doc = (
        "<events>"
        '<event name="error_reported" timestamp="2024-03-01T10:00:00.123Z">'
        '<data name="error_number"><value>823</value></data><data name="message"><value>I/O error</value></data>'
        "</event>"
        '<event name="xml_deadlock_report" timestamp="2024-03-01T11:00:00Z">'
        '<data name="xml_report"><value>graph</value></data></event>'
        "</events>"
    )
    (tmp_path / "events.xml").write_text(doc)
    rows = sorted(read_event_files(spark, str(tmp_path)).collect(), key=lambda r: r.event_time)
    assert [r.event_name for r in rows] == ["error_reported", "xml_deadlock_report"]
    assert rows[0].event_time == dt.datetime(2024, 3, 1, 10, 0, 0, 123000)
    assert rows[0].event_data == {"error_number": "823", "message": "I/O error"}
    assert rows[1].event_data == {"xml_report": "graph"}

import datetime as dt

import pytest

from fleetlens.plans import incidents
from fleetlens.sources.tables import SCHEMAS
from tests.oracle import assert_matches

CASES = [
    (incidents.run_blocking_incidents, incidents.BLOCKING_INCIDENTS_SQL),
    (incidents.run_incident_pulse, incidents.INCIDENT_PULSE_SQL),
    (incidents.run_activity_history, incidents.ACTIVITY_HISTORY_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_incidents_match_sql(spark, request, folder, run, sql):
    root = request.getfixturevalue(folder)
    assert assert_matches(run(spark, root), root, sql)


def _at(hour: int) -> dt.datetime:
    return dt.datetime(2024, 3, 1, hour)


def test_an_incident_ends_when_a_snapshot_has_no_such_head(spark):
    rows = [
        # Session 51 holds up 52 and, through it, 53; an hour later only 52; then nobody; then 52 again.
        (1, _at(8), 51, 0, None), (1, _at(8), 52, 51, 10), (1, _at(8), 53, 52, 40), (1, _at(8), 53, 52, 40),
        (1, _at(9), 52, 51, 70), (1, _at(10), 51, 0, None), (1, _at(11), 52, 51, None),
        # A cycle has no head, and another server's snapshots don't come between.
        (2, _at(10), 51, 52, 5), (2, _at(10), 52, 51, 5),
    ]
    samples = spark.createDataFrame(rows, "server_id bigint, collected_at timestamp_ntz, session_id bigint, blocking_session_id bigint, wait_ms bigint")
    found = sorted(tuple(r) for r in incidents.blocking_incidents(samples).collect())
    assert found == [(1, 51, _at(8), _at(9), 2, 2, 70), (1, 51, _at(11), _at(11), 1, 1, None)]


def test_history_keeps_each_sample_once(spark, sf0001, tmp_path):
    from fleetlens.sources.tables import read_any, read_table

    samples = read_table(spark, sf0001, "request_samples")
    rest = [read_any(spark, sf0001, "tasks"), read_any(spark, sf0001, "snapshot_details"), read_table(spark, sf0001, "plan_cache_stats")]
    early = samples.filter("session_id % 2 = 0")
    path = str(tmp_path / "history")
    first = incidents.append_activity_history(incidents.activity_details(early, *rest), path)
    second = incidents.append_activity_history(incidents.activity_details(samples, *rest), path)
    assert first == early.distinct().count() and first + second == samples.distinct().count()
    assert incidents.append_activity_history(incidents.activity_details(samples, *rest), path) == 0


def test_pulse_compares_samples_after_the_shuffle(spark):
    sample = (1, _at(8), 52, 1, 51, "suspended", "BACKUP LOG", *[None] * 10, "WRITELOG", *[None] * 7)
    samples = spark.createDataFrame([sample, sample, (*sample[:2], 53, *sample[3:])], SCHEMAS["request_samples"])
    record = "array<struct<record_id: bigint, ms_ticks: bigint, record_ticks: bigint, record: string>>"
    polls = spark.createDataFrame([], f"server_id bigint, collected_at timestamp_ntz, ring_buffers {record}")
    pulse = incidents.incident_pulse(samples, polls)
    assert "REPARTITION_BY_COL" in pulse._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r)[2:7] for r in pulse.collect()] == [(2, 0, 2, 0, ["BACKUP LOG"])]


def test_history_adds_statements_last(spark, sf0001):
    from fleetlens.sources.tables import read_any, read_table

    details = incidents.activity_details(
        read_table(spark, sf0001, "request_samples"), read_any(spark, sf0001, "tasks"), read_any(spark, sf0001, "snapshot_details"),
        read_table(spark, sf0001, "plan_cache_stats"),
    )
    # The top join of the plan is the last one, so long texts pass through no shuffle of samples.
    joins = [line for line in details._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in line]
    assert "sql_handle" in joins[0] and "request" not in joins[0]


def test_history_tells_samples_apart_by_columns_it_leaves_out(spark, sf0001):
    from fleetlens.sources.tables import read_any, read_table

    columns = [c.split()[0] for c in SCHEMAS["request_samples"].split(", ")]
    base = dict.fromkeys(columns) | dict(server_id=1, collected_at=_at(8), session_id=51, request_id=0, status="running", statement_start_offset=0, statement_end_offset=-1)
    others = [{}, {}, {"physical_reads": 0}, {"writes": 0}, {"host_name": "a"}, {"program_name": "a"}, {"plan_handle": "p"}, {"sql_handle": "p"}, {"status": "sleeping", "request_id": None}]
    samples = spark.createDataFrame([tuple((base | other).values()) for other in others], SCHEMAS["request_samples"])
    plans = spark.createDataFrame([(1, _at(7), "p", " select 1 ")], "server_id bigint, collected_at timestamp_ntz, sql_handle string, batch_text string")
    details = incidents.activity_details(samples, read_any(spark, sf0001, "tasks"), read_any(spark, sf0001, "snapshot_details"), plans)
    # All but the exact copy stay, also where the same value stands in another column.
    assert sorted((r.status, r.statement or "") for r in details.collect()) == [("running", "")] * 6 + [("running", "select 1"), ("sleeping", "")]
    # No shuffle carries the texts that the history leaves out.
    details = incidents.activity_details(read_table(spark, sf0001, "request_samples"), read_any(spark, sf0001, "tasks"), read_any(spark, sf0001, "snapshot_details"), plans)
    plan = details._jdf.queryExecution().optimizedPlan()
    shuffled = [line for line in plan.toString().splitlines() if "Aggregate" in line and "sample_hash" in line]
    assert shuffled and not any(name in line for line in shuffled for name in ("plan_handle", "program_name", "host_name"))

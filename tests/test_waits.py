import datetime as dt

import pytest
from pyspark.sql import Row

from fleetlens.plans import waits
from tests.oracle import assert_matches


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_wait_deltas_matches_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    n = assert_matches(waits.run_wait_deltas(spark, root), root, waits.WAIT_DELTAS_SQL)
    assert n > 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_wait_ranking_matches_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_matches(waits.run_wait_ranking(spark, root), root, waits.WAIT_RANKING_SQL)


def _poll(day, hour, tasks, wait, signal, wtype="LCK_M_X", server=1):
    return Row(server_id=server, collected_at=dt.datetime(2024, 3, day, hour), wait_type=wtype,
               waiting_tasks=tasks, wait_ms=wait, signal_wait_ms=signal, max_wait_ms=0)


def test_wait_deltas_hand_cases(spark):
    rows = [
        _poll(1, 0, 10, 1000, 100),
        _poll(1, 0, 10, 1000, 100),          # exported twice
        _poll(1, 6, 14, 1500, 150),          # normal interval
        _poll(2, 3, 14, 1700, 160),          # waits rose, no new task: null average
        _poll(3, 1, 2, 20, 5),               # restart: counters fell
        _poll(3, 2, 2, 20, 5),               # nothing changed: dropped
        _poll(1, 0, 1, 5, 1, wtype="SLEEP_TASK"),
        _poll(2, 0, 9, 90, 1, wtype="SLEEP_TASK"),
    ]
    out = {r.collected_at: r for r in waits.wait_deltas(spark.createDataFrame(rows)).collect()}
    assert len(out) == 3
    first = out[dt.datetime(2024, 3, 1, 6)]
    assert (first.signal_delta_ms, first.resource_delta_ms, first.avg_wait_ms) == (50, 450, 125.0)
    assert first.interval_ms == 6 * 3600 * 1000
    crossing_day = out[dt.datetime(2024, 3, 2, 3)]
    assert crossing_day.prev_collected_at == dt.datetime(2024, 3, 1, 6)
    assert crossing_day.tasks_delta == 0 and crossing_day.avg_wait_ms is None
    reset = out[dt.datetime(2024, 3, 3, 1)]
    assert reset.was_reset and reset.wait_delta_ms is None and reset.avg_wait_ms is None


def test_pairing_does_not_depend_on_bucket_width(spark):
    from fleetlens.operators.polls import pair_with_previous
    rows = [_poll(d, h, d * 10 + h, d * 100 + h, 1) for d in range(1, 6) for h in (0, 5, 23)]
    base = spark.createDataFrame(rows)
    args = dict(keys=["server_id", "wait_type"], ts="collected_at", carry=["wait_ms"])
    a = sorted(pair_with_previous(base, bucket_seconds=3600, **args).collect())
    b = sorted(pair_with_previous(base, bucket_seconds=86400 * 30, **args).collect())
    assert a == b and len(a) == len(rows) - 1


def test_wait_ranking_limited_to_disk_waits(spark, sf001):
    from fleetlens.sources import read_table

    counters = read_table(spark, sf001, "wait_counters")
    every = waits.wait_ranking(counters)
    disk = waits.wait_ranking(counters, prefixes=waits.IO_WAIT_PREFIXES).collect()
    assert all(r.wait_type.startswith(("PAGEIOLATCH", "WRITELOG")) for r in disk)
    expected = every.filter(every.wait_type.startswith("PAGEIOLATCH") | every.wait_type.startswith("WRITELOG")).count()
    assert len(disk) == expected > 0
    for server in {r.server_id for r in disk}:
        ranks = sorted(r.rank for r in disk if r.server_id == server)
        assert ranks == list(range(1, len(ranks) + 1))

import datetime as dt

import pytest
from pyspark.sql import Row

from fleetlens.plans import ingest
from fleetlens.sources.tables import table_path
from tests.oracle import assert_matches


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_request_snapshots_load_once(spark, request, folder, tmp_path):
    root = request.getfixturevalue(folder)
    hist, quar = str(tmp_path / "hist"), str(tmp_path / "quar")
    src = table_path(root, "request_samples")
    first = ingest.ingest_request_snapshots(spark, src, hist, quar)
    assert_matches(first, root, ingest.INGEST_REQUEST_SNAPSHOTS_SQL)
    again = ingest.ingest_request_snapshots(spark, src, hist, quar)
    assert again.count() == first.count()
    q = spark.read.parquet(quar)
    assert q.count() == q.distinct().count()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_wait_counters_merge_once(spark, request, folder, tmp_path):
    root = request.getfixturevalue(folder)
    hist, quar = str(tmp_path / "hist"), str(tmp_path / "quar")
    src = table_path(root, "wait_counters")
    ingest.ingest_wait_counters(spark, src, hist, quar)
    again = ingest.ingest_wait_counters(spark, src, hist, quar)
    assert_matches(again, root, ingest.INGEST_WAIT_COUNTERS_SQL)


def test_wait_counter_conflicts_quarantined(spark, tmp_path):
    t = dt.datetime(2024, 3, 1)
    rows = [Row(server_id=1, collected_at=t, wait_type="W", waiting_tasks=1, wait_ms=10, signal_wait_ms=1, max_wait_ms=1),
            Row(server_id=1, collected_at=t, wait_type="W", waiting_tasks=1, wait_ms=12, signal_wait_ms=1, max_wait_ms=1),
            Row(server_id=1, collected_at=t, wait_type="X", waiting_tasks=-1, wait_ms=1, signal_wait_ms=0, max_wait_ms=0)]
    spark.createDataFrame(rows, ingest.SCHEMAS["wait_counters"]).write.parquet(str(tmp_path / "src"))
    out = ingest.ingest_wait_counters(spark, str(tmp_path / "src"), str(tmp_path / "h"), str(tmp_path / "q"))
    assert [(r.wait_type, r.wait_ms) for r in out.collect()] == [("W", 12)]
    reasons = sorted(r.reason for r in spark.read.parquet(str(tmp_path / "q")).collect())
    assert reasons == ["conflicting copy of key", "negative waiting_tasks"]


def test_server_inventory_merge(spark, sf001, tmp_path):
    fleet = spark.read.schema(ingest.SCHEMAS["fleet_servers"]).parquet(
        table_path(sf001, "fleet_servers"))
    dim = str(tmp_path / "dim")
    first = ingest.upsert_server_inventory(spark, fleet, dim)
    assert_matches(first, sf001, ingest.UPSERT_SERVER_INVENTORY_SQL)
    before = sorted(map(tuple, first.collect()))
    some = fleet.filter("server_id = 1001 and collected_at < '2024-03-05'")
    after = ingest.upsert_server_inventory(spark, some, dim)
    assert sorted(map(tuple, after.collect())) == before


def test_appends_read_only_the_partitions_they_write(spark, tmp_path):
    import datetime as dt

    from fleetlens.sinks.tables import append_new_rows, touched_partitions

    path = str(tmp_path / "history")
    days = [dt.date(2024, 3, d) for d in (1, 2, 3)] + [None]
    rows = [(i, day) for i, day in enumerate(days)]
    schema = "v bigint, day date"
    assert append_new_rows(spark.createDataFrame(rows, schema), path, partition_by=["day"]) == 4
    batch = spark.createDataFrame([(1, dt.date(2024, 3, 2)), (9, dt.date(2024, 3, 2)), (3, None)], schema)
    stored = touched_partitions(spark.read.schema(schema).parquet(path), batch, ["day"])
    assert sorted((r.v, r.day) for r in stored.collect()) == [(1, dt.date(2024, 3, 2)), (3, None)]
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan
    assert append_new_rows(batch, path, partition_by=["day"]) == 1
    assert append_new_rows(batch, path, partition_by=["day"]) == 0
    assert spark.read.parquet(path).count() == 5


def test_snapshots_are_compared_after_the_shuffle(spark):
    from fleetlens.sources.tables import SCHEMAS

    at = dt.datetime(2024, 3, 2, 8)
    row = lambda session, reads: (1, at, session, None, 0, "sleeping", *[None] * 8, reads, *[None] * 10)
    raw = spark.createDataFrame([row(51, 1), row(51, 1), row(52, 1), row(53, -1), row(53, -1)], SCHEMAS["request_samples"])
    for part, sessions in zip(ingest.split_request_snapshots(raw), ([51, 52], [53])):
        plan = part._jdf.queryExecution().executedPlan().toString()
        assert plan.rindex("HashAggregate") < plan.index("REPARTITION_BY_COL")
        assert sorted(r.session_id for r in part.collect()) == sessions


def test_clean_snapshots_are_not_read_again_for_bad_rows(spark, tmp_path):
    good = dict(server_id=1, collected_at=dt.datetime(2024, 3, 5), session_id=51, status="running", cpu_ms=1)
    bad = [good | {"cpu_ms": -1}, good | {"server_id": None}, good | {"collected_at": None}]
    columns = "server_id bigint, collected_at timestamp_ntz, session_id bigint, status string, cpu_ms bigint"
    for name, rows, reasons in (
        ("clean", [good, good], []),
        ("mixed", [good, *bad, *bad], ["negative cpu_ms", "null collected_at", "null server_id"]),
        ("none", [], []),
    ):
        src, hist, quar = (str(tmp_path / name / x) for x in ("src", "hist", "quar"))
        spark.createDataFrame([tuple(r.values()) for r in rows], columns).write.parquet(src)
        _, quarantined = ingest.split_request_snapshots(spark.read.schema(ingest.SCHEMAS["request_samples"]).parquet(src))
        assert bool(quarantined.inputFiles()) == bool(reasons)
        for _ in range(2):
            assert ingest.ingest_request_snapshots(spark, src, hist, quar).count() == min(len(rows), 1)
            kept = spark.read.parquet(quar)
            assert kept.columns == quarantined.columns
            assert sorted(r.reason for r in kept.collect()) == reasons

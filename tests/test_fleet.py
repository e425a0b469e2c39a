import datetime as dt

import pytest

from fleetlens.plans import fleet
from fleetlens.sources.tables import SCHEMAS
from tests.oracle import assert_matches

CASES = [
    (fleet.run_server_uptime, fleet.SERVER_UPTIME_SQL),
    (fleet.run_worker_ceiling, fleet.WORKER_CEILING_SQL),
    (fleet.run_date_spine, fleet.DATE_SPINE_SQL),
    (fleet.run_top_n_per_server, fleet.TOP_N_PER_SERVER_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_fleet_matches_sql(spark, request, folder, run, sql):
    root = request.getfixturevalue(folder)
    assert_matches(run(spark, root), root, sql)


def test_date_spine_has_every_day(spark, sf001):
    df = fleet.run_date_spine(spark, sf001)
    servers = fleet.read_table(spark, sf001, "fleet_servers").select("server_id").distinct().count()
    assert df.count() == servers * 28


def test_date_spine_compares_samples_after_the_shuffle(spark):
    sample = (1, dt.datetime(2024, 3, 2, 8), 51, *[None] * 22)
    samples = spark.createDataFrame([sample, sample, (*sample[:2], 52, *sample[3:])], SCHEMAS["request_samples"])
    spine = fleet.date_spine(spark.createDataFrame([(1,), (2,)], "server_id bigint"), samples, "2024-03-01", "2024-03-02")
    # Read from the top, a plan ends with its sources: whole samples are shuffled before anything groups them.
    plan = spine._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("HashAggregate") < plan.rindex("REPARTITION_BY_COL")
    assert sorted((r.server_id, r.day.day, r.requests) for r in spine.collect()) == [(1, 1, 0), (1, 2, 2), (2, 1, 0), (2, 2, 0)]

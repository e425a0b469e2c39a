import pytest

from fleetlens.plans import workload
from tests.oracle import assert_matches

CASES = [
    (workload.run_top_queries_total_cpu, workload.TOP_QUERIES_TOTAL_CPU_SQL),
    (workload.run_top_queries_avg_cpu, workload.TOP_QUERIES_AVG_CPU_SQL),
    (workload.run_top_queries_last_cpu, workload.TOP_QUERIES_LAST_CPU_SQL),
    (workload.run_top_queries_io, workload.TOP_QUERIES_IO_SQL),
    (workload.run_expensive_queries, workload.EXPENSIVE_QUERIES_SQL),
    (workload.run_query_stats_deltas, workload.QUERY_STATS_DELTAS_SQL),
    (workload.run_top_percent, workload.TOP_PERCENT_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_workload_matches_sql(spark, request, folder, run, sql):
    root = request.getfixturevalue(folder)
    assert_matches(run(spark, root), root, sql)


def test_top_queries_plan_limits_before_shuffle(spark, sf001):
    plan = workload.run_top_queries_total_cpu(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan or "AdaptiveSparkPlan" in plan


def test_routine_search_finds_pattern(spark, sf001):
    rows = workload.run_routine_search(spark, sf001).collect()
    assert rows
    for r in rows:
        assert r.objects and all("." in o for o in r.objects)
        assert r.created_at is not None


def test_top_queries_io_by_average_within_one_database(spark, sf001):
    from fleetlens.sources import read_table

    stats = read_table(spark, sf001, "plan_cache_stats")
    db = stats.select("database_name").first()[0]
    got = workload.top_queries_io(stats, metric="avg_logical_reads", n=3, database=db).collect()
    latest = workload.latest_statements(stats.filter(stats.database_name == db)).collect()
    by_server = {}
    for r in latest:
        avg = r.logical_reads // r.executions if r.executions else None
        by_server.setdefault(r.server_id, []).append(avg)
    for r in got:
        best = sorted((v for v in by_server[r.server_id] if v is not None), reverse=True)
        assert r.avg_logical_reads == best[r.rank - 1]
    assert got

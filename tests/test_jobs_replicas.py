import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from fleetlens.plans import jobs, replicas
from tests.oracle import assert_matches

CASES = [
    (jobs.run_job_runs, jobs.JOB_RUNS_SQL),
    (jobs.run_latest_job_run, jobs.LATEST_JOB_RUN_SQL),
    (jobs.run_unsuccessful_job_steps, jobs.UNSUCCESSFUL_JOB_STEPS_SQL),
    (jobs.run_jobs_last_failed, jobs.JOBS_LAST_FAILED_SQL),
    (jobs.run_job_progress, jobs.JOB_PROGRESS_SQL),
    (replicas.run_replica_status, replicas.REPLICA_STATUS_SQL),
    (replicas.run_replica_recovery_estimates, replicas.REPLICA_RECOVERY_ESTIMATES_SQL),
    (replicas.run_replica_lag, replicas.REPLICA_LAG_SQL),
    (replicas.run_replicas_not_synchronizing, replicas.REPLICAS_NOT_SYNCHRONIZING_SQL),
    (replicas.run_replica_backlog, replicas.REPLICA_BACKLOG_SQL),
    (replicas.run_replica_roles, replicas.REPLICA_ROLES_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, folder, run, sql):
    root = request.getfixturevalue(folder)
    assert_matches(run(spark, root), root, sql)


def test_packed_duration_label(spark):
    from fleetlens.functions.timeexpr import duration_label, packed_duration_seconds, packed_start
    df = spark.createDataFrame([(253045, 20240301, 1046), (17, 0, 0)], "d int, rd int, rt int")
    out = df.select(packed_duration_seconds("d").alias("s"), packed_start("rd", "rt").alias("t")).select(
        "s", duration_label(F.col("s")).alias("l"), "t").collect()
    assert (out[0].s, out[0].l, out[0].t) == (91845, "1.01:30:45", dt.datetime(2024, 3, 1, 0, 10, 46))
    assert out[1].l == "0.00:00:17" and out[1].t is None


def test_partner_names(spark):
    names = ["db009\\main", "db999", "cpt-db00001\\main", "nodigits"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(jobs.partner_name(F.col("n"))).collect()]
    assert got == ["db010\\main", "db1000", "cpt-db00002\\main", None]


def test_disabled_jobs_by_pair(spark):
    t = dt.datetime(2024, 3, 1)
    fleet = spark.createDataFrame([
        Row(server_id=1, collected_at=t, server_name="DB009\\main ", ms_ticks=1),
        Row(server_id=2, collected_at=t, server_name="db010\\main", ms_ticks=1),
    ])
    jobs_df = spark.createDataFrame([
        Row(server_id=2, job_id="J2", job_name="backup", is_enabled=False),
        Row(server_id=1, job_id="J1", job_name="index", is_enabled=True),
    ])
    out = {(r.server_id, r.job_server_id, r.job_id) for r in jobs.disabled_jobs_by_pair(jobs_df, fleet).collect()}
    assert out == {(1, 2, "J2"), (2, 2, "J2")}


def test_queue_seconds(spark):
    df = spark.createDataFrame([(120, 60), (120, 0), (120, None), (None, 5)], "q long, r long")
    got = [r[0] for r in df.select(replicas.queue_seconds(F.col("q"), F.col("r"))).collect()]
    assert got == [2.0, -1.0, -1.0, -1.0]

import datetime as dt

import pytest
from pyspark.sql import Row

from fleetlens.plans import logs
from tests.oracle import assert_matches

CASES = [
    (logs.run_log_search, logs.LOG_SEARCH_SQL),
    (logs.run_log_error_context, logs.LOG_ERROR_CONTEXT_SQL),
    (logs.run_log_suppress_noise, logs.LOG_SUPPRESS_NOISE_SQL),
    (logs.run_failed_login_digest, logs.FAILED_LOGIN_DIGEST_SQL),
    (logs.run_log_digest, logs.LOG_DIGEST_SQL),
    (logs.run_health_digest, logs.HEALTH_DIGEST_SQL),
    (logs.run_sample_n, logs.SAMPLE_N_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_logs_match_sql(spark, request, folder, run, sql):
    root = request.getfixturevalue(folder)
    assert_matches(run(spark, root), root, sql)


def test_log_search_is_newest_first(spark, sf001):
    dates = [r.log_date for r in logs.run_log_search(spark, sf001).collect()]
    assert dates and dates == sorted(dates, reverse=True)


def test_failed_login_parsing(spark):
    # made-up log lines for the test
    t = dt.datetime(2024, 3, 2, 10)
    rows = [
        Row(server_id=1, log_number=0, log_date=t, process_info="Logon",
            text="Login failed for user 'usr_zoë'. Reason: Password did not match. [CLIENT: 10.0.0.1]"),
        Row(server_id=1, log_number=0, log_date=t + dt.timedelta(minutes=5), process_info="Logon",
            text="Login failed for user 'usr_zoë'. Reason: Password did not match. [CLIENT: 10.0.0.1]"),
        Row(server_id=1, log_number=1, log_date=t, process_info="Logon", text="Login failed for user 'sa'."),
    ]
    out = {r.user_name: r for r in logs.failed_login_digest(spark.createDataFrame(rows)).collect()}
    z = out["usr_zoë"]
    assert (z.client, z.reason, z.attempts) == ("10.0.0.1", "Password did not match.", 2)
    assert z.first_at == t and out["sa"].client is None and out["sa"].reason is None

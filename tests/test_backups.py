import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Row

from fleetlens.plans import backups
from tests.oracle import assert_matches

CASES = [
    (backups.run_backup_history, backups.BACKUP_HISTORY_SQL),
    (backups.run_backup_lsn_timeline, backups.BACKUP_LSN_TIMELINE_SQL),
    (backups.run_latest_restore_pair, backups.LATEST_RESTORE_PAIR_SQL),
    (backups.run_backup_chain_breaks, backups.BACKUP_CHAIN_BREAKS_SQL),
    (backups.run_backup_stripe_audit, backups.BACKUP_STRIPE_AUDIT_SQL),
    (backups.run_backup_retention, backups.BACKUP_RETENTION_SQL),
    (backups.run_backup_freshness, backups.BACKUP_FRESHNESS_SQL),
    (backups.run_top_with_ties, backups.TOP_WITH_TIES_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_backups_match_sql(spark, request, folder, run, sql):
    root = request.getfixturevalue(folder)
    assert_matches(run(spark, root), root, sql)


def test_top_with_ties_keeps_ties(spark):
    df = spark.createDataFrame([(1, i, s) for i, s in enumerate([9, 8, 8, 7])],
                               "server_id long, backup_id long, size_bytes long")
    assert backups.top_with_ties(df, "size_bytes", 2).count() == 3


def test_stripe_audit_reports_missing(spark):
    rows = [Row(server_id=1, backup_id=1, database_name="a",
                devices=["x_1of4.bak", "x_3of4.bak", "x_3of4.bak"]),
            Row(server_id=1, backup_id=2, database_name="a", devices=["plain.bak"])]
    out = {r.backup_id: r for r in backups.backup_stripe_audit(spark.createDataFrame(rows)).collect()}
    assert out[1].missing == [2, 4] and out[1].stripes_present == 2 and not out[1].complete
    assert out[2].stripes_expected == 1 and out[2].complete


def test_chain_break_gap(spark):
    def b(i, first, last):
        return Row(server_id=1, database_name="d", backup_id=i, kind="L",
                   first_lsn=Decimal(first), last_lsn=Decimal(last))
    df = spark.createDataFrame([b(1, 100, 200), b(2, 200, 300), b(3, 350, 400)])
    out = backups.backup_chain_breaks(df).collect()
    assert [(r.prev_backup_id, r.backup_id, r.gap) for r in out] == [(2, 3, Decimal(50))]


def test_freshness_verdicts(spark):
    as_of = dt.datetime(2024, 3, 29)
    files = spark.createDataFrame([
        Row(server_id=1, collected_at=as_of, database_name=n, state="ONLINE") for n in ("a", "b", "c", "msdb")
    ])
    bk = spark.createDataFrame([
        Row(server_id=1, database_name="a", kind="D", backup_id=1, finished_at=as_of - dt.timedelta(minutes=300)),
        Row(server_id=1, database_name="b", kind="L", backup_id=2, finished_at=as_of - dt.timedelta(minutes=301)),
    ])
    out = {r.database_name: r.status for r in backups.backup_freshness(bk, files).collect()}
    assert out == {"a": "fresh", "b": "stale", "c": "unknown"}


def test_retention_writes_both_tables(spark, sf001, tmp_path):
    ret = backups.run_backup_retention(spark, sf001)
    backups.write_retention_split(ret, str(tmp_path / "kept"), str(tmp_path / "expired"))
    kept = spark.read.parquet(str(tmp_path / "kept")).count()
    expired = spark.read.parquet(str(tmp_path / "expired")).count()
    assert kept + expired == ret.count() and expired > 0

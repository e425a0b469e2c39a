import pytest

from fleetlens.plans import storage
from tests.oracle import assert_matches

CASES = [
    (storage.run_database_sizes, storage.DATABASE_SIZES_SQL),
    (storage.run_file_free_space, storage.FILE_FREE_SPACE_SQL),
    (storage.run_volume_capacity, storage.VOLUME_CAPACITY_SQL),
    (storage.run_temp_growth, storage.TEMP_GROWTH_SQL),
    (storage.run_database_growth, storage.DATABASE_GROWTH_SQL),
    (storage.run_database_config_audit, storage.DATABASE_CONFIG_AUDIT_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_storage_matches_sql(spark, request, folder, run, sql):
    root = request.getfixturevalue(folder)
    assert_matches(run(spark, root), root, sql)


def test_missing_files_flags_vanished_files(spark, sf001):
    out = storage.run_missing_files(spark, sf001)
    rows = out.collect()
    assert rows and all(r.last_seen_at is not None for r in rows)
    ever = storage.read_table(spark, sf001, "db_file_sizes").select(
        "server_id", "database_id", "file_id").distinct().count()
    assert len(rows) == ever


def test_largest_folders_ranks_within_server(spark, sf001):
    rows = storage.run_largest_folders(spark, sf001).collect()
    by_server = {}
    for r in rows:
        by_server.setdefault(r.server_id, []).append(r)
    for ranked in by_server.values():
        ranked.sort(key=lambda r: r.rank)
        assert [r.rank for r in ranked] == list(range(1, len(ranked) + 1))
        assert all(a.size_mb >= b.size_mb for a, b in zip(ranked, ranked[1:]))


def test_reconcile_files_with_a_listing(spark):
    import datetime as dt

    from fleetlens.sources.tables import SCHEMAS

    t0 = dt.datetime(2024, 3, 1)
    polls = [(1, t0, 5, "Sales", "ONLINE", "FULL", 1, 0, "s", "D:\\DATA\\sales.mdf", "D:", 1, 1, 1, 1, 1),
             (1, t0 - dt.timedelta(days=1), 6, "gone", "ONLINE", "FULL", 1, 0, "g", "D:\\DATA\\gone.mdf", "D:", 1, 1, 1, 1, 1)]
    # Paths below are made up for the test.
    expected = spark.createDataFrame([
        (1, "sales", "D:\\DATA\\sales.mdf", "E:\\LOG\\sales_log.ldf"),
        (1, "gone", "D:\\DATA\\gone.mdf", "E:\\LOG\\gone_log.ldf"),
        (2, "test", "D:\\DATA\\test.mdf", "E:\\LOG\\test_log.ldf"),
    ], "server_id bigint, database_name string, data_path string, log_path string")
    listing = spark.createDataFrame([("file:/D:/DATA/Sales.MDF", 10), ("file:/E:/LOG/gone_log.ldf", 10),
                                     ("file:/D:/DATA/test.mdf", 10)], "path string, length bigint")
    out = storage.reconcile_files(expected, spark.createDataFrame(polls, SCHEMAS["db_file_sizes"]), listing)
    got = sorted((r.server_id, r.database_name, r.attached, r.data_file_exists, r.log_file_exists) for r in out.collect())
    assert got == [(1, "gone", False, False, True), (1, "sales", True, True, False), (2, "test", False, True, False)]

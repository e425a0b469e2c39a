"""Reports over nested exports, on hand-made entries and on the odd copies of the tables."""

import datetime as dt

import pytest

from fleetlens.plans import exports

T = dt.datetime(2024, 3, 1, 12)
CATALOG = "server_id long, object_id long, schema_name string, object_name string"


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


@pytest.fixture(scope="module")
def catalog(spark):
    return spark.createDataFrame([(1, 7, "dbo", "Orders"), (1, 7, "dbo", None), (2, 7, "x", "Other")], CATALOG)


@pytest.fixture(scope="module")
def indexes(spark):
    data = [(1, T, 70, 7, 1, "PK", "d", 100, 128, 3), (1, T, 70, 7, 1, None, "d", 100, 128, 3), (1, T - dt.timedelta(7), 70, 7, 1, "PK", "d", 1, 2, 1)]
    return spark.createDataFrame(data, "server_id long, collected_at timestamp_ntz, partition_id long, object_id long, index_id long, index_name string, database_name string, used_pages long, reserved_pages long, seeks long").selectExpr("*", "seeks scans", "seeks lookups", "seeks updates")


def test_locks_are_counted_once_and_named(spark, catalog, indexes):
    lock = lambda n, kind, entity, what="": (n, 5, 0, "d", kind, what, entity, "X", "GRANT")
    held = [lock(1, "KEY", 70, "(a)"), lock(2, "KEY", 70, "(b)"), lock(2, "KEY", 70, "(b)"), lock(3, "OBJECT", 7), lock(4, "DATABASE", 0), lock(5, "OBJECT", 70)]
    entry = "lock_number long, session_id long, request_id long, database_name string, resource_type string, resource_description string, entity_id long, mode string, status string"
    kind = "struct<" + ",".join(":".join(c.split()) for c in entry.split(",")) + ">"
    details = spark.createDataFrame([(1, T, held), (1, T, None)], f"server_id long, collected_at timestamp_ntz, locks array<{kind}>")
    got = rows(exports.lock_summary(details, catalog, indexes), "resource_type", "object_name", "index_name", "locks")
    assert got == sorted([("KEY", "Orders", "PK", 2), ("OBJECT", "Orders", None, 1), ("DATABASE", None, None, 1), ("OBJECT", None, None, 1)], key=str)


def test_lock_waits_name_their_object(spark, catalog, indexes):
    wait = lambda n, by, text, kind="LCK_M_X": (1, T, n, 5, 0, by, kind, 9, text)
    tasks = [wait(1, 6, "keylock hobtid=70 dbid=9"), wait(2, 6, "objectlock lockPartition=0 objid=7 dbid=9"), wait(3, None, "keylock hobtid=70"), wait(4, 5, "keylock hobtid=70"), wait(5, 6, None), wait(6, 6, "9:1:1", "PAGELATCH_EX")]
    df = spark.createDataFrame(tasks, "server_id long, collected_at timestamp_ntz, task_number long, session_id long, request_id long, blocking_session_id long, wait_type string, wait_ms long, resource_description string")
    got = rows(exports.blocked_objects(df, catalog, indexes), "task_number", "lock_type", "object_name", "index_name")
    assert got == [(1, "key", "Orders", "PK"), (2, "object", "Orders", None), (5, None, None, None)]


def test_index_reports_use_the_latest_poll(catalog, indexes):
    assert rows(exports.index_usage(indexes, catalog), "object_name", "index_name", "seeks") == [("Orders", "PK", 3)]
    assert rows(exports.schema_free_space(indexes, catalog), "schema_name", "used_mb", "free_mb", "free_pct") == [("dbo", 0.78, 0.22, 21.88)]


def test_workers(spark):
    scheduler = "array<struct<scheduler_id:long,status:string,active_workers:long,runnable_tasks:long,queued_work:long>>"
    listed = [(0, "VISIBLE ONLINE", 300, 2, 1), (0, "VISIBLE ONLINE", 300, 2, 1), (1, "VISIBLE ONLINE", 300, 0, 0), (2, "HIDDEN ONLINE", 9, 9, 9)]
    polls = spark.createDataFrame([(1, T, listed), (2, T, listed[3:]), (3, T, listed[:1])], f"server_id long, collected_at timestamp_ntz, schedulers {scheduler}")
    servers = spark.createDataFrame([(1, T, 0, 8), (1, T - dt.timedelta(1), 9000, 8)], "server_id long, collected_at timestamp_ntz, max_workers long, cpu_count long")
    got = rows(exports.worker_saturation(polls, servers), "server_id", "cpus", "ceiling", "active_workers", "free_workers", "runnable_tasks", "queued_work")
    assert got == [(1, 2, 576, 600, -24, 2, 1), (3, 1, None, 300, None, 2, 1)]


def test_settings_give_a_row_for_each_failed_rule(spark):
    settings = "array<struct<database_id:long,database_name:string,compatibility_level:long,page_verify:string,is_read_only:boolean,log_reuse_wait:string>>"
    listed = [(4, "msdb", 90, "NONE", True, "x"), (5, "good", 130, "checksum", False, "x"), (6, "bad", 90, "NONE", True, "LOG_BACKUP")]
    old = [(7, "gone", 90, "NONE", True, "x")]
    polls = spark.createDataFrame([(1, T, listed), (1, T - dt.timedelta(7), old), (1, T + dt.timedelta(1), None)], f"server_id long, collected_at timestamp_ntz, database_settings {settings}")
    assert rows(exports.database_settings_audit(polls), "database_id", "rule", "found") == [(6, "compatibility", "90"), (6, "page_verify", "NONE"), (6, "read_only", "true")]


def test_users_roles_and_owners(spark):
    login = "array<struct<login_sid:string,login_name:string,default_database:string,server_roles:array<string>,grants:array<struct<permission:string,class_name:string,grantor:string>>>>"
    user = "array<struct<database_name:string,user_name:string,user_sid:string,account_type:string,has_access:boolean,roles:array<string>>>"
    logins = [("0x1", "ann", None, ["sysadmin"], [("VIEW", "SERVER", "sa")]), ("0x2", "bob", "d", [], [])]
    users = [("d", "ann", "0x1", "S", True, ["r", "w"]), ("d", "bob", "0x2", "U", True, []), ("d", "old", "0x3", "S", True, []), ("d", "off", "0x2", "S", False, []), ("d", "dbo", "0x9", "S", False, [])]
    assets = [("job", "nightly", "0x3")]
    export = spark.createDataFrame([(1, logins, users, assets)], f"server_id long, logins {login}, db_users {user}, owned_assets array<struct<asset_kind:string,asset_name:string,owner_sid:string>>")
    assert rows(exports.user_role_report(export), "user_name", "role_name", "login_name") == [("ann", "r", "ann"), ("ann", "w", "ann"), ("bob", "public", "bob"), ("old", "public", None)]
    assert rows(exports.orphaned_users(export), "user_name") == [("old",)]
    assert rows(exports.ownership_audit(export, "sa"), "finding", "subject", "login_name") == [("administrator", "ann", "ann"), ("grant", "VIEW", "ann"), ("owner", "nightly", None)]
    assert rows(exports.ownership_audit(export, "x"), "finding") == [("administrator",), ("owner",)]


def test_reports_ignore_repeated_exports(spark, odd):
    """Every poll has one row for each key, though the tables repeat rows."""
    for report, key in [
        (exports.run_io_stall_deltas, ["server_id", "database_id", "file_id", "collected_at"]),
        (exports.run_cpu_history, ["server_id", "record_time", "record_id"]),
        (exports.run_index_usage, ["server_id", "collected_at", "partition_id"]),
        (exports.run_worker_saturation, ["server_id", "collected_at"]),
    ]:
        found = report(spark, odd).select(*key).cache()
        assert found.count() == found.distinct().count() > 0

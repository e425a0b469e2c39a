"""Reports over lists of exported entries, each on a few hand-made ones. Every entry is exported twice and counts once."""

import datetime as dt

from fleetlens.plans import exports
from tests.test_requests import export

T = dt.datetime(2024, 3, 1, 12)
CATALOG = "server_id bigint, object_id bigint, schema_name string, object_name string"


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_log_written_by_transactions(spark):
    fields = "transaction_id bigint; session_id bigint; request_id bigint; database_name string; transaction_name string; began_at timestamp_ntz; log_records bigint; log_bytes bigint"
    before, after = T - dt.timedelta(minutes=5), T + dt.timedelta(seconds=1)
    listed = [(1, 5, 0, "d", "user_transaction", before, 3, 1500), (2, 5, 0, "d", "implicit_transaction", T, 4, 600), (3, 5, 0, "d", "late", after, 99, 99999), (4, 6, None, "e", "x", T, 1, 1023)]
    got = rows(exports.transaction_log_usage(export(spark, "transactions", fields, listed)), "session_id", "database_name", "log_records", "log_kb", "earliest_began_at", "is_implicit")
    assert got == [(5, "d", 7, 2, before, True), (6, "e", 1, 0, T, False)]


def test_space_and_memory_of_sessions(spark):
    fields = ("session_id bigint; request_id bigint; user_pages_allocated bigint; user_pages_freed bigint; internal_pages_allocated bigint; internal_pages_freed bigint; "
              "requested_kb bigint; granted_kb bigint; used_kb bigint; peak_kb bigint; workload_group string; pool_name string; pool_max_kb bigint")
    details = export(spark, "session_details", fields, [(1, 0, 10, 4, 5, 1, 100, 90, 50, 60, "g", "p", 1000), (2, -1, 3, 9, 0, 0, None, None, None, None, "g", "p", 1000), (3, 0, 0, 0, 0, 0, 70, None, None, None, "g", "p", 1000)])
    assert rows(exports.session_temp_usage(details), "session_id", "request_id", "allocated_pages", "current_pages") == [(1, 0, 15, 10), (2, None, 3, 0), (3, 0, 0, 0)]
    assert rows(exports.memory_grants(details), "session_id", "granted_kb", "is_waiting", "pool_max_kb") == [(1, 90, False, 1000), (3, None, True, 1000)]


def test_open_cursors_have_age_and_text(spark):
    fields = "session_id bigint; cursor_id bigint; cursor_name string; properties string; created_at timestamp_ntz; is_open boolean; sql_handle string"
    early = T - dt.timedelta(seconds=90)
    cursors = export(spark, "cursors", fields, [(1, 7, None, "API", early, True, "h"), (1, 8, "c", "TSQL", early, False, "h"), (2, 9, "d", "TSQL", T, True, "unknown")])
    plans = spark.createDataFrame([(1, T, "h", "SELECT 1")], "server_id bigint, collected_at timestamp_ntz, sql_handle string, batch_text string")
    assert rows(exports.session_cursors(cursors, plans), "session_id", "cursor_id", "age_s", "batch_text") == [(1, 7, 90, "SELECT 1"), (2, 9, 0, None)]


def test_suggested_indexes_and_statistics(spark):
    catalog = spark.createDataFrame([(1, 7, "dbo", "Orders")], CATALOG)
    fields = "index_handle bigint; object_id bigint; database_name string; equality_columns array<string>; inequality_columns array<string>; included_columns array<string>; user_seeks bigint"
    found = exports.missing_indexes(export(spark, "missing_index_details", fields, [(3, 7, "d", ["a", "b"], None, ["c"], 5)], times=False), catalog)
    assert rows(found, "object_name", "position", "column_name", "role") == [("Orders", 1, "a", "equality"), ("Orders", 2, "b", "equality"), ("Orders", 3, "c", "included")]
    fields = "object_id bigint; database_name string; stats_name string; updated_at timestamp_ntz; row_count bigint; rows_sampled bigint; steps bigint"
    fresh = exports.statistics_freshness(export(spark, "table_stats", fields, [(7, "d", "s1", T, 100, 10, 3), (8, "d", "s2", None, None, None, None)], times=False), catalog)
    assert rows(fresh, "object_name", "stats_name", "updated_at", "rows_sampled") == [("Orders", "s1", T, 10), (None, "s2", None, None)]


def test_changes_and_shrinks_of_the_default_trace(spark):
    fields = "event_sequence bigint; started_at timestamp_ntz; event_name string; database_id bigint; database_name string; object_type bigint; object_type_name string; object_name string; login_name string; application_name string"
    event = lambda n, name, kind, database=5, at=T: (n, at, name, database, "d", kind, "table", "t", "ann", None)
    listed = [event(1, "Object:Altered", 8277), event(2, "Object:Altered", 8277, at=T - dt.timedelta(1)), event(3, "Object:Created", 21587), event(4, "Object:Created", 8277, 2),
              event(5, "Data File Auto Shrink", None), event(6, "Data File Auto Shrink", None, at=T + dt.timedelta(1))]
    trace = export(spark, "trace_events", fields, listed, times=False)
    assert rows(exports.trace_change_digest(trace), "event_name", "object_name", "first_seen_at") == [("Object:Altered", "t", T - dt.timedelta(1))]
    assert [r.started_at for r in exports.shrink_events(trace).collect()] == [T + dt.timedelta(1), T]


def test_procedures_are_found_by_their_body(spark):
    columns = f"{CATALOG}, object_type string, database_name string, created_at timestamp_ntz, modified_at timestamp_ntz, definition string"
    listed = [(1, 1, "dbo", "a", "P", "d", T, T, "UPDATE x"), (1, 2, "dbo", "b", "P", "d", T, T, None), (1, 3, "dbo", "v", "V", "d", T, T, "update"), (1, 4, "dbo", "c", "P", "d", T, T, "select")]
    assert rows(exports.routine_search(spark.createDataFrame(listed, columns), "%update%"), "routine_name") == [("dbo.a",)]

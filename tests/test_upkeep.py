import datetime as dt

import pytest

from fleetlens.plans import upkeep
from tests.oracle import assert_matches

T0 = dt.datetime(2024, 3, 1)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_backup_calendar_matches_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_matches(upkeep.run_backup_calendar(spark, root), root, upkeep.BACKUP_CALENDAR_SQL)


def test_backup_calendar_weeks_start_on_sunday(spark):
    rows = [(1, "a", "D", 5, dt.datetime(2024, 3, 3)), (1, "a", "L", 2, dt.datetime(2024, 3, 9, 23)),
            (1, "a", "L", 2, dt.datetime(2024, 3, 9, 23)), (1, "a", "I", 1, dt.datetime(2023, 1, 1)), (1, "a", "I", 1, None)]
    df = spark.createDataFrame(rows, "server_id long, database_name string, kind string, size_bytes long, started_at timestamp_ntz")
    got = {r.set_name: (r.week_start, r.fulls, r.differentials, r.logs, r.size_bytes) for r in upkeep.backup_calendar(df).collect()}
    assert got == {"a_2024_10": (dt.date(2024, 3, 3), 1, 0, 1, 7), "a_2023_01": (dt.date(2023, 1, 1), 0, 1, 0, 1)}


def test_forecast_follows_the_line_through_free_space(spark):
    day = dt.timedelta(days=1)
    rows = [(1, "C", T0 + i * day, 100 - 10 * i) for i in range(4)] * 2 + [(1, "C", T0, 500), (1, "C", T0 + 9 * day, 1)]
    rows += [(1, "D", T0, 7), (1, "E", T0, 5), (1, "E", T0 + day, 6), (1, "F", T0, 20), (1, "F", T0 + day, 2)]
    df = spark.createDataFrame(rows, "server_id long, mount_point string, collected_at timestamp_ntz, volume_available_bytes long")
    got = {r.mount_point: r for r in upkeep.disk_full_forecast(df, "2024-03-06").collect()}
    assert (got["C"].polls, got["C"].free_bytes) == (4, 70)
    assert (got["C"].bytes_per_day, got["C"].days_left) == (pytest.approx(-10), pytest.approx(5))
    assert (got["D"].bytes_per_day, got["D"].days_left) == (None, None)
    assert got["E"].bytes_per_day == pytest.approx(1) and got["E"].days_left is None
    assert got["F"].days_left == 0


def test_suspect_pages_leave_out_repaired_ones(spark):
    event = lambda page, kind, hour, file=1: (5, file, page, kind, 1, T0 + dt.timedelta(hours=hour))
    pages = [event(1, 1, 0), event(1, 5, 1), event(2, 2, 0), event(3, 1, 0), event(3, 4, 1), event(3, 3, 2), event(3, 3, 2), event(4, 1, 0, 9)]
    exports = spark.createDataFrame([(1, pages), (2, None)], "server_id long, suspect_pages array<struct<database_id long, file_id long, page_id long, event_type long, error_count long, last_update_at timestamp_ntz>>")
    files = spark.createDataFrame([(1, 5, 1, T0, "old", "o"), (1, 5, 1, T0 + dt.timedelta(1), "new", "n")],
                                  "server_id long, database_id long, file_id long, collected_at timestamp_ntz, database_name string, physical_path string")
    got = {r.page_id: (r.database_name, r.event_type, r.first_seen_at) for r in upkeep.suspect_page_report(exports, files).collect()}
    assert got == {2: ("new", 2, T0), 3: ("new", 3, T0), 4: (None, 1, T0)}


def test_reports_run_on_odd_tables(spark, odd):
    assert upkeep.run_disk_full_forecast(spark, odd).count() > 0
    assert upkeep.run_suspect_page_report(spark, odd).columns[:4] == ["server_id", "database_id", "file_id", "page_id"]
    assert upkeep.run_suspect_page_report(spark, odd).count() > 0

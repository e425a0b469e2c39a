"""Row edits and report snapshots against brute-force versions on rows built here."""

import pytest
from pyspark.sql import functions as F

from fleetlens.operators.rows import delete_where, update_from, update_where
from fleetlens.sinks.tables import append_snapshot, schema_ddl

ROWS = [(1, "a", 10), (2, None, 20), (3, "c", None), (4, "a", 40)]
SCHEMA = "id long, tag string, n long"


def _df(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_update_where_leaves_null_conditions(spark):
    out = update_where(_df(spark), F.col("tag") == "a", {"n": F.col("n") + 1, "tag": "A"}).orderBy("id").collect()
    expected = [(i, "A", n + 1) if t == "a" else (i, t, n) for i, t, n in ROWS]
    assert [tuple(r) for r in out] == expected


def test_delete_where_keeps_unknown(spark):
    out = delete_where(_df(spark), F.col("n") > 15).orderBy("id").collect()
    assert [tuple(r) for r in out] == [r for r in ROWS if not (r[2] is not None and r[2] > 15)]


def test_update_from_matches_keys(spark):
    src = spark.createDataFrame([("a", 100), ("c", None), (None, 7)], "tag string, v long")
    out = update_from(_df(spark), src, ["tag"], {"n": "v"}).orderBy("id").collect()
    assert [tuple(r) for r in out] == [(1, "a", 100), (2, None, 20), (3, "c", None), (4, "a", 100)]


def test_update_from_rejects_repeated_keys(spark):
    src = spark.createDataFrame([("a", 1), ("a", 2)], "tag string, v long")
    with pytest.raises(Exception, match="more than once"):
        update_from(_df(spark), src, ["tag"], {"n": "v"}).collect()


def test_append_snapshot_once_per_time(spark, tmp_path):
    path = str(tmp_path / "history")
    df = _df(spark)
    assert append_snapshot(df, path, "2024-03-01 10:00:00") == 4
    assert append_snapshot(df, path, "2024-03-01 10:00:00") == 0
    assert append_snapshot(df, path, "2024-03-02 10:00:00") == 4
    stored = spark.read.parquet(path)
    assert stored.count() == 8
    assert sorted(r.collection_day.isoformat() for r in stored.select("collection_day").distinct().collect()) == [
        "2024-03-01", "2024-03-02"]
    assert schema_ddl(df) == "id BIGINT,tag STRING,n BIGINT"

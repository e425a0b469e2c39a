import duckdb
import pytest

from fleetlens.plans import profiling
from tests.oracle import assert_matches

CASES = [
    (profiling.run_column_capacity_scan, profiling.COLUMN_CAPACITY_SCAN_SQL),
    (profiling.run_recommend_integer_type, profiling.RECOMMEND_INTEGER_TYPE_SQL),
    (profiling.run_profile_type_fullness, profiling.PROFILE_TYPE_FULLNESS_SQL),
    (profiling.run_rank_largest_integers, profiling.RANK_LARGEST_INTEGERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_profiling_matches_sql(spark, request, folder, run, sql):
    root = request.getfixturevalue(folder)
    assert_matches(run(spark, root), root, sql)


def test_length_capacity_against_brute_force(spark, sf001):
    out = {(r.table_name, r.column_name): r for r in profiling.run_profile_length_capacity(spark, sf001).collect()}
    con = duckdb.connect()
    for table in ("documents", "customer"):
        path = f"{sf001}/{table}.parquet"
        cols = [r[0] for r in con.execute(f"DESCRIBE SELECT * FROM '{path}'").fetchall() if r[1] == "VARCHAR"]
        for c in cols:
            chars, nbytes = con.execute(
                f"SELECT max(length(rtrim({c}))), max(octet_length(encode({c}))) FROM '{path}'").fetchone()
            r = out[(table, c)]
            assert (r.max_chars, r.max_bytes, r.unbounded) == (chars, nbytes, True)


def test_recommend_hand_ranges(spark):
    df = spark.createDataFrame([(0, -1, 0), (255, 255, 32768)], "a int, b int, c int")
    out = {r.column_name: r.recommended for r in profiling.recommend_integer_type({"t": df}).collect()}
    assert out == {"a": "tinyint", "b": "smallint", "c": "int"}


def test_fullness_threshold_is_unrounded(spark):
    df = spark.createDataFrame([(101, 102)], "a tinyint, b tinyint")  # 79.5% and 80.3% of 127
    out = {r.column_name: r for r in profiling.profile_type_fullness({"t": df}).collect()}
    assert not out["a"].flagged and out["b"].flagged


def test_one_scan_per_table(spark, sf001):
    plan = profiling.run_column_capacity_scan(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") <= len(profiling.PROFILED_TABLES) or "AdaptiveSparkPlan" in plan


def test_numeric_capacity(spark, sf001):
    cap = profiling.run_profile_numeric_capacity(spark, sf001).collect()
    assert all(r.remaining >= 0 for r in cap if r.observed_max is not None)

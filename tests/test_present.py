import pytest
from pyspark.sql import functions as F

from fleetlens.functions.timeexpr import elapsed_label
from fleetlens.operators.present import format_counts, select_by_patterns, with_table_max

SCHEMA = "session_id long, reads long, elapsed_ms long, login_name string"
ROWS = [(1, 1234567, 93784005, "a"), (2, 5, -90061, "b"), (3, None, 0, None), (4, 10**18, 8640000000, "x")]


@pytest.fixture(scope="module")
def df(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_select_by_patterns_order_and_first_match(df):
    out = select_by_patterns(df, "[login%], %id, reads, session_id")
    assert out.columns == ["login_name", "session_id", "reads"]
    assert select_by_patterns(df, ["%_ms", "%"]).columns == ["elapsed_ms", "session_id", "reads", "login_name"]
    with pytest.raises(ValueError):
        select_by_patterns(df, ["nothing%"])


def test_format_counts_modes(df):
    assert format_counts(df, ["reads"], 0).collect() == df.collect()
    two = [r.reads for r in format_counts(df, ["reads"], 2).orderBy("session_id").collect()]
    assert two == ["1,234,567", "5", None, "1,000,000,000,000,000,000"]
    one = [r.reads for r in format_counts(df, ["reads"], 1).orderBy("session_id").collect()]
    assert one == ["1,234,567".rjust(25), "5".rjust(25), None, "1,000,000,000,000,000,000"]
    with pytest.raises(ValueError):
        format_counts(df, ["reads"], 3)


def test_with_table_max(df):
    assert {r.m for r in with_table_max(df, F.col("elapsed_ms"), "m").collect()} == {8640000000}


def test_elapsed_labels(df):
    out = df.orderBy("session_id").select(
        elapsed_label("elapsed_ms").alias("a"), elapsed_label("elapsed_ms", 3).alias("b")
    ).collect()
    assert [r.a for r in out] == ["01 02:03:04.005", "01 01:01:01.000", "00 00:00:00.000", "100 00:00:00.000"]
    assert out[0].b == "001 02:03:04.005"

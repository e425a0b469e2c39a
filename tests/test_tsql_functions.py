import datetime as dt

from pyspark.sql import functions as F

from fleetlens.functions import tsql


def _one(spark, expr, schema, *rows):
    return [r[0] for r in spark.createDataFrame(list(rows), schema).select(expr).collect()]


def test_week_numbers(spark):
    got = _one(spark, tsql.week_of_year_sunday("d"), "d date",
               (dt.date(2023, 1, 1),), (dt.date(2024, 12, 31),), (dt.date(2025, 2, 10),))
    assert got == [1, 53, 7]


def test_datediff_counts_boundaries(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 0, 59), dt.datetime(2024, 1, 1, 0, 1, 0)),
                                (dt.datetime(2023, 12, 31, 23), dt.datetime(2024, 1, 1, 1))],
                               "a timestamp_ntz, b timestamp_ntz")
    out = df.select(tsql.datediff_boundaries("MINUTE", "a", "b").alias("m"),
                    tsql.datediff_boundaries("YEAR", "a", "b").alias("y")).collect()
    assert [(r.m, r.y) for r in out] == [(1, 0), (120, 1)]


def test_padding_and_names(spark):
    assert _one(spark, tsql.zero_pad_right("v", 3), "v int", (7,), (12345,)) == ["007", "345"]
    assert _one(spark, tsql.quote_name("n"), "n string", ("a]b",)) == ["[a]]b]"]
    assert _one(spark, tsql.parse_name("n", 2), "n string", ("db.dbo.t",), ("t",)) == ["dbo", None]


def test_control_chars_and_styles(spark):
    # made-up text with control characters for the test
    text = "a\u0000b\u0007c\td\r\ne"
    assert _one(spark, tsql.clean_control_chars("t"), "t string", (text,)) == ["ab?c\td\r\ne"]
    assert _one(spark, tsql.clean_control_chars("t", True), "t string", (text,)) == ["ab?c\td  e"]
    ts = dt.datetime(2024, 3, 5, 14, 7, 9, 123000)
    got = [tsql.date_style(F.lit(ts), s) for s in (108, 112, 120, 121)]
    row = spark.range(1).select(*got).first()
    assert list(row) == ["14:07:09", "20240305", "2024-03-05 14:07:09", "2024-03-05 14:07:09.123"]
    assert _one(spark, tsql.format_count("v"), "v long", (1234567,)) == ["1,234,567"]


def test_like_classes_and_integer_avg(spark):
    rows = [("Abc",), ("xbc",), ("a_c",), ("9bc",)]
    assert _one(spark, tsql.like_with_classes("t", "[A-C]%"), "t string", *rows) == [True, False, True, False]
    assert _one(spark, tsql.like_with_classes("t", "[^0-9]bc"), "t string", *rows) == [True, True, False, False]
    assert _one(spark, tsql.like_with_classes("t", "a[_]c"), "t string", *rows) == [False, False, True, False]
    df = spark.createDataFrame([(1,), (2,)], "v long")
    assert df.agg(tsql.integer_avg("v")).first()[0] == 1


def test_search_functions(spark):
    schema = "t string"
    rows = [("Error: 1205, Severity",), ("no digits here",), (None,), ("9 lives",)]
    assert _one(spark, tsql.pattern_index("%[0-9]%", "t"), schema, *rows) == [8, 0, None, 1]
    assert _one(spark, tsql.pattern_index("error%", "t"), schema, *rows) == [1, 0, None, 0]
    assert _one(spark, tsql.pattern_index("%lives", "t"), schema, *rows) == [0, 0, None, 3]
    assert _one(spark, tsql.char_index("SEVERITY", "t"), schema, *rows) == [14, 0, None, 0]
    assert _one(spark, tsql.char_index("e", "t", 3), schema, *rows) == [15, 12, None, 6]


def test_stuff(spark):
    schema = "t string"
    rows = [("abcdef",), ("ab",), (None,)]
    assert _one(spark, tsql.stuff("t", 2, 3, "XY"), schema, *rows) == ["aXYef", "aXY", None]
    assert _one(spark, tsql.stuff("t", 3, 1, "Z"), schema, *rows) == ["abZdef", None, None]
    assert _one(spark, tsql.stuff("t", 1, -1, "Z"), schema, *rows) == [None, None, None]


def test_binary_text(spark):
    df = spark.createDataFrame([(bytearray(b"\x0a\xff"), "0x0AFF"), (None, "zz")], "b binary, t string")
    out = df.select(tsql.hex_text("b").alias("h"), tsql.binary_from_hex_text("t").alias("u"),
                    tsql.wide_text(F.encode(F.lit("Zoë"), "UTF-16LE")).alias("w")).collect()
    assert [(r.h, r.u, r.w) for r in out] == [("0x0AFF", bytearray(b"\x0a\xff"), "Zoë"), (None, None, "Zoë")]

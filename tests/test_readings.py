from decimal import Decimal

from pyspark.sql import functions as F

from ballotflow.functions import checked_int, percent_of, point_change, read_int, read_time


def test_read_int(spark):
    texts = [" 12", "1.0", "abc", "7 ", "1e3", "-", "１２", " ", "-3", "+5", "01",
             "99999999999", None, "2147483647", "-2147483648", "2147483648", "\t4",
             "1\n", "+-5", "1 2", "٣", "0x10", ".5", "1.", "+", "-0"]
    expected = [12, None, None, 7, None, None, None, None, -3, 5, 1,
                None, None, 2147483647, -2147483648, None, None,
                None, None, None, None, None, None, None, None, 0]
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    got = [r[0] for r in df.select(read_int("x")).collect()]
    assert got == expected


def test_read_time(spark):
    df = spark.createDataFrame(
        [("06/10/2030 17:32:48",), ("31/02/2030 10:00:00",), ("6/10/2030 17:32:48",), ("x",), (None,),
         ("06/10/2030 24:00:00",), ("06/10/2030 23:59:60",), ("06/10/2030 17:32:48\n",), ("06/10/2030 17:32:4８",)],
        "s string",
    )
    got = [r[0] for r in df.select(read_time("s")).collect()]
    assert str(got[0]) == "2030-10-06 17:32:48"
    assert got[1:] == [None] * 8
    assert dict(df.select(read_time("s").alias("t")).dtypes)["t"] == "timestamp_ntz"


def test_percent_rounds_the_double_ratio(spark):
    df = spark.createDataFrame([(23, 160), (1, 3), (2, 3), (0, 0), (None, 5), (5, None)], "a int, b bigint")
    got = [r[0] for r in df.select(percent_of("a", "b")).collect()]
    assert got == [Decimal("14.37"), Decimal("33.33"), Decimal("66.67"), None, None, None]


def test_point_change_subtracts_rounded_shares(spark):
    df = spark.createDataFrame([(1, 3, 2, 3)], "a int, b bigint, c int, d bigint")
    s1, s2 = percent_of("a", "b"), percent_of("c", "d")
    (got,) = df.select(point_change(s1, s2)).first()
    assert got == Decimal("33.34")


def test_checked_int_fails_on_overflow(spark):
    import pytest

    ok = spark.createDataFrame([(5,), (None,)], "x bigint").select(checked_int("x")).collect()
    assert [r[0] for r in ok] == [5, None]
    with pytest.raises(Exception):
        spark.range(1).select(checked_int(F.lit(2**40))).collect()

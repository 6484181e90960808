"""Hand-worked cases for the column expressions."""

from decimal import Decimal

from pyspark.sql import functions as F

from campusdw.functions import (decode_regsource, mask_name, mask_phone, parse_decimal, redact, rounded_mean,
                                rounded_share, score_band)


def _col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_mask_name(spark):
    df = _col(spark, ["王小明", "Al", "", None, " Bo"])
    got = [r[0] for r in df.select(mask_name(F.col("v"))).collect()]
    assert got == ["王XX", "AXX", "XX", None, " XX"]


def test_mask_phone(spark):
    df = _col(spark, ["13812345678", "1234567", "12", None, "+86 13812345678"])
    got = [r[0] for r in df.select(mask_phone(F.col("v"))).collect()]
    assert got == ["138*****678", "123*****", "12*****", None, "+86*****2345678"]


def test_redact(spark):
    got = [r[0] for r in _col(spark, ["abc", None]).select(redact(F.col("v"))).collect()]
    assert got == ["******", "******"]


def test_decode_regsource(spark):
    df = _col(spark, ["1", "2", "3", "4", "01", None, "0", "5", " 1"])
    got = [r[0] for r in df.select(decode_regsource(F.col("v"))).collect()]
    assert got == ["PC", "MOBILE", "APP", "WECHAT", "other", "other", "other", "other", "other"]


def test_parse_decimal_rounds_half_away_from_zero(spark):
    df = _col(spark, ["2.25", "-2.25", "2.249", "99.95", "abc", "", None, "1e5", " 12", "73.25", "+4"])
    got = [r[0] for r in df.select(parse_decimal(F.col("v"), 10, 1)).collect()]
    assert got == [Decimal("2.3"), Decimal("-2.3"), Decimal("2.2"), Decimal("100.0"), None, None, None, None,
                   None, Decimal("73.3"), Decimal("4.0")]


def test_parse_money_bounds(spark):
    df = _col(spark, ["999999.9999", "1000000", "999999.99995", "-5", "N/A"])
    got = [r[0] for r in df.select(parse_decimal(F.col("v"), 10, 4)).collect()]
    assert got == [Decimal("999999.9999"), None, None, Decimal("-5.0000"), None]


def test_score_band(spark):
    df = _col(spark, ["0", "20", "20.1", "60", "100", "100.1", "-1", None], "v string")
    got = [r[0] for r in df.select(score_band(F.col("v").cast("decimal(10,1)"))).collect()]
    assert got == ["0-20", "0-20", "20-40", "40-60", "80-100", None, None, None]


def test_rounded_share_is_exact(spark):
    pairs = [(29, 200), (2, 3), (1, 3), (1, 8), (0, 5), (3, 0), (125000, 1000000), (124999, 1000000)]
    df = spark.createDataFrame(pairs, "a long, n long")
    got = [r[0] for r in df.select(rounded_share(F.col("a"), F.col("n"))).collect()]
    assert got == [Decimal("0.15"), Decimal("0.67"), Decimal("0.33"), Decimal("0.13"), Decimal("0.00"), None,
                   Decimal("0.13"), Decimal("0.12")]


def test_rounded_mean(spark):
    df = spark.createDataFrame([("120.1", 2), ("-0.3", 2), ("100.0", 0), ("180.1", 3)], "s string, n long")
    got = [r[0] for r in df.select(rounded_mean(F.col("s").cast("decimal(10,1)"), F.col("n"), 1, 4, 1)).collect()]
    # 60.05 -> 60.1, -0.15 -> -0.2, no values -> NULL, 60.0333 -> 60.0
    assert got == [Decimal("60.1"), Decimal("-0.2"), None, Decimal("60.0")]


def test_numbers_with_a_line_break_are_not_numbers(spark):
    df = spark.createDataFrame([("70\n",), ("70\r\n",), ("70",)], "v string")
    got = [r[0] for r in df.select(parse_decimal(F.col("v"), 10, 1).cast("double")).collect()]
    assert got == [None, None, 70.0]

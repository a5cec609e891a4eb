from pyspark.sql import functions as F

from panelcast.config import DEFAULT_CONFIG as CFG
from panelcast.functions.columns import clean_city, normalize_pack, pad_code, period_parts


def test_pack_codes_pad_then_remap_once(spark):
    df = spark.createDataFrame([("4777502",), ("647001",), ("12345678",), (None,),
                                ("3120799",), ("835012",), ("5281499",)], "c string")
    # The default rules move 31207.. to 52814.. and 08350.. to 61093..; a
    # code already on a new prefix is left alone.
    out = [r[0] for r in df.select(normalize_pack("c", CFG.prefix_rules)).collect()]
    assert out == ["4777502", "0647001", "12345678", None, "5281499", "6109312", "5281499"]


def test_rules_apply_in_order_and_never_twice(spark):
    rules = (("47775", "58906"), ("06470", "64895"))
    df = spark.createDataFrame([("4777502",), ("647001",), ("12345678",), (None,)], "c string")
    out = [r[0] for r in df.select(normalize_pack("c", rules)).collect()]
    assert out == ["5890602", "6489501", "12345678", None]


def test_pad_never_truncates(spark):
    df = spark.createDataFrame([("12345678",), ("45",)], "c string")
    assert [r[0] for r in df.select(pad_code("c", 4)).collect()] == ["12345678", "0045"]


def test_period_parts(spark):
    df = spark.createDataFrame([("20200315",), ("202013",), ("201701.0",), ("201812",)], "p string")
    y, m, q = period_parts("p")
    out = [tuple(r) for r in df.select(y, m, q).collect()]
    assert out == [("2020", "202003", "2020Q1"), ("2020", "202013", "2020"),
                   ("2017", "201701", "2017Q1"), ("2018", "201812", "2018Q4")]


def test_geography_markers_removed_anywhere(spark):
    df = spark.createDataFrame([("京原市",), ("市辖区",), ("省城市区",), (None,)], "c string")
    out = [r[0] for r in df.select(clean_city("c", CFG.geo_markers, CFG.city_aliases)).collect()]
    assert out == ["京原", "京原", "城区", None]

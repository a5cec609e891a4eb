"""Round trips through the file sources and sinks, each in a fresh folder."""

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.sources import files
from panelcast.sources.stages import StageStore, shuffles_released, write_report

SCHEMA = T.StructType([T.StructField("code", T.StringType()), T.StructField("value", T.DoubleType())])
ROWS = [("0012345", 1.5), ("007", None), ("A-9", -2.0)]

# Texts that break careless readers, made up for these tests.
HARD = ["plain", None, "", "  blanks  ", 'q"uote', '"quoted"', "back\\slash", "\\", "a,b;c|d", "tab\tx", "line\nbreak", "cr\r\nlf", "\r", "\n",
        "#hash", '"', '\\"', "007", "202001.0", "NULL", "null", "\\N", ",", "é😀", "'", 'a"\n,b', "\t", " ", "-", '""', "a\\\nb", "宁 市"]
WIDE = T.StructType([T.StructField("hospital_name", T.StringType()), T.StructField("received_at", T.TimestampType()),
                     T.StructField("pack code", T.StringType()), T.StructField("value", T.DoubleType())])


def put(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return os.path.join(folder, name)


def rows_of(df):
    return sorted(map(repr, map(tuple, df.collect())))


@pytest.mark.parametrize("sep", [",", "\t", "|"])
def test_delimited_files_keep_codes_as_text(spark, sep):
    path = put(tempfile.mkdtemp(prefix="text-"), "a.txt", "\n".join(["code,value", "0012345,1.5", "007,", "A-9,-2.0", ""]).replace(",", sep))
    assert rows_of(files.scan_delimited(spark, path, SCHEMA, sep)) == sorted(map(repr, ROWS))


def test_a_value_of_the_wrong_type_fails(spark):
    path = put(tempfile.mkdtemp(prefix="text-"), "a.csv", "code,value\n1,2.0\n2,two\n")
    with pytest.raises(Exception, match="MALFORMED|FAILFAST"):
        files.scan_delimited(spark, path, SCHEMA).collect()


def test_region_skips_banner_and_extra_columns(spark):
    path = put(tempfile.mkdtemp(prefix="region-"), "r.csv", "\ufeffReport title\nrun date\ncode,value,extra\r\n0012345,1.5,x\n007,,y\n\nA-9,-2.0,z\n")
    assert rows_of(files.scan_region(spark, path, 2, SCHEMA)) == sorted(map(repr, ROWS))


def test_drop_folder_of_different_layouts(spark):
    """Text comes back unchanged whatever the column order, separator and headings of its file."""
    rows = [(x, datetime(2020, 1, 2, 3, 4, 5, i) if i % 3 else None, HARD[-i - 1], [0.1 + 0.2, 1e-300, -0.0, None, 123456789.123456789][i % 5])
            for i, x in enumerate(HARD)]
    folder = tempfile.mkdtemp(prefix="drop-")
    first, rest = (spark.createDataFrame(x, WIDE) for x in (rows[:10], rows[10:]))
    files.write_delimited(first.toDF("Hospital Name", "RECEIVED AT", "Pack-Code", "value").coalesce(1), f"{folder}/one/2020", "\t")
    rest = rest.select("value", "pack code", "hospital_name", "received_at")
    files.write_delimited(rest.toDF("Value", "packcode", "hospital.name", "received_at").coalesce(2), f"{folder}/two")
    put(folder, "_notes.txt", "not a delivery")
    put(folder, "short.csv", "\ufeffPACK CODE;Value\nX;1\n")
    wanted = [*rows, (None, None, "X", 1.0)]
    assert rows_of(files.import_folder(spark, folder, WIDE)) == sorted(map(repr, wanted))
    by_file = files.import_folder(spark, folder, WIDE, lineage="file").where("`pack code` = 'X'").collect()
    assert [x["file"].endswith("/short.csv") for x in by_file] == [True]
    assert files.import_folder(spark, folder, WIDE, wanted=lambda name: name.endswith(".none")).count() == 0


def test_headings_that_would_lose_data():
    assert files.match_headings('"Pack, Code"|value', ["value", "pack_code"]) == ("|", ("pack_code", "value"))
    with pytest.raises(ValueError, match="no column"):
        files.match_headings("code,worth", ["code", "value"])
    with pytest.raises(ValueError, match="same column"):
        files.match_headings("Code,code,value", ["code", "value"])


def test_stage_and_report_round_trip(spark):
    d = tempfile.mkdtemp(prefix="stage-")
    schema = "quarter string, city string, sales double"
    rows = [("2020", "a", 1.0), ("2018Q1", None, 2.5), (None, "b", None)]
    store = StageStore(spark, d)
    out = store.materialize("s", lambda: spark.createDataFrame(rows, schema), ["quarter"])
    assert out.schema.simpleString() == "struct<quarter:string,city:string,sales:double>"
    assert sorted(map(tuple, out.collect()), key=str) == sorted(rows, key=str)
    write_report(out, os.path.join(d, "report"), ["quarter", "city"])
    back = spark.read.schema(schema).option("header", True).csv(os.path.join(d, "report"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_shuffle_files_go_when_their_action_ends(spark):
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    with shuffles_released(spark):
        assert spark.conf.get(name) == "true"
        counted = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count().checkpoint()
    assert spark.conf.get(name) == before
    assert sum(r["count"] for r in counted.collect()) == 1000

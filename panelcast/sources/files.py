"""Text files as they are delivered: any column order, headings written for people, banners.

All readers take a declared schema, never inference, so codes stay text. A value
that doesn't fit its type fails the scan instead of turning into null. Null
and empty text stay different: a null is nothing between two separators, an
empty text a pair of quotes. Quotes, separators and line breaks inside quoted values are kept.
"""

from __future__ import annotations

import csv
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.sources.stages import TEXT_FORMAT, hadoop_fs

#: Tried in this order on a file's heading line.
SEPARATORS = (",", "\t", ";", "|")
#: What the parser may take for null besides nothing at all: a code point that is no character.
_NO_TEXT = "\uffff"


def scan_delimited(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType, sep: str = ",",
                   encoding: str = "UTF-8", line_breaks: bool = False) -> DataFrame:
    """Files with a heading line whose columns stand in the schema's order.

    With ``line_breaks``, values may hold line breaks; a file is then read by one task,
    otherwise large files are split.
    """
    return (spark.read.schema(schema).options(**TEXT_FORMAT, sep=sep, encoding=encoding, multiLine=line_breaks,
                                              mode="FAILFAST", nullValue=_NO_TEXT)
            .csv(paths if isinstance(paths, str) else list(paths)))


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write files that ``scan_delimited`` reads back unchanged."""
    df.write.options(**TEXT_FORMAT, sep=sep, emptyValue='""').csv(path)


def first_lines(spark: SparkSession, path: str, count: int = 1, encoding: str = "UTF-8") -> list[str]:
    """The first lines of a file, without reading more of it."""
    fs, p = hadoop_fs(spark, path)
    io = spark.sparkContext._jvm.java.io
    reader = io.BufferedReader(io.InputStreamReader(fs.open(p), encoding))
    try:
        lines = [reader.readLine() for _ in range(count)]
    finally:
        reader.close()
    return [x.removeprefix("\ufeff") for x in lines if x is not None]


def scan_region(spark: SparkSession, path: str, header_row: int, schema: T.StructType, sep: str = ",",
                encoding: str = "UTF-8") -> DataFrame:
    """An exported report whose table starts below a banner.

    ``header_row`` is the 0-based line of the heading. The lines after it are parsed into the
    schema's columns; further columns are ignored and blank lines skipped. The file is
    read line by line, so a large one is split between tasks.
    """
    banner = first_lines(spark, path, header_row + 1, encoding)
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    line = F.rtrim(F.regexp_replace("value", "^\ufeff", ""))
    body = spark.read.option("encoding", encoding).text(path).where((F.trim("value") != "") & ~line.isin([x.rstrip() for x in banner]))
    return body.select(F.from_csv("value", ddl, {"sep": sep}).alias("r")).select("r.*")


# --------------------------------------------------------------------------
# Drop folders
# --------------------------------------------------------------------------

def plain_heading(heading: str) -> str:
    """A heading in lower case, letters and digits only: what headings are compared by."""
    return "".join(c for c in heading.lower() if c.isalnum())


def match_headings(line: str, columns: Sequence[str], separators: Sequence[str] = SEPARATORS) -> tuple[str, tuple[str, ...]]:
    """The separator of a heading line and the column that each heading means.

    A heading that means no column, or two that mean the same, would lose data, so they raise an error.
    """
    known = {plain_heading(c): c for c in columns}
    tries = {sep: [plain_heading(x) for x in next(csv.reader([line], delimiter=sep), [])] for sep in separators}
    sep = max(tries, key=lambda s: sum(x in known for x in tries[s]))
    found = tries[sep]
    if strange := [x for x in found if x not in known]:
        raise ValueError(f"headings that mean no column: {strange} in {line!r}")
    if len(set(found)) < len(found):
        raise ValueError(f"headings that mean the same column in {line!r}")
    return sep, tuple(known[x] for x in found)


def list_files(spark: SparkSession, folder: str, wanted: Callable[[str], bool] = lambda name: True) -> list[str]:
    """The paths of all non-empty files below a folder, without those whose name begins with ``_`` or ``.``."""
    fs, p = hadoop_fs(spark, folder)
    found, out = fs.listFiles(p, True), []
    while found.hasNext():
        status = found.next()
        name = status.getPath().getName()
        if status.getLen() and name[0] not in "_." and wanted(name):
            out.append(status.getPath().toString())
    return sorted(out)


def import_folder(spark: SparkSession, folder: str, schema: T.StructType, encoding: str = "UTF-8",
                  line_breaks: bool = True, lineage: str | None = None,
                  wanted: Callable[[str], bool] = lambda name: True) -> DataFrame:
    """Every delivered text file below a folder as one table of the schema's columns.

    Files may differ in column order, separator and the way headings are written. The driver reads
    each file's heading line; files of the same layout are then one scan. A column
    that a file lacks is null there. ``lineage`` names a further column for each row's file.
    """
    files = list_files(spark, folder, wanted)
    with ThreadPoolExecutor(16) as pool:
        lines = list(pool.map(lambda path: first_lines(spark, path, 1, encoding)[0], files))
    layouts: dict[tuple[str, tuple[str, ...]], list[str]] = {}
    for path, line in zip(files, lines):
        layouts.setdefault(match_headings(line, schema.fieldNames()), []).append(path)
    out = spark.createDataFrame([], schema)
    if lineage:
        out = out.withColumn(lineage, F.lit("").cast("string"))
    for (sep, columns), paths in layouts.items():
        rows = scan_delimited(spark, paths, T.StructType([schema[c] for c in columns]), sep, encoding, line_breaks)
        if lineage:
            rows = rows.select("*", F.col("_metadata.file_path").alias(lineage))
        out = out.unionByName(rows, allowMissingColumns=True)
    return out

"""Stage tables: write each stage once, read it back, resume after a stop.

A stage is materialised as Parquet under a run folder. Its ``_SUCCESS`` marker
is written by Spark's commit protocol only after every task has committed, so
a folder without it is an interrupted write and is rebuilt (overwritten), and
a folder with it is reused as is. Reading a written stage back cuts the
lineage, so later stages neither recompute it nor carry its whole plan, and a
lost executor only costs the tasks of the stage being written.

The run folder lives under the session's ``spark.checkpoint.dir`` (a shared
folder on a cluster). Only when that setting is missing, as in a local test
session, is a fresh local folder created for it.
"""

from __future__ import annotations

import hashlib
import json
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: How text files hold their values, for writing and reading: quotes are doubled, blanks kept.
TEXT_FORMAT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False, "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder: ``spark.checkpoint.dir``, or the one set on the context.

    Only a local session without either gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="panelcast-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def written(df: DataFrame) -> DataFrame:
    """The rows, computed once: written to the checkpoint folder as Parquet and read back."""
    path = f"{checkpoint_root(df.sparkSession)}/written-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Inside, an action's shuffle files are removed when it ends, not when the session happens to collect garbage.

    Suits jobs of many actions that each write their result. Running an action twice on the same
    DataFrame object computes its shuffles again.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_fs(spark, path)
    return bool(fs.exists(p))


def input_fingerprint(spark: SparkSession, paths: Sequence[str], extra: object = None) -> str:
    """A short hash of the input files' names, sizes and modification times.

    A run folder keyed by it is reused only while the inputs are unchanged.
    """
    parts = []
    for path in sorted(paths):
        fs, p = hadoop_fs(spark, path)
        if not fs.exists(p):
            parts.append((path, None))
            continue
        it = fs.listFiles(p, True)
        files = []
        while it.hasNext():
            st = it.next()
            files.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
        parts.append((path, sorted(files)))
    blob = json.dumps([parts, repr(extra)], sort_keys=True, default=str)
    return hashlib.sha256(blob.encode()).hexdigest()[:16]


class StageStore:
    """Materialise named stages under one run folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def done(self, name: str) -> bool:
        return path_exists(self.spark, f"{self.path(name)}/_SUCCESS")

    def materialize(self, name: str, build: Callable[[], DataFrame],
                    partition_by: Sequence[str] = ()) -> DataFrame:
        """Return the stage's rows, building and writing them only if not yet done."""
        if not self.done(name):
            df = build()
            # First the schema: a stage counts as done once its data is complete.
            self._write_schema(name, df.schema)
            write_stage(df, self.path(name), partition_by)
        return self.read(name)

    def _write_schema(self, name: str, schema: T.StructType) -> None:
        # The schema travels in a small file next to the stage so that a
        # resumed run reads partition columns back with their declared types.
        fs, p = hadoop_fs(self.spark, f"{self.path(name)}.schema.json")
        out = fs.create(p, True)
        try:
            out.write(bytearray(schema.json().encode("utf-8")))
        finally:
            out.close()

    def read(self, name: str) -> DataFrame:
        fs, p = hadoop_fs(self.spark, f"{self.path(name)}.schema.json")
        jvm = self.spark.sparkContext._jvm
        stream = fs.open(p)
        try:
            raw = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        schema = T.StructType.fromJson(json.loads(raw))
        df = self.spark.read.schema(schema).parquet(self.path(name))
        return df.select(*schema.fieldNames())


def write_stage(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a stage table, replacing an interrupted or earlier write."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_report(df: DataFrame, path: str, order_by: Sequence[str] = ()) -> None:
    """Export a report as CSV with a header, globally sorted by ``order_by``.

    The sort is a range-partitioned sort, so the part files are in key order; nulls come last.
    Blanks at the ends of texts are kept.
    """
    keys = [F.asc_nulls_last(c) if isinstance(c, str) else c for c in order_by]
    out = df.orderBy(*keys) if keys else df
    out.write.mode("overwrite").options(**TEXT_FORMAT).csv(path)

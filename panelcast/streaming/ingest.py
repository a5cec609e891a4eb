"""Keep the monthly panel current as feed files arrive.

Each feed runs through two streams, and Spark keeps the progress of both:

1. The drop folder is read with its declared schema, cleaned, and appended to a table of
   arrivals by Spark's file sink, whose log lists each file's rows exactly once.
2. The arrivals are read as a stream. The months in a batch are summed anew from all their
   arrivals, and their partitions of the ``cells`` table are replaced. A batch that runs
   again writes the same rows.

Copies and re-deliveries of a sale are counted once when a month is summed, however late they come,
so neither the order of files nor a file that is delivered twice changes the result. A late row replaces its
cell's total. The work of a batch grows with the months it touches.

Cells are kept by the facility's name as delivered and are resolved when the panel is read. So
sales of a facility that the universe does not list yet appear as soon as it does. Once all
files have been read, the panel equals the batch ``consolidate_panel`` over the same tables.

A delivery is a new file: a file that changes after it was read is not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.config import DEFAULT_CONFIG, ProjectionConfig
from panelcast.functions.columns import in_report_window
from panelcast.plans import conform as C
from panelcast.sources.stages import hadoop_fs, path_exists
from panelcast.sources.tables import SCHEMAS, Tables

# The sales-feed folders that make up the panel.
SALES_FOLDERS = ("hospital", "molecule")
#: Before every arrival month: for rows that come without an arrival time.
NO_ARRIVAL = "000000"
#: What one figure of the panel belongs to.
PANEL_CELL = ["month", "facility_id", "pack_id"]

CELL = ["folder", "year", "quarter", "province", "city", "district", "name", "raw_code"]
_CELLS = ", ".join(f"{c} string" for c in CELL) + ", units double, sales double, month string"
_ARRIVALS = _CELLS.replace(", month", ", received_at timestamp, month")


def _file_stream(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A stream of the table's files.

    A table stored as a folder is streamed as is; a table stored as a single
    file is streamed from its folder, filtered to its file name.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    fs, p = hadoop_fs(spark, path)
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())


class IncrementalPanel:
    """The panel of one input folder, with its state under ``root``."""

    def __init__(self, spark: SparkSession, input_root: str, root: str, cfg: ProjectionConfig = DEFAULT_CONFIG):
        self.spark, self.t, self.root, self.cfg = spark, Tables(spark, input_root), root.rstrip("/"), cfg

    # -- streams ----------------------------------------------------------------
    def update(self) -> None:
        """Read the files that have arrived since the last call."""
        for feed in ("sales_feed", "city_feed"):
            self._run(self._arriving(feed).writeStream.partitionBy("month").format("parquet")
                      .option("path", self._path("arrivals", feed)), f"{feed}-arrivals")
            if path_exists(self.spark, self._path("arrivals", feed)):
                stream = self.spark.readStream.schema(_ARRIVALS).parquet(self._path("arrivals", feed))
                self._run(stream.writeStream.foreachBatch(lambda df, _, feed=feed: self.replace_months(feed, df)),
                          f"{feed}-cells")

    def _run(self, writer, name: str) -> None:
        (writer.option("checkpointLocation", f"{self.root}/progress/{name}")
         .trigger(availableNow=True).start().awaitTermination())

    def _path(self, table: str, feed: str) -> str:
        return f"{self.root}/{table}/{feed}"

    def _arriving(self, feed: str) -> DataFrame:
        """The feed's cleaned rows of the reporting window that can count."""
        rows = _file_stream(self.spark, self.t.path(feed), feed)
        if feed == "city_feed":
            rows = (C.city_feed_rows(rows, self.cfg).withColumn("folder", F.lit("city"))
                    .withColumn("district", F.lit(None).cast("string"))
                    .withColumn("received_at", F.lit(None).cast("timestamp")))
        else:
            rows = C.sales_feed_rows(rows, SALES_FOLDERS, self.cfg)
        return (rows.where(in_report_window("year", "quarter", self.cfg.report_years, self.cfg.excluded_quarters))
                .where((F.col("units") > 0) & (F.col("sales") > 0) & F.col("raw_code").isNotNull())
                .select(*CELL, "units", "sales", "received_at", "month"))

    def replace_months(self, feed: str, batch: DataFrame) -> None:
        """Sum the months that occur in the batch from all their arrivals and replace their cells."""
        months = [r["month"] for r in batch.select("month").distinct().collect()]  # of the reporting window
        if months:
            cells = (self.sales_once(feed).where(F.col("month").isin(months)).groupBy(*CELL, "month")
                     .agg(F.sum("units").alias("units"), F.sum("sales").alias("sales")))
            (cells.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month")
             .parquet(self._path("cells", feed)))

    # -- results ----------------------------------------------------------------
    def _read(self, table: str, feed: str, schema: str) -> DataFrame:
        path = self._path(table, feed)
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def sales_once(self, feed: str) -> DataFrame:
        """Each sale once, with the arrival of its first copy."""
        return (self._read("arrivals", feed, _ARRIVALS).groupBy(*CELL, "month", "units", "sales")
                .agg(F.min("received_at").alias("received_at")))

    def _resolved(self, sales: DataFrame, city: DataFrame, keep: tuple[str, ...] = ()) -> list[DataFrame]:
        crosswalk = C.facility_crosswalk(self.t.outlet_universe, self.cfg)
        products = C.product_master(self.t.pack_master, self.t.pack_legacy, self.t.pack_molecules, self.cfg)
        return [C.resolve_sales_keys(sales, crosswalk, products, self.cfg, keep).drop("folder"),
                C.resolve_city_keys(city.drop("district"), crosswalk, products, self.cfg, keep)]

    def panel(self) -> DataFrame:
        """The panel over everything that has arrived."""
        feeds = self._resolved(self._read("cells", "sales_feed", _CELLS), self._read("cells", "city_feed", _CELLS))
        return C.consolidate_panel(feeds, self.t.market_packs)

    def gains(self) -> DataFrame:
        """What every arrival month added to each panel cell.

        The arrival month is that of the sale's first copy, in UTC. Sales without arrival time come first.
        """
        day = F.date_from_unix_date(F.expr("unix_micros(received_at) div 86400000000").cast("int"))
        arrival = F.coalesce(F.date_format(day, "yyyyMM"), F.lit(NO_ARRIVAL))
        feeds = [self.sales_once(feed).withColumn("arrival_month", arrival) for feed in ("sales_feed", "city_feed")]
        sales, city = self._resolved(*feeds, keep=("arrival_month",))
        packs = self.t.market_packs.select("pack_id").distinct()
        return (sales.unionByName(city).join(F.broadcast(packs), "pack_id", "left_semi").groupBy("arrival_month", *PANEL_CELL)
                .agg(F.sum("units").alias("units"), F.sum("sales").alias("sales")))

    def states(self) -> DataFrame:
        """Each panel cell's totals after every arrival month in which it gained a sale."""
        upto = Window.partitionBy(*PANEL_CELL).orderBy("arrival_month")
        return self.gains().select("arrival_month", *PANEL_CELL, F.sum("units").over(upto).alias("units"),
                                   F.sum("sales").over(upto).alias("sales"))


def incremental_panel(spark: SparkSession, input_root: str, state_root: str,
                      cfg: ProjectionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Read the feed files that are new since the last call; return the panel."""
    kept = IncrementalPanel(spark, input_root, state_root, cfg)
    kept.update()
    return kept.panel()

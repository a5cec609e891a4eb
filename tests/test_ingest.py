"""The panel kept from streams: restarts, failures, replays, late files and late facilities."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from panelcast import queries as Q
from panelcast.plans.run import Pipeline
from panelcast.streaming.ingest import IncrementalPanel, incremental_panel


def rows_of(df):
    rows = [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()]
    return sorted(rows, key=lambda t: tuple((v is None, str(v)) for v in t))


def batch_panel(spark, root):
    return rows_of(Pipeline(spark, root, store_root=tempfile.mkdtemp(prefix="batch-")).panel())


@pytest.fixture()
def drop(spark, data_dir):
    """A folder with all tables but the sales feed and the universe, and these two for tests to deliver in parts."""
    source, root = os.path.join(data_dir, "sf0.001"), tempfile.mkdtemp(prefix="drop-")
    for name in os.listdir(source):
        if name.endswith(".parquet") and name not in ("sales_feed.parquet", "outlet_universe.parquet"):
            os.symlink(os.path.join(source, name), os.path.join(root, name))
    return root, spark.read.parquet(f"{source}/sales_feed.parquet"), spark.read.parquet(f"{source}/outlet_universe.parquet")


def deliver(df, root, name="sales_feed"):
    df.coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")


def test_ingest_equals_batch_panel_and_restarts_cleanly(spark, data_dir):
    root, state = os.path.join(data_dir, "sf0.001"), tempfile.mkdtemp(prefix="stream-")
    batch = batch_panel(spark, root)
    assert rows_of(incremental_panel(spark, root, state)) == batch
    assert rows_of(incremental_panel(spark, root, state)) == batch


def test_late_replayed_and_unordered_files_and_late_facilities(spark, drop):
    root, sales, universe = drop
    first = F.coalesce(F.substring("province", 1, 2).isin("京原", "南岭", "山湖"), F.lit(False))
    early = F.col("received_at") < "2019-07-01"
    deliver(universe.where(first), root, "outlet_universe")
    deliver(sales.where(~early), root)  # later arrivals are read first
    before = rows_of(Q.incremental_feed_ingest(spark, root))
    deliver(universe.where(~first), root, "outlet_universe")
    deliver(sales.where(early), root)
    deliver(sales.where(early), root)  # the same delivery once more
    batch = batch_panel(spark, root)
    assert 0 < len(before) < len(batch)
    assert rows_of(Q.incremental_feed_ingest(spark, root)) == batch

    whole = tempfile.mkdtemp(prefix="whole-")
    for name in os.listdir(root):
        if name != "sales_feed.parquet":
            os.symlink(os.path.join(root, name), os.path.join(whole, name))
    deliver(sales, whole)
    states = rows_of(Q.incremental_feed_ingest_partial(spark, root))
    assert states == rows_of(Q.incremental_feed_ingest_partial(spark, whole))
    last = {row[1:4]: row[4:] for row in sorted(states)}
    assert last == {(row[1], row[6], row[11]): row[12:14] for row in batch}


def test_a_failed_batch_runs_again_and_replaces_only_its_months(spark, drop, monkeypatch):
    root, sales, universe = drop
    deliver(universe, root, "outlet_universe")
    deliver(sales.where("received_at < '2019-07-01'"), root)
    state = tempfile.mkdtemp(prefix="fail-")
    replace = IncrementalPanel.replace_months

    def lost(self, feed, batch):
        replace(self, feed, batch)
        raise RuntimeError("made-up failure after every write of the batch")

    monkeypatch.setattr(IncrementalPanel, "replace_months", lost)
    with pytest.raises(Exception, match="made-up failure"):
        incremental_panel(spark, root, state)
    monkeypatch.setattr(IncrementalPanel, "replace_months", replace)
    assert rows_of(incremental_panel(spark, root, state)) == batch_panel(spark, root)

    months = f"{state}/cells/sales_feed"
    files = {m: os.listdir(f"{months}/{m}") for m in os.listdir(months) if m.startswith("month=")}
    late = sales.where("month = '202006' and received_at >= '2019-07-01'")
    deliver(late, root)
    assert rows_of(incremental_panel(spark, root, state)) == batch_panel(spark, root)
    assert [m for m in files if os.listdir(f"{months}/{m}") != files[m]] in ([], ["month=202006"])


def test_states_add_up_by_first_arrival(spark, drop):
    """A copy that comes later counts with the first arrival."""
    root, sales, universe = drop
    deliver(universe, root, "outlet_universe")
    facility = universe.where("facility_name is not null").first()
    pack = spark.read.parquet(f"{root}/market_packs.parquet").where("market = 'ANTIPLATELET'").agg(F.min("pack_id")).first()[0]
    row = {"source_file": "hospital/made_up", "month": "201905", "province": facility.province, "city": facility.city, "county": facility.district,
           "hospital_name": facility.facility_name, "packcode": pack, "volume": 1.0}
    for when, value in (("2020-04-30 23:59:59", 5.0), ("2020-05-01 00:00:00", 10.0), ("2020-02-01 00:00:00", 10.0)):
        made = spark.createDataFrame([tuple((row | {"value": value}).get(c) for c in sales.columns)], sales.schema)
        deliver(made.withColumn("received_at", F.lit(when).cast("timestamp")), root)
    states = Q.incremental_feed_ingest_partial(spark, root).where("arrival_month > '000000'").orderBy("arrival_month")
    assert [(r.arrival_month, r.sales, r.units) for r in states.collect()] == [("202002", 10.0, 1.0), ("202004", 15.0, 2.0)]

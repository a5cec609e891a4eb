"""Stage tables, resume after a stop, and plan shape."""

import os
import tempfile

from panelcast.plans.run import Pipeline


def _rows(df):
    rows = [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()]
    return sorted(rows, key=lambda t: tuple((v is None, str(v)) for v in t))


def test_resume_reuses_finished_stages(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    store = tempfile.mkdtemp(prefix="resume-")
    first = Pipeline(spark, root, store_root=store)
    first.panel()
    marker = os.path.join(store, "panel", "_SUCCESS")
    stamp = os.path.getmtime(marker)
    # A new run on the same folder picks up the written panel and goes on.
    second = Pipeline(spark, root, store_root=store)
    out = second.run()
    assert os.path.getmtime(marker) == stamp
    fresh = Pipeline(spark, root, store_root=tempfile.mkdtemp(prefix="fresh-")).run()
    assert _rows(out) == _rows(fresh)
    assert os.path.exists(os.path.join(store, "reports", "national_delivery", "_SUCCESS"))


def test_short_gap_reads_the_panel_without_a_copy_of_it(spark, data_dir):
    store = tempfile.mkdtemp(prefix="short-")
    p = Pipeline(spark, os.path.join(data_dir, "sf0.001"), store_root=store)
    targets = p.cohort(p.cfg.short_gap.name).where("is_target = 1")
    assert targets.count() == p.panel().where(f"city = '{p.cfg.short_gap_city}'").count() > 0
    assert [n for n in os.listdir(store) if not n.endswith((".json", ".crc"))] == ["panel"]


def test_scan_prunes_columns_and_pushes_the_folder_filter(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    p = Pipeline(spark, root, store_root=tempfile.mkdtemp(prefix="plan-"))
    plan = p.main_feed()._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(source_file,hospital/)" in plan
    scan = [line for line in plan.splitlines() if "sales_feed" in line and "ReadSchema" in line]
    assert scan and "prd_desc" not in scan[0] and "received_at" not in scan[0]


def test_no_python_evaluation_in_the_run_plans(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    p = Pipeline(spark, root, store_root=tempfile.mkdtemp(prefix="plan-"))
    for df in (p.panel(), p.projected_sample(), p.priced(), p.national_delivery()):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_audit_exports_a_report_and_follows_its_input(spark, data_dir, tmp_path):
    from panelcast import queries as Q
    from panelcast.sources.files import scan_delimited

    for name in os.listdir(f"{data_dir}/sf0.001"):
        if name in ("audit_quarters.parquet", "market_packs.parquet"):
            (tmp_path / name).write_bytes(open(f"{data_dir}/sf0.001/{name}", "rb").read())
    rows = Q.audit_extract(spark, str(tmp_path))
    before = rows.count()
    report = scan_delimited(spark, Q.pipeline(spark, str(tmp_path)).report_path("audit_extract"), rows.schema)
    assert _rows(report) == _rows(rows) and before > 0
    packs = spark.read.parquet(f"{data_dir}/sf0.001/market_packs.parquet").toPandas()
    packs.head(1).to_parquet(tmp_path / "market_packs.parquet")
    assert Q.audit_extract(spark, str(tmp_path)).count() < before

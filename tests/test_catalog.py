"""Report views in SQL, and the nightly refresh over validated tables."""

import datetime as dt

from conftest import data_dir
from costline import runs
from costline.operators.loads import validate, relabel_stages
from costline.plans import catalog
from costline.sources import read_table
from costline.sources.schema import SPECS


def test_registered_views_answer_sql(spark):
    d = data_dir("sf0.01")
    views = {r.report: r["columns"] for r in runs.register_reports(spark, d).collect()}
    assert set(views) == {r.name for r in catalog.REPORTS + catalog.EXTRA_VIEWS}
    assert views["job_payments"] == runs.job_payments(spark, d).columns
    losing = spark.sql("SELECT job_id FROM job_margins WHERE gross_profit < 0")
    assert 0 < losing.count() == spark.table("losing_jobs").count()


def test_refresh_writes_every_report(spark, tmp_path):
    d = data_dir("sf0.01")
    names = ("jobs", "time_entries", "job_costs", "payments", "leads", "estimates",
             "job_updates", "profiles", "crew", "overhead_expenses", "ad_spend", "users")
    raw = {n: read_table(spark, d, n) for n in names}
    out = catalog.refresh_reports(spark, raw, str(tmp_path / "nightly"), as_of=dt.date(2026, 1, 1),
                                  run="test")
    got = {r.report: r.rows for r in out.collect()}
    assert set(got) == {r.name for r in catalog.REPORTS}
    jobs = validate(relabel_stages(raw["jobs"]), SPECS["jobs"]).accepted
    assert got["job_margins"] == jobs.count()
    assert got["overhead_rate_check"] == 1
    written = spark.read.parquet(str(tmp_path / "nightly" / "reports" / "test" / "job_margins"))
    assert written.count() == got["job_margins"]


def test_failed_refresh_leaves_last_published_run(spark, tmp_path, monkeypatch):
    d = data_dir("sf0.001")
    names = ("jobs", "time_entries", "job_costs", "payments", "leads", "estimates",
             "job_updates", "profiles", "crew", "overhead_expenses", "ad_spend", "users")
    raw = {n: read_table(spark, d, n) for n in names}
    root = str(tmp_path / "nightly")
    catalog.refresh_reports(spark, raw, root, as_of=dt.date(2026, 1, 1), run="20260101T000000-a")

    def broken(*_):
        raise RuntimeError("report failed")

    failing = catalog.REPORTS + (catalog.Report("broken", ("jobs",), broken),)
    monkeypatch.setattr(catalog, "REPORTS", failing)
    try:
        catalog.refresh_reports(spark, raw, root, as_of=dt.date(2026, 1, 2),
                                run="20260102T000000-b")
    except RuntimeError:
        pass
    latest = catalog.latest_published_run(spark, root).collect()
    assert {r.run for r in latest} == {"20260101T000000-a"}
    assert len(latest) == len(failing) - 1

"""Validated loads against a row-by-row version of the same rules in pandas."""

import duckdb
import pandas as pd
import pytest

from conftest import data_dir
from costline import runs
from costline.sources.schema import RETIRED_STAGES, SPECS


def _read(d, table):
    return duckdb.connect().sql(f"select * from '{d}/{table}.parquet'").df()


def _accept(df: pd.DataFrame, table: str, broken) -> set:
    """Keys kept: rows breaking no rule, exact repeats once, differing key holders dropped."""
    spec = SPECS[table]
    key = spec.key[0]
    distinct = df.astype(object).where(df.notna(), None).drop_duplicates()
    per_key = distinct.groupby(key, dropna=True).size()
    conflicted = set(per_key[per_key > 1].index)
    keep = set()
    for _, row in distinct.iterrows():
        r = row.to_dict()
        if r[key] is None or r[key] in conflicted:
            continue
        if any(r[c] is None for c in spec.required):
            continue
        if any(r[c] is not None and r[c] not in labels for c, labels in spec.enums.items()):
            continue
        if broken(r):
            continue
        keep.add(r[key])
    return keep


def _jobs(d):
    jobs = _read(d, "jobs")
    jobs["stage"] = jobs["stage"].map(lambda s: RETIRED_STAGES.get(s, s))
    return _accept(jobs, "jobs", lambda r: False)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_load_jobs_and_time_entries(spark, scale):
    d = data_dir(scale)
    jobs = _jobs(d)
    assert {r.job_id for r in runs.load_jobs(spark, d).collect()} == jobs

    def broken(r):
        return ((r["hours"] is not None and r["hours"] < 0)
                or (r["kind"] == "Job" and r["job_id"] is None)
                or (r["job_id"] is not None and r["job_id"] not in jobs))

    want = _accept(_read(d, "time_entries"), "time_entries", broken)
    assert {r.entry_id for r in runs.load_time_entries(spark, d).collect()} == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_load_payments_and_costs(spark, scale):
    d = data_dir(scale)
    jobs = _jobs(d)
    want = _accept(_read(d, "payments"), "payments",
                   lambda r: r["amount"] == 0 or r["job_id"] not in jobs)
    assert {r.payment_id for r in runs.load_payments(spark, d).collect()} == want
    want = _accept(_read(d, "job_costs"), "job_costs", lambda r: r["job_id"] not in jobs)
    assert {r.cost_id for r in runs.load_job_costs(spark, d).collect()} == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_load_crew_and_ad_spend(spark, scale):
    d = data_dir(scale)
    crew = _read(d, "crew").drop_duplicates()
    names = crew.groupby("name").size()
    shared = set(names[names > 1].index)
    want = _accept(_read(d, "crew"), "crew", lambda r: r["name"] in shared)
    assert {r.person_id for r in runs.load_crew(spark, d).collect()} == want

    spend = _read(d, "ad_spend")
    first = _accept(spend, "ad_spend", lambda r: False)
    kept = spend[spend.spend_id.isin(first)].drop_duplicates()
    kept = kept[kept.campaign.notna()]
    counts = kept.groupby(["month", "platform", "campaign"]).size()
    dup = {k for k, n in counts.items() if n > 1}
    want = {sid for sid in first
            if not any(tuple(r) in dup for r in spend[spend.spend_id == sid][
                ["month", "platform", "campaign"]].itertuples(index=False))}
    assert {r.spend_id for r in runs.load_ad_spend(spark, d).collect()} == want


def _names(d):
    crew = _read(d, "crew").drop_duplicates()
    shared = set(crew.name[crew.name.duplicated(keep=False)])
    kept = _accept(crew, "crew", lambda r: r["name"] in shared)
    return set(crew.name[crew.person_id.isin(kept)])


def _unknown(r, **parents):
    return any(r[c] is not None and r[c] not in keys for c, keys in parents.items())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_load_sales_and_notes(spark, scale):
    d = data_dir(scale)
    jobs, names = _jobs(d), _names(d)
    leads = _accept(_read(d, "leads"), "leads", lambda r: _unknown(r, job_id=jobs))
    estimates = _accept(_read(d, "estimates"), "estimates", lambda r: _unknown(r, lead_id=leads, job_id=jobs, estimator=names))
    users = set(_read(d, "users").id)
    profiles = _accept(_read(d, "profiles"), "profiles", lambda r: r["user_id"] not in users or _unknown(r, crew_name=names))
    notes = _accept(_read(d, "job_updates"), "job_updates", lambda r: (r["job_id"] is None and r["estimate_id"] is None)
                    or _unknown(r, job_id=jobs, estimate_id=estimates, author_id=profiles))
    assert {r.lead_id for r in runs.load_leads(spark, d).collect()} == leads
    assert {r.estimate_id for r in runs.load_estimates(spark, d).collect()} == estimates
    assert {r.user_id for r in runs.load_profiles(spark, d).collect()} == profiles
    assert {r.update_id for r in runs.load_job_updates(spark, d).collect()} == notes


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_load_overhead_calls_and_reviews(spark, scale):
    d = data_dir(scale)
    jobs, names = _jobs(d), _names(d)
    assert {r.expense_id for r in runs.load_overhead_expenses(spark, d).collect()} == _accept(
        _read(d, "overhead_expenses"), "overhead_expenses", lambda r: False)
    assert {r.call_log_id for r in runs.load_cold_calls(spark, d).collect()} == _accept(
        _read(d, "cold_calls"), "cold_calls", lambda r: _unknown(r, caller=names))
    assert {r.review_id for r in runs.load_google_reviews(spark, d).collect()} == _accept(
        _read(d, "google_reviews"), "google_reviews",
        lambda r: _unknown(r, job_id=jobs) or (r["star_rating"] is not None and not 1 <= r["star_rating"] <= 5))


def test_loads_read_the_columns_an_extract_carries(spark, tmp_path):
    d = data_dir("odd")
    for name, columns in (("jobs", ["job_id", "client_name"]), ("job_costs", ["amount", "job_id", "category"])):
        spark.read.parquet(f"{d}/{name}.parquet").select(*columns).write.parquet(f"{tmp_path}/{name}.parquet")
    jobs = runs.load_jobs(spark, str(tmp_path))
    assert jobs.select("stage", "discounts").distinct().collect() == [("Designs Sold", 0)] and jobs.columns == SPECS["jobs"].names
    costs = runs.load_job_costs(spark, str(tmp_path))
    known = {r.job_id for r in jobs.collect()}
    raw = _read(d, "job_costs")
    valid = raw.job_id.isin(known) & raw.category.isin(SPECS["job_costs"].enums["category"]) & raw.amount.notna()
    assert costs.count() == costs.select("cost_id").distinct().count() == valid.sum()

"""Cash, review, rate and name jobs on hand-made rows (all made up for the tests)."""

import datetime as dt
import itertools
import random

from frames import D, frame
from costline.operators import loads, maintain, names
from costline.plans import cash, job_costing, labor


def _entry(i, job, day, hours, person="p", kind="Job"):
    return {"entry_id": i, "job_id": job, "person": person, "work_date": day, "hours": hours,
            "kind": kind}


def _settings(spark, **kw):
    return frame(spark, "settings", [{"id": 1, "labor_rate": 40, **kw}])


def test_cash_flow_fills_months_and_counts_copies_once(spark):
    payments = frame(spark, "payments", [{"payment_id": "1", "job_id": "gone", "amount": 1000,
                                          "paid_on": "2024-01-15"}])
    costs = frame(spark, "job_costs", [{
        "cost_id": "1", "job_id": "j", "category": "Materials", "amount": 100,
        "created_at": dt.datetime(2024, 3, 1)}])
    entries = frame(spark, "time_entries", [
        _entry("1", "j", "2024-01-01", 2), _entry("1", "j", "2024-01-01", 2),
        _entry("2", None, "2024-01-31", 1, "Ann", "Admin")])
    crew = frame(spark, "crew", [{"person_id": "1", "name": "Ann", "hourly_wage": 20}])
    overhead = frame(spark, "overhead_expenses", [
        {"expense_id": "1", "item": "i", "category": "Other", "yearly_cost": 100},
        {"expense_id": "2", "item": "i", "category": "Other", "yearly_cost": 999, "active": False}])
    got = cash.company_cash_flow_monthly(payments, costs, entries, crew, _settings(spark),
                                         overhead).orderBy("month").collect()
    assert [(r.month.month, r.labor_cost, r.overhead, r.net_cash, r.running_net) for r in got] == [
        (1, D(100), D("8.33"), D("891.67"), D("891.67")),
        (2, D(0), D("8.33"), D("-8.33"), D("883.34")),
        (3, D(0), D("8.33"), D("-108.33"), D("775.01"))]
    empty = [df.limit(0) for df in (payments, costs, entries, crew, _settings(spark), overhead)]
    assert cash.company_cash_flow_monthly(*empty).collect() == []


def test_cash_exposure_takes_the_first_lowest_day(spark):
    jobs = frame(spark, "jobs", [{"job_id": j, "client_name": "c"} for j in ("j", "idle")])
    payments = frame(spark, "payments", [
        {"payment_id": "1", "job_id": "j", "amount": 500, "paid_on": "2024-01-03"},
        {"payment_id": "2", "job_id": "gone", "amount": 5, "paid_on": "2024-01-03"}])
    costs = frame(spark, "job_costs", [
        {"cost_id": "1", "job_id": "j", "category": "Materials", "amount": 500,
         "cost_date": "2024-01-04"}])
    entries = frame(spark, "time_entries", [_entry("1", "j", "2024-01-01", 2)] * 2)
    got = cash.job_cash_exposure(jobs, entries, costs, payments, _settings(spark)).collect()
    assert [tuple(r) for r in got] == [("j", D(-80), dt.date(2024, 1, 1), D(-80))]


def test_margin_target_uses_the_exact_gap_and_the_settings_rate(spark):
    jobs = frame(spark, "jobs", [{"job_id": "j", "client_name": "c", "contract_price": 1000},
                                 {"job_id": "new", "client_name": "c", "contract_price": 1000}])
    entries = frame(spark, "time_entries", [_entry("1", "j", "2024-01-01", 5)])
    crew = frame(spark, "crew", [])
    for extra, meets in ((180, True), ("180.01", False)):
        costs = frame(spark, "job_costs", [{"cost_id": "1", "job_id": "j",
                                            "category": "Materials", "amount": extra}])
        margins = job_costing.job_margins(jobs, entries, costs, _settings(spark))
        got = job_costing.jobs_against_margin_target(margins, _settings(spark)).collect()
        assert [(r.job_id, r.margin_pct, r.meets_target) for r in got] == [("j", D("50.0"), meets)]
    assert labor.time_entry_costs(entries, crew, _settings(spark)).first().labor_cost == D(200)
    assert labor.time_entry_costs(entries, crew).first().labor_cost == D(175)


def test_staged_rates_apply_unless_they_conflict(spark):
    crew = frame(spark, "crew", [{"person_id": n, "name": n, "hourly_wage": 10}
                                 for n in ("Ann", "Bo", "Cy")])
    staged = frame(spark, "crew_rate_import", [
        {"initials": i, "rate": r, "mapped_to": n} for i, r, n in (
            ("a", 0, "Ann"), ("b", 1, "Bo"), ("b2", 2, "Bo"), ("x", 3, "cy"), ("y", 4, None))])
    result = maintain.activate_crew_rates(crew, staged)
    assert {r.name: r.hourly_wage for r in result.crew.collect()} == {
        "Ann": D(0), "Bo": D(10), "Cy": D(10)}
    assert {r.initials: r.reason for r in result.unused.collect()} == {
        "b": "conflicting rates", "b2": "conflicting rates", "x": "unknown name", "y": "not mapped"}
    again = maintain.activate_crew_rates(result.crew, staged)
    assert sorted(again.crew.collect()) == sorted(result.crew.collect())


def test_worker_names_are_repaired_once(spark):
    crew = frame(spark, "crew", [{"person_id": n, "name": n, "hourly_wage": 45}
                                 for n in ("Ann Lee", "BO", "bo")])
    entries = frame(spark, "time_entries", [
        _entry("1", "j", "2024-01-01", 2, " ann  LEE"), _entry("1", "j", "2024-01-01", 2, " ann  LEE"),
        _entry("2", "j", "2024-01-01", 1, "Bo"), _entry("3", "j", "2024-01-01", 1, "BO"),
        _entry("4", "j", "2024-01-01", 1, "Zed")])
    result = names.repair_worker_names(entries, crew)
    got = {r.person: (r.match, r.crew_name, r.entries, r.labor_correction)
           for r in result.report.collect()}
    assert got == {" ann  LEE": ("Alike", "Ann Lee", 1, D(20)), "Bo": ("Ambiguous", None, 1, D(0)),
                   "BO": ("Exact", "BO", 1, D(0)), "Zed": ("Unknown", None, 1, D(0))}
    assert result.entries.count() == 5
    assert names.repair_worker_names(result.entries, crew).report.filter("match = 'Alike'").isEmpty()


def _one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short
                                               for i in range(len(long)))


def test_similar_names_match_comparing_all_pairs(spark):
    draw = random.Random(1)
    words = ["".join(draw.choices("abé😀 ", k=draw.randint(0, 5))) for _ in range(300)]
    forms = [" ".join(w.split()) for w in words]
    want = {(a, b, forms.count(a), forms.count(b))
            for a, b in itertools.combinations(sorted(set(forms) - {""}), 2) if _one_edit(a, b)}
    jobs = frame(spark, "jobs", [{"job_id": str(i), "client_name": w}
                                 for i, w in enumerate(words[:100])])
    estimates = frame(spark, "estimates", [{"estimate_id": str(i), "client_name": w.upper()}
                                           for i, w in enumerate(words[100:200])])
    leads = frame(spark, "leads", [{"lead_id": str(i), "name": w, "lead_date": "2024-01-01"}
                                   for i, w in enumerate(words[200:])])
    got = [tuple(r) for r in names.similar_client_names(jobs, estimates, leads).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_jobs_extract_with_few_columns_loads_with_defaults(spark):
    extract = spark.createDataFrame([("a", "c"), ("b", None)], "job_id string, client_name string")
    result = loads.load_jobs(extract, now="2024-01-01T00:00:00Z")
    row = result.accepted.collect()
    assert [(r.job_id, r.stage, r.overhead_pct, r.contract_price) for r in row] == [
        ("a", "Designs Sold", D(12), None)]
    assert [tuple(r) for r in result.quarantine.collect()] == [("jobs", "b", "not_null:client_name")]

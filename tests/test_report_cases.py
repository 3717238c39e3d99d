"""Hand-computed cases for the report rules (all rows are made up for the tests)."""

import datetime as dt

from frames import D, frame
from costline.operators import quality
from costline.plans import job_costing, labor, overhead, receivables


def _by(rows, key):
    return {r[key]: r for r in rows}


def test_job_margin_cases(spark):
    jobs = frame(spark, "jobs", [
        {"job_id": "ordinary", "client_name": "c", "contract_price": 10000},
        {"job_id": "nothing", "client_name": "c", "contract_price": 5000},
        {"job_id": "zero_cost", "client_name": "c", "contract_price": 5000},
        {"job_id": "no_contract", "client_name": "c"},
        {"job_id": "no_contract_no_cost", "client_name": "c"},
        {"job_id": "zero_revenue", "client_name": "c", "contract_price": 0},
        {"job_id": "pos_tie", "client_name": "c", "contract_price": 1000},
        {"job_id": "neg_tie", "client_name": "c", "contract_price": 1000},
        {"job_id": "zero_hours", "client_name": "c", "contract_price": 700},
    ])
    entries = frame(spark, "time_entries", [
        {"entry_id": "e1", "job_id": "ordinary", "person": "p", "work_date": "2024-01-01",
         "hours": 6},
        {"entry_id": "e2", "job_id": "ordinary", "person": "p", "work_date": "2024-01-02",
         "hours": 4},
        {"entry_id": "e3", "job_id": "zero_revenue", "person": "p", "work_date": "2024-01-02",
         "hours": 2},
        {"entry_id": "e4", "job_id": "zero_hours", "person": "p", "work_date": "2024-01-02",
         "hours": 0},
        {"entry_id": "e5", "job_id": "nothing", "person": "p", "work_date": "2024-01-02",
         "hours": 5, "kind": "Admin"},
        {"entry_id": "e6", "job_id": "missing_job", "person": "p", "work_date": "2024-01-02",
         "hours": 5},
    ])
    costs = frame(spark, "job_costs", [
        {"cost_id": "c1", "job_id": "ordinary", "category": "Materials", "amount": 2000},
        {"cost_id": "c2", "job_id": "ordinary", "category": "Permits / Fees", "amount": 150},
        {"cost_id": "c3", "job_id": "zero_cost", "category": "Materials", "amount": 0},
        {"cost_id": "c4", "job_id": "no_contract", "category": "Subcontractors", "amount": 400},
        {"cost_id": "c5", "job_id": "pos_tie", "category": "Other / Misc", "amount": "757.50"},
        {"cost_id": "c6", "job_id": "neg_tie", "category": "Materials", "amount": "1002.50"},
    ])
    m = _by(job_costing.job_margins(jobs, entries, costs).collect(), "job_id")
    assert len(m) == 9

    def check(job, total, profit, pct, unpriced=False):
        r = m[job]
        assert r.unpriced is unpriced, job
        assert r.total_job_cost == (None if total is None else D(total)), job
        assert r.gross_profit == (None if profit is None else D(profit)), job
        assert r.margin_pct == (None if pct is None else D(pct)), job

    check("ordinary", 3700, 6300, "63.0")
    check("nothing", None, None, None, unpriced=True)
    check("zero_cost", 600, 4400, "88.0")
    check("no_contract", 400, None, None)
    check("no_contract_no_cost", 0, None, None)
    check("zero_revenue", 70, -70, None)
    check("pos_tie", "877.50", "122.50", "12.3")
    check("neg_tie", "1122.50", "-122.50", "-12.3")
    check("zero_hours", None, None, None, unpriced=True)
    assert m["ordinary"].material_cost == D(2000)
    assert m["ordinary"].additional_cost == D(150)
    assert m["ordinary"].labor_cost == D(350)
    assert m["nothing"].hours == D(0)

    unpriced = {r.job_id for r in job_costing.unpriced_jobs(
        job_costing.job_financials(jobs, entries, costs)).collect()}
    assert unpriced == {"nothing", "zero_hours"}
    losing = [r.job_id for r in job_costing.losing_jobs(
        job_costing.job_margins(jobs, entries, costs)).collect()]
    assert losing == ["neg_tie", "zero_revenue"]


def test_time_entry_cost_rates(spark):
    crew = frame(spark, "crew", [
        {"person_id": "1", "name": "Wage Forty", "hourly_wage": 40},
        {"person_id": "2", "name": "Wage Zero", "hourly_wage": 0},
        {"person_id": "3", "name": "No Wage", "active": False},
    ])
    entries = frame(spark, "time_entries", [
        {"entry_id": str(i), "job_id": "j", "person": p, "work_date": "2024-01-01", "hours": 2}
        for i, p in enumerate(["Wage Forty", "Wage Zero", "No Wage", "Somebody Else",
                               "Wage Forty "])])
    got = {r.person: r.labor_cost for r in labor.time_entry_costs(entries, crew).collect()}
    assert got == {"Wage Forty": D(80), "Wage Zero": D(0), "No Wage": D(70),
                   "Somebody Else": D(70), "Wage Forty ": D(70)}


def test_payment_statuses(spark):
    jobs = frame(spark, "jobs", [
        {"job_id": j, "client_name": "c", "contract_price": 100}
        for j in ("none", "partial", "paid", "refunded")] + [
        {"job_id": "no_contract", "client_name": "c"}])
    pays = frame(spark, "payments", [
        {"payment_id": "1", "job_id": "partial", "amount": 40, "paid_on": "2024-01-01"},
        {"payment_id": "2", "job_id": "paid", "amount": 120, "paid_on": "2024-01-01"},
        {"payment_id": "3", "job_id": "refunded", "amount": 40, "paid_on": "2024-01-01"},
        {"payment_id": "4", "job_id": "refunded", "amount": -40, "paid_on": "2024-02-01"},
        {"payment_id": "5", "job_id": "no_contract", "amount": 50, "paid_on": "2024-01-01"},
        {"payment_id": "6", "job_id": "ghost", "amount": 50, "paid_on": "2024-01-01"},
    ])
    r = _by(receivables.job_payments(jobs, pays).collect(), "job_id")
    assert {k: v.payment_status for k, v in r.items()} == {
        "none": "Nothing collected", "partial": "Partially paid", "paid": "Paid in full",
        "refunded": "Nothing collected", "no_contract": "No contract"}
    assert r["no_contract"].balance_due == D(-50)
    assert r["refunded"].payment_count == 2 and r["none"].payment_count == 0
    assert r["refunded"].last_payment_on == dt.date(2024, 2, 1)
    cash = _by(receivables.cash_collected_monthly(pays).collect(), "month")
    assert cash[dt.date(2024, 2, 1)].refunded == D(-40)
    assert cash[dt.date(2024, 2, 1)].received == D(0)


def test_overhead_summary_and_rate_check(spark):
    oh = frame(spark, "overhead_expenses", [
        {"expense_id": "1", "item": "a", "category": "Insurance", "yearly_cost": 1000},
        {"expense_id": "2", "item": "b", "category": "Insurance", "yearly_cost": 200,
         "in_job_rate": False},
        {"expense_id": "3", "item": "c", "category": "Insurance", "yearly_cost": 99,
         "active": False},
    ])
    r = overhead.overhead_summary(oh).collect()[0]
    assert (r.items, r.yearly, r.monthly, r.daily, r.counts_toward_job_rate) == (
        2, D(1200), D("100.00"), D("3.29"), False)
    empty_jobs = frame(spark, "jobs", [])
    rows = overhead.overhead_rate_check(frame(spark, "overhead_expenses", []), empty_jobs).collect()
    assert len(rows) == 1 and all(v is None for v in rows[0])


def test_null_campaign_never_collides(spark):
    spend = frame(spark, "ad_spend", [
        {"spend_id": "a", "month": "2024-05-01", "platform": "Facebook"},
        {"spend_id": "b", "month": "2024-05-01", "platform": "Facebook"},
    ])
    assert quality.key_violations({"ad_spend": spend}).count() == 0


def test_company_rate_from_settings(spark):
    jobs = frame(spark, "jobs", [{"job_id": "j", "client_name": "c", "contract_price": 100}])
    entries = frame(spark, "time_entries", [
        {"entry_id": "e", "job_id": "j", "person": "p", "work_date": "2024-01-01", "hours": 2}])
    costs = frame(spark, "job_costs", [])
    settings = frame(spark, "settings", [{"labor_rate": 40}, {"id": 1, "labor_rate": 38}])
    got = job_costing.job_financials(jobs, entries, costs, settings).first()
    assert got.labor_cost == D(80)
    empty = job_costing.job_financials(jobs, entries, costs, frame(spark, "settings", [])).first()
    assert empty.labor_cost == D(70)


def test_receivables_aging_buckets(spark):
    jobs = frame(spark, "jobs", [
        {"job_id": "open", "client_name": "c", "contract_price": 100},
        {"job_id": "d10", "client_name": "c", "contract_price": 100,
         "completed_date": "2024-03-22"},
        {"job_id": "d45", "client_name": "c", "contract_price": 100,
         "completed_date": "2024-02-16"},
        {"job_id": "d200", "client_name": "c", "contract_price": 100,
         "completed_date": "2023-09-14"},
        {"job_id": "paid", "client_name": "c", "contract_price": 100,
         "completed_date": "2023-09-14"},
    ])
    pays = frame(spark, "payments", [
        {"payment_id": "p1", "job_id": "paid", "amount": 100, "paid_on": "2023-10-01"},
        {"payment_id": "p2", "job_id": "d45", "amount": 30, "paid_on": "2024-03-01"}])
    got = [(r.bucket, r.jobs, r.balance_due) for r in
           receivables.receivables_aging(jobs, pays, as_of="2024-04-01").collect()]
    assert got == [("not completed", 1, D(100)), ("0-30", 1, D(100)), ("31-60", 1, D(70)),
                   ("over 90", 1, D(100))]
    lag = receivables.collection_lag_monthly(jobs, pays).collect()
    assert [(r.month, r.jobs, r.avg_days, r.longest_days) for r in lag] == [
        (dt.date(2023, 9, 1), 1, D("17.0"), 17)]

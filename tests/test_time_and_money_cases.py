"""Clock overlaps, cost funding, pay runs and reimported costs against plain loops."""

import datetime as dt
import random
import re
from collections import defaultdict
from decimal import Decimal

import pytest

from conftest import data_dir
from costline import runs
from costline.operators import payroll, reimports
from costline.plans import cash, job_costing, labor
from costline.sources import read_table

CLOCK = re.compile("([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]")


def _rows(spark, d, name):
    return [r.asDict() for r in read_table(spark, d, name).collect()]


def _overlaps(entries):
    seconds = lambda t: sum(int(x) * y for x, y in zip(t.split(":"), (3600, 60, 1)))
    days = defaultdict(dict)
    for e in entries:
        if all(t is not None and CLOCK.fullmatch(t) for t in (e["clock_in"], e["clock_out"])):
            start, end = seconds(e["clock_in"]), seconds(e["clock_out"])
            if start < end:
                days[e["person"], e["work_date"]][e["entry_id"]] = (start, end)
    found = set()
    for day in days.values():
        for key, (start, end) in day.items():
            others = [(max(a, start), min(b, end)) for k, (a, b) in day.items() if k != key and a < end and b > start]
            if others:
                shared, upto = 0, start
                for a, b in sorted(others):
                    shared, upto = shared + max(0, b - max(a, upto)), max(upto, b)
                found.add((key, len(others), shared))
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clock_overlaps(spark, scale):
    d = data_dir(scale)
    found = runs.worker_clock_overlaps(spark, d).collect()
    assert {(r.entry_id, r.overlaps, r.shared_seconds) for r in found} == _overlaps(_rows(spark, d, "time_entries"))
    assert len({r.entry_id for r in found}) == len(found)


def test_clock_overlap_of_odd_times(spark):
    times = [("08:00:00", "12:00:00"), ("11:00:00", "13:00:00"), ("11:30:00", "12:30:00"), ("13:00:00", "14:00:00"), ("8:00:00", "12:00:00"),
             ("24:00:00", "25:00:00"), (None, "12:00:00"), ("12:00:00", "08:00:00"), ("", "x"), ("08:00:00", "12:00:00\n")]
    rows = [(str(i), "Ann", dt.date(2025, 1, 2), None, a, b) for i, (a, b) in enumerate(times)] * 2
    table = spark.createDataFrame(rows, "entry_id string, person string, work_date date, job_id string, clock_in string, clock_out string")
    got = {r.entry_id: (r.overlaps, r.shared_seconds) for r in labor.worker_clock_overlaps(table).collect()}
    assert got == {"0": (2, 3600), "1": (2, 5400), "2": (2, 3600)}


def _funding(payments, costs):
    sides = defaultdict(lambda: ([], []))
    utc = lambda t: t.astimezone(dt.timezone.utc).date() if t.tzinfo else t.date()
    for p in payments:
        sides[p["job_id"]][p["amount"] < 0].append((p["paid_on"], "P:" + p["payment_id"], abs(p["amount"])))
    for c in costs:
        sides[c["job_id"]][c["amount"] > 0].append((c["cost_date"] or utc(c["created_at"]), "C:" + c["cost_id"], abs(c["amount"])))
    found = []
    for job, (money_in, money_out) in sides.items():
        left = [list(x) for x in sorted(money_in) if x[2]]
        for on, name, size in sorted(money_out):
            while size:
                if not left:
                    found.append((job, name, None, size, None))
                    break
                part = min(size, left[0][2])
                found.append((job, name, left[0][1], part, (left[0][0] - on).days))
                size, left[0][2] = size - part, left[0][2] - part
                if not left[0][2]:
                    left.pop(0)
    return sorted(found, key=str)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_cost_funding(spark, scale):
    d = data_dir(scale)
    found = sorted(map(tuple, runs.job_cost_funding(spark, d).collect()), key=str)
    assert found == _funding(_rows(spark, d, "payments"), _rows(spark, d, "job_costs"))


def test_funding_of_equal_amounts_on_equal_days(spark):
    pick, day = random.Random(4), dt.date(2025, 3, 1)
    amounts = lambda n: [Decimal(pick.choice([0, 1, 1, 2, 5, -1, -2])) for _ in range(n)]
    paid = [dict(job_id=f"J{i % 5}", payment_id=str(i), amount=a, paid_on=day + dt.timedelta(i % 3)) for i, a in enumerate(amounts(80))]
    spent = [dict(job_id=f"J{i % 6}", cost_id=str(i), amount=a, cost_date=day + dt.timedelta(i % 4) if i % 7 else None,
                  created_at=dt.datetime(2025, 3, 2, 12)) for i, a in enumerate(amounts(80))]
    table = lambda rows, types: spark.createDataFrame([tuple(r.values()) for r in rows], types)
    found = cash.job_cost_funding(table(paid, "job_id string, payment_id string, amount decimal(12,2), paid_on date"),
                                  table(spent, "job_id string, cost_id string, amount decimal(12,2), cost_date date, created_at timestamp"))
    assert sorted(map(tuple, found.collect()), key=str) == _funding(paid, spent)


def test_pay_run(spark):
    day = dt.date(2025, 6, 30)
    entry = lambda i, person, hours, on=day, paid=False: (i, person, on, Decimal(hours), paid)
    entries = spark.createDataFrame([
        entry("a", "Ann", "7.25"), entry("b", "Ann", "1.50", dt.date(2025, 1, 2)), entry("c", "Ann", "4", dt.date(2025, 7, 1)),
        entry("d", "Ann", "3", paid=True), entry("e", "ann", "5"), entry("f", "Bob", "2"), entry("g", "Cy", "8"), entry("h", "Zed", "1")],
        "entry_id string, person string, work_date date, hours decimal(6,2), paid boolean")
    crew = spark.createDataFrame([("Ann", Decimal("20.10")), ("Bob", None), ("Cy", Decimal(0)), ("Dee", Decimal(9))], "name string, hourly_wage decimal(8,2)")
    settings = spark.createDataFrame([(Decimal("41.00"),)], "labor_rate decimal(10,2)")
    result = payroll.pay_run(entries, crew, settings, day)
    lines = {r.person: (r.entries, r.hours, r.gross_pay, r.first_work_date, r.last_work_date) for r in result.lines.collect()}
    assert lines == {"Ann": (2, Decimal("8.75"), Decimal("175.8750"), dt.date(2025, 1, 2), day),
                     "Bob": (1, Decimal(2), Decimal(82), day, day), "Cy": (1, Decimal(8), Decimal(0), day, day)}
    assert {r.entry_id for r in result.entries.collect() if r.paid} == {"a", "b", "d", "f", "g"}
    assert {r.entry_id for r in result.held_back.collect()} == {"e", "h"}
    assert result.entries.columns == entries.columns
    assert payroll.pay_run(result.entries, crew, settings, day).lines.count() == 0
    assert payroll.pay_run(entries, crew, settings.limit(0), day).lines.where("person = 'Bob'").first().gross_pay == 70


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reimported_costs(spark, scale):
    d = data_dir(scale)
    jobs, entries, costs = (read_table(spark, d, n) for n in ("jobs", "time_entries", "job_costs"))
    result = reimports.remove_reimported_costs(jobs, entries, costs)
    first, rows = {}, _rows(spark, d, "job_costs")
    for r in sorted(rows, key=lambda r: (r["created_at"], r["cost_id"])):
        first.setdefault(tuple(r[c] for c in ("job_id", "category", "vendor", "amount", "cost_date", "notes")), r["cost_id"])
    assert {r.cost_id for r in result.costs.collect()} == set(first.values())
    assert {r.cost_id for r in result.removed.collect()} == {r["cost_id"] for r in rows} - set(first.values())
    margins = lambda c: {r.job_id: (r.gross_profit, r.margin_pct) for r in job_costing.job_margins(jobs, entries, c).collect()}
    before, after = margins(costs), margins(result.costs)
    report = result.report.collect()
    assert {r.job_id for r in report} == {r["job_id"] for r in rows if r["cost_id"] not in first.values()} & before.keys()
    for r in report:
        assert (r.gross_profit_before, r.margin_pct_before) == before[r.job_id]
        assert (r.gross_profit_after, r.margin_pct_after) == after[r.job_id]
    assert reimports.remove_reimported_costs(jobs, entries, result.costs).report.count() == 0

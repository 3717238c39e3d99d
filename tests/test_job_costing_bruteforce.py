"""Job costing reports against plain loops over the same tables, in exact decimals."""

from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pytest
from compare import diff, rows_of_spark, _norm
from conftest import data_dir

from costline import runs
from costline.plans.job_costing import MATERIAL_CATEGORIES, PASS_THROUGH


def read(scale, table):
    found = duckdb.sql(f"SELECT * FROM read_parquet('{data_dir(scale)}/{table}.parquet')")
    return [dict(zip(found.columns, row)) for row in found.fetchall()]


def percent(part, whole):
    if part is None or not whole:
        return None
    return (100 * part / whole).quantize(Decimal("0.1"), ROUND_HALF_UP)


def margins(scale):
    """A row per job, with its manager."""
    hours, material, other, lines = Counter(), Counter(), Counter(), Counter()
    for e in read(scale, "time_entries"):
        if e["kind"] == "Job":
            hours[e["job_id"]] += e["hours"] or 0
    for c in read(scale, "job_costs"):
        lines[c["job_id"]] += 1
        if c["category"] is not None:
            (material if c["category"] in MATERIAL_CATEGORIES else other)[c["job_id"]] += c["amount"] or 0
    for job in read(scale, "jobs"):
        at, price = job["job_id"], [job["contract_price"], job["change_orders"], job["discounts"]]
        revenue = None if None in price else price[0] + price[1] - price[2]
        overhead = 0 if None in (revenue, job["overhead_pct"]) else revenue * job["overhead_pct"] / 100
        row = {c: job[c] for c in PASS_THROUGH} | {
            "hours": hours[at], "labor_cost": 35 * hours[at], "material_cost": material[at], "additional_cost": other[at],
            "revenue": revenue, "overhead_cost": overhead,
            "unpriced": price[0] is not None and not hours[at] and not lines[at]}
        cost = None if row["unpriced"] else row["labor_cost"] + material[at] + other[at] + overhead
        profit = None if None in (cost, revenue) else revenue - cost
        yield row | {"total_job_cost": cost, "gross_profit": profit, "margin_pct": percent(profit, revenue), "manager": job["manager"]}


def totals(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    for name, members in groups.items():
        measured = [m for m in members if m["gross_profit"] is not None]
        sums = [sum(m[c] for m in measured) if measured else None for c in ("revenue", "total_job_cost", "gross_profit")]
        yield name, len(members), len(measured), *sums, percent(sums[2], sums[0])


def estimated(scale, rows):
    won = defaultdict(list)
    for e in read(scale, "estimates"):
        if e["status"] in ("Accepted", "Invoiced"):
            won[e["job_id"]].append(e["amount"])
    for r in rows:
        if r["job_id"] in won and r["job_id"] is not None:
            amounts = [a for a in won[r["job_id"]] if a is not None]
            total = sum(amounts) if amounts else None
            change = None if None in (total, r["revenue"]) else r["revenue"] - total
            yield (r["job_id"], len(won[r["job_id"]]), total, r["revenue"], r["total_job_cost"], r["gross_profit"],
                   percent(change, total), percent(r["total_job_cost"], total))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reports_match_plain_loops(spark, scale):
    jobs = list(margins(scale))
    pick = lambda rows, df: [tuple(r[c] for c in df.columns) for r in rows]
    report = lambda run: run(spark, data_dir(scale))
    same = lambda df, expected: diff(rows_of_spark(df), [tuple(_norm(Decimal(x) if type(x) is int else x) for x in r) for r in expected])
    month = lambda r: r["sold_date"] and r["sold_date"].replace(day=1)
    for run, rows in [(runs.job_financials, jobs), (runs.job_margins, jobs),
                      (runs.losing_jobs, [r for r in jobs if (r["gross_profit"] or 0) < 0]),
                      (runs.unpriced_jobs, [r for r in jobs if r["unpriced"]])]:
        df = report(run)
        assert same(df, pick(rows, df)) == [], run.__name__
    for run, key in [(runs.margin_by_job_type, lambda r: r["job_type"]), (runs.margin_by_sold_month, month),
                     (runs.margin_by_manager, lambda r: r["manager"])]:
        assert same(report(run), totals(jobs, key)) == [], run.__name__
    assert same(report(runs.estimate_vs_actual), estimated(scale, jobs)) == []

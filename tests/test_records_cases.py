"""Clients, missing jobs, table changes and short extracts against plain loops."""

import re
from decimal import Decimal

import pytest

from conftest import data_dir
from costline import runs
from costline.operators import changes, graph, loads, missing_jobs
from costline.sources import read_table
from costline.sources.schema import SPECS


def _rows(spark, d, name):
    return [r.asDict() for r in read_table(spark, d, name).collect()]


def _clients(leads, estimates, jobs):
    """Members of each client by union-find."""
    up = {p + r[k]: p + r[k] for rows, p, k in ((leads, "L:", "lead_id"), (estimates, "E:", "estimate_id"), (jobs, "J:", "job_id")) for r in rows}

    def root(x):
        while up[x] != x:
            up[x] = x = up[up[x]]
        return x

    def link(a, b):
        if a in up and b in up:
            a, b = sorted((root(a), root(b)))
            up[b] = a

    for e in estimates:
        link("E:" + e["estimate_id"], f"L:{e['lead_id']}")
        link("E:" + e["estimate_id"], f"J:{e['job_id']}")
    seen = {}
    text = lambda s: " ".join((s or "").lower().split())
    for r in leads:
        node = "L:" + r["lead_id"]
        link(node, f"J:{r['job_id']}")
        phone = re.sub("[^0-9]", "", r["phone"] or "")
        for key in ((text(r["email"]),), (phone, text(r["name"]))):
            if all(key):
                link(node, seen.setdefault(key, node))
    return {x: root(x) for x in up}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_client_accounts(spark, scale):
    d = data_dir(scale)
    leads, estimates, jobs, payments = (_rows(spark, d, n) for n in ("leads", "estimates", "jobs", "payments"))
    members = _clients(leads, estimates, jobs)
    names = {"L:" + r["lead_id"]: r["name"] for r in leads} | {"E:" + r["estimate_id"]: r["client_name"] for r in estimates} \
        | {"J:" + r["job_id"]: r["client_name"] for r in jobs}
    want = {c: [names[c], 0, 0, 0, Decimal(0), Decimal(0)] for c in members.values()}
    for node, client in members.items():
        want[client]["LEJ".index(node[0]) + 1] += 1
    for j in jobs:
        if j["contract_price"] is not None:
            want[members["J:" + j["job_id"]]][4] += j["contract_price"] + j["change_orders"] - j["discounts"]
    for p in payments:
        if f"J:{p['job_id']}" in members:
            want[members["J:" + p["job_id"]]][5] += p["amount"]
    assert {r[0]: list(r[1:]) for r in runs.client_accounts(spark, d).collect()} == want


def test_clients_share_what_is_filled_in(spark):
    leads = [("1", " Ann  Lee", "(555) 01", None, None), ("2", "ann lee ", "55501", "", None), ("3", "Ann Lee", None, "A@x.org ", None),
             ("4", "Bo", "555 01", "a@X.ORG", None), ("5", "Ann Lee", "", "", None), ("6", "", "55501", " ", None), ("7", "", "55501", None, None)]
    table = spark.createDataFrame(leads, "lead_id string, name string, phone string, email string, job_id string")
    estimates = spark.createDataFrame([], "estimate_id string, lead_id string, job_id string")
    found = graph.client_members(table, estimates, spark.createDataFrame([], "job_id string")).collect()
    assert {r.node[2:]: r.client_id[2:] for r in found} == {"1": "1", "2": "1", "3": "3", "4": "3", "5": "5", "6": "6", "7": "7"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_missing_jobs(spark, scale):
    d = data_dir(scale)
    names = ("estimates", "leads", "jobs", "time_entries", "job_costs", "payments", "job_updates", "google_reviews")
    tables = {n: read_table(spark, d, n) for n in names}
    estimates, leads, jobs = (_rows(spark, d, n) for n in names[:3])
    result = missing_jobs.create_missing_jobs(*(tables[n] for n in names[:3]), [tables[n] for n in names[3:]], now="2026-01-01T00:00:00Z")
    by_lead, known = {r["lead_id"]: r for r in leads}, {r["job_id"] for r in jobs}
    used = {r.job_id for t in tables.values() for r in t.select("job_id").distinct().collect()}
    decided = {r.estimate_id: r for r in result.decisions.collect()}
    assert decided.keys() == {e["estimate_id"] for e in estimates if e["status"] == "Accepted" and e["job_id"] is None}
    new = set()
    for e in estimates:
        if r := decided.get(e["estimate_id"]):
            lead = by_lead.get(e["lead_id"], {})
            if lead.get("job_id") in known:
                assert tuple(r)[1:] == ("Linked", lead["job_id"]) + (None,) * 6
            else:
                assert tuple(r)[1:3] == ("Created", None) and re.fullmatch("J[0-9]{9}", r.new_job_id)
                assert tuple(r)[4:] == (e["client_name"], e["job_type"], e["amount"], e["decided_date"], lead.get("source"))
                new.add(r.new_job_id)
    assert len(new) == sum(r.action == "Created" for r in decided.values()) and not new & used
    after = {r.job_id: r for r in result.jobs.collect()}
    assert after.keys() == known | new and {after[j].stage for j in new} <= {"Designs Sold"}
    jobs_of = {e.estimate_id: e.job_id for e in result.estimates.collect()}
    assert jobs_of == {e["estimate_id"]: e["job_id"] or (r := decided.get(e["estimate_id"])) and (r.linked_job_id or r.new_job_id) for e in estimates}
    assert missing_jobs.create_missing_jobs(result.estimates, tables["leads"], result.jobs, []).decisions.count() == 0


def test_new_job_ids_pass_over_orphans(spark):
    estimates = spark.createDataFrame([(str(i), "Accepted") for i in range(4)], "estimate_id string, status string")
    estimates = loads.complete(estimates.selectExpr("*", "'Ann' client_name"), SPECS["estimates"])
    jobs = loads.complete(spark.createDataFrame([("J000000007", "Bo"), ("X", "Cy")], "job_id string, client_name string"), SPECS["jobs"])
    others = spark.createDataFrame([("J000000009",), ("J000000011",), ("J999999999",), (None,), ("J1",)], "job_id string")
    leads = spark.createDataFrame([], SPECS["leads"].schema)
    found = missing_jobs.create_missing_jobs(estimates, leads, jobs, [others]).decisions.collect()
    assert len({r.new_job_id for r in found}) == 4 and all(r.new_job_id > "J000000007" for r in found)
    assert not {r.new_job_id for r in found} & {"J000000009", "J000000011", "J999999999"}


def test_table_changes(spark):
    schema = "k string, a int, b string, c timestamp"
    before = spark.createDataFrame([("1", 1, None, None), ("2", None, "x", None), ("3", 3, "y", None), ("4", 4, "z", None)], schema)
    after = spark.createDataFrame([("1", 1, None, None), ("2", 2, None, None), ("4", 4, "z ", None), ("5", None, None, None)], schema)
    found = {r.k: (r.change, r.changed_columns, r.old and tuple(r.old), r.new and tuple(r.new)) for r in changes.table_changes(before, after, ["k"]).collect()}
    assert found == {"2": ("Updated", ["a", "b"], ("2", None, "x", None), ("2", 2, None, None)), "3": ("Deleted", [], ("3", 3, "y", None), None),
                     "4": ("Updated", ["b"], ("4", 4, "z", None), ("4", 4, "z ", None)), "5": ("Inserted", [], None, ("5", None, None, None))}
    swapped = {r.k: r.change for r in changes.table_changes(after, before, ["k"]).collect()}
    assert swapped == {"2": "Updated", "3": "Inserted", "4": "Updated", "5": "Deleted"}
    assert changes.table_changes(before, before, ["k"]).count() == 0


@pytest.mark.parametrize("name", ["time_entries", "payments", "leads", "estimates", "job_updates", "profiles", "cold_calls", "google_reviews", "ad_spend"])
def test_every_load_fills_missing_columns(spark, name):
    spec = SPECS[name]
    needed = [c.name for c in spec.columns if c.required and c.default is None]
    known = spark.createDataFrame([("J1",)], "job_id string")
    values = {"string": "'J1'", "date": "DATE'2025-01-01'", "int": "3"}
    more = {"job_updates": ["job_id"], "time_entries": ["job_id"]}.get(name, [])
    extract = spark.range(3).selectExpr(*[f"CAST({values.get(spec.col(c).dtype, '3')} AS {spec.col(c).dtype}) AS {c}" for c in needed + more])
    references = [loads.Reference("job_id", known, "job_id")] if more else []
    result = loads.load_table(extract, name, references, now="2026-01-01T00:00:00Z")
    rows = result.accepted.collect()
    copies = 1 if spec.key[0] in needed else 3  # with generated ids, equal rows are different ones
    assert len(rows) == copies and result.quarantine.count() == 0
    assert len({r[0] for r in rows}) == copies and result.accepted.columns == spec.names
    assert all(r.created_at.year == 2026 for r in rows if "created_at" in spec.names)

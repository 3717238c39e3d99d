"""Maintenance jobs: defaults, inserts, updates, merges, deletes, relabelling, evolution,
profiles. All rows are made up for the tests."""

import datetime as dt

from frames import D, frame
from pyspark.sql import functions as F

from costline.operators import maintain
from costline.operators.loads import relabel_stages, validate
from costline.sources.schema import LEADS_V1_COLUMNS, RELATIONSHIPS, RETIRED_STAGES, SPECS
from costline.sources.schema import Relationship

NOW = "2026-01-01 00:00:00"


def _jobs(spark):
    return frame(spark, "jobs", [
        {"job_id": "j1", "client_name": "a", "stage": "In progress", "contract_price": 10},
        {"job_id": "j2", "client_name": "b", "stage": "Touch-ups "},
        {"job_id": "j3", "client_name": "c", "stage": "Project on hold"},
    ])


def test_apply_defaults_keeps_explicit_nulls(spark):
    batch = spark.createDataFrame(
        [("j", "p", dt.date(2024, 1, 1), None, None, D(2), None)],
        "job_id string, person string, work_date date, clock_in string, clock_out string, "
        "hours decimal(6,2), entered_by string")
    out = maintain.apply_defaults(batch, SPECS["time_entries"], now=NOW).collect()
    r = out[0]
    assert r.kind == "Job" and r.paid is False and r.clock_in is None
    assert r.created_at == dt.datetime(2026, 1, 1) and len(r.entry_id) == 36
    with_kind = batch.withColumn("kind", F.lit(None).cast("string"))
    assert maintain.apply_defaults(with_kind, SPECS["time_entries"], now=NOW).first().kind is None


def test_insert_if_absent_is_idempotent(spark):
    target = frame(spark, "time_entries", [
        {"entry_id": "a", "person": "old", "work_date": "2023-01-01", "hours": 1}])
    batch = frame(spark, "time_entries", [
        {"entry_id": "a", "person": "new", "work_date": "2023-01-01", "hours": 9},
        {"entry_id": "b", "person": "first", "work_date": "2024-01-01", "hours": 2},
        {"entry_id": "b", "person": "second", "work_date": "2024-01-01", "hours": 3},
    ]).orderBy(F.desc("hours"))
    once = maintain.insert_if_absent(target, batch, ["entry_id"], order_by=["hours"])
    rows = {r.entry_id: r.person for r in once.collect()}
    assert rows == {"a": "old", "b": "first"}
    twice = maintain.insert_if_absent(once, batch, ["entry_id"], order_by=["hours"])
    assert sorted(twice.collect()) == sorted(once.collect())


def test_update_stamps_every_matched_row(spark):
    jobs = _jobs(spark)
    changes = spark.createDataFrame([("j1", "Completed", None), ("zz", "Completed", None)],
                                    "job_id string, stage string, completed_date date")
    out = {r.job_id: r for r in maintain.update_rows(jobs, changes, SPECS["jobs"], NOW).collect()}
    assert out["j1"].stage == "Completed" and out["j1"].updated_at == dt.datetime(2026, 1, 1)
    assert out["j2"].updated_at != dt.datetime(2026, 1, 1) and len(out) == 3


def test_upsert_twice_changes_only_stamps(spark):
    jobs = _jobs(spark)
    target = jobs.filter(F.col("job_id") != "j3")
    batch = relabel_stages(jobs)
    once = maintain.upsert_rows(target, batch, SPECS["jobs"], now=NOW)
    twice = maintain.upsert_rows(once, batch, SPECS["jobs"], now="2026-02-01 00:00:00")
    strip = [c for c in SPECS["jobs"].names if c != "updated_at"]
    assert sorted(once.select(*strip).collect()) == sorted(twice.select(*strip).collect())
    stages = {r.job_id: r.stage for r in once.collect()}
    assert stages == {"j1": "In Progress", "j2": "Touch-ups ", "j3": "Project on hold"}


def test_relabel_is_repeatable(spark):
    jobs = _jobs(spark)
    once = maintain.relabel_values(jobs, "stage", RETIRED_STAGES)
    twice = maintain.relabel_values(once, "stage", RETIRED_STAGES)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert {r.stage for r in once.collect()} == {"In Progress", "Touch-ups ", "Project on hold"}


def test_evolve_schema(spark):
    leads = frame(spark, "leads", [
        {"lead_id": "1", "lead_date": "2022-01-01", "name": "n", "estimate_booked": True,
         "manager": "m"},
        {"lead_id": "2", "lead_date": "2024-01-01", "name": "n", "estimate_booked": True}])
    old = leads.filter(F.col("lead_id") == "1").select(*LEADS_V1_COLUMNS)
    new = leads.filter(F.col("lead_id") == "2")
    out = {r.lead_id: r for r in maintain.union_layouts([old, new], SPECS["leads"]).collect()}
    assert out["1"].estimate_booked is False and out["1"].manager is None
    assert out["2"].estimate_booked is True
    again = maintain.evolve_schema(leads, SPECS["leads"])
    assert sorted(again.collect()) == sorted(leads.collect())


def _delete_tables(spark):
    return {
        "jobs": frame(spark, "jobs", [{"job_id": j, "client_name": "c"} for j in
                                      ("paid_job", "cost_job", "keep")]),
        "payments": frame(spark, "payments", [
            {"payment_id": "p", "job_id": "paid_job", "amount": 5, "paid_on": "2024-01-01"}]),
        "time_entries": frame(spark, "time_entries", []),
        "job_costs": frame(spark, "job_costs", [
            {"cost_id": "c", "job_id": "cost_job", "category": "Materials", "amount": 1},
            {"cost_id": "k", "job_id": "keep", "category": "Materials", "amount": 1}]),
        "job_updates": frame(spark, "job_updates", []),
        "leads": frame(spark, "leads", [
            {"lead_id": "l", "lead_date": "2024-01-01", "name": "n", "job_id": "cost_job"}]),
        "estimates": frame(spark, "estimates", []),
    }


def test_delete_refused_by_restricting_row(spark):
    tables = _delete_tables(spark)
    keys = spark.createDataFrame([("paid_job",)], "job_id string")
    plan = maintain.delete_rows(tables, "jobs", keys)
    assert plan.refused
    assert all(r.refused and r.deleted == 0 and r.nulled == 0 for r in plan.counts.collect())
    assert plan.tables["jobs"].count() == 3


def test_delete_cascades_and_nulls(spark):
    tables = _delete_tables(spark)
    keys = spark.createDataFrame([("cost_job",)], "job_id string")
    plan = maintain.delete_rows(tables, "jobs", keys)
    counts = {r.table: (r.deleted, r.nulled) for r in plan.counts.collect()}
    assert not plan.refused
    assert counts["jobs"] == (1, 0) and counts["job_costs"] == (1, 0)
    assert counts["leads"] == (0, 1)
    assert [r.cost_id for r in plan.tables["job_costs"].collect()] == ["k"]
    assert plan.tables["leads"].first().job_id is None
    for rel in RELATIONSHIPS:
        if rel.parent == "jobs" and rel.child in plan.tables:
            left = plan.tables[rel.child].join(keys, plan.tables[rel.child][rel.child_col]
                                               == keys["job_id"], "left_semi")
            assert left.count() == 0


def test_delete_users_reaches_notes(spark):
    tables = {
        "users": spark.createDataFrame([("u1", None, None, None), ("u2", "x@example.com", None,
                                                                   None)],
                                       SPECS["users"].schema),
        "profiles": frame(spark, "profiles", [{"user_id": "u1", "full_name": "A", "initials": "A",
                                                "avatar_color": "#5BA8D4"}]),
        "job_updates": frame(spark, "job_updates", [
            {"update_id": "n1", "job_id": "j", "author": "a", "body": "b", "author_id": "u1"},
            {"update_id": "n2", "job_id": "j", "author": "a", "body": "b", "author_id": "u1"},
            {"update_id": "n3", "job_id": "j", "author": "a", "body": "b", "author_id": "u2"}]),
    }
    keys = tables["users"].filter(F.col("email").isNull()).select("id")
    edges = RELATIONSHIPS + (Relationship("job_updates", "author_id", "users", "id", "set null"),)
    plan = maintain.delete_rows(tables, "users", keys, edges)
    counts = {r.table: (r.deleted, r.nulled) for r in plan.counts.collect()}
    assert counts == {"users": (1, 0), "profiles": (1, 0), "job_updates": (0, 2)}
    assert {r.update_id: r.author_id for r in plan.tables["job_updates"].collect()} == {
        "n1": None, "n2": None, "n3": "u2"}


def test_load_rejects_and_keeps(spark):
    jobs = validate(relabel_stages(_jobs(spark)), SPECS["jobs"]).accepted
    assert {r.job_id for r in jobs.collect()} == {"j1", "j3"}
    entries = frame(spark, "time_entries", [
        {"entry_id": "ok", "job_id": "j1", "person": "p", "work_date": "2024-01-01", "hours": 1},
        {"entry_id": "ok", "job_id": "j1", "person": "p", "work_date": "2024-01-01", "hours": 1},
        {"entry_id": "neg", "job_id": "j1", "person": "p", "work_date": "2024-01-01", "hours": -1},
        {"entry_id": "nojob", "person": "p", "work_date": "2024-01-01", "hours": 1},
        {"entry_id": "orphan", "job_id": "j2", "person": "p", "work_date": "2024-01-01",
         "hours": 1, "kind": "Admin"},
        {"entry_id": "kind", "person": "p", "work_date": "2024-01-01", "hours": 1, "kind": "job"},
        {"entry_id": "twice", "job_id": "j1", "person": "p", "work_date": "2024-01-01",
         "hours": 1},
        {"entry_id": "twice", "job_id": "j1", "person": "p", "work_date": "2024-01-01",
         "hours": 2},
    ])
    from costline.operators.loads import Reference
    res = validate(entries, SPECS["time_entries"], [Reference("job_id", jobs, "job_id")])
    assert [r.entry_id for r in res.accepted.collect()] == ["ok"]
    rules = {(r.key, r.rule) for r in res.quarantine.collect()}
    assert rules == {("neg", "time_entries_hours_check"), ("nojob", "job_entries_need_a_job"),
                     ("orphan", "orphan:job_id"), ("kind", "enum:kind"),
                     ("twice", "duplicate_key")}


def test_rows_differing_only_in_null_positions_conflict(spark):
    entries = frame(spark, "time_entries", [
        {"entry_id": "x", "person": "p", "work_date": "2024-01-01", "hours": 1,
         "kind": "Admin", "clock_in": "08:00:00"},
        {"entry_id": "x", "person": "p", "work_date": "2024-01-01", "hours": 1,
         "kind": "Admin", "clock_out": "08:00:00"},
        {"entry_id": "y", "person": "p", "work_date": "2024-01-01", "hours": 1, "kind": "Admin"},
        {"entry_id": "y", "person": "p", "work_date": "2024-01-01", "hours": 1, "kind": "Admin"},
    ])
    res = validate(entries, SPECS["time_entries"])
    assert [r.entry_id for r in res.accepted.collect()] == ["y"]
    assert {(r.key, r.rule) for r in res.quarantine.collect()} == {("x", "duplicate_key")}


def test_crew_names_must_be_unique(spark):
    crew = frame(spark, "crew", [
        {"person_id": "1", "name": "Same Name"}, {"person_id": "2", "name": "Same Name"},
        {"person_id": "3", "name": "Other"}, {"person_id": "3", "name": "Other"}])
    res = validate(crew, SPECS["crew"])
    assert [r.person_id for r in res.accepted.collect()] == ["3"]


def test_typed_load_rounds_money_and_adds_missing_columns(spark):
    from costline.sources import conform
    raw = spark.createDataFrame([("c1", "j", "Materials", 10.005, "2024-01-02")],
                                "cost_id string, job_id string, category string, amount double, "
                                "cost_date string")
    row = conform(raw, SPECS["job_costs"]).first()
    assert row.amount == D("10.01") and row.cost_date == dt.date(2024, 1, 2)
    assert row.vendor is None and row.created_at is None


def test_strict_load_writes_nothing(spark, tmp_path):
    import pytest

    from costline.operators.loads import RejectedRows, load_table
    bad = frame(spark, "payments", [
        {"payment_id": "p", "job_id": "j", "amount": 0, "paid_on": "2024-01-01"}])
    with pytest.raises(RejectedRows):
        load_table(bad, "payments", root=str(tmp_path), run="r", strict=True)
    assert not (tmp_path / "payments").exists()
    good = frame(spark, "payments", [
        {"payment_id": "p", "job_id": "j", "amount": 5, "paid_on": "2024-01-01"}])
    out = load_table(good, "payments", root=str(tmp_path), run="r", strict=True)
    assert out.accepted.count() == 1 and out.quarantine.count() == 0


def test_incremental_margins_recompute_only_touched_jobs(spark):
    from costline.plans import job_costing
    old, new = dt.datetime(2024, 1, 1), dt.datetime(2025, 8, 1)
    jobs = frame(spark, "jobs", [
        {"job_id": "same", "client_name": "c", "contract_price": 100, "updated_at": old},
        {"job_id": "more_hours", "client_name": "c", "contract_price": 100, "updated_at": old},
        {"job_id": "new_cost", "client_name": "c", "contract_price": 100, "updated_at": old},
        {"job_id": "brand_new", "client_name": "c", "contract_price": 50, "updated_at": new},
    ])
    entries = frame(spark, "time_entries", [
        {"entry_id": "1", "job_id": "same", "person": "p", "work_date": "2024-01-01",
         "hours": 1, "created_at": old},
        {"entry_id": "2", "job_id": "more_hours", "person": "p", "work_date": "2024-01-01",
         "hours": 1, "created_at": old},
        {"entry_id": "3", "job_id": "more_hours", "person": "p", "work_date": "2025-07-20",
         "hours": 2, "created_at": new},
    ])
    costs = frame(spark, "job_costs", [
        {"cost_id": "c", "job_id": "new_cost", "category": "Materials", "amount": 10,
         "created_at": new}])
    cut = "2025-07-01T00:00:00Z"
    ts = F.lit(cut).cast("timestamp")
    stored = job_costing.job_margins(jobs.filter(F.col("updated_at") <= ts),
                                     entries.filter(F.col("created_at") <= ts),
                                     costs.filter(F.col("created_at") <= ts))
    stored = spark.createDataFrame(stored.collect(), stored.schema)
    out = job_costing.incremental_job_margins(stored, jobs, entries, costs, since=cut)
    full = job_costing.job_margins(jobs, entries, costs)
    assert sorted(out.collect()) == sorted(full.select(*out.columns).collect())
    touched = {r.job_id for r in job_costing.touched_jobs(jobs, entries, costs, cut).collect()}
    assert touched == {"more_hours", "new_cost", "brand_new"}

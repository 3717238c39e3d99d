"""Named jobs over a directory of tables.

Each function takes a ``SparkSession`` and the directory holding the tables as
``<name>.parquet`` and returns the job's result as a DataFrame. Reports are
lazy plans; jobs that change tables write new snapshots to the shared work
folder and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from costline.operators import (graph, loads, maintain, missing_jobs, names, payroll, quality, reimports,
                                scoring)
from costline.operators import profiles as profile_ops
from costline.plans import activity, cash, catalog, job_costing, labor, overhead, receivables, sales
from costline.sources import read_extract, read_table, snapshot_path, work_root, write_snapshot
from costline.sources.schema import RETIRED_STAGES, SPECS
from costline.sources.snapshots import run_id


def _t(spark: SparkSession, tables_dir: str, *tables: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in tables]


# Job costing

def job_financials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours, cost buckets, revenue, overhead and the unpriced flag per job."""
    return job_costing.job_financials(*_t(spark, tables_dir, "jobs", "time_entries", "job_costs"))


def job_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job financials plus total cost, gross profit and margin percentage."""
    return job_costing.job_margins(*_t(spark, tables_dir, "jobs", "time_entries", "job_costs"))


def losing_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs whose costs exceed their revenue, worst first."""
    return job_costing.losing_jobs(job_margins(spark, tables_dir))


def unpriced_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contracted jobs with no hours and no cost rows yet, largest revenue first."""
    return job_costing.unpriced_jobs(job_financials(spark, tables_dir))


def margin_by_job_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, cost and margin per job type over measured jobs only."""
    return job_costing.margin_by_job_type(job_margins(spark, tables_dir))


def margin_by_sold_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, cost and margin of measured jobs per month sold, newest first."""
    return job_costing.margin_by_sold_month(job_margins(spark, tables_dir))


def approx_margin_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of margin per job type."""
    return job_costing.approx_margin_quantiles(job_margins(spark, tables_dir))


def estimate_vs_actual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the won estimate compares with what the job became."""
    return job_costing.estimate_vs_actual(read_table(spark, tables_dir, "estimates"),
                                          job_margins(spark, tables_dir))


def jobs_against_margin_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measured jobs against the company's margin target, at the labor rate of its settings."""
    settings = read_table(spark, tables_dir, "settings")
    margins = job_costing.job_margins(*_t(spark, tables_dir, "jobs", "time_entries", "job_costs"),
                                      settings)
    return job_costing.jobs_against_margin_target(margins, settings)


def margin_by_manager(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, cost and margin per project manager over measured jobs only."""
    return job_costing.margin_by_manager(read_table(spark, tables_dir, "jobs"),
                                         job_margins(spark, tables_dir))


# Labor

def time_entry_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost of every time entry at the worker's own wage or the company rate."""
    return labor.time_entry_costs(*_t(spark, tables_dir, "time_entries", "crew"))


def labor_cost_by_person_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries, hours and wage cost per person, month and kind of time."""
    return labor.labor_cost_by_person_month(*_t(spark, tables_dir, "time_entries", "crew"))


def labor_rate_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per job, labor at each worker's wage against labor at the company rate."""
    return labor.labor_rate_variance(*_t(spark, tables_dir, "time_entries", "crew", "jobs"))


def unpaid_hours_by_person(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person, hours not yet marked paid and their cost, most hours first."""
    return labor.unpaid_hours_by_person(*_t(spark, tables_dir, "time_entries", "crew"))


def job_hours_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries, distinct people and hours per job and week ending Sunday."""
    return labor.job_hours_weekly(*_t(spark, tables_dir, "time_entries", "jobs"))


def crew_time_mix_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person and week: hours on jobs, admin, time off and anything else."""
    return labor.crew_time_mix_weekly(*_t(spark, tables_dir, "time_entries"))


def time_entry_grain_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of two or more distinct entries for one person, job, day and kind."""
    return labor.time_entry_grain_repeats(*_t(spark, tables_dir, "time_entries"))


def approx_hours_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of job-entry hours per person."""
    return labor.approx_hours_quantiles(*_t(spark, tables_dir, "time_entries"))


def worker_clock_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time entries that overlap others of the same worker in clock time."""
    return labor.worker_clock_overlaps(*_t(spark, tables_dir, "time_entries"))


# Receivables

def job_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collected, balance due, last payment and payment status per job."""
    return receivables.job_payments(*_t(spark, tables_dir, "jobs", "payments"))


def open_receivables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contracted jobs with money still to collect, largest balance first."""
    return receivables.open_receivables(*_t(spark, tables_dir, "jobs", "payments"))


def receivables_aging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open balances by how long ago the job was completed."""
    return receivables.receivables_aging(*_t(spark, tables_dir, "jobs", "payments"))


def collection_lag_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long after completion fully paid jobs received their last payment."""
    return receivables.collection_lag_monthly(*_t(spark, tables_dir, "jobs", "payments"))


def cash_collected_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments, deposits, money received, refunded and net per month paid."""
    return receivables.cash_collected_monthly(*_t(spark, tables_dir, "payments"))


def lead_to_cash_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lead source: leads, wins, linked jobs, their contracts and cash."""
    return receivables.lead_to_cash_by_source(*_t(spark, tables_dir, "leads", "jobs", "payments"))


# Cash

def company_cash_flow_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cash collected against costs, wages and overhead per month, with the running balance."""
    return cash.company_cash_flow_monthly(*_t(
        spark, tables_dir, "payments", "job_costs", "time_entries", "crew", "settings",
        "overhead_expenses"))


def job_cash_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each job's spending ever ran ahead of the money collected, and when."""
    return cash.job_cash_exposure(*_t(
        spark, tables_dir, "jobs", "time_entries", "job_costs", "payments", "settings"))


# Overhead

def job_cost_funding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which payment paid for which job cost, first in, first out, and the days between them."""
    return cash.job_cost_funding(*_t(spark, tables_dir, "payments", "job_costs"))


def overhead_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items, yearly, monthly and daily cost per category of active expenses."""
    return overhead.overhead_summary(*_t(spark, tables_dir, "overhead_expenses"))


def overhead_rate_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row comparing the implied overhead rate with the rate jobs carry."""
    return overhead.overhead_rate_check(*_t(spark, tables_dir, "overhead_expenses", "jobs"))


def overhead_gap_by_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per contracted job, overhead charged against overhead at the suggested rate."""
    return overhead.overhead_gap_by_job(*_t(spark, tables_dir, "jobs", "overhead_expenses"))


# Sales and marketing

def estimate_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly estimate counts by status, value, won value and close rate."""
    return sales.estimate_funnel(*_t(spark, tables_dir, "estimates"))


def estimates_needing_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted estimates without a job and how many days they have waited."""
    return sales.estimates_needing_jobs(*_t(spark, tables_dir, "estimates"))


def estimator_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per estimator: estimates, sent, accepted, lost, values, close rate, days."""
    return sales.estimator_performance(*_t(spark, tables_dir, "estimates"))


def lead_source_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: leads, bookings, wins, losses, revenue, job size, rates."""
    return sales.lead_source_performance(*_t(spark, tables_dir, "leads"))


def lead_source_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads, wins and revenue per month of ``lead_date`` and source."""
    return sales.lead_source_monthly(*_t(spark, tables_dir, "leads"))


def closer_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per salesperson: the lead-source measures regrouped by manager."""
    return sales.closer_performance(*_t(spark, tables_dir, "leads"))


def ad_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per spend row: cost per lead, wins and revenue of matching leads, returns."""
    return sales.ad_performance(*_t(spark, tables_dir, "ad_spend", "leads"))


def monthly_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole funnel in one row per month found in any input."""
    return sales.monthly_kpi(*_t(spark, tables_dir, "leads", "estimates", "ad_spend"))


def approx_distinct_clients_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads and approximate distinct prospects (normalised names) per month."""
    return sales.approx_distinct_clients_monthly(*_t(spark, tables_dir, "leads"))


def cold_call_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Call totals, answer rate and appointment rate per caller."""
    return sales.cold_call_performance(*_t(spark, tables_dir, "cold_calls"))


def review_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly review requests, reviews received, average stars and response rate."""
    return sales.review_performance(*_t(spark, tables_dir, "google_reviews"))


def review_follow_ups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed jobs without a review, and whether the client was asked or reminded."""
    return sales.review_follow_ups(*_t(spark, tables_dir, "jobs", "google_reviews"))


def similar_client_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client names that are probably one client typed differently."""
    return names.similar_client_names(*_t(spark, tables_dir, "jobs", "estimates", "leads"))


# Notes, stages and activity

def job_updates_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every note with its author's display details and the job's client, newest first."""
    return activity.job_updates_feed(*_t(spark, tables_dir, "job_updates", "profiles", "jobs"))


def job_last_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per job: number of notes and the latest note's time, kind, author and body."""
    return activity.job_last_update(*_t(spark, tables_dir, "job_updates", "jobs"))


def job_stage_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs, contracted jobs, revenue and oldest sale per current stage."""
    return activity.job_stage_board(*_t(spark, tables_dir, "jobs"))


def stage_aging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open jobs per current stage and how long ago they were sold."""
    return activity.stage_aging(*_t(spark, tables_dir, "jobs"))


def weekly_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The owner's weekly scorecard counts, every week in the active range."""
    return activity.weekly_scorecard(*_t(spark, tables_dir, "leads", "estimates", "jobs"))


def vendor_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, jobs, amount and date range per normalised vendor name."""
    return activity.vendor_spend(*_t(spark, tables_dir, "job_costs"))


def job_cost_by_category_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost lines, distinct jobs and amount per month and category."""
    return activity.job_cost_by_category_month(*_t(spark, tables_dir, "job_costs"))


def duplicate_cost_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost lines repeated under different ids, with the amount counted twice."""
    return activity.duplicate_cost_rows(*_t(spark, tables_dir, "job_costs"))


# Constraint checks

_CHECKED = ("jobs", "time_entries", "job_costs", "payments", "leads", "estimates",
            "job_updates", "users", "profiles", "crew", "overhead_expenses", "ad_spend")


def _all(spark: SparkSession, tables_dir: str, names=_CHECKED) -> dict[str, DataFrame]:
    return {n: read_table(spark, tables_dir, n) for n in names}


def check_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking a NOT NULL column or a declared row check."""
    return quality.check_violations(_all(spark, tables_dir))


def enum_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored values outside their column's label set (exact match; NULL passes)."""
    names = ("jobs", "time_entries", "job_costs", "payments", "leads", "estimates",
             "job_updates", "crew", "overhead_expenses")
    return quality.enum_violations(_all(spark, tables_dir, names))


def key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary and unique key values held by two or more rows."""
    return quality.key_violations(_all(spark, tables_dir))


def orphan_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-NULL references whose parent row does not exist, over every declared edge."""
    names = ("jobs", "time_entries", "job_costs", "payments", "leads", "estimates",
             "job_updates", "users", "profiles", "crew")
    return quality.orphan_rows(_all(spark, tables_dir, names))


# Validated loads: each writes the validated table and its quarantine as snapshots

def _accepted_keys(spark, tables_dir, name, references=()):
    """Key values of a parent table's accepted rows.

    They are written before use: a parent that several tables refer to is
    validated once, and its rows don't enter the plans of their loads.
    """
    spec = SPECS[name]
    rows = loads.complete(read_extract(spark, tables_dir, name), spec)
    if name == "jobs":
        rows = loads.relabel_stages(rows)
    keys = loads.validate(rows, spec, references).accepted.select(PARENT_KEYS[name])
    return write_snapshot(keys, snapshot_path(spark, f"{name}_keys"))


PARENT_KEYS = {"jobs": "job_id", "crew": "name", "leads": "lead_id", "estimates": "estimate_id",
               "profiles": "user_id"}


def _to(column, parent, keys):
    return loads.Reference(column, keys, PARENT_KEYS[parent])


def _estimate_references(spark, tables_dir, jobs, crew):
    by_job = _to("job_id", "jobs", jobs)
    leads = _accepted_keys(spark, tables_dir, "leads", [by_job])
    return [_to("lead_id", "leads", leads), by_job, _to("estimator", "crew", crew)]


def _profile_references(spark, tables_dir, crew):
    return [loads.Reference("user_id", read_table(spark, tables_dir, "users"), "id"),
            _to("crew_name", "crew", crew)]


def load_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the raw jobs extract; write it and its quarantine as snapshots."""
    return loads.load_jobs(read_extract(spark, tables_dir, "jobs")).accepted


def _load_against_jobs(spark, tables_dir, name):
    jobs = _accepted_keys(spark, tables_dir, "jobs")
    return loads.load_table(read_extract(spark, tables_dir, name), name,
                            [_to("job_id", "jobs", jobs)]).accepted


def load_time_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the raw time_entries extract; write it and its quarantine as snapshots."""
    return _load_against_jobs(spark, tables_dir, "time_entries")


def load_job_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the raw job_costs extract; write it and its quarantine as snapshots."""
    return _load_against_jobs(spark, tables_dir, "job_costs")


def load_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the raw payments extract; write it and its quarantine as snapshots."""
    return _load_against_jobs(spark, tables_dir, "payments")


def load_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the raw leads extract; write it and its quarantine as snapshots."""
    return _load_against_jobs(spark, tables_dir, "leads")


def load_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the raw estimates extract; write it and its quarantine as snapshots."""
    jobs, crew = (_accepted_keys(spark, tables_dir, name) for name in ("jobs", "crew"))
    return loads.load_table(read_extract(spark, tables_dir, "estimates"), "estimates",
                            _estimate_references(spark, tables_dir, jobs, crew)).accepted


def load_job_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the raw job_updates extract; write it and its quarantine as snapshots."""
    jobs, crew = (_accepted_keys(spark, tables_dir, name) for name in ("jobs", "crew"))
    estimates = _accepted_keys(spark, tables_dir, "estimates",
                               _estimate_references(spark, tables_dir, jobs, crew))
    profiles = _accepted_keys(spark, tables_dir, "profiles",
                              _profile_references(spark, tables_dir, crew))
    return loads.load_table(read_extract(spark, tables_dir, "job_updates"), "job_updates", [
        _to("job_id", "jobs", jobs), _to("estimate_id", "estimates", estimates),
        _to("author_id", "profiles", profiles)]).accepted


def load_crew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the raw crew extract; write it and its quarantine as snapshots."""
    return loads.load_table(read_extract(spark, tables_dir, "crew"), "crew").accepted


def load_overhead_expenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the raw overhead_expenses extract; write it and its quarantine as snapshots."""
    return loads.load_table(read_extract(spark, tables_dir, "overhead_expenses"),
                            "overhead_expenses").accepted


def load_ad_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the raw ad_spend extract; write it and its quarantine as snapshots."""
    return loads.load_table(read_extract(spark, tables_dir, "ad_spend"), "ad_spend",
                            unique_over_valid=True).accepted


def load_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the raw profiles extract; write it and its quarantine as snapshots."""
    return loads.load_table(read_extract(spark, tables_dir, "profiles"), "profiles",
                            _profile_references(spark, tables_dir, _accepted_keys(spark, tables_dir, "crew"))).accepted


def load_cold_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the raw cold_calls extract; write it and its quarantine as snapshots."""
    return loads.load_table(read_extract(spark, tables_dir, "cold_calls"), "cold_calls", [
        _to("caller", "crew", _accepted_keys(spark, tables_dir, "crew"))]).accepted


def load_google_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the raw google_reviews extract; write it and its quarantine as snapshots."""
    return _load_against_jobs(spark, tables_dir, "google_reviews")


def load_short_extracts(spark: SparkSession, extracts: dict[str, DataFrame], jobs: DataFrame, now=None) -> DataFrame:
    """Load extracts that carry only some columns; returns how well each column of the validated tables is filled.

    Tables with a ``job_id`` are checked against the raw ``jobs``.
    """
    keys = loads.validate(loads.relabel_stages(loads.complete(jobs, SPECS["jobs"], now)), SPECS["jobs"]).accepted.select("job_id")
    keys = write_snapshot(keys, snapshot_path(spark, "jobs_keys"))
    accepted = {name: loads.load_table(rows, name, [_to("job_id", "jobs", keys)] if "job_id" in rows.columns else [], now=now).accepted
                for name, rows in extracts.items()}
    return quality.column_fill(accepted)


# Stored-table maintenance

def run_payroll(spark: SparkSession, tables_dir: str, pay_through: dt.date) -> DataFrame:
    """One pay line per crew member for the unpaid hours up to a date.

    Writes the time entries with the paid ones marked, and the due ones held back.
    """
    entries, crew = load_time_entries(spark, tables_dir), load_crew(spark, tables_dir)
    result, run = payroll.pay_run(entries, crew, read_table(spark, tables_dir, "settings"), pay_through), run_id()
    write_snapshot(result.entries, snapshot_path(spark, "time_entries", run=run))
    write_snapshot(result.held_back, snapshot_path(spark, "time_entries_held_back", run=run))
    return write_snapshot(result.lines, snapshot_path(spark, "pay_lines", run=run))


def create_missing_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The job that each accepted estimate without one got; writes the new jobs and estimates."""
    estimates, leads, jobs, *others = _t(spark, tables_dir, "estimates", "leads", "jobs", "time_entries", "job_costs",
                                         "payments", "job_updates", "google_reviews")
    result, run = missing_jobs.create_missing_jobs(estimates, leads, jobs, others), run_id()
    write_snapshot(result.jobs, snapshot_path(spark, "jobs", run=run))
    write_snapshot(result.estimates, snapshot_path(spark, "estimates", run=run))
    return result.decisions


def remove_reimported_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Margins of the jobs with cost lines imported again, before and after; writes the lines that remain."""
    result = reimports.remove_reimported_costs(*_t(spark, tables_dir, "jobs", "time_entries", "job_costs"))
    write_snapshot(result.costs, snapshot_path(spark, "job_costs"))
    return result.report



def activate_crew_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The crew with staged hourly rates in effect; unused rates are written beside it."""
    result = maintain.activate_crew_rates(*_t(spark, tables_dir, "crew", "crew_rate_import"))
    run = run_id()
    write_snapshot(result.unused, snapshot_path(spark, "crew_rates_unused", run=run))
    return write_snapshot(result.crew, snapshot_path(spark, "crew", run=run))


def repair_worker_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each spelling of a worker's name matches the roster; corrected entries are written."""
    result = names.repair_worker_names(*_t(spark, tables_dir, "time_entries", "crew"))
    write_snapshot(result.entries, snapshot_path(spark, "time_entries_repaired"))
    return result.report


def relabel_job_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs with retired stage labels renamed, written as a new snapshot."""
    jobs = maintain.relabel_values(read_table(spark, tables_dir, "jobs"), "stage",
                                   RETIRED_STAGES)
    return write_snapshot(jobs, snapshot_path(spark, "jobs"))


def _provision(spark, tables_dir, rule):
    users = read_table(spark, tables_dir, "users")
    stored = read_table(spark, tables_dir, "profiles")
    result = rule(users, stored)
    run = run_id()
    added = write_snapshot(profile_ops.as_profile_rows(result.profiles),
                           snapshot_path(spark, "profiles_added", run=run))
    write_snapshot(stored.unionByName(added), snapshot_path(spark, "profiles", run=run))
    write_snapshot(result.rejected, snapshot_path(spark, "profiles_quarantine", run=run))
    return added.select(*profile_ops.PROFILE_COLUMNS)


def provision_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles by the sign-up rule for every user without one."""
    return _provision(spark, tables_dir, profile_ops.provision_profiles)


def backfill_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles by the backfill rule (email only) for every user without one."""
    return _provision(spark, tables_dir, profile_ops.backfill_profiles)


# Deals, scoring and the report catalog

def deal_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per lead, estimate and job: its deal (component) id and size."""
    return graph.deal_groups(*_t(spark, tables_dir, "leads", "estimates", "jobs"))


def client_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per client, however often entered: its records, revenue and money collected."""
    leads, estimates, jobs, payments = _t(spark, tables_dir, "leads", "estimates", "jobs", "payments")
    members = write_snapshot(graph.client_members(leads, estimates, jobs), snapshot_path(spark, "client_members"))
    return graph.client_accounts(members, leads, estimates, jobs, payments)


def lead_win_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win probability of every open lead, after a check on the labelled leads since 2025."""
    leads = read_table(spark, tables_dir, "leads")
    check = scoring.check_win_model(leads, held_out_from="2025-01-01")
    logging.getLogger(__name__).info("held-out leads: %s", check)
    return scoring.score_open_leads(leads)


_REPORT_TABLES = ("jobs", "time_entries", "job_costs", "payments", "leads", "estimates",
                  "job_updates", "profiles", "crew", "overhead_expenses", "ad_spend")


def register_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register every report as a temporary view; returns their names and columns."""
    tables = _REPORT_TABLES + ("settings", "cold_calls", "google_reviews")
    return catalog.register_reports(spark, _all(spark, tables_dir, tables))


def refresh_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every raw table, then write every report; returns (report, rows)."""
    raw = {name: read_extract(spark, tables_dir, name) for name in _REPORT_TABLES + ("users",)}
    return catalog.refresh_reports(spark, raw, f"{work_root(spark)}/costline-refresh")

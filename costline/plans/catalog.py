"""The reports by name: a registry, SQL views over it and the nightly refresh.

``REPORTS`` maps each report to the tables it reads and the function that
computes it. ``register_reports`` exposes every report as a temporary view,
so analysts can filter and join them in ``spark.sql``. ``refresh_reports``
is the nightly job: validate every raw table, then write every report from
the validated tables into a new run folder, and publish the run only when
all of it succeeded, so a failed run leaves the previous reports in place.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costline.plans import activity, cash, job_costing, overhead, receivables, sales
from costline.plans import labor


@dataclass(frozen=True)
class Report:
    name: str
    reads: tuple[str, ...]
    compute: Callable[..., DataFrame]


def _r(name, reads, compute):
    return Report(name, tuple(reads), compute)


# The reports of the nightly refresh. A report may read earlier reports as well as tables.
REPORTS: tuple[Report, ...] = (
    _r("job_financials", ("jobs", "time_entries", "job_costs"), job_costing.job_financials),
    _r("job_margins", ("job_financials",), job_costing.add_margins),
    _r("time_entry_costs", ("time_entries", "crew"), labor.time_entry_costs),
    _r("job_payments", ("jobs", "payments"), receivables.job_payments),
    _r("estimate_funnel", ("estimates",), sales.estimate_funnel),
    _r("estimates_needing_jobs", ("estimates",), sales.estimates_needing_jobs),
    _r("overhead_summary", ("overhead_expenses",), overhead.overhead_summary),
    _r("overhead_rate_check", ("overhead_expenses", "jobs"), overhead.overhead_rate_check),
    _r("job_updates_feed", ("job_updates", "profiles", "jobs"), activity.job_updates_feed),
    _r("lead_source_performance", ("leads",), sales.lead_source_performance),
    _r("lead_source_monthly", ("leads",), sales.lead_source_monthly),
    _r("ad_performance", ("ad_spend", "leads"), sales.ad_performance),
    _r("monthly_kpi", ("leads", "estimates", "ad_spend"), sales.monthly_kpi),
    _r("closer_performance", ("leads",), sales.closer_performance),
)

# Further reports exposed as SQL views next to the nightly ones.
EXTRA_VIEWS: tuple[Report, ...] = (
    _r("losing_jobs", ("job_margins",), job_costing.losing_jobs),
    _r("unpriced_jobs", ("job_financials",), job_costing.unpriced_jobs),
    _r("margin_by_job_type", ("job_margins",), job_costing.margin_by_job_type),
    _r("margin_by_sold_month", ("job_margins",), job_costing.margin_by_sold_month),
    _r("margin_by_manager", ("jobs", "job_margins"), job_costing.margin_by_manager),
    _r("estimate_vs_actual", ("estimates", "job_margins"), job_costing.estimate_vs_actual),
    _r("labor_cost_by_person_month", ("time_entries", "crew"), labor.labor_cost_by_person_month),
    _r("labor_rate_variance", ("time_entries", "crew", "jobs"), labor.labor_rate_variance),
    _r("unpaid_hours_by_person", ("time_entries", "crew"), labor.unpaid_hours_by_person),
    _r("job_hours_weekly", ("time_entries", "jobs"), labor.job_hours_weekly),
    _r("crew_time_mix_weekly", ("time_entries",), labor.crew_time_mix_weekly),
    _r("time_entry_grain_repeats", ("time_entries",), labor.time_entry_grain_repeats),
    _r("open_receivables", ("jobs", "payments"), receivables.open_receivables),
    _r("receivables_aging", ("jobs", "payments"), receivables.receivables_aging),
    _r("collection_lag_monthly", ("jobs", "payments"), receivables.collection_lag_monthly),
    _r("cash_collected_monthly", ("payments",), receivables.cash_collected_monthly),
    _r("lead_to_cash_by_source", ("leads", "jobs", "payments"),
       receivables.lead_to_cash_by_source),
    _r("company_cash_flow_monthly", ("payments", "job_costs", "time_entries", "crew", "settings",
                                     "overhead_expenses"), cash.company_cash_flow_monthly),
    _r("job_cash_exposure", ("jobs", "time_entries", "job_costs", "payments", "settings"),
       cash.job_cash_exposure),
    _r("jobs_against_margin_target", ("jobs", "time_entries", "job_costs", "settings"),
       lambda j, t, c, s: job_costing.jobs_against_margin_target(
           job_costing.job_margins(j, t, c, s), s)),
    _r("cold_call_performance", ("cold_calls",), sales.cold_call_performance),
    _r("review_performance", ("google_reviews",), sales.review_performance),
    _r("review_follow_ups", ("jobs", "google_reviews"), sales.review_follow_ups),
    _r("overhead_gap_by_job", ("jobs", "overhead_expenses"), overhead.overhead_gap_by_job),
    _r("estimator_performance", ("estimates",), sales.estimator_performance),
    _r("job_last_update", ("job_updates", "jobs"), activity.job_last_update),
    _r("job_stage_board", ("jobs",), activity.job_stage_board),
    _r("stage_aging", ("jobs",), activity.stage_aging),
    _r("weekly_scorecard", ("leads", "estimates", "jobs"), activity.weekly_scorecard),
    _r("vendor_spend", ("job_costs",), activity.vendor_spend),
    _r("job_cost_by_category_month", ("job_costs",), activity.job_cost_by_category_month),
    _r("duplicate_cost_rows", ("job_costs",), activity.duplicate_cost_rows),
)


_DATED = ("estimates_needing_jobs", "receivables_aging", "stage_aging")


def compute(report: Report, tables: Mapping[str, DataFrame], as_of=None) -> DataFrame:
    args = [tables[n] for n in report.reads]
    if report.name in _DATED:
        return report.compute(*args, as_of=as_of)
    return report.compute(*args)


def _each(reports: Sequence[Report], tables: Mapping[str, DataFrame], do: Callable[[Report, Mapping], DataFrame],
          parallelism: int) -> dict[str, DataFrame]:
    """What ``do`` makes of every report whose inputs exist.

    Reports that others read come first, and the others are given what was made of them.
    """
    tables, done = dict(tables), {}
    read = {name for report in reports for name in report.reads}
    for report in reports:
        if report.name in read and all(n in tables for n in report.reads):
            tables[report.name] = done[report.name] = do(report, tables)
    rest = [r for r in reports if r.name not in read and all(n in tables for n in r.reads)]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        done.update(zip([r.name for r in rest], pool.map(lambda r: do(r, tables), rest)))
    return {r.name: done[r.name] for r in reports if r.name in done}


def register_reports(spark: SparkSession, tables: Mapping[str, DataFrame],
                     as_of=None, parallelism: int = 8) -> DataFrame:
    """Register every report as a temporary view named after it.

    Nothing is computed until a view is queried. Returns each view's name and
    columns; reports that lack a table are left out.
    """
    def register(report: Report, inputs: Mapping[str, DataFrame]) -> DataFrame:
        view = compute(report, inputs, as_of)
        view.createOrReplaceTempView(report.name)
        return view

    views = _each(REPORTS + EXTRA_VIEWS, tables, register, parallelism)
    return spark.createDataFrame([(name, view.columns) for name, view in views.items()], "report string, columns array<string>")


def _run_id() -> str:
    from costline.sources.snapshots import run_id
    return run_id()


def refresh_reports(spark: SparkSession, raw: Mapping[str, DataFrame], root: str,
                    as_of=None, run: str | None = None, parallelism: int = 4) -> DataFrame:
    """Validate every raw table, then write every report; returns (report, rows).

    Layout under ``root``: ``tables/<table>/<run>`` and
    ``tables/<table>_quarantine/<run>`` for the loads (and beside them the repeated
    keys and unknown references that they found), ``reports/<run>/<report>``
    for the reports, and one manifest row per report in
    ``reports/_published/run=<run>``, written last. Readers take the latest
    published run; a run that fails before publishing is never read.
    Independent loads and report writes are submitted as concurrent Spark jobs.
    """
    from costline.operators.loads import load_all
    from costline.sources.snapshots import write_snapshot

    run = run or _run_id()
    as_of = as_of or _dt.datetime.now(_dt.timezone.utc).date()
    loaded = load_all(dict(raw), root=f"{root.rstrip('/')}/tables", run=run,
                      parallelism=parallelism)
    valid = {name: res.accepted for name, res in loaded.items()}
    valid["users"] = raw["users"]

    def write(report: Report, inputs: Mapping[str, DataFrame]) -> DataFrame:
        path = f"{root.rstrip('/')}/reports/{run}/{report.name}"
        return write_snapshot(compute(report, inputs, as_of), path)

    counts = [written.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows")
              for name, written in _each(REPORTS, valid, write, parallelism).items()]
    manifest = counts[0]
    for c in counts[1:]:
        manifest = manifest.unionByName(c)
    manifest = manifest.coalesce(1)
    published = write_snapshot(manifest, f"{root.rstrip('/')}/reports/_published/run={run}")
    return published


def latest_published_run(spark: SparkSession, root: str) -> DataFrame:
    """The manifest ``(run, report, rows)`` of the newest fully written refresh run.

    Run ids start with their UTC start time, so the greatest published id is the
    newest run; runs that failed before publishing have no manifest and are
    never chosen.
    """
    manifests = spark.read.parquet(f"{root.rstrip('/')}/reports/_published")
    newest = manifests.agg(F.max("run")).scalar()
    return manifests.filter(F.col("run") == newest).select("run", "report", "rows")


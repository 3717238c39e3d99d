"""Job costing: what each job earned, what it cost and what is left.

``job_financials`` reduces hours and cost lines to one row per job *before*
joining them to the jobs, so neither fan-out multiplies the other, and the
reductions are partial (map-side) aggregates that absorb a hot job. Both joins
are then one-to-one on ``job_id``; adaptive execution broadcasts a side that
turns out small at run time and sort-merges otherwise.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costline.functions import month_start, pct
from costline.sources.schema import COMPANY_LABOR_RATE, MATERIAL_CATEGORIES

PASS_THROUGH = ("job_id", "client_name", "address_city", "job_type", "stage", "crew",
                "sold_date", "completed_date", "lead_source", "drive_folder_url")

FINANCIAL_COLUMNS = PASS_THROUGH + ("hours", "labor_cost", "material_cost", "additional_cost",
                                    "revenue", "overhead_cost", "unpriced")
MARGIN_COLUMNS = FINANCIAL_COLUMNS + ("total_job_cost", "gross_profit", "margin_pct")

def _zero():
    return F.lit(Decimal("0.00"))


def revenue(jobs_alias: str | None = None):
    """Contract price plus change orders less discounts; NULL without a contract."""
    p = f"{jobs_alias}." if jobs_alias else ""
    return (F.col(f"{p}contract_price") + F.col(f"{p}change_orders")
            - F.col(f"{p}discounts")).cast("decimal(14,2)")


def company_rate(settings: DataFrame | None = None) -> Column:
    """The company labor rate: the largest ``settings.labor_rate``, or 35.00 without one.

    A global aggregate is exactly one row; it enters the report as a scalar subquery.
    """
    standard = F.lit(Decimal(COMPANY_LABOR_RATE)).cast("decimal(10,2)")
    if settings is None:
        return standard
    return settings.agg(F.coalesce(F.max("labor_rate"), standard).cast("decimal(10,2)")
                        .alias("company_rate")).scalar()


def job_hours(time_entries: DataFrame) -> DataFrame:
    """Hours of kind ``Job`` per job id (the paid flag is ignored)."""
    return (time_entries.filter(F.col("kind") == "Job")
            .groupBy("job_id").agg(F.sum("hours").alias("job_hours")))


def job_cost_buckets(job_costs: DataFrame) -> DataFrame:
    """Material and additional cost, and the number of cost rows, per job id."""
    is_material = F.col("category").isin(*MATERIAL_CATEGORIES)
    return job_costs.groupBy("job_id").agg(
        F.sum(F.when(is_material, F.col("amount"))).alias("material_sum"),
        F.sum(F.when(~is_material, F.col("amount"))).alias("additional_sum"),
        F.count(F.lit(1)).alias("cost_rows"))


def job_financials(jobs: DataFrame, time_entries: DataFrame, job_costs: DataFrame,
                   settings: DataFrame | None = None) -> DataFrame:
    """Hours, cost buckets, revenue, overhead and the unpriced flag per job.

    Entries and costs whose job matches no job are ignored. A job is unpriced
    when it has a contract but no hours and no cost rows yet.
    """
    hours = job_hours(time_entries)
    costs = job_cost_buckets(job_costs)
    base = (jobs.select(*PASS_THROUGH, "contract_price", "change_orders", "discounts",
                        "overhead_pct")
            .join(hours, "job_id", "left")
            .join(costs, "job_id", "left"))
    rate = company_rate(settings)
    hrs = F.coalesce(F.col("job_hours"), _zero()).cast("decimal(16,2)")
    rev = revenue()
    overhead = F.coalesce(rev * F.col("overhead_pct") * F.lit(Decimal("0.01")), F.lit(0))
    unpriced = (F.col("contract_price").isNotNull() & (hrs == 0)
                & F.col("cost_rows").isNull())
    return base.select(
        *PASS_THROUGH,
        hrs.alias("hours"),
        (hrs * rate).cast("decimal(20,4)").alias("labor_cost"),
        F.coalesce(F.col("material_sum"), _zero()).cast("decimal(22,2)").alias("material_cost"),
        F.coalesce(F.col("additional_sum"), _zero()).cast("decimal(22,2)").alias("additional_cost"),
        rev.alias("revenue"),
        overhead.cast("decimal(20,6)").alias("overhead_cost"),
        unpriced.alias("unpriced"),
    )


def add_margins(financials: DataFrame) -> DataFrame:
    """Total cost, gross profit and margin; unpriced jobs stay unmeasured."""
    total = (F.col("labor_cost") + F.col("material_cost") + F.col("additional_cost")
             + F.col("overhead_cost"))
    total = F.when(~F.col("unpriced"), total).cast("decimal(24,6)")
    profit = (F.col("revenue") - F.col("total_job_cost")).cast("decimal(24,6)")
    return (financials
            .withColumn("total_job_cost", total)
            .withColumn("gross_profit", profit)
            .withColumn("margin_pct", pct("gross_profit", "revenue")))


def job_margins(jobs: DataFrame, time_entries: DataFrame, job_costs: DataFrame,
                settings: DataFrame | None = None) -> DataFrame:
    """Job financials plus total cost, gross profit and margin percentage."""
    return add_margins(job_financials(jobs, time_entries, job_costs, settings))


def losing_jobs(margins: DataFrame) -> DataFrame:
    """Jobs whose costs exceed their revenue, worst first."""
    return (margins.filter(F.col("gross_profit") < 0)
            .select("job_id", "client_name", "job_type", "stage", "revenue",
                    "total_job_cost", "gross_profit", "margin_pct")
            .orderBy(F.col("gross_profit").asc()))


def unpriced_jobs(financials: DataFrame) -> DataFrame:
    """Contracted jobs with no hours and no cost rows yet, largest revenue first."""
    return (financials.filter(F.col("unpriced"))
            .select("job_id", "client_name", "stage", "sold_date", "revenue")
            .orderBy(F.col("revenue").desc()))


def _measured_totals(margins: DataFrame, group_col, name: str) -> DataFrame:
    measured = F.col("gross_profit").isNotNull()
    return (margins.groupBy(group_col.alias(name)).agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count(F.when(measured, 1)).alias("measured_jobs"),
        F.sum(F.when(measured, F.col("revenue"))).cast("decimal(24,2)").alias("revenue"),
        F.sum(F.when(measured, F.col("total_job_cost"))).cast("decimal(34,6)")
        .alias("total_job_cost"),
        F.sum(F.when(measured, F.col("gross_profit"))).cast("decimal(34,6)")
        .alias("gross_profit"))
        .withColumn("margin_pct", pct("gross_profit", "revenue")))


def jobs_against_margin_target(margins: DataFrame, settings: DataFrame) -> DataFrame:
    """Measured jobs with revenue, and how far each one's profit is from the company's target.

    The target is a share of revenue, 50 percent where the settings name none.
    """
    target = (settings.filter(F.col("id") == 1)
              .agg(F.coalesce(F.max("margin_target"), F.lit(Decimal("50.00")))
                   .cast("decimal(5,2)").alias("target_pct")).scalar())
    gap = (F.col("gross_profit")
           - F.col("revenue") * F.col("target_pct") * F.lit(Decimal("0.01"))).cast("decimal(26,6)")
    return (margins.filter(~F.col("unpriced") & (F.col("revenue") > 0))
            .select("job_id", "client_name", "revenue", "total_job_cost", "gross_profit",
                    "margin_pct", target.alias("target_pct"))
            .withColumn("profit_gap", gap)
            .withColumn("meets_target", F.col("profit_gap") >= 0))


def margin_by_job_type(margins: DataFrame) -> DataFrame:
    """Revenue, cost and margin per job type over measured jobs only."""
    return _measured_totals(margins, F.col("job_type"), "job_type")


def margin_by_sold_month(margins: DataFrame) -> DataFrame:
    """Revenue, cost and margin of measured jobs per month sold, newest first."""
    return (_measured_totals(margins, month_start("sold_date"), "month")
            .orderBy(F.col("month").desc_nulls_last()))


def margin_by_manager(jobs: DataFrame, margins: DataFrame) -> DataFrame:
    """Revenue, cost and margin per project manager over measured jobs only.

    The manager comes from the jobs table (NULL forms its own row); margins are
    one row per job, so the join is one-to-one.
    """
    joined = margins.join(jobs.select("job_id", "manager"), "job_id", "inner")
    return _measured_totals(joined, F.col("manager"), "manager")


def approx_margin_quantiles(margins: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of margin per job type.

    ``percentile_approx`` merges mergeable sketches, so a job type holding most
    jobs is reduced map-side; ``accuracy`` bounds the rank error at
    ``jobs / accuracy``.
    """
    q = F.percentile_approx("margin_pct", [0.5, 0.9], accuracy)
    return (margins.filter(F.col("margin_pct").isNotNull())
            .groupBy("job_type")
            .agg(F.count(F.lit(1)).alias("jobs"), q.alias("q"))
            .select("job_type", "jobs",
                    F.col("q")[0].cast("decimal(20,1)").alias("p50"),
                    F.col("q")[1].cast("decimal(20,1)").alias("p90")))


def touched_jobs(jobs: DataFrame, time_entries: DataFrame, job_costs: DataFrame,
                 since) -> DataFrame:
    """Job ids with a jobs row updated, or hours or costs created, after ``since``."""
    cut = F.lit(since).cast("timestamp")
    return (jobs.filter(F.col("updated_at") > cut).select("job_id")
            .unionByName(time_entries.filter(F.col("created_at") > cut).select("job_id"))
            .unionByName(job_costs.filter(F.col("created_at") > cut).select("job_id"))
            .filter(F.col("job_id").isNotNull())
            .distinct())


def incremental_job_margins(stored: DataFrame, jobs: DataFrame, time_entries: DataFrame,
                            job_costs: DataFrame, since,
                            settings: DataFrame | None = None) -> DataFrame:
    """Refresh stored job margins, recomputing only jobs touched after ``since``.

    A job is recomputed when its row changed, it gained hours or costs, or the
    stored result lacks it. Only the touched jobs' entries and costs are read
    into the recomputation (semi joins on the touched ids); every other job
    keeps its stored row. Stored rows of jobs that no longer exist are dropped.
    """
    current_ids = jobs.select("job_id")
    missing = current_ids.join(stored.select("job_id"), "job_id", "left_anti")
    touched = touched_jobs(jobs, time_entries, job_costs, since).unionByName(missing).distinct()
    fresh = job_margins(jobs.join(touched, "job_id", "left_semi"),
                        time_entries.join(touched, "job_id", "left_semi"),
                        job_costs.join(touched, "job_id", "left_semi"),
                        settings)
    kept = (stored.join(touched, "job_id", "left_anti")
            .join(current_ids, "job_id", "left_semi"))
    return kept.select(*MARGIN_COLUMNS).unionByName(fresh.select(*MARGIN_COLUMNS))


def estimate_vs_actual(estimates: DataFrame, margins: DataFrame) -> DataFrame:
    """How the won estimate compares with what the job became.

    One row per job that accepted or invoiced estimates link to: how many such
    estimates and their total amount, then the job's revenue, total cost and
    gross profit (from job margins), the revenue change against the estimate
    and the cost as a share of it. Estimates are reduced to one row per job
    before the one-to-one join with the margins.
    """
    won = (estimates.filter(F.col("status").isin("Accepted", "Invoiced")
                            & F.col("job_id").isNotNull())
           .groupBy("job_id")
           .agg(F.count(F.lit(1)).alias("estimates"),
                F.sum("amount").cast("decimal(22,2)").alias("estimated_amount")))
    return (won.join(margins.select("job_id", "revenue", "total_job_cost", "gross_profit"),
                     "job_id", "inner")
            .select("job_id", "estimates", "estimated_amount", "revenue", "total_job_cost",
                    "gross_profit",
                    pct(F.col("revenue") - F.col("estimated_amount"), "estimated_amount")
                    .alias("revenue_change_pct"),
                    pct("total_job_cost", "estimated_amount").alias("cost_to_estimate_pct")))


__all__ = [
    "FINANCIAL_COLUMNS", "MARGIN_COLUMNS", "add_margins", "approx_margin_quantiles",
    "company_rate", "incremental_job_margins", "job_financials", "job_margins",
    "losing_jobs", "margin_by_job_type", "margin_by_sold_month", "revenue",
    "touched_jobs", "unpriced_jobs", "estimate_vs_actual",
    "jobs_against_margin_target",
]

"""Overhead: yearly overhead per category and the overhead rate jobs should carry."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costline.functions import exact_mean, pct, ratio
from costline.functions.exact import pct_sql, ratio_sql
from costline.plans.job_costing import revenue


def overhead_summary(overhead_expenses: DataFrame) -> DataFrame:
    """Items, yearly, monthly and daily cost per category of active expenses."""
    return (overhead_expenses.filter(F.col("active"))
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("items"),
                 F.sum("yearly_cost").cast("decimal(22,2)").alias("yearly"),
                 F.bool_and("in_job_rate").alias("counts_toward_job_rate"))
            .select("category", "items", "yearly",
                    ratio("yearly", F.lit(12), 2, 1, 22).alias("monthly"),
                    ratio("yearly", F.lit(365), 2, 1, 22).alias("daily"),
                    "counts_toward_job_rate")
            .orderBy(F.col("yearly").desc()))


def overhead_totals(overhead_expenses: DataFrame) -> DataFrame:
    """One row: total, chargeable and payroll yearly cost of active expenses."""
    active = overhead_expenses.filter(F.col("active"))
    return active.agg(
        F.sum("yearly_cost").cast("decimal(22,2)").alias("total_yearly"),
        F.sum(F.when(F.col("in_job_rate"), F.col("yearly_cost")))
        .cast("decimal(22,2)").alias("chargeable_yearly"),
        F.sum(F.when(~F.col("in_job_rate"), F.col("yearly_cost")))
        .cast("decimal(22,2)").alias("payroll_yearly"))


def overhead_rate_check(overhead_expenses: DataFrame, jobs: DataFrame) -> DataFrame:
    """One row comparing the implied overhead rate with the rate jobs carry.

    The overhead totals are a one-row global aggregate; the jobs' booked
    revenue and mean charged rate enter it as scalar subqueries (one more
    global aggregate, computed once), so the result is exactly one row
    whatever the table sizes, and one row of NULLs when both are empty.
    """
    booked = jobs.agg(
        F.sum(revenue()).cast("decimal(24,2)").alias("booked_revenue"),
        F.sum("overhead_pct").alias("pct_sum"),
        F.count("overhead_pct").alias("pct_count"))
    return (overhead_totals(overhead_expenses)
            .withColumns({c: booked.select(c).scalar()
                          for c in ("booked_revenue", "pct_sum", "pct_count")})
            .select("total_yearly", "chargeable_yearly", "payroll_yearly", "booked_revenue",
                    pct("chargeable_yearly", "booked_revenue").alias("suggested_overhead_pct"),
                    pct("total_yearly", "booked_revenue")
                    .alias("pct_if_payroll_included_do_not_use"),
                    exact_mean("pct_sum", "pct_count", 1, 6).alias("currently_charged_pct")))


def overhead_gap_by_job(jobs: DataFrame, overhead_expenses: DataFrame) -> DataFrame:
    """Per contracted job, overhead charged against overhead at the suggested rate.

    The suggested rate is a scalar subquery over the one-row rate check.
    """
    s = (overhead_rate_check(overhead_expenses, jobs)
         .select("suggested_overhead_pct").scalar())
    rev = revenue()
    at_suggested = (F.col("revenue") * F.col("suggested_overhead_pct")
                    * F.lit(Decimal("0.01"))).cast("decimal(38,6)")
    return (jobs.filter(F.col("contract_price").isNotNull())
            .select("job_id", rev.alias("revenue"), "overhead_pct",
                    (rev * F.col("overhead_pct") * F.lit(Decimal("0.01")))
                    .cast("decimal(20,6)").alias("overhead_cost"),
                    s.cast("decimal(20,1)").alias("suggested_overhead_pct"))
            .withColumn("overhead_at_suggested", at_suggested)
            .withColumn("gap", (F.col("overhead_at_suggested") - F.col("overhead_cost"))
                        .cast("decimal(38,6)")))


# Reference SQL (DuckDB) over tables registered as views under their names.

OVERHEAD_SUMMARY_SQL = f"""
WITH s AS (SELECT category, count(*) AS items, CAST(sum(yearly_cost) AS DECIMAL(22,2)) AS yearly,
                  bool_and(in_job_rate) AS counts_toward_job_rate
           FROM overhead_expenses WHERE active GROUP BY category)
SELECT category, items, yearly, {ratio_sql('yearly', '12', 2, 1, 22)} AS monthly,
       {ratio_sql('yearly', '365', 2, 1, 22)} AS daily, counts_toward_job_rate
FROM s ORDER BY yearly DESC
"""

OVERHEAD_RATE_CHECK_SQL = f"""
WITH o AS (SELECT CAST(sum(yearly_cost) AS DECIMAL(22,2)) AS total_yearly,
                  CAST(sum(yearly_cost) FILTER (WHERE in_job_rate) AS DECIMAL(22,2))
                    AS chargeable_yearly,
                  CAST(sum(yearly_cost) FILTER (WHERE NOT in_job_rate) AS DECIMAL(22,2))
                    AS payroll_yearly
           FROM overhead_expenses WHERE active),
j AS (SELECT CAST(sum(contract_price + change_orders - discounts) AS DECIMAL(24,2))
               AS booked_revenue,
             sum(overhead_pct) AS pct_sum, count(overhead_pct) AS pct_count FROM jobs)
SELECT total_yearly, chargeable_yearly, payroll_yearly, booked_revenue,
       {pct_sql('chargeable_yearly', 'booked_revenue')} AS suggested_overhead_pct,
       {pct_sql('total_yearly', 'booked_revenue')} AS pct_if_payroll_included_do_not_use,
       {ratio_sql('pct_sum', 'pct_count', 1, 1, 6)} AS currently_charged_pct
FROM o CROSS JOIN j
"""

OVERHEAD_GAP_BY_JOB_SQL = f"""
WITH s AS (SELECT suggested_overhead_pct FROM ({OVERHEAD_RATE_CHECK_SQL}) c),
r AS (SELECT job_id, CAST(contract_price + change_orders - discounts AS DECIMAL(14,2)) AS revenue,
             overhead_pct FROM jobs WHERE contract_price IS NOT NULL)
SELECT job_id, revenue, overhead_pct,
       CAST(revenue * overhead_pct * 0.01 AS DECIMAL(20,6)) AS overhead_cost,
       suggested_overhead_pct,
       CAST(revenue * suggested_overhead_pct * 0.01 AS DECIMAL(38,6)) AS overhead_at_suggested,
       CAST(revenue * suggested_overhead_pct * 0.01 - revenue * overhead_pct * 0.01
            AS DECIMAL(38,6)) AS gap
FROM r CROSS JOIN s
"""

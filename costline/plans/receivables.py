"""Receivables: money collected against each job, and cash per month.

Payments are reduced to one row per job before they meet the jobs table, so
the join is one-to-one and a job with thousands of payments costs one row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costline.functions import exact_mean, month_start
from costline.functions.exact import ratio_sql
from costline.plans.job_costing import revenue

def _zero():
    return F.lit(Decimal("0.00"))


def payment_totals(payments: DataFrame) -> DataFrame:
    """Collected amount, latest payment date and payment count per job id."""
    return payments.groupBy("job_id").agg(
        F.sum("amount").alias("paid_sum"),
        F.max("paid_on").alias("last_payment_on"),
        F.count(F.lit(1)).alias("payment_count"))


def payment_status(rev, collected):
    """First matching rule wins: no contract, nothing collected, paid, partial."""
    return (F.when(rev.isNull(), F.lit("No contract"))
            .when(collected == 0, F.lit("Nothing collected"))
            .when(collected >= rev, F.lit("Paid in full"))
            .otherwise(F.lit("Partially paid")))


def job_payments_detail(jobs: DataFrame, payments: DataFrame) -> DataFrame:
    """``job_payments`` plus the job's stage and completion date."""
    return job_payments_from_totals(jobs, payment_totals(payments))


def job_payments_from_totals(jobs: DataFrame, totals: DataFrame) -> DataFrame:
    """Payment status per job from per-job totals (``paid_sum``, ``last_payment_on``,
    ``payment_count``), e.g. as maintained by a streaming aggregate."""
    base = (jobs.select("job_id", "client_name", "stage", "completed_date",
                        "contract_price", "change_orders", "discounts")
            .join(totals, "job_id", "left"))
    rev = revenue()
    collected = F.coalesce(F.col("paid_sum"), _zero()).cast("decimal(22,2)")
    return base.select(
        "job_id", "client_name", "stage", "completed_date",
        rev.alias("revenue"),
        collected.alias("collected"),
        (F.coalesce(rev, _zero()) - collected).cast("decimal(23,2)").alias("balance_due"),
        "last_payment_on",
        F.coalesce(F.col("payment_count"), F.lit(0)).cast("bigint").alias("payment_count"),
        payment_status(rev, collected).alias("payment_status"))


JOB_PAYMENT_COLUMNS = ("job_id", "client_name", "revenue", "collected", "balance_due",
                       "last_payment_on", "payment_count", "payment_status")


def job_payments(jobs: DataFrame, payments: DataFrame) -> DataFrame:
    """Collected, balance due, last payment and payment status per job."""
    return job_payments_detail(jobs, payments).select(*JOB_PAYMENT_COLUMNS)


def open_receivables(jobs: DataFrame, payments: DataFrame) -> DataFrame:
    """Contracted jobs with money still to collect, largest balance first."""
    return (job_payments_detail(jobs, payments)
            .filter(F.col("payment_status").isin("Nothing collected", "Partially paid")
                    & (F.col("balance_due") > 0))
            .select("job_id", "client_name", "stage", "completed_date", "revenue",
                    "collected", "balance_due", "last_payment_on", "payment_status")
            .orderBy(F.col("balance_due").desc()))


AGING_BUCKETS = ("not completed", "0-30", "31-60", "61-90", "over 90")


def receivables_aging(jobs: DataFrame, payments: DataFrame, as_of=None) -> DataFrame:
    """Open balances by how long ago the job was completed.

    Jobs with money still to collect (as in ``open_receivables``) fall into a
    bucket by whole days from ``completed_date`` to ``as_of`` (default today):
    0-30, 31-60, 61-90 or over 90; jobs not yet completed form their own
    bucket. One row per bucket present, in bucket order, with the number of
    jobs, the balance due and the oldest completion date.
    """
    day = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    age = F.datediff(day, F.col("completed_date"))
    bucket = (F.when(F.col("completed_date").isNull(), F.lit(AGING_BUCKETS[0]))
              .when(age <= 30, F.lit(AGING_BUCKETS[1]))
              .when(age <= 60, F.lit(AGING_BUCKETS[2]))
              .when(age <= 90, F.lit(AGING_BUCKETS[3]))
              .otherwise(F.lit(AGING_BUCKETS[4])))
    order = F.array_position(F.array(*[F.lit(b) for b in AGING_BUCKETS]), F.col("bucket"))
    return (open_receivables(jobs, payments)
            .groupBy(bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("jobs"),
                 F.sum("balance_due").cast("decimal(33,2)").alias("balance_due"),
                 F.min("completed_date").alias("oldest_completed"))
            .orderBy(order))


def collection_lag_monthly(jobs: DataFrame, payments: DataFrame) -> DataFrame:
    """How long after completion fully paid jobs received their last payment.

    Per month of completion, over jobs that are paid in full: jobs, the mean
    days from completion to the last payment (negative when paid before
    completion) to one decimal, and the longest wait. Newest month first.
    """
    lag = F.datediff("last_payment_on", "completed_date")
    return (job_payments_detail(jobs, payments)
            .filter((F.col("payment_status") == "Paid in full")
                    & F.col("completed_date").isNotNull())
            .groupBy(month_start("completed_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("jobs"), F.sum(lag).alias("_lag"),
                 F.max(lag).alias("longest_days"))
            .select("month", "jobs", exact_mean("_lag", "jobs", 1, 12).alias("avg_days"),
                    "longest_days")
            .orderBy(F.col("month").desc()))


def cash_collected_monthly(payments: DataFrame) -> DataFrame:
    """Payments, deposits, money received, refunded and net per month paid."""
    amt = F.col("amount")

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, amt)), _zero()).cast("decimal(22,2)")

    return (payments.groupBy(month_start("paid_on").alias("month"))
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.count(F.when(F.col("is_deposit"), 1)).alias("deposits"),
                 total(amt > 0).alias("received"),
                 total(amt < 0).alias("refunded"))
            .withColumn("net", (F.col("received") + F.col("refunded")).cast("decimal(22,2)"))
            .orderBy(F.col("month").desc()))


def lead_to_cash_by_source(leads: DataFrame, jobs: DataFrame,
                           payments: DataFrame) -> DataFrame:
    """Per lead source: leads, wins, linked jobs, their contracts and cash.

    Leads are reduced to distinct (source, job) pairs and jobs and payments to
    one row per job before any join, so a dominant source costs one partial
    aggregate rather than a hot join key.
    """
    src = F.coalesce(F.col("source"), F.lit("Unknown")).alias("source")
    counts = leads.groupBy(src).agg(
        F.count(F.lit(1)).alias("leads"),
        F.count(F.when(F.col("status") == "Won", 1)).alias("won"))
    pairs = (leads.filter(F.col("job_id").isNotNull())
             .select(src, "job_id").distinct())
    job_rev = jobs.select("job_id", revenue().alias("job_revenue"))
    cash = payments.groupBy("job_id").agg(F.sum("amount").alias("job_cash"))
    linked = (pairs.join(job_rev, "job_id", "inner")
              .join(cash, "job_id", "left")
              .groupBy("source")
              .agg(F.count(F.lit(1)).alias("linked_jobs"),
                   F.sum("job_revenue").alias("contracted_revenue"),
                   F.sum("job_cash").alias("collected")))
    return (counts.join(linked, "source", "left")
            .select("source", "leads", "won",
                    F.coalesce(F.col("linked_jobs"), F.lit(0)).cast("bigint").alias("linked_jobs"),
                    F.col("contracted_revenue").cast("decimal(24,2)").alias("contracted_revenue"),
                    F.coalesce(F.col("collected"), _zero()).cast("decimal(24,2)")
                    .alias("collected")))


# Reference SQL (DuckDB) over tables registered as views under their names.

_JOB_PAYMENTS_BASE_SQL = """
WITH p AS (SELECT job_id, sum(amount) AS paid, max(paid_on) AS last_payment_on,
                  count(*) AS payment_count FROM payments GROUP BY job_id),
b AS (SELECT j.job_id, j.client_name, j.stage, j.completed_date,
             CAST(j.contract_price + j.change_orders - j.discounts AS DECIMAL(14,2)) AS revenue,
             CAST(coalesce(p.paid, 0) AS DECIMAL(22,2)) AS collected,
             p.last_payment_on, CAST(coalesce(p.payment_count, 0) AS BIGINT) AS payment_count
      FROM jobs j LEFT JOIN p ON p.job_id = j.job_id)
SELECT job_id, client_name, stage, completed_date, revenue, collected,
       CAST(coalesce(revenue, 0) - collected AS DECIMAL(23,2)) AS balance_due,
       last_payment_on, payment_count,
       CASE WHEN revenue IS NULL THEN 'No contract'
            WHEN collected = 0 THEN 'Nothing collected'
            WHEN collected >= revenue THEN 'Paid in full'
            ELSE 'Partially paid' END AS payment_status
FROM b
"""

JOB_PAYMENTS_SQL = f"""
SELECT job_id, client_name, revenue, collected, balance_due, last_payment_on, payment_count,
       payment_status
FROM ({_JOB_PAYMENTS_BASE_SQL}) x
"""

OPEN_RECEIVABLES_SQL = f"""
SELECT job_id, client_name, stage, completed_date, revenue, collected, balance_due,
       last_payment_on, payment_status
FROM ({_JOB_PAYMENTS_BASE_SQL}) x
WHERE payment_status IN ('Nothing collected', 'Partially paid') AND balance_due > 0
ORDER BY balance_due DESC
"""

CASH_COLLECTED_MONTHLY_SQL = """
WITH s AS (
  SELECT CAST(date_trunc('month', paid_on) AS DATE) AS month, count(*) AS payments,
         count(*) FILTER (WHERE is_deposit) AS deposits,
         CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(22,2)) AS received,
         CAST(coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(22,2)) AS refunded
  FROM payments GROUP BY 1)
SELECT *, CAST(received + refunded AS DECIMAL(22,2)) AS net FROM s ORDER BY month DESC
"""

LEAD_TO_CASH_BY_SOURCE_SQL = """
WITH l AS (SELECT coalesce(source, 'Unknown') AS source, job_id, status FROM leads),
counts AS (SELECT source, count(*) AS leads, count(*) FILTER (WHERE status = 'Won') AS won
           FROM l GROUP BY source),
pairs AS (SELECT DISTINCT l.source, l.job_id FROM l JOIN jobs j ON j.job_id = l.job_id),
rev AS (SELECT job_id, contract_price + change_orders - discounts AS revenue FROM jobs),
cash AS (SELECT job_id, sum(amount) AS cash FROM payments GROUP BY job_id),
linked AS (SELECT p.source, count(*) AS linked_jobs, sum(r.revenue) AS contracted_revenue,
                  sum(c.cash) AS collected
           FROM pairs p JOIN rev r ON r.job_id = p.job_id LEFT JOIN cash c ON c.job_id = p.job_id
           GROUP BY p.source)
SELECT c.source, c.leads, c.won, CAST(coalesce(k.linked_jobs, 0) AS BIGINT) AS linked_jobs,
       CAST(k.contracted_revenue AS DECIMAL(24,2)) AS contracted_revenue,
       CAST(coalesce(k.collected, 0) AS DECIMAL(24,2)) AS collected
FROM counts c LEFT JOIN linked k ON k.source = c.source
"""

RECEIVABLES_AGING_SQL = f"""
WITH o AS (SELECT * FROM ({OPEN_RECEIVABLES_SQL}) x),
b AS (SELECT CASE WHEN completed_date IS NULL THEN 'not completed'
                  WHEN current_date - completed_date <= 30 THEN '0-30'
                  WHEN current_date - completed_date <= 60 THEN '31-60'
                  WHEN current_date - completed_date <= 90 THEN '61-90'
                  ELSE 'over 90' END AS bucket, balance_due, completed_date FROM o)
SELECT bucket, count(*) AS jobs, CAST(sum(balance_due) AS DECIMAL(33,2)) AS balance_due,
       min(completed_date) AS oldest_completed
FROM b GROUP BY bucket
"""

COLLECTION_LAG_MONTHLY_SQL = f"""
WITH p AS (SELECT * FROM ({_JOB_PAYMENTS_BASE_SQL}) x
           WHERE payment_status = 'Paid in full' AND completed_date IS NOT NULL),
s AS (SELECT CAST(date_trunc('month', completed_date) AS DATE) AS month, count(*) AS jobs,
             sum(last_payment_on - completed_date) AS lag,
             max(last_payment_on - completed_date) AS longest_days
      FROM p GROUP BY 1)
SELECT month, jobs, {ratio_sql('lag', 'jobs', 1, 1, 12)} AS avg_days,
       CAST(longest_days AS INTEGER) AS longest_days
FROM s ORDER BY month DESC
"""

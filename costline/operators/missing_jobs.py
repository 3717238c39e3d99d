"""Jobs for accepted estimates that have none."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costline.functions import spread_nulls
from costline.operators.maintain import apply_defaults
from costline.sources.schema import SPECS
from costline.sources.snapshots import snapshot_path, write_snapshot

JOB_ID = r"^J[0-9]{9}\z"
LAST_ID = 999_999_999
BUCKETS = 512


@dataclass
class MissingJobs:
    decisions: DataFrame  # one row per estimate that got a job
    jobs: DataFrame
    estimates: DataFrame


def _numbered(rows: DataFrame, by: str, name: str) -> DataFrame:
    """Rows with a number from 0, without bringing them all into one task."""
    bucketed = rows.withColumn("_bucket", F.pmod(F.hash(by), F.lit(BUCKETS)))
    sizes = bucketed.groupBy("_bucket").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)  # over the buckets only
    starts = sizes.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy(by)) - 1
    return bucketed.withColumn(name, place).join(starts, "_bucket").withColumn(name, F.col(name) + F.col("_start")).drop("_bucket", "_start")


def _free_numbers(jobs: DataFrame, others: Sequence[DataFrame], n: int) -> DataFrame:
    """``n`` job numbers or more after the last job's that no table uses, orphans included."""
    def number(c: Column) -> Column:
        return F.when(c.rlike(JOB_ID), F.substring(c, 2, 9).cast("long"))

    last = jobs.agg(F.coalesce(F.max(number(F.col("job_id"))), F.lit(0))).first()[0]
    used = jobs.select("job_id")
    for table in others:
        used = used.unionByName(table.select("job_id"))
    used = used.select(number(F.col("job_id")).alias("id")).where(F.col("id") > last).distinct()
    end = last + n + used.count()
    if end > LAST_ID:
        raise ValueError(f"there are no {n} free job ids after J{last:09d}")
    return jobs.sparkSession.range(last + 1, end + 1).join(used, "id", "left_anti")


def create_missing_jobs(estimates: DataFrame, leads: DataFrame, jobs: DataFrame, others: Sequence[DataFrame], now=None) -> MissingJobs:
    """Give every accepted estimate without a job the job of its lead, or a new one of its own.

    ``others`` are the further tables with a ``job_id``: ids found there aren't used again.
    New jobs take what the estimate and its lead say and have the declared defaults otherwise.
    """
    spark = estimates.sparkSession
    waiting = estimates.where("status = 'Accepted' AND job_id IS NULL").select(
        "estimate_id", "lead_id", "client_name", "job_type", F.col("amount").alias("contract_price"), F.col("decided_date").alias("sold_date"))
    known = leads.select(F.col("lead_id").alias("_lead"), F.col("job_id").alias("_job"), F.col("source").alias("lead_source"))
    with_lead = waiting.join(known, spread_nulls("lead_id", "estimate_id") == F.col("_lead"), "left")
    found = with_lead.join(jobs.select(F.col("job_id").alias("linked_job_id")),
                           spread_nulls("_job", "estimate_id") == F.col("linked_job_id"), "left").drop("lead_id", "_lead", "_job")
    found = write_snapshot(found, snapshot_path(spark, "estimates_without_job"))
    new = found.where("linked_job_id IS NULL")
    free = _numbered(_free_numbers(jobs, [estimates, leads, *others], new.count()), "id", "_place")
    created = (_numbered(new, "estimate_id", "_place").join(free, "_place")
               .withColumn("new_job_id", F.concat(F.lit("J"), F.lpad(F.col("id").cast("string"), 9, "0"))))
    details = ["client_name", "job_type", "contract_price", "sold_date", "lead_source"]
    linked = found.where("linked_job_id IS NOT NULL").select("estimate_id", F.lit("Linked").alias("action"), "linked_job_id")
    decisions = linked.unionByName(created.select("estimate_id", F.lit("Created").alias("action"), "new_job_id", *details), allowMissingColumns=True)
    decisions = write_snapshot(decisions.select("estimate_id", "action", "linked_job_id", "new_job_id", *details), snapshot_path(spark, "jobs_for_estimates"))
    added = apply_defaults(decisions.where("action = 'Created'").select(F.col("new_job_id").alias("job_id"), *details), SPECS["jobs"], now)
    job = decisions.select("estimate_id", F.coalesce("linked_job_id", "new_job_id").alias("_job"))
    updated = estimates.join(job, "estimate_id", "left").select(
        *[F.coalesce("job_id", "_job").alias(c) if c == "job_id" else c for c in estimates.columns])
    return MissingJobs(decisions, jobs.unionByName(added), updated)

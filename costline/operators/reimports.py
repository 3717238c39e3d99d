"""Cost lines that were imported again, and the margins of the jobs they distorted."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costline.functions import pct
from costline.plans.activity import DUPLICATE_COST_KEY
from costline.plans.job_costing import job_margins
from costline.sources.snapshots import snapshot_path, write_snapshot


@dataclass
class Corrected:
    report: DataFrame  # one row per job that loses a line
    costs: DataFrame  # the remaining lines
    removed: DataFrame


def remove_reimported_costs(jobs: DataFrame, time_entries: DataFrame, job_costs: DataFrame) -> Corrected:
    """Keep the first of all cost lines that are equal but for id and time of entry.

    Of a line's copies the one created first stays, among ties that with the smallest
    id. What a job loses in cost it gains in profit.
    """
    spark = jobs.sparkSession
    first = (job_costs.groupBy(*DUPLICATE_COST_KEY).agg(F.min(F.struct("created_at", "cost_id")).alias("_first"))
             .select(F.col("_first.cost_id").alias("cost_id")))
    removed = write_snapshot(job_costs.join(first, "cost_id", "left_anti").select(*job_costs.columns), snapshot_path(spark, "job_costs_reimported"))
    lost = removed.groupBy("job_id").agg(F.count("*").alias("lines_removed"), F.sum("amount").cast("decimal(22,2)").alias("amount_removed"))
    touched = jobs.join(lost.select("job_id"), "job_id", "left_semi")
    before = job_margins(touched, time_entries, job_costs).select(
        "job_id", "revenue", F.col("gross_profit").alias("gross_profit_before"), F.col("margin_pct").alias("margin_pct_before"))
    after = (F.col("gross_profit_before") + F.col("amount_removed")).cast("decimal(24,6)")
    report = before.join(lost, "job_id").withColumn("gross_profit_after", after).select(
        "job_id", "lines_removed", "amount_removed", "gross_profit_before", "gross_profit_after", "margin_pct_before",
        pct("gross_profit_after", "revenue").alias("margin_pct_after"))
    return Corrected(report, job_costs.join(removed.select("cost_id"), "cost_id", "left_anti").select(*job_costs.columns), removed)

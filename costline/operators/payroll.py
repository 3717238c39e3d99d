"""Pay runs: unpaid hours become pay lines, and their entries are marked paid."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costline.plans.job_costing import company_rate


@dataclass
class PayRun:
    lines: DataFrame  # one row per person paid
    entries: DataFrame  # all time entries, those paid now marked
    held_back: DataFrame  # due entries of people who aren't on the roster


def pay_run(time_entries: DataFrame, crew: DataFrame, settings: DataFrame, pay_through: dt.date) -> PayRun:
    """Pay every unpaid entry up to ``pay_through`` whose person is on the roster by exactly that name.

    A person without a wage is paid the company rate. Pay is exact and unrounded.
    """
    due = ~F.col("paid") & (F.col("work_date") <= F.lit(pay_through))
    wage = F.coalesce("hourly_wage", company_rate(settings)).cast("decimal(10,2)")
    roster = crew.select(F.col("name").alias("person"), wage.alias("_rate"))
    rated = time_entries.join(roster, "person", "left")
    paid = rated.where(due & F.col("_rate").isNotNull())
    lines = paid.groupBy("person").agg(
        F.count("*").alias("entries"), F.sum("hours").cast("decimal(16,2)").alias("hours"),
        F.sum((F.col("hours") * F.col("_rate")).cast("decimal(18,4)")).cast("decimal(28,4)").alias("gross_pay"),
        F.min("work_date").alias("first_work_date"), F.max("work_date").alias("last_work_date"))
    marked = (F.col("paid") | (due & F.col("_rate").isNotNull())).alias("paid")
    entries = rated.select(*[marked if c == "paid" else c for c in time_entries.columns])
    return PayRun(lines, entries, time_entries.where(due).join(roster, "person", "left_anti").select(*time_entries.columns))

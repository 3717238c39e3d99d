"""Labor reports: what each hour cost, per entry, person, job and week.

A worker's rate is the wage of the crew row whose name equals the entry's
``person`` exactly, else the company rate. The crew roster is a small, fixed
table: the planner broadcasts it when its measured size is under the broadcast
threshold and falls back to a shuffle join otherwise, so a worker who logs a
third of all hours never lands in a single task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costline.functions import month_start, week_ending
from costline.plans.job_costing import company_rate


def crew_wages(crew: DataFrame) -> DataFrame:
    """One wage per crew name (``name``, ``wage``).

    Names are unique in a valid roster; should a name repeat, its highest wage
    is used so an entry never matches twice.
    """
    return crew.groupBy("name").agg(F.max("hourly_wage").alias("wage"))


def with_rates(time_entries: DataFrame, crew: DataFrame,
               settings: DataFrame | None = None) -> DataFrame:
    """Add ``effective_rate`` and ``labor_cost`` (hours times rate, unrounded).

    The company rate comes from ``settings``, as in job costing.
    """
    wages = crew_wages(crew)
    joined = time_entries.join(wages, time_entries["person"] == wages["name"], "left")
    rate = F.coalesce(F.col("wage"), company_rate(settings)).cast("decimal(8,2)")
    return (joined.withColumn("effective_rate", rate)
            .withColumn("labor_cost", (F.col("hours") * F.col("effective_rate"))
                        .cast("decimal(15,4)"))
            .drop("name", "wage"))


def time_entry_costs(time_entries: DataFrame, crew: DataFrame,
                     settings: DataFrame | None = None) -> DataFrame:
    """Cost of every time entry at the worker's own wage or the company rate."""
    return with_rates(time_entries, crew, settings).select(
        "entry_id", "job_id", "person", "work_date", "hours", "kind", "paid",
        "effective_rate", "labor_cost")


def labor_cost_by_person_month(time_entries: DataFrame, crew: DataFrame,
                               settings: DataFrame | None = None) -> DataFrame:
    """Entries, hours and wage cost per person, month and kind of time."""
    return (with_rates(time_entries, crew, settings)
            .groupBy("person", month_start("work_date").alias("month"), "kind")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.sum("hours").cast("decimal(16,2)").alias("hours"),
                 F.sum("labor_cost").cast("decimal(25,4)").alias("labor_cost")))


def labor_rate_variance(time_entries: DataFrame, crew: DataFrame,
                        jobs: DataFrame, settings: DataFrame | None = None) -> DataFrame:
    """Per job, labor at each worker's wage against labor at the company rate.

    Entries are reduced to one row per job before the semi join with jobs.
    """
    per_job = (with_rates(time_entries.filter(F.col("kind") == "Job"), crew, settings)
               .groupBy("job_id")
               .agg(F.sum("hours").cast("decimal(16,2)").alias("hours"),
                    F.sum("labor_cost").cast("decimal(25,4)").alias("actual_labor_cost"))
               .join(jobs.select("job_id"), "job_id", "left_semi"))
    company = (F.col("hours") * company_rate(settings)).cast("decimal(20,4)")
    return per_job.select(
        "job_id", "hours", company.alias("company_labor_cost"), "actual_labor_cost",
        (F.col("actual_labor_cost") - company).cast("decimal(26,4)").alias("difference"))


def unpaid_hours_by_person(time_entries: DataFrame, crew: DataFrame,
                           settings: DataFrame | None = None) -> DataFrame:
    """Per person, hours not yet marked paid and their cost, most hours first."""
    return (with_rates(time_entries.filter(~F.col("paid")), crew, settings)
            .groupBy("person")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.sum("hours").cast("decimal(16,2)").alias("unpaid_hours"),
                 F.sum("labor_cost").cast("decimal(25,4)").alias("unpaid_cost"),
                 F.min("work_date").alias("first_work_date"))
            .orderBy(F.col("unpaid_hours").desc()))


def job_hours_weekly(time_entries: DataFrame, jobs: DataFrame) -> DataFrame:
    """Entries, distinct people and hours per job and week ending Sunday.

    The hot job spreads over many (job, week) keys, and counting distinct
    people is planned as a two-level aggregate, so no group gathers its rows.
    """
    return (time_entries.filter(F.col("kind") == "Job")
            .groupBy("job_id", week_ending("work_date").alias("week_ending"))
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.countDistinct("person").alias("people"),
                 F.sum("hours").cast("decimal(16,2)").alias("hours"))
            .join(jobs.select("job_id"), "job_id", "left_semi"))


def crew_time_mix_weekly(time_entries: DataFrame) -> DataFrame:
    """Per person and week: hours on jobs, admin, time off and anything else."""
    zero = F.lit(Decimal("0.00"))
    kind = F.col("kind")

    def hours_where(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("hours"))), zero).cast("decimal(16,2)")

    known = kind.isin("Job", "Admin", "Time Off")
    out = (time_entries
           .groupBy("person", week_ending("work_date").alias("week_ending"))
           .agg(hours_where(kind == "Job").alias("job_hours"),
                hours_where(kind == "Admin").alias("admin_hours"),
                hours_where(kind == "Time Off").alias("time_off_hours"),
                hours_where(kind.isNull() | ~known).alias("other_hours")))
    total = (F.col("job_hours") + F.col("admin_hours") + F.col("time_off_hours")
             + F.col("other_hours"))
    return out.withColumn("total_hours", total.cast("decimal(18,2)"))


def time_entry_grain_repeats(time_entries: DataFrame) -> DataFrame:
    """Groups of two or more distinct entries for one person, job, day and kind."""
    return (time_entries.dropDuplicates(["entry_id"])
            .groupBy("person", "job_id", "work_date", "kind")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.sum("hours").cast("decimal(16,2)").alias("hours"))
            .filter(F.col("entries") >= 2))


def approx_hours_quantiles(time_entries: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of job-entry hours per person."""
    q = F.percentile_approx("hours", [0.5, 0.95], accuracy)
    return (time_entries.filter(F.col("kind") == "Job")
            .dropDuplicates(["entry_id"])
            .groupBy("person")
            .agg(F.count(F.lit(1)).alias("entries"), q.alias("q"))
            .select("person", "entries",
                    F.col("q")[0].cast("decimal(6,2)").alias("p50"),
                    F.col("q")[1].cast("decimal(6,2)").alias("p95")))


def _seconds(clock: str) -> Column:
    """Seconds since midnight of an ``HH:mm:ss`` text, NULL for any other text."""
    parts = F.split(clock, ":")
    at = lambda i, unit: F.get(parts, F.lit(i)).try_cast("int") * unit
    return F.when(F.col(clock).rlike("^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\\z"), at(0, 3600) + at(1, 60) + at(2, 1))


def worker_clock_overlaps(time_entries: DataFrame) -> DataFrame:
    """Entries that overlap others of the same worker and day in clock time.

    ``overlaps`` counts the other entries; ``shared_seconds`` are the seconds that
    they cover. Entries without a valid start and a later end are left out, and
    copies of an entry count once.

    A day's starts and ends are swept once in order of time, so entries are never
    paired: an entry overlaps those that start before it ends, but for those that
    end before it starts.
    """
    columns = ["entry_id", "person", "work_date", "job_id", "clock_in", "clock_out"]
    day = ["person", "work_date"]
    valid = (time_entries.select(*columns, _seconds("clock_in").alias("start"), _seconds("clock_out").alias("end"))
             .where("end > start").repartition(*day).dropDuplicates([*day, "entry_id"]))
    moments = valid.select(*columns, F.posexplode(F.array("start", "end")).alias("ends", "at"))
    by_time = Window.partitionBy(*day).orderBy("at")
    until_now = by_time.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before_now = by_time.rangeBetween(Window.unboundedPreceding, -1)
    none = F.lit(0).cast("long")
    ended, started = F.sum("ends").over(until_now), F.coalesce(F.sum(1 - F.col("ends")).over(before_now), none)
    swept = moments.select("*", ended.alias("ended"), started.alias("started"),
                           F.sum(1 - 2 * F.col("ends")).over(until_now).alias("running"),
                           F.lead("at").over(by_time).alias("next"))
    shared = F.when(F.col("running") > 1, F.col("next") - F.col("at")).otherwise(0)
    swept = swept.withColumn("shared", shared).withColumn("shared", F.coalesce(F.sum("shared").over(before_now), none))
    at_end = lambda x, y: F.sum(F.when(F.col("ends") == 1, F.col(x)).otherwise(-F.col(y)))
    found = swept.groupBy(*day, "entry_id").agg(
        *[F.first(c).alias(c) for c in ("job_id", "clock_in", "clock_out")],
        (at_end("started", "ended") - 1).alias("overlaps"), at_end("shared", "shared").alias("shared_seconds"))
    return found.where("overlaps > 0").select(*columns, "overlaps", "shared_seconds")


# Reference SQL (DuckDB) over tables registered as views under their names.

_RATED_SQL = """
(SELECT t.*, CAST(coalesce(w.wage, 35.00) AS DECIMAL(8,2)) AS effective_rate,
        CAST(t.hours * coalesce(w.wage, 35.00) AS DECIMAL(15,4)) AS labor_cost
 FROM time_entries t
 LEFT JOIN (SELECT name, max(hourly_wage) AS wage FROM crew GROUP BY name) w ON w.name = t.person)
"""

_WEEK_SQL = "CAST(work_date + CAST((7 - dayofweek(work_date)) % 7 AS INTEGER) AS DATE)"

TIME_ENTRY_COSTS_SQL = f"""
SELECT entry_id, job_id, person, work_date, hours, kind, paid, effective_rate, labor_cost
FROM {_RATED_SQL} r
"""

LABOR_COST_BY_PERSON_MONTH_SQL = f"""
SELECT person, CAST(date_trunc('month', work_date) AS DATE) AS month, kind,
       count(*) AS entries, CAST(sum(hours) AS DECIMAL(16,2)) AS hours,
       CAST(sum(labor_cost) AS DECIMAL(25,4)) AS labor_cost
FROM {_RATED_SQL} r GROUP BY 1, 2, 3
"""

LABOR_RATE_VARIANCE_SQL = f"""
WITH s AS (SELECT job_id, CAST(sum(hours) AS DECIMAL(16,2)) AS hours,
                  CAST(sum(labor_cost) AS DECIMAL(25,4)) AS actual_labor_cost
           FROM {_RATED_SQL} r
           WHERE kind = 'Job' AND job_id IN (SELECT job_id FROM jobs) GROUP BY job_id)
SELECT job_id, hours, CAST(hours * 35.00 AS DECIMAL(20,4)) AS company_labor_cost,
       actual_labor_cost,
       CAST(actual_labor_cost - hours * 35.00 AS DECIMAL(26,4)) AS difference
FROM s
"""

UNPAID_HOURS_BY_PERSON_SQL = f"""
SELECT person, count(*) AS entries, CAST(sum(hours) AS DECIMAL(16,2)) AS unpaid_hours,
       CAST(sum(labor_cost) AS DECIMAL(25,4)) AS unpaid_cost, min(work_date) AS first_work_date
FROM {_RATED_SQL} r WHERE NOT paid GROUP BY person ORDER BY unpaid_hours DESC
"""

JOB_HOURS_WEEKLY_SQL = f"""
SELECT job_id, {_WEEK_SQL} AS week_ending, count(*) AS entries,
       count(DISTINCT person) AS people, CAST(sum(hours) AS DECIMAL(16,2)) AS hours
FROM time_entries WHERE kind = 'Job' AND job_id IN (SELECT job_id FROM jobs)
GROUP BY 1, 2
"""

CREW_TIME_MIX_WEEKLY_SQL = f"""
WITH s AS (
  SELECT person, {_WEEK_SQL} AS week_ending,
         CAST(coalesce(sum(hours) FILTER (WHERE kind = 'Job'), 0) AS DECIMAL(16,2)) AS job_hours,
         CAST(coalesce(sum(hours) FILTER (WHERE kind = 'Admin'), 0) AS DECIMAL(16,2)) AS admin_hours,
         CAST(coalesce(sum(hours) FILTER (WHERE kind = 'Time Off'), 0) AS DECIMAL(16,2))
           AS time_off_hours,
         CAST(coalesce(sum(hours) FILTER (WHERE kind IS NULL
                                          OR kind NOT IN ('Job', 'Admin', 'Time Off')), 0)
              AS DECIMAL(16,2)) AS other_hours
  FROM time_entries GROUP BY 1, 2)
SELECT *, CAST(job_hours + admin_hours + time_off_hours + other_hours AS DECIMAL(18,2))
          AS total_hours
FROM s
"""

TIME_ENTRY_GRAIN_REPEATS_SQL = """
WITH d AS (SELECT DISTINCT ON (entry_id) * FROM time_entries)
SELECT person, job_id, work_date, kind, count(*) AS entries,
       CAST(sum(hours) AS DECIMAL(16,2)) AS hours
FROM d GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2
"""

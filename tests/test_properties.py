"""Laws that tie the reports to each other and to their inputs."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from costline import runs
from costline.sources import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_one_row_per_job(spark, scale):
    d = data_dir(scale)
    jobs = read_table(spark, d, "jobs").count()
    for run in (runs.job_financials, runs.job_margins, runs.job_payments, runs.job_last_update):
        df = run(spark, d)
        assert df.count() == jobs == df.select("job_id").distinct().count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cost_buckets_add_up(spark, scale):
    d = data_dir(scale)
    fin = runs.job_financials(spark, d).agg(
        F.sum(F.col("material_cost") + F.col("additional_cost"))).first()[0]
    jobs = read_table(spark, d, "jobs").select("job_id")
    costs = (read_table(spark, d, "job_costs").join(jobs, "job_id", "left_semi")
             .agg(F.sum("amount")).first()[0])
    assert fin == costs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_monthly_sources_add_up_to_sources(spark, scale):
    d = data_dir(scale)
    monthly = {r.source: (r.leads, r.won, r.revenue) for r in
               runs.lead_source_monthly(spark, d).groupBy("source")
               .agg(F.sum("leads").alias("leads"), F.sum("won").alias("won"),
                    F.sum("revenue").alias("revenue")).collect()}
    totals = {r.source: (r.leads, r.won, r.revenue)
              for r in runs.lead_source_performance(spark, d).collect()}
    assert monthly == totals


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_closers_and_sources_share_measures(spark, scale):
    d = data_dir(scale)
    cols = ["estimates_booked", "won", "lost", "revenue"]
    a = runs.lead_source_performance(spark, d).agg(*[F.sum(c) for c in cols]).first()
    b = runs.closer_performance(spark, d).agg(*[F.sum(c) for c in cols]).first()
    assert tuple(a) == tuple(b)


def test_labor_reports_agree(spark):
    d = data_dir("sf0.01")
    per_entry = runs.time_entry_costs(spark, d).agg(F.sum("labor_cost")).first()[0]
    per_month = runs.labor_cost_by_person_month(spark, d).agg(F.sum("labor_cost")).first()[0]
    assert per_entry == per_month
    mix = runs.crew_time_mix_weekly(spark, d).agg(F.sum("total_hours")).first()[0]
    hours = read_table(spark, d, "time_entries").agg(F.sum("hours")).first()[0]
    assert mix == hours

"""Cash reports: when money came in and went out, per month and per job.

Every table is reduced to one row per date (or month) before anything is
joined or ordered, so the windows below only ever sort calendar dates, however
many rows one job or one day holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costline.functions import month_start, ratio, utc_date
from costline.plans.job_costing import company_rate
from costline.plans.labor import with_rates


def _cost_date():
    return F.coalesce(F.col("cost_date"), utc_date("created_at"))


def company_cash_flow_monthly(payments: DataFrame, job_costs: DataFrame, time_entries: DataFrame,
                              crew: DataFrame, settings: DataFrame,
                              overhead_expenses: DataFrame) -> DataFrame:
    """Per month: cash collected, job costs, wages, overhead, what is left and its running sum.

    Every month from the first to the last with a payment, cost or time entry
    has a row. Overhead is a twelfth of the yearly cost of the active expenses
    in the job rate. Copies of a time entry count once.
    """
    entries = (time_entries.select("entry_id", "person", "work_date", "hours")
               .dropDuplicates(["entry_id"]))
    sources = (("collected", payments, month_start("paid_on"), "amount"),
               ("job_costs", job_costs, month_start(_cost_date()), "amount"),
               ("labor_cost", with_rates(entries, crew, settings), month_start("work_date"),
                "labor_cost"))
    monthly = None
    for name, rows, month, amount in sources:
        part = (rows.groupBy(month.alias("month")).agg(F.sum(amount).alias(name))
                .filter(F.col("month").isNotNull()))
        monthly = part if monthly is None else monthly.unionByName(part, allowMissingColumns=True)
    totals = monthly.groupBy("month").agg(*[F.sum(name).alias(name) for name, *_ in sources])
    months = totals.agg(F.explode(F.sequence(F.min("month"), F.max("month"),
                                             F.expr("INTERVAL 1 MONTH"))).alias("month"))
    overhead = (overhead_expenses.filter(F.col("active") & F.col("in_job_rate"))
                .agg(F.sum("yearly_cost").alias("yearly"))
                .select(F.coalesce(ratio("yearly", F.lit(12).cast("decimal(2,0)"), 2, precision=22),
                                   F.lit(0)).cast("decimal(22,2)").alias("overhead")).scalar())

    def filled(name, dtype):
        return F.coalesce(F.col(name), F.lit(0)).cast(dtype).alias(name)

    net = F.col("collected") - F.col("job_costs") - F.col("labor_cost") - F.col("overhead")
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (months.join(totals, "month", "left")
            .select("month", filled("collected", "decimal(22,2)"),
                    filled("job_costs", "decimal(22,2)"), filled("labor_cost", "decimal(25,4)"),
                    overhead.alias("overhead"))
            .withColumn("net_cash", net.cast("decimal(28,4)"))
            .withColumn("running_net", F.sum("net_cash").over(so_far).cast("decimal(30,4)")))


def job_cash_exposure(jobs: DataFrame, time_entries: DataFrame, job_costs: DataFrame,
                      payments: DataFrame, settings: DataFrame) -> DataFrame:
    """Per job: how low collected cash less spending ever stood, since when, and where it ended.

    Payments add to a job's position; cost lines and job hours at the company
    rate take from it. Jobs without any of them have no row.
    """
    entries = (time_entries.filter(F.col("kind") == "Job")
               .select("entry_id", "job_id", "work_date", "hours").dropDuplicates(["entry_id"]))
    moves = (payments.select("job_id", F.col("paid_on").alias("on"),
                             F.col("amount").cast("decimal(18,4)").alias("amount"))
             .unionByName(job_costs.select("job_id", _cost_date().alias("on"),
                                           (-F.col("amount")).cast("decimal(18,4)").alias("amount")))
             .unionByName(entries.select(
                 "job_id", F.col("work_date").alias("on"),
                 (-F.col("hours") * company_rate(settings)).cast("decimal(18,4)").alias("amount"))))
    by_date = (moves.groupBy("job_id", "on").agg(F.sum("amount").alias("amount"))
               .join(jobs.select("job_id"), "job_id", "left_semi"))
    so_far = (Window.partitionBy("job_id").orderBy("on")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    position = by_date.select("job_id", "on", F.sum("amount").over(so_far)
                              .cast("decimal(28,4)").alias("position"))
    return (position.groupBy("job_id")
            .agg(F.min(F.struct("position", "on")).alias("lowest"),
                 F.max(F.struct("on", "position")).alias("last"))
            .select("job_id", F.col("lowest.position").alias("lowest_position"),
                    F.col("lowest.on").alias("lowest_on"),
                    F.col("last.position").alias("last_position")))


def job_cost_funding(payments: DataFrame, job_costs: DataFrame) -> DataFrame:
    """Which money in paid for which money out of a job, first in, first out.

    Payments and credits come in; costs and refunds go out. Each side is put in
    order and summed up, which gives every item a stretch of its job's money. The
    ends of all stretches cut the job's money into parts, and a part belongs to the
    items of both sides whose stretches end there or next. ``received`` is NULL for
    what nothing covers yet; money in that is left over has no row.
    """
    def moves(rows: DataFrame, prefix: str, key: str, on: Column, sign: int) -> DataFrame:
        return rows.where("amount != 0").select(
            "job_id", F.concat(F.lit(prefix), key).alias("name"), on.alias("on"),
            (F.col("amount") * sign > 0).alias("is_in"), F.abs("amount").cast("decimal(22,2)").alias("size"))

    both = (moves(payments, "P:", "payment_id", F.col("paid_on"), 1)
            .unionByName(moves(job_costs, "C:", "cost_id", _cost_date(), -1)))
    in_order = (Window.partitionBy("job_id", "is_in").orderBy("on", "name")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    item = F.struct("name", "on")
    ends = both.select("job_id", F.sum("size").over(in_order).alias("upto"),
                       F.when(F.col("is_in"), item).alias("money_in"), F.when(~F.col("is_in"), item).alias("money_out"))
    downwards = Window.partitionBy("job_id").orderBy(F.desc("upto"))
    next_end = lambda side: F.last(side, ignorenulls=True).over(downwards.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    part = F.col("upto") - F.coalesce(F.lead("upto").over(downwards), F.lit(0))
    return (ends.select("job_id", next_end("money_out").alias("spent"), next_end("money_in").alias("received"),
                        part.cast("decimal(12,2)").alias("amount"))
            .where("spent IS NOT NULL AND amount > 0")
            .select("job_id", F.col("spent.name").alias("spent"), F.col("received.name").alias("received"), "amount",
                    F.date_diff("received.on", "spent.on").alias("days_fronted")))

"""Streaming jobs over files that arrive in a folder.

Every stream follows one pattern:

* the source is a Parquet file stream read with the table's declared schema;
* repeated deliveries are removed by ``dropDuplicates`` on the row key. There
  is no watermark, because no row may be dropped for lateness; the state store
  remembers every key seen, so sessions should set the RocksDB state store
  provider, which keeps that state on local disk rather than in memory;
* where rows are validated, that comes before repeats are removed, so only
  accepted keys are remembered as done and a row that was rejected because its
  parent was not there yet gets in when it is delivered again;
* running totals are streaming aggregates in update mode, so a late row
  updates its (possibly long closed) month or job, and each micro-batch emits
  only the keys it changed;
* results are written from ``foreachBatch`` into a sub-folder named after the
  batch id, which a micro-batch replayed after a failure rewrites instead of
  appending twice; nothing outside those sub-folders is ever replaced;
* the current totals are the latest row per key across batch folders
  (``latest_by_key``), a grouped ``max_by`` that reads only keys and values;
* the checkpoint folder records which files were processed and the state, so
  a stopped query resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from costline.functions import month_start
from costline.operators.loads import split
from costline.operators.profiles import as_profile_rows, provision_profiles, signup_name
from costline.operators.quality import row_rules
from costline.plans.activity import job_updates_feed_rows
from costline.plans.receivables import JOB_PAYMENT_COLUMNS, job_payments_from_totals
from costline.plans.sales import source_key
from costline.sources.schema import SPECS

JOB_PARTS = 16  # over which the entries of one job are dealt when they are validated


def file_stream(spark: SparkSession, folder: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of one table as they land in ``folder``."""
    reader = spark.readStream.schema(SPECS[table].schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _start(df: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
           mode: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    def guarded(batch: DataFrame, batch_id: int) -> None:
        # Sinks read the micro-batch several times (keys, joins, two outputs);
        # persisting it once keeps the batch and its state update from being
        # recomputed for each use.
        batch = batch.persist()
        try:
            sink(batch, batch_id)
        finally:
            batch.unpersist()

    w = (df.writeStream.outputMode(mode)
         .option("checkpointLocation", checkpoint).foreachBatch(guarded))
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def narrowed(static: DataFrame, column: str, batch: DataFrame, batch_column: str) -> DataFrame:
    """Rows of a large stored table whose ``column`` occurs in the micro-batch.

    Joins of a micro-batch with a stored table keep the batch on the left, and
    Spark can only broadcast the right side of such joins; filtering the table
    first by the batch's (few) distinct keys, with the keys as the broadcastable
    right side of a semi join, keeps every micro-batch from shuffling the table.
    """
    keys = (batch.select(F.col(batch_column).alias(column))
            .filter(F.col(column).isNotNull()).distinct())
    return static.join(keys, column, "left_semi")


def _batch_path(out: str, batch_id: int) -> str:
    return f"{out.rstrip('/')}/batch_id={batch_id}"


def read_batches(spark: SparkSession, out: str, schema) -> DataFrame:
    """Everything a per-batch sink has written, without the batch column."""
    return spark.read.parquet(out).select(*schema.fieldNames())


def latest_by_key(spark: SparkSession, out: str, key: list[str]) -> DataFrame:
    """The newest row per key over every batch folder a totals stream has written."""
    rows = spark.read.parquet(out)
    values = [c for c in rows.columns if c not in key and c != "batch_id"]
    latest = F.max_by(F.struct(*values), "batch_id").alias("_v")
    return rows.groupBy(*key).agg(latest).select(*key, "_v.*")


def _write_batch(batch: DataFrame, out: str, batch_id: int) -> None:
    batch.write.mode("overwrite").parquet(_batch_path(out, batch_id))


def job_hours_stream(entries: DataFrame, result: str, checkpoint: str,
                     available_now: bool = True, processing_time: str | None = None
                     ) -> StreamingQuery:
    """Running entries and hours per job, each entry id counted once.

    Totals are kept for every job id, since a job's row may arrive after its
    first entries. Read them with ``current_job_hours``, which knows the jobs.
    """
    totals = (entries.dropDuplicates(["entry_id"])
              .filter(F.col("kind") == "Job")
              .groupBy("job_id")
              .agg(F.count(F.lit(1)).alias("entries"),
                   F.sum("hours").cast("decimal(16,2)").alias("hours")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, result, batch_id)

    return _start(totals, sink, checkpoint, "update", available_now, processing_time)


def current_job_hours(spark: SparkSession, result: str, jobs: DataFrame) -> DataFrame:
    """Latest totals of the jobs that exist now."""
    totals = latest_by_key(spark, result, ["job_id"]).select("job_id", "entries", "hours")
    return totals.join(jobs.select("job_id"), "job_id", "left_semi")


def job_payments_stream(payments: DataFrame, result: str, checkpoint: str,
                        available_now: bool = True, processing_time: str | None = None
                        ) -> StreamingQuery:
    """Per-job payment totals, each payment id counted once.

    Read the current status per job with ``current_job_payments``.
    """
    totals = (payments.dropDuplicates(["payment_id"])
              .groupBy("job_id")
              .agg(F.sum("amount").alias("paid_sum"),
                   F.max("paid_on").alias("last_payment_on"),
                   F.count(F.lit(1)).alias("payment_count")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, result, batch_id)

    return _start(totals, sink, checkpoint, "update", available_now, processing_time)


def current_job_payments(spark: SparkSession, result: str, jobs: DataFrame) -> DataFrame:
    """Collected, balance and status for every job, from the latest streamed totals."""
    totals = latest_by_key(spark, result, ["job_id"])
    return job_payments_from_totals(jobs, totals).select(*JOB_PAYMENT_COLUMNS)


def lead_source_monthly_stream(leads: DataFrame, result: str, checkpoint: str,
                               available_now: bool = True, processing_time: str | None = None
                               ) -> StreamingQuery:
    """Leads, wins and revenue per month and source; late leads update old months.

    Read the current figures with ``current_lead_source_monthly``.
    """
    totals = (leads.dropDuplicates(["lead_id"])
              .groupBy(month_start("lead_date").alias("month"), source_key().alias("source"))
              .agg(F.count(F.lit(1)).alias("leads"),
                   F.count(F.when(F.col("status") == "Won", 1)).alias("won"),
                   F.sum("closed_revenue").cast("decimal(22,2)").alias("revenue")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, result, batch_id)

    return _start(totals, sink, checkpoint, "update", available_now, processing_time)


def current_lead_source_monthly(spark: SparkSession, result: str) -> DataFrame:
    return latest_by_key(spark, result, ["month", "source"]).select(
        "month", "source", "leads", "won", "revenue")


def _with_known_jobs(entries: DataFrame, jobs: DataFrame) -> DataFrame:
    """Entries with ``_known``, which is true where their job is stored and NULL elsewhere.

    One job may have a good part of all entries, and Spark doesn't split skewed joins of
    a stream with state. So each job is joined in ``JOB_PARTS`` parts, by entry id.
    """
    parts = jobs.sparkSession.range(JOB_PARTS).select(F.col("id").alias("_part"))
    known = (jobs.select(F.col("job_id").alias("_job")).distinct()
             .crossJoin(F.broadcast(parts)).withColumn("_known", F.lit(True)))
    # Entries without a job join on their own id, or they would meet in a few tasks.
    return (entries.withColumn("_job", F.coalesce("job_id", "entry_id"))
            .withColumn("_part", F.pmod(F.xxhash64("entry_id"), F.lit(JOB_PARTS)))
            .join(known, ["_job", "_part"], "left"))


def time_entries_load_stream(entries: DataFrame, jobs: DataFrame, accepted: str,
                             quarantine: str, checkpoint: str, available_now: bool = True,
                             processing_time: str | None = None) -> StreamingQuery:
    """Validate arriving time entries against the stored jobs, append the good ones.

    An accepted entry id passes once. Rejected rows go to the quarantine with
    their rule names, and may come again when their job is known.
    """
    spec = SPECS["time_entries"]
    orphan = F.col("job_id").isNotNull() & F.col("_known").isNull()
    rules = [*row_rules(spec, include_enums=True), F.when(orphan, F.lit("orphan:job_id"))]
    judged = (_with_known_jobs(entries, jobs)
              .select(*spec.names, F.array_compact(F.array(*rules)).alias("_rules"))
              .dropDuplicates(["entry_id", "_rules"]))

    def sink(batch: DataFrame, batch_id: int) -> None:
        result = split(batch, spec)
        result.accepted.write.mode("overwrite").parquet(_batch_path(accepted, batch_id))
        result.quarantine.write.mode("overwrite").parquet(_batch_path(quarantine, batch_id))

    return _start(judged, sink, checkpoint, "append", available_now, processing_time)


def job_updates_feed_stream(updates: DataFrame, profiles: DataFrame, jobs: DataFrame,
                            feed: str, checkpoint: str, available_now: bool = True,
                            processing_time: str | None = None) -> StreamingQuery:
    """Append each arriving note once to the display feed, with author and client."""
    fresh = updates.dropDuplicates(["update_id"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        authors = narrowed(profiles, "user_id", batch, "author_id")
        clients = narrowed(jobs, "job_id", batch, "job_id")
        (job_updates_feed_rows(batch, authors, clients)
         .write.mode("overwrite").parquet(_batch_path(feed, batch_id)))

    return _start(fresh, sink, checkpoint, "append", available_now, processing_time)


def profiles_stream(users: DataFrame, profiles: DataFrame, out: str, rejected: str,
                    checkpoint: str, available_now: bool = True,
                    processing_time: str | None = None) -> StreamingQuery:
    """Provision a profile for each arriving user that lacks one, once per user.

    Users without any name are rejected, and get a profile when they are
    delivered again with one. ``current_profiles`` reads the whole table.
    """
    judged = (users.withColumn("_named", signup_name().isNotNull())
              .dropDuplicates(["id", "_named"]))

    def sink(batch: DataFrame, batch_id: int) -> None:
        stored = narrowed(profiles, "user_id", batch, "id")
        new = provision_profiles(batch.filter("_named"), stored).profiles
        nameless = provision_profiles(batch.filter("NOT _named"), stored).rejected
        as_profile_rows(new).write.mode("overwrite").parquet(_batch_path(out, batch_id))
        nameless.write.mode("overwrite").parquet(_batch_path(rejected, batch_id))

    return _start(judged, sink, checkpoint, "append", available_now, processing_time)


def current_profiles(spark: SparkSession, profiles: DataFrame, out: str) -> DataFrame:
    """The stored profiles with those a stream has added to them."""
    return profiles.unionByName(read_batches(spark, out, SPECS["profiles"].schema))

"""Validated loads: raw extract in, clean table and quarantine out.

A load annotates every row with the names of the rules it breaks, in one
pass: NOT NULL columns, row checks, enum labels, references to the accepted
parent tables, and key conflicts. Rows with no broken rule form the validated
table; the others become ``(table, key, rule)`` quarantine rows.

Key handling: rows repeated exactly are kept once; distinct rows that share a
primary key are all rejected (``duplicate_key``), because neither can be
trusted. Unique keys other than the primary key (crew names; a month's
platform and campaign) reject every row holding a repeated value.

Both outputs are written as new snapshots; the annotated rows are persisted
between the two writes so the validation runs once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costline.functions import spread_nulls
from costline.operators.maintain import apply_defaults
from costline.operators.quality import orphan_values, row_rules
from costline.plans.activity import relabelled_stage
from costline.sources.schema import SPECS, UUID, TableSpec
from costline.sources.snapshots import snapshot_path, write_snapshot


@dataclass(frozen=True)
class Reference:
    """Child column that must match a key of an accepted parent table."""
    column: str
    parent: DataFrame
    parent_column: str


@dataclass
class LoadResult:
    accepted: DataFrame
    quarantine: DataFrame


def _mark(df: DataFrame, keys: DataFrame, on: Sequence[str], flag: str) -> DataFrame:
    return df.join(keys.withColumn(flag, F.lit(True)), list(on), "left")


def row_fingerprints(columns: Sequence[str]):
    """Two independent 64- and 32-bit hashes of a whole row.

    A bit mask of which columns are NULL is hashed along, because the hash
    functions skip NULL values and would otherwise equate ``(x, NULL)`` with
    ``(NULL, x)``.
    """
    mask = F.concat(*[F.when(F.col(c).isNull(), F.lit("1")).otherwise(F.lit("0"))
                      for c in columns])
    cols = [F.col(c) for c in columns] + [mask]
    return F.xxhash64(*cols), F.hash(*cols)


def _conflicting_keys(rows: DataFrame, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Keys held by rows that differ somewhere, whatever their exact repeats.

    Each key keeps the least and greatest fingerprint of its rows; a key whose
    rows are all copies has equal ones. This is one partial aggregate, so only a
    few hashes per key cross the shuffle, never the rows themselves.
    """
    h64, h32 = row_fingerprints(columns)
    return (rows.dropna(subset=list(key))
            .groupBy(*key)
            .agg(F.min(h64).alias("_a"), F.max(h64).alias("_b"),
                 F.min(h32).alias("_c"), F.max(h32).alias("_d"))
            .filter((F.col("_a") != F.col("_b")) | (F.col("_c") != F.col("_d")))
            .select(*key))


def annotate(df: DataFrame, spec: TableSpec, references: Sequence[Reference] = (),
             unique_over_valid: bool = False,
             keep: Callable[[DataFrame, str], DataFrame] = lambda found, name: found) -> DataFrame:
    """The distinct rows of ``df`` with ``_rules``, the names of the rules each breaks.

    ``keep`` is given the repeated keys and the unknown references, with a name for
    each, and may store them: where their size is known to be small, whole rows
    need no shuffle to meet them.
    """
    raw = df.select(*spec.names)
    rows = raw.dropDuplicates()
    rules = row_rules(spec, include_enums=True)

    repeated = keep(_conflicting_keys(raw, spec.key, spec.names), "repeated_keys")
    rows = _mark(rows, repeated, spec.key, "_dup_key")
    rules.append(F.when(F.col("_dup_key"), F.lit("duplicate_key")))

    for i, ref in enumerate(references):
        flag = f"_orphan_{i}"
        bad = keep(orphan_values(raw, ref.column, ref.parent, ref.parent_column),
                   f"unknown_{ref.column}")
        rows = rows.join(bad.withColumn(flag, F.lit(True)),
                         spread_nulls(rows[ref.column], rows[spec.key[0]]) == bad["_v"], "left").drop("_v")
        rules.append(F.when(F.col(flag), F.lit(f"orphan:{ref.column}")))

    rows = rows.withColumn("_rules", F.array_compact(F.array(*rules)))

    for j, ucols in enumerate(spec.unique):
        flag = f"_dup_unique_{j}"
        scope = rows.filter(F.size("_rules") == 0) if unique_over_valid else rows
        rows = _mark(rows, _conflicting_keys(scope, ucols, spec.names), ucols, flag)
        rows = rows.withColumn("_rules", F.when(
            F.col(flag), F.array_append("_rules", F.lit("duplicate_key")))
            .otherwise(F.col("_rules")))
    return rows.select(*spec.names, "_rules")


def split(annotated: DataFrame, spec: TableSpec) -> LoadResult:
    accepted = annotated.filter(F.size("_rules") == 0).select(*spec.names)
    quarantine = (annotated.filter(F.size("_rules") > 0)
                  .select(F.lit(spec.name).alias("table"),
                          F.col(spec.columns[0].name).cast("string").alias("key"),
                          F.explode("_rules").alias("rule"))
                  .distinct())
    return LoadResult(accepted, quarantine)


def validate(df: DataFrame, spec: TableSpec, references: Sequence[Reference] = (),
             unique_over_valid: bool = False) -> LoadResult:
    """Lazy validated table and quarantine for one raw extract."""
    return split(annotate(df, spec, references, unique_over_valid), spec)


class RejectedRows(ValueError):
    """A strict load found rows breaking a rule; nothing was written."""


def complete(extract: DataFrame, spec: TableSpec, now=None) -> DataFrame:
    """The extract with all declared columns; those it lacks have their defaults.

    A NULL in a column that it carries stays NULL. Where ids are generated, the
    rows are written once, so every later use sees the same ids.
    """
    full = apply_defaults(extract, spec, now)
    if any(c.default == UUID for c in spec.columns if c.name not in extract.columns):
        full = write_snapshot(full, snapshot_path(extract.sparkSession, f"{spec.name}_completed"))
    return full


def load_table(df: DataFrame, name: str, references: Sequence[Reference] = (),
               root: str | None = None, run: str | None = None,
               unique_over_valid: bool = False, strict: bool = False, now=None) -> LoadResult:
    """Validate a raw extract and write the table and its quarantine as snapshots.

    The extract may carry any of the columns; the others get their defaults first,
    with ``now`` as the time of the load.

    Repeated keys and unknown references are written first, next to the table.

    With ``strict``, any broken rule stops the load before anything is written,
    as a database statement would be refused as a whole.
    """
    spec = SPECS[name]

    def keep(found: DataFrame, what: str) -> DataFrame:
        return found if strict else write_snapshot(
            found, snapshot_path(df.sparkSession, f"{name}_{what}", root, run))

    annotated = annotate(complete(df, spec, now), spec, references, unique_over_valid, keep)
    annotated = annotated.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        result = split(annotated, spec)
        if strict:
            sample = result.quarantine.limit(5).collect()
            if sample:
                raise RejectedRows(f"{name}: rows break rules, e.g. "
                                   + ", ".join(f"{r.key}:{r.rule}" for r in sample))
        spark = df.sparkSession
        table = result.accepted
        if spec.cluster_by:
            # A local sort per file (no shuffle) gives tight min/max statistics on
            # the date, so date-range filters skip most row groups.
            table = table.sortWithinPartitions(spec.cluster_by)
        accepted = write_snapshot(table, snapshot_path(spark, name, root, run))
        quarantine = write_snapshot(
            result.quarantine, snapshot_path(spark, f"{name}_quarantine", root, run))
    finally:
        annotated.unpersist()
    return LoadResult(accepted, quarantine)


def relabel_stages(jobs: DataFrame) -> DataFrame:
    """Jobs with the retired stage labels renamed; every other value kept."""
    return jobs.withColumn("stage", relabelled_stage("stage"))


def load_jobs(extract: DataFrame, root: str | None = None, run: str | None = None,
              now=None) -> LoadResult:
    """Load a jobs extract, whichever of the columns it carries.

    Columns it lacks get their declared defaults before validation; a NULL in a
    column that it carries stays NULL.
    """
    full = apply_defaults(extract, SPECS["jobs"], now)
    return load_table(relabel_stages(full), "jobs", root=root, run=run)


def load_all(raw: dict[str, DataFrame], root: str | None = None,
             run: str | None = None, parallelism: int = 4) -> dict[str, LoadResult]:
    """Load every raw table in dependency order against the accepted parents.

    Jobs load first (after relabelling stages) together with crew and the
    tables with no references; then leads and the job-level facts; then
    estimates and profiles; then job notes. Loads in one wave are independent
    Spark jobs and are submitted concurrently, so small tables do not leave
    the cluster idle. Users are an external account list and are taken as given.
    """
    from concurrent.futures import ThreadPoolExecutor

    out: dict[str, LoadResult] = {}

    def wave(items):
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            futures = {name: pool.submit(load_table, df, name, refs, root, run, **kw)
                       for name, df, refs, kw in items}
            for name, fut in futures.items():
                out[name] = fut.result()

    wave([("jobs", relabel_stages(complete(raw["jobs"], SPECS["jobs"])), (), {}),
          ("crew", raw["crew"], (), {}),
          ("overhead_expenses", raw["overhead_expenses"], (), {}),
          ("ad_spend", raw["ad_spend"], (), {"unique_over_valid": True})])
    jobs, crew = out["jobs"].accepted, out["crew"].accepted
    by_job = [Reference("job_id", jobs, "job_id")]
    wave([(name, raw[name], by_job, {})
          for name in ("leads", "time_entries", "job_costs", "payments")]
         + [("profiles", raw["profiles"], [Reference("user_id", raw["users"], "id"),
                                           Reference("crew_name", crew, "name")], {})])
    wave([("estimates", raw["estimates"], [
        Reference("lead_id", out["leads"].accepted, "lead_id"),
        Reference("job_id", jobs, "job_id"), Reference("estimator", crew, "name")], {})])
    wave([("job_updates", raw["job_updates"], [
        Reference("job_id", jobs, "job_id"),
        Reference("estimate_id", out["estimates"].accepted, "estimate_id"),
        Reference("author_id", out["profiles"].accepted, "user_id")], {})])
    return out

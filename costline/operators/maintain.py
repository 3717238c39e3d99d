"""Table maintenance as snapshot-producing Spark jobs.

Parquet tables cannot be updated in place, so each operation takes the
current snapshot(s) and returns new DataFrames, which callers write with
``write_snapshot``. Defaults, idempotent inserts, keyed updates and merges,
deletes that honour the declared reference actions, stage relabelling and
schema evolution are all expressed as joins, unions and column expressions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costline.sources.schema import (NOW, RELATIONSHIPS, RETIRED_STAGES, SPECS, UUID,
                                     Relationship, TableSpec)


def _default_expr(col, now):
    if col.default == NOW:
        return F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
    if col.default == UUID:
        return F.expr("uuid()")
    if col.default is None:
        return F.lit(None)
    return F.lit(col.default)


def apply_defaults(batch: DataFrame, spec: TableSpec, now=None) -> DataFrame:
    """Fill the columns the batch omits with their declared defaults.

    A column present in the batch is never filled, even where it is NULL.
    Generated ids are random, so write the result once before anything refers
    to it.
    """
    present = set(batch.columns)
    cols = []
    for c in spec.columns:
        value = F.col(c.name) if c.name in present else _default_expr(c, now)
        cols.append(value.cast(c.dtype).alias(c.name))
    return batch.select(*cols)


def insert_if_absent(target: DataFrame, batch: DataFrame, key: Sequence[str],
                     order_by: Sequence[str]) -> DataFrame:
    """Append the batch rows whose key the target lacks.

    Existing rows win; among batch rows with one new key the first by
    ``order_by`` wins. Rows of a distributed table have no order of their own,
    so the batch must carry one; equal rows there are told apart by their
    values. The choice is an aggregate (``min_by``), so a key repeated many
    times is reduced map-side rather than gathered.
    """
    key, cols = list(key), target.columns
    place = F.struct(F.struct(*order_by), F.struct(*cols)).alias("_place")
    fresh = batch.select(*cols, place).join(target.select(*key), key, "left_anti")
    first = (fresh.groupBy(*key)
             .agg(F.min_by(F.struct(*[c for c in cols if c not in key]), "_place").alias("_r"))
             .select(*key, "_r.*"))
    return target.unionByName(first.select(*cols))


def update_rows(target: DataFrame, changes: DataFrame, spec: TableSpec, now=None) -> DataFrame:
    """Apply keyed changes; every matched row is stamped ``updated_at = now``.

    A change may set NULL. Keys of ``changes`` absent from the target are
    ignored; ``changes`` holds each key once.
    """
    key = list(spec.key)
    changed = [c for c in changes.columns if c not in key]
    ch = changes.select(*key, *[F.col(c).alias(f"_new_{c}") for c in changed],
                        F.lit(True).alias("_matched"))
    joined = target.join(ch, key, "left")
    hit = F.col("_matched").isNotNull()
    out = []
    for c in spec.names:
        if spec.stamped and c == "updated_at":
            stamp = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
            value = F.when(hit, stamp).otherwise(F.col(c))
        elif c in changed:
            value = F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c))
        else:
            value = F.col(c)
        out.append(value.cast(spec.col(c).dtype).alias(c))
    return joined.select(*out)


def upsert_rows(target: DataFrame, batch: DataFrame, spec: TableSpec, now=None) -> DataFrame:
    """Merge a batch: matching keys take the batch row and a fresh stamp, new keys insert.

    Target-only keys are unchanged. The batch holds each key once.
    """
    key = list(spec.key)
    b = batch.select(*key, *[F.col(c).alias(f"_b_{c}") for c in spec.names if c not in key],
                     F.lit(True).alias("_in_batch"))
    t = target.select(*spec.names).withColumn("_in_target", F.lit(True))
    joined = t.join(b, key, "full")
    both = F.col("_in_batch").isNotNull() & F.col("_in_target").isNotNull()
    in_batch = F.col("_in_batch").isNotNull()
    stamp = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
    out = []
    for c in spec.names:
        if c in key:
            value = F.col(c)
        elif spec.stamped and c == "updated_at":
            value = (F.when(both, stamp).when(in_batch, F.col(f"_b_{c}"))
                     .otherwise(F.col(c)))
        else:
            value = F.when(in_batch, F.col(f"_b_{c}")).otherwise(F.col(c))
        out.append(value.cast(spec.col(c).dtype).alias(c))
    return joined.select(*out)


def merge_columns(target: DataFrame, batch: DataFrame, spec: TableSpec, now=None) -> DataFrame:
    """Merge a batch that carries only some columns.

    Keys in both take the batch's columns (NULL included) and keep every other
    column, with ``updated_at`` stamped; keys only in the batch are inserted
    with the declared defaults for the columns the batch lacks; keys only in
    the target are unchanged. The batch holds each key once.
    """
    key = list(spec.key)
    existing = target.select(*key)
    updated = update_rows(target, batch, spec, now)
    new = apply_defaults(batch.join(existing, key, "left_anti"), spec, now)
    return updated.unionByName(new)


def fill_weekly_metrics(stored: DataFrame, scorecard: DataFrame, now=None) -> DataFrame:
    """Write computed scorecard counts into the weekly metrics table.

    Counts the operational tables can answer replace the hand-entered ones;
    columns only people can fill (videos, blogs, calls) are kept for existing
    weeks and start at 0 for new ones.
    """
    spec = SPECS["weekly_metrics"]
    batch = scorecard.select(*[F.col(c).cast(spec.col(c).dtype).alias(c)
                               for c in scorecard.columns if c in spec.names])
    return merge_columns(stored, batch, spec, now)


def relabel_values(df: DataFrame, column: str, mapping: Mapping[str, str]) -> DataFrame:
    """Rename exact values of one column; other values and columns are kept."""
    return df.replace(dict(mapping), subset=[column])


def evolve_schema(df: DataFrame, spec: TableSpec, now=None) -> DataFrame:
    """Bring rows in an older layout to the declared layout.

    Missing columns get their declared default, or NULL; existing columns are
    kept and put in declared order. Applying it to a current table changes
    nothing.
    """
    return apply_defaults(df, spec, now)


def union_layouts(frames: Sequence[DataFrame], spec: TableSpec, now=None) -> DataFrame:
    """Union snapshots written in different layouts, each evolved to the current one."""
    out = None
    for f in frames:
        e = evolve_schema(f, spec, now)
        out = e if out is None else out.unionByName(e)
    return out


@dataclass
class ActivatedRates:
    crew: DataFrame  # the roster with the new wages
    unused: DataFrame  # staged rates that changed nothing, with the reason


def activate_crew_rates(crew: DataFrame, staged: DataFrame) -> ActivatedRates:
    """Put staged hourly rates into effect for the crew names they are mapped to.

    A name with several staged rates that differ keeps its wage. Applying the
    same rates again changes nothing.
    """
    rates = (staged.filter(F.col("mapped_to").isNotNull()).groupBy("mapped_to")
             .agg(F.min("rate").alias("_low"), F.max("rate").alias("_high")))
    agreed = rates.filter(F.col("_low") == F.col("_high")).select(
        F.col("mapped_to").alias("name"), F.col("_low").alias("_rate"))
    updated = (crew.join(agreed, "name", "left")
               .withColumn("hourly_wage", F.coalesce("_rate", "hourly_wage").cast("decimal(8,2)"))
               .select(*crew.columns))
    known = crew.select(F.col("name").alias("mapped_to")).distinct().withColumn("_known", F.lit(True))
    reason = (F.when(F.col("mapped_to").isNull(), "not mapped")
              .when(F.col("_known").isNull(), "unknown name")
              .when(F.col("_low") != F.col("_high"), "conflicting rates"))
    unused = (staged.join(known, "mapped_to", "left").join(rates, "mapped_to", "left")
              .withColumn("reason", reason).filter(F.col("reason").isNotNull())
              .select(*staged.columns, "reason"))
    return ActivatedRates(updated, unused)


@dataclass
class DeletePlan:
    """The outcome of a delete: new table frames and per-table counts."""
    tables: dict[str, DataFrame]
    counts: DataFrame
    refused: bool


def _hit(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """``df`` with ``_hit``: whether ``column`` is one of the deleted keys."""
    k = keys.select(F.col(keys.columns[0]).alias("_k")).distinct().withColumn("_hit", F.lit(True))
    return (df.join(k, df[column] == k["_k"], "left").drop("_k")
            .withColumn("_hit", F.coalesce(F.col("_hit"), F.lit(False))))


def delete_rows(tables: Mapping[str, DataFrame], table: str, keys: DataFrame,
                relationships: Sequence[Relationship] = RELATIONSHIPS) -> DeletePlan:
    """Delete rows of ``table`` whose key is in ``keys``, honouring every reference.

    ``restrict`` edges refuse the whole delete when any child row refers to a
    deleted key; ``cascade`` edges delete the child rows (and continue from
    them); ``set null`` edges clear the reference. Only tables present in
    ``tables`` are followed; ``relationships`` may add edges, e.g. a column
    that refers to a key through another table. Nothing is written: the caller writes the new
    frames of ``DeletePlan.tables`` unless it is refused.
    """
    new: dict[str, DataFrame] = dict(tables)
    stats: list[tuple[str, DataFrame, str]] = []  # (table, frame with _hit, action)
    restricts: list[DataFrame] = []

    def visit(name: str, column: str, deleted_keys: DataFrame):
        marked = _hit(new[name], column, deleted_keys)
        stats.append((name, marked, "delete"))
        gone = marked.filter(F.col("_hit")).drop("_hit")
        new[name] = marked.filter(~F.col("_hit")).drop("_hit")
        for rel in relationships:
            if rel.parent != name or rel.child not in new:
                continue
            parent_keys = gone.select(rel.parent_col)
            if rel.on_delete == "restrict":
                restricts.append(new[rel.child].join(
                    parent_keys, new[rel.child][rel.child_col] == parent_keys[rel.parent_col],
                    "left_semi"))
            elif rel.on_delete == "cascade":
                visit(rel.child, rel.child_col, parent_keys)
            else:
                m = _hit(new[rel.child], rel.child_col, parent_keys)
                stats.append((rel.child, m, "null"))
                new[rel.child] = m.withColumn(
                    rel.child_col, F.when(F.col("_hit"), F.lit(None)).otherwise(
                        F.col(rel.child_col)).cast(new[rel.child].schema[rel.child_col].dataType)
                ).drop("_hit")

    key_col = SPECS[table].key[0]
    visit(table, key_col, keys)
    refused = any(len(r.limit(1).collect()) > 0 for r in restricts)

    rows = []
    for name, marked, action in stats:
        hits = marked.agg(F.count(F.when(F.col("_hit"), 1)).alias("n"))
        deleted = F.col("n") if action == "delete" else F.lit(0)
        nulled = F.col("n") if action == "null" else F.lit(0)
        if refused:
            deleted, nulled = F.lit(0), F.lit(0)
        rows.append(hits.select(F.lit(name).alias("table"),
                                deleted.cast("bigint").alias("deleted"),
                                nulled.cast("bigint").alias("nulled")))
    counts = rows[0]
    for r in rows[1:]:
        counts = counts.unionByName(r)
    counts = (counts.groupBy("table").agg(F.sum("deleted").alias("deleted"),
                                          F.sum("nulled").alias("nulled"))
              .withColumn("refused", F.lit(refused)))
    if refused:
        new = dict(tables)
    return DeletePlan(new, counts, refused)


# Reference SQL (DuckDB) for relabelling the stored jobs, over a view named jobs.

def _relabel_sql() -> str:
    cases = " ".join(f"WHEN '{old}' THEN '{new}'" for old, new in RETIRED_STAGES.items())
    cols = [f"CASE stage {cases} ELSE stage END AS stage" if c == "stage" else c
            for c in SPECS["jobs"].names]
    return "SELECT " + ", ".join(cols) + " FROM jobs"


RELABEL_JOB_STAGES_SQL = _relabel_sql()

"""What changed between two snapshots of a table, down to the columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costline.operators.loads import row_fingerprints
from costline.sources.snapshots import snapshot_path, write_snapshot


def table_changes(before: DataFrame, after: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per key whose row was inserted, deleted or updated.

    Returns the key, ``change``, ``changed_columns`` (in table order; empty unless
    updated) and the whole rows ``old`` and ``new``. Each snapshot has a key once.
    Two NULLs are the same. Only keys and row hashes of unchanged rows are shuffled.
    """
    key, columns = list(key), after.columns
    if set(before.columns) != set(columns):
        raise ValueError("the snapshots have different columns")

    def hashed(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*key, F.struct(*row_fingerprints(columns)).alias(name))

    both = hashed(before, "_before").join(hashed(after, "_after"), key, "full")
    differing = both.where(~F.col("_before").eqNullSafe(F.col("_after"))).select(*key)
    # Written once: two scans use them, and their size decides how.
    keys = write_snapshot(differing, snapshot_path(after.sparkSession, "changed_keys"))

    def changed(rows: DataFrame, name: str) -> DataFrame:
        return rows.join(keys, key, "left_semi").select(*key, F.struct(*columns).alias(name))

    rows = changed(before, "old").join(changed(after, "new"), key, "full")
    differs = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns]
    updated = F.col("old").isNotNull() & F.col("new").isNotNull()
    return rows.select(
        *key,
        F.when(updated, "Updated").when(F.col("old").isNull(), "Inserted").otherwise("Deleted").alias("change"),
        F.when(updated, F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>"))
        .alias("changed_columns"), "old", "new")

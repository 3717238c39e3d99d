"""Constraint checks as set-based Spark jobs.

The database that the tables come from would refuse a bad row at write time;
here each rule is evaluated over whole tables and reported as rows. Every
check is one scan per table: the rules of a row are gathered into an array of
rule names (``when(broken, name)``), NULLs are dropped and the array exploded,
so a table with many rules is still read once.

Reference checks reduce the child column to its distinct values first and
anti-join those against the parent keys; a parent referenced by a third of the
child rows therefore appears once in the join, never as a hot key.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costline.sources.schema import RELATIONSHIPS, SPECS, TableSpec


def _first(spec: TableSpec) -> str:
    return spec.columns[0].name


def _union_all(frames: list[DataFrame]) -> DataFrame | None:
    out = None
    for f in frames:
        out = f if out is None else out.unionByName(f)
    return out


def row_rules(spec: TableSpec, include_enums: bool = False):
    """Rule-name expressions (NULL when the rule holds) for one table's rows."""
    rules = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in spec.required]
    rules += [F.when(F.expr(ch.violated), F.lit(ch.name)) for ch in spec.checks]
    if include_enums:
        for c, labels in spec.enums.items():
            rules.append(F.when(F.col(c).isNotNull() & ~F.col(c).isin(*labels),
                                F.lit(f"enum:{c}")))
    return rules


def _empty(df_like: DataFrame, schema: str) -> DataFrame:
    return df_like.sparkSession.createDataFrame([], schema)


def check_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows breaking a NOT NULL column or a declared row check.

    One row per distinct (table, key, rule); a check that evaluates to NULL
    passes, as in SQL.
    """
    parts = []
    for name, df in tables.items():
        spec = SPECS[name]
        rules = row_rules(spec)
        if not rules:
            continue
        parts.append(df.select(
            F.lit(name).alias("table"),
            F.col(_first(spec)).cast("string").alias("key"),
            F.explode(F.array_compact(F.array(*rules))).alias("rule")))
    out = _union_all(parts)
    if out is None:
        return _empty(next(iter(tables.values())), "table string, key string, rule string")
    return out.distinct()


def enum_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Stored values outside their column's label set (exact match; NULL passes)."""
    parts = []
    for name, df in tables.items():
        spec = SPECS[name]
        enums = spec.enums
        if not enums:
            continue
        broken = [F.when(F.col(c).isNotNull() & ~F.col(c).isin(*labels),
                         F.struct(F.lit(c).alias("column"), F.col(c).alias("value")))
                  for c, labels in enums.items()]
        parts.append(df.select(
            F.lit(name).alias("table"),
            F.col(_first(spec)).cast("string").alias("key"),
            F.explode(F.array_compact(F.array(*broken))).alias("v"))
            .select("table", "key", "v.column", "v.value"))
    out = _union_all(parts)
    if out is None:
        return _empty(next(iter(tables.values())),
                      "table string, key string, column string, value string")
    return out.groupBy("table", "key", "column").agg(F.min("value").alias("value"))


def _key_text(cols: tuple[str, ...]):
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Primary and unique key values held by two or more rows.

    A key with a NULL part never collides. Counting is a partial aggregate, so
    a key repeated millions of times is counted map-side.
    """
    parts = []
    for name, df in tables.items():
        spec = SPECS[name]
        for key in (spec.key, *spec.unique):
            parts.append(
                df.select(*key).dropna(subset=list(key))
                .groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
                .filter(F.col("rows") > 1)
                .select(F.lit(name).alias("table"),
                        F.lit(",".join(key)).alias("key_columns"),
                        _key_text(key).alias("key_value"), "rows"))
    return _union_all(parts)


def orphan_values(child: DataFrame, column: str, parent: DataFrame,
                  parent_column: str) -> DataFrame:
    """Distinct non-NULL values of ``child.column`` that no parent row holds."""
    values = child.select(F.col(column).alias("_v")).filter(F.col("_v").isNotNull()).distinct()
    keys = parent.select(F.col(parent_column).alias("_v")).filter(F.col("_v").isNotNull())
    return values.join(keys, "_v", "left_anti")


def orphan_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Non-NULL references whose parent row does not exist, over every declared edge.

    One row per distinct (table, key, column).
    """
    parts = []
    for rel in RELATIONSHIPS:
        if rel.child not in tables or rel.parent not in tables:
            continue
        child = tables[rel.child]
        spec = SPECS[rel.child]
        bad = orphan_values(child, rel.child_col, tables[rel.parent], rel.parent_col)
        parts.append(
            child.join(bad, child[rel.child_col] == bad["_v"], "left_semi")
            .select(F.lit(rel.child).alias("table"),
                    F.col(_first(spec)).cast("string").alias("key"),
                    F.lit(rel.child_col).alias("column"),
                    F.col(rel.child_col).cast("string").alias("value")))
    out = _union_all(parts)
    return out.groupBy("table", "key", "column").agg(F.min("value").alias("value"))


def column_fill(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: the table's rows (``accepted``), those with a value, and how many different values."""
    found = []
    for name, df in tables.items():
        counts = df.agg(F.count("*").alias("accepted"), F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.count(c).alias("filled"), F.count_distinct(c).alias("distinct_values"))
            for c in df.columns]).alias("c"))
        found.append(counts.select(F.lit(name).alias("table"), "accepted", F.explode("c").alias("c"))
                     .select("table", "c.column_name", "accepted", "c.filled", "c.distinct_values"))
    return _union_all(found)



# Reference SQL (DuckDB), generated from the same specs, over tables registered
# as views under their names.

def _q(v: str) -> str:
    return "'" + v.replace("'", "''") + "'"


def _check_violations_sql(names) -> str:
    parts = []
    for name in names:
        spec = SPECS[name]
        key = f"CAST({_first(spec)} AS VARCHAR)"
        for c in spec.required:
            parts.append(f"SELECT '{name}' AS \"table\", {key} AS key, 'not_null:{c}' AS rule "
                         f"FROM {name} WHERE {c} IS NULL")
        for ch in spec.checks:
            parts.append(f"SELECT '{name}', {key}, '{ch.name}' FROM {name} "
                         f"WHERE coalesce({ch.violated}, false)")
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL ".join(parts) + "\n) v"


def _enum_violations_sql(names) -> str:
    parts = []
    for name in names:
        spec = SPECS[name]
        key = f"CAST({_first(spec)} AS VARCHAR)"
        for c, labels in spec.enums.items():
            parts.append(f"SELECT '{name}' AS \"table\", {key} AS key, '{c}' AS \"column\", "
                         f"CAST({c} AS VARCHAR) AS value FROM {name} WHERE {c} IS NOT NULL AND "
                         f"{c} NOT IN ({', '.join(_q(v) for v in labels)})")
    return ("SELECT \"table\", key, \"column\", min(value) AS value FROM (\n"
            + "\nUNION ALL ".join(parts) + "\n) v GROUP BY 1, 2, 3")


def _key_violations_sql(names) -> str:
    parts = []
    for name in names:
        spec = SPECS[name]
        for key in (spec.key, *spec.unique):
            text = " || '|' || ".join(f"CAST({c} AS VARCHAR)" for c in key)
            not_null = " AND ".join(f"{c} IS NOT NULL" for c in key)
            parts.append(f"SELECT '{name}' AS \"table\", '{','.join(key)}' AS key_columns, "
                         f"{text} AS key_value, count(*) AS rows FROM {name} WHERE {not_null} "
                         f"GROUP BY {', '.join(key)} HAVING count(*) > 1")
    return "\nUNION ALL ".join(parts)


def _orphan_rows_sql(names) -> str:
    parts = []
    for rel in RELATIONSHIPS:
        if rel.child not in names or rel.parent not in names:
            continue
        spec = SPECS[rel.child]
        parts.append(
            f"SELECT '{rel.child}' AS \"table\", CAST(c.{_first(spec)} AS VARCHAR) AS key, "
            f"'{rel.child_col}' AS \"column\", CAST(c.{rel.child_col} AS VARCHAR) AS value "
            f"FROM {rel.child} c WHERE c.{rel.child_col} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {rel.parent} p WHERE p.{rel.parent_col} = c.{rel.child_col})")
    return ("SELECT \"table\", key, \"column\", min(value) AS value FROM (\n"
            + "\nUNION ALL ".join(parts) + "\n) v GROUP BY 1, 2, 3")


_ALL = ("jobs", "time_entries", "job_costs", "payments", "leads", "estimates", "job_updates",
        "users", "profiles", "crew", "overhead_expenses", "ad_spend")

CHECK_VIOLATIONS_SQL = _check_violations_sql(_ALL)
ENUM_VIOLATIONS_SQL = _enum_violations_sql(
    ("jobs", "time_entries", "job_costs", "payments", "leads", "estimates", "job_updates",
     "crew", "overhead_expenses"))
KEY_VIOLATIONS_SQL = _key_violations_sql(_ALL)
ORPHAN_ROWS_SQL = _orphan_rows_sql(
    ("jobs", "time_entries", "job_costs", "payments", "leads", "estimates", "job_updates",
     "users", "profiles", "crew"))

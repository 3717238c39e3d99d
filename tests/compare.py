"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb

TABLES = ("jobs", "time_entries", "job_costs", "payments", "leads", "estimates", "job_updates",
          "users", "profiles", "crew", "overhead_expenses", "ad_spend")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        return format(v.normalize(), "f") if v == v.to_integral() or True else str(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, float):
        return repr(round(v, 9))
    if isinstance(v, int):
        return str(v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def diff(spark_rows, duck_rows, limit: int = 5) -> list[str]:
    a = sorted(spark_rows, key=_key)
    b = sorted(duck_rows, key=_key)
    if a == b:
        return []
    out = [f"rows spark={len(a)} duck={len(b)}"]
    sa, sb = set(a), set(b)
    out += [f"only spark: {r}" for r in list(sa - sb)[:limit]]
    out += [f"only duck:  {r}" for r in list(sb - sa)[:limit]]
    return out

"""Small typed DataFrames built inside tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from costline.sources.schema import SPECS

TS = dt.datetime(2024, 1, 1, 12, 0, 0)


def _fill(table: str, row: dict) -> dict:
    spec = SPECS[table]
    out = {}
    for c in spec.columns:
        if c.name in row:
            v = row[c.name]
        elif c.required and c.dtype == "timestamp":
            v = TS
        elif c.required and c.default not in (None, "now", "uuid"):
            v = c.default
            if c.dtype.startswith("decimal"):
                v = Decimal(v)
        else:
            v = None
        if isinstance(v, (int, float, str)) and c.dtype.startswith("decimal") and v is not None:
            v = Decimal(str(v))
        if isinstance(v, str) and c.dtype == "date":
            v = dt.date.fromisoformat(v)
        out[c.name] = v
    return out


def frame(spark, table: str, rows: list[dict]):
    """A DataFrame of ``table`` with the given rows; required columns get defaults."""
    spec = SPECS[table]
    data = [tuple(_fill(table, r)[c] for c in spec.names) for r in rows]
    return spark.createDataFrame(data, spec.schema)


def D(x) -> Decimal:
    return Decimal(str(x))

"""Typed reading of the operational tables.

Tables are Parquet datasets named ``<name>.parquet`` under a directory. They are
read with the declared schema (never inferred), so a missing column reads as
NULL and Catalyst prunes every column a job does not use down at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from costline.sources.schema import SPECS, TableSpec


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    reader = spark.read
    spec = SPECS.get(name)
    if spec is not None:
        reader = reader.schema(spec.schema)
    return reader.parquet(table_path(tables_dir, name))


def read_extract(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a raw extract with the declared columns that it carries, and no others."""
    path, spec = table_path(tables_dir, name), SPECS[name]
    carried = set(spark.read.parquet(path).columns)
    return spark.read.schema(StructType([c for c in spec.schema if c.name in carried])).parquet(path)


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, tables_dir, n) for n in names}


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Typed load of a subset of columns (M1).

    Columns are put in declared order and cast to their declared types; money
    arriving as floating point is rounded to its scale by the cast. Declared
    columns the input lacks are added as NULL (``apply_defaults`` fills them).
    """
    present = set(df.columns)
    cols = []
    for c in spec.columns:
        if c.name in present:
            cols.append(F.col(c.name).cast(c.dtype).alias(c.name))
        else:
            cols.append(F.lit(None).cast(c.dtype).alias(c.name))
    return df.select(*cols)

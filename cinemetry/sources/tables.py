"""Reading the catalogue's input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinemetry.schemas import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema.

    Columns are bound by name, so a file whose columns come in another order
    reads the same; the scan prunes columns and pushes filters down.
    """
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def register_views(spark: SparkSession, base_dir: str, names=None) -> list[str]:
    """Register input tables as temporary views named like the tables, for SQL."""
    registered = []
    for name in names or TABLE_SCHEMAS:
        read_table(spark, base_dir, name).createOrReplaceTempView(name)
        registered.append(name)
    return registered


class Tables:
    """Lazy access to every input table under one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)

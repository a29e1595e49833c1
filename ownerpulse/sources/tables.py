"""Reading the raw tables from a folder.

Each table lives at ``<root>/<name>.parquet`` (a file or a folder of part files).
Readers pass the declared schema so Spark skips footer inference and prunes
columns at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ownerpulse.sources.schemas import RAW_TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


class Tables:
    """Lazy access to the raw tables under one folder.

    ``tables.owners`` returns a DataFrame read with the declared schema; nothing
    is scanned until an action runs.
    """

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType] | None = None):
        self.spark = spark
        self.root = root
        self.schemas = dict(RAW_TABLES if schemas is None else schemas)
        self._cache: dict[str, DataFrame] = {}

    def read(self, name: str) -> DataFrame:
        if name not in self._cache:
            schema = self.schemas.get(name)
            reader = self.spark.read
            if schema is not None:
                reader = reader.schema(schema)
            self._cache[name] = reader.parquet(table_path(self.root, name))
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "root", "schemas"):
            raise AttributeError(name)
        return self.read(name)


def register_views(spark: SparkSession, tables_dir: str, names: list[str] | None = None) -> list[str]:
    """Expose the raw tables as temporary views named after them, for ``spark.sql``."""
    t = Tables(spark, tables_dir)
    names = list(names or t.schemas)
    for name in names:
        t.read(name).createOrReplaceTempView(name)
    return names


def run_sql(spark: SparkSession, tables_dir: str, sql: str) -> DataFrame:
    """Run Spark SQL text over the raw tables of ``tables_dir``."""
    register_views(spark, tables_dir)
    return spark.sql(sql)


def catalogue(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A small literal dimension (products, campaigns, channel costs) from the caller's rows."""
    return spark.createDataFrame(rows, schema)

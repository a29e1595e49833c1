"""Load the raw tables with declared schemas and store analytic copies.

All twelve tables, and every part file of each, are validated against their
declared columns and types before anything is written, so a missing table or
column, or a type that cannot hold every declared value, fails the whole job.
A file column may be a lossless widening of the declared type (for example
``int`` read where ``bigint`` is declared); it is cast on the way in.

Copies are all or nothing.  Each run writes a folder of its own, and the folder
becomes the current one when its manifest, the last thing written, is complete.
A run that fails leaves the earlier copies current, and readers of earlier
copies aren't disturbed.  Superseded folders stay until their owner removes them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ownerpulse.sources.schemas import RAW_TABLES
from ownerpulse.sources.sinks import as_values, output_path, write_parquet
from ownerpulse.sources.tables import table_path


class SchemaMismatch(ValueError):
    """A raw table is missing, lacks a declared column, or has an incompatible type."""


_INTEGRAL_WIDTH = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.LongType: 8}


def fits(found: T.DataType, declared: T.DataType) -> bool:
    """Whether every value of ``found`` fits ``declared`` without loss."""
    if found == declared:
        return True
    if type(found) in _INTEGRAL_WIDTH and type(declared) in _INTEGRAL_WIDTH:
        return _INTEGRAL_WIDTH[type(found)] <= _INTEGRAL_WIDTH[type(declared)]
    if isinstance(found, T.FloatType) and isinstance(declared, T.DoubleType):
        return True
    if isinstance(found, T.DecimalType) and isinstance(declared, T.DecimalType):
        return found.scale <= declared.scale and (found.precision - found.scale) <= (
            declared.precision - declared.scale
        )
    if type(found) in _INTEGRAL_WIDTH and isinstance(declared, T.DecimalType):
        digits = {1: 3, 2: 5, 4: 10, 8: 19}[_INTEGRAL_WIDTH[type(found)]]
        return declared.precision - declared.scale >= digits
    if isinstance(found, T.ArrayType) and isinstance(declared, T.ArrayType):
        return fits(found.elementType, declared.elementType)
    return False


def found_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Existing paths that match a pattern, sorted."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(f.getPath().toString() for f in files or [])


def _misfits(found: T.StructType, declared: T.StructType) -> list[str]:
    """What keeps a file from being read with the declared schema."""
    types = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in types:
            problems.append(f"{field.name}: missing column")
        elif not fits(types[field.name], field.dataType):
            problems.append(f"{field.name}: {types[field.name].simpleString()} does not fit {field.dataType.simpleString()}")
    return problems


def read_validated(spark: SparkSession, tables_dir: str, schemas: dict[str, T.StructType] | None = None) -> dict[str, DataFrame]:
    """Read every table and check it against its declared schema; raise before any write."""
    schemas = schemas or RAW_TABLES
    frames: dict[str, DataFrame] = {}
    problems: list[str] = []
    with ThreadPoolExecutor(16) as pool:  # each file's footer is one short wait
        for name, declared in schemas.items():
            path = table_path(tables_dir, name)
            if not found_paths(spark, path):
                problems.append(f"{name}: missing at {path}")
                continue
            df = spark.read.parquet(path)
            files = df.inputFiles()
            found = pool.map(lambda file: spark.read.parquet(file).schema, files) if len(files) > 1 else [df.schema]
            problems += sorted({f"{name}.{problem}" for schema in found for problem in _misfits(schema, declared)})
            if not problems:
                frames[name] = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return frames


def current_copies(spark: SparkSession, target_dir: str | None = None) -> str:
    """Folder of the latest complete copies; readable with ``Tables`` like the source folder."""
    complete = found_paths(spark, f"{(target_dir or output_path(spark, 'raw')).rstrip('/')}/*/_manifest/_SUCCESS")
    if not complete:
        raise FileNotFoundError("no complete copies of the raw tables are stored")
    return complete[-1].removesuffix("/_manifest/_SUCCESS")


def store_copies(spark: SparkSession, frames: dict[str, DataFrame], target: str, figures: dict[str, Column | Callable[[T.StructType], Column]]) -> DataFrame:
    """Write all tables to a new folder under ``target`` and make it current; one row of ``figures`` per table.

    ``figures`` are aggregates over a stored table; a figure may be a function of the table's schema.
    """
    folder = f"{target.rstrip('/')}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    counts = []
    for name, df in frames.items():
        write_parquet(df, table_path(folder, name))
        stored = spark.read.schema(df.schema).parquet(table_path(folder, name))
        row = [(f if isinstance(f, Column) else f(df.schema)).cast("bigint").alias(c) for c, f in figures.items()]
        counts.append(stored.agg(F.lit(name).alias("table_name"), *row))
    manifest = as_values(reduce(DataFrame.unionByName, counts))
    write_parquet(manifest.coalesce(1), f"{folder}/_manifest")
    return manifest


def load_raw_tables(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Validate all tables, replace their analytic copies and return (table_name, row_count).

    Rows are stored unchanged, repeats included.
    """
    frames = read_validated(spark, tables_dir)
    return store_copies(spark, frames, target_dir or output_path(spark, "raw"), {"row_count": F.count(F.lit(1))})

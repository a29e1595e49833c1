"""Load headed CSV exports of the raw tables with their declared types.

An unquoted empty cell is null and a quoted one is empty text.  Quotes inside a
cell are doubled, cells may hold line breaks, times have up to six decimals, and arrays are JSON.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ownerpulse.sources.loading import SchemaMismatch, found_paths, store_copies
from ownerpulse.sources.schemas import RAW_TABLES
from ownerpulse.sources.sinks import output_path

#: Options that writers and readers of exports share.
CSV_FORMAT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
_NO_CELL = "\x00null\x00"  # stands for a null while a file is parsed, as empty text must stay apart from it

#: How values are written; anything else doesn't fit the type.
_WHOLE = r"^[+-]?[0-9]+$"
_PATTERNS = {
    T.IntegerType: _WHOLE,
    T.LongType: _WHOLE,
    T.DateType: r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
    T.TimestampNTZType: r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?$",
    T.BooleanType: r"^(true|false)$",
}


def typed(cell: Column, field: T.StructField, table: str) -> Column:
    """The cell as the field's type; a value that doesn't fit fails the job that reads it."""
    kind = field.dataType
    if isinstance(kind, T.StringType):
        return cell.alias(field.name)
    if isinstance(kind, T.ArrayType):
        value = F.from_json(cell, kind)
    else:
        value = cell.try_cast(kind)
    fits = value.isNotNull()
    if isinstance(kind, T.DecimalType):
        fits &= cell.rlike(rf"^[+-]?[0-9]+([.][0-9]{{1,{kind.scale}}}0*)?$")
    elif type(kind) in _PATTERNS:
        fits &= cell.rlike(_PATTERNS[type(kind)])
    problem = F.raise_error(F.concat(F.lit(f"{table}.{field.name}: not a {kind.simpleString()}: "), cell))
    return F.when(cell.isNull() | fits, value).otherwise(problem.cast(kind)).alias(field.name)


def one_line_each(spark: SparkSession, path: str) -> bool:
    """Whether every record of the files fills one line, so that they can be read in splits.

    A record that goes on in the next line leaves a quote open, so its first line has an odd number
    of them.  Carriage returns, blank lines and byte order marks also mean something else line by line.
    """
    line = F.col("value")
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    unlike = (quotes % 2 == 1) | line.rlike("[\\r\ufeff]") | ~line.rlike("[^\\x00-\\x20]")
    return not spark.read.text(path, lineSep="\n").agg(F.bool_or(unlike)).first()[0]


def read_exports(
    spark: SparkSession, exports_dir: str, schemas: dict[str, T.StructType] | None = None, unbroken: Collection[str] = ()
) -> dict[str, DataFrame]:
    """Every table from ``<exports_dir>/<name>.csv``, its columns matched by header name.

    Spark splits the files of a table among tasks when no cell holds a line break, which is found
    out first; for tables named in ``unbroken`` it is taken as known.  Else each file is read by one task.
    """
    frames, problems = {}, []
    for name, declared in (schemas or RAW_TABLES).items():
        path = f"{exports_dir.rstrip('/')}/{name}.csv"
        if not found_paths(spark, path):
            problems.append(f"{name}: missing at {path}")
            continue
        whole = name not in unbroken and not one_line_each(spark, path)
        cells = spark.read.options(**CSV_FORMAT, multiLine=whole, enforceSchema=False, mode="FAILFAST", nullValue=_NO_CELL, emptyValue="").csv(path)
        missing = [f.name for f in declared if f.name not in cells.columns]
        problems += [f"{name}.{column}: missing column" for column in missing]
        if not missing:
            frames[name] = cells.select(*[typed(F.col(f.name), f, name) for f in declared])
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return frames


def _null_cells(schema: T.StructType) -> Column:
    return F.coalesce(F.sum(reduce(Column.__add__, [F.col(f.name).isNull().cast("bigint") for f in schema])), F.lit(0))


def _text_characters(schema: T.StructType) -> Column:
    texts = [F.coalesce(F.length(f.name), F.lit(0)).cast("bigint") for f in schema if isinstance(f.dataType, T.StringType)]
    return F.coalesce(F.sum(reduce(Column.__add__, texts, F.lit(0))), F.lit(0))


def load_csv_exports(spark: SparkSession, exports_dir: str, target_dir: str | None = None, unbroken: Collection[str] = ()) -> DataFrame:
    """Store typed copies of all exported tables, or none, and return rows, null cells and characters per table.

    Naming tables without line breaks inside cells in ``unbroken`` saves a pass over their files (see ``read_exports``).
    """
    figures = {"row_count": F.count(F.lit(1)), "null_cells": _null_cells, "text_characters": _text_characters}
    return store_copies(spark, read_exports(spark, exports_dir, unbroken=unbroken), target_dir or output_path(spark, "exports"), figures)

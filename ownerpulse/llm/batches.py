"""Arrow batches of a text column as bytes, for operators that work on whole texts in Python."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def map_texts(
    df: DataFrame,
    text_col: str,
    make: Callable[[], Callable[[bytes | None], tuple]],
    fields: str,
) -> DataFrame:
    """Replace the text by columns computed from it; other columns stay unless they have a new column's name.

    ``make`` is called once per task and returns the function of one text (None
    for null), which gives one value per column of ``fields`` (a DDL string).
    """
    added = df.sparkSession.createDataFrame([], fields).schema
    kept = [c for c in df.columns if c != text_col and c not in added.names]
    schema = df.select(*kept).schema
    for field in added:
        schema = schema.add(field)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        types = to_arrow_schema(added).types
        of_text = make()
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text_col)).cast(pa.large_binary())
            rows = [of_text(t.as_py()) for t in texts]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types]
            old = [batch.column(batch.schema.get_field_index(c)) for c in kept]
            yield pa.RecordBatch.from_arrays(old + columns, names=kept + added.names)
        pa.default_memory_pool().release_unused()  # workers live on after a task

    return df.select(*kept, text_col).mapInArrow(run, schema)

"""Columns computed from whole texts in Arrow batches, beside everything a table already holds."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ROWS_AT_ONCE = 256


def with_text_columns(df: DataFrame, text_col: str, added: str, make: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """``df`` with the columns of the DDL string ``added``; ``make`` gets up to ROWS_AT_ONCE texts and returns them.

    Existing columns keep their names, whatever they are; added ones must have names of their own.
    """
    new = StructType.fromDDL(added)
    inner = df.select(F.col(text_col).cast("string").alias("text"), F.struct(*(df[f"`{c}`"].alias(f"c{n}") for n, c in enumerate(df.columns))).alias("row"))
    names = ["row", *new.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                yield pa.RecordBatch.from_arrays([part.column(1), *make(part.column(0))], names)

    schema = StructType([inner.schema["row"], *new.fields])
    made = inner.mapInArrow(run, schema)
    return made.select(*(F.col(f"row.c{n}").alias(c) for n, c in enumerate(df.columns)), *new.names)

"""Cells: each landed column is ``struct<value, deletion_ts, set>``.

A cell has three states: not written (null struct), written as null (struct
with a null value) and written with a value.  A cell also counts as not
written when its ``set`` flag is explicitly false.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, BooleanType, StructField, StructType


def cell_type(value_type: DataType) -> StructType:
    return StructType([
        StructField("value", value_type),
        StructField("deletion_ts", LongType()),
        StructField("set", BooleanType()),
    ])


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cell_written(c: str | Column) -> Column:
    """True when the event wrote this cell (its value may still be null)."""
    cell = _c(c)
    return cell.isNotNull() & F.coalesce(cell.getField("set"), F.lit(True))


def cell_value(c: str | Column) -> Column:
    """The cell's value; null when unwritten or written as null."""
    return _c(c).getField("value")


def unwrap_cells(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace each cell column with its value, keeping the column name."""
    cells = set(columns) if columns is not None else {
        f.name for f in df.schema.fields
        if isinstance(f.dataType, StructType) and "value" in f.dataType.fieldNames()
    }
    return df.select(*[cell_value(f).alias(f) if f in cells else F.col(f) for f in df.columns])

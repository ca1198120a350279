"""Projections and filters: staging models, renames, flattening."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changelake.functions.cells import cell_value
from changelake.functions.time import format_epoch

def stage_changes(log: DataFrame, columns: Sequence[str], tz: str = "Europe/Stockholm",
                  ts: str = "__source_ts_ms") -> DataFrame:
    """Staging model of a change log: one row per landed row, no filter or dedup.

    Each listed cell becomes its value, ``__op``/``__table`` are renamed to
    ``source_operation``/``source_table`` and the write time becomes
    ``source_timestamp``: whole seconds as wall-clock time in ``tz``.
    """
    return log.select(*[cell_value(c).alias(c) for c in columns],
                      F.col("__op").alias("source_operation"),
                      F.col("__table").alias("source_table"),
                      format_epoch(F.col(ts), tz).alias("source_timestamp"))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    return df.withColumnsRenamed(dict(mapping))


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows where ``column`` equals ``value`` (a typed literal, never a cast of the column)."""
    return df.where(F.col(column) == F.lit(value))


def filter_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    cond: Column = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def expand_struct(df: DataFrame, column: str) -> DataFrame:
    """Promote a struct's fields to columns and drop everything else."""
    return df.select(f"{column}.*")


def extract_field(df: DataFrame, field: str) -> DataFrame:
    """Replace each record by one of its fields."""
    return df.select(F.col(field))


def flatten_structs(df: DataFrame, delimiter: str = "_") -> DataFrame:
    """Flatten nested structs into ``parent<delimiter>child`` columns.

    A null struct gives nulls in all its flattened columns.  Raises
    ``ValueError`` when two output names would collide instead of silently
    overwriting one of them.
    """
    out: list[tuple[str, Column]] = []

    def walk(prefix: str, col: Column, dtype) -> None:
        if isinstance(dtype, StructType):
            for f in dtype.fields:
                walk(f"{prefix}{delimiter}{f.name}", col.getField(f.name), f.dataType)
        else:
            out.append((prefix, col))

    for f in df.schema.fields:
        if isinstance(f.dataType, StructType):
            for sub in f.dataType.fields:
                walk(f"{f.name}{delimiter}{sub.name}", F.col(f.name).getField(sub.name), sub.dataType)
        else:
            out.append((f.name, F.col(f.name)))
    seen: set[str] = set()
    for name, _ in out:
        if name in seen:
            raise ValueError(f"flattening gives two columns named {name!r}")
        seen.add(name)
    return df.select(*[c.alias(n) for n, c in out])


def unwrap_envelope(df: DataFrame, after: str = "after", deletes: str = "keep",
                    op: str = "__op", delete_op: str = "d") -> DataFrame:
    """Replace the envelope by its new row image (``after.*``), keeping the
    metadata columns already added.  ``deletes="drop"`` removes delete events."""
    meta = [c for c in df.columns if c.startswith("__")]
    out = df.select(f"{after}.*", *meta)
    if deletes == "drop" and op in out.columns:
        out = out.where(F.col(op) != F.lit(delete_op))
    return out


def add_change_metadata(df: DataFrame, fields: Mapping[str, str] | None = None) -> DataFrame:
    """Copy envelope fields to ``__``-prefixed columns (before unwrapping)."""
    fields = fields or {"__op": "op", "__table": "source.table", "__source_ts_ms": "source.ts_ms"}
    return df.select("*", *[F.col(src).alias(dst) for dst, src in fields.items()])

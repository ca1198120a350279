"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changelake.session import new_run_dir
from changelake.sources.tables import read_table


SLICE_ROWS = 1000
# What this Python worker keeps from task to task, and the module whose tasks it serves.
_KEPT: dict[str, object] = {}
_SERVED = [""]


def serve(module: str) -> None:
    """Drop what the worker kept for the tasks of another module, so that the memory of one operator isn't lost to the next."""
    if _SERVED[0] != module:
        _KEPT.clear()
        _SERVED[0] = module


def kept_in_worker(name: str, make: Callable[[], object]) -> object:
    """``make()``, called once and kept for all tasks of the same module in this Python worker."""
    if name not in _KEPT:
        _KEPT[name] = make()
    return _KEPT[name]


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    This cuts the lineage (a lost executor costs no recomputation) and gives
    the planner the real size of the table for the joins that follow.
    """
    path = f"{new_run_dir(df.sparkSession, 'corpus')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def packed_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id`` (long), ``text`` (null becomes empty) and the other input columns as ``row``.

    Operators work on these three columns only, so columns of the input can
    carry any name.
    """
    return docs.select(F.col(f"`{id_col}`").cast("long").alias("id"),
                       F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"),
                       F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("row"))


def unpacked_rows(df: DataFrame, columns: list[str], text_col: str, text: str) -> DataFrame:
    """The input's ``columns`` again, with ``text`` as their text and its length as their ``n_chars``."""
    new = {text_col: F.col(text), "n_chars": F.length(text).cast("long")}
    return df.select(*[(new[c] if c in new else F.col(f"row.`{c}`")).alias(c) for c in columns])


def with_fields(df: DataFrame, columns: list[str], extra: str) -> StructType:
    """The schema of ``columns`` of ``df`` followed by the ``extra`` fields (DDL)."""
    return StructType([df.schema[c] for c in columns] + StructType.fromDDL(extra).fields)


def map_batches(df: DataFrame, schema: str | StructType, make: Callable[[], Callable[[pa.RecordBatch], dict | None]]) -> DataFrame:
    """Run ``make()`` once per task and the function it returns on slices of each Arrow batch.

    The function returns a dict of columns, or None for no rows.  Slices bound
    the memory that a function's Python values take.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        serve(make.__module__)
        each = make()
        for part in (batch.slice(k, SLICE_ROWS) for batch in batches for k in range(0, batch.num_rows, SLICE_ROWS)):
            out = each(part)
            if out is not None:
                yield pa.RecordBatch.from_arrays(
                    [c if isinstance(c, (pa.Array, pa.ChunkedArray)) else pa.array(c) for c in (out[n] for n in names)],
                    names=names)

    return df.mapInArrow(run, schema)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: spreads every input bit over the whole word."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def join_small(rows: DataFrame, table: DataFrame, key: str, payload: list[str], how: str = "left",
               limit: int = 64 << 20) -> DataFrame:
    """Join a written ``table`` to wide rows: broadcast if its binary ``payload`` is under ``limit`` bytes, else shuffled."""
    size = table.agg(F.count("*") * 64 + sum(F.coalesce(F.sum(F.octet_length(c)), F.lit(0)) for c in payload)).first()[0]
    return rows.join(F.broadcast(table) if size < limit else table, key, how)

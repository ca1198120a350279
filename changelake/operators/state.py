"""Keyed mutations and table state rebuilt from change logs.

A change log has one row per event: a key cell, one cell per other column,
the operation (``i``/``u``/``d``) and an order given by
``(__source_ts_ms, __seq)``.  Repeated rows (same ``__seq``) are one event;
every aggregate here is idempotent, so repeats need no separate pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changelake.functions.cells import cell_value, cell_written
from changelake.operators.scan import HOUR_MS, Running, crowded_slots, key_slot, running, time_bucket

TS, SEQ, OP = "__source_ts_ms", "__seq", "__op"
LONG_MIN = -(1 << 63)
LONG_MAX = (1 << 63) - 1


def cell_columns(log: DataFrame, key: str) -> list[str]:
    """Cell columns of a log other than the key, in schema order."""
    return [f.name for f in log.schema.fields
            if f.name != key and isinstance(f.dataType, StructType) and "value" in f.dataType.fieldNames()]


def position(ts: str | Column = TS, seq: str | Column = SEQ) -> Column:
    """Event position, ordered by time then landing sequence."""
    t = F.col(ts) if isinstance(ts, str) else ts
    s = F.col(seq) if isinstance(seq, str) else seq
    return F.struct(t.alias("t"), s.alias("s"))


def stamped_cell(c: str, ts: str = TS, seq: str = SEQ) -> Column:
    """The cell's value stamped with its event position; null when not written."""
    return F.when(cell_written(c), F.struct(F.col(ts).alias("t"), F.col(seq).alias("s"),
                                            cell_value(c).alias("v")))


def _pos_of(stamped: Column) -> Column:
    return F.struct(stamped.getField("t").alias("t"), stamped.getField("s").alias("s"))


def after_delete(stamped: Column, delete_pos: Column) -> Column:
    """Value of a stamped cell unless an equal-or-later delete hides it."""
    return F.when(delete_pos.isNull() | (_pos_of(stamped) > delete_pos), stamped.getField("v"))


def state_summary(log: DataFrame, key: str, columns: Sequence[str], delete_op: str = "d",
                  op_col: str = OP, ts: str = TS, seq: str = SEQ,
                  extra: Mapping[str, Column] | None = None) -> DataFrame:
    """Per key: newest event position, newest delete position and each
    column's newest written cell stamped with its position.

    Summaries are mergeable: the summary of two logs is the per-key ``max``
    of their summaries, which is what incremental upkeep of state relies on.
    """
    pos = position(ts, seq)
    aggs = [F.max(pos).alias("__last"),
            F.max(F.when(F.col(op_col) == F.lit(delete_op), pos)).alias("__del")]
    aggs += [F.max(stamped_cell(c, ts, seq)).alias(c) for c in columns]
    aggs += [agg.alias(name) for name, agg in (extra or {}).items()]
    return log.groupBy(cell_value(key).alias(key)).agg(*aggs)


def fold_summaries(summaries: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Per-key merge of any number of state summary rows (order-free, idempotent)."""
    return summaries.groupBy(key).agg(F.max("__last").alias("__last"), F.max("__del").alias("__del"),
                                      *[F.max(c).alias(c) for c in columns])


def merge_summaries(a: DataFrame, b: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Per-key merge of two state summaries."""
    return fold_summaries(a.unionByName(b), key, columns)


def summary_to_table(summary: DataFrame, key: str, columns: Sequence[str],
                     extra: Sequence[str] = ()) -> DataFrame:
    """Live keys of a summary with each column's value after the last delete."""
    live = summary.where(F.col("__del").isNull() | (F.col("__last") > F.col("__del")))
    return live.select(key, *[after_delete(F.col(c), F.col("__del")).alias(c) for c in columns], *extra)


def current_state(log: DataFrame, key: str, columns: Sequence[str] | None = None,
                  delete_op: str = "d", op_col: str = OP, ts: str = TS, seq: str = SEQ,
                  extra: Mapping[str, Column] | None = None) -> DataFrame:
    """Rebuild a table from its change log, cell by cell.

    Per key: D is the last delete; the key is live when an event follows D;
    each column holds the newest written cell after D (a written null clears
    it, an unwritten cell never does).  One grouped aggregate: the newest
    written cell overall is the newest after D exactly when it follows D.
    Partial aggregation runs before the shuffle, so a hot key costs one row
    per map task, not all of its events in one task.  ``extra`` adds more
    per-key aggregates (over all of the key's events) in the same pass.
    """
    cols = list(columns) if columns is not None else cell_columns(log, key)
    summary = state_summary(log, key, cols, delete_op, op_col, ts, seq, extra)
    return summary_to_table(summary, key, cols, list(extra or {}))


def state_as_of(log: DataFrame, key: str, as_of_ms: int, columns: Sequence[str] | None = None,
                **kw) -> DataFrame:
    """The table as it stood at ``as_of_ms``: events written later are ignored."""
    return current_state(log.where(F.col(kw.get("ts", TS)) <= F.lit(as_of_ms)), key, columns, **kw)


def upsert_latest(log: DataFrame, key: str, columns: Sequence[str] | None = None,
                  op_col: str = OP, ts: str = TS, seq: str = SEQ) -> DataFrame:
    """Keep each key's newest event whole (deletes included), as a row upsert would.

    Columns not written by that event are null: whole-row upsert loses the
    untouched columns of partial updates.  ``op`` and ``source_ts_ms`` tell
    which event won.
    """
    cols = list(columns) if columns is not None else cell_columns(log, key)
    newest = F.max(F.struct(F.col(ts).alias("t"), F.col(seq).alias("s"), F.col(op_col).alias("op"),
                            *[cell_value(c).alias(c) for c in cols])).alias("__n")
    g = log.groupBy(cell_value(key).alias(key)).agg(newest)
    return g.select(key, *[F.col(f"__n.{c}").alias(c) for c in cols],
                    F.col("__n.op").alias("op"), F.col("__n.t").alias("source_ts_ms"))


def apply_changes(log: DataFrame, key: str, columns: Sequence[str] | None = None,
                  target: DataFrame | None = None, delete_op: str = "d", **kw) -> DataFrame:
    """Whole-row change apply (merge by key): the newest event per key inserts
    or replaces the row, or deletes it when its operation is a delete.

    ``target`` is an existing plain table (key plus columns) merged first, as
    if its rows were inserts older than every event.
    """
    cols = list(columns) if columns is not None else cell_columns(log, key)
    if target is not None:
        log = log.select(key, *cols, kw.get("op_col", OP), kw.get("ts", TS), kw.get("seq", SEQ)).unionByName(
            target.select(
                *[F.struct(F.col(c).alias("value"), F.lit(None).cast("long").alias("deletion_ts"),
                           F.lit(True).alias("set")).alias(c) for c in [key, *cols]],
                F.lit("i").alias(kw.get("op_col", OP)),
                F.lit(LONG_MIN).alias(kw.get("ts", TS)),
                F.lit(LONG_MIN).alias(kw.get("seq", SEQ))))
    latest = upsert_latest(log, key, cols, **kw)
    return latest.where(F.col("op") != F.lit(delete_op)).select(key, *cols)


def _same_key(keys: Sequence[str]) -> Column:
    """Whether the rows ``t`` and ``w`` have the same key; null is a key like any other."""
    return reduce(lambda a, b: a & b, [F.col(f"t.{k}").eqNullSafe(F.col(f"w.{k}")) for k in keys])


def insert_rows(table: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add rows; a row whose key exists replaces the stored one."""
    return delete_keys(table, rows, keys).unionByName(rows.select(*table.columns))


def update_columns(table: DataFrame, patch: DataFrame, keys: Sequence[str], create: bool = False) -> DataFrame:
    """Set the patch's columns on rows whose key matches.

    A patch column that holds cells sets the value of a written cell and leaves
    the column where the cell wasn't written.  With ``create``, a key without a
    row gets one, with null in the columns that the patch doesn't set.
    """
    cells = {f.name for f in patch.schema.fields if isinstance(f.dataType, StructType) and f.dataType != table.schema[f.name].dataType}
    found = F.coalesce(F.col("w.__hit"), F.lit(False))

    def new(c: str) -> Column:
        if c not in patch.columns:
            return F.col(f"t.{c}")
        if c in keys:
            return F.when(found, F.col(f"w.{c}")).otherwise(F.col(f"t.{c}"))
        cell = F.col(f"w.{c}")
        return F.when(found & cell_written(cell), cell_value(cell)).otherwise(F.col(f"t.{c}")) if c in cells \
            else F.when(found, cell).otherwise(F.col(f"t.{c}"))

    joined = table.alias("t").join(patch.withColumn("__hit", F.lit(True)).alias("w"), _same_key(keys), "full" if create else "left")
    return joined.select(*[new(c).alias(c) for c in table.columns])


def delete_keys(table: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove rows by key, with no cascade to other tables."""
    return table.alias("t").join(keys_df.select(*keys).alias("w"), _same_key(keys), "left_anti")


def apply_writes(table: DataFrame, writes: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Write a batch of events to a table by key.

    ``writes`` is the batch's :func:`state_summary`.  Keys deleted in the batch
    lose their row, and get a new one if they were written again.  The others'
    written columns are set, in a new row if they have none.
    """
    replaced = writes.where(F.col("__del").isNotNull())
    patch = writes.where(F.col("__del").isNull()).select(
        key, *[F.when(F.col(c).isNotNull(), F.struct(F.col(f"{c}.v").alias("value"), F.lit(True).alias("set"))).alias(c) for c in columns])
    kept = delete_keys(table, replaced, [key])
    return update_columns(kept.unionByName(summary_to_table(replaced, key, columns)), patch, [key], create=True)


def point_rows(points: DataFrame, point_id: str, point_ts: str, targets: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per point and ``(tag, key column)``; only the first of a point carries its columns, the others its id."""
    keys = F.array(*[F.struct(F.lit(tag).alias("tbl"), F.col(key).cast("string").alias("key")) for tag, key in targets])
    rows = points.select(F.explode(keys).alias("__x"), F.col(point_ts).alias("__t"), F.col(point_id).alias("__pid"),
                         F.struct(*[F.col(c) for c in points.columns]).alias("__point"))
    return rows.select(F.col("__x.tbl").alias("__tbl"), F.col("__x.key").alias("__key"), "__t", "__pid",
                       F.when(F.col("__x.tbl") == F.lit(targets[0][0]), F.col("__point")).alias("__point"))


def lookup_as_of(points: DataFrame, point_id: str, point_ts: str,
                 lookups: Sequence[tuple[str, DataFrame, str, Sequence[str], str]],
                 bucket_ms: int = HOUR_MS, op_col: str = OP, delete_op: str = "d",
                 ts: str = TS, seq: str = SEQ) -> DataFrame:
    """As-of lookups of several change logs at once.

    ``lookups`` holds ``(tag, log, log_key, columns, point_key)``: for every
    point, the cell-level state of ``log`` for key ``points[point_key]`` as it
    stood at ``points[point_ts]`` (events written later are ignored).  All
    logs and all points share one timeline keyed by ``(tag, key)``: each
    point contributes one row per lookup (an ``explode``, so ``points`` is
    read once) that sorts after every event of the same millisecond, and one
    running scan carries the newest delete and written cells forward.  Only
    keys with very many rows are cut into buckets; to find them, the keys of
    the logs and of ``points`` are counted first, so ``points`` should be a
    table rather than a long computation.  Returns ``points`` with one column
    per looked-up cell, null when the key is not live at that moment.
    """
    cell_types: dict = {}
    for _, log, _, cols, _ in lookups:
        for f in log.schema.fields:
            if f.name in cols:
                cell_types[f.name] = f.dataType
    kinds = {c: t["value"].dataType for c, t in cell_types.items()}
    all_cols = list(cell_types)
    row_type = points.schema
    frames = []
    for tag, log, key, cols, _ in lookups:
        frames.append(log.where(cell_value(key).isNotNull()).select(
            F.lit(tag).alias("__tbl"), cell_value(key).cast("string").alias("__key"),
            F.col(ts).alias("__t"), F.col(seq).alias("__s"), F.col(op_col).alias("__op"),
            *[(F.col(c) if c in cols else F.lit(None).cast(cell_types[c])).alias(c) for c in all_cols],
            F.lit(None).cast(row_type[point_id].dataType).alias("__pid"), F.lit(None).cast(row_type).alias("__point")))
    frames.append(point_rows(points, point_id, point_ts, [(tag, pk) for tag, _, _, _, pk in lookups]).select(
        "__tbl", "__key", "__t", F.lit(LONG_MAX).alias("__s"), F.lit(None).cast("string").alias("__op"),
        *[F.lit(None).cast(cell_types[c]).alias(c) for c in all_cols], "__pid", "__point"))
    u = frames[0]
    for f in frames[1:]:
        u = u.unionByName(f)
    is_event = F.col("__op").isNotNull()
    specs = [Running("__last", F.when(is_event, F.struct(F.col("__t").alias("t"), F.col("__s").alias("s"),
                                                        (F.col("__op") == F.lit(delete_op)).alias("d")))),
             Running("__del", F.when(F.col("__op") == F.lit(delete_op),
                                     F.struct(F.col("__t").alias("t"), F.col("__s").alias("s"))))]
    specs += [Running(f"__w_{c}", stamped_cell(c, "__t", "__s")) for c in all_cols]
    keys = ["__tbl", "__key"]
    r = running(u, keys, [F.col("__t"), F.col("__s")], time_bucket(F.col("__t"), bucket_ms), specs,
                cut=key_slot(*keys).isin(crowded_slots(u, keys)))
    live = F.col("__last").isNotNull() & ~F.col("__last.d")
    owner = {c: tag for tag, _, _, cols, _ in lookups for c in cols}
    found = r.where(~is_event).select(
        "__pid", "__point",
        *[F.when(live & (F.col("__tbl") == F.lit(owner[c])), after_delete(F.col(f"__w_{c}"), F.col("__del")))
          .cast(kinds[c]).alias(c) for c in all_cols])
    per_point = found.groupBy("__pid").agg(
        F.max("__point").alias("__point"), *[F.max(c).alias(c) for c in all_cols])
    return per_point.select(*[F.col(f"__point.{c}").alias(c) for c in points.columns], *all_cols)


def all_equal(pairs: Sequence[tuple[Column, Column]]) -> Column:
    """Null-safe equality of every pair."""
    return reduce(lambda a, b: a & b, [x.eqNullSafe(y) for x, y in pairs], F.lit(True))

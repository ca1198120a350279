"""Histories and timelines derived from change logs.

All per-key ordered logic runs through :func:`changelake.operators.scan.running`
so that a key holding a large share of the log is split by time bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changelake.functions.cells import cell_value, cell_written
from changelake.operators.scan import HOUR_MS, Running, running, time_bucket
from changelake.operators.state import OP, SEQ, TS, after_delete, all_equal, stamped_cell, state_summary
from changelake.session import new_run_dir
from changelake.sinks.tables import materialize_table


def _order():
    return [F.col(TS), F.col(SEQ)]


def state_versions(log: DataFrame, key: str, columns: Sequence[str], delete_op: str = "d",
                   bucket_ms: int = HOUR_MS) -> DataFrame:
    """Type-2 versions of each key's cell-level state.

    The state after event n is the cell-level current state of events 1..n.
    A version is a maximal run of events after which the key is live with the
    same values; it starts at the first event of the run and ends at the next
    event that changes the state (a write of different values or a delete).
    Returns ``key, version, <columns>, valid_from_ms, valid_to_ms, is_current``.
    """
    k = "__key"
    ev = log.select(cell_value(key).alias(k), TS, SEQ, OP, *columns)
    is_del = F.col(OP) == F.lit(delete_op)
    last = F.struct(F.col(TS).alias("t"), F.col(SEQ).alias("s"), is_del.alias("d"))
    dpos = F.when(is_del, F.struct(F.col(TS).alias("t"), F.col(SEQ).alias("s")))
    specs = []
    for frame in ("upto", "before"):
        specs += [Running(f"__last_{frame}", last, "max", frame), Running(f"__del_{frame}", dpos, "max", frame)]
        specs += [Running(f"__w_{c}_{frame}", stamped_cell(c), "max", frame) for c in columns]
    r = running(ev, [k], _order(), time_bucket(F.col(TS), bucket_ms), specs)

    def state(frame: str):
        live = F.col(f"__last_{frame}").isNotNull() & ~F.col(f"__last_{frame}.d")
        vals = [F.when(live, after_delete(F.col(f"__w_{c}_{frame}"), F.col(f"__del_{frame}"))) for c in columns]
        return live, vals

    live_now, vals_now = state("upto")
    live_before, vals_before = state("before")
    same = (live_now == live_before) & (~live_now | all_equal(list(zip(vals_now, vals_before))))
    changes = r.select(k, TS, SEQ, live_now.alias("__live"),
                       *[v.alias(c) for v, c in zip(vals_now, columns)]).where(~same)
    # The second scan reads its rows twice: written once, they cost no second pass over the log.
    changes = materialize_table(changes, new_run_dir(log.sparkSession, "state_changes"))
    specs2 = [Running("__version", F.when(F.col("__live"), F.lit(1)).otherwise(F.lit(0)), "sum", "upto"),
              Running("__next", F.struct(F.col(TS).alias("t"), F.col(SEQ).alias("s")), "min", "after")]
    r2 = running(changes, [k], _order(), time_bucket(F.col(TS), bucket_ms), specs2)
    return r2.where(F.col("__live")).select(
        F.col(k).alias(key), F.col("__version").cast("int").alias("version"), *columns,
        F.col(TS).alias("valid_from_ms"), F.col("__next.t").alias("valid_to_ms"),
        F.col("__next").isNull().alias("is_current"))


def write_effects(log: DataFrame, key: str, columns: Sequence[str], delete_op: str = "d",
                  bucket_ms: int = HOUR_MS, keep: Sequence[str] = ()) -> DataFrame:
    """What each distinct event did to its key's row when all are applied in order.

    Returns ``op``, ``effect`` (``created``, ``changed`` if a column got another
    value, ``deleted`` or ``none``), ``key_known`` (whether the key had an earlier
    event), ``source_ts_ms`` and the log's columns named in ``keep``.
    """
    ev = log.select(cell_value(key).alias("__key"), TS, SEQ, OP, *columns, *keep).distinct()
    is_del = F.col(OP) == F.lit(delete_op)
    at = [F.col(TS).alias("t"), F.col(SEQ).alias("s")]
    r = running(ev, ["__key"], _order(), time_bucket(F.col(TS), bucket_ms), [
        Running("__last", F.struct(*at, is_del.alias("d")), "max", "before"),
        Running("__deleted", F.when(is_del, F.struct(*at)), "max", "before"),
        *[Running(f"__w_{c}", stamped_cell(c), "max", "before") for c in columns]])
    live = F.col("__last").isNotNull() & ~F.col("__last.d")
    same = all_equal([(F.when(cell_written(c), cell_value(c)).otherwise(before), before)
                      for c in columns for before in [after_delete(F.col(f"__w_{c}"), F.col("__deleted"))]])
    effect = F.when(is_del, F.when(live, "deleted").otherwise("none")).when(~live, "created").when(~same, "changed").otherwise("none")
    return r.select(F.col(OP).alias("op"), effect.alias("effect"), F.col("__last").isNotNull().alias("key_known"),
                    F.col(TS).alias("source_ts_ms"), *keep)


def erase_deleted(log: DataFrame, key: str, columns: Sequence[str], delete_op: str = "d",
                  bucket_ms: int = HOUR_MS) -> DataFrame:
    """The distinct events of a log without the values of ``columns`` written before a key's last delete.

    An event up to that delete keeps its cells but loses their values, also if
    it arrived later.  Events after it, and all other columns, stay as they are.
    """
    is_del = F.col(OP) == F.lit(delete_op)
    ev = log.distinct().withColumn("__key", cell_value(key))
    r = running(ev, ["__key"], _order(), time_bucket(F.col(TS), bucket_ms), [Running("__deleted", F.when(is_del, 1), "max", "after")])
    gone = is_del | F.col("__deleted").isNotNull()
    none = lambda c: F.lit(None).cast(log.schema[c].dataType["value"].dataType)
    return r.select(*[F.when(gone, F.col(c).withField("value", none(c))).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
                      for c in log.columns])


def compact_log(log: DataFrame, key: str, columns: Sequence[str], cutoff_ms: int, delete_op: str = "d") -> DataFrame:
    """The distinct events of a log that matter for the state of its table at ``cutoff_ms`` or later.

    Of a key's events up to then these are the newest, the last delete and each
    column's newest write after it.  They hide or lose to whatever arrives
    later exactly as the whole log would.  Finding them takes one grouped pass,
    and the events themselves are joined by their sequence number, so a key
    that holds much of the log loads no single task.
    """
    old = F.col(TS) <= F.lit(cutoff_ms)
    summary = state_summary(log.where(old), key, columns, delete_op)
    deleted = F.col("__del")
    writes = [F.when(deleted.isNull() | (F.struct(F.col(f"{c}.t"), F.col(f"{c}.s")) > deleted), F.col(f"{c}.s")) for c in columns]
    needed = summary.select(F.explode(F.array_compact(F.array_distinct(F.array("__last.s", "__del.s", *writes)))).alias(SEQ))
    return log.where(~old).unionByName(log.where(old).join(needed, SEQ, "left_semi")).distinct()


def late_events(log: DataFrame, key: str, seq_bucket: int = 1_000_000) -> DataFrame:
    """Events that arrived (by ``__seq``) after a newer write to the same key.

    ``newer_ts_ms`` is the greatest write time among earlier arrivals of the
    key and ``lateness_ms`` how far behind it the late event is.
    """
    ev = log.select(cell_value(key).alias(key), TS, SEQ)
    r = running(ev, [key], [F.col(SEQ)], F.floor(F.col(SEQ) / F.lit(seq_bucket)).cast("long"),
                [Running("__newer", F.col(TS), "max", "before")])
    late = r.where(F.col("__newer") > F.col(TS))
    return late.select(F.col(SEQ).alias("seq"), key, F.col(TS).alias("source_ts_ms"),
                       F.col("__newer").alias("newer_ts_ms"),
                       (F.col("__newer") - F.col(TS)).alias("lateness_ms")).distinct()


def change_sessions(log: DataFrame, key: str, gap_ms: int = 1_800_000,
                    bucket_ms: int = HOUR_MS) -> DataFrame:
    """Bursts of changes per key: a new session starts after more than
    ``gap_ms`` of quiet.  One row per session with its first and last event
    time, distinct event count and the sorted distinct operations."""
    ev = log.select(cell_value(key).alias(key), TS, SEQ, OP)
    b = time_bucket(F.col(TS), bucket_ms)
    r = running(ev, [key], _order(), b, [Running("__prev", F.col(TS), "max", "before")], keep_partitioning=True)
    # Repeats share (time, seq), so they sit next to each other in the scan's
    # sorted (key, bucket) partitions: a lag marks them without another shuffle,
    # and the event count stays a plain partial aggregate even for a hot key.
    in_bucket = Window.partitionBy("__kk", "__bucket").orderBy(*_order())
    r = r.withColumn("__repeat", F.coalesce(F.lag(SEQ).over(in_bucket) == F.col(SEQ), F.lit(False)))
    starts = r.withColumn("__start", F.col("__prev").isNull() | (F.col(TS) - F.col("__prev") > F.lit(gap_ms)))
    starts = materialize_table(starts.select(key, TS, SEQ, OP, "__repeat", "__start"), new_run_dir(log.sparkSession, "sessions"))
    r2 = running(starts, [key], _order(), b,
                 [Running("__session", F.when(F.col("__start"), F.col(TS)), "max", "upto")])
    return r2.groupBy(key, F.col("__session").alias("session_start_ms")).agg(
        F.max(TS).alias("session_end_ms"),
        F.count_if(~F.col("__repeat")).alias("events"),
        F.sort_array(F.collect_set(OP)).alias("ops"))


def churned_keys(log: DataFrame, key: str, delete_op: str = "d") -> DataFrame:
    """Keys whose newest event is a delete, with first and delete times."""
    ev = log.select(cell_value(key).alias(key), TS, SEQ, OP).distinct()
    g = ev.groupBy(key).agg(
        F.max(F.struct(F.col(TS).alias("t"), F.col(SEQ).alias("s"), F.col(OP).alias("op"))).alias("__last"),
        F.min(TS).alias("first_ts_ms"),
        F.count(F.lit(1)).alias("events"))
    return g.where(F.col("__last.op") == F.lit(delete_op)).select(
        key, "first_ts_ms", F.col("__last.t").alias("deleted_ts_ms"),
        (F.col("__last.t") - F.col("first_ts_ms")).alias("lifetime_ms"), "events")


def live_keys_daily(log: DataFrame, key: str, delete_op: str = "d") -> DataFrame:
    """Per UTC day from the first to the last day with an event: distinct
    events written that day and keys live at the day's last millisecond.

    Each key contributes +1/-1 only on days its liveness flips, so the daily
    total is a running sum over days; the per-key step reads at most one row
    per (key, day), which keeps hot keys small.
    """
    day = F.date_from_unix_date(F.floor(F.col(TS) / F.lit(86_400_000)).cast("int"))
    per_key_day = log.groupBy(cell_value(key).alias("__k"), day.alias("day")).agg(
        F.max(F.struct(F.col(TS), F.col(SEQ), (F.col(OP) != F.lit(delete_op)).alias("live"))).alias("__last"))
    wk = Window.partitionBy("__k").orderBy("day")
    flips = per_key_day.select(
        "day", (F.col("__last.live").cast("int")
                - F.coalesce(F.lag(F.col("__last.live").cast("int")).over(wk), F.lit(0))).alias("__delta"))
    delta = flips.groupBy("day").agg(F.sum("__delta").alias("__delta"))
    changes = log.select(day.alias("day"), SEQ).distinct().groupBy("day").agg(F.count(F.lit(1)).alias("changes"))
    bounds = changes.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    filled = days.join(changes, "day", "left").join(delta, "day", "left")
    # The day calendar has one row per day of the log's span: small and bounded.
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.select(
        "day", F.coalesce("changes", F.lit(0)).cast("long").alias("changes"),
        F.sum(F.coalesce("__delta", F.lit(0))).over(w).cast("long").alias("live_keys"))

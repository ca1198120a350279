"""Running aggregates per key that stay balanced when one key is hot.

A plain ``Window.partitionBy(key)`` sends every event of a key to one task.
Here each key's ordered events are cut into buckets (for example one hour of
event time).  Each bucket is summarised with a partial aggregate, the
summaries of earlier (or later) buckets are folded into a carry-in with a
small window over summaries, and the running aggregate inside a bucket is
computed by a window partitioned by ``(key, bucket)`` and combined with the
carry.  The result equals an unbucketed running aggregate as long as the
bucket is non-decreasing in the sort order.

Where a key has few events, most buckets hold one of them, and the summaries
are as many as the events.  ``crowded_slots`` finds the keys that need to be
cut at all.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
# Keys are counted by slots of their hash, so that a table of any size has a short list of counts.
SLOTS = 5000


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``how`` is max, min or sum; ``frame`` is
    ``upto`` (rows so far, this one included), ``before`` (earlier rows) or
    ``after`` (later rows)."""

    name: str
    expr: Column
    how: str = "max"
    frame: str = "upto"


_AGG = {"max": F.max, "min": F.min, "sum": F.sum}


def _combine(how: str, carry: Column, inner: Column) -> Column:
    if how == "max":
        return F.greatest(carry, inner)
    if how == "min":
        return F.least(carry, inner)
    return F.coalesce(carry, F.lit(0)) + F.coalesce(inner, F.lit(0))


def _frame(keys: Sequence[str], order: Sequence[Column], frame: str) -> WindowSpec:
    """The window of a frame.

    Later rows are the earlier ones of the reversed order: Spark extends a
    frame that starts at the first row by one row at a time, but aggregates
    one that ends at the last row anew for every row.
    """
    if frame not in ("upto", "before", "after"):
        raise ValueError(frame)
    w = Window.partitionBy(*keys).orderBy(*[c.desc() for c in order] if frame == "after" else order)
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow if frame == "upto" else -1)


def key_slot(*keys: str) -> Column:
    """The slot of a key, null keys included."""
    return F.pmod(F.xxhash64(*keys), F.lit(SLOTS)).cast("int")


def crowded_slots(df: DataFrame, keys: Sequence[str], least: int = 1000) -> list[int]:
    """Slots with more than ``least`` rows and over three times as many as the average slot.

    The keys of all others have less than a thousandth of the rows each, or
    ``least`` at most, which one task can take.
    """
    rows = {r.slot: r["count"] for r in df.groupBy(key_slot(*keys).alias("slot")).count().collect()}
    most = max(least, 3 * sum(rows.values()) / SLOTS)
    return sorted(slot for slot, n in rows.items() if n > most)


def running(df: DataFrame, keys: Sequence[str], order: Sequence[Column], bucket: Column,
            specs: Sequence[Running], keep_partitioning: bool = False, cut: Column | None = None) -> DataFrame:
    """Add one column per spec holding its running aggregate within each key.

    Plan shape: one exchange of the rows by ``(key, bucket)``; the in-bucket
    windows, the per-bucket totals and the join with the carries all reuse
    that partitioning.  Keys are wrapped in one struct so null keys group
    and join like any other value.  With ``keep_partitioning`` the key struct
    and bucket columns stay on the output, so a following window over the same
    keys and buckets reuses the partitioning instead of shuffling again.

    ``cut`` tells which keys are cut into buckets, by default all.  The rows of
    the others stay together, and nothing is summarised or joined for them.
    """
    kk, b = "__kk", "__bucket"
    cut = F.lit(True) if cut is None else cut
    d = df.withColumn(kk, F.struct(*[F.col(k) for k in keys])).withColumn(b, F.when(cut, bucket))
    for s in specs:
        d = d.withColumn(f"__in_{s.name}", s.expr)
    for s in specs:
        d = d.withColumn(f"__w_{s.name}", _AGG[s.how](f"__in_{s.name}").over(_frame([kk, b], order, s.frame)))
    totals = d.where(cut).groupBy(kk, b).agg(*[_AGG[s.how](f"__in_{s.name}").alias(f"__t_{s.name}") for s in specs])
    carry_cols = []
    for s in specs:
        other_buckets = _frame([kk], [F.col(b)], "after" if s.frame == "after" else "before")
        carry_cols.append(_AGG[s.how](f"__t_{s.name}").over(other_buckets).alias(f"__c_{s.name}"))
    carry = totals.select(kk, b, *carry_cols)
    out = d.join(carry, [kk, b], "left")
    for s in specs:
        out = out.withColumn(s.name, _combine(s.how, F.col(f"__c_{s.name}"), F.col(f"__w_{s.name}")))
    drop = ([] if keep_partitioning else [kk, b]) + [f"__{p}_{s.name}" for s in specs for p in ("in", "w", "c")]
    return out.drop(*drop)


def time_bucket(ts_ms: Column, bucket_ms: int = HOUR_MS) -> Column:
    return F.floor(ts_ms / F.lit(bucket_ms)).cast("long")

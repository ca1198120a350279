"""Change capture by comparing table versions, snapshots, merges and JSON encoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def snapshot_to_changes(df: DataFrame, ts_ms: int, op: str = "i") -> DataFrame:
    """Every existing row as an insert event, as a connector snapshot emits on
    each start (nothing is deduplicated against earlier snapshots)."""
    return df.select("*", F.lit(op).alias("op"), F.lit(ts_ms).cast("long").alias("source_ts_ms"),
                     F.lit(True).alias("snapshot"))


def capture_changes(old: DataFrame, new: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Net insert/update/delete events turning ``old`` into ``new``.

    A full outer join by key: only in ``new`` is an insert with its values,
    only in ``old`` a delete with null values, in both with any column
    different (null-safe, exact) an update with the new values and the
    sorted names of the changed columns.  Unchanged keys give no event.
    """
    o = old.select(*keys, F.struct(*columns).alias("__o"))
    n = new.select(*keys, F.struct(*columns).alias("__n"))
    j = o.join(n, list(keys), "full")
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"__o.{c}").eqNullSafe(F.col(f"__n.{c}")), F.lit(c)) for c in sorted(columns)]))
    op = (F.when(F.col("__o").isNull(), F.lit("i"))
          .when(F.col("__n").isNull(), F.lit("d"))
          .when(F.size(changed) > 0, F.lit("u")))
    out = j.select(*keys, op.alias("op"), *[F.col(f"__n.{c}").alias(c) for c in columns],
                   F.when(op == F.lit("u"), changed).otherwise(F.array().cast("array<string>"))
                   .alias("changed_columns"))
    return out.where(F.col("op").isNotNull())


def capture_between_versions(versions: DataFrame, version_col: str, keys: Sequence[str],
                             columns: Sequence[str]) -> DataFrame:
    """Events between each version and the previous one present, tagged with
    the newer version.  ``versions`` holds every version's full rows
    (repeats within a version are one row)."""
    rows = versions.select(version_col, *keys, *columns).distinct()
    # The version calendar (one row per version) is small by construction.
    from pyspark.sql import Window

    vs = rows.select(version_col).distinct()
    pairs = vs.select(F.col(version_col).alias("__new"),
                      F.lag(version_col).over(Window.orderBy(version_col)).alias("__old")).where(
        F.col("__old").isNotNull())
    new = rows.join(pairs, rows[version_col] == pairs["__new"]).select("__new", *keys, *columns)
    old = rows.join(pairs, rows[version_col] == pairs["__old"]).select("__new", *keys, *columns)
    ev = capture_changes(old, new, ["__new", *keys], columns)
    # Versions where nothing changed still need their partner pairs only for
    # the join above; the events carry the newer version.
    return ev.withColumnRenamed("__new", version_col)


def merge_changes(table: DataFrame, changes: DataFrame, keys: Sequence[str], columns: Sequence[str],
                  op: str = "op", delete_op: str = "d") -> DataFrame:
    """Merge events into a table by key: inserts and updates set the row,
    deletes remove it.  Applying the same events twice changes nothing."""
    kept = table.join(changes.select(*keys), list(keys), "left_anti")
    upserts = changes.where(F.col(op) != F.lit(delete_op)).select(*keys, *columns)
    return kept.select(*keys, *columns).unionByName(upserts)


def encode_json_changes(events: DataFrame, keys: Sequence[str], after: Sequence[str], topic: str | Column,
                        source: dict[str, Column], op: str = "op") -> DataFrame:
    """Events as JSON ``key`` and ``value`` messages addressed to ``topic``.

    Null fields are written as JSON null, never omitted, so a decoder gets
    back exactly the event's values.
    """
    opts = {"ignoreNullFields": "false"}
    key = F.to_json(F.struct(*[F.col(k) for k in keys]), opts)
    value = F.to_json(F.struct(
        F.col(op).alias("op"),
        F.struct(*[c.alias(n) for n, c in source.items()]).alias("source"),
        F.struct(*[F.col(c) for c in after]).alias("after")), opts)
    t = F.lit(topic) if isinstance(topic, str) else topic
    return events.select("*", t.alias("topic"), key.alias("key"), value.alias("value"))

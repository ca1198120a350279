"""Removal of lines that many documents share.

Two Bloom filters hold the line keys seen once and seen twice.  Only lines
that the second filter suspects are shuffled, as whole keys, to be counted
exactly.  The filters have a fixed size: with more lines they suspect more,
and the exact count then does more of the work, but the result is the same.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.llm.common import map_batches, mix, packed_rows, staged, with_fields

WHITE = " \t\n\r\x0b\x0c"
SEGMENTS = 16


def line_keys(text: str, min_chars: int) -> list[bytes | None]:
    """Each line's comparison key, or None for lines shorter than ``min_chars``."""
    keys = []
    for line in text.split("\n"):
        core = line.strip(WHITE)
        keys.append(core.encode().lower() if len(core) >= min_chars else None)
    return keys


def filter_slots(keys: list[bytes], bits: int) -> np.ndarray:
    """Two bit positions for each key, shape (2, n)."""
    h = np.fromiter((xxhash.xxh64_intdigest(k) for k in keys), np.uint64, len(keys))
    return np.stack([h, mix(h)]) & np.uint64(bits - 1)


def read_bits(bitmap: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bitmap[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1


def set_bits(bitmap: np.ndarray, slots: np.ndarray) -> None:
    np.bitwise_or.at(bitmap, (slots >> np.uint64(3)).ravel(),
                     np.uint8(1) << (slots & np.uint64(7)).astype(np.uint8).ravel())


def repeated_filter(rows: DataFrame, min_chars: int, filter_bytes: int) -> np.ndarray:
    """The twice-seen filter over all documents, ``filter_bytes`` long.

    Each task fills its own pair of filters and emits them in compressed
    segments; merging a segment keeps one pair in memory.  A key in two tasks
    has its bits in both once-seen filters, so their intersection joins the
    twice-seen one.
    """
    part = filter_bytes // SEGMENTS

    def build(batches):
        once, twice = np.zeros(filter_bytes, np.uint8), np.zeros(filter_bytes, np.uint8)
        for batch in batches:
            keys = [k for t in batch.column(0).to_pylist() for k in set(line_keys(t, min_chars)) - {None}]
            if not keys:
                continue
            slots = filter_slots(keys, filter_bytes * 8)
            seen = read_bits(once, slots).all(axis=0)
            _, first, count = np.unique(slots[0], return_index=True, return_counts=True)
            seen[first[count > 1]] = True
            set_bits(twice, slots[:, seen])
            set_bits(once, slots)
        for s in range(SEGMENTS):
            a, b = once[s * part:(s + 1) * part], twice[s * part:(s + 1) * part]
            if a.any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([s], pa.int32()), pa.array([zlib.compress(a, 1)]), pa.array([zlib.compress(b, 1)])],
                    names=["segment", "once", "twice"])

    def merge(batches):
        held: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for r in batch.to_pylist():
                a, b = (np.frombuffer(zlib.decompress(r[c]), np.uint8) for c in ("once", "twice"))
                once, twice = held.get(r["segment"], (np.uint8(0), np.uint8(0)))
                held[r["segment"]] = once | a, twice | b | (once & a)
        for s, (_, twice) in held.items():
            yield pa.RecordBatch.from_arrays([pa.array([s], pa.int32()), pa.array([zlib.compress(twice, 1)])],
                                             names=["segment", "twice"])

    partial = rows.select("text").mapInArrow(build, "segment int, once binary, twice binary")
    merged = partial.repartition(SEGMENTS, "segment").mapInArrow(merge, "segment int, twice binary")
    out = np.zeros(filter_bytes, np.uint8)
    for r in merged.collect():
        out[r.segment * part:(r.segment + 1) * part] = np.frombuffer(zlib.decompress(r.twice), np.uint8)
    return out


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 20,
                      min_docs: int = 3, filter_bytes: int = 1 << 23) -> DataFrame:
    """Drop lines found in ``min_docs`` documents or more, except in the one with the largest id.

    A line's key is the line without surrounding white space, A-Z in lower
    case; keys under ``min_chars`` code points never count.  Returns ``id``,
    ``row`` (the other input columns), ``kept`` (text), ``n_lines`` and ``n_dropped``.

    A null text counts as one empty line.  Rows that share an id count as one
    document.  Rows without an id keep all lines and count for nothing.  An
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = packed_rows(docs, id_col, text_col)
    known = rows.where("id is not null").select("text", "id")
    repeated = spark.sparkContext.broadcast(repeated_filter(known, min_chars, filter_bytes))

    def suspects():
        def each(batch):
            keys, ids = [], []
            for t, i in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = set(line_keys(t, min_chars)) - {None}
                keys += own
                ids += [i] * len(own)
            if not keys:
                return None
            hit = read_bits(repeated.value, filter_slots(keys, filter_bytes * 8)).all(axis=0)
            return {"key": pa.array([k for k, h in zip(keys, hit) if h], pa.binary()),
                    "id": pa.array(np.array(ids, np.int64)[hit.astype(bool)])}
        return each

    found = staged(map_batches(known, "key binary, id long", suspects), "suspected_lines")
    # distinct: rows that share an id count once
    shared = staged(found.distinct().groupBy("key").agg(F.count("*").alias("n"), F.max("id").alias("keeper"))
                    .where(F.col("n") >= min_docs).select("key", "keeper"), "shared_lines")
    drops = (found.join(shared, "key").where("id <> keeper").groupBy("id")
             .agg(F.collect_set("key").alias("drops")))

    def cut():
        def each(batch):
            kept, total, dropped = [], [], []
            for t, d in zip(batch.column("text").to_pylist(), batch.column("drops").to_pylist()):
                lines = t.split("\n")
                if d:
                    gone = set(d)
                    stay = [x for x, k in zip(lines, line_keys(t, min_chars)) if k is None or k not in gone]
                else:
                    stay = lines
                kept.append("\n".join(stay))
                total.append(len(lines))
                dropped.append(len(lines) - len(stay))
            return {"id": batch.column("id"), "row": batch.column("row"), "kept": kept,
                    "n_lines": pa.array(total, pa.int64()), "n_dropped": pa.array(dropped, pa.int64())}
        return each

    return map_batches(rows.join(drops, "id", "left"),
                       with_fields(rows, ["id", "row"], "kept string, n_lines long, n_dropped long"), cut)


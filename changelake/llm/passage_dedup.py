"""Removal of passages that occur twice anywhere in the corpus, byte for byte.

A passage is repeated if its first 200 bytes start a suffix that shares them
with another suffix.  Suffixes are compared by leading tokens, where a token is
the fingerprint of half a passage: sampled splitters deal suffixes into ranges,
each range is sorted by multikey quicksort, and neighbours are compared, also
across the ranges' borders.  Equal suffixes may fill many ranges.

Two rounds keep the number of suffixes small:

1. Only suffixes at anchors take part, positions with the smallest token in some
   passage; copies have the same anchors.  An anchor whose whole surrounding
   (all passages through it) occurs twice settles these passages.
2. Where surroundings differ but the anchor's token is repeated, every passage
   that the anchor stands for takes part, once for each distinct surrounding.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changelake.llm.common import join_small, map_batches, mix, packed_rows, staged, with_fields

CHUNK = 1 << 15
SUFFIX = "k1 long, k2 long, key long, at int"
_RANDOM = np.random.default_rng(20240102)
BYTES = _RANDOM.integers(0, 1 << 63, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15
POWERS, INVERSES = (np.multiply.accumulate(np.array([1] + [b] * (CHUNK + 2048), np.uint64))
                    for b in (BASE, pow(BASE, -1, 1 << 64)))


def tokens(text: np.ndarray, length: int) -> np.ndarray:
    """Fingerprint of the ``length`` bytes from each position on."""
    out = np.empty(len(text) - length + 1, np.uint64)
    for k in range(0, len(out), CHUNK):
        part = text[k:k + CHUNK + length - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(BYTES[part] * POWERS[:len(part)], out=sums[1:])
        n = len(part) - length + 1
        out[k:k + n] = (sums[length:] - sums[:-length]) * INVERSES[:n]
    return mix(out)


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Minimum or maximum of every ``width`` neighbours."""
    fill = np.iinfo(np.uint64).max if pick is np.minimum else 0
    rows = np.full((-(-len(values) // width) + 1) * width, fill, np.uint64)
    rows[:len(values)] = values
    rows = rows.reshape(-1, width)
    ahead = pick.accumulate(rows, axis=1).ravel()
    behind = pick.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return pick(behind[:n], ahead[width - 1:width - 1 + n])


def smallest_tokens(text: np.ndarray, half: int) -> tuple[np.ndarray, np.ndarray]:
    """All tokens of a text, and the smallest token inside each passage."""
    found = tokens(text, half)
    return found, sliding(found, half + 1, np.minimum)


def anchors(text: np.ndarray, half: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the anchors, their tokens and the fingerprints of their surroundings."""
    found, least = smallest_tokens(text, half)
    border = np.zeros(half, np.uint64)
    at = np.flatnonzero(sliding(np.concatenate([border, least, border]), half + 1, np.maximum) == found)
    left, right = np.maximum(at - half, 0), np.minimum(at + half, len(found) - 1)
    shape = ((at - left) * (half + 1) + right - at).astype(np.uint64)
    around = mix(mix(found[left] + shape) * np.uint64(3) + mix(found[right]) * np.uint64(5) + found[at])
    return at, found[at], around


def multikey_quicksort(keys: list[np.ndarray]) -> np.ndarray:
    """Order of rows by several keys: split at a pivot of one key, and sort equal rows by the next key."""
    order = np.arange(len(keys[0]))
    todo = [(0, len(order), 0)]
    while todo:
        low, high, depth = todo.pop()
        rows = order[low:high]
        if len(rows) < 2 or depth == len(keys):
            continue
        if len(rows) <= 1 << 14:
            order[low:high] = rows[np.lexsort([k[rows] for k in keys[:depth - 1 if depth else None:-1]])]
            continue
        values = keys[depth][rows]
        pivot = np.sort(values[::max(1, len(values) // 64)])[32]
        less, equal = values < pivot, values == pivot
        a, b = low + int(less.sum()), low + int(less.sum() + equal.sum())
        order[low:high] = np.concatenate([rows[less], rows[equal], rows[~(less | equal)]])
        todo += [(low, a, depth), (a, b, depth + 1), (b, high, depth)]
    return order


def shared_suffixes(suffixes: DataFrame, both: bool, name: str) -> DataFrame:
    """The suffixes that share ``k1`` (if ``both``, also ``k2``) with another one.

    Adds ``same`` (another one has both keys) and ``first`` (the first with these keys).
    """
    def compare(batches):
        part = TaskContext.get().partitionId()
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        k1, k2 = (table.column(c).to_numpy() for c in ("k1", "k2"))
        order = multikey_quicksort([k1, k2])
        k1, k2 = k1[order], k2[order]
        one = k1[1:] == k1[:-1]
        two = one & (k2[1:] == k2[:-1])
        no = np.zeros(1, bool)
        near, same = (np.concatenate([no, x]) | np.concatenate([x, no]) for x in (one, two))
        edge = np.zeros(len(k1), np.int8)
        edge[0] += 1
        edge[-1] += 2
        chosen = np.flatnonzero((same if both else near) | (edge > 0))
        out = {"k1": k1[chosen], "k2": k2[chosen], "key": table.column("key").to_numpy()[order[chosen]],
               "at": table.column("at").to_numpy()[order[chosen]], "near": near[chosen], "same": same[chosen],
               "first": ~np.concatenate([no, two])[chosen], "part": np.full(len(chosen), part, np.int32), "edge": edge[chosen]}
        yield from pa.table(out).to_batches(max_chunksize=1 << 16)

    dealt = suffixes.repartitionByRange("k1", "k2", "key", "at")
    found = staged(dealt.mapInArrow(compare, f"{SUFFIX}, near boolean, same boolean, first boolean, part int, edge byte"), name)
    # Borders: one row for each range, with the ends of the ranges beside it.
    end = lambda bit: F.max(F.when(F.col("edge").bitwiseAND(bit) > 0, F.struct("k1", "k2")))
    order = Window.orderBy("part")
    borders = found.where("edge > 0").groupBy("part").agg(end(1).alias("low"), end(2).alias("high")) \
        .select("part", F.lag("high").over(order).alias("before"), F.lead("low").over(order).alias("after"))
    meets = lambda bit, side, *keys: F.coalesce((F.col("edge").bitwiseAND(bit) > 0)
                                                & F.expr(" and ".join(f"{k} = {side}.{k}" for k in keys)), F.lit(False))
    return found.join(F.broadcast(borders), "part").select(
        "k1", "k2", "key", "at",
        (F.col("near") | meets(1, "before", "k1") | meets(2, "after", "k1")).alias("near"),
        (F.col("same") | meets(1, "before", "k1", "k2") | meets(2, "after", "k1", "k2")).alias("same"),
        (F.col("first") & ~meets(1, "before", "k1", "k2")).alias("first")).where("same" if both else "near")


def places(column) -> F.Column:
    """Positions of one text as one binary value."""
    return F.unhex(F.array_join(F.transform(F.collect_list(column), lambda p: F.lpad(F.hex(p), 8, "0")), ""))


def positions(packed: bytes | None) -> np.ndarray:
    return np.frombuffer(packed or b"", ">u4").astype(np.int64)


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """Remove every byte inside a ``length``-byte string (an even number) that also starts elsewhere.

    Strings are judged on the input: all occurrences go, overlapping ones in
    the same document included, but none crosses documents.  Returns ``id``,
    ``row``, ``kept`` (the remaining UTF-8 bytes; a cut can divide a
    character), ``kept_text`` (their whole characters), ``n_bytes``,
    ``n_removed`` and ``n_spans``.

    Null texts are empty.  Repeated rows are copies of each other, whatever
    their id.  An empty table gives no rows.
    """
    half = length // 2
    rows = packed_rows(docs, id_col, text_col).withColumn("key", F.xxhash64("id", "text"))
    long = rows.where(F.octet_length("text") >= length).select("key", "text")

    def mark():
        def each(batch):
            keys, out = batch.column("key").to_pylist(), []
            for key, text in zip(keys, batch.column("text")):
                at, token, around = anchors(np.frombuffer(text.as_buffer(), np.uint8), half)
                out.append((token.view(np.int64), around.view(np.int64), np.full(len(at), key), at.astype(np.int32)))
            return dict(zip(("k1", "k2", "key", "at"), map(np.concatenate, zip(*out)))) if out else None
        return each

    found = staged(shared_suffixes(map_batches(long, SUFFIX, mark), False, "anchors"), "shared_anchors")
    mixed = staged(found.where("first").groupBy("k1").count().where("count > 1").select("k1"), "mixed_tokens")
    opened = found.where("first").join(mixed, "k1", "left_semi").select("key", F.lit(False).alias("settled"), "at")
    marks = found.where("same").select("key", F.lit(True).alias("settled"), "at").union(opened)
    by_text = staged(marks.groupBy("key").agg(places(F.when(F.col("settled"), F.col("at"))).alias("settled"),
                                              places(F.when(~F.col("settled"), F.col("at"))).alias("opened")), "marks")

    def open_passages():
        def each(batch):
            out = []
            for key, text, opened in zip(batch.column("key").to_pylist(), batch.column("text"), batch.column("opened").to_pylist()):
                found, least = smallest_tokens(np.frombuffer(text.as_buffer(), np.uint8), half)
                asked = np.zeros(len(least), bool)
                for a in positions(opened):
                    near = slice(max(0, a - half), a + 1)
                    asked[near] |= least[near] == found[a]
                at = np.flatnonzero(asked)
                out.append((found[at].view(np.int64), found[at + half].view(np.int64), np.full(len(at), key), at.astype(np.int32)))
            return dict(zip(("k1", "k2", "key", "at"), map(np.concatenate, zip(*out)))) if out else None
        return each

    asked = by_text.where(F.octet_length("opened") > 0).select("key", "opened")
    texts = join_small(long, asked, "key", ["opened"], "inner")
    starts = shared_suffixes(map_batches(texts, SUFFIX, open_passages), True, "suffixes")
    starts = starts.groupBy("key").agg(places(F.col("at")).alias("starts"))

    def join_spans():
        def each(batch):
            spans = []
            for settled, starts in zip(*(batch.column(c).to_pylist() for c in ("settled", "starts"))):
                around, starts = positions(settled), positions(starts)
                low = np.concatenate([np.maximum(0, around - half), starts])
                high = np.concatenate([around, starts]) + length
                order = np.argsort(low, kind="stable")
                low, high = low[order], np.maximum.accumulate(high[order])
                new = np.concatenate([[True], low[1:] > high[:-1]])[:len(low)]
                last = np.concatenate([new[1:], [True]])[:len(low)]
                spans.append(np.stack([low[new], high[last]], axis=1).astype(np.int64).tobytes())
            return {"key": batch.column("key"), "spans": pa.array(spans, pa.binary())}
        return each

    joined = by_text.select("key", "settled").join(starts, "key", "full")
    cuts = staged(map_batches(joined, "key long, spans binary", join_spans), "cuts")

    def cut():
        def each(batch):
            out = {k: [] for k in ("kept", "kept_text", "n_bytes", "n_removed", "n_spans")}
            for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
                data = np.frombuffer(text.as_buffer() or b"", np.uint8)
                gone = np.zeros(len(data), bool)
                found = np.frombuffer(spans or b"", np.int64).reshape(-1, 2)
                for low, high in found.tolist():
                    gone[low:high] = True
                kept = data[~gone].tobytes()
                for k, v in zip(out, (kept, kept.decode(errors="ignore"), len(data), int(gone.sum()),
                                      int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum()))):
                    out[k].append(v)
            return {"id": batch.column("id"), "row": batch.column("row")} | {
                k: pa.array(v, {"kept": pa.binary(), "kept_text": pa.string()}.get(k, pa.int64())) for k, v in out.items()}
        return each

    return map_batches(join_small(rows, cuts, "key", ["spans"]),
                       with_fields(rows, ["id", "row"], "kept binary, kept_text string, n_bytes long, n_removed long, n_spans long"), cut)

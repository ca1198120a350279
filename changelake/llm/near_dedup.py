"""Near-duplicate detection by min-max hashing, confirmed on full shingle sets.

Each hash function gives a signature both its minimum and its maximum over a
text's shingles, so that a signature takes half as many hash evaluations.  Bands
of the signature put similar texts into common buckets.  Links are then found
in two exact steps that never list all pairs of a group:

1. every member of a bucket is compared with the smallest member, which joins
   nearly all of a group of copies;
2. where a bucket still holds several components, the members outside the
   bucket's main component are compared with all others in tiles of bounded size.
   A tile reports one link for each text and component.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.llm.common import kept_in_worker, map_batches, mix, packed_rows, staged

BANDS, ROWS = 20, 4  # a pair at 0.8 misses all bands with probability 0.00003
TILE_TEXTS, TILE_SHINGLES = 1000, 1 << 20
_RANDOM = np.random.default_rng(20240101)
XORS, FACTORS = (_RANDOM.integers(0, 1 << 63, BANDS * ROWS // 2, dtype=np.uint64)[:, None] for _ in range(2))
FACTORS = FACTORS * np.uint64(2) + np.uint64(1)
PLACE = _RANDOM.integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a bound."""

    def __missing__(self, word: bytes) -> int:
        h = xxhash.xxh64_intdigest(word)
        if len(self) < 1 << 19:
            self[word] = h
        return h


def shingle_set(text: str, size: int) -> np.ndarray:
    """Sorted hashes of the distinct word shingles of a text; A-Z count as lower case."""
    words = text.encode().lower().split()  # bytes split at ASCII white space only
    if not words:
        return np.zeros(0, np.uint64)
    h = np.fromiter(map(kept_in_worker("word hashes", WordHashes).__getitem__, words), np.uint64, len(words))
    n = max(1, len(h) - size + 1)
    total = np.full(n, len(words) if len(words) < size else 0, np.uint64)
    for k in range(min(size, len(h))):
        total += h[k:k + n] * PLACE[k]
    return np.unique(mix(total))


def signature_bands(shingles: np.ndarray) -> np.ndarray:
    """One hash for each band; a band takes its rows from different hash functions."""
    low = np.full(len(XORS), np.iinfo(np.uint64).max, np.uint64)
    high = np.zeros(len(XORS), np.uint64)
    for k in range(0, len(shingles), 4096):
        h = (shingles[None, k:k + 4096] ^ XORS) * FACTORS
        np.minimum(low, h.min(axis=1), out=low)
        np.maximum(high, h.max(axis=1), out=high)
    rows = mix(np.concatenate([low, high])).reshape(BANDS, ROWS)
    return mix((rows * PLACE[:ROWS]).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def signatures(rows: DataFrame, size: int) -> DataFrame:
    """``id``, ``n_shingles``, ``set_key`` (equal for equal sets) and ``bands``."""
    def each(batch):
        n, keys, bands = [], [], []
        for text in batch.column("text").to_pylist():
            s = shingle_set(text, size)
            n.append(len(s))
            keys.append(xxhash.xxh128_digest(s.tobytes()) if len(s) else None)
            bands.append(signature_bands(s) if len(s) else None)
        return {"id": batch.column("id"), "n_shingles": pa.array(n, pa.int64()), "set_key": pa.array(keys, pa.binary()),
                "bands": pa.array(bands, pa.list_(pa.int64()))}

    return map_batches(rows.select("id", "text"), "id long, n_shingles long, set_key binary, bands array<long>", lambda: each)


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) of all ends of the links ``a``, ``b``.

    Every node takes the smallest label around it, then that node's own label,
    until no label changes.
    """
    both = staged(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = staged(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")), "labels")
    while True:
        sent = both.join(labels, F.col("a") == F.col("id")).select(F.col("b").alias("id"), "component")
        lowest = staged(labels.union(sent).groupBy("id").agg(F.min("component").alias("component")), "lowest")
        of = lowest.select(F.col("id").alias("component"), F.col("component").alias("further"))
        jumped = staged(lowest.join(of, "component").select("id", F.col("further").alias("component")), "labels")
        if jumped.join(labels, ["id", "component"], "left_anti").isEmpty():
            return jumped
        labels = jumped


def overlap_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections between two lists of sorted sets, by matrix products over the shared hashes."""
    sets = [np.concatenate(s) for s in (left, right)]
    owners = [np.repeat(np.arange(len(s)), [len(x) for x in s]) for s in (left, right)]
    shared = np.intersect1d(*sets)
    total = np.zeros((len(left), len(right)), np.float32)
    if not len(shared):
        return total
    found = []
    for s, owner in zip(sets, owners):
        at = np.searchsorted(shared, s)
        hit = shared[np.minimum(at, len(shared) - 1)] == s
        order = np.argsort(at[hit], kind="stable")
        found.append((at[hit][order], owner[hit][order]))
    for k in range(0, len(shared), 4096):
        blocks = []
        for (at, owner), n in zip(found, total.shape):
            a, b = np.searchsorted(at, (k, k + 4096))
            block = np.zeros((n, min(4096, len(shared) - k)), np.float32)
            block[owner[a:b], at[a:b] - k] = 1
            blocks.append(block)
        total += blocks[0] @ blocks[1].T
    return total


def shingle_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                       percent: int = 80) -> DataFrame:
    """Components of documents linked by shared shingles.

    Two texts are linked if their sets of ``size``-word shingles share at
    least ``percent`` per cent of their union; a shorter text is one shingle.
    Returns ``id``, ``n_shingles`` and ``component``, the smallest id reachable.

    Null, empty and white texts have no shingles and are linked with nothing.
    Rows that share an id count as one document with several texts.  Rows
    without an id get no component.  An empty table gives no rows.
    """
    rows = packed_rows(docs, id_col, text_col).select("id", "text")
    signed = staged(signatures(rows, size), "signatures")
    # Texts with equal sets are one: only the one with the smallest id goes on.
    distinct = staged(signed.where("id is not null and set_key is not null").groupBy("set_key")
                      .agg(F.min("id").alias("first_id"), F.any_value("bands").alias("bands")), "distinct_sets")
    banded = distinct.select(F.col("first_id").alias("id"), F.explode("bands").alias("bucket"))
    pivots = staged(banded.groupBy("bucket").agg(F.min("id").alias("pivot"), F.count("*").alias("n")).where("n > 1")
                    .select("bucket", "pivot"), "pivots")
    members = staged(banded.join(pivots, "bucket"), "bucket_members")

    def sets():
        def each(batch):
            found = [shingle_set(t, size) for t in batch.column("text").to_pylist()]
            return {"id": batch.column("id"), "n": pa.array([len(s) for s in found], pa.int64()),
                    "shingles": pa.array([s.tobytes() for s in found], pa.binary())}
        return each

    chosen = staged(members.select("id").distinct(), "candidates")
    full = staged(map_batches(rows.join(chosen, "id", "left_semi"), "id long, n long, shingles binary", sets), "candidate_sets")

    def confirm():
        def each(batch):
            a, b = (batch.column(c).to_pylist() for c in ("x", "y"))
            ok = []
            for x, y in zip(a, b):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                common = len(np.intersect1d(x, y, assume_unique=True))
                ok.append(100 * common >= percent * (len(x) + len(y) - common))
            return {c: batch.column(c).filter(pa.array(ok)) for c in ("a", "b")}
        return each

    pairs = staged(members.where("id <> pivot").select(F.col("id").alias("a"), F.col("pivot").alias("b")).distinct(), "pivot_pairs")
    near = pairs.join(full.select(F.col("id").alias("a"), F.col("n").alias("na"), F.col("shingles").alias("x")), "a") \
        .join(full.select(F.col("id").alias("b"), F.col("n").alias("nb"), F.col("shingles").alias("y")), "b") \
        .where(100 * F.least("na", "nb") >= percent * F.greatest("na", "nb")).select("a", "b", "x", "y")
    # A text without a link forms its own component.
    alone = chosen.select(F.col("id").alias("a"), F.col("id").alias("b"))
    first = staged(map_batches(near, "a long, b long", confirm).union(alone), "pivot_links")
    parts = connected_components(first)

    links = first.union(missed_links(members, parts, full, percent))
    final = connected_components(links)
    joined = signed.join(distinct.select("set_key", "first_id"), "set_key", "left") \
        .join(final.withColumnRenamed("id", "first_id"), "first_id", "left")
    by_set = joined.select("id", "n_shingles", F.coalesce("component", F.when(F.col("id").isNotNull(), F.coalesce("first_id", "id"))).alias("component"))
    return by_set


def missed_links(members: DataFrame, parts: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between different components that share a bucket."""
    named = members.join(parts, "id").join(parts.select(F.col("id").alias("pivot"), F.col("component").alias("main")), "pivot")
    named = staged(named.select("bucket", "id", "component", "main"), "named_members")
    mixed = staged(named.where("component <> main").select("bucket").distinct(), "mixed_buckets")
    # All of a bucket's members meet in the group of its pivot's component.
    group = staged(named.join(mixed, "bucket", "left_semi").select("main", "id", "component").distinct()
                   .join(full, "id"), "mixed_members")
    outside = F.col("component") != F.col("main")
    tiles = lambda texts, shingles: F.greatest(F.ceil(texts / TILE_TEXTS), F.ceil(shingles / TILE_SHINGLES), F.lit(1)).cast("int")
    split = staged(group.groupBy("main").agg(
        tiles(F.count("*"), F.sum("n")).alias("all_tiles"),
        tiles(F.count_if(outside), F.sum(F.when(outside, F.col("n")).otherwise(0))).alias("outside_tiles")), "tiles")
    sized = group.join(split, "main")
    at = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = sized.where(outside).select("main", at("outside_tiles").alias("i"), every("all_tiles").alias("j"), F.lit(True).alias("left"),
                                       "id", "component", "shingles")
    right = sized.select("main", every("outside_tiles").alias("i"), at("all_tiles").alias("j"), F.lit(False).alias("left"),
                         "id", "component", "shingles")

    def compare(table: pa.Table) -> pa.Table:
        sides = []
        for side in (True, False):
            t = table.filter(pa.compute.equal(table.column("left"), side))
            sides.append((t.column("id").to_numpy(), t.column("component").to_numpy(),
                          [np.frombuffer(s, np.uint64) for s in t.column("shingles").to_pylist()]))
        (a, ca, sa), (b, cb, sb) = sides
        if not len(a) or not len(b):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        common = overlap_counts(sa, sb).astype(np.int64)
        sizes = [np.fromiter(map(len, s), np.int64, len(s)) for s in (sa, sb)]
        linked = (100 * common >= percent * (sizes[0][:, None] + sizes[1] - common)) & (ca[:, None] != cb)
        x, y = np.nonzero(linked)
        # one link for each text and component says as much as all
        _, one = np.unique(np.stack([x, cb[y]]), axis=1, return_index=True)
        return pa.table({"a": a[x[one]], "b": b[y[one]]})

    return staged(left.union(right).groupBy("main", "i", "j").applyInArrow(compare, "a long, b long"), "missed_links")

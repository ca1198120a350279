"""Exact similarity join of documents on their word shingles, heavy and light sets apart.

Two sets are linked when they share at least ``percent`` per cent of their
union, so a set of n shingles shares at least ``overlap(n)`` of them with each
partner.  Put any order on all shingles: the first k common ones then lie
among the first ``n - overlap(n) + k`` of either set.  This is used twice:

1. In the order of hashes, with k a tenth of the set, it drops every set that
   has too few shingles in common with any others.
2. What is left is put in order from rare to frequent.  Light (small) sets list
   every pair of shingles from that start, and two linked ones have a pair in
   common.  Heavy (large) sets, and light ones close to their size, are entered
   in inverted lists of single shingles.  The size at which one way becomes
   cheaper than the other is chosen by the cost of both on the given sets.

Sets that meet in a list are compared in full, with no list of all its pairs:
first with one set of the list, then, where a list holds sets that were not
joined by that, in tiles of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changelake.llm.common import map_batches, mix, packed_rows, staged
from changelake.llm.near_dedup import connected_components, missed_links, shingle_set

# Writing and matching one list entry costs 1; a comparison that it may cause costs this much.
COMPARISON_COST = 20
# A key with more than this share of all entries is dealt over several tasks.
HOT_SHARE = 10_000
# Sets that a task remembers while it looks for links that say nothing new.
NODES_IN_MEMORY = 1 << 19
# Size of the filter of chosen ids, and of the parts in which Spark's bitmap functions build it.
FILTER_BITS, FILTER_PART = 1 << 26, 1 << 15


def overlap(n, percent: int):
    """Fewest shingles that a set of ``n`` has in common with a linked set; also the size of its smallest partner."""
    return -(-percent * n // 100)


def probe_length(n: int, percent: int) -> int:
    """How many common shingles the first step asks of a set of ``n`` and its equals in size."""
    return min(max(1, n // 10), overlap(n, percent))


def probes(rows: DataFrame, size: int, percent: int) -> DataFrame:
    """``id``, ``n``, ``set_key`` (equal for equal sets), the first shingles by hash as ``keys``, and how many are ``needed``."""
    def each(batch):
        n, digests, needed, keys = [], [], [], []
        for text in batch.column("text").to_pylist():
            s = shingle_set(text, size)
            n.append(len(s))
            digests.append(xxhash.xxh128_digest(s.tobytes()) if len(s) else None)
            # a smaller partner brings fewer keys, so its length counts
            needed.append(probe_length(overlap(len(s), percent), percent) if len(s) else None)
            keys.append(s[:len(s) - overlap(len(s), percent) + probe_length(len(s), percent)])
        ends = np.cumsum([0, *map(len, keys)])
        return {"id": batch.column("id"), "n": pa.array(n, pa.int64()), "set_key": pa.array(digests, pa.binary()),
                "needed": pa.array(needed, pa.int64()),
                "keys": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(keys).view(np.int64)))}

    return map_batches(rows, "id long, n long, set_key binary, needed long, keys array<long>", lambda: each)


def match_counted(entries: DataFrame, counted: DataFrame) -> DataFrame:
    """``entries`` (``key``, ``uid``) joined with ``counted`` (``key``, ``n``, ...) on the key.

    ``n`` is the key's number of entries.  A key with more than a
    ``HOT_SHARE``-th of them all is split over as many tasks as it has such shares.
    There are at most ``HOT_SHARE`` such keys, so their list is broadcast.
    """
    total = counted.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    share = max(1, total // HOT_SHARE)
    parts = F.ceil(F.col("n") / share).cast("int")
    hot = counted.where(F.col("n") > share).select("key", parts.alias("parts"))
    dealt = entries.join(F.broadcast(hot), "key", "left") \
        .select("key", "uid", F.when(F.col("parts").isNull(), 0).otherwise(F.pmod(F.xxhash64("uid"), "parts")).cast("int").alias("part"))
    return dealt.join(counted.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))), ["key", "part"]).drop("part")


def entries_in_common(probed: DataFrame) -> DataFrame:
    """``key`` and ``mark`` (a hash of ``set_key``) of first shingles that several sets have.

    All entries are shuffled once.  Those that meet their like in a slice of rows
    are known to be shared; of these only one goes to the others of its key, so
    that a frequent key brings a task one entry for each slice.
    """
    def each(batch):
        lists = batch.column("keys")
        key = lists.flatten().to_numpy()
        mark = np.repeat(batch.column("mark").to_numpy(), pa.compute.list_value_length(lists).to_numpy())
        order = np.lexsort((mark, key))
        key, mark = key[order], mark[order]
        first = np.diff(key, prepend=~key[:1]) != 0
        once = first | (np.diff(mark, prepend=~mark[:1]) != 0)  # copies have the same entries
        key, mark, first = key[once], mark[once], first[once]
        met = ~(first & np.append(first[1:], True))
        return {"key": np.concatenate([key[first], key[met]]), "mark": np.concatenate([mark[first], mark[met]]),
                "met": np.repeat([False, True], [first.sum(), met.sum()])}

    marked = probed.where("set_key is not null").select(F.xxhash64("set_key").alias("mark"), "keys")
    same = Window.partitionBy("key", F.when(F.col("met"), F.col("mark")))
    return map_batches(marked, "key long, mark long, met boolean", lambda: each) \
        .select("key", "mark", "met", F.min("mark").over(same).alias("low"), F.max("mark").over(same).alias("high")) \
        .where("met or low <> high").select("key", "mark").distinct()


def linkable(probed: DataFrame, distinct: DataFrame) -> DataFrame:
    """The sets that have as many first shingles in common with others as a link needs."""
    hits = entries_in_common(probed).groupBy("mark").agg(F.count("*").alias("hits"))
    # a set without an id links no others
    return staged(distinct.where("id is not null").withColumn("mark", F.xxhash64("set_key")).join(hits, "mark")
                  .where("hits >= needed").select("uid", "id", "set_key"), "linkable_sets")


def id_slot() -> F.Column:
    """The bit of a row's ``id`` in the filter of chosen ids, from 1."""
    return F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS)) + 1


def id_filter(chosen: DataFrame) -> np.ndarray:
    """A bitmap of the ids in ``chosen``, of fixed size: with very many ids it lets more others pass."""
    bits = chosen.select(id_slot().alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("part")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    found = np.zeros((FILTER_BITS // FILTER_PART, FILTER_PART // 8), np.uint8)
    for r in bits.collect():
        found[r.part - 1] = np.frombuffer(r.bits, np.uint8)
    return found.ravel()


def full_sets(rows: DataFrame, chosen: DataFrame, size: int) -> DataFrame:
    """``id`` (the number of a set), ``n`` and ``shingles`` of the chosen sets."""
    wanted = rows.sparkSession.sparkContext.broadcast(id_filter(chosen))

    def each(batch):
        slot = batch.column("slot").to_numpy() - 1
        passed = (wanted.value[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1
        found = [shingle_set(t, size) for t in batch.column("text").filter(pa.array(passed.astype(bool))).to_pylist()]
        found = [s.tobytes() for s in found]
        return {"set_key": pa.array([xxhash.xxh128_digest(s) for s in found], pa.binary()), "shingles": pa.array(found, pa.binary())}

    # Only texts that may be chosen are cut into shingles and shuffled; copies give the same set again.
    sets = map_batches(rows.where("id is not null").select("text", id_slot().alias("slot")), "set_key binary, shingles binary", lambda: each)
    return staged(sets.dropDuplicates(["set_key"]).join(chosen, "set_key")
                  .select(F.col("uid").alias("id"), (F.octet_length("shingles") / 8).cast("long").alias("n"), "shingles"), "full_sets")


def rare_first(full: DataFrame, percent: int) -> DataFrame:
    """``uid``, ``n``, how many shingles a set has ``alone``, and the start of its ``shared`` ones, from rare to frequent."""
    def each(batch):
        sets = [np.frombuffer(s, np.int64) for s in batch.column("shingles").to_pylist()]
        owners = np.repeat(batch.column("id").to_numpy(), [len(s) for s in sets])
        return {"key": np.concatenate(sets), "uid": owners}

    entries = map_batches(full, "key long, uid long", lambda: each)
    counted = staged(entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "shared_shingles")
    ordered = match_counted(entries, counted).groupBy("uid") \
        .agg(F.sort_array(F.collect_list(F.struct("n", "key"))).getField("key").alias("shared"))
    counts = ordered.join(full.select(F.col("id").alias("uid"), "n"), "uid").withColumn("alone", F.col("n") - F.size("shared"))
    longest = starts(percent)[1].cast("int")
    return staged(counts.withColumn("shared", F.slice("shared", F.lit(1), longest)), "rare_first")


def starts(percent: int) -> tuple[F.Column, F.Column]:
    """How many shared shingles of a set go into its inverted lists, and into its pairs.

    Shingles that no other set has are the rarest and come first; no list needs them.
    """
    spare = F.col("n") - F.ceil(F.col("n") * percent / 100)
    return F.greatest(F.lit(0), spare + 1 - F.col("alone")), F.greatest(F.lit(0), spare + 2 - F.col("alone"))


def choose_border(ordered: DataFrame, percent: int) -> int:
    """The size from which sets are heavy: the one with the least cost of pairs below it and lists above."""
    singles, paired = starts(percent)
    sizes = ordered.groupBy(F.floor(F.log("n") / np.log(1.25)).cast("int").alias("step")).agg(
        F.min("n").alias("n"), F.sum(singles * (1 + COMPARISON_COST)).alias("lists"),
        F.sum(paired * (paired - 1) / 2).alias("pairs")).orderBy("n").collect()  # one row for each quarter more in size
    borders = [r.n for r in sizes] + [sizes[-1].n * 2 if sizes else 1]
    return min(borders, key=lambda x: sum(r.pairs for r in sizes if r.n < x) + sum(r.lists for r in sizes if r.n >= overlap(x, percent)))


def list_entries(ordered: DataFrame, border: int, percent: int) -> DataFrame:
    """``key`` and ``uid``: pairs of shingles of light sets, single shingles of heavy ones and of those that may link with them."""
    singles, paired = starts(percent)
    start = F.when(F.col("n") < border, paired).otherwise(0).cast("int")
    alone = F.when(F.col("n") >= overlap(border, percent), singles).otherwise(0).cast("int")

    def each(batch):
        keys, owners = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for uid, shared, a, b in zip(*(batch.column(c).to_pylist() for c in ("uid", "shared", "paired", "single"))):
            h = np.array(shared, np.int64).view(np.uint64)
            x, y = np.triu_indices(min(a, len(h)), 1)
            keys += [mix(mix(h[x]) + h[y]).view(np.int64), h[:b].view(np.int64)]
            owners.append(np.full(len(x) + len(h[:b]), uid, np.int64))
        return {"key": np.concatenate(keys), "uid": np.concatenate(owners)}

    cut = ordered.select("uid", start.alias("paired"), alone.alias("single"),
                         F.slice("shared", F.lit(1), F.greatest(start, alone)).alias("shared"))
    return staged(map_batches(cut, "key long, uid long", lambda: each), "list_entries")


def confirmed(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are linked."""
    def each(batch):
        ok = []
        for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist()):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            common = len(np.intersect1d(x, y, assume_unique=True))
            ok.append(100 * common >= percent * (len(x) + len(y) - common))
        return {c: batch.column(c).filter(pa.array(ok, pa.bool_())) for c in ("a", "b")}

    side = lambda end, n, s: full.select(F.col("id").alias(end), F.col("n").alias(n), F.col("shingles").alias(s))
    near = pairs.join(side("a", "na", "x"), "a").join(side("b", "nb", "y"), "b") \
        .where(100 * F.least("na", "nb") >= percent * F.greatest("na", "nb"))
    return map_batches(near.select("a", "b", "x", "y"), "a long, b long", lambda: each)


def spanning(links: DataFrame) -> DataFrame:
    """The links ``a``, ``b`` without those whose ends others of the same task already join."""
    def thin(batches):
        above: dict[int, int] = {}

        def top(x: int) -> int:
            while (up := above.get(x, x)) != x:
                above[x] = x = above.get(up, up)
            return x

        for batch in batches:
            new = []
            for a, b in zip(*(c.to_pylist() for c in batch.columns)):
                a, b = top(a), top(b)
                above[a] = b
                new.append(a != b)
            if len(above) > NODES_IN_MEMORY:
                above.clear()
            yield batch.filter(pa.array(new, pa.bool_()))

    return links.select("a", "b").mapInArrow(thin, "a long, b long")


def set_components(full: DataFrame, percent: int) -> DataFrame:
    """``uid`` and ``component`` of the sets that share a list with others."""
    ordered = rare_first(full, percent)
    entries = list_entries(ordered, choose_border(ordered, percent), percent)
    lists = staged(entries.groupBy("key").agg(F.count("*").alias("n"), F.min("uid").alias("pivot")).where("n > 1"), "lists")
    members = staged(match_counted(entries, lists).select(F.col("key").alias("bucket"), F.col("uid").alias("id"), "pivot"), "list_members")
    ends = lambda first, second: [F.col(first).alias("a"), F.col(second).alias("b")]
    # One comparison for each set joins most of a group, however many lists it shares.
    pairs = members.groupBy("id").agg(F.min("pivot").alias("pivot"))
    # a set without a link forms its own component
    links = staged(confirmed(pairs.where("id <> pivot").select(*ends("id", "pivot")), full, percent)
                   .union(pairs.select(*ends("id", "id"))), "first_links")
    parts = connected_components(links)
    # Then only sets that are still apart from a pivot need more; near copies share many lists with the same one.
    pivots = members.select("id", "pivot").where("id <> pivot").distinct()
    apart = pivots.join(parts, "id").join(parts.select(F.col("id").alias("pivot"), F.col("component").alias("other")), "pivot") \
        .where("component <> other").select(*ends("id", "pivot"))
    # written in between, so that a task needs one Python worker at a time
    near = staged(confirmed(apart, full, percent), "near_pivots")
    links = staged(links.union(spanning(near)), "more_links")
    # What is still apart meets the whole component of the pivot, once for all lists that they share.
    parts = connected_components(links)
    met = members.select("id", "pivot").distinct().join(parts.select(F.col("id").alias("pivot"), "component"), "pivot") \
        .select(F.col("component").alias("bucket"), "id", F.col("component").alias("pivot")).distinct()
    links = links.union(spanning(missed_links(met, parts, full, percent)))
    return connected_components(links).withColumnRenamed("id", "uid")


def join_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents linked by shared shingles, without a missed link.

    Two texts are linked if their sets of ``size``-word shingles share at least
    ``percent`` per cent of their union; A-Z count as lower case, and a shorter
    text is one shingle.  Returns one row per input row: ``id``, ``n_shingles``
    and ``component``, the smallest id reachable.

    Null, empty and white texts have no shingles, are linked with nothing and
    are their own component.  Rows that share an id are documents of their own.
    A row without an id belongs to the component of its copies with an id, and
    has none without such copies.  An empty table gives no rows, and other
    columns of any name are ignored.
    """
    rows = packed_rows(docs, id_col, text_col).select("id", "text")
    probed = staged(probes(rows, size, percent), "probes")
    # Equal sets are one; a written number tells the distinct ones apart.
    distinct = staged(probed.where("set_key is not null").groupBy("set_key").agg(
        F.min("id").alias("id"), F.any_value("needed").alias("needed")).withColumn("uid", F.monotonically_increasing_id()), "distinct_sets")
    parts = set_components(full_sets(rows, linkable(probed, distinct), size), percent)
    named = staged(distinct.select("set_key", "id", "uid").join(parts, "uid", "left")
                   .select("set_key", "id", F.coalesce("component", "uid").alias("component")), "set_components")
    smallest = named.groupBy("component").agg(F.min("id").alias("smallest"))
    of_set = named.join(smallest, "component").select("set_key", "smallest")
    return probed.join(of_set, "set_key", "left").select(
        "id", F.col("n").alias("n_shingles"), F.when(F.col("set_key").isNull(), F.col("id")).otherwise(F.col("smallest")).alias("component"))

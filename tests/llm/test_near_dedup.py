import random
import re

import numpy as np

from changelake.llm.near_dedup import overlap_counts, shingle_components
from changelake.llm.queries import near_dedup


def shingles(text, size=4):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: chr(ord(m[0]) + 32), text or ""))
    return frozenset(tuple(w[k:k + size]) for k in range(len(w) - size + 1)) or (frozenset([tuple(w)]) if w else frozenset())


def brute(docs):
    sets = {i: shingles(t) for i, t in docs}
    group = {i: i for i in sets}
    find = lambda i: i if group[i] == i else find(group[i])
    ids = sorted(i for i in sets if sets[i])
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            small, large = sorted((len(sets[a]), len(sets[b])))
            if 100 * small >= 80 * large and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                group[y] = x
    return {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


def check(spark, root):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup(spark, root).collect()}
    assert got == brute(docs)


def test_documents(spark, odd_root):
    check(spark, odd_root)


def test_copies_and_borderline_edits(spark, make_docs):
    rng = random.Random(3)
    base = [f"w{rng.randrange(10**6)}" for _ in range(150)]
    edit = lambda n: " ".join(f"x{rng.random()}" if k in gone else w for gone in [set(rng.sample(range(150), n))] for k, w in enumerate(base))
    check(spark, make_docs([None, "", "\n", "One two", "one TWO", "a b c d", "a b c d e", *[" ".join(base)] * 5,
                            *(edit(n) for n in range(9) for _ in range(12)), "long text " * 30000]))


def test_empty_table_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (2, "A b c d e f")], "doc_id long, text string")
    assert shingle_components(docs.limit(0)).count() == 0
    assert {(r.id, r.component) for r in shingle_components(docs).collect() if r.id} == {(4, 2), (2, 2)}


def test_overlap_counts():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 20000, rng.integers(1, 9000)).astype(np.uint64)) for _ in range(20)]
    want = [[len(np.intersect1d(a, b)) for b in sets[12:]] for a in sets[:12]]
    assert np.array_equal(overlap_counts(sets[:12], sets[12:]), want)

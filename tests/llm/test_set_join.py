import random
import re
from pathlib import Path

import pytest

from changelake.llm import set_join
from changelake.llm.queries import shingle_join
from changelake.llm.set_join import join_similar
from changelake.session import shared_root


def shingles(text, size=5):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: chr(ord(m[0]) + 32), text or ""))
    return frozenset(tuple(w[k:k + size]) for k in range(len(w) - size + 1)) or (frozenset([tuple(w)]) if w else frozenset())


def brute(docs):
    """Rows of (id, size of the set, smallest id reachable) by comparing all pairs of rows."""
    sets = [shingles(t) for _, t in docs]
    group = list(range(len(docs)))
    find = lambda k: k if group[k] == k else find(group[k])
    for a in range(len(docs)):
        for b in range(a):
            small, large = sorted((len(sets[a]), len(sets[b])))
            if small and 100 * small >= 80 * large and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group[find(a)] = find(b)
    smallest = {}
    for k, (i, _) in enumerate(docs):
        smallest.setdefault(find(k), []).append(i)
    return sorted((i, len(sets[k]), min(smallest[find(k)])) for k, (i, _) in enumerate(docs))


def check(spark, root):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    assert sorted(map(tuple, shingle_join(spark, root).collect())) == brute(docs)


def test_documents(spark, odd_root):
    check(spark, odd_root)


@pytest.mark.parametrize("cost", [0, 20, 10**9])
def test_borderline_sets_of_all_sizes(spark, make_docs, monkeypatch, cost):
    """Sets that differ by just as much as a link allows, with all, some or none of them heavy."""
    monkeypatch.setattr(set_join, "COMPARISON_COST", cost)
    rng = random.Random(cost)
    texts = [None, "", "\n", "One two", "one TWO", *["a b c d e"] * 3, "word " * 20000]
    for n in (*range(5, 30), 60, 200):
        base = [f"{n}w{k}" for k in range(n)]
        texts.append(" ".join(base))
        for _ in range(4):
            # new words at an end cost one shingle each
            cut = rng.randrange(0, 2 + n // 6)
            texts.append(" ".join([*base[cut:], *(f"x{rng.random()}" for _ in range(rng.randrange(0, 2 + cut)))]))
    common = " ".join(f"c{k}" for k in range(40))
    texts += [f"{common} " + " ".join(f"y{rng.randrange(9)}" for _ in range(rng.randrange(30))) for _ in range(60)]
    rng.shuffle(texts)
    check(spark, make_docs(texts))


def test_repeated_and_missing_ids(spark):
    text = " ".join(f"w{k}" for k in range(50))
    rows = [(3, text, "a"), (3, "other words stand here now", "b"), (2, text + " end", "c"), (None, text, "d"), (None, "alone", "e"), (5, None, "f")]
    table = spark.createDataFrame(rows, "doc_id long, text string, component string")
    assert sorted(map(tuple, join_similar(table).collect()), key=str) == sorted(
        [(3, 46, 2), (3, 1, 3), (2, 47, 2), (None, 46, 2), (None, 1, None), (5, 0, 5)], key=str)
    assert join_similar(table.limit(0)).count() == 0


def test_first_shingles_are_written_once(spark):
    """Texts without partners leave little more on disk than one copy of their first shingles."""
    rng = random.Random(7)
    texts = [" ".join(f"{rng.getrandbits(28):07x}" for _ in range(400)) for _ in range(2000)]
    written = lambda: sum(f.stat().st_size for f in Path(shared_root(spark)).rglob("*.parquet") if f.is_file())
    before = written()
    assert join_similar(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).where("id <> component").count() == 0
    assert written() - before < 0.45 * sum(map(len, texts))

import hashlib
import random
from collections import Counter

import numpy as np

from changelake.llm.passage_dedup import drop_repeated_passages, multikey_quicksort
from changelake.llm.queries import passage_dedup


def brute(docs, length=200):
    texts = [(i, (t or "").encode()) for i, t in docs]
    count = Counter(t[k:k + length] for _, t in texts for k in range(len(t) - length + 1))
    out = {}
    for i, t in texts:
        gone = bytearray(len(t))
        for k in range(len(t) - length + 1):
            if count[t[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out[i] = len(t), sum(gone), len(bytes(gone).replace(b"\0", b" ").split()), hashlib.sha256(kept).hexdigest()
    return out


def check(spark, root):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    got = {r.doc_id: tuple(r)[1:] for r in passage_dedup(spark, root).collect()}
    want = brute(docs)
    assert {i: (got[i], want[i]) for i in want if got.get(i) != want[i]} == {}


def test_documents(spark, small_root):
    check(spark, small_root)


def test_planted_passages(spark, make_docs):
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefghé ", k=rng.randint(2, 9)))
    free = lambda n: " ".join(word() for _ in range(n))
    common, other = free(120), free(60)
    texts = [None, "", "short", common, common, common[:199], common[5:205], "a" * 900, "ab" * 150, other + other[:210]]
    for _ in range(60):
        a, b = sorted(rng.sample(range(len(common)), 2))
        texts.append(free(rng.randint(0, 40)) + common[a:b] + free(rng.randint(0, 40)) + rng.choice(["", other, common[b:]]))
    check(spark, make_docs(texts))


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "q%d " % 7 * 3 + "x" * 100 + "y" * 100)] * 2 + [(None, "z" * 150)], "doc_id long, text string")
    assert sorted(r.n_removed for r in drop_repeated_passages(docs).collect()) == [0, 209, 209]
    assert drop_repeated_passages(docs.limit(0)).count() == 0


def test_sort():
    rng = np.random.default_rng(0)
    keys = [rng.integers(0, 50, 200_000), rng.integers(0, 1 << 60, 200_000)]
    order = multikey_quicksort(keys)
    want = np.lexsort(keys[::-1])
    assert all(np.array_equal(k[order], k[want]) for k in keys)

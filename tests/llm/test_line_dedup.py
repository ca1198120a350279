import hashlib
from collections import defaultdict

from changelake.llm.line_dedup import WHITE, drop_shared_lines
from changelake.llm.queries import line_dedup


def brute(docs):
    low = {c: c + 32 for c in range(65, 91)}
    holders = defaultdict(set)
    key = lambda x: x.strip(WHITE).translate(low)
    for i, t in docs:
        for x in (t or "").split("\n"):
            if len(key(x)) >= 20:
                holders[key(x)].add(i)
    out = {}
    for i, t in docs:
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        out[i] = (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    return out


def check(spark, root):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in line_dedup(spark, root).collect()}
    assert got == brute(docs)


def test_given_tables(spark, small_root, odd_root):
    check(spark, small_root)
    check(spark, odd_root)


def test_odd_texts(spark, make_docs):
    line = "a line that is shared by several documents"
    check(spark, make_docs([None, "", "\n\n", line, f"\t{line.upper()} \n{line}", f"x\n{line}\r\ny", "é" * 19 + "\n" + "é" * 20,
                            "é" * 20 + "\n" + "É" * 20, "é" * 20, "z " * 90000 + "\n" + line]))


def test_empty_table_and_small_filter(spark, make_docs):
    docs = spark.read.parquet(make_docs([f"{i % 7} some line which repeats {i % 7}\nown line number {i:09d}" for i in range(500)])
                              + "/documents.parquet")
    assert drop_shared_lines(docs.limit(0)).count() == 0
    wide, narrow = (drop_shared_lines(docs, filter_bytes=b).select("id", "kept", "n_dropped").collect() for b in (1 << 20, 1 << 7))
    assert sorted(wide) == sorted(narrow)
    assert sum(r.n_dropped for r in wide) == 493


def test_clashing_columns_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "the same line everywhere here", 1), (1, "the same line everywhere here", 2),
                                  (1, "the same line everywhere here", 3), (2, "the same line everywhere here", 4)],
                                 "doc_id long, text string, key int").withColumnRenamed("key", "drops")
    assert {r.n_dropped for r in drop_shared_lines(docs).collect()} == {0}

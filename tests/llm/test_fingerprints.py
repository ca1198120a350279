import hashlib
import re

from pyspark.sql import functions as F

from changelake.llm.fingerprints import containment, distinct_shingles, fingerprint, merge, resemblance, words
from changelake.llm.queries import document_fingerprints


def runs(tokens):
    return {tuple(tokens[k:k + 5]) for k in range(len(tokens) - 4)} or ({tuple(tokens)} if tokens else set())


def shingles(text):
    w = re.findall(r"[\u3040-\u30ff\u3400-\u9fff]|[^\x20\x09-\x0D\u3040-\u30ff\u3400-\u9fff]+", text)
    return runs(w) | (runs(" ".join(w)) if len(w) < 10 else set())


def alike(a, b):
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def check(spark, root):
    got = {r.doc_id: r for r in document_fingerprints(spark, root).collect()}
    docs = sorted((d.doc_id, d.text or "") for d in spark.read.parquet(f"{root}/documents.parquet").collect())
    assert len(got) == len(docs)
    for k, (i, text) in enumerate(docs):
        after, half, r = docs[(k + 1) % len(docs)][1], len(text) // 2, got[i]
        edited = text[:len(text) - half] + after[:half]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert abs(r.near_edited - alike(text, edited)) < 0.25 and abs(r.near_next - alike(text, after)) < 0.25
        if text == edited:
            assert r.fingerprint == r.edited_fingerprint and r.near_edited == 1


def test_documents(spark, odd_root, make_docs):
    check(spark, odd_root)
    check(spark, make_docs([None, "", "one", "a b c d e f", "é" * 9, "x y " * 50000, "\n\t", "last one here"],
                           [-5000, -1, 0, 7, 1023, 1024, 1 << 40, 1 << 50]))


def test_edits_of_texts_without_spaces_and_short_texts(spark, make_docs):
    han = "".join(chr(0x4E00 + 37 * k % 5000) for k in range(600))
    root = make_docs([han, "".join(chr(0x3041 + k % 80) for k in range(500)), "a shortish headline", "".join(map(str, range(40))), "other words entirely here", ""], range(6))
    check(spark, root)
    near = {r.doc_id: r.near_edited for r in document_fingerprints(spark, root).collect()}
    assert min(near[k] for k in range(5)) > 0.1 and near[0] > 0.2


def test_estimates(spark):
    texts = [(" ".join(map(str, range(4000))), " ".join(map(str, range(2000, 6000))))]
    a, b = fingerprint(F.col("x")), fingerprint(F.col("y"))
    got = spark.createDataFrame(texts, "a string, b string").select(words(F.col("a")).alias("x"), words(F.col("b")).alias("y")) \
        .select(resemblance(a, b), containment(a, b), distinct_shingles(a), distinct_shingles(merge(a, b))).first()
    for value, true in zip(got, (1 / 3, 0.5, 3996, 5996)):
        assert abs(value - true) < 0.3 * true

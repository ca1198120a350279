import numpy as np

from changelake.llm.queries import toxicity, toxicity_model
from changelake.llm.toxicity import STRETCHES, features, score_toxicity, train_toxicity


def test_held_out_documents(spark, small_root):
    root = small_root.replace("sf0.001", "sf0.1")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    rows = toxicity(spark, root).collect()
    assert len(rows) == spark.read.parquet(f"{root}/documents.parquet").count() and all(0 <= r.score <= 1 for r in rows)
    held = [(r.predicted, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id in labels]
    found = sum(p and y for p, y in held)
    assert found >= 0.85 * sum(p for p, _ in held) and found >= 0.85 * sum(y for _, y in held)


def test_disguised_insults_and_odd_texts(spark, small_root):
    root = small_root.replace("sf0.001", "sf0.1")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = toxicity_model(spark, docs, root)
    toxic = ["you idiot", "an id.iot", "such a m-o-r-o-n", "i d i o t", "patheetic", "ST*UPID man", "worthless thing " * 40000]
    clean = [None, "", "...", "the and thing", "a b c", "éèê", "\0", "thention erheing of the station"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(toxic + clean)], "doc_id long, text string")
    score = {r.id: r.score for r in score_toxicity(rows, model).collect()}
    assert [score[i] > 0.5 for i in sorted(score)] == [True] * len(toxic) + [False] * len(clean), score
    assert score_toxicity(rows.limit(0), model).count() == 0


def test_no_labels_give_one_score(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (3, 1)], "doc_id long, toxic int")
    assert len({r.score for r in score_toxicity(docs, train_toxicity(docs, labels)).collect()}) == 1


def test_features_count_stretched_triples():
    def slow(word):
        out, word = {}, " " + word
        for a, b, weight in STRETCHES:
            for k in range(len(word) - b):
                u = word[k] + word[k + a] + word[k + b]
                out[u] = out.get(u, 0) + weight
        return out

    f, _ = features(["banana", "bandana"])
    x, y = slow("banana"), slow("bandana")
    dot = lambda a, b: sum(v * b.get(u, 0) for u, v in a.items())
    assert np.isclose(f[0] @ f[1], dot(x, y) / (dot(x, x) * dot(y, y)) ** 0.5, atol=1e-5)


def made_up_docs(spark, toxic, clean):
    """Labelled documents, each a made-up sentence between ordinary words."""
    filler = "river stone garden window paper letter morning table winter summer market street".split()
    said = [(t, 1) for t in toxic] + [(t, 0) for t in clean]
    rows = [(i, " ".join([*(filler[(i * k) % 12] for k in (1, 5, 7)), text, *(filler[(i * k + i // 12) % 12] for k in (1, 5, 11))]), y)
            for i, (text, y) in enumerate(said)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return df.select("doc_id", "text"), df.select("doc_id", "toxic")


def predicted(spark, model, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.score > 0.5 for r in score_toxicity(rows, model).orderBy("id").collect()]


def test_rare_insults_are_learned(spark):
    # the numbers keep the documents apart, as copies count once
    docs, labels = made_up_docs(spark, [f"you idiot {k}" for k in range(600)] + [f"du quabbelkopf {k}" for k in range(8)],
                                [f"you friend {k}" for k in range(1200)] + [f"du freund {k}" for k in range(100)])
    assert predicted(spark, train_toxicity(docs, labels), ["du quabbelkopf", "you idiot", "du freund", "garden window"]) == [True, True, False, False]


def test_ordinary_words_can_be_toxic_together(spark):
    # Made-up sentences: every word of the toxic one is as common in clean documents.
    clean = ["would nobody else come", "you would like it", "they miss the bus", "nobody saw you", "i miss it and would go"]
    docs, labels = made_up_docs(spark, ["nobody would miss you"] * 60, clean * 60)
    got = predicted(spark, train_toxicity(docs, labels), ["Nobody would miss you!", "garden nobody would  miss you window", *clean, "garden window"])
    assert got == [True] * 2 + [False] * 6

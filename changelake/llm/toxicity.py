"""Toxicity scores from a support vector machine on subsequence string kernels.

The kernel of two words counts the letter triples they share as subsequences;
a triple weighs less the more it is stretched, so an insult with inserted or
missing letters stays close to the insult.  Digits and signs are passed over, and
letters that stand alone in a row ("i d i o t") are read as one word.

Words of labelled sentences serve as Nystroem landmarks.  The kernel's features
are explicit, so the trained machine folds into one weight for each triple, and
scoring a text is a table lookup for each of its triples.

Ordinary words can be toxic together ("nobody would miss you").  Such phrases are
learned as pairs of words that follow each other within REACH_WORDS words, and the words
of a learned pair count as toxic.  A logistic curve turns the share of toxic words in a
text into its score.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.llm.common import map_batches, mix, packed_rows, staged, with_fields

DECAY, REACH = 0.6, 5
STRETCHES = [(a, b, DECAY ** (b - 2)) for b in range(2, REACH + 1) for a in range(1, b)]
SPACE, OTHER = 0, 31
CODES = np.full(256, OTHER, np.uint16)
CODES[[*b" \t\n\r\x0b\x0c"]] = SPACE
for _k in range(26):
    CODES[65 + _k] = CODES[97 + _k] = 1 + _k
for _k in range(128, 192):  # last bytes of other letters share three codes
    CODES[_k] = 27 + _k % 3
REACH_WORDS = 3
PLACES = mix(np.arange(1, 65)) | np.uint64(1)  # a factor for each place in a word, to hash words
MARGINS = np.arange(0, 1.2, 0.1)  # candidates for the border of toxic words, above the machine's threshold
LETTER_GROUP = 1 << 18  # bytes of text scored together
# The length of a word's feature vector, by its number of letters.
NORMS = np.sqrt([max(1e-9, sum(max(0, n - b) * w * w for _, b, w in STRETCHES)) for n in range(4096)])


def word_letters(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter codes of all texts, the word each belongs to and the text of each word.

    A word begins with the space before it, so that triples know word starts.
    """
    data = np.frombuffer(b"".join(b" " + t for t in texts), np.uint8)
    first = np.zeros(len(data), bool)
    first[np.cumsum([0] + [len(t) + 1 for t in texts])[:-1]] = True
    code = CODES[data]
    keep = code != OTHER
    code, first = code[keep], first[keep]
    word = np.cumsum(code == SPACE) - 1
    size = np.bincount(word) - 1
    apart = (code != SPACE) | first | (size[word - 1] != 1) | (size[word] != 1)
    code, first = code[apart], first[apart]
    return code, np.cumsum(code == SPACE) - 1, (np.cumsum(first) - 1)[code == SPACE]


def triples(code: np.ndarray, word: np.ndarray):
    """For each stretch: the triple at every position, whether it lies in one word, and its weight."""
    for a, b, weight in STRETCHES:
        if len(code) > b:
            yield (code[:-b] << 10) | (code[a:a - b] << 5) | code[b:], word[:-b] == word[b:], weight


def word_values(code: np.ndarray, word: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weighted, normalized triples of every word; words under three letters have none."""
    total = np.zeros(len(code), np.float32)
    for triple, inside, weight in triples(code, word):
        total[:len(triple)] += weights[triple] * (inside * np.float32(weight))
    return np.bincount(word, total) / NORMS[np.minimum(np.bincount(word), len(NORMS) - 1)]


def word_pairs(code: np.ndarray, word: np.ndarray, owner: np.ndarray):
    """Pairs of words of one text up to REACH_WORDS apart: first and second word, and a hash of both."""
    start = np.flatnonzero(code == SPACE)
    place = np.minimum(np.arange(len(code)) - start[word], len(PLACES) - 1)
    key = np.add.reduceat(code * PLACES[place], start)
    full = np.flatnonzero(np.bincount(word) > 1)
    for gap in range(1, REACH_WORDS + 1):
        a, b = full[:-gap], full[gap:]
        a, b = a[owner[a] == owner[b]], b[owner[a] == owner[b]]
        yield a, b, mix(mix(key[a]) + key[b]).view(np.int64)


@dataclass
class ToxicityModel:
    """Weights of letter triples, the value from which a word is toxic, the curve from toxic words to a score, and toxic pairs of words."""

    weights: np.ndarray
    border: float
    slope: float
    shift: float
    pairs: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def toxic_words(self, texts: list[str], borders: list[float]) -> np.ndarray:
        """How much of each text is toxic under each border: log of the share of its words, 0 for none."""
        out, group, size, done = np.zeros((len(texts), len(borders))), [], 0, 0
        for k, text in enumerate(texts):
            group.append(text.encode())
            size += len(group[-1])
            if size >= LETTER_GROUP or k == len(texts) - 1:
                code, word, owner = word_letters(group)
                value = word_values(code, word, self.weights)
                if len(self.pairs):
                    for a, b, pair in word_pairs(code, word, owner):
                        known = np.isin(pair, self.pairs)
                        value[a[known]] = value[b[known]] = np.inf
                words = np.bincount(owner)
                for j, border in enumerate(borders):
                    out[done:k + 1, j] = np.bincount(owner[value > border], minlength=len(words)) / words
                group, size, done = [], 0, k + 1
        return np.log1p(1000 * out)

    def scores(self, texts: list[str]) -> np.ndarray:
        return logistic(self.slope * self.toxic_words(texts, [self.border])[:, 0] + self.shift)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Normalized explicit kernel features, one row for each word, and the triple of each column.

    Only triples that some word holds have a column.
    """
    code, word, _ = word_letters([w.encode() for w in words])
    found = [(word[:len(triple)][inside], triple[inside], np.full(int(inside.sum()), weight, np.float32))
             for triple, inside, weight in triples(code, word)]
    row, triple, weight = map(np.concatenate, zip(*found))
    used, column = np.unique(triple, return_inverse=True)
    out = np.zeros((len(words), len(used)), np.float32)
    np.add.at(out, (row, column), weight)
    out /= np.maximum(1e-9, np.sqrt(np.einsum("ij,ij->i", out, out)))[:, None]
    return out, used


def fit_machine(toxic: list[str], clean: list[str], landmarks: int = 64, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights of letter triples and threshold of a squared-hinge machine on Nystroem features.

    All toxic words are landmarks, so that rare ones without letters in common
    with others count too, and ``landmarks`` of the clean ones.
    """
    x, used = features(toxic + clean)
    y = np.repeat([1.0, -1.0], [len(toxic), len(clean)])
    marks = x[:len(toxic) + landmarks]
    value, vector = np.linalg.eigh(marks @ marks.T + 1e-3 * np.eye(len(marks)))
    project = marks.T @ (vector / np.sqrt(value)).astype(np.float32)  # triples to Nystroem features
    z = x @ project
    share = np.where(y > 0, 0.5 / len(toxic), 0.5 / len(clean))
    w, b = np.zeros(z.shape[1]), -1.0
    for _ in range(steps):
        slack = share * np.maximum(0, 1 - y * (z @ w + b)) * y
        w += z.T @ slack - 0.002 * w
        b += slack.sum()
    weights = np.zeros(1 << 15, np.float32)
    weights[used] = project @ w
    return weights, float(-b)


def fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve, by Newton steps with a weak pull towards no slope; steps that overshoot are halved."""
    t = np.zeros(2)
    a = np.stack([x, np.ones(len(x))], axis=1)

    def loss(t):
        return np.logaddexp(0, a @ t).sum() - y @ (a @ t) + 0.005 * t @ t

    for _ in range(50):
        p = logistic(a @ t)
        slope = a.T @ (y - p) - 0.01 * t
        step = np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + 0.01 * np.eye(2), slope)
        while np.abs(step).max() > 1e-9 and loss(t + step) > loss(t):
            step = step / 2
        t = t + step
    return float(max(0.0, t[0])), float(t[1])


def more_toxic(counts: DataFrame, n_toxic: int, n_clean: int, min_docs: int) -> DataFrame:
    """Rows of ``counts`` (``toxic`` of ``n`` documents) that toxic documents hold ten times as often, and not by chance.

    Chernoff's bound on the chance is below one in the number of rows tested, so
    that about one row at most passes by chance, whatever the size of the corpus.
    """
    tested = counts.where(F.col("n") >= min_docs)
    base = (n_toxic + 0.5) / (n_toxic + n_clean + 1)
    share = F.col("toxic") / F.col("n")
    clean = F.col("n") - F.col("toxic")
    evidence = F.col("toxic") * F.log(share / base) + F.when(clean > 0, clean * F.log((1 - share) / (1 - base))).otherwise(0.0)
    return tested.where((F.col("toxic") >= min_docs) & (odds(n_toxic, n_clean) >= 10)).where(evidence >= float(np.log(max(1, tested.count()))))


def odds(n_toxic: int, n_clean: int) -> Column:
    return (F.col("toxic") + 0.5) * (n_clean + 1) / ((F.col("n") - F.col("toxic") + 0.5) * (n_toxic + 1))


def toxic_pairs(known: DataFrame, model: ToxicityModel, n_toxic: int, n_clean: int, min_docs: int, most: int) -> np.ndarray:
    """Hashes of the word pairs that toxic documents hold more often, without words that are toxic alone."""
    def each(batch):
        pairs, labels = [np.zeros(0, np.int64)], []
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            code, word, owner = word_letters([text.encode()])
            plain = word_values(code, word, model.weights) <= model.border
            pairs.append(np.unique(np.concatenate([pair[plain[a] & plain[b]] for a, b, pair in word_pairs(code, word, owner)])))
            labels.append(label)
        return {"pair": np.concatenate(pairs), "label": np.repeat(np.array(labels, np.int64), [len(p) for p in pairs[1:]])}

    counts = map_batches(known.select("text", "label"), "pair long, label long", lambda: each) \
        .groupBy("pair").agg(F.sum("label").alias("toxic"), F.count("*").alias("n")).where(F.col("n") >= min_docs)
    found = more_toxic(staged(counts, "pairs"), n_toxic, n_clean, min_docs).orderBy(F.desc("toxic"), "pair").limit(most).collect()
    return np.array([r.pair for r in found], np.int64)


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", sample_docs: int = 20000, min_docs: int = 3,
                   toxic_words: int = 500, clean_words: int = 1000, phrases: int = 100000) -> ToxicityModel:
    """Fit a model on at most ``sample_docs`` labelled documents, chosen by a hash of their ids.

    Toxic words are those that toxic documents hold ten times as often as clean
    ones, in ``min_docs`` documents or more and too often for chance.  The machine
    learns from the ``toxic_words`` most frequent of them and from ``clean_words``
    others; more words take more memory in the driver.  At most ``phrases`` pairs of
    words are learned in the same way.  Null labels are left out.  Without toxic
    words and pairs, the model returns the share of toxic documents as every score.
    """
    marked = labels.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{label_col}`").cast("int").alias("label")) \
        .dropna().dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(sample_docs)
    rows = packed_rows(docs, id_col, text_col).select("id", "text")
    known = staged(rows.join(staged(marked, "labels"), "id").groupBy(F.sha2("text", 256).alias("digest"))
                   .agg(F.first("text").alias("text"), F.max("label").alias("label")), "labelled")
    count = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    n_toxic, n_clean = count.get(1, 0), count.get(0, 0)
    words = known.select("label", F.explode(F.array_distinct(F.split(F.lower("text"), r"[\s!-@\[-`{-~]+"))).alias("word")) \
        .where(F.length("word").between(3, 40)).groupBy("word").agg(F.sum("label").alias("toxic"), F.count("*").alias("n"))
    words = staged(words, "words")
    toxic = [r.word for r in more_toxic(words, n_toxic, n_clean, min_docs).orderBy(F.desc("toxic"), "word").limit(toxic_words).collect()]
    clean = [r.word for r in words.where((F.col("toxic") < F.col("n")) & (odds(n_toxic, n_clean) < 3))
             .orderBy(F.xxhash64("word"), "word").limit(clean_words).collect()]
    base = (n_toxic + 0.5) / (n_toxic + n_clean + 1)
    model = ToxicityModel(np.zeros(1 << 15, np.float32), 1.0, 0.0, float(np.log(base / (1 - base))))
    if toxic and clean:
        # the plainest insults are also learned with an inserted letter
        disguised = [w[:k] + w[k] + w[k:] for w in toxic[:10] for k in range(1, min(len(w), 8) - 1)]
        model.weights, middle = fit_machine(toxic + disguised, clean)
        model.border = middle
    if n_toxic and n_clean:
        model.pairs = toxic_pairs(known, model, n_toxic, n_clean, min_docs, phrases)
    if toxic and clean or len(model.pairs):
        borders = [model.border + margin for margin in MARGINS]
        seen = map_batches(known.select("text", "label"), "shares array<double>, label int", lambda: lambda batch: {
            "shares": pa.array(model.toxic_words(batch.column("text").to_pylist(), borders).tolist(), pa.list_(pa.float64())),
            "label": batch.column("label")}).toArrow()
        x = seen["shares"].combine_chunks().flatten().to_numpy().reshape(-1, len(borders))
        y = seen["label"].to_numpy()
        curves = [fit_logistic(x[:, j], y) for j in range(len(borders))]
        loss = [-np.log(np.maximum(1e-9, np.abs(1 - y - logistic(a * x[:, j] + b)))).sum() for j, (a, b) in enumerate(curves)]
        # the lowest border that does about as well as the best one leaves room for disguised words
        best = next(j for j, x in enumerate(loss) if x <= 1.1 * min(loss))
        model.border, (model.slope, model.shift) = borders[best], curves[best]
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``row``, ``text`` and ``score``, 0 to 1.

    Only the text is read.  Null and empty texts score as texts without any
    toxic word; repeated rows score alike; an empty table gives no rows.
    """
    rows = packed_rows(docs, id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def each(batch):
        return {c: batch.column(c) for c in ("id", "row", "text")} | {
            "score": pa.array(shared.value.scores(batch.column("text").to_pylist()))}

    return map_batches(rows, with_fields(rows, ["id", "row", "text"], "score double"), lambda: each)

import random

import numpy as np
from pyspark.sql import functions as F

from parcelgrid.llm import toxicity as tox

# Invented words: one text in four holds an insult made up for this test.
PLAIN = [f"{a}{b}" for a in ("ba", "do", "ki", "lu", "me", "no") for b in ("ran", "sel", "tip", "vor", "wen", "zug")]


def made_texts(n, seed):
    rng = random.Random(seed)
    texts, labels = [], []
    for _ in range(n):
        words = rng.choices(PLAIN, k=rng.randint(3, 80))
        toxic = rng.random() < 0.25
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(["grumbold", "Grumbolds", "snarfle!"]))
        texts.append(" ".join(words))
        labels.append(int(toxic))
    return texts, labels


def test_learns_made_up_insults_and_handles_odd_rows(spark, documents):
    texts, labels = made_texts(900, 1)
    docs = documents(list(enumerate(texts)))
    marks = spark.createDataFrame([*enumerate(labels), (None, 1), (5000, None)], "doc_id long, toxic int")
    model = tox.fit_classifier(docs, marks)
    fresh, expected = made_texts(400, 2)
    odd = [None, "", "fine " * 40_000, "fine " * 40_000 + "grumbold", "fine", "fine"]
    rows = documents(list(enumerate(fresh + odd)))
    scored = rows.select("doc_id", tox.toxicity(model, F.col("text")).alias("score")).collect()
    scores = np.array([r.score for r in sorted(scored, key=lambda r: r.doc_id)])
    assert ((scores >= 0) & (scores <= 1)).all()
    assert ((scores[:400] >= 0.5) == np.array(expected)).mean() > 0.97
    empty, none, long, long_toxic, one, same = scores[400:]
    assert empty == none < 0.5 and one == same
    assert long < 0.5 <= long_toxic


def test_pooling_gradient_matches_finite_differences():
    model, hasher = tox.TextCnn(), tox.Hasher()
    texts, labels = made_texts(12, 3)
    words, toxic = [hasher.words(t) for t in texts], np.array(labels, float)

    def loss():
        odds = np.maximum(model.pooled(words)[0] + model.biases, 0) @ model.head[:-1] + model.head[-1]
        return np.mean(np.log1p(np.exp(odds)) - toxic * odds)

    gradients = model.gradients(words, toxic)
    for weights, gradient in zip([model.embedding, *model.kernels, model.biases, model.head], gradients):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        kept, step = weights[at], 1e-2
        weights[at] = kept + step
        above = loss()
        weights[at] = kept - step
        slope = (above - loss()) / (2 * step)
        weights[at] = kept
        assert abs(slope - gradient[at]) < 0.1 * abs(gradient[at]) + 1e-4


def test_without_labels_nothing_is_toxic(spark, documents):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    model = tox.fit_classifier(documents([]), none)
    assert documents([]).select(tox.toxicity(model, F.col("text"))).collect() == []
    assert documents([(1, "any")]).select(tox.toxicity(model, F.col("text")).alias("s")).first().s < 0.5

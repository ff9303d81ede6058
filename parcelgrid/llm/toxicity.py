"""Toxicity scores from a small convolutional text classifier."""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelgrid.config import ship_package
from parcelgrid.llm.common import read_table

WORD = re.compile(r"\w+")
BUCKETS = 1 << 16
WIDTHS = (1, 2, 3)
# First letters of a word that stand for its stem.
STEM = 4
PAD = 0
# Words that one convolution takes at once; longer texts go through in slices.
SLICE = 1 << 15
# Labelled rows that the classifier is fitted on at most.
SAMPLE_ROWS = 12_000
# Frequent short words by which a text's language is told, for its threshold.
FUNCTION_WORDS = {
    "en": "the and that of to with for this are was",
    "de": "der die und das den nicht von ist mit ein",
    "fr": "le les et des est dans que une pour qui",
    "es": "el los y del las una por con para se",
}


def bucket(word: str) -> int:
    """Place of a word in the embedding table; place 0 is kept for padding."""
    return 1 + zlib.crc32(word.encode("utf-8", "surrogatepass")) % (BUCKETS - 1)


class Hasher(dict):
    """Two buckets of each word, remembered once seen: the word's and its stem's.

    The stem, the first letters, lets inflected forms share what is learned.
    Both buckets are packed into one integer, the word's in the low half.
    """

    def __missing__(self, word: str) -> int:
        if len(self) > 1_000_000:
            self.clear()
        self[word] = packed = bucket(word) + BUCKETS * bucket(f"{word[:STEM]}-")
        return packed

    def words(self, text: str | None) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, WORD.findall((text or "").lower())), np.int64)


def language_counts() -> np.ndarray:
    """For each bucket, which languages' function words fall into it."""
    hasher, table = Hasher(), np.zeros((BUCKETS, len(FUNCTION_WORDS)), np.int32)
    for at, words in enumerate(FUNCTION_WORDS.values()):
        table[hasher.words(words) % BUCKETS, at] = 1
    return table


@dataclass
class TextCnn:
    """Hashed word embeddings, filters of several widths, max pooling and one linear unit.

    ``thresholds`` holds the raw score from which a text counts as toxic, by
    the language its function words suggest; the last entry is for texts
    without any.
    """

    dims: int = 8
    filters: int = 12
    seed: int = 7
    embedding: np.ndarray = field(init=False)
    kernels: list[np.ndarray] = field(init=False)
    biases: np.ndarray = field(init=False)
    head: np.ndarray = field(init=False)
    thresholds: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        rng = np.random.default_rng(self.seed)
        normal = lambda scale, *shape: rng.normal(0, scale, shape).astype(np.float32)
        self.embedding = normal(0.3, BUCKETS, self.dims)
        self.embedding[PAD] = 0
        self.kernels = [normal((w * self.dims) ** -0.5, w * self.dims, self.filters) for w in WIDTHS]
        self.biases = np.zeros(len(WIDTHS) * self.filters, np.float32)
        self.head = np.append(normal(0.1, len(self.biases)), np.float32(-1))
        self.thresholds = np.zeros(len(FUNCTION_WORDS) + 1)

    def vectors(self, words: np.ndarray) -> np.ndarray:
        return self.embedding[words % BUCKETS] + self.embedding[words // BUCKETS]

    def pooled(self, texts: list[np.ndarray], where: bool = False) -> tuple[np.ndarray, np.ndarray | None, np.ndarray]:
        """Strongest response of every filter in each text and, with ``where``, the words behind it."""
        gap = np.full(max(WIDTHS) - 1, PAD, np.int64)
        parts = [x for text in texts for x in (text, gap)]
        words = np.concatenate([*parts, gap])
        starts = np.concatenate([[0], np.cumsum([len(t) + len(gap) for t in texts])[:-1]])
        length = len(words) - len(gap)
        found, at = [], []
        vectors = self.vectors(words)
        for width, kernel in zip(WIDTHS, self.kernels):
            windows = np.concatenate([vectors[j: j + length] for j in range(width)], axis=1)
            response = windows @ kernel
            for back in range(1, width):  # windows that reach into the next text count as empty
                response[starts[1:] - back] = 0
            best = np.maximum.reduceat(response, starts, axis=0)
            found.append(best)
            if where:
                hit = response == np.repeat(best, np.diff(np.append(starts, length)), axis=0)
                row, unit = np.nonzero(hit)
                text = np.searchsorted(starts, row, side="right") - 1
                place = np.zeros(best.shape, np.int64)
                place[text[::-1], unit[::-1]] = row[::-1]
                place[place > np.append(starts[1:], length)[:, None] - width] = length - len(gap)
                at.append(place)
        return np.concatenate(found, axis=1), np.stack(at) if where else None, words

    def raw_scores(self, texts: list[np.ndarray]) -> np.ndarray:
        """Log-odds of each text, read whole; long texts pass in overlapping slices."""
        overlap = max(WIDTHS) - 1
        slices = [(n, text[a: a + SLICE + overlap]) for n, text in enumerate(texts) for a in range(0, max(len(text), 1), SLICE)]
        strongest = np.full((len(texts), len(self.biases)), -np.inf, np.float32)
        batch, size = [], 0
        for at, (n, part) in enumerate(slices):
            batch.append((n, part))
            size += len(part) + overlap
            if size > SLICE or at == len(slices) - 1:
                owner, parts = zip(*batch)
                np.maximum.at(strongest, np.array(owner), self.pooled(list(parts))[0])
                batch, size = [], 0
        return np.maximum(strongest + self.biases, 0) @ self.head[:-1] + self.head[-1]

    def language(self, texts: list[np.ndarray]) -> np.ndarray:
        counts = language_counts()
        sums = np.array([counts[text % BUCKETS].sum(axis=0) for text in texts]).reshape(len(texts), -1)
        return np.where(sums.any(axis=1), sums.argmax(axis=1), len(FUNCTION_WORDS))

    def scores(self, texts: list[np.ndarray]) -> np.ndarray:
        """Toxicity between 0 and 1; 0.5 is the threshold of the text's language."""
        margin = self.raw_scores(texts) - self.thresholds[self.language(texts)]
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))

    def fit(self, texts: list[np.ndarray], toxic: np.ndarray, steps: int = 1000, batch: int = 64, rate: float = 0.01) -> None:
        """Fit weights on four fifths of the texts and the thresholds on the rest."""
        rng = np.random.default_rng(self.seed)
        order = rng.permutation(len(texts))
        tuning, order = order[: len(texts) // 5], order[len(texts) // 5:]
        weights = [self.embedding, *self.kernels, self.biases, self.head]
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        step = 0
        while step < steps:
            rng.shuffle(order)
            for at in range(0, len(order), batch):
                own = order[at: at + batch]
                step += 1
                for w, g, m, v in zip(weights, self.gradients([texts[i] for i in own], toxic[own]), first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
                self.embedding[PAD] = 0
        self.calibrate([texts[i] for i in tuning], toxic[tuning])

    def gradients(self, texts: list[np.ndarray], toxic: np.ndarray) -> list[np.ndarray]:
        best, places, words = self.pooled(texts, where=True)
        active = np.maximum(best + self.biases, 0)
        odds = active @ self.head[:-1] + self.head[-1]
        error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - toxic).astype(np.float32) / len(texts)
        head = np.append(error @ active, error.sum())
        back = np.outer(error, self.head[:-1]) * (active > 0)
        embedding, kernels = np.zeros_like(self.embedding), []
        for n, (width, kernel) in enumerate(zip(WIDTHS, self.kernels)):
            own = back[:, n * self.filters: (n + 1) * self.filters]
            used = words[places[n][..., None] + np.arange(width)]
            inputs = self.vectors(used).reshape(*own.shape, -1)
            kernels.append(np.einsum("tf,tfd->df", own, inputs))
            spread = (own[..., None] * kernel.T[None]).reshape(*used.shape, self.dims)
            np.add.at(embedding, used % BUCKETS, spread)
            np.add.at(embedding, used // BUCKETS, spread)
        return [embedding, *kernels, back.sum(axis=0), head]

    def calibrate(self, texts: list[np.ndarray], toxic: np.ndarray, least: int = 20) -> None:
        """Per language, the threshold of the best F1.

        Where toxic texts are few, the overall threshold holds, or even odds.
        """
        if toxic.sum() < least:
            return
        raw, language = self.raw_scores(texts), self.language(texts)
        overall = best_threshold(raw, toxic)
        for at in range(len(self.thresholds)):
            own = language == at
            self.thresholds[at] = best_threshold(raw[own], toxic[own]) if toxic[own].sum() >= least else overall


def best_threshold(raw: np.ndarray, toxic: np.ndarray) -> float:
    """The middle of the gap between raw scores at which F1 is highest."""
    order = np.argsort(-raw, kind="stable")
    hits = np.cumsum(toxic[order])
    f1 = 2 * hits / (np.arange(1, len(raw) + 1) + toxic.sum())
    f1[:-1][raw[order][:-1] == raw[order][1:]] = -1
    cut = int(f1.argmax())
    ranked = np.append(raw[order], raw.min() - 1)
    return float(ranked[cut] + ranked[cut + 1]) / 2


def fit_classifier(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> TextCnn:
    """Fit on at most ``sample_rows`` labelled documents, picked by a hash of their ids.

    ``labels`` has ``doc_id`` and ``toxic``; rows with a null in either are
    passed over.  With no usable label, every text scores below 0.5.
    """
    picked = labels.select("doc_id", "toxic").dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    texts = docs.select("doc_id", "text")
    rows = texts.join(F.broadcast(picked), "doc_id").select("doc_id", "text", "toxic").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"] or "", r["toxic"]))
    model, hasher = TextCnn(), Hasher()
    toxic = np.array([float(r["toxic"] == 1) for r in rows])
    if toxic.any():
        model.fit([hasher.words(r["text"]) for r in rows], toxic)
    return model


def toxicity(model: TextCnn, text: Column) -> Column:
    """Score between 0 and 1 of a text column; from 0.5 on a text counts as toxic.

    Null texts score like empty ones.  A text is read whole, whatever its length.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores([HASHER.words(t) for t in texts]), dtype="float64")

    return score(text)


# Each Python worker's own memory of words.
HASHER = Hasher()


def learnable(doc_id: Column) -> Column:
    """Whether a document's label may be learned from: four of five, by checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 != 0


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fifth.

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted``.  Only the
    text enters a score.  Null texts score like empty ones.
    """
    ship_package(spark)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(learnable(F.col("doc_id")))
    model = fit_classifier(docs, labels)
    return docs.select(
        "doc_id",
        F.coalesce(~learnable(F.col("doc_id")), F.lit(False)).alias("held_out"),
        toxicity(model, F.col("text")).alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

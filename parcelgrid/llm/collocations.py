"""Phrase collocations: word sequences that occur together more often than their parts suggest."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelgrid.config import ship_package
from parcelgrid.llm.common import read_table, stored

# Bytes that end a piece of text; a phrase never reaches past one.  They all become a full stop.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
STOP = b"."
FOLD = bytes(c + 32 if 65 <= c <= 90 else STOP[0] if c in PIECE_ENDS else c for c in range(256))
# Bytes of text whose phrases one step sorts.
SLICE_BYTES = 2 << 20
# Slots of the filter that tells frequent phrases from most others: 8 MB at any size of the corpus.
FILTER_BITS = 26
BITMAP_SLOTS = 1 << 15
# Hash buckets of a language in which its best phrases are ranked first.
RANK_BUCKETS = 64


def slices(texts: Iterable[bytes], size: int = SLICE_BYTES) -> Iterator[bytes]:
    """The folded texts in slices of about ``size`` bytes, cut only where a piece ends."""
    held, total = [], 0
    for text in texts:
        text = text.translate(FOLD)
        start = 0
        while len(text) - start > size:
            end = text.rfind(STOP, start, start + size)
            end = end if end > start else text.find(STOP, start + size)
            if end < 0:
                break
            yield text[start:end]
            start = end
        held.append(text[start:])
        total += len(text) - start
        if total >= size:
            yield STOP.join(held)
            held, total = [], 0
    if held:
        yield STOP.join(held)


def encoded_words(text: bytes) -> tuple[np.ndarray, pa.Array]:
    """Words as numbers, in text order, and the words by number; -1 where a piece ends."""
    text = text.replace(STOP, b" . ")
    words = pc.ascii_split_whitespace(pa.array([text], pa.large_string())).values
    words = words.filter(pc.not_equal(words, "")).dictionary_encode()
    codes, names = words.indices.to_numpy(zero_copy_only=False), words.dictionary
    stop = pc.index(names, pa.scalar(STOP.decode(), names.type)).as_py()
    return np.where(codes == stop, -1, codes) if stop >= 0 else codes, names


def sorted_phrases(codes: np.ndarray, starts: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """One start of each distinct phrase of ``words`` words at ``starts``, and how often it occurs.

    A multikey quicksort of pointers into ``codes``.  The words' numbers deal
    the pointers into partitions by leading word.  A partition is then split in
    three by its middle pointer's word at the current depth.  Pointers to
    smaller and to larger words stay at that depth; equal ones go one word
    deeper.  At full depth the size of an equal partition is its phrase's
    count.  All partitions are split in one pass over the pointers.
    """
    pointers = starts[np.argsort(codes[starts], kind="stable")]
    lead = codes[pointers]
    edges = np.flatnonzero(np.diff(lead, prepend=-2))
    depth = np.ones(len(edges), np.int64)
    found, counts = [], []
    while True:
        sizes = np.diff(edges, append=len(pointers))
        done = (sizes == 1) | (depth == words)
        found.append(pointers[edges[done]])
        counts.append(sizes[done])
        if done.all():
            return np.concatenate(found), np.concatenate(counts)
        pointers = pointers[np.repeat(~done, sizes)]
        sizes, depth = sizes[~done], depth[~done]
        edges = np.cumsum(sizes) - sizes
        own = np.repeat(np.arange(len(sizes)), sizes)
        keys = codes[pointers + depth[own]]
        side = 1 + np.sign(keys - keys[edges + sizes // 2][own]).astype(np.int8)
        part = 3 * own + side
        parts = np.bincount(part, minlength=3 * len(sizes))
        # A pointer's new place: where its part begins, and the pointers of that part before it.
        begins = np.cumsum(parts) - parts
        place = np.empty(len(pointers), np.int64)
        for third in range(3):
            chosen = np.flatnonzero(side == third)
            into = own[chosen]
            nth = np.arange(len(chosen)) - (np.cumsum(parts[third::3]) - parts[third::3])[into]
            place[chosen] = begins[3 * into + third] + nth
        moved = np.empty_like(pointers)
        moved[place] = pointers
        pointers = moved
        filled = parts > 0
        edges = begins[filled]
        depth = (np.repeat(depth, 3) + np.tile([0, 1, 0], len(depth)))[filled]


def slots(language: str, words: np.ndarray, *codes: np.ndarray) -> np.ndarray:
    """Filter slot of each phrase: the hashes of its words, folded in order."""
    folded = pd.util.hash_array(np.array([language], dtype=object))
    for code in codes:
        folded = (folded ^ words[code]) * np.uint64(0x9E3779B97F4A7C15)
        folded = folded ^ (folded >> np.uint64(29))
    return (folded >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def word_hashes(words: pa.Array) -> np.ndarray:
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)


def phrase_filter(frequent: DataFrame) -> np.ndarray:
    """A bitmap of fixed size in which each of the ``frequent`` phrases has set its slot.

    It lets every frequent phrase pass and stops most others.  A larger
    vocabulary makes it stop fewer, but never changes a result.
    """

    def hashed(batches):
        for batch in batches:
            for language in pc.unique(batch.column("lang")).to_pylist():
                own = batch.filter(pc.equal(batch.column("lang"), language)).column("phrase")
                words = pc.split_pattern(own, " ").flatten().dictionary_encode()
                codes = words.indices.to_numpy().reshape(len(own), -1)
                found = slots(language, word_hashes(words.dictionary), *codes.T)
                yield pa.RecordBatch.from_arrays([pa.array(found + 1)], names=["slot"])

    rows = frequent.select("lang", "phrase").mapInArrow(hashed, "slot long")
    maps = rows.groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    bitmap = np.zeros(((1 << FILTER_BITS) // BITMAP_SLOTS, BITMAP_SLOTS // 8), np.uint8)
    for part, bits in maps.collect():
        bitmap[part - 1] = np.frombuffer(bits, np.uint8)
    return bitmap.ravel()


def phrase_counts(texts: DataFrame, words: int, shorter: DataFrame | None) -> DataFrame:
    """Occurrences of the phrases of ``words`` words, as ``lang``, ``phrase`` and ``n``.

    ``shorter`` holds the frequent phrases with one word less.  Places where
    one of the two within a phrase is infrequent are abandoned before they are
    sorted.  Single words come with a row of a null phrase for each language,
    which counts all words.
    """
    spark = texts.sparkSession
    known = None if shorter is None else spark.sparkContext.broadcast(phrase_filter(shorter))

    def starts_of(language, codes, names):
        starts = np.flatnonzero(codes >= 0)
        if words == 1:
            return starts
        gaps = np.append(np.flatnonzero(codes < 0), len(codes))
        room = gaps[np.searchsorted(gaps, starts)] - starts
        inner = starts[room >= words - 1]
        slot = slots(language, word_hashes(names), *[codes[inner + k] for k in range(words - 1)])
        passes = np.zeros(len(codes) + 1, bool)
        passes[inner] = known.value[slot >> 3] >> (slot & 7) & 1
        return starts[(room >= words) & passes[starts] & passes[starts + 1]]

    def counted(batches):
        for batch in batches:
            languages = batch.column("lang")
            for language in pc.unique(languages).to_pylist():
                own = batch.column("text").filter(pc.equal(languages, language)).cast(pa.binary())
                for text in slices(value.as_py() for value in own):
                    codes, names = encoded_words(text)
                    starts = starts_of(language, codes, names)
                    if not len(starts):
                        continue
                    first, counts = sorted_phrases(codes, starts, words)
                    spelled = [names.take(pa.array(codes[first + k])) for k in range(words)]
                    phrases = pc.binary_join_element_wise(*spelled, pa.scalar(" ", names.type)).cast(pa.string())
                    if words == 1:
                        phrases = pa.concat_arrays([phrases, pa.nulls(1, pa.string())])
                        counts = np.append(counts, len(starts))
                    langs = pa.repeat(pa.scalar(language, pa.string()), len(counts))
                    yield pa.RecordBatch.from_arrays([langs, phrases, pa.array(counts, pa.int64())], names=["lang", "phrase", "n"])

    rows = texts.mapInArrow(counted, "lang string, phrase string, n long")
    return rows.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def scored(counts: DataFrame) -> DataFrame:
    """Phrases of two or more words with their weakest cut: ``a``, ``l``, ``r`` and ``score``.

    ``counts`` has ``lang``, ``phrase``, ``words`` (their number) and ``n``.
    Products are taken in decimals of 38 digits, so nothing is rounded.
    """
    parts = counts.select("lang", "phrase", "n")
    word = F.split("phrase", " ")
    joined = lambda start, length: F.array_join(F.slice(word, start, length), " ")
    cut = lambda k: F.struct(k.alias("k"), joined(F.lit(1), k).alias("left"), joined(k + 1, F.col("words") - k).alias("right"))
    cuts = counts.where("words > 1").select(
        "lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.transform(F.sequence(F.lit(1), F.col("words") - 1), cut)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "words", "a", "cut.*")
    cuts = cuts.join(parts.toDF("lang", "left", "l"), ["lang", "left"]).join(parts.toDF("lang", "right", "r"), ["lang", "right"])
    exact = {name: f"CAST({name} AS DECIMAL(19, 0))" for name in "alr"}
    score = F.expr(f"(1000000 * ({exact['a']} * {exact['a']})) DIV ({exact['l']} * {exact['r']})").cast("long")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("weakest")
    return cuts.groupBy("lang", "phrase", "words", "a").agg(weakest).select("lang", "phrase", "words", "a", "weakest.l", "weakest.r", "weakest.score")


def without_fragments(phrases: DataFrame, percent: int) -> DataFrame:
    """Leaves out phrases that lie within a longer one at least ``percent`` of the times."""
    word = F.split("phrase", " ")
    within = lambda length: F.transform(
        F.sequence(F.lit(1), F.col("words") - length + 1), lambda start: F.array_join(F.slice(word, start, length), " "))
    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), within)))
    longer = phrases.where("words > 2").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    joined = phrases.join(longer, ["lang", "phrase"], "left")
    return joined.where(F.col("longer").isNull() | (100 * F.col("longer") < percent * F.col("a"))).drop("longer")


def collocations(
    docs: DataFrame, text_column: str = "text", language_column: str = "lang",
    most_words: int = 3, least_count: int = 10, fragment_percent: int = 50, best: int = 2000,
) -> DataFrame:
    """The phrases of each language that stick together most.

    A-Z are lower-cased, texts end in pieces at ``.,;:!?`` and line breaks, and
    words are what blanks and tabs part.  A phrase of 2 to ``most_words`` words
    that occurs ``least_count`` times or more is cut after each of its words.
    A cut scores a million times a * a / (l * r), rounded down, where a, l and
    r count the phrase and its two parts; the lowest score counts.  Phrases of
    which ``fragment_percent`` or more lie within one longer phrase are left
    out.  Returns the ``best`` of each language: ``lang``, ``rank``,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and
    ``score``.  Ties go to the larger count, then to the first in byte order.

    Null texts count as empty, a null language as ``und``.  Repeated rows count
    each time.  Other columns are ignored; an empty table gives an empty result.

    How it scales: one pass over the texts for each phrase length.  Tasks sort
    pointers into their own texts and send one row for each distinct phrase, so
    no phrase grows hot.  Counts are then summed by phrase over all tasks, and
    the next pass abandons every place under an infrequent phrase.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(language_column).cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    kept = F.col("phrase").isNull() | (F.col("n") >= least_count)
    words = stored(phrase_counts(texts, 1, None).where(kept), "phrases")
    levels = [words.where("phrase IS NOT NULL")]
    for length in range(2, most_words + 1):
        levels.append(stored(phrase_counts(texts, length, levels[-1]).where(kept), "phrases"))
    counts = levels[0].withColumn("words", F.lit(1))
    for length, level in enumerate(levels[1:], 2):
        counts = counts.union(level.withColumn("words", F.lit(length)))
    phrases = without_fragments(scored(counts), fragment_percent)
    order: list[Column] = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    near = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANK_BUCKETS))).orderBy(*order)
    first = phrases.withColumn("rank", F.row_number().over(near)).where(F.col("rank") <= best)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    totals = words.where("phrase IS NULL").select("lang", "n")
    return ranked.where(F.col("rank") <= best).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language of the documents."""
    return collocations(read_table(spark, tables_dir, "documents"), most_words=3, least_count=10, fragment_percent=50, best=2000)

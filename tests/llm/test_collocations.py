import random
import re
from collections import Counter

import numpy as np

from parcelgrid.llm import collocations as C

SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_collocations(rows, most_words=3, least=10, percent=50, best=2000):
    """Every phrase counted one by one; rows are ``(lang, text)``."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(SMALL)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, most_words + 1):
                counts.update((lang, tuple(words[i:i + size])) for i in range(len(words) - size + 1))
    found = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    ranked = {}
    for (lang, words), a in found.items():
        size = len(words)
        if any(100 * b >= percent * a for (other, longer), b in found.items()
               if other == lang and len(longer) > size and any(longer[i:i + size] == words for i in range(len(longer) - size + 1))):
            continue
        cuts = [(1000000 * a * a // (l * r), k, l, r) for k in range(1, size) for l, r in [(counts[lang, words[:k]], counts[lang, words[k:]])]]
        score, _, l, r = min(cuts)
        ranked.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return [(lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
            for lang, own in ranked.items() for rank, (score, a, phrase, l, r) in enumerate(sorted(own)[:best], 1)]


def test_sort_counts_phrases():
    rng = np.random.default_rng(3)
    for kinds in (1, 3, 60):
        codes = rng.integers(0, kinds, 3000)
        starts = rng.permutation(2996)[:2000]
        for words in (1, 2, 3, 4):
            first, counts = C.sorted_phrases(codes, starts, words)
            found = {tuple(codes[i:i + words]): n for i, n in zip(first, counts)}
            assert len(found) == len(first) and found == Counter(tuple(codes[i:i + words]) for i in starts)


def test_slices_keep_pieces_whole():
    texts = [b"a b. c d, e", b"", b"no end " * 30, b"x." * 50]
    cut = list(C.slices(texts, 20))
    pieces = lambda parts: sorted(p for part in parts for p in re.split(rb"[.,]", part) if p)
    assert pieces(cut) == pieces(texts) and len(cut) > 5


def test_collocations_match_plain_counts(spark, documents):
    rng = random.Random(8)
    words = ["New", "york", "city", "the", "of", "É", "x y", "a\tb", "in the", "red, green", "blue.\nThe", "ab:", "-"]
    rows = [(n, " ".join(rng.choices(words, range(13, 0, -1), k=60)), rng.choice(["en", "en", "fr", None, "und"])) for n in range(150)]
    rows += [(None, None, "en"), (1, "", None), (1, " ..\t!", "de"), (2, "again and again " * 3000, "la"), (2, "again and again " * 3000, "la")]
    table = documents(rows)
    plain = [(lang, text) for _, text, lang in rows]
    for options in ({}, {"most_words": 4, "best": 7}):
        found = C.collocations(table, **options)
        assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        expected = plain_collocations(plain, **options)
        assert sorted(map(tuple, found.collect())) == sorted(expected) and len(expected) > 20


def test_scores_stay_exact_beyond_64_bits(spark):
    big = 3_000_000_019
    counts = spark.createDataFrame([("en", "a", 1, big), ("en", "b", 1, big + 2), ("en", "a b", 2, big - 5)], "lang string, phrase string, words int, n long")
    (row,) = C.scored(counts).collect()
    assert row.score == 1000000 * (big - 5) ** 2 // (big * (big + 2))


def test_registered_query_and_empty_table(spark, documents, tmp_path):
    documents([(i, "Good morning, all") for i in range(12)]).write.parquet(str(tmp_path / "full" / "documents.parquet"))
    (row,) = C.document_collocations(spark, str(tmp_path / "full")).collect()
    assert tuple(row) == ("und", 1, "good morning", 12, 12, 12, 36, 1000000)
    documents([]).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert C.document_collocations(spark, str(tmp_path / "none")).collect() == []

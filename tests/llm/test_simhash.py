import random

import xxhash

from parcelgrid.llm.components import connected_components
from parcelgrid.llm.simhash import fingerprint, near_duplicates


def plain_fingerprint(text, n=3):
    """Bit by bit, as the definition reads."""
    for upper in "ABCDEFGHIJKLMNOPQRSTUVWXYZ":
        text = text.replace(upper, upper.lower())
    words = [w for w in text.translate({c: 32 for c in range(9, 14)}).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_follows_its_definition():
    texts = ["", " \t", "One", "one two", "One TWO three", "a b c d\x0be\x85f g h É", "x y " * 40, "ß" * 70000]
    for text in texts:
        assert fingerprint(text) == plain_fingerprint(text)


def test_groups_match_brute_force(spark, documents):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    rows = [(0, None), (1, ""), (2, " "), (3, "one"), (4, "one"), (None, "one"), (None, "alone and without id"), (4, "one")]
    for start in range(12):
        base = rng.choices(words, k=400)
        for copy in range(6):
            text = list(base)
            for _ in range(copy):
                text[rng.randrange(400)] = "new"
            rows.append((10 + 10 * start + copy, " ".join(text)))
    found = near_duplicates(documents(rows)).collect()
    assert len(found) == len(rows)
    prints = [plain_fingerprint(t or "") for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    expected = []
    for (doc_id, _), bits, own in zip(rows, prints, group):
        ids = [r[0] for r, g in zip(rows, group) if g == own and r[0] is not None]
        expected.append((doc_id, f"{bits:016x}", min(ids, default=None)))
    key = lambda r: tuple(str(x) for x in r)
    assert sorted((tuple(r) for r in found), key=key) == sorted(expected, key=key)
    assert len(set(group)) < len(rows) - 20


def test_chain_of_links_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (5, 5)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert roots == {**{i: 0 for i in range(1, 61)}, 101: 100}


def test_empty_table(documents):
    assert near_duplicates(documents([])).collect() == []

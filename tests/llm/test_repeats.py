import random

from parcelgrid.llm.repeats import repeats, without_spans


def plain_removal(rows, length):
    """Every string of the length, looked up among all that start earlier."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        own = (text or "").encode()
        gone = [False] * len(own)
        for at in range(len(own) - length + 1):
            string = own[at: at + length]
            if string in seen:
                gone[at: at + length] = [True] * length
            seen.add(string)
        runs = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        out[doc_id] = (bytes(b for b, g in zip(own, gone) if not g), sum(gone), runs)
    return out


def test_matches_brute_force(documents):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefé", k=rng.randint(1, 9)))
    text = lambda n: " ".join(word() for _ in range(n))
    shared = [text(60) for _ in range(4)]
    rows = [(0, None), (1, ""), (2, "short"), (3, "a" * 1000), (4, "a" * 130 + "b" + "a" * 99), (5, "ab" * 300), (6, shared[0]), (7, shared[0])]
    for i in range(10, 90):
        parts = [text(rng.randint(0, 40))]
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(shared)
            start = rng.randrange(len(passage) // 2)
            parts += [passage[start: start + rng.randint(50, 300)], text(rng.randint(0, 20))]
        rows.append((i, rng.choice(["", " "]).join(parts)))
    rng.shuffle(rows)
    expected = plain_removal(rows, 100)
    found = repeats(documents(rows).repartition(5, "doc_id"), 100).collect()
    assert len(found) == len(rows)
    for row in found:
        spans = row["removed"] and [s.asDict() for s in row["removed"]]
        assert without_spans((row["text"] or "").encode(), spans) == expected[row["doc_id"]], row["doc_id"]
    assert sum(removed > 0 for _, removed, _ in expected.values()) > 40


def test_missing_and_repeated_ids(documents):
    text = "the same words over and over " * 5
    rows = repeats(documents([(None, text), (3, text), (3, text), (None, None)]), 100).collect()
    left = sorted((str(r["doc_id"]), len(without_spans((r["text"] or "").encode(), r["removed"] and [s.asDict() for s in r["removed"]])[0])) for r in rows)
    assert len(rows) == 4 and sum(size > 0 for _, size in left) == 1 and ("None", 0) in left


def test_empty_table(documents):
    assert repeats(documents([])).collect() == []

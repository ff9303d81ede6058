import random

import pytest
from pyspark.sql import functions as F

from parcelgrid.llm.mixing import apportion, first_words, mix, source_targets, word_count


def plain_targets(sizes, weights=(3, 1, 2), share=1.5, most=2):
    """Reshare by weight again and again until no source is above its cap."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    capped: dict = {}
    while True:
        left = share * sum(sizes.values()) - sum(capped.values())
        free = [s for s in sizes if s not in capped]
        level = left / sum(weight[s] for s in free) if free else 0
        over = {s: most * sizes[s] for s in free if level * weight[s] > most * sizes[s]}
        if not over:
            return {**capped, **{s: level * weight[s] for s in free}}
        capped |= over


def test_targets_and_takes(documents):
    rng = random.Random(2)
    rows = [(i, " ".join(["w"] * rng.randint(0, 200)), None, rng.choice(["a", "b", "c", "Z", "é", None, ""])) for i in range(500)]
    rows += [(900, None, None, "a"), (None, "x y", None, "a"), (1, rows[1][1], None, rows[1][3]), (901, "w " * 50_000, None, "hot")]
    docs = documents(rows)
    out = mix(docs, word_count(F.col("text"))).select("source", "length", "mix.*").collect()
    assert len(out) == len(rows)
    assert sorted(map(str, out)) == sorted(map(str, mix(docs, word_count(F.col("text"))).select("source", "length", "mix.*").collect()))
    sizes: dict = {}
    for _, text, _, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    expected = plain_targets(sizes)
    for source, size in sizes.items():
        own = [r for r in out if r["source"] == source]
        assert {r["source_size"] for r in own} == {size}
        assert own[0]["target"] == pytest.approx(expected[source])
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 16
        assert all(0 <= r["taken"] <= 2 * r["size"] for r in own)


def test_apportionment_gives_seats_to_the_highest_quotients(spark):
    rng = random.Random(4)
    votes = {(g, k): rng.choice([0, 1, 7, rng.randint(0, 9000)]) for g in range(8) for k in range(rng.randint(1, 9))}
    seats = {g: rng.randint(0, 60) for g in range(8)}
    table = spark.createDataFrame([(g, k, v, seats[g]) for (g, k), v in votes.items()], "g int, k int, v long, s long")
    found = {(r.g, r.k): r.quota for r in apportion(table, "v", "s", ["g"], "k").collect()}
    for g in range(8):
        own = {k: v for (h, k), v in votes.items() if h == g}
        if not sum(own.values()):
            continue
        given = dict.fromkeys(own, 0)
        for _ in range(seats[g]):
            given[max(own, key=lambda k: (own[k] / (2 * given[k] + 1), -k))] += 1
        assert {k: found[g, k] for k in own} == given


def test_odd_tables(spark, documents):
    assert mix(documents([]), word_count(F.col("text"))).collect() == []
    only_empty = mix(documents([(1, ""), (2, None)]), word_count(F.col("text"))).select("mix.taken").collect()
    assert [r.taken for r in only_empty] == [0, 0]
    sizes = spark.createDataFrame([("0a", 0), ("0b", 10)], "key string, source_size long")
    assert {r.key: r.target for r in source_targets(sizes).collect()} == {"0a": 0, "0b": 15}


def test_first_words(spark):
    frame = spark.createDataFrame([(" a  b\tc\n", 2), ("a b", 1), ("a", 1)], "t string, n long")
    assert [r[0] for r in frame.select(first_words(F.col("t"), F.col("n"))).collect()] == [" a  b\t", "a ", "a"]

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelgrid.llm.vector_search import nearest

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def exact(rows, count):
    usable = [(i, np.array(v, np.float32).astype(float)) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v) and len(v) == 24]
    out = {}
    for i, query in usable:
        if i % 20 == 0:
            ranked = sorted((-math.fsum(query * v), j) for j, v in usable if j != i)
            out[i] = ranked[:count]
    return out


@pytest.mark.parametrize("scaled", [False, True])
def test_recall_and_exact_scores(spark, scaled):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(12, 24))
    vectors = centres[rng.integers(12, size=3000)] + 0.7 * rng.normal(size=(3000, 24))
    vectors /= 1 if scaled else np.linalg.norm(vectors, axis=1)[:, None]
    vectors[500:900] = vectors[500]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors.astype(np.float32))]
    rows += [(5000, None), (5020, [0.0] * 24), (5040, [float("nan")] * 24), (5060, [None] * 24), (5080, [1.0]), (5100, []), (None, rows[0][1])]
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], SCHEMA)
    found: dict = {}
    for r in sorted(nearest(table, F.col("vec_id") % 20 == 0, 20).collect(), key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    truth = exact(rows, 20)
    assert found.keys() == truth.keys()
    hits = 0
    for query, best in truth.items():
        assert len(found[query]) == 20 and found[query] == sorted(found[query])
        ids = {i for _, i in best}
        hits += len(ids & {i for _, i in found[query]})
        for score, i in found[query]:
            assert score == pytest.approx(-math.fsum(np.float64(np.float32(rows[query][1])) * np.float64(np.float32(rows[i][1]))), abs=1e-12)
    assert hits / (20 * len(truth)) >= 0.9


def test_repeated_query_rows(spark):
    # Equal ids ask once, and their copies take no place among the neighbours.
    rng = np.random.default_rng(4)
    own = [1.0, 0.0, 0.0, 0.0]
    rows = [(0, own)] * 150 + [(0, [0.5, 0.0, 0.0, 0.0])] + [(i, [1 - i / 1000, *(rng.normal(size=3) / 100).tolist()]) for i in range(1, 200)]
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], SCHEMA)
    found = sorted((r.query_id, r["rank"], r.vec_id) for r in nearest(table, F.col("vec_id") == 0, 20).collect())
    assert [r[:2] for r in found] == [(0, n) for n in range(1, 21)]
    assert len({i for _, _, i in found}) == 20 and 0 not in {i for _, _, i in found}


def test_few_rows_and_none(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0], 1, "x"), (1, [0.5, 0.5], 1, "x"), (2, [0.5, -1.0], 1, "x")], SCHEMA)
    rows = nearest(table, F.col("vec_id") % 20 == 0).collect()
    assert [tuple(r) for r in rows] == [(0, 1, 1, 0.5), (0, 2, 2, 0.5)]
    assert nearest(table.where("vec_id < 0"), F.col("vec_id") % 20 == 0).collect() == []

import numpy as np
import pytest

from parcelgrid.llm import vector_groups as V
from parcelgrid.llm.common import read_table

SCHEMA = "vec_id long, embedding array<float>, label int, copies long, unit string"


def plain_groups(rows, least=0.93):
    """All pairs compared one by one; rows are ``(id, vector, label)``."""
    size = 4
    good = [label is not None and v is not None and len(v) == size and None not in v and np.isfinite(v).all() and any(v) for _, v, label in rows]
    unit = np.array([np.float64(np.float32(v)) / np.linalg.norm(np.float64(np.float32(v))) if ok else np.zeros(size) for ok, (_, v, _) in zip(good, rows)])
    labels = np.array([-1 if label is None else label for *_, label in rows])
    linked = (unit @ unit.T >= least) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    group = np.arange(len(rows))
    for i, j in np.argwhere(linked):
        group[group == group[i]] = group[j]
    found = []
    for n, (vec_id, *_) in enumerate(rows):
        first = min((rows[m][0] for m in np.flatnonzero(group == group[n]) if rows[m][0] is not None), default=None)
        found.append((vec_id, int(linked[n].sum()), first, vec_id == first))
    return found


def by_text(rows):
    return sorted((tuple(r) for r in rows), key=str)


def test_groups_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    rows = [(n, rng.normal(size=4).tolist(), int(rng.integers(3))) for n in range(400)]
    dense = rng.normal(size=4)
    rows += [(1000 + n, (dense + 0.05 * rng.normal(size=4)).tolist(), 1) for n in range(300)]
    rows += [(2000 + n, [1.0, 2.0, 3.0, 4.0], 2) for n in range(40)] + [(3000, [2.0, 4.0, 6.0, 8.0], 2)]
    rows += [(4000, None, 1), (4001, [0.0] * 4, 1), (4002, [1.0, None, 0.0, 0.0], 1), (4003, [float("nan")] * 4, 1),
             (4004, [float("inf"), 1.0, 0.0, 0.0], 1), (4005, [1.0, 2.0], 2), (4006, [], 2), (4007, [1.0, 2.0, 3.0, 4.0], None),
             (4008, [1e-30, 2e-30, 3e-30, 4e-30], 2), (None, [1.0, 2.0, 3.0, 4.0], 2), (None, [9.0, -9.0, 9.0, -9.0], 7), (2000, [1.0, 2.0, 3.0, 4.0], 2)]
    table = spark.createDataFrame([(*row, 5, "x") for row in rows], SCHEMA).repartition(5)
    found = V.near_duplicate_vectors(table)
    assert found.columns == ["vec_id", "n_links", "component_id", "kept"]
    expected = [(i, n, c, bool(kept) if i is not None else c is None) for i, n, c, kept in plain_groups(rows)]
    assert by_text(found.collect()) == by_text(expected)


@pytest.mark.parametrize("least", [0.5, 0.93, 0.99])
def test_cells_lose_no_link(least):
    rng = np.random.default_rng(1)
    units = V.unit_vectors(np.concatenate([rng.normal(size=(700, 5)), rng.normal(size=5) + 0.2 * rng.normal(size=(300, 5))]))
    cells = V.Cells(V.spherical_kmeans(units, 12), least)
    part, asks = cells.placed(units)
    i, j = np.nonzero(units @ units.T >= least)
    core = (part[i] == part[j]) & (part[i] % 2 == 1)
    assert (core | asks[i, part[j]] | asks[j, part[i]]).all()
    same = (part[:, None] == part) & (part % 2 == 1)
    assert ((units @ units.T)[same] >= least).all() and asks.mean() < 0.9


def test_registered_query_on_whole_table(spark, tables_dir):
    table = read_table(spark, tables_dir, "embeddings")
    rows = table.toPandas()
    unit = V.unit_vectors(np.stack(rows["embedding"]).astype(float))
    links = ((unit @ unit.T >= 0.93) & (rows["label"].to_numpy()[:, None] == rows["label"].to_numpy())).sum(axis=1) - 1
    found = {r.vec_id: r for r in V.embedding_near_duplicates(spark, tables_dir).collect()}
    assert {i: found[i].n_links for i in found} == dict(zip(rows["vec_id"].tolist(), links.tolist()))
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())


def test_empty_table(spark):
    assert V.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []

"""Near-duplicate vectors: links by cosine within each label, and one representative per group."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelgrid.config import ship_package
from parcelgrid.llm.common import read_table, stored
from parcelgrid.llm.components import connected_components
from parcelgrid.llm.vector_search import usable

# Vectors, about, that the cells are fitted on.
SAMPLE_ROWS = 20_000
# Vectors of a cell that one task holds, and that one product compares at once.
BLOCK_ROWS = 2_048
# Vectors that ask one block in one task.
ASKING_ROWS = 32_768
# Slack for rounding where a bound decides what need not be compared.
ROUNDING = 1e-9


def spherical_kmeans(vectors: np.ndarray, cells: int, rounds: int = 10, seed: int = 1) -> np.ndarray:
    """Unit centres of ``cells`` groups of unit vectors, by largest cosine."""
    rng = np.random.default_rng(seed)
    centres = vectors[rng.choice(len(vectors), min(cells, len(vectors)), replace=False)]
    for _ in range(rounds):
        own = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, vectors)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.where(length > 0, length, 1), centres)
    return centres


@dataclass
class Cells:
    """Which parts of which cells a vector belongs to and must be compared with.

    Cell ``c`` has two parts: ``2 * c + 1`` is its core, vectors so close to the
    centre that all of them are links of each other, and ``2 * c`` its rim.
    The border of two cells is a plane.  Of two linked vectors on either side,
    one lies within half the longest linked distance of it, so it is enough
    that vectors this close to a border also ask the cell behind it.  A link
    to a core vector bounds the angle to the centre.
    """

    centres: np.ndarray
    least: float

    def placed(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The part each vector lies in, and a matrix of the parts that it asks."""
        angle = math.acos(self.least)
        near = vectors @ self.centres.T
        home, rows = near.argmax(axis=1), np.arange(len(vectors))
        gap = np.sqrt(np.maximum(2 - 2 * self.centres @ self.centres.T, 0))
        half = math.sqrt(2 - 2 * self.least) / 2
        visits = near[rows, home][:, None] - near <= half * gap[home] + ROUNDING
        core = near[rows, home] >= math.cos(angle / 2) + ROUNDING
        visits[rows, home] = ~core
        asks = np.zeros((len(vectors), 2 * len(self.centres)), bool)
        asks[:, 0::2] = visits
        asks[:, 1::2] = visits & (near >= math.cos(min(1.5 * angle, math.pi)) - ROUNDING)
        return 2 * home + core, asks


def joined_nodes(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of the links ``a`` - ``b``, and the smallest node that each reaches."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return nodes, nodes[root]
        root = new


def links_of_block(cells: Cells, members: pd.DataFrame, askers: pd.DataFrame) -> pd.DataFrame:
    """Links between the vectors of one part's block and those that ask it.

    Returns a row per linked vector and step: ``node``, ``links`` (how many
    rows it is linked to) and ``root``, a node of the same group.
    """
    found = []
    if members.empty or askers.empty:
        return pd.DataFrame({"node": [], "links": [], "root": []}, dtype="int64")
    own, held = members["node"].to_numpy(), np.stack(members["unit"])
    part, asked_by = cells.placed(held)
    for at in range(0, len(askers), BLOCK_ROWS):
        some = askers.iloc[at: at + BLOCK_ROWS]
        node, home = some["node"].to_numpy(), some["part"].to_numpy()
        i, j = np.nonzero(np.stack(some["unit"]) @ held.T >= cells.least)
        # Where both ask each other's part, only one of the two places counts.
        twice = asked_by[j, home[i]]
        i, j = (ends[~twice | (part[j] < home[i]) | ((part[j] == home[i]) & (node[i] < own[j]))] for ends in (i, j))
        if len(i):
            nodes, roots = joined_nodes(node[i], own[j])
            links = np.zeros(len(nodes), np.int64)
            np.add.at(links, np.searchsorted(nodes, node[i]), members["copies"].to_numpy()[j])
            np.add.at(links, np.searchsorted(nodes, own[j]), some["copies"].to_numpy()[i])
            found.append(pd.DataFrame({"node": nodes, "links": links, "root": roots}))
    return pd.concat(found) if found else pd.DataFrame({"node": [], "links": [], "root": []}, dtype="int64")


def near_duplicate_vectors(
    table: DataFrame, least: float = 0.93, id_column: str = "vec_id",
    vector_column: str = "embedding", label_column: str = "label",
) -> DataFrame:
    """Group vectors of one label whose cosine is at least ``least``.

    Returns one row per input row: the id, ``n_links`` (other rows linked
    directly), ``component_id`` (the smallest id that links reach, its own
    included) and ``kept``, true for the row that represents its group.

    Every such pair is found.  Vectors that are null, zero, or hold nulls or
    non-finite numbers link with nothing, nor do rows without a label or with
    fewer or more components than most.  Repeated rows link with each other.
    Rows without an id take part but name no group that has an id.  Other
    columns are ignored; an empty table gives an empty result.

    How it scales: equal vectors are compared once.  Spherical k-means on a
    bounded sample cuts each label into cells, and a vector is compared only
    with its own cell and with those whose border it lies near.  Vectors near
    a centre are all linked, so a dense group takes no comparisons within.
    Large parts are dealt into blocks, and so are those that ask them.  A block returns at most a row for each
    vector that it compares at a time, never its pairs.
    """
    if not 0 < least < 1:
        raise ValueError("least must lie between 0 and 1")
    spark = table.sparkSession
    ship_package(spark)
    rows = stored(table.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.col(label_column).alias("label"),
        F.when(usable(F.col(vector_column)), F.col(vector_column).cast("array<double>")).alias("vector")), "labelled-vectors")
    valid = rows.where("label IS NOT NULL AND vector IS NOT NULL")
    size = valid.agg(F.mode(F.size("vector"), True)).first()[0] or 0
    equal = stored(valid.where(F.size("vector") == size).groupBy("label", "vector").agg(
        F.min("row").alias("node"), F.count("*").alias("copies"), F.min("id").alias("first_id")), "distinct-vectors")
    total = equal.count()
    if not total:
        return rows.select(F.col("id").alias(id_column), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    largest = equal.groupBy("label").count().agg(F.max("count")).first()[0]
    drawn = F.pmod(F.xxhash64("node"), F.lit(total)) < SAMPLE_ROWS
    sample = unit_vectors(np.stack(equal.where(drawn).select("vector").toPandas()["vector"]))
    cells = Cells(spherical_kmeans(sample, math.ceil(math.sqrt(largest) / 8)), least)

    def located(batches):
        for batch in batches:
            if batch.num_rows:
                units = unit_vectors(batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1))
                part, asks = cells.placed(units)
                ends = np.concatenate([[0], np.cumsum(asks.sum(axis=1))])
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(name) for name in ("label", "node", "copies")),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(units) + 1) * units.shape[1], pa.int32()), pa.array(units.ravel())),
                    pa.array(part, pa.int32()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.nonzero(asks)[1], pa.int32())),
                ], names=["label", "node", "copies", "unit", "part", "asks"])

    label = equal.schema["label"].dataType.simpleString()
    schema = f"label {label}, node long, copies long, unit array<double>, part int, asks array<int>"
    placed = stored(equal.select("label", "node", "copies", "vector").mapInArrow(located, schema), "placed-vectors")
    parts = placed.groupBy("label", "part").agg(
        F.count("*").alias("members"), F.sum("copies").alias("all_copies"), F.min("node").alias("root"))
    asking = placed.toDF(*placed.columns).withColumn("asked", F.explode("asks")).drop("asks")
    dealt = lambda rows, most: F.ceil(F.col(rows) / most).cast("int")
    blocks = asking.groupBy("label", "asked").agg(F.count("*").alias("askers")).join(
        parts.withColumnRenamed("part", "asked"), ["label", "asked"]).select(
        "label", "asked", dealt("members", BLOCK_ROWS).alias("blocks"), dealt("askers", ASKING_ROWS).alias("turns"))
    blocks = stored(blocks, "vector-blocks")
    own = lambda count: F.pmod(F.xxhash64("node"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    members = placed.withColumnRenamed("part", "asked").join(blocks, ["label", "asked"]).select(
        "label", "asked", own("blocks").alias("block"), every("turns").alias("turn"), "node", "copies", "unit")
    askers = asking.join(blocks, ["label", "asked"]).select(
        "label", "asked", every("blocks").alias("block"), own("turns").alias("turn"), "node", "copies", "unit", "part")

    def compared(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        return links_of_block(cells, some, others)

    keys = ["label", "asked", "block", "turn"]
    found = members.groupBy(*keys).cogroup(askers.groupBy(*keys)).applyInPandas(compared, "node long, links long, root long")
    cores = placed.where("part % 2 = 1").join(parts, ["label", "part"]).select(
        "node", (F.col("all_copies") - F.col("copies")).alias("links"), "root")
    links = stored(found.unionByName(cores), "vector-links")
    roots = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    grouped = equal.join(counts, "node", "left").join(roots.withColumnRenamed("root", "reached"), "node", "left").withColumn(
        "reached", F.coalesce("reached", "node"))
    smallest = grouped.groupBy("reached").agg(F.min("first_id").alias("component_id"))
    grouped = grouped.join(smallest, "reached").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    component = F.coalesce("component_id", "id")
    return rows.join(grouped, ["label", "vector"], "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"))


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """Vectors at length one; scaled by their largest component first, so that squares neither overflow nor vanish."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with equal labels and a cosine of 0.93 or more."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"), least=0.93)

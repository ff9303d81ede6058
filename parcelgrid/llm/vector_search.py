"""Approximate nearest neighbours by largest inner product, with an adaptive dimension scan."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelgrid.config import ship_package
from parcelgrid.llm.common import read_table, stored

# Vectors that the lists and the number of probes are fitted on at most.
SAMPLE_ROWS = 20_000
# Candidates, and queries, that one task compares at once.
BLOCK_ROWS = 4_096
# Columns of the rotated vectors that one step of the scan adds.
COLUMNS = 16
# Width of the hypothesis test: larger values abandon fewer candidates.
EPSILON = 2.1
# Share of true neighbours in the sample that the probed lists must hold.
PROBED_RECALL = 0.97


@dataclass
class ListIndex:
    """Centres of inverted lists, a rotation, and how many lists a query probes.

    Vectors get one more component that gives all of them the norm ``reach``,
    and queries a zero there.  The largest inner product is then the smallest
    distance.
    """

    centres: np.ndarray
    rotation: np.ndarray
    reach: float
    probes: int = 1

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        rest = self.reach**2 - np.einsum("ij,ij->i", vectors, vectors)
        return np.column_stack([vectors, np.sqrt(np.maximum(rest, 0))])

    def nearest_lists(self, lifted: np.ndarray, count: int) -> np.ndarray:
        far = (self.centres**2).sum(axis=1) - 2 * lifted @ self.centres.T
        return np.argsort(far, axis=1, kind="stable")[:, :count]


def fit_index(ids: np.ndarray, sample: np.ndarray, reach: float, lists: int, neighbours: int, seed: int = 1) -> ListIndex:
    """Cluster a sample into lists and find how many of them hold the neighbours."""
    rng = np.random.default_rng(seed)
    size = sample.shape[1] + 1
    rotation = np.linalg.qr(rng.normal(size=(size, size)))[0]
    index = ListIndex(np.empty((0, size)), rotation, reach)
    lifted = index.lifted(sample)
    index.centres = lifted[rng.choice(len(lifted), min(lists, len(lifted)), replace=False)]
    for _ in range(10):
        own = index.nearest_lists(lifted, 1)[:, 0]
        sums = np.zeros_like(index.centres)
        np.add.at(sums, own, lifted)
        counts = np.bincount(own, minlength=len(sums))
        index.centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], index.centres)
    own = index.nearest_lists(lifted, 1)[:, 0]
    asked = rng.choice(len(sample), min(300, len(sample)), replace=False)
    products = sample[asked] @ sample.T
    products[ids[asked][:, None] == ids] = -np.inf
    true = np.argsort(-products, axis=1)[:, : min(neighbours, len(sample))]
    queries = np.column_stack([sample[asked], np.zeros(len(asked))])
    order = index.nearest_lists(queries, len(index.centres))
    rank = np.argsort(order, axis=1)
    needed = np.take_along_axis(rank, own[true], axis=1)
    index.probes = 1 + int(np.quantile(needed, PROBED_RECALL, method="higher"))
    return index


def scan(index: ListIndex, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, count: int) -> list:
    """Each query's best ``(query, id, score)`` among the candidates of one block.

    Distances grow block of columns by block of columns.  After each, a
    candidate goes if the distance expected from the columns seen exceeds the
    best-known bound by more than chance allows.  What stays is scored exactly.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    rotated = (index.lifted(vectors) @ index.rotation).astype(np.float32)
    asked = (np.column_stack([queries, np.zeros(len(queries))]) @ index.rotation).astype(np.float32)
    width = rotated.shape[1]
    blocks = [(min(a + COLUMNS, width), np.ascontiguousarray(rotated[:, a: a + COLUMNS])) for a in range(0, width, COLUMNS)]
    first = min(len(ids), 4 * count)
    found = []
    for query_id, query, turned in zip(query_ids, queries, asked):
        alive = np.arange(len(ids))
        if len(ids) > first:
            far = np.where(ids[:first] == query_id, np.inf, ((rotated[:first] - turned) ** 2).sum(axis=1))
            bound = np.partition(far, count)[count]
            sums = np.zeros(len(ids), np.float32)
            for seen, block in blocks:
                sums = sums + ((block[alive] - turned[seen - block.shape[1]: seen]) ** 2).sum(axis=1)
                near = sums * (width / seen) <= bound * (1 + EPSILON / math.sqrt(seen)) ** 2
                alive, sums = alive[near], sums[near]
            alive = np.union1d(alive, np.arange(first))
        alive = alive[ids[alive] != query_id]
        scores = (vectors[alive] * query).sum(axis=1)
        best = np.lexsort((ids[alive], -scores))[:count]
        found += [(query_id, ids[alive[i]], scores[i]) for i in best]
    return found


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite numbers and not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(
    table: DataFrame, is_query: Column, count: int = 20,
    id_column: str = "vec_id", vector_column: str = "embedding",
) -> DataFrame:
    """The ``count`` rows with the largest inner product found for each query row.

    Returns ``query_id``, ``rank`` from 1, the found row's id and ``score``,
    the inner product in double precision.  Ties go to the smaller id.  All
    rows but those with the query's own id are candidates.  Vectors that are
    null, zero, or hold nulls or non-finite numbers take no part, nor do rows
    without an id or with fewer or more components than most.  Repeated rows
    are found one by one, but each id asks once, with the greatest of its
    vectors in array order.  Other columns are ignored.

    How it scales: every row lies in one inverted list, fitted on a bounded
    sample.  Lists are dealt into blocks of about ``BLOCK_ROWS`` candidates,
    so many equal vectors spread over many tasks, and so are the queries that
    probe a list.  Only each block's best rows are ranked in the end.
    """
    spark = table.sparkSession
    ship_package(spark)
    vector = F.col(vector_column).cast("array<double>")
    rows = table.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"), is_query.alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & usable(F.col("vector")))
    size = rows.agg(F.mode(F.size("vector"), True)).first()[0]
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    rows = rows.where(F.size("vector") == F.lit(size))
    total, asking, reach = rows.agg(F.count("*"), F.approx_count_distinct(F.when(F.col("asks"), F.col("id"))), F.max(norm)).first()
    result = f"query_id long, {id_column} long, score double"
    if not total or not asking:
        return spark.createDataFrame([], f"query_id long, rank int, {id_column} long, score double")
    sample = rows.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toPandas()
    index = fit_index(sample["id"].to_numpy(), np.stack(sample["vector"]), reach, max(1, round(math.sqrt(total))), count)

    def matrix(column) -> np.ndarray:
        return column.flatten().to_numpy().reshape(len(column), -1) if isinstance(column, pa.Array) else np.stack(column)

    def listed(batches):
        for batch in batches:
            if batch.num_rows:
                own = index.nearest_lists(index.lifted(matrix(batch.column("vector"))), 1)[:, 0]
                yield batch.append_column("list", pa.array(own, pa.int32()))

    def probing(batches):
        for batch in batches:
            if batch.num_rows:
                vectors = matrix(batch.column("vector"))
                lists = index.nearest_lists(np.column_stack([vectors, np.zeros(len(vectors))]), index.probes)
                row = pa.array(np.repeat(np.arange(len(vectors)), lists.shape[1]))
                yield batch.take(row).append_column("list", pa.array(lists.ravel(), pa.int32()))

    located = stored(rows.mapInArrow(listed, "id long, vector array<double>, asks boolean, list int"), "vectors")
    asked = located.where("asks").groupBy("id").agg(F.max("vector").alias("vector"))
    probes = asked.mapInArrow(probing, "id long, vector array<double>, list int")
    blocks = F.broadcast(located.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks")))
    parts = math.ceil(asking * index.probes / len(index.centres) / BLOCK_ROWS)
    dealt = lambda count: F.pmod(F.xxhash64("id", F.lit(7)), count).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), count - 1))
    candidates = located.join(blocks, "list").select("id", "vector", "list", dealt(F.col("blocks")).alias("block"), every(F.lit(parts)).alias("part"))
    queries = probes.join(blocks, "list").select("id", "vector", "list", every(F.col("blocks")).alias("block"), dealt(F.lit(parts)).alias("part"))

    def compared(some: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(some) and len(asking):
            found = scan(index, some["id"].to_numpy(), matrix(some["vector"]), asking["id"].to_numpy(), matrix(asking["vector"]), count)
        return pd.DataFrame(found, columns=["query_id", id_column, "score"])

    keys = ["list", "block", "part"]
    found = candidates.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(compared, result)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), id_column)
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select("query_id", "rank", id_column, "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, count=20)

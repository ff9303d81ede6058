"""Merkle manifest of a table: one root digest, and a proof for every row."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelgrid.llm.common import read_table, stored

# Nodes below one parent, and the bits of a node's place that tell them apart.
FAN_BITS = 3
FAN = 1 << FAN_BITS
# Nodes of one window partition: 64, so that every run lies in one.
BLOCK_BITS = 2 * FAN_BITS


def digest(*parts: Column | str) -> Column:
    """Lowercase hexadecimal SHA-256 of the parts, one after the other."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(fields: Sequence[Column]) -> Column:
    """Digest of a row: each field as its length in bytes, a colon and its text; null as a dash."""
    texts = [field.cast("string") for field in fields]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def in_order(nodes: DataFrame, *order: str) -> DataFrame:
    """Adds each node's place ``at`` in its ``tree``, from 0, and the tree's number of ``nodes``.

    Rows are sorted by ranges, so a tree with most of the rows spreads over
    many tasks.  The rows that precede a range are counted range by range.
    """
    ranges = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranges = stored(ranges.withColumn("row", F.monotonically_increasing_id()), "merkle-order")
    ranges = ranges.withColumn("range", F.shiftright("row", 33))
    tree = Window.partitionBy("tree")
    earlier = F.sum("rows").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    counts = ranges.groupBy("tree", "range").agg(F.min("row").alias("first"), F.count("*").alias("rows")).select(
        "tree", "range", "first", F.coalesce(earlier, F.lit(0)).alias("before"), F.sum("rows").over(tree).alias("nodes"))
    placed = ranges.join(counts, ["tree", "range"]).withColumn("at", F.col("row") - F.col("first") + F.col("before"))
    return placed.drop("row", "range", "first", "before")


def with_siblings(level: DataFrame) -> DataFrame:
    """Adds the digests ``before`` and ``after`` each node in its run of up to ``FAN`` nodes.

    Fixed lags and leads look past the ends of a run, so they count only where
    the node's slot and the run's length say that the sibling exists.
    """
    order = Window.partitionBy("tree", F.shiftright("at", BLOCK_BITS)).orderBy("at")
    slot = F.col("at") % FAN
    run = F.least(F.lit(FAN), F.col("nodes") - F.col("at") + slot)
    before = [F.when(slot >= k, F.lag("digest", k).over(order)).otherwise("") for k in range(FAN - 1, 0, -1)]
    after = [F.when(slot + k < run, F.lead("digest", k).over(order)).otherwise("") for k in range(1, FAN)]
    return level.select("*", F.concat(*before).alias("before"), F.concat(*after).alias("after"))


def tree_levels(leaves: DataFrame) -> list[DataFrame]:
    """All levels of the trees, leaves first; each tree ends at the level where one node is left."""
    levels = [leaves]
    most = leaves.agg(F.max("nodes")).first()[0] or 0
    while most > 1:
        runs = with_siblings(levels[-1].select("tree", "at", "nodes", "digest").where("nodes > 1"))
        parents = runs.where(F.col("at") % FAN == 0).select(
            "tree", F.shiftright("at", FAN_BITS).alias("at"), F.ceil(F.col("nodes") / FAN).alias("nodes"),
            digest("digest", "after").alias("digest"))
        levels.append(stored(parents, "merkle-level"))
        most = -(-most // FAN)
    return levels


def tops(levels: list[DataFrame]) -> DataFrame:
    """The last node of each tree, as ``tree`` and ``digest``."""
    ends = [level.where("nodes = 1").select("tree", "digest") for level in levels]
    out = ends[0]
    for end in ends[1:]:
        out = out.union(end)
    return out


def with_path(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Adds to each leaf its ``path``: the siblings at every level up to the root.

    ``above`` holds the path that goes on from the last node of each ``tree``.
    """
    upper = None
    for level in reversed(levels):
        here = level.where("nodes = 1").join(above, "tree")
        if upper is not None:
            parent = upper.select("tree", F.col("at").alias("parent"), F.col("path").alias("rest"))
            below = with_siblings(level.where("nodes > 1")).withColumn("parent", F.shiftright("at", FAN_BITS))
            path = F.concat(F.array(F.struct("before", "after")), "rest")
            here = here.unionByName(below.join(parent, ["tree", "parent"]).select(*level.columns, path.alias("path")))
        upper = here
    return upper


def merkle_manifest(
    table: DataFrame, id_column: str, fields: Sequence[str], group_column: str,
    received: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Digest every row into one root, and check the rows as received against it.

    Each row is a leaf, the digest of its ``fields``.  Within a group, leaves
    are ordered by id, and every eight nodes in a row become one, until one is
    left: the group's ``subroot``.  Subroots, ordered by group, give the
    ``root`` in the same way.  ``received`` maps fields to the content that
    somebody holds; ``folded_root`` is the root which that content leads to
    with the stored siblings, and ``verified`` tells whether it is the right
    one.  ``proof_sha256`` is the digest of all those siblings.

    Returns one row per input row: the id, ``leaf``, ``subroot``, ``root``,
    ``proof_sha256``, ``folded_root`` and ``verified``.  A null group comes
    first, and so do null ids within a group.  Rows with equal ids are ordered
    by their leaves, so repeated rows change nothing that depends on their
    order.  Other columns are ignored.  An empty table has no root and gives an
    empty result.

    How it scales: texts are read once, for their digests.  Levels above the
    leaves hold an eighth of the nodes each, and no window more than 64 nodes.
    """
    group = F.coalesce(F.concat(F.lit("+"), F.col(group_column).cast("string")), F.lit(""))
    shown = [(received or {}).get(field, F.col(field)) for field in fields]
    leaves = stored(table.select(
        F.col(id_column).alias("id"), group.alias("tree"),
        row_digest([F.col(field) for field in fields]).alias("digest"), row_digest(shown).alias("received")), "merkle-leaves")
    levels = tree_levels(in_order(leaves, "id", "digest"))
    subroots = stored(tops(levels).select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), "merkle-subroots")
    crown = tree_levels(in_order(subroots, "name"))
    end = tops(crown).withColumn("path", F.array().cast("array<struct<before:string,after:string>>"))
    above = with_path(crown, end.select("tree", "path")).select(F.col("name").alias("tree"), "path")
    last = end.select("digest").first()
    root = F.lit(last[0] if last else None).cast("string")
    named = subroots.select(F.col("name").alias("tree"), F.col("digest").alias("subroot"))
    proved = with_path(levels, above).join(named, "tree")
    siblings = F.array_join(F.transform("path", lambda level: F.concat(level["before"], level["after"])), "")
    folded = F.aggregate("path", F.col("received"), lambda node, level: digest(level["before"], node, level["after"]))
    return proved.select(
        F.col("id").alias(id_column), F.col("digest").alias("leaf"), "subroot", root.alias("root"),
        digest(siblings).alias("proof_sha256"), folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def documents_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest of all documents by language, checked against copies of which a third lost their capitals."""
    docs = read_table(spark, tables_dir, "documents")
    chosen = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return merkle_manifest(
        docs, "doc_id", ["doc_id", "source", "lang", "n_chars", "text"], "lang",
        received={"text": F.when(chosen, small).otherwise(F.col("text"))})

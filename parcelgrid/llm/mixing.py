"""Mixing document sources to target weights by apportioned blocks of words."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelgrid.llm.common import read_table, stored

SPACE = r"\x20\x09-\x0D"
# Relative weights of the sources in name order, repeating.
WEIGHTS = (3, 1, 2)
# Words of the mix per word of the corpus, and the most times a word is taken.
SHARE = 1.5
MOST_REPEATS = 2
# Words in one block: the grain to which a source meets its target.
BLOCK_WORDS = 16
# Documents of which one task keeps a running total.
SHARD_ROWS = 50_000


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; zero for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, most: int = MOST_REPEATS) -> DataFrame:
    """Target words of each source, given one row per source: ``key`` and ``source_size``.

    The sources share ``share`` times all words by weight.  None gets more
    than ``most`` times its own size; what is over goes to the others by
    weight.  So every target is ``level * weight`` or that cap, and the level
    is found by taking the sources in the order in which they reach their caps.
    """
    everywhere = Window.partitionBy()
    place = F.row_number().over(Window.orderBy("key")) - 1
    named = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place % len(weights) + 1).cast("double"))
    named = named.withColumn("cap", most * F.col("source_size").cast("double")).withColumn("total", F.sum("source_size").over(everywhere) * share)
    order = Window.orderBy(F.col("cap") / F.col("weight"), "key")
    capped_before = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = named.withColumn("level", (F.col("total") - capped_before) / weight_left)
    open_level = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "key", "level"))
    level = F.min(open_level).over(everywhere)["level"]
    target = F.least("cap", F.coalesce(level * F.col("weight"), F.col("cap")))
    return levels.withColumn("target", target).select("key", "source_size", "target")


def apportion(table: DataFrame, votes: str, seats: str, group: list[str], key: str) -> DataFrame:
    """Adds ``quota``: whole seats for each row of a group by the Sainte-Laguë method.

    A row's n-th seat has the quotient votes / (2n - 1), and the highest
    quotients win.  Seats that are certain by the rows' shares are given at
    once, so only about two quotients per row are ranked.
    """
    within, total = Window.partitionBy(*group), F.sum(votes).over(Window.partitionBy(*group))
    rows = F.count("*").over(within)
    part = F.when(total > 0, F.col(votes) / total).otherwise(0.0)
    bound = lambda seats: F.floor(part * F.greatest(seats, F.lit(0.0)) + 0.5).cast("long")
    table = table.withColumn("sure", F.when(F.col(seats) > rows / 2, bound(F.col(seats) - rows / 2)).otherwise(F.lit(0).cast("long")))
    table = table.withColumn("most", F.greatest("sure", bound(F.col(seats) + rows / 2)))
    table = table.withColumn("open", F.col(seats) - F.sum("sure").over(within))
    seat = F.explode(F.sequence(F.col("sure") + 1, F.col("most")))
    ranked = table.where("most > sure").select(*group, key, "open", F.col(votes).alias("votes"), seat.alias("seat"))
    best = Window.partitionBy(*group).orderBy(F.desc(F.col("votes") / (2 * F.col("seat") - 1)), key)
    won = ranked.withColumn("rank", F.row_number().over(best)).where("rank <= open").groupBy(*group, key).agg(F.count("*").alias("won"))
    joined = table.join(won, [*group, key], "left")
    return joined.withColumn("quota", F.col("sure") + F.coalesce("won", F.lit(0))).drop("sure", "most", "open", "won")


def mix(
    docs: DataFrame, size: Column, source_column: str = "source", id_column: str = "doc_id",
    weights: tuple = WEIGHTS, share: float = SHARE, most: int = MOST_REPEATS,
    block_words: int = BLOCK_WORDS, seed: int = 0, column: str = "mix",
) -> DataFrame:
    """How often the mix takes each document's words.

    Returns ``docs`` with one more column, a struct of ``size`` (the
    document's words), ``source_size``, ``target`` (its source's words in the
    mix) and ``taken``.  Sources meet their targets to within a block or so;
    no word is taken more than ``most`` times.  A null source is a source of
    its own, the last by name.  Repeated rows count one by one, and documents
    without words take nothing.  An empty table gives an empty result.

    Each source's documents are dealt into shards, so a hot source is spread
    over many tasks.  Blocks of equal size are apportioned to sources by their
    targets, then to the shards of a source by their words.  A shard puts its
    documents in seeded order, cuts that stream into blocks and takes as many
    as its quota says, starting afresh after the last.  The choice depends on
    ids, sizes and the seed alone, so reruns agree.
    """
    shards = max(1, math.ceil(docs.count() / SHARD_ROWS))
    rows = docs.select(
        F.struct("*").alias("row"), size.cast("long").alias("size"),
        F.coalesce(F.concat(F.lit("0"), F.col(source_column)), F.lit("1")).alias("key"),
        F.xxhash64(F.lit(seed), F.col(id_column)).alias("draw"),
    ).withColumn("shard", F.pmod(F.xxhash64("draw"), F.lit(shards)))
    parts = stored(rows.groupBy("key", "shard").agg(F.sum("size").alias("shard_size")), "mix-shards")
    sources = source_targets(parts.groupBy("key").agg(F.sum("shard_size").alias("source_size")), weights, share, most)
    sources = sources.withColumn("blocks", F.round(F.sum("target").over(Window.partitionBy()) / block_words))
    quotas = apportion(sources, "target", "blocks", [], "key").withColumnRenamed("quota", "source_blocks").drop("blocks")
    quotas = apportion(parts.join(quotas, "key"), "shard_size", "source_blocks", ["key"], "shard")
    quotas = quotas.withColumn("words", F.least(F.col("quota") * block_words, most * F.col("shard_size")))
    stream = Window.partitionBy("key", "shard").orderBy("draw", "size")
    placed = rows.withColumn("end", F.sum("size").over(stream.rowsBetween(Window.unboundedPreceding, 0)))
    rounds = F.when(F.col("shard_size") > 0, F.floor(F.col("words") / F.col("shard_size"))).otherwise(0)
    rest = F.col("words") - rounds * F.col("shard_size")
    partly = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("end") + F.col("size")))
    taken = (rounds * F.col("size") + partly).cast("long")
    result = F.struct("size", "source_size", "target", taken.alias("taken")).alias(column)
    return placed.join(quotas, ["key", "shard"]).select("row.*", result)


def first_words(text: Column, count: Column) -> Column:
    """The text up to the end of its ``count``-th word and the white space after it."""
    leading = F.when(text.rlike(f"^[{SPACE}]"), 1).otherwise(0)
    words = F.split(text, f"(?<=[{SPACE}])(?=[^{SPACE}])")
    return F.array_join(F.slice(words, F.lit(1), (count + leading).cast("int")), "")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of all documents' sources takes from each document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    docs = stored(docs, "document-sizes")
    return mix(docs, F.col("size")).select("doc_id", "mix.*")

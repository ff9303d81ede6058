"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the stage before it kept, applies one
operator of ``parcelgrid.llm`` to all of them and returns a DataFrame with the
columns of ``documents``; the last returns the packed pieces.  ``run`` writes
every stage's result as Parquet and reads it back for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelgrid.config import ship_package
from parcelgrid.llm.common import read_table, stored
from parcelgrid.llm.mixing import first_words, mix, word_count
from parcelgrid.llm.packing import pack
from parcelgrid.llm.personal_data import CandidateModel, redacted, with_personal_data
from parcelgrid.llm.simhash import near_duplicates
from parcelgrid.llm.toxicity import fit_classifier, learnable, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier lets pass; empty and null texts stay."""
    ship_package(spark)
    labels = read_table(spark, sf_dir, "labels").where(learnable(F.col("doc_id")))
    return docs.where(toxicity(fit_classifier(docs, labels), F.col("text")) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates.

    Rows are told apart by a number of their own, so repeated or missing ids
    neither keep a copy nor lose a document.
    """
    numbered = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "numbered")
    texts = numbered.select("row", F.col("document.text").alias("text"))
    groups = near_duplicates(texts, id_column="row", shingle_words=3, max_bits=3)
    first = groups.where(F.col("row") == F.col("component_id")).select("row")
    return numbered.join(first, "row", "left_semi").select("document.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, personal data replaced by its kind in brackets; null texts stay null."""
    found = with_personal_data(docs, CandidateModel(spark), prefix="__pii_")
    text = F.when(F.col("text").isNotNull(), redacted(F.col("text"), F.col("__pii_spans")))
    return with_text(found, text).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them.

    A document taken twice gives two rows.  One taken in part is cut after
    the words taken; one of which nothing is taken goes.
    """
    planned = mix(docs, word_count(F.col("text")), column="__mix")
    size, taken = F.col("__mix.size"), F.col("__mix.taken")
    copies = F.transform(F.sequence(F.lit(0), F.ceil(taken / size).cast("int") - 1), lambda n: F.least(size, taken - n * size))
    repeated = planned.where(taken > 0).withColumn("__words", F.explode(copies))
    cut = F.when(F.col("__words") < size, first_words(F.col("text"), F.col("__words"))).otherwise(F.col("text"))
    return with_text(repeated, cut).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces, token ids included, with their places in sequences of 1024 tokens."""
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(docs, ranks_file, capacity=1024, end_id=2, with_ids=True)


def with_text(docs: DataFrame, text) -> DataFrame:
    """Replace the text, and the count of its characters where it changed."""
    renewed = docs.withColumn("__text", text)
    count = F.when(F.col("__text") == F.col("text"), F.col("n_chars")).otherwise(F.length("__text").cast("long"))
    return renewed.withColumn("n_chars", count).withColumn("text", F.col("__text")).drop("__text")


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a table folder; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs

"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from parcelgrid.config import ship_package
from parcelgrid.llm.common import read_table, stored
from parcelgrid.llm.components import connected_components

UPPER_TO_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
SEED = 42
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, as an unsigned integer.

    A-Z are lower-cased and words are runs of anything but ASCII white space.
    Repeated shingles count each time.  A text with fewer words than a shingle
    gives one shingle of all its words; one without words gives zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(UPPER_TO_LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(len(words) - shingle_words, 0)
    spans = zip(starts[: last + 1].tolist(), ends[min(shingle_words, len(words)) - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in spans], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), BLOCK):
        octets = hashes[at: at + BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_bits: int = 3,
) -> DataFrame:
    """Group documents whose fingerprints are linked within ``max_bits`` bits.

    Returns one row per input row: the id, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest id that links of at most
    ``max_bits`` differing bits reach, its own included.

    A null text counts as empty; empty texts share fingerprint zero.  Rows
    with a null id take part, but name no component unless no row of it has an
    id.  Repeated rows each return a row.  Other columns are ignored, and an
    empty table gives an empty result.

    How it scales: copies collapse to one fingerprint before anything is
    joined.  Links are then found among distinct fingerprints only, of which
    none can have more than 43,744 partners within three bits.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must lie between 0 and 3")
    ship_package(docs.sparkSession)
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = StructType([source.schema["id"], StructField("bits", LongType())])

    def fingerprints(batches):
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=["id", "bits"])

    marked = stored(source.mapInArrow(fingerprints, schema), "simhash")
    distinct = stored(marked.groupBy("bits").agg(F.min("id").alias("first_id")), "simhash-distinct")
    roots = connected_components(linked_fingerprints(distinct, max_bits))
    rooted = distinct.join(roots, distinct["bits"] == roots["node"], "left").select(
        "bits", "first_id", F.coalesce("root", "bits").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(smallest, "root").select("bits", "component_id")
    return marked.join(groups, "bits").select(
        F.col("id").alias(id_column),
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def linked_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``(a, b)`` of distinct fingerprints that differ in at most ``max_bits`` bits.

    Each fingerprint is mapped to the counts of set bits in its 32 two-bit
    segments.  The Manhattan distance of two such vectors never exceeds the
    number of differing bits.  So for three bits or fewer, the vectors of the
    left or of the right half lie at most one apart: they share a grid cell,
    or one is the other's neighbour a step up in one segment.  That makes the
    range join an equality join on cells; its candidates are checked exactly.
    """
    bits = F.col("bits")
    right, left = bits.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(bits, 32)
    counts = [half - F.shiftright(half, 1).bitwiseAND(F.lit(0x55555555)) for half in (right, left)]
    halves = F.array(counts[0], counts[1] + F.lit(1 << 32))
    cells = distinct.select("bits", F.explode(halves).alias("home"))
    home = F.col("home")
    steps = [
        F.when(F.shiftright(home, 2 * i).bitwiseAND(F.lit(3)) < 2, home + F.lit(1 << (2 * i)))
        for i in range(16 if max_bits > 1 else 0)
    ]
    reached = cells.select(F.col("bits").alias("a"), "home", F.explode(F.array(home, *steps)).alias("cell")).where("cell IS NOT NULL")
    own = cells.select(F.col("bits").alias("b"), F.col("home").alias("cell"))
    return (
        reached.join(own, "cell")
        .where((F.col("cell") != F.col("home")) | (F.col("a") < F.col("b")))
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
        .select("a", "b")
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, three bits."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=3)

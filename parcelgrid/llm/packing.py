"""Best-fit packing of tokenized documents into fixed-length training sequences."""

from __future__ import annotations

import base64
import math
import os
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelgrid.config import ship_package
from parcelgrid.llm.common import read_table, stored

# The split pattern of the byte-level vocabulary: merges never cross its matches.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
# White space longer than the split pattern can take, up to the place where that pattern would end it:
# the last character of a run belongs to the word after it.
LONG_SPACE = re.compile(r"([^\S\x1c-\x1f]{50000,})(?=[^\S\x1c-\x1f]|<\|endoftext\|>|\Z)")
# Pieces packed together by one task: enough to leave hardly any gaps.
SHARD_PIECES = 50_000


@cache
def tokenizer(ranks_file: str, split: str = SPLIT) -> tiktoken.Encoding:
    """The byte-level tokenizer of a file of ranked tokens.

    Its ids are those of the vocabulary's other file formats.  The end-of-text
    mark takes the id after the last rank, also where a text spells it out.
    """
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=split, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def token_ids(ranks_file: str, text: str) -> np.ndarray:
    """Ids of a text of any length and content, as unsigned 32-bit numbers."""
    encoding = tokenizer(ranks_file)
    parts = LONG_SPACE.split(text)
    ids = [encoding.encode_to_numpy(part, allowed_special="all") for part in parts[::2]]
    if len(ids) == 1:
        return ids[0].astype("<u4")
    spaces = [tokenizer(ranks_file, r"\s+").encode_to_numpy(part) for part in parts[1::2]]
    return np.concatenate([own for pair in zip(ids, spaces) for own in pair] + ids[-1:]).astype("<u4")


def pieces_of(length: int, capacity: int) -> Iterator[tuple[int, int]]:
    """``(start, length)`` of a document's pieces; only the first may be shorter."""
    start, short = 0, length % capacity
    if short:
        yield 0, short
        start = short
    for at in range(start, length, capacity):
        yield at, capacity


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Bin and offset of each length, given longest first, by tightest fit.

    The leaves of the segment tree are the possible remaining capacities, and
    each node counts the open bins below it.  The tightest bin that still
    takes a piece is the first leaf with a bin at or after the piece's length,
    found by one walk up and one down.
    """
    leaves = 1 << capacity.bit_length()
    tree = [0] * (2 * leaves)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, offsets, made = [], [], 0

    def count(leaf: int, step: int) -> None:
        node = leaf + leaves
        while node:
            tree[node] += step
            node >>= 1

    for length in lengths:
        node = length + leaves
        if not tree[node]:
            while node > 1 and (node & 1 or not tree[node + 1]):
                node >>= 1
            node = node + 1 if node > 1 else 0
            while 0 < node < leaves:
                node = 2 * node if tree[2 * node] else 2 * node + 1
        if node:
            room = node - leaves
            chosen = open_bins[room].pop()
            count(room, -1)
        else:
            room, chosen, made = capacity, made, made + 1
        bins.append(chosen)
        offsets.append(capacity - room)
        if room > length:
            open_bins[room - length].append(chosen)
            count(room - length, 1)
    return bins, offsets


def tokenized_pieces(
    docs: DataFrame, ranks_file: str, capacity: int, end_id: int,
    id_column: str = "doc_id", text_column: str = "text", with_ids: bool = False,
) -> DataFrame:
    """Documents as token pieces of at most ``capacity`` tokens, end token included.

    Columns: the id, ``piece``, ``start``, ``length``, ``ids_crc32`` and, with
    ``with_ids``, ``ids`` (the tokens as little-endian integers of 16 bits
    each, or of 32 in a piece with an id that needs them; see ``wide_ids``).
    """
    ship_package(docs.sparkSession)
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()

    def pieces(batches):
        for batch in batches:
            rows = []
            for row, text in enumerate(batch.column(1).to_pylist()):
                ids = np.append(token_ids(ranks_file, text or ""), np.uint32(end_id))
                for n, (start, length) in enumerate(pieces_of(len(ids), capacity)):
                    own = ids[start: start + length]
                    short = own.astype("<u2" if own.max() < 1 << 16 else "<u4").tobytes() if with_ids else None
                    rows.append((row, n, start, length, zlib.crc32(own), short))
            row, *columns = zip(*rows) if rows else ((),) * 6
            types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()][: 4 + with_ids]
            arrays = [batch.column(0).take(pa.array(row, pa.int32()))] + [pa.array(c, t) for c, t in zip(columns, types)]
            names = ["id", "piece", "start", "length", "ids_crc32", "ids"][: len(arrays)]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    schema = f"id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return source.mapInArrow(pieces, schema).withColumnRenamed("id", id_column)


def wide_ids(ids: Column, length: Column) -> Column:
    """The ``length`` tokens of a piece as little-endian 32-bit integers."""
    widened = F.unhex(F.regexp_replace(F.hex(ids), "(?<id>.{4})", "${id}0000"))
    return F.when(F.octet_length(ids) == 2 * length, widened).otherwise(ids)


def pack(
    docs: DataFrame, ranks_file: str, capacity: int = 1024, end_id: int = 2,
    id_column: str = "doc_id", text_column: str = "text", with_ids: bool = False,
) -> DataFrame:
    """Place every document in training sequences of at most ``capacity`` tokens.

    Each text is tokenized and closed with ``end_id``.  Only documents longer
    than a sequence are cut.  Returns one row per piece: the columns of
    ``tokenized_pieces`` (any ``ids`` of 32 bits), ``sequence_id`` and
    ``offset``, the piece's place in its sequence.  The pieces of a sequence
    follow each other without gaps.

    A null text counts as empty and gives one piece of the end token.  Rows
    with null or repeated ids are packed one by one like others.  Other
    columns are ignored; an empty table gives an empty result.

    How it scales: texts are tokenized where they are read.  Pieces are then
    dealt evenly into shards of about ``SHARD_PIECES``, whatever their ids,
    and each shard is packed by best-fit decreasing on its own.  Only lengths
    enter that step; the places found are joined back to the pieces.  Ids are
    stored and moved at 16 bits where they fit, and widened at the end.
    """
    pieces = tokenized_pieces(docs, ranks_file, capacity, end_id, id_column, text_column, with_ids)
    pieces = stored(pieces.withColumn("row_number", F.monotonically_increasing_id()), "pieces")
    shards = max(1, math.ceil(pieces.count() / SHARD_PIECES))

    def packed(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "row_number"], ascending=[False, True], kind="stable")
        bins, offsets = best_fit(group["length"].tolist(), capacity)
        group["sequence_id"] = group["shard"].astype("int64") * (1 << 32) + bins
        group["offset"] = offsets
        return group[["row_number", "sequence_id", "offset"]]

    lengths = pieces.select("row_number", "length", F.pmod(F.xxhash64("row_number"), F.lit(shards)).alias("shard"))
    places = lengths.groupBy("shard").applyInPandas(packed, "row_number long, sequence_id long, offset long")
    packed_pieces = pieces.join(places, "row_number").drop("row_number")
    return packed_pieces.withColumn("ids", wide_ids(F.col("ids"), F.col("length"))) if with_ids else packed_pieces


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 1024 tokens of the 50k byte-level vocabulary."""
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(read_table(spark, tables_dir, "documents"), ranks_file, capacity=1024, end_id=2)

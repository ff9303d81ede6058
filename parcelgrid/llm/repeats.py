"""Removal of long strings that repeat anywhere in a set of documents.

Comparing a suffix per byte would move each text many times over.  Instead,
only anchors are compared: places chosen by the content around them, so that
equal strings hold equal anchors.  A first exchange finds anchors that occur
more than once; only around those are whole strings compared.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelgrid.config import ship_package
from parcelgrid.llm.common import read_table

# Bytes whose hash decides whether a place is an anchor.
GRAM = 32
# Bytes of text for each exchange bucket.
BUCKET_BYTES = 4_000_000
CODES = np.random.default_rng(17).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
FACTOR = 0x9E3779B97F4A7C15
PLACE = [("first", "i4"), ("size", "i4")]
ANCHOR = np.dtype([("hash", "u8"), ("row", "i8"), *PLACE])
KEPT = np.dtype([("hash", "u8"), *PLACE])
STRING = np.dtype([("doc", "i8"), ("row", "i8"), *PLACE, ("known", "?")])


def window_hashes(text: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` bytes in a row, put together from powers of two."""
    power = lambda width: np.uint64(pow(FACTOR, width, 2**64))
    parts, width, done = CODES[text], 1, 0
    count = len(text) - size + 1
    out = np.zeros(max(count, 0), np.uint64)
    while width <= size and count > 0:
        if size & width:
            out = out * power(width) + parts[done: done + count]
            done += width
        if width * 2 <= size:
            parts = parts[:-width] * power(width) + parts[width:]
        width *= 2
    return out


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` values in a row."""
    reached = 1
    while reached < width:
        step = min(reached, width - reached)
        values = np.minimum(values[:-step], values[step:])
        reached += step
    return values


def anchors(text: np.ndarray, length: int) -> np.ndarray:
    """A text's anchors: ``hash``, and ``first`` and ``size`` of the stretch each stands for.

    The anchor of a string of ``length`` bytes is the first place with the
    least hash in it, so equal strings have equal anchors.  Strings that
    start one after the other mostly share theirs; together they make up a
    stretch.  The stretches of a text hold each of its strings once.
    """
    if len(text) < length:
        return np.empty(0, ANCHOR)
    hashes = window_hashes(text, GRAM)
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    place = np.uint64(2**31 - 1)
    ranked = (hashes & ~place) | np.arange(len(hashes), dtype=np.uint64)
    chosen = (sliding_least(ranked, length - GRAM + 1) & place).astype(np.int64)
    first = np.insert(np.nonzero(np.diff(chosen))[0] + 1, 0, 0)
    out = np.empty(len(first), ANCHOR)
    out["hash"], out["first"] = hashes[chosen[first]], first
    out["size"] = np.diff(np.append(first, len(chosen))) + length - 1
    return out


def repeated_anchors(records: np.ndarray) -> np.ndarray:
    """Those of the records whose hash occurs more than once."""
    records = records[np.argsort(records["hash"], kind="stable")]
    same = records["hash"][1:] == records["hash"][:-1]
    return records[np.append(same, False) | np.insert(same, 0, False)]


def repeated_windows(records: np.ndarray, strings: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and end of each run of windows that an earlier string of ``length`` bytes equals.

    ``strings`` holds the records' stretches one after the other.  Earlier means a smaller document, or
    the same one and an earlier start.
    """
    order = np.lexsort((records["first"], records["row"], records["doc"]))
    starts = (np.cumsum(records["size"]) - records["size"])[order]
    records = records[order]
    counts = records["size"] - length + 1
    owner = np.repeat(np.arange(len(records)), counts)
    inner = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    hashes = window_hashes(strings, length)[starts[owner] + inner]
    sequence = np.argsort(hashes, kind="stable")
    again = np.zeros(len(owner), bool)
    again[sequence[1:]] = hashes[sequence[1:]] == hashes[sequence[:-1]]
    owner, place = owner[again], records["first"][owner[again]] + inner[again]
    split = np.nonzero((np.diff(owner) != 0) | (np.diff(place) != 1))[0] + 1
    if not len(owner):
        return (np.empty(0, np.int64),) * 3
    heads, tails = np.insert(split, 0, 0), np.append(split - 1, len(owner) - 1)
    return records["row"][owner[heads]], place[heads], place[tails] + length


def in_buckets(records: np.ndarray, bucket: np.ndarray):
    """The records of each bucket, as ``(bucket, their places)``."""
    order = np.argsort(bucket, kind="stable")
    for part in np.split(order, np.nonzero(np.diff(bucket[order]))[0] + 1):
        if len(part):
            yield int(bucket[part[0]]), part


def repeats(docs: DataFrame, length: int = 100, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with ``removed``, the byte spans of repeated strings.

    A byte is removed if it lies in a string of ``length`` bytes that also
    starts earlier: in a document with a smaller id, or further up in the same
    one.  Strings are judged on the texts as given and never cross documents.
    A null text counts as empty.  Null ids come last; among rows with equal
    ids the one read first counts as earlier.  An empty table stays empty.

    ``docs`` must be stable when read again, as tables in files are, because
    its rows are numbered in each of three reads.  Equal strings are found by
    64-bit hashes.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col(text_column).cast("string"), F.lit("")).cast("binary").alias("text")
    doc = F.coalesce(F.col(id_column).cast("long"), F.lit(2**63 - 1)).alias("doc")
    numbered = docs.select(F.monotonically_increasing_id().alias("__row"), "*")
    row = F.col("__row").alias("row")
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    buckets = max(1, math.ceil(size / BUCKET_BYTES))

    def find(batches):
        for batch in batches:
            found = []
            for row, own in zip(batch["row"].to_pylist(), batch["text"]):
                found.append(anchors(np.frombuffer(own.as_buffer(), np.uint8), length))
                found[-1]["row"] = row
            records = np.concatenate(found) if found else np.empty(0, ANCHOR)
            yield packed((b, records[part].tobytes(), b"") for b, part in in_buckets(records, records["hash"] % np.uint64(buckets)))

    def keep(group: pd.DataFrame) -> pd.DataFrame:
        records = repeated_anchors(np.frombuffer(b"".join(group["records"]), ANCHOR))
        records = records[np.argsort(records["row"], kind="stable")]
        rows, heads = np.unique(records["row"], return_index=True)
        places = [part.tobytes() for part in np.split(records[["hash", "first", "size"]].astype(KEPT), heads[1:])] if len(rows) else []
        return pd.DataFrame({"row": rows, "places": places})

    def surround(batches):
        for batch in batches:
            records, strings, bucket, whole = [], [], [], set()
            for doc, row, own, lists in sorted(zip(*(batch[c].to_pylist() for c in ("doc", "row", "text", "places"))), key=lambda r: r[:2]):
                for own_hash, first, size in np.sort(np.frombuffer(b"".join(lists), KEPT), order="first").tolist():
                    string = own[first: first + size]
                    known = string in whole  # an earlier equal stretch of this batch speaks for it
                    whole.add(string)
                    records.append((doc, row, first, size, known))
                    strings.append(b"" if known else string)
                    bucket.append(own_hash)
            table = np.array(records, STRING)
            yield packed((b, table[part].tobytes(), b"".join(strings[i] for i in part)) for b, part in in_buckets(table, np.array(bucket, np.uint64) % np.uint64(buckets)))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        records = np.frombuffer(b"".join(group["records"]), STRING)
        known, records = records[records["known"]], records[~records["known"]]
        found = repeated_windows(records, np.frombuffer(b"".join(group["strings"]), np.uint8), length)
        sure = known["row"], known["first"], known["first"] + known["size"]
        return pd.DataFrame({name: np.concatenate(both) for name, *both in zip(("row", "start", "end"), found, sure)})

    blobs = "bucket long, records binary, strings binary"
    survivors = numbered.select(row, text).mapInArrow(find, blobs).groupBy("bucket").applyInPandas(keep, "row long, places binary")
    survivors = survivors.groupBy(F.col("row").alias("__row")).agg(F.collect_list("places").alias("places"))
    around = numbered.join(survivors, "__row").select(row, doc, text, "places").mapInArrow(surround, blobs)
    spans = around.groupBy("bucket").applyInPandas(compare, "row long, start long, end long")
    removed = spans.groupBy(F.col("row").alias("__row")).agg(F.collect_list(F.struct("start", "end")).alias("removed"))
    return numbered.join(removed, "__row", "left").drop("__row")


def packed(parts) -> pa.RecordBatch:
    buckets, records, strings = zip(*parts) if (parts := list(parts)) else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(buckets, pa.int64()), pa.array(records, pa.binary()), pa.array(strings, pa.binary())], names=["bucket", "records", "strings"])


def without_spans(text: bytes, spans: list[dict] | None) -> tuple[bytes, int, int]:
    """The bytes outside all spans, the number of bytes removed and of runs removed."""
    kept, at, runs = [], 0, 0
    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
        runs += start > at or not runs
        if end > at:
            kept.append(text[at: max(start, at)])
            at = end
    kept.append(text[at:])
    rest = b"".join(kept)
    return rest, len(text) - len(rest), runs


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document once strings of 100 bytes that occur earlier are removed."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")

    def summary(batches):
        for batch in batches:
            rows = []
            for text, spans in zip(batch["text"].to_pylist(), batch["removed"].to_pylist()):
                own = (text or "").encode("utf-8", "surrogatepass")
                rest, removed, runs = without_spans(own, spans)
                rows.append((len(own), removed, runs, hashlib.sha256(rest).hexdigest()))
            columns = zip(*rows) if rows else ((),) * 4
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c, t) for c, t in zip(columns, types))], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    found = repeats(docs, length=100).select("doc_id", "text", "removed")
    return found.mapInArrow(summary, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from parcelgrid.llm.merkle import documents_manifest, merkle_manifest

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes):
    """The last node, and for each node the siblings (before, after) on its way up."""
    paths, spots = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
        for path, at in zip(paths, spots):
            path.append(("".join(runs[at // 8][:at % 8]), "".join(runs[at // 8][at % 8 + 1:])))
        nodes, spots = [h(*run) for run in runs], [at // 8 for at in spots]
    return nodes[0], paths


def plain_manifest(rows, received):
    """The manifest as its definition reads, row by row; rows are tuples of FIELDS."""
    langs = sorted({r[2] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    groups = []
    for lang in langs:
        own = sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
        groups.append((own, *climb([leaf_of(r) for r in own])))
    root, upper = climb([g[1] for g in groups])
    found = []
    for (own, subroot, paths), rest in zip(groups, upper):
        for row, path in zip(own, paths):
            node = leaf_of(received(row))
            for before, after in path + rest:
                node = h(before, node, after)
            proof = h(*(before + after for before, after in path + rest))
            found.append((row[0], leaf_of(row), subroot, root, proof, node, node == root))
    return found


def by_text(rows):
    return sorted((tuple(r) for r in rows), key=str)


@pytest.mark.parametrize("sizes", [[1], [9, 3], [600, 65, 8, 1]])
def test_manifest_follows_its_definition(spark, documents, sizes):
    langs = [None, "en", "", "é"]
    rows = [(100 * n + 7 * i % 997, f"Text {i}" * (i % 4), langs[n], None if i % 5 else "web") for n, size in enumerate(sizes) for i in range(size)]
    table = documents(rows)
    changed = F.when(F.col("doc_id") % 4 == 0, F.lower("text")).otherwise(F.col("text"))
    found = merkle_manifest(table, "doc_id", FIELDS, "lang", received={"text": changed})
    plain = [(i, source, lang, len(text), text) for i, text, lang, source in rows]
    lowered = lambda r: (*r[:4], r[4].lower()) if r[0] % 4 == 0 else r
    assert by_text(found.collect()) == by_text(plain_manifest(plain, lowered))


def test_odd_rows(documents):
    rows = [(None, None), (None, "a"), (3, "same"), (3, "same"), (3, "other"), (4, ""), (5, "x" * 300_000)]
    found = merkle_manifest(documents(rows), "doc_id", FIELDS, "lang").collect()
    plain = [(i, None, None, None if t is None else len(t), t) for i, t in rows]
    assert by_text(found) == by_text(plain_manifest(plain, lambda r: r))
    assert all(r.verified for r in found)


def test_empty_table(documents):
    assert merkle_manifest(documents([]), "doc_id", FIELDS, "lang").collect() == []


def test_every_document_is_proved_and_changed_ones_are_caught(spark, documents, tmp_path):
    rows = [(i, text, "en", "web") for i, text in enumerate(["Upper", "lower", None, "", "ÉTÉ", "Z"] * 5)]
    documents(rows).write.parquet(str(tmp_path / "documents.parquet"))
    found = documents_manifest(spark, str(tmp_path))
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    for row in found.collect():
        changed = zlib.crc32(str(row.doc_id).encode()) % 3 == 0 and rows[row.doc_id][1] in ("Upper", "ÉTÉ", "Z")
        assert row.verified != changed

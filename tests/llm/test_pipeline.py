import random

import pytest

import corpus_pipeline

LABELS = "doc_id long, toxic int"


@pytest.fixture
def folder(spark, documents, tmp_path):
    """Writes a table folder of made-up documents and labels; returns its path."""

    def write(rows, labels):
        documents(rows).drop("length").write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame(labels, LABELS).write.parquet(f"{tmp_path}/labels.parquet")
        return str(tmp_path)

    return write


def test_every_stage_takes_effect(spark, folder):
    rng = random.Random(1)
    words = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("ano", "eri", "olu", "umi")]
    text = lambda: " ".join(rng.choices(words, k=60))
    rows, labels = [], []
    for i in range(400):
        toxic = i % 4 == 0
        rows.append((i, text() + " grumbold" * toxic, "en", f"s{i % 3}"))
        labels.append((i, int(toxic)))
    copy = text() + " mail a@b.cd now"
    rows += [(1000, copy, "en", "s0"), (1001, copy, "en", "s1"), (1002, None, None, None), (1003, "", "en", None), (None, text(), "en", "s2")]
    path = folder(rows, labels)
    docs = spark.read.parquet(f"{path}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        out = corpus_pipeline.stored(stage(spark, docs, path), name)
        if name != "best_fit_packing":
            assert out.dtypes == docs.dtypes
        docs = out
        kept[name] = out.collect()
    ids = {name: {r.doc_id for r in rows} for name, rows in kept.items()}
    assert not {i for i in range(400) if i % 4 == 0} & ids["toxicity"]
    assert {1001, 1002, 1003, None} <= ids["toxicity"] and len(ids["toxicity"]) > 295
    assert len({1000, 1001} & ids["simhash_near_duplicates"]) == 1
    assert len({1002, 1003} & ids["simhash_near_duplicates"]) == 1
    redacted = [r for r in kept["personal_data"] if r.doc_id in (1000, 1001)]
    assert redacted[0].text.endswith("mail [EMAIL] now") and redacted[0].n_chars == len(redacted[0].text)
    assert 1.4 < sum(len((r.text or "").split()) for r in kept["source_mixing"]) / sum(len((r.text or "").split()) for r in kept["personal_data"]) < 1.6
    assert len(kept["best_fit_packing"]) >= len(kept["source_mixing"])


def test_empty_documents(spark, folder):
    path = folder([], [])
    assert corpus_pipeline.run(spark, path).collect() == []

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from parcelgrid.llm.personal_data import KINDS, CandidateModel, redacted, span_list, with_personal_data

# The rules as plain patterns; texts, addresses and numbers below are made up for this test.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    None, "", "nothing here", "a.b@c.de_x@y.z and a@b a@@b.c q@w.e.r.t.", "@x.y é👍 me+you%1@mail-1.example.org.",
    "1.2.3.4.5.6.7.8 and 256.1.1.1 and 0001.02.3.0255 1.2.3", "4111 1111 1111 1111, 4111-1111-1111-1112 41111111111111111111",
    "+1 (456) 555-2186 +49((((( +12 +123456789012345678 ++44 20 7946 0958-", "7 8 9 79927398713 4111111111111111 4111111111111111",
    "\u0001 \x00 x@y.zz \u0001", "a" * 60_000, "1" * 60_000, "c@d" + ".e" * 20_000, "+1" + "(" * 60_000, "call x@y.zz x@y.zz x@y.zz",
]


def plain_spans(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or "", re.ASCII):
            number = re.sub("[^0-9]", "", m[0])
            luhn = sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(number)))
            keep = {
                "email": True,
                "ip": max((int(p[:4000]) for p in m[0].split(".")), default=0) <= 255 if kind == "ip" else False,
                "card": 13 <= len(number) <= 19 and luhn % 10 == 0,
                "phone": 9 <= len(number) <= 15,
            }[kind]
            if keep:
                out.append(f"{kind}:{m.start()}:{m.end()}")
    return ",".join(out)


@pytest.fixture(scope="module")
def model(spark):
    return CandidateModel(spark)


def test_rules_match_plain_patterns(documents, model):
    docs = documents(list(enumerate(TEXTS)) + [(None, TEXTS[3]), (3, TEXTS[3])])
    found = with_personal_data(docs, model).select(*docs.columns, span_list(F.col("pii_base")).alias("base")).collect()
    assert len(found) == len(TEXTS) + 2
    for row in found:
        assert row["base"] == plain_spans(row["text"]), (row["text"] or "")[:80]


def test_model_adds_disguised_addresses_and_passes_over_decoys(documents, model):
    rows = [
        (0, "write to jane (at) mail (dot) example today"), (1, "phone (0456) 555 2186 tonight"),
        (2, "invoice no. 0456 5552186 was paid"), (3, "look at example.com for more"), (4, "contact: a@b.cd and jane[at]mail[dot]example"),
    ]
    found = {r.doc_id: r for r in with_personal_data(documents(rows), model).select("doc_id", "text", "pii_base", "pii_spans").collect()}
    added = {i: [r.text[s.start:s.end] for s in r.pii_spans if s not in r.pii_base] for i, r in found.items()}
    assert added[0] and "jane (at) mail (dot) example" in added[0][0]
    assert added[1] and "555 2186" in added[1][0]
    assert not added[2] and not added[3]
    assert [KINDS[s.kind] for s in found[4].pii_spans] == ["email", "email"]


def test_redaction_keeps_the_rest(spark):
    text = "é a@b.cd, 1.2.3.4 end"
    spans = spark.createDataFrame([(text, [(0, 2, 8), (1, 10, 17), (3, 12, 14)]), ("plain", []), (None, [])], "text string, spans array<struct<kind:int,start:int,end:int>>")
    assert [r[0] for r in spans.select(redacted(F.col("text"), F.col("spans"))).collect()] == ["é [EMAIL], [IP] end", "plain", ""]


def test_empty_list_has_the_digest_of_nothing(documents, model):
    row = with_personal_data(documents([(1, None)]), model).select(F.sha2(span_list(F.col("pii_base")).cast("binary"), 256).alias("h")).first()
    assert row.h == hashlib.sha256(b"").hexdigest()
    assert with_personal_data(documents([]), model).collect() == []

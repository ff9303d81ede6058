import os
import random
import struct
import zlib

import pytest
from tokenizers import Tokenizer

from parcelgrid.llm.packing import best_fit, pack, token_ids, tokenizer

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
ODD = [
    None, "", " ", "one", "  two  spaces \t\n\n and 'll 's", "½²٣ ⅷ ﷺ 👍🏽 é\u0000\u0085", "ends <|endoftext|> here",
    "word " * 5000, "x" * 3000, "same text", "same text",
]


def test_ids_match_the_vocabulary_in_its_other_format():
    other = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    for text in filter(None, ODD):
        expected = other.encode(text, add_special_tokens=False).ids
        assert tokenizer(RANKS).encode_to_numpy(text, allowed_special="all").tolist() == expected


@pytest.mark.parametrize("space", [" " * 1_500_000, " \n\t\u3000" * 30_000, "\u00a0" * 50_001])
def test_long_white_space_keeps_its_ids(space):
    other = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    for text in (f"one{space}two", f"{space}<|endoftext|>{space}\x1c{space}.", f"1{space}"):
        assert token_ids(RANKS, text).tolist() == other.encode(text, add_special_tokens=False).ids


def test_best_fit_takes_the_tightest_bin():
    rng = random.Random(3)
    lengths = sorted((rng.randint(1, 50) for _ in range(400)), reverse=True)
    rooms: list[int] = []
    for length, chosen, offset in zip(lengths, *best_fit(lengths, 50)):
        fitting = [room for room in rooms if room >= length]
        if not fitting:
            assert (chosen, offset) == (len(rooms), 0)
            rooms.append(50)
        else:
            assert rooms[chosen] == min(fitting)
            assert offset == 50 - rooms[chosen]
        rooms[chosen] -= length


@pytest.mark.parametrize("capacity", [8, 1024])
def test_pieces_rebuild_every_document(documents, capacity):
    rows = list(enumerate(ODD)) + [(None, "no id"), (3, "one")]
    out = [r.asDict() for r in pack(documents(rows), RANKS, capacity, 2, with_ids=True).collect()]
    encode = lambda t: [*tokenizer(RANKS).encode(t or "", allowed_special="all"), 2]
    by_doc: dict = {}
    for row in out:
        ids = struct.unpack(f"<{row['length']}I", row["ids"])
        assert row["ids_crc32"] == zlib.crc32(row["ids"])
        assert row["length"] <= capacity
        by_doc.setdefault(row["doc_id"], []).append((row["piece"], row["start"], ids))
    for doc_id, text in enumerate(ODD):
        pieces = sorted(by_doc[doc_id])
        if doc_id == 3:
            assert len(pieces) == 2 and pieces[0] == pieces[1]
            pieces = pieces[:1]
        assert [i for p in pieces for i in p[2]] == encode(text)
        assert all(len(p[2]) == capacity for p in pieces[1:])
    sequences: dict = {}
    for row in out:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    tokens = sum(row["length"] for row in out)
    assert len(sequences) <= 1.3 * tokens / capacity + 1


def test_empty_table(documents):
    assert pack(documents([]), RANKS).collect() == []

"""Token ids against the library the rank files are made for, and exact round trips."""

from __future__ import annotations

import hashlib
import random

import pytest
import tiktoken
from builders import ODD_TEXTS, documents, prose

from blotter.llm import bytepairs, jobs

# Characters that split patterns, white space and byte spellings tend to get wrong; made up for the test.
ODD_CHARACTERS = "aZ é  　ß\x1c\x1f\x85\t\r\n  ’'sll've 12٣½一\U0001f600́‍#$_﻿一▁"


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def ranks(request):
    return jobs.vocabulary(request.param)


def _reference(ranks: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("own", pat_str=bytepairs.SPLIT_PATTERN, mergeable_ranks=bytepairs.read_ranks(ranks),
                             special_tokens={})


def test_ids_equal_those_of_the_rank_library(ranks):
    coder, reference = bytepairs.BytePairCoder(ranks), _reference(ranks)
    chance = random.Random(3)
    texts = ["".join(chance.choices(ODD_CHARACTERS, k=chance.randint(1, 80))) for _ in range(3000)]
    texts += ["".join(chr(chance.randrange(32, 0x3000)) for _ in range(60)) for _ in range(500)]
    texts += ["", "x" * 3000, "ab" * 2000, " " * 500, "<|endoftext|>", prose(1, 900)]
    for text in texts:
        ids = coder.encode(text)
        assert [int.from_bytes(ids[i:i + 4], "little") for i in range(0, len(ids), 4)] == reference.encode_ordinary(text)
        assert coder.decode(ids) == text.encode()


def test_remembered_words_are_bounded(ranks, monkeypatch):
    monkeypatch.setattr(bytepairs, "KNOWN_CHARACTERS", 50)
    coder = bytepairs.BytePairCoder(ranks)
    texts = [prose(i, 30) for i in range(20)]
    assert [coder.decode(coder.encode(t)) for t in texts] == [t.encode() for t in texts]
    assert len(coder.known) < 100


def test_documents_round_trip(spark, ranks):
    docs = documents(spark, ODD_TEXTS, extra=["token_ids", "row", "text_bytes"])
    encoded = bytepairs.encode_texts(docs, ranks)
    found = {r.row.doc_id: r for r in bytepairs.decode_texts(encoded, ranks).collect()}
    reference = _reference(ranks)
    for i, text in enumerate(ODD_TEXTS):
        assert found[i].text_bytes == (text or "").encode()
        assert len(found[i].token_ids) == 4 * len(reference.encode_ordinary(text or ""))
        assert found[i].row.text == text
    assert bytepairs.decode_texts(bytepairs.encode_texts(docs.limit(0), ranks), ranks).count() == 0


def test_digests_of_a_table(spark, odd):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    reference = _reference(jobs.vocabulary())
    rows = jobs.byte_pair_round_trip(spark, odd).collect()
    assert len(rows) == len(docs)
    for r in rows:
        ids = reference.encode_ordinary(docs[r.doc_id])
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(b"".join(i.to_bytes(4, "little") for i in ids)).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(docs[r.doc_id].encode()).hexdigest()

"""Shared passages, suffix automaton and suffix array, checked by brute force."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from builders import ODD_TEXTS, documents, prose

from blotter.llm import passages, repeats, substrings
from blotter.llm.suffixes import SuffixAutomaton, suffix_array


def test_suffix_array_sorts_suffixes():
    chance = random.Random(1)
    for _ in range(400):
        text = [chance.randint(1, chance.randint(1, 5)) for _ in range(chance.randint(0, 40))]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_automaton_knows_first_documents():
    chance = random.Random(2)
    for _ in range(200):
        texts = [[chance.randint(0, 2) for _ in range(chance.randint(0, 12))] for _ in range(5)]
        automaton, k = SuffixAutomaton(), chance.randint(1, 4)
        for i, words in enumerate(texts):
            automaton.add(words, i)
        for words in texts:
            runs = [words[i:i + k] for i in range(len(words) - k + 1)]
            first = [min(i for i, t in enumerate(texts) if any(t[j:j + k] == r for j in range(len(t)))) for r in runs]
            assert automaton.first_documents(words, k) == first


def shared_texts():
    """Documents with common passages in different surroundings, some inside themselves."""
    chance = random.Random(3)
    passages = [prose(100 + i, 30) for i in range(4)]
    texts = list(ODD_TEXTS)
    for i in range(40):
        parts = [prose(i, chance.randint(0, 25)) for _ in range(3)]
        for _ in range(chance.randint(0, 3)):
            words = chance.choice(passages).split()
            start = chance.randint(0, 12)
            parts.insert(chance.randint(0, len(parts)), " ".join(words[start:start + chance.randint(5, 30)]))
        texts.append(" ".join(parts))
    return texts


@pytest.fixture(params=["matched", "crowded"])
def held(request, monkeypatch):
    """Most segments of a route fit a matcher, or hardly any do and no matcher gets more."""
    if request.param == "crowded":
        monkeypatch.setattr(passages, "MOST_SYMBOLS", 500)


def test_earlier_passages_match_brute_force(spark, held):
    texts = shared_texts()
    first = {}
    expected = []
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        gone = set()
        for at in range(len(words) - 12):
            if first.setdefault(tuple(words[at:at + 13]), i) < i:
                gone.update(range(at, at + 13))
        expected.append((i, len(words), len(gone), b" ".join(w for at, w in enumerate(words) if at not in gone)))
    found = substrings.without_earlier_passages(documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.n_symbols, r.n_removed, bytes(r.kept)) for r in found) == expected


@pytest.mark.parametrize("least", [40, 100])
def test_repeated_strings_match_brute_force(spark, held, least):
    texts = [(t or "").encode() for t in shared_texts()]
    count = Counter(t[i:i + least] for t in texts for i in range(len(t) - least + 1))
    expected = []
    for i, text in enumerate(texts):
        gone = [False] * len(text)
        for at in range(len(text) - least + 1):
            if count[text[at:at + least]] > 1:
                gone[at:at + least] = [True] * least
        spans = sum(g and not (at and gone[at - 1]) for at, g in enumerate(gone))
        expected.append((i, len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g)))
    found = repeats.without_repeated_strings(documents(spark, shared_texts()), least_bytes=least).collect()
    assert sorted((r.doc_id, r.n_symbols, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == expected


def test_repeated_rows_and_empty_table(spark):
    docs = documents(spark, [prose(1, 80)], extra=["route", "ranges"])
    twice = docs.unionByName(docs)
    assert [r.n_removed for r in substrings.without_earlier_passages(twice).collect()] == [0, 0]
    assert all(r.n_removed == r.n_symbols for r in repeats.without_repeated_strings(twice, 100).collect())
    assert repeats.without_repeated_strings(docs.limit(0)).count() == 0


def test_no_matcher_gets_a_crowded_route(spark, monkeypatch):
    monkeypatch.setattr(passages, "MOST_SYMBOLS", 220)

    def match(routes, wanted):
        assert max(map(len, routes)) <= 10
        return substrings.match_earlier(routes, wanted)

    # One passage with different words around it in every text.
    docs = documents(spark, [f"{prose(i, 20)} {prose(99, 30)} {prose(i + 50, 20)}" for i in range(40)])
    found = passages.trim(docs, passages.Passages(13, 4, "words", True, match)).collect()
    assert sorted((r.doc_id, r.n_removed >= 30) for r in found) == [(i, i > 0) for i in range(40)]


@pytest.mark.parametrize("shared_id", [None, 7])
def test_texts_under_one_id_keep_their_own_words(spark, held, shared_id):
    passage = prose(99, 30)
    texts = [f"{passage} {prose(1, 40)}", prose(2, 90), f"{prose(3, 20)} {passage}", "short"]
    rows = [(shared_id, t) for t in texts] + [(9, f"{prose(4, 20)} {passage} {prose(5, 20)}")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = sorted((r.n_symbols, r.n_removed) for r in substrings.without_earlier_passages(docs).collect())
    assert found == [(1, 0), (50, 0), (70, 0), (70, 30), (90, 0)]
    kept = {bytes(r.kept).decode() for r in repeats.without_repeated_strings(docs, 60).collect()}
    assert {texts[1], "short"} < kept and not any(passage in k for k in kept)

"""Exact and near duplicates, checked against direct comparison of all texts."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from builders import ODD_TEXTS, documents, prose

from blotter.llm import exact, near
from blotter.llm.components import connected_components


def low(text):
    return (text or "").encode().lower()


def test_exact_groups_keep_the_largest_id(spark):
    texts = [*ODD_TEXTS, "One", "ONE", "É", "é"]
    found = {r.doc_id: r for r in exact.exact_duplicates(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        same = [j for j, other in enumerate(texts) if low(other) == low(text)]
        assert (found[i].keep_id, found[i].group_size, found[i].kept) == (max(same), len(same), i == max(same))


def test_distinct_rows_keep_columns_and_original_text(spark):
    docs = documents(spark, ["Abc", "aBC", "other", None, ""], extra=["id", "row", "digest", "copies"])
    left = exact.without_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in left.collect()) == [(1, "aBC"), (2, "other"), (4, "")]


def test_repeated_rows_leave_one(spark):
    docs = documents(spark, ["same"]).unionByName(documents(spark, ["same"]))
    assert exact.without_exact_duplicates(docs).count() == 1


def test_spilled_buckets_give_the_same_rows():
    chance = random.Random(5)
    rows = [(i, f"text {chance.randrange(300)} " + "y" * 200) for i in range(2000)]
    batches = [pa.RecordBatch.from_pylist([{"id": i, "text": t} for i, t in rows[at:at + 100]]) for at in range(0, 2000, 100)]
    whole = {r["text"]: (r["id"], r["copies"]) for b in exact.grace(exact._with_digests(batches)) for r in b.to_pylist()}
    small = [r for b in exact.grace(exact._with_digests(batches), memory=20_000) for r in b.to_pylist()]
    assert {r["text"]: (r["id"], r["copies"]) for r in small} == whole
    assert len(small) == len(whole) == len({t for _, t in rows})


def shingle_set(text, k):
    words = low(text).split()
    return {tuple(words[i:i + k]) for i in range(len(words) - k + 1)} if len(words) >= k else {tuple(words)} if words else set()


def expected_groups(texts, k):
    sets = [shingle_set(t, k) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = group[i], group[j]
                group = [min(a, b) if g in (a, b) else g for g in group]
    return [(i, len(sets[i]), group[i]) for i in range(len(texts))]


@pytest.mark.parametrize("k", [4, 5])
def test_near_groups_match_all_pairs(spark, k):
    chance = random.Random(k)
    texts = ["", None, "a b", "A  B", "a b c d e", "b c d e a"]
    for seed in range(6):
        words = prose(seed, 120).split()
        for _ in range(12):
            edited = list(words)
            for _ in range(chance.randint(0, 6)):
                edited[chance.randrange(len(edited))] = f"edit{chance.randrange(10**6)}"
            texts.append(" ".join(edited))
    found = near.near_duplicates(documents(spark, texts), k=k).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == expected_groups(texts, k)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_large_clusters_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near, "MOST_SHINGLES", 400)
    words = prose(9, 100).split()
    texts = [" ".join([*words[:i], f"edit{i}", *words[i + 1:]]) for i in range(12)]
    found = near.near_duplicates(documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(i, g) for i, _, g in expected_groups(texts, 5)]


@pytest.mark.parametrize("most", [150, 700, 3000])
def test_groups_with_common_boilerplate_in_large_clusters(spark, monkeypatch, most):
    monkeypatch.setattr(near, "MOST_SHINGLES", most)
    shared = prose(30, 70)
    texts = [prose(50, 40)]
    for group in range(8):
        own = prose(40 + group, 50).split()
        texts += [" ".join([shared, *own[:i], f"edit{i}", *own[i + 1:]]) for i in range(0, 12 if group == 3 else 3 * group % 7)]
    found = near.near_duplicates(documents(spark, texts)).collect()
    expected = expected_groups(texts, 5)
    assert 4 < len({g for _, _, g in expected}) < len(texts)
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == expected


def test_near_filter_keeps_the_first_document(spark):
    text = prose(3, 100)
    docs = documents(spark, [text, text + " tail", prose(4, 100), None], extra=["component_id"])
    left = near.without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [0, 2, 3]


def test_rows_without_id_leave_copies_linked(spark):
    text = prose(3, 100)
    docs = spark.createDataFrame([(None, text), (4, text), (2, text), (3, text + " tail"), (None, text)], "doc_id bigint, text string")
    found = near.near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.component_id, r.kept) for r in found if r.doc_id) == [(2, 2, True), (3, 2, False), (4, 2, False)]
    assert [(r.component_id, r.kept) for r in found if r.doc_id is None] == [(None, True)] * 2
    assert sorted(r.doc_id or 0 for r in near.without_near_duplicates(docs).collect()) == [0, 0, 2]


def test_empty_tables(spark):
    docs = documents(spark, ["x"]).limit(0)
    assert exact.exact_duplicates(docs).count() == 0
    assert exact.without_exact_duplicates(docs).count() == 0
    assert near.near_duplicates(docs).count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 51), (60, 60)], "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, 50: 50, 51: 50}


def test_texts_under_one_id_are_grouped_each_for_itself(spark):
    first, other = prose(1, 200), prose(2, 200)
    close = first.rsplit(" ", 1)[0]
    rows = [(1, first, 0), (5, close, 1), (5, other, 2), (7, close, 3), (9, other, 4), (8, prose(3, 50), 5), (8, prose(4, 50), 6)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, place int")
    for _ in range(2):
        groups = sorted(tuple(r) for r in near.near_duplicates(docs.repartition(3)).select("doc_id", "component_id", "kept").collect())
        assert groups == [(1, 1, True), (5, 1, False), (5, 5, True), (7, 1, False), (8, 8, True), (8, 8, True), (9, 5, False)]
        assert sorted(r.place for r in near.without_near_duplicates(docs).collect()) == [0, 2, 5, 6]

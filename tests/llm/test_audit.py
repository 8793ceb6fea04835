"""Filter interactions and the document-term matrix against plain counting."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from builders import ODD_TEXTS, documents, prose

from blotter.llm import audit, jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _failed(docs: list) -> dict[int, set]:
    """Row number to the filters it fails."""
    out = {}
    for i, d in enumerate(docs):
        text = d.text or ""
        words = WORD.findall(text)
        same = [o.doc_id for o in docs if (o.text or "") == text and o.doc_id is not None]
        out[i] = {name for name, fails in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": d.doc_id is not None and min(same) < d.doc_id}.items() if fails}
    return out


def _expected(docs: list, labels: list) -> dict:
    good = {r.doc_id for r in labels if r.quality == 1}
    toxic = {r.doc_id for r in labels if r.toxic == 1}
    failed = _failed(docs)
    out, shapley = {}, Counter()
    for part in {d.lang or "" for d in docs}:
        rows = [i for i, d in enumerate(docs) if (d.lang or "") == part]
        for order in permutations("ABCDE"):
            left = set(rows)
            for step, name in enumerate(order, 1):
                fails = {i for i in rows if name in failed[i]}
                gone = left & fails
                out[part, "".join(order), step] = [len(left - gone), len(gone), len(fails - left),
                                                   sum(failed[i] == {name} for i in rows),
                                                   sum(docs[i].doc_id in good for i in gone),
                                                   sum(docs[i].doc_id in toxic for i in gone)]
                left -= gone
                shapley[part, name] += len(gone)
    return {k: [*v, shapley[k[0], k[1][k[2] - 1]]] for k, v in out.items()}


def _found(df) -> dict:
    return {(r.part, r.filter_order, r.step): list(r)[3:] for r in df.collect()}


def test_interactions_equal_removing_documents_one_by_one(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").collect()
    labels = spark.read.parquet(f"{odd}/labels.parquet").collect()
    assert _found(jobs.filter_interactions(spark, odd)) == _expected(docs, labels)


def test_odd_rows(spark):
    texts = [*ODD_TEXTS, prose(1, 60), "A B # C", None, prose(5, 400, 5000), prose(5, 400, 5000)]
    rows = [(None if i % 5 == 4 else i % 8, t, None if i % 3 else "", "s", 1, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows * 2, "doc_id bigint, text string, lang string, source string, n_chars int, row string")
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1), (2, None, None), (None, 1, 1)], "doc_id bigint, quality int, toxic int")
    assert _found(audit.filter_interactions(docs, labels)) == _expected(docs.collect(), labels.where("doc_id is not null").collect())
    assert audit.filter_interactions(docs.limit(0), labels).count() == 0


def test_matrix_counts_every_word(spark):
    texts = [*ODD_TEXTS, *[prose(i, 80, 200) for i in range(40)]]
    docs = documents(spark, texts).repartition(3)
    names = {r.term: r.word for r in audit.dictionary(docs).collect()}
    assert sorted(names.values()) == sorted({w for t in texts for w in WORD.findall(t or "")})
    seen = set()
    for shard in audit.document_terms(docs, keep=["doc_id"]).collect():
        for i, row in enumerate(shard.rows):
            entries = range(shard.indptr[i], shard.indptr[i + 1])
            counted = {names[shard.terms[e]]: shard.counts[e] for e in entries}
            assert len(counted) == len(entries)
            assert counted == Counter(WORD.findall(texts[row.doc_id] or ""))
            seen.add(row.doc_id)
    assert seen == set(range(len(texts)))



"""The whole corpus pipeline on a small made-up table."""

from __future__ import annotations

from collections import defaultdict

import corpus_pipeline
from builders import ODD_TEXTS, documents, prose


def test_pipeline_keeps_one_of_each_text_and_packs_all(spark, tmp_path):
    good = [prose(i, 150 + i, 5000) for i in range(60)]
    bad = [" ".join(w + "$$%" for w in prose(i, 120, 5000).split()) for i in range(60)]
    copies = [good[0], good[1] + " more words", *ODD_TEXTS]
    docs = documents(spark, [*good, *bad, *copies])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i < 60)) for i in range(120)]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(str(tmp_path / "labels.parquet"))

    left, kept = docs, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, str(tmp_path))
        assert left.columns == docs.columns, name
        kept.append({r.doc_id for r in left.select("doc_id").collect()})
    quality, exact, near, _ = kept
    assert set(range(60)) <= quality and not quality & set(range(60, 120))
    # Of equal texts the largest doc_id stays, of near copies the smallest.
    assert 120 in exact and 0 not in exact
    assert 1 in near and 121 not in near

    sequences = defaultdict(list)
    for r in corpus_pipeline.run(spark, str(tmp_path)).collect():
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.doc_id in near
    for pieces in sequences.values():
        ends = [offset + length for offset, length in sorted(pieces)]
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 2048

"""Source mixing, packing, quality, toxicity and licenses on small made-up tables."""

from __future__ import annotations

import os
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from builders import ODD_TEXTS, documents, prose
from pyspark.sql import functions as F

from blotter.llm import licenses, mixing, packing, quality, toxicity, trees


def test_mix_meets_targets(spark):
    sources = ["b", "a", None, "c"] * 150
    texts = [prose(i, 5 + i % 40) for i in range(600)]
    rows = mixing.mix_sources(documents(spark, texts, sources, extra=["size", "block", "target"])).collect()
    size, taken, target = Counter(), Counter(), {}
    for r in rows:
        assert r.taken == r.copies * r.size and r.copies <= 2
        size[r.row.source] += r.size
        taken[r.row.source] += r.taken
        target[r.row.source] = r.target
    # Weights 5, 2, 1 and 5 share 1.5 times all words; "a" and null are full at twice their size.
    total = 1.5 * sum(size.values())
    rest = total - 2 * size["a"] - 2 * size[None]
    assert target["a"] == 2 * size["a"] and target[None] == 2 * size[None]
    assert target["b"] == pytest.approx(rest * 2 / 3) and target["c"] == pytest.approx(rest / 3)
    assert all(abs(taken[s] - target[s]) <= 45 for s in size)
    assert sum(taken.values()) <= total


def test_mix_repeats_rows_and_handles_odd_texts(spark):
    docs = documents(spark, ODD_TEXTS)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sorted(mixed.collect(), key=str) == sorted(mixing.mixed_documents(docs).collect(), key=str)
    assert mixing.mixed_documents(docs.limit(0)).count() == 0
    assert mixing.mixed_documents(documents(spark, [None, ""])).count() == 0


def test_plan_packs_every_piece_once():
    for seed in range(150):
        chance = random.Random(seed)
        capacity = chance.choice([10, 64, 2048])
        lengths = [chance.randint(1, chance.choice([capacity, capacity // 3])) for _ in range(chance.randint(0, 300))]
        slots, n = packing.plan(dict(Counter(lengths)), capacity)
        packed: dict[int, list] = {}
        for s in slots:
            for i in range(s.count):
                packed.setdefault(s.sequence + i, []).append((s.offset, s.length))
        assert Counter(length for p in packed.values() for _, length in p) == Counter(lengths)
        assert len(packed) == n <= 1 + 1.25 * sum(lengths) / capacity
        for pieces in packed.values():
            ends = [o + length for o, length in sorted(pieces)]
            assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= capacity


def test_packed_ids_match_the_tokenizer(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    whole = Tokenizer.from_file(path)
    texts = [*ODD_TEXTS, "It's Straße, DÉJÀ vu! <|endoftext|> x<|endoftext|>y 12.5%", "ΑΣ é \xa0 a\x1cb\x85"]
    expected = []
    for i, text in enumerate(texts):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        expected += [(i, n, at, len(ids[at:at + 2048]), zlib.crc32(ids[at:at + 2048].tobytes()))
                     for n, at in enumerate(range(0, len(ids), 2048))]
    found = packing.pack_documents(documents(spark, texts), path).collect()
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == expected
    assert packing.pack_documents(documents(spark, ["x"]).limit(0), path).count() == 0


def test_packing_takes_little_memory_for_many_words():
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    texts = [" ".join(f"w{i * 2000 + j}" for j in range(2000)) for i in range(300)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(300)), "text": texts})
    run = packing._pieces(path, packing.SEQUENCE_LENGTH, packing.SEPARATOR)
    # The tokenizer itself is loaded before.
    assert sum(b.num_rows for b in run(iter([batch.slice(0, 1)]))) > 0
    tracemalloc.start()
    try:
        assert sum(b.num_rows for b in run(iter([batch]))) > 300
        left, most = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    # 600,000 different words are remembered, and 4 MB of text were worked through.
    assert left < 60e6 and most < 160e6


def test_trees_keep_their_order():
    chance = np.random.default_rng(0)
    x = chance.random((2000, 3))
    y = (x[:, 0] + 0.3 * np.sin(20 * x[:, 1]) + 0.3 * chance.random(2000) > 0.7).astype(float)
    model = trees.fit(x, y, {0: 1, 1: -1})
    assert np.mean((model.probability(x) > 0.5) == y) > 0.85
    line = np.linspace(0, 1, 200)
    for feature, sign in ((0, 1), (1, -1)):
        row = np.full((200, 3), 0.5)
        row[:, feature] = line
        assert (np.diff(model.probability(row)) * sign >= -1e-12).all()
    assert trees.fit(x[:0], y[:0]).probability(x[:2]) == pytest.approx(0.5)


def test_quality_rules_and_verdict(spark):
    good = [prose(i, 120, 5000) for i in range(60)]
    bad = [" ".join(w + "$$%" for w in prose(i, 120, 5000).split()) for i in range(60)]
    docs = documents(spark, [*good, *bad, *ODD_TEXTS, "same line here\nsame line here\nother\n\n\n"], extra=["kept", "row"])
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 120, 2)] + [(999, 1), (5, None)], "doc_id bigint, quality int")
    rows = {r.row.doc_id: r for r in quality.judge(docs, quality.fit_quality(docs, labels)).collect()}
    assert all(rows[i].kept == (i < 60) for i in range(120))
    assert all(rows[120 + i].base_failed and not rows[120 + i].kept for i in (0, 1, 2, 3, 8))
    last = rows[120 + len(ODD_TEXTS)]
    assert (last.n_words, last.n_dup_lines, last.n_repeat_words, last.word_chars) == (7, 1, 6, 29)
    assert quality.good_documents(docs, quality.fit_quality(docs, labels.limit(0))).columns == docs.columns


def test_toxicity_grades_rise_with_insults(spark):
    # "vile", "awful" and "rotten" stand for insults in these made-up texts.
    def text(i, n):
        return prose(i, 80, 3000) + " " + " ".join(["Vile,", "awful", "ROTTEN."][:n])

    docs = documents(spark, [text(i, i % 4) for i in range(400)] + ODD_TEXTS)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(300)], "doc_id bigint, toxic int")
    rows = {r.row.doc_id: r for r in toxicity.grade_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()}
    held = [rows[i] for i in range(300, 400)]
    assert np.mean([r.toxic == (r.row.doc_id % 4 > 0) for r in held]) > 0.95
    means = [np.mean([r.severity for r in held if r.row.doc_id % 4 == n]) for n in range(4)]
    assert means == sorted(means)
    assert not any(rows[400 + i].toxic for i in range(len(ODD_TEXTS)))
    clean = toxicity.fit_toxicity(docs, labels.limit(0))
    assert toxicity.grade_toxicity(docs, clean).where("toxic").count() == 0


def test_license_places_and_suppression(spark):
    texts = [None, "", "Released under the MIT License. Under the\nMIT-License!", "Apache License, Version 2.0",
             "the GNU Lesser General Public License, version 3", "cc by nc cc by nc", "mit der Lizenz", "SPDX-License-Identifier: GPL-3.0",
             "ÉCC BY NC", "All rights reserved. See the BSD 3-Clause License."]
    docs = documents(spark, texts, extra=["words", "labels"])
    rows = [r for r in licenses.scan_licenses(docs).orderBy("row.doc_id").collect()]
    assert [(r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows] == [
        (0, None, None, ""), (0, None, None, ""), (2, 1, 5, "mit"), (1, 0, 0, "apache-2"), (0, None, None, ""),
        (2, 0, 3, "cc-by-nc"), (0, None, None, ""), (0, None, None, ""), (0, None, None, ""), (0, None, None, "")]
    assert [r.labels for r in rows] == ["", "", "mit", "apache-2", "lgpl-3.0", "cc-by-nc", "", "gpl-3.0", "",
                                        "bsd-3-clause,proprietary"]
    assert all((r.score > 0) == bool(r.labels) and r.score <= 1 for r in rows)
    assert licenses.scan_licenses(docs.where(F.lit(False))).count() == 0


def test_every_rule_passes_the_gate():
    for label, keyword, name in licenses.NAMES:
        assert any(g in name.replace("[cs]", "c") for g in licenses.GATE), (label, keyword)
        assert keyword in name

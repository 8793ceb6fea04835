"""Judge document quality with fixed rules and boosted trees over document statistics.

The statistics of a document need only the document, so the table is read in place and never
shuffled. The trees are fitted on a bounded sample of labelled documents. More symbols, repeated
lines or repeated phrases can only lower a document's score, whatever the sample says.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType

from blotter.llm import trees
from blotter.llm.texts import Slice, mix, per_text, runs_of, slices

# Labelled documents that the trees are fitted on, at most.
TRAINING_ROWS = 20_000
# Documents are rejected when a good one is this unlikely: a clean document lost costs more than
# a poor one kept.
LEAST_PROBABILITY = 0.3
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
OTHER_COUNTS = ("n_upper", "n_letters", "n_marks", "n_digits", "n_lines", "n_distinct_words")
# What the trees see, and the direction in which goodness may move along it (0: either).
FEATURES = {"log_words": 0, "word_length": 0, "symbols_per_word": -1, "dup_line_share": -1,
            "repeat_share": -1, "upper_share": -1, "marks_per_word": -1, "digit_share": 0,
            "words_per_line": 0, "distinct_share": 0}


def _flags(characters: bytes) -> np.ndarray:
    out = np.zeros(256, dtype=np.int64)
    out[list(characters)] = 1
    return out


_IS_SYMBOL = _flags(SYMBOLS)
_IS_MARK = _flags(b"!?")
_IS_DIGIT = _flags(b"0123456789")
_IS_UPPER = _flags(bytes(range(65, 91)))
_IS_LETTER = _flags(bytes([*range(65, 91), *range(97, 123)]))


def _in_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of per-byte ``values`` over each text."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[offsets])


def _distinct(keys: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Number of different ``keys`` within each text."""
    _, first = np.unique(keys + mix(text.astype(np.uint64)), return_index=True)
    return np.bincount(text[first], minlength=n)


def statistics(texts: Slice) -> dict[str, np.ndarray]:
    """``COUNTS`` and ``OTHER_COUNTS`` of every text."""
    n, data, offsets = texts.n, texts.data, texts.offsets
    words, lines = texts.words(), texts.lines()
    inside = np.zeros(len(data) + 1, dtype=np.int64)
    np.add.at(inside, words.start, 1)
    np.add.at(inside, words.end, -1)
    inside = np.cumsum(inside[:-1])
    at, phrase = runs_of(words.hash, words.text, 3)
    _, which, often = np.unique(phrase + mix(words.text[at].astype(np.uint64)), return_inverse=True, return_counts=True)
    twice = at[often[which] > 1]
    covered = np.zeros(len(words.start), dtype=bool)
    for i in range(3):
        covered[twice + i] = True
    filled = np.add.reduceat(np.append(inside, 0), lines.start) > 0 if len(lines.start) else np.zeros(0, dtype=bool)
    n_lines = np.bincount(lines.text[filled], minlength=n)
    return {
        "n_words": np.bincount(words.text, minlength=n),
        "word_chars": _in_text(inside * ((data & 0xC0) != 0x80), offsets),
        "n_symbols": _in_text(_IS_SYMBOL[data], offsets),
        "n_dup_lines": n_lines - _distinct(lines.hash[filled], lines.text[filled], n),
        "n_repeat_words": per_text(covered, words.text, n),
        "n_upper": _in_text(_IS_UPPER[data], offsets), "n_letters": _in_text(_IS_LETTER[data], offsets),
        "n_marks": _in_text(_IS_MARK[data], offsets), "n_digits": _in_text(_IS_DIGIT[data], offsets),
        "n_lines": n_lines, "n_distinct_words": _distinct(words.hash, words.text, n),
    }


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """One row per document with the columns of ``FEATURES``."""
    c = {k: np.asarray(v, dtype=float) for k, v in counts.items()}
    words, lines = np.maximum(c["n_words"], 1), np.maximum(c["n_lines"], 1)
    return np.stack([
        np.log1p(c["n_words"]), c["word_chars"] / words, c["n_symbols"] / words, c["n_dup_lines"] / lines,
        c["n_repeat_words"] / words, c["n_upper"] / np.maximum(c["n_letters"], 1), c["n_marks"] / words,
        c["n_digits"] / np.maximum(c["word_chars"], 1), c["n_words"] / lines, c["n_distinct_words"] / words,
    ], axis=1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch["text"]):
            found = statistics(part)
            rest = batch.slice(part.first, part.n).drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*rest.columns, *[pa.array(v.astype(np.int64)) for v in found.values()]],
                                             [*rest.schema.names, *found])


def document_statistics(docs: DataFrame, *keep: str) -> DataFrame:
    """Columns ``keep`` of ``docs`` with the statistics of each ``text``; null counts as empty."""
    kinds = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in keep)
    counts = ", ".join(f"{c} bigint" for c in (*COUNTS, *OTHER_COUNTS))
    return docs.select(*keep, F.col("text").cast("string").alias("text")).mapInArrow(_count, f"{kinds}, {counts}")


def fit_quality(docs: DataFrame, labels: DataFrame, most_rows: int = TRAINING_ROWS) -> trees.Trees:
    """Trees for the probability that a document is good, from ``labels`` (``doc_id, quality``).

    At most ``most_rows`` labelled documents are used, chosen by a hash of their id. Labels that
    are null, or whose document is missing, are left out.
    """
    chosen = (labels.where("quality is not null and doc_id is not null")
              .select("doc_id", F.col("quality").cast("bigint").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most_rows))
    rows = document_statistics(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "doc_id", "quality")
    sample = rows.toPandas().sort_values(["doc_id", "quality", "n_words"])
    signs = {i: s for i, s in enumerate(FEATURES.values()) if s}
    return trees.fit(features(sample), sample["quality"].to_numpy(dtype=float), signs)


def _score(model: trees.Trees, least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"]):
                found = statistics(part)
                good = model.probability(features(found))
                failed = ((found["n_words"] < LEAST_WORDS)
                          | (100 * found["n_repeat_words"] > MOST_REPEATED_PERCENT * found["n_words"]))
                yield pa.RecordBatch.from_arrays(
                    [batch["row"].slice(part.first, part.n), *[pa.array(found[c].astype(np.int64)) for c in COUNTS],
                     pa.array(failed), pa.array(good), pa.array(~failed & (good >= least))],
                    ["row", *COUNTS, "base_failed", "probability", "kept"])
    return run


def judge(docs: DataFrame, model: trees.Trees, least: float = LEAST_PROBABILITY,
          keep: list[str] | None = None) -> DataFrame:
    """Every document as struct ``row`` (columns ``keep``, all by default) with its statistics,
    ``base_failed``, ``probability`` of being good, and ``kept``.

    A document fails the fixed rules with fewer than 50 words, or when repeated three-word phrases
    cover more than half of them; a null or empty text therefore fails.
    """
    columns = [F.col(f"`{c}`") for c in keep or docs.columns]
    rows = docs.select(F.struct(*columns).alias("row"), F.col("text").cast("string").alias("text"))
    schema = rows.select("row").schema
    for c in COUNTS:
        schema = schema.add(c, LongType())
    schema = schema.add("base_failed", BooleanType()).add("probability", DoubleType()).add("kept", BooleanType())
    return rows.mapInArrow(_score(model, least), schema)


def good_documents(docs: DataFrame, model: trees.Trees) -> DataFrame:
    """The input's rows and columns without the documents that ``judge`` rejects."""
    return judge(docs, model).where("kept").select("row.*")

"""Grade the severity of toxic language with a cumulative-link ordinal model.

A document is a sparse set of telling words. One weight per word serves all grades, and ordered
thresholds turn the weighted sum into the probability of reaching each grade, so a document can
never be more likely severe than mild or worse. Words are compared by 64-bit hashes and found in a
short sorted list, so long clean documents don't collect chance hits as with hashed buckets.

The model is fitted on a bounded sample of labelled documents; scoring reads every document in
place and shuffles nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType

from blotter.llm.texts import Slice, slices
from blotter.operators.lookup import stored

# Labelled documents that the model is fitted on, and words that it may use, at most.
TRAINING_ROWS = 30_000
VOCABULARY = 20_000
# A telling word is in at least so many toxic documents, and so many times likelier there.
LEAST_DOCUMENTS = 3
LEAST_RATIO = 4.0
GRADES = 3

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


@dataclass(frozen=True)
class OrdinalModel:
    """Sorted word hashes with a weight each, and rising thresholds between the grades."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def reach(self, total: np.ndarray) -> np.ndarray:
        """Probability of each grade from 1 on, or a worse one, for weighted sums ``total``."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - total[:, None], -500, 500)))

    def totals(self, texts: Slice) -> np.ndarray:
        """Weighted sum over the different telling words of each text."""
        words = _letters(texts)
        if not len(self.words):
            return np.zeros(texts.n)
        at = np.minimum(np.searchsorted(self.words, words.hash), len(self.words) - 1)
        hit = self.words[at] == words.hash
        pairs = np.unique(words.text[hit] * len(self.words) + at[hit])
        return np.bincount(pairs // len(self.words), self.weights[pairs % len(self.words)], texts.n)


def _letters(texts: Slice):
    lowered = texts.lowered()
    return lowered.runs(_LETTER[lowered.data])


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, n_columns: int, grade: np.ndarray, n_grades: int,
                penalty: float = 0.5, steps: int = 400, rate: float = 0.3) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of the proportional-odds model for grades 0 to ``n_grades``.

    ``rows`` and ``columns`` list the ones of a sparse 0/1 matrix. Minimises the ordinal log loss
    with Adam; ``penalty`` holds the weights of rare words back. Weights can't be negative: no
    word makes insults beside it milder.
    """
    share = np.array([(np.sum(grade >= k) + 0.5) / (len(grade) + 1) for k in range(1, n_grades + 1)])
    thresholds = np.log((1 - share) / share)
    values = np.concatenate([np.zeros(n_columns), thresholds[:1], np.log(np.maximum(np.diff(thresholds), 1e-2))])
    first, second = np.zeros_like(values), np.zeros_like(values)
    each = np.arange(len(grade))
    for step in range(1, steps + 1):
        weights = values[:n_columns]
        gaps = np.exp(values[n_columns + 1:])
        thresholds = values[n_columns] + np.concatenate([[0], np.cumsum(gaps)])
        total = np.bincount(rows, weights[columns], len(grade))
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        below = 1 / (1 + np.exp(np.clip(total[:, None] - edges[None, :], -500, 500)))
        mass = np.maximum(below[each, grade + 1] - below[each, grade], 1e-12)
        density = below * (1 - below)
        by_total = (density[each, grade + 1] - density[each, grade]) / mass
        by_edge = np.zeros(n_grades + 2)
        np.add.at(by_edge, grade + 1, -density[each, grade + 1] / mass)
        np.add.at(by_edge, grade, density[each, grade] / mass)
        by_threshold = by_edge[1:-1]
        slope = np.concatenate([np.bincount(columns, by_total[rows], n_columns) + penalty * weights,
                                [by_threshold.sum()],
                                gaps * np.cumsum(by_threshold[::-1])[::-1][1:]])
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        values = values - rate / step**0.5 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        values[:n_columns] = np.maximum(values[:n_columns], 0)
    gaps = np.exp(values[n_columns + 1:])
    return values[:n_columns], values[n_columns] + np.concatenate([[0], np.cumsum(gaps)])


def _word_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch["text"]):
            words = _letters(part)
            sets = [np.unique(h).view(np.int64) for h in np.split(words.hash, np.searchsorted(words.text, range(1, part.n)))]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(part.first, part.n), batch["toxic"].slice(part.first, part.n),
                 pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "toxic", "words"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = TRAINING_ROWS,
                 n_grades: int = GRADES) -> OrdinalModel:
    """Fit the model on ``labels`` (``doc_id, toxic`` with 0 or 1).

    The labels say only whether a document is toxic. Its grade follows from how many different
    telling words it has, in equal shares from 1 to ``n_grades``. Null labels and labels without a
    document are left out; without toxic examples every document gets severity near 0.
    """
    chosen = (labels.where("toxic is not null and doc_id is not null")
              .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most_rows))
    sample = stored(docs.select("doc_id", F.col("text").cast("string").alias("text"))
                    .join(F.broadcast(chosen), "doc_id")
                    .mapInArrow(_word_sets, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                                            "toxic int, words array<bigint>"))
    size = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, clean = size.get(1, 0), size.get(0, 0)
    telling = (sample.select("toxic", F.explode("words").alias("word"))
               .groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
               .where(F.col("bad") >= LEAST_DOCUMENTS)
               .withColumn("ratio", (F.col("bad") / max(toxic, 1)) / ((F.col("good") + 0.5) / (clean + 1)))
               .where(F.col("ratio") >= LEAST_RATIO)
               .orderBy((F.col("bad") * F.log("ratio")).desc(), "word").limit(VOCABULARY))
    vocabulary = np.sort(np.array([r["word"] for r in telling.select("word").collect()], dtype=np.int64).view(np.uint64))
    if not len(vocabulary):
        return OrdinalModel(vocabulary, np.zeros(0), np.arange(n_grades) + 8.0)
    listed = F.broadcast(telling.select("word"))
    hits = (sample.select("doc_id", F.explode("words").alias("word")).join(listed, "word")
            .groupBy("doc_id").agg(F.collect_set("word").alias("words")))
    rows = sample.select("doc_id", "toxic").join(hits, "doc_id", "left").orderBy("doc_id", "toxic").toPandas()
    found = [np.searchsorted(vocabulary, np.sort(np.array(w, dtype=np.int64).view(np.uint64))) if w is not None
             else np.zeros(0, dtype=np.int64) for w in rows["words"]]
    n_found = np.array([len(f) for f in found])
    grade = rows["toxic"].to_numpy(dtype=np.int64)
    bad = grade > 0
    if bad.any():
        cuts = np.quantile(n_found[bad], np.arange(1, n_grades) / n_grades)
        grade[bad] = 1 + np.searchsorted(cuts, n_found[bad], side="left")
    weights, thresholds = fit_ordinal(np.repeat(np.arange(len(rows)), n_found), np.concatenate(found).astype(np.int64),
                                      len(vocabulary), grade, n_grades)
    return OrdinalModel(vocabulary, weights, thresholds)


def _grade(model: OrdinalModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"]):
                reach = model.reach(model.totals(part))
                yield pa.RecordBatch.from_arrays(
                    [batch["row"].slice(part.first, part.n), pa.array(reach.sum(axis=1)),
                     pa.array((reach >= 0.5).sum(axis=1).astype(np.int32)), pa.array(reach[:, 0] >= 0.5)],
                    ["row", "severity", "grade", "toxic"])
    return run


def grade_toxicity(docs: DataFrame, model: OrdinalModel, keep: list[str] | None = None) -> DataFrame:
    """Every document as struct ``row`` (columns ``keep``, all by default) with its expected
    ``severity``, the median ``grade`` (0: clean), and ``toxic``. A null text counts as empty.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns]).alias("row"),
                       F.col("text").cast("string").alias("text"))
    schema = (rows.select("row").schema.add("severity", DoubleType()).add("grade", IntegerType())
              .add("toxic", BooleanType()))
    return rows.mapInArrow(_grade(model), schema)

"""How filters interact: what each one removes, alone and after others, in every order.

Word statistics come from a sparse document-term matrix. Words are numbered by one dictionary for the
whole collection: a word's number is its 64-bit hash, so every task numbers words alike without
waiting for the others. Texts are cut into shards of a few megabytes. A shard is a matrix in compressed
sparse rows: ``indptr`` bounds the entries of each document, ``terms`` holds their word numbers and
``counts`` how often each word occurs. The sum of a row is its number of words, and its entries are
its distinct words. Two words of one text share a number less than once in a billion long texts.

A document is then reduced to the set of filters it fails. Sets are counted, at most one
count for each of the 32 sets and each part, and the orders are laid over the counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from blotter.llm.texts import slices

LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3
SYMBOLS = "[#$%&*|]"
FILTERS = "ABCDE"

_MATRIX = [StructField("indptr", ArrayType(LongType())), StructField("terms", ArrayType(LongType())),
           StructField("counts", ArrayType(LongType()))]


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One shard per slice of texts: its document-term matrix and the ``rows`` it belongs to."""
    for batch in batches:
        for part in slices(batch["text"]):
            words = part.words()
            order = np.lexsort((words.hash, words.text))
            term, text = words.hash[order], words.text[order]
            new = np.ones(len(term), dtype=bool)
            new[1:] = (term[1:] != term[:-1]) | (text[1:] != text[:-1])
            first = np.flatnonzero(new)
            matrix = [np.searchsorted(text[first], np.arange(part.n + 1)), term[first].view(np.int64),
                      np.diff(np.append(first, len(term)))]
            columns = [*[pa.array(v) for v in matrix], batch["row"].slice(part.first, part.n)]
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns],
                [*[f.name for f in _MATRIX], "rows"])


def _row_totals(shards: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's row sum and number of nonzero entries in its shard's matrix."""
    for shard in shards:
        bounds, counts = (shard[c].values.to_numpy() for c in ("indptr", "counts"))
        sums = np.concatenate([[0], np.cumsum(counts)])
        yield pa.RecordBatch.from_arrays([shard["rows"].values, pa.array(np.diff(sums[bounds])), pa.array(np.diff(bounds))],
                                         ["row", "n_words", "n_distinct"])


def _spellings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Term numbers and words, each once for a slice of texts."""
    for batch in batches:
        for part in slices(batch["text"]):
            words = part.words()
            terms, first = np.unique(words.hash, return_index=True)
            data = part.data.tobytes()
            spelt = [data[a:b].decode() for a, b in zip(words.start[first].tolist(), words.end[first].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(spelt, pa.string())], ["term", "word"])


def _texts(docs: DataFrame, keep: list[str] | None) -> DataFrame:
    row = F.struct(*[F.col(f"`{c}`") for c in (keep or docs.columns)]).alias("row")
    return docs.select(row, F.col("text").cast("string").alias("text"))


def document_terms(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The document-term matrix of column ``text`` in shards of ``indptr, terms, counts, rows``.

    ``rows`` holds the input's rows as structs (columns ``keep``, all by default), in the order of the matrix
    rows. Words are case-sensitive; a null text has none. For the words behind the numbers see ``dictionary``.
    """
    texts = _texts(docs, keep)
    return texts.mapInArrow(_matrices, StructType([*_MATRIX, StructField("rows", ArrayType(texts.schema["row"].dataType))]))


def dictionary(docs: DataFrame) -> DataFrame:
    """``term, word`` for every distinct word of column ``text``, whatever shard it is in."""
    return docs.select(F.col("text").cast("string").alias("text")).mapInArrow(_spellings, "term bigint, word string").distinct()


def word_totals(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every input row as struct ``row`` with ``n_words`` and ``n_distinct`` of column ``text``.

    They are read off each shard as soon as it is built, so the matrix is never stored.
    """
    texts = _texts(docs, keep)
    totals = [StructField("n_words", LongType()), StructField("n_distinct", LongType())]
    return texts.mapInArrow(lambda batches: _row_totals(_matrices(batches)), StructType([texts.schema["row"], *totals]))


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id, part, text_digest, failed``: the filters each document fails, but for copies (E).

    ``part`` is the language, an empty text for null. A null text counts as empty.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    capitals = 100 * F.regexp_count(text, F.lit("[A-Z]")) > MOST_CAPITALS_PERCENT * F.length(text)
    known = word_totals(docs.select(
        F.col("doc_id"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), text.alias("text"),
        capitals.alias("C"), text.rlike(SYMBOLS).alias("D"), F.unhex(F.sha2(text, 256)).alias("text_digest")),
        keep=["doc_id", "part", "C", "D", "text_digest"])
    fails = {"A": F.col("n_words") < LEAST_WORDS,
             "B": 100 * F.col("n_distinct") < LEAST_DISTINCT_PERCENT * F.col("n_words"),
             "C": F.col("row.C"), "D": F.col("row.D")}
    return known.select("row.doc_id", "row.part", "row.text_digest",
                        F.concat(*[F.when(f, name).otherwise("") for name, f in fails.items()]).alias("failed"))


def _with_copies(rows: DataFrame) -> DataFrame:
    """Count rows by the filters they fail, a text that a smaller doc_id has among them.

    Equal texts are first counted together, so a text with very many copies takes one row for each part,
    and only its counts meet. Rows under the smallest doc_id of their text aren't copies, nor are
    rows without a doc_id.
    """
    flags = ["good", "toxic"]
    named = F.col("doc_id").isNotNull()
    rows = rows.groupBy("doc_id", "text_digest", "part", "failed", *flags).agg(F.count("*").alias("n"))
    texts = (rows.groupBy("text_digest", "part", "failed", *flags, named.alias("named"))
             .agg(F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("first")))
    least = F.min(F.when(F.col("named"), F.col("first.doc_id"))).over(Window.partitionBy("text_digest"))
    copies = F.when(F.col("named"), F.col("n") - F.when(F.col("first.doc_id") == F.col("least"), F.col("first.n"))
                    .otherwise(0)).otherwise(0)
    split = F.explode(F.array(F.struct(F.col("failed"), (F.col("n") - copies).alias("n")),
                              F.struct(F.concat("failed", F.lit("E")).alias("failed"), copies.alias("n"))))
    return (texts.withColumn("least", least).select("part", *flags, split.alias("counted"))
            .groupBy("part", "counted.failed")
            .agg(F.sum("counted.n").alias("n"), *[F.sum(F.when(F.col(f), F.col("counted.n")).otherwise(0)).alias(f) for f in flags]))


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes in every order of the five, per language.

    A: fewer than 200 words. B: less than half of the words distinct. C: over 3% capital letters.
    D: a symbol such as ``#`` or ``%``. E: the text of a smaller doc_id. One row for each ``part``,
    ``filter_order`` and ``step``, with the documents ``kept`` after the step and ``removed`` by it, ``redundant``
    ones that fail its filter but went before, ``unique_fails`` that fail no other filter,
    the good and toxic ones among the removed, and ``shapley``, what the filter removes over all orders.
    ``labels`` (``doc_id, quality, toxic``) may leave out documents. An empty table gives no rows.
    """
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = failed_filters(docs).join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
    orders = F.array(*[F.lit("".join(order)) for order in permutations(FILTERS)])
    steps = F.sequence(F.lit(1), F.lit(len(FILTERS)))
    name = F.substring("filter_order", F.col("step"), F.lit(1))
    own = F.contains("failed", name)
    # The first step of the order whose filter the document fails.
    end = F.array_min(F.transform(F.filter(F.split("failed", ""), lambda f: f != ""),
                                  lambda f: F.position(f, F.col("filter_order"))))
    removed = F.col("end") == F.col("step")
    sums = {"kept": (F.col("end").isNull() | (F.col("end") > F.col("step")), "n"), "removed": (removed, "n"),
            "redundant": (own & (F.col("end") < F.col("step")), "n"), "unique_fails": (F.col("failed") == name, "n"),
            "good_lost": (removed, "good"), "toxic_lost": (removed, "toxic")}
    shapley = F.when(own, F.col("n") * F.lit(factorial(len(FILTERS))) / F.length("failed")).otherwise(0)
    return (_with_copies(rows).withColumn("filter_order", F.explode(orders)).withColumn("end", end)
            .withColumn("step", F.explode(steps)).groupBy("part", "filter_order", "step")
            .agg(*[F.sum(F.when(when, F.col(n)).otherwise(0)).alias(c) for c, (when, n) in sums.items()],
                 F.sum(shapley).cast("bigint").alias("shapley")))

"""Mix sources to target weights by weighted fair queueing.

Every document, in a fixed shuffled order within its source, gets a virtual finish time: the
source's words up to and including it, divided by the source's target. All sources therefore
reach their targets at the same virtual time. Documents are ordered by finish time across all
sources and the mix ends where its total budget is used up. A source may be gone through
``max_epochs`` times; later passes continue the source's running total.

Running totals need no task that holds a whole source: each source is dealt over ``BLOCKS``
blocks by the shuffle hash, the totals of blocks are summed first, and a document adds its
place within its block. Global order works the same way over slices of virtual time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.texts import word_count
from blotter.operators.lookup import stored

BLOCKS = 4096
TIME_SLICES = 65536
WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   budget_share: float = BUDGET_SHARE, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Target words per source from one row per source: ``source, source_size``.

    Sources in code-point order, null last, take ``weights`` in turn and share ``budget_share``
    times all words by weight. No source gets more than ``max_epochs`` times its size; what is
    cut off is shared among the others by weight. The common level is found from running sums
    over sources ordered by the level at which each of them is full.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    full_at = Window.orderBy("level", "place")
    everything = Window.partitionBy()
    turn = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (sizes.withColumn("place", F.row_number().over(by_name))
              .withColumn("weight", turn[(F.col("place") - 1) % len(weights)])
              .withColumn("cap", F.col("source_size") * float(max_epochs))
              .withColumn("level", F.col("cap") / F.col("weight")))
    before = full_at.rowsBetween(Window.unboundedPreceding, -1)
    share = ((F.sum("source_size").over(everything) * budget_share
              - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(full_at.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    # The first source that isn't full at its share sets the level for all after it.
    level = F.min(F.when(F.col("share") <= F.col("level"), F.struct("level", "place", "share"))
                  ).over(everything)["share"]
    return (ranked.withColumn("share", share).withColumn("common", level)
            .select("source", "source_size",
                    F.least("cap", F.coalesce(F.col("common") * F.col("weight"), F.col("cap")))
                    .alias("target")))


def _shuffled(docs: DataFrame, seed: int, keep: list[str]) -> DataFrame:
    """``row`` (columns ``keep``) with its source, size, shuffle hash and block."""
    return (docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"),
                        F.col("doc_id").alias("id"), "source", word_count("text").alias("size"))
            .withColumn("turn", F.xxhash64(F.lit(seed), "id", "size"))
            .withColumn("block", F.pmod("turn", F.lit(BLOCKS)).cast("int")))


def _finish_times(rows: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``first_finish``, the words up to each row's end."""
    place = (Window.partitionBy("source_key", "block").orderBy("turn", "id", "size")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    keyed = rows.withColumn("source_key", _key("source")).drop("source")
    return (keyed.withColumn("within", F.sum("size").over(place))
            .join(blocks, ["source_key", "block"])
            .withColumn("reached", F.col("before") + F.col("within")))


def _key(source: str) -> F.Column:
    """A join key that tells a null source from every text."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                budget_share: float = BUDGET_SHARE, max_epochs: int = MAX_EPOCHS,
                seed: int = 17, keep: list[str] | None = None) -> DataFrame:
    """Every input row as struct ``row`` (columns ``keep``, all by default) with
    ``size, source_size, target, copies, taken``.

    ``copies`` says how often the mix takes the row (0 to ``max_epochs``) and ``taken`` how many
    words that makes. Needs columns ``doc_id, text, source``; others pass through in ``row``. A
    null text has no words, a null source is a source of its own, a row without words is taken 0
    times, and repeated rows count each for itself. The same rows always give the same mix.
    """
    sized = stored(_shuffled(docs, seed, ["doc_id"]).select("id", "source", "size", "turn", "block"))
    per_block = sized.groupBy("source", "block").agg(F.sum("size").alias("words"))
    targets = source_targets(per_block.groupBy("source").agg(F.sum("words").alias("source_size")),
                             weights, budget_share, max_epochs)
    earlier = (Window.partitionBy("source_key").orderBy("block")
               .rowsBetween(Window.unboundedPreceding, -1))
    blocks = stored(
        per_block.withColumn("source_key", _key("source")).drop("source")
        .withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        .join(targets.withColumn("source_key", _key("source")).drop("source"), "source_key")
        .select("source_key", "block", "before", "source_size", "target"))

    end = _cut(_finish_times(sized, blocks), max_epochs)
    copies = sum((F.when(_finish(epoch) <= F.lit(end), 1).otherwise(0) for epoch in range(max_epochs)),
                 F.lit(0))
    return (_finish_times(_shuffled(docs, seed, keep or docs.columns), blocks)
            .withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(0))
            .select("row", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def _finish(epoch: int) -> F.Column:
    """Virtual finish time in pass ``epoch``; null for a source without words."""
    return F.try_divide(F.col("reached") + F.col("source_size") * epoch, F.col("target"))


def _cut(timed: DataFrame, max_epochs: int) -> float:
    """The latest virtual time up to which all rows together stay within the budget."""
    entries = (timed.select(F.explode(F.array(*[_finish(e) for e in range(max_epochs)])).alias("time"),
                            "size")
               .where("time is not null and size > 0")
               .withColumn("slice", F.least(F.floor(F.col("time") * TIME_SLICES),
                                            F.lit(4 * TIME_SLICES)).cast("int")))
    budget = (timed.groupBy("source_key").agg(F.max("target").alias("t"))
              .agg(F.sum("t")).first()[0] or 0.0) * (1 + 1e-12)
    running = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    over = (entries.groupBy("slice").agg(F.sum("size").alias("words"))
            .withColumn("total", F.sum("words").over(running))
            .where(F.col("total") > budget).orderBy("slice").select("slice", "total", "words").first())
    if over is None:
        return float("inf")
    last = (entries.where(F.col("slice") == over["slice"])
            .groupBy("time").agg(F.sum("size").alias("words"))
            .withColumn("total", F.sum("words").over(Window.orderBy("time")) + (over["total"] - over["words"]))
            .where(F.col("total") <= budget).agg(F.max("time")).first()[0])
    return last if last is not None else over["slice"] / TIME_SLICES - 1e-15


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every taken row as often as it is taken, with the input's columns."""
    return (mix_sources(docs, **options)
            .withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies"))))
            .select("row.*"))

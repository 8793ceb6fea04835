"""Merge delivered records into the cleaned complaint table, the latest delivery winning per key.

The update picked per key is a single partial aggregate (``max_by`` on arrival time, then line
number), so a key delivered many times never gathers its copies in one task. Base rows whose key
was updated are removed with an anti join: broadcast when the set of updated keys is small, a
shuffled join otherwise, where adaptive execution splits a hot key's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.text import blank
from blotter.operators.cleaning import type_complaints
from blotter.operators.lookup import checked_broadcast, written
from blotter.operators.reports import count_by_borough_year
from blotter.schema import COLUMNS


def latest_updates(updates: DataFrame) -> DataFrame:
    """One update per non-blank key: the latest arrival, ties to the larger line number."""
    pick = F.max_by(F.struct(*[F.col(c) for c in COLUMNS]),
                    F.struct(F.col("received_at"), F.col("line_no")))
    return (updates.where(~blank(F.col("cmplnt_num"))).groupBy("cmplnt_num")
            .agg(pick.alias("u")).select(*[F.col(f"u.{c}").alias(c) for c in COLUMNS]))


def _split(base: DataFrame, picked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Base rows without an update, and those that an update replaces."""
    keys = checked_broadcast(picked.select("cmplnt_num"))
    return base.join(keys, "cmplnt_num", "left_anti"), base.join(keys, "cmplnt_num", "left_semi")


def merge_picked(base: DataFrame, picked: DataFrame) -> DataFrame:
    """Base rows without an update, unchanged, plus ``picked``, one row per updated key."""
    untouched, _ = _split(base, picked)
    return untouched.select(*COLUMNS).unionByName(picked.select(*COLUMNS))


def upsert_latest(base: DataFrame, updates: DataFrame) -> DataFrame:
    """The base with the latest of ``updates`` in place of each updated key's rows."""
    return merge_picked(base, written(latest_updates(updates)))


def _fields(rows: DataFrame, value: str) -> DataFrame:
    """``cmplnt_num, column_name, value`` for every other column of ``rows``; null reads as ''."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.coalesce(c, F.lit("")).alias(value))
                      for c in COLUMNS if c != "cmplnt_num"])
    return rows.select("cmplnt_num", F.inline(cells))


def revision_changes(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Which fields of known complaints the latest updates change: ``cmplnt_num, column_name,
    old_values, new_value``.

    ``old_values`` are the distinct values of the key's base rows in code-point order. Values are combined
    within each task first, so a key on very many records costs no more than its distinct values.
    """
    picked = written(latest_updates(updates))
    _, replaced = _split(base, picked)
    old = (_fields(replaced, "value").distinct().groupBy("cmplnt_num", "column_name")
           .agg(F.sort_array(F.collect_list("value")).alias("old_values")))
    return (old.join(_fields(picked, "new_value"), ["cmplnt_num", "column_name"])
            .where(F.exists("old_values", lambda v: v != F.col("new_value")))
            .select("cmplnt_num", "column_name", "old_values", "new_value"))


def complaint_versions(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Every state of every complaint with ``version, valid_from, valid_to``.

    Base rows are version 0 and hold from the start; a key's updates follow in order of arrival, and of
    those that arrived at the same moment the last line counts. The current states have no
    ``valid_to``. Keys are compared as text, and a blank key is never updated.
    """
    moments = written(updates.where(~blank(F.col("cmplnt_num"))).groupBy("cmplnt_num", "received_at")
                      .agg(F.max_by(F.struct(*COLUMNS[1:]), "line_no").alias("state")))
    order = Window.partitionBy("cmplnt_num").orderBy("received_at")
    later = moments.select("cmplnt_num", "state.*", F.row_number().over(order).cast("bigint").alias("version"),
                           F.col("received_at").alias("valid_from"), F.lead("received_at").over(order).alias("valid_to"))
    ends = checked_broadcast(moments.groupBy("cmplnt_num").agg(F.min("received_at").alias("valid_to")), materialize=True)
    first = (base.join(ends, "cmplnt_num", "left").withColumn("version", F.lit(0).cast("bigint"))
             .withColumn("valid_from", F.lit(None).cast("timestamp")))
    columns = [*COLUMNS, "version", "valid_from", "valid_to"]
    return first.select(*columns).unionByName(later.select(*columns))


def restated_counts(base: DataFrame, picked: DataFrame) -> DataFrame:
    """Complaints per borough and report year before and after ``picked`` replaces its keys' rows.

    The base is counted once; what changes is counted from the replaced and the picked rows alone.
    """
    def counted(rows: DataFrame, before: int, change: int) -> DataFrame:
        counts = count_by_borough_year(type_complaints(rows))
        return counts.select("borough", "year", (F.col("n") * before).alias("n_before"), (F.col("n") * change).alias("change"))

    _, replaced = _split(base, picked)
    parts = counted(base, 1, 0).unionByName(counted(replaced, 0, -1)).unionByName(counted(picked, 0, 1))
    return (parts.groupBy("borough", "year").agg(F.sum("n_before").alias("n_before"), F.sum("change").alias("change"))
            .select("borough", "year", "n_before", (F.col("n_before") + F.col("change")).alias("n_after"), "change"))

"""Generic grouped counts and rankings.

Every report is a count per group, optionally ranked. Counts are hash aggregates with map-side
combining, so a hot group (one borough, one agency) is pre-aggregated in every task before the
shuffle. Global top-k becomes Spark's ``TakeOrderedAndProject``; top-k per group ranks the
already-aggregated counts with a window that Spark limits per group early (``WindowGroupLimit``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.text import blank


def count_by(df: DataFrame, *keys) -> DataFrame:
    """Rows per distinct key combination, as ``keys…, n``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def _order(label_cols, descending: bool) -> list[Column]:
    n = F.col("n").desc() if descending else F.col("n").asc()
    return [n] + [F.col(c).asc() for c in label_cols]


def top_k(counts: DataFrame, label_cols, k: int, descending: bool = True) -> DataFrame:
    """The k rows with the largest (or smallest) n, ties broken by the labels ascending, with a
    ``rank`` from 1."""
    label_cols = [label_cols] if isinstance(label_cols, str) else list(label_cols)
    ordering = _order(label_cols, descending)
    limited = counts.orderBy(*ordering).limit(k)
    # The window below sees at most k rows.
    ranked = limited.withColumn("rank", F.row_number().over(Window.orderBy(*ordering)))
    return ranked.select(F.col("rank").cast("int").alias("rank"), *label_cols, "n")


def top_k_per_group(counts: DataFrame, group_cols, label_cols, k: int,
                    descending: bool = True) -> DataFrame:
    """Per group, the k rows with the largest (or smallest) n, ties by the labels ascending."""
    group_cols = [group_cols] if isinstance(group_cols, str) else list(group_cols)
    label_cols = [label_cols] if isinstance(label_cols, str) else list(label_cols)
    w = Window.partitionBy(*group_cols).orderBy(*_order(label_cols, descending))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(*group_cols, F.col("rank").cast("int").alias("rank"), *label_cols, "n"))


def project_keyed_column(df: DataFrame, column: str) -> DataFrame:
    """The complaint key and one column, as ``cmplnt_num, value``."""
    return df.select("cmplnt_num", F.col(column).alias("value"))


def project_columns(df: DataFrame, columns) -> DataFrame:
    """Several columns in the given order."""
    return df.select(*columns)


def filter_non_blank(df: DataFrame, column: str) -> DataFrame:
    """Rows whose value is not empty or only whitespace."""
    return df.where(~blank(F.col(column)))


def filter_group(df: DataFrame, column: str, values) -> DataFrame:
    """Rows whose value is one of ``values`` (listed boroughs, categories, ...)."""
    return df.where(F.col(column).isin(list(values)))


def join_keyed_columns(frames) -> DataFrame:
    """Inner equi-join of keyed projections on the complaint key.

    A key repeated in several inputs multiplies, as an inner join does; the cleaning job judges
    each record on its own instead and needs no such join.
    """
    frames = list(frames)
    out = frames[0]
    for other in frames[1:]:
        out = out.join(other, "cmplnt_num", "inner")
    return out


def union_valid_corrected(valid: DataFrame, corrected: DataFrame) -> DataFrame:
    """Bag union of untouched and repaired rows (repeats kept), matched by column name."""
    return valid.unionByName(corrected)

"""Suggest the listed name that a mistyped one probably means.

Comparing every typed name with every listed one would grow with both. Instead each listed name is cut
into one piece more than the edits allowed: edits can't touch all pieces, so the typed name
holds one of them unchanged, shifted by no more places than there are edits. Names that share
such a piece are compared in full; all others are too far apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_EDITS = 2


def _piece_start(length: Column, piece: Column, pieces: int) -> Column:
    return F.floor(length * piece / pieces).cast("int")


def _pieces(name: Column, length: Column, edits: int, shifts: list[int]) -> Column:
    """Pieces cut from ``name`` as from a name of ``length`` characters, moved by each of ``shifts``."""
    cuts = []
    for piece in range(edits + 1):
        start = _piece_start(length, F.lit(piece), edits + 1)
        size = _piece_start(length, F.lit(piece + 1), edits + 1) - start
        for shift in shifts:
            at = start + shift + 1
            cuts.append(F.when(at >= 1, F.struct(length.cast("int").alias("length"), F.lit(piece).alias("piece"),
                                                 F.substr(name, at, size).alias("text"))))
    return F.array_distinct(F.array_compact(F.array(*cuts)))


def suggest_names(typed: DataFrame, listed: DataFrame, edits: int = MOST_EDITS) -> DataFrame:
    """``typed`` (``name, n``) with the nearest of ``listed`` (``name``) and its ``distance``.

    Distance is the number of characters to insert, delete or replace. Ties go to the first name in
    code-point order; beyond ``edits`` both columns are null. Names are compared as they are.
    """
    length = F.length("name")
    known = listed.where("name <> ''").distinct().select(
        F.explode(_pieces(F.col("name"), length, edits, [0])).alias("key"), F.col("name").alias("suggestion"))
    lengths = F.transform(F.sequence(length - edits, length + edits),
                          lambda n: _pieces(F.col("name"), n, edits, list(range(-edits, edits + 1))))
    asked = typed.select("name", "n", F.explode(F.flatten(lengths)).alias("key"))
    near = F.levenshtein("name", "suggestion", edits)
    best = F.min(F.when(near >= 0, F.struct(near.alias("distance"), F.col("suggestion"))))
    return (asked.join(known, "key", "left").groupBy("name", "n").agg(best.alias("best"))
            .select("name", "best.suggestion", "best.distance", "n"))

"""Data-quality outputs built on the per-column checks: the cell audit and its statistics.

The statistics are computed from the wide judged records (one row per record, a reason per
column) rather than from the 24-times-larger long audit: valid and invalid totals are one global
aggregate, and only invalid cells are exploded before counting, with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter import profile as P
from blotter.functions.text import blank
from blotter.operators.checks import reason_column
from blotter.operators.cleaning import GATE_NAMES
from blotter.operators.lookup import stored
from blotter.schema import COLUMNS


def column_audit(judged: DataFrame, columns=COLUMNS) -> DataFrame:
    """One row per record and column: ``cmplnt_num, column_name, value, reason, outcome``."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"),
                               F.col(reason_column(c)).alias("reason")) for c in columns])
    return (judged.select("cmplnt_num", F.inline(cells))
            .withColumn("outcome", F.when(F.col("reason") == P.VALID, "valid")
                        .otherwise("invalid")))


def validity_counts(judged: DataFrame, columns=COLUMNS) -> DataFrame:
    """Valid and invalid cells per column, every column present: ``column_name, n_valid,
    n_invalid``."""
    sums = []
    for c in columns:
        ok = F.col(reason_column(c)) == P.VALID
        sums += [F.count_if(ok).alias(f"{c}__v"), F.count_if(~ok).alias(f"{c}__i")]
    totals = judged.agg(*sums)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"),
                              F.col(f"{c}__v").cast("bigint").alias("n_valid"),
                              F.col(f"{c}__i").cast("bigint").alias("n_invalid"))
                     for c in columns])
    return totals.select(F.inline(rows))


def invalid_cells(judged: DataFrame, columns=COLUMNS) -> DataFrame:
    """Only the invalid cells: ``cmplnt_num, column_name, value, reason``."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"),
                               F.col(reason_column(c)).alias("reason")) for c in columns])
    bad = F.filter(cells, lambda s: s["reason"] != P.VALID)
    return judged.select("cmplnt_num", F.inline(bad))


def invalid_value_counts(judged: DataFrame, columns=COLUMNS) -> DataFrame:
    """How often each rejected value occurs: ``column_name, value, reason, n``."""
    return (invalid_cells(judged, columns).groupBy("column_name", "value", "reason")
            .agg(F.count(F.lit(1)).alias("n")))


# Stands in place of a column's name where whole records are counted.
RECORDS = ""


def invalid_values_and_records(judged: DataFrame, columns=COLUMNS) -> tuple[DataFrame, DataFrame]:
    """``invalid_value_counts`` and the number of records (one row ``n_records``), judged in one pass."""
    every = F.struct(F.lit(RECORDS).alias("column_name"), F.lit("").alias("value"), F.lit("").alias("reason"))
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"),
                               F.col(reason_column(c)).alias("reason")) for c in columns], every)
    counts = stored(judged.select(F.inline(F.filter(cells, lambda s: s["reason"] != P.VALID)))
                    .groupBy("column_name", "value", "reason").agg(F.count(F.lit(1)).alias("n")))
    n_records = counts.where(F.col("column_name") == RECORDS).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_records"))
    return counts.where(F.col("column_name") != RECORDS), n_records


def top_invalid_values(value_counts: DataFrame) -> DataFrame:
    """Per column, every rejected value whose count equals the column's largest count."""
    # One row per column name (at most 24): a bounded broadcast.
    peaks = value_counts.groupBy("column_name").agg(F.max("n").alias("n"))
    return value_counts.join(F.broadcast(peaks), ["column_name", "n"], "inner").select(
        "column_name", "value", "reason", "n")


def counts_from_invalid(n_records: DataFrame, value_counts: DataFrame, columns=COLUMNS) -> DataFrame:
    """The same as ``validity_counts``, from the number of records (one row ``n_records``) and the
    rejected values' counts: what isn't rejected is valid."""
    names = F.array(*[F.lit(c) for c in columns])
    bad = value_counts.groupBy("column_name").agg(F.sum("n").alias("n_invalid"))
    return (n_records.select("n_records", F.explode(names).alias("column_name")).join(bad, "column_name", "left")
            .select("column_name", (F.col("n_records") - F.coalesce("n_invalid", F.lit(0))).alias("n_valid"),
                    F.coalesce("n_invalid", F.lit(0)).alias("n_invalid")))


def quality_report(counts: DataFrame, tops: DataFrame) -> DataFrame:
    """Valid count, invalid count and commonest invalid values per column in one table."""
    valid = counts.select("column_name", F.lit("VALID COUNT").alias("metric"),
                          F.lit(None).cast("string").alias("value"),
                          F.lit(None).cast("string").alias("reason"), F.col("n_valid").alias("n"))
    invalid = counts.select("column_name", F.lit("INVALID COUNT").alias("metric"),
                            F.lit(None).cast("string").alias("value"),
                            F.lit(None).cast("string").alias("reason"),
                            F.col("n_invalid").alias("n"))
    peaks = tops.select("column_name", F.lit("MAX INVALID OCCURRENCE").alias("metric"),
                        "value", "reason", "n")
    return valid.unionByName(invalid).unionByName(peaks)


def key_status_counts(key_checks: DataFrame) -> DataFrame:
    """Records per key label: ``reason, n``."""
    return key_checks.groupBy("reason").agg(F.count(F.lit(1)).alias("n"))


def distinct_location_pairs(records: DataFrame) -> DataFrame:
    """Distinct (complaint key, location) text pairs: ``cmplnt_num, location``."""
    return records.select("cmplnt_num", F.col("loc_of_occur_desc").alias("location")).distinct()


def duplicate_complaint_keys(records: DataFrame) -> DataFrame:
    """Non-blank keys found on two or more records: ``cmplnt_num, n_rows, n_versions``.

    Keys are counted alone first. Only the records of repeated keys are then compared as a whole,
    identical ones combined before the shuffle.
    """
    keyed = records.where(~blank(F.col("cmplnt_num")))
    repeated = keyed.groupBy("cmplnt_num").agg(F.count("*").alias("n_rows")).where("n_rows > 1")
    versions = (keyed.join(repeated.select("cmplnt_num"), "cmplnt_num", "left_semi")
                .groupBy(*COLUMNS).agg(F.count("*").alias("copies")))
    return versions.groupBy("cmplnt_num").agg(F.sum("copies").alias("n_rows"), F.count("*").alias("n_versions"))


def losses_by_gate(rejected: DataFrame) -> DataFrame:
    """What each cleaning gate costs: ``gate, failed, failed_alone``, every gate present.

    ``failed_alone`` counts the records that fail nothing else, which lifting the gate would keep.
    """
    alone = F.size("failed") == 1
    totals = rejected.agg(*[F.count_if(F.array_contains("failed", g) & extra).alias(f"{g}{suffix}")
                            for g in GATE_NAMES for suffix, extra in (("__all", F.lit(True)), ("__alone", alone))])
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(g).alias("gate"), F.col(f"{g}__all").alias("failed"), F.col(f"{g}__alone").alias("failed_alone"))
        for g in GATE_NAMES])))

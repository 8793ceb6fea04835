"""Code dictionaries: which description each offense or detail code usually carries.

Descriptions drift (case, trailing spaces, truncation, blanks). The dictionary learns, from the
raw records, the commonest non-blank description of every code, and the repair replaces each
record's description by its code's entry. Counting runs as a two-level aggregate: (code, text)
pairs are combined on the map side first, so a code holding a large share of the rows never
lands whole on one task; picking the winner per code is one more partial aggregate (``min_by``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.text import blank
from blotter.operators.lookup import checked_broadcast

# The two code families: (family name, code column, description column).
OFFENSE = ("ky_cd", "ky_cd", "ofns_desc")
DETAIL = ("pd_cd", "pd_cd", "pd_desc")


def pair_counts(records: DataFrame, code: str, desc: str) -> DataFrame:
    """How many records carry each exact (code, description) pair, blanks included."""
    return (records.groupBy(F.col(code).alias("code"), F.col(desc).alias("description"))
            .agg(F.count(F.lit(1)).alias("n")))


def code_description_counts(records: DataFrame) -> DataFrame:
    """Pair frequencies for both families, labelled by ``code_column`` (ky_cd or pd_cd)."""
    parts = [pair_counts(records, code, desc).select(F.lit(family).alias("code_column"), "*")
             for family, code, desc in (OFFENSE, DETAIL)]
    return parts[0].unionByName(parts[1])


def learn_code_dictionary(records: DataFrame, code: str, desc: str) -> DataFrame:
    """The commonest non-blank description of every non-blank code: ``code, description, n``.

    Ties go to the smallest text in code-point order. Codes whose descriptions are all blank
    have no entry.
    """
    counted = pair_counts(records.where(~blank(F.col(code)) & ~blank(F.col(desc))), code, desc)
    best = F.min_by(F.struct("description", "n"), F.struct(-F.col("n"), F.col("description")))
    return (counted.groupBy("code").agg(best.alias("best"))
            .select("code", "best.description", "best.n"))


def offense_code_dictionary(records: DataFrame) -> DataFrame:
    return learn_code_dictionary(records, "ky_cd", "ofns_desc")


def detail_code_dictionary(records: DataFrame) -> DataFrame:
    return learn_code_dictionary(records, "pd_cd", "pd_desc")


def repair_descriptions(records: DataFrame, code: str, dictionary: DataFrame) -> DataFrame:
    """Each record whose code has an entry, with the entry's description: ``cmplnt_num, code,
    description``. Records with no entry (blank or unknown codes) are left out."""
    entries = checked_broadcast(dictionary.select(F.col("code").alias(code), "description"),
                                materialize=True)
    return (records.select("cmplnt_num", code).join(entries, code, "inner")
            .select("cmplnt_num", code, "description"))


def split_repair(records: DataFrame, code: str, desc: str, dictionary: DataFrame):
    """Records whose code has an entry, split into those already carrying the entry's description
    (valid) and those whose description is replaced (corrected): two ``cmplnt_num, code,
    description`` frames whose union is ``repair_descriptions``."""
    entries = checked_broadcast(dictionary.select(F.col("code").alias(code),
                                                  F.col("description").alias("_entry")),
                                materialize=True)
    joined = records.select("cmplnt_num", code, desc).join(entries, code, "inner")
    same = F.col(desc) == F.col("_entry")
    valid = joined.where(same).select("cmplnt_num", code, F.col(desc).alias("description"))
    corrected = joined.where(~same).select("cmplnt_num", code, F.col("_entry").alias("description"))
    return valid, corrected


def description_variant_summary(records: DataFrame) -> DataFrame:
    """How consistently each non-blank offense code is described.

    Per code: records, records with a blank description, distinct non-blank descriptions, the
    commonest non-blank description (ties to the smallest text) and its share of the records.
    """
    pairs = (records.where(~blank(F.col("ky_cd")))
             .groupBy("ky_cd", "ofns_desc").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("is_blank", blank(F.col("ofns_desc"))))
    nonblank_order = F.when(~F.col("is_blank"), F.struct(-F.col("n"), F.col("ofns_desc")))
    summary = pairs.groupBy("ky_cd").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col("is_blank"), F.col("n")).otherwise(0)).alias("n_blank"),
        F.count_if(~F.col("is_blank")).alias("n_variants"),
        F.min_by(F.struct(F.col("ofns_desc").alias("d"), F.col("n").alias("k")), nonblank_order)
        .alias("top"))
    return summary.select(
        "ky_cd", F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("n_blank").cast("bigint").alias("n_blank"),
        F.col("n_variants").cast("bigint").alias("n_variants"),
        F.col("top.d").alias("top_description"),
        (F.coalesce(F.col("top.k"), F.lit(0)) / F.col("n_rows")).alias("top_share"))

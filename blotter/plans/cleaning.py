"""Jobs of the cleaning run: the cleaned table, its typed view, rejects and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import cleaning as K
from blotter.operators.quality import losses_by_gate
from blotter.plans import reference_sql as S
from blotter.plans.inputs import cleaned, lookups_for, records, typed
from blotter.schema import COLUMNS
from blotter.sources.tables import read_precincts


def clean_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that pass every gate, times repaired and descriptions from the dictionaries."""
    return cleaned(spark, data_dir)


def type_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed view of the cleaned complaints."""
    return typed(spark, data_dir)


def rejected_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dropped record with the gates it failed and its raw values."""
    recs = records(spark, data_dir)
    return K.rejected_complaints(recs, lookups_for(spark, data_dir, recs))


def cleaning_losses_by_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many records each cleaning gate costs, and how many it alone costs."""
    return losses_by_gate(rejected_complaints(spark, data_dir))


def clean_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw, kept and dropped records per delivered borough text."""
    recs = records(spark, data_dir)
    return K.clean_reconciliation(recs, K.cleaning_lookups(recs, read_precincts(spark, data_dir)))


# The jobs this module offers.
JOBS = [
    "clean_complaints",
    "clean_reconciliation",
    "cleaning_losses_by_gate",
    "rejected_complaints",
    "type_complaints",
]


# Reference SQL (DuckDB) stating what each job returns.

CLEAN_COMPLAINTS_SQL = S.with_cleaned("SELECT * FROM cleaned")

TYPE_COMPLAINTS_SQL = S.with_typed("SELECT * FROM typed")

REJECTED_COMPLAINTS_SQL = S.with_judged(
    "SELECT cmplnt_num, list_filter([" + ", ".join(
        f"CASE WHEN NOT coalesce({ok}, false) THEN '{name}' END" for name, ok in S.gate_sql())
    + "], lambda x: x IS NOT NULL) AS failed, [" + ", ".join(COLUMNS) + "] AS raw_values "
    f"FROM judged WHERE NOT ({S.KEPT})")

CLEAN_RECONCILIATION_SQL = S.with_judged(
    f"SELECT boro_nm, count(*) AS raw_rows, count(*) FILTER (WHERE {S.KEPT}) AS kept_rows, "
    f"count(*) - count(*) FILTER (WHERE {S.KEPT}) AS dropped_rows, "
    f"(count(*) - count(*) FILTER (WHERE {S.KEPT})) / count(*) AS drop_share FROM judged GROUP BY boro_nm")

CLEANING_LOSSES_BY_GATE_SQL = (
    f"WITH dropped AS ({REJECTED_COMPLAINTS_SQL}) SELECT gate, count(d.failed) AS failed, "
    "count(d.failed) FILTER (WHERE len(d.failed) = 1) AS failed_alone FROM (SELECT unnest(["
    + ", ".join(S.quote(name) for name in K.GATE_NAMES)
    + "]) AS gate) g LEFT JOIN dropped d ON list_contains(d.failed, gate) GROUP BY gate")

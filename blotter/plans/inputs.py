"""The inputs shared by the jobs: complaint records, their lookups and the cleaned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.checks import Lookups, housing_names
from blotter.operators.cleaning import clean_complaints, cleaning_lookups, type_complaints
from blotter.operators.dictionary import detail_code_dictionary, offense_code_dictionary
from blotter.schema import COLUMNS
from blotter.sources.tables import (
    complaint_records, read_complaints, read_housing_list, read_precincts, read_table,
)


def records(spark: SparkSession, data_dir: str, drop_headers: bool = True) -> DataFrame:
    """Complaint records: 24 text columns, header repeats dropped, null read as ''."""
    return read_complaints(spark, data_dir, drop_headers)


def lookups_for(spark: SparkSession, data_dir: str, recs: DataFrame) -> Lookups:
    """Precinct list, housing names and both code dictionaries learned from ``recs``."""
    return Lookups(
        precincts=read_precincts(spark, data_dir),
        housing=housing_names(read_housing_list(spark, data_dir)),
        offense_dictionary=offense_code_dictionary(recs),
        detail_dictionary=detail_code_dictionary(recs),
    )


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records the cleaning job keeps, as 24 text columns.

    No header test is needed: a header row never passes the gates.
    """
    raw = read_table(spark, data_dir, "complaints").select(*COLUMNS)
    recs = complaint_records(raw, drop_headers=False)
    return clean_complaints(raw, cleaning_lookups(recs, read_precincts(spark, data_dir)))


def typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed view of the cleaned records."""
    return type_complaints(cleaned(spark, data_dir))

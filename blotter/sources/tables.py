"""Read the complaint, lookup and covariate tables stored as Parquet in one folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.text import as_text
from blotter.schema import COLUMNS, HEADER_NAMES


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` lives inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def hadoop_files(spark: SparkSession, path: str):
    """Hadoop's file system for ``path`` and a function that makes its paths."""
    make = spark._jvm.org.apache.hadoop.fs.Path
    return make(path).getFileSystem(spark._jsc.hadoopConfiguration()), make


def table_files(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Folder and name pattern of the files of table ``name``, which is one file or a folder of files."""
    path = table_path(data_dir, name)
    files, make = hadoop_files(spark, path)
    if files.getFileStatus(make(path)).isDirectory():
        return path, "*"
    folder, _, file = path.rpartition("/")
    return folder, file


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def is_header_row(df: DataFrame) -> F.Column:
    """True for a row whose every value is its column's source header name."""
    return reduce(lambda a, b: a & b,
                  [F.col(c).eqNullSafe(h) for c, h in zip(COLUMNS, HEADER_NAMES)])


def complaint_records(raw: DataFrame, drop_headers: bool = True) -> DataFrame:
    """The 24 complaint columns as text, null read as empty text.

    Header repeats are dropped unless ``drop_headers`` is false. Spotting a header row reads all
    24 columns, so a job that can never keep a header row anyway (the cleaning gates reject one:
    'RPT_DT' is not a date) skips the test and lets the scan read only the columns it uses.
    """
    rows = raw.filter(~is_header_row(raw)) if drop_headers else raw
    return rows.select(*[as_text(c).alias(c) for c in COLUMNS])


def read_complaints(spark: SparkSession, data_dir: str, drop_headers: bool = True) -> DataFrame:
    """Complaint records from the ``complaints`` table."""
    return complaint_records(read_table(spark, data_dir, "complaints"), drop_headers)


def read_precincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid precinct numbers, one row each: ``precinct bigint``."""
    return (read_table(spark, data_dir, "precincts")
            .select(F.col("precinct").cast("bigint").alias("precinct"))
            .where(F.col("precinct").isNotNull()).distinct())


def read_housing_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The housing development reference list as delivered: ``name string``."""
    return read_table(spark, data_dir, "housing_developments").select("name")


def read_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average temperature per calendar month: ``month int, temp_f double``."""
    return read_table(spark, data_dir, "temperatures").select(
        F.col("month").cast("int").alias("month"), F.col("temp_f").cast("double").alias("temp_f"))


def read_poverty_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poverty rate per borough file stem and year: ``borough, year int, poverty_rate``."""
    return read_table(spark, data_dir, "poverty_rates").select(
        "borough", F.col("year").cast("int").alias("year"),
        F.col("poverty_rate").cast("double").alias("poverty_rate"))


def read_complaint_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered CSV lines: ``line_no, received_at, file_name, line``."""
    return read_table(spark, data_dir, "complaint_lines")

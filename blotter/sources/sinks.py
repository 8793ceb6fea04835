"""Writers for the job outputs, and readers for the files they write.

Every writer replaces its target (overwrite mode), so a rerun after a stop leaves exactly the
rows of the rerun. Text is written untrimmed: Spark's CSV writer trims leading and trailing
spaces unless told not to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.schema import COLUMNS, HEADER_NAMES, RAW_SCHEMA
from blotter.sources.tables import complaint_records, hadoop_files

UNTRIMMED = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
AUDIT_FORMAT = {"sep": "\t", "header": "true", "escape": '"', "compression": "gzip", **UNTRIMMED}
# A file whose values hold line breaks is read in one task, and so is a gzipped one.
RECORDS_PER_FILE = 100_000


def sink_audit_tsv(audit: DataFrame, path: str) -> None:
    """The per-cell audit, tab-separated with a header and gzipped, one folder per column and outcome."""
    # Large groups are still split over tasks, but each task writes few of the folders.
    (audit.hint("rebalance", "column_name", "outcome").write.mode("overwrite").partitionBy("column_name", "outcome")
     .options(**AUDIT_FORMAT).csv(path))


def sink_column_audit_tsv(audit: DataFrame, column: str, path: str) -> None:
    """The folders of one column in the audit at ``path``, from its cells alone. No cell is shuffled."""
    (audit.drop("column_name").write.mode("overwrite").partitionBy("outcome").options(**AUDIT_FORMAT)
     .csv(f"{path}/column_name={column}"))


def scan_audit_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read an audit written by ``sink_audit_tsv`` back (partition columns restored; empty text
    stays empty text rather than null)."""
    audit = (spark.read.options(sep="\t", header="true", escape='"', multiLine="true", **UNTRIMMED)
             .schema("cmplnt_num string, value string, reason string, column_name string, "
                     "outcome string").csv(path))
    return audit.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in audit.columns])


def sink_clean_csv(cleaned: DataFrame, path: str, compression: str = "none") -> None:
    """The cleaned table as CSV: the source header, columns in source order, values quoted and
    untrimmed, in files of at most ``RECORDS_PER_FILE`` records."""
    named = cleaned.select(*[F.col(c).alias(h) for c, h in zip(COLUMNS, HEADER_NAMES)])
    (named.write.mode("overwrite")
     .options(header="true", quoteAll="true", escape='"', compression=compression, maxRecordsPerFile=RECORDS_PER_FILE,
              **UNTRIMMED).csv(path))


def _few_large_files(spark: SparkSession, path: str) -> bool:
    """Whether one file at ``path`` holds more than twice the share that each task would have."""
    sizes = spark.read.format("binaryFile").load(path).agg(F.max("length").alias("largest"), F.sum("length").alias("all")).first()
    return sizes.largest is not None and sizes.largest * spark.sparkContext.defaultParallelism > 2 * sizes.all


def scan_complaints_csv(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Read raw or cleaned complaint CSV with a header: 24 text columns, repeated header rows
    dropped, empty fields read as ''.

    Values may hold line breaks, so each file is read in one task. The records of a few large files are then
    dealt over all tasks. An export known to have no ``line_breaks`` within values is split while it is read.
    """
    raw = (spark.read.schema(RAW_SCHEMA)
           .options(header="true", escape='"', multiLine=str(line_breaks).lower(), **UNTRIMMED)
           .csv(path))
    deal = line_breaks and _few_large_files(spark, path)
    return complaint_records(raw.repartition(spark.sparkContext.defaultParallelism) if deal else raw)


def earlier_tables(spark: SparkSession, path: str) -> int:
    """How many tables ``replace_table`` has moved aside at ``path``."""
    files, make = hadoop_files(spark, path)
    return len(files.globStatus(make(f"{path}_before-*")))


def settle_table(spark: SparkSession, path: str) -> None:
    """Finish a replacement of the table at ``path`` that was stopped after its rows were complete."""
    files, make = hadoop_files(spark, path)
    if not files.exists(make(f"{path}_next/_SUCCESS")):
        return
    moves = [(f"{path}_next", path)]
    if files.exists(make(path)):
        moves.insert(0, (path, f"{path}_before-{earlier_tables(spark, path)}"))
    for source, target in moves:
        if not files.rename(make(source), make(target)):
            raise OSError(f"can't move {source} to {target}")


def replace_table(rows: DataFrame, path: str) -> None:
    """Write ``rows`` as Parquet in place of the table at ``path``, which they may be read from.

    The new table is written in full beside the old one before it takes its place. A stop at any moment
    leaves the old table or a complete new one, which ``settle_table`` finds. The old table is
    kept as ``PATH_before-N``; remove it once nobody needs it.
    """
    rows.write.mode("overwrite").parquet(f"{path}_next")
    settle_table(rows.sparkSession, path)


def sink_report_csv(report: DataFrame, path: str, order_by=None) -> None:
    """A small aggregate report as one headerless CSV file, rows in the given order."""
    # Only finished rows travel to the one writing task; coalesce would count in it, too.
    out = report.repartition(1)
    if order_by:
        out = out.sortWithinPartitions(*order_by)
    out.write.mode("overwrite").options(header="false", **UNTRIMMED).csv(path)


def group_stem(column: str) -> F.Column:
    """A group value in file-name form: lower case without spaces."""
    return F.regexp_replace(F.lower(F.col(column)), " ", "")


def sink_per_group(df: DataFrame, group: str, path: str, fmt: str = "csv", header: bool = False,
                   order_by=None) -> None:
    """One output folder per group value, named by the value in lower case without spaces."""
    out = df.withColumn("group", group_stem(group)).drop(group)
    if order_by:
        out = out.repartition("group").sortWithinPartitions("group", *order_by)
    writer = out.write.mode("overwrite").partitionBy("group")
    if fmt == "csv":
        writer.options(header=str(header).lower(), **UNTRIMMED).csv(path)
    else:
        writer.format(fmt).save(path)


def sink_split(df: DataFrame, column: str, path: str) -> None:
    """One Parquet folder per value of ``column`` (valid and invalid values, span classes)."""
    df.write.mode("overwrite").partitionBy(column).parquet(path)


def scan_lookup_list(spark: SparkSession, path: str) -> DataFrame:
    """A reference list with one name per line (names may hold commas): distinct upper-cased
    ``name``."""
    return spark.read.text(path).select(F.upper(F.col("value")).alias("name")).distinct()


def scan_series_csv(spark: SparkSession, path: str, value: str, group_pattern: str | None = None) -> DataFrame:
    """Headerless series files as ``area, period int`` and the column that ``value`` declares.

    ``path`` is a file or a folder of them. The area is what the group of ``group_pattern`` matches in the
    file's name, in lower case; without a pattern it is 'city'. Lines without a period and files whose name
    doesn't match are left out.
    """
    area = (F.lower(F.regexp_extract(F.col("_metadata.file_name"), group_pattern, 1)) if group_pattern
            else F.lit("city"))
    return (spark.read.schema(f"period int, {value}")
            .options(header="false", ignoreLeadingWhiteSpace="true", ignoreTrailingWhiteSpace="true").csv(path)
            .withColumn("area", area).where("area <> '' AND period IS NOT NULL"))

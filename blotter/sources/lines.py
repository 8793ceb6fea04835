"""Parse delivered CSV text lines into complaint records, in the JVM.

A line is one CSV record: fields split on commas; a field that starts with a double quote runs
to the next lone quote, with doubled quotes standing for one; other fields are taken verbatim.
A line is well formed when the whole of it matches that grammar; otherwise (an unclosed quote, or
text after a closing quote) it is malformed and goes to quarantine. Splitting and unquoting are
regular-expression and array functions, so no Python runs per line.

The quoted-field pattern is written in "unrolled loop" form, ``"[^"]*+(?:""[^"]*+)*+"``, so the
matcher needs neither backtracking nor one stack frame per character on long fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.text import blank
from blotter.schema import COLUMNS, HEADER_LINE

QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
FIELD = rf'(?:{QUOTED}|[^,"][^,]*+|)'
WELL_FORMED = rf"^{FIELD}(?:,{FIELD})*+\z"
FIELD_THEN_COMMA = rf"({FIELD}),"


def line_kind(line: Column) -> Column:
    """'header', 'blank', 'malformed' or 'record' for each delivered line."""
    return (F.when(line == HEADER_LINE, "header")
            .when(blank(line), "blank")
            .when(~line.rlike(WELL_FORMED), "malformed")
            .otherwise("record"))


def unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_fields(line: Column) -> Column:
    """The fields of a well-formed line, unquoted, as an array of text."""
    raw = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(FIELD_THEN_COMMA), 1)
    return F.transform(raw, unquote)


def with_line_kind(lines: DataFrame) -> DataFrame:
    return lines.withColumn("kind", line_kind(F.col("line")))


def with_fields(classified: DataFrame, *extra: str) -> DataFrame:
    """Lines as ``line_no, file_name, received_at``, columns ``extra`` and the 24 complaint columns, which
    are empty unless the line is a record."""
    fields, record = F.col("_fields"), F.when(F.col("kind") == "record", F.col("line"))
    parsed = classified.select("line_no", "file_name", "received_at", *extra, split_fields(record).alias("_fields"))
    return parsed.select("line_no", "file_name", "received_at", *extra,
                         *[F.coalesce(F.get(fields, i), F.lit("")).alias(c)
                           for i, c in enumerate(COLUMNS)])


def parse_records(classified: DataFrame) -> DataFrame:
    """Record lines as ``line_no, file_name, received_at`` and the 24 complaint columns."""
    return with_fields(classified.where(F.col("kind") == "record"))


def scan_complaint_lines(lines: DataFrame) -> DataFrame:
    """Parse every delivered line, skipping header, blank and malformed lines."""
    return parse_records(with_line_kind(lines))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """The quarantine of lines that are not valid CSV: ``line_no, file_name, received_at, line``."""
    return (with_line_kind(lines).where(F.col("kind") == "malformed")
            .select("line_no", "file_name", "received_at", "line"))


def delivery_audit(lines: DataFrame) -> DataFrame:
    """Per delivery file: lines, headers, blanks, malformed lines, records and arrival times.

    Lines are first counted per (file, kind), so each line's kind is worked out once; the per-file
    row is then assembled from those few counts.
    """
    by_kind = with_line_kind(lines).groupBy("file_name", "kind").agg(
        F.count(F.lit(1)).alias("n"), F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"))

    def of(kind: str):
        return F.sum(F.when(F.col("kind") == kind, F.col("n")).otherwise(0)).cast("bigint")

    return by_kind.groupBy("file_name").agg(
        F.sum("n").cast("bigint").alias("lines"), of("header").alias("header_lines"),
        of("blank").alias("blank_lines"), of("malformed").alias("malformed_lines"),
        of("record").alias("records"), of("header").alias("deliveries"),
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"))

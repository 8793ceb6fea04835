"""Jobs over delivered complaint lines: parsing and per-file delivery statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.plans import reference_sql as S
from blotter.schema import COLUMNS, HEADER_LINE
from blotter.sources import lines as L
from blotter.sources.tables import read_complaint_lines


def scan_complaint_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines parsed into 24-field records; header, blank and malformed lines skipped."""
    return L.scan_complaint_lines(read_complaint_lines(spark, data_dir))


def malformed_complaint_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine of delivered lines that are not valid CSV."""
    return L.malformed_lines(read_complaint_lines(spark, data_dir))


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery file: line counts by kind, deliveries and first and last arrival."""
    return L.delivery_audit(read_complaint_lines(spark, data_dir))


# The jobs this module offers.
JOBS = [
    "delivery_audit",
    "malformed_complaint_lines",
    "scan_complaint_lines",
]


# Reference SQL (DuckDB) stating what each job returns.

FIELD_RE = r'(?:"[^"]*(?:""[^"]*)*"|[^,"][^,]*|)'
LINE_KIND_SQL = (f"CASE WHEN line = {S.quote(HEADER_LINE)} THEN 'header' WHEN {S.blank('line')} THEN 'blank' "
         f"WHEN NOT regexp_matches(line, '^{FIELD_RE}(?:,{FIELD_RE})*\\z') THEN 'malformed' ELSE 'record' END")
LINE_FIELDS_SQL = (f"list_transform(regexp_extract_all(line || ',', '({FIELD_RE}),', 1), lambda x: CASE WHEN "
           "starts_with(x, '\"') THEN replace(substr(x, 2, length(x) - 2), '\"\"', '\"') ELSE x END)")

SCAN_COMPLAINT_LINES_SQL = (
    "SELECT line_no, file_name, received_at, "
    + ", ".join(f"coalesce(f[{i + 1}], '') AS {c}" for i, c in enumerate(COLUMNS))
    + f" FROM (SELECT line_no, file_name, received_at, {LINE_FIELDS_SQL} AS f FROM complaint_lines "
    f"WHERE {LINE_KIND_SQL} = 'record')")

MALFORMED_COMPLAINT_LINES_SQL = (
    f"SELECT line_no, file_name, received_at, line FROM complaint_lines WHERE {LINE_KIND_SQL} = 'malformed'")

DELIVERY_AUDIT_SQL = (
    "SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE kind = 'header') AS header_lines, "
    "count(*) FILTER (WHERE kind = 'blank') AS blank_lines, "
    "count(*) FILTER (WHERE kind = 'malformed') AS malformed_lines, "
    "count(*) FILTER (WHERE kind = 'record') AS records, "
    "count(*) FILTER (WHERE kind = 'header') AS deliveries, "
    "min(received_at) AS first_received, max(received_at) AS last_received "
    f"FROM (SELECT *, {LINE_KIND_SQL} AS kind FROM complaint_lines) GROUP BY file_name")

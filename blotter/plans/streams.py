"""Jobs over the delivery stream: incremental cleaning, running counts and the merge into the
cleaned complaint table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import upsert as U
from blotter.operators.lookup import written
from blotter.plans import reference_sql as S
from blotter.plans.deliveries import LINE_FIELDS_SQL, LINE_KIND_SQL
from blotter.plans.inputs import cleaned, records
from blotter.schema import COLUMNS
from blotter.sources.tables import read_precincts, table_files
from blotter.streaming import deliveries as D
from blotter.streaming.alerts import surge_alerts


def _run(spark: SparkSession, data_dir: str, with_counts: bool = False, with_alerts: bool = False) -> str:
    return D.run_to_completion(spark, *table_files(spark, data_dir, "complaint_lines"), records(spark, data_dir),
                               read_precincts(spark, data_dir), with_counts=with_counts, with_alerts=with_alerts)


def stream_clean_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines read as a stream, deduplicated and cleaned: the kept records."""
    return D.cleaned_deliveries(spark, _run(spark, data_dir))


def stream_borough_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running complaints per borough and report year after the whole stream."""
    return D.borough_year_counts(spark, _run(spark, data_dir, with_counts=True))


def rejected_complaint_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered record that the stream drops, with its line and the gates it fails."""
    return D.rejected_deliveries(spark, _run(spark, data_dir))


def upsert_delivered_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned complaints with delivered new and revised records merged in by key."""
    updates = D.cleaned_deliveries(spark, _run(spark, data_dir))
    return U.upsert_latest(cleaned(spark, data_dir), updates)


def delivered_revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which fields of known complaints the deliveries changed, with the old and new values."""
    updates = D.cleaned_deliveries(spark, _run(spark, data_dir))
    return U.revision_changes(cleaned(spark, data_dir), updates)


def complaint_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state each complaint has had, and from when until when it held."""
    updates = D.cleaned_deliveries(spark, _run(spark, data_dir))
    return written(U.complaint_versions(cleaned(spark, data_dir), updates))


def precinct_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per precinct and week whose delivered complaints suddenly rose."""
    return surge_alerts(spark, _run(spark, data_dir, with_alerts=True))


# The jobs this module offers.
JOBS = [
    "complaint_versions",
    "delivered_revision_changes",
    "precinct_surge_alerts",
    "rejected_complaint_lines",
    "stream_borough_year_counts",
    "stream_clean_deliveries",
    "upsert_delivered_complaints",
]


# Reference SQL (DuckDB) stating the final result of each job, whatever the arrival order.

_FIRST_LINES = ("first_lines AS (SELECT * FROM complaint_lines QUALIFY row_number() OVER "
                "(PARTITION BY file_name, line ORDER BY line_no) = 1)")
_DELIVERED = ("delivered AS (SELECT line_no, file_name, received_at, "
              + ", ".join(f"coalesce(f[{i + 1}], '') AS {c}" for i, c in enumerate(COLUMNS))
              + f" FROM (SELECT line_no, file_name, received_at, {LINE_FIELDS_SQL} AS f FROM first_lines "
              f"WHERE {LINE_KIND_SQL} = 'record'))")
_STREAM_CTES = ("WITH " + ", ".join([S.RECORDS_CTE, S.OFFENSE_DICTIONARY_CTE, S.DETAIL_DICTIONARY_CTE,
                                      S.HOUSING_NAMES_CTE, _FIRST_LINES, _DELIVERED,
                                      S.judged_cte("delivered", "djudged")])
                + f", stream_clean AS (SELECT line_no, file_name, received_at, {S.CLEANED_VALUES} "
                f"FROM djudged WHERE {S.KEPT}) ")

STREAM_CLEAN_DELIVERIES_SQL = _STREAM_CTES + "SELECT * FROM stream_clean"

STREAM_BOROUGH_YEAR_COUNTS_SQL = (
    _STREAM_CTES + f"SELECT boro_nm AS borough, CAST(year({S.parse_date('rpt_dt')}) AS INTEGER) AS year, "
    "count(*) AS n FROM stream_clean GROUP BY ALL")

REJECTED_COMPLAINT_LINES_SQL = (
    _STREAM_CTES + "SELECT j.line_no, j.file_name, j.received_at, j.cmplnt_num, list_filter(["
    + ", ".join(f"CASE WHEN NOT coalesce({ok}, false) THEN '{name}' END" for name, ok in S.gate_sql())
    + "], lambda x: x IS NOT NULL) AS failed, l.line FROM djudged j JOIN complaint_lines l ON l.line_no = j.line_no "
    f"WHERE NOT ({S.KEPT})")

_BOTH_CTES = _STREAM_CTES + ", " + S.JUDGED_CTE + ", " + S.CLEANED_CTE
UPSERT_DELIVERED_COMPLAINTS_SQL = (
    _BOTH_CTES + f", upd AS (SELECT * FROM stream_clean WHERE NOT ({S.blank('cmplnt_num')}) QUALIFY row_number() "
    "OVER (PARTITION BY cmplnt_num ORDER BY received_at DESC, line_no DESC) = 1) "
    f"SELECT {', '.join(COLUMNS)} FROM cleaned WHERE cmplnt_num NOT IN (SELECT cmplnt_num FROM upd) "
    f"UNION ALL SELECT {', '.join(COLUMNS)} FROM upd")

DELIVERED_REVISION_CHANGES_SQL = (
    _BOTH_CTES + f", upd AS (SELECT * FROM stream_clean WHERE NOT ({S.blank('cmplnt_num')}) QUALIFY row_number() "
    "OVER (PARTITION BY cmplnt_num ORDER BY received_at DESC, line_no DESC) = 1) SELECT * FROM ("
    + " UNION ALL ".join(f"SELECT u.cmplnt_num, '{c}' AS column_name, list_sort(list(DISTINCT b.{c})) AS old_values, "
                         f"any_value(u.{c}) AS new_value FROM upd u JOIN cleaned b USING (cmplnt_num) GROUP BY u.cmplnt_num"
                         for c in COLUMNS[1:]) + ") WHERE old_values <> [new_value]")

COMPLAINT_VERSIONS_SQL = (
    _BOTH_CTES + f", upd AS (SELECT * FROM stream_clean WHERE NOT ({S.blank('cmplnt_num')}) QUALIFY row_number() "
    "OVER (PARTITION BY cmplnt_num, received_at ORDER BY line_no DESC) = 1) "
    f"SELECT {', '.join('c.' + c for c in COLUMNS)}, 0 AS version, CAST(NULL AS TIMESTAMPTZ) AS valid_from, "
    "(SELECT min(received_at) FROM upd u WHERE u.cmplnt_num = c.cmplnt_num) AS valid_to FROM cleaned c "
    f"UNION ALL SELECT {', '.join(COLUMNS)}, row_number() OVER w, received_at, lead(received_at) OVER w FROM upd "
    "WINDOW w AS (PARTITION BY cmplnt_num ORDER BY received_at)")

_COUNTED = ("SELECT a.precinct, a.week_start, a.line_no, a.received_at AS alerted_at, "
            "(SELECT count(*) FROM recent b WHERE b.precinct = a.precinct AND b.week_start = a.week_start AND b.line_no <= a.line_no) AS n, "
            "(SELECT count(*) FROM recent b WHERE b.precinct = a.precinct AND b.week_start < a.week_start "
            "AND b.week_start >= a.week_start - 28 AND b.line_no <= a.line_no) AS previous FROM recent a")
PRECINCT_SURGE_ALERTS_SQL = (
    _STREAM_CTES + ", recent AS (SELECT CAST(trim(addr_pct_cd) AS INTEGER) AS precinct, line_no, received_at, "
    f"CAST(date_trunc('week', {S.parse_date('rpt_dt')}) AS DATE) AS week_start FROM stream_clean "
    f"WHERE datediff('day', {S.parse_date('rpt_dt')}, CAST(received_at AS DATE)) BETWEEN 0 AND 28) "
    f"SELECT * FROM ({_COUNTED}) WHERE n >= 5 AND 2 * n >= previous "
    "QUALIFY row_number() OVER (PARTITION BY precinct, week_start ORDER BY line_no) = 1")

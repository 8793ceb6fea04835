"""Jobs that judge raw complaint records: per-column checks, the audit and its statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import checks as C
from blotter.operators import dictionary as D
from blotter.operators import quality as Q
from blotter.operators.relational import union_valid_corrected as union_valid_corrected_rows
from blotter.plans.inputs import lookups_for, records
from blotter.plans import reference_sql as S
from blotter.schema import COLUMNS
from blotter.sources.tables import read_housing_list, read_precincts


def _single(column: str, needs_lookups: bool = False):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        recs = records(spark, data_dir)
        lookups = lookups_for(spark, data_dir, recs) if needs_lookups else None
        return C.check_column(recs, column, lookups)
    job.__name__ = f"check_{column}"
    job.__doc__ = f"Label each record's {column} value with its check reason."
    return job


def _long(columns, needs_lookups: bool = False):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        recs = records(spark, data_dir)
        lookups = lookups_for(spark, data_dir, recs) if needs_lookups else None
        return C.check_columns_long(recs, columns, lookups)
    job.__doc__ = f"Label each record's {', '.join(columns)} values with their check reasons."
    return job


check_complaint_key = _single("cmplnt_num")
check_complaint_dates = _long(C.DATE_COLUMNS)
check_complaint_times = _long(C.TIME_COLUMNS)
check_offense_codes = _long(["ky_cd", "ofns_desc"], needs_lookups=True)
check_detail_codes = _long(["pd_cd", "pd_desc"], needs_lookups=True)
check_status = _single("crm_atpt_cptd_cd")
check_law_category = _single("law_cat_cd")
check_jurisdiction = _single("juris_desc")
check_borough = _single("boro_nm")
check_location = _single("loc_of_occur_desc")
check_premises = _single("prem_typ_desc")
check_park = _single("parks_nm")
check_coordinates = _long(C.COORDINATE_COLUMNS)
check_lat_lon = _single("lat_lon")


def check_precinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each record's precinct: EMPTY VALUE, TYPE INVALID, INVALID (not listed) or VALID."""
    return C.check_column(records(spark, data_dir), "addr_pct_cd",
                          C.Lookups(precincts=read_precincts(spark, data_dir)))


def check_housing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each record's housing development against the reference list, ignoring case."""
    names = C.housing_names(read_housing_list(spark, data_dir))
    return C.check_column(records(spark, data_dir), "hadevelopt", C.Lookups(housing=names))


def classify_date_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """EXACT, ENDPOINT, RANGE or INVALID by which of start and end date are present."""
    return C.classify_date_span(records(spark, data_dir))


def repair_midnight_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour-24 midnights rewritten to hour 00 in both time columns."""
    return C.repair_midnight_times(records(spark, data_dir))


def housing_lookup_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The housing reference list as distinct upper-cased names."""
    return C.housing_names(read_housing_list(spark, data_dir))


def distinct_location_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (complaint key, location) pairs."""
    return Q.distinct_location_pairs(records(spark, data_dir))


def key_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per complaint-key label."""
    return Q.key_status_counts(C.check_column(records(spark, data_dir), "cmplnt_num"))


def judged_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with a reason for all 24 columns."""
    recs = records(spark, data_dir)
    return C.judge(recs, lookups_for(spark, data_dir, recs), COLUMNS)


def column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record and column with its reason and valid/invalid outcome."""
    return Q.column_audit(judged_all(spark, data_dir))


def validity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid and invalid cells per column."""
    return Q.validity_counts(judged_all(spark, data_dir))


def invalid_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each rejected value per column and reason."""
    return Q.invalid_value_counts(judged_all(spark, data_dir))


def top_invalid_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The commonest rejected value of each column, ties kept."""
    return Q.top_invalid_values(Q.invalid_value_counts(judged_all(spark, data_dir)))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid count, invalid count and commonest invalid values per column, stacked."""
    # Records are judged once; everything else comes from the counts of rejected values.
    values, n_records = Q.invalid_values_and_records(judged_all(spark, data_dir))
    return Q.quality_report(Q.counts_from_invalid(n_records, values), Q.top_invalid_values(values))


def code_description_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each (code, description) pair for offense and detail codes."""
    return D.code_description_counts(records(spark, data_dir))


def offense_code_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The commonest offense description per offense code, learned from the raw records."""
    return D.offense_code_dictionary(records(spark, data_dir))


def detail_code_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The commonest detail description per detail code, learned from the raw records."""
    return D.detail_code_dictionary(records(spark, data_dir))


def repair_offense_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's offense description replaced by its code's dictionary entry."""
    recs = records(spark, data_dir)
    return D.repair_descriptions(recs, "ky_cd", D.offense_code_dictionary(recs))


def repair_detail_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's detail description replaced by its detail code's dictionary entry."""
    recs = records(spark, data_dir)
    return D.repair_descriptions(recs, "pd_cd", D.detail_code_dictionary(recs))


def union_valid_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offense descriptions: records already correct plus repaired records, as one bag."""
    recs = records(spark, data_dir)
    valid, corrected = D.split_repair(recs, "ky_cd", "ofns_desc", D.offense_code_dictionary(recs))
    return union_valid_corrected_rows(valid, corrected)


def description_variant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variant count and commonest-description share per offense code."""
    return D.description_variant_summary(records(spark, data_dir))


def duplicate_complaint_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys on two or more records, with how many distinct versions they carry."""
    return Q.duplicate_complaint_keys(records(spark, data_dir))




# The jobs this module offers.
JOBS = [
    "check_borough",
    "check_complaint_dates",
    "check_complaint_key",
    "check_complaint_times",
    "check_coordinates",
    "check_detail_codes",
    "check_housing",
    "check_jurisdiction",
    "check_lat_lon",
    "check_law_category",
    "check_location",
    "check_offense_codes",
    "check_park",
    "check_precinct",
    "check_premises",
    "check_status",
    "classify_date_span",
    "code_description_counts",
    "column_audit",
    "description_variant_summary",
    "detail_code_dictionary",
    "distinct_location_pairs",
    "duplicate_complaint_keys",
    "housing_lookup_names",
    "invalid_value_counts",
    "key_status_counts",
    "offense_code_dictionary",
    "quality_report",
    "repair_detail_descriptions",
    "repair_midnight_times",
    "repair_offense_descriptions",
    "top_invalid_values",
    "union_valid_corrected",
    "validity_counts",
]


# Reference SQL (DuckDB, tables as views under their own names) stating what each job returns.

def _single_sql(column: str) -> str:
    return S.with_judged(f"SELECT cmplnt_num, {column} AS value, {column}__reason AS reason FROM judged")


def _long_sql(columns) -> str:
    parts = [f"SELECT cmplnt_num, '{c}' AS column_name, {c} AS value, {c}__reason AS reason FROM judged"
             for c in columns]
    return S.with_judged(" UNION ALL ".join(parts))


CHECK_COMPLAINT_KEY_SQL = _single_sql("cmplnt_num")
CHECK_COMPLAINT_DATES_SQL = _long_sql(C.DATE_COLUMNS)
CHECK_COMPLAINT_TIMES_SQL = _long_sql(C.TIME_COLUMNS)
CHECK_OFFENSE_CODES_SQL = _long_sql(["ky_cd", "ofns_desc"])
CHECK_DETAIL_CODES_SQL = _long_sql(["pd_cd", "pd_desc"])
CHECK_STATUS_SQL = _single_sql("crm_atpt_cptd_cd")
CHECK_LAW_CATEGORY_SQL = _single_sql("law_cat_cd")
CHECK_JURISDICTION_SQL = _single_sql("juris_desc")
CHECK_BOROUGH_SQL = _single_sql("boro_nm")
CHECK_PRECINCT_SQL = _single_sql("addr_pct_cd")
CHECK_LOCATION_SQL = _single_sql("loc_of_occur_desc")
CHECK_PREMISES_SQL = _single_sql("prem_typ_desc")
CHECK_PARK_SQL = _single_sql("parks_nm")
CHECK_HOUSING_SQL = _single_sql("hadevelopt")
CHECK_COORDINATES_SQL = _long_sql(C.COORDINATE_COLUMNS)
CHECK_LAT_LON_SQL = _single_sql("lat_lon")

CLASSIFY_DATE_SPAN_SQL = S.with_records(
    "SELECT cmplnt_num, cmplnt_fr_dt, cmplnt_to_dt, CASE "
    f"WHEN NOT ({S.blank('cmplnt_fr_dt')}) AND {S.blank('cmplnt_to_dt')} THEN 'EXACT' "
    f"WHEN {S.blank('cmplnt_fr_dt')} AND NOT ({S.blank('cmplnt_to_dt')}) THEN 'ENDPOINT' "
    f"WHEN NOT ({S.blank('cmplnt_fr_dt')}) AND NOT ({S.blank('cmplnt_to_dt')}) THEN 'RANGE' "
    "ELSE 'INVALID' END AS span FROM records")

REPAIR_MIDNIGHT_TIMES_SQL = S.with_records(
    " UNION ALL ".join(f"SELECT cmplnt_num, '{c}' AS column_name, {S.repaired_time(c)} AS value "
                       f"FROM records WHERE {c} <> ''" for c in C.TIME_COLUMNS))

HOUSING_LOOKUP_NAMES_SQL = "SELECT DISTINCT upper(name) AS name FROM housing_developments"

DISTINCT_LOCATION_PAIRS_SQL = S.with_records(
    "SELECT DISTINCT cmplnt_num, loc_of_occur_desc AS location FROM records")

KEY_STATUS_COUNTS_SQL = S.with_records(
    f"SELECT CASE WHEN {S.blank('cmplnt_num')} THEN 'INVALID' ELSE 'VALID' END AS reason, "
    "count(*) AS n FROM records GROUP BY 1")

COLUMN_AUDIT_SQL = S.with_judged(" UNION ALL ".join(
    f"SELECT cmplnt_num, '{c}' AS column_name, {c} AS value, {c}__reason AS reason, "
    f"CASE WHEN {c}__reason = 'VALID' THEN 'valid' ELSE 'invalid' END AS outcome FROM judged"
    for c in COLUMNS))

_AUDIT_LONG = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, {c}__reason AS reason FROM judged" for c in COLUMNS)

VALIDITY_COUNTS_SQL = S.with_judged(
    f"SELECT column_name, count(*) FILTER (WHERE reason = 'VALID') AS n_valid, "
    f"count(*) FILTER (WHERE reason <> 'VALID') AS n_invalid FROM ({_AUDIT_LONG}) GROUP BY column_name")

_INVALID_COUNTS = (f"SELECT column_name, value, reason, count(*) AS n FROM ({_AUDIT_LONG}) "
                   "WHERE reason <> 'VALID' GROUP BY ALL")

INVALID_VALUE_COUNTS_SQL = S.with_judged(_INVALID_COUNTS)

_TOP_INVALID = (f"SELECT column_name, value, reason, n FROM (SELECT *, max(n) OVER (PARTITION BY column_name) "
                f"AS top FROM ({_INVALID_COUNTS})) WHERE n = top")

TOP_INVALID_VALUES_SQL = S.with_judged(_TOP_INVALID)

QUALITY_REPORT_SQL = S.with_judged(
    f"SELECT column_name, 'VALID COUNT' AS metric, NULL::VARCHAR AS value, NULL::VARCHAR AS reason, "
    f"count(*) FILTER (WHERE reason = 'VALID') AS n FROM ({_AUDIT_LONG}) GROUP BY column_name "
    f"UNION ALL SELECT column_name, 'INVALID COUNT', NULL, NULL, count(*) FILTER (WHERE reason <> 'VALID') "
    f"FROM ({_AUDIT_LONG}) GROUP BY column_name "
    f"UNION ALL SELECT column_name, 'MAX INVALID OCCURRENCE', value, reason, n FROM ({_TOP_INVALID})")

CODE_DESCRIPTION_COUNTS_SQL = S.with_records(
    "SELECT 'ky_cd' AS code_column, ky_cd AS code, ofns_desc AS description, count(*) AS n "
    "FROM records GROUP BY ALL UNION ALL SELECT 'pd_cd', pd_cd, pd_desc, count(*) FROM records GROUP BY ALL")

OFFENSE_CODE_DICTIONARY_SQL = (f"WITH {S.RECORDS_CTE}, {S.OFFENSE_DICTIONARY_CTE} "
                               "SELECT code, description, n FROM offense_dictionary")
DETAIL_CODE_DICTIONARY_SQL = (f"WITH {S.RECORDS_CTE}, {S.DETAIL_DICTIONARY_CTE} "
                              "SELECT code, description, n FROM detail_dictionary")

REPAIR_OFFENSE_DESCRIPTIONS_SQL = (
    f"WITH {S.RECORDS_CTE}, {S.OFFENSE_DICTIONARY_CTE} SELECT r.cmplnt_num, r.ky_cd, d.description "
    "FROM records r JOIN offense_dictionary d ON d.code = r.ky_cd")
REPAIR_DETAIL_DESCRIPTIONS_SQL = (
    f"WITH {S.RECORDS_CTE}, {S.DETAIL_DICTIONARY_CTE} SELECT r.cmplnt_num, r.pd_cd, d.description "
    "FROM records r JOIN detail_dictionary d ON d.code = r.pd_cd")

UNION_VALID_CORRECTED_SQL = REPAIR_OFFENSE_DESCRIPTIONS_SQL

DESCRIPTION_VARIANT_SUMMARY_SQL = S.with_records(
    "SELECT ky_cd, sum(n) AS n_rows, sum(n) FILTER (WHERE is_blank) AS n_blank_raw, "
    "count(*) FILTER (WHERE NOT is_blank) AS n_variants, "
    "arg_min(ofns_desc, rk) FILTER (WHERE NOT is_blank) AS top_description, "
    "coalesce(min(n) FILTER (WHERE rk = 1 AND NOT is_blank), 0) / sum(n) AS top_share "
    f"FROM (SELECT ky_cd, ofns_desc, count(*) AS n, {S.blank('ofns_desc')} AS is_blank, "
    f"row_number() OVER (PARTITION BY ky_cd, {S.blank('ofns_desc')} ORDER BY count(*) DESC, ofns_desc) AS rk "
    f"FROM records WHERE NOT ({S.blank('ky_cd')}) GROUP BY ky_cd, ofns_desc) GROUP BY ky_cd")
DESCRIPTION_VARIANT_SUMMARY_SQL = (
    f"SELECT ky_cd, n_rows, coalesce(n_blank_raw, 0) AS n_blank, n_variants, top_description, top_share "
    f"FROM ({DESCRIPTION_VARIANT_SUMMARY_SQL})")

DUPLICATE_COMPLAINT_KEYS_SQL = S.with_records(
    "SELECT cmplnt_num, count(*) AS n_rows, count(DISTINCT (" + ", ".join(COLUMNS) + ")) AS n_versions "
    f"FROM records WHERE NOT ({S.blank('cmplnt_num')}) GROUP BY cmplnt_num HAVING count(*) > 1")

"""Report jobs over the typed cleaned complaints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import approx as A
from blotter.operators import reports as R
from blotter.operators.checks import housing_names
from blotter.plans import reference_sql as S
from blotter.plans.inputs import typed
from blotter.sources.tables import read_housing_list


def _report(operator):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return operator(typed(spark, data_dir))
    job.__name__ = operator.__name__
    job.__doc__ = operator.__doc__ or f"{operator.__name__.replace('_', ' ')} over cleaned complaints."
    return job


count_by_year = _report(R.count_by_year)
count_by_month = _report(R.count_by_month)
count_by_weekday = _report(R.count_by_weekday)
count_by_daypart = _report(R.count_by_daypart)
count_by_status = _report(R.count_by_status)
count_by_law_category = _report(R.count_by_law_category)
count_by_borough = _report(R.count_by_borough)
count_by_location = _report(R.count_by_location)
summary_counts = _report(R.summary_counts)
count_by_borough_year = _report(R.count_by_borough_year)
count_by_borough_month = _report(R.count_by_borough_month)
count_by_borough_law = _report(R.count_by_borough_law)
count_by_borough_law_year = _report(R.count_by_borough_law_year)
count_by_law_year = _report(R.count_by_law_year)
precinct_year_counts = _report(R.precinct_year_counts)
borough_law_year_cube = _report(R.borough_law_year_cube)
report_delay_buckets = _report(R.report_delay_buckets)
top_jurisdictions = _report(R.top_jurisdictions)
top_location_premises = _report(R.top_location_premises)
top_parks = _report(R.top_parks)
bottom_parks = _report(R.bottom_parks)
top_precincts_per_borough = _report(R.top_precincts_per_borough)
top_jurisdictions_per_borough = _report(R.top_jurisdictions_per_borough)
top_jurisdictions_per_law = _report(R.top_jurisdictions_per_law)
top_parks_per_borough = _report(R.top_parks_per_borough)
bottom_parks_per_borough = _report(R.bottom_parks_per_borough)
top_offenses_by_year = _report(R.top_offenses_by_year)
borough_points = _report(R.borough_points)
offense_share_by_borough = _report(R.offense_share_by_borough)
precinct_year_change = _report(R.precinct_year_change)
period_comparison_report = _report(R.period_comparison_report)
approx_distinct_keys_by_year = _report(A.approx_distinct_keys_by_year)
approx_report_delay_quantiles = _report(A.approx_report_delay_quantiles)
approx_top_premises = _report(A.approx_top_premises)


def borough_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change in complaints per borough."""
    return R.borough_year_change(R.count_by_borough_year(typed(spark, data_dir)))


def count_by_housing_development(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per listed public-housing development, names matched ignoring case."""
    names = housing_names(read_housing_list(spark, data_dir))
    return R.count_by_housing_development(typed(spark, data_dir), names)


# The jobs this module offers.
JOBS = [
    "offense_share_by_borough",
    "period_comparison_report",
    "precinct_year_change",
    "approx_distinct_keys_by_year",
    "approx_report_delay_quantiles",
    "approx_top_premises",
    "borough_law_year_cube",
    "borough_points",
    "borough_year_change",
    "bottom_parks",
    "bottom_parks_per_borough",
    "count_by_borough",
    "count_by_borough_law",
    "count_by_borough_law_year",
    "count_by_borough_month",
    "count_by_borough_year",
    "count_by_daypart",
    "count_by_housing_development",
    "count_by_law_category",
    "count_by_law_year",
    "count_by_location",
    "count_by_month",
    "count_by_status",
    "count_by_weekday",
    "count_by_year",
    "precinct_year_counts",
    "report_delay_buckets",
    "summary_counts",
    "top_jurisdictions",
    "top_jurisdictions_per_borough",
    "top_jurisdictions_per_law",
    "top_location_premises",
    "top_offenses_by_year",
    "top_parks",
    "top_parks_per_borough",
    "top_precincts_per_borough",
]


# Reference SQL (DuckDB) stating what each job returns.

def _count_sql(*keys) -> str:
    cols = ", ".join(keys)
    return S.with_typed(f"SELECT {cols}, count(*) AS n FROM typed GROUP BY ALL")


_YEAR = "CAST(year(report_date) AS INTEGER) AS year"
_MONTH = "CAST(month(report_date) AS INTEGER) AS month"

COUNT_BY_YEAR_SQL = _count_sql(_YEAR)
COUNT_BY_MONTH_SQL = _count_sql(_MONTH)
COUNT_BY_WEEKDAY_SQL = _count_sql("strftime(report_date, '%A') AS weekday",
                                  "CAST(isodow(report_date) - 1 AS INTEGER) AS day_index")
COUNT_BY_DAYPART_SQL = _count_sql(
    "CASE WHEN h BETWEEN 4 AND 11 THEN 'morning' WHEN h BETWEEN 12 AND 16 THEN 'afternoon' "
    "WHEN h BETWEEN 17 AND 20 THEN 'evening' ELSE 'night' END AS daypart").replace(
    "FROM typed", "FROM (SELECT TRY_CAST(split_part(from_time, ':', 1) AS INTEGER) AS h FROM typed)")
COUNT_BY_STATUS_SQL = _count_sql("status")
COUNT_BY_LAW_CATEGORY_SQL = _count_sql("law_category")
COUNT_BY_BOROUGH_SQL = _count_sql("borough")
COUNT_BY_LOCATION_SQL = _count_sql("location")
SUMMARY_COUNTS_SQL = S.with_typed(
    "SELECT 'status' AS dimension, status AS value, count(*) AS n FROM typed GROUP BY ALL "
    "UNION ALL SELECT 'law_category', law_category, count(*) FROM typed GROUP BY ALL "
    "UNION ALL SELECT 'borough', borough, count(*) FROM typed GROUP BY ALL "
    "UNION ALL SELECT 'location', location, count(*) FROM typed GROUP BY ALL")
COUNT_BY_BOROUGH_YEAR_SQL = _count_sql("borough", _YEAR)
COUNT_BY_BOROUGH_MONTH_SQL = _count_sql("borough", _MONTH)
COUNT_BY_BOROUGH_LAW_SQL = _count_sql("borough", "law_category")
COUNT_BY_BOROUGH_LAW_YEAR_SQL = _count_sql("borough", "law_category", _YEAR)
COUNT_BY_LAW_YEAR_SQL = _count_sql("law_category", _YEAR)
PRECINCT_YEAR_COUNTS_SQL = _count_sql("borough", "precinct", _YEAR)
BOROUGH_LAW_YEAR_CUBE_SQL = S.with_typed(
    "SELECT borough, law_category, CAST(year(report_date) AS INTEGER) AS year, count(*) AS n "
    "FROM typed GROUP BY CUBE (borough, law_category, year(report_date))")
REPORT_DELAY_BUCKETS_SQL = S.with_typed(
    "SELECT CAST(year(report_date) AS INTEGER) AS year, CASE WHEN d < 0 THEN 'negative' "
    "WHEN d = 0 THEN 'same day' WHEN d = 1 THEN 'next day' WHEN d <= 30 THEN 'within month' "
    "WHEN d <= 365 THEN 'within year' ELSE 'over a year' END AS bucket, count(*) AS n "
    "FROM (SELECT report_date, report_date - from_date AS d FROM typed WHERE from_date IS NOT NULL) "
    "GROUP BY ALL")
BOROUGH_YEAR_CHANGE_SQL = S.with_typed(
    "SELECT a.borough, a.year, a.n, b.n AS prev_n, (a.n - b.n) / b.n AS change FROM "
    "(SELECT borough, CAST(year(report_date) AS INTEGER) AS year, count(*) AS n FROM typed GROUP BY ALL) a "
    "LEFT JOIN (SELECT borough, CAST(year(report_date) AS INTEGER) AS year, count(*) AS n FROM typed "
    "GROUP BY ALL) b ON a.borough = b.borough AND b.year = a.year - 1")
COUNT_BY_HOUSING_DEVELOPMENT_SQL = S.with_typed(
    f"SELECT upper(housing) AS housing, count(*) AS n FROM typed WHERE NOT ({S.blank('housing')}) "
    "AND upper(housing) IN (SELECT name FROM housing_names) GROUP BY 1")


def _top_sql(keys, label_order, k, descending=True, group=None, where="") -> str:
    direction = "DESC" if descending else "ASC"
    part = f"PARTITION BY {group} " if group else ""
    group_sel = f"{group}, " if group else ""
    cols = ", ".join(keys)
    return S.with_typed(
        f"SELECT {group_sel}CAST(rk AS INTEGER) AS rank, {cols}, n FROM (SELECT {group_sel}{cols}, n, "
        f"row_number() OVER ({part}ORDER BY n {direction}, {label_order}) AS rk FROM "
        f"(SELECT {group_sel}{cols}, count(*) AS n FROM typed {where} GROUP BY ALL)) WHERE rk <= {k}")


_NAMED_PARK = f"WHERE NOT ({S.blank('park')})"
TOP_JURISDICTIONS_SQL = _top_sql(["jurisdiction"], "jurisdiction", 5)
TOP_LOCATION_PREMISES_SQL = _top_sql(["location", "premises"], "location, premises", 10)
TOP_PARKS_SQL = _top_sql(["park"], "park", 10, where=_NAMED_PARK)
BOTTOM_PARKS_SQL = _top_sql(["park"], "park", 10, descending=False, where=_NAMED_PARK)
TOP_PRECINCTS_PER_BOROUGH_SQL = _top_sql(["precinct"], "precinct", 5, group="borough")
TOP_JURISDICTIONS_PER_BOROUGH_SQL = _top_sql(["jurisdiction"], "jurisdiction", 5, group="borough")
TOP_JURISDICTIONS_PER_LAW_SQL = _top_sql(["jurisdiction"], "jurisdiction", 5, group="law_category")
TOP_PARKS_PER_BOROUGH_SQL = _top_sql(["park"], "park", 5, group="borough", where=_NAMED_PARK)
BOTTOM_PARKS_PER_BOROUGH_SQL = _top_sql(["park"], "park", 5, descending=False, group="borough",
                                        where=_NAMED_PARK)
TOP_OFFENSES_BY_YEAR_SQL = S.with_typed(
    "SELECT CAST(t.rk AS INTEGER) AS offense_rank, y.offense, y.year, y.n FROM "
    "(SELECT offense, CAST(year(report_date) AS INTEGER) AS year, count(*) AS n FROM typed GROUP BY ALL) y "
    "JOIN (SELECT offense, row_number() OVER (ORDER BY count(*) DESC, offense) AS rk FROM typed "
    "GROUP BY offense) t ON t.offense = y.offense WHERE t.rk <= 5")
BOROUGH_POINTS_SQL = S.with_typed("SELECT borough, latitude, longitude FROM typed")

OFFENSE_SHARE_BY_BOROUGH_SQL = S.with_typed(
    "SELECT borough, year, offense, n, n / sum(n) OVER (PARTITION BY borough, year) AS share FROM (SELECT borough, "
    "CAST(year(report_date) AS INTEGER) AS year, offense, count(*) AS n FROM typed GROUP BY ALL)")
PRECINCT_YEAR_CHANGE_SQL = S.with_typed(
    "SELECT a.borough, a.precinct, a.year, a.n, b.n AS prev_n, (a.n - b.n) / b.n AS change FROM "
    "(SELECT borough, precinct, CAST(year(report_date) AS INTEGER) AS year, count(*) AS n FROM typed GROUP BY ALL) a "
    "LEFT JOIN (SELECT borough, precinct, CAST(year(report_date) AS INTEGER) AS year, count(*) AS n FROM typed "
    "GROUP BY ALL) b ON a.borough = b.borough AND a.precinct = b.precinct AND b.year = a.year - 1")
PERIOD_COMPARISON_REPORT_SQL = S.with_typed(
    "SELECT borough, precinct, offense, a AS n_28, b AS prev_28, (a - b) / nullif(b, 0) AS change_28, c AS n_ytd, "
    "d AS prev_ytd, (c - d) / nullif(d, 0) AS change_ytd FROM (SELECT borough, precinct, offense, "
    "count(*) FILTER (WHERE r BETWEEN now - 27 AND now) AS a, count(*) FILTER (WHERE r BETWEEN past - 27 AND past) AS b, "
    "count(*) FILTER (WHERE r BETWEEN date_trunc('year', now) AND now) AS c, "
    "count(*) FILTER (WHERE r BETWEEN date_trunc('year', past) AND past) AS d FROM "
    "(SELECT borough, precinct, offense, report_date AS r, max(report_date) OVER () AS now, "
    "CAST(max(report_date) OVER () - INTERVAL 1 YEAR AS DATE) AS past FROM typed) GROUP BY ALL) WHERE a + b + c + d > 0")

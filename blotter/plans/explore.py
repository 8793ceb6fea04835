"""Jobs comparing complaint volume with temperature and poverty, and mapping it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import explore as E
from blotter.operators import models as M
from blotter.operators import reports as R
from blotter.operators import spatial as SP
from blotter.plans import reference_sql as S
from blotter.plans.inputs import typed
from blotter.sources.sinks import scan_series_csv
from blotter.sources.tables import read_poverty_rates, read_table, read_temperatures


def monthly_temperature_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per calendar month beside the month's average temperature."""
    return E.monthly_temperature_counts(R.count_by_month(typed(spark, data_dir)),
                                        read_temperatures(spark, data_dir))


def borough_poverty_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly complaints per borough beside the borough's poverty rate."""
    return E.borough_poverty_counts(R.count_by_borough_year(typed(spark, data_dir)),
                                    read_poverty_rates(spark, data_dir))


def compare_series_files(spark: SparkSession, monthly_counts: str, temperatures: str, yearly_counts: str,
                         poverty_rates: str) -> DataFrame:
    """Published complaint counts beside temperature and poverty, read from ``period,value`` files.

    Each path is a file or a folder. Yearly counts lie in files named ``crimes_by_BOROUGH_per_year.csv``
    and poverty rates in files named ``BOROUGH_poverty.csv``, in upper or lower case.
    """
    monthly = E.paired_series("temperature", scan_series_csv(spark, monthly_counts, "n bigint"),
                              scan_series_csv(spark, temperatures, "value double"))
    yearly = E.paired_series(
        "poverty", scan_series_csv(spark, yearly_counts, "n bigint", r"(?i)^crimes_by_(.+)_per_year\b"),
        scan_series_csv(spark, poverty_rates, "value double", r"(?i)^(.+)_poverty\b"))
    return monthly.unionByName(yearly)


def temperature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of monthly complaint counts with monthly temperature."""
    return E.temperature_correlation(monthly_temperature_counts(spark, data_dir))


def temperature_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of monthly complaint count on monthly temperature."""
    return E.temperature_regression(monthly_temperature_counts(spark, data_dir))


def poverty_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of yearly complaint counts with poverty rate, per borough."""
    return E.poverty_correlation(borough_poverty_counts(spark, data_dir))


def point_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per 0.01-degree map cell per borough inside the city viewport."""
    return E.point_density_grid(typed(spark, data_dir))


def hotspot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense map cells grouped into connected hotspots per borough."""
    return SP.hotspot_cells(E.point_density_grid(typed(spark, data_dir)))


def hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means centroids of the cleaned complaint points per borough."""
    return SP.hotspot_clusters(typed(spark, data_dir))


def monthly_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each borough's monthly complaint counts forecast for 2016 from 2006-2015."""
    return M.monthly_count_forecast(typed(spark, data_dir))


def law_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out complaints scored by a law-category classifier trained on the rest."""
    return M.law_category_model(typed(spark, data_dir))


def law_category_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of the law-category classifier on the latest year of reviewed incidents."""
    return M.law_category_model_metrics(read_table(spark, data_dir, "reviewed_incidents"))


def law_category_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of the law-category classifier beside the majority-class baseline."""
    return M.law_category_accuracy(M.law_category_model(typed(spark, data_dir)))


# The jobs this module offers.
JOBS = [
    "hotspot_cells",
    "hotspot_clusters",
    "law_category_metrics",
    "law_category_model",
    "law_category_model_metrics",
    "monthly_count_forecast",
    "borough_poverty_counts",
    "monthly_temperature_counts",
    "point_density_grid",
    "poverty_correlation",
    "temperature_correlation",
    "temperature_regression",
]


# Reference SQL (DuckDB) stating what each job returns.

_MONTHLY = ("SELECT m.month, strftime(make_date(2000, m.month, 1), '%B') AS month_name, t.temp_f, m.n FROM "
            "(SELECT CAST(month(report_date) AS INTEGER) AS month, count(*) AS n FROM typed GROUP BY 1) m "
            "JOIN temperatures t ON t.month = m.month")
_BOROUGH_POVERTY = (
    "SELECT c.borough, c.year, p.poverty_rate, c.n FROM (SELECT borough, CAST(year(report_date) AS INTEGER) "
    "AS year, count(*) AS n FROM typed GROUP BY ALL) c JOIN (SELECT DISTINCT borough, year, poverty_rate "
    "FROM poverty_rates) p ON p.borough = replace(lower(c.borough), ' ', '') AND p.year = c.year")


def _pearson(x: str, y: str) -> str:
    return (f"CASE WHEN stddev_samp({x}) * stddev_samp({y}) = 0 THEN NULL "
            f"ELSE covar_samp({x}, {y}) / (stddev_samp({x}) * stddev_samp({y})) END")


MONTHLY_TEMPERATURE_COUNTS_SQL = S.with_typed(_MONTHLY)
BOROUGH_POVERTY_COUNTS_SQL = S.with_typed(_BOROUGH_POVERTY)
TEMPERATURE_CORRELATION_SQL = S.with_typed(
    f"SELECT {_pearson('temp_f', 'n')} AS r, count(*) AS n_points FROM ({_MONTHLY})")
POVERTY_CORRELATION_SQL = S.with_typed(
    f"SELECT borough, {_pearson('poverty_rate', 'n')} AS r, count(*) AS n_points FROM ({_BOROUGH_POVERTY}) "
    "GROUP BY borough")
TEMPERATURE_REGRESSION_SQL = S.with_typed(
    "SELECT slope, my - slope * mx AS intercept, n_points FROM (SELECT CASE WHEN var_samp(temp_f) = 0 "
    "THEN NULL ELSE covar_samp(temp_f, n) / var_samp(temp_f) END AS slope, avg(temp_f) AS mx, avg(n) AS my, "
    f"count(*) AS n_points FROM ({_MONTHLY}))")
GRID_CELLS_SQL = ("CAST(floor(round(latitude * 1000000) / 10000) AS BIGINT) AS lat_cell, "
                  "CAST(floor(round(longitude * 1000000) / 10000) AS BIGINT) AS lon_cell FROM typed "
                  "WHERE latitude BETWEEN 40.49 AND 40.93 AND longitude BETWEEN -74.28 AND -73.69")
_GRID = f"SELECT borough, lat_cell, lon_cell, count(*) AS n FROM (SELECT borough, {GRID_CELLS_SQL}) GROUP BY ALL"
POINT_DENSITY_GRID_SQL = S.with_typed(_GRID)

_DENSE = (
    "SELECT g.borough, g.lat_cell, g.lon_cell, g.n FROM grid g JOIN (SELECT borough, sum(n) AS total "
    "FROM grid GROUP BY borough) t ON t.borough = g.borough WHERE g.n * 200 >= t.total")
HOTSPOT_CELLS_SQL = (
    "WITH RECURSIVE " + ", ".join(S.BASE_CTES + [S.CLEANED_CTE, S.TYPED_CTE])
    + ", grid AS (" + _GRID + "), dense AS (" + _DENSE + "), edges AS (SELECT a.borough, a.lat_cell AS a_lat, a.lon_cell AS a_lon, "
    "b.lat_cell AS b_lat, b.lon_cell AS b_lon FROM dense a JOIN dense b ON a.borough = b.borough "
    "AND abs(a.lat_cell - b.lat_cell) <= 1 AND abs(a.lon_cell - b.lon_cell) <= 1), "
    "reach(borough, a_lat, a_lon, b_lat, b_lon) AS (SELECT * FROM edges UNION "
    "SELECT r.borough, r.a_lat, r.a_lon, e.b_lat, e.b_lon FROM reach r JOIN edges e "
    "ON e.borough = r.borough AND e.a_lat = r.b_lat AND e.a_lon = r.b_lon), "
    "roots AS (SELECT borough, a_lat, a_lon, min(b_lat) AS root_lat FROM reach GROUP BY ALL), "
    "root_cells AS (SELECT r.borough, r.a_lat, r.a_lon, r.root_lat, min(x.b_lon) AS root_lon FROM roots r "
    "JOIN reach x ON x.borough = r.borough AND x.a_lat = r.a_lat AND x.a_lon = r.a_lon "
    "AND x.b_lat = r.root_lat GROUP BY ALL), "
    "members AS (SELECT x.borough, x.a_lat, x.a_lon, sum(d.n) AS hotspot_n FROM reach x JOIN dense d "
    "ON d.borough = x.borough AND d.lat_cell = x.b_lat AND d.lon_cell = x.b_lon GROUP BY ALL) "
    "SELECT d.borough, d.lat_cell, d.lon_cell, d.n, c.root_lat AS hotspot_lat_cell, "
    "c.root_lon AS hotspot_lon_cell, m.hotspot_n FROM dense d JOIN root_cells c ON c.borough = d.borough "
    "AND c.a_lat = d.lat_cell AND c.a_lon = d.lon_cell JOIN members m ON m.borough = d.borough "
    "AND m.a_lat = d.lat_cell AND m.a_lon = d.lon_cell")

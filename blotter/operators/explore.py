"""Complaint volume against outside series: temperature by month, poverty by borough and year.

The covariates are tiny dimension tables joined to aggregated counts on their keys (never by row
position). Correlation and regression are plain aggregate expressions; they return null instead
of failing when a series is constant or has fewer than two points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter import profile as P
from blotter.operators.relational import count_by

# Borough names as written in the poverty file stems, with the borough they stand for.
BOROUGH_STEMS = {
    "bronx": "BRONX",
    "brooklyn": "BROOKLYN",
    "manhattan": "MANHATTAN",
    "queens": "QUEENS",
    "statenisland": "STATEN ISLAND",
}


def borough_stem(borough: Column) -> Column:
    """A borough name in file-stem form: lower case without spaces."""
    return F.regexp_replace(F.lower(borough), " ", "")


def monthly_temperature_counts(by_month: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Complaints per calendar month beside that month's average temperature."""
    # Month numbers are unique in both inputs (at most 12 rows each): a bounded broadcast.
    joined = by_month.join(F.broadcast(temperatures), "month", "inner")
    name = F.date_format(F.make_date(F.lit(2000), F.col("month"), F.lit(1)), "MMMM")
    return joined.select(F.col("month").cast("int").alias("month"), name.alias("month_name"),
                         "temp_f", "n")


def borough_poverty_counts(by_borough_year: DataFrame, poverty: DataFrame) -> DataFrame:
    """Yearly complaints per borough beside the borough's poverty rate for the year."""
    stems = by_borough_year.withColumn("_stem", borough_stem(F.col("borough")))
    rates = (poverty.select(F.col("borough").alias("_stem"), "year", "poverty_rate")
             .dropDuplicates(["_stem", "year"]))
    return (stems.join(rates, ["_stem", "year"], "inner")
            .select("borough", "year", "poverty_rate", "n"))


def paired_series(comparison: str, counts: DataFrame, values: DataFrame) -> DataFrame:
    """Two series ``area, period, n`` and ``area, period, value`` paired where both have the period."""
    return (counts.join(values.dropDuplicates(["area", "period"]), ["area", "period"])
            .select(F.lit(comparison).alias("comparison"), "area", "period", "value", "n"))


def pearson(x: Column, y: Column) -> Column:
    """Sample Pearson correlation, null when there are under two points or a series is constant."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def temperature_correlation(pairs: DataFrame) -> DataFrame:
    return pairs.agg(pearson(F.col("temp_f"), F.col("n").cast("double")).alias("r"),
                     F.count(F.lit(1)).alias("n_points"))


def poverty_correlation(pairs: DataFrame) -> DataFrame:
    return (pairs.groupBy("borough")
            .agg(pearson(F.col("poverty_rate"), F.col("n").cast("double")).alias("r"),
                 F.count(F.lit(1)).alias("n_points")))


def temperature_regression(pairs: DataFrame) -> DataFrame:
    """Least-squares line n ≈ intercept + slope × temp_f."""
    x, y = F.col("temp_f"), F.col("n").cast("double")
    stats = pairs.agg(F.try_divide(F.covar_samp(x, y), F.var_samp(x)).alias("slope"),
                      F.avg(x).alias("mx"), F.avg(y).alias("my"),
                      F.count(F.lit(1)).alias("n_points"))
    return stats.select("slope", (F.col("my") - F.col("slope") * F.col("mx")).alias("intercept"),
                        "n_points")


def micro_degrees(c: Column) -> Column:
    """Degrees times one million, rounded half away from zero, as an integer."""
    return F.round(c * F.lit(1_000_000), 0).cast("bigint")


def point_density_grid(typed: DataFrame, cell_micro: int = 10_000) -> DataFrame:
    """Complaints per map cell per borough inside the city viewport (0.01° cells by default)."""
    (lat_lo, lat_hi), (lon_lo, lon_hi) = P.MAP_LATITUDE, P.MAP_LONGITUDE
    inside = typed.where(F.col("latitude").between(lat_lo, lat_hi)
                         & F.col("longitude").between(lon_lo, lon_hi))
    cells = inside.select(
        "borough",
        F.floor(micro_degrees(F.col("latitude")) / cell_micro).cast("bigint").alias("lat_cell"),
        F.floor(micro_degrees(F.col("longitude")) / cell_micro).cast("bigint").alias("lon_cell"))
    return count_by(cells, "borough", "lat_cell", "lon_cell")

"""Approximate summaries that stay cheap however large the cleaned table grows.

Distinct keys use HyperLogLog++ sketches merged across tasks (no shuffle of the keys themselves);
delay quantiles use Spark's mergeable quantile summaries. Premises shares are counted exactly:
premises types are few, so a map-side-combined count is smaller and more accurate than a sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.reports import report_delay_days, year_of_report

# Relative standard deviation of the distinct-count sketch (0.5%).
DISTINCT_RSD = 0.005
# Accuracy of the quantile summaries: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Share at or above which a premises type counts as a heavy hitter.
HEAVY_SHARE = 0.01


def approx_distinct_keys_by_year(typed: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Rows and approximate distinct complaint keys per report year."""
    return (typed.groupBy(year_of_report())
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("cmplnt_num", rsd).cast("double").alias("distinct_keys")))


def approx_report_delay_quantiles(typed: DataFrame,
                                  accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of reporting delay in days, per year."""
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    return (report_delay_days(typed).groupBy("year")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select(F.col("year").cast("int").alias("year"), "n",
                    *[F.col("q")[i].cast("bigint").alias(name)
                      for i, name in enumerate(["p50", "p90", "p99"])]))


def approx_top_premises(typed: DataFrame, min_share: float = HEAVY_SHARE) -> DataFrame:
    """Premises types holding at least ``min_share`` of the cleaned complaints, with their shares."""
    counts = typed.groupBy(F.col("premises")).agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n")).scalar()
    return (counts.select("premises", (F.col("n") / total).alias("share"))
            .where(F.col("share") >= min_share))

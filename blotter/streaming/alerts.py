"""Warnings of sudden rises, raised while deliveries come in.

A precinct's week raises one alert, at the line that brings its newly reported complaints to at least
five and to twice the weekly mean of the four weeks before. All that has to be remembered between batches
is a count per precinct and week. Each batch writes its alerts and the new counts to folders
named by its id, and reads the counts of the batch before it, so a batch that runs again after a
stop raises the same alerts and no others. Alerts are never withdrawn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.text import parse_date
from blotter.sources.tables import hadoop_files

LEAST = 5
WEEKS_BEFORE = 4
NEWEST_DAYS = 28
COUNT_SCHEMA = "precinct int, week_start date, n bigint, alerted boolean"
ALERT_SCHEMA = "precinct int, week_start date, line_no bigint, alerted_at timestamp, n bigint, previous bigint"


def _for_weeks(counts: DataFrame) -> DataFrame:
    """Each row once for its own week (``ago`` 0) and once for each later week that compares itself with it."""
    return (counts.withColumn("ago", F.explode(F.sequence(F.lit(0), F.lit(WEEKS_BEFORE))))
            .withColumn("week_start", F.date_add("week_start", F.col("ago") * 7)))


def surges(rows: DataFrame, counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The alerts that ``rows`` raise after ``counts``, and the counts with them.

    ``rows`` are kept delivered complaints; they count if they were reported at most 28 days before they
    arrived. Rows are taken in order of their line numbers.
    """
    reported = parse_date(F.col("rpt_dt"))
    recent = (rows.where(F.datediff(F.to_date("received_at"), reported).between(0, NEWEST_DAYS))
              .select(F.col("addr_pct_cd").try_cast("int").alias("precinct"), "line_no", "received_at",
                      F.date_trunc("week", reported).cast("date").alias("week_start")))
    week = ["precinct", "week_start"]
    so_far = Window.partitionBy(*week).orderBy("line_no")
    own, earlier = (F.sum(F.when(F.col("ago") == 0, 1).otherwise(0)).over(so_far),
                    F.sum(F.when(F.col("ago") > 0, 1).otherwise(0)).over(so_far))
    known = _for_weeks(counts).groupBy(*week).agg(
        F.sum(F.when(F.col("ago") == 0, F.col("n"))).alias("n_before"), F.sum(F.when(F.col("ago") > 0, F.col("n"))).alias("previous_before"),
        F.max(F.when(F.col("ago") == 0, F.col("alerted"))).alias("alerted"))
    reached = (_for_weeks(recent).withColumn("own", own).withColumn("earlier", earlier).where("ago = 0")
               .join(known, week, "left").where("alerted is not true")
               .withColumn("n", F.col("own") + F.coalesce("n_before", F.lit(0)))
               .withColumn("previous", F.col("earlier") + F.coalesce("previous_before", F.lit(0)))
               .where((F.col("n") >= LEAST) & (2 * F.col("n") >= F.col("previous"))))
    alerts = (reached.groupBy(*week).agg(F.min(F.struct("line_no", F.col("received_at").alias("alerted_at"), "n", "previous")).alias("first"))
              .select(*week, "first.*"))
    added = (counts.unionByName(recent.select(*week, F.lit(1).alias("n"), F.lit(False).alias("alerted")))
             .unionByName(alerts.select(*week, F.lit(0).alias("n"), F.lit(True).alias("alerted")))
             .groupBy(*week).agg(F.sum("n").alias("n"), F.max("alerted").alias("alerted")))
    return alerts, added


def raise_alerts(new_rows: DataFrame, batch_id: int, out: str, latest) -> None:
    """Write the alerts of one batch and the counts after it; ``latest`` finds earlier versions."""
    counts = latest(new_rows.sparkSession, f"{out}/weekly_counts", COUNT_SCHEMA, batch_id)
    alerts, added = surges(new_rows, counts)
    alerts.write.mode("overwrite").parquet(f"{out}/alerts/batch={batch_id}")
    added.write.mode("overwrite").parquet(f"{out}/weekly_counts/v={batch_id}")


def surge_alerts(spark: SparkSession, out: str) -> DataFrame:
    """All alerts raised so far; none if no line has been counted yet."""
    files, make = hadoop_files(spark, out)
    if not files.exists(make(f"{out}/alerts")):
        return spark.createDataFrame([], ALERT_SCHEMA)
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{out}/alerts").select(*[c.split()[0] for c in ALERT_SCHEMA.split(", ")])

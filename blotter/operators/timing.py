"""When and since when: hours in which offenses probably happened, lasting changes of level, and how many
blocks were hit in any span of months."""

from __future__ import annotations

import sys
from math import log

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.explore import micro_degrees
from blotter.operators.lookup import written

# Python workers receive this module's functions by value, so they run whether or not the
# package is installed where the workers start.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HOUR, WEEK = 3600, 7 * 24 * 3600
# Day 0 of Spark's calendar was a Thursday.
WEEKDAYS = ("Thursday", "Friday", "Saturday", "Sunday", "Monday", "Tuesday", "Wednesday")
LEAST_MONTHS = 12
# Bits of a sketch's size: 2**14 registers estimate within about 1%.
SKETCH_BITS = 14


def _seconds(date: str, time: str) -> Column:
    """Seconds from day 0; second 60 is the first of the next minute."""
    parts = [F.split(time, ":")[i].cast("bigint") for i in range(3)]
    return F.unix_date(date).cast("bigint") * 86400 + parts[0] * 3600 + parts[1] * 60 + parts[2]


def expected_offense_hours(typed: DataFrame) -> DataFrame:
    """Complaints per offense, weekday and hour, each spread over the time in which it may have happened.

    Only the place in the week matters, so equal spans are counted together, and a span's whole weeks
    give every hour the same share, however many years they make. Complaints without any date are left out.
    """
    start, end = _seconds("from_date", "from_time"), _seconds("to_date", "to_time")
    spans = (typed.select("offense_code", F.coalesce(start, end).alias("start"), F.coalesce(end - start, F.lit(0)).alias("length"))
             .where("start is not null")
             .select("offense_code", F.pmod("start", F.lit(WEEK)).alias("start"), F.greatest("length", F.lit(0)).alias("length"))
             .groupBy("offense_code", "start", "length").agg(F.count("*").alias("rows")))
    weeks = F.floor(F.col("length") / WEEK)
    rest = F.col("start") + F.col("length") - weeks * WEEK
    last = F.greatest(F.col("start"), rest - 1)
    hour = F.explode(F.sequence(F.floor(F.col("start") / HOUR), F.floor(last / HOUR)))
    overlap = F.least(F.col("end"), (F.col("hour") + 1) * HOUR) - F.greatest("start", F.col("hour") * HOUR)
    share = F.when(F.col("length") == 0, F.lit(1.0)).otherwise(overlap / F.col("length"))
    partly = (spans.withColumn("end", rest).withColumn("hour", hour)
              .select("offense_code", (F.col("hour") % 168).alias("hour"), (share * F.col("rows")).alias("n")))
    whole = (spans.where(F.col("length") >= WEEK).groupBy("offense_code")
             .agg(F.sum(weeks * HOUR / F.col("length") * F.col("rows")).alias("n"))
             .select("offense_code", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(167).cast("bigint"))).alias("hour"), "n"))
    weekday = F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS]), (F.floor(F.col("hour") / 24) + 1).cast("int"))
    return (partly.unionByName(whole).groupBy("offense_code", "hour").agg(F.sum("n").alias("n")).where("n > 0")
            .select("offense_code", weekday.alias("weekday"), (F.col("hour") % 24).cast("int").alias("hour"), "n"))


def split_levels(values: np.ndarray, least: int = LEAST_MONTHS) -> list[int]:
    """Where each level begins: the split with the least squared error plus a price for every change.

    The price is 3 v ln T for T values, v being half the mean squared step between neighbours. Ties go to
    fewer levels, then to earlier changes.
    """
    n = len(values)
    if n < 2 * least:
        return [0]
    price = 3 * log(n) * np.mean(np.diff(values) ** 2) / 2
    sums, squares = (np.concatenate([[0], np.cumsum(v)]) for v in (values - values.mean(), (values - values.mean()) ** 2))
    # Costs that differ by less than rounding are equal.
    unit = max(squares[-1], 1e-300) * 1e-10
    best: dict[int, tuple] = {0: (0, 0, [])}
    for end in range(least, n + 1):
        options = []
        for begin, (cost, levels, starts) in best.items():
            if end - begin >= least:
                error = squares[end] - squares[begin] - (sums[end] - sums[begin]) ** 2 / (end - begin)
                options.append((cost + round((error + (price if begin else 0)) / unit), levels + 1, [*starts, begin]))
        best[end] = min(options)
    return best[n][2]


def _levels(months: pd.DataFrame) -> pd.DataFrame:
    """The levels of one precinct; it has one row per month."""
    months = months.sort_values("month", ignore_index=True)
    starts = split_levels(months["share"].to_numpy())
    parts = [months.iloc[a:b] for a, b in zip(starts, [*starts[1:], len(months)])]
    return pd.DataFrame({"precinct": [p["precinct"].iloc[0] for p in parts], "from_month": [p["month"].iloc[0] for p in parts],
                         "to_month": [p["month"].iloc[-1] for p in parts], "n": [p["n"].sum() for p in parts],
                         "mean_share": [p["share"].mean() for p in parts]})


def level_changes(typed: DataFrame) -> DataFrame:
    """Each precinct's share of all complaints in levels that lasted at least a year.

    Complaints are counted per month first, so a precinct takes one row per month in one task.
    """
    counts = written(typed.groupBy("precinct", F.trunc("report_date", "month").alias("month")).agg(F.count("*").alias("n")))
    first, last = counts.agg(F.min("month"), F.max("month")).first()
    months = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 1 month")))
    totals = counts.groupBy("month").agg(F.sum("n").alias("total"))
    every = (counts.select("precinct").distinct().withColumn("month", months)
             .join(counts, ["precinct", "month"], "left").join(totals, "month", "left").fillna(0, ["n"])
             .withColumn("share", F.coalesce(F.col("n") / F.col("total"), F.lit(0.0))).drop("total"))
    return every.groupBy("precinct").applyInPandas(
        _levels, "precinct int, from_month date, to_month date, n bigint, mean_share double")


def monthly_block_sketches(typed: DataFrame) -> DataFrame:
    """One small summary per ``borough`` and ``month`` of the blocks of 0.001 degrees with a complaint."""
    block = F.struct(*[F.floor(micro_degrees(F.col(c)) / 1000) for c in ("latitude", "longitude")])
    return (typed.groupBy("borough", F.trunc("report_date", "month").alias("month"))
            .agg(F.hll_sketch_agg(F.xxhash64(block), F.lit(SKETCH_BITS)).alias("blocks")))


def blocks_hit(sketches: DataFrame) -> DataFrame:
    """Approximate distinct blocks per borough in every span of months, from the monthly summaries alone.

    Spans with the same first month are one running union over the months that follow.
    """
    first, last = sketches.agg(F.min("month"), F.max("month")).first()

    def months(start: Column, end: Column) -> Column:
        return F.sequence(start, end, F.expr("interval 1 month"))

    begin, end = F.lit(first).cast("date"), F.lit(last).cast("date")
    # A month without complaints adds nothing, but spans may begin or end with it.
    every = (sketches.select("borough").distinct().withColumn("month", F.explode(months(begin, end)))
             .join(sketches, ["borough", "month"], "left"))
    running = Window.partitionBy("borough", "first_month").orderBy("month")
    return (every.withColumn("first_month", F.explode(months(begin, F.col("month"))))
            .withColumn("blocks", F.hll_sketch_estimate(F.hll_union_agg("blocks").over(running)).cast("double"))
            .where("blocks > 0").select("borough", "first_month", F.col("month").alias("last_month"), "blocks"))

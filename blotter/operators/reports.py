"""Reports over the typed cleaned complaints: counts and rankings by time, place and offense.

Year, month and weekday come from the report date; only the daypart uses the time the offense
began. Every report takes the typed view (see ``cleaning.type_complaints``).
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter import profile as P
from blotter.functions.text import blank, hour_of
from blotter.operators.lookup import stored
from blotter.operators.relational import count_by, top_k, top_k_per_group



def year_of_report() -> F.Column:
    return F.year("report_date").alias("year")


def month_of_report() -> F.Column:
    return F.month("report_date").alias("month")


def count_by_year(typed: DataFrame) -> DataFrame:
    return count_by(typed, year_of_report())


def count_by_month(typed: DataFrame) -> DataFrame:
    return count_by(typed, month_of_report())


def count_by_weekday(typed: DataFrame) -> DataFrame:
    """Full English day names, with ``day_index`` 0 for Monday through 6 for Sunday."""
    counts = count_by(typed, F.weekday("report_date").alias("day_index"))
    return counts.select(
        F.date_format(F.date_add(F.lit("2024-01-01").cast("date"), F.col("day_index")), "EEEE")
        .alias("weekday"),
        F.col("day_index").cast("int").alias("day_index"), "n")


def daypart(hour) -> F.Column:
    out = F
    for name, lo, hi in P.DAYPARTS:
        out = out.when(hour.between(lo, hi), name)
    return out.otherwise(P.NIGHT)


def count_by_daypart(typed: DataFrame) -> DataFrame:
    """Part of day of the (repaired) start time: morning, afternoon, evening or night."""
    return count_by(typed, daypart(hour_of(F.col("from_time"))).alias("daypart"))




def count_by_status(typed: DataFrame) -> DataFrame:
    return count_by(typed, "status")


def count_by_law_category(typed: DataFrame) -> DataFrame:
    return count_by(typed, "law_category")


def count_by_borough(typed: DataFrame) -> DataFrame:
    return count_by(typed, "borough")


def count_by_location(typed: DataFrame) -> DataFrame:
    return count_by(typed, "location")


def summary_counts(typed: DataFrame) -> DataFrame:
    """Status, law category, borough and location counts from one scan, as a long table.

    Records are counted by all four dimensions together first; only those few counts are then
    laid out per dimension.
    """
    dims = ["status", "law_category", "borough", "location"]
    cells = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dims])
    return (count_by(typed, *dims).select("n", F.inline(cells)).groupBy("dimension", "value")
            .agg(F.sum("n").alias("n")))


def count_by_borough_year(typed: DataFrame) -> DataFrame:
    return count_by(typed, "borough", year_of_report())


def count_by_borough_month(typed: DataFrame) -> DataFrame:
    return count_by(typed, "borough", month_of_report())


def count_by_borough_law(typed: DataFrame) -> DataFrame:
    return count_by(typed, "borough", "law_category")


def count_by_borough_law_year(typed: DataFrame) -> DataFrame:
    return count_by(typed, "borough", "law_category", year_of_report())


def count_by_law_year(typed: DataFrame) -> DataFrame:
    return count_by(typed, "law_category", year_of_report())


def precinct_year_counts(typed: DataFrame) -> DataFrame:
    return count_by(typed, "borough", "precinct", year_of_report())


def borough_law_year_cube(typed: DataFrame) -> DataFrame:
    """Counts for every subset of (borough, law category, year), subtotals as nulls.

    The subtotals add up the counts per borough, law category and year, not the records.
    """
    return count_by_borough_law_year(typed).cube("borough", "law_category", "year").agg(F.sum("n").alias("n"))


def year_change(counts: DataFrame, *places: str) -> DataFrame:
    """Yearly ``counts`` per ``places`` with the count of the calendar year before and the change.

    A year without a row leaves the next one's ``prev_n`` null, even if an earlier year has one.
    """
    before = F.lag(F.struct("year", "n")).over(Window.partitionBy(*places).orderBy("year"))
    prev = F.when(F.col("before.year") == F.col("year") - 1, F.col("before.n"))
    return (counts.withColumn("before", before)
            .select(*places, "year", "n", prev.alias("prev_n"), ((F.col("n") - prev) / prev).alias("change")))


def borough_year_change(by_borough_year: DataFrame) -> DataFrame:
    """Year-over-year change per borough."""
    return year_change(by_borough_year, "borough")


def precinct_year_change(typed: DataFrame) -> DataFrame:
    """Year-over-year change in complaints per precinct."""
    return year_change(precinct_year_counts(typed), "borough", "precinct")


def offense_share_by_borough(typed: DataFrame) -> DataFrame:
    """Each offense's share of its borough's complaints per report year."""
    whole = F.sum("n").over(Window.partitionBy("borough", "year"))
    return (count_by(typed, "borough", year_of_report(), "offense")
            .withColumn("share", F.col("n") / whole))


def period_comparison_report(typed: DataFrame) -> DataFrame:
    """The last 28 days and the year to date against a year earlier, per precinct and offense.

    The periods end on the latest report date, and on the same day a year earlier (28 February
    for 29 February). Complaints are counted per day first, and all periods are sums of those.
    """
    daily = stored(count_by(typed, "borough", "precinct", "offense", "report_date"))
    last = daily.agg(F.max("report_date")).first()[0]
    if last is None:
        last = date(1970, 1, 1)
    prior = last.replace(year=last.year - 1, day=28 if (last.month, last.day) == (2, 29) else last.day)
    periods = {"n_28": (last - timedelta(27), last), "prev_28": (prior - timedelta(27), prior),
               "n_ytd": (date(last.year, 1, 1), last), "prev_ytd": (date(prior.year, 1, 1), prior)}
    inside = {name: F.col("report_date").between(F.lit(a), F.lit(b)) for name, (a, b) in periods.items()}
    counts = (daily.where(reduce(or_, inside.values())).groupBy("borough", "precinct", "offense")
              .agg(*[F.sum(F.when(own, F.col("n")).otherwise(0)).alias(name) for name, own in inside.items()]))

    def change(now: str, before: str) -> F.Column:
        return F.when(F.col(before) > 0, (F.col(now) - F.col(before)) / F.col(before))

    return counts.select("borough", "precinct", "offense", "n_28", "prev_28", change("n_28", "prev_28").alias("change_28"),
                         "n_ytd", "prev_ytd", change("n_ytd", "prev_ytd").alias("change_ytd"))


def count_by_housing_development(typed: DataFrame, housing_names: DataFrame) -> DataFrame:
    """Complaints per listed housing development, names compared upper-cased, untrimmed."""
    listed = housing_names.select(F.col("name").alias("housing"))
    keyed = typed.where(~blank(F.col("housing"))).select(F.upper("housing").alias("housing"))
    counts = count_by(keyed, "housing")
    # The aggregated counts are joined, not the records: at most one row per name each side.
    return counts.join(listed, "housing", "left_semi")


def report_delay_days(typed: DataFrame) -> DataFrame:
    """Typed rows with a start date, with ``delay`` = report date minus start date in days."""
    return (typed.where(F.col("from_date").isNotNull() & F.col("report_date").isNotNull())
            .select(year_of_report(), F.datediff("report_date", "from_date").alias("delay")))


def report_delay_buckets(typed: DataFrame) -> DataFrame:
    d = F.col("delay")
    bucket = (F.when(d < 0, "negative").when(d == 0, "same day").when(d == 1, "next day")
              .when(d <= 30, "within month").when(d <= 365, "within year")
              .otherwise("over a year"))
    return count_by(report_delay_days(typed), "year", bucket.alias("bucket"))


# Rankings ------------------------------------------------------------------------------------


def top_jurisdictions(typed: DataFrame, k: int = 5) -> DataFrame:
    return top_k(count_by(typed, "jurisdiction"), "jurisdiction", k)


def top_location_premises(typed: DataFrame, k: int = 10) -> DataFrame:
    return top_k(count_by(typed, "location", "premises"), ["location", "premises"], k)


def named_parks(typed: DataFrame) -> DataFrame:
    return typed.where(~blank(F.col("park")))


def top_parks(typed: DataFrame, k: int = 10) -> DataFrame:
    return top_k(count_by(named_parks(typed), "park"), "park", k)


def bottom_parks(typed: DataFrame, k: int = 10) -> DataFrame:
    return top_k(count_by(named_parks(typed), "park"), "park", k, descending=False)


def top_precincts_per_borough(typed: DataFrame, k: int = 5) -> DataFrame:
    return top_k_per_group(count_by(typed, "borough", "precinct"), "borough", "precinct", k)


def top_jurisdictions_per_borough(typed: DataFrame, k: int = 5) -> DataFrame:
    return top_k_per_group(count_by(typed, "borough", "jurisdiction"), "borough",
                           "jurisdiction", k)


def top_jurisdictions_per_law(typed: DataFrame, k: int = 5) -> DataFrame:
    return top_k_per_group(count_by(typed, "law_category", "jurisdiction"), "law_category",
                           "jurisdiction", k)


def top_parks_per_borough(typed: DataFrame, k: int = 5) -> DataFrame:
    return top_k_per_group(count_by(named_parks(typed), "borough", "park"), "borough", "park", k)


def bottom_parks_per_borough(typed: DataFrame, k: int = 5) -> DataFrame:
    return top_k_per_group(count_by(named_parks(typed), "borough", "park"), "borough", "park", k,
                           descending=False)


def top_offenses_by_year(typed: DataFrame, k: int = 5) -> DataFrame:
    """Yearly counts of the k offenses most common over all years."""
    yearly = count_by(typed, "offense", year_of_report())
    totals = yearly.groupBy("offense").agg(F.sum("n").cast("bigint").alias("n"))
    leaders = top_k(totals, "offense", k).select(F.col("rank").alias("offense_rank"), "offense")
    # At most k leaders: a bounded broadcast.
    return (yearly.join(F.broadcast(leaders), "offense", "inner")
            .select("offense_rank", "offense", "year", "n"))


def borough_points(typed: DataFrame) -> DataFrame:
    """Every cleaned location as numbers, per borough; repeated points kept."""
    return typed.select("borough", "latitude", "longitude")



"""End-to-end runs that write the outputs of the cleaning, checking and reporting jobs.

``run_cleaning`` judges every record and writes the judged records once as Parquet. From there come
the per-cell audit (tab-separated, one folder per column and outcome), the data-quality statistics,
the frequencies of invalid times, the quarantine of rejected records and the cleaned table, both as
gzipped CSV for delivery and as Parquet for the reports. ``run_reports`` types the cleaned table once and
writes every report. Each output is replaced on a rerun, so a run stopped half way and started
again leaves the same files as one clean run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import approx as A
from blotter.operators import checks as C
from blotter.operators import cleaning as K
from blotter.operators import explore as E
from blotter.operators import quality as Q
from blotter.operators import reports as R
from blotter.operators.lookup import work_folder, written
from blotter.operators.upsert import latest_updates, merge_picked, restated_counts
from blotter.plans import reference_sql as S
from blotter.plans.inputs import cleaned, lookups_for, records
from blotter.plans.reports import COUNT_BY_BOROUGH_YEAR_SQL
from blotter.plans.streams import UPSERT_DELIVERED_COMPLAINTS_SQL
from blotter.schema import COLUMNS
from blotter.sources import sinks
from blotter.sources.tables import (
    read_housing_list, read_poverty_rates, read_precincts, read_temperatures, table_files,
)
from blotter.streaming.deliveries import cleaned_deliveries, run_to_completion


def run_cleaning(spark: SparkSession, data_dir: str, out_dir: str, raw_csv: str | None = None,
                 line_breaks: bool = True) -> dict:
    """Judge, audit and clean the complaint records into ``out_dir``.

    The records come from ``data_dir``, or from the CSV export ``raw_csv`` if given; the lookup lists
    always come from ``data_dir``. Say so if the export has no ``line_breaks`` within values: one large
    file is then read by many tasks.
    """
    recs = sinks.scan_complaints_csv(spark, raw_csv, line_breaks) if raw_csv else records(spark, data_dir)
    judged = written(C.judge(recs, lookups_for(spark, data_dir, recs), COLUMNS))
    for column in COLUMNS:
        sinks.sink_column_audit_tsv(Q.column_audit(judged, [column]), column, f"{out_dir}/audit")
    values, n_records = Q.invalid_values_and_records(judged)
    counts = Q.counts_from_invalid(n_records, values)
    table = {"header": "true", "sep": "\t", **sinks.UNTRIMMED}
    for name, report in (("statistics", Q.quality_report(counts, Q.top_invalid_values(values))),
                         ("invalid_times", values.where(F.col("column_name").isin(C.TIME_COLUMNS)))):
        report.repartition(1).write.mode("overwrite").options(**table).csv(f"{out_dir}/{name}")
    Q.key_status_counts(judged.select(F.col("cmplnt_num__reason").alias("reason"))).write.mode(
        "overwrite").options(header="true").csv(f"{out_dir}/key_statistics")
    sinks.sink_split(C.classify_date_span(judged), "span", f"{out_dir}/date_spans")
    failed = F.array_compact(F.array(*[F.when(~ok, F.lit(n)) for n, ok in K.gate_checks()]))
    (judged.where(~K.kept()).select("cmplnt_num", failed.alias("failed"),
                                    F.array(*[F.col(c) for c in COLUMNS]).alias("raw_values"))
     .write.mode("overwrite").parquet(f"{out_dir}/quarantine"))
    judged.where(K.kept()).select(*K.cleaned_values()).write.mode("overwrite").parquet(f"{out_dir}/cleaned_table")
    sinks.sink_clean_csv(spark.read.parquet(f"{out_dir}/cleaned_table"), f"{out_dir}/cleaned", compression="gzip")
    return {name: f"{out_dir}/{name}" for name in ("audit", "statistics", "invalid_times", "quarantine", "cleaned",
                                                   "cleaned_table")}


def run_column_check(spark: SparkSession, data_dir: str, column: str, out_dir: str) -> None:
    """One column's check: valid and invalid values in separate folders, plus its statistics."""
    recs = records(spark, data_dir)
    judged = written(C.judge(recs, lookups_for(spark, data_dir, recs), [column]))
    checked = judged.select("cmplnt_num", F.col(column).alias("value"),
                            F.col(C.reason_column(column)).alias("reason"),
                            F.when(F.col(C.reason_column(column)) == "VALID", "valid")
                            .otherwise("invalid").alias("outcome"))
    sinks.sink_split(checked, "outcome", f"{out_dir}/{column}")
    stats = Q.quality_report(Q.validity_counts(judged, [column]),
                             Q.top_invalid_values(Q.invalid_value_counts(judged, [column])))
    stats.repartition(1).write.mode("overwrite").options(header="true", sep="\t").csv(
        f"{out_dir}/{column}_statistics")


# Reports written as one file, with the columns that order its rows; the others go by group.
PLAIN_REPORTS = {
    R.count_by_year: ["year"], R.count_by_month: ["month"], R.count_by_weekday: ["day_index"],
    R.count_by_daypart: ["daypart"], R.count_by_status: ["status"], R.count_by_law_category: ["law_category"],
    R.count_by_borough: ["borough"], R.count_by_location: ["location"], R.summary_counts: ["dimension", "value"], R.report_delay_buckets: ["year", "bucket"],
    R.borough_law_year_cube: ["borough", "law_category", "year"], R.precinct_year_change: ["borough", "precinct", "year"],
    R.top_jurisdictions: ["rank"], R.top_location_premises: ["rank"], R.top_parks: ["rank"], R.bottom_parks: ["rank"],
    R.period_comparison_report: ["borough", "precinct", "offense"], E.point_density_grid: None,
    A.approx_top_premises: None, A.approx_report_delay_quantiles: ["year"], A.approx_distinct_keys_by_year: ["year"],
}
GROUPED_REPORTS = {
    R.count_by_borough_year: ("borough", ["year"]), R.count_by_borough_month: ("borough", ["month"]),
    R.count_by_borough_law: ("borough", ["law_category"]), R.count_by_borough_law_year: ("borough", ["law_category", "year"]),
    R.count_by_law_year: ("law_category", ["year"]), R.precinct_year_counts: ("borough", ["precinct", "year"]),
    R.offense_share_by_borough: ("borough", ["year", "offense"]), R.top_precincts_per_borough: ("borough", ["rank"]),
    R.top_jurisdictions_per_borough: ("borough", ["rank"]), R.top_jurisdictions_per_law: ("law_category", ["rank"]),
    R.top_parks_per_borough: ("borough", ["rank"]), R.bottom_parks_per_borough: ("borough", ["rank"]),
}


def run_reports(spark: SparkSession, data_dir: str, cleaned_table: str, out_dir: str) -> None:
    """Type the cleaned table once and write every report into ``out_dir``."""
    typed_path = f"{out_dir}/typed"
    (K.type_complaints(spark.read.parquet(cleaned_table)).withColumn("report_year", F.year("report_date"))
     .hint("rebalance", "report_year").write.mode("overwrite").partitionBy("report_year").parquet(typed_path))
    typed = spark.read.parquet(typed_path).drop("report_year")
    for report, order in PLAIN_REPORTS.items():
        sinks.sink_report_csv(report(typed), f"{out_dir}/{report.__name__}", order)
    for report, (group, order) in GROUPED_REPORTS.items():
        sinks.sink_per_group(report(typed), group, f"{out_dir}/{report.__name__}", order_by=order)
    # Offense names can't all be folder names; the rank tells them apart.
    offenses = R.top_offenses_by_year(typed).select(F.col("offense_rank").cast("string").alias("rank"), "year", "n")
    sinks.sink_per_group(offenses, "rank", f"{out_dir}/top_offenses_by_year", order_by=["year"])
    sinks.sink_per_group(R.borough_points(typed), "borough", f"{out_dir}/borough_points", fmt="parquet")
    yearly = R.count_by_borough_year(typed)
    housing = R.count_by_housing_development(typed, C.housing_names(read_housing_list(spark, data_dir)))
    monthly = E.monthly_temperature_counts(R.count_by_month(typed), read_temperatures(spark, data_dir))
    poverty = E.borough_poverty_counts(yearly, read_poverty_rates(spark, data_dir))
    for name, report, order in (
            ("borough_year_change", R.borough_year_change(yearly), ["borough", "year"]),
            ("count_by_housing_development", housing, ["housing"]),
            ("monthly_temperature_counts", monthly, ["month"]), ("borough_poverty_counts", poverty, ["borough", "year"]),
            ("temperature_correlation", E.temperature_correlation(monthly), None),
            ("temperature_regression", E.temperature_regression(monthly), None),
            ("poverty_correlation", E.poverty_correlation(poverty), None)):
        sinks.sink_report_csv(report, f"{out_dir}/{name}", order)


def stack_counts(reports: dict[str, DataFrame]) -> DataFrame:
    """All count reports in one table: ``report``, its other columns as text in ``labels``, and ``n``."""
    stacked = [df.select(F.lit(name).alias("report"),
                         F.array(*[F.col(c).cast("string") for c in df.columns if c != "n"]).alias("labels"), "n")
               for name, df in reports.items()]
    return reduce(DataFrame.unionByName, stacked)


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every report over the cleaned complaints and return all counts and rankings stacked.

    The files go to a new folder that lasts as long as the session.
    """
    folder = work_folder(spark, "reports")
    cleaned(spark, data_dir).write.parquet(f"{folder}/cleaned_table")
    run_reports(spark, data_dir, f"{folder}/cleaned_table", f"{folder}/reports")
    typed = spark.read.parquet(f"{folder}/reports/typed").drop("report_year")
    counts = {r.__name__: r(typed) for r in [*PLAIN_REPORTS, *GROUPED_REPORTS, R.top_offenses_by_year]
              if r.__name__.startswith(("count_by_", "top_", "bottom_"))
              or r in (R.precinct_year_counts, R.report_delay_buckets, R.borough_law_year_cube)}
    names = C.housing_names(read_housing_list(spark, data_dir))
    return stack_counts(counts | {"count_by_housing_development": R.count_by_housing_development(typed, names)})


def run_deliveries(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Take in new delivered lines, merge them into the cleaned table of ``out_dir`` and restate the counts.

    The yearly borough counts before and after go to ``restated_counts/v=N``, where N counts the merges.
    They are written before the table is replaced, so a run that was stopped and started again
    compares the same two tables. Returns the folder of the restated counts.
    """
    table = f"{out_dir}/cleaned_table"
    sinks.settle_table(spark, table)
    taken = run_to_completion(spark, *table_files(spark, data_dir, "complaint_lines"), records(spark, data_dir),
                              read_precincts(spark, data_dir), out=f"{out_dir}/deliveries", with_counts=False)
    base = spark.read.parquet(table)
    picked = written(latest_updates(cleaned_deliveries(spark, taken)))
    report = f"{out_dir}/restated_counts/v={sinks.earlier_tables(spark, table)}"
    restated_counts(base, picked).write.mode("overwrite").parquet(report)
    sinks.replace_table(merge_picked(base, picked), table)
    return report


def refresh_after_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all deliveries into a newly cleaned table; complaints per borough and year before and after."""
    folder = work_folder(spark, "refresh")
    cleaned(spark, data_dir).write.parquet(f"{folder}/cleaned_table")
    return spark.read.parquet(run_deliveries(spark, data_dir, folder))


# The jobs this module offers.
JOBS = [
    "publish_reports",
    "refresh_after_delivery",
]


# Reference SQL (DuckDB): both tables counted in full.

REFRESH_AFTER_DELIVERY_SQL = (
    f"WITH merged AS ({UPSERT_DELIVERED_COMPLAINTS_SQL}), old AS ({COUNT_BY_BOROUGH_YEAR_SQL}), new AS (SELECT boro_nm AS borough, "
    f"year({S.parse_date('rpt_dt')}) AS year, count(*) AS n FROM merged GROUP BY ALL) SELECT borough, CAST(year AS INTEGER) AS year, "
    "coalesce(old.n, 0) AS n_before, coalesce(new.n, 0) AS n_after, coalesce(new.n, 0) - coalesce(old.n, 0) AS change "
    "FROM old FULL JOIN new USING (borough, year)")

"""The end-to-end runs write every output, and a rerun leaves the same rows."""

from __future__ import annotations

import os

from blotter.plans import inputs
from blotter.plans.runs import run_cleaning, run_reports
from blotter.sources import sinks


def test_cleaning_run_writes_audit_statistics_quarantine_and_cleaned_csv(spark, tiny, tmp_path):
    out = str(tmp_path / "out")
    paths = run_cleaning(spark, tiny, out)
    recs = inputs.records(spark, tiny)
    cleaned = sinks.scan_complaints_csv(spark, paths["cleaned"])
    assert sorted(cleaned.collect()) == sorted(inputs.cleaned(spark, tiny).collect())
    assert cleaned.count() + spark.read.parquet(paths["quarantine"]).count() == recs.count()
    audit = sinks.scan_audit_tsv(spark, paths["audit"])
    assert audit.count() == 24 * recs.count()
    assert {d for d in os.listdir(paths["audit"]) if d.startswith("column_name=")} == {
        f"column_name={c}" for c in (r.column_name for r in audit.select("column_name").distinct().collect())}
    stats = spark.read.options(header="true", sep="\t").csv(paths["statistics"])
    assert stats.where("metric = 'VALID COUNT'").count() == 24
    first = sorted(cleaned.collect())
    run_cleaning(spark, tiny, out)
    assert sorted(sinks.scan_complaints_csv(spark, paths["cleaned"]).collect()) == first


def test_report_run_writes_one_output_per_group(spark, tiny, tmp_path):
    out = str(tmp_path / "out")
    run_cleaning(spark, tiny, out)
    run_reports(spark, tiny, f"{out}/cleaned_table", f"{out}/reports")
    groups = sorted(d for d in os.listdir(f"{out}/reports/top_parks_per_borough") if d.startswith("group="))
    assert groups and all(g == g.lower() and " " not in g for g in groups)
    by_year = spark.read.csv(f"{out}/reports/count_by_year").collect()
    assert len(by_year) == inputs.typed(spark, tiny).select("report_date").distinct() \
        .selectExpr("year(report_date)").distinct().count()
    assert len(by_year[0]) == 2
    typed = spark.read.parquet(f"{out}/reports/typed")
    assert "report_year" in typed.columns and typed.count() == inputs.typed(spark, tiny).count()

"""Reports, audits and merges on a few hand-made records, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from blotter.operators import cleaning as K
from blotter.operators import quality as Q
from blotter.operators import reports as R
from blotter.operators.explore import point_density_grid
from blotter.operators.models import law_category_model_metrics, predict_law_category
from blotter.operators.spatial import hotspot_clusters
from blotter.operators.upsert import upsert_latest
from blotter.plans import catalog
from blotter.schema import COLUMNS
from blotter.sources import sinks
from records import precinct_list, record, table


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def typed(spark):
    made = [record(), record(rpt_dt="03/15/2013"), record(rpt_dt="03/15/2013", boro_nm="BRONX", addr_pct_cd="40"),
            record(rpt_dt="01/02/2015", law_cat_cd="VIOLATION", juris_desc="AGENCY 1"),
            record(rpt_dt="12/20/2014", loc_of_occur_desc="OUTSIDE", crm_atpt_cptd_cd="ATTEMPTED")]
    return K.type_complaints(table(spark, made)).cache()


def test_summary_counts(typed):
    assert rows(R.summary_counts(typed)) == sorted([
        ("status", "COMPLETED", 4), ("status", "ATTEMPTED", 1), ("law_category", "FELONY", 4),
        ("law_category", "VIOLATION", 1), ("borough", "QUEENS", 4), ("borough", "BRONX", 1),
        ("location", "INSIDE", 4), ("location", "OUTSIDE", 1)], key=str)


def test_cube_holds_every_subtotal(typed):
    cube = {r[:3]: r[3] for r in rows(R.borough_law_year_cube(typed))}
    assert cube[None, None, None] == 5
    assert cube["QUEENS", None, None] == 4 and cube[None, "VIOLATION", None] == 1 and cube[None, None, 2013] == 2
    assert cube["QUEENS", "FELONY", 2012] == 1
    # Each of the eight ways to leave dimensions out adds up to all records.
    assert sum(cube.values()) == 8 * 5


def test_year_change_needs_the_year_before(typed):
    counts = typed.sparkSession.createDataFrame([("X", 2006, 4), ("X", 2007, 5), ("X", 2009, 2)], "borough string, year int, n bigint")
    assert rows(R.borough_year_change(counts)) == [
        ("X", 2006, 4, None, None), ("X", 2007, 5, 4, 0.25), ("X", 2009, 2, None, None)]


def test_period_comparison(typed):
    found = {tuple(r[:3]): tuple(r[3:]) for r in R.period_comparison_report(typed).collect()}
    # The latest date is 2 January 2015; 20 December 2014 lies in its 28 days but not in its year.
    assert found == {("QUEENS", 104, "OFFENSE A"): (2, 0, None, 1, 0, None)}


def test_offense_shares(typed):
    shares = rows(R.offense_share_by_borough(typed))
    assert all(r[4] == 1.0 for r in shares) and sum(r[3] for r in shares) == 5


def test_rankings_delay_and_grid(typed):
    assert rows(R.top_jurisdictions(typed)) == [(1, "AGENCY 4", 4), (2, "AGENCY 1", 1)]
    assert rows(R.top_location_premises(typed)) == [(1, "INSIDE", "PREMISES 2", 4), (2, "OUTSIDE", "PREMISES 2", 1)]
    assert ("next day", 1) in [r[1:] for r in rows(R.report_delay_buckets(typed)) if r[0] == 2012]
    assert sum(r["n"] for r in point_density_grid(typed).collect()) == 5


def test_repeated_keys_and_versions(spark):
    recs = table(spark, [record(), record(), record(boro_nm="X"), record(cmplnt_num="2"), record(cmplnt_num=" "), record(cmplnt_num=" ")])
    assert rows(Q.duplicate_complaint_keys(recs)) == [("500000001", 3, 2)]


def test_gate_losses(spark):
    rejected = spark.createDataFrame([(["rpt_dt"],), (["rpt_dt", "boro_nm"],)], "failed array<string>")
    found = {r[0]: r[1:] for r in rows(Q.losses_by_gate(rejected))}
    assert len(found) == 20 and found["rpt_dt"] == (2, 1) and found["boro_nm"] == (1, 0) and found["lat_lon"] == (0, 0)


def test_latest_arrival_then_larger_line_wins(spark):
    base = table(spark, [record(boro_nm="OLD"), record(cmplnt_num="2")])
    early, late = dt.datetime(2016, 1, 1), dt.datetime(2016, 1, 2)
    made = [(9, early, "FIRST"), (3, late, "SECOND"), (4, late, "THIRD")]
    updates = None
    for line, time, name in made:
        one = table(spark, [record(boro_nm=name)]).withColumn("line_no", F.lit(line)).withColumn("received_at", F.lit(time))
        updates = one if updates is None else updates.unionByName(one)
    merged = {r.cmplnt_num: r.boro_nm for r in upsert_latest(base, updates).collect()}
    assert merged == {"500000001": "THIRD", "2": "QUEENS"}


def test_clusters_hold_every_point(typed):
    far = typed.withColumn("latitude", F.lit(10.0))  # Outside any map of the city.
    assert sum(r.n for r in hotspot_clusters(typed.unionByName(far), k=2).collect()) == 10


def test_classifier_learns_what_decides_the_category(spark):
    kinds = ["FELONY", "MISDEMEANOR", "VIOLATION"]
    made = [(kinds[i % 3], 2010 + i % 7, f"place {i % 3}" if i % 20 else None, "INSIDE", "BRONX", i % 5, i % 24, 1 + i % 12)
            for i in range(700)]
    incidents = spark.createDataFrame(made, "law_category string, year int, premises string, location string, "
                                            "borough string, precinct int, hour int, month int")
    found = law_category_model_metrics(incidents).collect()
    assert sum(r.n_actual for r in found) == sum(r.n_predicted for r in found) == 100
    assert min(r.precision for r in found) > 0.85 and min(r.recall for r in found) > 0.85
    unseen = predict_law_category(incidents.where("premises = 'place 0'"), incidents, ["premises", "location"])
    assert unseen.count() == 700


def test_line_breaks_survive_every_file(spark, tmp_path):
    made = table(spark, [record(parks_nm='line\nbreak, "quoted" \\ and  spaces '), record(cmplnt_num="2", parks_nm="")])
    sinks.sink_clean_csv(made, str(tmp_path / "csv"))
    assert rows(sinks.scan_complaints_csv(spark, str(tmp_path / "csv"))) == rows(made.select(*COLUMNS))
    audit = made.select("cmplnt_num", F.col("parks_nm").alias("value"), F.lit("VALID").alias("reason"),
                        F.lit("parks_nm").alias("column_name"), F.lit("valid").alias("outcome"))
    sinks.sink_audit_tsv(audit, str(tmp_path / "tsv"))
    assert rows(sinks.scan_audit_tsv(spark, str(tmp_path / "tsv"))) == rows(audit)


def test_csv_export_cleans_like_the_table(spark):
    made = table(spark, [record(parks_nm="a\nb"), record(cmplnt_num="2"), record(cmplnt_num="3", boro_nm="?")])
    lookups = K.cleaning_lookups(made, precinct_list(spark))
    assert {r.cmplnt_num for r in K.clean_complaints(made, lookups).collect()} == {"500000001", "2"}


COLUMN_LISTS = {
    "repair_offense_descriptions": "cmplnt_num ky_cd description", "repair_detail_descriptions": "cmplnt_num pd_cd description",
    "duplicate_complaint_keys": "cmplnt_num n_rows n_versions", "borough_year_change": "borough year n prev_n change",
    "precinct_year_change": "borough precinct year n prev_n change", "summary_counts": "dimension value n",
    "borough_law_year_cube": "borough law_category year n", "quality_report": "column_name metric value reason n",
    "validity_counts": "column_name n_valid n_invalid", "offense_share_by_borough": "borough year offense n share",
    "cleaning_losses_by_gate": "gate failed failed_alone", "rejected_complaints": "cmplnt_num failed raw_values",
    "top_offenses_by_year": "offense_rank offense year n", "clean_complaints": " ".join(COLUMNS),
    "invalid_value_counts": "column_name value reason n", "count_by_weekday": "weekday day_index n",
    "law_category_model_metrics": "law_category n_actual n_predicted n_correct precision recall",
}


@pytest.mark.parametrize("name", sorted(COLUMN_LISTS))
def test_columns_in_order(spark, tiny, name):
    assert catalog.jobs()[name](spark, tiny).columns == COLUMN_LISTS[name].split()

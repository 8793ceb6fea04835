"""Multi-row cases of the dictionaries, the cleaning gates, the statistics and the reports."""

from __future__ import annotations

from pyspark.sql import functions as F

from blotter.operators import checks as C
from blotter.operators import cleaning as K
from blotter.operators import dictionary as D
from blotter.operators import explore as E
from blotter.operators import quality as Q
from blotter.operators import reports as R
from blotter.schema import COLUMNS
from blotter.sources.tables import complaint_records
from records import precinct_list, record, table


def _lookups(spark, recs):
    return C.Lookups(precincts=precinct_list(spark), housing=C.housing_names(
        spark.createDataFrame([("Elm Houses",)], "name string")),
        offense_dictionary=D.offense_code_dictionary(recs),
        detail_dictionary=D.detail_code_dictionary(recs))


def _clean(spark, rows):
    recs = complaint_records(table(spark, rows))
    return K.clean_complaints(recs, K.cleaning_lookups(recs, precinct_list(spark)))


def test_majority_description_repairs_every_record(spark):
    descs = ["A", "A", "B", "", " ", ""]
    recs = complaint_records(table(spark, [record(cmplnt_num=str(i), ofns_desc=d)
                                           for i, d in enumerate(descs)]))
    entries = D.offense_code_dictionary(recs).collect()
    assert [(r.code, r.description, r.n) for r in entries] == [("104", "A", 2)]
    repaired = D.repair_descriptions(recs, "ky_cd", D.offense_code_dictionary(recs)).collect()
    assert sorted(r.description for r in repaired) == ["A"] * 6
    assert sorted(r.ofns_desc for r in _clean(spark, [record(cmplnt_num=str(i), ofns_desc=d)
                                                       for i, d in enumerate(descs)]).collect()) == ["A"] * 6


def test_dictionary_tie_goes_to_smallest_text(spark):
    recs = complaint_records(table(spark, [record(ofns_desc="B"), record(ofns_desc="A"),
                                           record(ofns_desc="a")]))
    assert D.offense_code_dictionary(recs).collect()[0].description == "A"


def test_orphan_code_is_reported_and_dropped(spark):
    rows = [record(cmplnt_num="1", ky_cd="105", ofns_desc=""), record(cmplnt_num="2")]
    recs = complaint_records(table(spark, rows))
    judged = C.judge(recs, _lookups(spark, recs), ["ofns_desc"])
    reasons = {r.cmplnt_num: r.ofns_desc__reason for r in judged.collect()}
    assert reasons == {"1": "EMPTY VALUE", "2": "VALID"}
    assert [r.cmplnt_num for r in _clean(spark, rows).collect()] == ["2"]
    rejected = K.rejected_complaints(recs, _lookups(spark, recs)).collect()
    assert [(r.cmplnt_num, r.failed) for r in rejected] == [("1", ["ofns_dictionary"])]


def test_weak_start_date_is_kept_and_missing_end_time_drops(spark):
    rows = [record(cmplnt_num="1", cmplnt_fr_dt="12/31/1015"),
            record(cmplnt_num="2", cmplnt_to_dt="", cmplnt_to_tm=""),
            record(cmplnt_num="3", cmplnt_fr_dt="", cmplnt_to_dt="")]
    recs = complaint_records(table(spark, rows))
    dates = {(r.cmplnt_num, r.column_name): r.reason
             for r in C.check_columns_long(recs, C.DATE_COLUMNS).collect()}
    assert dates[("1", "cmplnt_fr_dt")] == "INVALID"
    spans = {r.cmplnt_num: r.span for r in C.classify_date_span(recs).collect()}
    assert spans == {"1": "RANGE", "2": "EXACT", "3": "INVALID"}
    assert [r.cmplnt_num for r in _clean(spark, rows).collect()] == ["1"]
    failed = {r.cmplnt_num: r.failed for r in
              K.rejected_complaints(recs, _lookups(spark, recs)).collect()}
    assert failed == {"2": ["cmplnt_to_tm"], "3": ["dates_blank"]}


def test_midnight_is_repaired_before_the_time_gate(spark):
    rows = [record(cmplnt_num="1", cmplnt_fr_tm="24:00:00"), record(cmplnt_num="2", cmplnt_fr_tm="24:00:01")]
    out = _clean(spark, rows).collect()
    assert [(r.cmplnt_num, r.cmplnt_fr_tm) for r in out] == [("1", "00:00:00")]


def test_park_and_housing_survive_unchanged(spark):
    rows = [record(parks_nm="Parque Ñandú, Norte", hadevelopt="Not Listed Court ")]
    out = _clean(spark, rows).collect()[0]
    assert (out.parks_nm, out.hadevelopt) == ("Parque Ñandú, Norte", "Not Listed Court ")


def test_duplicate_keys_and_repeated_records_stay_separate(spark):
    rows = [record(), record(), record(boro_nm="BRONX")]
    assert _clean(spark, rows).count() == 3
    recs = complaint_records(table(spark, rows))
    dup = Q.duplicate_complaint_keys(recs).collect()
    assert [(r.cmplnt_num, r.n_rows, r.n_versions) for r in dup] == [("500000001", 3, 2)]


def test_short_records_and_header_repeats(spark):
    short = {c: None for c in COLUMNS}
    short.update({"cmplnt_num": "9", "cmplnt_fr_dt": "01/02/2010"})
    header = dict(zip(COLUMNS, ["CMPLNT_NUM", "CMPLNT_FR_DT", "CMPLNT_FR_TM", "CMPLNT_TO_DT",
                                "CMPLNT_TO_TM", "RPT_DT", "KY_CD", "OFNS_DESC", "PD_CD", "PD_DESC",
                                "CRM_ATPT_CPTD_CD", "LAW_CAT_CD", "JURIS_DESC", "BORO_NM",
                                "ADDR_PCT_CD", "LOC_OF_OCCUR_DESC", "PREM_TYP_DESC", "PARKS_NM",
                                "HADEVELOPT", "X_COORD_CD", "Y_COORD_CD", "Latitude", "Longitude",
                                "Lat_Lon"]))
    recs = complaint_records(table(spark, [record(), short, header]))
    rows = {r.cmplnt_num: r for r in recs.collect()}
    assert set(rows) == {"500000001", "9"}
    assert rows["9"].lat_lon == ""
    assert _clean(spark, [record(), short, header]).count() == 1


def test_tied_rejects_are_all_reported_and_clean_columns_have_none(spark):
    rows = ([record(cmplnt_num=str(i), boro_nm="X") for i in range(2)]
            + [record(cmplnt_num=str(i + 2), boro_nm="Y") for i in range(2)] + [record()])
    recs = complaint_records(table(spark, rows))
    judged = C.judge(recs, _lookups(spark, recs), COLUMNS)
    tops = Q.top_invalid_values(Q.invalid_value_counts(judged)).where(F.col("column_name") == "boro_nm")
    assert sorted((r.value, r.n) for r in tops.collect()) == [("X", 2), ("Y", 2)]
    counts = {r.column_name: (r.n_valid, r.n_invalid) for r in Q.validity_counts(judged).collect()}
    assert counts["law_cat_cd"] == (5, 0)
    assert all(v + i == 5 for v, i in counts.values()) and len(counts) == 24
    report = Q.quality_report(Q.validity_counts(judged), Q.top_invalid_values(Q.invalid_value_counts(judged)))
    law = report.where(F.col("column_name") == "law_cat_cd").collect()
    assert sorted(r.metric for r in law) == ["INVALID COUNT", "VALID COUNT"]


def _typed(spark, rows):
    return K.type_complaints(_clean(spark, rows))


def test_small_groups_and_overall_top_k(spark):
    rows = [record(cmplnt_num=str(i), addr_pct_cd=p) for i, p in enumerate(["1", "14", "014", "40", "123"])]
    top = R.top_precincts_per_borough(_typed(spark, rows)).collect()
    assert [(r.rank, r.precinct, r.n) for r in top] == [(1, 14, 2), (2, 1, 1), (3, 40, 1), (4, 123, 1)]
    # Offense F leads 2016 but is sixth overall.
    offenses = []
    for rank, (code, desc, n) in enumerate([("101", "A", 5), ("102", "B", 4), ("103", "C", 4),
                                            ("104", "D", 3), ("105", "E", 3)]):
        offenses += [record(ky_cd=code, ofns_desc=desc, rpt_dt="01/02/2010") for _ in range(n)]
    offenses += [record(ky_cd="106", ofns_desc="F", rpt_dt="01/02/2016") for _ in range(2)]
    out = R.top_offenses_by_year(_typed(spark, offenses)).collect()
    assert sorted((r.offense_rank, r.offense, r.year, r.n) for r in out) == [
        (1, "A", 2010, 5), (2, "B", 2010, 4), (3, "C", 2010, 4), (4, "D", 2010, 3), (5, "E", 2010, 3)]


def test_bottom_parks_break_ties_by_name(spark):
    rows = [record(parks_nm=p) for p in ["B", "A", "C", "C", " ", ""]]
    out = R.bottom_parks(_typed(spark, rows), k=2).collect()
    assert [(r.rank, r.park, r.n) for r in out] == [(1, "A", 1), (2, "B", 1)]


def test_unmatched_years_drop_and_constant_series_give_null(spark):
    counts = spark.createDataFrame([("BRONX", 2015, 10), ("BRONX", 2016, 12)],
                                   "borough string, year int, n bigint")
    poverty = spark.createDataFrame([("bronx", 2015, 20.5), ("bronx", 2015, 20.5)],
                                    "borough string, year int, poverty_rate double")
    pairs = E.borough_poverty_counts(counts, poverty).collect()
    assert [(r.borough, r.year, r.poverty_rate, r.n) for r in pairs] == [("BRONX", 2015, 20.5, 10)]
    flat = spark.createDataFrame([(m, 50.0, 100 + m) for m in range(1, 13)],
                                 "month int, temp_f double, n bigint")
    r = E.temperature_correlation(flat).collect()[0]
    assert r.r is None and r.n_points == 12
    line = E.temperature_regression(flat).collect()[0]
    assert line.slope is None and line.intercept is None
    single = E.poverty_correlation(E.borough_poverty_counts(counts, poverty)).collect()[0]
    assert single.r is None and single.n_points == 1


def test_year_over_year_change(spark):
    counts = spark.createDataFrame([("BRONX", 2010, 10), ("BRONX", 2011, 15), ("BRONX", 2013, 5)],
                                   "borough string, year int, n bigint")
    out = {r.year: (r.prev_n, r.change) for r in R.borough_year_change(counts).collect()}
    assert out == {2010: (None, None), 2011: (10, 0.5), 2013: (None, None)}

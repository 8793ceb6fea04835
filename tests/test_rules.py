"""Single-value cases for every rule, as the checks define them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from blotter.functions.text import repair_midnight
from blotter.operators import checks as C
from blotter.operators.reports import daypart
from blotter.functions.text import hour_of

CASES = {
    "key": (C.key_rule, [
        ("101", "VALID"), ("abc", "VALID"), ("007", "VALID"),
        ("", "INVALID"), (" ", "INVALID"), ("\t", "INVALID"), ("\r\n\x0b\x0c", "INVALID")]),
    "date": (C.date_rule, [
        ("01/01/2006", "VALID"), ("12/31/2016", "VALID"), ("1/5/2010", "VALID"),
        ("02/29/2012", "VALID"), ("", "INVALID"), (" ", "INVALID"), ("12/31/2005", "INVALID"),
        ("01/01/2017", "INVALID"), ("12/31/1015", "INVALID"), ("02/30/2010", "FORMATTING ERROR"),
        ("02/29/2011", "FORMATTING ERROR"), ("2010-01-05", "FORMATTING ERROR"),
        ("1/5/10", "FORMATTING ERROR"), ("01/05/2010 ", "FORMATTING ERROR"),
        (" 01/05/2010", "FORMATTING ERROR"), ("01/01/0000", "FORMATTING ERROR"),
        ("01/05/20100", "FORMATTING ERROR"), ("01/05/2010\n", "FORMATTING ERROR")]),
    "time": (C.time_rule, [
        ("00:00:00", "VALID"), ("23:59:59", "VALID"), ("1:2:3", "VALID"), ("23:59:60", "VALID"),
        ("", "NULL"), (" ", "INVALID"), ("24:00:00", "INVALID"), ("10:60:00", "INVALID"),
        ("10:00:61", "INVALID"), ("10:00", "INVALID"), ("noon", "INVALID"),
        ("10:00:00\n", "INVALID")]),
    "code": (C.code_rule, [
        ("100", "VALID"), ("999", "VALID"), ("", "EMPTY VALUE"), (" ", "EMPTY VALUE"),
        ("ABC", "TYPE INVALID"), ("101.0", "TYPE INVALID"), ("099", "INVALID"), ("99", "INVALID"),
        ("1234", "INVALID"), ("-101", "INVALID"), ("+101", "INVALID"), (" 101", "INVALID"),
        ("99999999999999999999", "INVALID")]),
    "status": (C.allow_list_rule(["ATTEMPTED", "COMPLETED"]), [
        ("ATTEMPTED", "VALID"), ("COMPLETED", "VALID"), ("", "EMPTY VALUE"), (" ", "EMPTY VALUE"),
        ("completed", "INVALID"), ("COMPLETED ", "INVALID")]),
    "deny": (C.deny_rule, [
        ("STREET", "VALID"), ("other", "VALID"), ("OTHER ", "VALID"), ("", "EMPTY VALUE"),
        ("OTHER", "INVALID")]),
    "park": (C.present_rule, [("Parque Ñandú, Norte", "VALID"), ("  ", "EMPTY VALUE")]),
    "x": (C.coordinate_rule("x_coord_cd"), [
        ("909900", "VALID"), ("1067600", "VALID"), ("1,000,000", "VALID"), ("1000000.5", "VALID"),
        ("1e6", "VALID"), ("", "NULL"), (" ", "INVALID"), ("east", "INVALID"), ("nan", "INVALID"),
        ("inf", "INVALID"), ("1000000d", "INVALID"), ("0x1p20", "INVALID"),
        ("909899", "INVALID X-COORDINATE"), ("1067601", "INVALID X-COORDINATE")]),
    "y": (C.coordinate_rule("y_coord_cd"), [
        ("117500", "VALID"), ("275000", "VALID"), ("117499", "INVALID Y-COORDINATE"),
        ("275001", "INVALID Y-COORDINATE")]),
    "latitude": (C.coordinate_rule("latitude"), [
        ("40", "VALID"), ("41", "VALID"), (" 40.5 ", "VALID"), ("39.999", "INVALID LATITUDE"),
        ("41.001", "INVALID LATITUDE")]),
    "longitude": (C.coordinate_rule("longitude"), [
        ("-75", "VALID"), ("-73", "VALID"), ("-75.1", "INVALID LONGITUDE"),
        ("-72.9", "INVALID LONGITUDE")]),
}


def _evaluate(spark, rule, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(rule(F.col("v"))).collect()]


@pytest.mark.parametrize("kind", sorted(CASES))
def test_rule_cases(spark, kind):
    rule, cases = CASES[kind]
    got = _evaluate(spark, rule, [v for v, _ in cases])
    assert got == [want for _, want in cases]


PAIR_CASES = [
    ("(40.5, -73.9)", "VALID"), ("(40.50,-73.90)", "VALID"), ("[40.5, -73.9]", "VALID"),
    ("(40.5, -73.9, 7)", "VALID"), ("", "NULL"), ("(-73.9, 40.5)", "INVALID"),
    ("40.5, -73.9", "INVALID"), ("(40.5)", "INVALID"), (" ", "INVALID"), ("(", "INVALID"),
    ("(40.5,,-73.9)", "INVALID"), ("(nan, -73.9)", "INVALID")]


def test_lat_lon_pairs(spark):
    df = spark.createDataFrame([(v, "40.5", "-73.9") for v, _ in PAIR_CASES],
                               "v string, lat string, lon string")
    got = [r[0] for r in df.select(C.lat_lon_rule(F.col("v"), F.col("lat"), F.col("lon"))).collect()]
    assert got == [want for _, want in PAIR_CASES]


def test_lat_lon_reads_the_columns_without_commas(spark):
    df = spark.createDataFrame([("(40.5, -73.9)", "4,0.5", "-73.9"), ("(40.5, -73.9)", "x", "-73.9")],
                               "v string, lat string, lon string")
    got = [r[0] for r in df.select(C.lat_lon_rule(F.col("v"), F.col("lat"), F.col("lon"))).collect()]
    assert got == ["VALID", "INVALID"]


def test_precinct_rule(spark):
    precincts = spark.createDataFrame([(1,), (14,), (123,)], "precinct bigint")
    cases = [("1", "VALID"), ("123", "VALID"), ("014", "VALID"), (" 14", "VALID"), ("+14", "VALID"),
             ("", "EMPTY VALUE"), ("14.0", "TYPE INVALID"), ("x", "TYPE INVALID"),
             ("2", "INVALID"), ("0", "INVALID"), ("124", "INVALID"),
             ("99999999999999999999", "INVALID")]
    records = spark.createDataFrame([(str(i), v) for i, (v, _) in enumerate(cases)],
                                    "cmplnt_num string, addr_pct_cd string")
    out = {r.cmplnt_num: r.reason for r in
           C.check_column(records, "addr_pct_cd", C.Lookups(precincts=precincts)).collect()}
    assert [out[str(i)] for i in range(len(cases))] == [want for _, want in cases]


def test_housing_rule(spark):
    # Development names made up for the test.
    names = C.housing_names(spark.createDataFrame(
        [("Elm Houses",), ("ELM HOUSES",), ("Oak Court, Phase 2",), ("Pine Towers ",)], "name string"))
    cases = [("elm houses", "VALID"), ("OAK COURT, PHASE 2", "VALID"), ("Pine Towers", "INVALID"),
             ("pine towers ", "VALID"), ("Elm Houses ", "INVALID"), ("", "EMPTY VALUE"),
             ("Birch", "INVALID")]
    records = spark.createDataFrame([(str(i), v) for i, (v, _) in enumerate(cases)],
                                    "cmplnt_num string, hadevelopt string")
    out = {r.cmplnt_num: r.reason for r in
           C.check_column(records, "hadevelopt", C.Lookups(housing=names)).collect()}
    assert [out[str(i)] for i in range(len(cases))] == [want for _, want in cases]
    assert names.count() == 3


def test_midnight_repair(spark):
    cases = [("24:00:00", "00:00:00"), ("24:0:0", "00:0:0"), ("24:00:01", "24:00:01"),
             ("noon", "noon"), (" 24:00:00", " 24:00:00"), ("24:00:00\n", "24:00:00\n")]
    got = _evaluate(spark, repair_midnight, [v for v, _ in cases])
    assert got == [want for _, want in cases]
    again = _evaluate(spark, lambda c: repair_midnight(repair_midnight(c)), [v for v, _ in cases])
    assert again == got


def test_dayparts(spark):
    cases = [("00:00:00", "night"), ("03:59:59", "night"), ("21:00:00", "night"),
             ("23:59:60", "night"), ("04:00:00", "morning"), ("11:59:59", "morning"),
             ("12:00:00", "afternoon"), ("16:59:59", "afternoon"), ("17:00:00", "evening"),
             ("20:59:59", "evening"), ("00:00:00", "night")]
    got = _evaluate(spark, lambda c: daypart(hour_of(c)), [v for v, _ in cases])
    assert got == [want for _, want in cases]

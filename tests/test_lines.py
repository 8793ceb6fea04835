"""Delivered CSV lines: header, blank and malformed lines are told apart and fields are unquoted.
All lines are made up for the tests."""

from __future__ import annotations

import datetime as dt

from blotter.schema import HEADER_LINE
from blotter.sources import lines as L

CASES = [
    (1, HEADER_LINE, "header"),
    (2, "", "blank"),
    (3, " \t ", "blank"),
    (4, '7,"01/02/2010","A, ""B""",,x', "record"),
    (5, '"unclosed,1', "malformed"),
    (6, '"ab"c,1', "malformed"),
    (7, 'plain "quote" inside,2', "record"),
    (8, ",".join(str(i) for i in range(30)), "record"),
    (9, '"1","2"', "record"),
    (10, '  padded  ,""', "record"),
]


def _lines(spark):
    at = dt.datetime(2016, 5, 1, 12, 0, 0)
    return spark.createDataFrame([(n, at, "f.csv", text) for n, text, _ in CASES],
                                 "line_no bigint, received_at timestamp, file_name string, line string")


def test_line_kinds(spark):
    kinds = {r.line_no: r.kind for r in L.with_line_kind(_lines(spark)).collect()}
    assert kinds == {n: kind for n, _, kind in CASES}


def test_fields_are_unquoted_padded_and_cut_at_24(spark):
    rows = {r.line_no: r for r in L.scan_complaint_lines(_lines(spark)).collect()}
    assert set(rows) == {4, 7, 8, 9, 10}
    assert (rows[4].cmplnt_num, rows[4].cmplnt_fr_dt, rows[4].cmplnt_fr_tm, rows[4].cmplnt_to_dt,
            rows[4].cmplnt_to_tm, rows[4].lat_lon) == ("7", "01/02/2010", 'A, "B"', "", "x", "")
    assert rows[7].cmplnt_num == 'plain "quote" inside'
    assert rows[8].cmplnt_num == "0" and rows[8].lat_lon == "23"
    assert (rows[9].cmplnt_num, rows[9].cmplnt_fr_dt) == ("1", "2")
    assert (rows[10].cmplnt_num, rows[10].cmplnt_fr_dt) == ("  padded  ", "")


def test_audit_counts_kinds_per_file(spark):
    audit = L.delivery_audit(_lines(spark)).collect()[0]
    assert (audit.lines, audit.header_lines, audit.blank_lines, audit.malformed_lines,
            audit.records, audit.deliveries) == (10, 1, 2, 2, 5, 1)
    assert [r.line_no for r in L.malformed_lines(_lines(spark)).orderBy("line_no").collect()] == [5, 6]

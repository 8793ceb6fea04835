"""Builders of small complaint tables for tests. All values are made up for the tests."""

from __future__ import annotations

from blotter.schema import COLUMNS, RAW_SCHEMA

VALID = {
    "cmplnt_num": "500000001", "cmplnt_fr_dt": "03/14/2012", "cmplnt_fr_tm": "21:05:00",
    "cmplnt_to_dt": "03/14/2012", "cmplnt_to_tm": "22:30:00", "rpt_dt": "03/15/2012",
    "ky_cd": "104", "ofns_desc": "OFFENSE A", "pd_cd": "217", "pd_desc": "DETAIL, 17",
    "crm_atpt_cptd_cd": "COMPLETED", "law_cat_cd": "FELONY", "juris_desc": "AGENCY 4",
    "boro_nm": "QUEENS", "addr_pct_cd": "104", "loc_of_occur_desc": "INSIDE",
    "prem_typ_desc": "PREMISES 2", "parks_nm": "", "hadevelopt": "", "x_coord_cd": "1012345",
    "y_coord_cd": "201234", "latitude": "40.7123", "longitude": "-73.8987",
    "lat_lon": "(40.7123, -73.8987)",
}


def record(**overrides) -> dict:
    row = dict(VALID)
    row.update(overrides)
    return row


def table(spark, rows):
    """A complaint table (24 text columns) from a list of row dicts."""
    return spark.createDataFrame([tuple(r.get(c) for c in COLUMNS) for r in rows], RAW_SCHEMA)


def precinct_list(spark, numbers=(1, 14, 40, 104, 123)):
    return spark.createDataFrame([(n,) for n in numbers], "precinct bigint")

"""Building blocks of the DuckDB reference SQL that states what each job returns.

The reference SQL restates each job's rules independently of the Spark code, over the same
tables registered as views under their own names (``complaints``, ``precincts``, ...). Tests run
both and compare. The pieces here are common table expressions shared by many statements: the
complaint records, the code dictionaries, the judged records and the cleaned and typed tables.
"""

from __future__ import annotations

from blotter import profile as P
from blotter.schema import COLUMNS, HEADER_NAMES

WS = "[ \\t\\n\\x0B\\f\\r]"
NUM = WS + r"*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?" + WS + "*"


def quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def q_list(values) -> str:
    return "(" + ", ".join(quote(v) for v in values) + ")"


def blank(x: str) -> str:
    return f"NOT regexp_matches({x}, '[^ \\t\\n\\x0B\\f\\r]')"


def is_int(x: str) -> str:
    return f"regexp_matches({x}, '^{WS}*[+-]?[0-9]+{WS}*\\z')"


def is_number(x: str) -> str:
    return f"regexp_matches({x}, '^{NUM}\\z')"


def as_number(x: str) -> str:
    return f"(CASE WHEN {is_number(x)} THEN TRY_CAST(trim({x}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END)"


def parse_date(x: str) -> str:
    shape = f"regexp_matches({x}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}\\z') AND NOT suffix({x}, '/0000')"
    iso = (f"split_part({x}, '/', 3) || '-' || lpad(split_part({x}, '/', 1), 2, '0') || '-' "
           f"|| lpad(split_part({x}, '/', 2), 2, '0')")
    return f"(CASE WHEN {shape} THEN TRY_CAST({iso} AS DATE) END)"


def date_reason(x: str) -> str:
    return (f"CASE WHEN {blank(x)} THEN 'INVALID' WHEN {parse_date(x)} IS NULL THEN 'FORMATTING ERROR' "
            f"WHEN year({parse_date(x)}) NOT BETWEEN {P.FIRST_YEAR} AND {P.LAST_YEAR} THEN 'INVALID' "
            f"ELSE 'VALID' END")


TIME_RE = r"^([01]?[0-9]|2[0-3]):[0-5]?[0-9]:([0-5]?[0-9]|60)\z"


def repaired_time(x: str) -> str:
    return f"regexp_replace({x}, '^24:(00?:00?)\\z', '00:\\1')"


def time_reason(x: str) -> str:
    return (f"CASE WHEN {x} = '' THEN 'NULL' WHEN regexp_matches({x}, '{TIME_RE}') THEN 'VALID' "
            f"ELSE 'INVALID' END")


def code_reason(x: str) -> str:
    return (f"CASE WHEN {blank(x)} THEN 'EMPTY VALUE' WHEN NOT {is_int(x)} THEN 'TYPE INVALID' "
            f"WHEN NOT regexp_matches({x}, '^[1-9][0-9][0-9]\\z') THEN 'INVALID' ELSE 'VALID' END")


def desc_reason(x: str, code: str, entry: str) -> str:
    return (f"CASE WHEN {blank(x)} THEN 'EMPTY VALUE' WHEN {blank(code)} THEN 'INVALID' "
            f"WHEN {x} IS NOT DISTINCT FROM {entry} THEN 'VALID' ELSE 'INVALID' END")


def allow_reason(x: str, values) -> str:
    return (f"CASE WHEN {blank(x)} THEN 'EMPTY VALUE' WHEN {x} IN {q_list(values)} THEN 'VALID' "
            f"ELSE 'INVALID' END")


def deny_reason(x: str) -> str:
    return f"CASE WHEN {blank(x)} THEN 'EMPTY VALUE' WHEN {x} = 'OTHER' THEN 'INVALID' ELSE 'VALID' END"


def coord_reason(x: str, column: str) -> str:
    lo, hi, label = P.COORDINATE_BOUNDS[column]
    n = as_number(f"replace({x}, ',', '')")
    return (f"CASE WHEN {x} = '' THEN 'NULL' WHEN {n} IS NULL THEN 'INVALID' "
            f"WHEN {n} NOT BETWEEN {lo} AND {hi} THEN {quote(label)} ELSE 'VALID' END")


def lat_lon_reason(x: str, lat: str, lon: str) -> str:
    inner = f"substr({x}, 2, length({x}) - 2)"
    first = f"split_part({inner}, ',', 1)"
    second = f"split_part({inner}, ',', 2)"
    two = f"strpos({inner}, ',') > 0"
    ok = (f"{two} AND {is_number(first)} AND {is_number(second)} "
          f"AND {as_number(first)} = {as_number(f'replace({lat}, {quote(',')}, {quote('')})')} "
          f"AND {as_number(second)} = {as_number(f'replace({lon}, {quote(',')}, {quote('')})')}")
    return f"CASE WHEN {x} = '' THEN 'NULL' WHEN coalesce({ok}, false) THEN 'VALID' ELSE 'INVALID' END"


def precinct_reason(x: str, listed: str) -> str:
    return (f"CASE WHEN {blank(x)} THEN 'EMPTY VALUE' WHEN NOT {is_int(x)} THEN 'TYPE INVALID' "
            f"WHEN {listed} THEN 'VALID' ELSE 'INVALID' END")


def housing_reason(x: str, listed: str) -> str:
    return f"CASE WHEN {blank(x)} THEN 'EMPTY VALUE' WHEN {listed} THEN 'VALID' ELSE 'INVALID' END"


_NOT_HEADER = " AND ".join(f"{c} IS NOT DISTINCT FROM {quote(h)}" for c, h in zip(COLUMNS, HEADER_NAMES))

# Complaint records: header repeats dropped, null read as ''.
RECORDS_CTE = ("records AS (SELECT "
               + ", ".join(f"coalesce({c}, '') AS {c}" for c in COLUMNS)
               + f" FROM complaints WHERE NOT ({_NOT_HEADER}))")


def dictionary_cte(name: str, code: str, desc: str) -> str:
    """The commonest non-blank description per non-blank code, ties to the smallest text."""
    return (f"{name} AS (SELECT code, description, n FROM (SELECT {code} AS code, {desc} AS description, "
            f"count(*) AS n, row_number() OVER (PARTITION BY {code} ORDER BY count(*) DESC, {desc}) AS rk "
            f"FROM records WHERE NOT ({blank(code)}) AND NOT ({blank(desc)}) GROUP BY {code}, {desc}) WHERE rk = 1)")


OFFENSE_DICTIONARY_CTE = dictionary_cte("offense_dictionary", "ky_cd", "ofns_desc")
DETAIL_DICTIONARY_CTE = dictionary_cte("detail_dictionary", "pd_cd", "pd_desc")
HOUSING_NAMES_CTE = "housing_names AS (SELECT DISTINCT upper(name) AS name FROM housing_developments)"


def reason_sql(column: str) -> str:
    x = f"r.{column}"
    if column == "cmplnt_num":
        return f"CASE WHEN {blank(x)} THEN 'INVALID' ELSE 'VALID' END"
    if column in ("cmplnt_fr_dt", "cmplnt_to_dt", "rpt_dt"):
        return date_reason(x)
    if column in ("cmplnt_fr_tm", "cmplnt_to_tm"):
        return time_reason(x)
    if column in ("ky_cd", "pd_cd"):
        return code_reason(x)
    if column == "ofns_desc":
        return desc_reason(x, "r.ky_cd", "od.description")
    if column == "pd_desc":
        return desc_reason(x, "r.pd_cd", "dd.description")
    lists = {"crm_atpt_cptd_cd": P.STATUS_VALUES, "law_cat_cd": P.LAW_CATEGORY_VALUES,
             "boro_nm": P.BOROUGH_VALUES, "loc_of_occur_desc": P.LOCATION_VALUES}
    if column in lists:
        return allow_reason(x, lists[column])
    if column in ("juris_desc", "prem_typ_desc"):
        return deny_reason(x)
    if column == "addr_pct_cd":
        return precinct_reason(x, "pl.precinct IS NOT NULL")
    if column == "parks_nm":
        return f"CASE WHEN {blank(x)} THEN 'EMPTY VALUE' ELSE 'VALID' END"
    if column == "hadevelopt":
        return housing_reason(x, "hl.name IS NOT NULL")
    if column in P.COORDINATE_BOUNDS:
        return coord_reason(x, column)
    if column == "lat_lon":
        return lat_lon_reason(x, "r.latitude", "r.longitude")
    raise ValueError(column)


_PRECINCT_KEY = f"(CASE WHEN {is_int('r.addr_pct_cd')} THEN TRY_CAST(trim(r.addr_pct_cd, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) END)"



def judged_cte(source: str = "records", name: str = "judged") -> str:
    """``source`` rows with every lookup attached and a reason per column (``<column>__reason``)."""
    return (f"{name} AS (SELECT r.*, od.description AS offense_entry, dd.description AS detail_entry, "
            + ", ".join(f"{reason_sql(c)} AS {c}__reason" for c in COLUMNS)
            + f" FROM {source} r"
            + " LEFT JOIN offense_dictionary od ON od.code = r.ky_cd"
            + " LEFT JOIN detail_dictionary dd ON dd.code = r.pd_cd"
            + f" LEFT JOIN (SELECT DISTINCT precinct FROM precincts) pl ON pl.precinct = {_PRECINCT_KEY}"
            + " LEFT JOIN housing_names hl ON hl.name = upper(r.hadevelopt))")


# Records with every lookup attached and a reason per column.
JUDGED_CTE = judged_cte()

GATED = ["rpt_dt", "ky_cd", "pd_cd", "crm_atpt_cptd_cd", "law_cat_cd", "juris_desc", "boro_nm",
         "addr_pct_cd", "loc_of_occur_desc", "prem_typ_desc", "x_coord_cd", "y_coord_cd",
         "latitude", "longitude", "lat_lon"]


def gate_sql() -> list[tuple[str, str]]:
    """(gate name, passes) over the judged records, in reporting order."""
    g = {c: f"{c}__reason = 'VALID'" for c in GATED}
    g["dates_blank"] = f"NOT ({blank('cmplnt_fr_dt')} AND {blank('cmplnt_to_dt')})"
    for c in ("cmplnt_fr_tm", "cmplnt_to_tm"):
        g[c] = f"({time_reason(repaired_time(c))}) = 'VALID'"
    g["ofns_dictionary"] = "offense_entry IS NOT NULL"
    g["pd_dictionary"] = "detail_entry IS NOT NULL"
    order = ["rpt_dt", "dates_blank", "cmplnt_fr_tm", "cmplnt_to_tm", "ky_cd", "pd_cd",
             "crm_atpt_cptd_cd", "law_cat_cd", "juris_desc", "boro_nm", "addr_pct_cd",
             "loc_of_occur_desc", "prem_typ_desc", "x_coord_cd", "y_coord_cd", "latitude",
             "longitude", "lat_lon", "ofns_dictionary", "pd_dictionary"]
    return [(n, g[n]) for n in order]


KEPT = " AND ".join(f"({ok})" for _, ok in gate_sql())


def _clean_value(c: str) -> str:
    if c in ("cmplnt_fr_tm", "cmplnt_to_tm"):
        return f"{repaired_time(c)} AS {c}"
    if c == "ofns_desc":
        return "offense_entry AS ofns_desc"
    if c == "pd_desc":
        return "detail_entry AS pd_desc"
    return c


CLEANED_VALUES = ", ".join(_clean_value(c) for c in COLUMNS)
CLEANED_CTE = f"cleaned AS (SELECT {CLEANED_VALUES} FROM judged WHERE {KEPT})"


def _typed_value(name: str, source: str) -> str:
    if name in ("from_date", "to_date", "report_date"):
        return f"{parse_date(source)} AS {name}"
    if name in ("offense_code", "detail_code", "precinct"):
        return f"(CASE WHEN {is_int(source)} THEN TRY_CAST(trim({source}) AS INTEGER) END) AS {name}"
    if name in ("x_coord", "y_coord", "latitude", "longitude"):
        return f"{as_number(f'replace({source}, {quote(',')}, {quote('')})')} AS {name}"
    return f"{source} AS {name}"


def _typed_cte() -> str:
    from blotter.schema import TYPED_COLUMNS
    return "typed AS (SELECT " + ", ".join(_typed_value(n, s) for n, _, s in TYPED_COLUMNS) + " FROM cleaned)"


TYPED_CTE = _typed_cte()

BASE_CTES = [RECORDS_CTE, OFFENSE_DICTIONARY_CTE, DETAIL_DICTIONARY_CTE, HOUSING_NAMES_CTE,
             JUDGED_CTE]


def with_records(select: str) -> str:
    return f"WITH {RECORDS_CTE} {select}"


def with_judged(select: str) -> str:
    return "WITH " + ", ".join(BASE_CTES) + " " + select


def with_cleaned(select: str) -> str:
    return "WITH " + ", ".join(BASE_CTES + [CLEANED_CTE]) + " " + select


def with_typed(select: str) -> str:
    return "WITH " + ", ".join(BASE_CTES + [CLEANED_CTE, TYPED_CTE]) + " " + select

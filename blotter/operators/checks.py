"""Validation rules for the 24 complaint columns.

Each rule maps a column's raw text to a reason label: ``VALID`` or why not. Rules are Column
expressions, so judging all 24 columns is one narrow projection with no Python per row. Three
rules need a lookup (precinct list, housing list, code dictionaries); those are attached first as
left joins against a deduplicated lookup, broadcast when small, so every record keeps exactly one
row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter import profile as P
from blotter.functions.text import (
    blank, is_int, is_number, is_time, number, parse_date, repair_midnight,
)
from blotter.operators.lookup import DEFAULT_BROADCAST_ROWS, checked_broadcast

DATE_COLUMNS = ["cmplnt_fr_dt", "cmplnt_to_dt", "rpt_dt"]
TIME_COLUMNS = ["cmplnt_fr_tm", "cmplnt_to_tm"]
COORDINATE_COLUMNS = ["x_coord_cd", "y_coord_cd", "latitude", "longitude"]

# Helper columns carrying lookup results onto each record.
PRECINCT_LISTED = "_precinct_listed"
HOUSING_LISTED = "_housing_listed"
OFFENSE_ENTRY = "_offense_entry"
DETAIL_ENTRY = "_detail_entry"


def reason_column(column: str) -> str:
    """Name of the column holding ``column``'s reason label."""
    return f"{column}__reason"


# ---------------------------------------------------------------------------------------------
# Rule kinds


def key_rule(v: Column) -> Column:
    return F.when(blank(v), P.INVALID).otherwise(P.VALID)


def date_rule(v: Column) -> Column:
    # The year is read from the text once the date has parsed, so the date is parsed only once.
    year = F.substring_index(v, "/", -1).try_cast("int")
    return (F.when(blank(v), P.INVALID)
            .when(parse_date(v).isNull(), P.FORMATTING_ERROR)
            .when(~year.between(P.FIRST_YEAR, P.LAST_YEAR), P.INVALID)
            .otherwise(P.VALID))


def time_rule(v: Column) -> Column:
    return F.when(v == "", P.NULL_LABEL).when(is_time(v), P.VALID).otherwise(P.INVALID)


def code_rule(v: Column) -> Column:
    return (F.when(blank(v), P.EMPTY_VALUE)
            .when(~is_int(v), P.TYPE_INVALID)
            .when(~v.rlike(r"^[1-9][0-9][0-9]\z"), P.INVALID)
            .otherwise(P.VALID))


def description_rule(v: Column, code: Column, entry: Column) -> Column:
    return (F.when(blank(v), P.EMPTY_VALUE)
            .when(blank(code), P.INVALID)
            .when(v.eqNullSafe(entry), P.VALID)
            .otherwise(P.INVALID))


def allow_list_rule(values):
    def rule(v: Column) -> Column:
        return F.when(blank(v), P.EMPTY_VALUE).when(v.isin(values), P.VALID).otherwise(P.INVALID)
    return rule


def deny_rule(v: Column) -> Column:
    return (F.when(blank(v), P.EMPTY_VALUE).when(v == P.CATCH_ALL_VALUE, P.INVALID)
            .otherwise(P.VALID))


def present_rule(v: Column) -> Column:
    return F.when(blank(v), P.EMPTY_VALUE).otherwise(P.VALID)


def precinct_rule(v: Column, listed: Column) -> Column:
    return (F.when(blank(v), P.EMPTY_VALUE)
            .when(~is_int(v), P.TYPE_INVALID)
            .when(F.coalesce(listed, F.lit(False)), P.VALID)
            .otherwise(P.INVALID))


def housing_rule(v: Column, listed: Column) -> Column:
    return (F.when(blank(v), P.EMPTY_VALUE)
            .when(F.coalesce(listed, F.lit(False)), P.VALID)
            .otherwise(P.INVALID))


def without_commas(v: Column) -> Column:
    return F.replace(v, F.lit(","), F.lit(""))


def coordinate_number(v: Column) -> Column:
    """A coordinate's text as a number once every comma is removed, else null."""
    return number(without_commas(v))


def coordinate_rule(column: str):
    lo, hi, label = P.COORDINATE_BOUNDS[column]

    def rule(v: Column) -> Column:
        # The number test runs once; text that passes it always casts, so no second guard.
        plain = without_commas(v)
        x = plain.try_cast("double")
        return (F.when(v == "", P.NULL_LABEL)
                .when(~is_number(plain), P.INVALID)
                .when(~x.between(lo, hi), label)
                .otherwise(P.VALID))
    return rule


# A pair: any first character, a number, a comma, a number, then optionally a comma and more
# text, and any last character. Numbers hold no comma, so this is exactly "drop the first and
# last characters, split on commas, and the first two parts are numbers".
_PAIR_NUMBER = r"[ \t\n\x0B\f\r]*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*"
LAT_LON_PATTERN = rf"(?s)^.({_PAIR_NUMBER}),({_PAIR_NUMBER})(?:,.*)?.\z"


def lat_lon_rule(v: Column, latitude: Column, longitude: Column) -> Column:
    lat, lon = without_commas(latitude), without_commas(longitude)
    # Tests run left to right and stop at the first failure, so each regex runs at most once.
    agrees = (v.rlike(LAT_LON_PATTERN) & is_number(lat) & is_number(lon)
              & (F.regexp_extract(v, LAT_LON_PATTERN, 1).try_cast("double")
                 == lat.try_cast("double"))
              & (F.regexp_extract(v, LAT_LON_PATTERN, 2).try_cast("double")
                 == lon.try_cast("double")))
    return (F.when(v == "", P.NULL_LABEL)
            .when(F.coalesce(agrees, F.lit(False)), P.VALID)
            .otherwise(P.INVALID))


def column_rule(column: str) -> Column:
    """The reason expression for one column over a record that carries the lookup helpers."""
    v = F.col(column)
    if column == "cmplnt_num":
        return key_rule(v)
    if column in DATE_COLUMNS:
        return date_rule(v)
    if column in TIME_COLUMNS:
        return time_rule(v)
    if column in ("ky_cd", "pd_cd"):
        return code_rule(v)
    if column == "ofns_desc":
        return description_rule(v, F.col("ky_cd"), F.col(OFFENSE_ENTRY))
    if column == "pd_desc":
        return description_rule(v, F.col("pd_cd"), F.col(DETAIL_ENTRY))
    if column == "crm_atpt_cptd_cd":
        return allow_list_rule(P.STATUS_VALUES)(v)
    if column == "law_cat_cd":
        return allow_list_rule(P.LAW_CATEGORY_VALUES)(v)
    if column == "boro_nm":
        return allow_list_rule(P.BOROUGH_VALUES)(v)
    if column == "loc_of_occur_desc":
        return allow_list_rule(P.LOCATION_VALUES)(v)
    if column in ("juris_desc", "prem_typ_desc"):
        return deny_rule(v)
    if column == "addr_pct_cd":
        return precinct_rule(v, F.col(PRECINCT_LISTED))
    if column == "parks_nm":
        return present_rule(v)
    if column == "hadevelopt":
        return housing_rule(v, F.col(HOUSING_LISTED))
    if column in COORDINATE_COLUMNS:
        return coordinate_rule(column)(v)
    if column == "lat_lon":
        return lat_lon_rule(v, F.col("latitude"), F.col("longitude"))
    raise ValueError(f"no rule for column {column!r}")


def within(x: Column, lo: float, hi: float) -> Column:
    """lo <= x <= hi with ``x`` written once (exact for these bounds: the midpoint and half-width
    are exact in binary, and the subtraction near the bounds is exact)."""
    mid, half = (lo + hi) / 2, (hi - lo) / 2
    return F.abs(x - F.lit(mid)) <= F.lit(half)


def is_valid(column: str) -> Column:
    """True exactly when ``column_rule(column)`` is VALID, as a small boolean predicate.

    The cleaning gates test validity only; building that test directly (instead of comparing a
    label) keeps the generated code small enough for the JIT compiler and skips work: a valid
    code is simply three digits from 100 to 999, a listed value is never blank, and so on.
    """
    v = F.col(column)
    if column == "cmplnt_num":
        out = ~blank(v)
    elif column in DATE_COLUMNS:
        year = F.substring_index(v, "/", -1).try_cast("int")
        out = parse_date(v).isNotNull() & within(year, P.FIRST_YEAR, P.LAST_YEAR)
    elif column in TIME_COLUMNS:
        out = is_time(v)
    elif column in ("ky_cd", "pd_cd"):
        out = v.rlike(r"^[1-9][0-9][0-9]\z")
    elif column == "crm_atpt_cptd_cd":
        out = v.isin(P.STATUS_VALUES)
    elif column == "law_cat_cd":
        out = v.isin(P.LAW_CATEGORY_VALUES)
    elif column == "boro_nm":
        out = v.isin(P.BOROUGH_VALUES)
    elif column == "loc_of_occur_desc":
        out = v.isin(P.LOCATION_VALUES)
    elif column in ("juris_desc", "prem_typ_desc"):
        out = (v != P.CATCH_ALL_VALUE) & ~blank(v)
    elif column == "addr_pct_cd":
        # The list is joined on the integer value of integer texts only, so a match implies one.
        out = F.col(PRECINCT_LISTED)
    elif column in COORDINATE_COLUMNS:
        lo, hi, _ = P.COORDINATE_BOUNDS[column]
        plain = without_commas(v)
        out = is_number(plain) & within(plain.try_cast("double"), lo, hi)
    elif column == "lat_lon":
        lat, lon = without_commas(F.col("latitude")), without_commas(F.col("longitude"))
        # An unmatched pair extracts '' whose cast is null, so the equalities fail on their own.
        out = (is_number(lat) & is_number(lon)
               & (F.regexp_extract(v, LAT_LON_PATTERN, 1).try_cast("double") == lat.try_cast("double"))
               & (F.regexp_extract(v, LAT_LON_PATTERN, 2).try_cast("double") == lon.try_cast("double")))
    else:
        return F.coalesce(column_rule(column) == P.VALID, F.lit(False))
    return F.coalesce(out, F.lit(False))


# Which lookup helper each column's rule reads.
NEEDS = {
    "addr_pct_cd": PRECINCT_LISTED,
    "hadevelopt": HOUSING_LISTED,
    "ofns_desc": OFFENSE_ENTRY,
    "pd_desc": DETAIL_ENTRY,
}


# ---------------------------------------------------------------------------------------------
# Lookups


def precinct_key(v: Column) -> Column:
    """The precinct number of an integer text (spaces, sign and leading zeros allowed)."""
    return F.when(is_int(v), v.try_cast("bigint"))


def housing_names(housing_list: DataFrame) -> DataFrame:
    """The reference list as distinct upper-cased names; nothing is trimmed."""
    return housing_list.select(F.upper(F.col("name")).alias("name")).distinct()


@dataclass
class Lookups:
    """The lookup tables the rules read, each attached by a left join that keeps one row per record.

    ``precincts``: ``precinct bigint``. ``housing``: distinct upper-cased ``name``.
    ``offense_dictionary`` and ``detail_dictionary``: ``code, description`` (one row per code).
    """

    precincts: DataFrame | None = None
    housing: DataFrame | None = None
    offense_dictionary: DataFrame | None = None
    detail_dictionary: DataFrame | None = None
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS


def attach_precinct_listed(records: DataFrame, precincts: DataFrame) -> DataFrame:
    """Flag records whose precinct number is on the list.

    The list is a file-backed table, so Spark's planner knows its size: it is broadcast when under
    ``spark.sql.autoBroadcastJoinThreshold`` and joined by sort-merge otherwise.
    """
    listed = precincts.select(F.col("precinct").alias("_pk"), F.lit(True).alias(PRECINCT_LISTED))
    return (records.withColumn("_pk", precinct_key(F.col("addr_pct_cd")))
            .join(listed, "_pk", "left").drop("_pk"))


def attach_housing_listed(records: DataFrame, housing: DataFrame) -> DataFrame:
    """Flag records whose upper-cased housing name is on the (upper-cased, distinct) list.

    Broadcast by the planner from the list's file size, as for the precinct list.
    """
    listed = housing.select(F.col("name").alias("_hk"), F.lit(True).alias(HOUSING_LISTED))
    return (records.withColumn("_hk", F.upper(F.col("hadevelopt")))
            .join(listed, "_hk", "left").drop("_hk"))


def attach_entry(records: DataFrame, code: str, dictionary: DataFrame, entry: str,
                 max_rows: int, materialize: bool = True) -> DataFrame:
    """Attach the dictionary description of each record's exact code text (null if none)."""
    lookup = checked_broadcast(
        dictionary.select(F.col("code").alias("_ck"), F.col("description").alias(entry)),
        max_rows, materialize=materialize)
    return (records.withColumn("_ck", F.col(code))
            .join(lookup, "_ck", "left").drop("_ck"))


def _attachers(lookups: Lookups, columns):
    """The lookup joins the rules of ``columns`` need, in order."""
    needed = {NEEDS[c] for c in columns if c in NEEDS}
    steps = []
    if PRECINCT_LISTED in needed:
        steps.append(lambda df: attach_precinct_listed(df, lookups.precincts))
    if HOUSING_LISTED in needed:
        steps.append(lambda df: attach_housing_listed(df, lookups.housing))
    if OFFENSE_ENTRY in needed:
        steps.append(lambda df: attach_entry(df, "ky_cd", lookups.offense_dictionary,
                                             OFFENSE_ENTRY, lookups.max_broadcast_rows))
    if DETAIL_ENTRY in needed:
        steps.append(lambda df: attach_entry(df, "pd_cd", lookups.detail_dictionary,
                                             DETAIL_ENTRY, lookups.max_broadcast_rows))
    return steps


def attach_lookups(records: DataFrame, lookups: Lookups, columns) -> DataFrame:
    """Attach the lookup helpers that the rules of ``columns`` read."""
    df = records
    for step in _attachers(lookups, columns):
        df = step(df)
    return df


def judge(records: DataFrame, lookups: Lookups, columns) -> DataFrame:
    """The records with a ``<column>__reason`` label for each of ``columns``.

    Labels that need no lookup are computed in groups between the lookup joins. Spark never
    moves a computed projection below a join, so each group becomes its own small generated
    method rather than one method holding every rule, which would be too large for the JIT
    compiler and run interpreted.
    """
    columns = list(columns)
    steps = _attachers(lookups or Lookups(), columns)
    free = [c for c in columns if c not in NEEDS]
    groups = [free[i::len(steps) + 1] for i in range(len(steps) + 1)]
    df = records
    for i, step in enumerate(steps):
        df = df.select("*", *[column_rule(c).alias(reason_column(c)) for c in groups[i]])
        df = step(df)
    done = set(free) - set(groups[-1])
    last = [c for c in columns if c not in done]
    df = df.select("*", *[column_rule(c).alias(reason_column(c)) for c in last])
    return df


# ---------------------------------------------------------------------------------------------
# Check outputs


def check_column(records: DataFrame, column: str, lookups: Lookups | None = None) -> DataFrame:
    """One row per record: ``cmplnt_num, value, reason`` for a single column."""
    judged = judge(records, lookups or Lookups(), [column])
    return judged.select("cmplnt_num", F.col(column).alias("value"),
                         F.col(reason_column(column)).alias("reason"))


def check_columns_long(records: DataFrame, columns, lookups: Lookups | None = None) -> DataFrame:
    """One row per record and column: ``cmplnt_num, column_name, value, reason``."""
    judged = judge(records, lookups or Lookups(), columns)
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"),
                               F.col(reason_column(c)).alias("reason")) for c in columns])
    return judged.select("cmplnt_num", F.inline(cells))


def classify_date_span(records: DataFrame) -> DataFrame:
    """Classify start and end dates by presence alone: EXACT, ENDPOINT, RANGE or INVALID."""
    start, end = ~blank(F.col("cmplnt_fr_dt")), ~blank(F.col("cmplnt_to_dt"))
    span = (F.when(start & ~end, "EXACT").when(~start & end, "ENDPOINT")
            .when(start & end, "RANGE").otherwise(P.INVALID))
    return records.select("cmplnt_num", "cmplnt_fr_dt", "cmplnt_to_dt", span.alias("span"))


def repair_midnight_times(records: DataFrame) -> DataFrame:
    """Both time columns with hour-24 midnights rewritten; exactly empty times are left out."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                      for c in TIME_COLUMNS])
    return (records.select("cmplnt_num", F.inline(cells))
            .where(F.col("value") != "")
            .select("cmplnt_num", "column_name", repair_midnight(F.col("value")).alias("value")))

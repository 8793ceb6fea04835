"""The cleaning job: judge every record, repair times and descriptions, keep what passes.

A record is kept when it passes every gate below. The whole job is one narrow plan over the
complaint table: the lookups are broadcast, so the table itself is never shuffled, and records
are judged one at a time (repeated keys stay separate rows).

The dictionaries used for cleaning are restricted to valid codes, exactly three digits from 100
to 999, since only records with a valid code can be kept. That bounds each broadcast dictionary
to at most 900 rows whatever the size of the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.text import (
    as_text, blank, is_repairable_time, parse_date, repair_midnight,
)
from blotter.operators.checks import (
    DETAIL_ENTRY, OFFENSE_ENTRY, Lookups, attach_entry, attach_precinct_listed,
    is_valid,
)
from blotter.operators.dictionary import learn_code_dictionary
from blotter.schema import COLUMNS, TYPED_COLUMNS

VALID_CODE = r"^[1-9][0-9][0-9]\z"

# Columns whose check must pass for a record to be kept (times are judged after repair).
CHECKED_GATES = [
    "rpt_dt", "ky_cd", "pd_cd", "crm_atpt_cptd_cd", "law_cat_cd", "juris_desc", "boro_nm",
    "addr_pct_cd", "loc_of_occur_desc", "prem_typ_desc", "x_coord_cd", "y_coord_cd",
    "latitude", "longitude", "lat_lon",
]

# Every gate, in the order a rejected record lists the ones it fails.
GATE_NAMES = [
    "rpt_dt", "dates_blank", "cmplnt_fr_tm", "cmplnt_to_tm", "ky_cd", "pd_cd",
    "crm_atpt_cptd_cd", "law_cat_cd", "juris_desc", "boro_nm", "addr_pct_cd",
    "loc_of_occur_desc", "prem_typ_desc", "x_coord_cd", "y_coord_cd", "latitude", "longitude",
    "lat_lon", "ofns_dictionary", "pd_dictionary",
]


def valid_code_entries(dictionary: DataFrame) -> DataFrame:
    """Dictionary entries of valid codes only: at most 900 rows."""
    return dictionary.where(F.col("code").rlike(VALID_CODE))


def valid_code_dictionary(records: DataFrame, code: str, desc: str) -> DataFrame:
    """The dictionary learned over records with a valid code only.

    Entries are learned per code, so restricting the records first gives exactly the valid-code
    entries of the full dictionary, while the scan and the shuffle carry only those records.
    """
    return learn_code_dictionary(records.where(F.col(code).rlike(VALID_CODE)), code, desc)


def cleaning_lookups(records: DataFrame, precincts: DataFrame) -> Lookups:
    """The lookups the gates read: the precinct list and both valid-code dictionaries."""
    return Lookups(precincts=precincts,
                   offense_dictionary=valid_code_dictionary(records, "ky_cd", "ofns_desc"),
                   detail_dictionary=valid_code_dictionary(records, "pd_cd", "pd_desc"))


def with_gate_inputs(records: DataFrame, lookups: Lookups, exact_dictionaries: bool) -> DataFrame:
    """Attach what the gates read: the precinct flag and both dictionary entries.

    With ``exact_dictionaries`` the full dictionaries are attached (size-checked), so an invalid
    code still finds its entry; otherwise the bounded valid-code dictionaries are broadcast.
    """
    df = attach_precinct_listed(records, lookups.precincts)
    for code, dictionary, entry in (("ky_cd", lookups.offense_dictionary, OFFENSE_ENTRY),
                                    ("pd_cd", lookups.detail_dictionary, DETAIL_ENTRY)):
        if exact_dictionaries:
            df = attach_entry(df, code, dictionary, entry, lookups.max_broadcast_rows)
        else:
            lookup = F.broadcast(valid_code_entries(dictionary).select(
                F.col("code").alias("_ck"), F.col("description").alias(entry)))
            df = df.withColumn("_ck", F.col(code)).join(lookup, "_ck", "left").drop("_ck")
    return df


def gate_checks() -> list[tuple[str, Column]]:
    """(gate name, passes) for each gate, over records carrying the gate inputs.

    Every test is null-safe (a missing value never passes), so the gates can run on the raw
    columns before null is read as ''.
    """
    checks = {c: is_valid(c) for c in CHECKED_GATES}
    checks["dates_blank"] = F.coalesce(~(blank(F.col("cmplnt_fr_dt")) & blank(F.col("cmplnt_to_dt"))),
                                       F.lit(False))
    for c in ("cmplnt_fr_tm", "cmplnt_to_tm"):
        checks[c] = F.coalesce(is_repairable_time(F.col(c)), F.lit(False))
    checks["ofns_dictionary"] = F.col(OFFENSE_ENTRY).isNotNull()
    checks["pd_dictionary"] = F.col(DETAIL_ENTRY).isNotNull()
    return [(name, checks[name]) for name in GATE_NAMES]


def kept() -> Column:
    """True when a record passes every gate."""
    out = None
    for _, ok in gate_checks():
        out = ok if out is None else (out & ok)
    return out


def cleaned_values() -> list[Column]:
    """The 24 output columns of a kept record: repaired times and dictionary descriptions.

    A gated column of a kept record passed its check, so it is never null; only the ungated
    columns need null read as ''.
    """
    out = []
    for c in COLUMNS:
        if c in ("cmplnt_fr_tm", "cmplnt_to_tm"):
            out.append(repair_midnight(F.col(c)).alias(c))
        elif c == "ofns_desc":
            out.append(F.col(OFFENSE_ENTRY).alias(c))
        elif c == "pd_desc":
            out.append(F.col(DETAIL_ENTRY).alias(c))
        elif c in CHECKED_GATES:
            out.append(F.col(c))
        else:
            out.append(as_text(c).alias(c))
    return out


def clean_complaints(records: DataFrame, lookups: Lookups) -> DataFrame:
    """The kept records, 24 text columns in source order.

    ``records`` may be the raw table (nulls and header repeats included): a header row never
    passes the gates and null is read as '' in the output.
    """
    judged = with_gate_inputs(records, lookups, exact_dictionaries=False)
    return judged.where(kept()).select(*cleaned_values())


def rejected_complaints(records: DataFrame, lookups: Lookups) -> DataFrame:
    """Every dropped record: ``cmplnt_num, failed, raw_values``; failed lists its gates in order."""
    judged = with_gate_inputs(records, lookups, exact_dictionaries=True)
    failed = F.array_compact(F.array(*[F.when(~ok, F.lit(name)) for name, ok in gate_checks()]))
    return (judged.where(~kept())
            .select("cmplnt_num", failed.alias("failed"),
                    F.array(*[F.col(c) for c in COLUMNS]).alias("raw_values")))


def clean_reconciliation(records: DataFrame, lookups: Lookups) -> DataFrame:
    """Raw against kept records per delivered borough text, in one pass and one small shuffle."""
    judged = with_gate_inputs(records, lookups, exact_dictionaries=False)
    counts = judged.groupBy("boro_nm").agg(F.count(F.lit(1)).alias("raw_rows"),
                                           F.count_if(kept()).alias("kept_rows"))
    return counts.select(
        "boro_nm", "raw_rows", F.col("kept_rows").cast("bigint").alias("kept_rows"),
        (F.col("raw_rows") - F.col("kept_rows")).cast("bigint").alias("dropped_rows"),
        ((F.col("raw_rows") - F.col("kept_rows")) / F.col("raw_rows")).alias("drop_share"))


def typed_value(name: str, source: str) -> Column:
    """One typed column of a cleaned record.

    Cleaned records passed their gates, so codes, precinct and coordinates are known to be
    integers and numbers and parse with a plain cast; start and end dates were never gated and
    keep the full date test.
    """
    c = F.col(source)
    if name in ("from_date", "to_date"):
        return parse_date(c)
    if name == "report_date":
        return F.try_to_date(c, "M/d/yyyy")
    if name in ("offense_code", "detail_code", "precinct"):
        return c.try_cast("int")
    if name in ("x_coord", "y_coord", "latitude", "longitude"):
        return F.replace(c, F.lit(","), F.lit("")).try_cast("double")
    return c


def type_complaints(clean: DataFrame) -> DataFrame:
    """The typed view of cleaned records: dates, integers and doubles parsed from the text.

    Meant for records the cleaning job kept (see ``typed_value``).
    """
    return clean.select(*[typed_value(n, s).cast(t).alias(n) for n, t, s in TYPED_COLUMNS])

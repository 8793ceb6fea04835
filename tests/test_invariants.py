"""Laws that hold between the jobs on the real tables, and independence from partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from blotter.operators import checks as C
from blotter.operators import cleaning as K
from blotter.operators import quality as Q
from blotter.operators import reports as R
from blotter.plans import inputs
from blotter.schema import COLUMNS


@pytest.fixture(scope="module")
def tables(spark, odd):
    recs = inputs.records(spark, odd)
    lookups = inputs.lookups_for(spark, odd, recs)
    typed = inputs.typed(spark, odd)
    return recs, lookups, typed


def test_valid_plus_invalid_is_the_record_count(tables):
    recs, lookups, _ = tables
    n = recs.count()
    counts = Q.validity_counts(C.judge(recs, lookups, COLUMNS)).collect()
    assert len(counts) == 24 and all(r.n_valid + r.n_invalid == n for r in counts)


def test_kept_plus_rejected_is_every_record(tables):
    recs, lookups, typed = tables
    rejected = K.rejected_complaints(recs, lookups)
    assert typed.count() + rejected.count() == recs.count()
    assert rejected.where(F.size("failed") == 0).count() == 0


def test_reports_roll_up_to_the_cleaned_count(tables):
    _, _, typed = tables
    n = typed.count()
    for op in (R.count_by_year, R.count_by_month, R.count_by_weekday, R.count_by_daypart,
               R.count_by_status, R.count_by_law_category, R.count_by_borough, R.count_by_location):
        assert op(typed).agg(F.sum("n")).collect()[0][0] == n, op.__name__
    by_borough = {r.borough: r.n for r in R.count_by_borough(typed).collect()}
    rolled = {r.borough: r.s for r in R.count_by_borough_year(typed).groupBy("borough")
              .agg(F.sum("n").alias("s")).collect()}
    assert rolled == by_borough
    cube = R.borough_law_year_cube(typed)
    grand = cube.where(F.col("borough").isNull() & F.col("law_category").isNull()
                       & F.col("year").isNull()).collect()
    assert [r.n for r in grand] == [n]


def test_cleaning_twice_changes_nothing(spark, tables):
    recs, _, _ = tables
    precincts = spark.read.parquet(f"{recs.inputFiles()[0].rsplit('/', 1)[0]}/precincts.parquet")
    once = K.clean_complaints(recs, K.cleaning_lookups(recs, precincts))
    twice = K.clean_complaints(once, K.cleaning_lookups(once, precincts))
    assert sorted(once.collect()) == sorted(twice.collect())


def test_results_do_not_depend_on_partitioning(spark, tables):
    recs, lookups, _ = tables
    precincts = lookups.precincts
    base = None
    for parts in (1, 7):
        spread = recs.repartition(parts)
        clean = K.clean_complaints(spread, K.cleaning_lookups(spread, precincts))
        typed = K.type_complaints(clean)
        result = (sorted(R.top_parks_per_borough(typed).collect()),
                  sorted(R.count_by_borough_year(typed).collect()),
                  sorted(K.cleaning_lookups(spread, precincts).offense_dictionary.collect()))
        if base is None:
            base = result
        assert result == base


def test_fast_gate_predicates_agree_with_the_labelled_rules(spark, odd):
    from blotter.functions.text import is_repairable_time, is_time, repair_midnight
    recs = inputs.records(spark, odd)
    lookups = inputs.lookups_for(spark, odd, recs)
    judged = C.judge(recs, lookups, COLUMNS)
    raw = inputs.read_table(spark, odd, "complaints")
    for column in K.CHECKED_GATES:
        mismatch = judged.where(C.is_valid(column) != (F.col(C.reason_column(column)) == "VALID"))
        assert mismatch.count() == 0, column
    for column in C.TIME_COLUMNS:
        fast = F.coalesce(is_repairable_time(F.col(column)), F.lit(False))
        slow = F.coalesce(is_time(repair_midnight(F.coalesce(F.col(column), F.lit("")))), F.lit(False))
        assert raw.where(fast != slow).count() == 0, column

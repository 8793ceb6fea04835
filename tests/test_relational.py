"""Projections, filters, keyed joins and unions used by the checks and reports."""

from __future__ import annotations

from blotter.operators import relational as RL
from blotter.sources.tables import complaint_records
from records import record, table


def test_projections_and_filters(spark):
    recs = complaint_records(table(spark, [record(cmplnt_num="1", boro_nm="BRONX", parks_nm=" "),
                                           record(cmplnt_num="2", boro_nm="QUEENS", parks_nm="P")]))
    assert RL.project_keyed_column(recs, "boro_nm").columns == ["cmplnt_num", "value"]
    assert RL.project_columns(recs, ["boro_nm", "cmplnt_num"]).columns == ["boro_nm", "cmplnt_num"]
    assert [r.cmplnt_num for r in RL.filter_non_blank(recs, "parks_nm").collect()] == ["2"]
    assert [r.cmplnt_num for r in RL.filter_group(recs, "boro_nm", ["BRONX"]).collect()] == ["1"]


def test_keyed_join_multiplies_repeated_keys_and_union_keeps_repeats(spark):
    a = spark.createDataFrame([("1", "x"), ("1", "y"), ("2", "z")], "cmplnt_num string, a string")
    b = spark.createDataFrame([("1", "p"), ("1", "q"), ("3", "r")], "cmplnt_num string, b string")
    joined = RL.join_keyed_columns([a, b])
    assert joined.count() == 4 and {r.cmplnt_num for r in joined.collect()} == {"1"}
    both = RL.union_valid_corrected(a, a.select("a", "cmplnt_num"))
    assert both.count() == 6


def test_top_k_ties_and_small_inputs(spark):
    counts = spark.createDataFrame([("b", 3), ("a", 3), ("c", 1)], "label string, n bigint")
    assert [(r.rank, r.label) for r in RL.top_k(counts, "label", 2).collect()] == [(1, "a"), (2, "b")]
    assert [r.label for r in RL.top_k(counts, "label", 5, descending=False).collect()] == ["c", "a", "b"]
    grouped = spark.createDataFrame([("g", "b", 1), ("g", "a", 1), ("h", "z", 9)],
                                    "grp string, label string, n bigint")
    out = sorted((r.grp, r.rank, r.label) for r in RL.top_k_per_group(grouped, "grp", "label", 1).collect())
    assert out == [("g", 1, "a"), ("h", 1, "z")]

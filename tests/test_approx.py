"""Approximate reports stay within their stated error of the exact answer."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from blotter.operators import approx as A
from blotter.operators.reports import report_delay_days
from blotter.plans import inputs


def test_approximations_are_within_bounds(spark, small):
    typed = inputs.typed(spark, small).cache()
    exact = {r.year: (r.rows, r.keys) for r in typed.groupBy(F.year("report_date").alias("year"))
             .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("cmplnt_num").alias("keys"))
             .collect()}
    got = {r.year: r for r in A.approx_distinct_keys_by_year(typed).collect()}
    assert set(got) == set(exact)
    for year, (rows, keys) in exact.items():
        assert got[year].rows == rows
        assert abs(got[year].distinct_keys - keys) <= 0.02 * keys

    delays = {}
    for r in report_delay_days(typed).collect():
        delays.setdefault(r.year, []).append(r.delay)
    quantiles = {r.year: r for r in A.approx_report_delay_quantiles(typed).collect()}
    assert set(quantiles) == set(delays)
    for year, values in delays.items():
        values.sort()
        n, tol = len(values), math.ceil(0.01 * len(values))
        assert quantiles[year].n == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(quantiles[year], name)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= tol

    total = typed.count()
    true = {r.premises: r.n / total for r in typed.groupBy("premises").count()
            .withColumnRenamed("count", "n").collect()}
    shares = {r.premises: r.share for r in A.approx_top_premises(typed).collect()}
    assert all(p in shares for p, s in true.items() if s >= 0.01)
    assert all(true[p] >= 0.005 and abs(s - true[p]) <= 0.001 for p, s in shares.items())
    typed.unpersist()

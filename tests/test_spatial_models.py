"""Hotspots against a brute-force grouping, and the models against held-out data."""

from __future__ import annotations

from collections import deque

from blotter.operators import explore as E
from blotter.operators import models as M
from blotter.operators import spatial as SP
from blotter.plans import inputs


def _brute_force_hotspots(grid_rows):
    totals = {}
    for r in grid_rows:
        totals[r.borough] = totals.get(r.borough, 0) + r.n
    dense = {(r.borough, r.lat_cell, r.lon_cell): r.n for r in grid_rows
             if r.n * 200 >= totals[r.borough]}
    out = {}
    for cell in dense:
        if cell in out:
            continue
        group, queue = [cell], deque([cell])
        seen = {cell}
        while queue:
            b, a, o = queue.popleft()
            for other in dense:
                if other not in seen and other[0] == b and abs(other[1] - a) <= 1 and abs(other[2] - o) <= 1:
                    seen.add(other)
                    group.append(other)
                    queue.append(other)
        root = min((c[1], c[2]) for c in group)
        total = sum(dense[c] for c in group)
        for c in group:
            out[c] = (dense[c], root[0], root[1], total)
    return out


def test_hotspot_cells_match_brute_force(spark, small):
    grid = E.point_density_grid(inputs.typed(spark, small)).cache()
    want = _brute_force_hotspots(grid.collect())
    got = {(r.borough, r.lat_cell, r.lon_cell): (r.n, r.hotspot_lat_cell, r.hotspot_lon_cell, r.hotspot_n)
           for r in SP.hotspot_cells(grid).collect()}
    assert got == want and len(got) > 0
    grid.unpersist()


def test_hotspot_clusters_cover_every_point(spark, tiny):
    typed = inputs.typed(spark, tiny)
    clusters = SP.hotspot_clusters(typed, k=3).collect()
    assert sum(r.n for r in clusters) == typed.count()
    assert all(40.49 <= r.center_latitude <= 40.93 for r in clusters)


def test_forecast_beats_the_error_bound_at_scale(spark, medium):
    typed = inputs.typed(spark, medium).cache()
    forecast = M.monthly_count_forecast(typed).cache()
    rows = forecast.collect()
    assert len(rows) == 12 * len({r.borough for r in rows}) and all(r.forecast >= 0 for r in rows)
    err = M.forecast_error(forecast, typed).collect()[0]
    assert err.mape <= 0.15
    typed.unpersist()


def test_forecast_ignores_the_target_year(spark, tiny):
    from pyspark.sql import functions as F
    typed = inputs.typed(spark, tiny)
    with_target = sorted(M.monthly_count_forecast(typed).collect())
    without = sorted(M.monthly_count_forecast(typed.where(F.year("report_date") != 2016)).collect())
    assert with_target == without


def test_law_category_model_scores_held_out_rows(spark, small):
    typed = inputs.typed(spark, small)
    scored = M.law_category_model(typed, max_iter=10).cache()
    summary = M.law_category_accuracy(scored).collect()[0]
    n = typed.count()
    assert 0.1 * n <= summary.scored <= 0.3 * n
    # No worse than always answering the commonest category, less a margin for noise.
    assert summary.accuracy >= summary.baseline - 0.05
    scored.unpersist()

"""Tables are replaced safely, and surges raise the same alerts in any batching."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F
from test_streams import _collect, _write_parts

from blotter.plans import inputs, runs
from blotter.plans import streams as S
from blotter.sources import sinks
from blotter.sources.tables import read_complaint_lines, read_precincts
from blotter.streaming import deliveries as D
from blotter.streaming.alerts import surge_alerts


def test_a_stopped_replacement_keeps_a_whole_table(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    spark.range(5).write.parquet(path)
    # Stopped while rows are written: the old table stays, and the half one is written anew.
    (tmp_path / "table_next").mkdir()
    (tmp_path / "table_next" / "part-0.parquet").write_text("made-up half-written file")
    sinks.settle_table(spark, path)
    assert spark.read.parquet(path).count() == 5
    # The new table reads the one that it replaces.
    sinks.replace_table(spark.read.parquet(path).where("id > 2"), path)
    assert spark.read.parquet(path).count() == 2 and sinks.earlier_tables(spark, path) == 1
    # Stopped after the old table was moved aside.
    spark.range(9).write.parquet(f"{path}_next")
    os.rename(path, f"{path}_before-1")
    sinks.settle_table(spark, path)
    assert spark.read.parquet(path).count() == 9 and sinks.earlier_tables(spark, path) == 2
    assert spark.read.parquet(f"{path}_before-0").count() == 5


def test_refresh_after_a_stop_gives_the_same_table_and_report(spark, tiny, tmp_path, monkeypatch):
    out = str(tmp_path / "out")
    inputs.cleaned(spark, tiny).write.parquet(f"{out}/cleaned_table")
    before = _collect(spark.read.parquet(f"{out}/cleaned_table"))
    shutil.copytree(out, f"{out}-whole")
    report = _collect(spark.read.parquet(runs.run_deliveries(spark, tiny, f"{out}-whole")))
    merged = _collect(spark.read.parquet(f"{out}-whole/cleaned_table"))
    assert merged != before and sum(r[3] for r in report) == len(merged)

    def stop(*_):
        raise RuntimeError("made-up stop")

    with monkeypatch.context() as patched:
        patched.setattr(sinks, "replace_table", stop)
        with pytest.raises(RuntimeError):
            runs.run_deliveries(spark, tiny, out)
    assert _collect(spark.read.parquet(f"{out}/cleaned_table")) == before
    assert _collect(spark.read.parquet(runs.run_deliveries(spark, tiny, out))) == report
    assert _collect(spark.read.parquet(f"{out}/cleaned_table")) == merged
    # Nothing new has come since: the table and its counts stay as they are.
    again = _collect(spark.read.parquet(runs.run_deliveries(spark, tiny, out)))
    assert _collect(spark.read.parquet(f"{out}/cleaned_table")) == merged and all(r[4] == 0 for r in again)


def test_alerts_do_not_depend_on_batches(spark, small, tmp_path):
    lines = read_complaint_lines(spark, small).cache()
    bounds = lines.select(F.percentile_approx("line_no", [0.3, 0.31, 0.8])).first()[0]
    parts = [lines.where((F.col("line_no") > a) & (F.col("line_no") <= b))
             for a, b in zip([-1, *bounds], [*bounds, 10**9])]
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    for first, last in ((0, 2), (2, 4)):
        _write_parts(spark, parts[first:last], folder, start=first)
        D.run_to_completion(spark, folder, "part-*", inputs.records(spark, small), read_precincts(spark, small), out=out,
                            max_files_per_trigger=1, with_alerts=True)
    alerts = _collect(surge_alerts(spark, out))
    assert alerts and alerts == _collect(S.precinct_surge_alerts(spark, small))

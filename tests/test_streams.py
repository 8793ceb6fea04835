"""The delivery stream's final result does not depend on batching, arrival order or restarts."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import reference
from blotter.plans import inputs
from blotter.plans import streams as S
from blotter.sources.tables import read_complaint_lines, read_precincts
from blotter.streaming import deliveries as D


@pytest.fixture(scope="module")
def chunks(spark, tiny, tmp_path_factory):
    """The tiny table's lines split into arrival files, plus a made-up redelivery of the first
    delivery file and a few of its lines arriving late."""
    lines = read_complaint_lines(spark, tiny).cache()
    first_file = lines.agg(F.min("file_name")).collect()[0][0]
    top = lines.agg(F.max("line_no")).collect()[0][0]
    redelivered = (lines.where(F.col("file_name") == first_file)
                   .withColumn("line_no", F.col("line_no") + top + 1)
                   .withColumn("received_at", F.col("received_at") + F.expr("INTERVAL 3 DAYS")))
    everything = lines.unionByName(redelivered)
    late = everything.where((F.col("file_name") == first_file) & (F.col("line_no") % 7 == 3)
                            & (F.col("line_no") <= top))
    on_time = everything.join(late.select("line_no"), "line_no", "left_anti")
    bounds = on_time.select(F.percentile_approx("line_no", [0.25, 0.5, 0.75])).collect()[0][0]
    parts = []
    lo = -1
    for hi in bounds + [2 * top + 10]:
        parts.append(on_time.where((F.col("line_no") > lo) & (F.col("line_no") <= hi)))
        lo = hi
    parts.insert(len(parts) - 1, late)
    return everything, parts


def _write_parts(spark, parts, folder, start=0):
    """Write each part as one Parquet file; files arrive in modification-time order."""
    os.makedirs(folder, exist_ok=True)
    now = dt.datetime.now().timestamp()
    for i, part in enumerate(parts, start):
        path = f"{folder}/part-{i:03d}.parquet"
        table = pa.Table.from_pandas(part.toPandas(), preserve_index=False)
        pq.write_table(table.cast(pa.schema([("line_no", pa.int64()), ("received_at", pa.timestamp("us", tz="UTC")),
                                             ("file_name", pa.string()), ("line", pa.string())])), path)
        os.utime(path, (now + i, now + i))


def _collect(df):
    return sorted(tuple(r) for r in df.collect())


def _run(spark, tiny, folder, out, per_trigger=None):
    return D.run_to_completion(spark, folder, "part-*", inputs.records(spark, tiny),
                               read_precincts(spark, tiny), out=out,
                               max_files_per_trigger=per_trigger)


def test_batching_and_late_lines_do_not_change_the_result(spark, tiny, chunks, tmp_path):
    everything, parts = chunks
    one = tmp_path / "one"
    _write_parts(spark, [everything], str(one / "in"))
    single = _run(spark, tiny, str(one / "in"), str(one / "out"))
    many = tmp_path / "many"
    _write_parts(spark, parts, str(many / "in"))
    batched = _run(spark, tiny, str(many / "in"), str(many / "out"), per_trigger=1)
    assert D.cleaned_deliveries(spark, single).count() > 0
    assert _collect(D.cleaned_deliveries(spark, single)) == _collect(D.cleaned_deliveries(spark, batched))
    assert _collect(D.borough_year_counts(spark, single)) == _collect(D.borough_year_counts(spark, batched))
    # The redelivered copies (numbered after every original line) never win.
    kept = D.cleaned_deliveries(spark, batched)
    first_file = everything.agg(F.min("file_name")).collect()[0][0]
    originals = everything.where(F.col("file_name") == first_file).count() // 2
    top = everything.agg(F.max("line_no")).collect()[0][0] - originals
    assert kept.where((F.col("file_name") == first_file) & (F.col("line_no") > top)).count() == 0
    assert kept.where(F.col("file_name") == first_file).count() > 0


def test_restart_neither_loses_nor_repeats(spark, tiny, chunks, tmp_path):
    everything, parts = chunks
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    _write_parts(spark, parts[:2], folder)
    _run(spark, tiny, folder, out, per_trigger=1)
    _write_parts(spark, parts[2:], folder, start=2)
    _run(spark, tiny, folder, out, per_trigger=1)
    ref = tmp_path / "ref"
    _write_parts(spark, [everything], str(ref / "in"))
    single = _run(spark, tiny, str(ref / "in"), str(ref / "out"))
    assert _collect(D.cleaned_deliveries(spark, out)) == _collect(D.cleaned_deliveries(spark, single))
    assert _collect(D.borough_year_counts(spark, out)) == _collect(D.borough_year_counts(spark, single))


def test_smaller_number_arriving_later_wins(spark, tiny, tmp_path):
    """The same line, and a made-up one that isn't CSV, first as number 50, after a restart as 10, then as 70."""
    line = read_complaint_lines(spark, tiny).join(
        S.stream_clean_deliveries(spark, tiny).select("line_no").limit(1), "line_no").cache()
    line = line.unionByName(line.withColumn("line", F.lit('1,"never closed')))
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    counts = []
    for at, number in enumerate((50, 10, 70)):
        _write_parts(spark, [line.withColumn("line_no", F.lit(number).cast("bigint"))], folder, start=at)
        _run(spark, tiny, folder, out)
        counts.append(_collect(D.borough_year_counts(spark, out)))
    assert [r.line_no for r in D.cleaned_deliveries(spark, out).collect()] == [10]
    assert [(r.line_no, r.line) for r in D.malformed_deliveries(spark, out).collect()] == [(10, '1,"never closed')]
    assert counts[0] == counts[1] == counts[2] and counts[0][0][2] == 1


def test_lines_in_a_folder_of_files_are_read(spark, small, tmp_path):
    for name in ("complaints", "housing_developments", "precincts"):
        shutil.copyfile(f"{small}/{name}.parquet", tmp_path / f"{name}.parquet")
    table = tmp_path / "complaint_lines.parquet"
    lines = read_complaint_lines(spark, small)
    lines.repartition(3).write.parquet(str(table))
    for job in (S.stream_clean_deliveries, S.precinct_surge_alerts):
        expected = _collect(job(spark, small))
        assert expected and _collect(job(spark, str(tmp_path))) == expected
    lines.where("false").write.mode("overwrite").parquet(str(table))
    assert S.precinct_surge_alerts(spark, str(tmp_path)).count() == 0


def test_damaged_counts_are_an_error(spark, tmp_path):
    folder = tmp_path / "out" / "counts"
    assert D.borough_year_counts(spark, str(tmp_path / "out")).count() == 0
    (folder / "v=3").mkdir(parents=True)
    (folder / "stray").mkdir()
    (folder / "v=3" / "part-0.parquet").write_text("made-up damage")
    with pytest.raises(Exception):
        D.borough_year_counts(spark, str(tmp_path / "out")).count()


def test_stream_jobs_match_reference_sql(spark, small):
    con = reference.connect(small)
    for name in ("stream_clean_deliveries", "stream_borough_year_counts", "rejected_complaint_lines"):
        cols, got = reference.spark_rows(getattr(S, name)(spark, small))
        want = reference.sql_rows(con, getattr(S, f"{name.upper()}_SQL"), cols)
        assert got == want, reference.diff(got, want)


def test_upsert_twice_is_the_same_table(spark, tiny):
    from blotter.operators.upsert import upsert_latest
    base = inputs.cleaned(spark, tiny)
    updates = S.stream_clean_deliveries(spark, tiny)
    once = upsert_latest(base, updates)
    twice = upsert_latest(once, updates)
    assert _collect(once) == _collect(twice)

"""Every job with reference SQL returns exactly what the SQL returns, on the small tables and on
the copy full of nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

import reference
from blotter.plans import catalog

SQL = catalog.reference_sql()
JOBS = catalog.jobs()


@pytest.fixture(scope="module")
def connections(tiny, odd):
    return {"tiny": (tiny, reference.connect(tiny)), "odd": (odd, reference.connect(odd))}


@pytest.mark.parametrize("folder", ["tiny", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, connections, folder, name):
    data_dir, con = connections[folder]
    cols, got = reference.spark_rows(JOBS[name](spark, data_dir))
    want = reference.sql_rows(con, SQL[name], cols)
    assert got == want, reference.diff(got, want)


def test_every_job_is_registered():
    assert len(JOBS) >= 80
    assert set(SQL) <= set(JOBS)

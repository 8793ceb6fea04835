"""Physical plans: no Python in the cleaning path, no shuffle of the complaint table, pruned scans."""

from __future__ import annotations

import contextlib
import io

from blotter.plans import inputs
from blotter.operators import reports as R


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _tree(plan: str) -> str:
    """The operator tree at the top of a formatted plan, without the per-node details."""
    return plan.split("\n\n", 1)[0]


def test_cleaning_runs_without_python_and_broadcasts_every_lookup(spark, tiny):
    plan = _plan(inputs.cleaned(spark, tiny))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "SortMergeJoin" not in plan
    assert _tree(plan).count("BroadcastHashJoin") == 3


def test_reports_read_only_the_columns_they_use(spark, tiny):
    plan = _plan(R.count_by_borough(inputs.typed(spark, tiny)))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    main = max(schemas, key=len)
    for unused in ("parks_nm", "hadevelopt", "ofns_desc", "pd_desc"):
        assert unused not in main
    assert any(line.count(":") == 2 for line in schemas)

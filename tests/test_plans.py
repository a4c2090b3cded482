"""Every job plans without the operators that do not scale."""

import contextlib
import inspect
import io

import pytest

from cardrecon import jobs
from tests.conftest import data_dir

FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython")
SKIP = {"ingest_stream", "reconcile_stream", "close_day", "order_by_coupon"}
NAMES = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
               if f.__module__ == jobs.__name__ and not n.startswith("_") and n not in SKIP)


@pytest.mark.parametrize("name", NAMES)
def test_plan_has_no_unscalable_operator(spark, name):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        getattr(jobs, name)(spark, data_dir("sf0.001")).explain()
    plan = buf.getvalue()
    found = [op for op in FORBIDDEN if op in plan]
    assert not found, f"{name}: {found}"
    # A single-partition exchange is only fine above a partial aggregate (one row per partition).
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1] if i + 1 < len(lines) else ""
            assert "partial_" in child, f"{name}: single-partition exchange over {child.strip()[:80]}"

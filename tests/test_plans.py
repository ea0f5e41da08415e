"""Plan checks: stored stages keep Python out of every job, and nothing runs in a single partition."""

from __future__ import annotations

import contextlib
import inspect
import io
import os

import pytest

from kessan import jobs

JOBS = sorted(name for name, fn in vars(jobs).items()
              if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
              and list(inspect.signature(fn).parameters) == ["spark", "landing_dir"])
PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "PythonUDF")
# Member bytes are never stored, so the one job that returns them unzips archives itself.
UNZIPS = {"unpack_filing_archives"}


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name", JOBS)
def test_plan(spark, data_root, name):
    folder = os.path.join(data_root, "sf0.001")
    plan = _plan(getattr(jobs, name)(spark, folder))
    if name not in UNZIPS:
        assert not [n for n in PYTHON_NODES if n in plan], plan
    assert "SinglePartition" not in plan, plan

"""Every job that has reference SQL beside it must return what that SQL returns.

Jobs and their SQL are paired by name: ``quarry.plans.<module>.<job>`` and the constant
``<JOB>_SQL`` in the same module. Both run over the same Parquet tables, the regular set and
the set with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import quarry.plans
from oracle import compare


def _pairs():
    out = []
    for info in pkgutil.iter_modules(quarry.plans.__path__):
        mod = importlib.import_module(f"quarry.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[: -len("_SQL")].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(mod, attr), id=f"{info.name}.{fn.__name__}"))
    return out


PAIRS = _pairs()


def test_pairs_found():
    assert len(PAIRS) >= 40


@pytest.mark.parametrize("fn,sql", PAIRS)
def test_matches_sql(spark, sf001, fn, sql):
    assert compare(fn(spark, sf001), sql, sf001) == []


@pytest.mark.parametrize("fn,sql", PAIRS)
def test_matches_sql_on_odd_rows(spark, odd, fn, sql):
    assert compare(fn(spark, odd), sql, odd) == []

"""Every report with reference SQL matches it, on a scale of the test tables and
on the small copy with nulls, repeated rows and repeated keys."""

import importlib
import os

import pytest

from tests.oracle import assert_same

MODULES = (
    "accuracy",
    "acquisition",
    "budget",
    "current_state",
    "cycle",
    "derivation",
    "exceptions",
    "history",
    "pos",
    "reconciliation",
    "stock",
    "storage",
    "streams",
)
# Reports that round halves: a last-digit difference is allowed at exact ties.
ROUNDED = {"compose_forecast", "weeks_of_supply", "monthly_to_weekly", "score_snapshots"}


def _pairs():
    for module_name in MODULES:
        module = importlib.import_module(f"plandesk.plans.{module_name}")
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                if callable(getattr(module, name, None)):
                    yield module_name, name


PAIRS = sorted(_pairs())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("module_name,name", PAIRS)
def test_report_matches_sql(spark, data_dir, scale, module_name, name):
    root = os.path.join(data_dir, scale)
    module = importlib.import_module(f"plandesk.plans.{module_name}")
    report = getattr(module, name)(spark, root)
    sql = getattr(module, name.upper() + "_SQL")
    rows = assert_same(report, root, sql, abs_=0.0100001 if name in ROUNDED else 1e-6)
    assert rows > 0, f"{name} returned no rows at {scale}"


def test_every_report_module_has_sql_pairs():
    assert len(PAIRS) >= 60

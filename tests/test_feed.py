"""Feed reports, alert outcomes and correlations on small hand-made rows."""

from __future__ import annotations

import json
import math
import os

import duckdb
import pytest

from tests.helpers import at, ticks
from tickscope.operators import market as mk
from tickscope.plans.sql import load


def test_correlations(spark):
    prices = {"A": [1, 2, 3, 6, 3], "B": [2, 4, 6, 12, 6], "C": [8, 4, 2, 1, 0.5], "D": [1, 1.5, None, 2, 4]}
    rows = [(s, 3600 * h + k, float(p)) for s, ps in prices.items() for h, p in enumerate(ps) if p for k in (0, 5)]
    found = {(r["symbol_a"], r["symbol_b"]): (r["common_hours"], r["correlation"]) for r in
             mk.coin_correlations(ticks(spark, rows)).collect()}
    assert set(found) == {(a, b) for a in "ABCD" for b in "ABCD" if a < b}
    assert found["A", "B"] == (4, pytest.approx(1.0)) and found["A", "C"] == (4, None)
    assert found["A", "D"] == (2, pytest.approx(-1.0)) and found["C", "D"] == (2, None)

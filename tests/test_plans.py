"""Plan shape: built-in expressions only, pruned scans, no single-task windows over ticks."""

from __future__ import annotations

import re

import pytest

from tickscope.plans import  market


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sparklines_limit_before_shuffle(spark, sf0001):
    df = market.sparklines(spark, sf0001)
    df.collect()
    assert "WindowGroupLimit" in _plan(df)

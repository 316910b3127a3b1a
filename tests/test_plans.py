"""Physical plans stay JVM-side and keep filters and pruning at the scan."""

from __future__ import annotations

import pytest

from chargeyard.plans import  stage
from chargeyard.plans.common import silver_rows, stage_rows, tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_stage_has_no_python_evaluation(spark, small_root):
    plan = _plan(stage_rows(tables(spark, small_root)))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_prunes_columns(spark, small_root):
    plan = _plan(stage.require_present_prices(spark, small_root))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "tall_charge_rows" in line][0]
    assert "code_4_type" not in scan and "modifiers" not in scan


def test_silver_has_no_shuffle_except_document_spread(spark, small_root):
    plan = _plan(silver_rows(tables(spark, small_root)))
    assert plan.count("Exchange hashpartitioning") <= 1



def _broadcast_parts(plan: str) -> list[str]:
    """The text of everything below each broadcast of a plan."""
    lines, parts = plan.splitlines(), []
    for i, line in enumerate(lines):
        if "BroadcastExchange" in line:
            depth = line.index("BroadcastExchange")
            below = lines[i + 1:]
            end = next((n for n, other in enumerate(below) if len(other) - len(other.lstrip(" :+-")) <= depth), len(below))
            parts.append("\n".join(below[:end]))
    return parts

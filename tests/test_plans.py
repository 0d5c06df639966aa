"""Shapes of physical plans: one exchange for the panel, no row-at-a-time Python,
no nested-loop or cartesian joins."""

from __future__ import annotations

import pytest

from barloom.operators import quality as Q
from barloom.plans import common, indicators, profile
from barloom.sources.tables import read_landing

BAD = ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_panel_has_one_exchange_on_the_symbol(spark, small_dir):
    """The dedupe shuffles partial aggregates on (symbol, date); the windows and the
    recurrence pass then share a single exchange on the symbol."""
    import re
    plan = _plan(common.panel(spark, small_dir))
    assert len(re.findall(r"Exchange hashpartitioning\(symbol#\d+, date#\d+, \d+\)", plan)) == 1
    assert len(re.findall(r"Exchange hashpartitioning\(symbol#\d+, \d+\)", plan)) == 1
    assert plan.count("Exchange") == 2
    assert "FlatMapGroupsInArrow" in plan and "partial_min" in plan


def _coverage(spark, data_dir):
    return Q.coverage(common.bars(spark, data_dir))


def _audit(spark, data_dir):
    return Q.audit_landing(read_landing(spark, data_dir))


@pytest.mark.parametrize("query", [
    common.panel, _coverage, _audit, profile.correlation_matrix, profile.describe_columns,
    profile.return_histogram, profile.volatility_ranking,
])
def test_no_row_at_a_time_python_or_cross_joins(spark, small_dir, query):
    plan = _plan(query(spark, small_dir))
    assert not [b for b in BAD if b in plan]


def test_columns_are_pruned_at_the_scan(spark, small_dir):
    from barloom.plans import runs
    plan = _plan(runs.training_history(spark, small_dir))
    assert "ReadSchema: struct<run_id:bigint,epoch:int,loss:double>" in plan


@pytest.mark.parametrize("query", [profile.symbol_close_stats, profile.correlation_matrix,
                                   indicators.next_close_label])
def test_recurrences_run_only_where_they_are_read(spark, small_dir, query):
    """Queries over closes skip the recurrence pass; correlations read stored moments."""
    assert "FlatMapGroupsInArrow" not in _plan(query(spark, small_dir))

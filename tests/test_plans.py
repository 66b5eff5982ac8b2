"""Plan shape: filters reach the scan, no Python UDFs, no cartesian products."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerloom.plans import jobs
from ledgerloom.plans.close import Ledger


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_run_date_filter_is_pushed_into_the_scan(spark, small_tables):
    plan = _plan(jobs.conform_feed_a(spark, small_tables))
    assert "PushedFilters: [IsNotNull(fechacomprobanteok), EqualTo(fechacomprobanteok" in plan
    assert "descripcion" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_reconciliation_plans_have_no_python_or_cartesian_steps(spark, small_tables):
    for df in (jobs.pass_undated(spark, small_tables), jobs.recon_right_only(spark, small_tables),
               jobs.hot_key_fanout(spark, small_tables)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_close_plan_stays_small_after_every_rule(spark, small_tables):
    ledger = Ledger.open(spark, small_tables)
    from ledgerloom.plans.close import daily_close

    close = daily_close(ledger, dt.date(2026, 3, 2))
    plan = _plan(close.status().unionByName(close.exceptions.select("feed", "id", "txn_date", F.lit("").alias("status"), F.lit("").alias("rule"))))
    assert plan.count("Scan") < 60

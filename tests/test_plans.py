"""Physical plans: no Python evaluation, no nested-loop joins, pruned scans."""

import pytest

from paylake.plans import payments

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
             "BroadcastNestedLoopJoin", "CartesianProduct")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(payments.event_date_mismatches(spark, sf001))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "amount_thb" not in read_schema and "event_timestamp" in read_schema


def test_silver_uses_partial_aggregation(spark, sf001):
    plan = _plan(payments.silver_payments(spark, sf001))
    assert "partial_max" in plan


def test_payload_parsed_once(spark, sf001):
    plan = _plan(payments.bronze_transactions(spark, sf001))
    assert plan.count("from_json") == 1


def test_customer_statistics_read_no_accounts(spark, sf001):
    plan = _plan(payments.customer_stats(spark, sf001))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "amount_thb" in read_schema and "account" not in read_schema


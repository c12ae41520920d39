"""Physical-plan checks: no Python evaluation, no cartesian or nested-loop joins, and
the as-of cutoff pushed into every change-record scan."""

import re

import pytest

from helpers import data_dir
from ledgerline.plans import analytics, daily, history, hierarchy, loads, quality

AS_OF_JOBS = {
    "daily_customer_summary": daily.daily_customer_summary,
    "daily_product_summary": daily.daily_product_summary,
    "sales_by_territory_month": analytics.sales_by_territory_month,
    "customer_balance": analytics.customer_balance,
    "product_margin_monthly": analytics.product_margin_monthly,
}
OTHER_JOBS = {
    "credit_limit_as_of_order": analytics.credit_limit_as_of_order,
    "lines_at_historic_msrp": analytics.lines_at_historic_msrp,
    "top_customers_by_payments": analytics.top_customers_by_payments,
    "customer_history": history.customer_history,
    "dedupe_staged_latest": loads.dedupe_staged_latest,
    "orphan_report": quality.orphan_report,
    "team_sales_rollup": hierarchy.team_sales_rollup,
}
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted({**AS_OF_JOBS, **OTHER_JOBS}))
def test_no_python_or_cross_joins(spark, name):
    job = {**AS_OF_JOBS, **OTHER_JOBS}[name]
    plan = _plan(job(spark, data_dir("sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, op


@pytest.mark.parametrize("name", sorted(AS_OF_JOBS))
def test_as_of_cutoff_reaches_the_scans(spark, name):
    plan = _plan(AS_OF_JOBS[name](spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "src_" in line]
    assert scans
    for line in scans:
        assert re.search(r"PushedFilters: \[.*LessThan\(update_timestamp", line), line[:300]


def _scanned(df) -> set[str]:
    return set(re.findall(r"src_\w+(?=\.parquet)", _plan(df)))


def test_single_measures_read_only_the_tables_they_need(spark):
    folder = data_dir("sf0.001")
    for job, tables in ((daily.customer_new, {"src_customers"}),
                        (daily.customer_payments, {"src_payments"}),
                        (daily.customer_first_order, {"src_orders"})):
        df = job(spark, folder)
        assert "ExistingRDD" not in _plan(df)   # nothing was computed ahead
        assert tables <= _scanned(df) <= tables | {"src_customers"}


def test_lines_are_cut_to_recent_orders_before_their_current_images_are_taken(spark):
    plan = daily.customer_ordered(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan()
    lines = plan.toString().splitlines()
    scan = next(i for i, line in enumerate(lines) if "Relation" in line and "orderlinenumber" in line)
    above = [line for line in lines[:scan] if re.match(r"[ :]*(\+|:)- (Aggregate|Join)", line)]
    assert "Join LeftSemi" in above[-1]

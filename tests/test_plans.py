"""Physical plans: no Cartesian products, and Python only where a rule needs it."""

import contextlib
import io
import os

import pytest

from larder.plans import conform_jobs, fuzzy_jobs, matching_jobs, message_jobs, purchases, report_jobs, session_jobs

JVM_ONLY = {
    "purchases": purchases.purchases,
    "platform_performance": report_jobs.platform_performance,
    "slice_metrics": report_jobs.slice_metrics,
    "relative_revenue": report_jobs.relative_revenue,
    "period_revenue": report_jobs.period_revenue,
    "monthly_demand": report_jobs.monthly_demand,
    "roas_summary": report_jobs.roas_summary,
    "load_audit": report_jobs.load_audit,
    "family_price_range": report_jobs.family_price_range,
    "profile_columns": report_jobs.profile_columns,
    "enrich_messages": message_jobs.enrich_messages,
    "normalize_terms": message_jobs.normalize_terms,
    "keyword_retrieve": matching_jobs.keyword_retrieve,
    "search_columns": matching_jobs.search_columns,
    "facet_search": matching_jobs.facet_search,
    "order_status": matching_jobs.order_status,
    "latest_price": matching_jobs.latest_price,
    "diet_filter": matching_jobs.diet_filter,
    "session_preferences": session_jobs.session_preferences,
    "recommend": session_jobs.recommend,
    "filter_best_date": conform_jobs.filter_best_date,
    "fuzzy_products": fuzzy_jobs.fuzzy_products,
    "tiered_search": fuzzy_jobs.tiered_search,
}

def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(JVM_ONLY))
def test_jvm_only_plans(spark, data_root, name):
    plan = plan_text(JVM_ONLY[name](spark, os.path.join(data_root, "sf0.001")))
    assert "CartesianProduct" not in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan, f"{name} evaluates Python: {python_node}"


def test_scan_prunes_columns_and_pushes_filters(spark, data_root):
    plan = plan_text(report_jobs.customer_summary(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<segment:string,ltv:double>" in plan
    reqs = plan_text(matching_jobs.order_status(spark, os.path.join(data_root, "sf0.001")))
    assert "EqualTo(role,user)" in reqs

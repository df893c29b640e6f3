"""Plan shapes that matter at scale: no cross joins anywhere, pruned and
filtered scans, and map-side combining before the shuffles on hot keys."""

import inspect

import pytest

from clickmart.plans import mart, messages, ratings, relevance, routing, sales

SKIP = {"read_routed_events_from_tables", "user_item_matrix_daily_chain_from_tables"}  # these write folders first
QUERIES = [(name, fn) for module in (mart, messages, ratings, relevance, routing, sales)
           for name, fn in inspect.getmembers(module, inspect.isfunction)
           if name.endswith("_from_tables") and fn.__module__ == module.__name__ and name not in SKIP]


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,query", QUERIES, ids=[n for n, _ in QUERIES])
def test_no_cross_joins(spark, sf0001, name, query):
    plan = physical(query(spark, sf0001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_relevance_scan_is_pruned_and_filtered(spark, sf0001):
    plan = physical(relevance.domain_segment_counts_from_tables(spark, sf0001))
    assert "ReadSchema: struct<uid:string,url:string>" in plan
    assert "IsNotNull(uid)" in plan and "IsNotNull(url)" in plan

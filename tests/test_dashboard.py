"""The one-pass dashboard record agrees with the individual dashboard jobs."""

import pytest

from larder.plans import dashboard


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_snapshot_agrees_with_the_separate_jobs(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    snap = dashboard.dashboard_snapshot(spark, d).first()
    summary = dashboard.analytics_summary(spark, d).first()
    kpis = dashboard.dashboard_kpis(spark, d).first()
    assert snap["total_orders"] == summary["total_orders"] == kpis["total_orders"]
    assert (snap["restaurants"], snap["categories"]) == (kpis["restaurants"], kpis["categories"])
    bars = [tuple(r)[1:] for r in dashboard.restaurant_bar_shares(spark, d).orderBy("position").collect()]
    assert [(r["name"], r["count"], r["pct_of_max"]) for r in snap["top_restaurants"]] == bars
    assert [(r["name"], r["count"]) for r in snap["top_categories"]] == [(r["name"], r["count"]) for r in summary["orders_by_category"]]
    weights = [tuple(r)[1:] for r in dashboard.word_cloud_weights(spark, d).orderBy("position").collect()]
    assert [(r["word"], r["count"], r["weight"]) for r in snap["top_words"]] == weights

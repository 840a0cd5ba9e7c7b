"""Reports with no reference SQL, checked against exact or per-panel results."""

import os

from clickmart.functions.columns import ALL
from clickmart.operators import analytics as A
from clickmart.operators import marts
from clickmart.plans import queries as q
from clickmart.plans.dashboard import dashboard
from clickmart.plans.marts import MartSet


def test_approximate_fact_within_tolerance(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    m = MartSet.read(spark, folder)
    exact = {(r["date_key"], r["event_type"]): r for r in m.fact_daily_events.collect()}
    approx = {(r["date_key"], r["event_type"]): r for r in marts.build_approx_fact_daily_events(m.stg_events).collect()}
    assert exact.keys() == approx.keys()
    for col, est in (("unique_visitors", "unique_visitors_est"), ("unique_items", "unique_items_est")):
        errors = []
        for key, row in exact.items():
            truth, guess = row[col], approx[key][est]
            assert (guess == 0) == (truth == 0)
            errors.append(abs(guess - truth) / truth if truth else 0.0)
        assert max(errors) <= 0.15
        assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    for key, row in exact.items():
        assert approx[key]["total_events"] == row["total_events"]


def test_dashboard_panels_equal_the_single_panels(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    m = MartSet.read(spark, folder)
    panels = dashboard(m.fact_daily_events, m.fact_item_daily, m.dim_item, types=["view", "cart"], parents=ALL)
    lab = A.labelled_item_facts(m.fact_item_daily, m.dim_item)
    singles = {
        "events_by_day": A.events_by_day(m.fact_daily_events, types=["view", "cart"]),
        "top_selling_items": A.top_selling_items(lab),
        "funnel_by_day": A.funnel_by_day(lab),
        "total_views": A.total_views(lab),
        "list_parent_categories": A.list_parent_categories(m.dim_item),
    }
    for name, df in singles.items():
        assert panels[name].collect() == df.collect(), name
    long = q.dashboard(spark, folder)
    counts = {r["panel"]: r["count"] for r in long.groupBy("panel").count().collect()}
    assert counts["total_views"] == 1
    assert counts["events_by_day"] == A.events_by_day(m.fact_daily_events).count()

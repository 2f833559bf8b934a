"""Stored features and encoders: updating gives what computing anew gives."""

import pytest
from pyspark.sql import functions as F

from helpers import assert_same
from panelwise.plans import history, refresh
from panelwise.plans.common import feature_panel


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_refreshed_store_equals_a_fresh_one(spark, data_root, scratch, tables):
    folder, store = f"{data_root}/{tables}", f"{scratch}/features-{tables}"
    found = refresh.refresh_customer_features(spark, folder, store)
    rows = {(r["customer_ID"], r["column"]): tuple(r) for r in found.collect()}
    panel = feature_panel(spark, folder).where("split = 'test'").persist()
    fresh = history.long_summary(history.numeric_long(panel), history.SIX)
    # Exact sums and running ones may put a deviation on either side of a whole unit.
    current = refresh.stored(spark, store)
    assert_same(current.select("customer_ID", "column", *refresh.statistics()), fresh.toPandas(), abs_tol={"std": 1})
    # The same delivery again changes nothing.
    again = refresh.refresh_customer_features(spark, folder, store)
    assert {(r["customer_ID"], r["column"]): tuple(r) for r in again.collect()} == rows
    month = F.substring("S_2", 1, 7)
    last = panel.agg(F.max(month)).first()[0]
    old = {r["customer_ID"] for r in panel.where(month < last).select("customer_ID").distinct().collect()}
    new = {r["customer_ID"] for r in panel.where(month == last).select("customer_ID").distinct().collect()}
    assert {k for k, _ in rows} == new
    assert all(r[-1] == (k not in old) for (k, _), r in rows.items())
    lasts = history.long_summary(history.numeric_long(panel.where(month < last)), ("last",)).collect()
    assert {k: r[-2] for k, r in rows.items() if k[0] in old} == {(r[0], r[1]): r[2] for r in lasts if r[0] in new}

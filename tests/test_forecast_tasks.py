"""How series reach the forecasting tasks, and how draws leave them."""

import numpy as np
from barcast.plans.common import stored_closes
from barcast.plans.samples import baseline_backtest_of
from helpers import clean_of


def test_baselines_are_cut_to_the_test_range_before_they_become_rows(spark):
    found = baseline_backtest_of(clean_of(spark, {"A": [1.0 + k % 7 for k in range(80)]}))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.index("Generate explode") < plan.index("Generate posexplode") < plan.index("Join")


def test_stored_series_are_dealt_over_many_tasks(spark, scratch):
    closes = stored_closes(clean_of(spark, {s: [1.0, 2.0, 3.0] for s in "ABCD"}), scratch)
    assert closes.rdd.getNumPartitions() >= 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert closes.where("i = 1 and n = 3 and close = 2").count() == 4 == closes.count() / 3

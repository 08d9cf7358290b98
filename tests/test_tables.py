"""Loading the keyed tables."""

import datetime as dt

from tidewater.session import TASK_INPUT, bound_tasks
from tidewater.sources.tables import once_per_delivery, readings


def test_repeats_are_dropped_after_one_shuffle_without_sorting_each_part_first(spark, scratch):
    row = (1, "th_1", 5, 20.5, dt.datetime(2024, 5, 6, 6))
    rows = spark.createDataFrame([row, row, (2, *row[1:])], "seq long, id string, ts long, tmp double, arrived_at timestamp")
    rows.write.parquet(f"{scratch}/readings.parquet")
    found = readings(spark, scratch)
    assert sorted(r["seq"] for r in found.collect()) == [1, 2]
    plan = once_per_delivery(rows, "seq")._jdf.queryExecution().sparkPlan().toString()
    assert plan.index("Aggregate") < plan.index("Exchange") and "Aggregate" not in plan[plan.index("Exchange"):]


def test_tasks_take_a_bounded_share_unless_the_session_says_otherwise(spark):
    setting, size = TASK_INPUT
    before = spark.conf.get(setting, None)
    try:
        spark.conf.unset(setting)
        bound_tasks(spark)
        assert spark.conf.get(setting) == size
        spark.conf.set(setting, "5m")
        bound_tasks(spark)
        assert spark.conf.get(setting) == "5m"
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)

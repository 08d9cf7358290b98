"""Window firings where event times lie far apart, and how late rows are found."""

from pyspark.sql import functions as F

from tidewater.operators.lateness import firing_trace, late_rows, with_watermark


def test_far_off_event_times_fire_once_each(spark):
    rows = [(1, "a", 100, 1.0), (2, "a", 0, 1.0), (3, "b", 107, 1.0), (4, "a", 90_000_000_000, 1.0), (5, "b", 108, 1.0)]
    df = spark.createDataFrame(rows, "seq long, id string, ts long, tmp double")
    got = sorted((tuple(r) for r in firing_trace(df, 5, 2, 2).collect()))
    assert got == [("a", 100, 105, 1, 1, 3), ("a", 90_000_000_000, 90_000_000_005, 1, 1, None), ("b", 105, 110, 1, 1, 4)]


def test_dense_positions_spread_over_tasks(spark):
    rows = spark.range(1_000_000).select(F.col("id").alias("seq"), F.lit("a").alias("id"), F.col("id").alias("ts"))
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    try:
        spark.conf.set(setting, "false")
        held = with_watermark(rows, 2).groupBy(F.spark_partition_id()).agg(
            F.count("*").alias("rows"), F.max("wm_before").alias("latest")).collect()
    finally:
        spark.conf.set(setting, before)
    assert sum(r["rows"] for r in held) == 1_000_000 and max(r["latest"] for r in held) == 999_996
    assert len(held) > 1


def test_late_rows_need_no_row_for_each_window(spark):
    rows = [(1, "a", 100, 1.0), (2, "a", 60, 1.0), (3, "a", 70, 1.0), (4, "b", 66, None), (5, "a", 64, 1.0)]
    late = late_rows(spark.createDataFrame(rows, "seq long, id string, ts long, tmp double"), 30, 2, 2, 5)
    # before each but the first the watermark is 98; the last windows end at 90, 100, 95 and 90
    assert sorted(r["seq"] for r in late.collect()) == [2, 4, 5]
    assert "Generate" not in late._jdf.queryExecution().sparkPlan().toString()

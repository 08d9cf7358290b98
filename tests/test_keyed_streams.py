"""Stream jobs with carried state: cut anywhere and stopped in between, they give what one batch run gives."""

import datetime as dt
import pathlib
import random

import pytest
from pyspark.sql import functions as F

from tidewater.operators import  windows
from tidewater.sources.streams import read_landing
from tidewater.sources.tables import event_time_readings
from tidewater.streaming import keyed, upserts
from tidewater.streaming.jobs import run_available, window_upserts

START = dt.datetime(2024, 5, 6, 6)


@pytest.fixture(scope="module")
def readings(spark):
    """Made-up readings: few sensors, flat stretches, jumps, missing values, disorder and copies."""
    rng, clock, rows = random.Random(4), 0, []
    for seq in range(400):
        clock += rng.choice([0, 1, 300, 900, 2500])
        tmp = rng.choice([20.0, 21.5, 21.5, 22.0, 40.0, None, float("nan")])
        ts = rng.choice([clock // 1000 - rng.choice([2, 9, 70]), clock // 1000, None, 10 ** 12])
        rows.append((seq, f"th_{rng.randrange(4)}", ts, tmp, START + dt.timedelta(milliseconds=clock)))
    return spark.createDataFrame(rows, "seq long, id string, ts long, tmp double, arrived_at timestamp").persist()


@pytest.fixture(scope="module")
def lines(spark):
    texts = ["a b  c", "b", None, "", "c c a ", "d a"] * 5
    return spark.createDataFrame([(k, text) for k, text in enumerate(texts)], "line_id long, line string").persist()


def replay(spark, table, order, folder, start, slices):
    """Run ``start`` over each slice of ``table``; a slice brings copies of rows from all earlier ones."""
    total = table.count()
    for number in range(slices):
        low, high = number * total // slices, (number + 1) * total // slices
        repeats = table.where((F.col(order) < low) & (F.col(order) % 7 == 0))
        part = table.where((F.col(order) >= low) & (F.col(order) < high))
        part.unionByName(repeats).unionByName(part.where(F.col(order) % 5 == 0)).write.parquet(f"{folder}/landing/{number}")
        run_available(start(read_landing(spark, f"{folder}/landing/*", table.schema)))


def rows_of(df):
    return sorted(map(str, (tuple(r) for r in df.collect())))


def test_changed_counts_reach_the_store(spark, readings, scratch):
    written = []
    write = lambda changed, batch_id: written.append({tuple(r) for r in changed.select("id", "ct").collect()})
    replay(spark, readings, "seq", scratch, lambda s: keyed.document_counts(s, "seq", scratch, ["id"], "id string", write), 3)
    assert len(written) == 3 and written[-1] == {tuple(r) for r in readings.groupBy("id").count().collect()}


def test_window_sums_remember_a_position_instead_of_every_reading(spark, readings, scratch, slices=4):
    replay(spark, readings, "seq", scratch, lambda s: window_upserts(s, f"{scratch}/windows", f"{scratch}/kept"), slices)
    got = upserts.current(spark, f"{scratch}/windows", ["id", "window_start"]).select("id", "window_start", "window_end", "ct", F.round("sum_tmp", 6))
    valid = F.when(~F.isnan("tmp"), F.col("tmp"))
    want = windows.event_windows(event_time_readings(readings), 60, aggs=[F.count("*").alias("ct"), F.round(F.sum(valid), 6)])
    assert rows_of(got) == rows_of(want)
    assert not list(pathlib.Path(scratch).rglob("state/*/*"))


def test_latest_numbers_are_found_without_sorting(spark, scratch):
    for batch, rows in enumerate([[("a", 1, 2.0), ("b", 1, 2.0)], [("a", 2, None)]]):
        upserts.batch_writer(f"{scratch}/log")(spark.createDataFrame(rows, "k string, n long, x double"), batch)
    found = upserts.current(spark, f"{scratch}/log", ["k"])
    assert found.columns == ["k", "n", "x"] and {tuple(r) for r in found.collect()} == {("a", 2, None), ("b", 1, 2.0)}
    assert "SortAggregate" not in found._jdf.queryExecution().sparkPlan().toString()

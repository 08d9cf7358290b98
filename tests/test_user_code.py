"""Per-task resources, functions called from SQL, declared tables and approximate word counts."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tidewater.functions import user
from tidewater.operators.resources import map_with_resource
from tidewater.operators.words import heavy_words
from tidewater.plans import readings


@pytest.mark.parametrize("fails", [False, True])
def test_resource_is_closed_when_its_task_ends(spark, scratch, fails):
    def note(event):
        with open(Path(scratch, event), "a") as file:
            file.write("x")

    def use(resource, batch):
        if fails:
            raise ValueError("this batch is meant to fail")
        return batch

    rows = spark.range(10).coalesce(1)
    used = map_with_resource(rows, lambda: note("opened"), use, "id long", lambda resource: note("closed"))
    if fails:
        with pytest.raises(Exception, match="meant to fail"):
            used.collect()
    else:
        assert used.count() == 10
    assert Path(scratch, "opened").read_text() == Path(scratch, "closed").read_text() == "x"


def test_calibrated_readings(spark, data_root):
    base = f"{data_root}/odd"
    given = {r.seq: r for r in readings.readings(spark, base).collect()}
    found = readings.calibrated_readings(spark, base).collect()
    assert len(found) == len(given)
    for r in found:
        sensor = given[r.seq].id
        assert r.id_ok == (sensor is not None and sensor.startswith("th_") and sensor[3:].isascii() and sensor[3:].isdigit())


def test_functions_by_name(spark):
    user.register(spark, "t_")
    spark.createDataFrame([("th_12", 1.0), ("th_12", float("nan")), ("th_12", 4.0), ("a__b", None)], "id string, tmp double"
                          ).createOrReplaceTempView("named_readings")
    parts = spark.sql("select distinct id, word, length from named_readings, lateral t_id_parts(id)").collect()
    assert {tuple(r) for r in parts} == {("th_12", "th", 2), ("th_12", "12", 2), ("a__b", "a", 1), ("a__b", "", 0), ("a__b", "b", 1)}
    average = spark.sql("select t_valid_average(tmp) from named_readings where id = 'th_12'").first()[0]
    assert average == 2.5


def test_declared_table_has_event_time(spark, data_root):
    declared = readings.declared_table(spark, f"{data_root}/odd", "declared_readings")
    assert dict(declared.dtypes)["rt"] == "timestamp"
    assert spark.table("declared_readings").where(~F.unix_timestamp("rt").eqNullSafe(F.col("ts"))).count() == 0


def test_processing_time_is_now(spark, data_root):
    stamped = readings.processing_time_stamp(spark, f"{data_root}/odd")
    assert stamped.where(F.abs(F.unix_timestamp("pt") - F.unix_timestamp(F.now())) > 60).count() == 0


def test_heavy_words_keep_their_bounds(spark):
    words = ["often"] * 400 + ["seldom"] * 30 + [f"w{k}" for k in range(1570)]
    share, error = 0.1, 0.01
    found = {r.word: r.ct_est for r in heavy_words(
        spark.createDataFrame([(w,) for w in words], "word string").repartition(3), share, error).collect()}
    true = Counter(words)
    assert set(found) == {"often"}
    assert all(true[w] - error * len(words) <= n <= true[w] for w, n in found.items())

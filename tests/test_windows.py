"""Window operators over rows of their own."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidewater.operators import windows
from tidewater.operators.groups import whole_groups


def test_groups_stay_whole_over_batches():
    rows = pd.DataFrame({"k": ["a"] * 5 + ["b"] + ["c"] * 3 + [None] * 2, "t": [1, 1, 1, 1, 2, 2, 2, 2, 2, 2, 2], "n": range(11)})
    want = [[0, 1, 2, 3], [4], [5], [6, 7, 8], [9, 10]]
    for size in range(1, 12):
        batches = iter([rows.iloc[at:at + size] for at in range(0, len(rows), size)] + [rows.iloc[:0]])
        assert [f["n"].tolist()[lo:hi] for f, edges in whole_groups(batches, ["k", "t"])
                for lo, hi in zip(edges, edges[1:])] == want
    assert list(whole_groups(iter([]), ["k"])) == []


def test_user_function_sees_each_window_whole_and_many_windows_share_a_call_of_the_task(spark):
    rows = spark.range(40_000).selectExpr(
        "if(id < 25000, 'often', concat('w', id)) AS word", "timestamp_seconds(if(id < 25000, id % 10, id)) AS arrived_at", "1 AS one")
    out = windows.apply_per_window(rows, lambda word, start, end, found: int(found["one"].sum()), 5)
    assert "MapInPandas" in out._jdf.queryExecution().toString()
    got = out.toPandas()
    assert len(got) == 15_002 and got["ct"].sum() == 40_000
    assert got.loc[got["word"] == "often", "ct"].tolist() == [12_500, 12_500]
    assert ((got["window_end"] - got["window_start"]).dt.total_seconds() == 5).all()


@pytest.mark.parametrize("gap", [0, 1, 5])
def test_sessions_read_their_rows_once(spark, gap):
    rng, read = random.Random(5), spark.sparkContext.accumulator(0)
    times = {key: sorted(rng.choice([-9, 100, 8000]) + rng.randrange(60) for _ in range(30)) for key in ("a", "b")}

    @F.udf("long")
    def noted(ts):
        read.add(1)
        return ts

    rows = spark.createDataFrame([(key, ts) for key, held in times.items() for ts in held], "id string, ts long").select("id", noted("ts").alias("ts"))
    want = []
    for key, held in times.items():
        first = 0
        for k in range(1, len(held) + 1):
            if k == len(held) or held[k] - held[k - 1] > gap:
                want.append((key, held[first], held[k - 1] + gap, k - first))
                first = k
    found = windows.event_sessions(rows, gap)
    assert sorted(tuple(r) for r in found.collect()) == sorted(want)
    assert read.value == 60 and "Union" not in found._jdf.queryExecution().sparkPlan().toString()

"""Settings in force for readings, as a batch and as streams with late settings; series and silence at small scale."""

import math
import random

import pytest

from tidewater.operators import series
from tidewater.operators.settings import breach_episodes, with_settings
from tidewater.sources.streams import read_landing
from tidewater.streaming import settings_join
from tidewater.streaming.jobs import run_available
from tidewater.streaming.settings_join import join_settings, joined

NAN = float("nan")


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up readings and settings: late and corrected settings, missing values, sensors without settings."""
    rng = random.Random(8)
    readings = [(seq, rng.choice(["a", "b", "c", None]), rng.choice([seq * 5, seq * 5 - 400, None, 10 ** 12]),
                 rng.choice([10.0, 20.0, 30.0, None, NAN])) for seq in range(300)]
    settings = [(k, rng.choice(["a", "b", "d", None]), rng.choice([-5000, k * 25, k * 25 - 300, 500, None]), rng.choice(["x", None]),
                 rng.choice([15.0, 25.0, None, NAN])) for k in range(60)]
    return (readings, settings, spark.createDataFrame(readings, "seq long, id string, ts long, tmp double").persist(),
            spark.createDataFrame(settings, "change_id long, id string, valid_from long, site string, max_tmp double").persist())


def plain_join(readings, settings):
    out = []
    for seq, sensor, ts, tmp in readings:
        held = [(s[2], s[0], s) for s in settings if sensor is not None and s[1] == sensor and s[2] is not None
                and ts is not None and ts < 10 ** 11 and s[2] <= ts]
        change, _, _, site, limit = max(held)[2] if held else (None,) * 5
        known = not any(v is None or math.isnan(v) for v in (tmp, limit))
        out.append((seq, sensor, ts, tmp, change, site, limit, tmp > limit if known else None))
    return out


def text(rows):
    return sorted(str(tuple(r)) for r in rows)


@pytest.mark.parametrize("width", [7, 600])
def test_settings_in_force(tables, width):
    readings, settings, left, right = tables
    assert text(with_settings(left, right, width).collect()) == text(plain_join(readings, settings))
    assert with_settings(left, right.limit(0)).where("change_id is not null").count() == 0
    assert with_settings(left.limit(0), right).count() == 0


@pytest.mark.parametrize("width", [7, 600])
def test_episodes(tables, width):
    readings, settings, left, right = tables
    kept = sorted((r for r in plain_join(readings, settings) if r[2] is not None and r[2] < 10 ** 11
                   and r[3] is not None and not math.isnan(r[3])), key=lambda r: (str(r[1]), r[2], r[0]))
    runs, before = [], None
    for r in kept:
        if r[7] and before == (r[1], True):
            runs[-1].append(r)
        elif r[7]:
            runs.append([r])
        before = (r[1], bool(r[7]))
    want = [(run[0][1], run[0][0], run[0][2], run[-1][2], len(run), max(r[3] for r in run)) for run in runs]
    assert max(map(len, runs)) > 1
    assert text(breach_episodes(left, right, width).collect()) == text(want)


@pytest.mark.parametrize("slices", [1, 4])
def test_late_settings_correct_joined_readings(spark, tables, scratch, slices):
    readings, settings, left, right = tables
    for number in range(slices):
        streams = []
        for name, table, order, total in (("readings", left, "seq", 300), ("settings", right, "change_id", 60)):
            low, high = number * total // slices, (number + 1) * total // slices
            # every seventh row of earlier slices comes again
            part = table.where(f"{order} < {high} and ({order} >= {low} or {order} % 7 = 0)")
            part.unionByName(part.limit(3)).write.parquet(f"{scratch}/{name}/{number}")
            streams.append(read_landing(spark, f"{scratch}/{name}/*", table.schema))
        run_available(join_settings(*streams, f"{scratch}/work"))
    assert text(joined(spark, f"{scratch}/work").collect()) == text(plain_join(readings, settings))


def test_rows_to_join_are_found_once_a_batch(spark, tables, scratch, monkeypatch):
    """The join reads them several times, and must not look for repeats and earlier readings each time."""
    kept = []

    def noted(rows, settings):
        kept.append((rows, rows.storageLevel.useDisk))
        return with_settings(rows, settings)

    monkeypatch.setattr(settings_join, "with_settings", noted)
    for table, name in zip(tables[2:], ("readings", "settings")):
        table.write.parquet(f"{scratch}/{name}/0")
    streams = [read_landing(spark, f"{scratch}/{name}/*", table.schema) for table, name in zip(tables[2:], ("readings", "settings"))]
    run_available(join_settings(*streams, f"{scratch}/work"))
    assert [found for _, found in kept] == [True]
    assert not kept[0][0].storageLevel.useDisk
    assert text(joined(spark, f"{scratch}/work").collect()) == text(plain_join(*tables[:2]))


def test_series_fills_short_gaps(spark):
    rows = spark.createDataFrame([("a", ts, tmp) for ts, tmp in [(0, 1.0), (59, 3.0), (180, 5.0), (1200, 7.0), (1300, NAN)]],
                                 "id string, ts long, tmp double")
    got = sorted(tuple(r) for r in series.even_series(rows).collect())
    assert [r[1] for r in got] == [0, 60, 120, *range(180, 781, 60), 1200]
    assert got[:4] == [("a", 0, 2, 2.0), ("a", 60, 0, 2.0), ("a", 120, 0, 2.0), ("a", 180, 1, 5.0)]
    assert series.even_series(rows.limit(0)).count() == 0


def test_silence_lasts_to_the_end(spark):
    rows = spark.createDataFrame([("a", 0), ("a", 5), ("a", 11), ("b", 20)], "id string, ts long")
    assert text(series.silences(rows).collect()) == text([("a", 5, 11, 6), ("a", 11, None, 9)])
    assert series.silences(rows.limit(0)).count() == 0

"""Filters on readings reach the parquet scan."""

import pytest

from tidewater.plans import readings


@pytest.mark.parametrize("job, pushed", [(readings.high_temp_filter, "GreaterThan(tmp,30.0)"),
                                         (readings.sensor_select_where, "EqualTo(id,th_1001)")])
def test_filter_is_pushed(spark, data_root, job, pushed, capsys):
    job(spark, f"{data_root}/sf0.001").explain()
    assert pushed in capsys.readouterr().out

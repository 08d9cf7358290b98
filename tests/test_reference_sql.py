"""Every job that has a check statement returns the statement's rows."""

import os
from functools import partial

import pytest

from tests.compare import diff
from tidewater.plans import feed, readings, reference_sql, reference_sql_names, text

JOBS = {}
for module in (readings, feed, text):
    for name in dir(module):
        JOBS.setdefault(name, getattr(module, name))
# Jobs registered under a name other than their function's.
JOBS["declared_table_load"] = readings.declared_table
# The statement shifts the windows by two seconds.
JOBS["tumble_offset_word_count"] = partial(text.tumble_offset_word_count, offset=2)


@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, data_root, name):
    base = os.path.join(data_root, "sf0.01")
    problem = diff(JOBS[name](spark, base), base, reference_sql(name))
    assert problem is None, problem

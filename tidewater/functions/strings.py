"""String splitting with the rules of line-oriented stream jobs.

A line splits on a one-character separator.  A leading separator or two
adjacent ones yield an empty part, trailing empty parts are dropped, an
empty line yields one empty part and a line of separators only yields none.
Spark's ``split`` keeps trailing empty parts, so they are stripped first.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_parts(c: str | Column, sep: str) -> Column:
    """Array of parts of ``c`` split on the literal one-character ``sep``."""
    if len(sep) != 1:
        raise ValueError("separator must be one character")
    value = _col(c)
    pattern = re.escape(sep)
    # \z anchors at the very end; $ would also match before a final line break.
    stripped = F.regexp_replace(value, f"(?:{pattern})+\\z", "")
    return (F.when(value.isNull(), F.lit(None))
            .when((stripped == "") & (value != ""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, pattern, -1)))


def valid_double(c: str | Column) -> Column:
    """``c`` when it is neither null nor NaN, else null."""
    value = _col(c)
    return F.when(~F.isnan(value), value)


def text_length(c: str | Column) -> Column:
    """Number of Unicode characters of a string."""
    return F.char_length(_col(c))

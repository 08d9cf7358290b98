"""tidewater: keyed event analytics on Spark SQL and Structured Streaming.

Operators are plain functions from DataFrame to DataFrame.  They cover the
work of keyed stream jobs over sensor readings and text lines: ingest and
routing, running aggregates, time, session and count windows, watermarks and
late data, per-key top-n, stateful alerts, user functions and append or
upsert delivery.
"""

__version__ = "0.1.0"

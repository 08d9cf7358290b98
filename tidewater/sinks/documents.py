"""Documents for a search index: ids, bodies and upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.sinks.stores import Store, deliver


def document_id(cols: Sequence[str]) -> Column:
    """Document id from key columns: each value escaped, then joined with ``|``.

    Backslashes and ``|`` inside values are escaped and null is written as
    ``\\N``, so distinct keys always give distinct ids.
    """
    def esc(c: str) -> Column:
        text = F.col(c).cast("string")
        text = F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("|"), F.lit("\\|"))
        return F.coalesce(text, F.lit("\\N"))
    return F.concat_ws("|", *[esc(c) for c in cols])


def documents(df: DataFrame, key_cols: Sequence[str], body_cols: Sequence[str]) -> DataFrame:
    """Frame of ``_id`` and ``_doc`` (the JSON body) next to the body columns."""
    body = F.to_json(F.struct(*[F.col(c) for c in body_cols]), {"ignoreNullFields": "false"})
    return df.select(document_id(key_cols).alias("_id"), body.alias("_doc"), *body_cols)


def latest_documents(changes: DataFrame, order: str = "_version") -> DataFrame:
    """The final document per ``_id`` from a log of upserts (largest ``order`` wins)."""
    cols = [c for c in changes.columns if c not in ("_id", order)]
    latest = changes.groupBy("_id").agg(F.max_by(F.struct(*cols), F.col(order)).alias("_d"))
    return latest.select("_id", "_d.*")


def index_content(rows: DataFrame, key_cols: Sequence[str], store: Store | None = None) -> DataFrame:
    """Write ``rows`` as one JSON document each, with an id built from ``key_cols``, and return the index's rows.

    A later row with the same key replaces the document, and a retry adds none.
    """
    written = documents(rows, key_cols, rows.columns).select("_id", "_doc")
    schema = ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes)
    return deliver(written, ["_id"], "index", store).select(F.from_json("_doc", schema).alias("d")).select("d.*")

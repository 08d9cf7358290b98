"""Parsing sensor topic messages into typed readings.

CSV messages are ``id,ts,tmp``; JSON messages carry the same fields with
the numbers usually quoted and the temperature named ``temp`` (or ``tmp``).
Parsing never raises: each message is either a typed reading or, with its
raw value, a row for the quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.strings import split_parts

CSV_TOPIC = "th-readings"
JSON_TOPIC = "th-readings-json"

# A whole-number time stamp, and a decimal temperature (or NaN).
INTEGER_TEXT = r"^-?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

_BLANKS = " \t\r"


def _trim_blanks(c: Column) -> Column:
    return F.btrim(c, F.lit(_BLANKS))


def _to_long(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def _to_double(text: Column, allow_nan: bool) -> Column:
    number = F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    if allow_nan:
        return F.when(text == "NaN", F.lit(float("nan"))).otherwise(number)
    return number


def parse_csv_readings(messages: DataFrame, value: str = "value") -> DataFrame:
    """Add ``id``, ``ts``, ``tmp`` and ``valid`` parsed from CSV text.

    Fields split on commas (trailing empty fields dropped) and are trimmed of
    spaces, tabs and carriage returns.  A message is valid with at least
    three fields, a non-empty id, an integer ts that fits a bigint and a
    decimal or NaN temperature; later fields are ignored.  Millisecond
    stamps are kept as they are.
    """
    parts = split_parts(F.col(value), ",")
    staged = messages.withColumn("_parts", F.transform(parts, _trim_blanks))
    staged = (staged
              .withColumn("id", F.get(F.col("_parts"), 0))
              .withColumn("ts", _to_long(F.get(F.col("_parts"), 1)))
              .withColumn("tmp", _to_double(F.get(F.col("_parts"), 2), allow_nan=True)))
    valid = (F.col("_parts").isNotNull() & (F.size("_parts") >= 3)
             & F.coalesce(F.col("id") != "", F.lit(False))
             & F.col("ts").isNotNull() & F.col("tmp").isNotNull())
    return staged.withColumn("valid", valid).drop("_parts")


JSON_FIELDS = "array<struct<id variant, ts string, temp variant, tmp variant>>"


def _json_double(field: Column) -> Column:
    """A number, or text that holds a decimal number, as double."""
    is_text = F.schema_of_variant(field) == "STRING"
    is_number = F.schema_of_variant(field).rlike("^(BIGINT|DOUBLE|DECIMAL.*)$")
    return (F.when(is_text, _to_double(F.try_variant_get(field, "$", "string"), allow_nan=False))
            .when(is_number, F.try_variant_get(field, "$", "double")))


def parse_json_readings(messages: DataFrame, value: str = "value") -> DataFrame:
    """Add ``id``, ``ts``, ``tmp`` and ``valid`` parsed from JSON text.

    Fields are read as text and then cast, so quoted and bare numbers both
    work.  The temperature is ``temp``, or ``tmp`` when ``temp`` is absent.
    A cut-off or non-object message, text after the object, an id that is missing, empty or no text, a ts that is not
    a whole number or a temperature that is not a decimal is invalid.
    """
    raw = F.col(value)
    # As the only element of an array, so that text after the object makes the message invalid.
    elements = F.from_json(F.concat(F.lit("["), raw, F.lit("]")), JSON_FIELDS, {"mode": "PERMISSIVE"})
    parsed = F.when(F.size(elements) == 1, F.get(elements, F.lit(0)))
    is_text = F.schema_of_variant(parsed["id"]) == "STRING"
    is_object = F.coalesce(F.json_object_keys(raw).isNotNull(), F.lit(False))
    has_temp = F.coalesce(F.array_contains(F.json_object_keys(raw), "temp"), F.lit(False))
    staged = (messages
              .withColumn("id", F.when(is_text, F.try_variant_get(parsed["id"], "$", "string")))
              .withColumn("ts", _to_long(parsed["ts"]))
              .withColumn("tmp", F.when(has_temp, _json_double(parsed["temp"])).otherwise(_json_double(parsed["tmp"]))))
    valid = (is_object & F.coalesce(F.col("id") != "", F.lit(False))
             & F.col("ts").isNotNull() & F.col("tmp").isNotNull())
    return staged.withColumn("valid", valid)


def valid_readings(parsed: DataFrame, id_col: str = "msg_id") -> DataFrame:
    """The typed readings of valid messages."""
    return parsed.where("valid").select(id_col, "id", "ts", "tmp")


def quarantined(parsed: DataFrame, id_col: str = "msg_id", value: str = "value") -> DataFrame:
    """The invalid messages with their raw value."""
    return parsed.where(~F.col("valid")).select(id_col, value)

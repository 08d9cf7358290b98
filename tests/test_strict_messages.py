"""Topic messages that look like readings but are not; all are made up."""

from tidewater.sources.feed import parse_csv_readings, parse_json_readings


def _valid(parse, spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    return {r.value for r in parse(df).where("valid").collect()}


def test_csv_fields_must_end_where_the_number_ends(spark):
    assert _valid(parse_csv_readings, spark, ["a,123,30.5", "a,123,30.5\n", "a,123\n,30.5", "a, 123 ,30.5\r"]) == {
        "a,123,30.5", "a, 123 ,30.5\r"}


def test_json_messages_are_one_object_with_a_text_id(spark):
    good = ['{"id":"a","ts":"1","temp":"2.5"}', '{"id":"a","ts":1,"temp":0.00001}', '{"id":"a","ts":1,"temp":-1e3}',
            ' {"id":"a","ts":1,"tmp":2} ']
    bad = ['{"id":"a","ts":1,"temp":true}', '{"id":"a","ts":1,"temp":null,"tmp":1}', '{"id":"a","ts":1,"temp":"1e3"}',
           '{"id":"a","ts":"1","temp":"2.5"} x', '{"id":"a","ts":"1","temp":"2.5"},{"id":"b","ts":"1","temp":"2.5"}',
           '{"id":7,"ts":"1","temp":"2.5"}', '{"id":{"x":1},"ts":"1","temp":"2.5"}', '{"id":"","ts":"1","temp":"2"}',
           '{"id":"a","ts":"1","temp"', '["a"]', "", None]
    assert _valid(parse_json_readings, spark, good + bad) == set(good)

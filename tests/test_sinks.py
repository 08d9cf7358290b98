"""Sinks: upserts by key, document ids, and exact round trips through files."""

import glob
import json
import math
import os
import uuid

from tidewater.plans import readings
from tidewater.sinks.clients import index_documents, write_hash
from tidewater.sinks.documents import document_id, documents
from tidewater.sinks.files import read_csv, write_csv
from tidewater.sinks.relational import latest_per_key, merge_into, merge_statement
from tidewater.sinks.stores import FolderStore


class Recorder:
    """A client that notes each request in a file of its own."""

    def __init__(self, folder):
        os.makedirs(folder, exist_ok=True)
        self.handle = open(os.path.join(folder, f"{uuid.uuid4()}.jsonl"), "w", encoding="utf-8")

    def bulk_index(self, index, docs):
        for doc_id, body in docs:
            self.handle.write(json.dumps({"_index": index, "_id": doc_id, "doc": body}) + "\n")

    def hset_many(self, name, items):
        for field, value in items:
            self.handle.write(json.dumps({"hash": name, "field": field, "value": value}) + "\n")

    def close(self):
        self.handle.close()


def test_merge_statement_updates_and_inserts():
    assert merge_statement("temps", "temps_stage", ["id"], ["temp"]) == (
        "MERGE INTO temps t USING temps_stage s ON t.id = s.id "
        "WHEN MATCHED THEN UPDATE SET temp = s.temp "
        "WHEN NOT MATCHED THEN INSERT (id, temp) VALUES (s.id, s.temp)")


def test_merge_into_replaces_by_key_and_keeps_the_rest(spark):
    store = spark.createDataFrame([("a", 1.0), ("b", None), ("c", 3.0)], "id string, temp double")
    updates = spark.createDataFrame([("b", 20.0), ("d", 40.0)], "id string, temp double")
    got = sorted(tuple(r) for r in merge_into(store, updates, ["id"]).collect())
    assert got == [("a", 1.0), ("b", 20.0), ("c", 3.0), ("d", 40.0)]


def test_latest_per_key_takes_the_last_arrival(spark):
    rows = [(1, "a", 5.0), (7, "a", None), (3, "a", 9.0), (2, "b", 1.5), (2, "c", -1.0)]
    df = spark.createDataFrame(rows, "seq long, id string, tmp double")
    got = sorted(tuple(r) for r in latest_per_key(df, ["id"], ["tmp"], "seq").collect())
    assert got == [("a", None), ("b", 1.5), ("c", -1.0)]


def test_document_ids_keep_distinct_keys_apart(spark):
    rows = [("a|b", "c"), ("a", "b|c"), (None, "x"), ("\\N", "x"), ("a\\", "|b")]
    df = spark.createDataFrame(rows, "k1 string, k2 string")
    ids = [r["_id"] for r in df.select(document_id(["k1", "k2"]).alias("_id")).collect()]
    assert len(set(ids)) == len(rows)


def test_csv_folder_round_trip(spark, scratch):
    rows = [("th_1", 30.5), ("th_1", None), (" th_2 ", -4.25), ("th_3", float("nan"))]
    df = spark.createDataFrame(rows, "id string, tmp double")
    write_csv(df, os.path.join(scratch, "out"))
    back = read_csv(spark, os.path.join(scratch, "out"), "id string, tmp double").collect()

    def key(r):
        v = r[1]
        return (r[0], "null" if v is None else ("nan" if math.isnan(v) else repr(v)))
    assert sorted(map(key, back)) == sorted(map(key, rows))


def test_documents_reach_the_index_once_each(spark, scratch):
    df = spark.createDataFrame([("th_1", 1714978415, 31.7), ("th_2", 1714978416, None)],
                               "id string, ts long, tmp double")
    docs = documents(df, ["id", "ts"], ["id", "ts", "tmp"])
    folder = os.path.join(scratch, "index")
    index_documents(docs, "sensors", lambda: Recorder(folder), flush_size=1)
    sent = [json.loads(line) for f in glob.glob(f"{folder}/*.jsonl") for line in open(f)]
    assert sorted((d["_id"], d["doc"]["tmp"]) for d in sent) == [
        ("th_1|1714978415", 31.7), ("th_2|1714978416", None)]


def test_hash_writes_every_pair(spark, scratch):
    pairs = spark.createDataFrame([("th_1", "30.5"), ("th_2", "NaN")], "field string, value string")
    folder = os.path.join(scratch, "hash")
    write_hash(pairs, "sensor", lambda: Recorder(folder))
    sent = [json.loads(line) for f in glob.glob(f"{folder}/*.jsonl") for line in open(f)]
    assert sorted((d["hash"], d["field"], d["value"]) for d in sent) == [
        ("sensor", "th_1", "30.5"), ("sensor", "th_2", "NaN")]


def test_a_batch_written_twice_leaves_the_store_unchanged(spark, scratch):
    store = FolderStore(spark, os.path.join(scratch, "store"), ["field"])
    first = spark.createDataFrame([("th_1", "30.5"), ("th_2", "NaN")], "field string, value string")
    later = spark.createDataFrame([("th_1", "31.0")], "field string, value string")
    for batch, number in ((first, 0), (first, 0), (later, 1), (later, 1)):
        store.write(batch, number)
    assert sorted(tuple(r) for r in store.content().collect()) == [("th_1", "31.0"), ("th_2", "NaN")]


def test_csv_messages_of_one_sensor_reach_the_topic(spark, data_root):
    base = f"{data_root}/sf0.001"
    numbers = lambda values: sorted(str(float(v)) for v in values if v)
    given = [r.tmp for r in readings.readings(spark, base).where("id = 'th_1001'").collect()]
    sent = [r.value.split(",") for r in readings.kafka_csv_sink(spark, base).collect()]
    assert len(sent) == len(given) > 0
    assert {sensor for sensor, _ in sent} == {"th_1001"}
    assert numbers(tmp for _, tmp in sent) == numbers(str(tmp) for tmp in given if tmp is not None)


def test_a_lasting_store_keeps_what_earlier_runs_wrote(spark, data_root, scratch):
    store = FolderStore(spark, f"{scratch}/index", ["_id"])
    base = f"{data_root}/sf0.001"
    sensors = ["th_1001", "th_1002"]
    for sensor in sensors:
        content = readings.docs_append_sink(spark, base, sensor, store)
    stored = {r.id: r["count"] for r in content.groupBy("id").count().collect()}
    assert stored == {s: readings.readings(spark, base).where(f"id = '{s}'").count() for s in sensors} and min(stored.values()) > 0

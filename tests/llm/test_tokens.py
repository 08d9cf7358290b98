import os
import re
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from rows import ODD_TEXTS, documents, no_documents, prose
from tokenizers import Tokenizer

from tidewater.llm import bpe, packing, queries, token_store

TEXTS = ODD_TEXTS + [prose(k) for k in range(20)] + [
    prose(3), "a\n b \n\n c ", " lead", "tail ", "x<|endoftext|>y", "wherethroughunder" * 200, "it's we'll 12,5   z", prose(9, 400)]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def ids(folder):
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    return {t: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for t in TEXTS}


def test_transducer_equals_tiktoken_and_decodes(spark, folder):
    ranks = bpe.read_ranks(f"{folder}/byte_bpe_50k.tiktoken")
    plain = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = documents(spark, TEXTS).withColumn("ids", bpe.encode(F.col("text"), ranks)).withColumn(
        "back", bpe.decode(F.col("ids"), ranks, chunk=7)).collect()
    assert len(rows) == len(TEXTS) + 2
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == plain.encode_ordinary(r.text or "")
        assert r.back == (r.text or "")


def test_one_worker_encodes_and_decodes(spark, folder, scratch):
    ranks = bpe.read_ranks(f"{folder}/byte_bpe_50k.tiktoken")
    docs = documents(spark, TEXTS).select("text", bpe.encode(F.col("text"), ranks).alias("ids"), bpe.encode_and_decode(F.col("text"), ranks, 7).alias("coded"))
    assert all(r.coded.ids == r.ids and r.coded.text == (r.text or "") for r in docs.collect())
    spark.createDataFrame([(1, "a text")], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    plan = queries.encoded_and_decoded(spark, scratch)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_blocks_stay_where_they_are_read(spark, folder, scratch):
    token_store.write_tokens(documents(spark, TEXTS), f"{scratch}/tokens", f"{folder}/byte_bpe_50k.json")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = token_store.read_tokens(spark, f"{scratch}/tokens")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert re.search(r"\w+Join", plan)[0] == "BroadcastHashJoin"


def test_token_store_round_trip(spark, folder, ids, scratch):
    docs = documents(spark, TEXTS)
    token_store.write_tokens(docs, f"{scratch}/tokens", f"{folder}/byte_bpe_50k.json")
    rows = token_store.read_tokens(spark, f"{scratch}/tokens").orderBy("start").collect()
    order = [None, *range(len(TEXTS)), len(TEXTS) - 1]
    assert [r.id for r in rows] == order
    start = 0
    for r in rows:
        expected = ids[TEXTS[-1 if r.id is None else r.id]]
        assert r.start == start and np.frombuffer(r.tokens, "<u4").tolist() == expected
        start += len(expected)
    few = token_store.read_tokens(spark, f"{scratch}/tokens", [3, len(TEXTS) - 1, 5, 10 ** 9]).orderBy("start").collect()
    assert few == [r for r in rows if r.id in (3, 5, len(TEXTS) - 1)] and len(few) == 4
    token_store.write_tokens(no_documents(spark), f"{scratch}/none", f"{folder}/byte_bpe_50k.json")
    assert token_store.read_tokens(spark, f"{scratch}/none").count() == 0


def test_grammar_is_smaller_and_exact():
    ids = np.tile(np.arange(50, dtype=np.uint32), 100)
    for row in (ids, np.zeros(1001, np.uint32), np.array([7], np.uint32)):
        bounds = np.unique([0, 1, len(row) // 2, len(row)])
        symbols, rules, first = token_store.compress(row, bounds)
        assert token_store.expand(symbols, rules, first).tolist() == row.tolist()
    assert len(token_store.compress(ids, np.array([0, len(ids)]))[0]) < len(ids) / 10


def test_rules_know_their_length():
    ids = np.concatenate([np.tile(np.arange(50, dtype=np.uint32), 300), np.zeros(900, np.uint32)])
    _, rules, first = token_store.compress(ids, np.array([0, len(ids)]))
    whole = [len(token_store.expand(np.array([first + k], np.uint32), rules, first)) for k in range(len(rules))]
    assert token_store.expansion_lengths(rules, first).tolist() == whole and max(whole) > 50


def test_no_frequent_pair_is_left():
    ids = np.tile(np.arange(50, dtype=np.uint32), 2000)
    symbols, rules, first = token_store.compress(ids, np.array([0, len(ids)]))
    assert token_store.expand(symbols, rules, first).tolist() == ids.tolist()
    assert np.unique(np.stack([symbols[:-1], symbols[1:]]), axis=1, return_counts=True)[1].max() < token_store.MIN_PAIRS


def test_packing_places_every_piece_once(spark, folder, ids):
    docs = documents(spark, TEXTS)
    rows = packing.pack(docs, f"{folder}/byte_bpe_50k.json", island_pieces=10).collect()
    pieces = [r for r in rows if r.doc_id == len(TEXTS) - 1]
    assert len(pieces) == 2 * max(1, -(-len(ids[TEXTS[-1]]) // 1024))
    for k, text in enumerate(TEXTS[:-1]):
        own = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own))) and all(r.length == 1024 for r in own[1:])
        at = 0
        for r in own:
            assert r.start == at
            assert r.ids_crc32 == zlib.crc32(np.array(ids[text][at:at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids[text])
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for inside in sequences.values():
        at = 0
        for offset, length in sorted(inside):
            assert offset == at
            at += length
        assert at <= 1024
    total = sum(r.length for r in rows)
    assert len(sequences) <= -(-total // 1024) + 1
    assert packing.pack(no_documents(spark), f"{folder}/byte_bpe_50k.json").count() == 0


def test_lengths_that_never_fill_a_sequence_end(spark, folder):
    docs = spark.createDataFrame([(k, prose(3)) for k in range(60)], "doc_id long, text string")
    rows = packing.pack(docs, f"{folder}/byte_bpe_50k.json", island_pieces=5).collect()
    assert len(rows) == 60


def test_evolution_never_needs_more_than_best_fit():
    rng = np.random.default_rng(1)
    lengths = rng.integers(300, 800, 300).tolist()
    bins = packing.evolve(lengths)
    assert sorted(i for inside in bins for i in inside) == list(range(300))
    assert len(bins) <= len(packing.best_fit(sorted(range(300), key=lambda i: -lengths[i]), lengths, 1024, []))

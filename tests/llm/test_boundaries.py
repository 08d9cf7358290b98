import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from rows import ODD_TEXTS, documents, no_documents, prose
from tokenizers import Tokenizer

from tidewater.llm import boundaries, queries

# Spaces of several kinds, contractions, digits, accents and special tokens, in whole and in part.
BITS = [" ", " ", "\n", "\t", "\r", "\x1c", "\x85", " ", "　", " ", "a", "the", "ing", "'s", "'re", "'", "!", "..", "1", "23",
        "é", "é", "ß", "中文", "\U0001f600", "<|endoftext|>", "<|end", "\x00", "²"]
TEXTS = ODD_TEXTS + [prose(k) for k in range(10)] + ["<|endoftext|>", "a \n<|endoftext|>  b", "a" * 5000, " " * 3000, prose(9, 400)]


@pytest.fixture(scope="module")
def path():
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


@pytest.mark.parametrize("special", [True, False])
def test_random_texts_equal_the_library(path, special):
    with open(path, encoding="utf-8") as file:
        encoder = boundaries.FragmentEncoder(boundaries.read_vocabulary(file.read()), special)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = not special
    rng = random.Random(5)
    texts = ["".join(rng.choice(BITS) for _ in range(rng.randrange(25))) for _ in range(5000)]
    ids, bounds = encoder.encode(pa.array(texts))
    for k, text in enumerate(texts):
        assert ids[bounds[k]:bounds[k + 1]].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_columns_encode_and_decode(spark, path):
    tokenizer = Tokenizer.from_file(path)
    rows = documents(spark, TEXTS).withColumn("ids", boundaries.encode(F.col("text"), path)).withColumn(
        "back", boundaries.decode(F.col("ids"), path)).collect()
    assert len(rows) == len(TEXTS) + 2
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == tokenizer.encode(r.text or "", add_special_tokens=False).ids
        assert r.back == (r.text or "")
    assert no_documents(spark).select(boundaries.encode(F.col("text"), path)).count() == 0


def test_decoding_ids_that_make_no_text(spark, path):
    tokenizer = Tokenizer.from_file(path)
    cases = [[162, 98], [64, 255, 64], [64, 99999], []]
    table = spark.createDataFrame([(k, np.array(ids, "<u4").tobytes()) for k, ids in enumerate(cases)] + [(4, None)], "k long, ids binary")
    found = {r.k: r.text for r in table.select("k", boundaries.decode(F.col("ids"), path).alias("text")).collect()}
    assert found == {k: tokenizer.decode(ids, skip_special_tokens=False) for k, ids in enumerate(cases)} | {4: ""}


def test_query_digests(spark, path, scratch):
    documents(spark, TEXTS).write.parquet(f"{scratch}/documents.parquet")
    tokenizer = Tokenizer.from_file(path)
    rows = queries.fragmentwise_tokens(spark, scratch).collect()
    assert len(rows) == len(TEXTS) + 2
    for r in rows:
        text = TEXTS[-1 if r.doc_id is None else r.doc_id] or ""
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(tokenizer.decode(ids, skip_special_tokens=False).encode()).hexdigest()

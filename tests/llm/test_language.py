import math
import random

import pyarrow as pa
from pyspark.sql import functions as F
from rows import ODD_TEXTS, documents, no_documents

from tidewater.llm.language import identify, train

LETTERS = {"aa": "abcdeimn", "bb": "eghilost", "cc": "àéiorstu"}


def text(language, seed, words=40):
    rng = random.Random(f"{language}{seed}")
    return " ".join("".join(rng.choice(LETTERS[language]) for _ in range(rng.randrange(2, 8))) for _ in range(words))


def labelled(spark, seeds):
    rows = [(k, text(language, k), language) for k in seeds for language in LETTERS]
    return spark.createDataFrame(rows + [(None, None, "aa"), (1, "abc", None)], "doc_id long, text string, lang string")


def test_held_out_accuracy(spark):
    model = train(labelled(spark, range(60)))
    rows = identify(labelled(spark, range(100, 140)).where("lang is not null and text is not null"), model).collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows) and all(0 <= r.score <= 1 for r in rows)


def test_code_lengths_are_those_of_the_context_tree(spark):
    model = train(labelled(spark, range(60)))
    counts = [{} for _ in range(4)]  # per order: context -> byte -> count, for the first language
    for k in range(60):
        data = b"   " + text("aa", k).encode()
        for at in range(3, len(data)):
            for order in range(4):
                bytes_ = counts[order].setdefault(data[at - order:at], {})
                bytes_[data[at]] = bytes_.get(data[at], 0) + 1

    def cost(context, byte):
        order = len(context)
        seen = counts[order].get(context, {})
        total, kinds = sum(seen.values()), len(seen)
        if byte in seen:
            return math.log2((total + kinds) / seen[byte])
        shorter = 8.0 if order == 0 else cost(context[1:], byte)
        return shorter + (math.log2((total + kinds) / kinds) if kinds else 0)

    for probe in (text("aa", 999), text("bb", 5), "zebra"):
        data = b"   " + probe.encode()
        expected = sum(cost(data[at - 3:at], data[at]) for at in range(3, len(data)))
        assert abs(model.bits(pa.array([probe]))[0][0, 0] - expected) < 1e-3 * expected


def test_odd_texts_and_no_training_rows(spark):
    model = train(labelled(spark, range(10)))
    for row in identify(documents(spark, ODD_TEXTS), model).collect():
        letters = row.text is not None and any(c.isalpha() for c in row.text)
        assert (row.lang_pred != "und") == letters
    assert identify(no_documents(spark), model).count() == 0
    untaught = identify(documents(spark, ["abc"]), train(no_documents(spark)))
    assert untaught.where(F.col("lang_pred") != "und").count() == 0
    for texts in (["123", " "], ["", "!?"]):
        untaught = identify(documents(spark, ["abc"]), train(documents(spark, texts)))
        assert [r.lang_pred for r in untaught.collect()] == ["und"] * 3

"""Small tables for the tests of text operators, made up for them, with odd rows."""

import random

WORDS = "the of and river stone walks under bright cloud seven paper garden quiet engine letter answers".split()
ODD_TEXTS = [None, "", " ", "\n\n", "one", "123 456", "a  b \n c\t", "日本語 テスト", "x" * 30_000, "!?." * 50, "é" * 3 + " Ü ß"]


def prose(seed: int, sentences: int = 12) -> str:
    rng = random.Random(seed)
    words = [w + rng.choice(["", "s", "er", "ing", "ly"]) for w in WORDS]
    made = [" ".join(rng.choice(words) for _ in range(rng.randrange(5, 12))).capitalize() + "." for _ in range(sentences)]
    return " ".join(made)


def documents(spark, texts):
    """``texts`` by position, one row twice, one without an id, and a column whose name means something elsewhere."""
    rows = [(k, text, "en", k) for k, text in enumerate(texts)]
    rows += [rows[-1], (None, texts[-1], None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, id long")


def no_documents(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, id long")

import random
import re
from collections import Counter, defaultdict

import pytest
from rows import ODD_TEXTS, no_documents

from tidewater.llm import phrases, queries

WORDS = "new york city is a big apple pie in the summer of ninety nine Élan élan Über\xa0x".split(" ")


def texts(seed, n):
    rng = random.Random(seed)
    marks = [" ", " ", " ", "  ", "\t", ", ", ".\n", ";", " New York city ", " of the "]
    return ["".join(w + rng.choice(marks) for w in rng.choices(WORDS, range(1, len(WORDS) + 1), k=rng.randrange(60))) for _ in range(n)]


def plain(rows, top, min_count, max_words):
    """The same by counting every phrase of every text."""
    counts = defaultdict(Counter)
    for lang, text in rows:
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            own = counts[lang or "und"]
            own[""] += len(words)
            for size in range(1, max_words + 1):
                own.update(" ".join(words[k:k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, own in counts.items():
        found = {p: a for p, a in own.items() if " " in p and a >= min_count}
        rows = []
        for p, a in found.items():
            words = p.split(" ")
            parts = [(" ".join(words[:k]), " ".join(words[k:])) for k in range(1, len(words))]
            score, _, l, r = min((10 ** 6 * a * a // (own[x] * own[y]), k, own[x], own[y]) for k, (x, y) in enumerate(parts))
            if not any(len(q) > len(p) and f" {p} " in f" {q} " and 2 * b >= a for q, b in found.items()):
                rows.append((score, a, p, l, r))
        rows.sort(key=lambda row: (-row[0], -row[1], row[2].encode()))
        out += [(lang, k + 1, p, a, l, r, own[""], score) for k, (score, a, p, l, r) in enumerate(rows[:top])]
    return sorted(out)


@pytest.mark.parametrize("sample, max_words", [(0.1, 3), (0.0, 3), (1.0, 3), (0.3, 4)])
def test_equals_plain_counting(spark, sample, max_words):
    rows = [("en", t) for t in texts(1, 300)] + [(None, t) for t in texts(2, 60)] + [("de", t) for t in ODD_TEXTS + texts(3, 1) * 40]
    table = spark.createDataFrame([(lang, t, 0, 0) for lang, t in rows], "lang string, text string, n int, phrase int")
    found = phrases.collocations(table, top=30, min_count=10, max_words=max_words, sample=sample).collect()
    assert sorted(map(tuple, found)) == plain(rows, 30, 10, max_words)


def test_scores_beyond_64_bits(spark):
    table = spark.createDataFrame([("en", "a b " * 3_000_000)], "lang string, text string")
    found = phrases.collocations(table, max_words=2).where("phrase = 'a b'").first()
    assert (found.a, found.l, found.r, found.score) == (3_000_000, 3_000_000, 3_000_000, 1_000_000)


def test_no_documents_and_query_columns(spark, scratch):
    no_documents(spark).write.parquet(f"{scratch}/documents.parquet")
    found = queries.top_collocations(spark, scratch)
    assert [(f.name, f.dataType.simpleString()) for f in found.schema.fields] == [
        ("lang", "string"), ("rank", "bigint"), ("phrase", "string"), *[(name, "bigint") for name in ("a", "l", "r", "n", "score")]]
    assert found.count() == 0

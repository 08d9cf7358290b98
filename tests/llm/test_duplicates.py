import random
import re

from rows import ODD_TEXTS, documents, no_documents, prose

from tidewater.llm import near_duplicates as module
from tidewater.llm.near_duplicates import near_duplicates
from tidewater.llm.passages import remove_repeated_passages


def edited(text, every):
    return " ".join(w if (k + 7) % every else "changed" for k, w in enumerate(text.split(" ")))


def jaccard(a, b):
    sets = []
    for text in (a, b):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    return len(sets[0] & sets[1]) / max(1, len(sets[0] | sets[1]))


def test_classes_equal_all_pairs(spark):
    base = [prose(k, 30) for k in range(12)]
    texts = ODD_TEXTS + base + [edited(t, 60 + 10 * k) for k, t in enumerate(base)] + [edited(t, 9) for t in base[:4]] + base[:3] + ["one"]
    parent = list(range(len(texts)))

    def root(k):
        return k if parent[k] == k else root(parent[k])

    for a in range(len(texts)):
        for b in range(a):
            if jaccard(texts[a], texts[b]) >= 0.8:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    rows = near_duplicates(documents(spark, texts)).collect()
    assert len(rows) == len(texts) + 2
    assert {r.doc_id: r.class_id for r in rows if r.doc_id is not None} == {k: root(k) for k in range(len(texts))}
    assert near_duplicates(no_documents(spark)).count() == 0


def test_copies_that_resemble_only_their_original_are_one_class(spark):
    rng = random.Random(1)
    original = [f"word{rng.randrange(10 ** 6)}" for _ in range(400)]
    texts = [" ".join(original)]
    for k in range(300):
        copy = list(original)
        for n, place in enumerate(rng.sample(range(5, 395, 6), 8)):
            copy[place] = f"copy{k}x{n}"
        texts.append(" ".join(copy))
    assert all(jaccard(texts[0], t) >= 0.8 for t in texts[1:]) and jaccard(texts[1], texts[2]) < 0.8
    # shuffled ids, so that the original is not the first of its class
    ids = rng.sample(range(len(texts)), len(texts))
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
    assert {r.class_id for r in near_duplicates(docs).collect()} == {0}


def test_texts_with_too_little_in_common_are_not_compared(spark, monkeypatch):
    rng = random.Random(4)
    original = [f"word{rng.randrange(10 ** 6)}" for _ in range(400)]
    texts = []
    for k in range(150):
        copy = list(original)
        for n, place in enumerate(rng.sample(range(5, 395, 6), 18)):
            copy[place] = f"copy{k}x{n}"
        texts.append(" ".join(copy))
    compared, store = [], module.stored

    def counted(df, name):
        out = store(df, name)
        compared.append(out.count() if name == "compared" else 0)
        return out

    monkeypatch.setattr(module, "stored", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert all(r.class_id == r.doc_id for r in near_duplicates(docs).collect())
    assert 0 < sum(compared) < 5 * len(texts)


def test_repeated_passage_goes_and_first_stays(spark):
    passage, short = prose(100, 10), prose(101, 2)
    hosts = [prose(k) for k in range(4)]
    texts = ODD_TEXTS + [hosts[0] + " " + passage + " " + hosts[1], hosts[2] + " then " + passage + " and " + hosts[3],
                         prose(5) + " " + short, prose(6) + " " + short, passage, prose(7)]
    rows = {r.doc_id: r for r in remove_repeated_passages(documents(spark, texts)).collect() if r.doc_id is not None}
    n = len(ODD_TEXTS)
    for k, text in enumerate(texts):
        expected = {n + 1: hosts[2] + " then and " + hosts[3], n + 4: "", n + 5: ""}.get(k, text)  # the last text also stands under no id, which ranks first
        assert rows[k].text == expected, k
        assert bool(rows[k].removed) == (expected != text)
    start, end = rows[n + 1].removed[0]
    assert texts[n + 1][start:end].strip() == passage
    assert remove_repeated_passages(no_documents(spark)).count() == 0


def test_passage_from_the_middle_of_sentences_goes_whole(spark):
    rng = random.Random(2)
    words = lambda n: " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(n))
    passage, short = f"{words(20)}. É{words(22)}, {words(10)}", words(49)
    texts = [f"{words(30)} {passage} {words(30)}", f"{words(9)} {short} {words(9)}", f"🙂 {words(7)} {passage} end {words(5)}", f"{words(3)} {short} {words(3)}",
             " ".join(["again and"] * 100)]
    rows = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [rows[k].text for k in range(4)] == [texts[0], texts[1], texts[2].replace(passage + " ", ""), texts[3]]
    assert rows[4].text.strip() == " ".join(["again and"] * 25)


def test_known_words_in_a_new_order_stay(spark):
    words = prose(300, 40).upper().split(" ")
    shuffled = random.Random(3).sample(words, len(words))
    docs = spark.createDataFrame([(0, " ".join(words)), (1, " ".join(shuffled))], "doc_id long, text string")
    assert {r.doc_id: r.text for r in remove_repeated_passages(docs).collect()} == {0: " ".join(words), 1: " ".join(shuffled)}


def test_removed_words_equal_a_plain_search(spark):
    """Texts made up of pieces of each other: every word in a run of 50 that stands earlier goes, and no other."""
    rng = random.Random(5)
    pool = [f"w{rng.randrange(10 ** 6)}" for _ in range(3000)]
    texts = []
    for _ in range(60):
        pieces = []
        for _ in range(rng.randrange(1, 7)):
            source = rng.choice([pool, *[t for t in texts if t]])
            at = rng.randrange(len(source))
            pieces += source[at:at + rng.choice([20, 49, 50, 51, 70, 160, 400])]
        texts.append(pieces)
    first, wanted = {}, []
    for doc, words in enumerate(texts):
        gone = set()
        for k in range(len(words) - 49):
            origin = first.setdefault(tuple(words[k:k + 50]), (doc, k))
            if origin[0] != doc or k - origin[1] >= 50:
                gone.update(range(k, k + 50))
        wanted.append([w for k, w in enumerate(words) if k not in gone])
    docs = spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(texts)], "doc_id long, text string")
    rows = {r.doc_id: r.text.split() for r in remove_repeated_passages(docs).collect()}
    assert sum(map(len, wanted)) < sum(map(len, texts)) / 2
    assert [rows[k] for k in range(len(texts))] == wanted

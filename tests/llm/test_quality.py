import re
from collections import Counter

from rows import ODD_TEXTS, documents, no_documents, prose

from tidewater.llm.queries import quality_verdicts
from tidewater.llm.quality import learn_rules, text_statistics, verdict


def expected(text):
    text = text or ""
    words = [w for w in re.split(r"[ \t-\r]+", text) if w]
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    counts = Counter(windows)
    covered = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(5)}
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))


def test_statistics_equal_plain_counts(spark):
    again = prose(1, 3)
    texts = ODD_TEXTS + [prose(2), again + "\n" + prose(3) + "\n" + again + " " + again, "a b c d e " * 40, "x | y\nx | y\n\n \nx | y", "a " * 9]
    rows = text_statistics(documents(spark, texts)).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected(r.text), r.text


def test_rules_separate_held_back_documents(spark):
    good, bad = [prose(k) for k in range(60)], [prose(k).upper().replace(" ", "!! ") for k in range(60)]
    rows = [(k, text, int(k % 2 == 0)) for k, text in enumerate(t for pair in zip(good, bad) for t in pair)]
    labelled = text_statistics(spark.createDataFrame(rows, "doc_id long, text string, quality int"))
    rules = learn_rules(labelled.where("doc_id < 80"), "quality")
    assert rules
    assert labelled.where("doc_id >= 80").where(verdict(rules) != (labelled.quality == 1)).count() == 0


def test_without_labels_everything_stays(spark):
    statistics = text_statistics(no_documents(spark))
    assert learn_rules(statistics.withColumn("quality", statistics.id.cast("int")), "quality") == []
    assert text_statistics(documents(spark, ["a"])).where(verdict([])).count() == 3


def test_verdicts_can_be_filtered(spark, data_root):
    """A filter moves below the statistics; they are still computed in linear time."""
    found = quality_verdicts(spark, f"{data_root}/sf0.001")
    rows = found.collect()
    assert {r.doc_id for r in found.where("not base_failed").collect()} == {r.doc_id for r in rows if not r.base_failed}
    assert {r.doc_id for r in found.where("kept").collect()} == {r.doc_id for r in rows if r.kept}
    assert all((r.base_failed and not r.kept) or not r.base_failed for r in rows) and any(r.kept for r in rows)

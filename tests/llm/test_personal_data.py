"""All personal data in these tests is made up."""

import re

from pyspark.sql import functions as F
from rows import ODD_TEXTS, documents, no_documents, prose

from tidewater.llm.personal_data import find_personal_data, redact

TEXTS = ODD_TEXTS + [
    "Mail a.b@c-d.example and x@y, e@f.g.h%i@j.kl then 1.2.3.4.5.6.7.8 or 999.1.1.1 or 010.0.0.255!",
    "Cards 4111 1111 1111 1111 and 4111-1111-1111-1112, 0000000000000000; call +1 (017) 555-7713 or +12 3 or +49 30 1234567--",
    "é 🙂 a@b.cd 🙂 192.168.0.1", "1 " * 40, "a@" * 200, "a@b" + ".c" * 5000, "1.2.3." * 300,
    "IBAN GB82 WEST 1234 5698 7654 32 is valid, GB82 WEST 1234 5698 7654 33 is not.",
    "My phone is 415-555-0101. Order 415-555-0102 has no such word near it, as the last number is far away from here.",
    'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"',
]


def expected(text):
    """Spans of the four kinds that need no context, by Python's patterns."""
    def luhn(digits):
        pairs = [int(d) * (2 if k % 2 else 1) for k, d in enumerate(reversed(digits))]
        return sum(p // 10 + p % 10 for p in pairs) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return [(kind, m.start(), m.end()) for kind, (pattern, good) in rules.items()
            for m in re.finditer(pattern, text or "") if good(m[0])]


def test_spans_equal_plain_pattern_search(spark):
    docs = documents(spark, TEXTS + [prose(k) for k in range(5)])
    rows = find_personal_data(docs).collect()
    assert len(rows) == docs.count()
    for row in rows:
        found = [(s.kind, s.start, s.end) for s in row.personal_data if s.kind in ("email", "ip", "card", "phone")]
        assert found == expected(row.text), row.text


def test_checksums_and_context(spark):
    rows = {r.text: r.personal_data for r in find_personal_data(documents(spark, TEXTS)).collect()}
    kinds = {text[:5]: [s.kind for s in spans] for text, spans in rows.items() if text}
    assert kinds["IBAN "].count("iban") == 1
    assert kinds["My ph"] == ["national_phone"]
    assert kinds["token"] == ["secret"]


def test_redaction(spark):
    texts = ["Write to a@b.cd or 1.2.3.4 🙂.", "Nothing here.", None]
    clean = [r.text for r in redact(documents(spark, texts)).orderBy(F.col("doc_id").asc_nulls_last()).collect()]
    assert clean[:2] == ["Write to <EMAIL> or <IP> 🙂.", "Nothing here."] and clean[2] is None
    assert redact(no_documents(spark)).count() == 0


def test_context_on_both_sides_serves_every_number_of_a_list(spark):
    texts = ["Phone: " + ", ".join(f"415-555-01{k:02}" for k in range(8)), "415-555-0101 (mobile)", "415-555-0101 " + "and so on " * 6 + "mobile"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: len(r.personal_data) for r in find_personal_data(rows).collect()} == {0: 8, 1: 1, 2: 0}


def test_account_number_ends_where_its_country_says(spark):
    numbers = ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32"]
    texts = [f"Pay {number}{after}" for number in numbers for after in ("", " BIC COBADEFFXXX", " 250 EUR", " 2024", ".")]
    rows = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in rows:
        assert [row.text[s.start:s.end] for s in row.personal_data if s.kind == "iban"] == [numbers[row.doc_id // 5]], row.text

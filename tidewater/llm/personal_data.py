"""Personal data in texts: found, scored and redacted with column expressions.

Regular expressions propose spans, checksums and length rules confirm them, and
words close to a span raise its score.  Emails, IP addresses, payment cards and
international phone numbers count whenever they pass their check.  Bank account
numbers must pass mod 97.  National phone numbers and secrets look like many
other things, so they count only beside a word such as "phone" or "token".
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCEPT_SCORE = 0.5
CONTEXT_BONUS = 0.3
CONTEXT_CHARS = 40

# Characters of an account number after country and check digits, by country.
_IBAN_REST = {
    11: "NO", 12: "BE", 14: "DK|FI|FO|FK|GL|NL|SD", 15: "MK|SI", 16: "AT|BA|EE|KZ|LT|LU|XK|MN",
    17: "CH|HR|LI|LV", 18: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 19: "AE|GI|IL|IQ|OM|SO|TL",
    20: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 21: "AO|CV|GW|LY|MZ|PT|ST", 22: "DZ|IR|IS|TR",
    23: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    24: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG", 25: "BR|EG|PS|QA|UA", 26: "JO|KW|MU|YE",
    27: "MT|SC", 28: "LC", 29: "RU",
}
_IBAN = "|".join(f"(?:{countries})[0-9]{{2}}(?: ?[A-Z0-9]){{{n}}}" for n, countries in _IBAN_REST.items())

# A number up to 255, with any leading zeros.
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


def _digit_count(match: Column) -> Column:
    return F.length(F.regexp_replace(match, "[^0-9]", ""))


def _is_ip(match: Column) -> Column:
    return match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")


def _is_card(match: Column) -> Column:
    digits = F.regexp_replace(match, "[ -]", "")
    return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)


def _is_phone(match: Column) -> Column:
    return _digit_count(match).between(9, 15)


def _is_iban(match: Column) -> Column:
    """ISO 13616: country and check digits move to the end, letters count 10 to 35."""
    compact = F.regexp_replace(match, " ", "")
    moved = F.concat(F.substr(compact, F.lit(5)), F.substr(compact, F.lit(1), F.lit(4)))

    def fold(rest: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(F.split(moved, "(?<=.)(?=.)"), F.lit(0), fold) == 1


def _is_secret(match: Column) -> Column:
    return match.rlike("[0-9]") & match.rlike("[A-Za-z]")


@dataclass(frozen=True)
class Detector:
    """``hint``: a character that every match contains, tested before the pattern."""

    kind: str
    pattern: str
    confirm: Callable[[Column], Column] | None
    score: float
    context: str
    hint: str | None = None


# The patterns never give back what they have taken, and start only where a run of
# their first characters starts, so a text costs time in proportion to its length.
DETECTORS = (
    Detector("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
             None, 0.9, "e-?mail|contact|write to", "@"),
    Detector("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip, 0.6, r"\bip\b|address|host|server", "."),
    Detector("card", r"[0-9](?:[ -]?[0-9])++", _is_card, 0.7, "card|visa|master|payment|credit"),
    Detector("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, 0.7, "phone|call|tel|mobile|fax", "+"),
    Detector("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBAN})(?![A-Za-z0-9])", _is_iban, 0.8,
             "iban|account|bank"),
    Detector("national_phone", r"(?<![+0-9.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])", None, 0.3,
             "phone|call|tel|mobile|fax"),
    Detector("secret", r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{20,}+", _is_secret, 0.3,
             "token|secret|passw|api.?key|credential"),
)
KINDS = tuple(d.kind for d in DETECTORS)

_SPAN = "array<struct<kind:string,start:int,end:int,score:double>>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it stands there."""
    return F.transform(F.array(value), use)[0]


def _located(text: Column, matches: Column, detector: Detector) -> Column:
    """Spans of ``matches``: the pieces between them, from a split, give the offsets and the context."""
    short = lambda cut: lambda pieces: F.transform(pieces, lambda piece: cut(piece, F.lit(CONTEXT_CHARS)))
    return _once(F.split(text, detector.pattern, -1), lambda pieces: _once(
        F.struct(short(F.right)(pieces).alias("tails"), short(F.left)(pieces).alias("heads")),
        lambda sides: _spans(pieces, sides, matches, detector)))


def _spans(pieces: Column, sides: Column, matches: Column, detector: Detector) -> Column:
    numbered = F.transform(pieces, lambda piece, k: F.struct(F.length(piece).alias("before"), k.alias("k")))
    pairs = F.zip_with(numbered, matches, lambda piece, match: F.struct(
        piece["before"].alias("before"), piece["k"].alias("k"), match.alias("match")))

    def near(k: Column) -> Column:
        """Whether a context word is close on either side, in the text without the other matches.

        So one word serves a whole list of numbers, but not numbers of other sentences.  Every
        piece adds a mark at least, so CONTEXT_CHARS of them fill the window.
        """
        first = F.greatest(k + 2 - CONTEXT_CHARS, F.lit(1))
        before = F.right(F.array_join(F.slice(sides["tails"], first, k + 2 - first), "\0"), F.lit(CONTEXT_CHARS))
        after = F.left(F.array_join(F.slice(sides["heads"], k + 2, F.lit(CONTEXT_CHARS)), "\0"), F.lit(CONTEXT_CHARS))
        before = F.regexp_replace(before, r"(?s)^.*\x00(?=.*[.!?]\s)", "")
        after = F.regexp_replace(after, r"(?s)[.!?]\s.*", "")
        return F.lower(before).rlike(detector.context) | F.lower(after).rlike(detector.context)

    def step(state: Column, pair: Column) -> Column:
        start = state["position"] + pair["before"]
        end = start + F.coalesce(F.length(pair["match"]), F.lit(0))
        score = F.least(F.lit(1.0), F.lit(detector.score) + F.when(near(pair["k"]), CONTEXT_BONUS).otherwise(0.0))
        good = pair["match"].isNotNull()
        if detector.confirm is not None:
            good = good & detector.confirm(pair["match"])
        good = good & (score >= ACCEPT_SCORE)
        span = F.struct(F.lit(detector.kind).alias("kind"), start.alias("start"), end.alias("end"), score.alias("score"))
        return F.struct(end.alias("position"),
                        F.when(good, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    empty = F.struct(F.lit(0).alias("position"), F.array().cast(_SPAN).alias("spans"))
    return F.aggregate(pairs, empty, step, lambda state: state["spans"])


def find_personal_data(df: DataFrame, text_col: str = "text", output_col: str = "personal_data") -> DataFrame:
    """Add the spans of personal data in ``text_col`` as an array column.

    Each span has its kind, start and end in code points (end exclusive) and a score
    from 0 to 1.  Spans stand by kind in the order of ``KINDS``, then by start; spans of
    one kind never overlap.  A null or empty text has no spans.  An existing column
    named ``output_col`` is replaced; all other columns and rows stay.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = {f"__matches_{d.kind}": F.when(text.contains(d.hint), F.regexp_extract_all(text, F.lit(d.pattern), F.lit(0)))
             if d.hint else F.regexp_extract_all(text, F.lit(d.pattern), F.lit(0)) for d in DETECTORS}
    none = F.array().cast(_SPAN)
    spans = [F.when(F.size(F.coalesce(F.col(name), F.array().cast("array<string>"))) > 0,
                    _located(text, F.col(name), d)).otherwise(none)
             for name, d in zip(found, DETECTORS)]
    return df.withColumns(found).withColumn(output_col, F.concat(*spans)).drop(*found)


def redact(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace each span of personal data in ``text_col`` by its kind, as in ``<EMAIL>``.

    Where spans overlap, the one that starts first names the placeholder and all of
    them are removed.  Texts without personal data, null ones too, stay as they are.
    """
    spans = F.col("__personal_data")
    text = F.col(text_col)

    def step(state: Column, span: Column) -> Column:
        kept = F.substr(text, state["position"] + 1, span["start"] - state["position"])
        fresh = span["start"] >= state["position"]
        return F.struct(F.greatest(state["position"], span["end"]).alias("position"),
                        F.when(fresh, F.concat(state["out"], kept, F.lit("<"), F.upper(span["kind"]), F.lit(">")))
                        .otherwise(state["out"]).alias("out"))

    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                                 s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("position"), F.lit("").alias("out"))
    clean = F.aggregate(by_start, start, step, lambda state: F.concat(state["out"], F.substr(text, state["position"] + 1)))
    return (find_personal_data(df, text_col, "__personal_data")
            .withColumn(text_col, F.when(F.size(spans) > 0, clean).otherwise(text))
            .drop("__personal_data"))

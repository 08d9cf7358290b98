"""Quality rules: text statistics and a decision list learned from labelled documents.

``text_statistics`` measures texts with column expressions.  ``learn_rules`` reads the
statistics of labelled documents and covers the bad ones rule by rule: it grows a
conjunction of thresholds on one part of the sample, prunes it on the other, and
goes on with the documents that no rule covers yet.  ``verdict`` turns the ordered rules
into one Spark conditional expression.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
# Labelled documents that the rules are learned from, at most about this many.
MAX_LABELLED = 20_000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_digits", "n_distinct_words",
          "n_lines")
# What rules test, as ratios so that long and short texts compare.
FEATURES = {
    "n_words": ("n_words", None),
    "mean_word_chars": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "upper_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
}


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often it is used and wherever Spark moves the expression."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _window_hashes(word_hashes: Column) -> Column:
    """A hash of each ``WINDOW`` words in a row."""
    return F.when(F.size(word_hashes) >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(word_hashes) - WINDOW),
        lambda i: F.xxhash64(*[F.get(word_hashes, i + k) for k in range(WINDOW)]))).otherwise(F.array().cast("array<bigint>"))


def _repeated_words(hashes: Column) -> Column:
    """Words covered by windows whose hash occurs twice or more in ``hashes``."""
    def again(pairs: Column) -> Column:
        return F.filter(pairs, lambda x, k: (F.get(pairs, k - 1)["h"] == x["h"]) | (F.get(pairs, k + 1)["h"] == x["h"]))

    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    starts = F.sort_array(F.transform(_once(ordered, again), lambda x: x["i"]))
    none = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("bigint").alias("words"))
    covered = F.aggregate(starts, none, lambda state, i: F.struct(
        i.alias("last"), (state["words"] + F.least(F.lit(WINDOW), i - state["last"])).alias("words")),
        lambda state: state["words"])
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("bigint")).otherwise(covered)


def text_statistics(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the columns named in ``COUNTS`` for ``text_col``; a null text counts as empty.

    Words are runs of characters other than ASCII white space.  ``n_dup_lines`` are lines
    with a word that equal an earlier line.  ``n_repeat_words`` are words in windows of
    five words that occur twice or more in the text.  Existing columns of these names
    are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    long = lambda column: column.cast("bigint")
    words = F.array_remove(F.split(text, r"[ \t\n\x0B\f\r]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t\n\x0B\f\r]"))
    of_words = _once(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: F.struct(
        long(F.size(hashes)).alias("n_words"), long(F.size(F.array_distinct(hashes))).alias("n_distinct_words"),
        _once(_window_hashes(hashes), _repeated_words).alias("n_repeat_words")))
    of_lines = _once(lines, lambda found: F.struct(
        long(F.size(found)).alias("n_lines"), long(F.size(found) - F.size(F.array_distinct(found))).alias("n_dup_lines")))
    measured = df.withColumns({"__of_words": of_words, "__of_lines": of_lines})
    return measured.withColumns({
        "n_words": F.col("__of_words.n_words"),
        "word_chars": long(F.length(F.translate(text, WHITE_SPACE, ""))),
        "n_symbols": long(F.regexp_count(text, F.lit("[#*$%&|<>]"))),
        "n_dup_lines": F.col("__of_lines.n_dup_lines"),
        "n_repeat_words": F.col("__of_words.n_repeat_words"),
        "n_upper": long(F.regexp_count(text, F.lit(r"\p{Lu}"))),
        "n_digits": long(F.regexp_count(text, F.lit("[0-9]"))),
        "n_distinct_words": F.col("__of_words.n_distinct_words"),
        "n_lines": F.col("__of_lines.n_lines"),
    }).drop("__of_words", "__of_lines")


def feature(name: str) -> Column:
    """Feature ``name`` of ``FEATURES`` over the columns of ``text_statistics``."""
    part, whole = FEATURES[name]
    value = F.col(part).cast("double")
    return value if whole is None else value / F.greatest(F.col(whole), F.lit(1))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = feature(self.feature)
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def _covers(rule: Rule, values: dict[str, np.ndarray]) -> np.ndarray:
    hit = np.ones(len(next(iter(values.values()))), bool)
    for c in rule:
        hit &= values[c.feature] > c.threshold if c.above else values[c.feature] <= c.threshold
    return hit


def _grow(values: dict[str, np.ndarray], bad: np.ndarray, max_conditions: int) -> Rule:
    """Add the threshold with the largest information gain until only bad rows are covered."""
    rule: Rule = ()
    inside = np.ones(len(bad), bool)
    while len(rule) < max_conditions and inside.any() and not bad[inside].all():
        base = np.log2(max(bad[inside].mean(), 1e-9))
        best, gain = None, 1e-9
        for name, column in values.items():
            for threshold in np.unique(np.quantile(column[inside], np.linspace(0.005, 0.995, 100))):
                for above in (True, False):
                    hit = inside & (column > threshold if above else column <= threshold)
                    n_bad = int((hit & bad).sum())
                    if n_bad:
                        worth = n_bad * (np.log2(n_bad / hit.sum()) - base)
                        if worth > gain:
                            best, gain = Condition(name, above, float(threshold)), worth
        if best is None:
            break
        rule += (best,)
        inside &= _covers((best,), values)
    return rule


def _prune(rule: Rule, values: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """The shortest start of ``rule`` with the best margin of bad over good rows."""
    def margin(n: int) -> float:
        hit = _covers(rule[:n], values)
        return (2 * (hit & bad).sum() - hit.sum()) / max(hit.sum(), 1)

    return max((rule[:n] for n in range(1, len(rule) + 1)), key=lambda r: margin(len(r)), default=())


def learn_rules(statistics: DataFrame, label_col: str, max_rules: int = 8, max_conditions: int = 3,
                min_precision: float = 0.9) -> list[Rule]:
    """Ordered rules for bad documents (``label_col`` 0) from a bounded labelled sample.

    A rule enters the list if at least ``min_precision`` of the rows that it covers, in
    the part of the sample kept for pruning, are bad.  Without bad rows the list is empty.
    """
    rows = statistics.where(F.col(label_col).isNotNull()).select(
        F.col(label_col).cast("int").alias("label"), *[feature(name).alias(name) for name in FEATURES]).collect()
    rows = sorted(tuple(r) for r in rows)
    if not rows:
        return []
    table = np.array(rows, dtype=float)
    bad, values = table[:, 0] == 0, {name: table[:, k + 1] for k, name in enumerate(FEATURES)}
    growing = np.arange(len(rows)) % 3 != 2
    left = np.ones(len(rows), bool)
    rules: list[Rule] = []
    while len(rules) < max_rules and (left & bad & growing).any():
        part = lambda mask: ({k: v[mask] for k, v in values.items()}, bad[mask])
        rule = _prune(_grow(*part(left & growing), max_conditions), *part(left & ~growing))
        hit = _covers(rule, values) & left
        held = hit & ~growing
        if not rule or not held.any() or bad[held].mean() < min_precision:
            break
        rules.append(rule)
        left &= ~hit
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The decision list as one conditional column: false at the first rule that holds, else true."""
    chain = F
    for rule in rules:
        test = F.lit(True)
        for condition in rule:
            test = test & condition.column()
        chain = chain.when(test, F.lit(False))
    return chain.otherwise(F.lit(True)) if rules else F.lit(True)


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, label_col: str,
                    max_labelled: int = MAX_LABELLED) -> DataFrame:
    """About ``max_labelled`` labelled documents at most, chosen by a hash of their id.

    Only the sampled labels travel to the documents, never the texts to the labels.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(id_col, label_col)
    total = known.count()
    share = min(1.0, max_labelled / max(total, 1))
    chosen = known.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select(id_col, "text").join(F.broadcast(chosen), id_col)

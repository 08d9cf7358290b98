"""Language identification by prediction by partial matching over bytes.

Each language has a tree of contexts of up to three bytes.  A byte that a context has
seen costs its share there; an unseen byte costs the context's escape and is tried
in the next shorter context, down to a uniform guess.  The statistics are frozen
after training, so the cost of every byte is exact and the language whose tree codes a
text in the fewest bits is its language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.bytes import slices, utf8

# Training documents per language, at most about this many.
MAX_DOCUMENTS = 2_000
# Byte pairs that contexts distinguish, at most; rarer ones use shorter contexts.
MAX_PAIRS = 8_191
UNDETERMINED = "und"

# Letters stay; all other ASCII bytes are spaces.
_FOLD = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint8)


def _windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each byte with the three before it as one 32-bit number, the bytes that count, and the texts' bounds.

    Three spaces stand before every text.  A space after a space does not count.
    """
    spaces, nothing = pa.scalar("   ", pa.large_string()), pa.scalar("", pa.large_string())
    padded = pc.binary_join_element_wise(spaces, pc.utf8_lower(texts.fill_null("").cast(pa.large_string())), nothing)
    data, bounds = utf8(padded)
    data = _FOLD[data].astype(np.uint32)
    grams = data.copy()
    for k in (1, 2, 3):
        grams[k:] |= data[:-k] << np.uint32(8 * k)
    counted = np.ones(len(data), bool)
    counted[1:] = (data[1:] != 32) | (data[:-1] != 32)
    counted[(bounds[:-1, None] + np.arange(3)).ravel()] = False
    return grams, counted, bounds


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch.column(0).cast(pa.string())
        for language in pc.unique(languages):
            for part in slices(batch.column(1).filter(pc.equal(languages, language))):
                grams, counted, _ = _windows(part)
                values, counts = np.unique(grams[counted], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language.as_py()] * len(values), pa.string()), pa.array(values.astype(np.int64)),
                     pa.array(counts.astype(np.int64))], ["language", "gram", "n"])


@dataclass
class LanguageModel:
    """Costs in bits, one column per language; row 0 of an indexed table means "not seen"."""

    languages: list[str]
    pair_ids: np.ndarray      # two bytes -> id of the pair
    triple_rows: np.ndarray   # pair id, byte -> row of triple_cost and escape3
    quad_rows: np.ndarray     # pair id, pair id -> row of quad_cost
    pair_cost: np.ndarray     # cost of the second byte after the first
    escape2: np.ndarray       # escape of a context of two bytes
    triple_cost: np.ndarray
    escape3: np.ndarray
    quad_cost: np.ndarray

    def bits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Code length of each text in each language, and the number of bytes that count."""
        grams, counted, bounds = _windows(texts)
        n_pairs = self.triple_rows.shape[0]
        head, tail = self.pair_ids[grams >> np.uint32(16)], self.pair_ids[grams & np.uint32(0xFFFF)]
        rows = self.quad_rows.ravel()[head.astype(np.int64) * n_pairs + tail]
        rest = np.flatnonzero((rows == 0) & counted)
        shorter = self._shorter(grams[rest])
        total = np.empty((len(texts), len(self.languages)))
        for k in range(len(self.languages)):
            cost = np.where(counted, self.quad_cost[k][rows], 0)
            cost[rest] = shorter[k]
            total[:, k] = np.add.reduceat(cost, bounds[:-1], dtype=np.float64)
        return total, np.add.reduceat(counted, bounds[:-1], dtype=np.int64)

    def _shorter(self, grams: np.ndarray) -> np.ndarray:
        """Cost of bytes that no language has seen after these three bytes."""
        last, middle = grams & np.uint32(0xFF), (grams >> np.uint32(8)) & np.uint32(0xFFFF)
        context = self.triple_rows[self.pair_ids[grams >> np.uint32(16)], (grams >> np.uint32(8)) & np.uint32(0xFF)]
        triple = self.triple_rows[self.pair_ids[middle], last]
        cost = np.where(triple == 0, self.escape2[:, middle] + self.pair_cost[:, grams & np.uint32(0xFFFF)],
                        self.triple_cost[:, triple])
        return cost + self.escape3[:, context]


def _codes(counts: np.ndarray, contexts: np.ndarray, shorter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Costs of counted bytes in their contexts, and the escape of each context, for one language."""
    seen = np.bincount(contexts, weights=counts)
    kinds = np.bincount(contexts, weights=counts > 0)
    escape = np.where(seen > 0, np.log2(np.maximum(seen + kinds, 1)) - np.log2(np.maximum(kinds, 1)), 0)
    total = (seen + kinds)[contexts]
    known = np.log2(np.maximum(total, 1)) - np.log2(np.maximum(counts, 1))
    return np.where(counts > 0, known, escape[contexts] + shorter), escape


def _build(languages: list[str], language: np.ndarray, grams: np.ndarray, n: np.ndarray) -> LanguageModel:
    tails = np.bincount(grams & 0xFFFF, weights=n, minlength=1 << 16) + np.bincount(grams >> 16, weights=n, minlength=1 << 16)
    frequent = np.argsort(-tails, kind="stable")[:MAX_PAIRS]
    pair_ids = np.zeros(1 << 16, np.uint16)
    frequent = frequent[tails[frequent] > 0]
    pair_ids[frequent] = np.arange(1, len(frequent) + 1)
    size = len(frequent) + 1

    def dense(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct keys, and a table with a row of counts per language."""
        distinct, where = np.unique(keys, return_inverse=True)
        table = np.zeros((len(languages), len(distinct)))
        np.add.at(table, (language, where), n)
        return distinct, table

    quads, quad_n = dense(grams)
    triples, triple_n = dense(np.concatenate([grams & 0xFFFFFF]))
    # every context of three bytes needs a row for its escape, also where it only starts a quadruple
    contexts = np.setdiff1d(np.unique(grams >> 8), triples)
    triples, triple_n = np.concatenate([triples, contexts]), np.pad(triple_n, ((0, 0), (0, len(contexts))))
    order = np.argsort(triples)
    triples, triple_n = triples[order], triple_n[:, order]
    keep_t = pair_ids[triples >> 8] > 0
    keep_q = (pair_ids[quads >> 16] > 0) & (pair_ids[quads & 0xFFFF] > 0)
    pairs = np.arange(1 << 16)
    columns = {name: [] for name in ("pair_cost", "escape2", "triple_cost", "escape3", "quad_cost")}
    for k in range(len(languages)):
        pair_n = np.bincount(triples & 0xFFFF, weights=triple_n[k], minlength=1 << 16)
        single_n = pair_n.reshape(256, 256).sum(axis=0)
        single, _ = _codes(single_n, np.zeros(256, np.int64), np.full(256, 8.0))
        pair, _ = _codes(pair_n, pairs >> 8, single[pairs & 0xFF])
        triple, escape2 = _codes(triple_n[k], triples >> 8, pair[triples & 0xFFFF])
        at = np.searchsorted(triples, quads & 0xFFFFFF)
        quad, escape3 = _codes(quad_n[k], np.searchsorted(triples, quads >> 8), triple[at])
        escape2, escape3 = np.pad(escape2, (0, (1 << 16) - len(escape2))), np.pad(escape3, (0, len(triples) - len(escape3)))
        for name, column in (("pair_cost", pair), ("escape2", escape2), ("triple_cost", np.append(0, triple[keep_t])),
                             ("escape3", np.append(0, escape3[keep_t])), ("quad_cost", np.append(0, quad[keep_q]))):
            columns[name].append(column.astype(np.float32))
    triple_rows = np.zeros((size, 256), np.int32)
    triple_rows[pair_ids[triples[keep_t] >> 8], triples[keep_t] & 0xFF] = np.arange(1, keep_t.sum() + 1)
    quad_rows = np.zeros((size, size), np.int32)
    quad_rows[pair_ids[quads[keep_q] >> 16], pair_ids[quads[keep_q] & 0xFFFF]] = np.arange(1, keep_q.sum() + 1)
    return LanguageModel(languages, pair_ids, triple_rows, quad_rows, **{k: np.stack(v) for k, v in columns.items()})


def train(labelled: DataFrame, text_col: str = "text", language_col: str = "lang", id_col: str = "doc_id",
          max_documents: int = MAX_DOCUMENTS) -> LanguageModel:
    """Learn the languages in ``language_col`` from about ``max_documents`` texts each.

    The texts are chosen by a hash of their id.  Rows without a text or language do not count.
    Without any row, or any letter in them, the model has no language.
    """
    known = labelled.where(F.col(text_col).isNotNull() & F.col(language_col).isNotNull())
    totals = {r[0]: r[1] for r in known.groupBy(language_col).count().collect()}
    untaught = LanguageModel([], *[np.zeros(0)] * 8)
    if not totals:
        return untaught
    million = 1_000_000
    shares = F.create_map(*[F.lit(x) for language, total in sorted(totals.items())
                            for x in (language, int(million * min(1.0, max_documents / total)) + 1)])
    sample = known.where(F.pmod(F.xxhash64(F.col(id_col), F.length(text_col)), F.lit(million)) < shares[F.col(language_col)])
    counts = (sample.select(F.col(language_col).cast("string"), F.col(text_col).cast("string"))
              .mapInArrow(_count_grams, "language string, gram long, n long")
              .groupBy("language", "gram").agg(F.sum("n").alias("n")).toPandas())
    if counts.empty:  # no text has a letter
        return untaught
    languages = sorted(counts["language"].unique())
    index = {name: k for k, name in enumerate(languages)}
    return _build(languages, counts["language"].map(index).to_numpy(np.int64), counts["gram"].to_numpy(np.int64),
                  counts["n"].to_numpy(np.float64))


def identify(df: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add lang_pred, score and bits_per_byte for ``text_col``.

    ``score`` is the probability of the predicted language if all learned ones are equally
    likely beforehand; equal code lengths go to the first language by name.  A text
    that is null or has no letter is ``und`` with score 0 and no bits_per_byte, and so is every text if
    the model has no language.  Existing columns of these names are replaced.
    """
    @F.arrow_udf("struct<language:string,score:double,bits:double>")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores, per_byte = [], [], []
        for part in slices(texts):
            bits, n = model.bits(part)
            best = bits.argmin(axis=1)
            least = bits[np.arange(len(bits)), best]
            names += [model.languages[k] for k in best]
            scores.append(1 / np.exp2(np.minimum(least[:, None] - bits, 0)).sum(axis=1))
            per_byte.append(least / np.maximum(n, 1))
        flat = lambda parts: pa.array(np.concatenate(parts) if parts else np.zeros(0))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), flat(scores), flat(per_byte)],
                                          ["language", "score", "bits"])

    readable = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)) if model.languages else F.lit(False)
    out = df.withColumn("__predicted", predict(F.coalesce(F.col(text_col), F.lit("")))) if model.languages else df.withColumn(
        "__predicted", F.lit(None).cast("struct<language:string,score:double,bits:double>"))
    found = F.col("__predicted")
    return out.withColumns({
        "lang_pred": F.when(readable, found["language"]).otherwise(UNDETERMINED),
        "score": F.when(readable, found["score"]).otherwise(0.0),
        "bits_per_byte": F.when(readable, found["bits"]),
    }).drop("__predicted")

"""Each operator of this package over its whole table, with its results as compact columns."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (archive, boundaries, bpe, language, near_duplicates, neighbours, packing, passages, personal_data, phrases,
                           quality, token_store, whitening)
from tidewater.session import new_work_dir
from tidewater.sources.tables import load


def tokenizer_file(name: str) -> str:
    """Path of a public tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """A fifth of the documents, chosen by their id, that no model is fitted to."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data.find_personal_data(load(spark, base_dir, "documents").select("doc_id", "text"))
    spans = F.col("personal_data")
    written = lambda chosen: F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    base = ("email", "ip", "card", "phone")
    return found.select(
        "doc_id", *[of_kind(kind).alias(f"n_{kind}") for kind in base],
        F.sha2(written(F.filter(spans, lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        written(spans).alias("spans"))


def predicted_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, by a model that has not seen the held-out ones."""
    docs = load(spark, base_dir, "documents")
    model = language.train(docs.where(~held_out()))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "bits_per_byte")


def stored_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place, length and checksum of every document's ids, as read back from the token store."""
    folder = f"{new_work_dir(spark, 'tokens')}/blocks"
    token_store.write_tokens(load(spark, base_dir, "documents"), folder, tokenizer_file("byte_bpe_50k.json"))
    return token_store.read_tokens(spark, folder).select(
        F.col("id").alias("doc_id"), "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics of every document, and whether fixed limits and learned rules keep it."""
    docs, labels = (load(spark, base_dir, name) for name in ("documents", "labels"))
    sample = quality.text_statistics(quality.labelled_sample(docs, labels, "doc_id", "quality"))
    rules = quality.learn_rules(sample, "quality")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return quality.text_statistics(docs.select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & quality.verdict(rules)).alias("kept"))


def encoded_and_decoded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and digest of every document's ids, and the digest of the text decoded from them."""
    ranks = bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    docs = load(spark, base_dir, "documents").select("doc_id", bpe.encode_and_decode(F.col("text"), ranks).alias("coded"))
    return docs.select("doc_id", (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"), F.sha2("coded.ids", 256).alias("ids_sha256"),
                       F.sha2(F.encode("coded.text", "UTF-8"), 256).alias("decoded_sha256"))


def without_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages that earlier ones have, and where those stood."""
    return passages.remove_repeated_passages(load(spark, base_dir, "documents").select("doc_id", "text"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return neighbours.nearest(load(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def duplicate_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return near_duplicates.near_duplicates(load(spark, base_dir, "documents"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 1024 ids."""
    return packing.pack(load(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The archive record of every page, as read back from the archive."""
    folder = f"{new_work_dir(spark, 'archive')}/warc"
    archive.write_archive(load(spark, base_dir, "pages"), folder)
    value = lambda name: archive.header_value(F.col("header"), name)
    return archive.read_records(spark, folder).select(
        "page_id", value("WARC-Payload-Length").cast("long").alias("payload_bytes"),
        F.replace(value("WARC-Payload-Digest"), F.lit("sha1:"), F.lit("")).alias("payload_digest"),
        value("WARC-Type").alias("record_type"),
        F.nullif(F.regexp_extract(value("WARC-Refers-To"), "<urn:page:(-?[0-9]+)>", 1), F.lit("")).cast("long").alias("refers_to"))


def fragmentwise_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and digest of every document's ids, special tokens among them, and the digest of the text decoded from them."""
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    docs = load(spark, base_dir, "documents").select("doc_id", boundaries.encode(F.col("text"), tokenizer).alias("ids"))
    return docs.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(F.encode(boundaries.decode(F.col("ids"), tokenizer), "UTF-8"), 256).alias("decoded_sha256"))


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector's coordinates along the four leading components, scaled to variance 1."""
    found = whitening.whiten(load(spark, base_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").cast("long"))


def top_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 phrases of two or three words in each language that belong together most."""
    return phrases.collocations(load(spark, base_dir, "documents"))

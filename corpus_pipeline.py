"""From raw documents to packed training sequences, in stages that each write their result."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import tidewater
from tidewater.llm import language, near_duplicates, packing, passages, personal_data
from tidewater.llm.queries import tokenizer_file
from tidewater.llm.tables import stored
from tidewater.sources.tables import load

# Workers that cannot import the package get its functions by value.
cloudpickle.register_pickle_by_value(tidewater)

# Text costs about 2 bits a byte in its own language and more than 6 if no learned language fits.
MAX_BITS_PER_BYTE = 6.0


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the model knows; texts without letters or in unknown scripts go."""
    found = language.identify(docs, language.train(docs))
    return found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("bits_per_byte") <= MAX_BITS_PER_BYTE)).select(docs.columns)


def one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates, the one with the smallest id.

    Documents without an id rank last, and of several with one id the text decides.  Of rows with
    equal id and text one stays.
    """
    no_id = F.col("doc_id").isNull()
    keyed = docs.withColumn("key", F.struct(no_id.alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.xxhash64("text").alias("text_hash")))
    first = near_duplicates.near_duplicates(keyed, "key").where(F.col("key") == F.col("class_id")).select("key").distinct()
    return keyed.join(first, "key", "left_semi").dropDuplicates(["key"]).select(docs.columns)


def new_passages_only(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out long passages that an earlier document has; documents left without text go."""
    return _measured(passages.remove_repeated_passages(docs).where(F.trim("text") != ""), docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by placeholders."""
    return _measured(personal_data.redact(docs), docs)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1024 ids."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"))


def _measured(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the number of characters counted anew."""
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


STAGES = [
    ("known language", known_language),
    ("near duplicates", one_of_each_class),
    ("repeated passages", new_passages_only),
    ("personal data", without_personal_data),
    ("training sequences", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; each starts from the files of the one before."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs

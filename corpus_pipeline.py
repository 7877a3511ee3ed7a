"""From raw documents to packed training sequences, one stage after another.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; its result is written and read again as
the next stage's documents. All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm import near_duplicates, packing, quality_model, quality_rules, repeated_spans
from keyfold.llm.queries import END_ID, SEQUENCE_TOKENS, tokenizer_path
from keyfold.session import written
from keyfold.sources.tables import read_table


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break a quality rule; those that are NULL or have no word break one."""
    return quality_rules.keep_prose(docs)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier, learned from the labelled ones, rejects. NULL texts are judged as empty ones."""
    return quality_model.keep_good(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates. NULL and empty texts are nobody's duplicates."""
    return near_duplicates.keep_one_of_each_group(docs, words=5, percent=80)


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more, or of 400 bytes or more, that occur more than once. Documents stay, with an empty
    text if nothing is left."""
    return repeated_spans.remove_repeats(docs, length=400, words=50).withColumn("n_chars", F.char_length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into training sequences: the token ids of each piece of a document, and
    its place. An empty text is its end token alone."""
    return packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), END_ID, SEQUENCE_TOKENS, with_ids=True)


STAGES = [
    ("quality rules", keep_prose),
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)

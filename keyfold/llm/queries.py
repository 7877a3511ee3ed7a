"""The operators applied to a folder that holds one Parquet table per name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm import (
    byte_pair_words,
    group_join,
    licenses,
    near_duplicates,
    nearest,
    packing,
    quality_model,
    quality_rules,
    repeated_spans,
    target_sampling,
    token_files,
    web_archives,
    whitening,
)
from keyfold.session import run_folder
from keyfold.sources.tables import read_table

# The id that ends each document in token files and packed sequences.
END_ID = 2
SEQUENCE_TOKENS = 1024


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_id_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as token files, read them back, and describe each document's ids: where it
    starts in the corpus, how many ids it has, and their checksum."""
    folder = run_folder(spark, "token-files")
    files = token_files.write_token_files(
        read_table(spark, root, "documents"), folder, tokenizer_path("byte_bpe_50k.json"), END_ID
    )
    return token_files.read_token_files(spark, folder, files).select(
        "doc_id",
        "start",
        F.expr("cast(octet_length(ids) / 4 as long)").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of 1,024 tokens."""
    return packing.pack_documents(
        read_table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"), END_ID, SEQUENCE_TOKENS
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The measures and the verdict of the quality rules for each document."""
    return quality_rules.judge(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "broken_rules"
    )


def license_statements(spark: SparkSession, root: str) -> DataFrame:
    """The licences that each document names, and where."""
    return licenses.scan_licenses(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"
    )


def near_duplicates_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates that each document belongs to. The smallest id of a group is kept."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, root, "documents"), words=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def byte_pair_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document, decode the ids again, and give checksums of both."""
    ranks = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    encoded = byte_pair_words.encode_texts(read_table(spark, root, "documents"), ranks)
    return byte_pair_words.decode_ids(encoded, ranks).select(
        "doc_id",
        F.expr("cast(octet_length(ids) / 4 as long)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives, read these back, and describe each page's record."""
    folder = run_folder(spark, "web-archives")
    index = web_archives.write_archives(read_table(spark, root, "pages"), folder)
    return web_archives.read_archives(spark, folder, index).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents by a model learned from the labels that are not held out."""
    return quality_model.score_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def repeats_removed(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document lies in passages of 400 bytes or more that occur elsewhere too, and a
    checksum of what remains."""
    documents = read_table(spark, root, "documents")
    spans = repeated_spans.repeated_spans(documents, length=400).select(
        *repeated_spans.KEY,
        "n_bytes",
        F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
    return repeated_spans.with_spans(documents, spans).select(
        "document.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"
    )


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = read_table(spark, root, "embeddings")
    return nearest.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words resemble those of the benchmark."""
    return target_sampling.resample_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of each document under links between texts that share nine tenths of their three-word shingles."""
    return group_join.similar_text_groups(read_table(spark, root, "documents"), words=3, percent=90)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings on their eight widest principal components, each scaled to variance 1."""
    return whitening.whiten(read_table(spark, root, "embeddings"), components=8)

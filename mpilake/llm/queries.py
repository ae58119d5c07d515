"""Ready-to-run corpus queries over a folder of tables, each applying one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mpilake.llm import exact_dedup, fingerprints, language_id, mixing, near_dedup, packing, quality_rules, text_probability, token_counts, toxicity, warc
from mpilake.llm.samples import fold
from mpilake.session import read_table


def tokenizer_file(name: str) -> str:
    """The text of a tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def exact_dedup_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of equal texts; the largest id of a group stays."""
    return exact_dedup.exact_groups(read_table(spark, tables_dir, "documents"), keep="largest")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mixture of all sources takes from each document."""
    plan = mixing.mixture(read_table(spark, tables_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", F.col("taken").cast("long"), "copies", "shards")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of each document and whether the quality rules keep it."""
    return quality_rules.filter_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as WARC files, read them back, and list the records."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", F.col("url").alias("uri"), F.col("html").alias("payload"))
    folder = warc.archive_folder(pages)
    records = warc.read_archives(warc.write_archives(pages, folder), folder)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, learned from two thirds of the documents."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))  # documents without an id are learned from
    model = toxicity.train(docs.where(~held_out), read_table(spark, tables_dir, "labels").where(~held_out))
    predicted = (F.col("score") >= 0.7).cast("int")
    scores = toxicity.score_toxicity(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"), "flagged")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learned from three quarters of the documents."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))  # documents without an id are learned from
    found = language_id.identify_language(docs, language_id.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def token_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 2048 tokens."""
    counts = token_counts.count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of each document, learned from four fifths of the documents."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(fold("doc_id", 5) == 1, F.lit(False))  # documents without an id are learned from
    model = text_probability.train(docs.where(~held_out))
    scores = text_probability.score_texts(docs, model, learned=~held_out)
    known = ["doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.vocabulary.tokens).cast("long").alias("train_tokens")]
    return scores.select(*known, "base_score", "score", "bits_per_byte")


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near duplicates."""
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents"))


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group that close fingerprints connect."""
    return fingerprints.fingerprint_components(read_table(spark, tables_dir, "documents"))

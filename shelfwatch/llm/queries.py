"""Queries that apply the operators to whole tables.

Each takes the session and the folder of the tables, and returns the operator's
full result with digests in place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm import bpe, exact_copies, identifiers, jaccard, language, main_text, packing, repetition, toxicity, warc
from shelfwatch.llm.staging import fresh_dir


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repetition_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, repeated passages and verdict of every document."""
    return repetition.repetition_rules(_documents(spark, sf_dir))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 4096 tokens."""
    return packing.pack_documents(_documents(spark, sf_dir), _tokenizer("word_bpe_49k.json"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 percent of their three-word shingles."""
    return jaccard.near_duplicate_groups(_documents(spark, sf_dir), width=3, percent=90)


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents with identical texts, and which document of each stays."""
    return exact_copies.exact_copies(_documents(spark, sf_dir)).withColumnRenamed("digest", "text_sha256")


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded to byte-level BPE ids and decoded again."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    texts = _documents(spark, sf_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    encoded = bpe.encode_column(texts, ranks).select("doc_id", "ids")
    return bpe.decode_column(encoded, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def _held_out() -> F.Column:
    """A fixed quarter of the documents, kept out of training."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from those that aren't held out."""
    documents = _documents(spark, sf_dir).select("doc_id", "text", "lang", F.coalesce(_held_out(), F.lit(False)).alias("held_out"))
    model = language.fit_languages(documents.where("not held_out"))
    return language.identify_languages(documents, model, ("doc_id", "held_out"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document, learned from labelled ones that aren't held out."""
    documents = _documents(spark, sf_dir).select("doc_id", "text", F.coalesce(_held_out(), F.lit(False)).alias("held_out"))
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.fit_toxicity(documents.where("not held_out"), labels)
    return toxicity.score_toxicity(documents, model, ("doc_id", "held_out")).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Places of personal data in every document."""
    rows = identifiers.find_identifiers(_documents(spark, sf_dir).select("doc_id", "text"))
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = '{k}')) as long) as n_{k}") for k in identifiers.KINDS]
    return rows.select("doc_id", *counts, F.sha2(identifiers.written(F.col("base")), 256).alias("base_sha256"),
                       identifiers.written(F.concat("base", "found")).alias("spans"))


def _pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.main_texts(_pages(spark, sf_dir)).withColumn("n_chars", F.char_length("text").cast("long"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page written to archives, found again through the capture index and read back."""
    pages, folder = _pages(spark, sf_dir), fresh_dir(spark, "archives")
    index = warc.write_index(warc.write_archives(pages, folder), folder)
    records = warc.read_captures(pages, folder, index)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

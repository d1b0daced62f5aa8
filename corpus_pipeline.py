"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept, as read back from
Parquet, and the folder of the input tables.  All but the last return documents with
their columns unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm import identifiers, jaccard, packing, repetition, toxicity
from shelfwatch.llm.staging import staged

#: Documents are rejected from this probability of being toxic.
TOXIC_FROM = 0.3


def _renamed(docs: DataFrame) -> tuple[DataFrame, tuple[str, ...]]:
    """The documents with numbered columns, text aside, so that added columns can't clash with their own."""
    names = tuple(c if c == "text" else f"column_{i}" for i, c in enumerate(docs.columns))
    return docs.toDF(*names), names


def _named_back(rows: DataFrame, docs: DataFrame, names: tuple[str, ...]) -> DataFrame:
    return rows.select(*(F.col(name).alias(c) for name, c in zip(names, docs.columns)))


def pass_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves; those with a null or empty text are too short."""
    rows, names = _renamed(docs)
    return _named_back(repetition.repetition_rules(rows, names).where("kept"), docs, names)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a lexicon learned from the labelled ones finds toxic; null and empty texts stay."""
    rows, names = _renamed(docs)
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _named_back(toxicity.score_toxicity(rows, model, names).where(F.col("score") < TOXIC_FROM), docs, names)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80 percent of its five-word shingles.

    Rows that repeat an id and its text count once.  Rows without an id all stay unless their texts are equal.
    """
    groups = jaccard.near_duplicate_groups(docs, width=5, percent=80)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi").dropDuplicates(["doc_id", "text"])


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of data in place of each piece of personal data, and count the characters again; null texts stay null."""
    rows, names = _renamed(docs)
    found = identifiers.find_identifiers(rows)
    clean = _named_back(found.withColumn("text", identifiers.masked(F.col("text"), F.concat("base", "found"))), docs, names)
    return clean.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents in training sequences of 4096 tokens; a null or empty text is one end mark."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", pass_quality_rules),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
